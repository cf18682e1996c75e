"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

A text becomes a 64-bit fingerprint in which every bit is the majority vote
of the hashes of its word shingles, so similar texts differ in few bits.
Finding all fingerprints within a few bits of each other takes three steps:

1. Fingerprints are cut into blocks. Two that differ in at most r bits agree
   in all but r blocks, so they meet in at least one group of fingerprints
   that share a choice of blocks. The number of blocks follows the number of
   fingerprints, which keeps the groups small at any size; every choice of
   it finds all links. Groups that are large all the same, as many texts are
   alike, are split by finer blocks.
2. Inside a group, a table holds the distance of each fingerprint to a set
   of reference fingerprints. If two fingerprints are r bits apart, their
   distances to any reference differ by at most r. Pairs with a larger
   difference in any column are discarded.
3. The survivors' bits are compared.

Copies share a fingerprint and are handled as one. Large groups yield a tree
of links, not all pairs, which connects the same documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tillhouse.llm.columns import stored
from tillhouse.operators.components import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
BITS = 64
N_PIVOTS = 32
# Shingles hashed at a time; bounds the memory of very long texts.
CHUNK = 1 << 16
# Groups up to this size are compared by position, larger ones by growing trees.
SMALL_GROUP = 16
# Groups above this size are split by finer blocks.
MAX_GROUP = 20_000


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text as a signed 64-bit number; zero for a text without words."""
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    n = len(words) - size + 1
    votes = np.zeros(BITS, dtype=np.int64)
    for start in range(0, n, CHUNK):
        part = words[start : start + CHUNK + size - 1]
        shingles = map(b" ".join, zip(*[part[i:] for i in range(size)]))
        hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles], dtype="<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > n, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The SimHash of a text column, as a bigint."""

    @F.pandas_udf(LongType())
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return simhash(text)


def pivots() -> np.ndarray:
    """Reference fingerprints: rows of the Walsh matrix, any two of which differ in half their bits."""
    positions = np.arange(BITS, dtype=np.uint64)
    rows = np.arange(1, N_PIVOTS + 1, dtype=np.uint64)[:, None]
    bits = (np.bitwise_count(rows & positions) & 1).astype(np.uint8)
    return np.packbits(bits, axis=1, bitorder="little").view("<u8").ravel()


def pivot_table(prints: np.ndarray) -> np.ndarray:
    """Hamming distances of fingerprints (columns) to the reference fingerprints (rows)."""
    return np.bitwise_count(prints[None, :] ^ pivots()[:, None]).astype(np.int8)


def links_by_position(prints: np.ndarray, group: np.ndarray, table: np.ndarray, radius: int) -> np.ndarray:
    """Links within small groups; ``group`` numbers each row's group, in order."""
    found = [np.empty((0, 2), dtype=np.uint64)]
    for shift in range(1, SMALL_GROUP):
        left = np.flatnonzero(group[shift:] == group[:-shift])
        if not left.size:
            break
        for column in table:
            left = left[np.abs(column[left] - column[left + shift]) <= radius]
        left = left[np.bitwise_count(prints[left] ^ prints[left + shift]) <= radius]
        found.append(np.column_stack([prints[left], prints[left + shift]]))
    return np.concatenate(found)


def links_by_tree(prints: np.ndarray, table: np.ndarray, radius: int) -> np.ndarray:
    """A spanning forest of all links in one group, at most one link per fingerprint."""
    found = [np.empty((0, 2), dtype=np.uint64)]
    rest = np.arange(len(prints))
    reached: list[int] = []
    while rest.size:
        if not reached:
            reached, rest = [int(rest[-1])], rest[:-1]
        x = reached.pop()
        near = rest
        for column in table:
            if near.size <= SMALL_GROUP:
                break
            near = near[np.abs(column[near] - column[x]) <= radius]
        near = near[np.bitwise_count(prints[near] ^ prints[x]) <= radius]
        if near.size:
            found.append(np.column_stack([np.full(near.size, prints[x]), prints[near]]))
            reached.extend(near.tolist())
            rest = np.setdiff1d(rest, near, assume_unique=True)
    return np.concatenate(found)


def group_links(choice: np.ndarray, key: np.ndarray, prints: np.ndarray, radius: int) -> np.ndarray:
    """All links needed to connect the rows of each (choice, key) group; rows come in group order."""
    starts = np.flatnonzero(np.r_[True, (choice[1:] != choice[:-1]) | (key[1:] != key[:-1])])
    sizes = np.diff(np.r_[starts, len(key)])
    group = np.repeat(np.arange(len(sizes)), sizes)
    size = sizes[group]
    some = np.flatnonzero((size > 1) & (size <= SMALL_GROUP))
    found = [links_by_position(prints[some], group[some], pivot_table(prints[some]), radius)]
    for g in np.flatnonzero(sizes > SMALL_GROUP):
        own = prints[starts[g] : starts[g] + sizes[g]]
        found.append(links_by_tree(own, pivot_table(own), radius))
    return np.concatenate(found)


def _links_of_sorted_rows(radius: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(rows: list[np.ndarray]) -> pa.RecordBatch:
            pairs = group_links(rows[0], rows[1], rows[2].view(np.uint64), radius).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["left", "right"])

        held: list[list[np.ndarray]] = []
        for batch in batches:
            rows = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            if not len(rows[0]):
                continue
            # The last group may go on in the next batch.
            last = np.flatnonzero((rows[0] != rows[0][-1]) | (rows[1] != rows[1][-1]))
            cut = int(last[-1]) + 1 if last.size else 0
            if cut or (held and (held[-1][0][-1], held[-1][1][-1]) != (rows[0][0], rows[1][0])):
                yield links([np.concatenate(c) for c in zip(*held, [r[:cut] for r in rows])])
                held = []
            held.append([r[cut:] for r in rows])
        if held:
            yield links([np.concatenate(c) for c in zip(*held)])

    return find


def blocks_for(n_prints: int, radius: int) -> int:
    """The fewest blocks whose masks tell ``n_prints`` random fingerprints apart, at most ``3 * radius``."""
    blocks = radius + 1
    while n_prints > 2 ** (BITS * (blocks - radius) / blocks) and blocks < 3 * radius:
        blocks += 1
    return blocks


def block_masks(blocks: int, radius: int) -> list[int]:
    """Bit masks of which two fingerprints within ``radius`` bits share at least one value."""
    edges = [round(i * BITS / blocks) for i in range(blocks + 1)]
    parts = [(1 << edges[i + 1]) - (1 << edges[i]) for i in range(blocks)]
    return [sum(chosen) for chosen in combinations(parts, blocks - radius)]


def in_groups(prints: DataFrame, masks: list[int], first_choice: int = 0) -> DataFrame:
    """Each fingerprint once per mask: rows (choice, key, fingerprint), the masks numbered from ``first_choice``."""
    signed = [int(np.uint64(m).astype(np.int64)) for m in masks]
    keys = F.explode(
        F.array(*[
            F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("key"))
            for i, m in enumerate(signed, first_choice)
        ])
    )
    return prints.select(keys.alias("k"), "fingerprint").select("k.choice", "k.key", "fingerprint")


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS, max_group: int = MAX_GROUP) -> DataFrame:
    """Links (left, right) that connect all fingerprints within ``max_bits`` of each other.

    ``prints`` holds distinct fingerprints in the bigint column ``fingerprint``.
    Members of groups above ``max_group`` are grouped anew by finer blocks,
    which find the same links; then a group's fingerprints agree in two thirds
    of their bits, so that its size is bounded.
    """
    masks = block_masks(blocks_for(prints.count(), max_bits), max_bits)
    members, group = in_groups(prints, masks), ["choice", "key"]
    crowded = stored(
        members.groupBy(*group).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > max_group).select(*group), "crowded_groups"
    )
    split = members.join(crowded, group, "left_semi").select("fingerprint").distinct()
    grouped = (
        members.join(crowded, group, "left_anti")
        .unionByName(in_groups(split, block_masks(3 * max_bits, max_bits), len(masks)))
        .repartition(*group)
        .sortWithinPartitions(*group)
    )
    return grouped.mapInArrow(_links_of_sorted_rows(max_bits), "left bigint, right bigint").distinct()


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """One row per input row: its fingerprint and the smallest id it is linked to, itself included.

    Links are transitive. Null, empty and blank texts all have fingerprint
    zero and so belong together. Repeated rows share their result, a null id
    is never the smallest while its component has another, and an empty table
    gives an empty result. Only the two named columns are read.
    """
    rows = stored(
        docs.select(F.col(id_col).alias("doc_id"), fingerprint(F.col(text_col), shingle_words).alias("fingerprint")),
        "fingerprints",
    )
    prints = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct_fingerprints")
    linked = connected_components(fingerprint_links(prints, max_bits), "left", "right")
    roots = prints.join(linked, prints["fingerprint"] == linked["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root")
    )
    lowest = roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = roots.join(lowest, "root").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def fingerprint_text(value: Column) -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))
