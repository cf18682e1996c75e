"""Packing tokenised documents into training sequences of a fixed length.

Documents are cut into pieces of the full sequence length and a shorter
rest. Which pieces share a sequence depends on their lengths alone, so the
plan is made from the number of pieces of each length, a table as short as a
sequence is long however many documents there are. Minimum bin slack fills
one sequence at a time: it takes the longest piece left and finds, by
dynamic programming over the set of reachable sums, the other lengths that
fill the sequence closest to its capacity. The same filling is repeated as
often as the counts allow. Pieces then look up their place in the plan by
length and number.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.columns import numbered_within, stored

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
VOCABULARY = "byte_bpe_50k.tiktoken"
# Marks in a text that the vocabulary turns into one token, whatever is around them.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Pieces leave a task in batches of about this many bytes.
BATCH_BYTES = 16_000_000


def load_ranks(vocabulary: str) -> dict[bytes, int]:
    """The tokens and their ids of a file that has a base64 token and its rank on each line."""
    import base64

    with open(vocabulary, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def load_encoder(vocabulary: str) -> Callable[[str], list[int]]:
    """An encoder of text, special tokens included, from a file of tokens and their ranks."""
    import tiktoken

    encoding = tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=load_ranks(vocabulary), special_tokens=SPECIAL_TOKENS
    )
    return lambda text: encoding.encode(text, allowed_special="all")


def token_pieces(
    docs: DataFrame, vocabulary: str, sequence_tokens: int = SEQUENCE_TOKENS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Pieces of each document's token ids, ended by ``END_OF_DOCUMENT``.

    ``ids`` holds little-endian unsigned 32-bit numbers. ``start`` counts the
    document's tokens before the piece, ``doc_tokens`` all of them.
    """
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder(vocabulary)
        names = ["doc_id", "start", "length", "doc_tokens", "ids"]

        def pieces(batch: pa.RecordBatch, rows: list[tuple]) -> pa.RecordBatch:
            at, start, length, total, ids = zip(*rows)
            numbers = [pa.array(c, pa.int64()) for c in (start, length, total)]
            return pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at)), *numbers, pa.array(ids, pa.binary())], names)

        for batch in batches:
            rows, held = [], 0
            for at, text in enumerate(batch.column(1)):
                ids = np.array([*encode(text.as_py() or ""), END_OF_DOCUMENT], dtype="<u4")
                for start in range(0, len(ids), sequence_tokens):
                    piece = ids[start : start + sequence_tokens]
                    rows.append((at, start, len(piece), len(ids), piece.tobytes()))
                held += ids.nbytes
                if held > BATCH_BYTES:
                    yield pieces(batch, rows)
                    rows, held = [], 0
            if rows:
                yield pieces(batch, rows)

    id_type = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(cut, f"doc_id {id_type}, start long, length long, doc_tokens long, ids binary")


def fullest_filling(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of each length fill one sequence best, the longest piece left being one of them.

    The bits of ``sums`` are the sums that some choice of pieces reaches.
    Counts are taken in powers of two, so a length costs a few shifts however
    many pieces it has; the sums before each step tell afterwards which steps
    the best sum was made of.
    """
    longest = max(counts)
    room = capacity - longest
    within = (1 << (room + 1)) - 1
    sums, steps = 1, []
    for length in sorted(counts, reverse=True):
        left = min(counts[length] - (length == longest), room // length)
        take = 1
        while left > 0 and not sums >> room & 1:
            take = min(take, left)
            steps.append((length, take, sums))
            sums |= sums << (length * take) & within
            left -= take
            take *= 2
        if sums >> room & 1:
            break
    best = sums.bit_length() - 1
    filling = {longest: 1}
    for length, take, before in reversed(steps):
        if not before >> best & 1:
            filling[length] = filling.get(length, 0) + take
            best -= length * take
    return filling


def plan_fillings(counts: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Fillings and how often to use each, until every piece has its place."""
    counts, plan = {k: n for k, n in counts.items() if n}, []
    while counts:
        filling = fullest_filling(counts, capacity)
        times = min(counts[length] // n for length, n in filling.items())
        plan.append((filling, times))
        for length, n in filling.items():
            counts[length] -= n * times
            if not counts[length]:
                del counts[length]
    return plan


def plan_places(plan: list[tuple[dict[int, int], int]]) -> list[tuple[int, int, int, int, int, int]]:
    """Rows (length, first, last, per_sequence, sequence, offset): where pieces ``first`` to ``last`` of a length go."""
    rows, used, sequence = [], {}, 0
    for filling, times in plan:
        offset = 0
        for length, n in filling.items():
            first = used.get(length, 0)
            used[length] = first + n * times
            rows.append((length, first, used[length] - 1, n, sequence, offset))
            offset += n * length
        sequence += times
    return rows


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of at most ``capacity``.

    Sequences are numbered from 0, and the pieces in one follow each other
    without gaps. The columns doc_id and start tell pieces apart.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    places = spark.createDataFrame(
        plan_places(plan_fillings(counts, capacity)),
        "place_length long, first long, last long, per_sequence long, sequence long, place_offset long",
    )
    numbered = numbered_within(pieces, "length", ["doc_id", "start"], "number")
    nth = F.col("number") - F.col("first")
    # The plan's size depends on the sequence length only.
    return numbered.join(
        F.broadcast(places),
        (F.col("length") == F.col("place_length")) & F.col("number").between(F.col("first"), F.col("last")),
    ).select(
        *pieces.columns,
        (F.col("sequence") + F.expr("(number - first) div per_sequence")).alias("sequence_id"),
        (F.col("place_offset") + nth % F.col("per_sequence") * F.col("length")).alias("offset"),
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_dir: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """The pieces with their token ids, and the place of each piece in the training sequences.

    Both tables share the columns doc_id and start. A null or empty text is a
    document of one end token, and an empty table gives empty results. Repeated
    rows are packed as often as they occur. Only the two named columns are read.
    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    pieces = stored(token_pieces(docs, vocabulary, capacity, id_col, text_col), "token_pieces")
    described = pieces.select("doc_id", "start", "length", "doc_tokens", F.crc32("ids").alias("ids_crc32"))
    return pieces, pack_pieces(described, capacity)


def training_sequences(pieces: DataFrame, places: DataFrame) -> DataFrame:
    """Rows (sequence_id, ids): the token ids of each packed sequence, as in ``pieces``.

    Needs ids that are unique among the packed documents.
    """
    placed = pieces.select("doc_id", "start", "ids").join(places.select("doc_id", "start", "sequence_id", "offset"), ["doc_id", "start"])
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))["ids"]
    joined = F.aggregate(parts, F.lit(b""), lambda done, ids: F.concat(done, ids))
    return placed.groupBy("sequence_id").agg(joined.alias("ids"))
