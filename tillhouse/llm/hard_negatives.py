"""Hard negatives: vectors of other labels that score nearly as high as an anchor's true matches.

Scores are integer inner products, so results are exact and the same
everywhere. Most pairs need no score. The angles between every vector and a
few reference directions are stored. If the anchor is at angle a and another
vector at angle b from a reference, the two are between |a - b| and a + b
apart, which bounds the cosine of their angle and, times their lengths, their
score. Vectors are stored sorted by angle in tiles of similar ones, and only the
tiles whose bounds overlap the wanted scores are multiplied with the anchor.

Anchors are taken in blocks of bounded size, each sent to all tasks, which hold
the stored vectors between them. A task keeps the best few matches of an anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.columns import stored
from tillhouse.session import fresh_dir

# Components are scaled by this and rounded down before they are multiplied.
SCALE = 256
N_POSITIVES = 5
N_NEGATIVES = 10
# A negative's score lies between these percentages of the positive's.
SCORE_PERCENT = (30, 90)

N_REFERENCES = 16
# References are chosen among this many vectors.
REFERENCE_SAMPLE = 1000
TILE_ROWS = 512
# Anchors sent to the tasks at a time.
ANCHOR_BLOCK = 10_000
# Searches multiplied with a tile at a time.
SEARCH_CHUNK = 2_000
# Added to every interval of angles: above the rounding error of an arc cosine.
ANGLE_SLACK = 1e-6
# Longer vectors could have scores beyond 64 bits.
MAX_NORM = float(1 << 31)
# Sums of products up to this size are exact in floating point.
EXACT_FLOAT = float(1 << 53)

# Lower than any score.
NO_MATCH = np.int64(-(1 << 62) - 1)
MATCHES = "search bigint, vec_id bigint, score bigint"


@dataclass
class Searches:
    """Vectors to find matches for, and the scores wanted for each."""

    vec_id: np.ndarray
    label: np.ndarray
    vector: np.ndarray
    angles: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray


def lengths_of(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))


def matrix(column: pa.Array) -> np.ndarray:
    """Rows of numbers from an Arrow list column whose lists are equally long."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def spread_directions(sample: np.ndarray, count: int) -> np.ndarray:
    """Unit vectors of the sample that lie far from each other, chosen one by one."""
    norms = lengths_of(sample)
    units = sample[norms > 0] / norms[norms > 0, None]
    if not len(units):
        return np.zeros((1, sample.shape[1]))
    chosen, nearest = [0], units @ units[0]
    while len(chosen) < min(count, len(units)) and nearest.min() < 1 - ANGLE_SLACK:
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, units @ units[chosen[-1]])
    return units[chosen]


def angles_to(vectors: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """The angle of each vector (row) to each direction (column); right angles for a zero vector."""
    norms = lengths_of(vectors)
    return np.arccos(np.clip(vectors @ directions.T / np.where(norms > 0, norms, 1)[:, None], -1, 1))


def score_bounds(searches: Searches, vectors: np.ndarray, angles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of every score between each search and any vector of one tile."""
    low, high = angles.min(axis=0), angles.max(axis=0)
    least = np.maximum(np.maximum(low - searches.angles, searches.angles - high), 0).max(axis=1) - ANGLE_SLACK
    sums = searches.angles + high
    # Angles to a direction and its opposite add up to half a turn, so 2 pi - (a + b) is a bound, too.
    most = np.minimum(sums, 2 * np.pi - (searches.angles + low)).min(axis=1) + ANGLE_SLACK
    norms = lengths_of(vectors)
    longest, own = norms.max(), lengths_of(searches.vector)
    cosines = np.cos(np.clip(most, 0, np.pi)), np.cos(np.clip(least, 0, np.pi))
    # A score between the two signs is nearest to zero for the shortest vector.
    lower = own * np.where(cosines[0] < 0, longest, norms.min()) * cosines[0]
    upper = own * np.where(cosines[1] > 0, longest, norms.min()) * cosines[1]
    slack = 1 + 1e-9 * own * longest
    return lower - slack, upper + slack


def integer_scores(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of two matrices of whole numbers."""
    if lengths_of(left).max() * lengths_of(right).max() < EXACT_FLOAT:
        return (left @ right.T).astype(np.int64)
    return left.astype(np.int64) @ right.astype(np.int64).T


class BestMatches:
    """The first ``count`` matches of each search so far: highest scores first, ties by smaller id."""

    def __init__(self, n_searches: int, count: int):
        self.score = np.full((n_searches, count), NO_MATCH)
        self.vec_id = np.zeros((n_searches, count), dtype=np.int64)

    def add(self, search: np.ndarray, vec_id: np.ndarray, score: np.ndarray) -> None:
        known = np.unique(search)
        count = self.score.shape[1]
        search = np.concatenate([np.repeat(known, count), search])
        vec_id = np.concatenate([self.vec_id[known].ravel(), vec_id])
        score = np.concatenate([self.score[known].ravel(), score])
        order = np.lexsort([vec_id, -score, search])
        place = np.arange(len(order)) - np.searchsorted(search[order], search[order])
        order, place = order[place < count], place[place < count]
        self.score[search[order], place] = score[order]
        self.vec_id[search[order], place] = vec_id[order]


def match_tiles(searches: Searches, same_label: bool, count: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task that finds the first ``count`` matches of each search among its rows (vec_id, label, vector, angles)."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestMatches(len(searches.vec_id), count)
        for batch in batches:
            for start in range(0, len(batch), TILE_ROWS):
                tile = batch.slice(start, TILE_ROWS)
                ids, labels = (tile.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
                vectors = matrix(tile.column(2))
                lower, upper = score_bounds(searches, vectors, matrix(tile.column(3)))
                # Below the last match kept, a score can't count any more.
                least = np.maximum(searches.lowest, best.score[:, -1])
                wanted = np.flatnonzero((upper >= least) & (lower <= searches.highest))
                for chunk in (wanted[i : i + SEARCH_CHUNK] for i in range(0, len(wanted), SEARCH_CHUNK)):
                    scores = integer_scores(searches.vector[chunk], vectors)
                    fits = (scores >= least[chunk, None]) & (scores <= searches.highest[chunk, None])
                    fits &= (searches.label[chunk, None] == labels) == same_label
                    fits &= searches.vec_id[chunk, None] != ids
                    at, row = np.nonzero(fits)
                    best.add(chunk[at], ids[row], scores[at, row])
        search, place = np.nonzero(best.score != NO_MATCH)
        yield pa.RecordBatch.from_arrays(
            [pa.array(search), pa.array(best.vec_id[search, place]), pa.array(best.score[search, place])], ["search", "vec_id", "score"]
        )

    return find


def best_matches(described: DataFrame, searches: Searches, same_label: bool, count: int) -> DataFrame:
    """Rows (search, vec_id, score, rank): the first ``count`` matches of each search, numbered by position."""
    found = described.mapInArrow(match_tiles(searches, same_label, count), MATCHES)
    first = Window.partitionBy("search").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= count)


def described_vectors(vectors: DataFrame) -> DataFrame:
    """Add ``angles`` to rows (vec_id, label, vector, is_anchor), stored so that vectors in similar directions are neighbours.

    Vectors are scaled to whole numbers; those that take no part are left out, and shorter ones end in zeros.
    """
    unusable = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    scaled = F.transform("vector", lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    norm = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    whole = stored(
        vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & ~unusable)
        .withColumn("vector", scaled)
        .where(norm < MAX_NORM**2),
        "whole_vectors",
    )
    width = whole.agg(F.max(F.size("vector"))).first()[0] or 1
    padded = whole.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector"))))
    sample = padded.orderBy(F.xxhash64("vec_id"), "vec_id").limit(REFERENCE_SAMPLE).select("vector").collect()
    directions = spread_directions(np.array([r["vector"] for r in sample]).reshape(len(sample), width), N_REFERENCES)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            angles = angles_to(matrix(batch.column("vector")), directions)
            lists = pa.ListArray.from_arrays(np.arange(len(batch) + 1, dtype=np.int32) * angles.shape[1], angles.ravel())
            nearest = pa.array(angles.argmin(axis=1).astype(np.int32))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists, nearest], [*batch.schema.names, "angles", "nearest"])

    types = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in padded.schema)
    by_angle = ["nearest", F.get("angles", "nearest"), "vec_id"]
    measured = padded.mapInArrow(measure, f"{types}, angles array<double>, nearest int")
    return stored(measured.repartitionByRange(*by_angle).sortWithinPartitions(*by_angle).drop("nearest"), "vector_angles")


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    n_positives: int = N_POSITIVES,
    n_negatives: int = N_NEGATIVES,
    score_percent: tuple[int, int] = SCORE_PERCENT,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Rows (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    A score is the inner product of two vectors whose components are scaled by
    256 and rounded down. An anchor's positives are the ``n_positives`` other
    vectors of its label with the highest scores; for each, the negatives are the
    ``n_negatives`` vectors of other labels with the highest scores that lie
    between the two percentages of the positive's. Ties go to the smaller id.

    Ids are whole numbers. Vectors with a null id, label or component, with a
    component that is not finite, or longer than 2 ** 31 after scaling take no
    part; a shorter vector ends in zeros. Rows with the anchor's id are never its
    matches; otherwise repeated rows each count. An anchor without matches has no
    row, and an empty table gives an empty result. Only the three named columns
    and those of ``is_anchor`` are read.
    """
    spark = vectors.sparkSession
    described = described_vectors(
        vectors.select(
            F.col(id_col).cast("bigint").alias("vec_id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"),
            is_anchor.alias("is_anchor"),
        )
    )
    rows = described.select("vec_id", "label", "vector", "angles")
    anchors = described.where("is_anchor")
    n_blocks = anchors.count() // ANCHOR_BLOCK + 1
    low, high = score_percent
    out = fresh_dir(spark, "scratch", "hard_negatives")
    for block in range(n_blocks):
        chosen = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)) == block).select(*rows.columns).toArrow().combine_chunks()
        ids, labels = (chosen.column(i).to_numpy() for i in (0, 1))
        vectors_, angles = (matrix(chosen.column(i).combine_chunks()) if len(chosen) else np.empty((0, 1)) for i in (2, 3))
        lowest = np.full(len(ids), NO_MATCH)
        searches = Searches(ids, labels, vectors_, angles, lowest, -lowest)
        positives = best_matches(rows, searches, True, n_positives).toArrow()
        anchor, positive_id, score = (positives.column(i).to_numpy() for i in range(3))
        within = Searches(*[c[anchor] for c in (ids, labels, vectors_, angles)], -(-low * score // 100), high * score // 100)
        pairs = spark.createDataFrame(
            pa.table({"search": np.arange(len(anchor)), "anchor_id": ids[anchor], "positive_id": positive_id, "positive_score": score})
        )
        negatives = best_matches(rows, within, False, n_negatives)
        # The pairs of one block are few by its size.
        negatives.join(F.broadcast(pairs), "search").select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        ).write.mode("append").parquet(out)
    return spark.read.parquet(out)
