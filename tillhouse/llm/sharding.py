"""Shards of equal size by a k-d tree over document metadata.

All documents start in one node. A node that is to fill several shards is
split at the weighted median of its widest metadata dimension, again and
again, until every leaf holds the target number of bytes. Documents with
similar metadata so end up in the same shard, and shards are equally large.

A split point is found exactly and without sorting: a document's position
along the dimension is one number, whose digits are fixed from the front.
Each digit costs one partial aggregate of bytes. Behind the dimension's own
value the position holds a hash of the text and then one of the id, so
copies of a text stay together unless they weigh too much for one side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.columns import numbered_within, stored

# Bits of a position, from the front: the dimension's value, the text's hash, the id's hash.
LEVEL_BITS, TEXT_BITS, ID_BITS = 12, 24, 20
DIGITS = (LEVEL_BITS, TEXT_BITS // 2, TEXT_BITS // 2, ID_BITS // 2, ID_BITS // 2)
# Copies are kept together as long as they weigh less than this share of a shard.
MAX_WHOLE_GROUP = 0.05


def _share_metadata(rows: DataFrame, n_dims: int) -> DataFrame:
    """Give all copies of a text the dimensions ``d0``, ... of the one with the smallest id, and drop ``text_key``.

    Only texts whose copies differ are joined, which are few.
    """
    dims = F.struct(*[f"d{i}" for i in range(n_dims)])
    differing = (
        rows.groupBy("text_key")
        .agg(F.min(dims).alias("least"), F.max(dims).alias("most"), F.min(F.struct("doc_id", dims.alias("dims"))).alias("first"))
        .where(~F.col("least").eqNullSafe(F.col("most")))
        .select("text_key", "first.dims")
    )
    shared = rows.join(stored(differing, "shared_metadata"), "text_key", "left")
    others = [c for c in rows.columns if c not in {"text_key", *(f"d{i}" for i in range(n_dims))}]
    return shared.select(*others, *[F.when(F.col("dims").isNull(), F.col(f"d{i}")).otherwise(F.col(f"dims.d{i}")).alias(f"d{i}") for i in range(n_dims)])


def _levels(rows: DataFrame, n_dims: int) -> DataFrame:
    """Replace dimensions ``d0``, ... by whole numbers that span ``LEVEL_BITS`` bits; nulls become 0."""
    ends = rows.agg(*[f(f"d{i}") for i in range(n_dims) for f in (F.min, F.max)]).first()
    top = (1 << LEVEL_BITS) - 1

    def level(i: int) -> Column:
        low, high = ends[2 * i], ends[2 * i + 1]
        if low is None or high == low:
            return F.lit(0).cast("bigint")
        return F.coalesce(F.floor((F.col(f"d{i}") - low) / (high - low) * top), F.lit(0)).cast("bigint")

    return rows.select(*[c for c in rows.columns if c not in {f"d{i}" for i in range(n_dims)}], *[level(i).alias(f"d{i}") for i in range(n_dims)])


def _split_points(rows: DataFrame, group_limit: float) -> DataFrame:
    """For each node, the ``point`` below which positions go left.

    ``rows`` hold (node, position, size, shards). The left side takes the
    bytes for half the node's shards, rounded down.
    """
    shift = sum(DIGITS)
    total = rows.groupBy("node", "shards").agg(F.sum("size").alias("total"))
    now = total.select(
        F.col("node").alias("at_node"),
        F.lit(0).cast("bigint").alias("prefix"),
        (F.col("total") * F.floor(F.col("shards") / 2) / F.col("shards")).alias("wanted"),
        F.lit(None).cast("bigint").alias("point"),
    )
    for n, bits in enumerate(DIGITS):
        shift -= bits
        open_ = rows.join(now.where("point IS NULL"), F.col("node") == F.col("at_node")).where(
            F.shiftright("position", shift + bits) == F.col("prefix")
        )
        so_far = Window.partitionBy("at_node").orderBy("digits")
        bins = (
            open_.groupBy("at_node", "wanted", F.shiftright("position", shift).alias("digits"))
            .agg(F.sum("size").alias("weight"))
            .withColumn("upto", F.sum("weight").over(so_far))
            .withColumn("crossing", F.row_number().over(Window.partitionBy("at_node", F.col("upto") >= F.col("wanted")).orderBy("digits")))
            .where((F.col("upto") >= F.col("wanted")) & (F.col("crossing") == 1))
        )
        left_out = F.col("wanted") - (F.col("upto") - F.col("weight"))
        # A light bin goes whole to the side that needs it more; only behind the
        # text's last digit can it be a group of copies.
        whole = (F.col("weight") <= group_limit) if n >= 2 else F.lit(False)
        if n == len(DIGITS) - 1:
            whole = F.lit(True)
        after = (left_out * 2 >= F.col("weight")).cast("int")
        step = bins.select(
            "at_node",
            F.col("digits").alias("prefix"),
            left_out.alias("wanted"),
            F.when(whole, F.call_function("shiftleft", F.col("digits") + after, F.lit(shift))).alias("point"),
        )
        now = stored(now.where("point IS NOT NULL").unionByName(step), f"split_{n}")
    return now.select(F.col("at_node").alias("node"), "point")


def assign_shards(
    docs: DataFrame,
    dimensions: dict[str, Column],
    size: Column,
    n_shards: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per input row: (doc_id, size, text_crc32, shard, slot).

    ``dimensions`` are numeric columns over the documents' metadata, ``size``
    the bytes a document weighs. Shards are numbered from 0 in the order of the
    tree's leaves and slots from 0 without gaps. Copies of a text count with the
    metadata of the one with the smallest id and share a shard, unless they weigh
    over ``MAX_WHOLE_GROUP`` of it. Null metadata counts as the
    lowest value, null texts as empty, repeated rows as often as they occur. An
    empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    described = docs.select(
        F.col(id_col).alias("doc_id"),
        size.cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_key"),
        F.xxhash64(text).bitwiseAND(F.lit((1 << TEXT_BITS) - 1)).alias("text_hash"),
        *[c.cast("double").alias(f"d{i}") for i, c in enumerate(dimensions.values())],
        F.lit(0).alias("node"),
        F.lit(n_shards).alias("shards"),
    )
    n = len(dimensions)
    rows = stored(described, "document_sizes")
    total = rows.agg(F.sum("size")).first()[0] or 0
    rows = _levels(_share_metadata(rows, n), n)
    group_limit = MAX_WHOLE_GROUP * total / n_shards
    id_hash = F.xxhash64("doc_id", F.lit("id")).bitwiseAND(F.lit((1 << ID_BITS) - 1))
    most = n_shards
    while most > 1:
        extents = rows.where("shards > 1").groupBy("node").agg(*[(F.max(f"d{i}") - F.min(f"d{i}")).alias(f"e{i}") for i in range(n)])
        widest = F.greatest(*[F.struct(F.col(f"e{i}").alias("extent"), F.lit(i).alias("dim")) for i in range(n)]) if n > 1 else F.struct(F.lit(0).alias("dim"))
        chosen = stored(extents.select("node", widest["dim"].alias("dim")), "widest")
        value = F.get(F.array(*[F.col(f"d{i}") for i in range(n)]), F.col("dim"))
        position = (
            F.shiftleft(value, TEXT_BITS + ID_BITS)
            .bitwiseOR(F.shiftleft("text_hash", ID_BITS))
            .bitwiseOR(id_hash)
        )
        placed = rows.join(chosen, "node", "left").withColumn("position", position)
        points = _split_points(placed.where("shards > 1").select("node", "shards", "position", "size"), group_limit)
        half = F.floor(F.col("shards") / 2).cast("int")
        right = F.coalesce(F.col("position") >= F.col("point"), F.lit(False))
        # A node is named by its first shard.
        rows = stored(
            placed.join(points, "node", "left").select(
                *[c for c in rows.columns if c not in ("node", "shards")],
                (F.col("node") + F.when(right, half).otherwise(0)).alias("node"),
                F.when(F.col("shards") == 1, 1).when(right, F.col("shards") - half).otherwise(half).cast("int").alias("shards"),
            ),
            "tree_level",
        )
        most = most - most // 2
    leaves = rows.select("doc_id", "size", "text_crc32", F.col("node").alias("shard"))
    return numbered_within(leaves, "shard", ["doc_id", "text_crc32"], "slot")
