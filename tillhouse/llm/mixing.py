"""Mixing sources of text in given proportions, by weighted sampling without replacement.

Each source has a target in words. Whole passes over the source, its epochs,
come first: every document is taken as often as the target allows. What is
left of the target is filled by Efraimidis-Spirakis sampling: a document gets
the key -ln(u) / w, with u a random number made from its id and w its quality
weight, and the documents with the smallest keys are taken, so that good ones
are likelier to be. The last of them is taken in part, to meet the target to
the word.

A source may hold any share of all documents, so it is never sorted as a
whole. Keys are counted in narrow ranges; only the range in which a source
reaches its target is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.columns import WHITE_SPACE, stored, words

# A range of keys spans a factor of 2 ** (1 / RANGES). It then holds at most about 0.26 / RANGES of a
# source's documents, whatever their weights. Large tables get more ranges, one per so many documents.
MIN_RANGES = 64
ROWS_PER_RANGE = 1_000_000
# The lowest quality weight, so that every document has a chance.
MIN_WEIGHT = 0.05


def text_quality(text: Column) -> Column:
    """A weight from ``MIN_WEIGHT`` to 1: the share of letters in a text times its share of distinct lines."""
    text = F.coalesce(text, F.lit(""))
    shown = F.translate(text, WHITE_SPACE, "")
    letters = F.length(F.regexp_replace(shown, r"[^\p{L}\p{M}]+", ""))
    lines = F.split(text, "\n")
    share = letters / F.greatest(F.length(shown), F.lit(1)) * F.size(F.array_distinct(lines)) / F.size(lines)
    return F.greatest(share, F.lit(MIN_WEIGHT))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], total_share: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to rows (source, source_size), of which there is one per source.

    Sources by code point, null last, get the ``weights`` in turn and share
    ``total_share`` times all words by them. A target ends at ``max_epochs``
    times its source; what a source can't take goes to the others by weight.

    In the end every source below its limit has the same target per weight. It
    is found by giving the sources their limits in the order in which they reach
    them, until the next one's limit is out of reach.
    """
    every = Window.orderBy(F.col("source").asc_nulls_last())
    in_turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(every) - 1) % len(weights) + 1)
    limited = sizes.withColumn("weight", in_turn).withColumn("limit", F.col("source_size") * max_epochs)
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    per_weight = (F.sum("source_size").over(everything) * total_share - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum(
        "weight"
    ).over(rest)
    shared = limited.withColumn("level", per_weight).withColumn("full", F.col("limit") <= F.col("level") * F.col("weight"))
    # The first source that doesn't reach its limit sets the level of all that follow; theirs would be lower.
    level = F.max(F.when(~F.col("full"), F.col("level"))).over(everything)
    target = F.when(F.col("full"), F.col("limit")).otherwise(F.least("limit", level * F.col("weight")))
    return shared.select("source", "source_size", target.alias("target"))


def sampled(rows: DataFrame) -> DataFrame:
    """Add ``extra``: how many words each row gives to the fractional part of its source's target.

    ``rows`` holds source, size, key, source_size and budget; columns (key,
    doc_id, text_hash) order the rows of a source.
    """
    ranges = max(MIN_RANGES, rows.count() // ROWS_PER_RANGE)
    ranged = rows.withColumn("range_", F.floor(F.log2(F.col("key")) * ranges))
    in_order = Window.partitionBy("source").orderBy("range_").rowsBetween(Window.unboundedPreceding, -1)
    counted = (
        ranged.groupBy("source", "range_").agg(F.sum("size").alias("range_size"))
        .withColumn("before_", F.coalesce(F.sum("range_size").over(in_order), F.lit(0)))
        .select(F.col("source").alias("s_"), F.col("range_").alias("r_"), "before_", "range_size")
    )
    placed = ranged.join(counted, F.col("source").eqNullSafe(F.col("s_")) & (F.col("range_") == F.col("r_")))
    room = F.col("budget") - F.col("before_")
    decided = (room <= 0) | (room >= F.col("range_size"))
    whole = placed.where(decided).withColumn("extra", F.when(room > 0, F.col("size")).otherwise(F.lit(0)))
    earlier = Window.partitionBy("source").orderBy("key", "doc_id", "text_hash").rowsBetween(Window.unboundedPreceding, -1)
    left = room - F.coalesce(F.sum("size").over(earlier), F.lit(0))
    last = placed.where(~decided).withColumn("extra", F.greatest(F.lit(0), F.least(F.col("size"), left)))
    return whole.unionByName(last).select(*rows.columns, F.col("extra").cast("bigint").alias("extra"))


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (1.0,),
    total_share: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """One row per input row: its size, its source's size and target, and how many of its words the mix takes.

    Sizes are in words. ``epochs`` says how often the mix takes the whole
    document; ``taken`` adds to these the words of the last, partial pass, which
    are those at its beginning. ``total_share`` is at most ``max_epochs``.

    The same table and seed always give the same mix, in whatever order rows
    come. A null or blank text has size 0 and gives nothing. A null source is a
    source like any other. Equal rows have equal keys and are taken one after
    the other; a null id comes first among equal keys. An empty table gives an
    empty result. Only the three named columns are read.
    """
    if total_share > max_epochs:
        raise ValueError(f"no mix of {total_share} times all words takes each source at most {max_epochs} times")
    text = F.col(text_col)
    # 53 random bits, never 0.
    random = (F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.lit(seed)), 11) + 0.5) / float(1 << 53)
    rows = stored(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.col(source_col).alias("source"),
            F.size(words(text)).cast("bigint").alias("size"),
            (-F.log(random) / text_quality(text)).alias("key"),
            F.xxhash64(text).alias("text_hash"),
        ),
        "document_sizes",
    )
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(sizes, weights, total_share, max_epochs), "source_targets")
    named = targets.withColumnRenamed("source", "target_source")
    known = rows.join(named, F.col("source").eqNullSafe(F.col("target_source"))).drop("target_source")
    # A target a hair below a whole number of epochs, by rounding, still counts as that number.
    epochs = F.floor((F.col("target") + 1e-6) / F.greatest("source_size", F.lit(1)))
    budget = F.greatest(F.lit(0), F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("bigint"))
    mixed = sampled(known.withColumn("epochs", epochs).withColumn("budget", budget))
    return mixed.select(
        "doc_id", "size", "source_size", "target",
        (F.col("epochs") * F.col("size") + F.col("extra")).alias("taken"), "source", "epochs",
    )
