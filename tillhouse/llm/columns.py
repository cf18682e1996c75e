"""Column helpers and small table steps shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.session import fresh_dir

# The ASCII white space that separates words: space, tab, line breaks.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and use it, possibly often, in ``body``.

    An expression that a higher-order function refers to would otherwise be
    evaluated again for every array element.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """The words of a text, split at ASCII white space; none for null or blank text."""
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, r"[\x20\x09-\x0D]+")).otherwise(
        F.array().cast("array<string>")
    )


def id_fold(id_col: str, folds: int) -> Column:
    """A stable fold number for a row: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string")) % folds


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a frame to a new folder all executors reach and read it back.

    Cuts the lineage: what follows neither repeats the work nor depends on
    the executors that did it.
    """
    path = fresh_dir(df.sparkSession, "scratch", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bounded_sample(rows: DataFrame, id_col: str, max_rows: int) -> DataFrame:
    """About ``max_rows`` rows, chosen by a hash of their id; all rows if there are fewer."""
    share = min(1.0, max_rows / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64(F.col(id_col), F.lit("sample")), F.lit(1 << 20)) < int(share * (1 << 20)))


def labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Rows (doc_id, text, label) of a bounded sample of the labelled documents.

    The sample of ids is small by its bound, so it is sent to every task and
    the texts stay where they are.
    """
    known = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("int").alias("label")).where(
        F.col("doc_id").isNotNull() & F.col("label").isNotNull()
    )
    chosen = bounded_sample(known, "doc_id", max_rows).dropDuplicates(["doc_id"])
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "doc_id")


# A key's rows are shared out over this many tasks when they are numbered.
NUMBERING_SHARES = 256


def numbered_within(rows: DataFrame, key: str, order: list[str], name: str) -> DataFrame:
    """Add column ``name``: each row's number within its key, from 0 without gaps.

    A key may hold a large share of all rows, so each is shared out by a hash
    of the ``order`` columns, and the shares are numbered apart, each from
    where the one before ends.
    """
    shared = rows.withColumn("share_", F.pmod(F.xxhash64(*order), F.lit(NUMBERING_SHARES)))
    before = Window.partitionBy(key).orderBy("share_").rowsBetween(Window.unboundedPreceding, -1)
    ends = shared.groupBy(key, "share_").agg(F.count(F.lit(1)).alias("n_"))
    starts = ends.select(key, "share_", F.coalesce(F.sum("n_").over(before), F.lit(0)).alias("before_"))
    rank = F.row_number().over(Window.partitionBy(key, "share_").orderBy(*order))
    return (
        shared.withColumn("rank_", rank)
        .join(starts, [key, "share_"])
        .select(*rows.columns, (F.col("before_") + F.col("rank_") - 1).alias(name))
    )
