"""Finding single receipts in a large stored fact by reading few of its files.

Receipts are stored in batches, each sorted by id. Beside each batch lies an
index: the lowest and highest id of every file and a Bloom filter of its ids,
which never misses an id and wrongly names a file for about one id in fifty.
A search joins the wanted ids with the index and opens only the files named.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.session import child_names, path_exists
from tillhouse.sources.layers import new_name

FILE_ROWS = 1_000_000
# Each id sets this many bits in a filter that has ten bits for each row of a full file.
BITS_PER_ID = 3
FILTER_WORDS = 10 * FILE_ROWS // 64


def id_number(name: str = "transaction_id") -> Column:
    """An id as a number, so that spellings like '007' and '7' are equal."""
    return F.col(name).try_cast("decimal(38,0)")


def filter_places(number: Column) -> Column:
    """The bits (word, bit) that stand for an id in a filter."""
    hashes = [F.xxhash64(number, F.lit(i)) for i in range(BITS_PER_ID)]
    return F.array(*[
        F.struct(F.pmod(h, F.lit(FILTER_WORDS)).alias("word"), F.shiftrightunsigned(h, 58).cast("int").alias("bit"), F.lit(i).alias("nth"))
        for i, h in enumerate(hashes)
    ])


def add_receipts(fact_sales: DataFrame, path: str) -> str:
    """Store a batch of receipts and its index below ``path``; returns the batch's name.

    A batch counts once its index is complete, so a write that fails adds nothing.
    """
    name, spark = new_name(), fact_sales.sparkSession
    rows = f"{path.rstrip('/')}/rows/{name}"
    (
        fact_sales.repartitionByRange(id_number(), F.xxhash64(*fact_sales.columns))
        .sortWithinPartitions(id_number())
        .write.option("maxRecordsPerFile", FILE_ROWS).parquet(rows)
    )
    ids = spark.read.parquet(rows).select(F.col("_metadata.file_path").alias("file"), id_number().alias("number")).where("number IS NOT NULL")
    ranges = ids.groupBy("file").agg(F.min("number").alias("lowest"), F.max("number").alias("highest"))
    bits = (
        ids.select("file", F.inline(filter_places(F.col("number"))))
        .groupBy("file", "word")
        .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("bit"))).alias("bits"))
    )
    bits.join(ranges, "file").write.parquet(f"{path.rstrip('/')}/index/{name}")
    return name


def finished_batches(spark: SparkSession, path: str) -> list[str]:
    folder = f"{path.rstrip('/')}/index"
    return [name for name in child_names(spark, folder) if path_exists(spark, f"{folder}/{name}/_SUCCESS")]


def candidate_files(wanted: DataFrame, path: str) -> list[str]:
    """The stored files that may hold one of the ids in column ``number``."""
    spark = wanted.sparkSession
    batches = finished_batches(spark, path)
    if not batches:
        return []
    index = spark.read.parquet(*[f"{path.rstrip('/')}/index/{name}" for name in batches])
    found = (
        wanted.select("number", F.inline(filter_places(F.col("number"))))
        .join(index, "word")
        .where((F.getbit("bits", F.col("bit")) == 1) & F.col("number").between(F.col("lowest"), F.col("highest")))
        .groupBy("number", "file")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") == BITS_PER_ID)
    )
    return sorted(row["file"] for row in found.select("file").distinct().collect())


def find_receipts(ids: DataFrame, path: str) -> DataFrame:
    """All stored receipts whose ``transaction_id`` is among those of ``ids``, with every column as stored.

    Ids compare as numbers. An id that is not stored gives no row, one that is
    asked for several times gives its receipts once.
    """
    spark = ids.sparkSession
    wanted = ids.select(id_number().alias("number")).where("number IS NOT NULL").distinct()
    batches = finished_batches(spark, path)
    if not batches:
        raise FileNotFoundError(f"no stored receipts at {path}")
    schema = spark.read.parquet(f"{path.rstrip('/')}/rows/{batches[0]}").schema
    files = candidate_files(wanted, path)
    if not files:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*files).join(wanted, id_number() == F.col("number"), "left_semi")
