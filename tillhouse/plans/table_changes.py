"""Rows that differ between two stored versions of a table, reading only the parts that do.

A version is stored in folders, one for each range of keys, with a digest of
every range: how many rows it holds and what their hashes add up to. Ranges
with equal digests hold the same rows, in whatever order, and stay unread. As
new rows mostly have new keys and old ones rarely change, few ranges differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.sources.layers import store_table

RANGE = "key_range"
# Keys in one folder. A folder should hold some hundred megabytes.
RANGE_KEYS = 1_000_000
DIGEST = ["n", "sum_1", "sum_2"]


def store_version(table: DataFrame, path: str, key: str, range_keys: int = RANGE_KEYS) -> str:
    """Store ``table`` as the newest version at ``path`` with its digests; returns its folder.

    ``key`` is a column of whole numbers, also as text. Rows without one share a range.
    """
    spark = table.sparkSession
    number = F.coalesce(F.floor(F.col(key).try_cast("decimal(38,0)") / range_keys).try_cast("bigint"), F.lit(-1))
    folder = store_table(table.withColumn(RANGE, number).repartitionByRange(RANGE, F.xxhash64(*table.columns)), path, [RANGE])
    # Hashes skip nulls, so which values are null is hashed as well.
    values = [*table.columns, *[F.col(c).isNull() for c in table.columns]]
    sums = [F.sum(F.xxhash64(F.lit(i), *values).cast("decimal(38,0)")).alias(f"sum_{i}") for i in (1, 2)]
    stored = spark.read.parquet(folder)
    stored.groupBy(RANGE).agg(F.count(F.lit(1)).alias("n"), *sums).write.parquet(f"{folder}/_digests")
    return folder


def changed_ranges(spark: SparkSession, before: str, after: str) -> list[int]:
    """The key ranges whose rows differ between two stored versions, by their digests alone."""
    old, new = (spark.read.parquet(f"{folder}/_digests") for folder in (before, after))
    same = old.join(new, [RANGE, *DIGEST]).select(RANGE)
    every = old.select(RANGE).unionByName(new.select(RANGE)).distinct()
    # One number per folder of the stored table.
    return sorted(row[RANGE] for row in every.join(same, RANGE, "left_anti").collect())


def table_changes(spark: SparkSession, before: str, after: str) -> DataFrame:
    """Each distinct row that two stored versions don't hold equally often, with ``rows_before`` and ``rows_after``.

    Both versions have the same columns. Nulls are equal to each other, and text
    compares exactly.
    """
    ranges = changed_ranges(spark, before, after)
    rows = [spark.read.parquet(folder).where(F.col(RANGE).isin(ranges)).drop(RANGE) for folder in (before, after)]
    columns = rows[0].columns
    counted = [
        frame.select(*columns, F.lit(int(i == 0)).alias("rows_before"), F.lit(int(i == 1)).alias("rows_after")) for i, frame in enumerate(rows)
    ]
    return (
        counted[0].unionByName(counted[1])
        .groupBy(*columns)
        .agg(F.sum("rows_before").alias("rows_before"), F.sum("rows_after").alias("rows_after"))
        .where(F.col("rows_before") != F.col("rows_after"))
    )


TABLE_CHANGES_SQL = """
SELECT customer_id, first_name, last_name, email, phone, city, registration_date, loyalty_tier, sum(b), sum(a)
FROM (SELECT *, 1 AS b, 0 AS a FROM customers UNION ALL BY NAME SELECT *, 0 AS b, 1 AS a FROM customers_later)
GROUP BY ALL HAVING sum(b) <> sum(a)"""

REFERENCE_SQL = {"table_changes": TABLE_CHANGES_SQL}
