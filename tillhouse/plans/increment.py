"""Bringing the warehouse facts up to date from batches of newly extracted rows.

The facts are kept by month, beside all sales lines extracted so far, so that
a line whose receipt is still missing joins the facts once it arrives. A small
table, the *contents*, lists the folders that hold each table. A batch becomes
visible when a new version of that list is stored: all facts change together,
and after a failure the same batch can be applied again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.calendar import month_start
from tillhouse.operators import warehouse
from tillhouse.sources import layers

LINES = "sales_items"
CONTENTS_SCHEMA = "table_name string, month date, folder string, row_count bigint"
# Spark's name for the partition of rows without a value.
NO_MONTH = "__HIVE_DEFAULT_PARTITION__"


def contents(spark: SparkSession, root: str) -> list[Row]:
    """The folders of the newest state: one per fact and month, and one per batch of lines."""
    path = f"{root}/contents"
    return layers.read_stored(spark, path).collect() if layers.is_complete(spark, path) else []


def read_folders(root: str, held: list[Row], like: DataFrame) -> DataFrame:
    """The rows in the given folders, with the columns of ``like``."""
    if not held:
        return like.where(F.lit(False))
    return like.sparkSession.read.schema(like.schema).parquet(*[f"{root}/{row.folder}" for row in held])


def unseen(batch: DataFrame, held: DataFrame, key: str) -> DataFrame:
    """Rows of ``batch`` beyond the equal ones in ``held``; repeats within a batch are kept.

    Only stored rows with a key of the batch are compared.
    """
    keys = batch.select(F.col(key).alias("_key")).distinct()
    return batch.exceptAll(held.join(keys, held[key].eqNullSafe(keys["_key"]), "left_semi"))


def apply_batch(
    spark: SparkSession, root: str, sales_transactions: DataFrame, sales_items: DataFrame, sales_returns: DataFrame
) -> DataFrame:
    """Add a batch of cleaned receipts, lines and returns to the facts under ``root``.

    Only months that gain rows are rewritten. A row equal to a stored one is
    the same row extracted again, so a repeated batch changes nothing. Returns
    one row per fact and month: its rows now and how many of them are new.
    """
    before = contents(spark, root)
    run = f"data/{layers.new_name()}"

    def held(name: str, like: DataFrame) -> DataFrame:
        return read_folders(root, [row for row in before if row.table_name == name], like)

    def staged(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{run}/new/{name}")
        return spark.read.schema(df.schema).parquet(f"{root}/{run}/new/{name}")

    receipts, returns = warehouse.fact_sales(sales_transactions), warehouse.fact_returns(sales_returns)
    old_receipts, old_lines = held("fact_sales", receipts), held(LINES, sales_items)
    known = {row.table_name for row in before}

    def added(batch: DataFrame, old: DataFrame, name: str, key: str) -> DataFrame:
        """The new rows, stored; the first batch has nothing to be compared with."""
        return staged(unseen(batch, old, key) if name in known else batch, name)

    new_receipts = added(receipts, old_receipts, "fact_sales", "transaction_id")
    new_lines = added(sales_items, old_lines, LINES, "item_id")
    new = {
        "fact_sales": new_receipts,
        "fact_sales_item": staged(
            warehouse.fact_sales_item(old_lines, new_receipts).unionByName(
                warehouse.fact_sales_item(new_lines, old_receipts.unionByName(new_receipts))
            ),
            "fact_sales_item",
        ),
        "fact_returns": added(returns, held("fact_returns", returns), "fact_returns", "return_id"),
    }
    after = {(row.table_name, row.month, row.folder): row for row in before}
    for name, rows in new.items():
        date = layers.FACT_DATE_COLUMNS[name]
        months = {row[0] for row in rows.select(month_start(date)).distinct().collect()}
        touched = [row for row in before if row.table_name == name and row.month in months]
        for row in touched:
            del after[row.table_name, row.month, row.folder]
        for row in write_months(read_folders(root, touched, rows).unionByName(rows), root, f"{run}/{name}", name) if months else []:
            after[name, row.month, row.folder] = row
    line_count = new_lines.count()
    if line_count:
        folder = f"{run}/new/{LINES}"
        after[LINES, None, folder] = Row(table_name=LINES, month=None, folder=folder, row_count=line_count)
    if set(after.values()) != set(before):
        layers.store_table(spark.createDataFrame(list(after.values()), CONTENTS_SCHEMA).coalesce(1), f"{root}/contents")
    return month_changes(spark, before, list(after.values()))


def write_months(df: DataFrame, root: str, folder: str, name: str) -> list[Row]:
    """Write a fact's rows in one folder per month; returns their contents rows."""
    layers.lay_out_by_month(df, layers.FACT_DATE_COLUMNS[name], layers.FACT_KEYS[name]).write.partitionBy("month").parquet(
        f"{root}/{folder}"
    )
    counts = df.sparkSession.read.parquet(f"{root}/{folder}").groupBy(F.col("month").cast("date").alias("month")).count()
    return [
        Row(table_name=name, month=row.month, folder=f"{folder}/month={row.month or NO_MONTH}", row_count=row["count"])
        for row in counts.collect()
    ]


def month_changes(spark: SparkSession, before: list[Row], after: list[Row]) -> DataFrame:
    old = {(row.table_name, row.month): row.row_count for row in before}
    rows = [
        (row.table_name, row.month, row.row_count, row.row_count - old.get((row.table_name, row.month), 0))
        for row in after
        if row.table_name != LINES
    ]
    return spark.createDataFrame(rows, "table_name string, month date, row_count bigint, rows_added bigint")


def read_fact(
    spark: SparkSession, root: str, name: str, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """A stored fact; with both dates, only the rows dated between them, read from their months alone."""
    held = [row for row in contents(spark, root) if row.table_name == name]
    if not held:
        raise FileNotFoundError(f"no {name} stored under {root}")
    if start is None or end is None:
        return spark.read.parquet(*[f"{root}/{row.folder}" for row in held])
    inside = [row for row in held if row.month and start.replace(day=1) <= row.month <= end]
    rows = spark.read.parquet(*[f"{root}/{row.folder}" for row in inside or held[:1]])
    return rows.where(F.col(layers.FACT_DATE_COLUMNS[name]).between(F.lit(start), F.lit(end)))
