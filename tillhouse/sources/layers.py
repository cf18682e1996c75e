"""Stored layers: the raw layer and the warehouse, as Parquet folders.

A *lake* folder holds one folder per namespace (``raw`` for cleaned source
tables, ``dw`` for the warehouse) and one folder per table inside it. Every
write makes a new version of the whole table in a folder of its own. Spark
marks a finished write with a ``_SUCCESS`` file, and readers take the newest
version that has one: a write cut short by a failure leaves the table as it
was, and running queries keep the files they read. Old versions stay until
someone deletes them; only erasing customers removes those it has replaced.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.calendar import as_date, month_start
from tillhouse.session import child_names, path_exists, remove_folder, rename_folder, shared_dir

RAW = "raw"
WAREHOUSE = "dw"
STAR = "star"
STREAMS = "streams"

# Start of the name of each version's folder; a running number follows.
VERSION = "version-"

# Version folders written by this process. No others may be removed.
_written: set[str] = set()

# Money columns a raw table stores as decimals, whatever table they come from.
MONEY_COLUMNS = (
    "unit_price", "cost_price", "total_amount", "discount_amount", "tax_amount",
    "net_amount", "line_total", "discount_value", "min_purchase_amount",
    "max_discount_amount", "discount_applied", "refund_amount",
)
DATE_COLUMNS = (
    "registration_date", "transaction_date", "valid_from", "valid_to",
    "redemption_date", "return_date",
)
COUNT_COLUMNS = ("quantity", "stock_quantity", "return_quantity")


def default_lake(spark: SparkSession, source_dir: str) -> str:
    """A lake folder for one source folder, under the session's shared folder."""
    digest = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return shared_dir(spark, "lake", digest)


def table_location(lake_dir: str, namespace: str, name: str) -> str:
    return f"{lake_dir.rstrip('/')}/{namespace}/{name}"


def version_names(spark: SparkSession, path: str) -> list[str]:
    """Version folders of a table, oldest first, finished or not."""
    return sorted(n for n in child_names(spark, path) if n.startswith(VERSION))


def new_name() -> str:
    """A folder name that no other write uses."""
    return uuid.uuid4().hex[:12]


def store_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the newest version of the table at ``path``; returns its folder.

    ``df`` may read the table it replaces.
    """
    names = version_names(df.sparkSession, path)
    number = int(names[-1].split("-")[1]) + 1 if names else 1
    folder = f"{path.rstrip('/')}/{VERSION}{number:08d}-{new_name()}"
    writer = df.write.mode("error")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    _written.add(folder)
    writer.parquet(folder)
    return folder


def store_once(df: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` to ``folder`` unless an earlier attempt has finished doing so.

    Rows are written under a name that readers of the parent folder skip, and
    the folder gets its own name when it is whole.
    """
    if path_exists(df.sparkSession, folder):
        return
    parent = folder.rstrip("/").rpartition("/")[0]
    unfinished = f"{parent}/_{new_name()}"
    df.write.partitionBy(*partition_by).parquet(unfinished)
    rename_folder(df.sparkSession, unfinished, folder)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> int:
    """Replace the table at ``path`` with ``df``; returns the rows written.

    Rows are counted from the written files, whose Parquet footers carry the
    row counts, so the count reads no data pages.
    """
    return df.sparkSession.read.parquet(store_table(df, path, partition_by)).count()


def newest_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest finished version of a table, or None."""
    for name in reversed(version_names(spark, path)):
        folder = f"{path.rstrip('/')}/{name}"
        if path_exists(spark, f"{folder}/_SUCCESS"):
            return folder
    return None


def remove_replaced_versions(spark: SparkSession, path: str) -> list[str]:
    """Delete a table's versions before the newest finished one, if this process wrote them; returns the others."""
    newest, left = newest_version(spark, path), []
    for name in version_names(spark, path):
        folder = f"{path.rstrip('/')}/{name}"
        if folder == newest:
            continue
        if folder in _written:
            remove_folder(spark, folder)
        else:
            left.append(folder)
    return left


def is_complete(spark: SparkSession, path: str) -> bool:
    return newest_version(spark, path) is not None


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    folder = newest_version(spark, path)
    if folder is None:
        raise FileNotFoundError(f"no complete table at {path} (missing or cut short)")
    return spark.read.parquet(folder)


def read_layer(spark: SparkSession, lake_dir: str, layer: str, name: str) -> DataFrame:
    """One stored table of the raw or warehouse layer, exactly as last written."""
    return read_stored(spark, table_location(lake_dir, layer, name))


def ensure_namespace(spark: SparkSession, lake_dir: str, namespace: str) -> str:
    """Create the namespace folder if absent; returns its path."""
    path = f"{lake_dir.rstrip('/')}/{namespace}"
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        fs.mkdirs(hpath)
    return path


def load_raw(
    spark: SparkSession, cleaned: dict[str, DataFrame], lake_dir: str
) -> DataFrame:
    """Replace each raw-layer table with its cleaned rows; confirm sent against stored.

    One row per table: rows sent (counted from the cleaned table), rows
    stored (read back after the write), and whether they match.
    """
    ensure_namespace(spark, lake_dir, RAW)
    rows = []
    for name, df in cleaned.items():
        path = table_location(lake_dir, RAW, name)
        sent = df.count()
        write_table(df, path)
        stored = read_stored(spark, path).count()
        rows.append((name, sent, stored, sent == stored))
    return spark.createDataFrame(
        rows, "table_name string, rows_sent bigint, rows_stored bigint, matched boolean"
    )


def write_raw(spark: SparkSession, cleaned: dict[str, DataFrame], lake_dir: str) -> None:
    """Replace each raw-layer table with its cleaned rows, without the audit."""
    ensure_namespace(spark, lake_dir, RAW)
    for name, df in cleaned.items():
        store_table(df, table_location(lake_dir, RAW, name))


def load_audit(spark: SparkSession, cleaned: dict[str, DataFrame], lake_dir: str) -> DataFrame:
    """Compare each cleaned table's rows with the rows stored in the raw layer."""
    rows = []
    for name, df in cleaned.items():
        sent = df.count()
        path = table_location(lake_dir, RAW, name)
        stored = read_stored(spark, path).count() if is_complete(spark, path) else 0
        rows.append((name, sent, stored, sent == stored))
    return spark.createDataFrame(
        rows, "table_name string, rows_sent bigint, rows_stored bigint, matched boolean"
    )


# ------------------------------------------------------------ raw schema


def storage_type(column: str) -> str:
    """The storage type of a raw column, from its name alone (first rule wins)."""
    if column.endswith("_id"):
        return "string"
    if column in DATE_COLUMNS:
        return "date"
    if column == "is_active":
        return "boolean"
    if column in COUNT_COLUMNS:
        return "bigint"
    if column in MONEY_COLUMNS:
        return "decimal(14,2)"
    return "string"


def conform_raw_schema(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table and column: its storage type by name; always nullable."""
    rows = [
        (name, column, storage_type(column), True)
        for name, df in tables.items()
        for column in df.columns
    ]
    return spark.createDataFrame(
        rows, "table_name string, column_name string, spark_type string, nullable boolean"
    )


# ------------------------------------------------------------ partitioned facts

FACT_DATE_COLUMNS = {
    "fact_sales": "transaction_date",
    "fact_sales_item": "transaction_date",
    "fact_returns": "return_date",
}
FACT_KEYS = {
    "fact_sales": "transaction_id",
    "fact_sales_item": "item_id",
    "fact_returns": "return_id",
}


def lay_out_by_month(df: DataFrame, date_col: str, key_col: str | None = None) -> DataFrame:
    """Rows with the first day of their month as ``month``, dealt to tasks by ranges of (month, date, key).

    Every task gets a contiguous slice of one or two months, so each writes
    few files and no task receives a whole month.
    """
    order = ["month", date_col] + ([key_col] if key_col else [])
    return df.withColumn("month", month_start(date_col)).repartitionByRange(*order).sortWithinPartitions(*order)


def write_partitioned(df: DataFrame, path: str, date_col: str, key_col: str | None = None) -> int:
    """Write a fact partitioned by the first day of the month of ``date_col``; null dates get a partition of their own."""
    return write_table(lay_out_by_month(df, date_col, key_col), path, partition_by=["month"])


def read_partitioned_range(
    spark: SparkSession, path: str, date_col: str, start: str | dt.date, end: str | dt.date
) -> DataFrame:
    """Read a month-partitioned fact for a date range; other months' folders are skipped."""
    start, end = as_date(start), as_date(end)
    df = read_stored(spark, path)
    return df.where(
        F.col("month").between(F.lit(start.replace(day=1)), F.lit(end.replace(day=1)))
        & F.col(date_col).between(F.lit(start), F.lit(end))
    )


def partition_counts(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    return (
        read_stored(spark, path)
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(table_name).alias("table_name"), "month", "row_count")
    )


# ------------------------------------------------------------ clustered tables

CLUSTER_COLUMNS = {
    "dim_customer": ("loyalty_tier", "city"),
    "dim_product": ("category_id", "product_id"),
    "fact_sales": ("store_id", "customer_id", "payment_method"),
    "fact_sales_item": ("product_id",),
    "fact_returns": ("product_id", "refund_status"),
}
# Ends the sort order, so that a popular value is spread over several tasks.
CLUSTER_KEYS = {"dim_customer": "customer_id", "dim_product": "product_id", **FACT_KEYS}


def write_clustered(df: DataFrame, path: str, cluster_cols: tuple[str, ...], key_col: str) -> int:
    """Write rows sorted by their clustering columns so readers can skip files and row groups.

    Rows are dealt to tasks by ranges of (clustering columns, key), so each
    file holds a range of its own.
    """
    order = [*cluster_cols, *([key_col] if key_col not in cluster_cols else [])]
    return write_table(df.repartitionByRange(*order).sortWithinPartitions(*order), path)
