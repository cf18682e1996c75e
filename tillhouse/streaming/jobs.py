"""Streaming sales totals, streaming returns totals and streaming line validation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators import analytics, checks, warehouse
from tillhouse.operators.clean import clean_table
from tillhouse.session import child_names, is_folder, remove_folder
from tillhouse.sources import layers
from tillhouse.sources.tables import table_path


def read_table_stream(
    spark: SparkSession, folder: str, name: str, file_pattern: str | None = None, max_files: int | None = None
) -> DataFrame:
    """A source table as a stream of Parquet files.

    The table is the file or the folder ``<name>.parquet`` in ``folder``, as
    for batch jobs, or else the files there that match ``file_pattern``. The
    schema is taken from the files already there. ``max_files`` limits how many
    new files one micro-batch takes.
    """
    own = table_path(folder, name)
    if file_pattern is None and is_folder(spark, own):
        folder, file_pattern = own, "*.parquet"
    pattern = file_pattern or f"{name}.parquet"
    schema = spark.read.option("pathGlobFilter", pattern).parquet(folder).schema
    stream = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files:
        stream = stream.option("maxFilesPerTrigger", max_files)
    return stream.parquet(folder)


def _replace_each_batch(path: str):
    """Store every batch as the newest version of the table at ``path``.

    Of the versions that this run makes, the last two stay: one to read and one
    for readers that have just begun.
    """
    made: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        made.append(layers.store_table(batch, path))
        if len(made) > 2:
            remove_folder(batch.sparkSession, made.pop(0))

    return write


def _run(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
    return query


def stream_sales_metrics(
    receipts: DataFrame,
    output_path: str,
    checkpoint_path: str,
    start: str | dt.date,
    end: str | dt.date,
    available_now: bool = True,
    wait: bool = True,
) -> StreamingQuery:
    """Keep monthly sales totals current as receipts arrive.

    The running state is one row per month, so it is bounded by the
    calendar, not by the data. There is no watermark: a back-dated receipt,
    however late, is added to its own month. Each micro-batch stores the
    whole (small) monthly table anew, so replaying a batch after a failure
    gives the same table. Read it with ``layers.read_stored``.
    """
    cleaned = clean_table(receipts, "sales_transactions")
    monthly = analytics.monthly_sales(warehouse.fact_sales(cleaned), start, end)
    writer = (
        monthly.writeStream.outputMode("complete")
        .foreachBatch(_replace_each_batch(output_path))
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return _run(writer.start(), wait)


def stream_product_returns(
    returns: DataFrame,
    output_path: str,
    checkpoint_path: str,
    start: str | dt.date,
    end: str | dt.date,
    available_now: bool = True,
    wait: bool = True,
) -> StreamingQuery:
    """Keep per-product returned units and processed refunds current.

    The state is one row per product, a fixed-size list.
    """
    cleaned = clean_table(returns, "sales_returns")
    per_product = analytics.product_returns(warehouse.fact_returns(cleaned), start, end)
    writer = (
        per_product.writeStream.outputMode("complete")
        .foreachBatch(_replace_each_batch(output_path))
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return _run(writer.start(), wait)


def stream_validate_lines(
    lines: DataFrame,
    sales_transactions: DataFrame,
    products: DataFrame,
    output_dir: str,
    checkpoint_path: str,
    available_now: bool = True,
    wait: bool = True,
) -> StreamingQuery:
    """Validate sales lines as they arrive: load good rows, quarantine bad ones.

    Receipts and products are complete reference tables. Their distinct ids
    are stored once, when the stream starts; each micro-batch of lines is joined
    to them, tagged with the first rule a line breaks, and written to ``loaded``
    or ``quarantine`` as a table named by the batch id. A replayed batch makes a
    new version of its own table, so no row is lost or repeated.
    """
    spark = lines.sparkSession
    known = {}
    for key, table in (("transaction_id", sales_transactions), ("product_id", products)):
        path = f"{output_dir}/known/{key}"
        layers.store_table(checks.known_keys(table, key), path)
        known[key] = layers.read_stored(spark, path)
    cleaned = clean_table(lines, "sales_items")
    tagged = checks.tag_lines_by_keys(cleaned, known["transaction_id"], known["product_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        good, bad = checks.split_tagged_lines(batch)
        layers.store_table(good, f"{output_dir}/loaded/batch-{batch_id}")
        layers.store_table(bad, f"{output_dir}/quarantine/batch-{batch_id}")
        batch.unpersist()

    writer = tagged.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return _run(writer.start(), wait)


def read_validated(spark: SparkSession, output_dir: str, which: str) -> DataFrame:
    """All rows written so far to ``loaded`` or ``quarantine``, across batches."""
    batches = [layers.newest_version(spark, f"{output_dir}/{which}/{name}") for name in child_names(spark, f"{output_dir}/{which}")]
    return spark.read.parquet(*[folder for folder in batches if folder])


def job_paths(lake_dir: str, job: str) -> tuple[str, str]:
    base = f"{lake_dir.rstrip('/')}/{layers.STREAMS}/{job}"
    return f"{base}/output", f"{base}/checkpoint"
