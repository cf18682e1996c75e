"""Sales lines matched with their receipts while both arrive as streams, in any order and however late."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.clean import clean_table
from tillhouse.sources import layers

LINE_COLUMNS = ("item_id", "transaction_id", "product_id", "line_total")
RECEIPT_COLUMNS = ("store_id", "transaction_date")


def stream_matched_lines(lines: DataFrame, receipts: DataFrame, out_path: str, checkpoint: str) -> None:
    """Write each line with its receipt to ``out_path`` as soon as both have arrived, then stop.

    Repeated rows each count. A run after a stop goes on where the last one
    ended. As a receipt may come at any time, all rows that arrived are kept, as
    Parquet files beside the stream's progress. New lines are joined to all
    receipts and new receipts to the earlier lines, so memory doesn't hold the past.
    """
    spark = lines.sparkSession
    line = clean_table(lines, "sales_items").select(*LINE_COLUMNS, F.lit("line").alias("kind"))
    receipt = clean_table(receipts, "sales_transactions").select("transaction_id", *RECEIPT_COLUMNS, F.lit("receipt").alias("kind"))
    arrivals = line.unionByName(receipt, allowMissingColumns=True)

    def match(batch: DataFrame, batch_id: int) -> None:
        kept = f"{checkpoint}/arrived"
        layers.store_once(batch, f"{kept}/batch={batch_id}", ["kind"])
        arrived = spark.read.schema(f"{batch.schema.toDDL()}, batch BIGINT").parquet(kept).where(F.col("batch") <= batch_id)
        all_lines = arrived.where("kind = 'line'").select(*LINE_COLUMNS, "batch")
        all_receipts = arrived.where("kind = 'receipt'").select("transaction_id", *RECEIPT_COLUMNS, "batch")
        is_new = F.col("batch") == batch_id
        matched = all_lines.where(is_new).drop("batch").join(all_receipts.drop("batch"), "transaction_id").unionByName(
            all_lines.where(~is_new).drop("batch").join(all_receipts.where(is_new).drop("batch"), "transaction_id")
        )
        layers.store_once(matched.select(*LINE_COLUMNS, *RECEIPT_COLUMNS), f"{out_path}/batch={batch_id}")

    query = arrivals.writeStream.foreachBatch(match).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def with_waiting_lines(matched: DataFrame, sales_items: DataFrame, sales_transactions: DataFrame) -> DataFrame:
    """The matched lines and, without a store and date, those of ``sales_items`` whose receipt has not arrived."""
    waiting = sales_items.select(*LINE_COLUMNS).join(sales_transactions.select("transaction_id"), "transaction_id", "left_anti")
    empty = [F.lit(None).cast(matched.schema[c].dataType).alias(c) for c in RECEIPT_COLUMNS]
    return matched.select(*LINE_COLUMNS, *RECEIPT_COLUMNS).unionByName(waiting.select(*LINE_COLUMNS, *empty))
