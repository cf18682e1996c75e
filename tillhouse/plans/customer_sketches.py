"""How many customers stores share in any date range, from small stored sketches.

A theta sketch stands for a set of customers: it keeps the smallest hashes of
their ids, from which the sizes of unions and intersections are estimated. One
sketch per store and day is stored once. Later questions read the sketches of
their days and no receipts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.analytics import check_range
from tillhouse.session import child_names
from tillhouse.sources.layers import new_name

# A sketch keeps up to 2 ** 14 hashes: sets up to that size are exact, larger ones within about 0.8 % (one standard deviation).
SKETCH_SIZE = 14


def add_sketches(sales_transactions: DataFrame, path: str) -> None:
    """Store the sketches of a batch of receipts below ``path``, beside those of earlier batches.

    A batch may be added again: the same customers don't count twice.
    """
    known = F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull() & F.col("store_id").isNotNull()
    sketches = sales_transactions.where(known).groupBy("store_id", "transaction_date").agg(
        F.theta_sketch_agg("customer_id", SKETCH_SIZE).alias("customers")
    )
    sketches.sort("transaction_date").write.parquet(f"{path.rstrip('/')}/{new_name()}")


def shared_customers(spark: SparkSession, path: str, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """For each two stores with customers in a date range, how many bought at both and how many at one or the other."""
    start, end = check_range(start, end)
    batches = [f"{path.rstrip('/')}/{name}" for name in child_names(spark, path)]
    stores = (
        spark.read.parquet(*batches)
        .where(F.col("transaction_date").between(F.lit(start), F.lit(end)))
        .groupBy("store_id")
        .agg(F.theta_union_agg("customers", SKETCH_SIZE).alias("customers"))
    )
    other = stores.select(F.col("store_id").alias("other_store_id"), F.col("customers").alias("other_customers"))
    number, other_number = (F.col(c).try_cast("decimal(38,0)") for c in ("store_id", "other_store_id"))

    def size(sketch):
        return F.round(F.theta_sketch_estimate(sketch)).cast("bigint")

    # One row for each two stores is what is asked for; their number doesn't grow with the receipts.
    return stores.join(other, number < other_number).select(
        "store_id", "other_store_id",
        size(F.theta_intersection("customers", "other_customers")).alias("shared_estimate"),
        size(F.theta_union("customers", "other_customers", SKETCH_SIZE)).alias("either_estimate"),
    )
