"""Every version of a customer, kept across extracts.

A sale dated ``d`` belongs to the version with ``valid_from <= d < valid_to``;
a current version has no ``valid_to``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.warehouse import DIM_CUSTOMER_COLUMNS
from tillhouse.sources import layers

TABLE = "customer_history"


def next_history(history: DataFrame, customers: DataFrame, day: dt.date) -> DataFrame:
    """The history after an extract of all customers taken on ``day``.

    A version ends when the extract has other values for the customer or lacks
    them. Repeated rows count once; rows without an id are left out.
    """
    values = F.struct(*DIM_CUSTOMER_COLUMNS)
    current = history.where(F.col("valid_to").isNull()).select("customer_id", values.alias("old"), "valid_from")
    extract = (
        customers.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min(F.struct(*DIM_CUSTOMER_COLUMNS[1:])).alias("rest"))
        .select("customer_id", F.struct("customer_id", "rest.*").alias("new"))
    )
    changed = ~F.col("old").eqNullSafe(F.col("new"))
    open_end = F.lit(None).cast("date").alias("valid_to")
    kept = F.struct(F.col("old").alias("v"), "valid_from", F.when(changed, F.lit(day)).alias("valid_to"))
    begun = F.struct(F.col("new").alias("v"), F.lit(day).alias("valid_from"), open_end)
    versions = F.array_compact(
        F.array(F.when(F.col("old").isNotNull(), kept), F.when(F.col("new").isNotNull() & changed, begun))
    )
    return (
        current.join(extract, "customer_id", "full")
        .select(F.inline(versions))
        .select("v.*", "valid_from", "valid_to")
        .unionByName(history.where(F.col("valid_to").isNotNull()))
    )


def track_customers(spark: SparkSession, lake_dir: str, customers: DataFrame, day: dt.date) -> DataFrame:
    """Apply an extract to the stored history and return the history.

    Extracts are applied in date order. One that is not newer than the last
    change was applied before, so it changes nothing.
    """
    path = layers.table_location(lake_dir, layers.WAREHOUSE, TABLE)
    if layers.is_complete(spark, path):
        history = layers.read_stored(spark, path)
        last = history.agg(F.max(F.greatest("valid_from", "valid_to"))).first()[0]
        if last and day <= last:
            return history
    else:
        empty = customers.select(*DIM_CUSTOMER_COLUMNS).where(F.lit(False))
        history = empty.withColumns({c: F.lit(None).cast("date") for c in ("valid_from", "valid_to")})
    layers.store_table(next_history(history, customers, day), path)
    return layers.read_stored(spark, path)
