"""Approximate monthly dashboards: distinct customers and basket percentiles.

Both use mergeable sketches (HyperLogLog++ and quantile summaries) built as
partial aggregates on every task, so the cost per month is a fixed-size
sketch no matter how many receipts the month holds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.calendar import month_start
from tillhouse.operators.analytics import check_range


def approx_monthly_customers(
    fact_sales: DataFrame, start: str | dt.date, end: str | dt.date, relative_sd: float = 0.01
) -> DataFrame:
    """Estimated distinct identified customers buying each month.

    ``relative_sd`` is the sketch's relative standard deviation; 0.01 keeps
    estimates well within 5% of the exact count.
    """
    start, end = check_range(start, end)
    return (
        fact_sales.where(
            F.col("transaction_date").between(F.lit(start), F.lit(end)) & F.col("customer_id").isNotNull()
        )
        .groupBy(month_start("transaction_date").alias("month"))
        .agg(F.approx_count_distinct("customer_id", relative_sd).cast("bigint").alias("customers_estimate"))
        .orderBy("month")
    )


def approx_basket_percentiles(
    fact_sales: DataFrame, start: str | dt.date, end: str | dt.date, accuracy: int = 10_000
) -> DataFrame:
    """Approximate median, 90th and 99th percentile receipt net amount per month.

    Each value is an actual net amount whose rank is within ``1/accuracy``
    of the month's row count of the exact rank.
    """
    start, end = check_range(start, end)
    q = F.percentile_approx("net_amount", [0.5, 0.9, 0.99], accuracy)
    return (
        fact_sales.where(
            F.col("transaction_date").between(F.lit(start), F.lit(end)) & F.col("net_amount").isNotNull()
        )
        .groupBy(month_start("transaction_date").alias("month"))
        .agg(q.alias("_q"))
        .select(
            "month",
            F.col("_q")[0].cast("decimal(14,2)").alias("p50"),
            F.col("_q")[1].cast("decimal(14,2)").alias("p90"),
            F.col("_q")[2].cast("decimal(14,2)").alias("p99"),
        )
        .orderBy("month")
    )
