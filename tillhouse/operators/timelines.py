"""Questions about days and months in a row: offers that overlap, days without sales, lasting changes of demand."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.calendar import month_start
from tillhouse.operators.analytics import check_range
from tillhouse.operators.warehouse import calendar_days


def vouchers_in_force(spark: SparkSession, vouchers: DataFrame, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """How many vouchers are valid on each day of a range, how many of them begin, and whether the day is a peak.

    Vouchers are added up to one row per day on which their number changes, and
    a running sum over these days gives the rest.
    """
    start, end = check_range(start, end)
    valid = vouchers.dropDuplicates(["voucher_id"]).where(
        F.col("is_active") & (F.col("valid_from") <= F.col("valid_to")) & (F.col("valid_from") <= F.lit(end)) & (F.col("valid_to") >= F.lit(start))
    )
    begun = F.struct(F.greatest("valid_from", F.lit(start)).alias("day"), F.lit(1).alias("more"), (F.col("valid_from") >= F.lit(start)).cast("int").alias("starting"))
    ended = F.struct(F.date_add("valid_to", 1).alias("day"), F.lit(-1).alias("more"), F.lit(0).alias("starting"))
    changes = valid.select(F.inline(F.array(begun, ended))).groupBy("day").agg(F.sum("more").alias("more"), F.sum("starting").alias("starting"))
    in_force = F.coalesce(F.sum("more").over(Window.orderBy("day")), F.lit(0))
    days = (
        calendar_days(spark, start, end).withColumnRenamed("d", "day").join(changes, "day", "left")
        .select("day", in_force.alias("vouchers"), F.coalesce("starting", F.lit(0)).cast("bigint").alias("starting"))
    )
    return days.withColumn("is_peak", F.col("vouchers") == F.max("vouchers").over(Window.partitionBy()))


VOUCHERS_IN_FORCE_SQL = """
WITH v AS (SELECT DISTINCT ON (voucher_id) * FROM c_vouchers),
d AS (SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2024-12-31', INTERVAL 1 DAY)) AS DATE) AS day),
n AS (SELECT day, count(voucher_id) AS n, count(*) FILTER (WHERE valid_from = day) AS s
      FROM d LEFT JOIN v ON is_active AND day BETWEEN valid_from AND valid_to GROUP BY 1)
SELECT day, n, s, n = max(n) OVER () FROM n"""


def sales_gaps(sales_items: DataFrame, sales_transactions: DataFrame, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """The longest run of days without a sale for each product and store that sold it.

    A pair of product and store is reduced to its days of sale, of which there
    are no more than days in the range.
    """
    start, end = check_range(start, end)
    receipts = sales_transactions.where(F.col("transaction_date").between(F.lit(start), F.lit(end))).select(
        "transaction_id", "store_id", "transaction_date"
    )
    days = (
        sales_items.where(F.col("product_id").isNotNull()).select("transaction_id", "product_id")
        .join(receipts, "transaction_id")
        .groupBy("product_id", "store_id")
        .agg(F.sort_array(F.collect_set("transaction_date")).alias("days"))
    )
    # The days just outside the range close the first and the last run.
    before, after = start - dt.timedelta(days=1), end + dt.timedelta(days=1)
    closed = F.concat("days", F.array(F.lit(after)))
    runs = F.transform(
        closed,
        lambda day, i: F.struct(
            (F.datediff(day, F.when(i == 0, F.lit(before)).otherwise(F.get(closed, i - 1))) - 1).alias("gap_days"), (-i).alias("nth")
        ),
    )
    longest = days.withColumn("longest", F.array_max(runs))
    last_sale = F.when(F.col("longest.nth") == 0, F.lit(before)).otherwise(F.get(closed, -F.col("longest.nth") - 1))
    return longest.select(
        "product_id", "store_id", F.size("days").cast("bigint").alias("sale_days"), F.col("longest.gap_days").cast("bigint").alias("gap_days"),
        F.when(F.col("longest.gap_days") > 0, F.date_add(last_sale, 1)).alias("gap_start"),
    )


SALES_GAPS_SQL = """
WITH s AS (SELECT DISTINCT product_id AS p, store_id AS s, transaction_date AS d FROM c_sales_items JOIN c_sales_transactions USING (transaction_id)
           WHERE product_id IS NOT NULL AND transaction_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'),
e AS (SELECT *, TRUE AS sold FROM s UNION ALL SELECT DISTINCT p, s, DATE '2025-01-01', FALSE FROM s),
g AS (SELECT *, coalesce(lag(d) OVER (PARTITION BY p, s ORDER BY d), DATE '2022-12-31') AS before FROM e),
r AS (SELECT p, s, sold, CAST(d - before - 1 AS BIGINT) AS days, before + 1 AS start FROM g)
SELECT p, s, count(*) FILTER (WHERE sold), max(days), CASE WHEN max(days) > 0 THEN arg_max(start, (days, -date_diff('day', DATE '2000-01-01', start))) END
FROM r GROUP BY 1, 2"""


def cheapest_splits(series: np.ndarray) -> tuple[list[list[int]], np.ndarray]:
    """For each row, the places that cut it into level runs at the lowest cost, and that cost.

    The cost is the sum of squared distances from each run's mean plus, for
    every cut, ten times half the mean squared step between neighbours. Cuts are
    found by dynamic programming over the end of the last run, for all rows at once.
    """
    rows, n = series.shape
    per_cut = 5 * np.square(np.diff(series, axis=1)).mean(axis=1)
    sums = np.concatenate([np.zeros((rows, 1)), np.cumsum(series, axis=1)], axis=1)
    squares = np.concatenate([np.zeros((rows, 1)), np.cumsum(np.square(series), axis=1)], axis=1)
    # best[:, end] is the cost of the first ``end`` months, every run counted as one cut.
    best, begin = np.zeros((rows, n + 1)), np.zeros((rows, n + 1), dtype=int)
    for end in range(1, n + 1):
        starts = np.arange(end)
        within = squares[:, [end]] - squares[:, starts] - np.square(sums[:, [end]] - sums[:, starts]) / (end - starts)
        costs = best[:, starts] + np.maximum(within, 0) + per_cut[:, None]
        begin[:, end] = costs.argmin(axis=1)
        best[:, end] = costs.min(axis=1)
    cuts = []
    for row in range(rows):
        found, end = [], n
        while begin[row, end]:
            end = begin[row, end]
            found.append(int(end))
        cuts.append(found[::-1])
    return cuts, best[:, n] - per_cut


def demand_breaks(sales_items: DataFrame, sales_transactions: DataFrame, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """The months from which on a product sells at another level, and the cost of describing its sales that way.

    ``start`` and ``end`` are the first and last day of whole months, two at least.
    """
    start, end = check_range(start, end)
    months = [d.date() for d in pd.date_range(start.replace(day=1), end, freq="MS")]
    receipts = sales_transactions.where(F.col("transaction_date").between(F.lit(start), F.lit(end)))
    monthly = (
        sales_items.where(F.col("product_id").isNotNull()).select("transaction_id", "product_id", "quantity")
        .join(receipts.select("transaction_id", month_start("transaction_date").alias("month")), "transaction_id")
        .groupBy("product_id", "month")
        .agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"))
        .groupBy("product_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("month", "units"))).alias("sold"))
    )
    units = F.array(*[F.coalesce(F.try_element_at("sold", F.lit(month)), F.lit(0)).cast("double") for month in months])

    @F.pandas_udf("cuts array<int>, cost double")
    def split(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cuts, cost = cheapest_splits(np.stack(batch.to_numpy())) if len(batch) else ([], [])
            yield pd.DataFrame({"cuts": cuts, "cost": cost})

    first_days = F.array(*map(F.lit, months))
    return monthly.select("product_id", split(units).alias("s")).select(
        "product_id", F.transform("s.cuts", lambda i: F.get(first_days, i)).alias("breaks"), "s.cost"
    )


REFERENCE_SQL = {"vouchers_in_force": VOUCHERS_IN_FORCE_SQL, "sales_gaps": SALES_GAPS_SQL}
