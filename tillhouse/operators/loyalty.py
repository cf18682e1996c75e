"""Sales by the loyalty tier that customers held when they bought."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.calendar import month_start
from tillhouse.functions.parsing import strip_edges
from tillhouse.operators.analytics import check_range

NO_TIER = "none"


def tier_periods(loyalty_changes: DataFrame) -> DataFrame:
    """Rows (customer_id, tier, valid_from, valid_to): the days on which a customer held each tier.

    ``valid_to`` is the first day that no longer counts, null for the present
    tier. Of several entries for one day the greatest ``change_id`` counts;
    entries without a date are left out. A missing tier is ``none``.
    """
    entries = loyalty_changes.where(F.col("changed_on").isNotNull() & F.col("customer_id").isNotNull())
    tier = F.coalesce(F.nullif(F.lower(strip_edges("loyalty_tier")), F.lit("")), F.lit(NO_TIER))
    last_of_day = F.max_by(tier, F.struct(F.col("change_id").try_cast("decimal(38,0)"), "change_id"))
    days = entries.groupBy("customer_id", F.col("changed_on").alias("valid_from")).agg(last_of_day.alias("tier"))
    next_entry = F.lead("valid_from").over(Window.partitionBy("customer_id").orderBy("valid_from"))
    return days.select("customer_id", "tier", "valid_from", next_entry.alias("valid_to"))


def sales_by_tier_at_purchase(
    sales_transactions: DataFrame, loyalty_changes: DataFrame, start: str | dt.date, end: str | dt.date
) -> DataFrame:
    """Receipts, customers and net revenue per month and tier on the day of sale.

    Receipts are added up per customer and day before they meet the tiers, so
    a customer costs at most one row per day, however often they buy.
    """
    start, end = check_range(start, end)
    days = (
        sales_transactions.where(F.col("transaction_date").between(F.lit(start), F.lit(end)))
        .groupBy("customer_id", "transaction_date")
        .agg(F.count(F.lit(1)).alias("receipts"), F.sum("net_amount").alias("revenue"))
    )
    periods = tier_periods(loyalty_changes).withColumnRenamed("customer_id", "holder")
    held = (
        (F.col("customer_id") == F.col("holder"))
        & (F.col("transaction_date") >= F.col("valid_from"))
        & (F.col("valid_to").isNull() | (F.col("transaction_date") < F.col("valid_to")))
    )
    return (
        days.join(periods, held, "left")
        .groupBy(month_start("transaction_date").alias("month"), F.coalesce("tier", F.lit(NO_TIER)).alias("tier"), "customer_id")
        .agg(F.sum("receipts").alias("receipts"), F.sum("revenue").alias("revenue"))
        .groupBy("month", "tier")
        .agg(
            F.sum("receipts").alias("receipts"),
            F.count("customer_id").alias("customers"),
            F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(24,2)").alias("revenue"),
        )
    )


SALES_BY_TIER_SQL = """
WITH l AS (SELECT DISTINCT ON (change_id) CAST(customer_id AS VARCHAR) AS c, change_id AS n, loyalty_tier AS t,
                  TRY_CAST(CASE WHEN regexp_matches(changed_on, '^[0-9]{4}-[0-9]{2}-[0-9]{2}( .*)?$') THEN substr(changed_on, 1, 10) END AS DATE) AS d
           FROM loyalty_changes),
s AS (SELECT row_number() OVER () AS r, * FROM c_sales_transactions
      WHERE transaction_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'),
h AS (SELECT r, arg_max(coalesce(t, ''), (d, n)) AS t FROM s JOIN l ON c = customer_id AND d <= transaction_date GROUP BY r)
SELECT CAST(date_trunc('month', transaction_date) AS DATE), coalesce(nullif(lower(regexp_replace(t, '^\\s+|\\s+$', '', 'g')), ''), 'none'),
       count(*), count(DISTINCT customer_id), coalesce(sum(net_amount), 0)
FROM s LEFT JOIN h USING (r) GROUP BY 1, 2"""

REFERENCE_SQL = {"sales_by_tier_at_purchase": SALES_BY_TIER_SQL}
