"""Business analytics over the warehouse facts.

Monthly sales with growth, and returns by product category. Every query
aggregates first and only then joins or windows, so the expensive work is a
partial aggregate on each executor and only per-month or per-product rows
cross the network. Windows without a partition key run on one task, so
they are applied only to per-month or per-category results, whose size is
bounded by the calendar or the category list, never by the data volume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.calendar import as_date, month_start

SALES_METRICS_COLUMNS = (
    "month", "total_revenue", "gross_sales", "discounts", "tax_amount",
    "transaction_count", "previous_month_revenue", "mom_revenue_pct",
    "prior_year_revenue", "yoy_revenue_pct",
)
RETURNS_ANALYSIS_COLUMNS = (
    "category_id", "category_name", "sold_quantity", "returned_quantity",
    "return_rate_pct", "revenue_impact",
)


def check_range(start: str | dt.date, end: str | dt.date) -> tuple[dt.date, dt.date]:
    start, end = as_date(start), as_date(end)
    if end < start:
        raise ValueError(f"end date {end} is before start date {start}")
    return start, end


def pct_change(current: Column, earlier: Column) -> Column:
    """(current - earlier) / earlier * 100 as a double; null when earlier is null or 0."""
    return F.when(
        earlier != 0,
        (current - earlier).cast("double") / earlier.cast("double") * 100.0,
    )


def monthly_sales(fact_sales: DataFrame, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Per month: net revenue, gross, discounts, tax and receipt count.

    Receipts are filtered on their date (inclusive range); repeated rows
    each count and returns are not subtracted.
    """
    start, end = check_range(start, end)
    return (
        fact_sales.where(F.col("transaction_date").between(F.lit(start), F.lit(end)))
        .groupBy(month_start("transaction_date").alias("month"))
        .agg(
            F.sum("net_amount").alias("total_revenue"),
            F.sum("gross_amount").alias("gross_sales"),
            F.sum("discount_amount").alias("discounts"),
            F.sum("tax_amount").alias("tax_amount"),
            F.count(F.lit(1)).alias("transaction_count"),
        )
    )


def _month_window() -> Window:
    # One row per month: the window's single task holds a bounded number of rows.
    return Window.orderBy("month")


def mom_growth(monthly: DataFrame) -> DataFrame:
    """Revenue beside the previous result row's revenue (a missing month is skipped)."""
    prev = F.lag("total_revenue", 1).over(_month_window())
    return monthly.select("month", "total_revenue", prev.alias("previous_month_revenue")).withColumn(
        "mom_revenue_pct", pct_change(F.col("total_revenue"), F.col("previous_month_revenue"))
    )


def yoy_growth(monthly: DataFrame) -> DataFrame:
    """Revenue beside the revenue twelve result rows earlier."""
    prior = F.lag("total_revenue", 12).over(_month_window())
    return monthly.select("month", "total_revenue", prior.alias("prior_year_revenue")).withColumn(
        "yoy_revenue_pct", pct_change(F.col("total_revenue"), F.col("prior_year_revenue"))
    )


def sales_metrics(
    fact_sales: DataFrame,
    start: str | dt.date,
    end: str | dt.date,
    calendar: bool = False,
) -> DataFrame:
    """Monthly sales report with month-over-month and year-over-year growth.

    By default growth compares with neighbouring result rows (the previous
    row and the row twelve before), so a month without sales shifts the
    comparison. ``calendar=True`` compares with the true previous calendar
    month and the same month a year earlier instead.
    """
    monthly = monthly_sales(fact_sales, start, end)
    if calendar:
        return _calendar_growth(monthly).orderBy("month")
    w = _month_window()
    prev = F.lag("total_revenue", 1).over(w)
    prior = F.lag("total_revenue", 12).over(w)
    out = monthly.select(
        "*", prev.alias("previous_month_revenue"), prior.alias("prior_year_revenue")
    )
    out = out.withColumns(
        {
            "mom_revenue_pct": pct_change(F.col("total_revenue"), F.col("previous_month_revenue")),
            "yoy_revenue_pct": pct_change(F.col("total_revenue"), F.col("prior_year_revenue")),
        }
    )
    return out.select(*SALES_METRICS_COLUMNS).orderBy("month")


def _calendar_growth(monthly: DataFrame) -> DataFrame:
    # Looks the other month up by its distance in months, within the per-month table.
    number = F.year("month") * 12 + F.month("month")

    def months_ago(n: int) -> Column:
        return F.max("total_revenue").over(Window.orderBy(number).rangeBetween(-n, -n))

    out = monthly.select(
        "*", months_ago(1).alias("previous_month_revenue"), months_ago(12).alias("prior_year_revenue")
    )
    out = out.withColumns(
        {
            "mom_revenue_pct": pct_change(F.col("total_revenue"), F.col("previous_month_revenue")),
            "yoy_revenue_pct": pct_change(F.col("total_revenue"), F.col("prior_year_revenue")),
        }
    )
    return out.select(*SALES_METRICS_COLUMNS)


def product_sales(fact_sales_item: DataFrame, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Units sold and gross line sales per product, by receipt date."""
    start, end = check_range(start, end)
    return (
        fact_sales_item.where(F.col("transaction_date").between(F.lit(start), F.lit(end)))
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("sold_qty"), F.sum("line_total").alias("gross_sales"))
    )


def is_processed(status: Column) -> Column:
    """A processed refund: status lower-cased, not trimmed, equals 'processed'."""
    return F.lower(status) == F.lit("processed")


def product_returns(fact_returns: DataFrame, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Units returned (any status) and processed refunds per product, by return date."""
    start, end = check_range(start, end)
    refund = F.when(is_processed(F.col("refund_status")), F.col("refund_amount")).otherwise(
        F.lit(0).cast("decimal(14,2)")
    )
    return (
        fact_returns.where(F.col("return_date").between(F.lit(start), F.lit(end)))
        .groupBy("product_id")
        .agg(
            F.sum("return_quantity").alias("returned_qty"),
            F.sum(refund).cast("decimal(24,2)").alias("refund_amount"),
        )
    )


def returns_by_category(
    dim_product: DataFrame, sold: DataFrame, returned: DataFrame
) -> DataFrame:
    """Totals per (category_id, category_name) from per-product figures.

    Every product row contributes, so a category with products but no
    activity shows zeros and a null rate; activity on unknown products is
    ignored. Both per-product inputs are already aggregated, so the joins are
    between tables the size of the product list.
    """
    joined = (
        dim_product.select("product_id", "category_id", "category_name")
        .join(sold.select("product_id", "sold_qty"), "product_id", "left")
        .join(returned.select("product_id", "returned_qty", "refund_amount"), "product_id", "left")
    )
    agg = joined.groupBy("category_id", "category_name").agg(
        F.sum(F.coalesce("sold_qty", F.lit(0))).cast("bigint").alias("sold_quantity"),
        F.sum(F.coalesce("returned_qty", F.lit(0))).cast("bigint").alias("returned_quantity"),
        F.sum(F.coalesce("refund_amount", F.lit(0).cast("decimal(24,2)"))).cast("decimal(24,2)").alias(
            "revenue_impact"
        ),
    )
    rate = F.when(
        F.col("sold_quantity") != 0,
        F.col("returned_quantity").cast("double") / F.col("sold_quantity").cast("double") * 100.0,
    )
    return agg.withColumn("return_rate_pct", rate).select(*RETURNS_ANALYSIS_COLUMNS)


def returns_order() -> list[Column]:
    """Refund descending; ties broken by name then id so the order is total."""
    return [
        F.col("revenue_impact").desc_nulls_last(),
        F.col("category_name").asc_nulls_first(),
        F.col("category_id").asc_nulls_first(),
    ]


def returns_analysis(
    dim_product: DataFrame,
    fact_sales_item: DataFrame,
    fact_returns: DataFrame,
    start: str | dt.date,
    end: str | dt.date,
) -> DataFrame:
    """Returns by category: sold, returned, rate and processed refunds, refund first.

    Sales are filtered on the receipt date and returns on the return date, so
    a rate can exceed 100; pending returns count as units but not as money.
    """
    sold = product_sales(fact_sales_item, start, end)
    returned = product_returns(fact_returns, start, end)
    return returns_by_category(dim_product, sold, returned).orderBy(*returns_order())


def returned_share(returns_by_cat: DataFrame) -> DataFrame:
    """Each category's share of returned units with cumulative start and end.

    Rows with no returned units are dropped; the order is that of the
    returns analysis. Cumulative bounds come from running sums of whole
    units, so the last end is exactly 100.
    """
    kept = returns_by_cat.where(F.col("returned_quantity") != 0)
    order = Window.orderBy(*returns_order())
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("returned_quantity").over(Window.partitionBy())
    upto = F.sum("returned_quantity").over(running)
    q = F.col("returned_quantity")
    return (
        kept.select(
            "category_id", "category_name", "returned_quantity", "revenue_impact",
            total.cast("double").alias("_total"), upto.cast("double").alias("_upto"),
        )
        .select(
            "category_id",
            "category_name",
            "returned_quantity",
            (q.cast("double") / F.col("_total") * 100.0).alias("share_pct"),
            ((F.col("_upto") - q) / F.col("_total") * 100.0).alias("start_pct"),
            (F.col("_upto") / F.col("_total") * 100.0).alias("end_pct"),
            "revenue_impact",
        )
        .orderBy(*returns_order())
        .drop("revenue_impact")
    )


# ------------------------------------------------------------ daily totals


def sales_by_day(fact_sales: DataFrame) -> DataFrame:
    """Receipt totals per day, from which any date range can be added up."""
    return fact_sales.groupBy(F.col("transaction_date").alias("day")).agg(
        F.sum("net_amount").alias("net"),
        F.sum("gross_amount").alias("gross"),
        F.sum("discount_amount").alias("discount"),
        F.sum("tax_amount").alias("tax"),
        F.count(F.lit(1)).alias("receipts"),
    )


def category_activity_by_day(
    dim_product: DataFrame, fact_sales_item: DataFrame, fact_returns: DataFrame
) -> DataFrame:
    """Units sold, units returned and processed refunds per category and day.

    Every category of a product also has a row without a day, so that it is
    found whatever the date range.
    """
    none, no_money = F.lit(0).cast("bigint"), F.lit(0).cast("decimal(14,2)")
    refund = F.when(is_processed(F.col("refund_status")), F.col("refund_amount")).otherwise(no_money)
    moves = fact_sales_item.select(
        "product_id", F.col("transaction_date").alias("day"), F.col("quantity").alias("sold"),
        none.alias("returned"), no_money.alias("refunded"),
    ).unionByName(
        fact_returns.select(
            "product_id", F.col("return_date").alias("day"), none.alias("sold"),
            F.col("return_quantity").alias("returned"), refund.alias("refunded"),
        )
    )
    totals = [F.sum(c).alias(c) for c in ("sold", "returned", "refunded")]
    categories = dim_product.select("product_id", "category_id", "category_name")
    listed = categories.select(
        "category_id", "category_name", F.lit(None).cast("date").alias("day"),
        none.alias("sold"), none.alias("returned"), no_money.cast("decimal(24,2)").alias("refunded"),
    ).distinct()
    daily = moves.where(F.col("day").isNotNull()).groupBy("product_id", "day").agg(*totals)
    return listed.unionByName(
        categories.join(daily, "product_id").groupBy("category_id", "category_name", "day").agg(*totals)
    )
