"""Reports: SQL-callable analytics and the period report.

The two date-ranged analytics can be called from SQL, as in
``SELECT * FROM sales_metrics(DATE'2024-01-01', DATE'2024-12-31')``. The
DataFrame operators provide totals per day as views; the functions only add
up the days of a range.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillhouse.operators import analytics

PERCENT_CHANGE_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION percent_change(now DECIMAL(24,2), earlier DECIMAL(24,2))
RETURNS DOUBLE
RETURN if(earlier = 0, NULL, double(now - earlier) / double(earlier) * 100)
"""

# A range that ends before it starts fails even if no day has any data.
SALES_METRICS_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION sales_metrics(first_day DATE, last_day DATE)
RETURNS TABLE (
  month DATE, total_revenue DECIMAL(24,2), gross_sales DECIMAL(24,2), discounts DECIMAL(24,2),
  tax_amount DECIMAL(24,2), transaction_count BIGINT, previous_month_revenue DECIMAL(24,2),
  mom_revenue_pct DOUBLE, prior_year_revenue DECIMAL(24,2), yoy_revenue_pct DOUBLE)
RETURN
SELECT month, net, gross, discount, tax, receipts,
       one_back, percent_change(net, one_back), twelve_back, percent_change(net, twelve_back)
FROM (
  SELECT *,
         lag(net, 1) OVER (ORDER BY month) AS one_back,
         lag(net, 12) OVER (ORDER BY month) AS twelve_back
  FROM (
    SELECT date(date_trunc('MONTH', day)) AS month, sum(net) AS net, sum(gross) AS gross,
           sum(discount) AS discount, sum(tax) AS tax, sum(receipts) AS receipts
    FROM {sales_by_day}
    WHERE day BETWEEN first_day AND last_day
    GROUP BY ALL))
UNION ALL
SELECT date(raise_error('end date is before start date')), NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
FROM range(1) WHERE last_day < first_day
ORDER BY month
"""

RETURNS_ANALYSIS_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION returns_analysis(first_day DATE, last_day DATE)
RETURNS TABLE (
  category_id STRING, category_name STRING, sold_quantity BIGINT, returned_quantity BIGINT,
  return_rate_pct DOUBLE, revenue_impact DECIMAL(24,2))
RETURN
SELECT category_id, category_name, units_out, units_back,
       if(units_out = 0, NULL, double(units_back) / double(units_out) * 100), refunds
FROM (
  SELECT category_id, category_name, coalesce(sum(sold), 0) AS units_out,
         coalesce(sum(returned), 0) AS units_back, coalesce(sum(refunded), 0) AS refunds
  FROM {category_activity_by_day}
  WHERE day IS NULL OR day BETWEEN first_day AND last_day
  GROUP BY ALL)
UNION ALL
SELECT string(raise_error('end date is before start date')), NULL, NULL, NULL, NULL, NULL
FROM range(1) WHERE last_day < first_day
ORDER BY refunds DESC, category_name NULLS FIRST, category_id NULLS FIRST
"""


def register_table_functions(
    spark: SparkSession,
    fact_sales: DataFrame,
    fact_sales_item: DataFrame,
    fact_returns: DataFrame,
    dim_product: DataFrame,
    view_prefix: str = "tillhouse_",
) -> None:
    """Register ``sales_metrics(start, end)`` and ``returns_analysis(start, end)`` for SQL use."""
    views = {
        "sales_by_day": analytics.sales_by_day(fact_sales),
        "category_activity_by_day": analytics.category_activity_by_day(dim_product, fact_sales_item, fact_returns),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(f"{view_prefix}{name}")
    names = {name: f"{view_prefix}{name}" for name in views}
    spark.sql(PERCENT_CHANGE_FUNCTION)
    spark.sql(SALES_METRICS_FUNCTION.format(**names))
    spark.sql(RETURNS_ANALYSIS_FUNCTION.format(**names))


def call_table_function(spark: SparkSession, name: str, start: str | dt.date, end: str | dt.date) -> DataFrame:
    start, end = analytics.as_date(start), analytics.as_date(end)
    return spark.sql(f"SELECT * FROM {name}(DATE'{start.isoformat()}', DATE'{end.isoformat()}')")


# ------------------------------------------------------------ report output


def format_results(df: DataFrame) -> DataFrame:
    """Report-ready text: nulls as '-', decimals and doubles with separators and
    two places, other values as text; underscores in headers become spaces."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, (T.DoubleType, T.FloatType, T.DecimalType)):
            text = F.format_number(c, 2)
        else:
            text = c.cast("string")
        cols.append(F.coalesce(text, F.lit("-")).alias(field.name.replace("_", " ")))
    return df.select(*cols)


def period_report(
    spark: SparkSession,
    fact_sales: DataFrame,
    fact_sales_item: DataFrame,
    fact_returns: DataFrame,
    dim_product: DataFrame,
    start: str | dt.date,
    end: str | dt.date,
    out_dir: str,
) -> DataFrame:
    """Sales metrics, returns by category and returned shares for one date range.

    Each section is written as Parquet (typed) and as a formatted CSV for
    the report page, in new folders in ``out_dir``. Returns one row per section
    with its rows and folder.
    """
    start, end = analytics.check_range(start, end)
    metrics = analytics.sales_metrics(fact_sales, start, end)
    by_category = analytics.returns_analysis(dim_product, fact_sales_item, fact_returns, start, end).checkpoint()
    shares = analytics.returned_share(by_category)
    rows = []
    for section, df in (("sales_metrics", metrics), ("returns_analysis", by_category), ("returned_share", shares)):
        path = f"{out_dir.rstrip('/')}/{section}"
        df.coalesce(1).write.parquet(path)
        written = spark.read.parquet(path)
        n = written.count()
        format_results(written).coalesce(1).write.option("header", True).csv(f"{path}_formatted")
        rows.append((section, start, end, n, path))
    return spark.createDataFrame(
        rows, "section string, start_date date, end_date date, row_count bigint, path string"
    )
