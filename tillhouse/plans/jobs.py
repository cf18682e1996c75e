"""Runnable jobs: each takes a session and a folder of source tables.

A job reads the extracted source tables from ``source_dir`` (one Parquet
file or folder per table), cleans what it needs and returns the result as a
DataFrame. Jobs that store tables write them under the session's shared
checkpoint folder unless given a folder of their own.

Date-ranged jobs default to the two sales years, 2023-01-01 to 2024-12-31.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillhouse.functions.calendar import as_date, text_range_prefilter
from tillhouse.operators import analytics, approx, checks, cube, forecast, identity, insights, loyalty, risk, segments, star, timelines, warehouse
from tillhouse.operators import clean as clean_ops
from tillhouse.operators.clean import clean_table, clean_tables
from tillhouse.schema import SOURCE_TABLES, TABLES
from tillhouse.plans import build, customer_sketches, etl, forgetting, quarantined_load, receipt_index, report
from tillhouse.plans import table_changes as changes
from tillhouse.sources import csv, layers
from tillhouse.sources.tables import read_declared_table, read_source_tables, read_table
from tillhouse.streaming import jobs as stream_jobs
from tillhouse.streaming import late_receipts

DEFAULT_START = dt.date(2023, 1, 1)
DEFAULT_END = dt.date(2024, 12, 31)


def cleaned(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return clean_table(read_table(spark, source_dir, name), name)


def cleaned_in_range(
    spark: SparkSession, source_dir: str, name: str, date_col: str, start, end
) -> DataFrame:
    """A cleaned table, pre-filtered at the scan to rows that may lie in range.

    Raw ISO date text sorts like the date, so a text range filter is a
    superset of the parsed-date filter that Parquet can push down; the exact
    filter on the parsed date is applied by the query itself.
    """
    raw = read_table(spark, source_dir, name)
    if isinstance(raw.schema[date_col].dataType, T.StringType):
        raw = raw.where(text_range_prefilter(date_col, as_date(start), as_date(end)))
    return clean_table(raw, name)


# ---------------------------------------------------------------- analytics


def _fact_sales_in_range(spark, source_dir, start, end) -> DataFrame:
    return warehouse.fact_sales(
        cleaned_in_range(spark, source_dir, "sales_transactions", "transaction_date", start, end)
    )


def _fact_sales_item_in_range(spark, source_dir, start, end) -> DataFrame:
    headers = cleaned_in_range(spark, source_dir, "sales_transactions", "transaction_date", start, end)
    return warehouse.fact_sales_item(cleaned(spark, source_dir, "sales_items"), headers)


def _fact_returns_in_range(spark, source_dir, start, end) -> DataFrame:
    return warehouse.fact_returns(
        cleaned_in_range(spark, source_dir, "sales_returns", "return_date", start, end)
    )


def monthly_sales(spark: SparkSession, source_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Net revenue, gross, discounts, tax and receipt count per month."""
    return analytics.monthly_sales(_fact_sales_in_range(spark, source_dir, start, end), start, end).orderBy(
        "month"
    )


def mom_growth(spark: SparkSession, source_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Month-over-month revenue change against the previous result row."""
    monthly = analytics.monthly_sales(_fact_sales_in_range(spark, source_dir, start, end), start, end)
    return analytics.mom_growth(monthly).orderBy("month")


def yoy_growth(spark: SparkSession, source_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Year-over-year revenue change against the row twelve results earlier."""
    monthly = analytics.monthly_sales(_fact_sales_in_range(spark, source_dir, start, end), start, end)
    return analytics.yoy_growth(monthly).orderBy("month")


def sales_metrics(spark: SparkSession, source_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """The monthly sales report with row-based growth, ordered by month."""
    return analytics.sales_metrics(_fact_sales_in_range(spark, source_dir, start, end), start, end)


def sales_metrics_calendar(
    spark: SparkSession, source_dir: str, start=DEFAULT_START, end=DEFAULT_END
) -> DataFrame:
    """The monthly sales report with growth against true calendar months."""
    return analytics.sales_metrics(
        _fact_sales_in_range(spark, source_dir, start, end), start, end, calendar=True
    )


def product_sales(spark: SparkSession, source_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Units sold and gross line sales per product, by receipt date."""
    return analytics.product_sales(_fact_sales_item_in_range(spark, source_dir, start, end), start, end)


def product_returns(spark: SparkSession, source_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Units returned and processed refunds per product, by return date."""
    return analytics.product_returns(_fact_returns_in_range(spark, source_dir, start, end), start, end)


def _dim_product(spark, source_dir) -> DataFrame:
    return warehouse.dim_product(cleaned(spark, source_dir, "products"), cleaned(spark, source_dir, "categories"))


def returns_analysis(spark: SparkSession, source_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Returns by category: sold, returned, rate and processed refunds."""
    return analytics.returns_analysis(
        _dim_product(spark, source_dir),
        _fact_sales_item_in_range(spark, source_dir, start, end),
        _fact_returns_in_range(spark, source_dir, start, end),
        start,
        end,
    )


def returned_share(spark: SparkSession, source_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Each category's share of returned units, for a share chart."""
    return analytics.returned_share(returns_analysis(spark, source_dir, start, end))


# ---------------------------------------------------------------- warehouse


def dim_store(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse.dim_store(cleaned(spark, source_dir, "sales_transactions"))


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse.dim_customer(cleaned(spark, source_dir, "customers"))


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return _dim_product(spark, source_dir)


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse.fact_sales(cleaned(spark, source_dir, "sales_transactions"))


def fact_sales_item(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse.fact_sales_item(
        cleaned(spark, source_dir, "sales_items"), cleaned(spark, source_dir, "sales_transactions")
    )


def fact_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse.fact_returns(cleaned(spark, source_dir, "sales_returns"))


# ---------------------------------------------------------------- cleaning


def raw_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return read_source_tables(spark, source_dir)


def all_cleaned(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """All eight tables cleaned."""
    return clean_tables(read_source_tables(spark, source_dir))


def clean_all_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean all eight tables; returns the cleaned receipts, one row per source row."""
    return all_cleaned(spark, source_dir)["sales_transactions"]


def coerce_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Receipt dates parsed by the ISO rule, beside the untouched receipt id."""
    raw = read_table(spark, source_dir, "sales_transactions")
    return clean_ops.coerce_dates(raw, ["transaction_date"]).select("transaction_id", "transaction_date")


def normalize_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five id columns of the returns as canonical integer text."""
    raw = read_table(spark, source_dir, "sales_returns")
    ids = ["return_id", "transaction_id", "item_id", "customer_id", "product_id"]
    return clean_ops.normalize_ids(raw.select(*ids))


def normalize_phone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer phones reduced to integer text."""
    raw = read_table(spark, source_dir, "customers")
    return clean_ops.normalize_phone(raw).select("customer_id", "phone")


def parse_booleans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product active flags as booleans."""
    raw = read_table(spark, source_dir, "products")
    return clean_ops.parse_booleans(raw).select("product_id", "is_active")


def coerce_numerics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line quantities and amounts as exact numbers."""
    raw = read_table(spark, source_dir, "sales_items")
    return clean_ops.coerce_numerics(raw, TABLES["sales_items"]).select(
        "item_id", "quantity", "unit_price", "line_total"
    )


def apply_defaults(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products extracted without stock and active flag get the declared defaults."""
    raw = read_table(spark, source_dir, "products").drop("stock_quantity", "is_active")
    return clean_ops.apply_defaults(raw, TABLES["products"]).select("product_id", "stock_quantity", "is_active")


def normalize_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Receipt times as HH:mm:ss, accepting the elapsed-time form."""
    raw = read_table(spark, source_dir, "sales_transactions")
    return clean_ops.normalize_times(raw).select("transaction_id", "transaction_time")


# ---------------------------------------------------------------- checks


def check_required(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_required(spark, raw_tables(spark, source_dir))


def check_pk_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_pk_nulls(all_cleaned(spark, source_dir))


def check_pk_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_pk_duplicates(all_cleaned(spark, source_dir))


def check_fk_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_fk_orphans(all_cleaned(spark, source_dir))


def check_line_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_line_totals(cleaned(spark, source_dir, "sales_items"))


def validate_tables(spark: SparkSession, source_dir: str, raise_on_failure: bool = False) -> DataFrame:
    """The 28-check gate report. With ``raise_on_failure`` a failing gate raises
    one error naming the number of failing checks, after all checks ran."""
    return checks.validate_tables(all_cleaned(spark, source_dir), raise_on_failure=raise_on_failure)


def check_transaction_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_transaction_totals(
        cleaned(spark, source_dir, "sales_transactions"), cleaned(spark, source_dir, "sales_items")
    )


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_not_null(all_cleaned(spark, source_dir))


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_unique(all_cleaned(spark, source_dir))


def check_unique_casefold(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_unique_casefold(all_cleaned(spark, source_dir))


def check_row_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_row_rules(all_cleaned(spark, source_dir))


def check_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw values that do not fit their declared domain, before cleaning."""
    return checks.check_domains(raw_tables(spark, source_dir))


def quality_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.quality_summary(all_cleaned(spark, source_dir))


def source_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.source_row_counts(raw_tables(spark, source_dir))


def voucher_redemption_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.voucher_redemption_audit(
        cleaned(spark, source_dir, "voucher_redemptions"), cleaned(spark, source_dir, "vouchers")
    )


# ---------------------------------------------------------------- storage


def job_lake(spark: SparkSession, source_dir: str, job: str, lake_dir: str | None = None) -> str:
    """The lake folder a job writes to: its own folder under the shared one by default."""
    return lake_dir or f"{layers.default_lake(spark, source_dir)}/{job}"


def run_etl(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None, raise_on_failure: bool = False
) -> DataFrame:
    """Extract, clean, gate and load the raw layer; returns the gate report.

    The raw layer is written only when all 28 checks pass; otherwise nothing
    is written and, with ``raise_on_failure``, the job fails naming the
    number of failing checks.
    """
    lake = job_lake(spark, source_dir, "run_etl", lake_dir)
    declared = {name: read_declared_table(spark, source_dir, name) for name in SOURCE_TABLES}
    return etl.run_etl(spark, declared, lake, raise_on_failure=raise_on_failure)


def load_raw(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Replace every raw-layer table with its cleaned rows and confirm the counts."""
    lake = job_lake(spark, source_dir, "load_raw", lake_dir)
    return layers.load_raw(spark, all_cleaned(spark, source_dir), lake)


def load_audit(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Rows sent against rows stored for a raw layer loaded from these sources."""
    lake = job_lake(spark, source_dir, "load_audit", lake_dir)
    cleaned_tables = all_cleaned(spark, source_dir)
    layers.load_raw(spark, cleaned_tables, lake)
    return layers.load_audit(spark, cleaned_tables, lake)


def read_layer(
    spark: SparkSession, source_dir: str, layer: str = "raw", name: str = "sales_returns",
    lake_dir: str | None = None,
) -> DataFrame:
    """One stored table of a layer loaded from these sources, as written."""
    lake = job_lake(spark, source_dir, "read_layer", lake_dir)
    layers.write_raw(spark, all_cleaned(spark, source_dir), lake)
    if layer == layers.WAREHOUSE:
        etl.rebuild_warehouse(spark, lake)
    return layers.read_layer(spark, lake, layer, name)


def rebuild_warehouse(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Load the cleaned raw layer, then rebuild the seven warehouse tables from it."""
    lake = job_lake(spark, source_dir, "rebuild_warehouse", lake_dir)
    layers.write_raw(spark, all_cleaned(spark, source_dir), lake)
    return etl.rebuild_warehouse(spark, lake)


def warehouse_row_counts(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Row counts of the seven stored warehouse tables after a rebuild."""
    lake = job_lake(spark, source_dir, "warehouse_row_counts", lake_dir)
    layers.write_raw(spark, all_cleaned(spark, source_dir), lake)
    etl.rebuild_warehouse(spark, lake)
    return etl.warehouse_row_counts(spark, lake)


def resume_refresh(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None, raise_on_failure: bool = False
) -> DataFrame:
    """Rerun the whole refresh over whatever an earlier stopped run left behind."""
    lake = job_lake(spark, source_dir, "resume_refresh", lake_dir)
    return etl.resume_refresh(spark, raw_tables(spark, source_dir), lake, raise_on_failure=raise_on_failure)


def run_etl_with_quarantine(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Load the sound rows of a faulty extract, set the others aside; rows per table and outcome."""
    lake = job_lake(spark, source_dir, "run_etl_with_quarantine", lake_dir)
    return quarantined_load.run_etl_with_quarantine(spark, all_cleaned(spark, source_dir), lake)


def forget_customers(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Erase the customers that the next extract lacks from a raw layer and warehouse built from this one."""
    lake = f"{job_lake(spark, source_dir, 'forget_customers', lake_dir)}/{layers.new_name()}"
    layers.write_raw(spark, all_cleaned(spark, source_dir), lake)
    etl.rebuild_warehouse(spark, lake)
    before, after = (
        clean_ops.normalize_ids(read_table(spark, source_dir, name).select("customer_id")) for name in ("customers", "customers_later")
    )
    return forgetting.forget_customers(spark, lake, before.join(after, "customer_id", "left_anti"))


def conform_raw_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Storage type of every source column, decided by its name."""
    return layers.conform_raw_schema(spark, raw_tables(spark, source_dir))


def write_partitioned(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Store the three facts partitioned by month; rows per table and month."""
    lake = job_lake(spark, source_dir, "write_partitioned", lake_dir)
    facts = {
        "fact_sales": fact_sales(spark, source_dir),
        "fact_sales_item": fact_sales_item(spark, source_dir),
        "fact_returns": fact_returns(spark, source_dir),
    }
    out = None
    for name, df in facts.items():
        path = layers.table_location(lake, layers.WAREHOUSE, f"{name}_by_month")
        layers.write_partitioned(df, path, layers.FACT_DATE_COLUMNS[name], layers.FACT_KEYS[name])
        counts = layers.partition_counts(spark, path, name)
        out = counts if out is None else out.unionByName(counts)
    return out


def write_clustered(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Store dimensions and facts sorted by their clustering columns."""
    lake = job_lake(spark, source_dir, "write_clustered", lake_dir)
    tables = {
        "dim_customer": dim_customer(spark, source_dir),
        "dim_product": dim_product(spark, source_dir),
        "fact_sales": fact_sales(spark, source_dir),
        "fact_sales_item": fact_sales_item(spark, source_dir),
        "fact_returns": fact_returns(spark, source_dir),
    }
    rows = []
    for name, df in tables.items():
        cols = layers.CLUSTER_COLUMNS[name]
        path = layers.table_location(lake, layers.WAREHOUSE, f"{name}_clustered")
        n = layers.write_clustered(df, path, cols, layers.CLUSTER_KEYS[name])
        rows.append((name, n, ",".join(cols)))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, cluster_columns string")


def quarantine_bad_rows(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Split sales lines into loadable and quarantined rows; returns the quarantine."""
    lake = job_lake(spark, source_dir, "quarantine_bad_rows", lake_dir)
    tagged_path = layers.table_location(lake, "staging", "tagged_sales_items")
    layers.write_table(
        checks.tag_line_problems(
            cleaned(spark, source_dir, "sales_items"),
            cleaned(spark, source_dir, "sales_transactions"),
            cleaned(spark, source_dir, "products"),
        ),
        tagged_path,
    )
    loadable, quarantined = checks.split_tagged_lines(layers.read_stored(spark, tagged_path))
    layers.ensure_namespace(spark, lake, layers.RAW)
    layers.write_table(loadable, layers.table_location(lake, layers.RAW, "sales_items"))
    layers.write_table(quarantined, layers.table_location(lake, layers.RAW, "sales_items_quarantine"))
    return layers.read_layer(spark, lake, layers.RAW, "sales_items_quarantine")


# ---------------------------------------------------------------- star schema


def assign_surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.assign_surrogate_keys(all_cleaned(spark, source_dir))


def star_dim_store(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.star_dim_store(cleaned(spark, source_dir, "sales_transactions"))


def star_dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.star_dim_customer(cleaned(spark, source_dir, "customers"))


def star_dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.star_dim_product(cleaned(spark, source_dir, "products"), cleaned(spark, source_dir, "categories"))


def star_fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.star_fact_sales(
        cleaned(spark, source_dir, "sales_transactions"),
        cleaned(spark, source_dir, "sales_items"),
        star_dim_customer(spark, source_dir),
    )


def star_fact_sales_item(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.star_fact_sales_item(
        cleaned(spark, source_dir, "sales_items"),
        cleaned(spark, source_dir, "sales_transactions"),
        star_dim_customer(spark, source_dir),
        star_dim_product(spark, source_dir),
    )


def star_fact_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.star_fact_returns(
        cleaned(spark, source_dir, "sales_returns"),
        star_dim_customer(spark, source_dir),
        star_dim_product(spark, source_dir),
    )


def build_star_schema(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Write the keyed star schema; rows and key collisions per table."""
    lake = job_lake(spark, source_dir, "build_star_schema", lake_dir)
    return build.build_star_schema(spark, all_cleaned(spark, source_dir), lake)


# ---------------------------------------------------------------- streams


def stream_sales_metrics(
    spark: SparkSession, source_dir: str, start=DEFAULT_START, end=DEFAULT_END, lake_dir: str | None = None
) -> DataFrame:
    """Monthly totals kept by a stream over the receipts in ``source_dir``.

    Runs until every file present has been processed, then returns the
    table the stream keeps. A rerun resumes from the saved progress.
    """
    lake = job_lake(spark, source_dir, "stream_sales_metrics", lake_dir)
    out, ckpt = stream_jobs.job_paths(lake, f"sales_metrics_{as_date(start)}_{as_date(end)}")
    receipts = stream_jobs.read_table_stream(spark, source_dir, "sales_transactions")
    stream_jobs.stream_sales_metrics(receipts, out, ckpt, start, end)
    return layers.read_stored(spark, out).orderBy("month")


def stream_product_returns(
    spark: SparkSession, source_dir: str, start=DEFAULT_START, end=DEFAULT_END, lake_dir: str | None = None
) -> DataFrame:
    """Per-product returns totals kept by a stream over the returns in ``source_dir``."""
    lake = job_lake(spark, source_dir, "stream_product_returns", lake_dir)
    out, ckpt = stream_jobs.job_paths(lake, f"product_returns_{as_date(start)}_{as_date(end)}")
    returns = stream_jobs.read_table_stream(spark, source_dir, "sales_returns")
    stream_jobs.stream_product_returns(returns, out, ckpt, start, end)
    return layers.read_stored(spark, out)


def stream_validate_lines(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Lines validated by a stream; returns the quarantine table it wrote."""
    lake = job_lake(spark, source_dir, "stream_validate_lines", lake_dir)
    out, ckpt = stream_jobs.job_paths(lake, "validate_lines")
    lines = stream_jobs.read_table_stream(spark, source_dir, "sales_items")
    stream_jobs.stream_validate_lines(
        lines, cleaned(spark, source_dir, "sales_transactions"), cleaned(spark, source_dir, "products"), out, ckpt
    )
    return stream_jobs.read_validated(spark, out, "quarantine")


def stream_late_receipts(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Every sales line with the store and date of its receipt, both read as streams."""
    out, ckpt = stream_jobs.job_paths(job_lake(spark, source_dir, "stream_late_receipts", lake_dir), "late_receipts")
    lines, receipts = (stream_jobs.read_table_stream(spark, source_dir, name) for name in ("sales_items", "sales_transactions"))
    late_receipts.stream_matched_lines(lines, receipts, out, ckpt)
    arrived = (cleaned(spark, source_dir, name) for name in ("sales_items", "sales_transactions"))
    return late_receipts.with_waiting_lines(spark.read.parquet(out), *arrived)


# ---------------------------------------------------------------- dashboards and models


def approx_monthly_customers(spark: SparkSession, source_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Estimated distinct identified customers per month."""
    return approx.approx_monthly_customers(_fact_sales_in_range(spark, source_dir, start, end), start, end)


def approx_basket_percentiles(spark: SparkSession, source_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Approximate median, 90th and 99th percentile receipt net amounts per month."""
    return approx.approx_basket_percentiles(_fact_sales_in_range(spark, source_dir, start, end), start, end)


def customer_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer records grouped into people by shared email or phone."""
    return identity.customer_identity_clusters(cleaned(spark, source_dir, "customers"))


def revenue_forecast(spark: SparkSession, source_dir: str, horizon: int = 6) -> DataFrame:
    """Net revenue forecast for the months after the last whole month of the data."""
    return forecast.revenue_forecast(fact_sales(spark, source_dir), horizon)


def return_risk_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sales line scored with its learned chance of being returned."""
    return risk.return_risk_model(
        cleaned(spark, source_dir, "sales_items"),
        cleaned(spark, source_dir, "sales_transactions"),
        cleaned(spark, source_dir, "products"),
        cleaned(spark, source_dir, "customers"),
        cleaned(spark, source_dir, "sales_returns"),
    )


# ---------------------------------------------------------------- insights


def cohort_retention(spark: SparkSession, source_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Repeat purchases by the month of a customer's first one."""
    receipts = cleaned_in_range(spark, source_dir, "sales_transactions", "transaction_date", start, end)
    return insights.cohort_retention(receipts, start, end)


def bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five products that share most receipts with each product."""
    return insights.bought_together(cleaned(spark, source_dir, "sales_items"))


def voucher_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Redemptions, discount and revenue per voucher."""
    names = ("vouchers", "voucher_redemptions", "sales_transactions")
    return insights.voucher_performance(*[cleaned(spark, source_dir, name) for name in names])


def reconcile_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Returns that disagree with the sale they name."""
    names = ("sales_returns", "sales_items", "sales_transactions")
    return insights.reconcile_returns(*[cleaned(spark, source_dir, name) for name in names])


def product_profitability(spark: SparkSession, source_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Sales, discounts, refunds, cost and margin per product."""
    names = ("products", "sales_items", "sales_transactions")
    return insights.product_profitability(
        *[cleaned(spark, source_dir, name) for name in names], product_returns(spark, source_dir, start, end), start, end
    )


def customer_segments(
    spark: SparkSession, source_dir: str, start=DEFAULT_START, end=DEFAULT_END, lake_dir: str | None = None
) -> DataFrame:
    """Customers in five groups that buy alike; the groups' centres are stored for assigning customers later."""
    lake = job_lake(spark, source_dir, "customer_segments", lake_dir)
    receipts = cleaned_in_range(spark, source_dir, "sales_transactions", "transaction_date", start, end)
    totals = spark.read.parquet(layers.store_table(segments.customer_totals(receipts, start, end), f"{lake}/customer_totals"))
    centres = layers.store_table(segments.find_centres(totals, end), f"{lake}/segment_centres")
    return segments.assign_segments(totals, spark.read.parquet(centres), end)


def sales_by_tier_at_purchase(spark: SparkSession, source_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Monthly sales by the loyalty tier that customers held on the day of sale."""
    receipts = cleaned_in_range(spark, source_dir, "sales_transactions", "transaction_date", start, end)
    entries = clean_ops.normalize_ids(read_table(spark, source_dir, "loyalty_changes"))
    return loyalty.sales_by_tier_at_purchase(receipts, clean_ops.coerce_dates(entries, ["changed_on"]), start, end)


def sales_cube(spark: SparkSession, source_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Sales by category, store and month with all subtotals."""
    receipts = cleaned_in_range(spark, source_dir, "sales_transactions", "transaction_date", start, end)
    return cube.sales_cube(cleaned(spark, source_dir, "sales_items"), receipts, cleaned(spark, source_dir, "products"), start, end)


def vouchers_in_force(spark: SparkSession, source_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """The number of valid vouchers on each day and the days with most."""
    return timelines.vouchers_in_force(spark, cleaned(spark, source_dir, "vouchers"), start, end)


def sales_gaps(spark: SparkSession, source_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """The longest time without a sale for each product and store."""
    receipts = cleaned_in_range(spark, source_dir, "sales_transactions", "transaction_date", start, end)
    return timelines.sales_gaps(cleaned(spark, source_dir, "sales_items"), receipts, start, end)


def demand_breaks(spark: SparkSession, source_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """The months in which a product's sales level changes lastingly."""
    receipts = cleaned_in_range(spark, source_dir, "sales_transactions", "transaction_date", start, end)
    return timelines.demand_breaks(cleaned(spark, source_dir, "sales_items"), receipts, start, end)


def shared_customers(
    spark: SparkSession, source_dir: str, start=dt.date(2024, 11, 15), end=dt.date(2024, 12, 24), lake_dir: str | None = None
) -> DataFrame:
    """How many customers any two stores share before Christmas, from sketches stored once for all days."""
    path = f"{job_lake(spark, source_dir, 'shared_customers', lake_dir)}/{layers.new_name()}"
    customer_sketches.add_sketches(cleaned(spark, source_dir, "sales_transactions"), path)
    return customer_sketches.shared_customers(spark, path, start, end)


def find_receipts(
    spark: SparkSession, source_dir: str, start=dt.date(2024, 12, 1), end=dt.date(2024, 12, 31), lake_dir: str | None = None
) -> DataFrame:
    """The stored receipts of everything that was returned in a date range."""
    path = f"{job_lake(spark, source_dir, 'find_receipts', lake_dir)}/{layers.new_name()}"
    receipt_index.add_receipts(fact_sales(spark, source_dir), path)
    returned = cleaned_in_range(spark, source_dir, "sales_returns", "return_date", start, end)
    return receipt_index.find_receipts(returned.where(F.col("return_date").between(F.lit(as_date(start)), F.lit(as_date(end)))), path)


def table_changes(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> DataFrame:
    """The customers' rows that differ between the extract and the next one."""
    path = f"{job_lake(spark, source_dir, 'table_changes', lake_dir)}/customers"
    before, after = (
        changes.store_version(read_table(spark, source_dir, name), path, "customer_id") for name in ("customers", "customers_later")
    )
    return changes.table_changes(spark, before, after)


# ---------------------------------------------------------------- reports


def sql_table_functions(spark: SparkSession, source_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Register the two analytics as SQL table functions; returns sales_metrics(start, end) via SQL."""
    report.register_table_functions(
        spark,
        fact_sales(spark, source_dir),
        fact_sales_item(spark, source_dir),
        fact_returns(spark, source_dir),
        dim_product(spark, source_dir),
    )
    return report.call_table_function(spark, "sales_metrics", start, end)


def period_report(
    spark: SparkSession, source_dir: str, start=DEFAULT_START, end=DEFAULT_END, lake_dir: str | None = None
) -> DataFrame:
    """Write the three report sections for one date range; one row per section."""
    lake = job_lake(spark, source_dir, "period_report", lake_dir)
    out = f"{lake}/reports/{as_date(start).isoformat()}_{as_date(end).isoformat()}/{layers.new_name()}"
    return report.period_report(
        spark,
        _fact_sales_in_range(spark, source_dir, start, end),
        _fact_sales_item_in_range(spark, source_dir, start, end),
        _fact_returns_in_range(spark, source_dir, start, end),
        dim_product(spark, source_dir),
        start,
        end,
        out,
    )


def export_raw_csv(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Export each cleaned table as CSV text, one folder per table; rows written per table."""
    lake = job_lake(spark, source_dir, "export_raw_csv", lake_dir)
    return csv.export_tables(spark, all_cleaned(spark, source_dir), f"{lake}/csv/{layers.new_name()}")
