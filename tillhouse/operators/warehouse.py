"""Built-model warehouse: four dimensions and three facts.

Each builder takes cleaned source tables and returns the warehouse table as
a lazy DataFrame. No builder reads another's output, so the seven plans are
independent and can be written in any order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.calendar import (
    as_date,
    date_key,
    day_name,
    month_name,
    week_of_year_sunday,
)

CALENDAR_START = dt.date(2023, 1, 1)
CALENDAR_END = dt.date(2024, 12, 31)

DIM_CUSTOMER_COLUMNS = (
    "customer_id", "first_name", "last_name", "email", "phone", "city",
    "registration_date", "loyalty_tier",
)
FACT_RETURNS_COLUMNS = (
    "return_id", "transaction_id", "item_id", "customer_id", "product_id",
    "return_date", "return_quantity", "refund_amount", "return_reason", "refund_status",
)


def calendar_days(spark: SparkSession, start: str | dt.date, end: str | dt.date) -> DataFrame:
    start, end = as_date(start), as_date(end)
    if end < start:
        raise ValueError(f"calendar end {end} is before start {start}")
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias("d")
    )


def dim_date(
    spark: SparkSession,
    start: str | dt.date = CALENDAR_START,
    end: str | dt.date = CALENDAR_END,
) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, with calendar parts.

    Weeks start on Sunday and are numbered from 0; day 1 of the week is Sunday.
    """
    d = F.col("d")
    return calendar_days(spark, start, end).select(
        date_key(d).alias("date_key"),
        d.alias("calendar_date"),
        F.dayofweek(d).alias("day_of_week"),
        day_name(d).alias("day_name"),
        F.dayofmonth(d).alias("day_of_month"),
        week_of_year_sunday(d).alias("week_of_year"),
        F.month(d).alias("month"),
        month_name(d).alias("month_name"),
        F.quarter(d).alias("quarter"),
        F.year(d).alias("year"),
    )


def dim_store(sales_transactions: DataFrame) -> DataFrame:
    """Distinct non-null store ids seen in sales (there is no store master)."""
    return sales_transactions.select("store_id").where(F.col("store_id").isNotNull()).distinct()


def dim_customer(customers: DataFrame) -> DataFrame:
    """Eight-column projection of customers, no history, no deduplication."""
    return customers.select(*DIM_CUSTOMER_COLUMNS)


def dim_product(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Products with their category name; uncategorised and inactive products kept."""
    cats = categories.select("category_id", "category_name")
    return products.select(
        "product_id", "product_name", "category_id", "unit_price"
    ).join(cats, "category_id", "left").select(
        "product_id", "product_name", "category_id", "category_name", "unit_price"
    )


def fact_sales(sales_transactions: DataFrame) -> DataFrame:
    """Receipt grain; the receipt total is the gross amount."""
    return sales_transactions.select(
        "transaction_id",
        "customer_id",
        "store_id",
        "transaction_date",
        "transaction_time",
        "payment_method",
        F.col("total_amount").alias("gross_amount"),
        "discount_amount",
        "tax_amount",
        "net_amount",
    )


def fact_sales_item(sales_items: DataFrame, sales_transactions: DataFrame) -> DataFrame:
    """Line grain with the receipt's date; lines without a receipt are dropped.

    Both sides are large and keyed by transaction id, which is close to
    unique, so this is a shuffled equi-join without hot keys.
    """
    headers = sales_transactions.select("transaction_id", "transaction_date")
    lines = sales_items.select(
        "item_id", "transaction_id", "product_id", "quantity", "unit_price", "line_total"
    )
    return lines.join(headers, "transaction_id", "inner").select(
        "item_id",
        "transaction_id",
        "product_id",
        "transaction_date",
        "quantity",
        "unit_price",
        "line_total",
    )


def fact_returns(sales_returns: DataFrame) -> DataFrame:
    """Return-event grain, every status, text unchanged."""
    return sales_returns.select(*FACT_RETURNS_COLUMNS)


BUILT_TABLES = (
    "dim_date",
    "dim_store",
    "dim_customer",
    "dim_product",
    "fact_sales",
    "fact_sales_item",
    "fact_returns",
)


def build_warehouse_tables(
    spark: SparkSession,
    clean: dict[str, DataFrame],
    calendar_start: str | dt.date = CALENDAR_START,
    calendar_end: str | dt.date = CALENDAR_END,
) -> dict[str, DataFrame]:
    """The seven built-model tables from cleaned source tables, lazily."""
    return {
        "dim_date": dim_date(spark, calendar_start, calendar_end),
        "dim_store": dim_store(clean["sales_transactions"]),
        "dim_customer": dim_customer(clean["customers"]),
        "dim_product": dim_product(clean["products"], clean["categories"]),
        "fact_sales": fact_sales(clean["sales_transactions"]),
        "fact_sales_item": fact_sales_item(clean["sales_items"], clean["sales_transactions"]),
        "fact_returns": fact_returns(clean["sales_returns"]),
    }
