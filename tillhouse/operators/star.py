"""Keyed star schema: dimensions and facts with surrogate and date keys.

A surrogate key is the whole-number value of the natural id, so it is stable
across rebuilds and needs no key table; an id that is not a whole number
gets a 64-bit hash of its text. Facts resolve their customer and product
keys by checking that the id exists in the dimension: the check joins
against the dimension's *distinct* ids, so a repeated dimension row never
repeats a fact row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.calendar import date_key, day_name, month_name, week_of_year_sunday
from tillhouse.functions.parsing import normalize_time_text
from tillhouse.operators.checks import key_counts
from tillhouse.operators.warehouse import CALENDAR_END, CALENDAR_START, calendar_days


def surrogate_key(natural_id: Column | str) -> Column:
    """Whole-number value of the id; a hash of the text otherwise.

    Hashes are negative and a null id has one of its own, so neither takes
    the key of an ordinary id.
    """
    c = F.col(natural_id) if isinstance(natural_id, str) else natural_id
    hashed = F.xxhash64(F.coalesce(c.cast("string"), F.lit("\x00missing")))
    return F.coalesce(c.try_cast("bigint"), hashed.bitwiseOR(F.lit(-(2**63))))


def lookup_key(natural_id: Column | str) -> Column:
    """Key of an id that is known to exist; null ids give null keys."""
    c = F.col(natural_id) if isinstance(natural_id, str) else natural_id
    return F.when(c.isNotNull(), surrogate_key(c))


def with_existence(
    df: DataFrame, column: str, dimension_ids: DataFrame, flag: str
) -> DataFrame:
    """Add ``flag``: whether ``df[column]`` is among ``dimension_ids``' distinct ids.

    Null ids never match; they are joined on a per-row hash instead of null,
    so they spread over all partitions rather than gathering in one. Hot ids
    are split by adaptive execution, which also broadcasts small dimensions.
    """
    ids = dimension_ids.where(F.col("_id").isNotNull()).distinct().withColumn(flag, F.lit(True))
    probe = F.coalesce(
        F.col(column), F.concat(F.lit("\u0000"), F.xxhash64(*[F.col(c) for c in df.columns]).cast("string"))
    )
    joined = df.withColumn("_probe", probe).join(ids, F.col("_probe") == ids["_id"], "left")
    return joined.drop("_probe", "_id").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def key_report(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """rows, distinct keys and surplus rows for one keyed table."""
    counts = key_counts(df.select(key), key)
    return counts.agg(
        F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).cast("bigint").alias("keys")
    ).select(
        F.lit(table_name).alias("table_name"),
        F.coalesce("rows", F.lit(0).cast("bigint")).alias("rows"),
        "keys",
        (F.coalesce("rows", F.lit(0).cast("bigint")) - F.col("keys")).alias("surplus"),
    )


def assign_surrogate_keys(cleaned: dict[str, DataFrame]) -> DataFrame:
    """Surrogate keys for five keyed tables and how many rows share a key."""
    frames = []
    for name in ("customers", "products", "sales_transactions", "sales_items", "sales_returns"):
        df = cleaned[name]
        first = df.columns[0]
        frames.append(key_report(df.select(surrogate_key(first).alias("_key")), "_key", name))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ------------------------------------------------------------ dimensions


def star_dim_date(
    spark: SparkSession, start: str | dt.date = CALENDAR_START, end: str | dt.date = CALENDAR_END
) -> DataFrame:
    d = F.col("d")
    return calendar_days(spark, start, end).select(
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        month_name(d).alias("month_name"),
        week_of_year_sunday(d).alias("week_of_year"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofweek(d).alias("day_of_week"),
        day_name(d).alias("day_name"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
    )


def star_dim_store(sales_transactions: DataFrame, stores: DataFrame | None = None) -> DataFrame:
    """Keyed stores seen in sales; attributes come from a store master if one is given."""
    ids = sales_transactions.select("store_id").where(F.col("store_id").isNotNull()).distinct()
    if stores is not None:
        master = stores.groupBy("store_id").agg(
            F.min("store_name").alias("store_name"), F.min("city").alias("city"), F.min("is_active").alias("is_active")
        )
        ids = ids.join(master, "store_id", "left")
    else:
        ids = ids.select(
            "store_id",
            F.lit(None).cast("string").alias("store_name"),
            F.lit(None).cast("string").alias("city"),
            F.lit(None).cast("boolean").alias("is_active"),
        )
    return ids.select(surrogate_key("store_id").alias("store_key"), "store_id", "store_name", "city", "is_active")


def star_dim_customer(customers: DataFrame) -> DataFrame:
    return customers.select(
        surrogate_key("customer_id").alias("customer_key"),
        "customer_id", "first_name", "last_name", "email", "phone", "city",
        "registration_date", "loyalty_tier",
    )


def star_dim_product(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Keyed products with category name, cost and active flag; one row per product row."""
    names = (
        categories.where(F.col("category_id").isNotNull())
        .groupBy("category_id")
        .agg(F.min("category_name").alias("category_name"))
    )
    return products.join(names, "category_id", "left").select(
        surrogate_key("product_id").alias("product_key"),
        "product_id", "product_name", "category_id", "category_name",
        "unit_price", "cost_price", "is_active",
    )


# ------------------------------------------------------------ facts

def _customer_ids(dim_customer: DataFrame) -> DataFrame:
    return dim_customer.select(F.col("customer_id").alias("_id"))


def _product_ids(dim_product: DataFrame) -> DataFrame:
    return dim_product.select(F.col("product_id").alias("_id"))


def star_fact_sales(
    sales_transactions: DataFrame, sales_items: DataFrame, dim_customer: DataFrame
) -> DataFrame:
    """Keyed receipts with date, store and customer keys, a timestamp and a line count."""
    lines = (
        sales_items.where(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(F.count(F.lit(1)).alias("item_count"))
    )
    receipts = with_existence(
        sales_transactions, "customer_id", _customer_ids(dim_customer), "_cust_ok"
    ).join(lines, "transaction_id", "left")
    time_text = normalize_time_text(F.col("transaction_time"))
    ts = F.when(
        F.col("transaction_date").isNotNull() & time_text.isNotNull(),
        F.to_timestamp_ntz(F.concat_ws(" ", F.col("transaction_date").cast("string"), time_text)),
    )
    return receipts.select(
        surrogate_key("transaction_id").alias("sales_key"),
        "transaction_id",
        date_key("transaction_date").alias("date_key"),
        lookup_key("store_id").alias("store_key"),
        F.when(F.col("_cust_ok"), lookup_key("customer_id")).alias("customer_key"),
        ts.alias("transaction_ts"),
        "payment_method",
        F.col("total_amount").alias("gross_amount"),
        "discount_amount",
        "tax_amount",
        "net_amount",
        F.coalesce("item_count", F.lit(0)).cast("bigint").alias("item_count"),
    )


def star_fact_sales_item(
    sales_items: DataFrame,
    sales_transactions: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
) -> DataFrame:
    """Keyed lines with the receipt's date, store and customer keys and the product key."""
    # Customers are looked up on the receipts, of which there are fewer than lines.
    receipts = with_existence(
        sales_transactions.select("transaction_id", "transaction_date", "store_id", "customer_id"),
        "customer_id", _customer_ids(dim_customer), "_cust_ok",
    ).select(
        "transaction_id",
        date_key("transaction_date").alias("date_key"),
        lookup_key("store_id").alias("store_key"),
        F.when(F.col("_cust_ok"), lookup_key("customer_id")).alias("customer_key"),
    )
    return lines_of_keyed_receipts(sales_items, receipts, dim_product)


def lines_of_keyed_receipts(sales_items: DataFrame, receipts: DataFrame, dim_product: DataFrame) -> DataFrame:
    """As ``star_fact_sales_item``, for receipts that have their keys already, as in ``star_fact_sales``."""
    lines = sales_items.select(
        "item_id", "transaction_id", "product_id", "quantity", "unit_price", "line_total"
    ).join(receipts.select("transaction_id", "date_key", "store_key", "customer_key"), "transaction_id", "inner")
    lines = with_existence(lines, "product_id", _product_ids(dim_product), "_prod_ok")
    return lines.select(
        surrogate_key("item_id").alias("sales_item_key"),
        "item_id",
        "transaction_id",
        "date_key",
        "store_key",
        "customer_key",
        F.when(F.col("_prod_ok"), lookup_key("product_id")).alias("product_key"),
        "quantity",
        "unit_price",
        "line_total",
    )


def star_fact_returns(
    sales_returns: DataFrame, dim_customer: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """Keyed returns by return date, customer and product, any status."""
    r = with_existence(sales_returns, "customer_id", _customer_ids(dim_customer), "_cust_ok")
    r = with_existence(r, "product_id", _product_ids(dim_product), "_prod_ok")
    return r.select(
        surrogate_key("return_id").alias("return_key"),
        "return_id",
        "transaction_id",
        "item_id",
        date_key("return_date").alias("date_key"),
        F.when(F.col("_cust_ok"), lookup_key("customer_id")).alias("customer_key"),
        F.when(F.col("_prod_ok"), lookup_key("product_id")).alias("product_key"),
        "return_quantity",
        "refund_amount",
        "return_reason",
        "refund_status",
    )


STAR_DIMENSIONS = ("star_dim_date", "star_dim_store", "star_dim_customer", "star_dim_product")
STAR_FACTS = ("star_fact_sales", "star_fact_sales_item", "star_fact_returns")
STAR_KEYS = {
    "star_dim_date": "date_key",
    "star_dim_store": "store_key",
    "star_dim_customer": "customer_key",
    "star_dim_product": "product_key",
    "star_fact_sales": "sales_key",
    "star_fact_sales_item": "sales_item_key",
    "star_fact_returns": "return_key",
}

__all__ = [
    "assign_surrogate_keys",
    "star_dim_customer",
    "star_dim_date",
    "star_dim_product",
    "star_dim_store",
    "star_fact_returns",
    "star_fact_sales",
    "star_fact_sales_item",
    "surrogate_key",
]
