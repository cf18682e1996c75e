"""Building the keyed star schema into the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators import star
from tillhouse.operators.checks import key_counts
from tillhouse.sources import layers


# The natural ids that the star tables are keyed by.
KEYED_IDS = (
    ("customers", "customer_id"),
    ("products", "product_id"),
    ("sales_transactions", "store_id"),
    ("sales_transactions", "transaction_id"),
    ("sales_items", "item_id"),
    ("sales_returns", "return_id"),
)


class KeyCollisionError(ValueError):
    """Different natural ids share a surrogate key."""

    def __init__(self, collisions: dict[str, int]):
        self.collisions = collisions
        super().__init__(f"different ids share a surrogate key: {collisions}")


def check_key_collisions(cleaned: dict[str, DataFrame]) -> None:
    """Raise if two different ids of a table get the same surrogate key.

    A key spelled like its id is the id itself, so a collision needs an id
    spelled otherwise. Those are rare, and only rows with their keys are compared.
    """
    collisions = {}
    for name, column in KEYED_IDS:
        ids = cleaned[name].select(F.col(column).alias("id"), star.surrogate_key(column).alias("key"))
        respelled = ids.where(~F.col("key").cast("string").eqNullSafe(F.col("id"))).select("key").distinct()
        spelling = F.coalesce("id", F.lit(""))
        shared = ids.join(respelled, "key", "left_semi").groupBy("key").agg(
            (F.min(spelling) != F.max(spelling)).alias("clash")
        )
        count = shared.where("clash").count()
        if count:
            collisions[f"{name}.{column}"] = count
    if collisions:
        raise KeyCollisionError(collisions)


def build_star_schema(spark: SparkSession, cleaned: dict[str, DataFrame], lake_dir: str) -> DataFrame:
    """Write four keyed dimensions, then three keyed facts that look up their keys.

    Facts resolve keys against the dimensions as stored, so the facts always
    agree with what was written. Only the seven star tables are replaced.
    Returns one row per table with its rows and surplus rows per surrogate
    key, which come from repeated source rows. Two different ids with the same
    key fail the build before any table is replaced.
    """
    check_key_collisions(cleaned)
    layers.ensure_namespace(spark, lake_dir, layers.STAR)

    def loc(name: str) -> str:
        return layers.table_location(lake_dir, layers.STAR, name)

    dims = {
        "star_dim_date": star.star_dim_date(spark),
        "star_dim_store": star.star_dim_store(cleaned["sales_transactions"]),
        "star_dim_customer": star.star_dim_customer(cleaned["customers"]),
        "star_dim_product": star.star_dim_product(cleaned["products"], cleaned["categories"]),
    }
    counts: dict[str, int] = {}
    for name, df in dims.items():
        counts[name] = layers.write_table(df, loc(name))
    stored_customer = layers.read_stored(spark, loc("star_dim_customer"))
    stored_product = layers.read_stored(spark, loc("star_dim_product"))
    counts["star_fact_sales"] = layers.write_table(
        star.star_fact_sales(cleaned["sales_transactions"], cleaned["sales_items"], stored_customer), loc("star_fact_sales")
    )
    # The receipts have their keys by now, so lines take them from there.
    stored_sales = layers.read_stored(spark, loc("star_fact_sales"))
    facts = {
        "star_fact_sales_item": star.lines_of_keyed_receipts(cleaned["sales_items"], stored_sales, stored_product),
        "star_fact_returns": star.star_fact_returns(cleaned["sales_returns"], stored_customer, stored_product),
    }
    for name, df in facts.items():
        counts[name] = layers.write_table(df, loc(name))
    rows = []
    for name in (*star.STAR_DIMENSIONS, *star.STAR_FACTS):
        key = star.STAR_KEYS[name]
        surplus = key_counts(layers.read_stored(spark, loc(name)).select(key), key).agg(
            F.sum(F.col("_n") - 1)
        ).first()[0]
        rows.append((name, counts[name], int(surplus or 0)))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, key_collisions bigint")
