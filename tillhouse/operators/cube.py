"""Sales totalled by every combination of category, store and month."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.calendar import month_start
from tillhouse.operators.analytics import check_range

SIDES = ("category", "store", "month")
PLACE = ("category_id", "store_id", "month")


def places() -> list[Column]:
    """The place of a line at each of the eight levels; a side that is totalled is null.

    The first bit from the left of ``totalled`` says that the category is totalled, and so on.
    """
    return [
        F.struct(
            F.lit(totalled).alias("totalled"),
            *[F.when(F.lit(not totalled & (4 >> i)), F.col(column)).alias(column) for i, column in enumerate(PLACE)],
        )
        for totalled in range(8)
    ]


def count_ids(lines: DataFrame, column: str, name: str) -> DataFrame:
    """How many different ids of ``column`` occur at each place, as ``name``.

    The places of one id are gathered first. Then an id counts once per place, and
    only the counts, of which there are as many as places, are kept in memory.
    """
    levels = [f"level_{i}" for i in range(8)]
    per_id = (
        lines.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(*[F.collect_set(place).alias(level) for level, place in zip(levels, places(), strict=True)])
    )
    return per_id.select(F.explode(F.concat(*levels)).alias("place")).groupBy("place").agg(F.count(F.lit(1)).alias(name))


def sales_cube(
    sales_items: DataFrame, sales_transactions: DataFrame, products: DataFrame, start: str | dt.date, end: str | dt.date
) -> DataFrame:
    """Units, sales, receipts and customers at every level, from single cells to the total.

    Units and sales are added up per cell, and the levels are made from the
    cells. Receipts and customers are counted distinctly at each level and need
    not add up.
    """
    start, end = check_range(start, end)
    receipts = sales_transactions.where(F.col("transaction_date").between(F.lit(start), F.lit(end))).select(
        "transaction_id", "store_id", "customer_id", month_start("transaction_date").alias("month")
    )
    categories = products.dropDuplicates(["product_id"]).select("product_id", "category_id")
    lines = (
        sales_items.select("transaction_id", "product_id", "quantity", "line_total")
        .join(receipts, "transaction_id")
        .join(categories, "product_id", "left")
    )
    cells = lines.groupBy(*PLACE).agg(F.sum("quantity").alias("units"), F.sum("line_total").alias("gross_sales"))
    parts = [
        cells.select(F.explode(F.array(*places())).alias("place"), "units", "gross_sales"),
        count_ids(lines, "transaction_id", "receipts"),
        count_ids(lines, "customer_id", "customers"),
    ]
    level = F.concat_ws(
        "+", *[F.when(F.col("place.totalled").bitwiseAND(F.lit(4 >> i)) == 0, F.lit(side)) for i, side in enumerate(SIDES)]
    )
    return (
        reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
        .groupBy("place")
        .agg(
            F.coalesce(F.sum("units"), F.lit(0)).alias("units"),
            F.coalesce(F.sum("gross_sales"), F.lit(0)).cast("decimal(24,2)").alias("gross_sales"),
            *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("receipts", "customers")],
        )
        .select(
            F.when(level == "", F.lit("total")).otherwise(level).alias("level"),
            *[F.col(f"place.{column}").alias(column) for column in PLACE],
            "units", "gross_sales", "receipts", "customers",
        )
    )


SALES_CUBE_SQL = """
WITH p AS (SELECT DISTINCT ON (product_id) product_id, category_id FROM c_products),
l AS (SELECT category_id AS c, store_id AS s, CAST(date_trunc('month', transaction_date) AS DATE) AS m, quantity AS q, line_total AS g,
             i.transaction_id AS t, customer_id AS k
      FROM c_sales_items i JOIN c_sales_transactions USING (transaction_id) LEFT JOIN p USING (product_id)
      WHERE transaction_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31')
SELECT CASE grouping(c, s, m) WHEN 0 THEN 'category+store+month' WHEN 1 THEN 'category+store' WHEN 2 THEN 'category+month'
            WHEN 3 THEN 'category' WHEN 4 THEN 'store+month' WHEN 5 THEN 'store' WHEN 6 THEN 'month' ELSE 'total' END,
       c, s, m, coalesce(sum(q), 0), coalesce(sum(g), 0), count(DISTINCT t), count(DISTINCT k)
FROM l GROUP BY CUBE (c, s, m) HAVING count(*) > 0"""

REFERENCE_SQL = {"sales_cube": SALES_CUBE_SQL}
