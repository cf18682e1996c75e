"""Questions a retail team asks of its receipts: loyalty, baskets, vouchers, returns and profit.

All functions take cleaned tables. Each is followed by the same question in
DuckDB SQL, which the tests compare it with.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.calendar import month_start
from tillhouse.operators.analytics import check_range

COMPANIONS = 5


def cohort_retention(sales_transactions: DataFrame, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """How many customers of each first-purchase month buy again in later months, and for how much.

    Receipts are reduced to one row per customer and month before anything
    else, so a frequent buyer costs no more than others.
    """
    start, end = check_range(start, end)
    months = (
        sales_transactions.where(F.col("customer_id").isNotNull() & F.col("transaction_date").between(F.lit(start), F.lit(end)))
        .groupBy("customer_id", month_start("transaction_date").alias("month"))
        .agg(F.sum("net_amount").alias("net"))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    )
    since = F.months_between("month", "cohort_month").cast("int")
    active = months.groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("net").cast("decimal(24,2)").alias("revenue")
    )
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "active_customers", "cohort_size",
        (F.col("active_customers") / F.col("cohort_size") * 100).alias("retention_pct"), "revenue",
    )


COHORT_RETENTION_SQL = """
WITH r AS (
  SELECT customer_id, CAST(date_trunc('month', transaction_date) AS DATE) AS m, net_amount FROM c_sales_transactions
  WHERE customer_id IS NOT NULL AND transaction_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'),
f AS (SELECT customer_id, min(m) AS c FROM r GROUP BY 1),
s AS (SELECT c, count(*) AS n FROM f GROUP BY 1)
SELECT f.c, CAST(date_diff('month', f.c, r.m) AS INT), count(DISTINCT customer_id), any_value(s.n),
       count(DISTINCT customer_id) / any_value(s.n) * 100, sum(net_amount)
FROM r JOIN f USING (customer_id) JOIN s ON s.c = f.c GROUP BY 1, 2"""


def bought_together(sales_items: DataFrame) -> DataFrame:
    """For each product the five others whose receipts overlap most with its own."""
    held = sales_items.where(F.col("product_id").isNotNull() & F.col("transaction_id").isNotNull()).select("transaction_id", "product_id").distinct()
    receipts = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    other = held.select("transaction_id", F.col("product_id").alias("companion_id"))
    pairs = (
        held.join(other, "transaction_id")
        .where(F.col("product_id") < F.col("companion_id"))
        .groupBy("product_id", "companion_id")
        .agg(F.count(F.lit(1)).alias("receipts_together"))
    )
    either = F.col("n") + F.col("companion_n") - F.col("receipts_together")
    rated = (
        pairs.join(receipts, "product_id")
        .join(receipts.select(F.col("product_id").alias("companion_id"), F.col("n").alias("companion_n")), "companion_id")
        .withColumn("overlap", F.col("receipts_together") / either)
    )
    both_ways = rated.select("product_id", "companion_id", "receipts_together", "overlap").unionByName(
        rated.select(F.col("companion_id").alias("product_id"), F.col("product_id").alias("companion_id"), "receipts_together", "overlap")
    )
    best = Window.partitionBy("product_id").orderBy(
        F.col("overlap").desc(), F.col("companion_id").try_cast("decimal(38,0)"), "companion_id"
    )
    return (
        both_ways.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= COMPANIONS)
        .select("product_id", "rank", "companion_id", "receipts_together", "overlap")
    )


BOUGHT_TOGETHER_SQL = """
WITH h AS (SELECT DISTINCT transaction_id AS t, product_id AS p FROM c_sales_items WHERE product_id IS NOT NULL AND transaction_id IS NOT NULL),
n AS (SELECT p, count(*) AS n FROM h GROUP BY 1),
b AS (SELECT a.p AS p, b.p AS q, count(*) AS both_n FROM h a JOIN h b ON a.t = b.t AND a.p <> b.p GROUP BY 1, 2),
o AS (SELECT b.p, b.q, both_n, both_n / (x.n + y.n - both_n) AS overlap FROM b JOIN n x ON x.p = b.p JOIN n y ON y.p = b.q)
SELECT p, CAST(row_number() OVER w AS INT) AS rank, q, both_n, overlap FROM o
WINDOW w AS (PARTITION BY p ORDER BY overlap DESC, CAST(q AS BIGINT)) QUALIFY rank <= 5"""


def voucher_performance(vouchers: DataFrame, voucher_redemptions: DataFrame, sales_transactions: DataFrame) -> DataFrame:
    """What each voucher brought: redemptions, customers, discount given and net revenue of its receipts."""
    codes = vouchers.dropDuplicates(["voucher_id"]).select("voucher_id", "voucher_code")
    used = voucher_redemptions.dropDuplicates(["redemption_id"])
    totals = used.groupBy("voucher_id").agg(
        F.count(F.lit(1)).alias("redemptions"),
        F.countDistinct("customer_id").alias("customers"),
        F.sum("discount_applied").alias("discount_given"),
    )
    revenue = (
        used.select("voucher_id", "transaction_id").distinct()
        .join(sales_transactions.select("transaction_id", "net_amount"), "transaction_id")
        .groupBy("voucher_id").agg(F.sum("net_amount").alias("net_revenue"))
    )
    none = F.lit(0)
    return codes.join(totals, "voucher_id", "left").join(revenue, "voucher_id", "left").select(
        "voucher_id", "voucher_code",
        *[F.coalesce(c, none).cast("bigint").alias(c) for c in ("redemptions", "customers")],
        *[F.coalesce(c, none).cast("decimal(24,2)").alias(c) for c in ("discount_given", "net_revenue")],
    )


VOUCHER_PERFORMANCE_SQL = """
WITH v AS (SELECT DISTINCT ON (voucher_id) * FROM c_vouchers),
r AS (SELECT DISTINCT ON (redemption_id) * FROM c_voucher_redemptions),
n AS (SELECT voucher_id, sum(net_amount) AS net FROM (SELECT DISTINCT voucher_id, transaction_id FROM r)
      JOIN c_sales_transactions USING (transaction_id) GROUP BY 1)
SELECT v.voucher_id, any_value(v.voucher_code), count(r.redemption_id), count(DISTINCT r.customer_id),
       coalesce(sum(discount_applied), 0), coalesce(any_value(net), 0)
FROM v LEFT JOIN r USING (voucher_id) LEFT JOIN n USING (voucher_id) GROUP BY 1"""


def reconcile_returns(sales_returns: DataFrame, sales_items: DataFrame, sales_transactions: DataFrame) -> DataFrame:
    """Flags per return that disagrees with the sale it names.

    A flag is false when a value it needs is missing.
    """
    returns = sales_returns.dropDuplicates(["return_id"])
    lines = sales_items.select(
        "item_id", F.col("transaction_id").alias("line_receipt"), F.col("product_id").alias("line_product"),
        "quantity", "line_total", F.lit(1).alias("found"),
    )
    sold = returns.join(lines, "item_id", "left").groupBy("return_id").agg(
        F.count("found").alias("lines"),
        F.bool_or(F.col("line_receipt") == F.col("transaction_id")).alias("same_receipt"),
        F.bool_or(F.col("line_product") == F.col("product_id")).alias("same_product"),
        F.bool_and(F.col("line_product").isNotNull()).alias("products_known"),
        F.max("quantity").alias("most_units"),
        F.max("line_total").alias("most_money"),
    )
    taken_back = returns.groupBy("item_id").agg(
        F.sum("return_quantity").alias("units_back"), F.sum("refund_amount").alias("money_back")
    )
    dates = sales_transactions.groupBy("transaction_id").agg(F.min("transaction_date").alias("sold_on"))
    joined = returns.join(sold, "return_id").join(taken_back, "item_id", "left").join(dates, "transaction_id", "left")
    has_line = F.col("lines") > 0
    flags = {
        "unknown_line": ~has_line,
        "other_receipt": has_line & ~F.col("same_receipt"),
        "other_product": has_line & F.col("products_known") & ~F.col("same_product"),
        "before_sale": F.col("return_date") < F.col("sold_on"),
        "over_returned": F.col("units_back") > F.col("most_units"),
        "over_refunded": F.col("money_back") > F.col("most_money"),
    }
    return joined.select("return_id", *[F.coalesce(c, F.lit(False)).alias(name) for name, c in flags.items()])


RECONCILE_RETURNS_SQL = """
WITH r AS (SELECT DISTINCT ON (return_id) * FROM c_sales_returns),
b AS (SELECT item_id, sum(return_quantity) AS q, sum(refund_amount) AS m FROM r GROUP BY 1),
l AS (SELECT item_id, list(transaction_id) AS ts, list(product_id) AS ps, count(*) = count(product_id) AS known,
             max(quantity) AS q, max(line_total) AS m FROM c_sales_items GROUP BY 1),
d AS (SELECT transaction_id, min(transaction_date) AS day FROM c_sales_transactions GROUP BY 1)
SELECT return_id, l.item_id IS NULL, coalesce(NOT list_contains(ts, r.transaction_id), FALSE),
       coalesce(known AND NOT list_contains(ps, r.product_id), FALSE), coalesce(return_date < day, FALSE),
       coalesce(b.q > l.q, FALSE), coalesce(b.m > l.m, FALSE)
FROM r LEFT JOIN l USING (item_id) LEFT JOIN b USING (item_id) LEFT JOIN d ON d.transaction_id = r.transaction_id"""


def product_profitability(
    products: DataFrame, sales_items: DataFrame, sales_transactions: DataFrame, returned: DataFrame,
    start: str | dt.date, end: str | dt.date,
) -> DataFrame:
    """What each product earned: sales less its share of receipt discounts, refunds and purchase cost.

    ``returned`` holds the refunds per product of the same date range. A
    product without a cost price has no cost and no margin.
    """
    start, end = check_range(start, end)
    amount = F.coalesce("line_total", F.lit(0))
    whole = sales_items.groupBy("transaction_id").agg(F.sum(amount).alias("receipt_total"))
    receipts = (
        sales_transactions.where(F.col("transaction_date").between(F.lit(start), F.lit(end)))
        .select("transaction_id", "discount_amount")
        .join(whole, "transaction_id")
    )
    share = F.when(
        F.col("receipt_total") != 0,
        F.col("discount_amount").cast("double") * amount.cast("double") / F.col("receipt_total").cast("double"),
    )
    sold = sales_items.join(receipts, "transaction_id").groupBy("product_id").agg(
        F.sum("quantity").alias("sold_quantity"), F.sum("line_total").alias("gross_sales"), F.sum(share).alias("discounts")
    )
    money = "decimal(24,2)"
    listed = products.dropDuplicates(["product_id"]).select("product_id", "cost_price")
    totals = listed.join(sold, "product_id", "left").join(returned.select("product_id", "refund_amount"), "product_id", "left").select(
        "product_id",
        F.coalesce("sold_quantity", F.lit(0)).cast("bigint").alias("sold_quantity"),
        F.coalesce("gross_sales", F.lit(0)).cast(money).alias("gross_sales"),
        F.coalesce("discounts", F.lit(0.0)).alias("discounts"),
        F.coalesce("refund_amount", F.lit(0)).cast(money).alias("refunds"),
        "cost_price",
    ).withColumn("cost", (F.col("sold_quantity") * F.col("cost_price")).cast(money))
    margin = (F.col("gross_sales") - F.col("refunds") - F.col("cost")).cast("double") - F.col("discounts")
    return totals.drop("cost_price").withColumn("margin", margin)


PRODUCT_PROFITABILITY_SQL = """
WITH t AS (SELECT transaction_id, sum(line_total) AS total FROM c_sales_items GROUP BY 1),
s AS (SELECT product_id, sum(quantity) AS q, sum(line_total) AS g,
             sum(CASE WHEN total <> 0 THEN CAST(discount_amount AS DOUBLE) * line_total / total END) AS d
      FROM c_sales_items JOIN c_sales_transactions USING (transaction_id) JOIN t USING (transaction_id)
      WHERE transaction_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31' GROUP BY 1),
b AS (SELECT product_id, sum(refund_amount) AS m FROM c_sales_returns
      WHERE lower(refund_status) = 'processed' AND return_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31' GROUP BY 1),
p AS (SELECT DISTINCT ON (product_id) product_id, cost_price FROM c_products)
SELECT product_id, coalesce(q, 0), coalesce(g, 0), coalesce(d, 0), coalesce(m, 0), coalesce(q, 0) * cost_price,
       coalesce(g, 0) - coalesce(d, 0) - coalesce(m, 0) - coalesce(q, 0) * cost_price
FROM p LEFT JOIN s USING (product_id) LEFT JOIN b USING (product_id)"""

REFERENCE_SQL = {
    "cohort_retention": COHORT_RETENTION_SQL,
    "bought_together": BOUGHT_TOGETHER_SQL,
    "voucher_performance": VOUCHER_PERFORMANCE_SQL,
    "reconcile_returns": RECONCILE_RETURNS_SQL,
    "product_profitability": PRODUCT_PROFITABILITY_SQL,
}
