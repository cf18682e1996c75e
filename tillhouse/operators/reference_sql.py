"""Reference SQL (DuckDB dialect) stating what the exactly defined queries return.

These are test oracles written independently of the Spark code: the same
cleaning rules and query definitions expressed as DuckDB SQL over the raw
source tables (registered as views under their table names). ``query_sql``
prefixes each query with the cleaning CTEs it uses (``c_<table>``).
"""

from __future__ import annotations

import re

from tillhouse.operators import cube, insights, loyalty, timelines
from tillhouse.plans import table_changes

_STRIP = "regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def _strip(x: str) -> str:
    return _STRIP.format(x=x)


def _dec(x: str) -> str:
    s = _strip(f"CAST({x} AS VARCHAR)")
    return f"(CASE WHEN regexp_matches({s}, '^-?[0-9]+(\\.[0-9]+)?$') THEN TRY_CAST({s} AS DECIMAL(38,18)) END)"


def _money(x: str, t: str = "DECIMAL(14,2)") -> str:
    return f"TRY_CAST(round_even({_dec(x)}, 2) AS {t})"


def _count(x: str) -> str:
    d = _dec(x)
    return f"(CASE WHEN {d} % 1 = 0 THEN TRY_CAST({d} AS BIGINT) END)"


def _date(x: str) -> str:
    return (
        f"(CASE WHEN regexp_matches({x}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{1,2}}:[0-9]{{2}}(:[0-9]{{2}}(\\.[0-9]+)?)?)?$') "
        f"THEN TRY_CAST(substr({x}, 1, 10) AS DATE) END)"
    )


def _bool(x: str) -> str:
    v = f"lower({_strip(x)})"
    return (
        f"(CASE WHEN {v} IN ('true', '1', 'yes', 'y') THEN TRUE "
        f"WHEN {v} IN ('false', '0', 'no', 'n') THEN FALSE END)"
    )


def _phone(x: str) -> str:
    s = _strip(x)
    pat = "'^[+-]?([0-9]+)(\\.([0-9]+))?$'"
    whole = f"regexp_extract({s}, {pat}, 1)"
    frac = f"regexp_extract({s}, {pat}, 3)"
    digits = f"(CASE WHEN ltrim({whole}, '0') = '' THEN '0' ELSE ltrim({whole}, '0') END)"
    return f"(CASE WHEN regexp_matches({s}, {pat}) AND ({frac} = '' OR regexp_matches({frac}, '^0+$')) THEN {digits} END)"


def _id(x: str) -> str:
    return f"CAST({x} AS VARCHAR)"


CLEAN_SQL: dict[str, str] = {
    "categories": f"SELECT {_id('category_id')} AS category_id, category_name, description FROM categories",
    "products": f"""SELECT {_id('product_id')} AS product_id, product_name, {_id('category_id')} AS category_id,
        {_money('unit_price', 'DECIMAL(12,2)')} AS unit_price, {_money('cost_price', 'DECIMAL(12,2)')} AS cost_price,
        {_count('stock_quantity')} AS stock_quantity, {_bool('is_active')} AS is_active FROM products""",
    "customers": f"""SELECT {_id('customer_id')} AS customer_id, first_name, last_name, email, {_phone('phone')} AS phone,
        city, {_date('registration_date')} AS registration_date, loyalty_tier FROM customers""",
    "sales_transactions": f"""SELECT {_id('transaction_id')} AS transaction_id, {_id('customer_id')} AS customer_id,
        {_id('store_id')} AS store_id, {_date('transaction_date')} AS transaction_date, transaction_time, payment_method,
        {_money('total_amount')} AS total_amount, {_money('discount_amount')} AS discount_amount,
        {_money('tax_amount')} AS tax_amount, {_money('net_amount')} AS net_amount FROM sales_transactions""",
    "sales_items": f"""SELECT {_id('item_id')} AS item_id, {_id('transaction_id')} AS transaction_id,
        {_id('product_id')} AS product_id, {_count('quantity')} AS quantity,
        {_money('unit_price', 'DECIMAL(12,2)')} AS unit_price, {_money('line_total')} AS line_total FROM sales_items""",
    "vouchers": f"""SELECT {_id('voucher_id')} AS voucher_id, voucher_code, voucher_type,
        {_money('discount_value', 'DECIMAL(12,2)')} AS discount_value,
        {_money('min_purchase_amount', 'DECIMAL(12,2)')} AS min_purchase_amount,
        {_money('max_discount_amount', 'DECIMAL(12,2)')} AS max_discount_amount,
        {_date('valid_from')} AS valid_from, {_date('valid_to')} AS valid_to, {_bool('is_active')} AS is_active FROM vouchers""",
    "voucher_redemptions": f"""SELECT {_id('redemption_id')} AS redemption_id, {_id('voucher_id')} AS voucher_id,
        {_id('transaction_id')} AS transaction_id, {_id('customer_id')} AS customer_id,
        {_date('redemption_date')} AS redemption_date, {_money('discount_applied')} AS discount_applied FROM voucher_redemptions""",
    "sales_returns": f"""SELECT {_id('return_id')} AS return_id, {_id('transaction_id')} AS transaction_id,
        {_id('item_id')} AS item_id, {_id('customer_id')} AS customer_id, {_id('product_id')} AS product_id,
        {_date('return_date')} AS return_date, {_count('return_quantity')} AS return_quantity, return_reason,
        {_money('refund_amount')} AS refund_amount, refund_status FROM sales_returns""",
}

RANGE = "DATE '2023-01-01' AND DATE '2024-12-31'"

MONTHLY_SALES_SQL = f"""
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month,
       sum(net_amount) AS total_revenue, sum(total_amount) AS gross_sales,
       sum(discount_amount) AS discounts, sum(tax_amount) AS tax_amount,
       count(*) AS transaction_count
FROM c_sales_transactions
WHERE transaction_date BETWEEN {RANGE}
GROUP BY 1
ORDER BY 1"""

_PCT = "CASE WHEN {e} <> 0 THEN CAST(total_revenue - {e} AS DOUBLE) / CAST({e} AS DOUBLE) * 100 END"

SALES_METRICS_SQL = f"""
WITH m AS ({MONTHLY_SALES_SQL}),
g AS (SELECT *, lag(total_revenue, 1) OVER (ORDER BY month) AS previous_month_revenue,
                lag(total_revenue, 12) OVER (ORDER BY month) AS prior_year_revenue FROM m)
SELECT month, total_revenue, gross_sales, discounts, tax_amount, transaction_count,
       previous_month_revenue, {_PCT.format(e='previous_month_revenue')} AS mom_revenue_pct,
       prior_year_revenue, {_PCT.format(e='prior_year_revenue')} AS yoy_revenue_pct
FROM g ORDER BY month"""

MOM_GROWTH_SQL = f"""
WITH s AS ({SALES_METRICS_SQL})
SELECT month, total_revenue, previous_month_revenue, mom_revenue_pct FROM s ORDER BY month"""

YOY_GROWTH_SQL = f"""
WITH s AS ({SALES_METRICS_SQL})
SELECT month, total_revenue, prior_year_revenue, yoy_revenue_pct FROM s ORDER BY month"""

SALES_METRICS_CALENDAR_SQL = f"""
WITH m AS ({MONTHLY_SALES_SQL}),
g AS (SELECT m.*, p.total_revenue AS previous_month_revenue, y.total_revenue AS prior_year_revenue
      FROM m LEFT JOIN m p ON p.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)
             LEFT JOIN m y ON y.month = CAST(m.month - INTERVAL 12 MONTH AS DATE))
SELECT month, total_revenue, gross_sales, discounts, tax_amount, transaction_count,
       previous_month_revenue, {_PCT.format(e='previous_month_revenue')} AS mom_revenue_pct,
       prior_year_revenue, {_PCT.format(e='prior_year_revenue')} AS yoy_revenue_pct
FROM g ORDER BY month"""

PRODUCT_SALES_SQL = f"""
SELECT i.product_id, CAST(sum(i.quantity) AS BIGINT) AS sold_qty, sum(i.line_total) AS gross_sales
FROM c_sales_items i JOIN c_sales_transactions t ON i.transaction_id = t.transaction_id
WHERE t.transaction_date BETWEEN {RANGE}
GROUP BY i.product_id"""

PRODUCT_RETURNS_SQL = f"""
SELECT product_id, CAST(sum(return_quantity) AS BIGINT) AS returned_qty,
       sum(CASE WHEN lower(refund_status) = 'processed' THEN refund_amount ELSE 0 END) AS refund_amount
FROM c_sales_returns
WHERE return_date BETWEEN {RANGE}
GROUP BY product_id"""

RETURNS_ANALYSIS_SQL = f"""
WITH s AS ({PRODUCT_SALES_SQL}), r AS ({PRODUCT_RETURNS_SQL}),
d AS (SELECT p.product_id, p.category_id, c.category_name
      FROM c_products p LEFT JOIN c_categories c ON p.category_id = c.category_id),
g AS (SELECT d.category_id, d.category_name,
             CAST(coalesce(sum(coalesce(s.sold_qty, 0)), 0) AS BIGINT) AS sold_quantity,
             CAST(coalesce(sum(coalesce(r.returned_qty, 0)), 0) AS BIGINT) AS returned_quantity,
             coalesce(sum(coalesce(r.refund_amount, 0)), 0) AS revenue_impact
      FROM d LEFT JOIN s ON d.product_id = s.product_id LEFT JOIN r ON d.product_id = r.product_id
      GROUP BY d.category_id, d.category_name)
SELECT category_id, category_name, sold_quantity, returned_quantity,
       CASE WHEN sold_quantity <> 0 THEN CAST(returned_quantity AS DOUBLE) / CAST(sold_quantity AS DOUBLE) * 100 END
         AS return_rate_pct,
       revenue_impact
FROM g ORDER BY revenue_impact DESC, category_name ASC NULLS FIRST, category_id ASC NULLS FIRST"""

RETURNED_SHARE_SQL = f"""
WITH a AS ({RETURNS_ANALYSIS_SQL}),
k AS (SELECT *, row_number() OVER (ORDER BY revenue_impact DESC, category_name ASC NULLS FIRST,
                                   category_id ASC NULLS FIRST) AS rn
      FROM a WHERE returned_quantity <> 0),
w AS (SELECT *, sum(returned_quantity) OVER () AS total,
             sum(returned_quantity) OVER (ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS upto
      FROM k)
SELECT category_id, category_name, returned_quantity,
       CAST(returned_quantity AS DOUBLE) / CAST(total AS DOUBLE) * 100 AS share_pct,
       CAST(upto - returned_quantity AS DOUBLE) / CAST(total AS DOUBLE) * 100 AS start_pct,
       CAST(upto AS DOUBLE) / CAST(total AS DOUBLE) * 100 AS end_pct
FROM w ORDER BY rn"""

_TABLE_KEYS = [
    ("categories", "category_id"), ("products", "product_id"), ("customers", "customer_id"),
    ("sales_transactions", "transaction_id"), ("sales_items", "item_id"), ("vouchers", "voucher_id"),
    ("voucher_redemptions", "redemption_id"), ("sales_returns", "return_id"),
]

CHECK_PK_NULLS_SQL = "\nUNION ALL\n".join(
    f"SELECT 'pk_null' AS \"check\", '{t}' AS table_name, '{k}' AS column_name, "
    f"CAST(count(*) FILTER (WHERE {k} IS NULL) AS BIGINT) AS violations FROM c_{t}"
    for t, k in _TABLE_KEYS
)

CHECK_PK_DUPLICATES_SQL = "\nUNION ALL\n".join(
    f"SELECT 'pk_duplicate' AS \"check\", '{t}' AS table_name, '{k}' AS column_name, "
    f"CAST(count(*) - count(DISTINCT coalesce({k}, '\u0001null')) AS BIGINT) AS violations FROM c_{t}"
    for t, k in _TABLE_KEYS
)

_REFS = [
    ("products", "category_id", "categories", "category_id"),
    ("sales_transactions", "customer_id", "customers", "customer_id"),
    ("sales_items", "transaction_id", "sales_transactions", "transaction_id"),
    ("sales_items", "product_id", "products", "product_id"),
    ("voucher_redemptions", "voucher_id", "vouchers", "voucher_id"),
    ("voucher_redemptions", "transaction_id", "sales_transactions", "transaction_id"),
    ("voucher_redemptions", "customer_id", "customers", "customer_id"),
    ("sales_returns", "transaction_id", "sales_transactions", "transaction_id"),
    ("sales_returns", "item_id", "sales_items", "item_id"),
    ("sales_returns", "customer_id", "customers", "customer_id"),
    ("sales_returns", "product_id", "products", "product_id"),
]

CHECK_FK_ORPHANS_SQL = "\nUNION ALL\n".join(
    f"SELECT 'fk_orphan' AS \"check\", '{c}' AS table_name, '{cc}' AS column_name, "
    f"CAST(count(*) AS BIGINT) AS violations FROM c_{c} x "
    f"WHERE x.{cc} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM c_{p} y WHERE y.{pc} = x.{cc})"
    for c, cc, p, pc in _REFS
)

CHECK_LINE_TOTALS_SQL = """
SELECT 'line_total' AS "check", 'sales_items' AS table_name, 'line_total' AS column_name,
       CAST(count(*) FILTER (WHERE round_even(coalesce(line_total, 0), 2)
                                  <> round_even(coalesce(quantity * unit_price, 0), 2)) AS BIGINT) AS violations
FROM c_sales_items"""

VALIDATE_TABLES_SQL = "\nUNION ALL\n".join(
    [CHECK_PK_NULLS_SQL, CHECK_PK_DUPLICATES_SQL, CHECK_FK_ORPHANS_SQL, CHECK_LINE_TOTALS_SQL]
)

CHECK_TRANSACTION_TOTALS_SQL = """
SELECT 'transaction_total' AS "check", 'sales_transactions' AS table_name, 'total_amount' AS column_name,
       CAST(count(*) FILTER (WHERE coalesce(t.total_amount, 0) <> coalesce(s.lines, 0)) AS BIGINT) AS violations
FROM c_sales_transactions t
LEFT JOIN (SELECT transaction_id, sum(coalesce(line_total, 0)) AS lines FROM c_sales_items
           WHERE transaction_id IS NOT NULL GROUP BY transaction_id) s
  ON t.transaction_id = s.transaction_id"""

_UNIQUE = [
    ("categories", ["category_name"]), ("customers", ["email"]), ("vouchers", ["voucher_code"]),
    ("voucher_redemptions", ["voucher_id", "transaction_id"]),
]

CHECK_UNIQUE_SQL = "\nUNION ALL\n".join(
    f"SELECT 'unique' AS \"check\", '{t}' AS table_name, '{','.join(cols)}' AS column_name, "
    f"CAST(count(*) - count(DISTINCT ({', '.join(cols)})) AS BIGINT) AS violations FROM c_{t} "
    f"WHERE {' AND '.join(c + ' IS NOT NULL' for c in cols)}"
    for t, cols in _UNIQUE
)

QUALITY_SUMMARY_SQL = f"""
WITH parts AS ({CHECK_PK_DUPLICATES_SQL}
UNION ALL {CHECK_FK_ORPHANS_SQL}
UNION ALL {CHECK_LINE_TOTALS_SQL}
UNION ALL {CHECK_TRANSACTION_TOTALS_SQL}),
named AS (SELECT CASE "check" WHEN 'pk_duplicate' THEN 'duplicate_keys' WHEN 'fk_orphan' THEN 'orphan_references'
                  WHEN 'line_total' THEN 'line_totals' ELSE 'transaction_totals' END AS "check", violations FROM parts)
SELECT "check", CAST(sum(violations) AS BIGINT) AS issues, sum(violations) = 0 AS passed FROM named GROUP BY 1"""

SOURCE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {t}" for t, _ in _TABLE_KEYS
)

DIM_STORE_SQL = "SELECT DISTINCT store_id FROM c_sales_transactions WHERE store_id IS NOT NULL"

DIM_CUSTOMER_SQL = """SELECT customer_id, first_name, last_name, email, phone, city, registration_date, loyalty_tier
FROM c_customers"""

DIM_PRODUCT_SQL = """SELECT p.product_id, p.product_name, p.category_id, c.category_name, p.unit_price
FROM c_products p LEFT JOIN c_categories c ON p.category_id = c.category_id"""

FACT_SALES_SQL = """SELECT transaction_id, customer_id, store_id, transaction_date, transaction_time, payment_method,
       total_amount AS gross_amount, discount_amount, tax_amount, net_amount FROM c_sales_transactions"""

FACT_SALES_ITEM_SQL = """SELECT i.item_id, i.transaction_id, i.product_id, t.transaction_date, i.quantity,
       i.unit_price, i.line_total
FROM c_sales_items i JOIN c_sales_transactions t ON i.transaction_id = t.transaction_id"""

FACT_RETURNS_SQL = """SELECT return_id, transaction_id, item_id, customer_id, product_id, return_date,
       return_quantity, refund_amount, return_reason, refund_status FROM c_sales_returns"""

COERCE_DATES_SQL = f"SELECT transaction_id, {_date('transaction_date')} AS transaction_date FROM sales_transactions"

NORMALIZE_TIMES_SQL = """SELECT transaction_id,
  CASE WHEN regexp_matches(transaction_time, '^(0 days )?([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$')
       THEN right(transaction_time, 8) END AS transaction_time
FROM sales_transactions"""

PARSE_BOOLEANS_SQL = f"SELECT product_id, {_bool('is_active')} AS is_active FROM products"

NORMALIZE_PHONE_SQL = f"SELECT customer_id, {_phone('phone')} AS phone FROM customers"

COERCE_NUMERICS_SQL = f"""SELECT item_id, {_count('quantity')} AS quantity,
  {_money('unit_price', 'DECIMAL(12,2)')} AS unit_price, {_money('line_total')} AS line_total FROM sales_items"""

CLEAN_TABLES_SQL = "SELECT * FROM c_sales_transactions"

QUERIES: dict[str, str] = {
    "monthly_sales": MONTHLY_SALES_SQL,
    "mom_growth": MOM_GROWTH_SQL,
    "yoy_growth": YOY_GROWTH_SQL,
    "sales_metrics": SALES_METRICS_SQL,
    "sales_metrics_calendar": SALES_METRICS_CALENDAR_SQL,
    "product_sales": PRODUCT_SALES_SQL,
    "product_returns": PRODUCT_RETURNS_SQL,
    "returns_analysis": RETURNS_ANALYSIS_SQL,
    "returned_share": RETURNED_SHARE_SQL,
    "check_pk_nulls": CHECK_PK_NULLS_SQL,
    "check_pk_duplicates": CHECK_PK_DUPLICATES_SQL,
    "check_fk_orphans": CHECK_FK_ORPHANS_SQL,
    "check_line_totals": CHECK_LINE_TOTALS_SQL,
    "validate_tables": VALIDATE_TABLES_SQL,
    "check_transaction_totals": CHECK_TRANSACTION_TOTALS_SQL,
    "check_unique": CHECK_UNIQUE_SQL,
    "quality_summary": QUALITY_SUMMARY_SQL,
    "source_row_counts": SOURCE_ROW_COUNTS_SQL,
    "dim_store": DIM_STORE_SQL,
    "dim_customer": DIM_CUSTOMER_SQL,
    "dim_product": DIM_PRODUCT_SQL,
    "fact_sales": FACT_SALES_SQL,
    "fact_sales_item": FACT_SALES_ITEM_SQL,
    "fact_returns": FACT_RETURNS_SQL,
    "coerce_dates": COERCE_DATES_SQL,
    "normalize_times": NORMALIZE_TIMES_SQL,
    "parse_booleans": PARSE_BOOLEANS_SQL,
    "normalize_phone": NORMALIZE_PHONE_SQL,
    "coerce_numerics": COERCE_NUMERICS_SQL,
    "clean_tables": CLEAN_TABLES_SQL,
    "stream_sales_metrics": MONTHLY_SALES_SQL,
    "stream_product_returns": PRODUCT_RETURNS_SQL,
    "sql_table_functions": SALES_METRICS_SQL,
    **insights.REFERENCE_SQL,
    **loyalty.REFERENCE_SQL,
    **cube.REFERENCE_SQL,
    **timelines.REFERENCE_SQL,
    **table_changes.REFERENCE_SQL,
}


def query_sql(name: str) -> str:
    """The full DuckDB statement for a query, with the cleaning CTEs it needs."""
    body = QUERIES[name]
    used = [t for t in CLEAN_SQL if re.search(rf"\bc_{t}\b", body)]
    if not used:
        return body
    ctes = ",\n".join(f"c_{t} AS ({CLEAN_SQL[t]})" for t in used)
    stripped = body.lstrip()
    if stripped[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{stripped[5:]}"
    return f"WITH {ctes}\n{body}"
