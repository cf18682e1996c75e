import datetime as dt
from decimal import Decimal

from tillhouse.operators import analytics, warehouse


def sales(spark, rows):
    return spark.createDataFrame(
        [(str(i), None, "1", d, None, None, Decimal(g), Decimal("0"), Decimal("0"), Decimal(n)) for i, (d, g, n) in enumerate(rows)],
        "transaction_id string, customer_id string, store_id string, transaction_date date, transaction_time string, payment_method string, gross_amount decimal(14,2), discount_amount decimal(14,2), tax_amount decimal(14,2), net_amount decimal(14,2)",
    )


def test_growth_uses_rows_by_default_and_months_with_calendar(spark):
    fs = sales(spark, [(dt.date(2024, 1, 5), "100", "100"), (dt.date(2024, 3, 5), "150", "150")])
    rows = analytics.sales_metrics(fs, "2024-01-01", "2024-12-31").collect()
    assert rows[1]["previous_month_revenue"] == Decimal("100") and abs(rows[1]["mom_revenue_pct"] - 50.0) < 1e-9
    cal = analytics.sales_metrics(fs, "2024-01-01", "2024-12-31", calendar=True).collect()
    assert cal[1]["previous_month_revenue"] is None and cal[1]["mom_revenue_pct"] is None


def test_growth_from_zero_is_null(spark):
    fs = sales(spark, [(dt.date(2024, 1, 5), "0", "0"), (dt.date(2024, 2, 5), "10", "10")])
    rows = analytics.sales_metrics(fs, "2024-01-01", "2024-12-31").collect()
    assert rows[1]["mom_revenue_pct"] is None


def test_yoy_counts_twelve_rows(spark):
    fs = sales(spark, [(dt.date(2023, m, 1), str(m), str(m)) for m in range(1, 13)] + [(dt.date(2024, 2, 1), "20", "20")])
    rows = analytics.sales_metrics(fs, "2023-01-01", "2024-12-31").collect()
    assert rows[12]["prior_year_revenue"] == Decimal("1")
    assert analytics.sales_metrics(fs, "2023-01-01", "2024-12-31", calendar=True).collect()[12]["prior_year_revenue"] == Decimal("2")


def test_end_before_start_rejected(spark):
    import pytest

    with pytest.raises(ValueError):
        analytics.sales_metrics(sales(spark, []), "2024-02-01", "2024-01-01")


def dims(spark):
    products = spark.createDataFrame(
        [("1", "a", "10", Decimal("1")), ("2", "b", "10", Decimal("1")), ("3", "c", "20", Decimal("1"))],
        "product_id string, product_name string, category_id string, unit_price decimal(12,2)",
    )
    cats = spark.createDataFrame([("10", "Ten", None), ("20", "Twenty", None), ("30", "Empty", None)], "category_id string, category_name string, description string")
    return warehouse.dim_product(products, cats)


def test_returns_by_category(spark):
    lines = spark.createDataFrame(
        [("1", "1", "1", dt.date(2024, 1, 1), 1, Decimal("1"), Decimal("1")), ("2", "1", "9", dt.date(2024, 1, 1), 5, Decimal("1"), Decimal("5"))],
        "item_id string, transaction_id string, product_id string, transaction_date date, quantity bigint, unit_price decimal(12,2), line_total decimal(14,2)",
    )
    returns = spark.createDataFrame(
        [
            ("1", "1", "1", None, "1", dt.date(2024, 1, 2), 1, Decimal("7"), "x", "Pending"),
            ("2", "1", "1", None, "1", dt.date(2024, 1, 2), 1, Decimal("7"), "x", "pending"),
            ("3", "1", "1", None, "3", dt.date(2024, 1, 2), 2, Decimal("4"), "x", "PROCESSED"),
            ("4", "1", "1", None, "3", dt.date(2024, 1, 2), 1, Decimal("4"), "x", " Processed"),
            ("5", "1", "1", None, "3", dt.date(2024, 1, 2), 1, Decimal("4"), "x", "Processed\r"),
        ],
        "return_id string, transaction_id string, item_id string, customer_id string, product_id string, return_date date, return_quantity bigint, refund_amount decimal(14,2), return_reason string, refund_status string",
    )
    out = {r["category_id"]: r for r in analytics.returns_analysis(dims(spark), lines, returns, "2024-01-01", "2024-12-31").collect()}
    assert set(out) == {"10", "20"}
    assert out["10"]["sold_quantity"] == 1 and out["10"]["returned_quantity"] == 2
    assert out["10"]["return_rate_pct"] == 200.0 and out["10"]["revenue_impact"] == Decimal("0")
    assert out["20"]["sold_quantity"] == 0 and out["20"]["return_rate_pct"] is None
    assert out["20"]["revenue_impact"] == Decimal("4")


def test_returned_share_drops_zero_and_ends_at_100(spark):
    ra = spark.createDataFrame(
        [("1", "a", 10, 1, None, Decimal("3")), ("2", "b", 10, 0, None, Decimal("2")), ("3", "c", 10, 3, None, Decimal("1"))],
        "category_id string, category_name string, sold_quantity bigint, returned_quantity bigint, return_rate_pct double, revenue_impact decimal(24,2)",
    )
    rows = analytics.returned_share(ra).collect()
    assert [(r["category_id"], r["start_pct"], r["end_pct"]) for r in rows] == [("1", 0.0, 25.0), ("3", 25.0, 100.0)]


def test_dim_date_calendar(spark):
    d = warehouse.dim_date(spark)
    assert d.count() == 731
    first = d.orderBy("calendar_date").first()
    assert first["date_key"] == 20230101 and first["day_name"] == "Sunday" and first["month_name"] == "January"


def test_fact_sales_item_repeats_per_receipt_row(spark):
    items = spark.createDataFrame([("1", "1", "1", 1, None, None), ("2", None, "1", 1, None, None), ("3", "9", "1", 1, None, None)],
                                  "item_id string, transaction_id string, product_id string, quantity bigint, unit_price decimal(12,2), line_total decimal(14,2)")
    headers = spark.createDataFrame([("1", dt.date(2024, 1, 1))] * 2, "transaction_id string, transaction_date date")
    assert warehouse.fact_sales_item(items, headers).count() == 2
