import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tillhouse.functions import (
    normalize_phone_text,
    normalize_time_text,
    parse_bool,
    parse_count,
    parse_date,
    parse_money,
    week_of_year_sunday,
)
from tillhouse.functions.parsing import integer_text, is_integer_text
from tillhouse.operators.clean import clean_table, normalize_ids


def values(spark, expr, inputs, dtype="string"):
    df = spark.createDataFrame([(v,) for v in inputs], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_dates(spark):
    got = values(spark, parse_date, ["2024-02-29", "2024-02-30", "2024-01-05 10:00:00", "junk", "15/06/2024", "", None, "N/A"])
    assert got == [dt.date(2024, 2, 29), None, dt.date(2024, 1, 5), None, None, None, None, None]


def test_money_half_even_and_junk(spark):
    got = values(spark, parse_money, ["12.345", "12.355", " 99.99 ", "1,2.00", "N/A", "abc", "", None, "-3", "499"])
    assert got == [Decimal("12.34"), Decimal("12.36"), Decimal("99.99"), None, None, None, None, None, Decimal("-3.00"), Decimal("499.00")]


def test_money_overflow_is_null(spark):
    assert values(spark, lambda c: parse_money(c, "decimal(12,2)"), ["12345678901.00"]) == [None]


def test_counts(spark):
    got = values(spark, parse_count, ["2", "2.0", "-1", "1.5", "two", "", None, "0"])
    assert got == [2, 2, -1, None, None, None, None, 0]


def test_booleans(spark):
    got = values(spark, parse_bool, ["  YES ", "n", "t", "1.0", "TRUE", "0", "maybe", "", None, "y\r", "\tFalse"])
    assert got == [True, False, None, None, True, False, None, None, None, True, False]


def test_phones(spark):
    got = values(spark, normalize_phone_text, ["0123", "+9198", "98-76", "9876543210.0", "12.5", "", None, " 7093964977 "])
    assert got == ["123", "9198", None, "9876543210", None, None, None, "7093964977"]


def test_times(spark):
    got = values(spark, normalize_time_text, ["10:11:12", "0 days 10:11:12", "24:00:00", "9:00:00", None, "10:60:00"])
    assert got == ["10:11:12", "10:11:12", None, None, None, None]


def test_sunday_weeks(spark):
    days = ["2023-01-01", "2023-12-31", "2024-01-01", "2024-01-07", "2024-12-31"]
    got = values(spark, lambda c: week_of_year_sunday(c.cast("date")), days)
    assert got == [1, 53, 0, 1, 52]


def test_text_ids_column_rule(spark):
    df = spark.createDataFrame([("7.0",), ("007",), (None,)], "a_id string")
    assert [r[0] for r in normalize_ids(df).collect()] == ["7", "7", None]
    df = spark.createDataFrame([("7",), ("A7",)], "a_id string")
    assert [r[0] for r in normalize_ids(df).collect()] == ["7", None]
    assert [r[0] for r in normalize_ids(df, keep_text=True).collect()] == ["7", "A7"]
    df = spark.createDataFrame([("7.5",), ("A7",), ("8.0",)], "a_id string")
    assert [r[0] for r in normalize_ids(df).collect()] == ["7.5", "A7", "8.0"]


def test_clean_keeps_rows_and_is_idempotent(spark):
    # made-up rows for the test, repeated and with junk
    rows = [
        ("1", "5", "2", "2024-01-05", "10:00:00", " Card", "10.00", "0", "1.80", "11.80"),
        ("1", "5", "2", "2024-01-05", "10:00:00", " Card", "10.00", "0", "1.80", "11.80"),
        ("2.0", None, "3", "2024-02-30", "0 days 09:00:00", None, "abc", "", "N/A", "1,2.00"),
    ]
    cols = "transaction_id string, customer_id string, store_id string, transaction_date string, transaction_time string, payment_method string, total_amount string, discount_amount string, tax_amount string, net_amount string"
    df = spark.createDataFrame(rows, cols)
    once = clean_table(df, "sales_transactions")
    twice = clean_table(once, "sales_transactions")
    assert once.count() == 3
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)
    r = once.collect()[2]
    assert r["transaction_id"] == "2" and r["transaction_date"] is None and r["payment_method"] is None
    assert r["transaction_time"] == "0 days 09:00:00"
    assert once.collect()[0]["payment_method"] == " Card"


def test_integers_in_usual_spelling_are_found_without_a_regex(spark):
    spelled = ["7", "-7", "0", "+7", "007", "-0", "7.0", " 7", "7.5", "x", "", None, "99999999999999999999"]
    df = spark.createDataFrame([(v,) for v in spelled], "v string")
    rows = df.select(is_integer_text("v"), integer_text("v", keep_minus=True), integer_text("v", keep_minus=False)).collect()
    assert [r[0] for r in rows] == [True] * 3 + [False] * 10
    assert [r[1] for r in rows] == ["7", "-7", "0", "7", "7", "0", "7", "7", None, None, None, None, "99999999999999999999"]
    assert [r[2] for r in rows] == ["7", "7", "0", "7", "7", "0", "7", "7", None, None, None, None, "99999999999999999999"]


def test_money_that_is_stored_in_cents_is_not_rounded_again(spark):
    df = spark.sql("SELECT '1' AS item_id, 1.25BD AS unit_price, 123456789012.50BD AS line_total")
    again = clean_table(df, "sales_items")
    assert again.select("unit_price", "line_total").first() == (Decimal("1.25"), Decimal("123456789012.50"))
    assert again.schema["line_total"].dataType.simpleString() == "decimal(14,2)"
    assert "decimal(38,18)" not in again._jdf.queryExecution().analyzed().toString().lower()
