from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillhouse.operators import checks
from tillhouse.operators.checks import MissingColumnsError, ValidationError
from tillhouse.schema import TABLES


def frame(spark, name, rows):
    spec = TABLES[name]
    return spark.createDataFrame(rows, spec.clean_schema)


def empty_tables(spark):
    return {name: frame(spark, name, []) for name in TABLES}


def test_pk_duplicates_count_surplus_rows_with_null_group(spark):
    tables = empty_tables(spark)
    tables["categories"] = frame(spark, "categories", [(k, "n", None) for k in (None, None, "1", "1", "1")])
    out = {r["check"]: r["violations"] for r in checks.primary_key_checks(tables, ["categories"]).collect()}
    assert out == {"pk_null": 2, "pk_duplicate": 3}


def test_orphans_skip_nulls_and_count_repeats(spark):
    tables = empty_tables(spark)
    tables["categories"] = frame(spark, "categories", [("1", "a", None), (None, "b", None)])
    tables["products"] = frame(
        spark, "products", [(str(i), "p", c, None, None, None, None) for i, c in enumerate(["1", "9", "9", None])]
    )
    rows = checks.check_fk_orphans(tables).where(F.col("table_name") == "products").collect()
    assert rows[0]["violations"] == 2


def test_ids_of_lines_are_counted_in_slices(spark):
    ids = spark.range(1000).selectExpr("IF(id % 10 = 0, NULL, CAST(id AS string)) AS _k")
    sizes = [part.where("_k IS NOT NULL").count() for part in checks.in_slices(ids, 4)]
    assert sum(part.count() for part in checks.in_slices(ids, 4)) == 1000
    assert sum(sizes) == 900 and max(sizes) < 300
    # made-up lines: 40 ids, each twice, and two rows without an id
    tables = empty_tables(spark)
    lines = [(k, "1", "1", 1, None, None) for k in [*map(str, range(40)), *map(str, range(40)), None, None]]
    tables["sales_items"] = frame(spark, "sales_items", lines)
    report = checks.key_and_reference_checks(tables, ["sales_items"])
    assert "xxhash64" in report._jdf.queryExecution().analyzed().toString()
    found = {r["check"]: r["violations"] for r in report.collect()}
    assert found == {"pk_null": 2, "pk_duplicate": 41, "fk_orphan": 0}


def test_each_slice_of_ids_is_shuffled_on_its_own(spark):
    # made-up receipts 0 to 19, the first one twice, and lines that name receipts 0 to 29
    tables = empty_tables(spark)
    receipts = [(str(i), *[None] * (len(TABLES["sales_transactions"].columns) - 1)) for i in [0, *range(20)]]
    tables["sales_transactions"] = frame(spark, "sales_transactions", receipts)
    tables["sales_items"] = frame(spark, "sales_items", [(str(i), str(i % 30), "1", 1, None, None) for i in range(60)])
    report = checks.key_and_reference_checks(tables, ["sales_transactions"])
    assert report._jdf.queryExecution().analyzed().toString().count("Aggregate [_k#") == 4
    found = {(r["check"], r["table_name"]): r["violations"] for r in report.collect()}
    assert found.pop(("fk_orphan", "sales_items")) == 20
    assert found.pop(("pk_duplicate", "sales_transactions")) == 1
    assert set(found.values()) == {0}


def test_line_totals(spark):
    rows = [
        ("1", "1", "1", 2, Decimal("5"), Decimal("10")),
        ("2", "1", "1", 2, Decimal("5"), Decimal("11")),
        ("3", "1", "1", None, Decimal("5"), None),
        ("4", "1", "1", 2, Decimal("5"), None),
    ]
    out = checks.check_line_totals(frame(spark, "sales_items", rows)).collect()[0]
    assert out["violations"] == 2


def test_transaction_totals(spark):
    headers = frame(
        spark,
        "sales_transactions",
        [
            ("1", None, "1", None, None, None, Decimal("30"), None, None, None),
            ("1", None, "1", None, None, None, Decimal("30"), None, None, None),
            ("2", None, "1", None, None, None, Decimal("5"), None, None, None),
            ("3", None, "1", None, None, None, Decimal("0"), None, None, None),
            (None, None, "1", None, None, None, Decimal("1"), None, None, None),
        ],
    )
    items = frame(
        spark,
        "sales_items",
        [("1", "1", "1", 1, None, Decimal("10")), ("2", "1", "1", 1, None, Decimal("20")), ("3", "2", "1", 1, None, None)],
    )
    out = checks.check_transaction_totals(headers, items).collect()[0]
    assert out["violations"] == 2  # receipt 2 (5 vs 0) and the null-id receipt with total 1


def test_validate_runs_all_then_raises_once(spark):
    tables = empty_tables(spark)
    tables["categories"] = frame(spark, "categories", [("1", "a", None), ("1", "a", None)])
    tables["products"] = frame(spark, "products", [("1", "p", "9", None, None, None, None)])
    with pytest.raises(ValidationError) as err:
        checks.validate_tables(tables)
    assert len(err.value.failed) == 2
    report = checks.validate_tables(tables, raise_on_failure=False)
    assert report.count() == 28


def test_missing_required_column_stops_validation(spark):
    tables = empty_tables(spark)
    tables["sales_items"] = tables["sales_items"].drop("product_id")
    with pytest.raises(MissingColumnsError):
        checks.validate_tables(tables)
    present = {(r[0], r[1]): r[2] for r in checks.check_required(spark, tables).collect()}
    assert len(present) == 19 and present[("sales_items", "product_id")] is False


def test_unique_exact_and_casefold(spark):
    tables = empty_tables(spark)
    tables["categories"] = frame(spark, "categories", [("1", "Toys", None), ("2", "toys ", None), ("3", "Toys", None)])
    exact = {r["table_name"]: r["violations"] for r in checks.check_unique(tables).collect()}
    folded = {r["table_name"]: r["violations"] for r in checks.check_unique_casefold(tables).collect()}
    assert exact["categories"] == 1 and folded["categories"] == 2


def test_row_rules_null_passes(spark):
    tables = empty_tables(spark)
    tables["sales_transactions"] = frame(
        spark,
        "sales_transactions",
        [
            ("1", None, "1", None, None, None, Decimal("1"), Decimal("-1"), None, Decimal("1")),
            ("2", None, "1", None, None, None, None, None, None, None),
            ("3", None, "1", None, None, None, Decimal("1"), None, Decimal("-2"), Decimal("1")),
        ],
    )
    out = {r["check"]: r["violations"] for r in checks.check_row_rules(tables).collect()}
    assert out["amounts_nonneg"] == 2 and len(out) == 10


def test_quarantine_keeps_every_row_once(spark):
    headers = frame(spark, "sales_transactions", [("1", None, "1", None, None, None, None, None, None, None)] * 2)
    products = frame(spark, "products", [("1", "p", None, None, None, None, None)])
    lines = frame(
        spark,
        "sales_items",
        [
            (None, "1", "1", 1, Decimal("1"), Decimal("1")),
            ("2", "9", "1", 1, Decimal("1"), Decimal("1")),
            ("3", "1", "7", 1, Decimal("1"), Decimal("1")),
            ("4", "1", "1", 0, Decimal("1"), Decimal("0")),
            ("5", "1", "1", 2, Decimal("1"), Decimal("3")),
            ("6", "1", "1", 2, Decimal("1"), Decimal("2")),
            ("6", "1", "1", 2, Decimal("1"), Decimal("2")),
        ],
    )
    good, bad = checks.quarantine_bad_rows(lines, headers, products)
    reasons = sorted((r["item_id"] or "", r["reason"]) for r in bad.collect())
    assert reasons == [("", "null_key"), ("2", "orphan_transaction"), ("3", "orphan_product"), ("4", "bad_quantity"), ("5", "line_total")]
    assert good.count() == 2


def test_voucher_audit_any_true_else_null(spark):
    import datetime as dt

    vouchers = frame(
        spark,
        "vouchers",
        [
            ("1", "A", "Flat", None, None, None, dt.date(2024, 1, 1), dt.date(2024, 1, 31), True),
            ("2", "B", "Flat", None, None, None, dt.date(2024, 1, 1), None, None),
            ("2", "B", "Flat", None, None, None, dt.date(2024, 1, 1), dt.date(2024, 1, 10), True),
        ],
    )
    redemptions = frame(
        spark,
        "voucher_redemptions",
        [
            ("1", "1", "1", "1", dt.date(2024, 1, 15), None),
            ("2", "1", "1", "1", dt.date(2024, 2, 15), None),
            ("3", "2", "1", "1", dt.date(2024, 1, 5), None),
            ("4", "2", "1", "1", dt.date(2024, 1, 20), None),
            ("5", "9", "1", "1", dt.date(2024, 1, 20), None),
        ],
    )
    out = {r["redemption_id"]: (r["outside_validity"], r["inactive"]) for r in checks.voucher_redemption_audit(redemptions, vouchers).collect()}
    assert out == {"1": (False, False), "2": (True, False), "3": (None, None), "4": (True, None)}
