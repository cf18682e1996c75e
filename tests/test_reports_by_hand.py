"""Column-wise checks, defaults, storage types and load audits against expected rows."""

import pytest
from pyspark.sql import functions as F

from tillhouse.operators import checks, clean
from tillhouse.plans import build
from tillhouse.schema import SOURCE_TABLES, TABLES
from tillhouse.sources import layers


def tables(spark, **rows):
    """All eight tables as extracted text; those not given are empty."""
    out = {}
    for name in SOURCE_TABLES:
        columns = TABLES[name].column_names
        data = [tuple(row.get(c) for c in columns) for row in rows.get(name, [])]
        out[name] = spark.createDataFrame(data, ", ".join(f"{c} string" for c in columns))
    return out


def violations(report):
    return {(r["table_name"], r["column_name"]): r["violations"] for r in report.collect() if r["violations"]}


def test_domains_count_values_that_do_not_fit(spark):
    # Invented values, good and bad, for the test.
    products = [
        {"product_id": "1", "unit_price": "1234567890.12", "cost_price": "1.5", "stock_quantity": "2", "is_active": "Yes"},
        {"product_id": "-1", "unit_price": "12345678901.12", "cost_price": "1.555", "stock_quantity": "2.5", "is_active": "maybe"},
        {"product_id": "x", "product_name": "n" * 201},
    ]
    receipts = [{"transaction_time": "23:59:59"}, {"transaction_time": "24:00:00"}, {"transaction_time": "10:00:00\n"}]
    raw = tables(spark, products=products, sales_transactions=receipts)
    report = checks.check_domains(raw)
    assert report.count() == 59
    assert violations(report) == {
        ("products", "product_id"): 2, ("products", "product_name"): 1, ("products", "unit_price"): 1,
        ("products", "cost_price"): 1, ("products", "stock_quantity"): 1, ("products", "is_active"): 1,
        ("sales_transactions", "transaction_time"): 2,
    }


def test_not_null_counts_junk_and_skips_optional_columns(spark):
    raw = tables(spark, categories=[{"category_id": "1", "category_name": "a"}, {"category_id": "2"}],
                 sales_returns=[{c: "1" for c in TABLES["sales_returns"].column_names} | {"return_date": "soon"}])
    report = checks.check_not_null(clean.clean_tables(raw))
    assert report.count() == 53
    assert violations(report) == {("categories", "category_name"): 1, ("sales_returns", "return_date"): 1}


def test_defaults_fill_only_missing_columns(spark):
    products = spark.createDataFrame([("1", None)], "product_id string, stock_quantity string")
    row = clean.apply_defaults(products, TABLES["products"]).first()
    assert row["stock_quantity"] is None and row["is_active"] is True


def test_storage_type_follows_the_column_name(spark):
    frame = spark.createDataFrame([], "return_id int, valid_to string, is_active int, quantity string, line_total string, city int")
    rows = layers.conform_raw_schema(spark, {"t": frame}).collect()
    assert [(r["column_name"], r["spark_type"]) for r in rows] == [
        ("return_id", "string"), ("valid_to", "date"), ("is_active", "boolean"),
        ("quantity", "bigint"), ("line_total", "decimal(14,2)"), ("city", "string"),
    ]


def test_audit_flags_a_table_stored_with_other_rows(spark, scratch_dir):
    sent = {"a": spark.range(3), "b": spark.range(2), "c": spark.range(1)}
    layers.load_raw(spark, {"a": sent["a"], "b": spark.range(5)}, scratch_dir)
    rows = {tuple(r) for r in layers.load_audit(spark, sent, scratch_dir).collect()}
    assert rows == {("a", 3, 3, True), ("b", 2, 5, False), ("c", 1, 0, False)}


def test_star_schema_counts_copies_but_refuses_shared_keys(spark, scratch_dir):
    customer = {"customer_id": "7", "first_name": "a"}
    source = clean.clean_tables(tables(spark, customers=[customer, customer]))
    rows = {r["table_name"]: (r["row_count"], r["key_collisions"]) for r in build.build_star_schema(spark, source, scratch_dir).collect()}
    assert rows["star_dim_customer"] == (2, 1) and rows["star_dim_date"] == (731, 0) and rows["star_fact_sales"] == (0, 0)
    # '7' and '007' are different ids of one whole number.
    respelled = source["customers"].unionByName(source["customers"].withColumn("customer_id", F.lit("007")))
    with pytest.raises(build.KeyCollisionError):
        build.build_star_schema(spark, source | {"customers": respelled}, scratch_dir)
    path = layers.table_location(scratch_dir, layers.STAR, "star_dim_customer")
    assert layers.read_stored(spark, path).count() == 2
