"""Stored layers, the keyed model and declared checks on a few rows made up for these tests."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillhouse.operators import clean, forecast, identity, risk, star
from tillhouse.operators.components import connected_components
from tillhouse.plans import jobs, report
from tillhouse.sources import layers


def test_long_chains_form_one_component(spark):
    n = 3000
    links = [(i, i + 1) for i in range(n)] + [(10_001, 10_002), (5, 5), (None, 3)]
    random.Random(1).shuffle(links)
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect())
    assert found == {**{i: 0 for i in range(n + 1)}, 10_001: 10_001, 10_002: 10_001}


def test_identity_follows_a_chain_of_shared_values(spark):
    # Record i shares its email with i+1 if i is even, its phone if odd.
    rows = [(str(i), f"{i // 2}@x.org", str(9_000_000 + (i + 1) // 2)) for i in range(1, 1500)]
    got = identity.customer_identity_clusters(spark.createDataFrame(rows, "customer_id string, email string, phone string"))
    assert [tuple(r) for r in got.select("cluster_id", "cluster_size").distinct().collect()] == [("1", 1499)]


def test_dates_and_times_end_where_they_end(spark):
    dates = ["2024-01-05", "2024-01-05\n", "2024-01-05\r", "2024-01-05 10:11", "2024-01-05 99:99"]
    df = spark.createDataFrame([(d,) for d in dates], "d string")
    assert [r[0] for r in clean.coerce_dates(df, ["d"]).collect()] == [dt.date(2024, 1, 5), None, None, dt.date(2024, 1, 5), None]


def test_ids_and_phones_in_double_columns(spark):
    df = spark.createDataFrame([(7.5, 8.0, 9876543210.0), (8.0, 9.0, None)], "a_id double, b_id double, phone double")
    rows = clean.normalize_phone(clean.normalize_ids(df)).collect()
    assert [tuple(r) for r in rows] == [("7.5", "8", "9876543210"), ("8.0", "9", None)]


def test_forecast_starts_after_the_last_whole_month(spark):
    days = [dt.date(2023, 1, 1) + dt.timedelta(i) for i in range(800)]  # ends on 2025-03-10
    sales = spark.createDataFrame([(d, Decimal(100)) for d in days], "transaction_date date, net_amount decimal(14,2)")
    months = [r["month"] for r in forecast.revenue_forecast(sales, 3).collect()]
    assert months == [dt.date(2025, m, 1) for m in (3, 4, 5)]


def test_risk_model_finds_a_planted_signal(spark):
    rng = random.Random(3)
    lines = [(str(i), "t", f"p{i % 5}", 1, Decimal(10), Decimal(10)) for i in range(3000)]
    returns = [(i[0],) for i in lines if i[2] == "p1" and rng.random() < 0.9]
    scored = risk.return_risk_model(
        spark.createDataFrame(lines, "item_id string, transaction_id string, product_id string, quantity long, unit_price decimal(14,2), line_total decimal(14,2)"),
        spark.createDataFrame([("t", "1", "c")], "transaction_id string, store_id string, customer_id string"),
        spark.createDataFrame([(f"p{i}", "k", Decimal(10)) for i in range(5)], "product_id string, category_id string, unit_price decimal(14,2)"),
        spark.createDataFrame([("c", "Gold")], "customer_id string, loyalty_tier string"),
        spark.createDataFrame(returns, "item_id string"),
    )
    assert risk.held_out_auc(scored) > 0.9


def test_stream_reads_a_folder_table_and_resumes(spark, data_dir, scratch_dir):
    table = f"{scratch_dir}/sales_transactions.parquet"
    source = spark.read.parquet(f"{data_dir}/odd/sales_transactions.parquet")
    source.repartition(3).write.parquet(table)
    lake = f"{scratch_dir}/lake"
    first = jobs.stream_sales_metrics(spark, scratch_dir, lake_dir=lake).collect()
    assert first == jobs.monthly_sales(spark, scratch_dir).collect()
    assert jobs.stream_sales_metrics(spark, scratch_dir, lake_dir=lake).collect() == first
    source.limit(50).write.mode("append").parquet(table)
    more = jobs.stream_sales_metrics(spark, scratch_dir, lake_dir=lake).collect()
    assert more == jobs.monthly_sales(spark, scratch_dir).collect() and more != first


def test_clustered_facts_hold_separate_ranges(spark, data_dir, scratch_dir):
    facts = jobs.fact_sales(spark, f"{data_dir}/sf0.01").where("store_id IS NOT NULL")
    layers.write_clustered(facts, f"{scratch_dir}/t", ("store_id",), "transaction_id")
    ends = layers.read_stored(spark, f"{scratch_dir}/t").groupBy(F.input_file_name()).agg(F.min("store_id"), F.max("store_id")).collect()
    ranges = sorted((r[1], r[2]) for r in ends)
    assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))


def test_read_layer_builds_the_warehouse_when_asked(spark, data_dir, scratch_dir):
    got = jobs.read_layer(spark, f"{data_dir}/odd", "dw", "fact_sales", lake_dir=scratch_dir)
    assert got.count() == jobs.fact_sales(spark, f"{data_dir}/odd").count()


def test_sql_functions_reject_reversed_ranges_on_empty_tables(spark, data_dir):
    source = f"{data_dir}/odd"
    facts = [f(spark, source).limit(0) for f in (jobs.fact_sales, jobs.fact_sales_item, jobs.fact_returns, jobs.dim_product)]
    report.register_table_functions(spark, *facts)
    for name in ("sales_metrics", "returns_analysis"):
        assert report.call_table_function(spark, name, "2023-01-01", "2023-12-31").count() == 0
        with pytest.raises(Exception, match="end date is before start date"):
            report.call_table_function(spark, name, "2024-12-31", "2023-01-01").collect()


def test_star_dimensions_and_facts_by_hand(spark):
    customers = spark.createDataFrame([("1", "A"), ("x9", "B"), (None, "C")], "customer_id string, first_name string")
    for c in ("last_name", "email", "phone", "city", "loyalty_tier"):
        customers = customers.withColumn(c, F.lit("v"))
    dim = star.star_dim_customer(customers.withColumn("registration_date", F.lit(None).cast("date"))).collect()
    keys = {r["customer_id"]: r["customer_key"] for r in dim}
    assert keys["1"] == 1 and keys["x9"] < 0 and keys[None] < 0 and len(set(keys.values())) == 3
    receipts = spark.createDataFrame([("5", "2"), ("6", None)], "transaction_id string, store_id string")
    stores = star.star_dim_store(receipts).collect()
    assert [(r["store_key"], r["store_id"], r["store_name"]) for r in stores if r["store_id"]] == [(2, "2", None)]


def test_report_text(spark):
    df = spark.createDataFrame([(1, 1234.5, None)], "row_count long, net_amount double, note string")
    got = report.format_results(df)
    assert got.columns == ["row count", "net amount", "note"] and tuple(got.first()) == ("1", "1,234.50", "-")


def test_lines_take_the_keys_that_their_receipts_have(spark):
    lines = spark.createDataFrame(
        [("5", "1", "p", 1, 2, 2), ("6", "1", "x", 1, 3, 3), ("7", "9", "p", 1, 2, 2)],
        "item_id string, transaction_id string, product_id string, quantity int, unit_price int, line_total int",
    )
    receipts = spark.createDataFrame(
        [("1", 20240105, 4, None)], "transaction_id string, date_key int, store_key bigint, customer_key bigint"
    )
    found = star.lines_of_keyed_receipts(lines, receipts, spark.createDataFrame([("p",)], "product_id string"))
    kept = found.select("sales_item_key", "date_key", "store_key", "customer_key", F.col("product_key").isNull())
    assert sorted(map(tuple, kept.collect())) == [(5, 20240105, 4, None, False), (6, 20240105, 4, None, True)]
