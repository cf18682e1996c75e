import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tillhouse.operators.clean import clean_tables
from tillhouse.plans import jobs
from tillhouse.schema import TABLES
from tillhouse.sources import csv, layers
from tillhouse.sources.tables import read_declared_table


def test_csv_export_round_trip(spark, data_dir, scratch_dir):
    cleaned = jobs.all_cleaned(spark, f"{data_dir}/odd")
    report = {r[0]: r[1] for r in csv.export_tables(spark, cleaned, scratch_dir).collect()}
    for name, df in cleaned.items():
        back = csv.read_exported_csv(spark, csv.table_csv_path(scratch_dir, name), TABLES[name].clean_schema)
        assert report[name] == df.count()
        assert back.exceptAll(df).isEmpty() and df.exceptAll(back).isEmpty()


def test_csv_reader_null_tokens_and_missing_file(spark, scratch_dir):
    path = f"{scratch_dir}/t"
    import os

    os.makedirs(path)
    with open(f"{path}/a.csv", "w") as f:
        f.write('b,a\n NA ,N/A\n"x, y",NULL\n,nan\n')
    df = csv.read_csv_table(spark, path)
    assert df.columns == ["b", "a"]
    assert [tuple(r) for r in df.collect()] == [(" NA ", None), ("x, y", None), (None, None)]
    with pytest.raises(FileNotFoundError):
        csv.read_csv_tables(spark, scratch_dir, ["missing_table"])


def test_single_line_csv_is_read_by_several_tasks(spark, scratch_dir):
    lines = spark.range(20_000).selectExpr("id", "id * 2 AS twice").coalesce(1)
    csv.write_table_csv(lines, f"{scratch_dir}/lines")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        whole = csv.read_csv_tables(spark, scratch_dir, ["lines"])["lines"]
        split = csv.read_csv_tables(spark, scratch_dir, ["lines"], single_line=("lines",))["lines"]
        tasks = [df.select(F.spark_partition_id()).distinct().count() for df in (whole, split)]
        assert tasks[0] == 1 < tasks[1]
        assert split.count() == 20_000 and whole.exceptAll(split).isEmpty()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_csv_typed_counts_bad_fields(spark, scratch_dir):
    with open(f"{scratch_dir}/items.csv", "w") as f:
        f.write("x,y,z\n1,2.50,abc\n,two,3\n")
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.DecimalType(12, 2)), T.StructField("c", T.LongType())])
    rows = [tuple(r) for r in csv.read_csv_typed(spark, f"{scratch_dir}/items.csv", schema).collect()]
    assert rows == [(1, Decimal("2.50"), None, 1), (None, None, 3, 1)]


def clean_subset(spark, data_dir):
    """Tables reduced so that every gate check passes: first row per key, no orphans."""
    from tillhouse.operators.checks import line_total_mismatch

    raw = jobs.raw_tables(spark, f"{data_dir}/sf0.001")
    c = clean_tables(raw)
    out = {}
    for name in ("categories", "customers", "vouchers"):
        out[name] = c[name].dropDuplicates([TABLES[name].key])
    out["products"] = c["products"].dropDuplicates(["product_id"]).join(out["categories"].select("category_id"), "category_id", "left_semi").select(*TABLES["products"].column_names)
    t = c["sales_transactions"].dropDuplicates(["transaction_id"])
    out["sales_transactions"] = t.where(F.col("customer_id").isNull()).unionByName(t.join(out["customers"].select("customer_id"), "customer_id", "left_semi").select(*t.columns))
    i = c["sales_items"].dropDuplicates(["item_id"]).where(~line_total_mismatch(F.col("quantity"), F.col("unit_price"), F.col("line_total")))
    i = i.join(out["sales_transactions"].select("transaction_id"), "transaction_id", "left_semi").join(out["products"].select("product_id"), "product_id", "left_semi")
    out["sales_items"] = i.select(*TABLES["sales_items"].column_names)
    vr = c["voucher_redemptions"].dropDuplicates(["redemption_id"])
    for col, parent in (("voucher_id", "vouchers"), ("transaction_id", "sales_transactions"), ("customer_id", "customers")):
        vr = vr.join(out[parent].select(col), col, "left_semi")
    out["voucher_redemptions"] = vr.select(*TABLES["voucher_redemptions"].column_names)
    r = c["sales_returns"].dropDuplicates(["return_id"])
    r = r.where(F.col("customer_id").isNull()).unionByName(r.join(out["customers"].select("customer_id"), "customer_id", "left_semi").select(*r.columns))
    for col, parent in (("transaction_id", "sales_transactions"), ("item_id", "sales_items"), ("product_id", "products")):
        r = r.join(out[parent].select(col), col, "left_semi")
    out["sales_returns"] = r.select(*TABLES["sales_returns"].column_names)
    return {k: v.checkpoint() for k, v in out.items()}


def test_read_layer_refuses_half_written_table(spark, scratch_dir):
    spark.range(3).write.parquet(f"{scratch_dir}/raw/t/part")
    with pytest.raises(FileNotFoundError):
        layers.read_layer(spark, scratch_dir, "raw", "t")


def test_partitioned_write_prunes_months(spark, data_dir, scratch_dir):
    fact = jobs.fact_sales(spark, f"{data_dir}/odd")
    path = f"{scratch_dir}/fact_sales"
    n = layers.write_partitioned(fact, path, "transaction_date", "transaction_id")
    assert n == fact.count()
    back = layers.read_stored(spark, path).drop("month")
    assert back.exceptAll(fact).isEmpty() and fact.exceptAll(back).isEmpty()
    ranged = layers.read_partitioned_range(spark, path, "transaction_date", "2024-03-01", "2024-03-31")
    plan = ranged._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan
    assert ranged.count() == fact.where(F.col("transaction_date").between(dt.date(2024, 3, 1), dt.date(2024, 3, 31))).count()


def test_declared_tables_need_their_keys_but_not_their_other_columns(spark, scratch_dir):
    spark.sql("SELECT 1L AS category_id, 'extra' AS colour").write.parquet(f"{scratch_dir}/categories.parquet")
    read = read_declared_table(spark, scratch_dir, "categories")
    assert [tuple(r) for r in read.collect()] == [(1, None, None)]
    spark.sql("SELECT 1L AS product_id, 'bag' AS product_name").write.parquet(f"{scratch_dir}/products.parquet")
    with pytest.raises(ValueError, match="category_id"):
        read_declared_table(spark, scratch_dir, "products")


def test_exports_never_replace_a_folder(spark, scratch_dir):
    rows = spark.range(3)
    csv.write_table_csv(rows, f"{scratch_dir}/out")
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        csv.write_table_csv(rows, f"{scratch_dir}/out")
