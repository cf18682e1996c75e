"""Streams give the batch answer, survive a stop and never count a row twice."""

import pyarrow.parquet as pq

from tests.compare import assert_same_rows
from tillhouse.operators import analytics, checks, warehouse
from tillhouse.operators.clean import clean_table
from tillhouse.plans import jobs
from tillhouse.sources import layers
from tillhouse.streaming import jobs as stream_jobs


def split_into_files(src: str, folder: str, name: str, parts: int):
    table = pq.read_table(src)
    step = (table.num_rows + parts - 1) // parts
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), f"{folder}/{name}-{i:03d}.parquet")


def test_sales_stream_restarts_without_double_counting(spark, data_dir, scratch_dir):
    src = f"{data_dir}/odd/sales_transactions.parquet"
    landing = f"{scratch_dir}/landing"
    import os

    os.makedirs(landing)
    split_into_files(src, landing, "part-a", 3)
    out, ckpt = f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    stream = stream_jobs.read_table_stream(spark, landing, "sales_transactions", "*.parquet")
    stream_jobs.stream_sales_metrics(stream, out, ckpt, "2023-01-01", "2024-12-31")
    # stop, then more files arrive (the same rows again, as a later delivery), then restart
    split_into_files(src, landing, "part-b", 2)
    stream = stream_jobs.read_table_stream(spark, landing, "sales_transactions", "*.parquet")
    stream_jobs.stream_sales_metrics(stream, out, ckpt, "2023-01-01", "2024-12-31")
    # a rerun with nothing new changes nothing
    stream_jobs.stream_sales_metrics(stream, out, ckpt, "2023-01-01", "2024-12-31")
    got = layers.read_stored(spark, out).orderBy("month").collect()
    raw = spark.read.parquet(src)
    doubled = raw.unionByName(raw)
    want = analytics.monthly_sales(warehouse.fact_sales(clean_table(doubled, "sales_transactions")), "2023-01-01", "2024-12-31").orderBy("month").collect()
    assert_same_rows(got, want, ordered=True)


def test_returns_stream_equals_batch(spark, data_dir):
    source = f"{data_dir}/odd"
    got = jobs.stream_product_returns(spark, source).collect()
    want = jobs.product_returns(spark, source).collect()
    assert_same_rows(got, want)


def test_line_stream_quarantine_equals_batch(spark, data_dir):
    source = f"{data_dir}/odd"
    got = jobs.stream_validate_lines(spark, source).collect()
    _, want = checks.quarantine_bad_rows(
        jobs.cleaned(spark, source, "sales_items"),
        jobs.cleaned(spark, source, "sales_transactions"),
        jobs.cleaned(spark, source, "products"),
    )
    assert_same_rows(got, want.collect())


def test_stream_totals_keep_two_versions_per_run(spark, data_dir, scratch_dir):
    split_into_files(f"{data_dir}/odd/sales_transactions.parquet", scratch_dir, "part", 4)
    stream = stream_jobs.read_table_stream(spark, scratch_dir, "sales_transactions", "*.parquet", max_files=1)
    out = f"{scratch_dir}/out"
    stream_jobs.stream_sales_metrics(stream, out, f"{scratch_dir}/ckpt", "2023-01-01", "2024-12-31")
    assert len(layers.version_names(spark, out)) == 2
    want = jobs.monthly_sales(spark, f"{data_dir}/odd").collect()
    assert_same_rows(layers.read_stored(spark, out).orderBy("month").collect(), want, ordered=True)
