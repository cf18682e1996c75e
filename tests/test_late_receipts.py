"""Lines and receipts that arrive as streams, apart from each other, give the batch join."""

from tests.compare import assert_same_rows
from tillhouse.plans import jobs
from tillhouse.session import child_names
from tillhouse.sources import layers
from tillhouse.streaming import jobs as stream_jobs
from tillhouse.streaming.late_receipts import LINE_COLUMNS, RECEIPT_COLUMNS, stream_matched_lines, with_waiting_lines


def test_receipts_may_come_before_and_long_after_their_lines(spark, data_dir, scratch_dir):
    source = f"{data_dir}/odd"
    raw = {name: spark.read.parquet(f"{source}/{name}.parquet") for name in ("sales_items", "sales_transactions")}
    clean = {name: jobs.cleaned(spark, source, name) for name in raw}
    out, checkpoint = f"{scratch_dir}/out", f"{scratch_dir}/checkpoint"
    # Each delivery is followed by a stop: some receipts, all lines, the other receipts, nothing.
    early = "transaction_id % 3 = 0"
    deliveries = [("sales_transactions", early), ("sales_items", "true"), ("sales_transactions", f"NOT {early}"), None]
    for name in raw:
        raw[name].limit(0).coalesce(1).write.parquet(f"{scratch_dir}/{name}.parquet")
    for delivery in deliveries:
        if delivery:
            name, rows = delivery
            raw[name].where(rows).write.mode("append").parquet(f"{scratch_dir}/{name}.parquet")
        stream_matched_lines(*[stream_jobs.read_table_stream(spark, scratch_dir, n) for n in raw], out, checkpoint)
    found = with_waiting_lines(spark.read.parquet(out), clean["sales_items"], clean["sales_transactions"])
    want = clean["sales_items"].join(clean["sales_transactions"], "transaction_id", "left").select(*LINE_COLUMNS, *RECEIPT_COLUMNS)
    assert want.where("store_id IS NULL").count() > 0
    assert_same_rows(found.collect(), want.collect())


def test_job_repeats_nothing_when_run_again(spark, data_dir, scratch_dir):
    first = jobs.stream_late_receipts(spark, f"{data_dir}/odd", scratch_dir).count()
    assert jobs.stream_late_receipts(spark, f"{data_dir}/odd", scratch_dir).count() == first > 0


def test_rows_that_arrived_are_kept_in_files_and_not_in_memory(spark, data_dir, scratch_dir):
    jobs.stream_late_receipts(spark, f"{data_dir}/odd", scratch_dir).count()
    _, checkpoint = stream_jobs.job_paths(scratch_dir, "late_receipts")
    assert "state" not in child_names(spark, checkpoint)
    assert child_names(spark, f"{checkpoint}/arrived") == ["batch=0"]


def test_batch_that_is_repeated_after_a_stop_is_written_once(spark, scratch_dir):
    for rows in (3, 5):
        layers.store_once(spark.range(rows), f"{scratch_dir}/out/batch=0")
    assert spark.read.parquet(f"{scratch_dir}/out").count() == 3
