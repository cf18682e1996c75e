"""Batches of new rows and successive customer extracts, on small hand-made tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillhouse.operators.clean import clean_table
from tillhouse.plans import customer_history, increment
from tillhouse.schema import TABLES
from tillhouse.sources import layers


def table(spark, name, rows):
    """A cleaned table with the given columns; the others are null."""
    columns = TABLES[name].column_names
    data = [tuple(str(row[c]) if c in row else None for c in columns) for row in rows]
    return clean_table(spark.createDataFrame(data, ", ".join(f"{c} string" for c in columns)), name)


def receipt(number, date):
    return {"transaction_id": number, "store_id": 1, "transaction_date": date}


def line(number, receipt_number):
    return {"item_id": number, "transaction_id": receipt_number, "product_id": 5, "quantity": 1}


def batch(spark, receipts, lines):
    return table(spark, "sales_transactions", receipts), table(spark, "sales_items", lines), table(spark, "sales_returns", [])


def changes(df):
    return {(r.table_name, str(r.month)): (r.row_count, r.rows_added) for r in df.collect()}


def test_line_joins_the_facts_once_its_receipt_arrives(spark, scratch_dir):
    first = batch(spark, [receipt(1, "2024-01-05"), receipt(2, "2024-02-01")], [line(10, 1), line(11, 3), line(11, 3)])
    assert changes(increment.apply_batch(spark, scratch_dir, *first)) == {
        ("fact_sales", "2024-01-01"): (1, 1), ("fact_sales", "2024-02-01"): (1, 1), ("fact_sales_item", "2024-01-01"): (1, 1),
    }
    untouched = {r.folder for r in increment.contents(spark, scratch_dir) if r.month == dt.date(2024, 2, 1)}
    late = batch(spark, [receipt(3, "2024-01-09")], [line(12, 1)])
    assert changes(increment.apply_batch(spark, scratch_dir, *late)) == {
        ("fact_sales", "2024-01-01"): (2, 1), ("fact_sales", "2024-02-01"): (1, 0), ("fact_sales_item", "2024-01-01"): (4, 3),
    }
    held = increment.contents(spark, scratch_dir)
    assert untouched == {r.folder for r in held if r.month == dt.date(2024, 2, 1)}
    assert all(added == 0 for _, added in changes(increment.apply_batch(spark, scratch_dir, *late)).values())
    assert set(held) == set(increment.contents(spark, scratch_dir))
    items = increment.read_fact(spark, scratch_dir, "fact_sales_item").collect()
    assert sorted(r.item_id for r in items) == ["10", "11", "11", "12"]
    january = increment.read_fact(spark, scratch_dir, "fact_sales", dt.date(2024, 1, 6), dt.date(2024, 1, 31)).collect()
    assert [r.transaction_id for r in january] == ["3"]


def test_receipt_without_a_date_has_a_month_of_its_own(spark, scratch_dir):
    undated = batch(spark, [{"transaction_id": 1, "store_id": 1}], [line(10, 1)])
    assert changes(increment.apply_batch(spark, scratch_dir, *undated)) == {
        ("fact_sales", "None"): (1, 1), ("fact_sales_item", "None"): (1, 1),
    }
    assert increment.read_fact(spark, scratch_dir, "fact_sales").count() == 1


def customers(spark, *rows):
    return table(spark, "customers", [{"customer_id": i, "city": c, "loyalty_tier": t} for i, c, t in rows])


def test_history_keeps_versions_and_ends_them(spark, scratch_dir):
    days = [dt.date(2023, 1, 1), dt.date(2023, 6, 1), dt.date(2024, 1, 1)]
    extracts = [
        customers(spark, (1, "Rome", "Gold"), (1, "Rome", "Gold"), (2, "Oslo", "Gold"), (3, "Bonn", "Gold")),
        customers(spark, (1, "Rome", "Gold"), (2, "Oslo", "Silver")),
        customers(spark, (1, "Rome", "Gold"), (2, "Oslo", "Silver"), (3, "Bonn", "Gold")),
    ]
    want = {
        ("1", "Gold", days[0], None),
        ("2", "Gold", days[0], days[1]), ("2", "Silver", days[1], None),
        ("3", "Gold", days[0], days[1]), ("3", "Gold", days[2], None),
    }
    for _ in range(2):
        for day, extract in zip(days, extracts):
            history = customer_history.track_customers(spark, scratch_dir, extract, day)
    got = [(r.customer_id, r.loyalty_tier, r.valid_from, r.valid_to) for r in history.collect()]
    assert len(got) == len(want) and set(got) == want


def test_failed_write_leaves_the_table_as_it_was(spark, scratch_dir):
    path = f"{scratch_dir}/t"
    layers.write_table(spark.range(3), path)
    reader = layers.read_stored(spark, path)
    broken = spark.range(1000).select(F.when(F.col("id") < 999, F.col("id")).otherwise(F.raise_error(F.lit("stop"))).alias("id"))
    with pytest.raises(Exception, match="stop"):
        layers.write_table(broken, path)
    assert layers.read_stored(spark, path).count() == 3
    layers.write_table(layers.read_stored(spark, path).where("id > 0"), path)
    assert layers.read_stored(spark, path).count() == 2 and reader.count() == 3


def test_only_later_batches_are_compared_with_stored_rows(spark, scratch_dir, monkeypatch):
    compared, unseen = [], increment.unseen
    monkeypatch.setattr(increment, "unseen", lambda rows, held, key: compared.append(key) or unseen(rows, held, key))
    rows = batch(spark, [receipt(1, "2024-01-05")], [line(1, 1), line(1, 1)])
    first = changes(increment.apply_batch(spark, scratch_dir, *rows))
    assert compared == []
    again = changes(increment.apply_batch(spark, scratch_dir, *rows))
    assert compared[:2] == ["transaction_id", "item_id"]
    assert {key: total for key, (total, _) in again.items()} == {key: total for key, (total, _) in first.items()}
