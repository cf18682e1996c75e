"""Receipt index, table versions, customer sketches and demand breaks against brute force, on rows made up for the tests."""

import datetime as dt
import random
from itertools import combinations

import numpy as np
import pytest

from tillhouse.operators import timelines
from tillhouse.plans import customer_sketches, jobs, receipt_index, table_changes


def test_only_files_that_may_hold_a_receipt_are_opened(spark, scratch_dir):
    path = f"{scratch_dir}/receipts"
    first = [(str(i), f"store {i % 7}") for i in range(0, 4000, 2)]
    later = [("0005", "late"), ("7", None), ("12", "again"), (None, "no id"), ("x", "no number"), *((str(i), "new") for i in range(9001, 9900))]
    for batch in (first, later):
        receipt_index.add_receipts(spark.createDataFrame(batch, "transaction_id string, store_id string").repartition(4), path)
    wanted = ["12", "5", "0500", "500", "501", "9500", None, "y"]
    ids = spark.createDataFrame([(i,) for i in wanted], "transaction_id string")
    found = sorted(map(tuple, receipt_index.find_receipts(ids, path).collect()))
    assert found == [("0005", "late"), ("12", "again"), ("12", "store 5"), ("500", "store 3"), ("9500", "new")]
    files = receipt_index.candidate_files(ids.where("transaction_id = '500'").selectExpr("CAST(transaction_id AS DECIMAL(38,0)) AS number"), path)
    assert len(files) == 1
    assert receipt_index.find_receipts(ids.where("transaction_id = 'y'"), path).count() == 0


def test_returned_receipts_equal_a_search_through_all(spark, data_dir, scratch_dir):
    source = f"{data_dir}/odd"
    wanted = {
        r["transaction_id"] for r in jobs.fact_returns(spark, source).collect()
        if r["return_date"] and dt.date(2024, 12, 1) <= r["return_date"] <= dt.date(2024, 12, 31)
    }
    want = [r for r in jobs.fact_sales(spark, source).collect() if r["transaction_id"] in wanted]
    found = jobs.find_receipts(spark, source, lake_dir=scratch_dir)
    assert wanted and sorted(map(str, found.collect())) == sorted(map(str, want))


def test_equal_key_ranges_stay_unread(spark, scratch_dir):
    before = [(i, "a" if i % 3 else None, "b") for i in range(1000)] + [(5, None, "x"), (5, None, "x"), (None, "a", "a")]
    after = [r for r in before if r[0] != 250] + [(5, None, "x"), (950, None, "b"), (2000, "new", None)]
    after = [(i, b, a) if i == 751 else (i, a, b) for i, a, b in after]
    paths = [
        table_changes.store_version(spark.createDataFrame(rows, "id long, p string, q string"), f"{scratch_dir}/t", "id", range_keys=100)
        for rows in (before, after, random.Random(1).sample(before, len(before)))
    ]
    assert table_changes.changed_ranges(spark, *paths[:2]) == [0, 2, 7, 9, 20]
    found = {tuple(r)[:3]: tuple(r)[3:] for r in table_changes.table_changes(spark, *paths[:2]).collect()}
    assert found == {
        (5, None, "x"): (2, 3), (250, "a", "b"): (1, 0), (751, "a", "b"): (1, 0), (751, "b", "a"): (0, 1),
        (950, None, "b"): (0, 1), (2000, "new", None): (0, 1),
    }
    assert table_changes.changed_ranges(spark, paths[0], paths[2]) == []
    assert table_changes.table_changes(spark, paths[0], paths[2]).count() == 0


def test_sketches_estimate_shared_customers_of_any_range(spark, scratch_dir):
    rng, days = random.Random(2), [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(6)]
    rows = [(str(rng.randint(1, 4) * 5), str(rng.randint(1, 30_000)) if rng.random() < 0.95 else None, rng.choice([*days, None])) for _ in range(120_000)]
    batches = [spark.createDataFrame(part, "store_id string, customer_id string, transaction_date date") for part in (rows[:70_000], rows[60_000:])]
    for batch in batches:  # some rows come twice
        customer_sketches.add_sketches(batch, scratch_dir + "/sketches")
    for first, last in ((0, 5), (2, 3)):
        of = {}
        for store, customer, day in rows:
            if customer and day and days[first] <= day <= days[last]:
                of.setdefault(store, set()).add(customer)
        found = {tuple(r)[:2]: tuple(r)[2:] for r in customer_sketches.shared_customers(spark, scratch_dir + "/sketches", days[first], days[last]).collect()}
        assert set(found) == {(a, b) for a in of for b in of if int(a) < int(b)}
        for (a, b), (shared, either) in found.items():
            exact = len(of[a] | of[b])
            assert abs(either - exact) <= 0.05 * exact and abs(shared - len(of[a] & of[b])) <= 0.05 * exact


def split_cost(series, cuts):
    runs = np.split(series, cuts)
    return sum(((run - run.mean()) ** 2).sum() for run in runs) + 5 * np.mean(np.diff(series) ** 2) * len(cuts)


def test_splits_cost_as_little_as_the_best_of_all():
    rng = np.random.default_rng(4)
    series = rng.integers(0, 9, (30, 10)).astype(float)
    series[0] = 4
    series[1] = [1, 2, 1, 2, 1, 30, 31, 30, 31, 30]
    series[2] = 0
    found, costs = timelines.cheapest_splits(series)
    for row, cuts, cost in zip(series, found, costs):
        every = (split_cost(row, list(c)) for n in range(10) for c in combinations(range(1, 10), n))
        assert cost == pytest.approx(min(every), abs=1e-9) and cost == pytest.approx(split_cost(row, cuts), abs=1e-9)
    assert found[0] == found[2] == [] and found[1] == [5]


def test_breaks_name_the_first_month_of_a_new_level(spark):
    # Made-up sales: 10 units a month, 40 from 2023-09 on, and a product that is never counted.
    months = [dt.date(2023 + i // 12, i % 12 + 1, 15) for i in range(24)]
    receipts = spark.createDataFrame([(str(i), day) for i, day in enumerate(months)], "transaction_id string, transaction_date date")
    lines = [(str(i), "p", 10 + i % 2 if i < 8 else 40 + i % 2) for i in range(24)] + [("3", "q", None), ("4", None, 5), ("99", "r", 5)]
    items = spark.createDataFrame(lines, "transaction_id string, product_id string, quantity long")
    found = {r["product_id"]: (r["breaks"], r["cost"]) for r in timelines.demand_breaks(items, receipts, "2023-01-01", "2024-12-31").collect()}
    assert found["p"][0] == [dt.date(2023, 9, 1)] and found["q"] == ([], 0.0) and set(found) == {"p", "q"}
