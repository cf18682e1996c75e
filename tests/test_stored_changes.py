"""Quarantined loads, erased customers and customer segments, against plain recounts."""

import os
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest

from tillhouse.operators import segments
from tillhouse.plans import forgetting, jobs, quarantined_load
from tillhouse.schema import LOAD_ORDER, REFERENCES, TABLES
from tillhouse.sources import layers


def judge(tables):
    """Outcome counts and loaded rows, by going through the rows one by one."""
    outcomes, loaded, keys = Counter(), {}, {}
    for name in LOAD_ORDER:
        key, rows = TABLES[name].key, tables[name]
        versions = defaultdict(set)
        for r in rows:
            versions[r[key]].add(tuple(r))
        seen, loaded[name] = set(), []
        for r in rows:
            if r[key] is None:
                reason = "null_key"
            elif len(versions[r[key]]) > 1:
                reason = "conflict"
            elif tuple(r) in seen:
                reason = "copy"
            elif name == "sales_items" and (r["quantity"] or 0) * (r["unit_price"] or 0) != (r["line_total"] or 0):
                reason = "line_total"
            elif any(r[f.column] is not None and r[f.column] not in keys[f.parent] for f in REFERENCES if f.child == name):
                reason = "orphan"
            else:
                reason = "loaded"
                loaded[name].append(tuple(r))
            seen.add(tuple(r))
            outcomes[name, reason] += 1
        keys[name] = {r[tables[name][0].__fields__.index(key)] for r in loaded[name]} if rows else set()
    return outcomes, loaded


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_sound_rows_are_loaded_and_others_set_aside(spark, data_dir, scratch_dir, folder):
    source = f"{data_dir}/{folder}"
    cleaned = jobs.all_cleaned(spark, source)
    want, loaded = judge({name: cleaned[name].collect() for name in LOAD_ORDER})
    for _ in range(2 if folder == "odd" else 1):
        got = jobs.run_etl_with_quarantine(spark, source, lake_dir=scratch_dir).collect()
        assert {(r[0], r[1]): r[2] for r in got} == dict(want)
        for name in LOAD_ORDER:
            stored = layers.read_layer(spark, scratch_dir, layers.RAW, name)
            assert Counter(map(tuple, stored.collect())) == Counter(loaded[name])
            aside = layers.read_layer(spark, scratch_dir, quarantined_load.QUARANTINE, name)
            assert set(cleaned[name].columns) < set(aside.columns)
            assert sum(r["row_count"] for r in aside.collect()) + stored.count() == cleaned[name].count()


def test_forgotten_customers_leave_no_trace_and_figures_stay(spark, data_dir, scratch_dir):
    source = f"{data_dir}/sf0.001"
    before = {r[0] for r in jobs.dim_customer(spark, source).select("customer_id").collect()}
    later = {str(r[0]) for r in spark.read.parquet(f"{source}/customers_later.parquet").select("customer_id").collect()}
    gone = before - later
    report = jobs.forget_customers(spark, source, lake_dir=scratch_dir).collect()
    assert gone and len(report) == 7 and all(r["rows_changed"] > 0 for r in report if r["table_name"] == "dim_customer")

    lake = f"{scratch_dir}/{os.listdir(scratch_dir)[0]}"
    for r in report:
        path = f"{lake}/{r['namespace']}/{r['table_name']}"
        assert len(os.listdir(path)) == 1
        rows = spark.read.parquet(f"{path}/*").select("customer_id").collect()
        assert len(rows) == r["row_count"] and not gone & {x[0] for x in rows}
    sales, lines, returns, products = (
        layers.read_layer(spark, lake, layers.WAREHOUSE, n) for n in ("fact_sales", "fact_sales_item", "fact_returns", "dim_product")
    )
    period = (jobs.DEFAULT_START, jobs.DEFAULT_END)
    assert jobs.analytics.monthly_sales(sales, *period).orderBy("month").collect() == jobs.monthly_sales(spark, source).collect()
    after = jobs.analytics.returns_analysis(products, lines, returns, *period)
    assert sorted(map(str, after.collect())) == sorted(map(str, jobs.returns_analysis(spark, source).collect()))

    ids = spark.createDataFrame([(i,) for i in gone] + [(None,)], "customer_id string")
    assert all(r["rows_changed"] == 0 for r in forgetting.forget_customers(spark, lake, ids).collect())


def test_versions_of_other_runs_are_named_not_deleted(spark, data_dir, scratch_dir, monkeypatch):
    jobs.rebuild_warehouse(spark, f"{data_dir}/odd", lake_dir=scratch_dir)
    monkeypatch.setattr(layers, "_written", set())
    some = jobs.fact_sales(spark, f"{data_dir}/odd").where("customer_id IS NOT NULL").select("customer_id").limit(1).collect()
    with pytest.raises(forgetting.OldVersionsError) as error:
        forgetting.forget_customers(spark, scratch_dir, spark.createDataFrame(some, "customer_id string"))
    assert error.value.folders and all(os.path.isdir(f) for f in error.value.folders)


def lloyd(x, k, rng):
    """Plain k-means from random rows; the sum of squared distances it ends with."""
    centres = x[rng.choice(len(x), k, replace=False)]
    for _ in range(300):
        near = ((x[:, None] - centres) ** 2).sum(2).argmin(1)
        moved = np.array([x[near == j].mean(0) if (near == j).any() else centres[j] for j in range(k)])
        if np.allclose(moved, centres):
            break
        centres = moved
    return ((x[:, None] - centres) ** 2).sum(2).min(1).sum()


def test_segments_are_as_tight_as_the_best_of_many_starts(spark, data_dir, scratch_dir):
    source = f"{data_dir}/sf0.01"
    rows = jobs.customer_segments(spark, source, lake_dir=scratch_dir).collect()
    x = np.array([[np.log1p((jobs.DEFAULT_END - r["last_purchase"]).days), np.log1p(r["receipts"]), np.log1p(max(0, float(r["revenue"])))] for r in rows])
    x = (x - x.mean(0)) / x.std(0)
    own = np.array([r["segment"] for r in rows])
    assert set(own) == {1, 2, 3, 4, 5}
    centres = np.array([x[own == s].mean(0) for s in range(1, 6)])
    distances = ((x[:, None] - centres) ** 2).sum(2)
    assert (distances.argmin(1) + 1 != own).mean() <= 0.01
    rng = np.random.default_rng(5)
    assert distances[np.arange(len(x)), own - 1].sum() <= 1.05 * min(lloyd(x, 5, rng) for _ in range(10))
    revenue = [np.mean([float(r["revenue"]) for r in rows if r["segment"] == s]) for s in range(1, 6)]
    assert revenue == sorted(revenue, reverse=True)


def test_segments_of_few_or_no_customers(spark):
    schema = "customer_id string, transaction_date date, net_amount decimal(14,2)"
    day = jobs.DEFAULT_END
    for rows, found in (([], set()), ([("a", day, None), ("b", day, None), (None, day, Decimal(5))], {1})):
        totals = segments.customer_totals(spark.createDataFrame(rows, schema), day, day)
        got = segments.assign_segments(totals, segments.find_centres(totals, day), day).collect()
        assert {r["segment"] for r in got} == found


def test_whole_rows_are_joined_once_however_many_references_they_have(spark):
    # Made-up lines: a sound one, one without a receipt and product, two with the same id.
    columns = "item_id string, transaction_id string, product_id string, quantity bigint, unit_price decimal(12,2), line_total decimal(14,2)"
    two = Decimal(2)
    lines = spark.createDataFrame(
        [("1", "1", "p", 1, two, two), ("2", "8", "x", 1, two, two), ("3", "1", "p", 1, two, two), ("3", "8", "p", 1, two, two)], columns
    )
    parents = {
        "sales_transactions": spark.createDataFrame([("1",)], "transaction_id string"),
        "products": spark.createDataFrame([("p",)], "product_id string"),
    }
    tagged = quarantined_load.tag_rows(lines, "sales_items", parents)
    assert sorted((r.item_id, r.reason or "", r.row_count) for r in tagged.collect()) == [
        ("1", "", 1), ("2", "orphan", 1), ("3", "conflict", 1), ("3", "conflict", 1)
    ]
    assert tagged._jdf.queryExecution().optimizedPlan().toString().count("Join LeftOuter") == 1
