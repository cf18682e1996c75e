import pytest
from pyspark.sql import functions as F

from tillhouse.operators import analytics, approx, forecast, identity, risk, star
from tillhouse.plans import jobs, report


def test_identity_clusters_match_union_find(spark, data_dir):
    customers = jobs.cleaned(spark, f"{data_dir}/odd", "customers")
    got = {r[0]: (r[1], r[2]) for r in identity.customer_identity_clusters(customers).collect()}
    # brute force: union-find over the same links on the driver, small input only
    rows = customers.select(
        "customer_id", F.lower(F.regexp_replace("email", r"^\s+|\s+$", "")).alias("e"), "phone"
    ).collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb, key=int)] = min(ra, rb, key=int)

    seen = {}
    for cid, e, p in rows:
        find(cid)
        for key in (("e", e) if e is not None else None, ("p", p) if p is not None else None):
            if key is None:
                continue
            if key in seen:
                union(seen[key], cid)
            else:
                seen[key] = cid
    sizes = {}
    for cid in parent:
        sizes[find(cid)] = sizes.get(find(cid), 0) + 1
    want = {cid: (find(cid), sizes[find(cid)]) for cid in parent}
    assert got == want
    assert any(size > 1 for _, size in got.values())


def test_approx_customers_within_five_percent(spark, data_dir):
    fs = jobs.fact_sales(spark, f"{data_dir}/sf0.01")
    est = {r[0]: r[1] for r in approx.approx_monthly_customers(fs, "2023-01-01", "2024-12-31").collect()}
    exact = (
        fs.where(F.col("transaction_date").between("2023-01-01", "2024-12-31") & F.col("customer_id").isNotNull())
        .groupBy(F.trunc("transaction_date", "MM").alias("m"))
        .agg(F.countDistinct("customer_id").alias("n"))
        .collect()
    )
    for m, n in exact:
        assert abs(est[m] - n) <= 0.05 * n


def test_basket_percentiles_are_close_ranks(spark, data_dir):
    fs = jobs.fact_sales(spark, f"{data_dir}/sf0.01")
    got = approx.approx_basket_percentiles(fs, "2023-01-01", "2024-12-31").collect()
    month = got[0]["month"]
    values = sorted(
        r[0] for r in fs.where((F.trunc("transaction_date", "MM") == month) & F.col("net_amount").isNotNull())
        .where(F.col("transaction_date").between("2023-01-01", "2024-12-31")).select("net_amount").collect()
    )
    n = len(values)
    import math

    for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
        exact_rank = math.ceil(q * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == got[0][col]]
        assert ranks and min(abs(r - exact_rank) for r in ranks) <= 0.01 * n


def test_forecast_beats_flat_mean_on_held_out_months(spark, data_dir):
    fs = jobs.fact_sales(spark, f"{data_dir}/sf0.01")
    monthly = analytics.monthly_sales(fs, "2023-01-01", "2024-12-31")
    mape = forecast.holdout_error(monthly, 6).first()["mape"]
    rows = monthly.orderBy("month").collect()
    history, held = rows[:-6], rows[-6:]
    mean = sum(float(r["total_revenue"]) for r in history) / len(history)
    flat = sum(abs(mean - float(r["total_revenue"])) / float(r["total_revenue"]) for r in held) / len(held)
    assert mape < flat


def test_risk_model_beats_chance_on_held_out_lines(spark, data_dir):
    scored = jobs.return_risk_model(spark, f"{data_dir}/sf0.01").checkpoint()
    # Every line of the source is scored once, with or without a receipt.
    lines = jobs.cleaned(spark, f"{data_dir}/sf0.01", "sales_items")
    assert scored.groupBy("item_id").count().exceptAll(lines.groupBy("item_id").count()).isEmpty()
    assert scored.count() == lines.count()
    assert risk.held_out_auc(scored) > 0.5


def test_surrogate_keys(spark):
    df = spark.createDataFrame([("7",), ("7",), ("A7",), (None,)], "customer_id string")
    keys = [r[0] for r in df.select(star.surrogate_key("customer_id")).collect()]
    assert keys[0] == keys[1] == 7 and keys[2] < 0 and keys[3] < 0 and keys[2] != keys[3]


def test_star_facts_keep_row_counts(spark, data_dir):
    source = f"{data_dir}/odd"
    assert jobs.star_fact_sales(spark, source).count() == jobs.fact_sales(spark, source).count()
    assert jobs.star_fact_sales_item(spark, source).count() == jobs.fact_sales_item(spark, source).count()
    assert jobs.star_fact_returns(spark, source).count() == jobs.fact_returns(spark, source).count()
    fs = jobs.star_fact_sales(spark, source)
    assert fs.where(F.col("customer_key").isNotNull() & F.col("transaction_id").isNull()).count() == 0


def test_sql_table_functions_equal_dataframe_results(spark, data_dir):
    source = f"{data_dir}/odd"
    via_sql = jobs.sql_table_functions(spark, source).collect()
    assert via_sql == jobs.sales_metrics(spark, source).collect()
    ra = report.call_table_function(spark, "returns_analysis", "2023-01-01", "2024-12-31").collect()
    assert ra == jobs.returns_analysis(spark, source).collect()
    with pytest.raises(Exception, match="end date is before start date"):
        report.call_table_function(spark, "sales_metrics", "2024-12-31", "2023-01-01").collect()


def test_categories_are_numbered_from_their_distinct_values(spark, monkeypatch):
    seen = []
    fit = risk.StringIndexer.fit
    monkeypatch.setattr(risk.StringIndexer, "fit", lambda self, df: seen.append((df.count(), df.distinct().count())) or fit(self, df))
    rows = [(f"p{i % 3}", "c", f"s{i % 2}", "gold", float(i % 5), 1.0, 1.0, float(i % 4 == 0), i % 5 == 0) for i in range(40)]
    columns = [*risk.CATEGORICAL, *risk.NUMERIC, "label", "held_out"]
    model = risk.fit_return_risk(spark.createDataFrame(rows, columns))
    assert seen == [(3, 3), (1, 1), (2, 2), (1, 1)]
    assert [list(stage.labels) for stage in model.stages[:4]] == [["p0", "p1", "p2"], ["c"], ["s0", "s1"], ["gold"]]
