"""Every query with reference SQL gives the same rows in Spark and in DuckDB."""

import pytest

from tests.compare import assert_same_rows, duckdb_rows
from tillhouse.operators.reference_sql import QUERIES, query_sql
from tillhouse.plans import jobs

JOBS = {name: getattr(jobs, name) for name in QUERIES if hasattr(jobs, name)}
JOBS["clean_tables"] = jobs.clean_all_tables
ORDERED = {"sales_metrics", "sales_metrics_calendar", "mom_growth", "yoy_growth", "monthly_sales",
           "returns_analysis", "returned_share"}


@pytest.mark.parametrize("dataset", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, data_dir, dataset, name):
    source = f"{data_dir}/{dataset}"
    got = JOBS[name](spark, source).collect()
    want = duckdb_rows(source, query_sql(name))
    assert_same_rows(got, want, ordered=name in ORDERED)
