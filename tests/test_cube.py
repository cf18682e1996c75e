"""The sales cube on a few lines whose totals are counted by hand."""

import datetime as dt

from tillhouse.operators.cube import sales_cube


def small_cube(spark):
    day, later = dt.date(2024, 1, 5), dt.date(2024, 2, 5)
    lines = [("1", "p", 2, 4), ("1", "q", 1, 3), ("1", "p", 1, 2), ("2", "x", None, None), ("3", "p", 5, 10)]
    # Receipt 1 is stored for two shops; receipts 2 and 3 are by one customer and by nobody known.
    receipts = [("1", "A", "c", day), ("1", "B", "c", day), ("2", "A", "c", later), ("3", "A", None, later)]
    return sales_cube(
        spark.createDataFrame(lines, "transaction_id string, product_id string, quantity bigint, line_total int"),
        spark.createDataFrame(receipts, "transaction_id string, store_id string, customer_id string, transaction_date date"),
        spark.createDataFrame([("p", "k"), ("p", "k"), ("q", "m")], "product_id string, category_id string"),
        "2024-01-01", "2024-12-31",
    )


def test_receipts_and_customers_count_once_per_place(spark):
    rows = {(r.level, r.category_id, r.store_id, r.month): tuple(r)[4:] for r in small_cube(spark).collect()}
    january, february = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    assert rows["total", None, None, None] == (13, 28, 3, 1)
    assert rows["category", "k", None, None] == (11, 22, 2, 1)
    assert rows["category", None, None, None] == (0, 0, 1, 1)
    assert rows["store+month", None, "A", february] == (5, 10, 2, 1)
    assert rows["category+store+month", "m", "B", january] == (1, 3, 1, 1)
    assert rows["category+store+month", "k", "A", february] == (5, 10, 1, 0)


def test_lines_are_not_copied_for_each_level(spark):
    assert "Expand" not in small_cube(spark)._jdf.queryExecution().optimizedPlan().toString()
