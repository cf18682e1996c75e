"""Erasing customers from the stored layers while every sales figure stays.

A forgotten customer's own rows are deleted. Everywhere else only the
customer's id is cleared, so their receipts and returns count on, like those
of a customer who never gave a name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.warehouse import BUILT_TABLES
from tillhouse.schema import SOURCE_TABLES
from tillhouse.sources import layers

# Tables with one row per customer; their rows go, others lose the id.
CUSTOMER_TABLES = ("customers", "dim_customer")
ID = "customer_id"


class OldVersionsError(RuntimeError):
    """Older versions of a table, written by other runs, still hold the erased rows."""

    def __init__(self, folders: list[str]):
        self.folders = folders
        super().__init__(f"erased from the current tables; delete these older versions too: {folders}")


def without_customers(table: DataFrame, name: str, forgotten: DataFrame) -> DataFrame:
    """The table without the customers whose ids are in ``forgotten``, a column ``customer_id`` of distinct ids."""
    if name in CUSTOMER_TABLES:
        return table.join(forgotten, ID, "left_anti").select(*table.columns)
    ids = forgotten.select(F.col(ID).alias("forgotten_id"))
    kept = F.when(F.col("forgotten_id").isNull(), F.col(ID)).alias(ID)
    return table.join(ids, F.col(ID) == F.col("forgotten_id"), "left").select(*[kept if c == ID else c for c in table.columns])


def forget_customers(spark: SparkSession, lake_dir: str, customers: DataFrame) -> DataFrame:
    """Erase customers from every table of the raw layer and the warehouse that has a ``customer_id``.

    ``customers`` has their ids as ``customer_id``; nulls and repeats are ignored. It
    must not read the stored tables, which change meanwhile. Only tables that hold one of
    the ids are rewritten, so a stopped run can be repeated and a second run
    changes nothing. Replaced versions written by this process are deleted. If
    versions of other runs remain, ``OldVersionsError`` names them once all
    tables are done: the customers are erased when these folders are deleted.

    Returns one row per table: its rows afterwards and the rows deleted or cleared.
    """
    forgotten = customers.select(ID).where(F.col(ID).isNotNull()).distinct().persist()
    rows, left = [], []
    for namespace, names in ((layers.RAW, SOURCE_TABLES), (layers.WAREHOUSE, BUILT_TABLES)):
        for name in names:
            path = layers.table_location(lake_dir, namespace, name)
            table = layers.read_stored(spark, path)
            if ID not in table.columns:
                continue
            changed = table.select(ID).join(forgotten, ID, "left_semi").count()
            if changed:
                layers.store_table(without_customers(table, name, forgotten), path)
            left += layers.remove_replaced_versions(spark, path)
            rows.append((namespace, name, layers.read_stored(spark, path).count(), changed))
    forgotten.unpersist()
    if left:
        raise OldVersionsError(left)
    return spark.createDataFrame(rows, "namespace string, table_name string, row_count bigint, rows_changed bigint")
