"""Loading the sound part of a faulty extract and setting the rest aside.

Tables are judged parents first, so that a row set aside makes the rows that
refer to it orphans, through all levels. Equal rows are counted before
anything is compared: a row repeated a million times costs one row per task.
Nothing is loaded until the sound rows of all tables have passed the gate.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.checks import MissingColumnsError, line_total_mismatch, missing_required, validate_tables
from tillhouse.plans.etl import rebuild_warehouse
from tillhouse.schema import LOAD_ORDER, REFERENCES, TABLES
from tillhouse.sources import layers

QUARANTINE = "quarantine"
STAGING = "staging"


def tag_rows(table: DataFrame, name: str, loaded: Mapping[str, DataFrame]) -> DataFrame:
    """Each different row with the first rule it breaks as ``reason`` and its ``row_count``.

    The reasons, in order: ``null_key``; ``conflict``, if a row with the same key
    differs in any column; ``copy``, for all but one of several equal rows;
    ``line_total``; ``orphan``, if a reference names no row of its parent in
    ``loaded``. A sound row has a null reason and a count of 1. Rows that are
    copies of it stand beside it in one row of their own. Null equals null.
    """
    key = TABLES[name].key
    rows = table.groupBy(*table.columns).agg(F.count(F.lit(1)).alias("row_count"))
    marks = [rows.where(F.col(key).isNotNull()).groupBy(key).count().where("count > 1").select(key, F.lit("conflict").alias("mark"))]
    for reference in (r for r in REFERENCES if r.child == name):
        # Only the references without a parent are joined, and each counts once, however many rows hold it.
        parent = loaded[reference.parent].select(F.col(TABLES[reference.parent].key).alias("missing"))
        named = table.select(F.col(reference.column).alias("missing")).where(F.col("missing").isNotNull()).distinct()
        orphans = named.join(parent, "missing", "left_anti")
        held = table.select(key, F.col(reference.column).alias("missing")).where(F.col(key).isNotNull())
        marks.append(held.join(orphans, "missing").select(key, F.lit("orphan").alias("mark")))
    # Rows that share a key are equal unless they are in conflict, so one mark per key tells all. Whole rows
    # are joined once, to the marks; "conflict" comes first, in the alphabet as among the reasons.
    marked = reduce(DataFrame.unionByName, marks).groupBy(F.col(key).alias("marked_key")).agg(F.min("mark").alias("mark"))
    tagged = rows.join(marked, F.col(key) == F.col("marked_key"), "left")

    broken = F.when(F.col("mark") == "orphan", "orphan")
    if name == "sales_items":
        mismatch = line_total_mismatch(F.col("quantity"), F.col("unit_price"), F.col("line_total"))
        broken = F.when(mismatch, "line_total").otherwise(broken)

    def part(reason, count):
        return F.struct(reason.alias("reason"), count.cast("bigint").alias("row_count"))

    whole = F.when(F.col(key).isNull(), "null_key").when(F.col("mark") == "conflict", "conflict")
    parts = F.when(whole.isNotNull(), F.array(part(whole, F.col("row_count")))).otherwise(
        F.array(part(broken, F.lit(1)), part(F.lit("copy"), F.col("row_count") - 1))
    )
    return tagged.select(*table.columns, F.inline(F.filter(parts, lambda p: p["row_count"] > 0)))


def run_etl_with_quarantine(spark: SparkSession, cleaned: Mapping[str, DataFrame], lake_dir: str) -> DataFrame:
    """Load every sound row, quarantine the others and rebuild the warehouse.

    The raw layer gets the sound rows. The ``quarantine`` namespace gets the
    others, one row for each different row and reason, with all columns, the
    ``reason`` and ``row_count``, the number of such rows. If the sound rows fail
    the gate, an error is raised and neither is written. Returns the rows of
    each table per outcome: ``loaded`` or a reason. A rerun gives the same tables.
    """
    missing = missing_required(cleaned)
    if missing:
        raise MissingColumnsError(missing)
    tagged: dict[str, DataFrame] = {}
    loaded: dict[str, DataFrame] = {}
    for name in LOAD_ORDER:
        folder = layers.store_table(tag_rows(cleaned[name], name, loaded), layers.table_location(lake_dir, STAGING, name))
        tagged[name] = spark.read.parquet(folder)
        loaded[name] = tagged[name].where(F.col("reason").isNull()).select(*cleaned[name].columns)
    validate_tables(loaded)

    layers.write_raw(spark, loaded, lake_dir)
    counts = []
    for name, rows in tagged.items():
        layers.store_table(rows.where(F.col("reason").isNotNull()), layers.table_location(lake_dir, QUARANTINE, name))
        for r in rows.groupBy("reason").agg(F.sum("row_count").alias("n")).collect():
            counts.append((name, r["reason"] or "loaded", r["n"]))
    rebuild_warehouse(spark, lake_dir)
    return spark.createDataFrame(sorted(counts), "table_name string, outcome string, row_count bigint")
