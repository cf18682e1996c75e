"""Reading the eight source tables from a folder of Parquet files."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schema import SOURCE_TABLES, TABLES, required_columns


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One source table as extracted (text values, integer ids)."""
    return spark.read.parquet(table_path(source_dir, name))


def read_source_tables(
    spark: SparkSession, source_dir: str, names: Iterable[str] = SOURCE_TABLES
) -> dict[str, DataFrame]:
    """The named source tables, lazily; nothing is scanned until an action."""
    return {name: read_table(spark, source_dir, name) for name in names}


def read_declared_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One source table by its declared schema.

    A missing key or reference column is an error, as is a column of another
    type. Any other column that the extract lacks is null, and columns it has in
    excess are left out.
    """
    found = read_table(spark, source_dir, name).columns
    missing = [column for table, column in required_columns() if table == name and column not in found]
    if missing:
        raise ValueError(f"{name} lacks required columns: {', '.join(missing)}")
    return spark.read.schema(TABLES[name].source_schema).parquet(table_path(source_dir, name))
