"""Comma-separated text: reading extracts and exporting cleaned tables.

Files are RFC 4180 style: a header row, ``"`` quotes, a doubled ``""`` for
a quote inside a field, and fields that hold a comma, quote, carriage
return or newline quoted. White space is never trimmed. Quoted line breaks
survive, for which one task has to read a whole file; large files of tables
known to hold none can be read by many tasks instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillhouse.functions.parsing import null_tokens_to_null
from tillhouse.schema import SOURCE_TABLES
from tillhouse.session import path_exists

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
WRITE_OPTIONS = {
    **{k: v for k, v in CSV_OPTIONS.items() if k != "multiLine"},
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "quoteAll": "false",
    "nullValue": "",
    "emptyValue": '""',
    "lineSep": "\n",
}


def table_csv_path(csv_dir: str, name: str) -> str:
    return f"{csv_dir.rstrip('/')}/{name}"


def read_csv_table(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """One header-named CSV table as text; missing-value tokens become null.

    Without ``line_breaks`` in fields, a file is split over many tasks.
    """
    if not path_exists(spark, path):
        raise FileNotFoundError(f"source table file missing: {path}")
    raw = spark.read.options(**CSV_OPTIONS).option("multiLine", line_breaks).option("inferSchema", "false").csv(path)
    return raw.select(*[null_tokens_to_null(F.col(c)).alias(c) for c in raw.columns])


def read_csv_tables(
    spark: SparkSession, csv_dir: str, names=SOURCE_TABLES, single_line: tuple[str, ...] = ()
) -> dict[str, DataFrame]:
    """The source tables from ``<csv_dir>/<table>`` (a file or a folder of files).

    Columns are matched by header name; every value stays text except the
    standard missing-value tokens, which become null. A missing table is an
    error, raised before anything is read. ``single_line`` names tables whose
    fields hold no line breaks.
    """
    for name in names:
        if not path_exists(spark, table_csv_path(csv_dir, name)):
            raise FileNotFoundError(f"source table file missing: {table_csv_path(csv_dir, name)}")
    return {name: read_csv_table(spark, table_csv_path(csv_dir, name), name not in single_line) for name in names}


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType, line_breaks: bool = True) -> DataFrame:
    """Bulk-load a CSV by position into ``schema``, keeping rows that do not parse.

    The header row is skipped; columns are taken by position. A field that
    does not parse as its type, or is empty, becomes null, and ``bad_fields``
    counts the non-empty fields of the row that did not parse. The file is
    read once as text and cast, so no row is dropped.
    """
    text_schema = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
    raw = (
        spark.read.options(**CSV_OPTIONS)
        .option("multiLine", line_breaks)
        .option("enforceSchema", "true")
        .option("nullValue", "")
        .schema(text_schema)
        .csv(path)
    )
    typed = [F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields]
    bad = [
        F.when(
            F.col(f.name).isNotNull() & (F.col(f.name) != "") & F.col(f.name).try_cast(f.dataType).isNull(), 1
        ).otherwise(0)
        for f in schema.fields
    ]
    total = bad[0]
    for b in bad[1:]:
        total = total + b
    return raw.select(*typed, total.cast("int").alias("bad_fields"))


def export_csv(df: DataFrame, path: str) -> int:
    """Write a table as UTF-8 CSV with a header into a new folder; returns the rows written.

    Dates are ``yyyy-MM-dd``, booleans ``TRUE``/``FALSE``, nulls empty
    fields and empty text ``""``, so reading back with the same schema gives
    the same rows.
    """
    out = df.select(
        *[
            F.when(F.col(f.name), F.lit("TRUE")).when(~F.col(f.name), F.lit("FALSE")).alias(f.name)
            if isinstance(f.dataType, T.BooleanType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )
    return write_table_csv(out, path)


def write_table_csv(df: DataFrame, path: str) -> int:
    """Write ``df`` as CSV into a new folder; returns the rows found when the files are read back."""
    df.write.mode("error").options(**WRITE_OPTIONS).csv(path)
    return df.sparkSession.read.options(**CSV_OPTIONS).csv(path).count()


def read_exported_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an exported table back with its schema (booleans from TRUE/FALSE)."""
    text_schema = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
    # An unquoted empty field is null and a quoted "" is empty text: the
    # reader maps empty fields to its null token, so that token must differ
    # from the empty text.
    raw = (
        spark.read.options(**CSV_OPTIONS)
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
        .schema(text_schema)
        .csv(path)
    )
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.BooleanType):
            cols.append(F.when(c == "TRUE", True).when(c == "FALSE", False).alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            cols.append(c)
        else:
            cols.append(c.cast(f.dataType).alias(f.name))
    return raw.select(*cols)


def export_tables(spark: SparkSession, cleaned: dict[str, DataFrame], csv_dir: str) -> DataFrame:
    """Export each cleaned table to a new folder of its own in ``csv_dir``; one row per table with rows written."""
    rows = [(name, export_csv(df, table_csv_path(csv_dir, name))) for name, df in cleaned.items()]
    return spark.createDataFrame(rows, "table_name string, rows_written bigint")


