"""Cleaning projections: typed, comparable values from extracted text.

Cleaning never adds, drops or reorders rows. Each table is cleaned by one
``select``, so the whole step fuses into the scan's code-generated stage.
Columns are recognised by the table spec; columns the spec does not know are
passed through unchanged after the declared ones.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillhouse.functions.parsing import (
    integer_text,
    is_number_text,
    normalize_phone_text,
    normalize_time_text,
    parse_bool,
    parse_count,
    parse_date,
    parse_decimal_text,
    to_money,
    whole_to_long,
)
from tillhouse.schema import TABLES, TableSpec

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL = (T.FloatType, T.DoubleType, T.DecimalType)


def _field_type(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


# ---------------------------------------------------------------- identifiers


def id_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c.endswith("_id")]


def numeric_id_flags(df: DataFrame, cols: Iterable[str]) -> dict[str, bool]:
    """For text id columns, whether the column-wide integer rule applies.

    The rule applies when a column holds at least one number and every number
    in it is whole. One global aggregate answers this for all text id columns
    at once (a partial aggregate per task, one tiny row to the driver).
    Fractional columns follow the same rule; integers need no pass.
    """
    flags: dict[str, bool] = {}
    text_cols, fractional = [], []
    for c in cols:
        dtype = _field_type(df, c)
        if isinstance(dtype, T.StringType):
            text_cols.append(c)
        elif isinstance(dtype, _FRACTIONAL):
            fractional.append(c)
        else:
            flags[c] = True
    if fractional:
        whole = [F.coalesce(F.bool_and(F.col(c) % 1 == 0), F.lit(True)).alias(c) for c in fractional]
        flags.update(df.agg(*whole).first().asDict())
    if text_cols:
        aggs = []
        for c in text_cols:
            number = is_number_text(c)
            whole = integer_text(c, keep_minus=True).isNotNull()
            aggs.append(F.coalesce(F.bool_or(number), F.lit(False)).alias(f"{c}__any"))
            aggs.append(F.coalesce(F.bool_and(F.when(number, whole)), F.lit(True)).alias(f"{c}__whole"))
        row = df.agg(*aggs).first()
        for c in text_cols:
            flags[c] = bool(row[f"{c}__any"]) and bool(row[f"{c}__whole"])
    return flags


def id_expr(df: DataFrame, name: str, numeric: bool) -> Column:
    """Integer text of an identifier column (of any type)."""
    c = F.col(name)
    dtype = _field_type(df, name)
    if isinstance(dtype, _INTEGRAL):
        return c.cast("string")
    if isinstance(dtype, _FRACTIONAL):
        return c.try_cast("decimal(38,0)").cast("string") if numeric else c.cast("string")
    if isinstance(dtype, T.StringType):
        return integer_text(c, keep_minus=True) if numeric else c
    return c.cast("string")


def normalize_ids(df: DataFrame, keep_text: bool = False) -> DataFrame:
    """Render every ``*_id`` column as canonical integer text.

    When a text column holds numbers and all of them are whole, each value
    becomes its integer text ('7.0' and '007' give '7') and non-numbers become
    null; otherwise the column stays as it is. ``keep_text=True`` keeps the
    non-numeric values of such a column instead of nulling them.
    """
    cols = id_columns(df)
    flags = numeric_id_flags(df, cols)
    exprs = []
    for name in df.columns:
        if name in flags:
            e = id_expr(df, name, flags[name])
            if keep_text and isinstance(_field_type(df, name), T.StringType):
                e = F.coalesce(e, F.col(name))
            exprs.append(e.alias(name))
        else:
            exprs.append(F.col(name))
    return df.select(*exprs)


# -------------------------------------------------------------- other values


def date_expr(df: DataFrame, name: str) -> Column:
    dtype = _field_type(df, name)
    if isinstance(dtype, T.DateType):
        return F.col(name)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.to_date(F.col(name))
    return parse_date(F.col(name).cast("string"))


def money_expr(df: DataFrame, name: str, dtype: str) -> Column:
    src = _field_type(df, name)
    if isinstance(src, T.DecimalType) and src.scale <= 2:
        return F.col(name).try_cast(dtype)  # whole cents need no rounding
    if isinstance(src, (_INTEGRAL, _FRACTIONAL)):
        return to_money(F.col(name).try_cast("decimal(38,18)"), dtype)
    return to_money(parse_decimal_text(F.col(name).cast("string")), dtype)


def count_expr(df: DataFrame, name: str) -> Column:
    src = _field_type(df, name)
    if isinstance(src, _INTEGRAL):
        return F.col(name).cast("bigint")
    if isinstance(src, _FRACTIONAL):
        return whole_to_long(F.col(name).try_cast("decimal(38,18)"))
    return parse_count(F.col(name).cast("string"))


def bool_expr(df: DataFrame, name: str) -> Column:
    src = _field_type(df, name)
    if isinstance(src, T.BooleanType):
        return F.col(name)
    if isinstance(src, (_INTEGRAL, _FRACTIONAL)):
        c = F.col(name)
        return F.when(c == 1, F.lit(True)).when(c == 0, F.lit(False))
    return parse_bool(F.col(name))


def phone_expr(df: DataFrame, name: str) -> Column:
    src = _field_type(df, name)
    if isinstance(src, _INTEGRAL):
        return F.abs(F.col(name)).cast("string")
    if isinstance(src, _FRACTIONAL):
        n = F.abs(F.col(name)).try_cast("decimal(38,6)")
        return F.when(n % 1 == 0, n.cast("decimal(38,0)").cast("string"))
    return normalize_phone_text(F.col(name).cast("string"))


def coerce_dates(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Parse the listed date columns; absent columns are skipped."""
    cols = [c for c in cols if c in df.columns]
    return df.withColumns({c: date_expr(df, c) for c in cols})


def normalize_phone(df: DataFrame, col: str = "phone") -> DataFrame:
    if col not in df.columns:
        return df
    return df.withColumn(col, phone_expr(df, col))


def parse_booleans(df: DataFrame, cols: Iterable[str] = ("is_active",)) -> DataFrame:
    cols = [c for c in cols if c in df.columns]
    return df.withColumns({c: bool_expr(df, c) for c in cols})


def coerce_numerics(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse the table's declared counts and money columns; junk becomes null."""
    out: dict[str, Column] = {}
    for c in spec.columns:
        if c.name not in df.columns:
            continue
        if c.kind == "count":
            out[c.name] = count_expr(df, c.name)
        elif c.kind in ("price", "money"):
            out[c.name] = money_expr(df, c.name, c.spark_type.simpleString())
    return df.withColumns(out)


def normalize_times(df: DataFrame, col: str = "transaction_time") -> DataFrame:
    if col not in df.columns:
        return df
    return df.withColumn(col, normalize_time_text(F.col(col).cast("string")))


def apply_defaults(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add declared defaults for columns the extract omits; present columns are untouched."""
    missing = {
        name: F.lit(value).cast(spec.column(name).spark_type)
        for name, value in spec.defaults.items()
        if name not in df.columns
    }
    return df.withColumns(missing) if missing else df


# ------------------------------------------------------------------ tables


def clean_table(df: DataFrame, name: str, keep_text_ids: bool = False) -> DataFrame:
    """Clean one source table in a single projection.

    Ids become integer text, dates are parsed by the ISO rule, money becomes
    decimal, counts bigint, flags boolean and phones integer text; other text
    is left as it is. Declared defaults fill omitted columns.
    """
    spec = TABLES[name]
    df = apply_defaults(df, spec)
    ids = [c.name for c in spec.columns if c.kind == "id" and c.name in df.columns]
    if df.isStreaming:
        # A stream cannot be scanned ahead for the column-wide rule: numeric
        # ids become integer text and any other id text is kept as it is.
        flags = {c: True for c in ids}
        keep_text_ids = True
    else:
        flags = numeric_id_flags(df, ids)
    exprs: list[Column] = []
    for c in spec.columns:
        if c.name not in df.columns:
            continue
        if c.kind == "id":
            e = id_expr(df, c.name, flags[c.name])
            if keep_text_ids and isinstance(_field_type(df, c.name), T.StringType):
                e = F.coalesce(e, F.col(c.name))
        elif c.kind == "date":
            e = date_expr(df, c.name)
        elif c.kind in ("price", "money"):
            e = money_expr(df, c.name, c.spark_type.simpleString())
        elif c.kind == "count":
            e = count_expr(df, c.name)
        elif c.kind == "bool":
            e = bool_expr(df, c.name)
        elif c.kind == "phone":
            e = phone_expr(df, c.name)
        else:
            e = F.col(c.name).cast("string")
        exprs.append(e.alias(c.name))
    extra = [F.col(c) for c in df.columns if c not in spec.column_names]
    return df.select(*exprs, *extra)


def clean_tables(tables: Mapping[str, DataFrame], keep_text_ids: bool = False) -> dict[str, DataFrame]:
    """Clean every known source table; the inputs are not modified."""
    return {
        name: clean_table(df, name, keep_text_ids) if name in TABLES else df
        for name, df in tables.items()
    }
