"""Data-quality checks and audits over the source tables.

Checks return rows of ``(check, table_name, column_name, violations)`` so
they combine with ``unionByName`` into one report. Each check is written so
that hot keys cannot skew it: keyed checks first reduce every side to one row
per key with a partial (map-side) aggregate, and only those reduced sides are
shuffled and joined. A key that holds a third of all rows becomes one row
per task before anything crosses the network.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillhouse.functions.parsing import (
    integer_text,
    parse_bool,
    parse_count,
    parse_date,
    strip_edges,
)
from tillhouse.schema import (
    REFERENCES,
    ROW_RULES,
    SOURCE_TABLES,
    TABLES,
    UNIQUE_KEYS,
    mandatory_columns,
    required_columns,
)

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("check", T.StringType(), False),
        T.StructField("table_name", T.StringType(), False),
        T.StructField("column_name", T.StringType(), False),
        T.StructField("violations", T.LongType(), False),
    ]
)


class MissingColumnsError(ValueError):
    """A source table or a key or reference column is absent."""

    def __init__(self, missing: list[tuple[str, str]]):
        self.missing = missing
        names = ", ".join(f"{t}.{c}" for t, c in missing)
        super().__init__(f"required columns missing: {names}")


class ValidationError(ValueError):
    """One or more gate checks found violations."""

    def __init__(self, failed: list[tuple[str, str, str, int]]):
        self.failed = failed
        super().__init__(f"validation failed: {len(failed)} check(s) with violations")


def _row(check: str, table: str, column: str, violations: Column) -> list[Column]:
    return [
        F.lit(check).alias("check"),
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.coalesce(violations.cast("bigint"), F.lit(0).cast("bigint")).alias("violations"),
    ]


def _union(frames: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _rows_from_one_agg(df: DataFrame, rows: list[tuple[str, str, str, Column]]) -> DataFrame:
    """Several checks computed by one aggregate over ``df``, one output row each."""
    aggs = [v.alias(f"v{i}") for i, (_, _, _, v) in enumerate(rows)]
    one = df.agg(*aggs)
    structs = [
        F.struct(*_row(check, table, column, F.col(f"v{i}")))
        for i, (check, table, column, _) in enumerate(rows)
    ]
    return one.select(F.inline(F.array(*structs)))


# ------------------------------------------------------------ required columns


def check_required(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table and key or reference column: whether it is present."""
    rows = [
        (t, c, t in tables and c in tables[t].columns) for t, c in required_columns()
    ]
    schema = "table_name string, column_name string, present boolean"
    return spark.createDataFrame(rows, schema)


def missing_required(tables: Mapping[str, DataFrame]) -> list[tuple[str, str]]:
    return [(t, c) for t, c in required_columns() if t not in tables or c not in tables[t].columns]


# ------------------------------------------------------------ primary keys


def key_counts(df: DataFrame, *cols: str) -> DataFrame:
    """Rows per key value (nulls form one value), as a partial aggregate."""
    return df.groupBy(*[F.col(c) for c in cols]).agg(F.count(F.lit(1)).alias("_n"))


def primary_key_checks(tables: Mapping[str, DataFrame], names=SOURCE_TABLES) -> DataFrame:
    """``pk_null`` and ``pk_duplicate`` for every table, from one key count each.

    Surplus rows are rows beyond the first per key value, nulls forming one
    value; so ``null, null, 1, 1, 1`` gives 3 surplus rows and 2 null keys.
    """
    frames = []
    for name in names:
        key = TABLES[name].key
        counts = key_counts(tables[name], key)
        frames.append(
            _rows_from_one_agg(
                counts,
                [
                    ("pk_null", name, key, F.sum(F.when(F.col(key).isNull(), F.col("_n")).otherwise(0))),
                    ("pk_duplicate", name, key, F.sum(F.col("_n") - 1)),
                ],
            )
        )
    return _union(frames)


def check_pk_nulls(tables: Mapping[str, DataFrame]) -> DataFrame:
    frames = []
    for name in SOURCE_TABLES:
        key = TABLES[name].key
        frames.append(
            _rows_from_one_agg(tables[name], [("pk_null", name, key, F.count_if(F.col(key).isNull()))])
        )
    return _union(frames)


def check_pk_duplicates(tables: Mapping[str, DataFrame]) -> DataFrame:
    return primary_key_checks(tables).where(F.col("check") == "pk_duplicate")


# ------------------------------------------------------------ references

# Receipts and lines have nearly as many ids as rows, so a task that counts them
# keeps one entry per row it gets. Their ids are dealt into this many slices by
# hash, and a task counts the ids of one slice only.
ID_SLICES = {"sales_transactions": 4, "sales_items": 4}


def in_slices(ids: DataFrame, count: int) -> list[DataFrame]:
    """Rows by the hash of their column ``_k``; together the slices hold each row once."""
    if count == 1:
        return [ids]
    return [ids.where(F.pmod(F.xxhash64("_k"), F.lit(count)) == i) for i in range(count)]


def key_and_reference_checks(tables: Mapping[str, DataFrame], names=SOURCE_TABLES) -> DataFrame:
    """``pk_null``, ``pk_duplicate`` and ``fk_orphan`` for each table's key and all references to it.

    The key's own rows and the referring rows are counted per key value in
    one partial aggregate. A value with referring rows but none of its own is
    an orphan, so no join is needed and a hot key costs one row per task.
    Each slice of a large table's ids is counted and shuffled on its own, which
    bounds the memory of the tasks on both sides of the shuffle; only the sums
    of the slices meet.
    """
    frames = []
    for name in names:
        key = TABLES[name].key
        references = [r for r in REFERENCES if r.parent == name]
        sides = [tables[name].select(F.col(key).alias("_k"), F.lit(0).alias("_side"))]
        for i, r in enumerate(references, 1):
            child = tables[r.child].select(F.col(r.column).alias("_k"), F.lit(i).alias("_side"))
            sides.append(child.where(F.col("_k").isNotNull()))
        rows = [
            ("pk_null", name, key, F.sum(F.when(F.col("_k").isNull(), F.col("_n0")).otherwise(0))),
            ("pk_duplicate", name, key, F.sum(F.greatest(F.col("_n0") - 1, F.lit(0)))),
        ]
        for i, r in enumerate(references, 1):
            orphans = F.sum(F.when(F.col("_n0") == 0, F.col(f"_n{i}")).otherwise(0))
            rows.append(("fk_orphan", r.child, r.column, orphans))
        sums = []
        for parts in zip(*[in_slices(side, ID_SLICES.get(name, 1)) for side in sides]):
            counts = _union(parts).groupBy("_k").agg(
                *[F.count_if(F.col("_side") == i).alias(f"_n{i}") for i in range(len(sides))]
            )
            sums.append(counts.agg(*[v.alias(f"_v{i}") for i, (_, _, _, v) in enumerate(rows)]))
        totals = [(check, table, column, F.sum(f"_v{i}")) for i, (check, table, column, _) in enumerate(rows)]
        frames.append(_rows_from_one_agg(_union(sums), totals))
    return _union(frames)


def check_fk_orphans(tables: Mapping[str, DataFrame]) -> DataFrame:
    """For each of the eleven references: child rows whose non-null key has no parent."""
    parents = [name for name in SOURCE_TABLES if any(r.parent == name for r in REFERENCES)]
    return key_and_reference_checks(tables, parents).where(F.col("check") == "fk_orphan")


# ------------------------------------------------------------ totals


def line_total_mismatch(quantity: Column, price: Column, total: Column) -> Column:
    """Line total differs from quantity x price, nulls as 0, both rounded to cents."""
    expected = F.bround(F.coalesce(quantity * price, F.lit(0)), 2)
    actual = F.bround(F.coalesce(total, F.lit(0)), 2)
    return expected != actual


def check_line_totals(sales_items: DataFrame) -> DataFrame:
    bad = line_total_mismatch(F.col("quantity"), F.col("unit_price"), F.col("line_total"))
    return _rows_from_one_agg(sales_items, [("line_total", "sales_items", "line_total", F.count_if(bad))])


def check_transaction_totals(sales_transactions: DataFrame, sales_items: DataFrame) -> DataFrame:
    """Receipts whose total differs from the sum of their line totals (nulls as 0).

    Lines are summed per receipt with a partial aggregate first; the join
    then pairs each header row with at most one sum.
    """
    sums = (
        sales_items.where(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(F.sum(F.coalesce("line_total", F.lit(0))).alias("_lines"))
    )
    joined = sales_transactions.select("transaction_id", "total_amount").join(sums, "transaction_id", "left")
    bad = F.coalesce(F.col("total_amount"), F.lit(0)) != F.coalesce(F.col("_lines"), F.lit(0))
    return _rows_from_one_agg(
        joined, [("transaction_total", "sales_transactions", "total_amount", F.count_if(bad))]
    )


# ------------------------------------------------------------ the gate


def gate_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The 28 gate checks: pk_null and pk_duplicate per table, 11 fk_orphan, line_total."""
    return _union(
        [
            key_and_reference_checks(tables),
            check_line_totals(tables["sales_items"]),
        ]
    )


def validate_tables(tables: Mapping[str, DataFrame], raise_on_failure: bool = True) -> DataFrame:
    """Run every gate check, then fail once with the number of failing checks.

    Required columns are confirmed first; a missing one stops validation at
    once. Otherwise all checks run before any failure is raised. The report
    is 28 rows, so collecting it is cheap; it is returned as a DataFrame built
    from those collected rows, so callers do not recompute the checks.
    """
    missing = missing_required(tables)
    if missing:
        raise MissingColumnsError(missing)
    report = gate_report(tables)
    rows = [tuple(r) for r in report.collect()]
    failed = [r for r in rows if r[3] > 0]
    if failed and raise_on_failure:
        raise ValidationError(failed)
    spark = next(iter(tables.values())).sparkSession
    return spark.createDataFrame(rows, REPORT_SCHEMA)


# ------------------------------------------------------------ declared rules


def check_not_null(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Nulls in each mandatory column, one aggregate per table."""
    frames = []
    for name in SOURCE_TABLES:
        cols = [c for t, c in mandatory_columns() if t == name]
        frames.append(
            _rows_from_one_agg(
                tables[name], [("not_null", name, c, F.count_if(F.col(c).isNull())) for c in cols]
            )
        )
    return _union(frames)


def _unique_frame(
    tables: Mapping[str, DataFrame], check: str, casefold: bool
) -> DataFrame:
    frames = []
    for name, cols in UNIQUE_KEYS:
        df = tables[name].where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
        keyed = []
        for c in cols:
            kind = TABLES[name].column(c).kind
            e = F.col(c)
            if casefold and kind == "text":
                e = F.lower(strip_edges(e))
            keyed.append(e.alias(c))
        counts = key_counts(df.select(*keyed), *cols)
        frames.append(_rows_from_one_agg(counts, [(check, name, ",".join(cols), F.sum(F.col("_n") - 1))]))
    return _union(frames)


def check_unique(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Surplus rows for the four declared unique keys; null keys ignored, exact compare."""
    return _unique_frame(tables, "unique", casefold=False)


def check_unique_casefold(tables: Mapping[str, DataFrame]) -> DataFrame:
    """As ``check_unique``, with text keys trimmed and lower-cased before comparing."""
    return _unique_frame(tables, "unique_casefold", casefold=True)


def check_row_rules(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows breaking each declared CHECK rule; an unknown (null) result passes."""
    frames = []
    by_table: dict[str, list] = {}
    for rule in ROW_RULES:
        by_table.setdefault(rule.table, []).append(rule)
    order = {rule.name: i for i, rule in enumerate(ROW_RULES)}
    for table, rules in by_table.items():
        frames.append(
            _rows_from_one_agg(
                tables[table],
                [(r.name, r.table, r.column, F.count_if(~F.expr(r.condition))) for r in rules],
            )
        )
    out = _union(frames)
    rank = F.create_map(*[x for name, i in order.items() for x in (F.lit(name), F.lit(i))])
    return out.orderBy(rank[F.col("check")]).select(*REPORT_SCHEMA.fieldNames())


# ------------------------------------------------------------ raw domains


_TIME_OF_DAY = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def domain_violation(df: DataFrame, table: str, column: str) -> Column:
    """True when a non-null raw value does not fit its declared type, range or length."""
    spec = TABLES[table].column(column)
    dtype = df.schema[column].dataType
    c = F.col(column)
    if spec.kind == "id":
        if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
            bad = c < 0
        else:
            text = integer_text(c.cast("string"), keep_minus=True)
            bad = text.isNull() | text.startswith("-")
    elif spec.kind == "date":
        bad = parse_date(c.cast("string")).isNull()
    elif spec.kind in ("price", "money"):
        precision = 12 if spec.kind == "price" else 14
        s = strip_edges(c.cast("string"))
        digits = F.regexp_replace(F.regexp_replace(s, "[-.]", ""), "^0+", "")
        bad = ~s.rlike(r"^-?[0-9]+(\.[0-9]{1,2})?$") | (F.length(digits) > precision)
    elif spec.kind == "count":
        bad = parse_count(c.cast("string")).isNull()
    elif spec.kind == "bool":
        bad = parse_bool(c.cast("string")).isNull()
    elif spec.kind == "time":
        bad = ~c.cast("string").rlike(_TIME_OF_DAY)
    else:
        bad = F.length(c.cast("string")) > F.lit(spec.length)
    return c.isNotNull() & bad


def check_domains(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Before cleaning: raw values that do not fit their declared domain, per column."""
    frames = []
    for name in SOURCE_TABLES:
        df = raw_tables[name]
        cols = [c for c in TABLES[name].column_names if c in df.columns]
        frames.append(
            _rows_from_one_agg(
                df, [("domain", name, c, F.count_if(domain_violation(df, name, c))) for c in cols]
            )
        )
    return _union(frames)


# ------------------------------------------------------------ audits


def source_row_counts(tables: Mapping[str, DataFrame], names=SOURCE_TABLES) -> DataFrame:
    """Rows of each table, repeated rows and rows with nulls included."""
    frames = [
        tables[n].agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(n).alias("table_name"), "row_count"
        )
        for n in names
    ]
    return _union(frames)


def quality_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Four-line scorecard: duplicate keys, orphans, line totals, receipt totals."""
    parts = _union(
        [
            key_and_reference_checks(tables).where(F.col("check") != "pk_null"),
            check_line_totals(tables["sales_items"]),
            check_transaction_totals(tables["sales_transactions"], tables["sales_items"]),
        ]
    )
    label = (
        F.when(F.col("check") == "pk_duplicate", "duplicate_keys")
        .when(F.col("check") == "fk_orphan", "orphan_references")
        .when(F.col("check") == "line_total", "line_totals")
        .otherwise("transaction_totals")
    )
    order = F.when(F.col("check") == "duplicate_keys", 0).when(F.col("check") == "orphan_references", 1).when(
        F.col("check") == "line_totals", 2
    ).otherwise(3)
    summary = parts.groupBy(label.alias("check")).agg(F.sum("violations").cast("bigint").alias("issues"))
    return summary.withColumn("passed", F.col("issues") == 0).orderBy(order).select("check", "issues", "passed")


# ------------------------------------------------------------ quarantine


QUARANTINE_REASONS = ("null_key", "orphan_transaction", "orphan_product", "bad_quantity", "line_total")


def known_keys(table: DataFrame, key: str) -> DataFrame:
    """The distinct keys of a table, in one column ``known_<key>``."""
    name = f"known_{key}"
    return table.select(F.col(key).alias(name)).where(F.col(name).isNotNull()).distinct()


def tag_line_problems(
    sales_items: DataFrame, sales_transactions: DataFrame, products: DataFrame
) -> DataFrame:
    """Each sales line with the first rule it breaks, or a null reason."""
    return tag_lines_by_keys(
        sales_items, known_keys(sales_transactions, "transaction_id"), known_keys(products, "product_id")
    )


def tag_lines_by_keys(sales_items: DataFrame, receipts: DataFrame, products: DataFrame) -> DataFrame:
    """As ``tag_line_problems``, for receipts and products given by their ``known_keys``.

    The keys are distinct, so every line matches at most one row and none is
    lost or repeated.
    """
    lines = sales_items.join(
        receipts.withColumn("_has_t", F.lit(True)), F.col("transaction_id") == F.col("known_transaction_id"), "left"
    ).join(products.withColumn("_has_p", F.lit(True)), F.col("product_id") == F.col("known_product_id"), "left")
    reason = (
        F.when(F.col("item_id").isNull(), "null_key")
        .when(F.col("_has_t").isNull(), "orphan_transaction")
        .when(F.col("_has_p").isNull(), "orphan_product")
        .when(F.col("quantity").isNull() | (F.col("quantity") <= 0), "bad_quantity")
        .when(line_total_mismatch(F.col("quantity"), F.col("unit_price"), F.col("line_total")), "line_total")
    )
    return lines.select(*sales_items.columns, reason.alias("reason"))


def quarantine_bad_rows(
    sales_items: DataFrame, sales_transactions: DataFrame, products: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split lines into (loadable rows, quarantined rows with their reason)."""
    return split_tagged_lines(tag_line_problems(sales_items, sales_transactions, products))


def split_tagged_lines(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lines without a ``reason`` as they are, and the ids and reasons of the others."""
    loadable = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantined = tagged.where(F.col("reason").isNotNull()).select(
        "item_id", "transaction_id", "product_id", "reason"
    )
    return loadable, quarantined


# ------------------------------------------------------------ vouchers


def voucher_redemption_audit(voucher_redemptions: DataFrame, vouchers: DataFrame) -> DataFrame:
    """Redemptions outside their voucher's validity or with an inactive voucher.

    Vouchers are reduced to one row per id first: when several rows share an
    id a flag is true if any row makes it true, false if all make it false,
    else null. That keeps one output row per redemption row, and the per-id
    voucher table is small enough for Spark to broadcast it, so the hot voucher
    causes no skew.
    """
    per_id = vouchers.where(F.col("voucher_id").isNotNull()).groupBy("voucher_id").agg(
        F.max(F.when(F.col("valid_to").isNotNull(), F.col("valid_from"))).alias("_max_from"),
        F.min(F.when(F.col("valid_from").isNotNull(), F.col("valid_to"))).alias("_min_to"),
        F.bool_or(F.col("valid_from").isNull() | F.col("valid_to").isNull()).alias("_any_null_dates"),
        F.bool_or(F.col("is_active") == F.lit(False)).alias("_any_inactive"),
        F.bool_or(F.col("is_active").isNull()).alias("_any_null_active"),
    )
    joined = voucher_redemptions.join(per_id, "voucher_id", "inner")
    d = F.col("redemption_date")
    outside_true = (d < F.col("_max_from")) | (d > F.col("_min_to"))
    outside = (
        F.when(d.isNull(), F.lit(None).cast("boolean"))
        .when(F.coalesce(outside_true, F.lit(False)), F.lit(True))
        .when(F.col("_any_null_dates"), F.lit(None).cast("boolean"))
        .otherwise(F.lit(False))
    )
    inactive = (
        F.when(F.col("_any_inactive"), F.lit(True))
        .when(F.col("_any_null_active"), F.lit(None).cast("boolean"))
        .otherwise(F.lit(False))
    )
    return joined.select(
        "redemption_id",
        "voucher_id",
        outside.alias("outside_validity"),
        inactive.alias("inactive"),
    )
