"""Declared shape of the eight operational source tables.

Each column has a *kind* that decides how it is cleaned and checked:

- ``id``: identifier, cleaned to integer text
- ``text``: free text, kept as is, with a declared maximum length
- ``date``: ISO date text, parsed to a date
- ``time``: time of day text, ``HH:mm:ss``
- ``price``: money stored as decimal(12,2)
- ``money``: money stored as decimal(14,2)
- ``count``: whole number stored as bigint
- ``bool``: active flag from a list of spellings
- ``phone``: phone number, reduced to integer text

Keys, references, row rules, unique keys and defaults are declared here once
and drive cleaning, checks, warehouse building and database seeding.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

PRICE_TYPE = T.DecimalType(12, 2)
MONEY_TYPE = T.DecimalType(14, 2)


@dataclass(frozen=True)
class Column:
    name: str
    kind: str
    length: int | None = None
    nullable: bool = False

    @property
    def spark_type(self) -> T.DataType:
        return {
            "id": T.StringType(),
            "text": T.StringType(),
            "phone": T.StringType(),
            "time": T.StringType(),
            "date": T.DateType(),
            "price": PRICE_TYPE,
            "money": MONEY_TYPE,
            "count": T.LongType(),
            "bool": T.BooleanType(),
        }[self.kind]


@dataclass(frozen=True)
class Reference:
    child: str
    column: str
    parent: str

    @property
    def parent_column(self) -> str:
        return TABLES[self.parent].key


@dataclass(frozen=True)
class RowRule:
    """A declared CHECK rule: ``condition`` is Spark SQL over cleaned columns."""

    name: str
    table: str
    column: str
    condition: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    defaults: dict[str, object] = field(default_factory=dict)

    @property
    def key(self) -> str:
        return self.columns[0].name

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name}.{name}")

    def of_kind(self, *kinds: str) -> list[str]:
        return [c.name for c in self.columns if c.kind in kinds]

    @property
    def source_schema(self) -> T.StructType:
        """The table as extracted: whole-number ids, everything else text."""
        return T.StructType([T.StructField(c.name, T.LongType() if c.kind == "id" else T.StringType(), True) for c in self.columns])

    @property
    def clean_schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.spark_type, True) for c in self.columns])


def _c(name: str, kind: str, length: int | None = None, nullable: bool = False) -> Column:
    return Column(name, kind, length, nullable)


TABLES: dict[str, TableSpec] = {
    "categories": TableSpec(
        "categories",
        (
            _c("category_id", "id"),
            _c("category_name", "text", 100),
            _c("description", "text", 500, nullable=True),
        ),
    ),
    "products": TableSpec(
        "products",
        (
            _c("product_id", "id"),
            _c("product_name", "text", 200),
            _c("category_id", "id"),
            _c("unit_price", "price"),
            _c("cost_price", "price"),
            _c("stock_quantity", "count"),
            _c("is_active", "bool"),
        ),
        defaults={"stock_quantity": 0, "is_active": True},
    ),
    "customers": TableSpec(
        "customers",
        (
            _c("customer_id", "id"),
            _c("first_name", "text", 100),
            _c("last_name", "text", 100),
            _c("email", "text", 255),
            _c("phone", "phone", 30, nullable=True),
            _c("city", "text", 100, nullable=True),
            _c("registration_date", "date"),
            _c("loyalty_tier", "text", 30, nullable=True),
        ),
    ),
    "sales_transactions": TableSpec(
        "sales_transactions",
        (
            _c("transaction_id", "id"),
            _c("customer_id", "id", nullable=True),
            _c("store_id", "id"),
            _c("transaction_date", "date"),
            _c("transaction_time", "time"),
            _c("payment_method", "text", 30),
            _c("total_amount", "money"),
            _c("discount_amount", "money"),
            _c("tax_amount", "money"),
            _c("net_amount", "money"),
        ),
        defaults={"discount_amount": 0, "tax_amount": 0},
    ),
    "sales_items": TableSpec(
        "sales_items",
        (
            _c("item_id", "id"),
            _c("transaction_id", "id"),
            _c("product_id", "id"),
            _c("quantity", "count"),
            _c("unit_price", "price"),
            _c("line_total", "money"),
        ),
    ),
    "vouchers": TableSpec(
        "vouchers",
        (
            _c("voucher_id", "id"),
            _c("voucher_code", "text", 50),
            _c("voucher_type", "text", 20),
            _c("discount_value", "price"),
            _c("min_purchase_amount", "price"),
            _c("max_discount_amount", "price", nullable=True),
            _c("valid_from", "date"),
            _c("valid_to", "date"),
            _c("is_active", "bool"),
        ),
        defaults={"min_purchase_amount": 0, "is_active": True},
    ),
    "voucher_redemptions": TableSpec(
        "voucher_redemptions",
        (
            _c("redemption_id", "id"),
            _c("voucher_id", "id"),
            _c("transaction_id", "id"),
            _c("customer_id", "id"),
            _c("redemption_date", "date"),
            _c("discount_applied", "money"),
        ),
        defaults={"discount_applied": 0},
    ),
    "sales_returns": TableSpec(
        "sales_returns",
        (
            _c("return_id", "id"),
            _c("transaction_id", "id"),
            _c("item_id", "id"),
            _c("customer_id", "id"),
            _c("product_id", "id"),
            _c("return_date", "date"),
            _c("return_quantity", "count"),
            _c("return_reason", "text", 100),
            _c("refund_amount", "money"),
            _c("refund_status", "text", 30),
        ),
    ),
}

# Source tables in extract order.
SOURCE_TABLES: tuple[str, ...] = (
    "categories",
    "products",
    "customers",
    "sales_transactions",
    "sales_items",
    "vouchers",
    "voucher_redemptions",
    "sales_returns",
)

# Parents before children: the order a constrained database accepts inserts in.
LOAD_ORDER: tuple[str, ...] = (
    "categories",
    "customers",
    "vouchers",
    "products",
    "sales_transactions",
    "sales_items",
    "voucher_redemptions",
    "sales_returns",
)

# The eleven foreign keys, child column to parent primary key.
REFERENCES: tuple[Reference, ...] = (
    Reference("products", "category_id", "categories"),
    Reference("sales_transactions", "customer_id", "customers"),
    Reference("sales_items", "transaction_id", "sales_transactions"),
    Reference("sales_items", "product_id", "products"),
    Reference("voucher_redemptions", "voucher_id", "vouchers"),
    Reference("voucher_redemptions", "transaction_id", "sales_transactions"),
    Reference("voucher_redemptions", "customer_id", "customers"),
    Reference("sales_returns", "transaction_id", "sales_transactions"),
    Reference("sales_returns", "item_id", "sales_items"),
    Reference("sales_returns", "customer_id", "customers"),
    Reference("sales_returns", "product_id", "products"),
)

# Declared unique keys besides the primary keys.
UNIQUE_KEYS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("categories", ("category_name",)),
    ("customers", ("email",)),
    ("vouchers", ("voucher_code",)),
    ("voucher_redemptions", ("voucher_id", "transaction_id")),
)

# The ten declared CHECK rules; a null result passes, as in SQL.
ROW_RULES: tuple[RowRule, ...] = (
    RowRule("price_nonneg", "products", "unit_price", "unit_price >= 0"),
    RowRule("cost_nonneg", "products", "cost_price", "cost_price >= 0"),
    RowRule("stock_nonneg", "products", "stock_quantity", "stock_quantity >= 0"),
    RowRule(
        "amounts_nonneg",
        "sales_transactions",
        "total_amount",
        "total_amount >= 0 AND discount_amount >= 0 AND tax_amount >= 0 AND net_amount >= 0",
    ),
    RowRule("line_price_nonneg", "sales_items", "unit_price", "unit_price >= 0"),
    RowRule("line_total_nonneg", "sales_items", "line_total", "line_total >= 0"),
    RowRule("quantity_positive", "sales_items", "quantity", "quantity > 0"),
    RowRule("return_quantity_positive", "sales_returns", "return_quantity", "return_quantity > 0"),
    RowRule("refund_nonneg", "sales_returns", "refund_amount", "refund_amount >= 0"),
    RowRule("voucher_dates", "vouchers", "valid_to", "valid_to >= valid_from"),
)


def required_columns() -> list[tuple[str, str]]:
    """Each table's primary key, then its reference columns: checked first."""
    out: list[tuple[str, str]] = []
    for name in SOURCE_TABLES:
        out.append((name, TABLES[name].key))
        out.extend((name, r.column) for r in REFERENCES if r.child == name)
    return out


def mandatory_columns() -> list[tuple[str, str]]:
    return [(t, c.name) for t in SOURCE_TABLES for c in TABLES[t].columns if not c.nullable]
