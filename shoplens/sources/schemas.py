"""Declared layout of the four retail tables.

Each table has a fixed list of columns with Spark types, a primary key, the
columns that must not be null, the maximum length of each bounded string
column, and the defaults that apply when a column is absent from an input.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class Column:
    name: str
    dtype: str
    max_length: int | None = None
    not_null: bool = False


@dataclass(frozen=True)
class TableSpec:
    name: str
    key: str
    columns: tuple[Column, ...]
    defaults: dict = field(default_factory=dict)

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def string_columns(self) -> list[str]:
        return [c.name for c in self.columns if c.dtype == "string"]

    @property
    def not_null_columns(self) -> list[str]:
        return [c.name for c in self.columns if c.not_null]

    @property
    def bounded_columns(self) -> list[Column]:
        return [c for c in self.columns if c.max_length is not None]

    def dtype(self, name: str) -> str:
        return next(c.dtype for c in self.columns if c.name == name)

    def struct(self) -> T.StructType:
        return T.StructType(
            [T.StructField(c.name, T._parse_datatype_string(c.dtype), True) for c in self.columns]
        )

    def ddl(self) -> str:
        return ", ".join(f"{c.name} {c.dtype}" for c in self.columns)


CUSTOMERS = TableSpec(
    "customers",
    "customer_id",
    (
        Column("customer_id", "string", 50, True),
        Column("first_name", "string", 100, True),
        Column("last_name", "string", 100, True),
        Column("email", "string", 255, True),
        Column("signup_date", "date", None, True),
        Column("acquisition_channel", "string", 50, True),
        Column("customer_segment", "string", 50),
        Column("city", "string", 100),
        Column("country", "string", 100),
    ),
    {"country": "United States"},
)

PURCHASES = TableSpec(
    "purchases",
    "transaction_id",
    (
        Column("transaction_id", "string", 50, True),
        Column("customer_id", "string", 50),
        Column("transaction_date", "timestamp_ntz", None, True),
        Column("product_category", "string", 100, True),
        Column("size_tier", "string", 50, True),
        Column("quantity", "int", None, True),
        Column("price_per_unit", "decimal(10,2)", None, True),
        Column("discount_percent", "decimal(5,2)", None, True),
        Column("sales_channel", "string", 50, True),
        Column("total_amount", "decimal(10,2)", None, True),
    ),
    {"discount_percent": "0.00"},
)

PRODUCT_RETURNS = TableSpec(
    "product_returns",
    "return_id",
    (
        Column("return_id", "string", 50, True),
        Column("transaction_id", "string", 50),
        Column("return_date", "timestamp_ntz", None, True),
        Column("return_reason", "string", 255),
        Column("refund_amount", "decimal(10,2)", None, True),
    ),
)

MARKETING_SPEND = TableSpec(
    "marketing_spend",
    "campaign_id",
    (
        Column("campaign_id", "string", 50, True),
        Column("campaign_name", "string", 255, True),
        Column("spend_date", "date", None, True),
        Column("channel", "string", 50, True),
        Column("spend", "decimal(10,2)", None, True),
        Column("impressions", "int", None, True),
        Column("clicks", "int", None, True),
        Column("conversions", "int", None, True),
    ),
    {"impressions": 0, "clicks": 0, "conversions": 0},
)

TABLES: dict[str, TableSpec] = {
    t.name: t for t in (CUSTOMERS, PURCHASES, PRODUCT_RETURNS, MARKETING_SPEND)
}

# Range rules of the declared schema: (table, column, rule name, SQL predicate that must hold).
RANGE_RULES: tuple[tuple[str, str, str, str], ...] = (
    ("purchases", "quantity", "positive", "quantity > 0"),
    ("purchases", "price_per_unit", "non_negative", "price_per_unit >= 0"),
    ("purchases", "discount_percent", "percent", "discount_percent BETWEEN 0 AND 100"),
    ("purchases", "total_amount", "non_negative", "total_amount >= 0"),
    ("product_returns", "refund_amount", "non_negative", "refund_amount >= 0"),
    ("marketing_spend", "spend", "non_negative", "spend >= 0"),
    ("marketing_spend", "impressions", "non_negative", "impressions >= 0"),
    ("marketing_spend", "clicks", "non_negative", "clicks >= 0"),
    ("marketing_spend", "conversions", "non_negative", "conversions >= 0"),
)


def spec(table: str) -> TableSpec:
    try:
        return TABLES[table]
    except KeyError:
        raise ValueError(f"unknown table {table!r}; known tables: {sorted(TABLES)}") from None
