"""Ingestion: read a raw table, bind its columns by name and validate it.

Ingestion never removes rows. It fails when a required column is missing,
drops extra columns, casts every column to its declared type, turns empty and
white-space-only strings into null, and reports (but keeps) repeated keys.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.columns import blank_to_null
from shoplens.sources.csv_io import read_csv_strings, typed_export
from shoplens.sources.schemas import TABLES, TableSpec, spec

log = logging.getLogger(__name__)


def raw_path(source_dir: str, table: str, fmt: str = "parquet") -> str:
    return f"{source_dir.rstrip('/')}/{table}.{fmt}"


def read_raw(spark: SparkSession, source_dir: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read the raw table ``table`` from ``source_dir``; a missing table is an error."""
    spec(table)
    if fmt == "parquet":
        return spark.read.parquet(raw_path(source_dir, table))
    if fmt == "csv":
        raw = read_csv_strings(spark, raw_path(source_dir, table, "csv"))
        check_columns(raw, spec(table))
        return typed_export(raw, spec(table))
    raise ValueError(f"unsupported format {fmt!r}")


def check_columns(df: DataFrame, table: TableSpec) -> None:
    """Fail when a declared column is absent; extra or reordered columns are fine."""
    present = set(df.columns)
    missing = [c for c in table.column_names if c not in present]
    if missing:
        raise ValueError(f"{table.name}: required columns missing: {missing}")


def apply_defaults(df: DataFrame, table: TableSpec) -> DataFrame:
    """Add absent columns that have a declared default; explicit nulls stay null."""
    for name, value in table.defaults.items():
        if name not in df.columns:
            df = df.withColumn(name, F.lit(value).cast(table.dtype(name)))
    return df


def ingest(df: DataFrame, table: str | TableSpec, with_defaults: bool = False) -> DataFrame:
    """Bind ``df`` to the declared layout of ``table``.

    Columns are taken by name and cast to their declared types, in declared
    order; string values that are empty or white space become null. Rows are
    never removed, trimmed or deduplicated.
    """
    t = spec(table) if isinstance(table, str) else table
    if with_defaults:
        df = apply_defaults(df, t)
    check_columns(df, t)
    cols = []
    for c in t.columns:
        value = F.col(c.name).cast(c.dtype)
        if c.dtype == "string":
            value = blank_to_null(value)
        cols.append(value.alias(c.name))
    return df.select(*cols)


def load_table(spark: SparkSession, source_dir: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read and ingest one table from ``source_dir``."""
    return ingest(read_raw(spark, source_dir, table, fmt), table)


def load_tables(spark: SparkSession, source_dir: str, names=None) -> dict[str, DataFrame]:
    """Read and ingest several tables (all four by default)."""
    return {n: load_table(spark, source_dir, n) for n in (names or TABLES)}


def ingestion_report(df: DataFrame, table: str) -> dict:
    """Row and column counts and repeated keys of an ingested table, logged as warnings.

    One aggregation job: keys are counted per value (map-side combined) and the
    repeated ones are summed, so nothing is collected beyond three numbers.
    """
    t = spec(table)
    per_key = df.groupBy(t.key).agg(F.count(F.lit(1)).alias("n"))
    stats = per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
        F.count(F.when((F.col("n") > 1) & F.col(t.key).isNotNull(), 1)).alias("repeated_keys"),
        F.coalesce(F.sum(F.when((F.col("n") > 1) & F.col(t.key).isNotNull(), F.col("n"))), F.lit(0)).alias(
            "rows_with_repeated_keys"
        ),
    ).first()
    report = {
        "table": t.name,
        "rows": int(stats["rows"]),
        "columns": len(df.columns),
        "repeated_keys": int(stats["repeated_keys"]),
        "rows_with_repeated_keys": int(stats["rows_with_repeated_keys"]),
    }
    if report["repeated_keys"]:
        log.warning(
            "%s: %d %s values occur on more than one row (%d rows); all rows are kept",
            t.name,
            report["repeated_keys"],
            t.key,
            report["rows_with_repeated_keys"],
        )
    log.warning("%s: ingested %d rows and %d columns", t.name, report["rows"], report["columns"])
    return report


# Whitespace as Java's Unicode-aware \s sees it, for the DuckDB form of the blank test.
_SQL_BLANK = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*"


def _sql_ingested(table: TableSpec) -> str:
    cols = []
    for c in table.columns:
        if c.dtype == "string":
            cols.append(
                f"CASE WHEN regexp_full_match({c.name}, '{_SQL_BLANK}') THEN NULL ELSE {c.name} END AS {c.name}"
            )
        else:
            cols.append(f"CAST({c.name} AS {c.dtype.replace('timestamp_ntz', 'TIMESTAMP')}) AS {c.name}")
    return f"{table.name}_in AS (SELECT {', '.join(cols)} FROM {table.name})"


# DuckDB common table expressions that ingest the four raw tables as
# customers_in, purchases_in, product_returns_in and marketing_spend_in.
INGESTED_CTES: tuple[str, ...] = tuple(_sql_ingested(t) for t in TABLES.values())


def compose_sql(ctes, select: str) -> str:
    """Join common table expressions and a final SELECT into one statement."""
    return "WITH " + ",\n".join(ctes) + "\n" + select

# DuckDB: each ingested table on its own.
INGESTED_CUSTOMERS_SQL = compose_sql(INGESTED_CTES, "SELECT * FROM customers_in")
INGESTED_PURCHASES_SQL = compose_sql(INGESTED_CTES, "SELECT * FROM purchases_in")
INGESTED_RETURNS_SQL = compose_sql(INGESTED_CTES, "SELECT * FROM product_returns_in")
INGESTED_MARKETING_SPEND_SQL = compose_sql(INGESTED_CTES, "SELECT * FROM marketing_spend_in")
