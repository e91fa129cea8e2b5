"""Data-quality jobs over the ingested tables."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import quality as q
from shoplens.operators.spellings import preferred_spellings, respell
from shoplens.plans.tables import write_table
from shoplens.session import table_path
from shoplens.sources.ingest import load_table, load_tables
from shoplens.sources.schemas import TABLES


def run_harmonise_spellings(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the four tables with one spelling per label, and return the spellings and what they became."""
    base = output_dir or table_path(spark, "harmonised")
    tables = load_tables(spark, source_dir)
    spellings = write_table(spark, preferred_spellings(tables), "spellings", base)
    for name, table in tables.items():
        write_table(spark, respell(table, name, spellings), name, base)
    return spellings


def run_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Primary-key values on more than one row, per table."""
    return q.duplicate_keys(load_tables(spark, source_dir))


def run_duplicate_emails(spark: SparkSession, source_dir: str) -> DataFrame:
    """Email addresses shared by several customers rows."""
    return q.duplicate_emails(load_table(spark, source_dir, "customers"))


def run_null_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nulls in columns declared NOT NULL."""
    return q.null_violations(load_tables(spark, source_dir))


def run_range_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values outside the declared ranges."""
    return q.range_violations(load_tables(spark, source_dir))


def run_type_fit_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Strings longer than their declared maximum length."""
    return q.type_fit_violations(load_tables(spark, source_dir))


def run_total_amount_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchases whose total breaks the quantity x price less discount formula."""
    return q.total_amount_mismatches(load_table(spark, source_dir, "purchases"))


def run_constraint_report(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the full data-quality report of the four tables and return it."""
    return write_table(spark, q.constraint_report(load_tables(spark, source_dir)), "constraint_report", output_dir)


def run_orphan_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchases of unknown customers and returns of unknown purchases."""
    t = load_tables(spark, source_dir, ["customers", "purchases", "product_returns"])
    return q.orphan_rows(t["customers"], t["purchases"], t["product_returns"])


def run_repeated_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact repeated rows per table."""
    return q.repeated_rows(load_tables(spark, source_dir))


def run_enforce_constraints(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Split the four tables into accepted and quarantined rows, write both, and list the quarantined ones.

    Customers are judged before the purchases that refer to them, and these
    before their returns. ``accepted/<table>.parquet`` can be the source of
    any other job; ``quarantine/<table>`` has all columns and the broken rules.
    """
    base = output_dir or table_path(spark, "constraints")
    accepted, found = {}, []
    for table in TABLES.values():
        parents = accepted[q.REFERENCES[table.name][1]] if table.name in q.REFERENCES else None
        judged = write_table(spark, q.judge_rows(load_table(spark, source_dir, table.name), table.name, parents), table.name, f"{base}/judged")
        good = judged.where(F.size("rules") == 0).select(*table.column_names)
        accepted[table.name] = write_table(spark, good, f"{table.name}.parquet", f"{base}/accepted")
        bad = write_table(spark, q.quarantined(judged), table.name, f"{base}/quarantine")
        found.append(bad.select(F.lit(table.name).alias("table_name"), F.col(table.key).alias("row_key"), "rules"))
    return reduce(DataFrame.unionByName, found)


def run_cascade_delete(
    spark: SparkSession,
    source_dir: str,
    customer_ids: Iterable[str] | DataFrame | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Delete customers with their purchases and those purchases' returns, and write the three tables.

    ``customer_ids`` is a DataFrame with a ``customer_id`` column or a list of
    ids; by default, every customer whose city is exactly 'Lakemont'.
    Returns one row per table with the row counts before and after.
    """
    t = load_tables(spark, source_dir, ["customers", "purchases", "product_returns"])
    if customer_ids is None:
        ids = t["customers"].where(F.col("city") == "Lakemont").select("customer_id")
    elif isinstance(customer_ids, DataFrame):
        ids = customer_ids
    else:
        ids = spark.createDataFrame([(c,) for c in customer_ids], "customer_id string")
    kept = q.cascade_delete(t["customers"], t["purchases"], t["product_returns"], ids)
    base = output_dir or table_path(spark, "cascade_delete")
    rows = []
    for name, df in zip(["customers", "purchases", "product_returns"], kept):
        before = t[name].count()
        after = write_table(spark, df, name, base).count()
        rows.append((name, before, before - after, after))
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_deleted bigint, rows_after bigint")
