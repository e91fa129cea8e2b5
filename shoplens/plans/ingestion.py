"""Ingestion and load jobs: validated tables, CSV round trip, database load and the nightly run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.channels import channel_performance
from shoplens.operators.customers import customer_metrics
from shoplens.plans.metrics import run_channel_roi
from shoplens.plans.tables import write_table
from shoplens.session import table_path
from shoplens.sources.csv_io import NULL_TOKENS, is_missing, read_csv_strings, read_csv_table, typed_export, typed_value, write_csv
from shoplens.sources.database import DatabaseTarget, create_typed_table, load_typed_table, write_jdbc
from shoplens.sources.ingest import check_columns, ingest, ingestion_report, load_table, raw_path, read_raw
from shoplens.sources.schemas import TABLES, spec

ROWS_PER_BUCKET = 2_000_000


def ingest_table(spark: SparkSession, source_dir: str, table: str, output_dir: str | None = None) -> DataFrame:
    """Ingest one raw table, write it, report counts and repeated keys, and return the written table."""
    ingested = ingest(read_raw(spark, source_dir, table), table)
    written = write_table(spark, ingested, table, output_dir or table_path(spark, "ingested"))
    ingestion_report(written, table)
    return written


def run_ingest_customers(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Validate and write the customers table."""
    return ingest_table(spark, source_dir, "customers", output_dir)


def run_ingest_purchases(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Validate and write the purchases table."""
    return ingest_table(spark, source_dir, "purchases", output_dir)


def run_ingest_returns(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Validate and write the product_returns table."""
    return ingest_table(spark, source_dir, "product_returns", output_dir)


def run_ingest_marketing_spend(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Validate and write the marketing_spend table."""
    return ingest_table(spark, source_dir, "marketing_spend", output_dir)


def run_csv_roundtrip(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write ingested purchases as headed CSV and read them back by column name with declared types."""
    path = table_path(spark, "purchases_csv", output_dir)
    write_csv(load_table(spark, source_dir, "purchases"), path)
    return read_csv_table(spark, path, spec("purchases"))


def ingest_csv_exports(
    spark: SparkSession, exports_dir: str, output_dir: str | None = None, null_tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Ingest the four tables from ``<exports_dir>/<table>.csv`` and count valid, missing and malformed values.

    Missing and malformed values become null; no row is lost. The tables are
    written as ``<table>.parquet`` into one folder, which any other job takes
    as its source; channel return on spend is computed from it right away.
    Values are counted while the tables are written, in one pass.
    """
    base = output_dir or table_path(spark, "csv_exports")
    counts = []
    for table in TABLES.values():
        raw = read_csv_strings(spark, raw_path(exports_dir, table.name, "csv"))
        check_columns(raw, table)
        seen = Observation(f"{table.name} values")
        missing = [F.count_if(is_missing(c.name, null_tokens)).alias(f"missing {c.name}") for c in table.columns]
        valid = [F.count_if(~is_missing(c.name, null_tokens) & typed_value(c.name, c.dtype).isNotNull()).alias(f"valid {c.name}")
                 for c in table.columns]
        observed = raw.observe(seen, F.count(F.lit(1)).alias("rows"), *missing, *valid)
        ingestion_report(write_table(spark, typed_export(observed, table, null_tokens), f"{table.name}.parquet", base), table.name)
        found = seen.get
        for column in table.column_names:
            fit, gone = found[f"valid {column}"], found[f"missing {column}"]
            counts.append((table.name, column, fit, gone, found["rows"] - fit - gone))
    write_table(spark, run_channel_roi(spark, base), "channel_roi", base)
    return spark.createDataFrame(
        counts, "table_name string, column_name string, valid_values bigint, missing_values bigint, malformed_values bigint"
    )


def run_database_load(spark: SparkSession, source_dir: str, target: DatabaseTarget | None = None) -> DataFrame:
    """Ingest the four tables and replace them in the database ``target``.

    Without a target the tables are still ingested and validated, nothing is
    written and no rows are returned. A failed write raises, so a partly
    written load is never reported as a success.
    """
    schema = "table_name string, rows_written bigint"
    tables = {name: load_table(spark, source_dir, name) for name in TABLES}
    for name, df in tables.items():
        ingestion_report(df, name)
    if target is None:
        return spark.createDataFrame([], schema)
    rows = [(name, write_jdbc(df, target, name)) for name, df in tables.items()]
    return spark.createDataFrame(rows, schema)


def run_create_typed_tables(
    spark: SparkSession, source_dir: str, database: str = "shoplens", location: str | None = None
) -> DataFrame:
    """Create the four typed tables if absent and append this run's ingested rows to them."""
    base = location or table_path(spark, "typed_tables")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{base}'")
    rows = []
    for table in TABLES.values():
        name = create_typed_table(spark, database, table, f"{base}/{table.name}")
        rows.append((table.name, load_typed_table(spark, read_raw(spark, source_dir, table.name), table, name)))
    return spark.createDataFrame(rows, "table_name string, rows_loaded bigint")


def write_bucketed(
    spark: SparkSession, df: DataFrame, database: str, name: str, key: str, buckets: int, location: str
) -> DataFrame:
    """Write ``df`` as a catalog table bucketed and sorted by ``key``, replacing it; return the table.

    Two tables bucketed the same way on the same key join without a shuffle.
    Rows are first hash-partitioned on the key into as many partitions as
    buckets, so each bucket is written as one file rather than one per task.
    """
    (
        df.repartition(buckets, key)
        .write.mode("overwrite")
        .bucketBy(buckets, key)
        .sortBy(key)
        .option("path", location)
        .saveAsTable(f"{database}.{name}")
    )
    return spark.table(f"{database}.{name}")


def run_nightly_transform(
    spark: SparkSession, source_dir: str, output_dir: str | None = None, buckets: int | None = None
) -> DataFrame:
    """Ingest the four tables, then compute and write customer metrics and channel performance.

    Purchases and returns are stored bucketed by ``transaction_id`` in a
    catalog database under the output folder, so the purchase-return join of
    the metrics step reads co-located buckets instead of shuffling purchases. There is a
    bucket for every ``ROWS_PER_BUCKET`` purchases unless ``buckets`` is given.
    """
    base = output_dir or table_path(spark, "nightly")
    database = "shoplens_nightly"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{base}/catalog'")
    buckets = buckets or max(8, -(-read_raw(spark, source_dir, "purchases").count() // ROWS_PER_BUCKET))
    ingested = {}
    for name in TABLES:
        if name in ("purchases", "product_returns"):
            table = load_table(spark, source_dir, name)
            ingested[name] = write_bucketed(
                spark, table, database, name, "transaction_id", buckets, f"{base}/bucketed/{name}"
            )
            ingestion_report(ingested[name], name)
        else:
            ingested[name] = ingest_table(spark, source_dir, name, f"{base}/ingested")
    metrics = customer_metrics(ingested["customers"], ingested["purchases"], ingested["product_returns"])
    performance = channel_performance(ingested["marketing_spend"], ingested["customers"])
    written = {
        "customer_metrics": write_table(spark, metrics, "customer_metrics", base),
        "channel_performance": write_table(spark, performance, "channel_performance", base),
    }
    return spark.createDataFrame(
        [(name, df.count()) for name, df in written.items()], "table_name string, rows_written bigint"
    )
