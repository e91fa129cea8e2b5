"""Loading tables into a relational database over JDBC, and typed catalog tables."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shoplens.sources.ingest import apply_defaults, ingest
from shoplens.sources.schemas import TableSpec


@dataclass(frozen=True)
class DatabaseTarget:
    """A JDBC URL and connection properties (user, password, driver and so on)."""

    url: str
    properties: dict = field(default_factory=dict)


class DatabaseLoadError(RuntimeError):
    """A table could not be written; the load as a whole has failed."""


def write_jdbc(df: DataFrame, target: DatabaseTarget, table: str) -> int:
    """Replace ``table`` in the database with the rows of ``df``; returns the row count written.

    The rows are counted as they are sent, in the same pass. Any error is
    raised as ``DatabaseLoadError``.
    """
    seen = Observation()
    try:
        df.observe(seen, F.count(F.lit(1)).alias("rows")).write.jdbc(target.url, table, mode="overwrite", properties=dict(target.properties))
    except Exception as exc:
        raise DatabaseLoadError(f"writing {table} failed: {exc}") from exc
    return seen.get["rows"]


def create_typed_table(spark: SparkSession, database: str, table: TableSpec, location: str) -> str:
    """Create ``database.table`` with the declared column types if it does not exist; returns its name."""
    name = f"{database}.{table.name}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({table.ddl()}) USING parquet LOCATION '{location}'")
    return name


def load_typed_table(spark: SparkSession, raw: DataFrame, table: TableSpec, name: str) -> int:
    """Append the ingested rows of ``raw`` (defaults applied to absent columns); returns rows loaded."""
    rows = ingest(apply_defaults(raw, table), table)
    seen = Observation()
    rows.observe(seen, F.count(F.lit(1)).alias("rows")).write.insertInto(name)
    return seen.get["rows"]
