"""Writing job outputs as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.session import table_path


def write_table(spark: SparkSession, df: DataFrame, name: str, output_dir: str | None = None) -> DataFrame:
    """Write ``df`` as the Parquet table ``name``, replacing the previous one, and return it re-read.

    The returned DataFrame reads the written files, so later steps start from
    the stored table instead of recomputing its lineage.
    """
    path = table_path(spark, name, output_dir)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
