"""Reading input tables and keeping intermediate ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.session import checkpoint_root


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The rows of ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def kept(df: DataFrame) -> DataFrame:
    """``df`` computed once into the shared checkpoint folder, so that lost executors cost no recomputation."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
