"""Versioned tables written by streaming micro-batches.

Each micro-batch writes a complete new version ``v=<batch id>`` of the table.
A replayed batch (after a restart) rewrites the same version with the same
content, so the table never double counts; readers take the highest version
that finished writing. Versions older than the previous one are removed by
the writer, which created them.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from shoplens.session import hadoop_fs, remove_own_folder

_VERSION = re.compile(r"^v=(\d+)$")


def versions(spark: SparkSession, path: str) -> list[int]:
    """Finished versions of the table at ``path``, oldest first."""
    fs, root = hadoop_fs(spark, path)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        m = _VERSION.match(status.getPath().getName())
        if m and fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append(int(m.group(1)))
    return sorted(found)


def latest(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest finished version of the table, or None before the first batch."""
    found = versions(spark, path)
    return spark.read.parquet(f"{path}/v={found[-1]}") if found else None


def previous(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """The newest finished version written before ``batch_id``."""
    found = [v for v in versions(spark, path) if v < batch_id]
    return spark.read.parquet(f"{path}/v={found[-1]}") if found else None


def commit(spark: SparkSession, df: DataFrame, path: str, batch_id: int, keep: int = 2) -> None:
    """Write ``df`` as version ``batch_id`` and drop versions older than the last ``keep``."""
    df.write.mode("overwrite").parquet(f"{path}/v={batch_id}")
    for v in versions(spark, path)[:-keep]:
        remove_own_folder(spark, f"{path}/v={v}")
