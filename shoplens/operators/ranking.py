"""Ranking rows by a total order without sorting them in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import checkpoint_root


def rank_by(df: DataFrame, order: list[Column], name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order`` (ties broken by ``order`` itself).

    The rows are range-partitioned on the order, so even a long run of equal
    leading keys is spread over tasks. The partitioned table is checkpointed
    so each row's partition is fixed; partition sizes (one row per partition)
    give each partition's offset, and rows are numbered within their own
    partition. Without ``partitions`` their number follows the session's
    shuffle settings. ``order`` should make the order total for ranks to be unique.
    """
    checkpoint_root(df.sparkSession)
    ranges = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    placed = ranges.withColumn("_p", F.spark_partition_id()).checkpoint(eager=True)
    sizes = placed.groupBy("_p").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(F.lit(0)).orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_p", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_p").orderBy(*order)
    ranked = placed.join(F.broadcast(offsets), "_p").withColumn(
        name, (F.col("_offset") + F.row_number().over(within)).cast("int")
    )
    return ranked.drop("_p", "_offset")
