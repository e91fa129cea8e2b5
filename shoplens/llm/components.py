"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tables import kept


def _stars(edges: DataFrame, upward: bool) -> DataFrame:
    """Tie neighbours of each node to the smallest node around it.

    With ``upward`` the larger neighbours are tied, otherwise the smaller ones
    and the node itself. Both keep the components as they are.
    """
    if upward:
        edges = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = edges.groupBy("u").agg(F.min("v").alias("low")).withColumn("low", F.least("u", "low"))
    around = edges.join(least, "u")
    if upward:
        tied = around.where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    else:
        tied = around.select(F.col("v").alias("u"), F.col("low").alias("v")).union(
            least.select("u", F.col("low").alias("v"))
        )
    return tied.where("u > v").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked node: ``node`` and ``root``, the smallest node it can reach.

    ``links`` holds undirected links in its first two columns. Alternating
    large and small stars end in one star per component after a number of
    steps that grows with the logarithm of the longest path. Links with a
    null end and links of a node to itself are ignored; nodes without other
    links do not appear. No links give an empty table.
    """
    a, b = links.columns[:2]
    edges = kept(
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") > F.col("v")))
        .distinct()
    )
    state = None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.col("v").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
            )
        state = now
        edges = kept(_stars(_stars(edges, upward=True), upward=False))
