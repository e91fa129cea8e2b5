"""Segmentation jobs: K-Means segments, model selection, silhouettes and segment economics."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import pairwise

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import profiling as p
from shoplens.operators import segmentation as s
from shoplens.operators.customers import customer_metrics, rfm_table
from shoplens.operators.dashboard import value_tiers
from shoplens.operators.migration import QUARTERS, known_before, migration
from shoplens.plans.metrics import channel_costs, metrics_inputs
from shoplens.plans.tables import write_table
from shoplens.session import checkpoint_root, table_path

RAW = ("recency", "frequency", "monetary")
# Dates of a migration whose customers are labelled at the same time.
DAYS_AT_ONCE = 5


def scaled_points(spark: SparkSession, source_dir: str, metrics: DataFrame | None = None) -> DataFrame:
    """Scaled RFM points of every buyer with their raw values, checkpointed for repeated fitting."""
    checkpoint_root(spark)
    if metrics is not None:
        rfm = rfm_table(metrics)
    else:
        # Means and deviations are taken first, then the rows are read again.
        rfm = rfm_table(customer_metrics(*metrics_inputs(spark, source_dir))).checkpoint(eager=True)
    return p.rfm_scaled(rfm, keep=RAW).checkpoint(eager=True)


def segment_points(points: DataFrame, k: int = 4, seed: int = 42, n_init: int = 10):
    """Label points with K-Means clusters and segment names; returns (labelled points, centres, names)."""
    centers = s.kmeans_centers(points, k, seed, n_init)
    labelled = points.withColumn("cluster", s.nearest_center(centers))
    names = s.name_clusters(labelled, k)
    return labelled.withColumn("segment", s.segment_column(names)), centers, names


def _centers_table(spark: SparkSession, centers, names) -> DataFrame:
    rows = [(i, *c, names[i]) for i, c in enumerate(centers)]
    return spark.createDataFrame(
        rows, "cluster int, recency_z double, frequency_z double, monetary_z double, segment string"
    )


def run_kmeans_segments(
    spark: SparkSession, source_dir: str, k: int = 4, seed: int = 42, n_init: int = 10, output_dir: str | None = None
) -> DataFrame:
    """Cluster buyers by scaled RFM with K-Means and name the clusters; the centres are written too."""
    labelled, centers, names = segment_points(scaled_points(spark, source_dir), k, seed, n_init)
    write_table(spark, _centers_table(spark, centers, names), "kmeans_centers", output_dir)
    return labelled.select("customer_id", "cluster", "segment")


def sweep(points: DataFrame, ks: Sequence[int], seed: int = 42, n_init: int = 10) -> DataFrame:
    """Within-cluster error and exact silhouette of the best K-Means model for each k."""
    spark = points.sparkSession
    labelled = points
    models = s.best_models(points, list(ks), seed, n_init)
    for k in ks:
        labelled = labelled.withColumn(f"_k{k}", s.nearest_center(models[k][1]))
    label_cols = [f"_k{k}" for k in ks]
    per_cluster = s.silhouette_by_cluster(labelled, label_cols, list(ks))
    per_lab = {r["lab"]: r for r in per_cluster.groupBy("lab").agg(F.sum("size").alias("n"), F.sum("total").alias("t")).collect()}
    rows = []
    for j, k in enumerate(ks):
        r = per_lab.get(j)
        rows.append((int(k), models[k][0] if r else None, (r["t"] / r["n"]) if r and r["n"] else None))
    return spark.createDataFrame(rows, "k int, sse double, silhouette double")


def run_kmeans_sweep(
    spark: SparkSession, source_dir: str, ks: Sequence[int] = range(2, 9), seed: int = 42, n_init: int = 10
) -> DataFrame:
    """Model selection: SSE and silhouette of K-Means on scaled RFM for each k."""
    return sweep(scaled_points(spark, source_dir), list(ks), seed, n_init)


def silhouette_scores(labelled: DataFrame) -> DataFrame:
    """Mean silhouette per cluster and, as cluster -1, over all points; no points give no rows."""
    last = labelled.agg(F.max("cluster")).first()[0]
    if last is None:
        return labelled.sparkSession.createDataFrame([], "cluster int, size bigint, mean_silhouette double")
    per = s.silhouette_by_cluster(labelled, ["cluster"], [int(last) + 1])
    clusters = per.select("cluster", "size", (F.col("total") / F.col("size")).alias("mean_silhouette"))
    overall = per.agg(
        F.lit(-1).alias("cluster"),
        F.sum("size").cast("bigint").alias("size"),
        (F.sum("total") / F.sum("size")).alias("mean_silhouette"),
    )
    return clusters.unionByName(overall).where(F.col("size") > 0)


def run_silhouette_scores(spark: SparkSession, source_dir: str, k: int = 4, seed: int = 42, n_init: int = 10):
    """Exact silhouette of the chosen K-Means segmentation, per cluster and overall."""
    labelled, _, _ = segment_points(scaled_points(spark, source_dir), k, seed, n_init)
    return silhouette_scores(labelled)


def run_squared_silhouettes(spark: SparkSession, source_dir: str, k: int = 4, seed: int = 42, n_init: int = 10):
    """Silhouette of the chosen segmentation by squared distance, in one pass, for tables too large to compare all pairs."""
    labelled, _, _ = segment_points(scaled_points(spark, source_dir), k, seed, n_init)
    return s.squared_silhouette_by_cluster(labelled)


def run_segment_profiles(spark: SparkSession, source_dir: str, k: int = 4, seed: int = 42, n_init: int = 10):
    """Size and mean raw RFM values per named K-Means segment."""
    labelled, _, _ = segment_points(scaled_points(spark, source_dir), k, seed, n_init)
    return s.segment_profiles(labelled)


def _metrics_once(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer metrics, checkpointed: the points and the per-customer join both read them."""
    checkpoint_root(spark)
    return customer_metrics(*metrics_inputs(spark, source_dir)).checkpoint(eager=True)


def segmented_customers(spark: SparkSession, source_dir: str, k: int = 4, seed: int = 42, n_init: int = 10) -> DataFrame:
    """Customer metrics with each customer's K-Means segment and the CAC of its channel."""
    metrics = _metrics_once(spark, source_dir)
    labelled, _, _ = segment_points(scaled_points(spark, source_dir, metrics), k, seed, n_init)
    return s.customer_segments(metrics, labelled, channel_costs(spark, source_dir))


def run_segment_roi(spark: SparkSession, source_dir: str, k: int = 4, seed: int = 42, n_init: int = 10):
    """Customers, lifetime value and CAC per K-Means segment, Inactive included."""
    return s.segment_roi(segmented_customers(spark, source_dir, k, seed, n_init))


def run_customer_dimension(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the dashboard's customer dimension (segment, lifetime value, CAC) and return it."""
    return write_table(
        spark, s.customer_dimension(segmented_customers(spark, source_dir)), "customer_dimension", output_dir
    )


def run_segmentation(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    ks: Sequence[int] = range(2, 9),
    k: int = 4,
    seed: int = 42,
    n_init: int = 10,
) -> DataFrame:
    """Whole segmentation analysis, each result written as a table.

    RFM profile, scaled features, the k sweep, the chosen model's segments and
    centres, silhouettes, segment profiles and segment economics. Returns one
    row per written table.
    """
    base = output_dir or table_path(spark, "segmentation")
    metrics = _metrics_once(spark, source_dir)
    points = scaled_points(spark, source_dir, metrics)
    rfm = rfm_table(metrics)
    labelled, centers, names = segment_points(points, k, seed, n_init)
    labelled = write_table(spark, labelled, "kmeans_segments", base)
    segmented = s.customer_segments(metrics, labelled, channel_costs(spark, source_dir))
    outputs = {
        "rfm_summary": p.describe(p.rfm_long(rfm)),
        "rfm_scaled_summary": p.describe(p.scaled_long(points)),
        "kmeans_sweep": sweep(points, list(ks), seed, n_init),
        "kmeans_centers": _centers_table(spark, centers, names),
        "silhouette_scores": silhouette_scores(labelled),
        "segment_profiles": s.segment_profiles(labelled),
        "segment_roi": s.segment_roi(segmented),
        "customer_dimension": s.customer_dimension(segmented),
    }
    counts = [("kmeans_segments", labelled.count())]
    for name, df in outputs.items():
        counts.append((name, write_table(spark, df, name, base).count()))
    return spark.createDataFrame(counts, "table_name string, rows_written bigint")


def run_segment_migration(
    spark: SparkSession, source_dir: str, days: Sequence[dt.date] = QUARTERS, output_dir: str | None = None
) -> DataFrame:
    """Customers moving between value tiers from each of ``days`` to the next.

    Every day sees only what was known before it. The same table for K-Means
    segments, fitted anew for each day, is written as ``kmeans_migration``.
    """
    base = output_dir or table_path(spark, "segment_migration")
    checkpoint_root(spark)
    tables = metrics_inputs(spark, source_dir)

    def label(day: dt.date) -> tuple[DataFrame, DataFrame]:
        metrics = customer_metrics(*known_before(tables, day)).select(
            "customer_id", "recency", "frequency", "net_monetary", F.lit(None).cast("string").alias("customer_segment")
        ).checkpoint()
        tier = value_tiers(metrics).select("customer_id", F.col("customer_segment").alias("segment"))
        tier = write_table(spark, tier, f"tiers/{day}", base)
        buyers, _, _ = segment_points(scaled_points(spark, source_dir, metrics))
        inactive = metrics.where("frequency = 0").select("customer_id", F.lit(s.INACTIVE).alias("segment"))
        return tier, write_table(spark, buyers.select("customer_id", "segment").unionByName(inactive), f"segments/{day}", base)

    # A fit is a long row of short jobs, which leave most of a cluster idle: the days share it.
    with ThreadPoolExecutor(DAYS_AT_ONCE) as pool:
        labelled = [pool.submit(inheritable_thread_target(spark)(label), day) for day in days]
    tiers, segments = zip(*[done.result() for done in labelled])

    def moves(labels: list[DataFrame]) -> DataFrame:
        steps = zip(pairwise(labels), pairwise(days))
        return reduce(DataFrame.unionByName, [migration(*tables, *dates) for tables, dates in steps])

    write_table(spark, moves(segments), "kmeans_migration", base)
    return moves(tiers)
