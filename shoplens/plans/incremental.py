"""Incremental upkeep of the customer metrics table.

The durable state is the table of additive per-customer aggregates (the null
customer included, so the analysis time is always known). New purchases are
aggregated on their own and combined with the stored aggregates; only the
customers they touch get new metric rows, while every other row just has its
time-dependent fields (recency, tenure) moved to the new analysis time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.columns import wall_clock
from shoplens.operators.customers import (
    METRIC_COLUMNS,
    analysis_time,
    combine_aggregates,
    customer_aggregates,
    finish_metrics,
    refresh_time_fields,
)
from shoplens.plans.metrics import metrics_inputs
from shoplens.session import move_folder, remove_own_folder, table_path

DEFAULT_CUTOFF = dt.datetime(2025, 10, 1)


def upsert_metrics(
    customers: DataFrame, stored_metrics: DataFrame, stored_aggregates: DataFrame, new_aggregates: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Merge new purchase aggregates into stored ones; returns (aggregates, metrics)."""
    merged = combine_aggregates(stored_aggregates, new_aggregates)
    as_of = analysis_time(merged)
    changed = new_aggregates.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    kept = refresh_time_fields(stored_metrics.join(changed, "customer_id", "left_anti"), as_of)
    updated = finish_metrics(
        customers.join(changed, "customer_id", "left_semi"), merged.join(changed, "customer_id", "left_semi"), as_of
    ).select(*METRIC_COLUMNS)
    return merged, kept.unionByName(updated)


def run_customer_metrics_merge(
    spark: SparkSession,
    source_dir: str,
    cutoff: dt.datetime = DEFAULT_CUTOFF,
    output_dir: str | None = None,
) -> DataFrame:
    """Build customer metrics from purchases before ``cutoff``, then upsert the later ones in place.

    The merged table, which equals a recomputation over all purchases, is
    written in place of the first one and returned.
    """
    customers, purchases, returns = metrics_inputs(spark, source_dir)
    base = output_dir or table_path(spark, "customer_metrics_merge")
    state_path, table = f"{base}/aggregates", f"{base}/customer_metrics"
    cut = wall_clock(cutoff)

    # Purchases without a date belong to the first part.
    early = F.coalesce(F.col("transaction_date") < cut, F.lit(True))
    first = customer_aggregates(purchases.where(early), returns)
    first.write.mode("overwrite").parquet(state_path)
    stored_aggregates = spark.read.parquet(state_path)
    finish_metrics(customers, stored_aggregates, analysis_time(stored_aggregates)).write.mode("overwrite").parquet(
        table
    )

    later = customer_aggregates(purchases.where(~early), returns)
    merged, metrics = upsert_metrics(customers, spark.read.parquet(table), stored_aggregates, later)
    merged.write.mode("overwrite").parquet(f"{state_path}_next")
    metrics.write.mode("overwrite").parquet(f"{table}_next")
    for path in (state_path, table):
        remove_own_folder(spark, path)
        move_folder(spark, f"{path}_next", path)
    return spark.read.parquet(table)
