"""Dashboard jobs: the fact table, its filters and every report built on it.

Each job takes the Spark session and the folder of raw tables; filter
parameters default to "everything in the domain".
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import cube as c
from shoplens.operators import dashboard as d
from shoplens.operators import star
from shoplens.operators.customers import METRIC_COLUMNS, customer_metrics
from shoplens.plans.metrics import channel_costs, metrics_inputs
from shoplens.plans.segmentation import segmented_customers
from shoplens.plans.tables import write_table
from shoplens.session import checkpoint_root, table_path
from shoplens.sources.ingest import load_table
from shoplens.sources.schemas import CUSTOMERS


def _segmented(spark: SparkSession, source_dir: str):
    customers, purchases, returns = metrics_inputs(spark, source_dir)
    metrics = customer_metrics(customers, purchases, returns).select(
        "customer_id", "acquisition_channel", "customer_segment", "net_monetary"
    )
    return purchases, returns, d.segmented_metrics(metrics)


def compute_dashboard_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    purchases, returns, segmented = _segmented(spark, source_dir)
    return d.dashboard_fact(purchases, returns, segmented)


def _filtered(spark: SparkSession, source_dir: str, **filter_args) -> DataFrame:
    return d.filtered_fact(compute_dashboard_fact(spark, source_dir), d.DashboardFilter(**filter_args))


def run_value_tiers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Low, Medium or High Value tiers from the exact 0.33 and 0.66 quantiles of net spend."""
    return d.value_tier_report(customer_metrics(*metrics_inputs(spark, source_dir)))


def run_value_tiers_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Value tiers from approximate quantiles, for customer tables too large for exact ranks."""
    return d.value_tier_report(customer_metrics(*metrics_inputs(spark, source_dir)), approximate=True)


def run_dashboard_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchases with every return column, acquisition channel and segment."""
    return compute_dashboard_fact(spark, source_dir)


def run_monthly_fact(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the dashboard fact in one folder per month of purchase, and return it as read from there.

    Rows are dealt to the writing tasks by time of purchase, so that a busy
    month is shared by many tasks and each task writes to few folders.
    """
    fact = d.with_month(compute_dashboard_fact(spark, source_dir))
    path = table_path(spark, "monthly_fact", output_dir)
    fact.repartitionByRange("transaction_date", "transaction_id").write.mode("overwrite").partitionBy("transaction_month").parquet(path)
    return spark.read.schema(fact.schema).parquet(path)


def stored_selection(spark: SparkSession, output_dir: str | None = None, **filter_args) -> DataFrame:
    """Fact rows under the dashboard's global filter, from the months it needs of the fact written last."""
    fact = spark.read.parquet(table_path(spark, "monthly_fact", output_dir))
    return d.filtered_fact(fact, d.DashboardFilter(**filter_args)).drop("transaction_month")


def run_dashboard_cube(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the dashboard's figures per day and label, in the order of days, and return them."""
    cube = c.dashboard_cube(compute_dashboard_fact(spark, source_dir))
    return write_table(spark, cube.repartitionByRange("transaction_day").sortWithinPartitions("transaction_day"), "dashboard_cube", output_dir)


def reports_from_cube(spark: SparkSession, output_dir: str | None = None, **filter_args) -> dict[str, DataFrame]:
    """Every dashboard report for one filter, read from the cube written last."""
    cube = spark.read.parquet(table_path(spark, "dashboard_cube", output_dir))
    return c.cube_reports(c.filtered_cube(cube, d.DashboardFilter(**filter_args)))


def run_filter_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard filter options: date bounds, channels and segments present in the fact."""
    return d.filter_domains(compute_dashboard_fact(spark, source_dir))


def run_filtered_fact(spark: SparkSession, source_dir: str, **filter_args) -> DataFrame:
    """The fact under the dashboard's global filter; ``filter_args`` are the fields of ``DashboardFilter``."""
    return _filtered(spark, source_dir, **filter_args)


def run_revenue_kpis(spark: SparkSession, source_dir: str, **filter_args) -> DataFrame:
    """Headline figures of the filtered fact."""
    return d.revenue_kpis(_filtered(spark, source_dir, **filter_args))


def run_revenue_bridge(spark: SparkSession, source_dir: str, **filter_args) -> DataFrame:
    """Gross revenue to net revenue through refunds."""
    return d.revenue_bridge(d.revenue_kpis(_filtered(spark, source_dir, **filter_args)))


def run_discount_bridge(spark: SparkSession, source_dir: str, **filter_args) -> DataFrame:
    """List revenue to net revenue through discounts and refunds."""
    return d.discount_bridge(_filtered(spark, source_dir, **filter_args))


def run_return_reasons(spark: SparkSession, source_dir: str, **filter_args) -> DataFrame:
    """Returned rows per reason with shares, under the filter."""
    return d.return_reasons(_filtered(spark, source_dir, **filter_args))


def run_refund_trend_monthly(spark: SparkSession, source_dir: str, **filter_args) -> DataFrame:
    """Refunds per month of return date, without gaps."""
    return d.refund_trend_monthly(_filtered(spark, source_dir, **filter_args))


def run_refund_trend_weekly(spark: SparkSession, source_dir: str, **filter_args) -> DataFrame:
    """Refunds per week of return date, without gaps."""
    return d.refund_trend_weekly(_filtered(spark, source_dir, **filter_args))


def run_return_heatmap(spark: SparkSession, source_dir: str, **filter_args) -> DataFrame:
    """Return rate for every category and size, absent cells 0."""
    return d.return_heatmap(_filtered(spark, source_dir, **filter_args))


def run_ltv_cac_matrix(
    spark: SparkSession,
    source_dir: str,
    channels: Sequence[str] | None = None,
    segments: Sequence[str] | None = None,
) -> DataFrame:
    """Mean lifetime value and customer count per segment and channel, with the channel's CAC."""
    *_, segmented = _segmented(spark, source_dir)
    return d.ltv_cac_matrix(segmented, channel_costs(spark, source_dir), channels, segments)


def run_filtered_returns(
    spark: SparkSession,
    source_dir: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    sales_channels: Sequence[str] | None = None,
) -> DataFrame:
    """The fact filtered on return date and sales channel."""
    return d.filtered_returns(compute_dashboard_fact(spark, source_dir), start, end, sales_channels)


def run_channel_segment_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Segment mix per acquisition channel and its lift over the overall mix."""
    *_, segmented = _segmented(spark, source_dir)
    return d.channel_segment_mix(segmented)


def run_blended_unit_economics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Blended CAC, mean lifetime value, their ratio and return rate, with target flags."""
    customers, purchases, returns = metrics_inputs(spark, source_dir)
    metrics = customer_metrics(customers, purchases, returns)
    spend = load_table(spark, source_dir, "marketing_spend")
    return d.blended_unit_economics(customers, purchases, returns, spend, metrics)


def run_bi_dashboard_export(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the wide purchase-level export for BI tools and return it."""
    customers, purchases, returns = metrics_inputs(spark, source_dir)
    metrics = customer_metrics(customers, purchases, returns)
    performance = channel_costs(spark, source_dir)
    export = d.bi_dashboard_export(purchases, returns, customers, metrics, performance)
    return write_table(spark, export, "bi_dashboard_export", output_dir)


def run_dashboard_refresh(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    start: dt.date | None = None,
    end: dt.date | None = None,
    channels: Sequence[str] | None = None,
    segments: Sequence[str] | None = None,
) -> DataFrame:
    """Recompute and write every dashboard table for one filter setting.

    The fact is written once and every report reads it back, so the joins and
    quantiles behind it run a single time. Returns one row per written table.
    """
    base = output_dir or table_path(spark, "dashboard")
    purchases, returns, segmented = _segmented(spark, source_dir)
    segmented = write_table(spark, segmented, "dashboard_customers", base)
    fact = write_table(spark, d.dashboard_fact(purchases, returns, segmented), "dashboard_fact", base)
    flt = d.DashboardFilter(start, end, channels, segments)
    rows = d.filtered_fact(fact, flt)
    kpis = d.revenue_kpis(rows)
    reports = {
        "filter_domains": d.filter_domains(fact),
        "revenue_kpis": kpis,
        "revenue_bridge": d.revenue_bridge(kpis),
        "discount_bridge": d.discount_bridge(rows),
        "return_reasons": d.return_reasons(rows),
        "refund_trend_monthly": d.refund_trend_monthly(rows),
        "refund_trend_weekly": d.refund_trend_weekly(rows),
        "return_heatmap": d.return_heatmap(rows),
        "ltv_cac_matrix": d.ltv_cac_matrix(
            segmented, channel_costs(spark, source_dir), channels, segments
        ),
    }
    counts = []
    for name, report in reports.items():
        counts.append((name, write_table(spark, report, name, base).count()))
    counts.append(("dashboard_fact", fact.count()))
    counts.append(("dashboard_customers", segmented.count()))
    return spark.createDataFrame(counts, "table_name string, rows_written bigint")


def run_segment_dashboard(spark: SparkSession, source_dir: str, output_dir: str | None = None, **filter_args) -> DataFrame:
    """Revenue, discounts, refunds and return rate of each K-Means segment under all global filters.

    ``filter_args`` are the fields of ``DashboardFilter``; rows without a sales
    channel never pass. The tables behind the charts are written for the same selection.
    """
    base = output_dir or table_path(spark, "segment_dashboard")
    flt = d.DashboardFilter(**filter_args)
    checkpoint_root(spark)
    customers = segmented_customers(spark, source_dir).select(
        "customer_id", "acquisition_channel", F.col("segment").alias("customer_segment"), "net_monetary"
    ).checkpoint()
    fact = d.dashboard_fact(load_table(spark, source_dir, "purchases"), load_table(spark, source_dir, "product_returns"), customers)
    chosen = F.col("sales_channel").isNotNull() if flt.sales_channels is None else F.col("sales_channel").isin(list(flt.sales_channels))
    rows = write_table(spark, d.labelled_fact(fact, flt).where(chosen), "selection", base)
    charts = {
        "revenue_bridge": d.revenue_bridge(d.revenue_kpis(rows)),
        "refund_trend": d.refund_trend_monthly(rows),
        "return_reasons": d.return_reasons(rows),
        "return_heatmap": d.return_heatmap(rows),
        "ltv_cac_matrix": d.ltv_cac_matrix(customers, channel_costs(spark, source_dir), flt.channels, flt.segments),
    }
    for name, chart in charts.items():
        write_table(spark, chart, name, base)
    return d.segment_revenue(rows)


def run_star_schema(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write three fact tables and two customer dimensions for BI tools; returns their rows and unlinked rows."""
    base = output_dir or table_path(spark, "star_schema")
    checkpoint_root(spark)
    customers = star.one_profile_each(segmented_customers(spark, source_dir)).checkpoint()
    tables = {f"fact_{name}": write_table(spark, load_table(spark, source_dir, name), f"fact_{name}", base)
              for name in ("purchases", "product_returns", "marketing_spend")}
    channels = load_table(spark, source_dir, "customers").select(F.col("acquisition_channel").alias("channel"))
    links = {
        "fact_purchases": ("customer_id", customers),
        "fact_product_returns": ("transaction_id", tables["fact_purchases"]),
        "fact_marketing_spend": ("channel", channels),
    }
    tables["dim_customers"] = write_table(spark, customers.select(*CUSTOMERS.column_names, "segment"), "dim_customers", base)
    figures = [c for c in METRIC_COLUMNS if c == "customer_id" or c not in CUSTOMERS.column_names]
    metrics = customers.select(*figures, F.col("net_monetary").alias("ltv"), "cac")
    tables["dim_customer_metrics"] = write_table(spark, metrics, "dim_customer_metrics", base)
    unlinked = {name: star.unlinked_rows(tables[name], *link) for name, link in links.items()}
    return spark.createDataFrame(
        [(name, table.count(), unlinked.get(name, 0)) for name, table in tables.items()],
        "table_name string, rows_written bigint, unlinked_rows bigint",
    )
