"""Exploratory profiling jobs over the ingested tables and the RFM table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import profiling as p
from shoplens.operators.customers import customer_metrics, rfm_table
from shoplens.plans.metrics import metrics_inputs
from shoplens.sources.ingest import load_table


def compute_rfm(spark: SparkSession, source_dir: str) -> DataFrame:
    return rfm_table(customer_metrics(*metrics_inputs(spark, source_dir)))


def run_signups_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers per acquisition channel, most frequent first."""
    return p.frequency_table(load_table(spark, source_dir, "customers"), "acquisition_channel")


def run_purchases_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchases per product category, most frequent first."""
    return p.frequency_table(load_table(spark, source_dir, "purchases"), "product_category")


def run_returns_by_reason(spark: SparkSession, source_dir: str) -> DataFrame:
    """Returns per return reason, most frequent first."""
    return p.frequency_table(load_table(spark, source_dir, "product_returns"), "return_reason")


def run_order_value_box(spark: SparkSession, source_dir: str) -> DataFrame:
    """Box-plot statistics of order value per sales channel, exact quartiles."""
    return p.box_statistics(load_table(spark, source_dir, "purchases"))


def run_order_value_box_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Box-plot statistics of order value per sales channel, approximate quartiles."""
    return p.box_statistics(load_table(spark, source_dir, "purchases"), approximate=True)


def run_rfm_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Descriptive statistics of recency, frequency and monetary value of buyers."""
    return p.describe(p.rfm_long(compute_rfm(spark, source_dir)))


def run_rfm_summary_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Descriptive RFM statistics with approximate quartiles."""
    return p.describe(p.rfm_long(compute_rfm(spark, source_dir)), approximate=True)


def run_rfm_scaled(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log-scaled, standardised RFM features of every buyer."""
    return p.rfm_scaled(compute_rfm(spark, source_dir))


def run_rfm_scaled_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Descriptive statistics of the scaled RFM features."""
    return p.describe(p.scaled_long(p.rfm_scaled(compute_rfm(spark, source_dir))))


def run_rfm_histogram(spark: SparkSession, source_dir: str, bins: int | None = None) -> DataFrame:
    """Equal-width histogram of each RFM feature."""
    return p.histogram(p.rfm_long(compute_rfm(spark, source_dir)), bins)


def run_rfm_density(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gaussian kernel density curve of each RFM feature."""
    return p.density(p.rfm_long(compute_rfm(spark, source_dir)))
