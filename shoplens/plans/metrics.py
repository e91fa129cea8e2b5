"""Batch jobs for customer metrics, channel performance and channel return on spend.

Every job takes the Spark session and the folder that holds the raw tables
(``customers``, ``purchases``, ``product_returns``, ``marketing_spend``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators.baskets import basket_affinity
from shoplens.operators.campaigns import campaign_value
from shoplens.operators.channels import channel_performance, channel_roi, monthly_cac
from shoplens.operators.cohorts import cac_payback, cohort_retention
from shoplens.operators.customers import customer_metrics, rfm_table
from shoplens.operators.identities import customer_emails, customer_identities, shared_mailboxes
from shoplens.operators.lifetime import PARAMETERS, expected_value, fit_model, purchase_figures
from shoplens.plans.tables import write_table
from shoplens.session import checkpoint_root
from shoplens.sources.ingest import load_table


def metrics_inputs(spark: SparkSession, source_dir: str):
    return (
        load_table(spark, source_dir, "customers"),
        load_table(spark, source_dir, "purchases"),
        load_table(spark, source_dir, "product_returns"),
    )


def compute_customer_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer metrics as a lazy DataFrame over the ingested tables."""
    return customer_metrics(*metrics_inputs(spark, source_dir))


def compute_channel_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Channel performance as a lazy DataFrame over the ingested tables."""
    return channel_performance(
        load_table(spark, source_dir, "marketing_spend"), load_table(spark, source_dir, "customers")
    )


def channel_costs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Channel performance, written and read back.

    The planner then knows that the table is small and broadcasts it, instead
    of shuffling the rows it is joined to on a handful of channel names.
    """
    return write_table(spark, compute_channel_performance(spark, source_dir), f"lookups/channel_performance-{uuid.uuid4()}")


def run_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of customers of each signup month who buy again in each later month."""
    return cohort_retention(load_table(spark, source_dir, "customers"), load_table(spark, source_dir, "purchases"))


def run_basket_affinity(spark: SparkSession, source_dir: str, days: int = 30) -> DataFrame:
    """Product categories that the same customer buys within ``days`` days of each other."""
    return basket_affinity(load_table(spark, source_dir, "purchases"), days)


def run_cac_payback(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many months after signup each acquisition channel has earned back what its customers cost."""
    return cac_payback(*metrics_inputs(spark, source_dir), channel_costs(spark, source_dir))


def run_customer_metrics(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Compute customer metrics and write them as the ``customer_metrics`` table."""
    return write_table(spark, compute_customer_metrics(spark, source_dir), "customer_metrics", output_dir)


def run_channel_performance(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Compute channel performance and write it as the ``channel_performance`` table."""
    return write_table(spark, compute_channel_performance(spark, source_dir), "channel_performance", output_dir)


def run_channel_roi(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which acquisition channels earn back what they cost: value per channel against CAC and spend."""
    return channel_roi(compute_customer_metrics(spark, source_dir), compute_channel_performance(spark, source_dir))


def run_rfm_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and net monetary value of every buying customer."""
    return rfm_table(compute_customer_metrics(spark, source_dir))


def run_channel_cac_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Acquisition cost per channel and calendar month, to see whether CAC drifts."""
    return monthly_cac(load_table(spark, source_dir, "marketing_spend"), load_table(spark, source_dir, "customers"))


def run_campaign_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which campaigns bring customers who buy, and which bring customers who return a lot."""
    return campaign_value(compute_customer_metrics(spark, source_dir), load_table(spark, source_dir, "marketing_spend"))


def run_expected_customer_value(spark: SparkSession, source_dir: str, days: int = 365, output_dir: str | None = None) -> DataFrame:
    """Purchases and net spend to expect from each customer in the next ``days``.

    The fitted parameters and their log-likelihood are written as the table ``customer_value_model``.
    """
    checkpoint_root(spark)
    customers, purchases, returns = metrics_inputs(spark, source_dir)
    metrics = customer_metrics(customers, purchases, returns)
    figures = purchase_figures(purchases).join(customers.select("customer_id").distinct(), "customer_id", "left_semi").checkpoint()
    model, likelihood = fit_model(figures)
    fitted = spark.createDataFrame([(*model.values(), likelihood)], ", ".join(f"{name} double" for name in (*PARAMETERS, "log_likelihood")))
    write_table(spark, fitted, "customer_value_model", output_dir)
    return expected_value(figures, metrics, model, days)


def run_customer_identities(spark: SparkSession, source_dir: str, max_ids: int = 20, output_dir: str | None = None) -> DataFrame:
    """The person behind each customer account; shared mailboxes are written as the table ``shared_mailboxes``."""
    customers = load_table(spark, source_dir, "customers")
    write_table(spark, shared_mailboxes(customer_emails(customers), max_ids), "shared_mailboxes", output_dir)
    return customer_identities(customers, max_ids)
