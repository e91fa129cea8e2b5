import datetime as dt
import threading
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shoplens.operators.cohorts import CAC_PAYBACK_SQL, cac_payback
from shoplens.operators.migration import TIER_MIGRATION_SQL
from shoplens.plans import segmentation as jobs
from shoplens.plans.metrics import run_cac_payback
from shoplens.plans.segmentation import run_segment_migration

from .sql_check import assert_matches_sql


def test_payback_matches_sql(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        assert_matches_sql(run_cac_payback(spark, folder), CAC_PAYBACK_SQL, folder)


def test_payback_by_hand(spark):
    """Made-up signups: one buys before and after signing up, one is too young for the second month."""
    customers = spark.createDataFrame(
        [("a", "Email", dt.date(2024, 1, 31)), ("b", "Email", dt.date(2024, 2, 1)), ("c", "Email", dt.date(2024, 4, 1))],
        "customer_id string, acquisition_channel string, signup_date date")
    purchases = spark.createDataFrame(
        [("t1", "a", dt.datetime(2023, 12, 1), Decimal(10)), ("t2", "a", dt.datetime(2024, 3, 31, 23), Decimal(30))],
        "transaction_id string, customer_id string, transaction_date timestamp_ntz, total_amount decimal(10,2)")
    returns = spark.createDataFrame([("t2", Decimal(5))], "transaction_id string, refund_amount decimal(10,2)")
    costs = spark.createDataFrame([("Email", 5.0)], "channel string, cac double")
    rows = cac_payback(customers, purchases, returns, costs).orderBy("months_after").collect()
    assert [tuple(r) for r in rows] == [("Email", 0, 2, 5.0, 5.0, True), ("Email", 1, 2, 5.0, 5.0, True), ("Email", 2, 1, 35.0, 5.0, True)]


def test_migration_matches_sql_and_keeps_every_customer(spark, small_dir, odd_dir, tmp_path):
    for name, folder in (("small", small_dir), ("odd", odd_dir)):
        tiers = run_segment_migration(spark, folder, output_dir=str(tmp_path / name))
        assert_matches_sql(tiers, TIER_MIGRATION_SQL, folder)
        fitted = spark.read.parquet(str(tmp_path / name / "kmeans_migration"))
        assert fitted.columns == tiers.columns
        for table in (tiers, fitted):
            shares = table.groupBy("from_date", "from_segment").agg(F.sum("share").alias("share")).collect()
            assert all(r["share"] == pytest.approx(1) for r in shares)
        count = lambda table: sorted(map(tuple, table.groupBy("from_date").agg(F.sum("customers")).collect()))
        assert count(tiers) == count(fitted)


def test_migration_labels_its_dates_at_the_same_time(spark, small_dir, tmp_path, monkeypatch):
    both, tiers = threading.Barrier(2, timeout=120), jobs.value_tiers
    monkeypatch.setattr(jobs, "value_tiers", lambda metrics: both.wait() >= 0 and tiers(metrics))
    moved = run_segment_migration(spark, small_dir, [dt.date(2025, 1, 1), dt.date(2026, 1, 1)], str(tmp_path))
    assert {(r["from_date"], r["to_date"]) for r in moved.collect()} == {(dt.date(2025, 1, 1), dt.date(2026, 1, 1))}
