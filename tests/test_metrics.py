from shoplens.operators.channels import CHANNEL_PERFORMANCE_SQL, CHANNEL_ROI_SQL
from shoplens.operators.customers import CUSTOMER_METRICS_SQL, RFM_TABLE_SQL
from shoplens.plans.metrics import (
    run_channel_performance,
    run_channel_roi,
    run_customer_metrics,
    run_rfm_table,
)

from .sql_check import assert_matches_sql


def test_customer_metrics_matches_sql(spark, sf_dir):
    assert_matches_sql(run_customer_metrics(spark, sf_dir), CUSTOMER_METRICS_SQL, sf_dir)


def test_customer_metrics_on_odd_rows(spark, odd_dir):
    assert_matches_sql(run_customer_metrics(spark, odd_dir), CUSTOMER_METRICS_SQL, odd_dir)


def test_channel_performance_matches_sql(spark, sf_dir, odd_dir):
    assert_matches_sql(run_channel_performance(spark, sf_dir), CHANNEL_PERFORMANCE_SQL, sf_dir)
    assert_matches_sql(run_channel_performance(spark, odd_dir), CHANNEL_PERFORMANCE_SQL, odd_dir)


def test_channel_roi_matches_sql(spark, sf_dir, odd_dir):
    assert_matches_sql(run_channel_roi(spark, sf_dir), CHANNEL_ROI_SQL, sf_dir)
    assert_matches_sql(run_channel_roi(spark, odd_dir), CHANNEL_ROI_SQL, odd_dir)


def test_rfm_table_matches_sql(spark, sf_dir):
    assert_matches_sql(run_rfm_table(spark, sf_dir), RFM_TABLE_SQL, sf_dir)


def test_channel_cac_by_month_matches_sql(spark, sf_dir, odd_dir):
    from shoplens.operators.channels import CHANNEL_CAC_BY_MONTH_SQL
    from shoplens.plans.metrics import run_channel_cac_by_month

    assert_matches_sql(run_channel_cac_by_month(spark, sf_dir), CHANNEL_CAC_BY_MONTH_SQL, sf_dir)
    assert_matches_sql(run_channel_cac_by_month(spark, odd_dir), CHANNEL_CAC_BY_MONTH_SQL, odd_dir)
