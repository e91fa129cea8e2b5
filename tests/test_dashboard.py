import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplens.operators import dashboard as d
from shoplens.plans import dashboard as jobs

from .sql_check import assert_matches_sql

CASES = [
    (jobs.run_value_tiers, d.VALUE_TIERS_SQL),
    (jobs.run_dashboard_fact, d.DASHBOARD_FACT_SQL),
    (jobs.run_monthly_fact, d.MONTHLY_FACT_SQL),
    (jobs.run_filter_domains, d.FILTER_DOMAINS_SQL),
    (jobs.run_filtered_fact, d.FILTERED_FACT_SQL),
    (jobs.run_revenue_kpis, d.REVENUE_KPIS_SQL),
    (jobs.run_revenue_bridge, d.REVENUE_BRIDGE_SQL),
    (jobs.run_discount_bridge, d.DISCOUNT_BRIDGE_SQL),
    (jobs.run_return_reasons, d.RETURN_REASONS_SQL),
    (jobs.run_refund_trend_monthly, d.REFUND_TREND_MONTHLY_SQL),
    (jobs.run_refund_trend_weekly, d.REFUND_TREND_WEEKLY_SQL),
    (jobs.run_ltv_cac_matrix, d.LTV_CAC_MATRIX_SQL),
    (jobs.run_return_heatmap, d.RETURN_HEATMAP_SQL),
    (jobs.run_filtered_returns, d.FILTERED_RETURNS_SQL),
    (jobs.run_channel_segment_mix, d.CHANNEL_SEGMENT_MIX_SQL),
    (jobs.run_blended_unit_economics, d.BLENDED_UNIT_ECONOMICS_SQL),
    (jobs.run_bi_dashboard_export, d.BI_DASHBOARD_EXPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_dashboard_matches_sql(spark, sf_dir, odd_dir, job, sql):
    assert_matches_sql(job(spark, sf_dir), sql, sf_dir)
    assert_matches_sql(job(spark, odd_dir), sql, odd_dir)


def test_empty_channel_list_selects_nothing(spark, small_dir):
    assert jobs.run_filtered_fact(spark, small_dir, channels=[]).count() == 0
    kpis = jobs.run_revenue_kpis(spark, small_dir, channels=[]).collect()
    assert len(kpis) == 1 and kpis[0]["total_transactions"] == 0 and kpis[0]["return_rate"] == 0.0
    assert jobs.run_refund_trend_monthly(spark, small_dir, channels=[]).count() == 0
    bridge = jobs.run_discount_bridge(spark, small_dir, channels=[]).collect()
    assert [r["amount"] for r in bridge] == [0, 0, 0, 0]


def test_date_filter_is_inclusive_by_calendar_day(spark, small_dir):
    fact = jobs.run_dashboard_fact(spark, small_dir)
    day = fact.agg({"transaction_date": "max"}).first()[0].date()
    kept = jobs.run_filtered_fact(spark, small_dir, start=day, end=day).collect()
    assert kept and all(r["transaction_date"].date() == day for r in kept)
    later = jobs.run_filtered_fact(spark, small_dir, start=day + dt.timedelta(days=1)).count()
    assert later == 0


def test_bridges_add_up(spark, sf_dir):
    steps = [r["amount"] for r in jobs.run_discount_bridge(spark, sf_dir).orderBy("step_order").collect()]
    assert steps[0] + steps[1] + steps[2] == steps[3]
    three = [r["amount"] for r in jobs.run_revenue_bridge(spark, sf_dir).orderBy("step_order").collect()]
    assert three[0] + three[1] == three[2]


def test_monthly_trend_sums_to_refunds(spark, sf_dir):
    trend = jobs.run_refund_trend_monthly(spark, sf_dir).agg({"refund_amount": "sum"}).first()[0]
    kpis = jobs.run_revenue_kpis(spark, sf_dir).first()
    assert trend == kpis["total_refunds"]


def test_dashboard_refresh_writes_every_table(spark, small_dir, tmp_path):
    out = jobs.run_dashboard_refresh(spark, small_dir, output_dir=str(tmp_path))
    names = {r["table_name"] for r in out.collect()}
    assert {"revenue_kpis", "return_heatmap", "ltv_cac_matrix", "dashboard_fact"} <= names


def test_approximate_tiers_stay_within_rank_bound(spark, sf_dir):
    rows = jobs.run_value_tiers_approx(spark, sf_dir).collect()
    values = sorted(float(r["net_monetary"]) for r in rows)
    n = len(values)
    q33, q66 = rows[0]["q33"], rows[0]["q66"]
    for q, p in ((q33, 0.33), (q66, 0.66)):
        ranks = [i for i, v in enumerate(values) if v == q]
        assert ranks and min(abs(i - p * (n - 1)) for i in ranks) <= 0.01 * n + 1
    for r in rows:
        v = float(r["net_monetary"])
        want = "Low Value" if v <= q33 else "Medium Value" if v <= q66 else "High Value"
        assert r["customer_segment"] == want


def test_filter_reads_only_its_months_of_the_stored_fact(spark, small_dir, tmp_path):
    fact = jobs.run_monthly_fact(spark, small_dir, str(tmp_path))
    assert len(list((tmp_path / "monthly_fact").glob("transaction_month=*"))) > 12
    days = {"start": dt.date(2024, 5, 10), "end": dt.date(2024, 5, 31)}
    rows = jobs.stored_selection(spark, str(tmp_path), **days)
    assert {f.split("transaction_month=")[1][:10] for f in rows.select("*", F.input_file_name().alias("file")).toPandas()["file"]} == {"2024-05-01"}
    assert "PartitionFilters: [isnotnull(transaction_month" in rows._jdf.queryExecution().toString()
    expected = d.filtered_fact(fact.drop("transaction_month"), d.DashboardFilter(**days))
    assert rows.count() > 0 and rows.exceptAll(expected).isEmpty() and expected.exceptAll(rows).isEmpty()
