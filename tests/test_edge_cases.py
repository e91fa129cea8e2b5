"""Hand-worked cases for the semantics that are easy to get wrong.

All rows are made up for the test: five customers, five purchases, three
returns (one partial, one with a zero refund and no reason, one full) and
five spend rows, with the expected figures worked out by hand.
"""

import datetime as dt
from decimal import Decimal

import pytest

from shoplens.plans import dashboard, metrics
from shoplens.sources.schemas import TABLES

D = dt.date
T = dt.datetime

CUSTOMERS = [
    ("C1", "Ann", "Lee", "c1@example.org", D(2024, 1, 1), "Google Ads", None, "Oslo", "Norway"),
    ("C2", "Bo", "Ek", "c2@example.org", D(2024, 1, 10), "Google Ads", "", "Oslo", "Norway"),
    ("C3", "Cy", "Li", "c3@example.org", D(2024, 2, 1), "Organic", "  ", "Bergen", "Norway"),
    ("C4", "Di", "Ng", "c4@example.org", D(2024, 5, 1), "Referral", None, "Bergen", "Norway"),
    ("C5", "Ed", "Ho", "c5@example.org", D(2024, 1, 15), "Email", None, "Oslo", "Norway"),
]
PURCHASES = [
    ("T1", "C1", T(2024, 1, 5), "Apparel", "XS", 2, Decimal("50.00"), Decimal("10.00"), "Online", Decimal("90.00")),
    ("T2", "C1", T(2024, 3, 1, 18), "Footwear", "M", 1, Decimal("120.00"), Decimal("0.00"), "Online", Decimal("120.00")),
    ("T3", "C2", T(2024, 1, 20), "Apparel", "XS", 1, Decimal("40.00"), Decimal("0.00"), "In-Store", Decimal("40.00")),
    ("T4", "C3", T(2024, 3, 31, 6), "Accessories", "S", 3, Decimal("20.00"), Decimal("0.00"), "Online", Decimal("60.00")),
    ("T5", "C5", T(2024, 2, 25), "Apparel", "XL", 1, Decimal("100.00"), Decimal("25.00"), "Online", Decimal("75.00")),
]
RETURNS = [
    ("R1", "T1", T(2024, 1, 12), "Wrong Size", Decimal("30.00")),
    ("R2", "T3", T(2024, 1, 25), None, Decimal("0.00")),
    ("R3", "T5", T(2024, 3, 3), "Defective", Decimal("75.00")),
]
SPEND = [
    ("K1", "Google", D(2024, 1, 1), "Google Ads", Decimal("100.00"), 1000, 50, 5),
    ("K2", "Google", D(2024, 1, 2), "Google Ads", Decimal("50.00"), 500, 25, 0),
    ("K3", "Organic", D(2024, 1, 1), "Organic", Decimal("0.00"), 400, 10, 1),
    ("K4", "Meta", D(2024, 1, 1), "Meta Ads", Decimal("80.00"), 0, 0, 0),
    ("K5", "Email", D(2024, 1, 1), "Email", Decimal("10.00"), 200, 30, 3),
]


@pytest.fixture(scope="module")
def edge_dir(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("edge")
    for name, rows in (
        ("customers", CUSTOMERS),
        ("purchases", PURCHASES),
        ("product_returns", RETURNS),
        ("marketing_spend", SPEND),
    ):
        spark.createDataFrame(rows, TABLES[name].ddl()).write.parquet(str(root / f"{name}.parquet"))
    return str(root)


def test_customer_metrics(spark, edge_dir):
    rows = {r["customer_id"]: r for r in metrics.run_customer_metrics(spark, edge_dir, output_dir=edge_dir + "/out").collect()}
    got = {c: (r["frequency"], r["net_monetary"], r["returns_count"], r["recency"], r["tenure_days"]) for c, r in rows.items()}
    assert got == {
        "C1": (2, Decimal("180.00"), 1, 30, 91),  # counting midnights would give a recency of 31
        "C2": (1, Decimal("40.00"), 0, 72, 82),  # a zero refund is not a return here
        "C3": (1, Decimal("60.00"), 0, 1, 60),
        "C4": (0, Decimal("0.00"), 0, None, -30),  # signs up after the analysis time
        "C5": (1, Decimal("0.00"), 1, 36, 77),
    }


def test_value_tiers(spark, edge_dir):
    rows = {r["customer_id"]: r for r in dashboard.run_value_tiers(spark, edge_dir).collect()}
    assert rows["C1"]["q33"] == pytest.approx(12.8) and rows["C1"]["q66"] == pytest.approx(52.8)
    assert {c: r["customer_segment"] for c, r in rows.items()} == {
        "C1": "High Value", "C2": "Medium Value", "C3": "High Value", "C4": "Low Value", "C5": "Low Value",
    }


def test_channel_kpis_and_roi(spark, edge_dir):
    perf = {r["channel"]: r for r in metrics.run_channel_performance(spark, edge_dir, output_dir=edge_dir + "/out").collect()}
    assert [perf["Email"][k] for k in ("cac", "cpa", "ctr_percent", "conversion_rate_percent")] == [10, 3.33, 15, 10]
    assert [perf["Google Ads"][k] for k in ("cac", "cpa", "ctr_percent", "conversion_rate_percent")] == [75, 30, 5, 6.6667]
    assert [perf["Meta Ads"][k] for k in ("cac", "cpa", "ctr_percent", "conversion_rate_percent")] == [0, 0, 0, 0]
    assert [perf["Organic"][k] for k in ("cac", "cpa", "ctr_percent", "conversion_rate_percent")] == [0, 0, 2.5, 10]
    roi = {r["channel"]: r for r in metrics.run_channel_roi(spark, edge_dir).collect()}
    assert "Meta Ads" not in roi
    assert (roi["Email"]["ltv_to_cac"], roi["Email"]["net_profitability"]) == (0, Decimal("-10.00"))
    assert (roi["Google Ads"]["ltv_to_cac"], roi["Google Ads"]["net_profitability"]) == (1.47, Decimal("70.00"))
    assert (roi["Organic"]["ltv_to_cac"], roi["Organic"]["net_profitability"]) == (None, Decimal("60.00"))
    assert roi["Organic"]["band"] == "above_target" and roi["Google Ads"]["band"] == "break_even"


def test_dashboard_figures(spark, edge_dir):
    k = dashboard.run_revenue_kpis(spark, edge_dir).first()
    assert (k["gross_revenue"], k["total_refunds"], k["net_revenue"]) == (Decimal("385.00"), Decimal("105.00"), Decimal("280.00"))
    assert k["return_rate"] == pytest.approx(0.6)  # three rows carry a return id, the zero refund included
    bridge = [r["amount"] for r in dashboard.run_discount_bridge(spark, edge_dir).orderBy("step_order").collect()]
    assert bridge == [Decimal("420.00"), Decimal("-35.00"), Decimal("-105.00"), Decimal("280.00")]
    trend = [(r["month_end"], r["refund_amount"]) for r in dashboard.run_refund_trend_monthly(spark, edge_dir).orderBy("month_end").collect()]
    assert trend == [(D(2024, 1, 31), Decimal("30.00")), (D(2024, 2, 29), Decimal("0.00")), (D(2024, 3, 31), Decimal("75.00"))]
    reasons = {r["return_reason"]: r["count"] for r in dashboard.run_return_reasons(spark, edge_dir).collect()}
    assert reasons == {"Defective": 1, "Wrong Size": 1}
