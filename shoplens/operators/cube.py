"""The dashboard's figures added up by day and label, so that reports need no single purchases.

Every report of the dashboard is a sum or a ratio of sums over the rows that
pass a filter, and filters look at days and labels only. The cube keeps those
sums for each combination of them that occurs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import money_sum, safe_ratio
from shoplens.operators import dashboard as d

DIMENSIONS = (
    "transaction_day", "return_day", "acquisition_channel", "customer_segment", "sales_channel", "product_category", "size_tier", "return_reason",
)


def dashboard_cube(fact: DataFrame) -> DataFrame:
    """Counts and sums of the fact per day, return day and label; null is a value like any other."""
    days = fact.withColumns({"transaction_day": F.to_date("transaction_date"), "return_day": F.to_date("return_date")})
    return days.groupBy(*DIMENSIONS).agg(
        F.count("*").alias("transactions"), F.count_if("is_returned").alias("returned_transactions"),
        money_sum(F.col("quantity") * F.col("price_per_unit")).alias("list_revenue"),
        money_sum(F.col("total_amount")).alias("gross_revenue"), money_sum(F.col("refund_amount")).alias("refunds"),
    )


def filtered_cube(cube: DataFrame, flt: d.DashboardFilter = d.DashboardFilter()) -> DataFrame:
    """The part of the cube that holds the fact rows which pass the dashboard's global filter."""
    timed = cube.withColumns({"transaction_date": F.col("transaction_day").cast("timestamp_ntz"), "return_date": F.col("return_day").cast("timestamp_ntz")})
    # The days themselves are named, too: only they can be looked up in the files' statistics.
    for column, start, end in (("transaction_day", flt.start, flt.end), ("return_day", flt.return_start, flt.return_end)):
        if start is not None:
            timed = timed.where(F.col(column) >= F.lit(start))
        if end is not None:
            timed = timed.where(F.col(column) <= F.lit(end))
    return d.filtered_fact(timed, flt)


def cube_reports(rows: DataFrame) -> dict[str, DataFrame]:
    """Every dashboard report from cube rows, equal to what the fact rows behind them give."""
    sums = rows.agg(*[money_sum(F.col(c)).alias(c) for c in ("list_revenue", "gross_revenue", "refunds")],
                    *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("transactions", "returned_transactions")])
    kpis = sums.select(
        "gross_revenue", F.col("refunds").alias("total_refunds"), (F.col("gross_revenue") - F.col("refunds")).cast("decimal(20,2)").alias("net_revenue"),
        F.col("transactions").alias("total_transactions"), "returned_transactions",
        safe_ratio(F.col("returned_transactions"), F.col("transactions")).alias("return_rate"),
    )
    returned = rows.where("returned_transactions > 0")
    reasons = returned.where("return_reason IS NOT NULL").groupBy("return_reason").agg(F.sum("returned_transactions").alias("count"))
    refunds = returned.select(F.lit(True).alias("is_returned"), "return_date", F.col("refunds").alias("refund_amount"))
    cells = rows.where("product_category IS NOT NULL AND size_tier IS NOT NULL").groupBy("product_category", "size_tier").agg(
        (F.sum("returned_transactions") / F.sum("transactions")).alias("return_rate")
    )
    return {
        "revenue_kpis": kpis,
        "revenue_bridge": d.revenue_bridge(kpis),
        # One row that stands for all: list price, amount paid and refunds are sums already.
        "discount_bridge": d.discount_bridge(sums.select(
            F.lit(1).alias("quantity"), F.col("list_revenue").alias("price_per_unit"), F.col("gross_revenue").alias("total_amount"), F.col("refunds").alias("refund_amount"))),
        "return_reasons": reasons.select("return_reason", "count", (F.col("count") / reasons.agg(F.sum("count")).scalar()).alias("share")),
        "refund_trend_monthly": d.refund_trend_monthly(refunds),
        "refund_trend_weekly": d.refund_trend_weekly(refunds),
        "return_heatmap": d.filled_heatmap(cells),
    }


_CUBE_COLUMNS = "acquisition_channel, customer_segment, sales_channel, product_category, size_tier, return_reason"
DASHBOARD_CUBE_SQL = d.DASHBOARD_FACT_SQL.replace("WITH ", "WITH cube_fact AS (WITH ", 1) + f""")
SELECT transaction_date::DATE AS transaction_day, return_date::DATE AS return_day, {_CUBE_COLUMNS}, count(*) AS transactions,
  count(*) FILTER (WHERE is_returned) AS returned_transactions, coalesce(sum(quantity * price_per_unit), 0)::DECIMAL(20,2) AS list_revenue,
  coalesce(sum(total_amount), 0)::DECIMAL(20,2) AS gross_revenue, coalesce(sum(refund_amount), 0)::DECIMAL(20,2) AS refunds
FROM cube_fact GROUP BY ALL"""
