"""Marketing channel economics: acquisition cost, conversion rates and return on spend.

Channel tables hold one row per channel name. Their inputs are aggregated
first, with map-side partial aggregation, and never shuffled row by row;
joins against them carry no broadcast hint, because the number of channel
names is a property of the data, and the planner's size check (and adaptive
execution's runtime statistics) broadcast them when they are small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import double_mean, null_if_zero_ratio, round_half_even, safe_ratio
from shoplens.operators.customers import CUSTOMER_METRICS_CTES
from shoplens.sources.ingest import INGESTED_CTES, compose_sql

CHANNEL_PERFORMANCE_COLUMNS = (
    "channel",
    "total_spend",
    "total_impressions",
    "total_clicks",
    "total_conversions",
    "total_signups",
    "cac",
    "cpa",
    "ctr_percent",
    "conversion_rate_percent",
)


def spend_totals(marketing_spend: DataFrame) -> DataFrame:
    """Spend and platform counters per exact channel text; null channels dropped.

    Nulls add nothing and an all-null sum is 0.
    """
    return (
        marketing_spend.where(F.col("channel").isNotNull())
        .groupBy("channel")
        .agg(
            F.coalesce(F.sum("spend"), F.lit(0)).cast("decimal(20,2)").alias("total_spend"),
            F.coalesce(F.sum("impressions"), F.lit(0)).cast("bigint").alias("total_impressions"),
            F.coalesce(F.sum("clicks"), F.lit(0)).cast("bigint").alias("total_clicks"),
            F.coalesce(F.sum("conversions"), F.lit(0)).cast("bigint").alias("total_conversions"),
        )
    )


def click_rate(clicks: Column, impressions: Column) -> Column:
    """Clicks per 100 impressions, 4 places, 0 without impressions."""
    return round_half_even(safe_ratio(clicks, impressions) * F.lit(100.0), 4)


def conversion_rate(conversions: Column, clicks: Column) -> Column:
    """Conversions per 100 clicks, 4 places, 0 without clicks."""
    return round_half_even(safe_ratio(conversions, clicks) * F.lit(100.0), 4)


def signups_per_channel(customers: DataFrame) -> DataFrame:
    """Customers rows per exact acquisition channel, repeats counted, nulls dropped."""
    return (
        customers.where(F.col("acquisition_channel").isNotNull())
        .groupBy(F.col("acquisition_channel").alias("channel"))
        .agg(F.count(F.lit(1)).alias("total_signups"))
    )


def channel_performance(marketing_spend: DataFrame, customers: DataFrame) -> DataFrame:
    """Spend, counters, signups, CAC, CPA, click rate and conversion rate per channel.

    A channel found on only one side gets zeros for the other. Ratios with a
    zero divisor are 0; CAC and CPA are rounded to 2 places and the rates to 4,
    half to even.
    """
    joined = spend_totals(marketing_spend).join(signups_per_channel(customers), "channel", "full")
    zero_money = F.lit(0).cast("decimal(20,2)")
    zero = F.lit(0).cast("bigint")
    filled = joined.select(
        "channel",
        F.coalesce("total_spend", zero_money).alias("total_spend"),
        F.coalesce("total_impressions", zero).alias("total_impressions"),
        F.coalesce("total_clicks", zero).alias("total_clicks"),
        F.coalesce("total_conversions", zero).alias("total_conversions"),
        F.coalesce("total_signups", zero).alias("total_signups"),
    )
    return filled.select(
        "*",
        round_half_even(safe_ratio(F.col("total_spend"), F.col("total_signups")), 2).alias("cac"),
        round_half_even(safe_ratio(F.col("total_spend"), F.col("total_conversions")), 2).alias("cpa"),
        click_rate(F.col("total_clicks"), F.col("total_impressions")).alias("ctr_percent"),
        conversion_rate(F.col("total_conversions"), F.col("total_clicks")).alias("conversion_rate_percent"),
    )


def value_band(avg_ltv: Column, cac: Column) -> Column:
    """Position of mean customer value against break-even (1x CAC) and the 3x target."""
    return (
        F.when(avg_ltv > F.lit(3.0) * cac, F.lit("above_target"))
        .when(avg_ltv >= cac, F.lit("break_even"))
        .otherwise(F.lit("below_break_even"))
    )


def channel_roi(metrics: DataFrame, performance: DataFrame) -> DataFrame:
    """Customer value per acquisition channel against its CAC and spend.

    Channels without a performance row of exactly the same name drop out.
    LTV:CAC divides by the already rounded CAC and is null for free channels.
    """
    value = (
        metrics.where(F.col("acquisition_channel").isNotNull())
        .groupBy(F.col("acquisition_channel").alias("channel"))
        .agg(
            F.count(F.lit(1)).alias("customer_count"),
            double_mean(F.col("frequency")).alias("avg_frequency"),
            double_mean(F.col("net_monetary")).alias("avg_net_monetary"),
            F.sum("net_monetary").cast("decimal(20,2)").alias("total_net_value"),
        )
    )
    costs = performance.select("channel", "total_spend", "cac")
    joined = value.join(costs, "channel")
    return joined.select(
        "channel",
        "customer_count",
        "avg_frequency",
        "avg_net_monetary",
        "total_net_value",
        "total_spend",
        "cac",
        round_half_even(null_if_zero_ratio(F.col("avg_net_monetary"), F.col("cac")), 2).alias("ltv_to_cac"),
        (F.col("total_net_value") - F.col("total_spend")).cast("decimal(20,2)").alias("net_profitability"),
        value_band(F.col("avg_net_monetary"), F.col("cac")).alias("band"),
    )


def monthly_cac(marketing_spend: DataFrame, customers: DataFrame) -> DataFrame:
    """Spend, signups and CAC per exact channel and calendar month.

    Spend is bucketed by the month of ``spend_date`` and signups by the month
    of ``signup_date``; a channel-month found on one side only gets 0 for the
    other. CAC is rounded half to even to 2 places and is 0 without signups.
    """
    spend = (
        marketing_spend.where(F.col("channel").isNotNull() & F.col("spend_date").isNotNull())
        .groupBy("channel", F.trunc("spend_date", "month").alias("month"))
        .agg(F.coalesce(F.sum("spend"), F.lit(0)).cast("decimal(20,2)").alias("spend"))
    )
    signups = (
        customers.where(F.col("acquisition_channel").isNotNull() & F.col("signup_date").isNotNull())
        .groupBy(F.col("acquisition_channel").alias("channel"), F.trunc("signup_date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("signups"))
    )
    joined = spend.join(signups, ["channel", "month"], "full")
    spend_col = F.coalesce(F.col("spend"), F.lit(0).cast("decimal(20,2)"))
    signup_col = F.coalesce(F.col("signups"), F.lit(0).cast("bigint"))
    return joined.select(
        "channel",
        "month",
        spend_col.alias("spend"),
        signup_col.alias("signups"),
        round_half_even(safe_ratio(spend_col, signup_col), 2).alias("cac"),
    )


def _round_sql(expr: str, places: int) -> str:
    scale = 10**places
    return f"(round_even(({expr}) * {scale}, 0) / {scale})"


def _guarded(num: str, den: str) -> str:
    return f"CASE WHEN {den} <> 0 THEN {num}::DOUBLE / {den} ELSE 0.0 END"


# DuckDB: channel performance over the ingested tables, as a reusable CTE.
CHANNEL_PERFORMANCE_CTES: tuple[str, ...] = (
    """cp_spend AS (
  SELECT channel, coalesce(sum(spend), 0) AS total_spend, coalesce(sum(impressions), 0) AS total_impressions,
         coalesce(sum(clicks), 0) AS total_clicks, coalesce(sum(conversions), 0) AS total_conversions
  FROM marketing_spend_in WHERE channel IS NOT NULL GROUP BY channel)""",
    """cp_signups AS (
  SELECT acquisition_channel AS channel, count(*) AS total_signups
  FROM customers_in WHERE acquisition_channel IS NOT NULL GROUP BY acquisition_channel)""",
    """cp_joined AS (
  SELECT coalesce(s.channel, g.channel) AS channel,
         CAST(coalesce(s.total_spend, 0) AS DECIMAL(20,2)) AS total_spend,
         CAST(coalesce(s.total_impressions, 0) AS BIGINT) AS total_impressions,
         CAST(coalesce(s.total_clicks, 0) AS BIGINT) AS total_clicks,
         CAST(coalesce(s.total_conversions, 0) AS BIGINT) AS total_conversions,
         CAST(coalesce(g.total_signups, 0) AS BIGINT) AS total_signups
  FROM cp_spend s FULL OUTER JOIN cp_signups g ON s.channel = g.channel)""",
    f"""channel_performance AS (
  SELECT *, {_round_sql(_guarded('total_spend', 'total_signups'), 2)} AS cac,
         {_round_sql(_guarded('total_spend', 'total_conversions'), 2)} AS cpa,
         {_round_sql(_guarded('total_clicks', 'total_impressions') + ' * 100', 4)} AS ctr_percent,
         {_round_sql(_guarded('total_conversions', 'total_clicks') + ' * 100', 4)} AS conversion_rate_percent
  FROM cp_joined)""",
)

CHANNEL_PERFORMANCE_SQL = compose_sql(
    INGESTED_CTES + CHANNEL_PERFORMANCE_CTES, "SELECT * FROM channel_performance"
)

CHANNEL_ROI_CTES: tuple[str, ...] = CUSTOMER_METRICS_CTES + CHANNEL_PERFORMANCE_CTES + (
    """roi_value AS (
  SELECT acquisition_channel AS channel, count(*) AS customer_count,
         sum(frequency)::DOUBLE / count(frequency) AS avg_frequency,
         sum(net_monetary)::DOUBLE / count(net_monetary) AS avg_net_monetary,
         CAST(sum(net_monetary) AS DECIMAL(20,2)) AS total_net_value
  FROM customer_metrics WHERE acquisition_channel IS NOT NULL GROUP BY acquisition_channel)""",
    f"""channel_roi AS (
  SELECT v.channel, v.customer_count, v.avg_frequency, v.avg_net_monetary, v.total_net_value,
         p.total_spend, p.cac,
         CASE WHEN p.cac <> 0 THEN {_round_sql('v.avg_net_monetary / p.cac', 2)} END AS ltv_to_cac,
         CAST(v.total_net_value - p.total_spend AS DECIMAL(20,2)) AS net_profitability,
         CASE WHEN v.avg_net_monetary > 3 * p.cac THEN 'above_target'
              WHEN v.avg_net_monetary >= p.cac THEN 'break_even' ELSE 'below_break_even' END AS band
  FROM roi_value v JOIN channel_performance p ON v.channel = p.channel)""",
)

CHANNEL_ROI_SQL = compose_sql(CHANNEL_ROI_CTES, "SELECT * FROM channel_roi")

CHANNEL_CAC_BY_MONTH_SQL = compose_sql(
    INGESTED_CTES
    + (
        """s AS (SELECT channel, date_trunc('month', spend_date)::DATE AS month,
    CAST(coalesce(sum(spend), 0) AS DECIMAL(20,2)) AS spend
  FROM marketing_spend_in WHERE channel IS NOT NULL AND spend_date IS NOT NULL GROUP BY 1, 2)""",
        """g AS (SELECT acquisition_channel AS channel, date_trunc('month', signup_date)::DATE AS month,
    count(*) AS signups
  FROM customers_in WHERE acquisition_channel IS NOT NULL AND signup_date IS NOT NULL GROUP BY 1, 2)""",
    ),
    f"""SELECT coalesce(s.channel, g.channel) AS channel, coalesce(s.month, g.month) AS month,
       CAST(coalesce(s.spend, 0) AS DECIMAL(20,2)) AS spend, CAST(coalesce(g.signups, 0) AS BIGINT) AS signups,
       {_round_sql(_guarded('coalesce(s.spend, 0)', 'coalesce(g.signups, 0)'), 2)} AS cac
FROM s FULL OUTER JOIN g ON s.channel = g.channel AND s.month = g.month""",
)
