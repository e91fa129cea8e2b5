"""What the customers of each marketing campaign are worth, and how much of it they send back.

Customers are known by channel, not by campaign. A signup is therefore shared
among the campaigns that ran on its channel that day, in proportion to what
they spent. Signups are added up per channel and day first, so customers never
meet campaigns row by row and the join is as small as the spend table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import money_sum, safe_ratio
from shoplens.operators.customers import CUSTOMER_METRICS_CTES
from shoplens.sources.ingest import compose_sql

MEASURES = ("signups", "purchases", "returns", "net_value")


def campaign_days(marketing_spend: DataFrame) -> DataFrame:
    """Spend of each campaign and day, and the share of that day's signups on its channel that it gets.

    Rows of equal ``campaign_id`` are copies and count once. Days without
    spend, or with a credit only, weigh nothing beside others; if no campaign
    of the channel spent anything that day, all share equally.
    """
    once = marketing_spend.where(F.col("channel").isNotNull() & F.col("campaign_name").isNotNull()).dropDuplicates(["campaign_id"])
    days = once.groupBy("channel", "campaign_name", "spend_date").agg(F.sum("spend").alias("spend"))
    same_day = Window.partitionBy("channel", "spend_date")
    weight = F.greatest(F.coalesce(F.col("spend"), F.lit(0)), F.lit(0)).cast("double")
    total = F.sum(weight).over(same_day)
    return days.withColumn("share", F.when(total > 0, weight / total).otherwise(1 / F.count("*").over(same_day)))


def campaign_value(metrics: DataFrame, marketing_spend: DataFrame) -> DataFrame:
    """Spend, signups, purchases, returns, net value and return rate per channel and campaign.

    Signups on days without a campaign, or without a date, stand in one row
    per channel with a null campaign, so the signups of a channel add up to its
    customers. Repeated customers rows count each.
    """
    signups = metrics.where(F.col("acquisition_channel").isNotNull()).groupBy(
        F.col("acquisition_channel").alias("channel"), F.col("signup_date").alias("spend_date")
    ).agg(
        F.count("*").alias("signups"), F.sum("frequency").alias("purchases"), F.sum("returns_count").alias("returns"), F.sum("net_monetary").alias("net_value")
    )
    days = campaign_days(marketing_spend)
    shared = days.join(signups, ["channel", "spend_date"], "left").groupBy("channel", "campaign_name").agg(
        money_sum(F.col("spend")).alias("spend"), *[F.coalesce(F.sum(F.col("share") * F.col(m)), F.lit(0.0)).alias(m) for m in MEASURES]
    )
    others = signups.join(days, ["channel", "spend_date"], "left_anti").groupBy("channel").agg(
        F.lit(None).cast("string").alias("campaign_name"), F.lit(0).cast("decimal(20,2)").alias("spend"), *[F.sum(m).cast("double").alias(m) for m in MEASURES]
    )
    return shared.unionByName(others).withColumn("return_rate", safe_ratio(F.col("returns"), F.col("purchases")))


CAMPAIGN_VALUE_SQL = compose_sql(
    CUSTOMER_METRICS_CTES
    + (
        """days AS (
  SELECT channel, campaign_name, spend_date, sum(spend) AS spend, greatest(coalesce(sum(spend), 0), 0)::DOUBLE AS weight
  FROM (SELECT DISTINCT ON (campaign_id) * FROM marketing_spend_in WHERE channel IS NOT NULL AND campaign_name IS NOT NULL)
  GROUP BY ALL)""",
        """weights AS (
  SELECT *, sum(weight) OVER d AS total, count(*) OVER d AS n FROM days WINDOW d AS (PARTITION BY channel, spend_date))""",
        # Customer by customer: every row meets the campaigns of its own channel and day.
        """met AS (
  SELECT m.acquisition_channel AS channel, w.campaign_name, m.frequency, m.returns_count, m.net_monetary,
         CASE WHEN w.campaign_name IS NULL THEN 1.0 WHEN total > 0 THEN weight / total ELSE 1.0 / n END AS share
  FROM customer_metrics m LEFT JOIN weights w ON w.channel = m.acquisition_channel AND w.spend_date = m.signup_date
  WHERE m.acquisition_channel IS NOT NULL)""",
        """valued AS (
  SELECT channel, campaign_name, sum(share) AS signups, sum(share * frequency) AS purchases,
         sum(share * returns_count) AS returns, sum(share * net_monetary::DOUBLE) AS net_value
  FROM met GROUP BY ALL)""",
        """campaigns AS (SELECT channel, campaign_name, sum(spend) AS spend FROM days GROUP BY ALL)""",
    ),
    """SELECT coalesce(c.channel, v.channel) AS channel, coalesce(c.campaign_name, v.campaign_name) AS campaign_name,
  CAST(coalesce(spend, 0) AS DECIMAL(20,2)) AS spend, coalesce(signups, 0.0)::DOUBLE AS signups, coalesce(purchases, 0.0)::DOUBLE AS purchases,
  coalesce(returns, 0.0)::DOUBLE AS returns, coalesce(net_value, 0.0)::DOUBLE AS net_value,
  CASE WHEN purchases > 0 THEN (returns / purchases)::DOUBLE ELSE 0.0::DOUBLE END AS return_rate
FROM campaigns c FULL JOIN valued v ON c.channel = v.channel AND c.campaign_name = v.campaign_name""",
)
