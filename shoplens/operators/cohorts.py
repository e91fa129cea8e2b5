"""Repeat purchases and earned-back acquisition costs by time since signup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import money_sum, scalars
from shoplens.operators.channels import CHANNEL_PERFORMANCE_CTES
from shoplens.operators.customers import purchase_lines
from shoplens.sources.ingest import INGESTED_CTES, compose_sql


def _month(date: Column) -> Column:
    return F.trunc(date.cast("date"), "month")


def cohort_retention(customers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Share of each signup month's customers who buy again in each later month.

    A customer joins the cohort of its earliest signup date and returns in a
    month if it bought then and in any earlier month. Months without buyers
    appear with 0, up to the month of the latest purchase.
    """
    cohorts = (
        customers.where(F.col("signup_date").isNotNull() & F.col("customer_id").isNotNull())
        .groupBy("customer_id").agg(_month(F.min("signup_date")).alias("cohort_month"))
    )
    # A customer has at most one entry per calendar month, so the sets stay small.
    bought = purchases.groupBy("customer_id").agg(F.collect_set(_month(F.col("transaction_date"))).alias("months"))
    active = (
        cohorts.join(bought, "customer_id")
        .select("cohort_month", F.explode("months").alias("month"), F.array_min("months").alias("first"))
        .where("month > cohort_month").groupBy("cohort_month", "month")
        .agg(F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("month") > F.col("first")).alias("returning_buyers"))
    )
    last = scalars(purchases.agg(_month(F.max("transaction_date")).alias("last")))["last"]
    later = F.months_between(F.col("last"), F.col("cohort_month")).cast("int")
    grid = (
        cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size")).withColumn("last", last)
        .where(F.col("last") > F.col("cohort_month"))
        .select("cohort_month", "cohort_size", F.explode(F.sequence(F.lit(1), later)).alias("months_after"))
        .withColumn("month", F.add_months("cohort_month", F.col("months_after")))
    )
    zero = F.lit(0).cast("bigint")
    return grid.join(active, ["cohort_month", "month"], "left").select(
        "cohort_month", "months_after", "cohort_size", F.coalesce("buyers", zero).alias("buyers"),
        F.coalesce("returning_buyers", zero).alias("returning_buyers"),
        (F.coalesce("returning_buyers", zero) / F.col("cohort_size")).alias("retention"),
    )


COHORT_RETENTION_SQL = compose_sql(
    INGESTED_CTES
    + (
        """cohorts AS (SELECT customer_id, date_trunc('month', min(signup_date))::DATE AS cohort_month
      FROM customers_in WHERE signup_date IS NOT NULL GROUP BY 1)""",
        "bought AS (SELECT DISTINCT customer_id, date_trunc('month', transaction_date)::DATE AS month FROM purchases_in)",
        """grid AS (SELECT cohort_month, count(*) AS cohort_size, unnest(generate_series(1,
      datediff('month', cohort_month, (SELECT max(month) FROM bought)))) AS months_after FROM cohorts GROUP BY 1)""",
    ),
    """SELECT g.cohort_month, CAST(months_after AS INTEGER) AS months_after, cohort_size, count(b.month) AS buyers,
       count(b.month) FILTER (WHERE EXISTS (SELECT 1 FROM bought e WHERE e.customer_id = b.customer_id AND e.month < b.month)) AS returning_buyers,
       count(b.month) FILTER (WHERE EXISTS (SELECT 1 FROM bought e WHERE e.customer_id = b.customer_id AND e.month < b.month))::DOUBLE / cohort_size AS retention
FROM grid g JOIN cohorts c USING (cohort_month)
LEFT JOIN bought b ON b.customer_id = c.customer_id AND b.month = g.cohort_month + to_months(CAST(months_after AS INTEGER))
GROUP BY 1, 2, 3""",
)


def _month_number(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date)


def cac_payback(customers: DataFrame, purchases: DataFrame, returns: DataFrame, performance: DataFrame) -> DataFrame:
    """How much the signups of each channel have brought in by each month after signup, against their CAC.

    A signup enters the months it is old enough for, up to the month of the
    latest purchase. Its value by month ``m`` is the net spend on purchases
    made by the end of the ``m``-th calendar month after signup, earlier ones
    included. Spend is summed per customer and month before it is joined, and
    signups per channel, age and month before months are filled in, so what
    grows with the number of months is a small table.
    """
    last = scalars(purchases.agg(_month_number(F.max("transaction_date")).alias("last")))["last"]
    signups = (
        customers.where(F.col("acquisition_channel").isNotNull() & F.col("signup_date").isNotNull())
        .select("customer_id", F.col("acquisition_channel").alias("channel"), _month_number(F.col("signup_date")).alias("joined"))
        .withColumn("age", last - F.col("joined")).where("age >= 0")
    )
    spent = (
        purchase_lines(purchases, returns).where(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
        .groupBy("customer_id", _month_number(F.col("transaction_date")).alias("month"))
        .agg((money_sum(F.col("total_amount")) - money_sum(F.col("refund_amount"))).alias("net"))
    )
    earned = (
        signups.join(spent, "customer_id")
        .groupBy("channel", "age", F.greatest(F.lit(0), F.col("month") - F.col("joined")).alias("since"))
        .agg(F.sum("net").alias("net"))
        .select("channel", F.explode(F.sequence("since", "age")).alias("months_after"), "net")
        .groupBy("channel", "months_after").agg(F.sum("net").alias("net"))
    )
    counted = (
        signups.groupBy("channel", "age").agg(F.count(F.lit(1)).alias("n"))
        .select("channel", F.explode(F.sequence(F.lit(0), F.col("age"))).alias("months_after"), "n")
        .groupBy("channel", "months_after").agg(F.sum("n").alias("customers"))
    )
    value = F.coalesce(F.col("net").cast("double"), F.lit(0.0)) / F.col("customers")
    return (
        counted.join(earned, ["channel", "months_after"], "left").join(performance.select("channel", "cac"), "channel")
        .select("channel", "months_after", "customers", value.alias("avg_net_value"), "cac", (value >= F.col("cac")).alias("paid_back"))
    )


CAC_PAYBACK_SQL = compose_sql(
    INGESTED_CTES
    + CHANNEL_PERFORMANCE_CTES
    + (
        """signups AS (SELECT row_number() OVER () AS signup, customer_id, acquisition_channel AS channel,
      date_trunc('month', signup_date) AS joined,
      datediff('month', signup_date, (SELECT max(transaction_date) FROM purchases_in)::DATE) AS age
      FROM customers_in WHERE acquisition_channel IS NOT NULL AND signup_date IS NOT NULL)""",
        "months AS (SELECT *, unnest(generate_series(0, age)) AS months_after FROM signups WHERE age >= 0)",
        """spent AS (SELECT customer_id, transaction_date, coalesce(total_amount, 0) - coalesce(refund_amount, 0) AS net
      FROM purchases_in p LEFT JOIN product_returns_in r ON p.transaction_id = r.transaction_id)""",
        """by_day AS (SELECT customer_id, transaction_date::DATE AS day, sum(net) AS net FROM spent GROUP BY 1, 2)""",
        """by_signup AS (SELECT m.signup, m.channel, m.months_after, coalesce(sum(s.net), 0) AS net
      FROM months m LEFT JOIN by_day s ON s.customer_id = m.customer_id
       AND s.day < m.joined + to_months(CAST(m.months_after + 1 AS INTEGER)) GROUP BY 1, 2, 3)""",
    ),
    """SELECT channel, CAST(months_after AS INTEGER) AS months_after, count(*) AS customers,
       sum(net)::DOUBLE / count(*) AS avg_net_value, any_value(cac) AS cac, sum(net)::DOUBLE / count(*) >= any_value(cac) AS paid_back
FROM by_signup JOIN channel_performance USING (channel) GROUP BY 1, 2""",
)
