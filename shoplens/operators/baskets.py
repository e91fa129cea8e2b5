"""Which product categories the same customer buys within a few weeks of each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import checkpoint_root
from shoplens.sources.ingest import INGESTED_CTES, compose_sql


def _outermost(bought: DataFrame) -> DataFrame:
    """Per customer, category and day the two transactions that come first and the two that come last, as ``others``."""
    of_day = ("customer_id", "day", "category")
    spans = bought.groupBy(*of_day, "transaction_id").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    ends = []
    for at, order in (("first", F.asc), ("last", F.desc)):
        place = F.row_number().over(Window.partitionBy(*of_day).orderBy(order(at), "transaction_id"))
        spans = spans.withColumn(f"{at}_place", place)
        ends.append(F.collect_list(F.when(F.col(f"{at}_place") <= 2, F.struct(F.col(at).alias("at"), "transaction_id"))))
    return spans.groupBy(*of_day).agg(F.array_union(*ends).alias("others"))


def basket_affinity(purchases: DataFrame, days: int = 30) -> DataFrame:
    """How often a purchase of one category has another nearby: in a different transaction
    of the same customer, at most ``days`` times 24 hours before or after it.

    Purchases are never paired with each other. On the days between the two
    ends of the span any transaction but the purchase's own counts, so two of
    them tell for all; on the two outermost days the last or first two do. A
    customer's work thus grows with the days and categories, however many
    purchases fall on a day.

    Repeated rows count once; rows without a customer or category are left
    out. ``lift`` compares with how often purchases of any category have
    ``also_bought`` nearby; 1 means no affinity.
    """
    checkpoint_root(purchases.sparkSession)
    bought = (
        purchases.where("customer_id IS NOT NULL AND product_category IS NOT NULL")
        .select("transaction_id", "customer_id", F.col("transaction_date").alias("at"), F.col("product_category").alias("category"))
        .distinct().withColumn("day", F.unix_date(F.to_date("at"))).checkpoint()
    )
    # Dealt out by customer and day once, for the ends of each day and for the last join.
    bought_on = bought.repartition("customer_id", "day")
    length = max(4 * days, 1)
    period = lambda day: F.floor(day / length)
    shopped = bought.groupBy("customer_id", "day").agg(F.min("transaction_id").alias("least"), F.max("transaction_id").alias("greatest"))
    ends = _outermost(bought_on).select(
        "customer_id", F.col("category").alias("also_bought"), F.col("day").alias("other_day"), "others",
        F.explode(F.array_distinct(F.array(period(F.col("day") - days), period(F.col("day") + days)))).alias("period"),
    )
    apart = F.abs(F.col("day") - F.col("other_day"))
    within = F.when(apart < days, F.col("others.transaction_id"))
    # The period follows from the day; with it, the groups are where the join left them.
    nearby = shopped.withColumn("period", period(F.col("day"))).join(ends, ["customer_id", "period"]).where(apart <= days).groupBy(
        "customer_id", "period", "day", "also_bought"
    ).agg(
        F.min(F.array_min(within)).alias("one"), F.max(F.array_max(within)).alias("another"),
        F.flatten(F.collect_list(F.when(apart == days, F.col("others")))).alias("outermost"),
        F.first("least").alias("least"), F.first("greatest").alias("greatest"),
    )
    # A day's only transaction has nothing nearby if it found itself alone.
    alone = (F.size("outermost") == 0) & (F.least("one", "least") == F.greatest("another", "greatest"))
    # Two transactions, or one of another day, are nearby whichever purchase of the day asks.
    sure = F.coalesce((F.col("one") != F.col("another")) | (F.col("one") < F.col("least")) | (F.col("one") > F.col("greatest")), F.lit(False))
    nearby = nearby.where(~F.coalesce(alone, F.lit(False))).select(
        "customer_id", "day", "also_bought", sure.alias("sure"),
        F.when(~sure, F.col("one")).alias("one"), F.when(~sure, F.col("outermost")).alias("outermost"),
    )
    span = F.expr(f"INTERVAL {int(days)} DAYS")
    in_time = F.exists("outermost", lambda o: (o["transaction_id"] != F.col("transaction_id")) & o["at"].between(F.col("at") - span, F.col("at") + span))
    found = bought_on.join(nearby, ["customer_id", "day"]).where(
        F.col("sure") | (F.col("one") != F.col("transaction_id")) | in_time
    )
    cells = found.groupBy("category", "also_bought").agg(F.count("*").alias("purchases"))
    sizes = bought.groupBy("category").agg(F.count("*").alias("size"))
    n = sizes.agg(F.sum("size").alias("n")).select("n").scalar()
    confidence = F.col("purchases") / F.col("size")
    usual = F.sum("purchases").over(Window.partitionBy("also_bought")) / n
    rated = cells.join(sizes, "category").select(
        "category", "also_bought", "purchases", (F.col("purchases") / n).alias("support"), confidence.alias("confidence"), (confidence / usual).alias("lift")
    )
    return rated.where("category <> also_bought")


# Purchase by purchase: every one meets all others of its customer.
BASKET_AFFINITY_SQL = compose_sql(
    INGESTED_CTES
    + (
        """bought AS (
  SELECT DISTINCT transaction_id AS id, customer_id AS customer, transaction_date AS at, product_category AS category
  FROM purchases_in WHERE customer_id IS NOT NULL AND product_category IS NOT NULL)""",
        """nearby AS (
  SELECT DISTINCT p.*, q.category AS also_bought FROM bought p JOIN bought q
  ON p.customer = q.customer AND p.id <> q.id AND q.at BETWEEN p.at - INTERVAL 720 HOURS AND p.at + INTERVAL 720 HOURS)""",
        "sizes AS (SELECT category, count(*) AS size FROM bought GROUP BY category)",
        "cells AS (SELECT category, also_bought, count(*) AS purchases FROM nearby GROUP BY ALL)",
        "usual AS (SELECT also_bought, sum(purchases) / (SELECT count(*) FROM bought) AS share FROM cells GROUP BY ALL)",
    ),
    """SELECT category, also_bought, purchases, purchases / (SELECT count(*) FROM bought) AS support,
  purchases / size AS confidence, purchases / size / share AS lift
FROM cells JOIN sizes USING (category) JOIN usual USING (also_bought) WHERE category <> also_bought""",
)
