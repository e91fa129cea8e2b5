"""Per-customer recency, frequency and monetary metrics.

The work is split in two so that it can be updated incrementally:

* ``customer_aggregates`` reduces purchase lines to one row of additive
  measures per ``customer_id`` (min and max dates, counts and sums). Partial
  aggregation runs on the map side, so a customer who owns a large share of
  all purchases (a house account, for example) is combined before the shuffle.
* ``finish_metrics`` joins those measures to the customers rows and derives
  the fields that depend on the analysis time: recency and tenure.

The null ``customer_id`` group is kept in the aggregates, so stored
aggregates still know the latest purchase over *all* rows, which fixes the
analysis time when they are updated incrementally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import elapsed_days, scalars
from shoplens.sources.ingest import INGESTED_CTES, compose_sql
from shoplens.sources.schemas import CUSTOMERS

AGGREGATE_COLUMNS = (
    "customer_id",
    "first_purchase_date",
    "last_purchase_date",
    "frequency",
    "gross_monetary",
    "total_refunded",
    "total_quantity",
    "returns_count",
)

METRIC_COLUMNS = CUSTOMERS.column_names + [
    "first_purchase_date",
    "last_purchase_date",
    "frequency",
    "gross_monetary",
    "total_refunded",
    "net_monetary",
    "total_quantity",
    "returns_count",
    "recency",
    "return_rate",
    "tenure_days",
]


def purchase_lines(purchases: DataFrame, returns: DataFrame, return_columns=("refund_amount",)) -> DataFrame:
    """Each purchase row joined to every return with the same ``transaction_id``.

    A purchase with two returns appears twice; one without a return once, with
    null return columns. Returns without a transaction are dropped before the
    shuffle, since they can never match.
    """
    r = returns.where(F.col("transaction_id").isNotNull()).select("transaction_id", *return_columns)
    return purchases.join(r, "transaction_id", "left")


#: Measures of customer_aggregates that add up; the two dates combine by minimum and maximum.
ADDITIVE_MEASURES = ("frequency", "gross_monetary", "total_refunded", "total_quantity", "returns_count")


def customer_aggregates(purchases: DataFrame, returns: DataFrame) -> DataFrame:
    """Additive purchase measures per ``customer_id``, the null customer included."""
    lines = purchase_lines(purchases, returns).withColumn(
        "refund", F.coalesce(F.col("refund_amount"), F.lit(0).cast("decimal(10,2)"))
    )
    return lines.groupBy("customer_id").agg(
        F.min("transaction_date").alias("first_purchase_date"),
        F.max("transaction_date").alias("last_purchase_date"),
        F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(20,2)").alias("gross_monetary"),
        F.coalesce(F.sum("refund"), F.lit(0)).cast("decimal(20,2)").alias("total_refunded"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("total_quantity"),
        F.count(F.when(F.col("refund") > 0, 1)).alias("returns_count"),
    )


def combine_aggregates(*parts: DataFrame) -> DataFrame:
    """Merge several aggregate tables into one; the measures are additive."""
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("customer_id").agg(
        F.min("first_purchase_date").alias("first_purchase_date"),
        F.max("last_purchase_date").alias("last_purchase_date"),
        F.sum("frequency").alias("frequency"),
        F.sum("gross_monetary").cast("decimal(20,2)").alias("gross_monetary"),
        F.sum("total_refunded").cast("decimal(20,2)").alias("total_refunded"),
        F.sum("total_quantity").cast("bigint").alias("total_quantity"),
        F.sum("returns_count").cast("bigint").alias("returns_count"),
    )


def analysis_time(aggregates: DataFrame) -> DataFrame:
    """One row: the latest purchase in ``aggregates`` plus one day, time of day kept."""
    return aggregates.agg(
        F.timestamp_add("DAY", F.lit(1), F.max("last_purchase_date")).alias("analysis_time")
    )


def purchases_analysis_time(purchases: DataFrame) -> DataFrame:
    """One row: the latest purchase over all purchases plus one day.

    A global aggregate over one column: partial maxima per task, no shuffle
    of rows.
    """
    return purchases.agg(F.timestamp_add("DAY", F.lit(1), F.max("transaction_date")).alias("analysis_time"))


def finish_metrics(customers: DataFrame, aggregates: DataFrame, as_of: DataFrame) -> DataFrame:
    """One metrics row per customers row, repeats kept, with time-dependent fields.

    ``as_of`` is a one-row table; its value is attached as a scalar subquery.
    """
    known = aggregates.where(F.col("customer_id").isNotNull())
    joined = customers.join(known, "customer_id", "left").withColumn("analysis_time", scalars(as_of)["analysis_time"])
    zero_money = F.lit(0).cast("decimal(20,2)")
    gross = F.coalesce(F.col("gross_monetary"), zero_money)
    refunded = F.coalesce(F.col("total_refunded"), zero_money)
    frequency = F.coalesce(F.col("frequency"), F.lit(0).cast("bigint"))
    returns_count = F.coalesce(F.col("returns_count"), F.lit(0).cast("bigint"))
    return joined.select(
        *CUSTOMERS.column_names,
        "first_purchase_date",
        "last_purchase_date",
        frequency.alias("frequency"),
        gross.alias("gross_monetary"),
        refunded.alias("total_refunded"),
        (gross - refunded).cast("decimal(20,2)").alias("net_monetary"),
        F.coalesce(F.col("total_quantity"), F.lit(0).cast("bigint")).alias("total_quantity"),
        returns_count.alias("returns_count"),
        elapsed_days(F.col("last_purchase_date"), F.col("analysis_time")).alias("recency"),
        F.when(frequency > 0, returns_count.cast("double") / frequency.cast("double"))
        .otherwise(F.lit(0.0))
        .alias("return_rate"),
        elapsed_days(F.col("signup_date").cast("timestamp_ntz"), F.col("analysis_time")).alias("tenure_days"),
    )


def customer_metrics(customers: DataFrame, purchases: DataFrame, returns: DataFrame) -> DataFrame:
    """Recency, frequency, monetary value, refunds, quantity, returns and tenure per customers row.

    Each purchase row counts once per matching return (twice for a purchase
    returned twice); a return counts when its refund is above zero. Purchases
    of null or unknown customers are left out, but still move the analysis
    time, which is the latest purchase plus one day.
    """
    aggregates = customer_aggregates(purchases, returns)
    return finish_metrics(customers, aggregates, purchases_analysis_time(purchases))


def refresh_time_fields(metrics: DataFrame, as_of: DataFrame) -> DataFrame:
    """Recompute recency and tenure of stored metrics rows for a new analysis time."""
    joined = metrics.drop("recency", "tenure_days").withColumn("analysis_time", scalars(as_of)["analysis_time"])
    return joined.select(
        *[c for c in METRIC_COLUMNS if c not in ("recency", "tenure_days")],
        elapsed_days(F.col("last_purchase_date"), F.col("analysis_time")).alias("recency"),
        elapsed_days(F.col("signup_date").cast("timestamp_ntz"), F.col("analysis_time")).alias("tenure_days"),
    ).select(*METRIC_COLUMNS)


def rfm_table(metrics: DataFrame) -> DataFrame:
    """Recency, frequency and net monetary value of every metrics row with a purchase."""
    return metrics.where(F.col("frequency") > 0).select(
        "customer_id", "recency", "frequency", F.col("net_monetary").alias("monetary")
    )


def _days_sql(start: str, end: str) -> str:
    return f"CAST(floor(datediff('microsecond', {start}, {end}) / 86400000000.0) AS INTEGER)"


# DuckDB: customer metrics over the ingested tables, as a reusable CTE.
CUSTOMER_METRICS_CTES: tuple[str, ...] = INGESTED_CTES + (
    """cm_lines AS (
  SELECT p.*, coalesce(r.refund_amount, 0) AS refund
  FROM purchases_in p LEFT JOIN product_returns_in r ON p.transaction_id = r.transaction_id)""",
    """cm_asof AS (SELECT max(transaction_date) + INTERVAL 1 DAY AS a FROM purchases_in)""",
    """cm_agg AS (
  SELECT customer_id, min(transaction_date) AS first_purchase_date, max(transaction_date) AS last_purchase_date,
         count(*) AS frequency, sum(total_amount) AS gross, sum(refund) AS refunded,
         sum(quantity) AS qty, count(*) FILTER (WHERE refund > 0) AS returns_count
  FROM cm_lines WHERE customer_id IS NOT NULL GROUP BY customer_id)""",
    f"""customer_metrics AS (
  SELECT c.customer_id, c.first_name, c.last_name, c.email, c.signup_date, c.acquisition_channel,
         c.customer_segment, c.city, c.country, a.first_purchase_date, a.last_purchase_date,
         CAST(coalesce(a.frequency, 0) AS BIGINT) AS frequency,
         CAST(coalesce(a.gross, 0) AS DECIMAL(20,2)) AS gross_monetary,
         CAST(coalesce(a.refunded, 0) AS DECIMAL(20,2)) AS total_refunded,
         CAST(coalesce(a.gross, 0) - coalesce(a.refunded, 0) AS DECIMAL(20,2)) AS net_monetary,
         CAST(coalesce(a.qty, 0) AS BIGINT) AS total_quantity,
         CAST(coalesce(a.returns_count, 0) AS BIGINT) AS returns_count,
         {_days_sql('a.last_purchase_date', 'o.a')} AS recency,
         CASE WHEN coalesce(a.frequency, 0) > 0 THEN a.returns_count::DOUBLE / a.frequency ELSE 0.0 END AS return_rate,
         {_days_sql('CAST(c.signup_date AS TIMESTAMP)', 'o.a')} AS tenure_days
  FROM customers_in c LEFT JOIN cm_agg a ON c.customer_id = a.customer_id CROSS JOIN cm_asof o)""",
)

CUSTOMER_METRICS_SQL = compose_sql(CUSTOMER_METRICS_CTES, "SELECT * FROM customer_metrics")

RFM_TABLE_CTES = CUSTOMER_METRICS_CTES + (
    """rfm AS (SELECT customer_id, recency, frequency, net_monetary AS monetary
  FROM customer_metrics WHERE frequency > 0)""",
)

RFM_TABLE_SQL = compose_sql(RFM_TABLE_CTES, "SELECT * FROM rfm")
