"""Customers that move between segments from one date to the next."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import wall_clock
from shoplens.sources.ingest import INGESTED_CTES, compose_sql

#: The starts of the quarters of 2025 and of the year after.
QUARTERS = tuple(dt.date(2025 + month // 12, month % 12 + 1, 1) for month in range(0, 13, 3))


def known_before(tables: Sequence[DataFrame], day: dt.date) -> tuple[DataFrame, ...]:
    """Customers, purchases and returns dated before ``day``; rows without a date are left out."""
    dates = ("signup_date", "transaction_date", "return_date")
    return tuple(df.where(F.col(date) < wall_clock(day)) for df, date in zip(tables, dates))


def migration(before: DataFrame, after: DataFrame, from_date: dt.date, to_date: dt.date) -> DataFrame:
    """Customers per pair of segments at two dates, and their share of the earlier segment.

    Both tables have ``customer_id`` and ``segment``. Customers that are not
    in both are left out.
    """
    was = before.select("customer_id", F.col("segment").alias("from_segment")).distinct()
    now = after.select("customer_id", F.col("segment").alias("to_segment")).distinct()
    moves = was.join(now, "customer_id").groupBy("from_segment", "to_segment").agg(F.count(F.lit(1)).alias("customers"))
    return moves.select(
        F.lit(from_date).alias("from_date"), F.lit(to_date).alias("to_date"), "from_segment", "to_segment", "customers",
        (F.col("customers") / F.sum("customers").over(Window.partitionBy("from_segment"))).alias("share"),
    )


TIER_MIGRATION_SQL = compose_sql(
    INGESTED_CTES
    + (
        f"days AS (SELECT unnest([{', '.join(f'DATE {day.isoformat()!r}' for day in QUARTERS)}]) AS day)",
        """spent AS (SELECT day, customer_id, sum(coalesce(total_amount, 0) - coalesce(refund_amount, 0)) AS net
      FROM (SELECT * FROM days JOIN purchases_in ON transaction_date < day) p
      LEFT JOIN product_returns_in r ON r.transaction_id = p.transaction_id AND r.return_date < p.day GROUP BY 1, 2)""",
        """valued AS (SELECT d.day, c.customer_id, coalesce(net, 0)::DOUBLE AS net
      FROM days d JOIN customers_in c ON c.signup_date < d.day LEFT JOIN spent s ON s.day = d.day AND s.customer_id = c.customer_id)""",
        "cuts AS (SELECT day, quantile_cont(net, 0.33) AS q33, quantile_cont(net, 0.66) AS q66 FROM valued GROUP BY 1)",
        """tiers AS (SELECT DISTINCT day, customer_id,
      CASE WHEN net <= q33 THEN 'Low Value' WHEN net <= q66 THEN 'Medium Value' ELSE 'High Value' END AS tier
      FROM valued JOIN cuts USING (day) WHERE customer_id IS NOT NULL)""",
        "steps AS (SELECT day AS from_date, lead(day) OVER (ORDER BY day) AS to_date FROM days)",
    ),
    """SELECT from_date, to_date, a.tier AS from_segment, b.tier AS to_segment, count(*) AS customers,
       count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY from_date, a.tier) AS share
FROM steps JOIN tiers a ON a.day = from_date JOIN tiers b ON b.day = to_date AND b.customer_id = a.customer_id
GROUP BY 1, 2, 3, 4""",
)
