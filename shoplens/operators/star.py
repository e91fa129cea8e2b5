"""Links between the facts and dimensions of a star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.sources.ingest import INGESTED_CTES, compose_sql


def one_profile_each(customers: DataFrame) -> DataFrame:
    """One whole row per non-null ``customer_id``: of several, the smallest in column order."""
    others = [c for c in customers.columns if c != "customer_id"]
    chosen = customers.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.min(F.struct(*others)).alias("profile"))
    return chosen.select("customer_id", "profile.*")


def unlinked_rows(fact: DataFrame, column: str, dimension: DataFrame) -> int:
    """Fact rows whose ``column`` is null or not among the dimension's; counted per value before the join."""
    values = fact.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    known = dimension.select(column).distinct()
    return values.join(known, column, "left_anti").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]


STAR_SCHEMA_SQL = compose_sql(
    INGESTED_CTES,
    """SELECT 'fact_purchases' AS table_name, count(*) AS rows_written,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM customers_in c WHERE c.customer_id = p.customer_id)) AS unlinked_rows FROM purchases_in p
UNION ALL SELECT 'fact_product_returns', count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM purchases_in p WHERE p.transaction_id = r.transaction_id)) FROM product_returns_in r
UNION ALL SELECT 'fact_marketing_spend', count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM customers_in c WHERE c.acquisition_channel = m.channel)) FROM marketing_spend_in m
UNION ALL SELECT unnest(['dim_customers', 'dim_customer_metrics']), count(DISTINCT customer_id), 0 FROM customers_in""",
)
