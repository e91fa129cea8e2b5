import datetime as dt

from pyspark.sql import functions as F

from shoplens.operators.baskets import BASKET_AFFINITY_SQL, basket_affinity
from shoplens.plans.metrics import run_basket_affinity
from shoplens.sources.ingest import ingest
from shoplens.sources.schemas import spec

from .sql_check import assert_matches_sql


def test_affinity_matches_sql(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        assert_matches_sql(run_basket_affinity(spark, folder), BASKET_AFFINITY_SQL, folder)


def test_the_span_is_exact_to_the_second(spark):
    """Made-up purchases: one pair exactly 30 days apart, one a second more, one within a single transaction."""
    noon, span = dt.datetime(2024, 3, 1, 12), dt.timedelta(days=30)
    rows = [("a", "ann", noon, "Shoes"), ("b", "ann", noon + span, "Socks"), ("b", "ann", noon + span, "Socks"),
            ("c", "bob", noon, "Shoes"), ("d", "bob", noon + span + dt.timedelta(seconds=1), "Socks"),
            ("e", "cid", noon, "Shoes"), ("e", "cid", noon, "Socks"), ("f", None, noon, "Socks"), ("g", "ann", noon, None)]
    purchases = spark.createDataFrame(rows, "transaction_id string, customer_id string, transaction_date timestamp_ntz, product_category string")
    found = {(r.category, r.also_bought): (r.purchases, r.confidence, r.lift) for r in basket_affinity(purchases).collect()}
    assert found == {("Shoes", "Socks"): (1, 1 / 3, 2.0), ("Socks", "Shoes"): (1, 1 / 3, 2.0)}
    later = purchases.withColumn("transaction_date", F.col("transaction_date") + F.expr("INTERVAL 17 HOURS"))
    assert sorted(basket_affinity(later).collect()) == sorted(basket_affinity(purchases).collect())
    assert basket_affinity(purchases.limit(0)).count() == 0


def test_purchases_of_one_day_and_of_either_end_match_sql(spark, tmp_path):
    """Made-up purchases: few customers who buy several times a day, some exactly 30 days apart."""
    purchases = spark.range(600).selectExpr(
        "concat('t', pmod(xxhash64(id, 1), 400)) AS transaction_id", "concat('c', id % 5) AS customer_id",
        "timestamp_ntz'2024-01-01 06:00:00' + make_dt_interval(cast(pmod(xxhash64(id, 2), 40) * 10 AS int), cast(pmod(xxhash64(id, 3), 3) AS int)) AS transaction_date",
        "concat('k', pmod(xxhash64(id, 4), 9)) AS product_category", "'M' AS size_tier", "1 AS quantity", "1.00BD AS price_per_unit",
        "0.00BD AS discount_percent", "'Online' AS sales_channel", "1.00BD AS total_amount",
    )
    for table in ("customers", "product_returns", "marketing_spend"):
        spark.createDataFrame([], spec(table).struct()).coalesce(1).write.parquet(str(tmp_path / f"{table}.parquet"))
    ingest(purchases, "purchases").coalesce(1).write.parquet(str(tmp_path / "purchases.parquet"))
    assert_matches_sql(run_basket_affinity(spark, str(tmp_path)), BASKET_AFFINITY_SQL, str(tmp_path))


def test_purchases_are_dealt_out_few_times(spark):
    """Made-up purchases. Days are joined once, so that few shuffles carry whole transactions."""
    purchases = spark.range(100).selectExpr(
        "concat('t', id) AS transaction_id", "concat('c', id % 9) AS customer_id", "timestamp_ntz'2024-01-01 00:00:00' AS transaction_date", "concat('k', id % 4) AS product_category"
    )
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = basket_affinity(purchases)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert sum("Exchange hashpartitioning(customer_id" in line for line in plan.splitlines()) <= 6
