import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shoplens.operators.cohorts import COHORT_RETENTION_SQL, cohort_retention
from shoplens.operators.spellings import PREFERRED_SPELLINGS_SQL, VOCABULARIES
from shoplens.plans.metrics import run_cohort_retention
from shoplens.plans.quality import run_harmonise_spellings
from shoplens.sources.ingest import load_table

from .sql_check import assert_matches_sql


def test_cohorts_match_sql(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        assert_matches_sql(run_cohort_retention(spark, folder), COHORT_RETENTION_SQL, folder)


def test_cohorts_by_hand(spark):
    """Made-up customers: one returns, one buys once, one never, one signs up last."""
    day = dt.date
    people = [("a", day(2024, 1, 5)), ("a", day(2024, 2, 1)), ("b", day(2024, 1, 9)), ("c", day(2024, 1, 31)), ("d", day(2024, 3, 1)), ("e", None)]
    buys = [("a", dt.datetime(2023, 12, 1)), ("a", dt.datetime(2024, 2, 3)), ("b", dt.datetime(2024, 3, 31, 23)), ("x", dt.datetime(2024, 2, 1))]
    customers = spark.createDataFrame(people, "customer_id string, signup_date date")
    purchases = spark.createDataFrame(buys * 2, "customer_id string, transaction_date timestamp_ntz")
    rows = [tuple(r) for r in cohort_retention(customers, purchases).orderBy("cohort_month", "months_after").collect()]
    assert rows == [(day(2024, 1, 1), 1, 3, 1, 1, pytest.approx(1 / 3)), (day(2024, 1, 1), 2, 3, 1, 0, 0.0)]


def test_spellings_match_sql_and_apply(spark, sf_dir, odd_dir, tmp_path):
    for folder in (sf_dir, odd_dir):
        assert_matches_sql(run_harmonise_spellings(spark, folder, str(tmp_path)), PREFERRED_SPELLINGS_SQL, folder)
    again = spark.read.parquet(str(tmp_path / "spellings"))
    for name, columns in VOCABULARIES.items():
        before, after = load_table(spark, odd_dir, name), spark.read.parquet(str(tmp_path / name))
        assert after.columns == before.columns and after.count() == before.count()
        for column, vocabulary in columns.items():
            liked = again.where(F.col("vocabulary") == vocabulary).select("preferred").distinct()
            assert after.where(F.col(column).isNotNull()).join(liked, F.col(column) == F.col("preferred"), "left_anti").count() == 0
            assert after.where(F.col(column).isNull()).count() == before.where(F.col(column).isNull()).count()


def test_rows_of_a_frequent_label_are_respelled_by_several_tasks(spark, monkeypatch):
    from shoplens.operators import spellings as sp

    monkeypatch.setattr(sp, "COMMON", 2)
    # Made-up labels: nearly all rows have one of two spellings, a few have rare ones or none.
    table = spark.range(0, 8000, 1, 4).selectExpr(
        "concat('r', id) AS return_id", "CASE WHEN id < 20 THEN concat('Rare ', id) WHEN id < 40 THEN concat('rare ', id - 20)"
        " WHEN id < 50 THEN NULL WHEN id % 3 = 0 THEN 'too big' ELSE 'Too big' END AS return_reason"
    )
    counts = table.where("return_reason IS NOT NULL").groupBy(F.col("return_reason").alias("spelling")).count()
    spellings = counts.selectExpr(
        "'return_reason' AS vocabulary", "spelling", "concat(upper(left(spelling, 1)), substr(spelling, 2)) AS preferred", "count AS occurrences"
    )
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        out = sp.respell(table, "product_returns", spellings).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert Counter(r["return_reason"] for r in out) == {"Too big": 7950, None: 10, **{f"Rare {i}": 2 for i in range(20)}}
    assert max(Counter(r["task"] for r in out).values()) < 2000
