import datetime as dt
from decimal import Decimal

from shoplens.operators.quality import QUARANTINED_ROWS_SQL, judge_rows, quarantined
from shoplens.plans.quality import run_enforce_constraints
from shoplens.sources.ingest import load_table
from shoplens.sources.schemas import PRODUCT_RETURNS, TABLES

from .sql_check import assert_matches_sql


def test_quarantine_matches_sql_and_accepted_rows_pass_again(spark, small_dir, odd_dir, tmp_path):
    for name, folder in (("small", small_dir), ("odd", odd_dir)):
        base = str(tmp_path / name)
        assert_matches_sql(run_enforce_constraints(spark, folder, base), QUARANTINED_ROWS_SQL, folder)
        for table in TABLES.values():
            good = load_table(spark, f"{base}/accepted", table.name)
            bad = spark.read.parquet(f"{base}/quarantine/{table.name}").drop("rules")
            before = load_table(spark, folder, table.name)
            assert good.unionByName(bad).exceptAll(before).isEmpty() and before.exceptAll(good.unionByName(bad)).isEmpty()
        assert run_enforce_constraints(spark, f"{base}/accepted", f"{base}/again").isEmpty()


def test_rules_by_hand(spark):
    """Made-up returns: two share an id, one of them of an unknown purchase; one is repeated; one lacks its id."""
    day = dt.datetime(2025, 1, 1)
    rows = [("r1", "t1", day, None, Decimal(1)), ("r1", "t9", day, None, Decimal(-1)), ("r2", None, day, None, Decimal(2)),
            ("r2", None, day, None, Decimal(2)), (None, "t1", day, "x" * 256, Decimal(0))]
    returns = spark.createDataFrame(rows, PRODUCT_RETURNS.ddl())
    found = quarantined(judge_rows(returns, "product_returns", spark.createDataFrame([("t1",)], "transaction_id string")))
    assert sorted((r["return_id"] or "", r["refund_amount"], r["rules"]) for r in found.collect()) == [
        ("", 0, ["max_length", "not_null"]), ("r1", -1, ["range", "reference", "unique"]), ("r1", 1, ["unique"]), ("r2", 2, ["repeat"])]


def test_whole_rows_are_shuffled_once(spark, small_dir):
    customers = load_table(spark, small_dir, "customers").select("customer_id")
    judged = judge_rows(load_table(spark, small_dir, "purchases"), "purchases", customers)
    plan = judged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(") == 1
