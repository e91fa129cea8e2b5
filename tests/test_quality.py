import pytest

from shoplens.operators import quality as q
from shoplens.plans import quality as jobs
from shoplens.sources.ingest import ingest

from .sql_check import assert_matches_sql

CASES = [
    (jobs.run_duplicate_keys, q.DUPLICATE_KEYS_SQL),
    (jobs.run_duplicate_emails, q.DUPLICATE_EMAILS_SQL),
    (jobs.run_null_violations, q.NULL_VIOLATIONS_SQL),
    (jobs.run_range_violations, q.RANGE_VIOLATIONS_SQL),
    (jobs.run_type_fit_violations, q.TYPE_FIT_VIOLATIONS_SQL),
    (jobs.run_total_amount_mismatches, q.TOTAL_AMOUNT_MISMATCHES_SQL),
    (jobs.run_constraint_report, q.CONSTRAINT_REPORT_SQL),
    (jobs.run_orphan_rows, q.ORPHAN_ROWS_SQL),
    (jobs.run_repeated_rows, q.REPEATED_ROWS_SQL),
    (jobs.run_cascade_delete, q.CASCADE_DELETE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_quality_matches_sql(spark, sf_dir, odd_dir, job, sql):
    assert_matches_sql(job(spark, sf_dir), sql, sf_dir)
    assert_matches_sql(job(spark, odd_dir), sql, odd_dir)


def _customers(spark, rows):
    schema = (
        "customer_id string, first_name string, last_name string, email string, signup_date date, "
        "acquisition_channel string, customer_segment string, city string, country string"
    )
    return ingest(spark.createDataFrame(rows, schema), "customers")


def test_injected_defects_are_found(spark):
    # Made-up rows for the test: one repeated profile, a blank city and an over-long name.
    import datetime as dt

    d = dt.date(2024, 1, 1)
    rows = [
        ("C1", "Ann", "Lee", "a@x.org", d, "Email", None, "Oslo", "Norway"),
        ("C1", "Ann", "Lee", "a@x.org", d, "Email", None, "Oslo", "Norway"),
        ("C2", "Bo", "L" * 101, "b@x.org", d, "Email", None, "   ", "Norway"),
    ]
    customers = _customers(spark, rows)
    assert customers.where("city IS NULL").count() == 1
    emails = q.duplicate_emails(customers).collect()
    assert [(r["email"], r["occurrences"], r["customer_count"]) for r in emails] == [("a@x.org", 2, 1)]
    lengths = q._report(customers, "customers", q._length_checks("customers")).collect()
    assert {r["column_name"]: r["violations"] for r in lengths}["last_name"] == 1


def test_cascade_delete_removes_children(spark, small_dir, tmp_path):
    from shoplens.sources.ingest import load_table

    customers = load_table(spark, small_dir, "customers")
    some = [r["customer_id"] for r in customers.where("customer_id <> 'CU000000000'").limit(5).collect()]
    out = {r["table_name"]: r for r in jobs.run_cascade_delete(spark, small_dir, some, str(tmp_path)).collect()}
    assert out["customers"]["rows_deleted"] >= 5
    kept = spark.read.parquet(str(tmp_path / "purchases"))
    assert kept.where(kept.customer_id.isin(some)).count() == 0
    assert out["purchases"]["rows_before"] == out["purchases"]["rows_deleted"] + out["purchases"]["rows_after"]


@pytest.fixture
def one_large_customer(spark):
    """Made-up tables in which one customer made most purchases, and settings by which Spark takes that for skew."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    customers = spark.range(200).selectExpr("concat('c', id) AS customer_id")
    purchases = spark.range(0, 40000, 1, 8).selectExpr(
        "concat('t', id) AS transaction_id", "concat('c', if(id % 10 > 0, 7, id % 200)) AS customer_id"
    )
    returns = spark.range(50).selectExpr("concat('r', id) AS return_id", "concat('t', id * 10) AS transaction_id")
    yield customers, purchases, returns
    for key, value in before.items():
        spark.conf.set(key, value)


def _is_shared_out(df):
    df.collect()
    return "skew=true" in df._jdf.queryExecution().executedPlan().toString()


def test_orphans_of_a_large_customer_are_sought_by_several_tasks(one_large_customer):
    customers, purchases, returns = one_large_customer
    orphans = q.orphan_rows(customers.where("customer_id <> 'c7'"), purchases, returns)
    assert _is_shared_out(orphans) and orphans.count() == 36000


def test_purchases_of_a_large_customer_are_deleted_by_several_tasks(one_large_customer):
    customers, purchases, returns = one_large_customer
    _, kept, _ = q.cascade_delete(customers, purchases, returns, customers.where("customer_id <> 'c7'"))
    assert _is_shared_out(kept) and kept.count() == 36000
