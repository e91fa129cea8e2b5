import datetime as dt
from collections import Counter

import pytest

from shoplens.plans import incremental, ingestion
from shoplens.plans.metrics import compute_customer_metrics
from shoplens.sources.ingest import INGESTED_CTES, compose_sql, ingest, load_table
from shoplens.sources.schemas import TABLES

from .sql_check import assert_matches_sql


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("table", list(TABLES))
def test_ingest_matches_sql(spark, odd_dir, table, tmp_path):
    job = {
        "customers": ingestion.run_ingest_customers,
        "purchases": ingestion.run_ingest_purchases,
        "product_returns": ingestion.run_ingest_returns,
        "marketing_spend": ingestion.run_ingest_marketing_spend,
    }[table]
    out = job(spark, odd_dir, output_dir=str(tmp_path))
    assert_matches_sql(out, compose_sql(INGESTED_CTES, f"SELECT * FROM {table}_in"), odd_dir)


def test_missing_column_fails_and_extra_columns_pass(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/customers.parquet")
    with pytest.raises(ValueError, match="email"):
        ingest(raw.drop("email"), "customers")
    reordered = raw.select(*reversed(raw.columns)).withColumn("extra", raw.city)
    assert ingest(reordered, "customers").columns == TABLES["customers"].column_names


def test_unicode_blank_becomes_null(spark):
    # Made-up row: a city of no-break and ideographic spaces, and a name with inner spaces kept.
    df = spark.createDataFrame(
        [("C1", " Ann ", "Lee", "a@x.org", None, "Email", "", " 　", None)],
        "customer_id string, first_name string, last_name string, email string, signup_date date, "
        "acquisition_channel string, customer_segment string, city string, country string",
    )
    row = ingest(df, "customers").first()
    assert row["city"] is None and row["customer_segment"] is None and row["first_name"] == " Ann "


def test_csv_roundtrip_keeps_rows(spark, odd_dir, tmp_path):
    back = ingestion.run_csv_roundtrip(spark, odd_dir, output_dir=str(tmp_path))
    assert _rows(back) == _rows(load_table(spark, odd_dir, "purchases"))


def test_csv_roundtrip_keeps_awkward_text(spark, tmp_path):
    from shoplens.sources.csv_io import read_csv_table, write_csv
    from shoplens.sources.schemas import spec

    # Made-up purchases whose text holds commas, quotes, line breaks and non-ASCII letters.
    rows = [
        ("T,1", "C\"1", dt.datetime(2024, 1, 2, 3, 4, 5, 123456), "Home & Living", "M\nL", 1, None, None, "Ønline ", None),
        ("T2", None, None, "a \"b\", c", " XS", None, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, spec("purchases").ddl())
    write_csv(df, str(tmp_path / "p"))
    assert _rows(read_csv_table(spark, str(tmp_path / "p"), spec("purchases"))) == _rows(df)


def test_database_load_without_target_writes_nothing(spark, small_dir):
    assert ingestion.run_database_load(spark, small_dir).count() == 0


def test_typed_tables_are_created_once_and_loaded(spark, small_dir, tmp_path):
    first = {r["table_name"]: r["rows_loaded"] for r in ingestion.run_create_typed_tables(
        spark, small_dir, database="typed_test", location=str(tmp_path)).collect()}
    assert first["purchases"] == load_table(spark, small_dir, "purchases").count()
    assert spark.table("typed_test.purchases").schema == TABLES["purchases"].struct()
    again = {r["table_name"]: r["rows_loaded"] for r in ingestion.run_create_typed_tables(
        spark, small_dir, database="typed_test", location=str(tmp_path)).collect()}
    assert again == first
    assert spark.table("typed_test.purchases").count() == 2 * first["purchases"]


def test_nightly_transform_writes_both_tables(spark, small_dir, tmp_path):
    out = {r["table_name"]: r["rows_written"] for r in ingestion.run_nightly_transform(
        spark, small_dir, output_dir=str(tmp_path)).collect()}
    assert out["customer_metrics"] == load_table(spark, small_dir, "customers").count()
    assert out["channel_performance"] > 0


@pytest.mark.parametrize("cutoff", [incremental.DEFAULT_CUTOFF, dt.datetime(2024, 3, 1), dt.datetime(2030, 1, 1)])
def test_merge_equals_full_recompute(spark, odd_dir, tmp_path, cutoff):
    merged = incremental.run_customer_metrics_merge(spark, odd_dir, cutoff, output_dir=str(tmp_path))
    assert _rows(merged) == _rows(compute_customer_metrics(spark, odd_dir))


def test_csv_values_that_do_not_fit_become_null_and_are_counted(spark, tmp_path):
    from shoplens.sources.csv_io import read_csv_strings, read_csv_table, type_violations
    from shoplens.sources.schemas import spec

    # Made-up CSV with a malformed quantity, price and timestamp.
    path = tmp_path / "bad"
    path.mkdir()
    (path / "part.csv").write_text(
        "transaction_id,customer_id,transaction_date,product_category,size_tier,quantity,price_per_unit,"
        "discount_percent,sales_channel,total_amount\n"
        "T1,C1,2024-01-02 03:04:05.000000,Apparel,M,two,1x.5,0.00,Online,10.00\n"
        "T2,C2,not a time,Apparel,M,2,5.00,0.00,Online,10.00\n"
    )
    rows = {r["transaction_id"]: r for r in read_csv_table(spark, str(path), spec("purchases")).collect()}
    assert rows["T1"]["quantity"] is None and rows["T1"]["price_per_unit"] is None
    assert rows["T2"]["transaction_date"] is None and rows["T2"]["quantity"] == 2
    counts = {r["column_name"]: r["violations"] for r in type_violations(read_csv_strings(spark, str(path)), spec("purchases")).collect()}
    assert counts["quantity"] == 1 and counts["price_per_unit"] == 1 and counts["transaction_date"] == 1


def test_nightly_metrics_join_reads_co_located_buckets(spark, small_dir, tmp_path):
    from shoplens.operators.customers import customer_metrics
    from shoplens.plans.metrics import compute_customer_metrics

    ingestion.run_nightly_transform(spark, small_dir, output_dir=str(tmp_path), buckets=8)
    written = spark.read.parquet(str(tmp_path / "customer_metrics"))
    assert _rows(written) == _rows(compute_customer_metrics(spark, small_dir))
    purchases = spark.table("shoplens_nightly.purchases")
    returns = spark.table("shoplens_nightly.product_returns")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = customer_metrics(load_table(spark, small_dir, "customers"), purchases, returns)
        text = plan._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert "SortMergeJoin [transaction_id" in text
    assert "hashpartitioning(transaction_id" not in text


def test_ingestion_report_counts_rows_and_warns_on_repeated_keys(spark, odd_dir, caplog):
    import logging

    from shoplens.sources.ingest import ingestion_report

    customers = load_table(spark, odd_dir, "customers")
    with caplog.at_level(logging.WARNING, logger="shoplens.sources.ingest"):
        report = ingestion_report(customers, "customers")
    repeated = customers.groupBy("customer_id").count().where("count > 1 AND customer_id IS NOT NULL")
    assert report["rows"] == customers.count() and report["columns"] == 9
    assert report["repeated_keys"] == repeated.count() > 0
    assert any("occur on more than one row" in m for m in caplog.messages)


def test_a_failed_database_load_is_an_error(spark, small_dir):
    """No database: the URL names no known kind."""
    from shoplens.sources.database import DatabaseLoadError, DatabaseTarget

    with pytest.raises(DatabaseLoadError):
        ingestion.run_database_load(spark, small_dir, DatabaseTarget("jdbc:none://nowhere/db", {}))


def test_absent_columns_take_their_declared_defaults(spark, small_dir):
    for name, table in TABLES.items():
        raw = spark.read.parquet(f"{small_dir}/{name}.parquet")
        for column in table.defaults:
            found = ingest(raw.drop(column), name, with_defaults=True)
            assert found.select(column).distinct().count() == 1 and found.columns == table.column_names
    assert any(table.defaults for table in TABLES.values())


def test_csv_files_stay_small_enough_for_one_task(spark, tmp_path):
    from shoplens.sources.csv_io import write_csv

    write_csv(spark.range(100).coalesce(1), str(tmp_path / "numbers"), rows_per_file=30)
    assert len(list((tmp_path / "numbers").glob("part-*.csv"))) == 4
