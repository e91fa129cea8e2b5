import datetime as dt

from pyspark.sql import functions as F

from shoplens.operators.star import STAR_SCHEMA_SQL
from shoplens.plans.dashboard import run_dashboard_fact, run_filtered_fact, run_segment_dashboard, run_star_schema
from shoplens.sources.ingest import load_table

from .sql_check import assert_matches_sql


def test_star_schema_counts_and_dimensions(spark, odd_dir, tmp_path):
    assert_matches_sql(run_star_schema(spark, odd_dir, str(tmp_path)), STAR_SCHEMA_SQL, odd_dir)
    people, figures = (spark.read.parquet(str(tmp_path / t)) for t in ("dim_customers", "dim_customer_metrics"))
    profiles = load_table(spark, odd_dir, "customers")
    assert people.drop("segment").exceptAll(profiles).isEmpty()
    both = people.join(figures, "customer_id")
    assert both.count() == people.count()
    assert both.where((F.col("segment") == "Inactive") != (F.col("frequency") == 0)).isEmpty()


def _sums(rows):
    return tuple(rows.agg(F.sum("transactions"), F.sum("returned_transactions"), F.sum("list_revenue"), F.sum("refunds"), F.sum("net_revenue")).first())


def _fact_sums(fact):
    paid = F.sum("total_amount") - F.sum("refund_amount")
    return tuple(fact.agg(F.count("*"), F.count_if("is_returned"), F.sum(F.col("quantity") * F.col("price_per_unit")), F.sum("refund_amount"), paid).first())


def test_segment_dashboard_adds_up_to_the_selected_fact(spark, odd_dir, tmp_path):
    fact = run_dashboard_fact(spark, odd_dir).where("acquisition_channel IS NOT NULL AND sales_channel IS NOT NULL").checkpoint()
    assert _sums(run_segment_dashboard(spark, odd_dir, str(tmp_path / "all"))) == _fact_sums(fact)
    start, end = fact.agg(F.min("return_date"), F.percentile_approx("return_date", 0.5)).first()
    channel = fact.where("is_returned").first()["sales_channel"]
    days = {"return_start": start.date(), "return_end": end.date(), "sales_channels": [channel]}
    some = fact.where((F.col("sales_channel") == channel) & (F.col("return_date") < F.lit(str(end.date() + dt.timedelta(1))).cast("timestamp_ntz")))
    assert some.count() > 0
    assert _sums(run_segment_dashboard(spark, odd_dir, str(tmp_path / "some"), **days)) == _fact_sums(some)
    dated = some.where("transaction_date IS NOT NULL AND customer_segment IS NOT NULL")
    assert run_filtered_fact(spark, odd_dir, **days).count() == dated.count()
