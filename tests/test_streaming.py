import os
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from shoplens.operators.channels import channel_performance
from shoplens.operators.customers import customer_metrics
from shoplens.sources.ingest import load_table
from shoplens.sources.schemas import spec
from shoplens.streaming import jobs


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _arrive(src_dir, table, target, pieces, start=0, stop=None):
    """Copy a table into ``target`` as several files, as if they arrived one by one."""
    data = pq.read_table(os.path.join(src_dir, f"{table}.parquet"))
    n = data.num_rows
    bounds = [round(i * n / pieces) for i in range(pieces + 1)]
    for i in range(start, stop if stop is not None else pieces):
        pq.write_table(data.slice(bounds[i], bounds[i + 1] - bounds[i]), os.path.join(target, f"{table}-{i:04d}.parquet"))


def test_purchases_ingest_stream_restarts_without_loss(spark, odd_dir, tmp_path):
    src = tmp_path / "arrivals"
    src.mkdir()
    out = str(tmp_path / "out")
    _arrive(odd_dir, "purchases", str(src), 6, 0, 3)
    first = jobs.ingest_stream(spark, str(src), "purchases", output_dir=out, max_files_per_trigger=1)
    assert first.count() > 0
    _arrive(odd_dir, "purchases", str(src), 6, 3, 6)
    final = jobs.ingest_stream(spark, str(src), "purchases", output_dir=out, max_files_per_trigger=2)
    again = jobs.ingest_stream(spark, str(src), "purchases", output_dir=out)
    expected = load_table(spark, odd_dir, "purchases")
    assert _rows(final) == _rows(expected)
    assert again.count() == expected.count()


def test_refund_and_spend_streams_match_batch(spark, odd_dir, tmp_path):
    src = tmp_path / "arrivals"
    src.mkdir()
    _arrive(odd_dir, "product_returns", str(src), 4)
    _arrive(odd_dir, "marketing_spend", str(src), 4)
    trend = jobs.refund_trend_stream(spark, str(src), output_dir=str(tmp_path / "o1"), max_files_per_trigger=1)
    returns = load_table(spark, odd_dir, "product_returns").where("return_date IS NOT NULL")
    batch = returns.groupBy(F.last_day(F.col("return_date").cast("date")).alias("month_end")).agg(
        F.count("*").alias("returns"), F.coalesce(F.sum("refund_amount"), F.lit(0)).cast("decimal(20,2)").alias("refund_amount")
    )
    assert _rows(trend) == _rows(batch)
    spend = jobs.channel_spend_stream(spark, str(src), output_dir=str(tmp_path / "o2"), max_files_per_trigger=1)
    perf = channel_performance(load_table(spark, odd_dir, "marketing_spend"), load_table(spark, odd_dir, "customers"))
    expected = {r["channel"]: r for r in perf.collect()}
    for r in spend.collect():
        e = expected[r["channel"]]
        for c in ("total_spend", "total_impressions", "total_clicks", "total_conversions", "ctr_percent", "conversion_rate_percent"):
            assert r[c] == e[c]


def test_customer_metrics_stream_equals_batch(spark, odd_dir, tmp_path):
    src = tmp_path / "arrivals"
    src.mkdir()
    out = str(tmp_path / "out")
    customers = load_table(spark, odd_dir, "customers")
    # Returns arrive first for part of the data, purchases later: late matches must still count.
    _arrive(odd_dir, "product_returns", str(src), 3, 0, 2)
    _arrive(odd_dir, "purchases", str(src), 3, 0, 1)
    jobs.customer_metrics_stream(spark, str(src), customers, output_dir=out, max_files_per_trigger=1)
    _arrive(odd_dir, "purchases", str(src), 3, 1, 3)
    _arrive(odd_dir, "product_returns", str(src), 3, 2, 3)
    final = jobs.customer_metrics_stream(spark, str(src), customers, output_dir=out, max_files_per_trigger=2)
    expected = customer_metrics(customers, load_table(spark, odd_dir, "purchases"), load_table(spark, odd_dir, "product_returns"))
    assert _rows(final.select(*expected.columns)) == _rows(expected)


def test_a_later_batch_adds_to_a_long_account(spark, tmp_path):
    """A made-up house account with a long history; the second batch holds one of its purchases and one return."""
    src, out = tmp_path / "arrivals", str(tmp_path / "out")
    src.mkdir()
    names = {t: spec(t).struct() for t in ("purchases", "product_returns")}

    def arrive(table, ids, number):
        day = F.lit("2024-05-01").cast("timestamp_ntz")
        known = {"transaction_id": F.format_string("T%05d", "id"), "return_id": F.format_string("R%05d", "id"), "customer_id": F.lit("HOUSE"),
                 "transaction_date": day, "return_date": day, "total_amount": F.lit(2), "refund_amount": F.lit(1), "quantity": F.lit(1)}
        rows = ids.select(*[known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in names[table]])
        rows.coalesce(1).write.parquet(str(tmp_path / f"{table}{number}"))
        part = next((tmp_path / f"{table}{number}").glob("part-*"))
        part.rename(src / f"{table}-{number}.parquet")

    customers = spark.createDataFrame([("HOUSE", *[None] * 8)], spec("customers").struct())
    arrive("purchases", spark.range(5000), 0)
    arrive("product_returns", spark.range(10), 0)
    jobs.customer_metrics_stream(spark, str(src), customers, output_dir=out)
    arrive("purchases", spark.range(5000, 5001), 1)
    arrive("product_returns", spark.range(4999, 5000), 1)
    row = jobs.customer_metrics_stream(spark, str(src), customers, output_dir=out, max_files_per_trigger=5).first()
    assert (row["frequency"], row["gross_monetary"], row["total_refunded"], row["returns_count"]) == (5001, 10002, 11, 11)


def _as_folder(spark, src_dir, tables, target):
    """Write tables as folders of part files, as Spark leaves them."""
    for table in tables:
        spark.read.parquet(f"{src_dir}/{table}.parquet").repartition(3).write.parquet(f"{target}/{table}.parquet")
    return str(target)


def test_channel_spend_stream_reads_a_folder_of_part_files(spark, small_dir, tmp_path):
    folder = _as_folder(spark, small_dir, ["marketing_spend"], tmp_path)
    assert _rows(jobs.run_channel_spend_stream(spark, folder)) == _rows(jobs.run_channel_spend_stream(spark, small_dir))


def test_customer_metrics_stream_reads_a_folder_of_part_files(spark, small_dir, tmp_path):
    folder = _as_folder(spark, small_dir, ["customers", "purchases", "product_returns"], tmp_path)
    assert _rows(jobs.run_customer_metrics_stream(spark, folder)) == _rows(jobs.run_customer_metrics_stream(spark, small_dir))


def test_refund_trend_stream_reads_a_folder_of_part_files(spark, small_dir, tmp_path):
    folder = _as_folder(spark, small_dir, ["product_returns"], tmp_path)
    assert _rows(jobs.run_refund_trend_stream(spark, folder)) == _rows(jobs.run_refund_trend_stream(spark, small_dir))


def test_purchases_stream_ingest_reads_a_folder_of_part_files(spark, small_dir, tmp_path):
    folder = _as_folder(spark, small_dir, ["purchases"], tmp_path)
    assert _rows(jobs.run_purchases_stream_ingest(spark, folder)) == _rows(jobs.run_purchases_stream_ingest(spark, small_dir))


def test_returns_stream_ingest_reads_a_folder_of_part_files(spark, small_dir, tmp_path):
    folder = _as_folder(spark, small_dir, ["product_returns"], tmp_path)
    assert _rows(jobs.run_returns_stream_ingest(spark, folder)) == _rows(jobs.run_returns_stream_ingest(spark, small_dir))
