"""Streaming jobs: continuous ingestion and running aggregates over arriving files.

Every job reads a folder of arriving Parquet files with Spark's file stream
source, records its progress in a checkpoint under the session's shared
checkpoint folder, and runs until the files present have been processed
(``availableNow``). Running it again continues where it stopped; a stop at
any point loses nothing and writes nothing twice.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.channels import CHANNEL_PERFORMANCE_CTES, click_rate, conversion_rate, spend_totals
from shoplens.operators.customers import (
    ADDITIVE_MEASURES,
    analysis_time,
    combine_aggregates,
    customer_aggregates,
    finish_metrics,
)
from shoplens.session import checkpoint_root, table_path
from shoplens.sources.ingest import INGESTED_CTES, compose_sql, ingest, load_table
from shoplens.sources.schemas import spec
from shoplens.streaming import tables as versioned


def _stream_home(spark: SparkSession, job: str, source: str, output_dir: str | None) -> str:
    """Folder of one job's output and checkpoint, keyed by the stream source it reads."""
    key = hashlib.sha1(source.encode()).hexdigest()[:12]
    return table_path(spark, f"streams/{job}-{key}", output_dir)


def read_stream(spark: SparkSession, folder: str, table: str, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the raw rows of ``table`` from Parquet files arriving in ``folder``.

    Files are taken in arrival order; ``file_glob`` limits the file names. By
    default, files named after the table are read, and all files in folders
    named after it, as Spark writes a table.
    """
    path = folder if file_glob else f"{folder.rstrip('/')}/{table}*.parquet"
    options = {"pathGlobFilter": file_glob} if file_glob else {}
    sample = spark.read.options(**options).parquet(path)
    reader = spark.readStream.schema(sample.schema).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def ingest_stream(
    spark: SparkSession,
    folder: str,
    table: str,
    output_dir: str | None = None,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Ingest arriving files of ``table`` (blank strings to null, nothing removed) into a table.

    The file sink commits each micro-batch atomically together with the
    checkpoint, so a restart neither loses nor repeats rows.
    """
    home = _stream_home(spark, f"{table}_ingest", f"{folder}|{file_glob}", output_dir)
    stream = ingest(read_stream(spark, folder, table, file_glob, max_files_per_trigger), table)
    query = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", f"{home}/_checkpoint")
        .outputMode("append")
        .trigger(availableNow=True)
        .start(f"{home}/table")
    )
    query.awaitTermination()
    return spark.read.schema(spec(table).struct()).parquet(f"{home}/table")


def run_purchases_stream_ingest(spark: SparkSession, source_dir: str, **kwargs) -> DataFrame:
    """Ingest purchases continuously from arriving files."""
    return ingest_stream(spark, source_dir, "purchases", **kwargs)


def run_returns_stream_ingest(spark: SparkSession, source_dir: str, **kwargs) -> DataFrame:
    """Ingest product returns continuously from arriving files."""
    return ingest_stream(spark, source_dir, "product_returns", **kwargs)


def _upsert_batches(spark: SparkSession, table: str, key: list[str]):
    """foreachBatch writer: replace the changed keys in the versioned table."""

    def write(batch: DataFrame, batch_id: int) -> None:
        prior = versioned.previous(spark, table, batch_id)
        merged = batch if prior is None else prior.join(batch.select(*key), key, "left_anti").unionByName(batch)
        versioned.commit(spark, merged, table, batch_id)

    return write


def _run_upserts(stream: DataFrame, home: str, key: list[str]) -> None:
    spark = stream.sparkSession
    query = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{home}/_checkpoint")
        .foreachBatch(_upsert_batches(spark, f"{home}/table", key))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def refund_trend_stream(
    spark: SparkSession, folder: str, output_dir: str | None = None, file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running returns and refunds per calendar month of return date; late rows update their month."""
    home = _stream_home(spark, "refund_trend", f"{folder}|{file_glob}", output_dir)
    returns = ingest(read_stream(spark, folder, "product_returns", file_glob, max_files_per_trigger), "product_returns")
    monthly = (
        returns.where(F.col("return_date").isNotNull())
        .groupBy(F.last_day(F.col("return_date").cast("date")).alias("month_end"))
        .agg(
            F.count(F.lit(1)).alias("returns"),
            F.coalesce(F.sum("refund_amount"), F.lit(0)).cast("decimal(20,2)").alias("refund_amount"),
        )
    )
    _run_upserts(monthly, home, ["month_end"])
    out = versioned.latest(spark, f"{home}/table")
    if out is None:
        return spark.createDataFrame([], "month_end date, returns bigint, refund_amount decimal(20,2)")
    return out.select("month_end", "returns", "refund_amount")


def channel_spend_stream(
    spark: SparkSession, folder: str, output_dir: str | None = None, file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running spend and platform counters per channel, with click and conversion rates."""
    home = _stream_home(spark, "channel_spend", f"{folder}|{file_glob}", output_dir)
    spend = ingest(read_stream(spark, folder, "marketing_spend", file_glob, max_files_per_trigger), "marketing_spend")
    _run_upserts(spend_totals(spend), home, ["channel"])
    out = versioned.latest(spark, f"{home}/table")
    schema = (
        "channel string, total_spend decimal(20,2), total_impressions bigint, total_clicks bigint, "
        "total_conversions bigint, ctr_percent double, conversion_rate_percent double"
    )
    if out is None:
        return spark.createDataFrame([], schema)
    return out.select(
        "channel",
        "total_spend",
        "total_impressions",
        "total_clicks",
        "total_conversions",
        click_rate(F.col("total_clicks"), F.col("total_impressions")).alias("ctr_percent"),
        conversion_rate(F.col("total_conversions"), F.col("total_clicks")).alias("conversion_rate_percent"),
    )


def run_refund_trend_stream(spark: SparkSession, source_dir: str, **kwargs) -> DataFrame:
    """Monthly refunds from the returns stream."""
    return refund_trend_stream(spark, source_dir, **kwargs)


def run_channel_spend_stream(spark: SparkSession, source_dir: str, **kwargs) -> DataFrame:
    """Per-channel spend and rates from the marketing spend stream."""
    return channel_spend_stream(spark, source_dir, **kwargs)


def _bucket(col: str, buckets: int):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def _bucket_ids(df: DataFrame, col: str) -> list[int]:
    """Distinct bucket ids of a batch; at most the number of buckets."""
    return [r[0] for r in df.select(col).distinct().collect()]


def customer_metrics_stream(
    spark: SparkSession,
    folder: str,
    customers: DataFrame,
    output_dir: str | None = None,
    purchases_glob: str | None = None,
    returns_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    buckets: int = 64,
) -> DataFrame:
    """Keep customer metrics current while purchases and returns arrive, late and repeated rows included.

    Each micro-batch lands its rows (one folder per batch id, so a replay
    rewrites the same folder), partitioned by a hash bucket of the transaction.
    It then takes only the transactions it touches, aggregates them with and
    without its own rows, and adds the difference to the aggregate state. A
    batch thus costs what it touches, however long the history of a customer.
    ``buckets`` should grow with the rows expected, as whole buckets are read.
    """
    home = _stream_home(spark, "customer_metrics", f"{folder}|{purchases_glob}|{returns_glob}", output_dir)
    landed_p, landed_r = f"{home}/landed_purchases", f"{home}/landed_returns"
    state, table = f"{home}/aggregates", f"{home}/table"
    purchases = ingest(read_stream(spark, folder, "purchases", purchases_glob, max_files_per_trigger), "purchases")
    returns = ingest(
        read_stream(spark, folder, "product_returns", returns_glob, max_files_per_trigger), "product_returns"
    )
    both = purchases.withColumn("_kind", F.lit("p")).unionByName(
        returns.withColumn("_kind", F.lit("r")), allowMissingColumns=True
    )
    p_cols, r_cols = spec("purchases").column_names, spec("product_returns").column_names
    layouts = {landed_p: spec("purchases").ddl(), landed_r: spec("product_returns").ddl()}

    def land(df: DataFrame, path: str, batch_id: int) -> DataFrame:
        """Write a batch's rows and return their transactions and buckets."""
        bucketed = df.withColumn("_bucket", _bucket("transaction_id", buckets)).repartition("_bucket")
        bucketed.write.mode("overwrite").partitionBy("_bucket").parquet(f"{path}/batch={batch_id}")
        written = spark.read.schema(f"{layouts[path]}, _bucket int").parquet(f"{path}/batch={batch_id}")
        return written.select("transaction_id", "_bucket")

    def write(batch: DataFrame, batch_id: int) -> None:
        new_p = land(batch.where(F.col("_kind") == "p").select(*p_cols), landed_p, batch_id)
        new_r = land(batch.where(F.col("_kind") == "r").select(*r_cols), landed_r, batch_id)
        touched = new_p.unionByName(new_r).distinct().checkpoint(eager=True)
        in_buckets = F.col("_bucket").isin(_bucket_ids(touched, "_bucket"))

        def aggregates(last_batch: int) -> DataFrame:
            """Measures of the touched transactions, from the batches up to ``last_batch``."""
            rows = [
                spark.read.schema(f"{layouts[path]}, batch int, _bucket int").parquet(path)
                .where(in_buckets & (F.col("batch") <= last_batch))
                .join(touched.select("transaction_id"), "transaction_id", "left_semi").select(*columns)
                for path, columns in ((landed_p, p_cols), (landed_r, r_cols))
            ]
            return customer_aggregates(*rows)

        past = aggregates(batch_id - 1)
        taken_back = past.select(
            *[(-F.col(c)).alias(c) if c in ADDITIVE_MEASURES else F.col(c) for c in past.columns]
        )
        prior = versioned.previous(spark, state, batch_id)
        known = [prior] if prior is not None else []
        merged = combine_aggregates(*known, aggregates(batch_id), taken_back)
        versioned.commit(spark, merged, state, batch_id)
        current = spark.read.parquet(f"{state}/v={batch_id}")
        versioned.commit(spark, finish_metrics(customers, current, analysis_time(current)), table, batch_id)

    checkpoint_root(spark)
    query = (
        both.writeStream.option("checkpointLocation", f"{home}/_checkpoint")
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    out = versioned.latest(spark, table)
    if out is None:
        no_rows = customer_aggregates(_empty(spark, "purchases"), _empty(spark, "product_returns"))
        return finish_metrics(customers, no_rows, analysis_time(no_rows))
    return out


def _empty(spark: SparkSession, table: str) -> DataFrame:
    return spark.createDataFrame([], spec(table).struct())


def run_customer_metrics_stream(spark: SparkSession, source_dir: str, **kwargs) -> DataFrame:
    """Customer metrics kept current from the purchases and returns streams."""
    return customer_metrics_stream(spark, source_dir, load_table(spark, source_dir, "customers"), **kwargs)


# ---------------------------------------------------------------- DuckDB reference statements

REFUND_TREND_STREAM_SQL = compose_sql(
    INGESTED_CTES,
    """SELECT last_day(return_date::DATE) AS month_end, count(*) AS returns,
       CAST(coalesce(sum(refund_amount), 0) AS DECIMAL(20,2)) AS refund_amount
FROM product_returns_in WHERE return_date IS NOT NULL GROUP BY 1""",
)

CHANNEL_SPEND_STREAM_SQL = compose_sql(
    INGESTED_CTES + CHANNEL_PERFORMANCE_CTES[:1],
    """SELECT channel, CAST(total_spend AS DECIMAL(20,2)) AS total_spend, CAST(total_impressions AS BIGINT) AS total_impressions,
       CAST(total_clicks AS BIGINT) AS total_clicks, CAST(total_conversions AS BIGINT) AS total_conversions,
       CASE WHEN total_impressions <> 0 THEN round_even(total_clicks::DOUBLE / total_impressions * 100 * 10000, 0) / 10000
            ELSE 0.0 END AS ctr_percent,
       CASE WHEN total_clicks <> 0 THEN round_even(total_conversions::DOUBLE / total_clicks * 100 * 10000, 0) / 10000
            ELSE 0.0 END AS conversion_rate_percent
FROM cp_spend""",
)
