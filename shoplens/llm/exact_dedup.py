"""Exact duplicates, tracked by a stream whose state never expires.

A streaming aggregation keeps, per digest of the text, how often it was seen,
the largest id that carries it and where that row lies. The state lives in
RocksDB on the executors' disks and in the checkpoint folder, so it may
outgrow memory, survives restarts, and later files only add to it. Texts that
share a digest are compared byte by byte before they count as equal.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.tables import kept
from shoplens.session import checkpoint_root

#: The state is kept on disk, logs changes instead of whole files, and shares one bounded cache per executor.
#: Its many small stores do not reserve disk space ahead.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

#: Up to so many repeated digests (of 32 bytes) are sent to every task, so that only texts with copies are compared.
#: Beyond that all texts are, which gives the same result.
MOST_SENT = 1_000_000


def sha256(text: Column) -> Column:
    """The SHA-256 digest of a text's UTF-8 bytes, as 32 bytes."""
    return F.unhex(F.sha2(text, 256))


def _content(text_col: str) -> Column:
    return F.coalesce(F.col(text_col), F.lit(""))


def track_contents(
    spark: SparkSession, path: str, state_dir: str, id_col: str = "doc_id", text_col: str = "text",
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Bring the state in ``state_dir`` up to date with the Parquet files under ``path`` and return it.

    Only files that the state has not seen yet are read. Returns one row per
    digest: ``digest``, ``keep_id`` (its largest id), ``keep_file`` and
    ``keep_row`` (where that row lies) and ``group_size``.
    """
    own = spark.newSession()
    for key, value in STATE_SETTINGS.items():
        own.conf.set(key, value)
    own.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    parent, _, name = path.rstrip("/").rpartition("/")
    stream = own.readStream.schema(spark.read.parquet(path).schema).parquet(f"{parent}/[{name[0]}]{name[1:]}")
    where = F.struct(F.col(id_col), F.col("_metadata.file_path"), F.col("_metadata.row_index"))
    contents = (
        stream.select(digest(_content(text_col)).alias("digest"), where.alias("place"))
        .groupBy("digest").agg(F.max("place"), F.count("*"))
    )
    query = (
        contents.writeStream.format("noop").outputMode("update").trigger(availableNow=True)
        .option("checkpointLocation", state_dir).start()
    )
    query.awaitTermination()
    state = spark.read.format("statestore").load(state_dir)
    return state.select(
        F.col("key.digest").alias("digest"), F.col(f"value.max.{id_col}").alias("keep_id"),
        F.col("value.max.file_path").alias("keep_file"), F.col("value.max.row_index").alias("keep_row"),
        F.col("value.count").alias("group_size"),
    )


def deduplicate(
    spark: SparkSession, path: str, state_dir: str | None = None, id_col: str = "doc_id", text_col: str = "text",
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Find which documents under ``path`` have equal texts.

    Returns one row per document: ``id_col``, ``keep_id`` (the largest id with
    this text), ``group_size``, ``kept`` (whether this row is the one to keep)
    and ``digest``. A null text counts as an empty one. Rows that share an id
    and a text are all marked kept; null ids are kept only where a text has no
    other id. Texts with equal digests but different bytes stay apart. An
    empty table gives an empty result.
    """
    state_dir = state_dir or f"{checkpoint_root(spark)}/content-state/{uuid.uuid4()}"
    state = kept(track_contents(spark, path, state_dir, id_col, text_col, digest).select("digest", "keep_id", "group_size"))
    text = _content(text_col)
    rows = spark.read.parquet(path).select(F.col(id_col).alias("id"), digest(text).alias("digest"), text.alias("text"))

    repeated = state.where("group_size > 1").select("digest")
    few = repeated.count() <= MOST_SENT
    hits = rows.join(F.broadcast(repeated), "digest", "left_semi") if few else rows
    texts = hits.groupBy("digest", "text").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    clashes = kept(texts.groupBy("digest").count().where("count > 1").select("digest"))
    found = rows.select("id", "digest").join(state, "digest")
    if not clashes.isEmpty():
        apart = rows.join(clashes, "digest", "left_semi").join(texts, ["digest", "text"]).drop("text")
        found = found.join(clashes, "digest", "left_anti").unionByName(apart)
    return found.select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"
    )
