"""From raw documents to token ids: the steps a training corpus passes through.

Each stage takes what its predecessor kept. All but the last return the
columns of ``documents``; the last has the tokens in place of the text.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import bpe, decontamination, language_id, line_dedup, simhash
from shoplens.llm.tables import kept, read_table
from shoplens.session import checkpoint_root


#: Languages that the corpus is meant to have.
LANGUAGES = ("de", "en", "es", "fr")


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_key``, which tells all rows apart: the id, or a number of its own where ids are missing or repeat."""
    rows, ids = docs.agg(F.count("*"), F.count_distinct("doc_id")).first()
    if rows == ids:
        return docs.withColumn("_key", F.col("doc_id"))
    return kept(docs.withColumn("_key", F.monotonically_increasing_id()))


def keep_wanted_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of ``LANGUAGES``, whatever their label says; those without a text or a letter go.

    A text whose language is doubtful stays. Repeated rows are judged each; an empty table stays empty.
    """
    model = language_id.learn_languages(docs)
    found = language_id.identify_languages(docs.select(F.struct("*").alias("_doc"), "text"), model)
    wanted = F.col("lang_pred").isin(*LANGUAGES) | F.col("ambiguous")
    return found.where(wanted & (F.col("lang_pred") != language_id.UNKNOWN)).select("_doc.*")


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of several lines that another has before them, by id or by place in the table."""
    cleaned = line_dedup.remove_repeated_passages(_keyed(docs), id_col="_key").drop("removed_lines", "_key")
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies one row, that with the smallest id; rows without an id come last.

    Ids may be missing or repeat: rows are told apart by a key of their own.
    """
    rows = kept(docs.withColumn("_row", F.monotonically_increasing_id()))
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    found = simhash.near_duplicates(rows.select(place.alias("place"), "text"), id_col="place")
    first = found.where(F.col("place._row") == F.col("component_id._row")).select("place._row")
    return rows.join(first, "_row", "left_semi").select(*docs.columns)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text."""
    rows = _keyed(docs)
    passages = decontamination.find_passages(rows, read_table(spark, sf_dir, "benchmark"), id_col="_key")
    found = decontamination.contamination(passages, id_col="_key")
    return rows.join(found.where("contaminated"), "_key", "left_anti").select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document with its tokens (little-endian unsigned 32-bit integers) and their number."""
    encoded = docs.select(*[c for c in docs.columns if c not in ("text", "tokens", "n_tokens")], bpe.encode("text").alias("tokens"))
    return encoded.withColumn("n_tokens", (F.octet_length("tokens") / 4).cast("long"))


STAGES = [
    ("language ID", keep_wanted_languages),
    ("line dedup", remove_repeated_passages),
    ("SimHash near-dedup", keep_one_of_near_copies),
    ("benchmark decontamination", remove_contaminated),
    ("BPE encoding and decoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pass ``documents`` through all stages, each written to the shared folder and read again by the next."""
    folder = f"{checkpoint_root(spark)}/corpus/{uuid.uuid4()}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
