"""Jobs that apply the operators to whole tables of a source folder."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import archives, bpe, chat, context_tree, decontamination, exact_dedup, jaccard, language_id, line_dedup, phrases, simhash, url_filter, whitening
from shoplens.llm.tables import read_table
from shoplens.session import checkpoint_root

#: Which sites and sections a crawl keeps: verdict, host, beginning of the path.
URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def _fold(folds: int) -> Column:
    """The fold of a document, fixed by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def run_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies it belongs to."""
    return simhash.near_duplicates(read_table(spark, source_dir, "documents"))


def run_decontamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document is text of the benchmark."""
    docs, benchmark = (read_table(spark, source_dir, t) for t in ("documents", "benchmark"))
    return decontamination.contamination(decontamination.find_passages(docs, benchmark))


def run_exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents have the same text, and which of them stays."""
    found = exact_dedup.deduplicate(spark, f"{source_dir.rstrip('/')}/documents.parquet")
    return found.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def run_text_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability of every document under models learned from four fifths of them."""
    return context_tree.score_texts(read_table(spark, source_dir, "documents"), held_out=_fold(5) == 1)


def run_url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether the crawl keeps each page, by its URL."""
    pages = read_table(spark, source_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, URL_RULES).drop("url")


def run_page_archives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages as WARC records in ZIP files, and list the records read back from them."""
    path = f"{checkpoint_root(spark)}/page-archives/{uuid.uuid4()}"
    archives.write_archives(read_table(spark, source_dir, "pages"), path)
    return archives.read_archives(spark, path).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"), "target_uri",
    )


def run_line_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents without the passages that other documents have before them."""
    return line_dedup.remove_repeated_passages(read_table(spark, source_dir, "documents")).select("doc_id", "text", "removed_lines")


def run_language_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text", "lang", (_fold(4) == 2).alias("held_out"))
    model = language_id.learn_languages(docs.where("NOT held_out"))
    return language_id.identify_languages(docs.drop("lang"), model).drop("text")


def run_token_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count of every document, and digests of its tokens and of the text decoded from them."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", bpe.encode("text").alias("tokens"))
    return docs.select(
        "doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"), F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2(bpe.decode("tokens"), 256).alias("decoded_sha256"),
    )


def run_chat_perspectives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every conversation written out once from the view of each participant."""
    return chat.rotate_perspectives(read_table(spark, source_dir, "conversations"))


def run_similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return jaccard.similar_sets(read_table(spark, source_dir, "documents"))


def run_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return phrases.collocations(read_table(spark, source_dir, "documents"))


def run_whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first 32 whitened components of every usable embedding, one per row, in steps of 1/64 of the entries.

    ``deviation`` is the exact squared distance from the mean times n squared;
    it is null where it exceeds a long.
    """
    vectors = read_table(spark, source_dir, "embeddings").select("vec_id", "embedding").where(whitening.is_finite(F.col("embedding")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64) + 1_000_000)
    found = whitening.whiten(vectors.select("vec_id", steps.alias("embedding")))
    squares = "aggregate(deviations, CAST(0 AS DECIMAL(38,0)), (a, d) -> CAST(a + CAST(d AS DECIMAL(19,0)) * CAST(d AS DECIMAL(19,0)) AS DECIMAL(38,0)))"
    return found.select(
        "vec_id", "n", F.expr(f"try_cast({squares} AS BIGINT)").alias("deviation"), "identity_error",
        F.posexplode(F.arrays_zip("whitened", "explained")).alias("pos", "value"),
    ).select("vec_id", (F.col("pos") + 1).alias("component"), "n", "deviation", "value.whitened", "value.explained", "identity_error")
