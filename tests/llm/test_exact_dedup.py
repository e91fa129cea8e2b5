import os

import pytest
from pyspark.sql import functions as F

from shoplens.llm import exact_dedup
from shoplens.llm.exact_dedup import deduplicate, track_contents


def plain(docs):
    groups = {}
    for doc, text in docs:
        groups.setdefault(text or "", []).append(doc)
    return {d: (max(g), len(g), d == max(g)) for g in groups.values() for d in g}


def ours(found):
    return {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found.collect()}


@pytest.mark.parametrize("folder,most_sent", [("sf0.01", 1_000_000), ("odd", 1_000_000), ("odd", 0)])
def test_documents_match_brute_force(spark, folder, most_sent, monkeypatch):
    monkeypatch.setattr(exact_dedup, "MOST_SENT", most_sent)
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder, "documents.parquet")
    found = deduplicate(spark, path)
    assert ours(found) == plain([(r.doc_id, r.text) for r in spark.read.parquet(path).collect()])


def test_equal_digests_of_different_texts_stay_apart(spark, odd_docs, tmp_path):
    """A digest made weak for the test: only the length of the text."""
    path = str(tmp_path / "docs")
    odd_docs.write.parquet(path)
    found = deduplicate(spark, path, digest=lambda text: F.unhex(F.lpad(F.hex(F.length(text)), 8, "0")))
    assert ours(found) == plain([(r.doc_id, r.text) for r in odd_docs.collect()])


def test_state_goes_on_with_new_files(spark, tmp_path):
    path, state = str(tmp_path / "docs"), str(tmp_path / "state")
    spark.createDataFrame([(1, "a"), (2, "a"), (3, None)], "doc_id long, text string").write.parquet(path)
    first = track_contents(spark, path, state)
    assert {(r.keep_id, r.group_size) for r in first.collect()} == {(2, 2), (3, 1)}
    spark.createDataFrame([(9, "a"), (0, "")], "doc_id long, text string").write.mode("append").parquet(path)
    second = track_contents(spark, path, state).collect()
    assert {(r.keep_id, r.group_size) for r in second} == {(9, 3), (3, 2)}
    kept = next(r for r in second if r.keep_id == 9)
    rows = spark.read.parquet(kept.keep_file).withColumn("at", F.col("_metadata.row_index")).where(f"at = {kept.keep_row}").collect()
    assert [(r.doc_id, r.text) for r in rows] == [(9, "a")]


def test_empty_table(spark, odd_docs, tmp_path):
    path = str(tmp_path / "docs")
    odd_docs.limit(0).write.parquet(path)
    assert deduplicate(spark, path).count() == 0
