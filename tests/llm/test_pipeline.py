import os

import corpus_pipeline


def test_each_stage_takes_effect(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    sizes = [docs.count()]
    kept = docs
    for name, stage in corpus_pipeline.STAGES:
        last = stage is corpus_pipeline.STAGES[-1][1]
        kept = stage(spark, kept, folder).checkpoint()
        assert last or kept.schema.simpleString() == docs.schema.simpleString(), name
        sizes.append(kept.count())
    known, cleaned, single, clean, encoded = sizes[1:]
    assert docs.count() > known == cleaned > single > clean == encoded > 0
    assert kept.where("n_tokens * 4 != octet_length(tokens)").count() == 0


def test_one_row_stays_of_near_copies_whatever_their_ids(spark):
    """Made-up texts, some without an id and some under the id of another."""
    texts = [" ".join(f"{word}{i}" for i in range(60)) for word in ("ash", "birch", "cedar", "elm", "fir")]
    ids = [(None, 0), (None, 1), (None, 1), (7, 2), (7, 2), (7, 3), (None, 4), (9, 4), (8, 4)]
    docs = spark.createDataFrame([(i, texts[t]) for i, t in ids], "doc_id long, text string")
    found = corpus_pipeline.keep_one_of_near_copies(spark, docs, "")
    assert found.columns == docs.columns
    assert sorted((texts.index(r.text), r.doc_id) for r in found.collect()) == [(0, None), (1, None), (2, 7), (3, 7), (4, 8)]


def test_no_unique_text_is_lost_whatever_the_ids(spark):
    """Made-up texts of two lines: one is a copy, one shares only its id with the copy, one has none."""
    texts = ["\n".join(" ".join(f"{word}{i}" for i in range(at, at + 40)) for at in (0, 40)) for word in ("ash", "birch", "cedar")]
    docs = spark.createDataFrame([(1, texts[0], 0), (5, texts[0], 0), (5, texts[1], 0), (None, texts[2], 0), (None, texts[2], 0)], "doc_id long, text string, n_chars int")
    found = corpus_pipeline.remove_repeated_passages(spark, docs, "")
    assert found.columns == docs.columns
    assert sorted((r.text, r.n_chars) for r in found.collect()) == sorted([("", 0), ("", 0), *((t, len(t)) for t in texts)])


def test_contaminated_rows_go_and_only_they(spark, tmp_path):
    """Made-up benchmark text under no id and under the id of a clean document."""
    passage, clean = " ".join(f"b{i}" for i in range(30)), " ".join(f"c{i}" for i in range(30))
    spark.createDataFrame([("q1", passage)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame([(None, passage), (None, clean), (3, passage), (3, clean)], "doc_id long, text string")
    found = corpus_pipeline.remove_contaminated(spark, docs, str(tmp_path))
    assert found.columns == docs.columns and sorted((r.doc_id or 0, r.text) for r in found.collect()) == [(0, clean), (3, clean)]


def test_unwanted_languages_go(spark, monkeypatch):
    """Two made-up languages of different letters, and a text without a letter."""
    rows = [(i, lang, word * 40) for i, (lang, word) in enumerate([("en", "abc "), ("xx", "uvw ")] * 5)] + [(98, "en", "12 ½"), (99, "xx", None)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    found = corpus_pipeline.keep_wanted_languages(spark, docs, "")
    assert found.columns == docs.columns and {r.lang for r in found.collect()} == {"en"} and found.count() == 5


def test_run_on_documents(spark, sf_dir):
    found = corpus_pipeline.run(spark, sf_dir)
    assert found.count() == found.select("doc_id").distinct().count() > 500
