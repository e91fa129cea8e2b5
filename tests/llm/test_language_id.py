import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm import language_id as lid


def test_held_out_accuracy(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "documents.parquet"))
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = lid.identify_languages(docs.where(held), lid.learn_languages(docs.where(~held))).where("lang_pred != 'und'")
    right = F.avg((F.col("lang_pred") == F.col("lang")).cast("double"))
    everything, certain = found.agg(right).first()[0], found.where("NOT ambiguous").agg(right).first()[0]
    assert everything > 0.97 and certain >= everything


def test_odd_rows(spark, odd_docs):
    model = lid.learn_languages(odd_docs)
    found = {r.doc_id: r for r in lid.identify_languages(odd_docs.withColumn("score", F.lit("x")), model).collect()}
    assert len(found) == odd_docs.count()
    assert {i: (r.lang_pred, r.score, r.ambiguous) for i, r in found.items() if i in (10, 11, 12)} == {i: ("und", 0.0, False) for i in (10, 11, 12)}
    assert found[13].lang_pred == "en"
    signs = spark.createDataFrame([("½ ² 12 _",), ("½ ª",), ("٣ 字",)], "text string")
    assert [r.lang_pred for r in lid.identify_languages(signs, model).collect()] == ["und", "en", "en"]
    none = lid.learn_languages(odd_docs.limit(0))
    assert lid.identify_languages(odd_docs, none).where("lang_pred = 'und'").count() == odd_docs.count()
    with pytest.raises(ValueError):
        lid.learn_languages(odd_docs, max_languages=0)


@pytest.mark.parametrize("n", [1, 2, 3, 4, 5, 6, 20])
def test_codewords_differ(n):
    codes = lid.codewords(n)
    assert len(codes) == n and len(np.unique(codes, axis=0)) == n
    assert (np.abs(codes.sum(axis=0)) < n).all()


def test_one_wrong_bit_does_no_harm():
    """Four made-up languages of one letter each; a classifier is turned round."""
    counts = {}
    for letter in "abcd":
        places, _ = lid._buckets([letter * 50])
        counts[letter] = np.bincount(places.ravel(), minlength=len(lid.ORDERS) << lid.BUCKET_BITS)
    model = lid.LanguageCodes(counts)
    model.weights[:, 0] *= -1
    best, score = model.predict(["a" * 30, "b" * 30, "c" * 30, "d" * 30])
    assert [model.languages[i] for i in best] == list("abcd") and ((0 <= score) & (score <= 1)).all()


@pytest.mark.parametrize("n", [3, 7])
def test_decoding_matches_one_codeword_after_the_other(n):
    """Made-up languages and texts; the loss of every codeword is added up bit by bit and gram by gram."""
    draw = np.random.default_rng(n)
    size = len(lid.ORDERS) << lid.BUCKET_BITS
    model = lid.LanguageCodes({f"l{i}": draw.integers(0, 50, size) for i in range(n)})
    texts = ["".join(draw.choice(list("abcdeé fgh"), draw.integers(1, 80))) for _ in range(30)]
    best, score = model.predict(texts)
    for text, found, certain in zip(texts, best, score):
        places = lid._buckets([text])[0]
        margins = [sum(float(model.weights[p, bit]) for p in places.ravel()) / places.shape[1] ** 0.5 for bit in range(model.codes.shape[1])]
        losses = [sum(np.log1p(np.exp(-m * c)) for m, c in zip(margins, code)) for code in model.codes]
        assert losses[found] == pytest.approx(min(losses), abs=1e-3)
        assert certain == pytest.approx(1 / sum(np.exp(min(losses) - x) for x in losses), abs=1e-3)
