import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shoplens.llm import context_tree as ct


def plain_weights(train, depth):
    """The context tree by its definition: estimates and mixtures in plain recursion."""
    counts = {}
    for text in train:
        data = b"\xff" * depth + text + b"\xff"
        for i in range(depth, len(data)):
            for k in range(8):
                bits, bit = (1 << k) | (data[i] >> (8 - k)), data[i] >> (7 - k) & 1
                for d in range(depth + 1):
                    counts.setdefault((data[i - d : i], bits), [0, 0])[bit] += 1
    estimate = lambda a, b: math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)
    weighted, longer = {}, Counter()
    for (context, bits), n in sorted(counts.items(), key=lambda x: -len(x[0][0])):
        own = estimate(*n)
        weighted[context, bits] = own if len(context) == depth else np.logaddexp(own, longer[context, bits]) - math.log(2)
        if context:
            longer[context[1:], bits] += weighted[context, bits]

    def chance(context, bits, d):
        """Probability of a 1, from depth d downwards; None if the context is unknown."""
        key = context[depth - d :], bits
        if key not in counts:
            return None
        zeros, ones = counts[key]
        own = (ones + 0.5) / (zeros + ones + 1)
        deeper = chance(context, bits, d + 1) if d < depth else None
        if deeper is None:
            return own
        stop = math.exp(estimate(zeros, ones) - weighted[key] - math.log(2))
        return stop * own + (1 - stop) * deeper

    def score(text):
        data, total = b"\xff" * depth + text + b"\xff", 0.0
        for i in range(depth, len(data)):
            for k in range(8):
                one = chance(data[i - depth : i], (1 << k) | (data[i] >> (8 - k)), 0) or 0.5
                total += math.log10(one if data[i] >> (7 - k) & 1 else 1 - one)
        return total

    return score


@pytest.mark.parametrize("resolution", [1 << 20, 1])
def test_scores_match_the_definition(spark, resolution):
    """With a low resolution most grams are joined instead of sent."""
    texts = ["abracadabra", "abra abra", "cadabra é", "", None, "zzz\n字", "a" * 50]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in ct.score_texts(docs, F.col("doc_id") >= 4, depth=3, resolution=resolution).collect()}
    score = plain_weights([(t or "").encode() for t in texts[:4]], 3)
    for i, text in enumerate(texts):
        assert found[i].score == pytest.approx(score((text or "").encode()), rel=1e-6)


@pytest.mark.parametrize("resolution", [1 << 20, 64])
def test_word_model_matches_brute_force(spark, resolution):
    """With a low resolution most words are joined instead of sent."""
    path = os.path.join(os.environ["TEST_DATA_DIR"], "odd", "documents.parquet")
    docs = spark.read.parquet(path)
    found = {r.doc_id: r for r in ct.score_texts(docs, F.col("doc_id") % 5 == 1, resolution=resolution).collect()}
    tokens = {r.doc_id: [*(r.text or "").encode().lower().split(), b""] for r in docs.collect()}
    counts = Counter(t for i, ts in tokens.items() if i % 5 != 1 for t in ts)
    n, v = sum(counts.values()), len(counts)
    assert len(found) == len(tokens)
    for i, ts in tokens.items():
        base = sum(math.log10((counts[t] + 0.5) / (n + 0.5 * (v + 1))) for t in ts)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(ts), sum(t in counts for t in ts), n)
        assert found[i].base_score == pytest.approx(base, rel=1e-9)


def test_next_byte_chances_add_up_to_one(spark):
    grams = ct._grams([b"some training text, some more text"], 3)[0]
    keys, n = np.unique(grams, return_counts=True)
    frame = spark.createDataFrame([(int(k), int(c)) for k, c in zip(keys, n)], "gram long, n long")
    nodes = ct.context_nodes(frame, 3).toPandas()
    tree = ct.ContextTree({c: nodes[c].to_numpy() for c in nodes}, 3)
    for context in (b"som", b"xyz", b"ext"):
        following = np.uint64(int.from_bytes(context, "big") << 8) + np.arange(256, dtype=np.uint64)
        assert (10 ** tree.log10(following)).sum() == pytest.approx(1)


def test_held_out_texts_beat_uniform_bytes_and_empty_tables(spark, odd_docs, sf_dir):
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    bits = ct.score_texts(docs, F.col("doc_id") % 5 == 1).where("held_out").agg(F.avg("bits_per_byte")).first()[0]
    assert bits < 3
    assert ct.score_texts(odd_docs.limit(0), F.lit(False)).count() == 0
    assert ct.score_texts(odd_docs, F.lit(True)).where("n_known = 0 and base_score = 0").count() == odd_docs.count()


def test_words_end_at_ascii_white_space_only():
    texts = [" \ta  B\x0b\x0cc\r\n ", None, "", "x\x1cy\x85z Äé\xa0ü \x00 ", "\n", "last"]
    words, begins = ct._words(pa.array(texts, pa.string()))
    found = [[w.encode() for w in words.to_pylist()[a:b]] for a, b in zip(begins, begins[1:])]
    assert found == [(t or "").encode().lower().split() for t in texts]
