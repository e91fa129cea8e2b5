import itertools
import os
import random

import numpy as np
import pytest

from shoplens.llm import jaccard


def plain_shingles(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    if 0 < len(words) < 3:
        return {" ".join(words)}
    return {" ".join(words[i : i + 3]) for i in range(len(words) - 2)}


def plain_components(sets, percent=90):
    """Smallest id reachable from each id, by comparing all pairs."""
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for (i, a), (j, b) in itertools.combinations(sorted(sets.items()), 2):
        if a and b and 100 * min(len(a), len(b)) >= percent * max(len(a), len(b)) and 100 * len(a & b) >= percent * len(a | b):
            x, y = sorted((find(i), find(j)))
            root[y] = x
    return {i: find(i) for i in sets}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_documents_match_brute_force(spark, folder):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], folder, "documents.parquet"))
    found = {r.doc_id: r for r in jaccard.similar_sets(docs).collect()}
    sets = {r.doc_id: plain_shingles(r.text) for r in docs.collect()}
    assert {i: r.n_shingles for i, r in found.items()} == {i: len(s) for i, s in sets.items()}
    assert {i: r.component_id for i, r in found.items()} == plain_components(sets)


def made_up_families():
    """Texts made up for the test: families with up to a few words changed, around the wanted similarity."""
    draw = random.Random(7)
    texts = []
    for length in (9, 12, 25, 60, 200, 400):
        base = [f"w{draw.randrange(10**6)}" for _ in range(length)]
        for _ in range(40):
            copy = list(base)
            for _ in range(draw.randrange(0, 2 + length // 40)):
                copy[draw.randrange(len(copy))] = f"w{draw.randrange(10**6)}"
            texts.append(" ".join(copy[draw.randrange(2) :]))
    return texts


@pytest.mark.parametrize("part_shingles", [1 << 20, 2048])
def test_no_link_is_lost_whatever_the_parts(spark, part_shingles):
    texts = made_up_families()
    found = jaccard.similar_sets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), part_shingles=part_shingles)
    expected = plain_components({i: plain_shingles(t) for i, t in enumerate(texts)})
    assert 10 < len(set(expected.values())) < 200
    assert {r.doc_id: r.component_id for r in found.collect()} == expected


def test_similar_sets_share_a_group():
    draw = np.random.default_rng(1)
    for size in [*range(2, 60), 200, 999]:
        for _ in range(20):
            a = np.unique(draw.integers(0, 1 << 63, size, np.uint64))
            change = draw.integers(0, size // 9 + 1)
            out, new = draw.integers(0, change + 1), draw.integers(0, 1 << 63, change, np.uint64)
            b = np.unique(np.concatenate([a[out:], new[: change - out]]))
            shared = len(np.intersect1d(a, b))
            if 100 * shared >= 90 * (len(a) + len(b) - shared) and not np.array_equal(a, b):
                assert np.intersect1d(jaccard.shared_keys(a, 90), jaccard.shared_keys(b, 90)).size


def test_odd_rows(spark, odd_docs):
    found = jaccard.similar_sets(odd_docs.union(odd_docs.where("doc_id = 17")))
    assert found.count() == odd_docs.count() + 1
    by_id = {r.doc_id: r for r in found.collect()}
    assert [(by_id[i].n_shingles, by_id[i].component_id) for i in (10, 11, 12, 13)] == [(0, 10), (0, 11), (0, 12), (1, 13)]
    assert {by_id[i].component_id for i in (17, 18, 20)} == {17}
    assert jaccard.similar_sets(odd_docs.limit(0)).count() == 0
    # Made up: rows without an id, and two different texts under one id.
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(None, text), (None, text + " x"), (5, text + " y"), (5, "another text with few words"), (None, "alone in the table")]
    found = jaccard.similar_sets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.n_shingles, r.component_id or -1) for r in found) == [(2, -1), (3, 5), (48, 5), (49, 5), (49, 5)]
