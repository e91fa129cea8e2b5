import itertools
import os

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from shoplens.llm import simhash
from shoplens.llm.components import connected_components


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, max_bits):
    """Smallest id reachable from each id, by comparing all pairs."""
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for (i, a), (j, b) in itertools.combinations(sorted(prints.items()), 2):
        if (a ^ b).bit_count() <= max_bits:
            x, y = sorted((find(i), find(j)))
            root[y] = x
    return {i: find(i) for i in prints}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_documents_match_brute_force(spark, folder):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], folder, "documents.parquet"))
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {r.doc_id: plain_fingerprint(r.text) for r in docs.collect()}
    assert {i: int(r.fingerprint, 16) for i, r in found.items()} == prints
    assert {i: r.component_id for i, r in found.items()} == plain_components(prints, 3)


@pytest.mark.parametrize("max_bits,block_size", [(3, 16), (3, 1 << 16), (0, 8), (1, 8), (5, 32)])
def test_links_connect_what_all_pairs_connect(spark, max_bits, block_size):
    """Random fingerprints with dense clusters, cut into tiny subtrees and parts."""
    random = np.random.default_rng(max_bits)
    prints = {int(x) for x in random.integers(0, 1 << 63, 150, np.uint64)}
    for centre in list(prints)[:3]:
        prints |= {centre ^ int(sum(1 << int(b) for b in random.choice(64, random.integers(1, 9), replace=False))) for _ in range(120)}
    frame = spark.createDataFrame([(int(np.uint64(p).astype(np.int64)),) for p in prints], "print long")
    roots = {r.node: r.root for r in connected_components(simhash.linked_fingerprints(frame, max_bits, block_size)).collect()}
    signed = {p: int(np.uint64(p).astype(np.int64)) for p in prints}
    expected = plain_components({p: p for p in prints}, max_bits)
    groups = lambda of: {frozenset(g) for g in of.values()}
    ours, plain = {}, {}
    for p in prints:
        ours.setdefault(roots.get(signed[p], signed[p]), set()).add(p)
        plain.setdefault(expected[p], set()).add(p)
    assert groups(ours) == groups(plain)


def test_odd_rows(spark, odd_docs):
    found = simhash.near_duplicates(odd_docs.union(odd_docs.where("doc_id = 13")))
    assert found.count() == odd_docs.count() + 1
    by_id = {r.doc_id: r for r in found.collect()}
    assert by_id[10].fingerprint == "0" * 16 and {by_id[i].component_id for i in (10, 11, 12)} == {10}
    assert by_id[18].component_id == by_id[17].component_id == by_id[20].component_id == 17
    assert simhash.near_duplicates(odd_docs.limit(0)).count() == 0


def test_components_of_long_paths(spark):
    links = [(i, i + 1) for i in range(100)] + [(200, 300), (300, 250), (7, 7), (None, 3)]
    roots = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert roots == {**{i: 0 for i in range(101)}, 200: 200, 250: 200, 300: 200}
