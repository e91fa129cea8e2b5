import hashlib
import os
import re

import pytest
from pyspark.sql import functions as F

from shoplens.llm import decontamination as deco


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items, size=13):
    """Hits by sliding every window over every document."""
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - size + 1) if w else 0):
            windows.setdefault(tuple(w[i : i + size]), set()).add(item)
    lengths = {len(w) for w in windows}
    out = {}
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for n in lengths:
            for i in range(len(w) - n + 1):
                if tuple(w[i : i + n]) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[tuple(w[i : i + n])]
        names = sorted(map(str, found))
        digest = hashlib.sha256(",".join(names).encode()).hexdigest()
        out[doc] = (len(w), len(hit), len(names), digest, bool(hit) and 20 * len(hit) >= len(w))
    return out


def ours(found):
    return {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in deco.contamination(found).collect()}


@pytest.mark.parametrize("folder,block_bytes", [("sf0.01", 1 << 20), ("odd", 1 << 20), ("sf0.01", 3000)])
def test_documents_match_brute_force(spark, folder, block_bytes):
    docs, bench = (spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], folder, f"{t}.parquet")) for t in ("documents", "benchmark"))
    expected = plain([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in bench.collect()])
    assert any(x[4] for x in expected.values())
    assert ours(deco.find_passages(docs, bench, block_bytes=block_bytes)) == expected


def test_short_items_overlaps_and_ties(spark):
    """Made-up items shorter than a window, with the same text twice, without words and without an id."""
    items = [(1, "red fox"), (2, "red fox"), (3, "..."), (4, None), (None, "blue owl"), (5, "a a a"), (6, "b " * 15)]
    docs = [(1, "The RED-fox, red fox! blue owl"), (2, "a a a a red"), (3, "fox red"), (4, None), (5, "b " * 40), (6, "fox"), (7, "red " * 9 + "fox")]
    bench, frame = spark.createDataFrame(items, "item_id long, text string"), spark.createDataFrame(docs, "doc_id long, text string")
    found = ours(deco.find_passages(frame, bench))
    expected = plain(docs, [i for i in items if i[0]])
    expected[1] = (7, 6, *expected[1][2:])  # the item without an id is not named, but hits
    assert found == expected


def test_near_matches_and_empty_tables(spark):
    item = " ".join(f"w{i}" for i in range(13))
    docs = [(1, item), (2, item.replace("w5", "w5 so")), (3, " ".join(reversed(item.split()))), (4, item.replace("w5", "no"))]
    frame, bench = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([("q", item)], "item_id string, text string")
    rows = {r.doc_id: r for r in deco.find_passages(frame, bench, slop=2).collect()}
    assert [rows[i]["items"] for i in (1, 2, 3, 4)] == [["q"], [], [], []]
    assert [rows[i]["near_items"] for i in (1, 2, 3, 4)] == [[], ["q"], [], []]
    assert deco.contamination(deco.find_passages(frame, bench.limit(0))).where("n_hit = 0 and not contaminated").count() == 4
    assert deco.find_passages(frame.limit(0), bench).count() == 0
    assert rows[1]["spans"][0] == (0, 13) and deco.find_passages(frame.withColumn("text_hash", F.lit(1)), bench).count() == 4


def test_a_stored_index_serves_many_benchmarks_without_the_texts(spark, tmp_path):
    """Made-up texts with null and repeated ids; phrases must not match across two texts."""
    docs = [(1, "a b c"), (1, "d a b"), (None, "c d"), (2, None), (3, ""), (4, "b c d é")]
    path = str(tmp_path / "index")
    deco.index_texts(spark.createDataFrame(docs, "doc_id long, text string").coalesce(1), path=path)
    index = spark.read.parquet(path)
    assert "text" not in index.columns and index.count() == 1
    for phrase, expected in {"a b": [(1, 2), (1, 2)], "c d": [(None, 2), (4, 2)], "c d a": [], "D é": [(4, 2)], "b a": []}.items():
        found = deco.contamination(deco.search_index(index, spark.createDataFrame([("q", phrase)], "item_id string, text string"), slop=0))
        assert found.count() == len(docs)
        assert sorted(((r.doc_id, r.n_hit) for r in found.where("n_hit > 0").collect()), key=str) == sorted(expected, key=str)
