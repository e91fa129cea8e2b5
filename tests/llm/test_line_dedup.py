import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm.line_dedup import _digests, line_chunks, remove_repeated_passages


def plain(docs, min_words):
    """Chunks as texts, compared directly."""
    chunks, first = {}, {}
    for doc, text in sorted(d for d in docs if d[1] is not None):
        lines = text.split("\n")
        words = [len(line.split()) for line in lines]
        for i in range(len(lines)):
            for step in (1, -1):
                j = i
                while 0 <= j < len(lines) and sum(words[min(i, j) : max(i, j) + 1]) < min_words:
                    j += step
                if 0 <= j < len(lines):
                    a, b = sorted((i, j))
                    chunks.setdefault(doc, set()).add((a, b, "\n".join(lines[a : b + 1])))
    for doc, found in chunks.items():
        for a, b, text in found:
            first[text] = min(first.get(text, (doc, a)), (doc, a))
    out = {}
    for doc, text in docs:
        gone = {i for a, b, t in chunks.get(doc, ()) if first[t] != (doc, a) for i in range(a, b + 1)}
        out[doc] = (None if text is None else "\n".join(l for i, l in enumerate(text.split("\n")) if i not in gone), len(gone))
    return out


@pytest.mark.parametrize("folder,bits", [("sf0.01", 64), ("odd", 64)])
def test_documents_match_brute_force(spark, folder, bits):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], folder, "documents.parquet"))
    found = {r.doc_id: (r.text, r.removed_lines) for r in remove_repeated_passages(docs, hash_bits=bits).collect()}
    expected = plain([(r.doc_id, r.text) for r in docs.collect()], 50)
    assert any(n for _, n in expected.values()) and found == expected


def test_shifted_passages_and_odd_rows(spark, odd_docs):
    """Made-up passages of few lines between lines of their own, one of them twice in a document."""
    passage = "\n".join(f"line {i} has these seven words here" for i in range(4))
    texts = [f"own start\n{passage}\nown end", f"x\ny z\n{passage}", f"{passage}\n\nlast", f"{passage}\nmiddle\n{passage}", "own start", None, ""]
    docs = spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)], "doc_id long, text string, _first string")
    found = {r.doc_id: r.text for r in remove_repeated_passages(docs, min_words=25).collect()}
    assert found == {0: texts[0], 1: "x\ny z", 2: "\nlast", 3: "middle", 4: "own start", 5: None, 6: ""}
    assert remove_repeated_passages(odd_docs).columns == [*odd_docs.columns, "removed_lines"]
    assert remove_repeated_passages(odd_docs.limit(0)).count() == 0


def test_chunks_whose_hashes_collide_are_compared_by_their_bytes(spark):
    """Hashes cut to two bits for the test: most chunks share one."""
    docs = spark.createDataFrame([(i, f"some words that only text {i} has\nand some more words {i}") for i in range(40)], "doc_id long, text string")
    assert remove_repeated_passages(docs, min_words=5, hash_bits=2).where("removed_lines > 0").count() == 0
    same = spark.range(3).select(F.col("id").alias("doc_id"), F.lit("the very same five words").alias("text"))
    assert remove_repeated_passages(same, min_words=5, hash_bits=2).where("removed_lines > 0").count() == 2


def test_runs_of_lines_have_equal_digests_only_if_equal():
    lines = [b"a", b"", b"", b"b", b"a", b"", b"", b"b", b"ab", b""]
    runs = [(i, j) for i in range(len(lines)) for j in range(i, len(lines))]
    digests = _digests(lines, *np.array(runs).T)
    texts = [tuple(lines[i : j + 1]) for i, j in runs]
    assert len(set(zip(digests, texts))) == len(set(digests)) == len(set(texts))


def test_many_empty_lines_are_no_burden():
    text = "\n" * 200_000 + " ".join(map(str, range(60)))
    assert len(line_chunks(text, 50)[3]) == 200_001
