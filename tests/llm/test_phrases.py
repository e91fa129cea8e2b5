import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from shoplens.llm import phrases


def plain_collocations(docs, longest=4, min_count=30, percent=80, top=2000):
    """The same result from counting every phrase of every text."""
    counts, n = defaultdict(Counter), Counter()
    for lang, text in docs:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            n[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    rows = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        longer = Counter()
        for p, a in candidates.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    longer[p[i : i + size]] = max(longer[p[i : i + size]], a)
        scored = []
        for p, a in candidates.items():
            if 100 * longer[p] < percent * a:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        rows += [(lang, i, p.decode(), -a, l, r, n[lang], -score) for i, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return rows


@pytest.mark.parametrize("folder,top", [("sf0.01", 2000), ("odd", 50)])
def test_documents_match_brute_force(spark, folder, top):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], folder, "documents.parquet"))
    expected = plain_collocations([(r.lang, r.text) for r in docs.collect()], top=top)
    assert len(expected) > 100
    assert sorted(map(tuple, phrases.collocations(docs, top=top).collect())) == sorted(expected)


def test_repeated_words_and_odd_rows(spark, monkeypatch):
    """Made-up texts, cut into many shards: overlaps, ties, separators, foreign letters, nulls."""
    for limit, value in (("TEXT_AT_ONCE", 100), ("SHARD_WORDS", 30), ("PAIRS_AT_ONCE", 16)):
        monkeypatch.setattr(phrases, limit, value)
    texts = ["a a a a a", "New York City, new york. NEW\tYORK  city!", "x\ny\x0bz x y z", "ÄÖ ß   字 ÄÖ ß", "", None, "\x00 \x1c end \x00 \x1c end", " , . "]
    docs = [(lang, t, 1) for lang in ("en", None) for t in texts * 3]
    frame = spark.createDataFrame(docs, "lang string, text string, n long").repartition(3)
    for longest in (2, 3, 5):
        found = phrases.collocations(frame, longest=longest, min_count=3)
        assert sorted(map(tuple, found.collect())) == sorted(plain_collocations([d[:2] for d in docs], longest, 3))
    assert phrases.collocations(frame.limit(0)).count() == 0


def test_index_extends_both_ways():
    words = np.random.default_rng(5).integers(0, 4, 3000).astype(np.uint32)
    text = words.tolist()
    for position, n in phrases.PhraseIndex(words, 5).phrases(5):
        size = len(position)
        expected = Counter(tuple(text[i : i + size]) for i in range(len(text) - size + 1) if 0 not in text[i : i + size])
        assert dict(zip(zip(*(p.tolist() for p in position)), n.tolist())) == expected
