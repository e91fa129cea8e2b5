"""Word phrases that occur more often than their parts suggest, counted with an FM-index per shard.

Texts are gathered into shards of one language and numbered word by word. The
index of a shard sorts all places by the words that follow and keeps for each
place where the one before it stands in that order. The places of a phrase are
then an interval. Splitting it by the next word extends the phrase to the
right, splitting it by the word before extends it to the left, and the lengths
of the parts are the counts of the longer phrases.

Counts are summed across shards. No phrase is more frequent than its parts, so
shards first report single words, then pairs of words that are frequent
overall, and extend only pairs that are frequent overall to longer phrases.
Most pairs occur once; they travel as sorted numbers, a few bytes each.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.tables import kept
from shoplens.operators.ranking import rank_by
from shoplens.session import checkpoint_root

#: Words that a task gathers before it makes a shard of the language that has most, and bytes that it numbers at a time.
SHARD_WORDS, TEXT_AT_ONCE = 2 << 20, 4 << 20
#: Pairs of words, counted per shard, that one task adds up.
PAIRS_AT_ONCE = 1 << 21
#: Stands between pieces of text that phrases do not cross; no UTF-8 text holds this byte.
_STOP = b"\xff"
_LETTERS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz" + _STOP * 10)


class WordNumbers:
    """Texts as word numbers from 1 on, with a 0 between pieces; ``words`` is what each number stands for."""

    def __init__(self):
        self.words: defaultdict[bytes, int] = defaultdict(count().__next__)
        self.words[_STOP]
        self.parts: list[np.ndarray] = []
        self.size = 0

    def add(self, texts: list[bytes]) -> None:
        words = _STOP.join([*texts, b""]).translate(_LETTERS).replace(_STOP, b" \xff ").split()
        self.parts.append(np.fromiter(map(self.words.__getitem__, words), np.uint32))
        self.size += len(words)


class PhraseIndex:
    """FM-index of numbered words for phrases of up to ``depth`` words; 0 stands between pieces.

    An interval is the first place and the number of places of a phrase.
    Places are sorted by ``depth`` words only, which is all that such phrases need.
    """

    def __init__(self, words: np.ndarray, depth: int):
        self.words = np.concatenate([words, np.zeros(depth + 1, words.dtype)]).astype(np.uint64)
        ahead = [self.words[i : i + len(words)] for i in range(depth)] + [np.zeros(len(words), np.uint64)] * (depth % 2)
        self.places = np.lexsort([(a << np.uint64(32)) | b for a, b in zip(ahead[::2], ahead[1::2])][::-1])
        self.rank = np.empty(len(words) + 1, np.int64)
        self.rank[self.places] = np.arange(len(words))

    def _inside(self, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All places of the intervals, and the interval that each belongs to."""
        owner = np.repeat(np.arange(len(starts)), lengths)
        at = np.arange(len(owner)) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
        return self.places[at], owner

    def single_words(self) -> tuple[np.ndarray, np.ndarray]:
        first = self.words[self.places]
        starts = np.flatnonzero(np.diff(first, prepend=np.uint64(0)))
        return starts, np.diff(starts, append=len(first))

    def _split(self, places: np.ndarray, owner: np.ndarray, word: np.ndarray, back: int) -> tuple[np.ndarray, np.ndarray]:
        key = (owner.astype(np.uint64) << np.uint64(32)) | word
        places, key = places[word > 0], key[word > 0]
        if back:  # the next words are in order already, the words before are not
            order = np.argsort(key, kind="stable")
            places, key = places[order], key[order]
        if not len(key):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        runs = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        return np.minimum.reduceat(self.rank[places - back], runs), np.diff(runs, append=len(key))

    def extended_right(self, starts: np.ndarray, lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of all phrases that continue the given ones, of ``size`` words, by one word."""
        places, owner = self._inside(starts, lengths)
        return self._split(places, owner, self.words[places + size], 0)

    def extended_left(self, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of all phrases that have one more word before the given ones."""
        places, owner = self._inside(starts, lengths)
        return self._split(places, owner, np.where(places > 0, self.words[places - 1], np.uint64(0)), 1)

    def phrases(self, longest: int) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
        """Words (one array per position) and counts of all phrases of two words, then three and so on."""
        starts, lengths = self.single_words()
        for size in range(2, longest + 1):
            starts, lengths = self.extended_left(starts, lengths) if size % 2 else self.extended_right(starts, lengths, size - 1)
            yield [self.words[self.places[starts] + i].astype(np.int64) for i in range(size)], lengths


def cut_at_rare_pairs(words: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """The stretches of at least three words in which all neighbours are among ``pairs`` (sorted), with 0 between them."""
    if len(words) < 3 or not len(pairs):
        return np.zeros(0, words.dtype)
    code = (words[:-1].astype(np.uint64) << np.uint64(32)) | words[1:]
    tied = pairs[np.minimum(np.searchsorted(pairs, code), len(pairs) - 1)] == code
    middle = np.flatnonzero(tied[:-1] & tied[1:]) + 1
    stays = np.zeros(len(words), bool)
    stays[middle - 1] = stays[middle] = stays[middle + 1] = True
    left = np.flatnonzero(stays)
    ends = np.flatnonzero(~np.append(tied, False)[left])
    return np.insert(words[left], ends + 1, 0)


def _shards(docs: DataFrame, lang_col: str, text_col: str) -> DataFrame:
    """Numbered texts, one row per ``shard``: ``lang``, ``words``, and ``known`` with each word and its count ``n``."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, WordNumbers] = {}
        shard = count(TaskContext.get().partitionId() << 32)

        def finished(lang: str) -> pa.RecordBatch:
            numbers = waiting.pop(lang)
            found, known = np.concatenate(numbers.parts), list(numbers.words)[1:]
            n = np.bincount(found, minlength=len(known) + 1)[1:]
            ends = pa.array([0, len(known)], pa.int32())
            return pa.RecordBatch.from_arrays(
                [pa.array([lang]), pa.array([next(shard)]), pa.array([found.tobytes()], pa.binary()), pa.array([int(n.sum())]),
                 pa.ListArray.from_arrays(ends, pa.array(known, pa.binary()).cast(pa.string())), pa.ListArray.from_arrays(ends, pa.array(n, pa.int64()))],
                ["lang", "shard", "words", "n_words", "known", "n"])

        for batch in batches:
            langs, texts = np.array(batch["lang"].to_pylist(), object), [t.encode() for t in batch["text"].to_pylist()]
            lots = np.cumsum([len(t) for t in texts]) // TEXT_AT_ONCE
            for lot in np.unique(lots):
                for lang in set(langs[lots == lot]):
                    waiting.setdefault(lang, WordNumbers()).add([texts[i] for i in np.flatnonzero((lots == lot) & (langs == lang))])
                while waiting and sum(x.size for x in waiting.values()) > SHARD_WORDS:
                    yield finished(max(waiting, key=lambda lang: waiting[lang].size))
        for lang in list(waiting):
            yield finished(lang)

    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text")).where("text IS NOT NULL")
    path = f"{checkpoint_root(docs.sparkSession)}/phrases/{uuid.uuid4()}"
    texts.mapInArrow(gather, "lang string, shard long, words binary, n_words long, known array<string>, n array<long>").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _planes(numbers: np.ndarray) -> bytes:
    """Sorted numbers byte by byte, all first bytes first: equal bytes come together and take hardly any room in a shuffle."""
    return np.ascontiguousarray(numbers.view(np.uint8).reshape(len(numbers), -1).T).tobytes()


def _from_planes(data: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _renumbered(shard: pa.Table, known: pa.Table) -> np.ndarray:
    """The words of a shard by their numbers in all shards; words that are not ``known`` become 0."""
    words = np.frombuffer(shard["words"][0].as_buffer(), np.uint32)
    code = known["code"].to_numpy()
    number = np.zeros(max(words.max(initial=0), code.max(initial=0)) + 1, np.uint32)
    number[code] = known["id"].to_numpy()
    return number[words]


def frequent_pairs(shards: DataFrame, words: DataFrame, min_count: int) -> DataFrame:
    """Pairs of known words that occur ``min_count`` times over all shards.

    A pair is one number, made of those of its words. The pairs of each shard
    are listed in rows with its ``shard``; those with a null ``shard`` list
    every pair once, with its ``totals``.
    """
    lots = (shards.agg(F.sum("n_words")).first()[0] or 0) // PAIRS_AT_ONCE + 1

    def count_pairs(shard: pa.Table, known: pa.Table) -> pa.Table:
        rows = []
        if len(shard) and len(known):
            for (first, second), n in PhraseIndex(_renumbered(shard, known), 2).phrases(2):
                pair = (first.astype(np.uint64) << np.uint64(32)) | second.astype(np.uint64)
                lot = ((pair * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)) % np.uint64(lots)
                order = np.lexsort((pair, lot))
                pair, lot, n = pair[order], lot[order], n[order].astype(np.uint32)
                edges = np.searchsorted(lot, np.arange(lots + 1))
                rows = [(i, shard["shard"][0].as_py(), _planes(pair[a:b]), _planes(n[a:b])) for i, (a, b) in enumerate(zip(edges, edges[1:])) if a < b]
        kinds = {"lot": pa.int64(), "shard": pa.int64(), "pairs": pa.binary(), "n": pa.binary()}
        return pa.table([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds.values())], list(kinds))

    def add_up(counted: pa.Table) -> pa.Table:
        parts = [_from_planes(data, np.uint64) for data in counted["pairs"].to_pylist()]
        pair, n = np.concatenate(parts), np.concatenate([_from_planes(data, np.uint32) for data in counted["n"].to_pylist()])
        order = np.argsort(pair, kind="stable")
        starts = np.flatnonzero(np.concatenate([[True], np.diff(pair[order]) != 0]))
        totals = np.add.reduceat(n[order], starts, dtype=np.int64)
        often = pair[order][starts][totals >= min_count]
        held = [p[often[np.minimum(np.searchsorted(often, p), len(often) - 1)] == p] if len(often) else p[:0] for p in parts]
        lists = lambda arrays: pa.array([a.view(np.int64) if a is not None else None for a in arrays], pa.list_(pa.int64()))
        return pa.table([pa.array([None, *counted["shard"].to_pylist()], pa.int64()), lists([often, *held]),
                         lists([totals[totals >= min_count], *[None] * len(held)])], ["shard", "pairs", "totals"])

    counted = shards.select("shard", "words").groupBy("shard").cogroup(words.select("shard", "code", "id").groupBy("shard")).applyInArrow(
        count_pairs, "lot long, shard long, pairs binary, n binary")
    return kept(counted.groupBy("lot").applyInArrow(add_up, "shard long, pairs array<long>, totals array<long>").where(F.size("pairs") > 0))


def longer_phrases(shards: DataFrame, words: DataFrame, pairs: DataFrame, longest: int, min_count: int) -> DataFrame:
    """Phrases of three words and more, all neighbours known ``pairs``, that occur ``min_count`` times over all shards.

    Returns ``at`` and ``id``, place and number of each word, with the phrase's
    ``key`` (its word numbers, four bytes each) and count ``f``.
    """

    def count_phrases(shard: pa.Table, known: pa.Table) -> pa.Table:
        found = [pa.schema({"key": pa.binary(), "n": pa.int64()}).empty_table()]
        if len(shard) and len(known):
            tied = np.sort(known["pairs"].combine_chunks().flatten().to_numpy().view(np.uint64))
            words = _renumbered(shard, known.filter(pc.is_null(known["pairs"])))
            for position, n in PhraseIndex(cut_at_rare_pairs(words, tied), longest).phrases(longest):
                if len(position) > 2:
                    keys = pa.py_buffer(np.stack(position, axis=1).astype(">u4").tobytes())
                    keys = pa.Array.from_buffers(pa.binary(4 * len(position)), len(n), [None, keys])
                    found.append(pa.table([keys.cast(pa.binary()), pa.array(n, pa.int64())], ["key", "n"]))
        return pa.concat_tables(found)

    known = words.select("shard", "code", "id", F.lit(None).cast("array<long>").alias("pairs")).unionByName(
        pairs.where("shard IS NOT NULL").select("shard", "pairs"), allowMissingColumns=True)
    counted = shards.select("shard", "words").groupBy("shard").cogroup(known.groupBy("shard")).applyInArrow(count_phrases, "key binary, n long")
    often = counted.groupBy("key").agg(F.sum("n").alias("f")).where(F.col("f") >= min_count)
    return often.withColumn("at", F.explode(F.expr("sequence(1, octet_length(key) DIV 4)"))).withColumn(
        "id", F.expr("CAST(conv(hex(substring(key, CAST(4 * at - 3 AS INT), 4)), 16, 10) AS INT)"))


def frequent_phrases(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", longest: int = 4, min_count: int = 30) -> DataFrame:
    """Every phrase of up to ``longest`` words that occurs ``min_count`` times in its language.

    Returns ``lang``, ``phrase`` (words joined by a space), ``size`` (words),
    ``f`` (occurrences, overlapping ones included) and ``n``, the words of the
    language. A-Z count as lower case; phrases end at ``.,;:!?`` and line
    breaks, and words at spaces and tabs. A null language is ``und``; null and
    empty texts have no words; repeated rows count each.
    """
    shards = _shards(docs, lang_col, text_col)
    listed = shards.select("lang", "shard", F.posexplode(F.arrays_zip("known", "n")).alias("at", "word")).select(
        "lang", "shard", (F.col("at") + 1).cast("long").alias("code"), F.col("word.known").alias("phrase"), "word.n"
    )
    # A word has at most one row per shard.
    total = F.sum("n").over(Window.partitionBy("lang", "phrase"))
    often = kept(listed.withColumn("f", total).where(F.col("f") >= min_count))
    ids = kept(rank_by(often.select("lang", "phrase", "f").distinct(), [F.col("lang"), F.col("phrase")], "id"))
    words = kept(often.join(ids.drop("f"), ["lang", "phrase"]).select("shard", "code", "id"))
    pairs = frequent_pairs(shards, words, min_count)
    numbers = pairs.where("shard IS NULL").select(F.explode(F.arrays_zip("pairs", "totals")).alias("pair")).select(
        F.shiftrightunsigned("pair.pairs", 32).alias("first"), F.col("pair.pairs").bitwiseAND(F.lit((1 << 32) - 1)).alias("second"), F.col("pair.totals").alias("f")
    )
    first, second = ids.select("lang", F.col("id").alias("first"), F.col("phrase").alias("a")), ids.select(F.col("id").alias("second"), F.col("phrase").alias("b"))
    found = ids.select("lang", "phrase", F.lit(1).alias("size"), "f").union(
        numbers.join(first, "first").join(second, "second").select("lang", F.concat_ws(" ", "a", "b"), F.lit(2), "f"))
    if longest > 2:
        spelled = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "phrase"))), lambda word: word["phrase"]), " ")
        longer = longer_phrases(shards, words, pairs, longest, min_count).join(ids.select("id", "lang", "phrase"), "id").groupBy("key", "lang", "f")
        found = found.union(longer.agg(spelled.alias("phrase"), F.count("*").cast("int").alias("size")).select("lang", "phrase", "size", "f"))
    return found.join(shards.groupBy("lang").agg(F.sum("n_words").alias("n")), "lang")


def collocations(
    docs: DataFrame, lang_col: str = "lang", text_col: str = "text", longest: int = 4, min_count: int = 30, absorb_percent: int = 80, top: int = 2000,
) -> DataFrame:
    """The ``top`` phrases of each language whose parts mostly occur together.

    A phrase of ``a`` occurrences is cut in two where it holds together least:
    its score is the least of 2,000,000 * a / (l + r), rounded down, with the
    occurrences ``l`` and ``r`` of the parts; of equal cuts the first counts. A
    phrase that stands in a longer one in ``absorb_percent`` of its occurrences
    is left out. Ranked by score, then ``a``, then the phrase in byte order.
    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of
    the language) and ``score``. Rows as in :func:`frequent_phrases`.
    """
    counts = kept(frequent_phrases(docs, lang_col, text_col, longest, min_count))
    several = counts.where("size > 1").withColumn("words", F.split("phrase", " "))
    cuts = several.withColumn("k", F.explode(F.expr("sequence(1, size - 1)"))).select(
        "lang", "phrase", "size", "k", F.col("f").alias("a"), "n",
        F.expr("array_join(slice(words, 1, k), ' ')").alias("first"), F.expr("array_join(slice(words, k + 1, size - k), ' ')").alias("rest"),
    )
    part = lambda name, count: counts.select("lang", F.col("phrase").alias(name), F.col("f").alias(count))
    score = F.expr("CAST(2000000 AS DECIMAL(7,0)) * CAST(a AS DECIMAL(19,0)) DIV (CAST(l AS DECIMAL(19,0)) + CAST(r AS DECIMAL(19,0)))")
    scored = (
        cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
        .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    )
    inner = F.expr("flatten(transform(sequence(2, size - 1), m -> transform(sequence(1, size - m + 1), i -> array_join(slice(words, i, m), ' '))))")
    around = several.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "f").groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    wide = lambda x: F.coalesce(x, F.lit(0)).cast("decimal(19,0)")
    stays = scored.join(around, ["lang", "phrase"], "left").where(wide(F.col("longer")) * 100 < wide(F.col("a")) * absorb_percent)

    best = [F.desc("cut.score"), F.desc("a"), "phrase"]
    lot = F.pmod(F.xxhash64("phrase"), F.lit(64))
    lots = stays.withColumn("lot", lot).withColumn("place", F.row_number().over(Window.partitionBy("lang", "lot").orderBy(*best))).where(F.col("place") <= top)
    ranked = lots.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
