"""Benchmark passages inside training documents, found through a stored positional index.

The index is written once for a corpus and searched by any number of
benchmarks; a search reads no text. Every lot of documents is one shard, a row
that holds each of its words with the sorted positions at which it stands. A
benchmark phrase is looked up from its rarest word: the positions of that word,
less its place in the phrase, are possible starts, and the lists of the other
words, rarest first, thin them out. Shards are searched where they are read;
what travels is the benchmark, in blocks of bounded size.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import count, repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tables import kept
from shoplens.session import checkpoint_root

#: ASCII characters other than letters and digits separate words; A-Z count as a-z.
_TO_WORDS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()
#: Bytes of text that one index shard covers, unless a single text is longer.
SHARD_BYTES = 4 << 20
#: Phrase starts that are held at a time.
STARTS_AT_ONCE = 1 << 20


def words_of(text: str | None) -> list[bytes]:
    """The words of a text: runs of letters, digits and non-ASCII characters, A-Z in lower case."""
    return (text or "").encode().translate(_TO_WORDS).split()


class PhraseSet:
    """The windows of a block of benchmark items, as rows of word codes.

    A window is every run of ``size`` consecutive words of an item; an item
    of fewer words, but not none, is one window.
    """

    def __init__(self, items: list[tuple[str | None, str | None]], size: int):
        self.names = [name for name, _ in items]
        self.codes: dict[bytes, int] = {}
        windows: dict[tuple[int, ...], set[int]] = {}
        for item, (_, text) in enumerate(items):
            coded = [self.codes.setdefault(w, len(self.codes)) for w in words_of(text)]
            for start in range(max(1, len(coded) - size + 1) if coded else 0):
                windows.setdefault(tuple(coded[start : start + size]), set()).add(item)
        self.items = [sorted(found) for found in windows.values()]
        self.lengths = np.array([len(w) for w in windows], np.int64)
        self.words = np.full((len(windows), size), -1, np.int64)
        for row, window in enumerate(windows):
            self.words[row, : len(window)] = window


class Postings:
    """Sorted positions of each benchmark word in one shard; word ``codes[i]`` stands at ``places[i]``, below ``span``."""

    def __init__(self, codes: np.ndarray, places: np.ndarray, n_words: int, span: int):
        self.span = span
        self.counts = np.bincount(codes, minlength=n_words)
        self.starts = np.concatenate([[0], np.cumsum(self.counts)])
        #: Word code and position in one number, so that one search serves all lists.
        self.entries = np.sort(codes * span + places)

    def holds(self, words: np.ndarray, places: np.ndarray, slop: int) -> np.ndarray:
        """Whether each word occurs within ``slop`` positions of its place."""
        low = np.searchsorted(self.entries, words * self.span + np.maximum(places - slop, 0))
        high = words * self.span + np.minimum(places + slop, self.span - 1)
        return (self.entries[np.minimum(low, len(self.entries) - 1)] <= high) & (low < len(self.entries)) & (places + slop >= 0)

    def find(self, phrases: PhraseSet, slop: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Window numbers and the positions at which they start, in bounded lots.

        With ``slop`` over 0 each word may stand up to that many positions away
        from its place relative to the window's rarest word.
        """
        if not len(phrases.lengths):
            return
        listed = phrases.words >= 0
        sizes = np.where(listed, self.counts[phrases.words], np.iinfo(np.int64).max)
        able = np.flatnonzero(sizes.min(axis=1, initial=1) > 0)
        order = np.argsort(sizes[able], axis=1, kind="stable")
        lots = np.cumsum(sizes[able, order[:, 0]]) // STARTS_AT_ONCE
        for lot in np.unique(lots):
            rows, ranks = able[lots == lot], order[lots == lot]
            rarest = phrases.words[rows, ranks[:, 0]]
            n = self.counts[rarest]
            index = np.repeat(np.arange(len(rows)), n)
            nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            starts = self.entries[self.starts[rarest][index] + nth] - rarest[index] * self.span - ranks[index, 0]
            for rank in range(1, phrases.words.shape[1]):
                at = ranks[index, rank]
                word = phrases.words[rows[index], at]
                fits = (word < 0) | self.holds(word, starts + at, slop)
                index, starts = index[fits], starts[fits]
            yield rows[index], starts


def shard_postings(texts: list[str | None]) -> tuple[np.ndarray, dict[str, bytes]]:
    """Word counts of the texts, and the postings of all of them as one shard.

    ``words`` are the distinct words, ``counts`` the lengths of their lists and
    ``steps`` the lists one after the other, each position as the distance from
    the one before. Positions count through all texts.
    """
    numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
    coded = [np.fromiter(map(numbers.__getitem__, words_of(text)), np.uint32) for text in texts]
    codes = np.concatenate([*coded, np.zeros(0, np.uint32)])
    places = np.argsort(codes, kind="stable").astype(np.uint32)
    return np.array([len(c) for c in coded], np.int64), {
        "words": b" ".join(numbers), "counts": np.bincount(codes, minlength=len(numbers)).astype(np.uint32).tobytes(),
        "steps": np.diff(places, prepend=np.uint32(0)).tobytes(),
    }


def _search(phrases: PhraseSet, sizes: np.ndarray, shard: dict[str, bytes], slop: int) -> list[dict]:
    """For each text of a shard the merged spans of exact matches, and the matched items."""
    gap = phrases.words.shape[1] + slop  # between texts, so that no window reaches across
    begins = np.concatenate([[0], np.cumsum(sizes + gap)])
    span = int(begins[-1]) + 1
    listed = shard["words"].split()
    codes = np.fromiter(map(phrases.codes.get, listed, repeat(-1)), np.int64, len(listed)).repeat(np.frombuffer(shard["counts"], np.uint32))
    wanted = codes >= 0
    places = np.cumsum(np.frombuffer(shard["steps"], np.uint32), dtype=np.uint32)[wanted]
    postings = Postings(codes[wanted], places + np.repeat(np.arange(len(sizes)) * gap, sizes)[places], len(phrases.codes), span)
    found = [{"spans": [], "items": set(), "near": set()} for _ in sizes]
    edges = np.zeros(span, np.int64)
    for rows, starts in postings.find(phrases):
        np.add.at(edges, starts, 1)
        np.add.at(edges, starts + phrases.lengths[rows], -1)
        for row, doc in set(zip(rows.tolist(), (np.searchsorted(begins, starts, "right") - 1).tolist())):
            found[doc]["items"].update(phrases.items[row])
    covered = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(edges) > 0])))
    for start, end in covered.reshape(-1, 2).tolist():
        doc = int(np.searchsorted(begins, start, "right")) - 1
        found[doc]["spans"].append({"start": start - int(begins[doc]), "end": end - int(begins[doc])})
    if slop:
        for rows, starts in postings.find(phrases, slop):
            inside = np.clip(starts, 0, span - 2)
            for row, doc in set(zip(rows.tolist(), (np.searchsorted(begins, inside, "right") - 1).tolist())):
                found[doc]["near"].update(phrases.items[row])
    return found


def benchmark_blocks(benchmark: DataFrame, id_col: str, text_col: str, block_bytes: int) -> Iterator[list[tuple]]:
    """The distinct items of a benchmark in lists of about ``block_bytes`` of text each."""
    items = benchmark.select(F.col(id_col).cast("string").alias("item"), F.col(text_col).alias("text")).distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = -(-total // block_bytes)
    if n_blocks > 1:
        items = kept(items.withColumn("block", F.pmod(F.xxhash64("item", "text"), F.lit(n_blocks))))
    for block in range(n_blocks):
        part = items.where(F.col("block") == block) if n_blocks > 1 else items
        yield [(row.item, row.text) for row in part.toLocalIterator()]


def index_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path: str | None = None) -> DataFrame:
    """Write the positional index of all texts to the new folder ``path``, and return it as read from there.

    One row per shard: its number, the ``ids`` and word counts (``sizes``) of
    its documents, and their postings. Null texts have no words; rows with null
    or repeated ids are documents like any other. Without a ``path`` the index
    lies in the shared checkpoint folder.
    """
    path = path or f"{checkpoint_root(docs.sparkSession)}/postings/{uuid.uuid4()}"

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            texts = batch["text"].to_pylist()
            lots = np.cumsum([len(t or "") for t in texts]) // SHARD_BYTES
            for lot in np.unique(lots):
                begin, end = np.searchsorted(lots, [lot, lot + 1]).tolist()
                sizes, postings = shard_postings(texts[begin:end])
                ends = pa.array([0, end - begin], pa.int32())
                columns = [pa.array([next(shard)]), pa.ListArray.from_arrays(ends, pa.concat_arrays([batch["id"].slice(begin, end - begin)])),
                           pa.ListArray.from_arrays(ends, pa.array(sizes)), *[pa.array([data], pa.binary()) for data in postings.values()]]
                yield pa.RecordBatch.from_arrays(columns, ["shard", "ids", "sizes", *postings])

    kind = docs.schema[id_col].dataType.simpleString()
    shards = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        build, f"shard long, ids array<{kind}>, sizes array<long>, words binary, counts binary, steps binary")
    # Shards are large rows: the writer must look at its memory after each, not after a hundred.
    shards.write.options(**{"compression": "zstd", "parquet.block.size": 32 << 20, "parquet.page.size.row.check.min": 1}).parquet(path)
    return docs.sparkSession.read.parquet(path)


def search_index(
    index: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", item_col: str = "item_id", item_text_col: str = "text",
    window: int = 13, slop: int = 2, block_bytes: int = 1 << 20,
) -> DataFrame:
    """Benchmark passages in each document of an index from :func:`index_texts`.

    Returns one row per document: ``id_col``, ``n_words``, ``spans`` (word
    ranges covered by exact matches of ``window`` consecutive item words),
    ``items`` (ids of items with such matches, as sorted strings) and
    ``near_items`` (ids of items without one, but with a window whose words
    all stand within ``slop`` positions of their place). A benchmark above
    ``block_bytes`` of text is searched block by block, each in a pass over
    the index, so memory stays bounded. Null item ids match, but are not
    listed; an empty benchmark matches nothing.
    """
    kind = index.schema["ids"].dataType.elementType.simpleString()
    schema = f"shard long, nth long, id {kind}, n_words long, spans array<struct<start:long,end:long>>, items array<string>, near array<string>"

    def search(items: list[tuple]) -> DataFrame:
        sent = index.sparkSession.sparkContext.broadcast(items)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            phrases = PhraseSet(sent.value, window)
            for batch in batches:
                for row in range(batch.num_rows):
                    ids, sizes = (batch[c].slice(row, 1).flatten() for c in ("ids", "sizes"))
                    found = _search(phrases, sizes.to_numpy(), {c: batch[c][row].as_py() for c in ("words", "counts", "steps")}, slop)
                    names = [[sorted({phrases.names[i] for i in f[key]} - {None}) for f in found] for key in ("items", "near")]
                    columns = [pa.repeat(batch["shard"][row], len(ids)), pa.array(range(len(ids)), pa.int64()), ids, sizes,
                               pa.array([f["spans"] for f in found], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                               *[pa.array(n, pa.list_(pa.string())) for n in names]]
                    yield pa.RecordBatch.from_arrays(columns, ["shard", "nth", "id", "n_words", "spans", "items", "near"])

        return index.mapInArrow(run, schema)

    parts = [search(items) for items in benchmark_blocks(benchmark, item_col, item_text_col, block_bytes)] or [search([])]
    found = reduce(DataFrame.union, parts)
    if len(parts) > 1:
        found = found.groupBy("shard", "nth").agg(
            *[F.first(c).alias(c) for c in ("id", "n_words")], *[F.flatten(F.collect_list(c)).alias(c) for c in ("spans", "items", "near")])
    items = F.array_sort(F.array_distinct("items"))
    return found.select(
        F.col("id").alias(id_col), "n_words", F.array_sort("spans").alias("spans"), items.alias("items"),
        F.array_sort(F.array_except("near", "items")).alias("near_items"),
    )


def find_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", **search) -> DataFrame:
    """Index ``docs`` and search them once; results and further arguments as in :func:`search_index`."""
    return search_index(index_texts(docs, id_col, text_col), benchmark, id_col, **search)


def contamination(passages: DataFrame, id_col: str = "doc_id", one_in: int = 20) -> DataFrame:
    """How much of each document is benchmark text, from the result of :func:`find_passages`.

    ``n_hit`` counts the words inside any exact match; a document is
    ``contaminated`` if there are some and they are at least one in ``one_in``
    of its words.
    """
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("hit")),
        lambda past, span: F.struct(
            F.greatest(past["end"], span["end"]).alias("end"),
            (past["hit"] + F.greatest(F.lit(0), span["end"] - F.greatest(past["end"], span["start"]))).alias("hit"),
        ),
        lambda past: past["hit"],
    )
    return passages.withColumn("n_hit", covered).select(
        id_col, "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (one_in * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
        "spans", "items", "near_items",
    )
