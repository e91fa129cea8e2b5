"""Scoring text with a context tree over bytes.

Every byte is coded as eight yes-or-no decisions. For each decision and each
context, the bytes before it up to ``depth`` of them, the training texts give
a Krichevsky-Trofimov estimate. Context-tree weighting mixes the estimates of
all depths: a context weighs as much as it explains the training data better
than its longer contexts together. The result is a probability for every
text, and so its code length per byte.

Beside it stands a plain word model with additive smoothing to compare with.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tables import kept

#: No UTF-8 text holds this byte: it ends a text, and stands for what precedes one.
END = b"\xff"
#: Bytes of text that are scored at a time, unless a single text is longer.
BYTES_AT_ONCE = 1 << 20
#: Grams that a task gathers before it passes on their counts and those of the words.
GRAMS_AT_ONCE = 1 << 22
#: Contexts up to this many bytes go to every task that weighs grams, those of longer ones only where they are needed.
SHORT = 2


def _grams(texts: list[bytes], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of the texts and their ends with the ``depth`` bytes before it, in one number; and the texts' lengths."""
    pad = END * depth
    data = np.frombuffer(pad + pad.join(texts) + pad, np.uint8)
    lengths = np.array([len(t) + 1 for t in texts], np.int64)
    n = len(data) - depth
    grams = np.zeros(n, np.uint64)
    for i in range(depth + 1):
        grams = (grams << np.uint64(8)) | data[i : i + n]
    if depth > 1:  # between two texts only the first end is coded
        starts = np.cumsum(lengths + depth - 1) - (lengths + depth - 1)
        coded = np.ones(n, bool)
        for i in range(depth - 1):
            at = starts + lengths + i
            coded[at[at < n]] = False
        grams = grams[coded]
    return grams, lengths


def _lots(texts: list[bytes]) -> Iterator[slice]:
    """Cut a list of texts into runs of about BYTES_AT_ONCE."""
    lots = np.cumsum([len(t) for t in texts]) // BYTES_AT_ONCE
    for lot in np.unique(lots):
        yield slice(*np.searchsorted(lots, [lot, lot + 1]))


def _distinct(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct grams and how often each occurs."""
    grams = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
    grams.sort()
    first = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]])) if len(grams) else np.zeros(0, np.int64)
    return grams[first], np.diff(first, append=len(grams))


def _places(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Whether each of the ``wanted`` numbers is among the sorted ``keys``."""
    if not len(keys):
        return np.zeros(len(wanted), bool)
    return keys[np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)] == wanted


class GramTable:
    """Values of many grams, found without sorting or searching.

    Each gram stands in the slot that a hash gives it. Of those with the same
    slot one stays and the others go on to the next, smaller table.
    """

    def __init__(self, grams: np.ndarray, values: np.ndarray):
        self.levels = []
        while len(grams):
            shift, salt = np.uint64(62 - len(grams).bit_length()), np.uint64(0x9E3779B97F4A7C15 + 2 * len(self.levels) * 0x51ED270B)
            slot = (grams * salt) >> shift
            # Grams have at most seven bytes: an empty slot equals none.
            keys, found = np.full(1 << (64 - int(shift)), -1, np.int64).view(np.uint64), np.zeros(1 << (64 - int(shift)))
            keys[slot], found[slot] = grams, values
            left = keys[slot] != grams
            self.levels.append((shift, salt, keys, found))
            grams, values = grams[left], values[left]

    def get(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The value of each gram, 0 if it has none, and the positions of those without one."""
        values, left = np.zeros(len(grams)), None
        for shift, salt, keys, found in self.levels:
            wanted = grams if left is None else grams[left]
            slot = (wanted * salt) >> shift
            other = keys[slot] != wanted
            value = found[slot]
            value[other] = 0
            if left is None:
                values, left = value, np.flatnonzero(other)
            else:
                values[left] = value
                left = left[other]
        return values, np.arange(len(grams)) if left is None else left


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, between ASCII white space and with A-Z in lower case, and where each text's begin."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words, ends = split.flatten(), np.append(0, np.cumsum(pc.list_value_length(split).to_numpy()))
    full = pc.greater(pc.binary_length(words), 0)
    return words.filter(full), np.append(0, np.cumsum(full.to_numpy(zero_copy_only=False)))[ends]


def corpus_counts(docs: DataFrame, depth: int) -> DataFrame:
    """Counts over the column ``text``: ``gram`` (context and byte) or ``word``, and ``n``.

    Rows that are ``held_out`` count for nothing, but their grams are listed, with an ``n`` of 0 if no other row has them.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, ends, grams = [], 0, {False: [], True: []}

        def flush() -> Iterator[pa.RecordBatch]:
            counted_words = pc.value_counts(pa.chunked_array(words, pa.string()))
            keys, n = _distinct(grams[False])
            held = _distinct(grams[True])[0]
            held = held[~_places(keys, held)]
            nothing = lambda part, kind: pa.nulls(len(part), kind)
            for part, n_part in [(keys, n), (held, np.zeros(len(held), np.int64))]:
                yield pa.RecordBatch.from_arrays([pa.array(part.view(np.int64)), nothing(part, pa.string()), pa.array(n_part)], ["gram", "word", "n"])
            # An empty word is the end of a text.
            for part, n_part in [(counted_words.field(0), counted_words.field(1)), (pa.array([""]), pa.array([ends]))]:
                yield pa.RecordBatch.from_arrays([nothing(part, pa.int64()), part, n_part], ["gram", "word", "n"])
            words.clear()
            for parts in grams.values():
                parts.clear()

        for batch in batches:
            encoded, held_out = [(t or "").encode() for t in batch["text"].to_pylist()], batch["held_out"].to_pylist()
            words.append(_words(batch["text"].filter(pc.invert(batch["held_out"])))[0])
            ends += held_out.count(False)
            for lot in _lots(encoded):
                for held in (False, True):
                    texts = [t for t, h in zip(encoded[lot], held_out[lot]) if h == held]
                    if texts:
                        grams[held].append(_grams(texts, depth)[0])
                if sum(len(g) for parts in grams.values() for g in parts) > GRAMS_AT_ONCE:
                    yield from flush()
                    ends = 0
        yield from flush()

    return docs.mapInArrow(count, "gram long, word string, n long").groupBy("gram", "word").agg(F.sum("n").alias("n")).where("gram IS NOT NULL OR n > 0")


def _ln_gamma(x: Column) -> Column:
    """Natural logarithm of the gamma function for x of at least 0.5, by Stirling's series at x + 8."""
    y = x + 8
    series = 1 / (12 * y) - 1 / (360 * y * y * y) + 1 / (1260 * y * y * y * y * y)
    return (y - 0.5) * F.log(y) - y + 0.5 * math.log(2 * math.pi) + series - F.log(reduce(lambda a, i: a * (x + i), range(1, 8), x))


def context_nodes(grams: DataFrame, depth: int) -> DataFrame:
    """The weighted context tree of ``gram`` counts ``n``.

    One row per ``depth``, ``context`` (its bytes as a number) and ``bits``
    (the bits of the byte coded so far, behind a leading 1): the counts
    ``zeros`` and ``ones``, and ``stop``, the weight of this context's own
    estimate against those of its longer contexts.
    """
    bits = F.explode(F.expr("transform(sequence(0, 7), k -> struct("
                            "shiftleft(1L, k) | shiftright(gram & 255, 8 - k) AS bits, shiftright(gram & 255, 7 - k) & 1 AS bit))"))
    level = grams.select(F.shiftrightunsigned("gram", 8).alias("context"), bits.alias("at"), "n").groupBy(
        "context", F.col("at.bits").alias("bits")
    ).agg(F.sum(F.when(F.col("at.bit") == 0, F.col("n")).otherwise(0)).alias("zeros"),
          F.sum(F.when(F.col("at.bit") == 1, F.col("n")).otherwise(0)).alias("ones"), F.lit(None).cast("double").alias("longer"))
    levels = []
    for d in range(depth, -1, -1):
        estimate = _ln_gamma(F.col("zeros") + 0.5) + _ln_gamma(F.col("ones") + 0.5) - _ln_gamma(F.col("zeros") + F.col("ones") + 1.0) - math.log(math.pi)
        level = level.withColumn("own", estimate)
        high, low = F.greatest("own", "longer"), F.least("own", "longer")
        mixed = high + F.log1p(F.exp(low - high)) - math.log(2)
        level = level.withColumn("weighted", F.when(F.col("longer").isNull(), F.col("own")).otherwise(mixed))
        stop = F.when(F.col("longer").isNull(), 1.0).otherwise(F.exp(F.col("own") - F.col("weighted") - math.log(2)))
        level = kept(level.select("context", "bits", "zeros", "ones", "weighted", stop.alias("stop")))
        levels.append(level.select(F.lit(d).alias("depth"), "context", "bits", "zeros", "ones", "stop"))
        if d:
            shorter = F.col("context").bitwiseAND(F.lit((1 << 8 * (d - 1)) - 1))
            level = level.groupBy(shorter.alias("context"), "bits").agg(
                F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("weighted").alias("longer")
            )
    return reduce(DataFrame.union, levels)


class ContextTree:
    """Mixed estimates of a context tree, or of all its nodes below some short contexts, ready to score bytes.

    ``keys[d]`` are the sorted decisions (context and bits) known at depth
    ``d``, ``chances[d]`` the probability of a 1 if no longer context is known.
    """

    def __init__(self, nodes: dict[str, np.ndarray], depth: int):
        self.depth, self.keys, self.chances = depth, [], []
        past, rest = np.zeros(1), np.ones(1)
        for d in range(depth + 1):
            at = nodes["depth"] == d
            keys = (nodes["context"][at].astype(np.uint64) << np.uint64(8)) | nodes["bits"][at].astype(np.uint64)
            order = np.argsort(keys)
            keys, zeros, ones, stop = keys[order], *(nodes[x][at][order] for x in ("zeros", "ones", "stop"))
            chance = (ones + 0.5) / (zeros + ones + 1)
            up = np.searchsorted(self.keys[-1], keys & np.uint64((1 << 8 * d) - 1)) if d else np.zeros(len(keys), int)
            before, share = past[up], rest[up]
            self.keys.append(keys)
            self.chances.append(before + share * chance)
            past, rest = before + share * stop * chance, share * (1 - stop)

    def log10(self, grams: np.ndarray) -> np.ndarray:
        """Logarithm of the probability of each gram's last byte after the bytes before it."""
        total = np.zeros(len(grams))
        byte, context = grams & np.uint64(255), grams & ~np.uint64(255)
        for k in range(8):
            node = context | np.uint64(1 << k) | (byte >> np.uint64(8 - k))
            one = np.full(len(grams), 0.5)
            left = np.arange(len(grams))
            for d in range(self.depth, -1, -1):
                keys = self.keys[d]
                if not len(keys):
                    continue
                wanted = node[left] & np.uint64((1 << 8 * (d + 1)) - 1)
                at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
                known = keys[at] == wanted
                one[left[known]] = self.chances[d][at[known]]
                left = left[~known]
            total += np.log10(np.where((byte >> np.uint64(7 - k)) & np.uint64(1), one, 1 - one))
        return total


def gram_logs(grams: DataFrame, depth: int, at_once: int = 1 << 16) -> DataFrame:
    """Every ``gram`` with its ``n`` and ``log``, the logarithm of the chance of its last byte after those before it.

    The tree is that of the grams with an ``n`` above 0. Grams whose contexts
    end alike meet the nodes of all contexts with that end, ``at_once`` grams
    or so at a time, so each is looked up in the whole tree.
    """
    nodes = context_nodes(grams.where("n > 0"), depth)
    sent = grams.sparkSession.sparkContext.broadcast(nodes.where(F.col("depth") <= SHORT).toArrow())
    parts = -(-grams.count() // at_once) or 1

    def part(context: Column) -> Column:
        return F.pmod(F.xxhash64(context.bitwiseAND(F.lit((1 << 8 * (SHORT + 1)) - 1))), F.lit(parts)).alias("part")

    def weigh(grams: pa.Table, longer: pa.Table) -> pa.Table:
        short = sent.value
        tree = ContextTree({c: np.concatenate([short[c].to_numpy(), longer[c].to_numpy()]) for c in short.column_names}, depth)
        keys = grams["gram"].to_numpy().view(np.uint64)
        logs = [tree.log10(keys[i : i + at_once]) for i in range(0, len(keys), at_once)]
        return pa.table({"gram": grams["gram"], "n": grams["n"], "log": np.concatenate([np.zeros(0), *logs])})

    wanted = grams.select("gram", "n", part(F.shiftrightunsigned("gram", 8))).groupBy("part")
    longer = nodes.where(F.col("depth") > SHORT).select("*", part(F.col("context"))).groupBy("part")
    return wanted.cogroup(longer).applyInArrow(weigh, "gram long, n long, log double")


def _sum_logs(texts: list[bytes], depth: int, known: GramTable) -> tuple[np.ndarray, pa.ListArray]:
    """Sum of the logarithms of each text's ``known`` grams, and the text's other grams."""
    grams, lengths = _grams(texts, depth)
    values, others = known.get(grams)
    starts = np.cumsum(lengths) - lengths
    ends = np.searchsorted(others, np.append(starts, len(grams)))
    return np.add.reduceat(values, starts), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(grams[others].view(np.int64)))


def score_texts(
    docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text", depth: int = 5, resolution: int = 1 << 20,
) -> DataFrame:
    """Score every text with models learned from the rows that are not ``held_out``.

    All training texts are counted in full, and every byte is scored with the
    whole tree. The tasks that score get the logarithms of frequent grams and
    the counts of frequent words; those of all others are joined. A word is
    frequent if it makes up one in ``resolution`` training tokens, a gram, which
    takes less room, at one in eight times as many bytes. So what is sent has a
    bound at any size of the input, and the results do not depend on it.

    Returns one row per input row: ``id_col``, ``held_out``, ``n_tokens`` and
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (word model) and ``score`` (context tree), both log10 probabilities, and
    ``bits_per_byte``. A null text counts as an empty one, whose only token is
    its end; repeated rows are scored each; a null ``held_out`` counts as true.
    """
    held = F.coalesce(held_out, F.lit(True))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), held.alias("held_out"))
    counts = kept(corpus_counts(rows.select("text", "held_out"), depth))
    grams, words = counts.where("gram IS NOT NULL"), counts.where("gram IS NULL").select("word", "n")
    n_bytes = grams.agg(F.sum("n")).first()[0] or 0
    n_train, n_words = words.agg(F.sum("n"), F.count("*")).first()
    n_train = n_train or 0
    weighed = kept(gram_logs(grams.select("gram", "n"), depth))
    often = (F.col("n") > 0) & (F.col("n") >= n_bytes / (8 * resolution))
    known = weighed.where(often).select("gram", "log").toArrow()
    often_said = (F.col("n") >= n_train / resolution) | (F.col("word") == "")
    frequent = words.where(often_said).toArrow()
    n_ends = (words.where("word = ''").first() or {"n": 0})["n"]
    sent = docs.sparkSession.sparkContext.broadcast((known, frequent))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, frequent = sent.value
        table = GramTable(known["gram"].to_numpy().view(np.uint64), known["log"].to_numpy())
        names = frequent["word"].combine_chunks()
        logs = np.append(np.log10(frequent["n"].to_numpy() + 0.5), 0)
        for batch in batches:
            encoded = [(t or "").encode() for t in batch["text"].to_pylist()]
            for lot in _lots(encoded):
                part, texts = batch.slice(lot.start, lot.stop - lot.start), encoded[lot]
                words, begins = _words(part["text"])
                known = pc.index_in(words, value_set=names)
                sums = np.append(0, np.cumsum(logs[pc.fill_null(known, len(names)).to_numpy()]))[begins]
                missing = np.append(0, np.cumsum(known.is_null().to_numpy(zero_copy_only=False)))[begins]
                rare = pa.ListArray.from_arrays(pa.array(missing, pa.int32()), words.filter(known.is_null()))
                score, others = _sum_logs(texts, depth, table)
                yield pa.RecordBatch.from_arrays(
                    [part["id"], part["held_out"], pa.array(np.diff(begins) + 1), pa.array(np.diff(sums) + math.log10(n_ends + 0.5)), rare,
                     pa.array(score), others, pa.array([len(t) for t in texts], pa.int64())],
                    ["id", "held_out", "n_tokens", "logs", "rare", "score", "grams", "n_bytes"])

    kind = docs.schema[id_col].dataType.simpleString()
    scored = kept(rows.mapInArrow(
        score, f"id {kind}, held_out boolean, n_tokens long, logs double, rare array<string>, score double, grams array<long>, n_bytes long"
    )).withColumn("row", F.monotonically_increasing_id())
    others = words.where(~often_said)
    rare = (
        scored.select("row", F.explode("rare").alias("word")).join(others, "word", "left").groupBy("row")
        .agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("more"), F.count_if(F.col("n").isNull()).alias("unknown"))
    )
    other_grams = (
        scored.select("row", F.explode("grams").alias("gram")).join(weighed.where(~often).select("gram", "log"), "gram")
        .groupBy("row").agg(F.sum("log").alias("rest"))
    )
    total = F.col("score") + F.coalesce("rest", F.lit(0.0))
    each = math.log10(n_train + 0.5 * (n_words + 1))
    return scored.join(rare, "row", "left").join(other_grams, "row", "left").select(
        F.col("id").alias(id_col), "held_out", "n_tokens", (F.col("n_tokens") - F.coalesce("unknown", F.lit(0)) - int(n_ends == 0)).alias("n_known"),
        F.lit(n_train).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more", F.lit(0.0)) - F.col("n_tokens") * each).alias("base_score"), total.alias("score"),
        (-total * math.log2(10) / F.greatest("n_bytes", F.lit(1))).alias("bits_per_byte"),
    )
