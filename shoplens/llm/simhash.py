"""Near-duplicate documents by SimHash fingerprints, matched in a binary trie.

Every text gets a 64-bit fingerprint of its word shingles; texts whose
fingerprints differ in few bits are near copies. Instead of comparing all
pairs, the distinct fingerprints are laid out as a binary trie that is joined
with itself: pairs of nodes are visited together from the top, the bits in
which they differ add up, and a pair is given up once it has spent its budget.

Two fingerprints that differ in at most ``k`` bits differ in at most ``k // 2``
bits of one of their halves. The trie is therefore walked twice, once with
each half on top, and only ``k // 2`` errors are allowed in the upper half,
which keeps the walk close to linear in the number of fingerprints.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shoplens.llm.components import connected_components
from shoplens.llm.tables import kept

#: Node pairs that one step of the trie walk holds at a time.
PAIRS_AT_ONCE = 1 << 20


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of a text: each bit is set if more than half of its shingles' hashes set it.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case. A text of fewer words than a shingle is one shingle; a text
    without words, or null, has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    grams = [b" ".join(words)] if len(words) < shingle else map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    hashes = np.fromiter(map(xxh64_intdigest, grams, repeat(42)), np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[start : start + (1 << 16)].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """``id`` and ``print`` (the fingerprint as a signed long) of every row."""

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return docs.select(F.col(id_col).alias("id"), prints(F.col(text_col)).alias("print"))


class _Trie:
    """Sorted distinct keys as a binary trie: a node is the range of keys that share a prefix."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self._zeros: dict[int, np.ndarray] = {}

    def middle(self, low: np.ndarray, high: np.ndarray, depth: int) -> np.ndarray:
        """Where the nodes ``low:high`` part into those with a 0 and those with a 1 at ``depth``."""
        if depth not in self._zeros:
            zero = (self.keys >> np.uint64(63 - depth)) & np.uint64(1) == 0
            self._zeros[depth] = np.concatenate([[0], np.cumsum(zero)])
        zeros = self._zeros[depth]
        return low + zeros[high] - zeros[low]


def near_pairs(a: _Trie, b: _Trie, depth: int, spent: int, budget: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Indices of keys of ``a`` and ``b`` that differ in at most ``budget`` bits, in bounded lots.

    All keys of a side share their first ``depth`` bits, in which the sides
    differ ``spent`` times. With ``a is b`` every pair is met once.
    """
    if not len(a.keys) or not len(b.keys):
        return
    start = [np.array([x]) for x in (0, len(a.keys), 0, len(b.keys), spent)]
    waiting = [(depth, start)]
    while waiting:
        depth, pairs = waiting.pop()
        if len(pairs[0]) > PAIRS_AT_ONCE:
            half = len(pairs[0]) // 2
            waiting += [(depth, [x[:half] for x in pairs]), (depth, [x[half:] for x in pairs])]
            continue
        a_low, a_high, b_low, b_high, errors = pairs
        single = (a_high - a_low == 1) & (b_high - b_low == 1)
        i, j = a_low[single], b_low[single]
        near = np.bitwise_count(a.keys[i] ^ b.keys[j]) <= budget
        if a is b:
            near &= i < j
        if near.any():
            yield i[near], j[near]
        a_low, a_high, b_low, b_high, errors = (x[~single] for x in pairs)
        if not len(a_low):
            continue
        a_mid, b_mid = a.middle(a_low, a_high, depth), b.middle(b_low, b_high, depth)
        children = [
            np.concatenate(x)
            for x in zip(
                (a_low, a_mid, b_low, b_mid, errors),
                (a_mid, a_high, b_mid, b_high, errors),
                (a_low, a_mid, b_mid, b_high, errors + 1),
                (a_mid, a_high, b_low, b_mid, errors + 1),
            )
        ]
        alive = (children[0] < children[1]) & (children[2] < children[3])
        alive &= children[4] <= (budget // 2 if depth < 32 else budget)
        if a is b:
            alive &= children[0] <= children[2]
        waiting.append((depth + 1, [x[alive] for x in children]))


def _join_groups(parent: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Put linked items into one group; ``parent`` names the first item of each item's group."""
    while len(i):
        i, j = parent[i], parent[j]
        apart = i != j
        i, j = i[apart], j[apart]
        np.minimum.at(parent, np.maximum(i, j), np.minimum(i, j))
        while not np.array_equal(up := parent[parent], parent):
            parent[:] = up


def linked_fingerprints(prints: DataFrame, max_bits: int = 3, block_size: int = 1 << 16) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints with at most ``max_bits`` differing bits.

    ``prints`` has one distinct long column ``print``. The trie is cut into
    subtrees of about ``block_size`` keys, and each pair of subtrees within the
    budget is walked in one task. Subtrees that hold more, because many
    fingerprints share a prefix, are dealt into parts that meet pairwise. A
    task returns links that span its groups instead of all pairs, so a large
    group of near copies yields as many links as it has members.
    """
    depth = min(32, max(1, math.ceil(math.log2(max(2, prints.count()) / block_size))))
    flips = [sum(1 << i for i in bits) for n in range(max_bits // 2 + 1) for bits in combinations(range(depth), n)]
    turned = F.shiftleft("print", 32).bitwiseOR(F.shiftrightunsigned("print", 32))
    keys = prints.select(F.posexplode(F.array("print", turned)).alias("turn", "key")).withColumn(
        "prefix", F.shiftrightunsigned("key", 64 - depth)
    )
    crowded = (
        keys.groupBy("turn", "prefix").count().where(F.col("count") > 2 * block_size)
        .select("turn", "prefix", F.ceil(F.col("count") / block_size).alias("parts"))
    )
    one = F.lit(1).cast("long")
    sent = (
        keys.join(crowded, ["turn", "prefix"], "left")
        .withColumn("part", F.pmod(F.xxhash64("key"), F.coalesce("parts", one)))
        .drop("parts")
        .withColumn("flip", F.explode(F.array(*[F.lit(x).cast("long") for x in flips])))
        .withColumn("other", F.col("prefix").bitwiseXOR(F.col("flip")))
        .join(crowded.withColumnRenamed("prefix", "other"), ["turn", "other"], "left")
        .withColumn("other_part", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("parts", one) - 1)))
    )
    own, met = F.struct("prefix", "part"), F.struct(F.col("other").alias("prefix"), F.col("other_part").alias("part"))
    first, second = F.least(own, met), F.greatest(own, met)
    cell = {"turn": F.col("turn"), "prefix_1": first["prefix"], "part_1": first["part"],
            "prefix_2": second["prefix"], "part_2": second["part"]}
    sent = sent.select("key", (own <= met).alias("is_first"), *[column.alias(name) for name, column in cell.items()])

    def walk(cell: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        turn, prefix_1, part_1, prefix_2, part_2 = map(int, cell)
        keys, is_first = rows["key"].to_numpy().view(np.uint64), rows["is_first"].to_numpy()
        sides = [np.sort(keys[is_first]), np.sort(keys[~is_first])]
        a = _Trie(sides[0])
        b = a if (prefix_1, part_1) == (prefix_2, part_2) else _Trie(sides[1])
        points = a.keys if a is b else np.concatenate(sides)
        group = np.arange(len(points))
        for i, j in near_pairs(a, b, depth, (prefix_1 ^ prefix_2).bit_count(), max_bits):
            _join_groups(group, i, j if a is b else j + len(a.keys))
        linked = np.flatnonzero(group != np.arange(len(points)))
        if turn:
            points = (points << np.uint64(32)) | (points >> np.uint64(32))
        return pd.DataFrame({"a": points[linked].view(np.int64), "b": points[group[linked]].view(np.int64)})

    return sent.groupBy(*cell).applyInPandas(walk, "a long, b long")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = 3,
    block_size: int = 1 << 16,
) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``max_bits`` bits, directly or through others.

    Returns one row per input row: ``id_col``, ``fingerprint`` (16 hex digits)
    and ``component_id``, the smallest id in the group (the own id for a
    document without near copies). Null and empty texts have fingerprint 0 and
    are grouped like any other; repeated rows each return a row; rows with a
    null id take part, but only name a group if it has no other id (then
    ``component_id`` is null). An empty input gives an empty result.
    """
    rows = kept(fingerprints(docs, id_col, text_col, shingle))
    least = kept(rows.groupBy("print").agg(F.min("id").alias("least_id")))
    roots = connected_components(linked_fingerprints(least.select("print"), max_bits, block_size))
    groups = least.join(roots, F.col("print") == F.col("node"), "left").select(
        "print", "least_id", F.coalesce("root", "print").alias("root")
    )
    named = groups.groupBy("root").agg(F.min("least_id").alias("component_id"))
    named = groups.join(named, "root").select("print", "component_id")
    return rows.join(named, "print", "left").select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        "component_id",
    )
