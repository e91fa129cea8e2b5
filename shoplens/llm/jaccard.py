"""Documents whose sets of word shingles overlap almost fully, found through counts per hash group.

Similar sets are met in two steps. First each set is cut into more groups than
the number of shingles by which similar sets can differ, so two of them hold
the same shingles in at least one group; sets that share a group form a
family. Then each family is joined in an R-tree: a set becomes the point of
its shingle counts in 64 hash groups, a node knows the greatest count of each
group and the smallest set below it, and the sum of the smaller counts of two
nodes is the most that any of their sets can share. Pairs of nodes that cannot
reach the wanted overlap are given up; the pairs of sets that remain are
compared shingle by shingle.

Members of one component are not compared again, so a large group of near
copies costs a few comparisons per member instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest, xxh64_intdigest

from shoplens.llm.components import connected_components
from shoplens.llm.tables import kept

#: Groups whose counts are the coordinates of a set.
DIMENSIONS = 64
#: Children of a node of the R-tree, and node pairs that are opened at a time.
FANOUT, PAIRS_AT_ONCE = 8, 1 << 11
#: Shingles that one part of a family holds at most; a small set counts as 256.
PART_SHINGLES, LEAST_WEIGHT = 1 << 20, 256
#: How often a set with an empty group is cut anew before emptiness counts as agreement.
CUTS = 16
_MIX = 0x9E3779B97F4A7C15


def shingle_set(text: str | None, shingle: int = 3) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``shingle`` words.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case. Fewer words make up one run; a text without words has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    runs = [b" ".join(words)] if len(words) < shingle else map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    return np.unique(np.fromiter(map(xxh64_intdigest, runs, repeat(42)), np.uint64))


def size_class(size: int) -> tuple[int, int]:
    """Number of the class of sets that ``size`` belongs to, and the greatest size in it."""
    number, low = 0, 1
    while (high := low + low // 4) < size:
        number, low = number + 1, high + 1
    return number, high


def shared_keys(hashes: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the groups of a set: sets with at least ``percent`` similarity, if not equal, have one in common.

    The smaller of two such sets, of size a, sets the class and with it the
    number of groups: they differ in at most a * (100 - percent) / percent
    shingles, so more groups than that leave one untouched. An untouched group
    may be empty in both; sets with empty groups are therefore cut again.
    """
    keys: list[np.ndarray] = []
    size, done = -(-len(hashes) * percent // 100), None
    while size <= len(hashes) and len(hashes):
        number, high = size_class(size)
        size = high + 1
        groups = high * (100 - percent) // percent + 1
        if groups == 1:
            continue
        for cut in range(CUTS):
            salt = np.uint64(((number << 8 | cut) * 2 + 1) * _MIX % (1 << 64))
            group = ((hashes * salt) >> np.uint64(32)) % np.uint64(groups)
            sums = np.zeros(groups, np.uint64)
            np.add.at(sums, group.astype(np.int64), hashes)
            full = np.bincount(group.astype(np.int64), minlength=groups) > 0
            marks = (sums ^ (np.arange(groups, dtype=np.uint64) * np.uint64(_MIX))) * salt
            done = full.all()
            keys.append(marks[full])
            if done:
                break
        if not done:
            keys.append(np.array([salt]))
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


class CountTree:
    """R-tree over shingle counts: ``most[level]`` are the upper corners of its nodes, ``least[level]`` the smallest sizes below them."""

    def __init__(self, sets: list[np.ndarray]):
        groups = np.concatenate([np.zeros(0, np.int64)] + [(s >> np.uint64(58)).astype(np.int64) + DIMENSIONS * i for i, s in enumerate(sets)])
        self.most = [np.bincount(groups, minlength=DIMENSIONS * len(sets)).reshape(-1, DIMENSIONS).astype(np.int32)]
        self.least = [np.array([len(s) for s in sets], np.int64)]
        while len(self.least[-1]) > 1:
            starts = np.arange(0, len(self.least[-1]), FANOUT)
            self.most.append(np.maximum.reduceat(self.most[-1], starts))
            self.least.append(np.minimum.reduceat(self.least[-1], starts))

    def pairs(self, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs i < j of sets whose counts allow a similarity of ``percent``, in bounded lots."""
        top = len(self.least) - 1
        waiting = [(top, np.zeros(1, np.int64), np.zeros(1, np.int64))]
        steps = np.arange(FANOUT)
        while waiting:
            level, i, j = waiting.pop()
            if level == 0:
                if (i < j).any():
                    yield i[i < j], j[i < j]
                continue
            if len(i) > PAIRS_AT_ONCE:
                waiting += [(level, i[at : at + PAIRS_AT_ONCE], j[at : at + PAIRS_AT_ONCE]) for at in range(0, len(i), PAIRS_AT_ONCE)]
                continue
            i, j = (np.broadcast_to(x, (len(i), FANOUT, FANOUT)).ravel() for x in (
                (i[:, None] * FANOUT + steps)[:, :, None], (j[:, None] * FANOUT + steps)[:, None, :]))
            level -= 1
            there = (i <= j) & (j < len(self.least[level]))
            i, j = i[there], j[there]
            shared = np.minimum(self.most[level][i], self.most[level][j]).sum(axis=1, dtype=np.int64)
            near = (100 + percent) * shared >= percent * (self.least[level][i] + self.least[level][j])
            waiting.append((level, i[near], j[near]))


def join_sets(sets: list[np.ndarray], group: np.ndarray, side: np.ndarray | None, percent: int) -> np.ndarray:
    """The group of each set once all sets of at least ``percent`` similarity have been put together.

    ``group`` names the group of each set by a number. With ``side``, only sets of different sides are compared.
    """
    group = group.copy()
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    known, ids = np.unique(np.concatenate(sets), return_inverse=True)
    marked = np.zeros(len(known), bool)
    for left, right in CountTree(sets).pairs(percent):
        order = np.argsort(left, kind="stable")
        left, right = left[order], right[order]
        cuts = np.flatnonzero(np.diff(left)) + 1
        for i, others in zip(left[np.concatenate([[0], cuts])], np.split(right, cuts)):
            open_ = group[others] != group[i]
            if side is not None:
                open_ &= side[others] != side[i]
            others = others[open_]
            if not len(others):
                continue
            own = ids[starts[i] : starts[i] + sizes[i]]
            marked[own] = True
            n = sizes[others]
            ends = np.cumsum(n)
            at = np.arange(ends[-1]) + np.repeat(starts[others] - (ends - n), n)
            shared = np.add.reduceat(marked[ids[at]], ends - n, dtype=np.int64)
            marked[own] = False
            linked = others[100 * shared >= percent * (n + sizes[i] - shared)]
            if len(linked):
                joined = np.unique(np.append(group[linked], group[i]))
                group[np.isin(group, joined)] = joined[0]
    return group


def _found_links(parts: DataFrame, keys: list[str], percent: int) -> DataFrame:
    """Links ``a``, ``b`` between the roots of similar sets of the same part; ``side`` tells what has been compared before."""

    def join(part: pa.Table) -> pa.Table:
        sets = [np.frombuffer(s, np.uint64) for s in part["hashes"].to_pylist()]
        # Similar sets mostly share their smallest hash: in this order they lie close together in the tree.
        order = np.argsort([s[0] for s in sets], kind="stable")
        roots, group = np.unique(part["root"].to_numpy()[order], return_inverse=True)
        side = part["side"].to_numpy(zero_copy_only=False)[order]
        now = join_sets([sets[i] for i in order], group, side if len(np.unique(side)) > 1 else None, percent)
        final = np.arange(len(roots))
        final[group] = now
        moved = np.flatnonzero(final != np.arange(len(roots)))
        return pa.table({"a": roots[moved], "b": roots[final[moved]]})

    return parts.groupBy(*keys).applyInArrow(join, "a long, b long")


def _merged(members: DataFrame, links: DataFrame) -> DataFrame:
    """``members`` with the ``root`` that they have after the links between roots are followed."""
    roots = connected_components(links).select(F.col("node").alias("root"), F.col("root").alias("_root"))
    return kept(members.join(roots, "root", "left").withColumn("root", F.coalesce("_root", "root")).drop("_root"))


def linked_members(members: DataFrame, percent: int, part_shingles: int = PART_SHINGLES) -> DataFrame:
    """Put similar sets of each family together: ``members`` (node, family, n, hashes) with their ``root``, one per component.

    A family is dealt into parts that fit a task. The parts are joined first,
    then one set of each component found so far, and last those parts of a
    large family that hold different components.
    """
    weight = F.greatest("n", F.lit(LEAST_WEIGHT))
    whole = F.lit(False).alias("side")

    def dealt(rows: DataFrame) -> DataFrame:
        parts = rows.groupBy("family").agg(F.ceil(F.sum(weight) / part_shingles).alias("parts"))
        return rows.join(parts, "family").withColumn("part", F.pmod(F.xxhash64("node"), "parts"))

    members = members.withColumn("root", F.col("node"))
    parts = dealt(members)
    large = kept(parts.where("parts > 1").select("family").distinct())
    members = _merged(members, _found_links(parts.select("*", whole), ["family", "part"], percent))
    if large.isEmpty():
        return members
    first = members.join(large, "family", "left_semi").where("node = root")
    members = _merged(members, _found_links(dealt(first).select("*", whole), ["family", "part"], percent))

    # A component that fills parts has parts of its own; the others of a family share parts.
    sizes = members.join(large, "family", "left_semi").groupBy("family", "root").agg(F.sum(weight).alias("weight"))
    fills = F.col("weight") >= part_shingles
    open_ = sizes.groupBy("family").agg(F.count("*").alias("roots"), F.ceil(F.sum(F.when(~fills, F.col("weight"))) / part_shingles).alias("shared")).where("roots > 1")
    cells = kept(
        members.select("node", "family", "root", "hashes").join(sizes.join(open_, "family"), ["family", "root"])
        .withColumn("own", F.when(fills, F.col("root")))
        .withColumn("part", F.when(fills, F.pmod(F.xxhash64("node"), F.ceil(F.col("weight") / part_shingles))).otherwise(F.pmod(F.xxhash64("root"), "shared")))
        .withColumn("cell", F.struct("own", "part"))
    )
    listed = cells.select("family", "cell").distinct()
    pairs = listed.join(listed.withColumnRenamed("cell", "other"), "family").where(
        (F.col("cell") <= F.col("other")) & ~F.coalesce(F.col("cell.own") == F.col("other.own"), F.lit(False))
    )
    sent = [
        cells.join(pairs, ["family", "cell"]).select("family", F.col("cell").alias("low"), F.col("other").alias("high"), "root", "hashes", whole),
        cells.join(pairs.where("cell < other").select("family", F.col("cell").alias("low"), F.col("other").alias("cell")), ["family", "cell"])
        .select("family", "low", F.col("cell").alias("high"), "root", "hashes", F.lit(True).alias("side")),
    ]
    return _merged(members, _found_links(reduce(DataFrame.union, sent), ["family", "low", "high"], percent))


def similar_sets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, percent: int = 90, part_shingles: int = PART_SHINGLES,
) -> DataFrame:
    """Group documents whose shingle sets have at least ``percent`` Jaccard similarity, directly or through others.

    Returns one row per input row: ``id_col``, ``n_shingles`` and
    ``component_id``, the smallest id in the group. Texts without words, and
    null, have no shingles and stay alone. Repeated rows each return a row;
    rows with a null id take part, but only name a group that has no other id
    (``component_id`` is then null). An empty table gives an empty result.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text, shingle) for text in batch["text"].to_pylist()]
            found = [shared_keys(s, percent).view(np.int64) for s in sets]
            ends = np.cumsum([0] + [len(k) for k in found])
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array([len(s) for s in sets], pa.int64()), pa.array([xxh3_128_digest(s) for s in sets], pa.binary()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int64), *found])))],
                ["id", "n", "digest", "keys"])

    rows = kept(named.mapInArrow(keys, f"id {kind}, n long, digest binary, keys array<long>")).withColumn("row", F.monotonically_increasing_id())
    sets = kept(rows.where("n > 0").groupBy("digest").agg(F.min("row").alias("node"), F.min("id").alias("least_id")))

    cells = rows.join(sets, F.col("row") == F.col("node"), "left_semi").select(F.col("row").alias("node"), F.explode("keys").alias("key"))
    hubs = cells.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub < last").select("key", "hub")
    families = connected_components(cells.join(hubs, "key").where("node > hub").select("node", "hub").distinct())
    wanted = sets.join(families.withColumnRenamed("root", "family"), "node")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(text, shingle) for text in batch["text"].to_pylist()]
            # Another row may have the same id.
            own = pa.array([xxh3_128_digest(s) == d for s, d in zip(found, batch["digest"].to_pylist())], pa.bool_())
            yield pa.RecordBatch.from_arrays(
                [batch["node"], batch["family"], pa.array([len(s) for s in found], pa.int64()), pa.array([s.tobytes() for s in found], pa.binary())],
                ["node", "family", "n", "hashes"]).filter(own)

    texts = named.join(wanted, F.col("id").eqNullSafe(F.col("least_id"))).select("node", "family", "digest", "text")
    members = kept(texts.mapInArrow(compared, "node long, family long, n long, hashes binary"))
    roots = linked_members(members, percent, part_shingles).select("node", "root").distinct()
    grouped = sets.join(roots, "node", "left").select("digest", "least_id", F.coalesce("root", "node").alias("root"))
    components = grouped.join(grouped.groupBy("root").agg(F.min("least_id").alias("component_id")), "root").select("digest", "component_id")
    return rows.join(components, "digest", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id")
    )
