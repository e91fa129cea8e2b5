"""Passages of several lines that repeat across documents.

Lines are hashed, and a rolling hash over the line hashes gives any run of
lines its hash in one step. From every line a chunk is opened downwards and
upwards and closed as soon as it has enough words, so its boundaries depend on
its own lines alone: text inserted before a passage does not shift them, and a
repeated passage is covered from its first to its last line. Chunks found more
than once are removed everywhere but at their first place. Equal rolling hashes
only suggest equal chunks: a digest of all their bytes decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import chain, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shoplens.llm.tables import kept

#: Base of the rolling hash and its inverse; odd, so that both exist modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, dtype=np.uint64)


def _digests(lines: list[bytes], first: np.ndarray, last: np.ndarray) -> list[bytes]:
    """SHA-256 digest of each run of lines.

    A run is put together from two overlapping blocks of 1, 2, 4, ... lines,
    each digested from its halves, so runs of many empty lines stay cheap.
    """
    digests = [b""] * len(first)
    level = np.frexp(last - first + 1)[1] - 1
    blocks = [sha256(line).digest() for line in lines]
    for k in range(level.max(initial=0) + 1):
        if k:
            blocks = [sha256(a + b).digest() for a, b in zip(blocks, blocks[1 << k - 1 :])]
        for i in np.flatnonzero(level == k).tolist():
            start, end = int(first[i]), int(last[i]) + 1
            digests[i] = sha256(blocks[start] + blocks[end - (1 << k)] + (end - start).to_bytes(8)).digest()
    return digests


def line_chunks(text: str, min_words: int, mask: int = -1) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
    """Rolling hash (its bits in ``mask``), first line, last line and digest of every chunk of a text.

    A chunk is the shortest run of lines from or up to some line that has at
    least ``min_words`` words.
    """
    lines = text.split("\n")
    words = np.concatenate([[0], np.cumsum([len(line.split()) for line in lines])])
    down = np.searchsorted(words, words[:-1] + min_words) - 1
    up = np.searchsorted(words, words[1:] - min_words, "right") - 1
    at = np.arange(len(lines))
    first = np.concatenate([at[down < len(lines)], up[up >= 0]])
    last = np.concatenate([down[down < len(lines)], at[up >= 0]])
    if not len(first):
        return first.astype(np.int64), first, last, []
    first, last = np.unique(np.stack([first, last]), axis=1)
    encoded = [line.encode() for line in lines]
    hashes = np.fromiter(map(xxh64_intdigest, encoded, repeat(42)), np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((hashes + np.uint64(1)) * _powers(_BASE, len(lines)), dtype=np.uint64)])
    rolled = (sums[last + 1] - sums[first]) * _powers(_INVERSE, len(lines))[first]
    return (rolled & np.uint64(mask % (1 << 64))).view(np.int64), first, last, _digests(encoded, first, last)


def _clean(text: str, first: np.ndarray, last: np.ndarray) -> tuple[str, int]:
    """The text without the given runs of lines, and the number of lines removed."""
    lines = text.split("\n")
    edges = np.zeros(len(lines) + 1, np.int64)
    np.add.at(edges, first, 1)
    np.add.at(edges, last + 1, -1)
    stays = np.cumsum(edges[:-1]) == 0
    return "\n".join(line for line, stay in zip(lines, stays) if stay), int((~stays).sum())


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50, hash_bits: int = 64,
) -> DataFrame:
    """Remove passages of at least ``min_words`` words whose lines repeat, keeping the first of each.

    The first place is the one in the document with the smallest id, then the
    uppermost. Returns all columns of ``docs`` with ``text_col`` cleaned, and
    ``removed_lines``. Shorter repeated lines stay. A text that consists of
    repeated passages becomes empty, null stays null. Ids must not repeat;
    rows with a null id are returned unchanged. Chunks repeat if their rolling
    hashes (cut to ``hash_bits``) and the digests of their bytes agree.
    """
    mask = (1 << hash_bits) - 1
    rows = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [line_chunks(text, min_words, mask) for text in batch["text"].to_pylist()]
            index = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
            *numbers, digests = zip(*found)
            columns = [pa.array(np.concatenate(c).astype(np.int64)) for c in numbers]
            columns = [batch["id"].take(pa.array(index)), *columns, pa.array(list(chain(*digests)), pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "hash", "first", "last", "digest"])

    kind = docs.schema[id_col].dataType.simpleString()
    places = kept(rows.mapInArrow(chunks, f"id {kind}, hash long, first long, last long, digest binary"))
    repeated = places.groupBy("hash", "digest").agg(F.min(F.struct("id", "first")).alias("origin"), F.count("*").alias("n")).where("n > 1")
    surplus = (
        places.join(repeated, ["hash", "digest"]).where(F.struct("id", "first") != F.col("origin"))
        .groupBy("id").agg(F.collect_list("first").alias("_first"), F.collect_list("last").alias("_last"))
        .withColumnRenamed("id", "_id")
    )

    @F.pandas_udf("text string, removed long")
    def clean(texts: pd.Series, first: pd.Series, last: pd.Series) -> pd.DataFrame:
        found = [(t, 0) if f is None or t is None else _clean(t, f, e) for t, f, e in zip(texts, first, last)]
        return pd.DataFrame(found, columns=["text", "removed"])

    doc = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "removed_lines"])
    marked = docs.select(doc.alias("_doc")).join(surplus, F.col(f"_doc.{id_col}") == F.col("_id"), "left")
    cleaned = marked.select("_doc", clean(F.col(f"_doc.{text_col}"), "_first", "_last").alias("_clean"))
    return cleaned.select(
        *[F.col("_clean.text" if c == text_col else f"_doc.`{c}`").alias(c) for c in docs.columns if c != "removed_lines"],
        F.col("_clean.removed").alias("removed_lines"),
    )
