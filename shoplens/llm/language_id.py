"""Language identification with error-correcting output codes.

Every language gets a codeword of bits. For each bit a classifier tells the
languages that have a 1 there from those that have a 0, by the byte n-grams of
a text. The codeword with the smallest loss over all bits names the language,
so a few wrong bits do no harm; where a second codeword comes close, the
answer is flagged as ambiguous.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Lengths of the byte n-grams, and bits of the hash that gives each its place in the weight table.
ORDERS, BUCKET_BITS = (2, 3, 4), 16
UNKNOWN = "und"
#: ASCII characters other than letters count as spaces.
_LETTERS_ONLY = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))
_GAP = b" " * max(ORDERS)
#: Bytes of text whose n-grams are held at a time, unless a single text is longer.
BYTES_AT_ONCE = 1 << 20


def codewords(n: int) -> np.ndarray:
    """A codeword of -1 and 1 per language, as far apart from each other as can be had simply.

    Up to five languages get every way to split them in two; more get the best
    of a hundred seeded random codes.
    """
    if n <= 5:
        splits = np.arange(1, 1 << max(0, n - 1))
        return np.where((splits[None, :] >> np.arange(n)[:, None]) & 1, 1, -1)
    random = np.random.default_rng(0)
    codes = random.choice([-1, 1], size=(100, n, math.ceil(10 * math.log2(n))))
    apart = [np.min((c @ -c.T)[~np.eye(n, dtype=bool)]) for c in codes]
    best = codes[int(np.argmax(apart))]
    return best[:, np.abs(best.sum(axis=0)) < n]


def _buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Weight-table places of all n-grams, one row per order, and where each text starts."""
    # The gap before a text keeps it apart from the one before.
    encoded = [_GAP + t.lower().encode().translate(_LETTERS_ONLY) for t in texts]
    data = np.frombuffer(b"".join(encoded) + _GAP, np.uint8)
    n = len(data) - len(_GAP)
    gram, rows = np.zeros(n, np.uint32), []
    for i in range(max(ORDERS)):
        gram = (gram << np.uint32(8)) | data[i : i + n]
        if i + 1 in ORDERS:
            place = (gram * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)
            rows.append(place + np.uint32(len(rows) << BUCKET_BITS))
    lengths = np.array([len(e) for e in encoded])
    return np.stack(rows), np.cumsum(lengths) - lengths


def _lots(texts: list[str]) -> Iterator[slice]:
    lots = np.cumsum([len(t) for t in texts]) // BYTES_AT_ONCE
    for lot in np.unique(lots):
        yield slice(*np.searchsorted(lots, [lot, lot + 1]))


class LanguageCodes:
    """Codewords and the weights of the classifiers of their bits."""

    def __init__(self, counts: dict[str, np.ndarray]):
        self.languages = sorted(counts)
        self.codes = codewords(len(self.languages))
        self.weights = np.zeros((len(ORDERS) << BUCKET_BITS, self.codes.shape[1]), np.float32)
        if not self.codes.size:
            return
        table = np.stack([counts[x] for x in self.languages])
        shares = table.reshape(len(table), len(ORDERS), -1) + 0.1
        shares = (shares / shares.sum(axis=2, keepdims=True)).reshape(len(table), -1)
        ones = self.codes == 1
        for bit, one in enumerate(ones.T):
            self.weights[:, bit] = np.log(shares[one].mean(axis=0) / shares[~one].mean(axis=0))

    def predict(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Index of each text's language and how certain it is, from 0 to 1."""
        places, starts = _buckets(texts)
        margins = sum(np.add.reduceat(self.weights[row], starts, axis=0) for row in places).astype(np.float64)
        sizes = np.diff(np.append(starts, places.shape[1]))
        margins /= np.sqrt(sizes)[:, None]
        losses = np.logaddexp(0, -margins[:, None, :] * self.codes[None]).sum(axis=2)
        chances = np.exp(losses.min(axis=1, keepdims=True) - losses)
        return losses.argmin(axis=1), 1 / chances.sum(axis=1)


def learn_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", max_languages: int = 1000) -> LanguageCodes:
    """Count the n-grams of all labelled texts per language and fit the classifiers.

    Rows without a text or language are passed over. What reaches the driver
    is one table of fixed size per language; more than ``max_languages`` are refused.
    """
    size = len(ORDERS) << BUCKET_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            frame = batch.to_pandas()
            for language, texts in frame.groupby("lang")["text"]:
                total = totals.setdefault(language, np.zeros(size, np.int64))
                texts = texts.tolist()
                for lot in _lots(texts):
                    total += np.bincount(_buckets(texts[lot])[0].ravel(), minlength=size)
        for language, total in totals.items():
            places = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(places), pa.string()), pa.array(places), pa.array(total[places])], ["lang", "place", "n"]
            )

    labelled = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    counts = labelled.mapInArrow(count, "lang string, place long, n long").groupBy("lang", "place").agg(F.sum("n").alias("n"))
    tables: dict[str, np.ndarray] = {}
    for row in counts.toLocalIterator():
        if row.lang not in tables and len(tables) == max_languages:
            raise ValueError(f"the labels name more than {max_languages} languages")
        tables.setdefault(row.lang, np.zeros(size, np.int64))[row.place] = row.n
    return LanguageCodes(tables)


def identify_languages(docs: DataFrame, model: LanguageCodes, text_col: str = "text", certain: float = 0.6) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` (score below ``certain``) to every row.

    Only the text is looked at. A null text or one without a letter is ``und``
    with score 0 and not ambiguous; so is every text if the model knows no
    language. Columns of these names are replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(column: pd.Series) -> pd.DataFrame:
        model, texts = sent.value, column.tolist()
        found = pd.DataFrame({"lang_pred": [UNKNOWN] * len(texts), "score": 0.0})
        known = np.array([i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))] if model.languages else [], int)
        written = [texts[i] for i in known]
        for lot in _lots(written):
            best, score = model.predict(written[lot])
            found.loc[known[lot], "lang_pred"] = np.array(model.languages, object)[best]
            found.loc[known[lot], "score"] = score
        return found

    judged: Column = predict(F.col(text_col))
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("lang_pred", "score", "ambiguous")]
    return docs.select(*others, judged.alias("_judged")).select(
        *others, "_judged.*", ((F.col("_judged.lang_pred") != UNKNOWN) & (F.col("_judged.score") < certain)).alias("ambiguous")
    )
