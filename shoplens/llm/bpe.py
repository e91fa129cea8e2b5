"""Byte-pair encoding that encodes text shared by several documents once.

A rolling hash over the bytes cuts each text into chunks whose boundaries
depend only on the bytes around them, so copies and shared passages fall into
the same chunks and their tokens are looked up instead of computed. Chunks are
cut anywhere, also inside a word; the text around each joint is therefore
encoded anew, from the last place in the left chunk to the first place in the
right one at which an encoding of the whole text must agree with theirs.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

#: How byte-level vocabularies of this family split a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: One in so many positions is a chunk boundary.
CHUNK_BYTES = 512
#: Characters of text whose tokens are remembered at a time.
REMEMBERED = 16 << 20
#: A space after a visible ASCII character always starts a new piece of the pattern, whatever stands around.
_SURE = re.compile(r"(?<=[!-~])[ \n]")


def default_ranks() -> str:
    """Path of the byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def chunk_bounds(data: bytes) -> np.ndarray:
    """Byte positions at which a text is cut: where the hash of the four bytes before is small."""
    if len(data) < 8:
        return np.zeros(0, np.int64)
    b = np.frombuffer(data, np.uint8).astype(np.uint32)
    window = (b[:-4] << np.uint32(24)) | (b[1:-3] << np.uint32(16)) | (b[2:-2] << np.uint32(8)) | b[3:-1]
    # The next byte must begin a character.
    return np.flatnonzero((window * np.uint32(2654435761) < (1 << 32) // CHUNK_BYTES) & (b[4:] & 0xC0 != 0x80)) + 4


class ChunkEncoder:
    """Encodes texts with a vocabulary file of ranks and remembers the tokens of their chunks."""

    def __init__(self, ranks_path: str, special_tokens: tuple[tuple[str, int], ...]):
        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.bpe = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=dict(special_tokens))
        self.memory: dict[str, tuple[str, bytes, str]] = {}
        self.room = REMEMBERED

    def _whole(self, text: str) -> bytes:
        return np.array(self.bpe.encode(text, allowed_special="all"), "<u4").tobytes() if text else b""

    def _chunk(self, text: str) -> tuple[str, bytes, str] | None:
        """What stands before the first sure place, the tokens up to the last one, and the rest."""
        found = self.memory.get(text)
        if found is None:
            first = _SURE.search(text)
            if not first:
                return None
            last = max(text.rfind(" "), text.rfind("\n"))
            while not _SURE.match(text, last):
                last = max(text.rfind(" ", 0, last), text.rfind("\n", 0, last))
            found = text[: first.start()], self._whole(text[first.start() : last]), text[last:]
            self.room -= len(text)
            if self.room < 0:
                self.memory.clear()
                self.room = REMEMBERED
            self.memory[text] = found
        return found

    def encode(self, text: str) -> bytes:
        """The tokens of the whole text as little-endian unsigned 32-bit integers."""
        data = text.encode()
        bounds = [0, *chunk_bounds(data).tolist(), len(data)]
        tokens: list[bytes] = []
        joint: list[str] = []
        for start, end in zip(bounds, bounds[1:]):
            piece = data[start:end].decode()
            found = self._chunk(piece)
            if found is None:
                joint.append(piece)
                continue
            head, inside, tail = found
            tokens += [self._whole("".join(joint) + head), inside]
            joint = [tail]
        return b"".join([*tokens, self._whole("".join(joint))])


@lru_cache(maxsize=4)
def _encoder(ranks_path: str, special_tokens: tuple[tuple[str, int], ...]) -> ChunkEncoder:
    """One encoder per Python process."""
    return ChunkEncoder(ranks_path, special_tokens)


END_OF_TEXT = (("<|endoftext|>", 50256),)


def encode(text: Column | str, ranks_path: str | None = None, special_tokens: tuple[tuple[str, int], ...] = END_OF_TEXT) -> Column:
    """The tokens of a text column as little-endian unsigned 32-bit integers.

    Special tokens written out in a text become their ids. A null text counts
    as empty and has no tokens. ``ranks_path`` must be readable on every executor.
    """
    path = ranks_path or default_ranks()

    @F.pandas_udf("binary")
    def tokens(texts: pd.Series) -> pd.Series:
        encoder = _encoder(path, special_tokens)
        return pd.Series([encoder.encode(t or "") for t in texts], dtype=object)

    return tokens(F.col(text) if isinstance(text, str) else text)


def decode(tokens: Column | str, ranks_path: str | None = None, special_tokens: tuple[tuple[str, int], ...] = END_OF_TEXT) -> Column:
    """The text of a column made by :func:`encode`; null gives an empty text.

    Bytes that are no UTF-8, as a token sequence cut inside a character may
    have, become replacement characters.
    """
    path = ranks_path or default_ranks()

    @F.pandas_udf("string")
    def texts(column: pd.Series) -> pd.Series:
        bpe = _encoder(path, special_tokens).bpe
        return pd.Series([bpe.decode_bytes(np.frombuffer(t or b"", "<u4").tolist()).decode(errors="replace") for t in column], dtype=object)

    return texts(F.col(tokens) if isinstance(tokens, str) else tokens)
