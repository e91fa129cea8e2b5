import os
import random

import pytest
from tokenizers import Tokenizer

from shoplens.llm import bpe


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def check(frame, tokenizer, id_col="doc_id"):
    rows = frame.select(id_col, "text", bpe.encode("text").alias("tokens")).withColumn("back", bpe.decode("tokens")).collect()
    assert len(rows) == frame.count()
    for r in rows:
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids
        assert r.tokens == b"".join(i.to_bytes(4, "little") for i in ids)
        assert r.back == tokenizer.decode(ids, skip_special_tokens=False) == (r.text or "")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tokens_equal_the_library(spark, tokenizer, folder):
    check(spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], folder, "documents.parquet")), tokenizer)


def test_random_texts(spark, tokenizer, monkeypatch):
    """Made-up mixtures of spaces, signs, scripts and special tokens, long enough for many joints."""
    dice = random.Random(1)
    bits = ["a", "Word", " ", "  ", "\n", "\t", " ", " ", "\x1c", "\x85", "'s", "'", "12", "é", "字", "ß", "\U0001f600", ".", ",", "<|endoftext|>", "don't", "\r\n", "é"]
    texts = ["".join(dice.choices(bits, k=dice.choice([5, 50, 3000]))) for _ in range(150)]
    check(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), tokenizer)


def test_odd_rows(spark, tokenizer, odd_docs):
    check(odd_docs, tokenizer)
    assert odd_docs.limit(0).select(bpe.decode(bpe.encode("text"))).count() == 0


def test_shared_chunks_are_encoded_once():
    encoder = bpe.ChunkEncoder(bpe.default_ranks(), bpe.END_OF_TEXT)
    passage = " ".join(f"word{i} and so on" for i in range(2000))
    encoder.encode("start " + passage)
    known = len(encoder.memory)
    encoder.encode("another beginning " + passage + " and an end")
    assert known > 10 and len(encoder.memory) <= known + 4
