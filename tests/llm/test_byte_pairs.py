"""Byte-pair ids and decoded texts against the tokenizers library."""

from __future__ import annotations

import os
import random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridpulse.llm import byte_pairs

ODD = ["", "a", "aaaa aaaaaaa", "<|endoftext|>", "x<|endoftext|><|endoftext|> y", "it's WE'LL 'm", "\n\n a  b \t", "\x1c\x85 　x",
       "café 東京 \U0001f600́", "new ࢏౜ letters", "a\x00b", "z" * 3001, "12 345 6.7"]


def _library(text: str) -> tuple[list[int], str]:
    full = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.VOCABULARY))
    ids = full.encode(text, add_special_tokens=False).ids
    return ids, full.decode(ids, skip_special_tokens=False)


def test_ids_and_decoded_texts_equal_the_library(spark):
    docs = spark.createDataFrame([(t, "clash") for t in [*ODD, *ODD, None]], "text string, ids string")
    coded = docs.select("text", byte_pairs.encode(F.col("text")).alias("n")).select("text", "n", byte_pairs.decode(F.col("n")).alias("back"))
    rows = coded.collect()
    assert len(rows) == 2 * len(ODD) + 1
    for text, ids, back in rows:
        assert (np.frombuffer(ids, "<u4").tolist(), back) == _library(text or ""), text
    assert docs.limit(0).select(byte_pairs.encode(F.col("text"))).count() == 0


def test_random_texts_and_forgotten_words(monkeypatch):
    monkeypatch.setattr(byte_pairs, "WORDS_KEPT", 50)
    pairs, full = byte_pairs.load_pairs(os.environ["TOKENIZER_DIR"]), random.Random(4)
    texts = ["".join(full.choices("aabnett  \n'1.é", k=full.randrange(60))) for _ in range(600)]
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.VOCABULARY))
    for start in range(0, 600, 100):
        part = texts[start:start + 100]
        want = [e.ids for e in library.encode_batch(part, add_special_tokens=False)]
        assert [np.frombuffer(ids, "<u4").tolist() for ids in pairs.encode(part)] == want
