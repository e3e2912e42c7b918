"""Pieces that the corpus operators share: table reads, Arrow columns and stored results."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TOKENIZER_DIR = os.environ.get("TOKENIZER_DIR", "")


# How a byte-level vocabulary splits text into words, but for runs of white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"


@cache
def load_ranks(folder: str, name: str = "byte_bpe_50k"):
    """The vocabulary ``<name>.tiktoken`` as an encoding that splits by ``SPLIT``; a process loads it once, for all operators."""
    import tiktoken

    with open(os.path.join(folder, f"{name}.tiktoken"), "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding(name, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One stored table of a dataset folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def fold(id_column: str, modulus: int) -> Column:
    """The fold of a row: CRC-32 of the id written as text, modulo ``modulus``.

    A missing id counts as the empty text, so such rows share one fold.
    """
    return F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit("")).cast("binary")) % modulus


def as_bytes(column: pa.Array) -> Iterator[bytes]:
    """The values of a binary column one by one; a missing value is empty."""
    for value in column:
        yield value.as_py() or b""


def batches_of(rows: Iterator[tuple], names: list[str], types: list[pa.DataType],
               size: int = 50_000) -> Iterator[pa.RecordBatch]:
    """Row tuples as Arrow batches of at most ``size`` rows."""
    block: list[tuple] = []
    schema = pa.schema(list(zip(names, types)))
    for row in rows:
        block.append(row)
        if len(block) >= size:
            yield _batch(block, schema)
            block = []
    if block:
        yield _batch(block, schema)


def _batch(block: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*block), schema)], schema=schema)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit fingerprint per word that is the same in every process."""
    import xxhash

    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A fingerprint of each run of ``n`` consecutive items."""
    size = len(hashes) - n + 1
    if size <= 0:
        return np.empty(0, np.uint64)
    out = hashes[:size].copy()
    for i in range(1, n):
        out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + size]
    return mix64(out)


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of Arrow batches as tuples, one by one."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))
