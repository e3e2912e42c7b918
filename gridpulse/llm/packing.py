"""Packing: documents cut and packed into fixed-length token sequences with little padding.

Each task packs the documents of its partition as they arrive.  Whole windows are cut from long
documents first.  What remains of each document goes, unbroken, to the fill level that leaves the
sum of squared counts of partly filled windows smallest; the counts live in one array with an
entry per level.  That keeps levels evenly used, so a matching remainder is usually
at hand and windows close exactly full.  At the end of a partition the few windows still open are joined,
and cut into full windows and lengths that are powers of two, which need no padding.

A missing text is empty: it yields one piece with the end token.  Repeated rows are packed each on its own.
The same partition always packs alike, so a retried task repeats its result.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.llm.common import TOKENIZER_DIR, batches_of, load_ranks, read_table

WINDOW = 2048
END_TOKEN = 1
END_OF_TEXT = "<|endoftext|>"
PIECE_COLUMNS = {"start": "bigint", "length": "bigint", "doc_tokens": "bigint", "sequence_id": "bigint",
                 "offset": "bigint", "ids": "binary"}

# White space as vocabularies know it, and the places before the last of several such characters in front of a word:
# that character belongs to the word, and those before it stand alone.
SPACE = r"[^\S\x1c-\x1f]"
RUN_ENDS = re.compile(rf"(?<={SPACE})(?={SPACE}(?!{SPACE}).)", re.DOTALL)


@cache
def load_encoder(folder: str, name: str = "byte_bpe_50k") -> Callable[[str], np.ndarray]:
    """Text to token ids as the tokenizer file ``<name>.json`` gives them, without added tokens.

    Ordinary texts go through the same vocabulary stored as merge ranks, which is several times as fast.
    """
    from tokenizers import Tokenizer

    @cache
    def full() -> Tokenizer:
        return Tokenizer.from_file(os.path.join(folder, f"{name}.json"))

    def encode(text: str) -> np.ndarray:
        if END_OF_TEXT in text:
            return np.array(full().encode(text, add_special_tokens=False).ids, "<u4")
        ranked = load_ranks(folder, name).encode_ordinary
        return np.array([i for part in RUN_ENDS.split(text) for i in ranked(part)], "<u4")

    return encode


class SumOfSquaresPacker:
    """Packs pieces into windows of ``size`` tokens; closed windows are returned as lists of pieces."""

    def __init__(self, size: int):
        self.size = size
        self.counts = np.zeros(size + 1, np.int64)     # open windows per fill level
        self.open: dict[int, list[list]] = {}

    def place(self, piece: tuple, length: int) -> list | None:
        """Put an unbroken piece where the squared counts stay smallest; the window, if that fills it."""
        size, counts = self.size, self.counts
        # Moving a window from level h to h + length changes the sum by 2 (c[h + length] - c[h]) + 2;
        # a window that becomes full leaves the levels, a new one only joins them.
        change = 2 * (counts[length:size + 1] - counts[:size + 1 - length]) + 2
        change[-1] = 1 - 2 * counts[size - length]
        change[counts[:size + 1 - length] == 0] = np.iinfo(np.int64).max
        change[0] = 2 * counts[length] + 1 if length < size else -1
        level = int(np.argmin(change))
        window = self.open[level].pop() if level else []
        self.counts[level] -= bool(level)
        window.append(piece)
        if level + length == size:
            return window
        self.open.setdefault(level + length, []).append(window)
        self.counts[level + length] += 1
        return None

    def rest(self) -> Iterator[tuple]:
        """The pieces of the windows still open, fullest first."""
        for level in sorted(self.open, reverse=True):
            for window in self.open[level]:
                yield from window


def _without_padding(pieces: Iterator[tuple], size: int) -> Iterator[list]:
    """Pieces cut anew into full windows, then into windows whose lengths are powers of two."""
    pieces = list(pieces)
    left = sum(len(p[-1]) for p in pieces)
    room, window = 0, []
    for *head, start, ids in pieces:
        while len(ids):
            if not room:
                room = size if left >= size else 1 << (left.bit_length() - 1)
                left -= room
            take = ids[:room]
            window.append((*head, start, take))
            start, ids, room = start + len(take), ids[len(take):], room - len(take)
            if not room:
                yield window
                window = []


def pack_partition(docs: Iterator[tuple], encode: Callable[[str], np.ndarray], size: int) -> Iterator[list]:
    """Windows of pieces ``(id, doc_tokens, start, ids)`` from rows ``(id, text)``."""
    packer = SumOfSquaresPacker(size)
    for key, text in docs:
        ids = np.append(encode(text or ""), np.uint32(END_TOKEN)).astype("<u4")
        whole = len(ids) - len(ids) % size
        for start in range(0, whole, size):
            yield [(key, len(ids), start, ids[start:start + size])]
        if whole < len(ids):
            # A copy, so that a waiting piece doesn't keep its whole document in memory.
            full = packer.place((key, len(ids), whole, ids[whole:].copy()), len(ids) - whole)
            if full:
                yield full
    yield from _without_padding(packer.rest(), size)


def pack_documents(docs: DataFrame, id_column: str = "doc_id", window: int = WINDOW,
                   tokenizer_dir: str = TOKENIZER_DIR) -> DataFrame:
    """One row per piece of a document: where it lies in its document and in its sequence.

    ``start`` counts the document's tokens before the piece, ``offset`` the sequence's; ``ids`` holds
    the token ids as little-endian unsigned 32-bit integers, ``doc_tokens`` the document's token
    count with its end token.
    """
    rows = docs.select(F.col(id_column).alias("key"), F.col("text").cast("string").alias("text"),
                       F.spark_partition_id().alias("part"))
    id_type = rows.schema["key"].dataType

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict = {}

        def texts() -> Iterator[tuple]:
            for batch in batches:
                seen.setdefault("part", batch["part"][0].as_py() if batch.num_rows else 0)
                seen.setdefault("key", batch.schema.field("key").type)
                for key, text in zip(batch["key"], batch["text"]):
                    yield key.as_py(), text.as_py()

        def pieces() -> Iterator[tuple]:
            for n, filled in enumerate(pack_partition(texts(), load_encoder(tokenizer_dir), window)):
                offset = 0
                for key, total, start, ids in filled:
                    yield key, start, len(ids), total, (seen["part"] << 40) + n, offset, ids.tobytes()
                    offset += len(ids)

        first = next(rows_out := pieces(), None)
        if first is not None:
            types = [seen["key"], *[pa.int64()] * 5, pa.binary()]
            yield from batches_of(_chain(first, rows_out), [id_column, *PIECE_COLUMNS], types, 500)

    return rows.mapInArrow(pack, f"`{id_column}` {id_type.simpleString()}, "
                           + ", ".join(f"`{c}` {t}" for c, t in PIECE_COLUMNS.items()))


def _chain(first: tuple, rest: Iterator[tuple]) -> Iterator[tuple]:
    yield first
    yield from rest


def packing(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored document packed into sequences, with a checksum of each piece's ids."""
    pieces = pack_documents(read_table(spark, folder, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
