"""Byte-pair encoding and decoding with an index from each pair of symbols to all its positions.

Each task splits its texts into words and lays out those that it meets for the first time, symbol behind symbol.  An
index maps every pair that the vocabulary can merge to all positions where it stands.  The lowest rank in the index is
merged at all its positions at once, and only the neighbouring pairs change their entries, until no pair is left.  Since
a pair ranks behind the merges that made its parts, as in every trained vocabulary, this gives each word
the ids that merging it alone gives.

Ids and decoded texts equal those of the tokenizers library for the same file.  A missing or empty text has no ids, and
missing ids decode to the empty text.  Every row is encoded on its own, repeated rows and an empty table included.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cache
from heapq import heapify, heappop, heappush
from itertools import count, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.llm.common import TOKENIZER_DIR, as_bytes, read_table

VOCABULARY = "byte_bpe_50k.json"
# How byte-level vocabularies split text into words before merging.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Encoded words that a task remembers; beyond that it starts anew.
WORDS_KEPT = 400_000
# Symbols that are none: around words, and where a merge took one away.
EDGE, GONE = -1, -2


def byte_letters() -> list[str]:
    """The character that stands for each byte in a vocabulary file: itself if printable, else one from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)]


class BytePairs:
    """A vocabulary file of the tokenizers library, ready to encode and decode."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            file = json.load(f)
        ids, letters = file["model"]["vocab"], byte_letters()
        pairs = [m if isinstance(m, list) else m.split(" ") for m in file["model"]["merges"]]
        self.byte_ids = np.array([ids[letter] for letter in letters])
        self.merges = [(ids[a], ids[b], ids[a + b]) for a, b in pairs]
        self.added = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.added_pattern = regex.compile("|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) or r"(?!)")
        of_letter = {letter: b for b, letter in enumerate(letters)}
        self.spelled = [b""] * (1 + max([*ids.values(), *self.added.values()]))
        for token, number in (ids | self.added).items():
            known = all(c in of_letter for c in token)
            self.spelled[number] = bytes(of_letter[c] for c in token) if known else token.encode()
        self.width = len(self.spelled) + 1                      # one more, so that an edge makes no pair
        keys = np.array([a * self.width + b for a, b, _ in self.merges] + [np.iinfo(np.int64).max])
        self.pair_ranks = np.argsort(keys)
        self.pair_keys = keys[self.pair_ranks]
        self.forget()

    def split(self, text: str) -> list[str]:
        """The words of a text; tokens added to the vocabulary are words of their own."""
        found, at = [], 0
        for token in self.added_pattern.finditer(text):
            found += [*_words(text[at:token.start()]), token[0]]
            at = token.end()
        return found + _words(text[at:])

    def ranked(self, places: np.ndarray, symbols: np.ndarray, right: np.ndarray) -> list[tuple[int, np.ndarray]]:
        """The places where a pair begins that can be merged, grouped by the pair's rank."""
        keys = symbols[places] * self.width + symbols[right[places]]
        at = np.searchsorted(self.pair_keys, keys)
        mergeable = self.pair_keys[at] == keys
        places, ranks = places[mergeable], self.pair_ranks[at[mergeable]]
        order = np.argsort(ranks, kind="stable")
        places, ranks = places[order], ranks[order]
        cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
        return [(int(ranks[a]), places[a:b]) for a, b in zip(cuts, cuts[1:]) if a < b]

    def merge(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, as little-endian unsigned 32-bit integers."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(lengths + 1) - lengths               # an edge stands before each word, and one at the end
        letters = np.frombuffer(b"".join(words), np.uint8)
        symbols = np.full(len(letters) + len(words) + 1, EDGE, np.int64)
        symbols[np.arange(len(letters)) + np.repeat(np.arange(1, len(words) + 1), lengths)] = self.byte_ids[letters]
        left, right = np.arange(-1, len(symbols) - 1), np.arange(1, len(symbols) + 1)
        index = {rank: [places] for rank, places in self.ranked(np.arange(len(symbols) - 1), symbols, right)}
        heapify(active := list(index))
        while active:
            rank = heappop(active)
            found, (a, b, merged) = index.pop(rank), self.merges[rank]
            places = found[0] if len(found) == 1 else np.unique(np.concatenate(found))
            places = places[(symbols[places] == a) & (symbols[right[places]] == b)]      # others were merged meanwhile
            if a == b and len(places) > 1:
                places = _apart(places, right)
            if not len(places):
                continue
            taken = right[places]
            after = right[taken]
            symbols[places], symbols[taken] = merged, GONE
            right[places] = after
            left[after] = places
            for new, changed in self.ranked(np.concatenate([left[places], places]), symbols, right):
                if new not in index:
                    index[new] = []
                    heappush(active, new)
                index[new].append(changed)
        kept = symbols >= 0
        ends = (4 * np.concatenate([[0], np.cumsum(kept)])).tolist()
        ids = symbols[kept].astype("<u4").tobytes()
        return [ids[ends[a]:ends[b]] for a, b in zip(starts.tolist(), (starts + lengths).tolist())]

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text; all words that were not met before are merged together."""
        if len(self.numbers) > WORDS_KEPT:
            self.forget()
        numbers, known, rows = self.numbers, len(self.numbers), []
        for text in texts:
            rows.append(np.fromiter(map(numbers.__getitem__, self.split(text)), np.uint32))
        self.ids += self.merge([word.encode() for word in islice(numbers, known, None)])
        for row in rows:
            yield b"".join(map(self.ids.__getitem__, row.tolist()))

    def forget(self) -> None:
        """Start the list of known words anew, with the tokens that are no words."""
        self.numbers = defaultdict(count().__next__)            # a new word gets the next number
        for token in self.added:
            self.numbers[token]
        self.ids = [np.uint32(number).tobytes() for number in self.added.values()]

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.spelled.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def _apart(places: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Every second of neighbouring places, from the left: a run of equal symbols merges two by two."""
    order = np.arange(len(places))
    first = np.concatenate([[True], right[places[:-1]] != places[1:]])
    return places[(order - np.maximum.accumulate(np.where(first, order, 0))) % 2 == 0]


def _words(text: str) -> list[str]:
    if text.isascii() or not any(unicodedata.category(c) == "Cn" for c in set(text)):
        return WORD.findall(text)
    # Libraries disagree on the kind of characters that are newer than their Unicode tables.
    from tokenizers.pre_tokenizers import ByteLevel

    return [text[a:b] for _, (a, b) in ByteLevel(add_prefix_space=False).pre_tokenize_str(text)]


@cache
def load_pairs(folder: str, name: str = VOCABULARY) -> BytePairs:
    """The vocabulary file ``name``; a process loads it once."""
    return BytePairs(os.path.join(folder, name))


def encode(text: Column, tokenizer_dir: str = TOKENIZER_DIR) -> Column:
    """The token ids of each text, as little-endian unsigned 32-bit integers in one binary value."""
    def ids(texts: pa.Array) -> pa.Array:
        pairs = load_pairs(tokenizer_dir)
        return pa.array(pairs.encode(t.decode("utf-8", "replace") for t in as_bytes(texts)), pa.binary())

    ids.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(ids, "binary")(text.cast("string").cast("binary"))


def decode(ids: Column, tokenizer_dir: str = TOKENIZER_DIR) -> Column:
    """The text that token ids, written as ``encode`` writes them, stand for."""
    def texts(rows: pa.Array) -> pa.Array:
        pairs = load_pairs(tokenizer_dir)
        return pa.array(map(pairs.decode, as_bytes(rows)), pa.string())

    texts.__annotations__ = {"rows": pa.Array, "return": pa.Array}
    return F.arrow_udf(texts, "string")(ids)


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored document encoded and decoded again: its number of tokens, and digests of its ids and decoded text."""
    docs = read_table(spark, folder, "documents").select("doc_id", encode(F.col("text")).alias("ids"))
    return (docs.select("doc_id", "ids", decode(F.col("ids")).alias("decoded"))
            .select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                    F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256")))
