"""Suffix-array dedup: removes every byte of a long string that also occurs elsewhere, by prefix doubling.

A suffix array would rank the text from every position by ever longer prefixes.  Only repeats of at
least the threshold length matter here, so positions are ranked in runs: each window of threshold length
is represented by the position in it with the least fingerprint.  Equal windows share that position, wherever they
occur, so a run of neighbouring windows is one row.

Each round ranks the rows by a pair: the fingerprint of the string that all windows of a run share, and that
of the string they span.  Spark brings equal pairs together.  A run whose first rank is unique holds no repeat
and drops out; if the whole pair repeats, all its windows do.  What is left is cut into shorter runs, whose shared strings are
longer, until runs are single windows of exactly the threshold.  Copies of a run go on as one.

Texts are compared as UTF-8 bytes, and matches never cross documents.  A missing text is empty; texts below the threshold are
kept whole.  Repeated rows repeat each other's strings and lose them all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.llm.common import mix64, read_table
from gridpulse.operators.joins import broadcast_if_small
from gridpulse.session import checkpointed

THRESHOLD = 200
GRAM = 64                # bytes whose fingerprint picks a window's position
RUNS = (16, 1)           # windows per run in the later rounds

_RUN = ["start", "size", "anchor"]
_RANKS = ["shared", "spanned"]
_BASES = (0x5851F42D4C957F2D, 0x2545F4914F6CDD1D)


class Fingerprints:
    """Fingerprints of any substrings of one text, from running sums of weighted byte codes."""

    _codes = mix64(np.arange(1, 257, dtype=np.uint64))
    _powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def __init__(self, text: np.ndarray, base: int):
        grown, back = self._powers.get(base, (np.ones(1, np.uint64),) * 2)
        if len(grown) <= len(text):
            size = 2 * len(text) + 1
            powers = lambda b: np.multiply.accumulate(np.r_[np.uint64(1), np.full(size, b, np.uint64)])
            grown, back = self._powers[base] = powers(base), powers(pow(base, -1, 1 << 64))
        self.back = back
        self.sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(self._codes[text] * grown[:len(text)], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix64((self.sums[end] - self.sums[start]) * self.back[start])

    def every(self, length: int) -> np.ndarray:
        """Fingerprints of all substrings of one length, in order."""
        n = len(self.sums) - length
        return mix64((self.sums[length:] - self.sums[:n]) * self.back[:n])


def first_runs(text: np.ndarray, threshold: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs of windows that share their least gram: ``(start, size, anchor)`` and ranks, one column per run."""
    one, two = (Fingerprints(text, b) for b in _BASES)
    grams, windows = one.every(gram), len(text) - threshold + 1
    least, span, width = grams, 1, threshold - gram + 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[:windows], least[width - span:width - span + windows])
    # A new run begins where the least gram changes, and behind a window that starts with it.
    start = np.flatnonzero(np.r_[True, (least[1:] != least[:-1]) | (grams[:windows - 1] == least[:-1])])
    size = np.diff(np.r_[start, windows])
    # The anchor is the first position of the least gram within the run's first window.
    places = np.flatnonzero(np.isin(grams, least[start]))
    order = np.lexsort((places, grams[places]))
    keys, places = grams[places][order], places[order]
    at = _first_at_least(keys, places, least[start], start)
    return np.stack([start, size, places[at]]), np.stack([least[start], _spanned(two, start, size, places[at], threshold)])


def _first_at_least(keys: np.ndarray, places: np.ndarray, wanted: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Per wanted key, the index of its first place not before ``start``; keys are sorted, then places."""
    low, high = np.searchsorted(keys, wanted, "left"), np.searchsorted(keys, wanted, "right")
    while (open_ := low < high).any():
        middle = (low + high) // 2
        before = open_ & (places[np.minimum(middle, len(places) - 1)] < start)
        low, high = np.where(before, middle + 1, low), np.where(open_ & ~before, middle, high)
    return low


def _spanned(prints: Fingerprints, start: np.ndarray, size: np.ndarray, anchor: np.ndarray, threshold: int) -> np.ndarray:
    """Rank of all that a run covers: its string, its length and where the anchor lies in it."""
    place = ((anchor - start) * 4096 + size).astype(np.uint64)
    return mix64(prints(start, start + size - 1 + threshold) + place)


def shorter_runs(text: np.ndarray, runs: np.ndarray, threshold: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs cut where the distance to their anchor passes a multiple of ``width``, with their ranks."""
    one, two = (Fingerprints(text, b) for b in _BASES)
    start, size, anchor = (np.repeat(r, runs[1]) for r in runs)
    number = np.arange(len(start)) - np.repeat(np.cumsum(runs[1]) - runs[1], runs[1])
    window, part = start + number, (anchor - start - number) // width
    begins = np.flatnonzero((number == 0) | np.r_[True, part[1:] != part[:-1]])
    start, anchor, part = window[begins], anchor[begins], part[begins]
    size = np.diff(np.r_[begins, len(window)])
    last = anchor - part * width                     # start of the last window that such a run can hold
    return np.stack([start, size, anchor]), np.stack([one(last, last - width + 1 + threshold),
                                                      _spanned(two, start, size, anchor, threshold)])


def _ranked(docs: DataFrame, threshold: int, gram: int, width: int | None) -> DataFrame:
    """Runs and ranks of every text: the first runs, or those in its column ``runs`` cut to ``width`` windows."""

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, runs, ranks, held = [], [], [], 0
            for i, text in enumerate(batch["text"]):
                codes = np.frombuffer(text.as_buffer() if text.is_valid else b"", np.uint8)
                if len(codes) < threshold:
                    continue
                if width is None:
                    found = first_runs(codes, threshold, gram)
                else:
                    known = batch["runs"][i].values
                    found = shorter_runs(codes, np.stack([known.field(c).to_numpy() for c in _RUN]), threshold, width)
                rows.append(np.full(found[0].shape[1], i))
                runs.append(found[0])
                ranks.append(found[1])
                held += len(rows[-1])
                if held > 200_000:
                    yield _batch(batch, rows, runs, ranks)
                    rows, runs, ranks, held = [], [], [], 0
            if rows:
                yield _batch(batch, rows, runs, ranks)

    def _batch(batch, rows, runs, ranks) -> pa.RecordBatch:
        take = pa.array(np.concatenate(rows))
        columns = [*np.concatenate(runs, 1).astype(np.int32), *np.concatenate(ranks, 1).view(np.int64)]
        return pa.RecordBatch.from_arrays([batch["doc_id"].take(take), batch["text_key"].take(take), *map(pa.array, columns)],
                                          names=["doc_id", "text_key", *_RUN, *_RANKS])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(rank, f"doc_id {id_type}, text_key int, start int, size int, anchor int, shared bigint, spanned bigint")


def _classify(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The runs whose windows all repeat, and one run of each class that may still hold repeats."""
    runs = checkpointed(runs)
    repeated = (runs.groupBy("shared").agg(F.count(F.lit(1)).alias("n"), F.min("spanned").alias("a"), F.max("spanned").alias("b"))
                .where("n > 1").select("shared", (F.col("a") != F.col("b")).alias("mixed")))
    left = checkpointed(runs.join(repeated, "shared"))
    mixed = left.where("mixed")
    classes = checkpointed(mixed.groupBy(*_RANKS).agg(
        F.count(F.lit(1)).alias("n"), *[F.first(c).alias(c) for c in ("doc_id", "text_key", *_RUN)]))
    columns = ["doc_id", "text_key", *_RUN]
    same = mixed.join(classes.where("n > 1").select(*_RANKS), _RANKS, "left_semi")
    return left.where(~F.col("mixed")).select(columns).union(same.select(columns)), classes.select(columns)


def _per_document(runs: DataFrame) -> DataFrame:
    """One row per document with the list of its runs, as many as its text has room for."""
    listed = runs.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct(*_RUN)).alias("runs"))
    return checkpointed(listed.select(F.col("doc_id").alias("__id"), F.col("text_key").alias("__key"), "runs"))


def _removed(texts: pa.Array, runs: pa.Array, threshold: int) -> pa.Array:
    """Per text, the maximal removed spans and the bytes that stay."""
    rows = []
    for text, known in zip(texts, runs):
        data = text.as_py() or b""
        if not known.is_valid:
            rows.append({"spans": [], "kept": data})
            continue
        start, size = (known.values.field(c).to_numpy() for c in _RUN[:2])
        change = np.zeros(len(data) + 1, np.int64)
        np.add.at(change, start, 1)
        np.add.at(change, start + size - 1 + threshold, -1)
        covered = np.cumsum(change)[:-1] > 0
        edges = np.flatnonzero(np.diff(np.r_[False, covered, False].astype(np.int8)))
        rows.append({"spans": [{"start": int(a), "end": int(b)} for a, b in edges.reshape(-1, 2)],
                     "kept": np.frombuffer(data, np.uint8)[~covered].tobytes()})
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    return pa.array(rows, pa.struct([("spans", pa.list_(span)), ("kept", pa.binary())]))


def remove_repeats(docs: DataFrame, threshold: int = THRESHOLD, gram: int = GRAM) -> DataFrame:
    """``doc_id, n_bytes, spans, kept`` per row of ``docs``: the removed byte spans and the bytes that stay."""
    docs = docs.select("doc_id", F.hash("text").alias("text_key"), F.col("text").cast("binary").alias("text"))

    def with_runs(found: DataFrame, how: str) -> DataFrame:
        return docs.join(found, docs["doc_id"].eqNullSafe(F.col("__id")) & (docs["text_key"] == F.col("__key")), how)

    repeats, open_runs = _classify(_ranked(docs, threshold, gram, None))
    for width in RUNS:
        # A row that repeats an id and its text would enter its runs twice: one of them is enough.
        texts = with_runs(broadcast_if_small(_per_document(open_runs)), "inner").select("doc_id", "text_key", "text", "runs")
        runs = _ranked(texts, threshold, gram, width).dropDuplicates(["doc_id", "text_key", "start"])
        more, open_runs = _classify(runs)
        repeats = repeats.union(more)

    def removed(texts: pa.Array, runs: pa.Array) -> pa.Array:
        return _removed(texts, runs, threshold)

    removed.__annotations__ = {"texts": pa.Array, "runs": pa.Array, "return": pa.Array}
    cut = F.arrow_udf(removed, "struct<spans:array<struct<start:bigint,end:bigint>>,kept:binary>")
    # Repeats grow with the corpus and touch much of it: this join always shuffles, at every size.
    done = with_runs(_per_document(repeats), "left").select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
                                             cut("text", "runs").alias("r"))
    return done.select("doc_id", "n_bytes", "r.spans", "r.kept")


def suffix_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """What repeated strings take from every stored document, with a digest of what stays."""
    cut = remove_repeats(read_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("bigint").alias("n_removed"),
                      F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
