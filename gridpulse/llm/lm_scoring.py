"""Language-model scoring: a hidden Markov model over words, trained and applied to a whole corpus.

Words are white-space separated with A-Z in lower case; every text ends with one end token.  The hidden states
emit word classes: each very frequent word is a class of its own, all others fall into a fixed number of
hashed classes and are emitted from their class by their smoothed counts.  So the state tables have a fixed size while
the word counts grow with the corpus.

Training starts from a few rounds on a bounded sample and continues with Baum-Welch passes over all training
documents: each task adds up expected counts over its texts, cut into segments, and Spark sums them
across partitions.  Scoring runs the scaled forward recursion over each whole text, which gives its
exact likelihood.  Counts of frequent words travel with the tasks; the rest are joined by word.

A missing text is empty and holds only its end token.  Repeated rows are scored alike and all returned.  Without any training
document every word is unknown and the states are uniform.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.llm.common import fold, read_table
from gridpulse.session import checkpointed

STATES = 6
OWN_CLASSES = 8192           # most frequent tokens, each a class of its own
HASHED_CLASSES = 4096
KNOWN_WORDS = 1 << 18        # most frequent tokens whose counts travel with the tasks
PASSES = 2                   # Baum-Welch passes over all training documents
START_DOCS, START_ROUNDS = 400, 15
SEGMENT = 256                # tokens of a training segment
BATCH_TOKENS = 250_000
COMBINED_WORDS = 300_000     # distinct words a task counts before it hands them on
HELD_OUT = 1                 # the fold of five that is not learned from
END = b""                    # the end token; no word is empty


def tokens(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text with A-Z lower-cased, then the end token."""
    return [*(text or b"").lower().split(), END]


def count_words(texts: DataFrame) -> DataFrame:
    """``word, c`` over all rows of the binary column ``text``, combined within each task first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        flush = lambda: pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())],
                                                   names=["word", "c"])
        for batch in batches:
            for text in batch["text"]:
                counts.update(tokens(text.as_py()))
                if len(counts) > COMBINED_WORDS:
                    yield flush()
                    counts.clear()
        yield flush()

    return texts.select("text").mapInArrow(count, "word binary, c bigint").groupBy("word").agg(F.sum("c").alias("c"))


@dataclass
class Vocabulary:
    """Counts of the frequent tokens, and the size of every hashed class."""

    total: int
    distinct: int
    log_counts: dict[bytes, tuple[int, float]]       # token: its class and log10(count + 0.5)
    class_logs: np.ndarray                           # log10 of the smoothed size of each hashed class

    def class_of(self, word: bytes) -> int:
        found = self.log_counts.get(word)
        return found[0] if found else OWN_CLASSES + crc32(word) % HASHED_CLASSES


def _least_count(words: DataFrame, most: int = KNOWN_WORDS) -> int:
    """The least count that at most ``most`` tokens reach, found from how many tokens have each count."""
    reached = 0
    for c, n in words.groupBy("c").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("c")).toLocalIterator():
        reached += n
        if reached > most:
            return c + 1
    return 0


def build_vocabulary(words: DataFrame) -> Vocabulary:
    """The vocabulary of a table of word counts."""
    total, distinct = words.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("c")).first()
    top = sorted(((bytes(r["word"]), r["c"]) for r in words.where(F.col("c") >= _least_count(words)).collect()), key=lambda x: (-x[1], x[0]))
    known = {w: (i if i < OWN_CLASSES else OWN_CLASSES + crc32(w) % HASHED_CLASSES, float(np.log10(c + 0.5)))
             for i, (w, c) in enumerate(top)}
    sizes = np.full(HASHED_CLASSES, 0.5)             # room for words never seen
    for r in words.groupBy((F.crc32("word") % HASHED_CLASSES).alias("k")).agg(F.sum(F.col("c") + 0.5).alias("n")).collect():
        sizes[r["k"]] += r["n"]
    for w, c in top[:OWN_CLASSES]:
        sizes[crc32(w) % HASHED_CLASSES] -= c + 0.5
    return Vocabulary(total, distinct, known, np.log10(np.maximum(sizes, 0.5)))


class HiddenMarkov:
    """Start, transition and emission probabilities with the scaled recursions over many sequences at once."""

    def __init__(self, start: np.ndarray, middle: np.ndarray, moves: np.ndarray, emit: np.ndarray):
        self.start, self.middle, self.moves, self.emit = start, middle, moves, emit      # emit: (classes, states)

    @classmethod
    def at_random(cls, states: int = STATES, classes: int = OWN_CLASSES + HASHED_CLASSES) -> HiddenMarkov:
        rng = np.random.default_rng(5)
        emit = rng.uniform(0.5, 1.5, (classes, states))
        even = np.full(states, 1 / states)
        return cls(even, even, 0.8 * np.eye(states) + 0.2 / states, emit / emit.sum(0))

    def forward(self, classes: np.ndarray, offsets: np.ndarray, lengths: np.ndarray, first: np.ndarray,
                keep: np.ndarray | None = None, scales: np.ndarray | None = None) -> np.ndarray:
        """Natural log likelihood of each sequence, given longest first.

        ``keep`` and ``scales``, if given, receive the scaled state probabilities and factors of every token.
        """
        logs = np.zeros(len(lengths))
        alive = len(lengths) - np.searchsorted(lengths[::-1], np.arange(lengths[0] if len(lengths) else 0), "right")
        alpha = np.where(first[:, None], self.start, self.middle)
        for t, n in enumerate(alive):
            at = offsets[:n] + t
            alpha = (alpha[:n] @ self.moves if t else alpha[:n]) * self.emit[classes[at]]
            scale = alpha.sum(1)
            alpha /= scale[:, None]
            logs[:n] += np.log(scale)
            if keep is not None:
                keep[at], scales[at] = alpha, scale
        return logs

    def log10_likelihoods(self, texts: list[np.ndarray]) -> np.ndarray:
        """The exact log10 likelihood of each whole sequence of class ids."""
        lengths = np.array([len(t) for t in texts])
        order = np.argsort(-lengths, kind="stable")
        logs = np.empty(len(texts))
        logs[order] = self.forward(np.concatenate(texts), (np.cumsum(lengths) - lengths)[order], lengths[order],
                                   np.ones(len(texts), bool))
        return logs / np.log(10)

    def expected(self, classes: np.ndarray, offsets: np.ndarray, lengths: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Expected counts: one row per class, then the transitions' rows, then the starts."""
        states = len(self.start)
        alphas, scales = np.empty((len(classes), states)), np.empty(len(classes))
        self.forward(classes, offsets, lengths, first, alphas, scales)
        betas = np.ones((len(classes), states))
        for t in range(lengths[0] - 2, -1, -1):
            at = offsets[:np.count_nonzero(lengths > t + 1)] + t
            after = self.emit[classes[at + 1]] * betas[at + 1] / scales[at + 1, None]
            betas[at] = after @ self.moves.T
        gamma = alphas * betas
        inner = np.ones(len(classes), bool)
        inner[offsets] = False                       # tokens with one before them in their segment
        at = np.flatnonzero(inner)
        after = self.emit[classes[at]] * betas[at] / scales[at, None]
        moves = (alphas[at - 1].T @ after) * self.moves
        emit = np.stack([np.bincount(classes, gamma[:, s], len(self.emit)) for s in range(states)], 1)
        return np.vstack([emit, moves, gamma[offsets[first]].sum(0)])

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> HiddenMarkov:
        """Parameters from summed expected counts, smoothed so that nothing is impossible."""
        states = counts.shape[1]
        emit, moves, start = counts[:-states - 1], counts[-states - 1:-1] + 0.1, counts[-1] + 0.1
        shared = emit.sum(1, keepdims=True) + 0.5
        emit = emit + 0.01 * emit.sum(0) * shared / shared.sum() + 1e-6
        middle = emit.sum(0)
        return cls(start / start.sum(), middle / middle.sum(), moves / moves.sum(1, keepdims=True), emit / emit.sum(0))


def _segments(texts: Iterator[bytes | None], class_of: Callable[[bytes], int]) -> Iterator[tuple]:
    """Texts as batches of class ids cut into segments: ``classes, offsets, lengths, first``, longest first."""
    parts: list[np.ndarray] = []
    held = 0
    for text in texts:
        words = tokens(text)
        parts.append(np.fromiter(map(class_of, words), np.int64, len(words)))
        held += len(words)
        if held >= BATCH_TOKENS:
            yield _cut(parts)
            parts, held = [], 0
    if parts:
        yield _cut(parts)


def _cut(parts: list[np.ndarray]) -> tuple:
    sizes = np.array([len(p) for p in parts])
    pieces = -(-sizes // SEGMENT)
    number = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    offsets = np.repeat(np.cumsum(sizes) - sizes, pieces) + number * SEGMENT
    lengths = np.minimum(np.repeat(sizes, pieces) - number * SEGMENT, SEGMENT)
    order = np.argsort(-lengths, kind="stable")
    return np.concatenate(parts), offsets[order], lengths[order], (number == 0)[order]


def baum_welch_pass(texts: DataFrame, model: HiddenMarkov, vocabulary) -> HiddenMarkov:
    """One pass over the binary column ``text``: expected counts per task, summed per row across partitions."""
    shared = texts.sparkSession.sparkContext.broadcast(model)
    states = len(model.start)
    names = [f"s{i}" for i in range(states)]

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, hmm = None, shared.value
        rows = (t.as_py() for batch in batches for t in batch["text"])
        for segments in _segments(rows, vocabulary.value.class_of):
            found = hmm.expected(*segments)
            counts = found if counts is None else counts + found
        if counts is not None:
            used = np.flatnonzero(counts.any(1))
            yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, counts[used].T)], names=["row", *names])

    found = texts.select("text").mapInArrow(expect, "row bigint, " + ", ".join(f"{n} double" for n in names))
    counts = np.zeros((len(model.emit) + states + 1, states))
    for r in found.groupBy("row").agg(*[F.sum(n).alias(n) for n in names]).collect():
        counts[r["row"]] = r[1:]
    return HiddenMarkov.from_counts(counts)


def train_model(texts: DataFrame, vocabulary, passes: int = PASSES) -> HiddenMarkov:
    """A model started on a sample chosen by hash and refined on all rows of the binary column ``text``."""
    key = F.xxhash64("text").alias("key")
    chosen = [r["key"] for r in texts.select(key).distinct().orderBy("key").limit(START_DOCS).collect()]
    sample = [r["text"] for r in texts.where(key.isin(chosen)).groupBy(key).agg(F.min("text").alias("text")).orderBy("key").collect()]
    model = HiddenMarkov.at_random()
    if not sample:
        return model
    batches = list(_segments((s and bytes(s) for s in sample), vocabulary.value.class_of))
    for _ in range(START_ROUNDS):
        model = HiddenMarkov.from_counts(sum(model.expected(*b) for b in batches))
    for _ in range(passes):
        model = baum_welch_pass(texts, model, vocabulary)
    return model


_PARTS = ["copies", "n_tokens", "n_known", "base", "model"]


def score_texts(docs: DataFrame, learn_from: Column, passes: int = PASSES) -> DataFrame:
    """Model and word-frequency scores of every row of ``docs`` (``doc_id``, ``text``), learned where ``learn_from`` holds.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``, scores as log10 probabilities.
    """
    docs = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    training = docs.where(learn_from)
    words = checkpointed(count_words(training))
    context = docs.sparkSession.sparkContext
    counts = build_vocabulary(words)
    vocabulary = context.broadcast(counts)
    model = context.broadcast(train_model(training, vocabulary, passes))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, hmm, class_logs = vocabulary.value.log_counts, model.value, vocabulary.value.class_logs
        for batch in batches:
            at = 0
            while at < batch.num_rows:
                begun, held, classes, sums, rare = at, 0, [], [], []
                while at < batch.num_rows and held < BATCH_TOKENS:
                    words_ = tokens(batch["text"][at].as_py())
                    found = [known.get(w) or (OWN_CLASSES + crc32(w) % HASHED_CLASSES, None) for w in words_]
                    ids = np.fromiter((c for c, _ in found), np.int64, len(found))
                    logs = np.array([x for _, x in found], float)            # not a number where the count is not known here
                    hashed, here = ids >= OWN_CLASSES, ~np.isnan(logs)
                    rare.extend((at, w, n) for w, n in Counter(words_[i] for i in np.flatnonzero(~here)).items())
                    classes.append(ids)
                    sums.append((1, len(ids), here.sum(), logs[here].sum(),
                                 logs[hashed & here].sum() - class_logs[ids[hashed] - OWN_CLASSES].sum()))
                    held += len(ids)
                    at += 1
                whole = np.array(sums, float)
                whole[:, 4] += hmm.log10_likelihoods(classes)
                # A whole document's row meets no word: its key starts with a byte that no text holds.
                keys = [b"\xff%d" % k.as_py() for k in batch["key"].slice(begun, at - begun)]
                yield rows_of(batch, np.arange(begun, at), keys, np.zeros(at - begun, np.int64), whole)
                if rare:
                    rows, missing, n = zip(*rare)
                    yield rows_of(batch, np.array(rows), missing, np.array(n, np.int64), np.zeros((len(rows), len(_PARTS))))

    def rows_of(batch, chosen, words_, n, parts_) -> pa.RecordBatch:
        take = pa.array(chosen)
        return pa.RecordBatch.from_arrays(
            [batch["doc_id"].take(take), batch["key"].take(take), pa.array(words_, pa.binary()), pa.array(n), *map(pa.array, parts_.T)],
            names=["doc_id", "key", "word", "n", *_PARTS])

    parts = (docs.select("doc_id", F.xxhash64("text").alias("key"), "text")
             .mapInArrow(score, f"doc_id {id_type}, key bigint, word binary, n bigint, " + ", ".join(f"{p} double" for p in _PARTS)))
    joined = parts.join(words, "word", "left")
    rare = F.col("n") * F.log10(F.coalesce("c", F.lit(0)) + 0.5)
    more = {"n_known": F.when(F.col("c").isNotNull(), F.col("n")).otherwise(0), "base": rare, "model": rare}
    summed = joined.groupBy("doc_id", "key").agg(*[F.sum(F.col(p) + more[p] if p in more else F.col(p)).alias(p) for p in _PARTS])
    # Rows that repeat an id and its text were summed together: share the sums out again.
    each = summed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    share = {p: F.col(p) / F.col("copies") for p in _PARTS}
    norm = float(np.log10(counts.total + 0.5 * (counts.distinct + 1)))
    return each.select("doc_id", F.round(share["n_tokens"]).cast("bigint").alias("n_tokens"),
                       F.round(share["n_known"]).cast("bigint").alias("n_known"),
                       F.lit(counts.total).cast("bigint").alias("train_tokens"),
                       (share["base"] - F.round(share["n_tokens"]) * norm).alias("base_score"), share["model"].alias("score"))


def lm_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every stored document, learned from the documents outside the held-out fold."""
    held_out = fold("doc_id", 5) == HELD_OUT
    scored = score_texts(read_table(spark, folder, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
