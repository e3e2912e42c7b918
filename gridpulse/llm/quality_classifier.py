"""Quality classifier: a byte-level convolutional network, trained and run in numpy.

Learned filters slide over a document's bytes.  Their responses are max-pooled within overlapping chunks that
together cover the whole document, and the chunks' pooled vectors are averaged and combined into one
probability.  Averaging makes a document's score follow the share of it that reads badly.

The network is fitted to a bounded sample of labelled documents and then scores every whole text.
A missing or empty text is scored as a document of padding: a defined score, the same for all of them.  Labels that
are missing, or have no document, teach nothing.  Repeated rows get equal scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.llm.common import fold, read_table

WIDTH, STRIDE = 8, 4         # bytes under a filter, and between two of its positions
HALF_CHUNK = 256             # chunks are twice as long and overlap by half
EMBEDDING, FILTERS = 6, 24
TRAIN_DOCS = 4000            # labelled documents sampled for training at most
TRAIN_BYTES = 20_000         # longer documents are left out of that sample
EPOCHS = 6
THRESHOLD = 0.7
HELD_OUT = 2                 # the fold of four whose labels are never learned from
SLICE = 1 << 18              # bytes of one document convolved at once


class ByteNetwork:
    """Embedding, filters and output weights with their forward and backward passes."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        normal = lambda *shape: rng.normal(size=shape).astype(np.float32)
        self.embedding = normal(257, EMBEDDING) * 0.5           # row 256 is padding
        self.filters = normal(WIDTH * EMBEDDING, FILTERS) / np.sqrt(WIDTH * EMBEDDING)
        self.bias = np.zeros(FILTERS, np.float32)
        self.out = normal(FILTERS) * 0.1
        self.out_bias = np.zeros(1, np.float32)

    def parameters(self) -> list[np.ndarray]:
        return [self.embedding, self.filters, self.bias, self.out, self.out_bias]

    @staticmethod
    def windows(text: bytes) -> np.ndarray:
        """Byte codes under each filter position, padded to whole half-chunks: ``(positions, WIDTH)``."""
        halves = max(2, -(-len(text) // HALF_CHUNK))
        codes = np.full(halves * HALF_CHUNK + WIDTH - STRIDE, 256, np.int16)
        codes[:len(text)] = np.frombuffer(text, np.uint8)
        return np.lib.stride_tricks.sliding_window_view(codes, WIDTH)[::STRIDE]

    def responses(self, windows: np.ndarray) -> np.ndarray:
        return self.embedding[windows].reshape(len(windows), -1) @ self.filters

    def pooled_halves(self, text: bytes) -> np.ndarray:
        """Largest response of each filter in each half-chunk of a text of any length."""
        windows, step = self.windows(text), SLICE // STRIDE
        per_half = HALF_CHUNK // STRIDE
        return np.concatenate([self.responses(windows[at:at + step]).reshape(-1, per_half, FILTERS).max(1)
                               for at in range(0, len(windows), step)])

    def score(self, text: bytes) -> float:
        """The probability that a text is of good quality."""
        halves = self.pooled_halves(text)
        chunks = np.maximum(np.maximum(halves[1:], halves[:-1]) + self.bias, 0)
        return float(1 / (1 + np.exp(-(chunks.mean(0) @ self.out + self.out_bias[0]))))

    def gradients(self, texts: list[bytes], labels: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean log loss of a batch; only the winning positions carry any."""
        total = [np.zeros_like(p) for p in self.parameters()]
        g_embedding, g_filters, g_bias, g_out, g_out_bias = total
        per_half, k = HALF_CHUNK // STRIDE, np.arange(FILTERS)
        for text, label in zip(texts, labels):
            windows = self.windows(text)
            halves = self.responses(windows).reshape(-1, per_half, FILTERS)
            winner = halves.argmax(1) + per_half * np.arange(len(halves))[:, None]
            top = halves.max(1)
            later = top[1:] > top[:-1]
            winner = np.where(later, winner[1:], winner[:-1])                  # (chunks, filters)
            chunks = np.maximum(np.maximum(top[1:], top[:-1]) + self.bias, 0)
            mean = chunks.mean(0)
            error = (1 / (1 + np.exp(-(mean @ self.out + self.out_bias[0]))) - label) / len(texts)
            g_out += error * mean
            g_out_bias += error
            g = (error / len(chunks)) * self.out * (chunks > 0)
            g_bias += g.sum(0)
            codes = windows[winner]                                            # (chunks, filters, WIDTH)
            inputs = self.embedding[codes].reshape(*winner.shape, -1)
            g_filters += np.einsum("ck,ckw->wk", g, inputs, optimize=True)
            back = (g[:, :, None] * self.filters.T[k]).reshape(-1, EMBEDDING)
            flat = codes.reshape(-1)
            for e in range(EMBEDDING):
                g_embedding[:, e] += np.bincount(flat, back[:, e], 257).astype(np.float32)
        return total


def train_network(texts: list[bytes], labels: np.ndarray, epochs: int = EPOCHS, batch: int = 32,
                  rate: float = 0.01, seed: int = 7) -> ByteNetwork:
    """Fit a network by Adam on shuffled batches."""
    net, rng = ByteNetwork(seed), np.random.default_rng(seed)
    first = [np.zeros_like(p) for p in net.parameters()]
    second = [np.zeros_like(p) for p in net.parameters()]
    step, steps = 0, max(1, epochs * -(-len(texts) // batch))
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), batch):
            part = order[at:at + batch]
            step += 1
            for p, g, m, v in zip(net.parameters(), net.gradients([texts[i] for i in part], labels[part]), first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (1 - step / (steps + 1)) * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return net


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int = TRAIN_DOCS,
                    max_bytes: int = TRAIN_BYTES) -> list[tuple[bytes, int]]:
    """At most ``rows`` labelled texts, chosen by a hash of their ids.  ``labels`` has one row per labelled document."""
    chosen = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", label)
              .orderBy(F.xxhash64("doc_id"), "doc_id", label).limit(rows))
    texts = (docs.select("doc_id", F.col("text").cast("binary").alias("text"))
             .where(F.octet_length("text").between(1, max_bytes)).join(F.broadcast(chosen), "doc_id"))
    found = texts.orderBy(F.xxhash64("doc_id"), "text").limit(rows).collect()
    return [(bytes(r["text"]), r[label]) for r in found]


def quality_score(text: Column, network: ByteNetwork) -> Column:
    """The network's probability for each whole text."""

    def scores(texts: pa.Array) -> pa.Array:
        return pa.array([network.score(t.as_py() or b"") for t in texts], pa.float64())

    scores.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(scores, "double")(text.cast("binary"))


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every stored document, learned from the labels outside the held-out fold."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 4) == HELD_OUT
    sample = labelled_sample(docs, read_table(spark, folder, "labels").where(~held_out), "quality")
    network = train_network([t for t, _ in sample], np.array([y for _, y in sample], np.float32))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score(F.col("text"), network).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
