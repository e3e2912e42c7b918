"""Mixing: document rates that bring a corpus to target weights per domain.

A document need not belong to one domain.  A classifier trained on a labelled table gives each text a
probability per domain, and a document's tokens count towards every domain by that share.
Projected gradient descent then fits nonnegative rates, starting from one copy of each document,
so that the expected token totals per domain meet the targets.  Every step is one
aggregation over the corpus: a rate depends only on the steps taken and the document's probabilities, so no
per-document state is kept.  Steps are scaled by the curvature over documents whose rate is still above zero, since
the others cannot give way any further; a handful of steps then suffices.

A missing or empty text has no tokens and no evidence: it gets the average probabilities and the rate that
follows.  Repeated rows get equal rates, and each is drawn on its own.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.llm.common import as_bytes, read_table
from gridpulse.session import checkpointed

# Domains told by the label table, and the share of tokens wanted from each.
TARGETS = {"clean": 0.98, "poor": 0.01, "toxic": 0.01}

TRAIN_DOCS = 4000            # labelled documents sampled for the classifier at most
TRAIN_BYTES = 50_000         # longer documents are left out of that sample
TERMS = 600                  # terms that the classifier looks for
MAX_STEPS = 40
TOLERANCE = 1e-3             # allowed error of a domain's total, as a share of all tokens
GOLDEN = (5 ** 0.5 - 1) / 2  # multiples of it, without their whole part, spread evenly over 0 to 1

_SHAPE = bytes(ord("A") if 65 <= b < 91 else ord("9") if 48 <= b < 58 else ord("a") if 97 <= b < 123 or b >= 128 else b
               for b in range(256))


def terms(text: bytes) -> set[bytes]:
    """What the classifier sees of a text: its words, the shapes of their ends, and whether words repeat at once."""
    words = text.lower().split()
    found = {w.strip(b".,;:!?#*$%&|") for w in words}
    found.update(b" " + w[-2:] for w in set(text.translate(_SHAPE).split()))
    if any(a == b == c for a, b, c in zip(words, words[1:], words[2:])):
        found.add(b" repeat")
    return found


class DomainClassifier:
    """Softmax regression on the presence of the terms that tell the domains apart best."""

    def __init__(self, domains: list[str], texts: list[bytes], labels: np.ndarray, epochs: int = 400):
        self.domains = domains
        k, seen = len(domains), [terms(t) for t in texts]
        sizes = np.bincount(labels, minlength=k).clip(1)
        counts = [Counter(t for s, y in zip(seen, labels) if y == d for t in s) for d in range(k)]
        spread = {t: max(c[t] / n for c, n in zip(counts, sizes)) - min(c[t] / n for c, n in zip(counts, sizes))
                  for t in set().union(*counts) if sum(c[t] for c in counts) > 4}
        chosen = sorted(spread, key=lambda t: (-spread[t], t))[:TERMS]
        self.index = {t: i for i, t in enumerate(chosen)}
        x = np.zeros((len(texts), len(chosen) + 1), np.float32)
        for row, s in zip(x, seen):
            row[[self.index[t] for t in s & self.index.keys()]] = 1
        x[:, -1] = 1
        y = np.eye(k, dtype=np.float32)[labels]
        w, past = np.zeros((x.shape[1], k), np.float32), np.full((x.shape[1], k), 1e-8, np.float32)
        for _ in range(epochs if len(texts) else 0):
            gradient = x.T @ (y - self._softmax(x @ w)) / len(texts) - 1e-5 * w
            past += gradient ** 2
            w += 0.3 * gradient / np.sqrt(past)
        self.weights = w.astype(float)
        self.prior = y.mean(0) if len(texts) else np.full(k, 1 / k)

    @staticmethod
    def _softmax(z: np.ndarray) -> np.ndarray:
        e = np.exp(z - z.max(-1, keepdims=True))
        return e / e.sum(-1, keepdims=True)

    def posterior(self, text: bytes) -> np.ndarray:
        if not text:
            return self.prior
        rows = [self.index[t] for t in terms(text) & self.index.keys()]
        return self._softmax(self.weights[rows].sum(0) + self.weights[-1])


def train_classifier(docs: DataFrame, labelled: DataFrame, domains: list[str], rows: int = TRAIN_DOCS) -> DomainClassifier:
    """Fit on at most ``rows`` documents of ``labelled``, a table of ``doc_id`` and ``domain``, chosen by a hash."""
    chosen = (labelled.where(F.col("domain").isin(domains) & F.col("doc_id").isNotNull()).select("doc_id", "domain")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "domain").limit(rows))
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    found = (texts.where(F.octet_length("text").between(1, TRAIN_BYTES)).join(F.broadcast(chosen), "doc_id")
             .orderBy(F.xxhash64("doc_id"), "text").limit(rows).collect())
    return DomainClassifier(domains, [bytes(r["text"]) for r in found],
                            np.array([domains.index(r["domain"]) for r in found], int))


def memberships(text: Column, classifier: DomainClassifier) -> Column:
    """A struct per text: ``tokens``, its number of words, and ``p``, its probability per domain."""

    def member(texts: pa.Array) -> pa.Array:
        rows = [(len(t.split()), classifier.posterior(t).tolist()) for t in as_bytes(texts)]
        return pa.StructArray.from_arrays([pa.array([n for n, _ in rows], pa.int64()),
                                           pa.array([p for _, p in rows], pa.list_(pa.float64()))], ["tokens", "p"])

    member.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(member, "struct<tokens:bigint,p:array<double>>")(text.cast("binary"))


def draws(key: Column) -> Column:
    """A number from 0 to 1 per row, hashed from an integer key; rows that repeat a key spread evenly.

    The repeats are counted per batch of rows, so store the result before it is used twice.
    """

    def draw(keys: pa.Array) -> pa.Array:
        seen: Counter = Counter()
        out = []
        for key in keys.to_pylist():
            out.append((key % (1 << 52) / (1 << 52) + seen[key] * GOLDEN) % 1)
            seen[key] += 1
        return pa.array(out, pa.float64())

    draw.__annotations__ = {"keys": pa.Array, "return": pa.Array}
    return F.arrow_udf(draw, "double")(key)


def rate(p: Column, steps: list[np.ndarray]) -> Column:
    """A document's rate after the given descent steps, each cut off at zero."""
    taken = F.array(*[F.array(*[F.lit(float(v)) for v in s]) for s in steps]) if steps else F.lit(None).cast("array<array<double>>")
    move = lambda r, s: F.greatest(F.lit(0.0), r - sum((s[k] * p[k] for k in range(1, len(steps[0]))), s[0] * p[0]))
    return F.aggregate(taken, F.lit(1.0), move) if steps else F.lit(1.0)


def fit_rates(members: DataFrame, targets: list[float], total: float | None = None) -> list[np.ndarray]:
    """The descent steps that bring expected domain totals to ``targets`` (shares) of ``total`` tokens.

    ``members`` has columns ``tokens`` and ``p``.  Without ``total``, nothing is repeated: the domain with the
    largest target stays whole and sets the size, and a domain scarcer than its target stays whole too.
    """
    k, p = len(targets), F.col("p")
    shares = np.array(targets) / sum(targets)
    main = int(shares.argmax())
    steps: list[np.ndarray] = []
    wanted = None
    while len(steps) < MAX_STEPS:
        rated = members.select("tokens", "p", rate(p, steps).alias("rate"))
        kept, free = F.col("tokens") * F.col("rate"), F.when(F.col("rate") > 0, F.col("tokens"))
        row = rated.agg(*[F.sum(kept * p[i]) for i in range(k)],
                        *[F.sum(free * p[i] * p[j]) for i in range(k) for j in range(k)]).first()
        sums = np.array([v or 0.0 for v in row])
        now, curvature = sums[:k], sums[k:].reshape(k, k)
        if wanted is None:
            wanted = shares * total if total else np.minimum(now, shares * now[main] / shares[main])
        if not curvature.any() or np.abs(now - wanted).max() <= TOLERANCE * wanted.sum():
            break
        steps.append(np.linalg.inv(curvature + 1e-6 * np.trace(curvature) * np.eye(k)) @ (now - wanted))
    return steps


def mix_documents(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], total: float | None = None,
                  out: str = "mixture") -> DataFrame:
    """``docs`` with a struct column ``out``: ``tokens``, ``p`` per domain, ``rate`` and whole ``copies``.

    A fractional rate becomes one more copy for that share of documents, chosen by a hash of id and text.
    """
    classifier = train_classifier(docs, labelled, list(targets))
    found = checkpointed(docs.withColumn("__member", memberships(F.col("text"), classifier))
                         .withColumn("__draw", draws(F.xxhash64("doc_id", "text"))))
    steps = fit_rates(found.select("__member.tokens", "__member.p"), list(targets.values()), total)
    value = rate(F.col("__member.p"), steps)
    copies = F.floor(value + F.col("__draw"))
    return found.select(*[found[c] for c in docs.columns if c != out], F.struct(
        "__member.tokens", "__member.p", value.alias("rate"), copies.cast("int").alias("copies")).alias(out))


def label_domains(labels: DataFrame) -> DataFrame:
    """The label table as domains: toxic texts, other texts of poor quality, and clean ones."""
    domain = (F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor")
              .when((F.col("quality") == 1) & (F.col("toxic") == 0), "clean"))
    return labels.select("doc_id", domain.alias("domain"))


def apply_mixture(docs: DataFrame, labelled: DataFrame, targets: dict[str, float]) -> DataFrame:
    """The mixed corpus: each document as many times as its copies say, with its columns unchanged."""
    mixed = mix_documents(docs, labelled, targets, out="__mixture").where("__mixture.copies > 0")
    return (mixed.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__mixture.copies"))))
            .drop("__mixture", "__copy"))


def source_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """Domain probabilities, rate and copies of every stored document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    mixed = mix_documents(docs, label_domains(read_table(spark, folder, "labels")), TARGETS)
    return mixed.select("doc_id", "mixture.tokens", *[F.col("mixture.p")[i].alias(f"p_{d}") for i, d in enumerate(TARGETS)],
                        "mixture.rate", "mixture.copies")
