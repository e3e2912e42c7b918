"""Quality rules: fixed word and repetition rules, then robust multivariate outliers.

Every text is reduced to a vector of transformed statistics.  Per language and source, a
minimum-covariance-determinant estimate (centre and scatter of the most concentrated part of
the vectors) is refined by concentration steps over all rows, from several starts; the start that
ends with the smallest determinant counts.  A document whose squared Mahalanobis distance from its
group's centre exceeds the limit is rejected.

Each group's estimate is drawn towards that of its language, and that one towards the whole
corpus, the more the fewer documents it has.  So every document is tested, however small its group
or the table.  A document alone in its table, or among equal ones, has distance zero and stays.
An empty table gives an empty result.  A missing or empty text has no words, fails the word rule and is not kept.  Missing languages and sources
form groups of their own.  Repeated rows are judged alike, each on its own row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.llm.common import as_bytes, ngram_hashes, read_table, word_hashes
from gridpulse.operators.joins import broadcast_if_small
from gridpulse.session import checkpointed

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

# The transformed statistics that form a document's vector, and the least spread assumed in
# each: below it, differences between documents are not evidence of poor text.
FEATURES = {"word_length": 0.08, "symbols": 0.05, "upper": 0.07, "digits": 0.05, "marks": 0.06, "repeated": 0.15}
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

CORE_SHARE = 0.75        # share of a group's documents that its estimate rests on
PRIOR = 100              # documents that the wider estimate counts for when a group's is drawn to it
STEPS = 3                # concentration steps
MAX_DISTANCE = 40.0      # squared distance beyond which a document is an outlier

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_MARK = np.zeros(256, bool)
_MARK[list(b"!?.,;:'\"()[]{}-_/\\=+~^`@")] = True
_STATS = pa.struct([(c, pa.int64()) for c in COUNTS] + [("x", pa.list_(pa.float64()))])
_STATS_DDL = "struct<" + ",".join(f"{c}:bigint" for c in COUNTS) + ",x:array<double>>"


def repeated_words(words: list[bytes], window: int = REPEAT_WINDOW) -> int:
    """Words inside windows of ``window`` words that occur twice or more, the first included."""
    grams = ngram_hashes(word_hashes(words), window)
    if len(grams) < 2:
        return 0
    order = np.argsort(grams, kind="stable")
    same = grams[order][1:] == grams[order][:-1]
    repeated = np.zeros(len(grams), bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    change = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(repeated)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + window, -1)
    return int((np.cumsum(change) > 0).sum())


def repeated_lines(text: bytes) -> int:
    """Lines holding a word that equal an earlier line."""
    seen: set[bytes] = set()
    count = 0
    for line in text.split(b"\n"):
        if line in seen:
            count += 1
        elif line.strip():
            seen.add(line)
    return count


def text_statistics(text: bytes) -> dict:
    """The rule counts of one UTF-8 text and its transformed statistic vector."""
    words = text.split()
    bins = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    chars = int(bins.sum() - bins[0x80:0xC0].sum() - bins[_SPACE].sum())
    symbols = int(bins[_SYMBOL].sum())
    n = len(words)
    repeat = repeated_words(words)
    share = lambda count: float(np.arcsin(np.sqrt(min(1.0, count / max(chars, 1)))))
    x = [float(np.log((chars + 25) / (n + 5))), share(symbols), share(int(bins[65:91].sum())),
         share(int(bins[48:58].sum())), share(int(bins[_MARK].sum())),
         float(np.arcsin(np.sqrt(repeat / max(n, 1))))]
    return {"n_words": n, "word_chars": chars, "n_symbols": symbols, "n_dup_lines": repeated_lines(text),
            "n_repeat_words": repeat, "x": x}


def _statistics(text: pa.Array) -> pa.Array:
    return pa.array([text_statistics(t) for t in as_bytes(text)], _STATS)


def _fails_rules(stats: str):
    return ((F.col(f"{stats}.n_words") < MIN_WORDS)
            | (100 * F.col(f"{stats}.n_repeat_words") > MAX_REPEAT_PERCENT * F.col(f"{stats}.n_words")))


def _pools(vectors: DataFrame) -> DataFrame:
    """Every vector once for its language and source, once for its language and once for the corpus."""
    return vectors.select(F.explode(F.array(*_pool_names())).alias("pool"), "x")


def _pool_names() -> list[Column]:
    """Names of the group, the language and the corpus that a row's vector counts for."""
    return [F.concat(F.lit(f"{len(c)}"), F.to_json(F.struct(*c)) if c else F.lit("")) for c in (["lang", "source"], ["lang"], [])]


def _distance(x: str, model: str):
    """Squared Mahalanobis distance of the vector ``x`` under a model's centre and precision."""
    d = len(FEATURES)
    diff = [F.col(x)[i] - F.col(f"{model}.centre")[i] for i in range(d)]
    rows = [sum((F.col(f"{model}.precision")[i * d + j] * diff[j] for j in range(i + 1, d)),
                F.col(f"{model}.precision")[i * d + i] * diff[i] / 2) * diff[i] for i in range(d)]
    return 2 * sum(rows[1:], rows[0])


def _starts(vectors: DataFrame) -> DataFrame:
    """First estimates per pool, with independent spreads: quartile ranges around the medians, the least
    spreads around the medians, and standard deviations around the means."""
    d, floors = len(FEATURES), [F.lit(f) for f in FEATURES.values()]
    x = [F.col("x")[i] for i in range(d)]
    sums = vectors.groupBy("pool").agg(
        *[F.percentile_approx(x[i], [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i in range(d)],
        *[F.avg(x[i]).alias(f"m{i}") for i in range(d)], *[F.stddev_pop(x[i]).alias(f"s{i}") for i in range(d)])
    medians = [F.col(f"q{i}")[1] for i in range(d)]
    ranges = [(F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349 for i in range(d)]
    choices = [(medians, ranges), (medians, floors), ([F.col(f"m{i}") for i in range(d)], [F.col(f"s{i}") for i in range(d)])]

    def model(centre: list[Column], spread: list[Column]) -> Column:
        precision = [1 / F.greatest(spread[i], floors[i]) ** 2 if i == j else F.lit(0.0) for i in range(d) for j in range(d)]
        return F.struct(F.array(*centre).alias("centre"), F.array(*precision).alias("precision"))

    return sums.select("pool", F.posexplode(F.array(*[model(*c) for c in choices])).alias("start", "model"))


def core_estimate(n: np.ndarray, sums: np.ndarray, products: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Centre and scatter of the core share of a pool, from its rings in order of distance.

    ``n``, ``sums`` and ``products`` hold each ring's number of vectors, their sum and the sum of their outer
    products.  The last ring counts in part, so that the cores of all starts are equally large.
    """
    size = CORE_SHARE * n.sum()
    share = np.clip((size - (np.cumsum(n) - n)) / n, 0.0, 1.0)
    centre = share @ sums / size
    return centre, np.tensordot(share, products, 1) / size - np.outer(centre, centre)


def _concentrated(rings: pd.DataFrame) -> pd.DataFrame:
    """The next estimate of one pool from one start."""
    d, floors = len(FEATURES), np.array(list(FEATURES.values()))
    rings = rings.sort_values("ring")
    n = rings["n"].to_numpy(float)
    products = np.zeros((len(rings), d, d))
    for i in range(d):
        for j in range(i, d):
            products[:, i, j] = products[:, j, i] = rings[f"p{i}_{j}"]
    centre, scatter = core_estimate(n, rings[[f"s{i}" for i in range(d)]].to_numpy(), products)
    # The inner part of a normal cloud is narrower than the whole: widen it back, then add the
    # least spreads so that statistics that never vary cannot dominate.  An estimate from few
    # vectors is less certain, and wider for it.
    scatter = (scatter * 1.6 + np.diag(floors ** 2)) * (1 + (d + 1) / n.sum())
    return pd.DataFrame({"pool": [rings["pool"].iloc[0]], "start": [rings["start"].iloc[0]],
                         "model": [{"n": int(n.sum()), "centre": centre.tolist(), "scatter": scatter.ravel().tolist(),
                                    "precision": np.linalg.inv(scatter).ravel().tolist(),
                                    "log_determinant": float(np.linalg.slogdet(scatter)[1])}]})


_MODEL_DDL = ("struct<n:bigint,centre:array<double>,scatter:array<double>,precision:array<double>,"
              "log_determinant:double>")


def outlier_models(vectors: DataFrame) -> DataFrame:
    """Robust centre, scatter and precision per pool, from rows of ``pool`` and vector ``x``.

    Each concentration step is one aggregation: rows are summed per ring of equal distance, so a
    pool of any size arrives as a few hundred rows, and the rings up to the core share form
    the next estimate.  Of the estimates that the starts lead to, the one with the smallest determinant stays.
    """
    d = len(FEATURES)
    model = broadcast_if_small(checkpointed(_starts(vectors)))
    for _ in range(STEPS):
        ring = F.floor(F.log2(F.least(_distance("x", "model"), F.lit(1e6)) + 2 ** -6) * 8).cast("int")
        rings = (vectors.join(model, "pool").groupBy("pool", "start", ring.alias("ring"))
                 .agg(F.count(F.lit(1)).alias("n"), *[F.sum(F.col("x")[i]).alias(f"s{i}") for i in range(d)],
                      *[F.sum(F.col("x")[i] * F.col("x")[j]).alias(f"p{i}_{j}")
                        for i in range(d) for j in range(i, d)]))
        fitted = rings.groupBy("pool", "start").applyInPandas(_concentrated, f"pool string, start int, model {_MODEL_DDL}")
        model = broadcast_if_small(checkpointed(fitted))
    return model.groupBy("pool").agg(F.min_by("model", F.struct("model.log_determinant", "start")).alias("model"))


def drawn_together(own: dict, wider: dict) -> dict:
    """An estimate drawn towards a wider one that counts for ``PRIOR`` documents.

    The result is the centre and scatter of the mixture of both, so a small group that lies apart gets
    a wide scatter in that direction instead of losing its documents.
    """
    share = own["n"] / (own["n"] + PRIOR)
    a, b = np.asarray(own["centre"]), np.asarray(wider["centre"])
    scatter = (share * np.asarray(own["scatter"]) + (1 - share) * np.asarray(wider["scatter"])
               + share * (1 - share) * np.outer(a - b, a - b).ravel())
    return {"n": own["n"], "centre": share * a + (1 - share) * b, "scatter": scatter}


def _group_models(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Final centre and precision per language and source from its own, its language's and the corpus's estimate."""
    d = len(FEATURES)
    for groups in batches:
        rows = []
        for own, language, corpus in zip(groups["m0"], groups["m1"], groups["m2"]):
            model = drawn_together(own, drawn_together(language, corpus))
            rows.append({"centre": model["centre"].tolist(),
                         "precision": np.linalg.inv(model["scatter"].reshape(d, d)).ravel().tolist()})
        yield pd.DataFrame({"__lang": groups["lang"], "__source": groups["source"], "__model": rows})


def judge_quality(docs: DataFrame, verdict: str = "quality_verdict") -> DataFrame:
    """``docs`` with a struct column ``verdict``: the rule counts, ``base_failed``, ``distance`` and ``kept``.

    Needs the columns ``text``, ``lang`` and ``source``; every row and every other column stays.
    """
    stats = F.arrow_udf(_statistics, _STATS_DDL)(F.col("text").cast("binary"))
    vectors = (checkpointed(docs.select("lang", "source", stats.alias("s"))).where(~_fails_rules("s"))
               .select("lang", "source", F.col("s.x").alias("x")))
    models = checkpointed(outlier_models(_pools(vectors)))
    groups = vectors.select("lang", "source").distinct()
    for level, name in enumerate(_pool_names()):
        groups = groups.withColumn("__pool", name).join(
            models.select(F.col("pool").alias("__pool"), F.col("model").alias(f"m{level}")), "__pool").drop("__pool")
    types = ", ".join(f"__{c} {vectors.schema[c].dataType.simpleString()}" for c in ("lang", "source"))
    known = groups.mapInPandas(_group_models, f"{types}, __model struct<centre:array<double>,precision:array<double>>")
    judged = docs.withColumn("__stats", stats).join(
        broadcast_if_small(checkpointed(known)),
        F.col("lang").eqNullSafe(F.col("__lang")) & F.col("source").eqNullSafe(F.col("__source")), "left")
    failed = _fails_rules("__stats")
    distance = _distance("__stats.x", "__model")
    kept = ~failed & (F.coalesce(distance, F.lit(0.0)) <= MAX_DISTANCE)
    return judged.select(*[docs[c] for c in docs.columns if c != verdict], F.struct(
        *[F.col(f"__stats.{c}").alias(c) for c in COUNTS], failed.alias("base_failed"),
        distance.alias("distance"), kept.alias("kept")).alias(verdict))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass the rules and are no outliers, with their columns unchanged."""
    return judge_quality(docs, "__verdict").where("__verdict.kept").drop("__verdict")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts and verdict of every stored document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    v = "quality_verdict"
    return judge_quality(docs, v).select("doc_id", *[f"{v}.{c}" for c in COUNTS], f"{v}.base_failed",
                                         f"{v}.kept", f"{v}.distance")
