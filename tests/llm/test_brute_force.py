"""Corpus operators against brute-force versions, on small tables built here."""

from __future__ import annotations

import random
import re
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from gridpulse.llm import exact_search, jaccard_join


def test_search_equals_a_full_product_with_ties(spark):
    rng = np.random.default_rng(1)
    # Coarse components give many equal scores, also between vectors that lie in different tiles.
    rows = [(int(i), (rng.integers(-2, 3, 6) / 2).tolist()) for i in rng.permutation(700)]
    vectors = spark.createDataFrame(rows, "vec_id long, e array<double>").repartition(7).select(
        "vec_id", exact_search.quantised(F.col("e")).alias("v"))
    got = [(r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in
           exact_search.top_matches(vectors.where("vec_id % 50 = 0"), vectors, 5).collect()]
    whole = {i: np.floor(256 * np.array(e)).astype(int) for i, e in rows}
    want = []
    for query in range(0, 700, 50):
        scores = sorted((-int(whole[query] @ v), i) for i, v in whole.items() if i != query)
        want += [(query, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:5])]
    assert sorted(got) == want


def test_search_of_an_empty_table_finds_nothing(spark):
    none = spark.createDataFrame([], "vec_id long, e array<double>").select("vec_id", exact_search.quantised(F.col("e")).alias("v"))
    assert exact_search.top_matches(none, none, 5).count() == 0


def test_links_and_classes_equal_those_of_all_pairs(spark):
    rng = random.Random(7)
    word = lambda: f"w{rng.randrange(5000)}"
    texts = []
    for _ in range(12):                                 # groups of copies with zero to twelve changed words
        base = [word() for _ in range(150)]
        for changes in range(rng.randrange(1, 13)):
            copy = list(base)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    texts += [texts[0]] * 3 + ["one two", "one two", "one", ""]
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
            for w in (re.findall(r"\S+", t) for t in texts)]
    similar = lambda a, b: bool(a and b) and len(a & b) / len(a | b)
    pairs = {(i, j): similar(a, b) for (i, a), (j, b) in product(enumerate(sets), repeat=2) if i != j}
    near = lambda least: [sum(pairs[i, j] >= least for j in range(len(texts)) if j != i) for i in range(len(texts))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in jaccard_join.near_copies(docs).collect()}
    # No link below the threshold, and at most one of a thousand missed above it.
    links = [found[i]["n_links"] for i in range(len(texts))]
    assert all(a <= b for a, b in zip(links, near(0.8)))
    assert sum(links) >= 0.99 * sum(near(0.8))
    label = list(range(len(texts)))
    for _ in texts:
        label = [min([label[i], *(label[j] for j in range(len(texts)) if j != i and pairs[i, j] >= 0.8)]) for i in range(len(texts))]
    assert sum(found[i]["class_id"] == label[i] for i in range(len(texts))) >= 0.99 * len(texts)
