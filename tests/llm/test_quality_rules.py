"""Word rules and robust outliers against plain Python, on small tables built here."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from gridpulse.llm import quality_rules as rules

SCHEMA = "doc_id long, text string, lang string, source string"
WORDS = "stone river light under walks seven green paper houses slowly evening through market garden".split()


def _prose(seed: int, n: int = 120) -> str:
    rng = random.Random(seed)
    return ". ".join(" ".join(rng.choice(WORDS) for _ in range(9)).capitalize() for _ in range(n // 9)) + "."


def _shouted(seed: int) -> str:
    """A text made up for the test: numbers, marks and capitals instead of sentences."""
    rng = random.Random(seed)
    return " ".join(f"{rng.randrange(10 ** 6)}!!{rng.choice(WORDS).upper()}$$%" for _ in range(100))


def _verdicts(spark, rows):
    judged = rules.judge_quality(spark.createDataFrame(rows, SCHEMA))
    return {r["doc_id"]: r["quality_verdict"] for r in judged.collect()}


def test_an_outlier_goes_from_a_small_table_and_nothing_else(spark):
    rows = [(i, _prose(i), "en", "web") for i in range(49)] + [(49, _shouted(1), "en", "web")]
    assert [i for i, v in _verdicts(spark, rows).items() if not v["kept"]] == [49]


def test_small_groups_are_tested_against_wider_ones(spark):
    # Groups of one to three documents, with missing languages and sources, and an outlier alone in its group.
    rows = [(i, _prose(i), [None, "en", "de"][i % 3], [None, *map(str, range(20))][i % 21]) for i in range(120)]
    rows.append((500, _shouted(2), "en", "only here"))
    assert [i for i, v in _verdicts(spark, rows).items() if not v["kept"]] == [500]


@pytest.mark.parametrize("texts", [[_prose(1)], [_prose(1)] * 40, [_prose(1), _shouted(1)]], ids=["one", "equal", "two"])
def test_too_little_evidence_rejects_nothing(spark, texts):
    assert all(v["kept"] for v in _verdicts(spark, [(i, t, "en", "web") for i, t in enumerate(texts)]).values())


def test_counts_equal_a_plain_count(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choice(["a", "b ", "é ", "#", "\n", " \x0b", "<x> ", " "]) for _ in range(rng.randrange(300)))
             for _ in range(150)] + ["a b c d e f g h\n" * 3, "\n\n \n", ""]
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        repeated = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)}
        lines = text.split("\n")
        got = rules.text_statistics(text.encode())
        assert [got[c] for c in rules.COUNTS] == [
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(bool(re.search(r"[^\x20\x09-\x0D]", x)) and x in lines[:i] for i, x in enumerate(lines)), len(repeated)]


def test_the_estimate_has_as_small_a_determinant_as_many_random_starts_find(spark):
    rng = np.random.default_rng(3)
    d, floors = len(rules.FEATURES), np.array(list(rules.FEATURES.values()))
    good = rng.normal(0, 0.3, (400, d)) @ (np.eye(d) + 0.5 * rng.random((d, d)))
    x = np.r_[good, rng.normal(4, 0.2, (80, d))]                    # a sixth of the vectors lie apart
    size = int(rules.CORE_SHARE * len(x))

    def widened(core):
        return (np.cov(core.T, bias=True) * 1.6 + np.diag(floors ** 2)) * (1 + (d + 1) / len(x))

    least = np.inf
    for _ in range(50):
        core = x[rng.choice(len(x), d + 2, replace=False)]
        for _ in range(20):
            diff = x - core.mean(0)
            core = x[np.argsort(((diff @ np.linalg.inv(widened(core))) * diff).sum(1))[:size]]
        least = min(least, np.linalg.slogdet(widened(core))[1])
    vectors = spark.createDataFrame([("p", v.tolist()) for v in x], "pool string, x array<double>")
    model = rules.outlier_models(vectors).first()["model"]
    assert model["n"] == len(x) and model["log_determinant"] <= least + 0.1
    assert np.abs(np.array(model["centre"]) - good.mean(0)).max() < 0.15
