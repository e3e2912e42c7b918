"""The Merkle manifest against a tree built in one piece."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from gridpulse.llm import merkle_manifest as mm

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, digest string, tree int"


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root, and for each leaf its left and right siblings on every level."""
    proofs, owners, nodes = [[] for _ in leaves], [[i] for i in range(len(leaves))], leaves
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for i in run:
                for leaf in owners[i]:
                    proofs[leaf].append(("".join(nodes[run[0]:i]), "".join(nodes[i + 1:run[-1] + 1])))
        nodes, owners = ["".join(nodes[i] for i in run) for run in runs], [[x for i in run for x in owners[i]] for run in runs]
        nodes = [_hash(n) for n in nodes]
    return nodes[0], proofs


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_manifest_equals_a_tree_built_in_one_piece(spark, levels):
    sizes = {None: 2, "": 1, "a": 61, "B": 10, "é": 3, "z": 9}
    rows = [(1000 * k + i, s, None if i % 5 else "en", i, None if i == 1 else f"text {i}\n", "clash", 0)
            for k, (s, n) in enumerate(sizes.items()) for i in range(n)]
    rows += [rows[7], (None, "a", None, None, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    leaf = lambda r: _hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in r[:5]))
    by_source = [sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0], leaf(r)))
                 for s in sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))]
    trees = [_tree([leaf(r) for r in group]) for group in by_source]
    root, above = _tree([t[0] for t in trees])
    want = [(r[0], leaf(r), subroot, root, "".join(f"{a}.{b}," for a, b in proof + upper))
            for group, (subroot, proofs), upper in zip(by_source, trees, above) for r, proof in zip(group, proofs)]
    built = mm.build_manifest(docs, levels=levels, text=F.col("text"))
    order = lambda r: (str(r[0]), r[4])
    got = built.withColumn("back", mm.folded(F.col("leaf"), F.col("proof"))).collect()
    assert sorted((tuple(r[:5]) for r in got), key=order) == sorted(want, key=order)
    assert {r["back"] for r in got} == {root} and sum(r["text"] is None for r in got) == sum(r[4] is None for r in rows)


def test_small_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "s", "en", 1, "x", None, None)], SCHEMA)
    only = mm.build_manifest(docs).first()
    assert only["leaf"] == only["subroot"] == only["root"] and only["proof"] == ""
    assert mm.build_manifest(docs.limit(0)).count() == 0
