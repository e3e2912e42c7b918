"""A Merkle manifest: one digest for a whole dataset, and for every record a short proof that it belongs to it.

Each record's digest is a leaf.  The leaves of a source, in the order of their ids, form a tree in which every three
neighbours have one parent; the roots of the sources, in the order of their names, form the tree above them.

Digests travel forward in time.  A node's label is its level and place; nodes are processed in the order of their labels,
and each sends its digest to its parent's label through a priority queue.  A second sweep in reverse order sends
each child what its proof consists of from there up to the root.  The queue is external: a task holds the part that belongs to
one block of neighbouring nodes, and what leaves a block is sorted to its receiver by a Spark shuffle.  Blocks are of
one size, so a source with most of the records is spread like any other.

* A missing value counts as missing, not as empty.  Records without a source form a source of their own, which comes first.
* Records without an id come first; repeated ids are ordered by digest, and each row has its own leaf.
* An empty table gives no rows.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from heapq import heappop, heappush
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from gridpulse.llm.common import batches_of, rows_of
from gridpulse.operators.joins import broadcast_if_small
from gridpulse.session import checkpointed

CHILDREN = 3
# Levels of a block, which one task builds at a time: 2,187 leaves.
LEVELS = 7
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
# A proof lists the levels from the leaf up; a level has the siblings on the left and on the right.
LEVEL_END, NODE = ",", "."


def record_digest(*values: Column) -> Column:
    """The digest of a record: each value with its length in bytes, so that no two records read alike."""
    text = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t))
                             for t in text]).cast("binary"), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to; the dataset's own root only if the record is unchanged."""
    levels = F.filter(F.split(proof, LEVEL_END), lambda level: level != "")
    return F.aggregate(levels, leaf, lambda node, level: F.sha2(F.concat(
        F.substring_index(level, NODE, 1), node, F.substring_index(level, NODE, -1)).cast("binary"), 256))


def siblings(proof: Column) -> Column:
    """All digests of a proof from left to right, level by level."""
    return F.translate(proof, LEVEL_END + NODE, "")


# ---------------------------------------------------------------- one block of neighbouring nodes


def _height(size: int, most: int) -> int:
    """How many levels a tree builds on ``size`` nodes until one is left, at most ``most``."""
    return next((n for n in range(most) if CHILDREN ** n >= size), most)


def sweep_up(leaves: list[str], levels: int) -> dict[tuple[int, int], str]:
    """The digest of every node by its label, from the lowest level to the node on top."""
    queue = [(0, place, 0, leaf) for place, leaf in enumerate(leaves)]
    nodes = {}
    while queue:
        level, place = label = queue[0][:2]
        received = []
        while queue and queue[0][:2] == label:
            received.append(heappop(queue)[-1])
        nodes[label] = digest = sha256("".join(received).encode()).hexdigest() if level else received[0]
        if level < levels:
            heappush(queue, (level + 1, place // CHILDREN, place % CHILDREN, digest))
    return nodes


def sweep_down(nodes: dict[tuple[int, int], str], levels: int, above: str) -> list[str]:
    """The proof of every leaf; ``above`` is the proof of the node on top."""
    queue, proofs = [(-levels, 0, above)], []
    while queue:
        level, place, proof = heappop(queue)
        if not level:
            proofs.append(proof)
            continue
        first = place * CHILDREN
        family = [nodes[-level - 1, c] for c in range(first, first + CHILDREN) if (-level - 1, c) in nodes]
        for i in range(len(family)):
            step = "".join(family[:i]) + NODE + "".join(family[i + 1:]) + LEVEL_END
            heappush(queue, (level + 1, first + i, step + proof))
    return proofs


# ---------------------------------------------------------------- whole trees


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with their ``place`` in their ``tree`` by ``order``, from 0, and the tree's ``size``.

    Rows are sorted over all tasks; only the number of rows per task and tree is added up in one place.
    """
    order = ["tree", *order]
    rows = checkpointed(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()))
    rows = rows.withColumn("part", F.shiftright("at", 33))
    runs = rows.groupBy("tree", "part").agg(F.min("at").alias("start"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    earlier = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select(F.col("tree").alias("t"), F.col("part").alias("p"), (F.coalesce(earlier, F.lit(0)) - F.col("start")).alias("shift"),
                       F.sum("n").over(tree).alias("size"))
    return (rows.join(broadcast_if_small(runs), F.col("tree").eqNullSafe(F.col("t")) & (F.col("part") == F.col("p")))
            .withColumn("place", F.col("at") + F.col("shift")).drop("t", "p", "at", "part", "shift"))


def _ddl(rows: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)


def _parents(nodes: DataFrame, most: int) -> DataFrame:
    """The nodes on top of each block, as ``nodes`` of the tree that is left to build."""
    span = CHILDREN ** most
    rows = nodes.select("tree", F.floor(F.col("place") / span).alias("place"), "size", "digest", F.col("place").alias("child"))
    rows = rows.repartition("tree", "place").sortWithinPartitions("tree", "place", "child")
    out = rows.drop("child")
    names, types = out.columns, [to_arrow_type(f.dataType) for f in out.schema]

    def climb(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def tops() -> Iterator[tuple]:
            for (tree, place), block in groupby(rows_of(batches), itemgetter(0, 1)):
                _, _, sizes, leaves, _ = zip(*block)
                levels = _height(sizes[0], most)
                yield tree, place, -(-sizes[0] // span), sweep_up(leaves, levels)[levels, 0]
        yield from batches_of(tops(), names, types)

    return rows.mapInArrow(climb, _ddl(out))


def _delivered(nodes: DataFrame, messages: DataFrame, most: int) -> DataFrame:
    """``nodes`` with their ``proof`` and ``subroot``, from the messages ``tree, place, proof, subroot`` to each block's top."""
    block = F.floor(F.col("place") / CHILDREN ** most)
    sent = messages.select("tree", F.col("place").alias("block"), "proof", "subroot")
    rows = (nodes.withColumn("block", block).unionByName(sent, allowMissingColumns=True).repartition("tree", "block")
            .sortWithinPartitions("tree", "block", "place"))                     # a block's message has no place, so it comes first
    rows = rows.select("tree", "block", "size", "digest", "proof", "subroot", *[c for c in nodes.columns if c not in ("tree", "size", "digest")])
    out = rows.drop("block", "size")
    names, types = out.columns, [to_arrow_type(f.dataType) for f in out.schema]

    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def leaves() -> Iterator[tuple]:
            for (tree, _), group in groupby(rows_of(batches), itemgetter(0, 1)):
                above, subroot = next(group)[4:6]
                members = list(group)
                levels = _height(members[0][2], most)
                nodes = sweep_up([m[3] for m in members], levels)
                for m, proof in zip(members, sweep_down(nodes, levels, above)):
                    yield tree, m[3], proof, subroot, *m[6:]
        yield from batches_of(leaves(), names, types, 5_000)

    return rows.mapInArrow(descend, _ddl(out))


def _climbed(leaves: DataFrame, levels: int) -> list[DataFrame]:
    """The nodes at the bottom of each round of blocks, and at last the root of every tree."""
    rounds = [leaves]
    while len(rounds) == 1 or (rounds[-1].agg(F.max("size")).first()[0] or 1) > 1:
        rounds.append(checkpointed(_parents(rounds[-1], levels)))
    return rounds


def _descended(rounds: list[DataFrame], messages: DataFrame, levels: int) -> DataFrame:
    for nodes in reversed(rounds[:-1]):
        messages = _delivered(nodes, messages, levels)
    return messages


def build_manifest(records: DataFrame, group: str = "source", order: str = "doc_id", fields: list[str] = FIELDS,
                   levels: int = LEVELS, **keep: Column) -> DataFrame:
    """One row per record: its id, ``leaf``, ``subroot`` of its source, ``root`` of the dataset, and ``proof``.

    ``fields`` are the columns that the digest covers, ``levels`` the height of a block; ``keep`` names further columns to carry along.
    """
    leaves = records.select(F.col(group).alias("tree"), F.col(order).alias("key"), record_digest(*map(F.col, fields)).alias("digest"),
                            *[column.alias(f"kept_{name}") for name, column in keep.items()])
    sources = _climbed(_numbered(leaves, "key", "digest"), levels)
    subroots = sources[-1].select(F.lit(0).alias("tree"), F.col("tree").alias("name"), "digest")
    dataset = _climbed(_numbered(subroots, "name"), levels)
    top = dataset[-1].select("tree", "place", F.lit("").alias("proof"), F.lit("").alias("subroot"))
    messages = _descended(dataset, top, levels).select(F.col("name").alias("tree"), F.lit(0).cast("bigint").alias("place"), "proof",
                                               F.col("digest").alias("subroot"))
    root = dataset[-1].select("digest").first()
    return _descended(sources, messages, levels).select(
        F.col("key").alias(order), F.col("digest").alias("leaf"), "subroot", F.lit(root and root[0]).cast("string").alias("root"), "proof",
        *[F.col(f"kept_{name}").alias(name) for name in keep])
