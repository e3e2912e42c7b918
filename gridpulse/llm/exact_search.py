"""Exact top-k search: the best matches of each query vector by integer inner product.

Vectors are packed into blocks of rows.  Every shard of candidates meets every block of queries
once; a task multiplies the two matrices tile by tile, selects the best few per query in each tile and
merges them into one running list per query.  The lists of all tasks are merged in two levels, so no
task sees more than a bounded number of lists at once.

Vectors that are missing, empty, or hold a missing or non-finite component take no part.  Vectors are compared
only with vectors of their own length.  Queries that repeat an id count once, with their
smallest vector; a candidate with the query's id is never its match.  Ties go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from gridpulse.llm.common import read_table
from gridpulse.operators.joins import broadcast_if_small
from gridpulse.session import checkpointed

TOP = 5
SCALE = 256
QUERY_BLOCK = 4096       # queries per block
TILE = 4096              # candidates per matrix product
QUERY_STEP = 50
_MATCH = "query_id bigint, vec_id bigint, score bigint"


def quantised(vector: Column, scale: int = SCALE) -> Column:
    """Each component times ``scale``, rounded down; missing if any component is missing or not finite."""
    whole = F.size(vector) > 0
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(whole & finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _packed(vectors: DataFrame, rows: int) -> DataFrame:
    """Vectors of each task packed into blocks: ``size`` of the vectors, ``ids`` and ``data`` as int64 bytes."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["vec_id"].to_numpy()
            offsets = batch["v"].offsets.to_numpy()
            values, sizes = batch["v"].values.to_numpy(), np.diff(offsets)
            for size in np.unique(sizes):
                chosen = np.flatnonzero(sizes == size)
                for at in range(0, len(chosen), rows):
                    part = chosen[at:at + rows]
                    matrix = np.stack([values[offsets[i]:offsets[i] + size] for i in part])
                    yield pa.RecordBatch.from_pydict({"size": pa.array([int(size)], pa.int64()),
                                                      "ids": [ids[part].astype("<i8").tobytes()],
                                                      "data": [matrix.astype("<i8").tobytes()]})

    return vectors.mapInArrow(pack, "size bigint, ids binary, data binary")


def products(queries: np.ndarray, shard: np.ndarray) -> np.ndarray:
    """Integer inner products of two matrices' rows, exact.

    Doubles hold every integer below 2^53, so the fast product serves unless a sum could pass that.
    """
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(shard).max(initial=0)) * queries.shape[1]
    if largest < 2 ** 53:
        return (queries.astype(np.float64) @ shard.T.astype(np.float64)).astype(np.int64)
    return queries @ shard.T


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Per row, the columns of the ``k`` highest scores, ties to the smaller id."""
    if scores.shape[1] > 4 * k:
        # Everything at least as good as the k-th score is sorted in full, so ties are never cut.
        limit = np.partition(scores, scores.shape[1] - k, axis=1)[:, -k]
        width = int((scores >= limit[:, None]).sum(axis=1).max())
        if width <= 4 * k:
            part = np.argpartition(-scores, width - 1, axis=1)[:, :width]
            order = np.lexsort((ids[part] if ids.ndim == 1 else np.take_along_axis(ids, part, 1),
                                -np.take_along_axis(scores, part, 1)), axis=1)[:, :k]
            return np.take_along_axis(part, order, 1)
    return np.lexsort((np.broadcast_to(ids, scores.shape), -scores), axis=1)[:, :k]


_NONE = -np.iinfo(np.int64).max     # below every score, and safe to negate


def _search(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists: dict[int, tuple] = {}
        for batch in batches:
            for block, size, q_ids, q_data, c_ids, c_data in zip(*(batch[c].to_pylist() for c in (
                    "block", "size", "q_ids", "q_data", "ids", "data"))):
                q = np.frombuffer(q_ids, "<i8"), np.frombuffer(q_data, "<i8").reshape(-1, size)
                ids, shard = np.frombuffer(c_ids, "<i8"), np.frombuffer(c_data, "<i8").reshape(-1, size)
                scores = products(q[1], shard)
                scores[q[0][:, None] == ids[None, :]] = _NONE
                columns = best(scores, ids, k)
                found = np.take_along_axis(scores, columns, 1), ids[columns]
                if block in lists:
                    _, old, old_ids = lists[block]
                    scores, many = np.hstack([old, found[0]]), np.hstack([old_ids, found[1]])
                    columns = best(scores, many, k)
                    found = np.take_along_axis(scores, columns, 1), np.take_along_axis(many, columns, 1)
                lists[block] = (q[0], *found)
        for q_ids, scores, ids in lists.values():
            real = scores.ravel() != _NONE
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(q_ids, scores.shape[1])[real]),
                                              pa.array(ids.ravel()[real]), pa.array(scores.ravel()[real])],
                                             names=["query_id", "vec_id", "score"])

    return search


def top_matches(queries: DataFrame, candidates: DataFrame, k: int = TOP) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best candidates of each query.

    Both inputs have columns ``vec_id`` and ``v``, an array of integers.
    """
    single = queries.where(F.col("v").isNotNull() & F.col("vec_id").isNotNull()).groupBy("vec_id").agg(F.min("v").alias("v"))
    blocks = _packed(single, QUERY_BLOCK).select(
        F.xxhash64("size", "ids").alias("block"), F.col("size").alias("q_size"), F.col("ids").alias("q_ids"), F.col("data").alias("q_data"))
    # Each shard meets each block of its vector length once.  Blocks are dealt into as many slots as there are blocks,
    # so the pairs spread over tasks; few blocks are sent to the shards instead.
    blocks = checkpointed(blocks)
    slots = max(1, blocks.count())
    blocks = broadcast_if_small(blocks.withColumn("q_slot", F.pmod("block", F.lit(slots)).cast("int")))
    shards = (_packed(candidates.where(F.col("v").isNotNull() & F.col("vec_id").isNotNull()), TILE)
              .withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(slots - 1)))))
    pairs = shards.join(blocks, (F.col("size") == F.col("q_size")) & (F.col("slot") == F.col("q_slot")))
    found = pairs.select("block", "size", "q_ids", "q_data", "ids", "data").mapInArrow(_search(k), _MATCH)
    for by in (["query_id", F.pmod(F.xxhash64("vec_id"), F.lit(32))], ["query_id"]):
        order = Window.partitionBy(*by).orderBy(F.desc("score"), "vec_id")
        found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return found.select("query_id", "rank", "vec_id", "score")


def exact_search(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches, among all stored vectors, of each vector whose id is divisible by 50."""
    vectors = read_table(spark, folder, "embeddings").select(
        F.col("vec_id").cast("bigint").alias("vec_id"), quantised(F.col("embedding")).alias("v"))
    return top_matches(vectors.where(F.col("vec_id") % QUERY_STEP == 0), vectors)
