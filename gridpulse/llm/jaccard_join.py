"""N-gram Jaccard join: near copies by equal MinHash prefixes, verified exactly.

A text is the set of its five-word shingles.  It has several signatures of minimum hashes; texts that share the
prefix of one are candidates.  All prefixes have one length, the longest that finds pairs at the similarity
threshold with the target recall.  Candidates are then compared by their whole shingle sets.

Texts with equal sets count as one from the start, so a group of copies costs one comparison, however large.
Large candidate groups are cut into tiles of bounded size that meet pairwise; each tile hands on a
link count per text and the links to one leader, never all pairs.

Texts of fewer than five words form one shingle.  A missing text, or one without words, is linked to nothing and forms a class of its own
row.  Missing and repeated ids are allowed.  A class is named by its smallest id, so classes without ids, or with
the same one, share a name; its group key tells them apart.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.llm.common import as_bytes, mix64, ngram_hashes, read_table, word_hashes
from gridpulse.llm.components import component_roots
from gridpulse.operators.joins import broadcast_if_small
from gridpulse.session import checkpointed

SHINGLE = 5
SIMILARITY = 0.8
TREES = 8
SIGNATURE = 8            # minimum hashes per tree
RECALL = 0.995           # wanted share of pairs found at exactly the threshold
TILE = 256               # texts on each side of a tile

_SKETCH = pa.struct([("set_key", pa.binary()), ("prefixes", pa.list_(pa.int64()))])


def prefix_length(similarity: float = SIMILARITY, trees: int = TREES, recall: float = RECALL, longest: int = SIGNATURE) -> int:
    """The longest prefix whose trees together still reach the recall at this similarity."""
    return next((k for k in range(longest, 1, -1) if 1 - (1 - similarity ** k) ** trees >= recall), 1)


def shingles(text: bytes, n: int = SHINGLE) -> np.ndarray:
    """Sorted distinct fingerprints of a text's word n-grams."""
    words = text.split()
    return np.unique(ngram_hashes(word_hashes(words), min(n, max(len(words), 1))))


def prefixes(hashes: np.ndarray, length: int, trees: int = TREES) -> np.ndarray:
    """One fingerprint per tree of the first ``length`` minimum hashes."""
    rng = np.random.default_rng(11)
    factors = rng.integers(1, 1 << 63, (trees, SIGNATURE), np.uint64)[:, :length] | np.uint64(1)
    least = np.array([[(hashes * f).min() for f in tree] for tree in factors])
    return ngram_hashes(mix64(least).T.copy(), length)[0] if length > 1 else mix64(least[:, 0])


def _sketch_udf(length: int):
    import xxhash

    def sketch(texts: pa.Array) -> pa.Array:
        rows = []
        for text in as_bytes(texts):
            s = shingles(text)
            rows.append({"set_key": xxhash.xxh3_128_digest(s.tobytes()), "prefixes": prefixes(s, length).view(np.int64).tolist()}
                        if len(s) else None)
        return pa.array(rows, _SKETCH)

    sketch.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(sketch, "struct<set_key:binary,prefixes:array<bigint>>")


def _shingle_bytes(texts: pa.Array) -> pa.Array:
    return pa.array([shingles(t).tobytes() for t in as_bytes(texts)], pa.binary())


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections of distinct fingerprint sets."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    number = np.cumsum(shared) - 1
    keep = shared[column]
    owner, column = owner[keep], number[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total, step = np.zeros((len(sets), len(sets)), np.float32), 8192
    for at in range(0, int(shared.sum()), step):
        a, b = np.searchsorted(column, [at, at + step])
        block = np.zeros((len(sets), step), np.float32)
        block[owner[a:b], column[a:b] - at] = 1
        total += block @ block.T
    return total


def _compare(similarity: float):
    def compare(tile: pa.Table) -> pa.Table:
        """Links of one tile: per text its leader and the documents it links to, each pair counted in its first tree."""
        sets = [np.frombuffer(s.as_py(), np.uint64) for s in tile["shingles"]]
        keys, copies = tile["set_key"].to_pylist(), tile["copies"].to_numpy()
        tree, side = tile["tree"][0].as_py(), tile["side"].to_numpy()
        sizes = np.array([len(s) for s in sets])
        common = overlaps(sets)
        linked = common >= similarity * (sizes[:, None] + sizes - common) - 1e-6
        if side.min() != side.max():
            linked &= side[:, None] != side
        np.fill_diagonal(linked, False)
        trees = np.array(tile["prefixes"].to_pylist())[:, :tree]
        earlier = np.zeros(linked.shape, bool)
        for t in range(tree):
            earlier |= trees[:, t][:, None] == trees[:, t]
        links = (linked & ~earlier) @ copies
        rank = np.argsort(np.argsort(np.array(keys, object)))
        label = rank.copy()
        while True:
            least = np.minimum(label, np.where(linked, label, len(keys)).min(1))
            if (least == label).all():
                break
            label = least
        by_rank = sorted(keys)
        found = np.flatnonzero(linked.any(1))
        return pa.table({"set_key": pa.array([keys[i] for i in found], pa.binary()),
                         "leader": pa.array([by_rank[label[i]] for i in found], pa.binary()),
                         "links": pa.array(links[found], pa.int64())})

    compare.__annotations__ = {"tile": pa.Table, "return": pa.Table}
    return compare


def _text_key(text: Column) -> Column:
    return F.struct(F.xxhash64(text).alias("h"), F.hash(text).alias("g"))


def near_copies(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, text_key, group_key, class_id, n_links`` per row of ``docs``.

    ``n_links`` counts the other documents at or above the similarity, copies included; linked documents
    share a ``group_key``, which no other document has, and a ``class_id``, the smallest id among them.
    Texts without words have no ``group_key``.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    sketch = _sketch_udf(prefix_length(similarity))(F.col("text").cast("binary"))
    rows = checkpointed(docs.select("doc_id", _text_key(F.col("text")).alias("text_key"), sketch.alias("s"))
                        .select("doc_id", "text_key", "s.set_key", "s.prefixes"))
    # One entry per distinct set, with one of the texts that has it.
    texts = checkpointed(rows.where(F.col("set_key").isNotNull()).groupBy("set_key").agg(
        F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("first_id"),
        F.min(F.struct("text_key", "doc_id", "prefixes")).alias("one")))
    members = texts.select("set_key", F.posexplode("one.prefixes").alias("tree", "prefix"))
    groups = members.groupBy("tree", "prefix").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = checkpointed(members.join(groups, ["tree", "prefix"]))

    wanted = (shared.select("set_key").distinct().join(texts, "set_key")
              .select("set_key", "copies", "one.text_key", F.col("one.doc_id").alias("id"), "one.prefixes"))
    wanted = broadcast_if_small(checkpointed(wanted))
    found = docs.withColumn("key", _text_key(F.col("text"))).join(
        wanted, (F.col("key") == F.col("text_key")) & F.col("doc_id").eqNullSafe(F.col("id")))
    sets = checkpointed(found.select("set_key", "copies", "prefixes", F.arrow_udf(_shingle_bytes, "binary")(
        F.col("text").cast("binary")).alias("shingles")).dropDuplicates(["set_key"]))

    blocks = F.ceil(F.col("size") / TILE).cast("int")
    block = F.pmod(F.xxhash64("set_key"), blocks).cast("int")
    tiles = (shared.withColumn("side", block).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .select("set_key", "tree", "prefix", "side", F.least("side", "other").alias("i"), F.greatest("side", "other").alias("j")))
    links = checkpointed(tiles.join(sets, "set_key").groupBy("tree", "prefix", "i", "j").applyInArrow(
        _compare(similarity), "set_key binary, leader binary, links bigint"))

    roots = component_roots(links.select(F.col("set_key").alias("a"), F.col("leader").alias("b")))
    counts = links.groupBy("set_key").agg(F.sum("links").alias("links"))
    placed = (texts.select("set_key", "copies", "first_id").join(counts, "set_key", "left")
              .join(roots, F.col("set_key") == F.col("node"), "left")
              .select("set_key", "first_id", F.coalesce("root", "set_key").alias("root"),
                      (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    placed = checkpointed(placed)
    names = placed.groupBy("root").agg(F.min("first_id").alias("class_id"))
    classes = placed.join(names, "root").select("set_key", F.col("root").alias("group_key"), "class_id", "n_links")
    return rows.join(classes, "set_key", "left").select(
        "doc_id", "text_key", "group_key",
        F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))


def keep_one_per_class(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each class of near copies: the one with the smallest id."""
    classes = checkpointed(near_copies(docs, similarity).where("n_links > 0"))
    kept = (classes.groupBy("group_key").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("one"))
            .select("one.doc_id", "one.text_key"))
    marked = classes.select("doc_id", "text_key").join(
        kept.withColumn("stays", F.lit(True)), classes["doc_id"].eqNullSafe(kept["doc_id"])
        & (classes["text_key"] == kept["text_key"]), "left").select(classes["doc_id"].alias("__id"), classes["text_key"].alias("__key"), "stays")
    marked = marked.groupBy("__id", "__key").agg(F.count(F.lit(1)).alias("__rows"), F.max("stays").alias("__stays"))
    side = broadcast_if_small(checkpointed(marked))
    joined = docs.join(side, docs["doc_id"].eqNullSafe(F.col("__id")) & (_text_key(docs["text"].cast("string")) == F.col("__key")), "left")
    single = joined.where(F.col("__rows").isNull() | (F.col("__stays") & (F.col("__rows") == 1)))
    repeated = joined.where(F.col("__stays") & (F.col("__rows") > 1)).dropDuplicates(["__id", "__key"])
    return single.select(*[docs[c] for c in docs.columns]).union(repeated.select(*[docs[c] for c in docs.columns]))


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Class and number of links of every stored document; the group key tells classes with the same name apart."""
    return near_copies(read_table(spark, folder, "documents")).select("doc_id", "class_id", "n_links", "group_key")
