"""Near-duplicate vectors: a small-world graph per shard, searched by all vectors, in blocks.

Equal vectors are one class.  Classes are dealt into shards, each shard gets a graph, and every block of
classes searches every shard.  A search widens its beam while all it holds is similar enough, as more may
follow; a beam as wide as a quarter of the shard gives way to a direct pass over the shard.  Each block is
audited: some of its searches are compared with a direct pass, and the block starts again with wider
beams until the audit finds enough of the links.  Cosines are verified in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maskframe.llm import hnsw
from maskframe.llm.corpus import table, written
from maskframe.llm.graphs import components

SHARD_ROWS = 100_000
#: Every shard's index goes to each block of queries once, so blocks are as large as shards.
BLOCK_ROWS = 100_000
#: Queries whose links a task holds at a time.
SLICE_ROWS = 1024
FOUND = "a long, b long, links long"
FOUND_ARROW = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("links", pa.int64())])
INDEX = "dim int, shard int, ids binary, copies binary, vectors binary, layers array<binary>"
INDEX_ARROW = pa.schema([("dim", pa.int32()), ("shard", pa.int32()), ("ids", pa.binary()), ("copies", pa.binary()), ("vectors", pa.binary()),
                         ("layers", pa.list_(pa.binary()))])


def _matrix(column: pa.ChunkedArray, dim: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)


def _unit(vectors: np.ndarray) -> np.ndarray:
    wide = vectors.astype(np.float64)
    wide /= np.abs(wide).max(axis=1, keepdims=True)  # keeps squares of extreme components in range
    return wide / np.linalg.norm(wide, axis=1, keepdims=True)


def build_index(group: pa.Table) -> pa.Table:
    """One shard's graph, as one row."""
    dim = group["dim"][0].as_py()
    ids = group["vec_id"].to_numpy()
    order = np.argsort(ids, kind="stable")[np.random.default_rng(0).permutation(len(ids))]  # the same in any run
    vectors = _matrix(group["embedding"], dim)[order]
    layers = hnsw.build(_unit(vectors).astype(np.float32))
    return pa.table([[dim], [group["shard"][0].as_py()], [ids[order].tobytes()], [group["copies"].to_numpy()[order].tobytes()],
                     [vectors.tobytes()], [[x.astype(np.int32).tobytes() for x in layers]]], schema=INDEX_ARROW)


def similar_nodes(units: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, least: float, width: int) -> list[np.ndarray]:
    """For each query the nodes with a cosine of about ``least`` or more that its widening beam finds."""
    found: list[np.ndarray] = [np.zeros(0, int)] * len(queries)
    single, asking = units.astype(np.float32), queries.astype(np.float32)
    todo = np.arange(len(queries))
    while len(todo) and width < len(units) // 4:
        part = max(1, 20_000_000 // (len(units) + width * 200))
        wider = []
        for begin in range(0, len(todo), part):
            own = todo[begin:begin + part]
            nodes, sims = hnsw.search(single, layers, asking[own], width)
            near = (sims >= least - 1e-5) & (nodes >= 0)
            for q, row, ok in zip(own.tolist(), nodes, near, strict=True):
                found[q] = row[ok]
            wider.append(own[near.all(1)])
        todo, width = np.concatenate(wider), 2 * width
    for begin in range(0, len(todo), 256):
        own = todo[begin:begin + 256]
        for q, sims in zip(own.tolist(), asking[own] @ single.T, strict=True):
            found[q] = np.flatnonzero(sims >= least - 1e-5)
    return found


def audited_width(units: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, least: float, recall: float, audits: int) -> int:
    """The first width of beams with which ``audits`` of the queries find ``recall`` of their links.

    Each of these queries counts alike, so that a large group does not hide what others miss; the match of
    a vector with itself does not count.
    """
    sample = np.unique(np.linspace(0, len(queries) - 1, min(audits, len(queries))).astype(int))
    sims = queries[sample] @ units.T
    links = sims >= least
    for q, own, row in zip(queries[sample], links, sims, strict=True):
        same = np.flatnonzero(row > 1 - 1e-9)
        own[same] &= (units[same] != q).any(1)
    linked = np.flatnonzero(links.any(1))
    sample, links = sample[linked], links[linked]
    width = 24
    while len(sample) and width < len(units):
        tried = similar_nodes(units, layers, queries[sample], least, width)
        if np.mean([own[f].sum() / own.sum() for f, own in zip(tried, links, strict=True)]) >= recall:
            break
        width *= 2
    return width


class Forest:
    """Keeps the links that join two trees: as connected as all of them, but fewer than there are nodes."""

    def __init__(self) -> None:
        self.parent: dict[int, int] = {}
        self.a: list[int] = []
        self.b: list[int] = []

    def root(self, x: int) -> int:
        parent = self.parent
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        for x, y in zip(a.tolist(), b.tolist(), strict=True):
            p, q = self.root(x), self.root(y)
            if p != q:
                self.parent[max(p, q)] = min(p, q)
                self.a.append(x)
                self.b.append(y)


def near_duplicates(vectors: DataFrame, least: float = 0.9, recall: float = 0.98, shards: int = 8, audits: int = 256) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors`` (``vec_id, embedding``).

    ``n_links`` counts the other vectors with a cosine of at least ``least``; ``component_id`` is the smallest
    id that links reach.  Null and zero vectors, those with null or non-finite components and those with a
    null id link with nothing; vectors of different lengths never link.  Rows that share an id count as
    vectors of their own.  Other columns are ignored.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<float>").alias("embedding"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    good = F.coalesce(F.col("vec_id").isNotNull() & sound, F.lit(False))
    classes = written(rows.where(good).groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies")), "vector_classes")
    shards = max(shards, -(-classes.count() // SHARD_ROWS))
    blocks = max(4, -(-classes.count() // BLOCK_ROWS))

    # Rows that share an id may lead several classes; a class is then known by its smallest id all the same.
    keyed = classes.withColumn("dim", F.size("embedding"))
    dealt = keyed.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
    index = written(dealt.groupBy("dim", "shard").applyInArrow(build_index, INDEX), "vector_index")

    def ask(known: pa.Table, group: pa.Table) -> pa.Table:
        if not len(known) or not len(group):
            return FOUND_ARROW.empty_table()
        dim = known["dim"][0].as_py()
        own = np.frombuffer(known["vectors"][0].as_py(), np.float32).reshape(-1, dim)
        ids, copies = (np.frombuffer(known[c][0].as_py(), np.int64) for c in ("ids", "copies"))
        layers = [np.frombuffer(x, np.int32).reshape(-1, 2 * hnsw.LINKS).astype(np.int64) for x in known["layers"][0].as_py()]
        units, vectors = _unit(own), _matrix(group["embedding"], dim)
        queries, asking = _unit(vectors), group["vec_id"].to_numpy()
        width = audited_width(units, layers, queries, least, recall, audits)
        links, tree = np.zeros(len(asking), np.int64), Forest()
        for begin in range(0, len(asking), SLICE_ROWS):
            near = similar_nodes(units, layers, queries[begin:begin + SLICE_ROWS], least, width)
            query, node = begin + np.repeat(np.arange(len(near)), [len(x) for x in near]), np.concatenate(near)
            for first in range(0, len(query), 100_000):
                q, n = query[first:first + 100_000], node[first:first + 100_000]
                true = np.einsum("nd,nd->n", queries[q], units[n]) >= least
                true &= (asking[q] != ids[n]) | (own[n] != vectors[q]).any(1)  # not the class itself
                links += np.bincount(q[true], copies[n[true]], minlength=len(asking)).astype(np.int64)
                tree.add(asking[q[true]], ids[n[true]])
        some = np.flatnonzero(links)
        return pa.table([pa.array(np.concatenate([asking[some], np.array(tree.a, np.int64)])), pa.array([None] * len(some) + tree.b, pa.int64()),
                         pa.array(links[some].tolist() + [None] * len(tree.a), pa.int64())], schema=FOUND_ARROW)

    block = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int")
    asked = keyed.withColumns({"block": block, "shard": F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))})
    spread = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    keys = ["dim", "shard", "block"]
    found = written(spread.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(ask, FOUND), "vector_links")

    counts = found.where("b is null").groupBy(F.col("a").alias("class_id")).agg(F.sum("links").alias("links"))
    labels = components(found.where("b is not null").select("a", "b"))
    result = classes.withColumnRenamed("vec_id", "class_id").join(counts, "class_id", "left").join(labels, F.col("class_id") == F.col("node"), "left")
    result = written(result.select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                                   F.coalesce("label", "class_id").alias("component_id")), "vector_components")
    linked = rows.withColumn("embedding", F.when(good, F.col("embedding"))).join(result, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.9."""
    return near_duplicates(table(spark, root, "embeddings"))
