"""Hard negatives: for an anchor and each of its positives, the most similar rows of other labels that are
still clearly less similar than the positive.

Method: threshold joins over a partial inverted index.  A shard's vectors are indexed dimension by
dimension, the strongest dimensions first; the dimensions of a vector's tail are left out where the
norm of that tail proves that they alone cannot reach the threshold.  A search adds up partial scores
over the index, drops rows that the norms of what is left cannot lift to the threshold, and scores
the others in full.  Thresholds start high and are lowered, with a deeper index each time, until every
window of an anchor is full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from maskframe.llm.corpus import table, written

SHARD_ROWS = 50_000
BLOCK_ANCHORS = 5_000
#: Dimensions that the index adds up at a time.
_STRIP = 8
#: Partial scores held at a time.
_SCORES = 4_000_000
#: Thresholds of the searches, one after the other, as shares of the most that is possible or wanted.
_FALLS = (0.9, 0.7, 0.5, 0.35, 0.2, 0.1, 0.0)
POSITIVES = pa.schema([("anchor_id", pa.int64()), ("other_id", pa.int64()), ("score", pa.int64())])
NEGATIVES = pa.schema([("anchor_id", pa.int64()), ("positive_id", pa.int64()), ("positive_score", pa.int64()),
                       ("negative_id", pa.int64()), ("negative_score", pa.int64())])


class Index:
    """Some vectors, for searches by inner product above thresholds."""

    def __init__(self, vectors: np.ndarray):
        self.order = np.argsort(-np.square(vectors).sum(0), kind="stable")
        self.vectors = np.ascontiguousarray(vectors[:, self.order])
        #: ``tails[i, k]``: norm of vector ``i`` from dimension ``k * _STRIP`` on.
        self.tails = _tails(self.vectors)

    def above(self, queries: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``query, row, score`` of the pairs that reach their query's threshold ``least``."""
        queries = queries[:, self.order]
        mine = _tails(queries)
        # Dimensions are indexed up to the first tail too short to reach any query's threshold by itself.
        share = float((least / np.maximum(mine[:, 0], 1e-300)).min()) * (1 - 1e-9)
        depth = (self.tails[:, :-1] >= share).sum(1)
        rows = np.argsort(-depth, kind="stable")
        rows = rows[:np.searchsorted(-depth[rows], 0)]
        depth = depth[rows]
        partial = np.zeros((len(queries), len(rows)))
        for strip in range(int(depth.max(initial=0))):
            listed = np.searchsorted(-depth, -strip)  # these rows have entries for this strip
            own = slice(strip * _STRIP, (strip + 1) * _STRIP)
            partial[:, :listed] += queries[:, own] @ self.vectors[rows[:listed], own].T
        possible = partial + mine[:, depth] * self.tails[rows, depth]
        query, row = np.nonzero(possible >= (least - 1e-9 * (np.abs(least) + 1))[:, None])
        row = rows[row]
        score = np.empty(len(query))
        for begin in range(0, len(query), 100_000):
            part = slice(begin, begin + 100_000)
            score[part] = np.einsum("nd,nd->n", queries[query[part]], self.vectors[row[part]])
        good = score >= least[query]
        return query[good], row[good], score[good]


def _tails(vectors: np.ndarray) -> np.ndarray:
    strips = np.add.reduceat(np.square(vectors), np.arange(0, vectors.shape[1], _STRIP), axis=1)
    return np.sqrt(np.concatenate([np.cumsum(strips[:, ::-1], axis=1)[:, ::-1], np.zeros((len(vectors), 1))], axis=1))


def most_similar(index: Index, ids: np.ndarray, queries: np.ndarray, own: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``query, row, score`` of the ``count`` best rows for each query (ties: smallest id), those with the query's
    own id left out."""
    most = _tails(queries)[:, 0] * index.tails[:, 0].max(initial=0)
    todo, found = np.arange(len(queries)), []
    for fall in (*_FALLS, -1.0):
        if not len(todo):
            break
        least = fall * most[todo] if fall >= 0 else np.full(len(todo), -np.inf)
        query, row, score = index.above(queries[todo], least)
        other = ids[row] != own[todo][query]
        query, row, score = query[other], row[other], score[other]
        full = (np.bincount(query, minlength=len(todo)) >= count) | (fall < 0)
        order = np.lexsort((ids[row], -score, query))
        order = order[_place(query[order]) < count]
        order = order[full[query[order]]]
        found.append((todo[query[order]], row[order], score[order]))
        todo = todo[~full]
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, int),) * 2 + (np.zeros(0),)


def _place(groups: np.ndarray) -> np.ndarray:
    """Each element's place within its group; equal groups are next to each other."""
    first = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1]])) if len(groups) else groups
    return np.arange(len(groups)) - np.repeat(first, np.diff(np.append(first, len(groups))))


def below_positives(index: Index, ids: np.ndarray, labels: np.ndarray, queries: np.ndarray, own: np.ndarray, best: np.ndarray,
                    count: int, low: int, high: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``query, positive, row, score``: for each positive the ``count`` best rows of other labels in its window.

    ``best`` has a row of positive scores per query (NaN: none).  A window reaches from ``low`` to ``high``
    percent of the positive's score.
    """
    wanted = np.where(best >= 0, best, np.nan)  # the window of a negative score is empty
    floor = np.full(len(queries), np.inf)
    some = ~np.isnan(wanted).all(1)
    floor[some] = low * np.nanmin(wanted[some], axis=1) / 100
    top = np.zeros(len(queries))
    top[some] = high * np.nanmin(wanted[some], axis=1) / 100
    todo, found = np.flatnonzero(some), []
    for fall in _FALLS:
        if not len(todo):
            break
        least = floor[todo] + fall * (top - floor)[todo]
        query, row, score = index.above(queries[todo], least * (1 - 1e-12))
        other = labels[row] != own[todo][query]
        query, row, score = query[other], row[other], score[other]
        order = np.lexsort((ids[row], -score, query))
        query, row, score = query[order], row[order], score[order]
        full, hits = np.full(len(todo), True), []
        for k in range(wanted.shape[1]):
            aim = wanted[todo, k]
            inside = np.flatnonzero((100 * score <= high * aim[query]) & (100 * score >= low * aim[query]))
            inside = inside[_place(query[inside]) < count]
            full &= (np.bincount(query[inside], minlength=len(todo)) == count) | np.isnan(aim)
            hits.append((inside, k))
        full |= fall == 0
        for inside, k in hits:
            inside = inside[full[query[inside]]]
            found.append((todo[query[inside]], np.full(len(inside), k), row[inside], score[inside]))
        todo = todo[~full]
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, int),) * 3 + (np.zeros(0),)


def _matrix(column: pa.ChunkedArray, scale: float) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(flat * scale).reshape(len(column), -1)


def _parts(count: int, rows: int) -> list[slice]:
    size = max(1, _SCORES // max(rows, 1))
    return [slice(begin, begin + size) for begin in range(0, count, size)]


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
                   scale: float = 256) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for ``vectors`` (``vec_id,
    embedding, label``).

    Components are rounded down to multiples of ``1 / scale`` and scores are inner products in units of its
    square, so they are whole numbers and alike on every machine.  ``anchors`` is a condition on ``vec_id``.  An
    anchor's positives are the ``positives`` best other rows of its label.  For each, its negatives are the
    first ``negatives`` rows of other labels with a score between ``low`` and ``high`` percent of the positive's;
    the best come first, ties by smaller id.  A positive without such rows has none.

    Rows with a null id, label or vector, or with a null or non-finite component, take no part; rows that
    share an id count once (smallest label, then vector); vectors of different lengths never meet.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite & (F.size("embedding") > 0), F.lit(False)))
    rows = rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(F.struct(F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<float>").alias("embedding"))).alias("_r"))
    rows = written(rows.select("vec_id", "_r.label", "_r.embedding", F.size("_r.embedding").alias("dim")), "labelled_vectors")
    asked = rows.where(anchors)
    shards, blocks = max(8, -(-rows.count() // SHARD_ROWS)), max(1, -(-asked.count() // BLOCK_ANCHORS))
    keys = ["dim", "shard", "block"]

    def each(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    # Every shard meets every block of anchors once.
    dealt = rows.withColumns({"shard": F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"), "block": each(blocks)}).groupBy(*keys)
    block = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int")

    def near(group: pa.Table, own: pa.Table) -> pa.Table:
        found = [POSITIVES.empty_table()]
        if len(group) and len(own):
            labels, asking = group["label"].to_numpy(), own["label"].to_numpy()
            order = np.argsort(labels, kind="stable")
            edges = np.searchsorted(labels[order], np.stack([np.unique(asking), np.unique(asking) + 1]))
            ids, all_, queries, names = group["vec_id"].to_numpy(), _matrix(group["embedding"], scale), _matrix(own["embedding"], scale), own["vec_id"].to_numpy()
            for label, begin, end in zip(np.unique(asking), *edges, strict=True):
                same, mine = order[begin:end], np.flatnonzero(asking == label)
                if not len(same):
                    continue
                index = Index(all_[same])
                for part in _parts(len(mine), len(same)):
                    query, row, score = most_similar(index, ids[same], queries[mine[part]], names[mine[part]], positives)
                    found.append(pa.table([names[mine[part]][query], ids[same][row], score.astype(np.int64)], schema=POSITIVES))
        return pa.concat_tables(found)

    def hard(group: pa.Table, own: pa.Table) -> pa.Table:
        found = [NEGATIVES.empty_table()]
        if len(group) and len(own):
            index, ids, labels = Index(_matrix(group["embedding"], scale)), group["vec_id"].to_numpy(), group["label"].to_numpy()
            queries, names, asking = _matrix(own["embedding"], scale), own["vec_id"].to_numpy(), own["label"].to_numpy()
            pairs = [x + [(None, None)] * (positives - len(x)) for x in ([(p["id"], p["score"]) for p in row] for row in own["best"].to_pylist())]
            best = np.array([[np.nan if s is None else s for _, s in row] for row in pairs], np.float64)
            partner = np.array([[p or 0 for p, _ in row] for row in pairs], np.int64)
            for part in _parts(len(own), len(group)):
                query, k, row, score = below_positives(index, ids, labels, queries[part], asking[part], best[part], negatives, low, high)
                found.append(pa.table([names[part][query], partner[part][query, k], best[part][query, k].astype(np.int64), ids[row],
                                       score.astype(np.int64)], schema=NEGATIVES))
        return pa.concat_tables(found)

    def first(found: DataFrame, group: list[str], other: str, score: str, count: int) -> DataFrame:
        order = Window.partitionBy(*group).orderBy(F.desc(score), other)
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    spread = asked.withColumns({"block": block, "shard": each(shards)}).groupBy(*keys)
    found = dealt.cogroup(spread).applyInArrow(near, "anchor_id long, other_id long, score long")
    best = first(found, ["anchor_id"], "other_id", "score", positives).groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct(F.col("other_id").alias("id"), "score")).alias("best"))
    paired = written(asked.join(best, "vec_id"), "anchors_with_positives").withColumns({"block": block, "shard": each(shards)}).groupBy(*keys)
    found = dealt.cogroup(paired).applyInArrow(hard, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    ranked = first(found, ["anchor_id", "positive_id"], "negative_id", "negative_score", negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
