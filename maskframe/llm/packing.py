"""Best-fit packing of documents into fixed-length token sequences, by a grouping genetic algorithm.

Documents longer than a sequence are cut so that only their first piece may be short.  The short pieces
are dealt into problems of bounded size.  Each problem is solved on several islands: a population of
packings evolves by crossover, which injects whole well-filled sequences of one parent into the other,
removes the duplicates that this makes and fits the displaced pieces again, best fit first.  Between
epochs islands exchange their best packings.
"""

from __future__ import annotations

import os
import random
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maskframe.llm.corpus import table, written
from maskframe.llm.tokens import balanced, encode

PROBLEM_PIECES = 4000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut_pieces(docs: DataFrame, folder: str, capacity: int, end_id: int) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32``: every document's ids and ``end_id``, cut to ``capacity``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in balanced(batches, size=8 << 20):
            offsets, ids = encode(batch["text"], folder)
            ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
            begins = offsets + np.arange(len(offsets))
            lengths = np.diff(begins)
            count = -(-lengths // capacity)
            doc = np.repeat(np.arange(len(count)), count)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
            head = lengths - (count - 1) * capacity
            start = np.where(piece == 0, 0, head[doc] + (piece - 1) * capacity)
            length = np.where(piece == 0, head[doc], capacity)
            data, at = memoryview(ids).cast("B"), 4 * (begins[:-1][doc] + start)
            crc = [zlib.crc32(data[a:a + n]) for a, n in zip(at.tolist(), (4 * length).tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length),
                 pa.array(crc, pa.int64())], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, PIECES)


Bins = list[list[int]]


def best_fit(items: list[int], sizes: list[int], bins: Bins, capacity: int) -> Bins:
    """Adds ``items``, largest first, each to the fullest bin that still takes it."""
    room = sorted((capacity - sum(sizes[i] for i in b), k) for k, b in enumerate(bins))
    for i in sorted(items, key=lambda i: -sizes[i]):
        at = bisect_left(room, (sizes[i], -1))
        if at < len(room):
            left, k = room.pop(at)
            bins[k].append(i)
        else:
            left, k = capacity, len(bins)
            bins.append([i])
        if left > sizes[i]:
            insort(room, (left - sizes[i], k))
    return bins


def fitness(bins: Bins, sizes: list[int], capacity: int) -> tuple[int, float]:
    """Fewer bins first, then fuller ones, so that what is left gathers in few bins."""
    return -len(bins), sum((sum(sizes[i] for i in b) / capacity) ** 2 for b in bins)


def crossover(one: Bins, other: Bins, sizes: list[int], capacity: int, rng: random.Random) -> Bins:
    """``one`` with some well-filled bins of ``other``; what they displace is fitted again."""
    full = [b for b in other if sum(sizes[i] for i in b) >= 0.995 * capacity]
    injected = [list(b) for b in full if rng.random() < 0.5]
    taken = {i for b in injected for i in b}
    kept, displaced = [], []
    for b in one:
        if taken.isdisjoint(b) and (sum(sizes[i] for i in b) >= 0.98 * capacity or rng.random() < 0.5):
            kept.append(list(b))
        else:
            displaced += [i for i in b if i not in taken]
    return best_fit(displaced, sizes, injected + kept, capacity)


def evolve(sizes: list[int], elites: list[Bins], capacity: int, seed: int, generations: int = 15, population: int = 5) -> Bins:
    """The best packing found; stops early at the fewest bins that the total size allows."""
    rng, least = random.Random(seed), -(-sum(sizes) // capacity)
    people = list(elites)
    while len(people) < population:
        # Largest first for the first one; the others start from random parts, for variety.
        shuffled = rng.sample(range(len(sizes)), len(sizes))
        split = len(shuffled) if not people else rng.randrange(len(shuffled) + 1)
        people.append(best_fit(shuffled[split:], sizes, best_fit(shuffled[:split], sizes, [], capacity), capacity))
        if len(people[-1]) <= least:
            return people[-1]
    value = {id(p): fitness(p, sizes, capacity) for p in people}
    for _ in range(generations):
        people.sort(key=lambda p: value[id(p)], reverse=True)
        if len(people[0]) <= least:
            break
        child = crossover(*rng.sample(people, 2), sizes, capacity, rng)
        value[id(child)] = fitness(child, sizes, capacity)
        if value[id(child)] > value[id(people[-1])]:
            people[-1] = child
    return max(people, key=lambda p: value[id(p)])


def _bins(numbers: list[int]) -> Bins:
    out: Bins = [[] for _ in range(max(numbers) + 1)]
    for i, b in enumerate(numbers):
        out[b].append(i)
    return out


def pack(pieces: DataFrame, capacity: int, islands: int = 2, epochs: int = 2, problem_pieces: int = PROBLEM_PIECES) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces (see ``cut_pieces``), which are read several times."""
    problems = -(-pieces.count() // problem_pieces) or 1
    fields = F.struct("length", "doc_id", "piece", "start", "ids_crc32")
    items = pieces.groupBy(F.pmod(F.xxhash64("doc_id", "piece"), F.lit(problems)).alias("problem")).agg(
        F.sort_array(F.collect_list(fields)).alias("items"))
    items = written(items, "packing_problems")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                sizes = row["sizes"]
                short = [i for i, n in enumerate(sizes) if n < capacity]
                numbers = [0] * len(sizes)
                if short:
                    known = [_bins([b[i] for i in short]) for b in row["elites"] or []]
                    best = evolve([sizes[i] for i in short], known, capacity, hash((row["problem"], row["island"], row["epoch"])))
                    for k, b in enumerate(best):
                        for i in b:
                            numbers[short[i]] = k
                    first = len(best)
                else:
                    first = 0
                for k, i in enumerate(i for i, n in enumerate(sizes) if n >= capacity):
                    numbers[i] = first + k
                found.append({"problem": row["problem"], "bins": numbers, "used": max(numbers) + 1})
            yield pa.RecordBatch.from_pylist(found, pa.schema([("problem", pa.int64()), ("bins", pa.list_(pa.int32())), ("used", pa.int32())]))

    tasks = min(problems * islands, 10_000)
    solved = None
    for epoch in range(epochs):
        todo = items.select("problem", F.transform("items", lambda i: i["length"]).alias("sizes"))
        if solved is None:
            todo = todo.withColumn("elites", F.lit(None).cast("array<array<int>>"))
        else:
            todo = todo.join(solved.groupBy("problem").agg(F.sort_array(F.collect_list("bins")).alias("elites")), "problem")
        todo = todo.withColumns({"island": F.explode(F.sequence(F.lit(0), F.lit(islands - 1))), "epoch": F.lit(epoch)})
        solved = written(todo.repartition(tasks, "problem", "island").mapInArrow(run, "problem long, bins array<int>, used int"), "packings")
    best = solved.groupBy("problem").agg(F.min(F.struct("used", "bins")).alias("best"))
    placed = items.join(best, "problem").select("problem", F.inline(F.arrays_zip("items", F.col("best.bins").alias("bins"))).alias("item", "bin"))
    by_bin = placed.select("item.*", (F.col("problem") * F.lit(2**31) + F.col("bin")).alias("sequence_id"))
    before = F.expr("sum(length) over (partition by sequence_id order by length desc, doc_id, piece, start rows unbounded preceding)")
    return by_bin.withColumn("offset", before - F.col("length"))


def pack_tokens(docs: DataFrame, folder: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """One row per piece of every document: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    A null text counts as empty: its document is ``end_id`` alone.  Null and repeated ids are documents
    like others.  Other columns are ignored.
    """
    pieces = written(cut_pieces(docs, folder, capacity, end_id), "token_pieces")
    return pack(pieces, capacity).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def pack_documents(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens (vocabulary: see ``count_tokens``)."""
    return pack_tokens(table(spark, root, "documents"), folder or os.environ["TOKENIZER_DIR"])
