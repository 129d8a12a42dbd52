"""Near-duplicate documents by an exact Jaccard join of their word n-gram sets.

Two sets with a similarity of at least ``percent`` share one of their first few shingles in any common
order.  Shingles are ordered from rare to frequent, by the merged sketches of ``repeats``; those that
occur in one document only come first and cannot match, so most documents are settled there.

What is left uses the relations between sets.  Equal sets are one class.  Index lists of shingles are
blocked by set size and by the shingle's position, and pairs of blocks that cannot reach the similarity
are skipped as a whole.  Before that, in each list every set of one size band is compared with the most typical one, whose shingles are the most
frequent: a set that is linked to it takes over its answers, and only pairs that no answer connects yet
are compared one by one.  So a group of near copies costs about one comparison per copy and shingle
list, while no component is missed.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from maskframe.llm import repeats, words
from maskframe.llm.corpus import CHUNK_BYTES, chunk_count, chunk_of, table, written
from maskframe.llm.graphs import components

SETS = ("doc_id long, n_shingles long, sign1 long, sign2 long, typical double, first int, prefix array<long>, "
        "shingles array<long>")
SETS_ARROW = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("sign1", pa.int64()), ("sign2", pa.int64()),
                        ("typical", pa.float64()), ("first", pa.int32()), ("prefix", pa.list_(pa.int64())), ("shingles", pa.list_(pa.int64()))])
_SLICE = 1 << 16


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """``rows, hashes`` of the distinct shingles of every text, by row.  Texts with fewer than ``width``
    words have one shingle, all their words."""
    rows, found = [], []
    for begin in range(0, len(texts), _SLICE):
        offsets, own = words.split(pc.ascii_lower(texts.slice(begin, _SLICE)))
        hashes, counts = words.word_hashes(own), np.diff(offsets)
        starts = words.window_starts(offsets, width)
        row, keys = [np.searchsorted(offsets, starts, "right") - 1], [words.window_hashes(hashes, width)[starts]]
        for n in range(1, width):
            short = np.flatnonzero(counts == n)
            if len(short):
                row.append(short)
                keys.append(words.mix(words.window_hashes(hashes, n)[offsets[short]] + np.uint64(n)))
        # Row and 48 bits of hash in one number: one sort gives every row's distinct shingles.
        packed = np.unique((np.concatenate(row).astype(np.uint64) << np.uint64(48)) | (np.concatenate(keys) >> np.uint64(16)))
        rows.append((packed >> np.uint64(48)).astype(np.int64) + begin)
        found.append(words.mix(packed & np.uint64((1 << 48) - 1)))
    return np.concatenate(rows), np.concatenate(found)


def _lists(flat: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(flat.view(np.int64)))


def document_sets(docs: DataFrame, width: int, percent: int, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """One row per document with its set's size and signature; ``prefix`` and ``shingles`` are filled only
    where enough shingles occur in other documents for a partner to exist."""
    chunks = chunk_count(docs, chunk_bytes=chunk_bytes)
    parts = repeats.part_count(chunks * chunk_bytes // 6)
    docs = docs.withColumn("chunk", chunk_of("doc_id", chunks))

    def sketch(group: pa.Table) -> pa.Table:
        return repeats.sketch(shingle_sets(group["text"].combine_chunks(), width)[1], group["chunk"][0].as_py(), parts)

    def describe(group: pa.Table, seen: pa.Table) -> pa.Table:
        if not len(group):
            return SETS_ARROW.empty_table()
        row, hashes = shingle_sets(group["text"].combine_chunks(), width)
        size = np.bincount(row, minlength=len(group))
        known, sums = repeats.returned(seen)
        at = repeats.lookup(repeats.address(hashes, parts), known)
        frequency = np.where(at >= 0, sums[at] if len(sums) else 1, 1).astype(np.int64)
        alone = np.bincount(row, frequency == 1, minlength=len(group)).astype(np.int64)
        ahead = size - (percent * size + 99) // 100 + 1  # a partner shares one of so many first shingles
        open_ = (size > 0) & (alone < ahead)
        sign = [np.zeros(len(group), np.uint64) for _ in range(2)]
        edges = np.concatenate([[0], np.cumsum(size)])[:-1][size > 0]
        if len(edges):
            sign[0][size > 0] = np.add.reduceat(words.mix(hashes + np.uint64(1)), edges)
            sign[1][size > 0] = np.add.reduceat(words.mix(hashes ^ np.uint64(0x5851F42D4C957F2D)), edges)
        typical = np.bincount(row, np.log(frequency), minlength=len(group)) / np.maximum(size, 1)
        mine = open_[row]
        row, hashes, frequency = row[mine], hashes[mine], frequency[mine]
        order = np.lexsort((hashes, frequency, row))
        row, sorted_ = row[order], hashes[order]
        full = np.where(open_, size, 0)
        place = np.arange(len(row)) - (np.cumsum(full) - full)[row]
        head = (place >= alone[row]) & (place < ahead[row])
        return pa.table([group["doc_id"], pa.array(size, pa.int64()), pa.array(sign[0].view(np.int64)), pa.array(sign[1].view(np.int64)),
                         pa.array(typical), pa.array(alone, pa.int32()),
                         _lists(sorted_[head], np.bincount(row[head], minlength=len(group))), _lists(sorted_, full)], schema=SETS_ARROW)

    by_chunk = docs.groupBy("chunk")
    seen = by_chunk.applyInArrow(sketch, repeats.SCHEMA).groupBy("part").applyInArrow(repeats.merge, repeats.SCHEMA)
    return by_chunk.cogroup(seen.groupBy("chunk")).applyInArrow(describe, SETS)


def _may_reach(percent: int, n: Column, place: Column, m: Column, other: Column) -> Column:
    """Whether sets of ``n`` and ``m`` shingles whose first common one is at these places can be similar."""
    return F.least(n - place, m - other) * (100 + percent) >= percent * (n + m)


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose sets are similar enough."""
    one = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("_a"))
    two = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("_b"))
    both = F.size(F.array_intersect("_a", "_b"))
    return pairs.join(one, "a").join(two, "b").where(
        100 * both >= percent * (F.size("_a") + F.size("_b") - both)).select("a", "b")


def matching_blocks(postings: DataFrame, percent: int) -> DataFrame:
    """``token, n, place, m, other``: the blocks of index lists whose sets may be similar.

    A block holds the sets of one size that have the list's shingle at one place; whether two blocks can match
    follows from these numbers alone.  So sets in blocks that cannot never meet, however many they are.
    """
    blocks = postings.groupBy("token", "band", "n", "place").agg(
        F.min("label").alias("_low"), F.max("label").alias("_high"), F.max(F.col("label") != F.col("main")).alias("_asks"))
    asking = blocks.where("_asks").select(
        "token", F.explode(F.array(F.col("band") - 1, "band", F.col("band") + 1)).alias("band"), F.col("n").alias("m"), F.col("place").alias("other"),
        F.col("_low").alias("_l"), F.col("_high").alias("_h"))
    several = F.least("_low", "_l") != F.greatest("_high", "_h")  # sets of one component need no comparison
    return blocks.join(asking, ["token", "band"]).where(
        several & _may_reach(percent, F.col("n"), F.col("place"), F.col("m"), F.col("other"))).select("token", "n", "place", "m", "other")


def similar_classes(sets: DataFrame, percent: int) -> DataFrame:
    """``node, label``: components of different ``sets`` (one row per class, see ``document_sets``)."""
    # Sizes in one band differ by less than the similarity allows, so partners are in the same or the next.
    band = F.floor(F.log(F.col("n_shingles").cast("double")) / math.log(100 / percent) + 1e-9)
    postings = sets.select("doc_id", F.col("n_shingles").alias("n"), band.alias("band"), "typical", "first", F.posexplode("prefix").alias("at", "token"))
    postings = written(postings.select("token", "band", "doc_id", "n", (F.col("first") + F.col("at")).alias("place"), "typical"), "postings")

    lead = F.max(F.struct("typical", -F.col("doc_id"), "n", "place")).alias("lead")
    leads = postings.groupBy("token", "band").agg(lead, F.count(F.lit(1)).alias("_n")).where("_n > 1")
    leads = written(leads.select("token", "band", (-F.col("lead.col2")).alias("b"), F.col("lead.n").alias("m"), F.col("lead.place").alias("other")), "leads")
    first = postings.join(leads, ["token", "band"]).where(
        (F.col("doc_id") != F.col("b")) & _may_reach(percent, F.col("n"), F.col("place"), F.col("m"), F.col("other")))
    links = written(_linked(first.select(F.col("doc_id").alias("a"), "b").distinct(), sets, percent), "links")
    labels = components(links)

    # Only lists that hold several components can still join some; in each, the sets outside the most
    # frequent component meet all others.
    postings = postings.drop("typical").join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    postings = written(postings.withColumn("label", F.coalesce("label", "doc_id")), "labelled_postings")
    mixed = written(postings.groupBy("token").agg(F.mode("label", deterministic=True).alias("main"), F.min("label").alias("_l"),
                                                  F.max("label").alias("_h")).where("_l != _h").select("token", "main"), "mixed_lists")
    rest = postings.join(mixed, "token")
    probes = rest.where("label != main").select("token", F.col("n").alias("m"), F.col("place").alias("other"), F.col("doc_id").alias("a"), F.col("label").alias("own"))
    met = rest.join(matching_blocks(rest, percent), ["token", "n", "place"]).join(probes, ["token", "m", "other"]).where(
        (F.col("label") != F.col("own")) & ((F.col("label") == F.col("main")) | (F.col("a") < F.col("doc_id"))))
    more = _linked(met.select("a", F.col("doc_id").alias("b")).distinct(), sets, percent)
    return components(links.unionAll(more))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id, text``).

    Words are lower-cased in A-Z; a set holds a text's distinct shingles of ``width`` words.  Documents
    link when ``100 * intersection >= percent * union``; ``component_id`` is the smallest id that links
    reach.  Texts without words, null ones included, have an empty set and link with nothing.  Rows that
    share an id are one document if their sets are equal; a null id links with nothing.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sets = written(document_sets(docs, width, percent), "shingle_sets")
    sign = ["n_shingles", "sign1", "sign2"]
    classes = written(sets.where("n_shingles > 0 and doc_id is not null").groupBy(*sign).agg(F.min("doc_id").alias("class_id")), "classes")
    leading = sets.where("size(prefix) > 0").join(classes.select("class_id").distinct(), F.col("doc_id") == F.col("class_id"), "left_semi")
    labels = similar_classes(written(leading.dropDuplicates(["doc_id"]), "class_sets"), percent)
    classes = written(classes.join(labels, F.col("class_id") == F.col("node"), "left").select(
        *sign, F.coalesce("label", "class_id").alias("component_id")), "class_components")
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return sets.select("doc_id", *sign).join(classes, sign, "left").select("doc_id", "n_shingles", own.alias("component_id"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_duplicates(table(spark, root, "documents"), width=3, percent=90)
