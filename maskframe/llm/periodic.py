"""Periodic runs of words: passages that repeat one stretch of words over and over.

Method: dictionary of basic factors.  For each power-of-two length every factor (stretch of that many
words) of a text gets a name, put together from the names of its halves; factors that occur once are
dropped, as nothing longer around them can repeat.  Where a factor occurs again within twice its length,
the distance to the next occurrence proposes a period.  Consecutive positions that propose the same
period make up one run, as far as it extends.  Each length only reports periods above half of it, so
no run is found twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maskframe.llm import words
from maskframe.llm.tokens import balanced

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
RESULT = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
#: Bytes of text that are searched at a time.
BATCH_BYTES = 4 << 20


def find_runs(names: np.ndarray, longest: int, least: int, times: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``start, length, period`` of the runs in ``names``, by start, then period.

    ``names`` holds one non-negative number per word, equal for equal words of one text only, so that no
    run crosses texts; no text has more than ``longest`` words.  A run repeats its period at least
    ``times`` times (2 or more) and has at least ``least`` words.
    """
    at, key, size = np.arange(len(names)), names.astype(np.int64), 1
    name = np.full(len(names), -1)
    found = [np.zeros((3, 0), np.int64)]
    while len(at) and size * times < 2 * max(longest, times):
        order = np.argsort(key, kind="stable")  # equal factors side by side, in the order of the text
        place, key = at[order], key[order]
        again = key[1:] == key[:-1]
        step = np.diff(place)
        near = again & (step <= size) & (2 * step > size)
        begin, period = place[:-1][near], step[near]
        order = np.argsort(begin)
        begin, period = begin[order], period[order]
        edge = np.flatnonzero(np.concatenate([[True], (np.diff(begin) != 1) | (np.diff(period) != 0)])) if len(begin) else begin
        count = np.diff(np.append(edge, len(begin)))
        found.append(np.stack([begin[edge], count - 1 + period[edge] + size, period[edge]]))

        repeated = np.concatenate([again, [False]]) | np.concatenate([[False], again])
        name[place] = np.where(repeated, np.cumsum(np.concatenate([[0], ~again])), -1)
        halves = at[(name[at] >= 0) & (at + size < len(names))]
        halves = halves[name[halves + size] >= 0]
        key = name[halves] * len(names) + name[halves + size]
        name[at] = -1
        at = halves
        size *= 2
    start, length, period = np.concatenate(found, axis=1)
    good = length >= np.maximum(least, times * period)
    start, length, period = start[good], length[good], period[good]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def collapse_texts(texts: pa.Array, least: int = 6, times: int = 4) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """Per text its number of words, its runs and its words without the repeats in runs."""
    offsets, own = words.split(texts)
    counts = np.diff(offsets)
    codes = own.dictionary_encode()
    names = codes.indices.to_numpy(zero_copy_only=False) + np.repeat(np.arange(len(texts)), counts) * (len(codes.dictionary) + 1)
    start, length, period = find_runs(names, int(counts.max(initial=0)), least, times)

    edge = np.bincount(start + period, minlength=len(own) + 1) - np.bincount(start + length, minlength=len(own) + 1)
    kept = np.cumsum(edge[:-1]) == 0
    ends = np.concatenate([[0], np.cumsum(kept)])[offsets]
    left = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), own.filter(pa.array(kept)).cast(pa.string()))

    text = np.searchsorted(offsets, start, "right") - 1
    runs = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (start - offsets[text], length, period)], fields=list(RUN))
    edges = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=len(texts)))])
    return counts, pa.ListArray.from_arrays(pa.array(edges, pa.int32()), runs), pc.binary_join(left, " ")


def periodic_runs(docs: DataFrame, least: int = 6, times: int = 4) -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` for every row of ``docs`` (``doc_id, text``).

    A run is a stretch of words in which words ``period`` apart are equal, ``period`` being the smallest such
    number, that no neighbouring word extends; it has at least ``least`` words and ``times`` periods.
    ``runs`` lists ``start`` (from 0), ``length`` and ``period``, by start, then period.  ``collapsed`` keeps the
    first period of each run and all words outside runs, joined by single spaces.  A null or empty text
    has no words and no runs; null and repeated ids are rows like others; other columns are ignored.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in balanced(batches, size=BATCH_BYTES):
            counts, runs, collapsed = collapse_texts(batch["text"], least, times)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(counts, pa.int64()), runs, collapsed], ["doc_id", "n_words", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(search, RESULT)


def run_digests(docs: DataFrame) -> DataFrame:
    """One row per document with its longest run (ties: smallest start, then period) and digests.

    ``n_runs`` counts its runs; ``start, length, period`` and ``exponent_milli`` (a thousandth of a period is
    one) are null without a run.  ``runs_sha256`` covers one line ``start,length,period`` per run,
    ``collapsed_sha256`` the text without repeats.
    """
    found = periodic_runs(docs)
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    top = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("s"), (-r["period"]).alias("p"))))
    found = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), top.alias("top"),
                         F.sha2(listed.cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
    return found.select(
        "doc_id", "n_runs", (-F.col("top.s")).alias("start"), F.col("top.length").alias("length"), (-F.col("top.p")).alias("period"),
        F.expr("1000 * top.length div -top.p").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
