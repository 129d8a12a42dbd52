"""Exact removal of repeated passages.

A window is ``width`` consecutive words of one document.  A word is removed when a window that
covers it has the same words as a window that starts earlier: in a document with a smaller id, or
earlier in the same document.  Windows are judged on the input texts.

Method: count-min prefilter.  Pass one sketches the windows of every chunk and merges the sketches
(see ``repeats``).  Pass two groups exactly, by a 128-bit hash, only windows whose merged counter
reaches 2; as counters never underestimate, none is lost.  A chunk sends one entry per distinct
window, so a passage that a third of all documents share costs one entry per chunk.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from maskframe.llm import repeats, words
from maskframe.llm.corpus import CHUNK_BYTES, chunk_count, chunk_of, table

KEYS = "chunk int, part int, keys binary, seconds binary, ids binary"
KEYS_ARROW = pa.schema([("chunk", pa.int32()), ("part", pa.int32()), ("keys", pa.binary()),
                        ("seconds", pa.binary()), ("ids", pa.binary())])
LOSERS = "chunk int, keys binary"
LOSERS_ARROW = pa.schema([("chunk", pa.int32()), ("keys", pa.binary())])
RESULT = "doc_id long, n_words long, n_removed long, kept_text string"
_LAST = np.iinfo(np.int64).max


def _ordered(docs: pa.Table) -> pa.Table:
    """Documents by id (null last), then text: the order in which windows count as earlier."""
    return docs.sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()


def _windows(docs: pa.Table, width: int) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """``offsets, words, word hashes, starts, window hashes`` of a chunk."""
    column = docs["text"]
    offsets, found = words.split(column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column)
    hashes = words.word_hashes(found)
    starts = words.window_starts(offsets, width)
    keys = words.window_hashes(hashes, width)
    return offsets, found, hashes, starts, keys[starts] if len(starts) else np.zeros(0, np.uint64)


def _chunk(docs: pa.Table) -> int:
    return docs["chunk"][0].as_py()


def remove_repeats(docs: DataFrame, width: int = 20, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_text`` for every row of ``docs`` (``doc_id, text``).

    ``kept_text`` holds the kept words joined by single spaces.  With a column ``carried`` that comes too, and
    ``kept_text`` is the text as it was where nothing is removed.  A null or empty text has no words
    and stays empty; rows with a null id come after all others; rows that share an id count as one
    document whose windows never cross rows, in the order of their texts.  Other columns are ignored.
    """
    extra = ["carried"] if "carried" in docs.columns else []
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *extra)
    result = StructType(StructType.fromDDL(RESULT).fields + [docs.schema[c] for c in extra])
    chunks = chunk_count(docs, chunk_bytes=chunk_bytes)
    parts = repeats.part_count(chunks * chunk_bytes // 6)  # a word takes about six bytes
    docs = docs.withColumn("chunk", chunk_of("doc_id", chunks))

    def sketch(group: pa.Table) -> pa.Table:
        return repeats.sketch(_windows(group, width)[4], _chunk(group), parts)

    def suspects(group: pa.Table, seen: pa.Table) -> pa.Table:
        """The chunk's distinct windows with a counter of 2 or more, each with its first document."""
        if not len(group) or not len(seen):
            return KEYS_ARROW.empty_table()
        group = _ordered(group)
        offsets, found, _, starts, keys = _windows(group, width)
        known, _ = repeats.returned(seen)
        at = np.flatnonzero(repeats.lookup(repeats.address(keys, parts), known) >= 0)
        second = words.window_hashes(words.word_hashes(found, second=True), width)[starts[at]]
        ids = group["doc_id"].fill_null(_LAST).to_numpy()[np.searchsorted(offsets, starts[at], "right") - 1]
        keys, first = np.unique(keys[at], return_index=True)
        second, ids = second[first], ids[first]
        edges = np.searchsorted(repeats.part_of(keys, parts), np.arange(parts + 1, dtype=np.uint64))
        rows = [(_chunk(group), p, keys[a:b].tobytes(), second[a:b].tobytes(), ids[a:b].tobytes())
                for p, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)) if b > a]
        return pa.table(list(map(list, zip(*rows, strict=True))), schema=KEYS_ARROW) if rows \
            else KEYS_ARROW.empty_table()

    def losers(group: pa.Table) -> pa.Table:
        """Per chunk, the windows that start earlier in another chunk."""
        keys = [np.frombuffer(x.as_py(), np.uint64) for x in group["keys"]]
        owner = np.repeat(np.arange(len(keys)), [len(x) for x in keys])
        keys = np.concatenate(keys)
        second = np.concatenate([np.frombuffer(x.as_py(), np.uint64) for x in group["seconds"]])
        ids = np.concatenate([np.frombuffer(x.as_py(), np.int64) for x in group["ids"]])
        order = np.lexsort((owner, ids, second, keys))
        later = np.zeros(len(keys), bool)
        later[1:] = (keys[order][1:] == keys[order][:-1]) & (second[order][1:] == second[order][:-1])
        lost = order[later]
        lost = lost[np.argsort(owner[lost], kind="stable")]
        edges = np.searchsorted(owner[lost], np.arange(len(group) + 1))
        chunk_ids = group["chunk"].to_pylist()
        rows = [(chunk_ids[i], keys[lost[a:b]].tobytes())
                for i, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)) if b > a]
        return pa.table(list(map(list, zip(*rows, strict=True))), schema=LOSERS_ARROW) if rows \
            else LOSERS_ARROW.empty_table()

    def cut(group: pa.Table, lost: pa.Table) -> pa.Table:
        group = _ordered(group)
        offsets, found, _, starts, keys = _windows(group, width)
        order = np.argsort(keys, kind="stable")  # starts are in the order of documents and words
        remove = np.zeros(len(keys), bool)
        remove[order[1:]] = keys[order][1:] == keys[order][:-1]
        if len(lost):
            known = np.sort(np.concatenate([np.frombuffer(x.as_py(), np.uint64) for x in lost["keys"]]))
            remove |= repeats.lookup(keys, known) >= 0
        edge = np.zeros(len(found) + 1, np.int64)
        np.add.at(edge, starts[remove], 1)
        np.add.at(edge, starts[remove] + width, -1)
        kept = np.cumsum(edge[:-1]) == 0
        before = np.concatenate([[0], np.cumsum(kept)])[offsets]
        lists = pa.ListArray.from_arrays(pa.array(before, pa.int32()), found.filter(pa.array(kept)).cast(pa.string()))
        total = np.diff(offsets)
        removed, text = total - np.diff(before), pc.binary_join(lists, " ")
        if extra:
            text = pc.if_else(pa.array(removed > 0), text, group["text"].combine_chunks())
        return pa.table({"doc_id": group["doc_id"], "n_words": pa.array(total), "n_removed": pa.array(removed), "kept_text": text} | {c: group[c] for c in extra})

    by_chunk = docs.groupBy("chunk")
    seen = by_chunk.applyInArrow(sketch, repeats.SCHEMA).groupBy("part").applyInArrow(repeats.merge, repeats.SCHEMA)
    keys = by_chunk.cogroup(seen.groupBy("chunk")).applyInArrow(suspects, KEYS)
    lost = keys.groupBy("part").applyInArrow(losers, LOSERS)
    return by_chunk.cogroup(lost.groupBy("chunk")).applyInArrow(cut, result)


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the words removed with repeated 20-word windows and a digest of what is left."""
    cut_ = remove_repeats(table(spark, root, "documents").select("doc_id", "text"))
    return cut_.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
