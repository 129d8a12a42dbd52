"""Token ids and token counts of whole texts, a batch at a time.

Byte-pair encoders split a text at the start of every word that follows a single space: no token
crosses such a boundary, whatever stands on either side.  So a batch is cut there, its distinct
pieces are encoded once each, and texts are put together from them with NumPy.  Long texts need no
special case.  Batches are balanced by bytes, not rows.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maskframe.llm.corpus import table

VOCABULARY = "byte_bpe_50k"
BATCH_BYTES = 16 << 20
#: How the vocabulary's tokenizer splits a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
_SPACE = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}]"
#: Texts where some space is not a safe boundary: it touches other white space or an end of the text.
_UNSAFE = f"^ | $|{_SPACE} | {_SPACE}"
_BOUNDARY = re.compile(r"(?<=\S)(?= \S)")


@cache
def encoder(folder: str):
    """The encoder of the rank file in ``folder``, loaded once per process."""
    import tiktoken

    with open(os.path.join(folder, f"{VOCABULARY}.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(VOCABULARY, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL)


def _encode(folder: str, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """``lengths, ids`` of pieces; special strings inside them become their special token."""
    bpe = encoder(folder)
    found = [bpe.encode(p, allowed_special="all") if "<|" in p else bpe.encode_ordinary(p) for p in pieces]
    lengths = np.fromiter(map(len, found), np.int64, len(found))
    return lengths, np.fromiter((i for ids in found for i in ids), np.uint32, int(lengths.sum()))


def pieces(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """``offsets, codes, distinct``: text ``i`` is the pieces ``codes[offsets[i]:offsets[i + 1]]``."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    unsafe = np.flatnonzero(pc.match_substring_regex(texts, _UNSAFE).to_numpy(zero_copy_only=False))
    if len(unsafe):
        # These few are cut by a slower pattern; each of their pieces is then a text of its own.
        cut = {i: _BOUNDARY.split(texts[i].as_py()) for i in unsafe.tolist()}
        texts = pc.if_else(pa.array(np.isin(np.arange(len(texts)), unsafe)), "", texts)
    lists = pc.split_pattern(texts, " ")
    coded = pc.list_flatten(lists).dictionary_encode()
    words, codes = coded.dictionary.to_pylist(), coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    # A text's first piece has no space before it, all others have.
    first = offsets[:-1]
    plain, where = np.unique(codes[first], return_inverse=True)
    distinct = [" " + w for w in words] + [words[i] for i in plain.tolist()]
    codes[first] = len(words) + where
    if len(unsafe):
        known = {}
        lengths, parts, done = np.diff(offsets), [], 0
        for i, own in cut.items():
            parts += [codes[offsets[done]:offsets[i]],
                      np.array([known.setdefault(p, len(distinct) + len(known)) for p in own], np.int64)]
            lengths[i], done = len(own), i + 1
        codes = np.concatenate([*parts, codes[offsets[done]:]])
        distinct += known
        offsets = np.concatenate([[0], np.cumsum(lengths)])
    return offsets, codes, distinct


def encode(texts: pa.Array, folder: str) -> tuple[np.ndarray, np.ndarray]:
    """``offsets, ids``: the token ids of every text, one after the other."""
    offsets, codes, distinct = pieces(texts)
    lengths, ids = _encode(folder, distinct)
    first, each = np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths[codes]
    ends = np.concatenate([[0], np.cumsum(each)])
    at = np.repeat(first[codes] - ends[:-1], each) + np.arange(ends[-1])
    return ends[offsets], ids[at]


def count(texts: pa.Array, folder: str) -> np.ndarray:
    """The number of tokens of every text; null counts as empty."""
    offsets, codes, distinct = pieces(texts)
    lengths, _ = _encode(folder, distinct)
    return np.diff(np.concatenate([[0], np.cumsum(lengths[codes])])[offsets])


def balanced(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts batches so that each holds at most ``size`` bytes of text, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + size, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def token_lengths(docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of every row of ``docs`` (``doc_id, text``).

    Counts are without special tokens at either end.  A null text counts as empty; null and repeated
    ids are rows like others; other columns are ignored.
    """
    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in balanced(batches):
            sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], sizes, pa.array(count(batch["text"], folder), pa.int64())],
                                             ["doc_id", "n_bytes", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        lengths, "doc_id long, n_bytes long, n_tokens long")


def count_tokens(spark: SparkSession, root: str, folder: str | None = None, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens.

    ``folder`` holds the vocabulary; by default the folder that ``TOKENIZER_DIR`` names.
    """
    counted = token_lengths(table(spark, root, "documents"), folder or os.environ["TOKENIZER_DIR"])
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
