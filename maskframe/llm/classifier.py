"""A quality classifier with supervised subword embeddings.

Every word, pair of neighbouring words and character n-gram of a word has a learned vector, found by its
hash in one table.  A word's vector is the mean of its own and its n-grams'; a document is the mean over
its words and pairs, and a softmax layer turns it into class probabilities.  Vectors and layer are
trained together by stochastic gradient descent, in NumPy, on a bounded sample of labelled documents.
Once trained, each table entry adds a fixed amount to a document's log odds, so scoring needs one number
per entry and no vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maskframe.llm import words
from maskframe.llm.corpus import table, written
from maskframe.llm.tokens import balanced

BITS = 17
GRAMS = (3, 4)


def _entries(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BITS)).astype(np.int64)


def subwords(distinct: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``offsets, entries``: word ``i`` has the table entries ``offsets[i]:offsets[i + 1]``, its own first, then
    those of its character n-grams, ``<`` and ``>`` marking where it begins and ends."""
    marked = ["<" + w + ">" for w in distinct.to_pylist()]
    letters = np.frombuffer("".join(marked).encode("utf-32-le"), np.uint32).astype(np.uint64)
    ends = np.cumsum([0, *map(len, marked)])
    spread = words.mix(letters + np.uint64(0x632BE59BD9B4E019))
    owner, entry = [np.arange(len(marked))], [_entries(words.word_hashes(distinct))]
    for n in GRAMS:
        starts = words.window_starts(ends, n)
        owner.append(np.searchsorted(ends, starts, "right") - 1)
        entry.append(_entries(words.mix(words.window_hashes(spread, n)[starts] + np.uint64(n))) if len(starts) else starts)
    owner, entry = np.concatenate(owner), np.concatenate(entry)
    order = np.argsort(owner, kind="stable")
    return np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(marked)))]), entry[order]


def pairs(offsets: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``text, entry`` of every pair of neighbouring words.  A word that follows itself counts as one and the
    same pair, whatever the word, so that repetition is learned from few examples."""
    starts = words.window_starts(offsets, 2)
    entry = starts
    if len(starts):
        again = hashes[starts] == hashes[starts + 1]
        entry = np.where(again, 0, _entries(words.mix(words.window_hashes(hashes, 2)[starts])))
    return np.searchsorted(offsets, starts, "right") - 1, entry


def features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``entries, weights`` of each text; the weights of a text with words add up to one."""
    offsets, found = words.split(texts)
    coded = found.dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False)
    edges, entry = subwords(coded.dictionary)
    text, pair = pairs(offsets, words.word_hashes(found))
    ends = np.searchsorted(text, np.arange(len(texts) + 1))
    for i in range(len(texts)):
        own, times = np.unique(codes[offsets[i]:offsets[i + 1]], return_counts=True)
        sizes = edges[own + 1] - edges[own]
        at = np.repeat(edges[own] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        all_ = np.concatenate([entry[at], pair[ends[i]:ends[i + 1]]])
        weight = np.concatenate([np.repeat(times / sizes, sizes), np.ones(ends[i + 1] - ends[i])])
        distinct, place = np.unique(all_, return_inverse=True)
        total = times.sum() + ends[i + 1] - ends[i]
        yield distinct.astype(np.int32), (np.bincount(place, weight, len(distinct)) / max(total, 1)).astype(np.float32)


def train(labels: np.ndarray, entries: list[np.ndarray], weights: list[np.ndarray], size: int = 4, epochs: int = 6,
          rate: float = 1.0, batch: int = 16, seed: int = 0) -> np.ndarray:
    """The amount that each table entry adds to the log odds of label 1; the last number is the bias."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / size, 1 / size, (1 << BITS, size)).astype(np.float32)
    layer, bias = np.zeros((size, 2), np.float32), np.zeros(2, np.float32)
    steps, step = epochs * -(-len(labels) // batch), 0
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        for begin in range(0, len(order), batch):
            own = order[begin:begin + batch]
            own = own[[len(entries[i]) > 0 for i in own]]
            now = rate * (1 - step / steps)
            step += 1
            if not len(own):
                continue
            entry, weight = np.concatenate([entries[i] for i in own]), np.concatenate([weights[i] for i in own])
            sizes = np.array([len(entries[i]) for i in own])
            hidden = np.add.reduceat(vectors[entry] * weight[:, None], np.cumsum(sizes) - sizes)
            odds = hidden @ layer + bias
            odds = np.exp(odds - odds.max(1, keepdims=True))
            error = odds / odds.sum(1, keepdims=True)
            error[np.arange(len(own)), labels[own]] -= 1
            change = np.repeat(error @ layer.T, sizes, axis=0) * weight[:, None]
            layer -= now * hidden.T @ error
            bias -= now * error.sum(0)
            order_ = np.argsort(entry, kind="stable")
            edge = np.flatnonzero(np.diff(entry[order_], prepend=-1))
            vectors[entry[order_][edge]] -= now * np.add.reduceat(change[order_], edge)
    return np.append(vectors @ (layer[:, 1] - layer[:, 0]), bias[1] - bias[0]).astype(np.float32)


def probabilities(texts: pa.Array, model: np.ndarray) -> np.ndarray:
    """The probability of label 1 for each text; a text without words has that of the bias alone."""
    offsets, found = words.split(texts)
    coded = found.dictionary_encode()
    edges, entry = subwords(coded.dictionary)
    codes = coded.indices.to_numpy(zero_copy_only=False)
    each = np.add.reduceat(model[entry].astype(np.float64), edges[:-1]) / np.diff(edges) if len(entry) else np.zeros(0)
    text, pair = pairs(offsets, words.word_hashes(found))
    counts = np.diff(offsets)
    sums = np.bincount(np.repeat(np.arange(len(texts)), counts), each[codes], len(texts)) + np.bincount(text, model[pair], len(texts))
    odds = sums / np.maximum(counts + np.bincount(text, minlength=len(texts)), 1) + model[-1]
    return 1 / (1 + np.exp(-np.clip(odds, -700, 700)))


def fit(docs: DataFrame, labels: DataFrame, max_examples: int = 6000, learners: int = 4) -> np.ndarray:
    """A model trained on ``docs`` (``doc_id, text``) with ``labels`` (``doc_id, label``, the label 0 or 1).

    About ``max_examples`` labelled documents, chosen by a hash of the id, are used with their whole texts.
    ``learners`` models are trained side by side on disjoint shares of them and averaged.  Labels other
    than 0 and 1 are ignored; without any usable label every document gets a probability of one half.
    """
    known = labels.where("doc_id is not null and label in (0, 1)").select("doc_id", F.col("label").cast("int").alias("label"))
    share = min(1.0, max_examples / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    examples = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    learner = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(learners)).cast("int")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in balanced(batches):
            entries, weights = zip(*((e.tobytes(), w.tobytes()) for e, w in features(batch["text"])), strict=True)
            yield pa.RecordBatch.from_arrays([batch["learner"], batch["doc_id"], batch["label"], pa.array(entries, pa.binary()), pa.array(weights, pa.binary())],
                                             ["learner", "doc_id", "label", "entries", "weights"])

    def learn(group: pa.Table) -> pa.Table:
        group = group.sort_by([("doc_id", "ascending"), ("label", "ascending")])  # the same in any run
        entries, weights = ([np.frombuffer(x, t) for x in group[c].to_pylist()] for c, t in (("entries", np.int32), ("weights", np.float32)))
        return pa.table({"learner": group["learner"][:1], "model": pa.array([train(group["label"].to_numpy(), entries, weights).tobytes()], pa.binary())})

    described = written(examples.select(learner.alias("learner"), F.col("doc_id").cast("long").alias("doc_id"), "label", "text").mapInArrow(
        describe, "learner int, doc_id long, label int, entries binary, weights binary"), "labelled_features")
    # One row per learner, of half a megabyte each.
    models = described.groupBy("learner").applyInArrow(learn, "learner int, model binary").orderBy("learner").collect()
    return np.mean([np.frombuffer(m["model"], np.float32) for m in models] or [np.zeros((1 << BITS) + 1, np.float32)], axis=0)


def scored(docs: DataFrame, model: np.ndarray) -> DataFrame:
    """``doc_id, score`` for every row of ``docs`` (``doc_id, text``): the probability of label 1.

    Whole texts are read.  A null text or one without words gets the probability of the bias; null and
    repeated ids are rows like others; other columns are ignored.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in balanced(batches):
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(probabilities(batch["text"], model))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, "doc_id long, score double")


def classify_documents(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document, learned from two thirds of the labelled ones.

    ``held_out`` marks the documents (a third of all, by a checksum of the id, and any without an id) whose
    labels the model never sees.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(True))
    docs = table(spark, root, "documents").select("doc_id", "text")
    labels = table(spark, root, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    rows = scored(docs, fit(docs, labels))
    return rows.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
