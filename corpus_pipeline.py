"""From raw documents to packed training sequences, one written table per stage.

Each stage takes the documents that the one before it kept and returns documents with the same columns,
whatever these are called; the last one returns the packed token sequences.  Empty tables pass through all
stages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maskframe.llm import jaccard, mixing, packing, quality, substrings
from maskframe.llm.corpus import packed, table, unpacked, written


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules and the likelihood ratio against trusted documents.

    Null and empty texts fail.  Rows are judged one by one, so equal rows share their fate.
    """
    trusted = table(spark, sf_dir, "labels").where("quality = 1")
    return unpacked(quality.judge(packed(docs, "doc_id", "text"), trusted).where("kept"))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near copies (five-word shingles, 0.8).

    Documents without words or without an id stay.  Rows that share an id are one document and stay together;
    if they repeat a passage, the next stage cuts it.
    """
    groups = jaccard.near_duplicates(docs, width=5, percent=80)
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one holds; untouched texts stay as they are, and
    documents of which nothing is left go.

    Rows that share an id are told apart: of equal rows with a passage to repeat, the first one stays.
    """
    carried = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    cut = substrings.remove_repeats(docs.select("doc_id", "text", carried.alias("carried"))).where("n_removed = 0 or n_removed < n_words")
    return cut.select(*[F.col("kept_text" if c == "text" else f"carried.`{c}`").alias(c) for c in docs.columns])


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents mixed to the sources' target weights; repeats keep the id.

    A null source is a source of its own.  Documents without words are never drawn.  Equal rows are taken alike.
    """
    return mixing.mixed_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of fixed length (vocabulary in the folder that ``TOKENIZER_DIR`` names).

    A null text counts as empty; every row is a document of its own.
    """
    return packing.pack_tokens(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality rules", good_documents),
    ("n-gram Jaccard join", distinct_documents),
    ("substring dedup", without_repeated_passages),
    ("mixing sources", mixed_sources),
    ("best-fit packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``, each written and read again."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
