"""Proportional stratified interleaving: equal shards that all match the source mixture.

Each source's rows are shuffled by a seeded hash and ranked.  Sorting all rows by their fractional
rank ``(rank + 1/2) / rows of the source`` spreads every source evenly over the order, so any
contiguous cut holds each source in proportion, to within a row or two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maskframe.llm.corpus import table
from maskframe.llm.order import hash_bucket, running


def interleave(docs: DataFrame, shards: int = 16, seed: int = 0) -> DataFrame:
    """Adds ``shard`` (0 to ``shards - 1``) and ``slot`` (gapless from 0 within the shard).

    ``docs`` needs ``doc_id`` and ``source``; all its columns are kept, but ``shard`` and ``slot`` are
    replaced.  Shard sizes differ by one row at most.  A null source is a source of its own.  Rows
    with null or repeated ids are dealt like all others; equal ids of one source keep any order.
    Fewer rows than shards leave shards empty.
    """
    docs = docs.drop("shard", "slot").withColumns({
        "_source": F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")),
        "_key": F.xxhash64(F.lit(seed), F.col("doc_id"))})
    ranked = running(docs, ["_source"], hash_bucket(F.col("_key")), [F.col("_key"), F.col("doc_id")],
                     before="_rank", total="_rows")
    ranked = ranked.withColumn("_share", (F.col("_rank") + 0.5) / F.col("_rows"))
    placed = running(ranked, [], F.floor(F.col("_share") * 4096), [F.col("_share"), F.col("_key"), F.col("_source")],
                     before="_place", total="_all")
    placed = placed.withColumn("shard", F.expr(f"_place * {shards} div _all").cast("int"))
    placed = placed.withColumn("slot", F.expr(f"_place - (shard * _all + {shards - 1}) div {shards}"))
    return placed.drop("_source", "_key", "_rank", "_rows", "_share", "_place", "_all")


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents dealt to 16 shards with equal counts and equal mixtures of sources."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, root, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"))
    return interleave(docs).select("doc_id", "size", "text_crc32", "law", "shard", "slot",
                                   F.lit(None).cast("int").alias("grown_shard"), "source")
