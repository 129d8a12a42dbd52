"""Mixing sources to target weights, in fixed-length blocks of words.

The documents of a source, in a seeded random order, form one long run of words that is cut into
blocks of equal length.  A source gives as many block draws as its target asks for.  All draws are
permuted and dealt to output shards of fixed length, so each shard's counts per source are a
multinomial draw, given that the totals meet the targets.  A source's draws go through
pseudorandom permutations of its block numbers, one per pass over the source: every block is drawn
once before any is drawn again.  Blocks are joined to documents by number.

Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from maskframe.llm.corpus import WORD, packed, table, unpacked
from maskframe.llm.order import hash_bucket, running

BLOCK_WORDS = 128
SHARD_BLOCKS = 1024
_RUN = 10_000  # draws that one row is expanded to


def source_targets(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """``source, source_no, source_size, target``, one row per source.

    Sources in code point order, null last, take ``weights`` in turn and divide ``share`` times all
    words among them; none gets more than ``most`` times its own words, and what it leaves goes to the
    others by weight.  The table has one row per source, so its windows may see it whole.
    """
    all_ = Window.partitionBy(F.lit(0))
    s = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    s = s.withColumn("source_no", F.row_number().over(all_.orderBy(F.col("source").isNull(), "source")) - 1)
    s = s.withColumn("_w", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                        (F.col("source_no") % len(weights) + 1).cast("int")))
    s = s.withColumns({"_cap": F.col("source_size") * most, "_sum": F.sum("source_size").over(all_) * share})
    # Water filling: in order of cap per weight, sources are full up to the first that stays below its cap.
    order = all_.orderBy(F.col("_cap") / F.col("_w"), "source_no")
    full = F.coalesce(F.sum("_cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    s = s.withColumn("_level", (F.col("_sum") - full) / F.sum("_w").over(order.rowsBetween(0, Window.unboundedFollowing)))
    below = F.when(F.col("_cap") / F.col("_w") > F.col("_level"), F.col("_level"))
    s = s.withColumn("_level", F.max(below).over(all_))
    target = F.least(F.col("_cap"), F.coalesce(F.col("_level") * F.col("_w"), F.col("_cap")))
    return s.select("source", "source_no", "source_size", target.alias("target"))


def permuted(index: Column, size: Column, seed: Column, rounds: int = 8) -> Column:
    """A pseudorandom permutation of ``0 .. size - 1`` (swap-or-not: every round pairs the numbers and
    swaps each pair by a hashed bit), computed for one index at a time."""
    def swap(x: Column, r: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(seed, r), size) - x, size)
        return F.when(F.xxhash64(seed, r, F.greatest(x, other)) % 2 == 0, other).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), index.cast("long"), swap)


def mix(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
        block: int = BLOCK_WORDS, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """``placed, spans`` for ``docs`` (``doc_id, source, size``, the size in words).

    ``placed`` has the rows of ``docs`` with ``source_no, source_size, target`` and ``origin``, where the
    document starts in its source.  ``spans`` lists what the mix takes: ``shard, slot`` (the block's
    place in the output), ``source_no, origin`` (the document), ``pass`` (0, then 1 for repeats),
    ``start, length`` in the document's words.  Empty documents give no span; null or repeated ids are
    documents like others.  The same input and seed give the same mix.
    """
    targets = source_targets(docs, weights, share, most)
    named = docs.join(targets, docs["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    key = F.xxhash64(F.lit(seed), F.col("doc_id"))
    placed = running(named.withColumn("_key", key), ["source_no"], hash_bucket(F.col("_key")),
                     [F.col("_key"), F.col("doc_id"), F.col("size")], F.col("size"), before="origin", total="_t")
    placed = placed.drop("_key", "_t")

    blocks = F.ceil(F.col("source_size") / block)
    drawn = targets.where("source_size > 0").select(
        "source_no", blocks.alias("_blocks"), F.round(F.col("target") / F.col("source_size") * blocks).cast("long").alias("_n"))
    every = Window.partitionBy(F.lit(0))
    drawn = drawn.withColumns({"_all": F.sum("_n").over(every),
                               "_before": F.sum("_n").over(every.orderBy("source_no")) - F.col("_n")}).where("_n > 0")
    # A few small rows grow into all draws, so they are spread over as many tasks as the cluster's shuffles
    # use; without the number adaptive execution would put them into one.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = drawn.withColumn("_run", F.explode(F.expr(f"sequence(0L, (_n - 1) div {_RUN})"))).repartition(tasks, "source_no", "_run")
    draws = runs.withColumn("_k", F.explode(F.expr(f"sequence(_run * {_RUN}, least(_n, (_run + 1) * {_RUN}) - 1)")))
    draws = draws.withColumn("pass", F.expr("cast(_k div _blocks as int)"))
    draws = draws.select(
        "source_no", "pass",
        permuted(F.col("_k") % F.col("_blocks"), F.col("_blocks"), F.xxhash64(F.lit(seed), "source_no", "pass")).alias("_block"),
        permuted(F.col("_before") + F.col("_k"), F.col("_all"), F.lit(seed)).alias("_place"))

    cut = placed.where("size > 0").select("source_no", "origin", "size", F.explode(
        F.expr(f"sequence(origin div {block}, (origin + size - 1) div {block})")).alias("_block"))
    start = F.greatest(F.col("_block") * block - F.col("origin"), F.lit(0))
    end = F.least((F.col("_block") + 1) * block - F.col("origin"), F.col("size"))
    cut = cut.select("source_no", "_block", "origin", start.alias("start"), (end - start).alias("length"))
    # Draws come from a small table but grow with the data: without the hint they would be broadcast.
    spans = cut.join(draws.hint("merge"), ["source_no", "_block"]).select(
        F.expr(f"_place div {SHARD_BLOCKS}").alias("shard"), (F.col("_place") % SHARD_BLOCKS).alias("slot"),
        "source_no", "origin", "pass", "start", "length")
    return placed, spans


def sized(docs: DataFrame) -> DataFrame:
    """Adds ``size``, the number of words (null text: 0)."""
    return docs.withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the mix takes, with its source's size and target."""
    docs = sized(table(spark, root, "documents")).select("doc_id", "source", "size")
    placed, spans = mix(docs)
    taken = spans.groupBy("source_no", "origin").agg(F.sum("length").alias("_taken"))
    # Empty documents share their origin with the next one, so they must not meet its spans.
    placed = placed.withColumn("origin", F.when(F.col("size") > 0, F.col("origin")))
    return placed.join(taken, ["source_no", "origin"], "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("_taken", F.lit(0)).cast("long").alias("taken"), "source")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix as documents: one row per document and pass with the words taken, in order.

    A document whose words are all taken keeps its text as it is; otherwise its taken words are joined
    by single spaces.  Repeats (``pass`` 1) keep the id.  Rows equal in id, source and text count once in
    the targets and are taken alike.  All columns of ``docs`` are returned.
    """
    rows = sized(packed(docs, "doc_id", "source", "text")).withColumn("_row", F.xxhash64("doc_id", "source", "text"))
    placed, spans = mix(rows.select("_row", "doc_id", "source", "size").dropDuplicates(["_row"]))
    parts = spans.groupBy("source_no", "origin", "pass").agg(
        F.sum("length").alias("_taken"), F.sort_array(F.collect_list(F.struct("start", "length"))).alias("_parts"))
    parts = placed.where("size > 0").join(parts, ["source_no", "origin"]).select("_row", "_taken", "_parts")
    words = F.regexp_extract_all("text", F.lit(WORD), F.lit(0))
    some = F.transform(F.array(words), lambda w: F.array_join(F.flatten(F.transform(
        "_parts", lambda p: F.slice(w, (p["start"] + 1).cast("int"), p["length"].cast("int")))), " "))[0]
    return unpacked(rows.join(parts, "_row"), F.when(F.col("_taken") == F.col("size"), F.col("text")).otherwise(some))
