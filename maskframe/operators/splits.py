"""Exact, seeded, partition-independent splits and orderings.

A row's random key is ``xxhash64(seed, id)``: the same seed gives the same split whatever the
partitioning.  Exact quotas need ranks, and a plain ``row_number`` over a class (or over all rows)
would run in one task per class.  Instead the key's top 16 bits form a bucket: counts per
``(class, bucket)`` are aggregated (at most 65,536 rows per class), their running totals give each
bucket's rank offset, and ``row_number`` runs only within ``(class, bucket)`` groups, which hold
about ``n / 65536`` rows each.  A hot class is thus spread over many small groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from maskframe.session import work_dir

BUCKET_BITS = 16


def random_key(seed: int, col: str = "id"):
    return F.xxhash64(F.lit(int(seed)), F.col(col))


def ranked(df: DataFrame, key, group: list[str] | None = None, tie: str = "id") -> DataFrame:
    """Adds ``rank`` (1-based, by ``key`` then ``tie``) within ``group`` (or over all rows).

    Ranks are exact and computed without gathering a group in one task (see module notes).
    """
    group = list(group or [])
    extra = []
    if not group:
        df = df.withColumn("_all", F.lit(0))
        group = ["_all"]
        extra = ["_all"]
    keyed = df.withColumn("_key", key).withColumn("_bucket", F.shiftright(F.col("_key"), 64 - BUCKET_BITS))
    counts = keyed.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    w = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_cnt").over(w), F.lit(0))).drop("_cnt")
    inner = Window.partitionBy(*group, "_bucket").orderBy("_key", tie)
    local = keyed.withColumn("_local", F.row_number().over(inner))
    out = local.join(offsets, [*group, "_bucket"], "inner")
    out = out.withColumn("rank", F.col("_offset") + F.col("_local"))
    return out.drop("_key", "_bucket", "_local", "_offset", *extra)


def largest_remainder(class_counts: DataFrame, fraction: float = 0.2) -> DataFrame:
    """Per class ``c``: ``quota`` of ``H = ceil(fraction * n)``: ``floor(H n_c / n)`` plus one for the
    classes with the largest remainders (ties to the lower class)."""
    w_all = Window.partitionBy(F.lit(0))
    c = class_counts.withColumn("_n", F.sum("n_c").over(w_all))
    c = c.withColumn("_H", F.ceil(F.col("_n") * F.lit(fraction)))
    exact = F.col("_H") * F.col("n_c")
    c = c.withColumns({
        "_base": F.floor(exact / F.col("_n")),
        "_rem": exact % F.col("_n"),  # remainder numerator; same order as the fractional part
    })
    c = c.withColumn("_left", F.col("_H") - F.sum("_base").over(w_all))
    order = Window.partitionBy(F.lit(0)).orderBy(F.desc("_rem"), F.asc("coverage_class"))
    c = c.withColumn("_pos", F.row_number().over(order))
    quota = F.col("_base") + F.when(F.col("_pos") <= F.col("_left"), 1).otherwise(0)
    return c.select("coverage_class", "n_c", quota.cast("long").alias("quota"))


def stratified_split(samples: DataFrame, seed: int = 1337, fraction: float = 0.2,
                     holdout: str = "valid", keep: str = "train") -> DataFrame:
    """``id, coverage_class, split``: exactly the largest-remainder quota of each class held out.

    ``samples`` needs ``id`` and ``coverage_class``.  The class table (at most eleven rows) is the
    only thing ordered globally.
    """
    counts = samples.groupBy("coverage_class").agg(F.count(F.lit(1)).alias("n_c"))
    quotas = largest_remainder(counts, fraction)
    r = ranked(samples.select("id", "coverage_class"), random_key(seed), ["coverage_class"])
    r = r.join(F.broadcast(quotas.select("coverage_class", "quota")), "coverage_class")
    split = F.when(F.col("rank") <= F.col("quota"), F.lit(holdout)).otherwise(F.lit(keep))
    return r.select("id", F.col("coverage_class").cast("int"), split.alias("split"))


def random_split(samples: DataFrame, seed: int = 0, fraction: float = 0.2) -> DataFrame:
    """``id, split``: exactly ``ceil(fraction * n)`` ids are ``test``, chosen by the seeded key."""
    ids = samples.select("id")
    n = ids.agg(F.count(F.lit(1)).alias("_n"))
    r = ranked(ids, random_key(seed))
    r = r.withColumn("_one", F.lit(0)).join(F.broadcast(n.withColumn("_one", F.lit(0))), "_one").drop("_one")
    split = F.when(F.col("rank") <= F.ceil(F.col("_n") * F.lit(fraction)), "test").otherwise("train")
    return r.select("id", split.alias("split"))


def folds(samples: DataFrame, count: int = 5, seed: int = 0) -> DataFrame:
    """``id, fold``: samples dealt to folds ``0..count-1`` whose sizes differ by at most one, overall and within
    each ``coverage_class``.  Classes are dealt in turn, each going on where the one before it ended."""
    sizes = samples.groupBy("coverage_class").agg(F.count(F.lit(1)).alias("_n"))  # at most eleven rows
    before = Window.partitionBy(F.lit(0)).orderBy("coverage_class").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("coverage_class", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    r = ranked(samples.select("id", "coverage_class"), random_key(seed), ["coverage_class"]).join(F.broadcast(starts), "coverage_class")
    return r.select("id", ((F.col("_start") + F.col("rank") - 1) % count).cast("int").alias("fold"))


def positions(df: DataFrame, order: list, name: str = "position") -> DataFrame:
    """Adds ``name``: each row's exact 1-based position in ``order`` (a list of sort columns, which
    must give a total order).

    Rows are range-partitioned by the order, so every task sorts only its own range; per-partition
    counts (one row per partition) give the offsets.  No task sees more than its range, however
    many rows there are.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    work_dir(df.sparkSession)
    # Range bounds are sampled in a pass of their own; materialising the input first keeps that pass
    # from recomputing an expensive upstream plan.  Keep ``df`` narrow: it is written once.
    df = df.checkpoint(eager=True)
    parts = df.repartitionByRange(*cols).withColumn("_part", F.spark_partition_id())
    # Counting and numbering must see the same range boundaries; a reliable checkpoint pins them.
    parts = parts.checkpoint(eager=True)
    counts = parts.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
    w = Window.partitionBy(F.lit(0)).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_cnt").over(w), F.lit(0)))
    local = parts.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*cols)))
    out = local.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
    return out.withColumn(name, (F.col("_offset") + F.col("_local")).cast("long")).drop(
        "_part", "_local", "_offset")


def tail_holdout(samples: DataFrame, order: str = "id", fraction: float = 0.1) -> DataFrame:
    """``id, position, split``: rows by ``order`` ascending; the first ``floor(n * (1 - fraction))``
    are ``train``, the rest ``valid``.  Positions are exact global ranks (see ``positions``).
    """
    ids = samples.select("id", F.col(order).alias("_order")) if order != "id" else samples.select(
        "id", F.col("id").alias("_order"))
    ranked_rows = positions(ids, ["_order", "id"])
    total = ranked_rows.agg(F.count(F.lit(1)).alias("_n"))
    out = ranked_rows.withColumn("_one", F.lit(0)).join(
        F.broadcast(total.withColumn("_one", F.lit(0))), "_one")
    cut = F.floor(F.col("_n").cast("double") * F.lit(1.0 - fraction))
    split = F.when(F.col("position") <= cut, "train").otherwise("valid")
    return out.select("id", "position", split.alias("split"))


def epoch_batches(rows: DataFrame, epochs: int = 200, batch_size: int = 32, seed: int = 0) -> DataFrame:
    """``epoch, id, variant, batch``: each epoch's rows in a seeded random order, cut into batches.

    Every epoch is ranked on its own key ``xxhash64(seed, epoch, id, variant)``; epochs are
    generated with ``explode`` so the work spreads over all rows and epochs.
    """
    e = rows.select("id", "variant", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))).alias("epoch"))
    key = F.xxhash64(F.lit(int(seed)), F.col("epoch"), F.col("id"), F.col("variant"))
    r = ranked(e, key, ["epoch"], tie="id")
    batch = F.floor((F.col("rank") - 1) / F.lit(batch_size)).cast("int")
    return r.select(F.col("epoch").cast("int"), "id", "variant", batch.alias("batch"))

