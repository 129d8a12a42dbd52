"""Tile content checks: exact duplicates across ids, blank tiles and approximate distinct counts.

Content identity is a 96-bit hash of ``(height, width, pixels)`` (``xxhash64`` and ``hash``), so
grouping never shuffles pixel arrays.  Duplicate groups are found with a partial aggregation
(count and smallest member per content), which a hot content (say, thousands of blank tiles)
cannot skew, and joined back on the hash; adaptive execution splits a skewed join partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_content_key(images: DataFrame, pixels: str = "pixels") -> DataFrame:
    return images.withColumns({
        "_k1": F.xxhash64("height", "width", pixels),
        "_k2": F.hash("height", "width", pixels),
    })


def duplicates(images: DataFrame) -> DataFrame:
    """``split, id, group, members`` for every image whose exact content occurs more than once."""
    keyed = with_content_key(images).select("split", "id", "_k1", "_k2")
    groups = keyed.groupBy("_k1", "_k2").agg(
        F.count(F.lit(1)).alias("members"),
        F.min(F.struct("split", "id")).alias("_first"),
    ).where(F.col("members") > 1)
    out = keyed.join(groups, ["_k1", "_k2"])
    group = F.concat_ws("/", F.col("_first.split"), F.col("_first.id"))
    return out.select("split", "id", group.alias("group"), F.col("members").cast("int"))


def blank(images: DataFrame) -> DataFrame:
    """``split, id, value`` for images whose pixels all share one value."""
    lo = F.array_min("pixels")
    hi = F.array_max("pixels")
    return images.where((F.size("pixels") > 0) & (lo == hi)).select("split", "id", lo.alias("value"))


def approx_distinct(images: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per split and overall: exact image count and a HyperLogLog estimate of distinct contents."""
    keyed = with_content_key(images).select("split", F.struct("_k1", "_k2").alias("_k"))
    per = keyed.groupBy("split").agg(
        F.count(F.lit(1)).alias("images"),
        F.approx_count_distinct("_k", rsd).alias("distinct"),
    )
    overall = keyed.agg(
        F.count(F.lit(1)).alias("images"),
        F.approx_count_distinct("_k", rsd).alias("distinct"),
    ).select(F.lit("all").alias("split"), "images", "distinct")
    return per.unionByName(overall).select("split", F.col("images").cast("long"), F.col("distinct").cast("long"))


def same_pictures(samples: DataFrame) -> DataFrame:
    """``id, picture, copies, masks, kept`` for every sample (``id, height, width, image, mask``).

    Samples with equal pixels show one picture, known by its smallest id; ``copies`` counts them and ``masks``
    their different masks.  The first sample of a picture is kept if all its masks agree.
    """
    keyed = with_content_key(samples, "image").select("id", "_k1", "_k2", F.struct(F.xxhash64("mask"), F.hash("mask")).alias("_m"))
    pictures = keyed.groupBy("_k1", "_k2").agg(F.min("id").alias("picture"), F.count(F.lit(1)).cast("int").alias("copies"),
                                               F.count_distinct("_m").cast("int").alias("masks"))
    out = keyed.join(pictures, ["_k1", "_k2"])
    return out.select("id", "picture", "copies", "masks", ((F.col("masks") == 1) & (F.col("id") == F.col("picture"))).alias("kept"))
