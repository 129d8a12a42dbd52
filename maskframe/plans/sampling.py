"""Split, ordering, shard-export and tile-content jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from maskframe.operators import augment, splits, tiles
from maskframe.plans.lake import Lake
from maskframe.sources import ingest, sinks

SEED = 1337


def random_split(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Samples split by id into ``train`` and exactly ``ceil(0.2 n)`` ``test``."""
    return splits.random_split(Lake(spark, root).samples, seed)


def stratified(lake: Lake, seed: int = SEED) -> DataFrame:
    return splits.stratified_split(lake.profiled, seed)


def stratified_split(spark: SparkSession, root: str, seed: int = SEED, out: str | None = None) -> DataFrame:
    """80/20 split keeping each coverage class's share; written with id, class and depth together."""
    lake = Lake(spark, root)
    s = stratified(lake, seed)
    carried = s.join(lake.samples.select("id", "z"), "id")
    written = sinks.write_table(carried, "stratified_split", out, partition_by=["split"])
    return written.select("id", "coverage_class", "split")


def split_sizes(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Samples per split side and raster size."""
    lake = Lake(spark, root)
    s = stratified(lake, seed).join(lake.samples.select("id", "height", "width"), "id")
    g = s.groupBy("split", "height", "width").agg(F.count(F.lit(1)).alias("samples"))
    return g.select("split", F.col("height").cast("int"), F.col("width").cast("int"), "samples")


def split_sizes_by_class(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Per side of the stratified split and coverage class: samples, and their share of the side."""
    sides = stratified(Lake(spark, root), seed).groupBy("coverage_class").pivot("split", ["train", "valid"]).count().fillna(0)
    rows = sides.unpivot("coverage_class", ["train", "valid"], "split", "samples")  # at most 22 rows
    total = F.sum("samples").over(Window.partitionBy("split"))
    return rows.select("split", "coverage_class", "samples", F.try_divide(F.col("samples"), total).alias("share"))


def clean_training_set(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Which samples to train on so that each picture counts once and none has contradicting masks.

    The kept samples are written in the form of the ingested sample table.
    """
    samples = Lake(spark, root).samples
    verdict = sinks.write_table(tiles.same_pictures(samples), "same_pictures")
    sinks.write_table(samples.join(verdict.where("kept").select("id"), "id", "left_semi"), "clean_samples", out)
    return verdict


def tail_holdout(spark: SparkSession, root: str, order: str = "id", fraction: float = 0.1) -> DataFrame:
    """The last tenth of the samples, ordered by ``order``, held out for validation."""
    return splits.tail_holdout(Lake(spark, root).samples, order, fraction)


def epoch_batches(spark: SparkSession, root: str, epochs: int = 200, batch_size: int = 32, seed: int = SEED,
                  out: str | None = None) -> DataFrame:
    """Writes training shards partitioned by epoch: every train row and mirror, shuffled into batches."""
    lake = Lake(spark, root)
    train = stratified(lake, seed).where(F.col("split") == "train").select("id")
    rows = train.select("id", F.explode(F.array(*[F.lit(v) for v in augment.VARIANTS])).alias("variant"))
    b = splits.epoch_batches(rows, epochs, batch_size, seed)
    return sinks.write_table(b, "epoch_batches", out, partition_by=["epoch"]).select(
        F.col("epoch").cast("int"), "id", "variant", "batch")


def _images(spark: SparkSession, root: str) -> DataFrame:
    return ingest.normalized_images(Lake(spark, root).image_files)


def duplicate_tiles(spark: SparkSession, root: str) -> DataFrame:
    """Images stored under several ids with identical pixels, across train and test."""
    return tiles.duplicates(_images(spark, root))


def blank_tiles(spark: SparkSession, root: str) -> DataFrame:
    """Train and test images whose pixels all share one value."""
    return tiles.blank(_images(spark, root))


def approx_distinct_tiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact image counts and approximate distinct contents per split and overall."""
    return tiles.approx_distinct(_images(spark, root))
