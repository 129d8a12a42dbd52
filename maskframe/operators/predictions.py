"""Probability maps: deduplication, conflicts, alignment with truth masks, resizing and export.

``prob_maps`` is the largest table, and one run may hold a large share of it, so nothing here
groups by run alone before maps are reduced to scalars.  A map's identity is a 96-bit content hash
(``xxhash64`` plus ``hash`` of size and pixels), so duplicate and conflict detection only compares
two longs per row; arrays are carried but never compared.

Plan shape of ``aligned_pairs``: maps are joined to the sample masks on ``id`` first, which
hash-partitions both sides by ``id``; the per-pair deduplication that follows groups by
``(id, run_id)`` and is satisfied by that partitioning, so the wide arrays cross the network once.
Skew by run does not matter because the join key is the tile id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maskframe.functions import raster
from maskframe.functions.resize import resize

MASK_SIZE = 101


def map_rows(prob_maps: DataFrame, run: int | None = None) -> DataFrame:
    """Stored map rows with a content hash ``h1, h2``; optionally one run only (pushed to the scan)."""
    m = prob_maps if run is None else prob_maps.where(F.col("run_id") == F.lit(run))
    return m.select(
        "run_id",
        "id",
        "height",
        "width",
        "probs",
        F.xxhash64("height", "width", "probs").alias("h1"),
        F.hash("height", "width", "probs").alias("h2"),
    )


def _dedup_aggs() -> list:
    return [
        F.min("h1").alias("_h1min"),
        F.max("h1").alias("_h1max"),
        F.min("h2").alias("_h2min"),
        F.max("h2").alias("_h2max"),
        F.count(F.lit(1)).alias("copies"),
    ]


def _single_map():
    return (F.col("_h1min") == F.col("_h1max")) & (F.col("_h2min") == F.col("_h2max"))


def usable_maps(prob_maps: DataFrame, run: int | None = None) -> DataFrame:
    """One row per ``(run_id, id)`` whose stored rows all hold the same map.

    Identical copies count once; a pair holding two different maps is left out.
    Columns: ``run_id, id, height, width, probs``.
    """
    rows = map_rows(prob_maps, run)
    g = rows.groupBy("run_id", "id").agg(
        *_dedup_aggs(),
        F.first("height").alias("height"),
        F.first("width").alias("width"),
        F.first("probs").alias("probs"),
    )
    return g.where(_single_map()).select("run_id", "id", "height", "width", "probs")


def aligned_pairs(prob_maps: DataFrame, samples: DataFrame, run: int | None = None) -> DataFrame:
    """Usable maps paired with the sample's truth mask, the map resized to the mask's size.

    Columns: ``run_id, id, height, width, truth array<int>, prob array<double>`` where height and
    width are the mask's.  NaN pixels stay NaN (and spread only through taps with weight).
    """
    rows = map_rows(prob_maps, run)
    truth = samples.select("id", F.col("height").alias("_th"), F.col("width").alias("_tw"),
                           F.col("mask").alias("truth"))
    joined = rows.join(truth, "id")
    g = joined.groupBy("id", "run_id").agg(
        *_dedup_aggs(),
        F.first("height").alias("_ph"),
        F.first("width").alias("_pw"),
        F.first("probs").alias("_probs"),
        F.first("_th").alias("height"),
        F.first("_tw").alias("width"),
        F.first("truth").alias("truth"),
    ).where(_single_map())
    prob = resize(F.col("_probs"), "_ph", "_pw", "height", "width")
    return g.select("run_id", "id", "height", "width", "truth", prob.alias("prob"))


def binarized_maps(prob_maps: DataFrame, run: int = 1, threshold: float = 0.5) -> DataFrame:
    """One run's usable maps as 0/1 masks at their own size: ``mask[i] = probs[i] > t``."""
    u = usable_maps(prob_maps, run)
    return u.select("run_id", "id", "height", "width",
                    raster.binarize("probs", F.lit(threshold)).alias("mask"))


def downsampled_maps(prob_maps: DataFrame, size: int = MASK_SIZE, run: int | None = None) -> DataFrame:
    """Every usable map resized to ``size`` x ``size`` (unchanged when already that size)."""
    u = usable_maps(prob_maps, run)
    probs = resize(F.col("probs"), "height", "width", F.lit(size), F.lit(size))
    return u.select("run_id", "id", probs.alias("probs"))


def map_issues(prob_maps: DataFrame, runs: DataFrame, samples: DataFrame) -> DataFrame:
    """Quarantine report: one row per stored ``(run_id, id)`` and issue that applies.

    Issues: ``conflict`` (two different maps), ``repeated`` (a map stored more than once),
    ``bad_shape`` (size(probs) <> height*width), ``resized`` (not 101x101), ``nan``,
    ``out_of_range`` (outside [0, 1]), ``not_sample`` and ``unknown_run``.
    """
    rows = map_rows(prob_maps)
    per_row = rows.select(
        "run_id", "id", "h1", "h2",
        (F.size("probs") != F.col("height") * F.col("width")).alias("bad_shape"),
        ((F.col("height") != MASK_SIZE) | (F.col("width") != MASK_SIZE)).alias("resized"),
        F.exists("probs", lambda x: F.isnan(x)).alias("nan"),
        F.exists("probs", lambda x: ~F.isnan(x) & ((x < 0) | (x > 1))).alias("out_of_range"),
    )
    g = per_row.groupBy("run_id", "id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("h1", "h2").alias("maps"),
        F.max(F.col("bad_shape").cast("int")).alias("bad_shape"),
        F.max(F.col("resized").cast("int")).alias("resized"),
        F.max(F.col("nan").cast("int")).alias("nan"),
        F.max(F.col("out_of_range").cast("int")).alias("out_of_range"),
    )
    known_runs = runs.select("run_id").distinct().withColumn("_known", F.lit(True))
    known_ids = samples.select("id").withColumn("_sample", F.lit(True))
    g = g.join(known_runs, "run_id", "left").join(known_ids, "id", "left")
    issues = F.array(
        F.when(F.col("maps") > 1, F.lit("conflict")),
        F.when((F.col("copies") > F.col("maps")), F.lit("repeated")),
        F.when(F.col("bad_shape") == 1, F.lit("bad_shape")),
        F.when(F.col("resized") == 1, F.lit("resized")),
        F.when(F.col("nan") == 1, F.lit("nan")),
        F.when(F.col("out_of_range") == 1, F.lit("out_of_range")),
        F.when(F.col("_sample").isNull(), F.lit("not_sample")),
        F.when(F.col("_known").isNull(), F.lit("unknown_run")),
    )
    out = g.select("run_id", "id", F.explode(F.array_compact(issues)).alias("issue"))
    return out
