"""Evaluation jobs over stored probability maps: alignment, IoU metrics, sweeps, tuning and export.

All per-image numbers flow from ``aligned_pairs`` -> ``pair_stats`` (one pixel pass per image) or
``sweep_stats`` (one pixel pass for all 50 thresholds); runs are only grouped after images are
reduced to scalars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maskframe.functions import raster
from maskframe.operators import predictions, scoring, splits
from maskframe.plans.lake import Lake
from maskframe.sources import sinks


BINARIZE_SQL = """
-- Reference SQL for binarize with run 1 and threshold 0.5: usable maps thresholded strictly.
WITH r AS (SELECT DISTINCT run_id, id, height, width, probs FROM prob_maps WHERE run_id = 1),
     u AS (SELECT run_id, id FROM r GROUP BY run_id, id HAVING count(*) = 1)
SELECT r.run_id, r.id, r.height, r.width,
       list_transform(r.probs, lambda x: CASE WHEN isnan(x) OR x <= 0.5 THEN 0 ELSE 1 END) AS mask
FROM r JOIN u USING (run_id, id)
"""


def binarize(spark: SparkSession, root: str, run: int = 1, threshold: float = 0.5) -> DataFrame:
    """One run's usable maps as 0/1 masks at their own size (``prob > t``, NaN gives 0)."""
    return predictions.binarized_maps(Lake(spark, root).table("prob_maps"), run, threshold)


def align_predictions(spark: SparkSession, root: str, run: int | None = None) -> DataFrame:
    """Usable maps paired with the sample's truth mask, resized to the mask's size when needed."""
    return Lake(spark, root).aligned_pairs(run)


def _stats(spark, root, run=None, threshold=0.5) -> DataFrame:
    return scoring.pair_stats(Lake(spark, root).aligned_pairs(run), threshold)


def pixel_confusion(spark: SparkSession, root: str, run: int | None = None, threshold: float = 0.5) -> DataFrame:
    """Per aligned pair: the 2x2 truth-by-prediction pixel counts."""
    return scoring.confusion(_stats(spark, root, run, threshold))


def mask_iou(spark: SparkSession, root: str, run: int | None = None, threshold: float = 0.5) -> DataFrame:
    """Per aligned pair: intersection, union and IoU in the reference and standard conventions."""
    return scoring.iou(_stats(spark, root, run, threshold))


def iou_precision_table(spark: SparkSession, root: str, run: int | None = None, threshold: float = 0.5,
                        mode: str = "compat") -> DataFrame:
    """Per aligned pair and IoU cut-off 0.50..0.95: tp, fp, fn and precision."""
    return scoring.precision_table(_stats(spark, root, run, threshold), mode)


def image_score(spark: SparkSession, root: str, run: int | None = None, threshold: float = 0.5) -> DataFrame:
    """Per aligned pair: the competition score in both conventions."""
    return scoring.image_scores(_stats(spark, root, run, threshold))


def mean_score(spark: SparkSession, root: str, run: int | None = None, threshold: float = 0.5) -> DataFrame:
    """Per run: images and the mean image score in both conventions."""
    return scoring.mean_scores(_stats(spark, root, run, threshold))


def iou_threshold_profile(spark: SparkSession, root: str, run: int | None = None,
                          threshold: float = 0.5) -> DataFrame:
    """Per run and IoU cut-off: the share of images matched (compat)."""
    return scoring.cutoff_profile(_stats(spark, root, run, threshold))


def score_by_coverage_class(spark: SparkSession, root: str, run: int | None = None,
                            threshold: float = 0.5) -> DataFrame:
    """Per run and truth coverage class: images and mean compat score."""
    st = scoring.with_image_scores(_stats(spark, root, run, threshold))
    cls = raster.coverage_class(F.col("t_area"), F.col("n"))
    g = st.withColumn("coverage_class", cls).groupBy("run_id", "coverage_class").agg(
        F.count(F.lit(1)).alias("images"), F.sum("matched_compat").alias("_m"))
    return g.select("run_id", F.col("coverage_class").cast("int"), F.col("images").cast("long"),
                    (F.col("_m") / (F.col("images") * 10.0)).alias("score"))


def pixel_accuracy(spark: SparkSession, root: str, run: int | None = None) -> DataFrame:
    """Per run: non-NaN validation pixels, those whose rounded probability equals the truth, and the share."""
    return scoring.pixel_accuracy(_stats(spark, root, run))


def pixel_log_loss(spark: SparkSession, root: str, run: int | None = None) -> DataFrame:
    """Per run: mean clipped binary cross-entropy over non-NaN validation pixels."""
    return scoring.pixel_log_loss(_stats(spark, root, run))


def sweep(lake: Lake, run: int | None = None) -> DataFrame:
    return scoring.sweep_curve(scoring.sweep_stats(lake.aligned_pairs(run)))


def threshold_sweep(spark: SparkSession, root: str, run: int | None = None) -> DataFrame:
    """Per run, mode and k = 0..49: the mean image score at ``t_k = k/49`` (``t_49 = 1``)."""
    return sweep(Lake(spark, root), run).select("run_id", "mode", "k", "threshold", "score")


def threshold_sweep_by_class(spark: SparkSession, root: str, run: int | None = None) -> DataFrame:
    """Per run, truth coverage class and k: images and mean compat score at ``t_k``.

    Shows which coverage classes pull the tuned threshold up or down; reuses the one-pass sweep.
    """
    st = scoring.with_image_scores(scoring.sweep_stats(Lake(spark, root).aligned_pairs(run)))
    cls = raster.coverage_class(F.col("t_area"), F.col("n"))
    g = st.withColumn("coverage_class", cls).groupBy("run_id", "coverage_class", "k").agg(
        F.count(F.lit(1)).alias("images"), F.sum("matched_compat").alias("_m"))
    return g.select("run_id", F.col("coverage_class").cast("int"), F.col("k").cast("int"),
                    scoring.grid_threshold(F.col("k")).alias("threshold"), F.col("images").cast("long"),
                    (F.col("_m") / (F.col("images") * 10.0)).alias("score"))


def tune_threshold(spark: SparkSession, root: str, run: int | None = None, curve_out: str | None = None,
                   low: int = 9, high: int = 39) -> DataFrame:
    """Per run: the grid threshold in ``low..high`` with the best compat score (ties to smaller k).

    The 50-point curve of every run is written first; tuning reads the written curve.
    """
    lake = Lake(spark, root)
    curve = sinks.write_table(sweep(lake, run), "threshold_curve", curve_out)
    return scoring.best_threshold(curve, low, high)


def run_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Segmentation runs ranked by tuned score; ties to more images, then the smaller run id."""
    lake = Lake(spark, root)
    tuned = scoring.best_threshold(sweep(lake))
    names = lake.table("runs").select("run_id", F.lower(F.trim("model")).alias("model"))
    j = tuned.join(names, "run_id", "left")
    # Runs grow with the data, so ranks come from range-partitioned positions, not one window.
    ranked_runs = splits.positions(j, [F.desc("score"), F.desc("images"), F.asc("run_id")], "rank")
    return ranked_runs.select(F.col("rank").cast("int"), "run_id", "model", "score", "threshold", "images")


def prediction_preview(spark: SparkSession, root: str, run: int = 1, threshold: float = 0.5,
                       limit: int = 60) -> DataFrame:
    """The first ``limit`` aligned images of a run by id: areas, compat score, probability and mask."""
    top = Lake(spark, root).aligned_pairs(run).orderBy("id").limit(limit)
    top = top.withColumn("pred", raster.binarize("prob", F.lit(threshold)))
    inter = F.aggregate(F.zip_with("truth", "pred", lambda a, b: a * b), F.lit(0), lambda acc, x: acc + x)
    top = top.withColumns({"truth_area": raster.area("truth"), "pred_area": raster.area("pred"), "_i": inter})
    score = scoring.image_score("compat", F.col("_i"), F.col("truth_area"), F.col("pred_area"),
                                F.col("height") * F.col("width"))
    return top.select("id", F.col("truth_area").cast("int"), F.col("pred_area").cast("int"),
                      score.alias("score"), "prob", "pred")


def prob_map_issues(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes and returns the quarantine of maps that cannot be scored as stored, with reasons."""
    lake = Lake(spark, root)
    issues = predictions.map_issues(lake.table("prob_maps"), lake.table("runs"), lake.samples)
    return sinks.write_table(issues, "prob_map_quarantine", out)


def submission(prob_maps: DataFrame, run: int = 1, threshold: float = 0.5, size: int = 101) -> DataFrame:
    """``id, rle_mask`` from one run's usable maps at ``size`` x ``size`` and threshold ``t``."""
    maps = predictions.downsampled_maps(prob_maps, size, run)
    masks = maps.select("id", F.lit(size).alias("height"), F.lit(size).alias("width"),
                        raster.binarize("probs", F.lit(threshold)).alias("mask"))
    runs = raster.with_runs(masks, "mask", "height", "width", "runs", "F")
    return runs.select("id", raster.runs_text("runs").alias("rle_mask"))


def export_submission(spark: SparkSession, root: str, run: int = 1, threshold: float = 0.5,
                      out: str | None = None) -> DataFrame:
    """Writes one run's submission CSV (header ``id,rle_mask``) and returns the table read back."""
    sub = submission(Lake(spark, root).table("prob_maps"), run, threshold)
    path = sinks.write_submission(sub, out)
    return sinks.read_submission(spark, path)


RUN_SUMMARY_SQL = """
-- Reference SQL for run_summary.
WITH m AS (SELECT DISTINCT run_id, id, height, width, probs FROM prob_maps),
     u AS (SELECT run_id, count(*) AS maps
           FROM (SELECT run_id, id FROM m GROUP BY run_id, id HAVING count(*) = 1) GROUP BY run_id),
     h AS (SELECT run_id, CAST(count(DISTINCT epoch) AS INTEGER) AS epochs,
                  min(CASE WHEN isnan(val_loss) THEN NULL ELSE val_loss END) AS best_val_loss
           FROM run_history GROUP BY run_id),
     s AS (SELECT run_id, count(DISTINCT (id, variant)) AS scored
           FROM image_scores WHERE prob IS NOT NULL GROUP BY run_id)
SELECT r.run_id, r.task, lower(trim(r.model)) AS model,
       CASE WHEN r.finished_at IS NULL THEN 'crashed' ELSE 'finished' END AS status,
       coalesce(h.epochs, 0) AS epochs, h.best_val_loss,
       coalesce(u.maps, 0) AS maps, coalesce(s.scored, 0) AS scored
FROM runs r LEFT JOIN h USING (run_id) LEFT JOIN u USING (run_id) LEFT JOIN s USING (run_id)
"""


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """One line per run: normalised model, status, epochs, best val_loss, maps and scored images."""
    lake = Lake(spark, root)
    runs = lake.table("runs").select("run_id", "task", F.lower(F.trim("model")).alias("model"),
                                     F.when(F.col("finished_at").isNotNull(), "finished")
                                     .otherwise("crashed").alias("status"))
    h = lake.table("run_history")
    valid = F.when(F.col("val_loss").isNull() | F.isnan("val_loss"), None).otherwise(F.col("val_loss"))
    hist = h.groupBy("run_id").agg(F.count_distinct("epoch").alias("epochs"), F.min(valid).alias("best_val_loss"))
    # Usable maps are already one row per (run_id, id), so a plain count needs no distinct step.
    maps = predictions.usable_maps(lake.table("prob_maps")).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("maps"))
    scored = lake.table("image_scores").where(F.col("prob").isNotNull()).groupBy("run_id").agg(
        F.count_distinct("id", "variant").alias("scored"))
    out = runs.join(hist, "run_id", "left").join(maps, "run_id", "left").join(scored, "run_id", "left")
    return out.select(
        "run_id", "task", "model", "status",
        F.coalesce(F.col("epochs"), F.lit(0)).cast("int").alias("epochs"),
        "best_val_loss",
        F.coalesce(F.col("maps"), F.lit(0)).cast("long").alias("maps"),
        F.coalesce(F.col("scored"), F.lit(0)).cast("long").alias("scored"),
    )
