"""Segmentation scoring: pixel confusion, IoU, the competition score and the threshold sweep.

All per-image numbers come from one long-form pass: each aligned pair is exploded to its pixels
(``inline(arrays_zip(truth, prob))``, so the wide arrays are not copied per pixel) and reduced by
``(id, run_id)`` with conditional sums.  That grouping is satisfied by the ``id`` partitioning of
``aligned_pairs``, so the pixel rows never cross the network; only per-image scalars are
shuffled, with partial aggregation, on the way to per-run results.

The sweep does not rescan pixels per threshold.  Each pixel gets a bucket, the number of grid
thresholds strictly below its probability; counts per ``(image, bucket)`` then give, by suffix
sums, the predicted area ``P_k`` and overlap ``I_k`` at every threshold ``t_k``.

Score conventions (``T``, ``P`` truth and predicted areas, ``I`` overlap, ``U = T + P - I``,
``N`` pixels): an image matches at ``j`` in 10..19 when ``20 I > j U`` exactly; its score is the
number of matches over 10.  ``compat`` rewrites ``(I, U)`` as the reference script does, treating
an empty mask as a full one: both empty ``(N, N)``, truth empty ``(P, N)``, prediction empty
``(T, N)``.  ``standard``: both empty ``(N, N)``, exactly one empty ``(0, U)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRID = 50
CUTOFFS = list(range(10, 20))
EPS = 1e-7


def grid_threshold(k: Column) -> Column:
    """``t_k = k * (1/49)`` in double arithmetic for k < 49, and exactly 1 at k = 49."""
    return F.when(k >= GRID - 1, F.lit(1.0)).otherwise(k.cast("double") * F.lit(1.0 / (GRID - 1)))


def threshold_of(k: int) -> float:
    return 1.0 if k >= GRID - 1 else k * (1.0 / (GRID - 1))


def predicted(prob: Column, threshold) -> Column:
    """1 when prob > threshold (strict); NaN and null give 0."""
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    return F.when(~F.isnan(prob) & (prob > t), 1).otherwise(0)


def bucket(prob: Column) -> Column:
    """Number of grid thresholds strictly below ``prob`` (0..50); NaN gives 0.

    ``floor(49 q)`` lands within one of the answer, so only three neighbours are tested.
    """
    q = prob
    k0 = F.floor(F.least(F.greatest(q * (GRID - 1), F.lit(0.0)), F.lit(float(GRID - 1)))).cast("int")
    below = F.greatest(k0 - 1, F.lit(0))
    prev_ok = F.when((k0 >= 1) & (grid_threshold(k0 - 1) < q), 1).otherwise(0)
    here_ok = F.when(grid_threshold(k0) < q, 1).otherwise(0)
    next_ok = F.when((k0 + 1 <= GRID - 1) & (grid_threshold(k0 + 1) < q), 1).otherwise(0)
    return F.when(F.isnan(q), F.lit(0)).otherwise(below + prev_ok + here_ok + next_ok)


def matches(inter: Column, union: Column) -> Column:
    """Number of j in 10..19 with ``20 * I > j * U``, in exact integer arithmetic."""
    num = inter.cast("long") * 20 - 1
    u = union.cast("long")
    quotient = (num - num % u) / u
    count = F.least(F.greatest(quotient.cast("long") - 9, F.lit(0)), F.lit(10))
    return F.when((inter <= 0) | (u <= 0), F.lit(0)).otherwise(count).cast("int")


def mode_pair(mode: str, inter: Column, t_area: Column, p_area: Column, n: Column):
    """``(I, U)`` rewritten for the convention ``mode``."""
    union = t_area + p_area - inter
    t_empty = t_area == 0
    p_empty = p_area == 0
    if mode == "compat":
        i2 = (F.when(t_empty & p_empty, n).when(t_empty, p_area).when(p_empty, t_area).otherwise(inter))
        u2 = F.when(t_empty | p_empty, n).otherwise(union)
    elif mode == "standard":
        i2 = F.when(t_empty & p_empty, n).when(t_empty | p_empty, F.lit(0)).otherwise(inter)
        u2 = F.when(t_empty & p_empty, n).otherwise(union)
    else:
        raise ValueError("mode must be 'compat' or 'standard'")
    return i2, u2


def image_score(mode: str, inter: Column, t_area: Column, p_area: Column, n: Column) -> Column:
    i2, u2 = mode_pair(mode, inter, t_area, p_area, n)
    return matches(i2, u2) / F.lit(10.0)


PAIR_KEYS = ("id", "run_id")


def _pixels(pairs: DataFrame, keys=PAIR_KEYS) -> DataFrame:
    return pairs.select(*keys, F.inline(F.arrays_zip("truth", "prob")))


def pair_stats(pairs: DataFrame, threshold: float = 0.5, keys=PAIR_KEYS) -> DataFrame:
    """Per aligned pair at one threshold: confusion counts and pixel-level sums.

    Columns: ``run_id, id, n, t_area, p_area, inter, tp, fp, fn, tn, valid, correct, loss``
    where ``valid`` counts pixels with a value (neither null nor NaN), ``correct`` those whose rounded probability
    (``> 0.5``) equals the truth, and ``loss`` sums clipped binary cross-entropy over them.
    ``keys`` identify a pair (``id`` first, so the grouping reuses the ``id`` partitioning).
    """
    px = _pixels(pairs, keys)
    y = F.col("truth")
    q = F.col("prob")
    pred = predicted(q, threshold)
    ok = q.isNotNull() & ~F.isnan(q)
    clipped = F.least(F.greatest(q, F.lit(EPS)), F.lit(1.0 - EPS))
    loss = -(y * F.log(clipped) + (1 - y) * F.log(1 - clipped))
    g = px.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(y).alias("t_area"),
        F.sum(pred).alias("p_area"),
        F.sum(y * pred).alias("inter"),
        F.sum(F.when(ok, 1).otherwise(0)).alias("valid"),
        F.sum(F.when(ok & (predicted(q, 0.5) == y), 1).otherwise(0)).alias("correct"),
        F.sum(F.when(ok, loss)).alias("loss"),
    )
    n = F.col("n")
    return g.select(
        *[k for k in ("run_id", "id") if k in keys], *[k for k in keys if k not in ("run_id", "id")],
        n.cast("long").alias("n"),
        F.col("t_area").cast("long").alias("t_area"),
        F.col("p_area").cast("long").alias("p_area"),
        F.col("inter").cast("long").alias("inter"),
        F.col("inter").cast("int").alias("tp"),
        (F.col("p_area") - F.col("inter")).cast("int").alias("fp"),
        (F.col("t_area") - F.col("inter")).cast("int").alias("fn"),
        (n - F.col("t_area") - F.col("p_area") + F.col("inter")).cast("int").alias("tn"),
        F.col("valid").cast("long").alias("valid"),
        F.col("correct").cast("long").alias("correct"),
        F.col("loss"),
    )


def confusion(stats: DataFrame) -> DataFrame:
    return stats.select("run_id", "id", "tp", "fp", "fn", "tn")


def iou(stats: DataFrame) -> DataFrame:
    """Per pair: intersection, union and IoU in both conventions."""
    i, t, p, n = F.col("inter"), F.col("t_area"), F.col("p_area"), F.col("n")
    u = t + p - i
    both_empty = (t == 0) & (p == 0)
    standard = F.when(both_empty, 1.0).when((t == 0) | (p == 0), 0.0).otherwise(i / u)
    compat = (F.when(both_empty, 1.0).when(t == 0, p / n).when(p == 0, t / n).otherwise(i / u))
    return stats.select(
        "run_id", "id",
        i.cast("int").alias("intersection"),
        u.cast("int").alias("union"),
        compat.cast("double").alias("iou_compat"),
        standard.cast("double").alias("iou_standard"),
    )


def with_image_scores(stats: DataFrame) -> DataFrame:
    i, t, p, n = F.col("inter"), F.col("t_area"), F.col("p_area"), F.col("n")
    ic, uc = mode_pair("compat", i, t, p, n)
    is_, us = mode_pair("standard", i, t, p, n)
    return stats.withColumns({
        "matched_compat": matches(ic, uc),
        "matched_standard": matches(is_, us),
    }).withColumns({
        "score_compat": F.col("matched_compat") / F.lit(10.0),
        "score_standard": F.col("matched_standard") / F.lit(10.0),
    })


def image_scores(stats: DataFrame) -> DataFrame:
    return with_image_scores(stats).select("run_id", "id", "score_compat", "score_standard")


def precision_table(stats: DataFrame, mode: str = "compat") -> DataFrame:
    """Per pair and cut-off j/20 (j = 10..19): tp, fp, fn and precision."""
    i2, u2 = mode_pair(mode, F.col("inter"), F.col("t_area"), F.col("p_area"), F.col("n"))
    s = stats.select("run_id", "id", i2.alias("_i"), u2.alias("_u"))
    s = s.withColumn("j", F.explode(F.sequence(F.lit(10), F.lit(19))))
    hit = (F.col("_i") * 20 > F.col("j") * F.col("_u")) & (F.col("_u") > 0)
    tp = F.when(hit, 1).otherwise(0)
    return s.select(
        "run_id", "id",
        (F.col("j") / F.lit(20.0)).alias("cutoff"),
        tp.alias("tp"),
        (1 - tp).alias("fp"),
        (1 - tp).alias("fn"),
        (tp / (tp + 2 * (1 - tp))).cast("double").alias("precision"),
    )


def mean_scores(stats: DataFrame) -> DataFrame:
    """Per run: images and the plain mean image score in both conventions (integer sums)."""
    s = with_image_scores(stats)
    g = s.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("images"),
        F.sum("matched_compat").alias("_mc"),
        F.sum("matched_standard").alias("_ms"),
    )
    return g.select(
        "run_id", "images",
        (F.col("_mc") / (F.col("images") * 10.0)).alias("score_compat"),
        (F.col("_ms") / (F.col("images") * 10.0)).alias("score_standard"),
    )


def cutoff_profile(stats: DataFrame) -> DataFrame:
    """Per run and cut-off: images, matched images (compat) and their share."""
    i2, u2 = mode_pair("compat", F.col("inter"), F.col("t_area"), F.col("p_area"), F.col("n"))
    s = stats.select("run_id", matches(i2, u2).alias("_m"))
    s = s.withColumn("j", F.explode(F.sequence(F.lit(10), F.lit(19))))
    # An image matched m times matches exactly the cut-offs j < 10 + m.
    g = s.groupBy("run_id", "j").agg(
        F.count(F.lit(1)).alias("images"),
        F.sum(F.when(F.col("j") < F.col("_m") + 10, 1).otherwise(0)).alias("matched"),
    )
    return g.select(
        "run_id",
        (F.col("j") / F.lit(20.0)).alias("cutoff"),
        F.col("images").cast("long"),
        F.col("matched").cast("long"),
        (F.col("matched") / F.col("images")).alias("share"),
    )


def pixel_accuracy(stats: DataFrame) -> DataFrame:
    g = stats.groupBy("run_id").agg(F.sum("valid").alias("pixels"), F.sum("correct").alias("correct"))
    return g.select(
        "run_id",
        F.col("pixels").cast("long"),
        F.col("correct").cast("long"),
        F.when(F.col("pixels") > 0, F.col("correct") / F.col("pixels")).alias("accuracy"),
    )


def pixel_log_loss(stats: DataFrame) -> DataFrame:
    g = stats.groupBy("run_id").agg(F.sum("valid").alias("pixels"), F.sum("loss").alias("_loss"))
    return g.select(
        "run_id",
        F.col("pixels").cast("long"),
        F.when(F.col("pixels") > 0, F.col("_loss") / F.col("pixels")).alias("log_loss"),
    )


def sweep_stats(pairs: DataFrame) -> DataFrame:
    """Per pair and grid index k (0..49): ``n, t_area, p_area, inter`` at threshold ``t_k``.

    One pixel pass: counts per ``(image, bucket)``, then suffix sums over the at most 51 buckets.
    """
    px = _pixels(pairs).select("run_id", "id", "truth", bucket(F.col("prob")).alias("b"))
    hist = px.groupBy("id", "run_id", "b").agg(
        F.count(F.lit(1)).alias("cnt"), F.sum("truth").alias("pos"))
    per = hist.groupBy("id", "run_id").agg(
        F.collect_list(F.struct("b", "cnt", "pos")).alias("hist"),
        F.sum("cnt").alias("n"),
        F.sum("pos").alias("t_area"),
    )
    h = F.col("hist")
    zero = F.struct(F.lit(0).cast("long").alias("p"), F.lit(0).cast("long").alias("i"))
    curve = F.transform(
        F.sequence(F.lit(0), F.lit(GRID - 1)),
        lambda k: F.struct(
            k.alias("k"),
            F.aggregate(
                F.filter(h, lambda e: e["b"] > k), zero,
                lambda acc, e: F.struct((acc["p"] + e["cnt"]).alias("p"), (acc["i"] + e["pos"]).alias("i")),
            ).alias("pi"),
        ),
    )
    out = per.select("run_id", "id", "n", "t_area", F.inline(curve))
    return out.select(
        "run_id", "id", "k",
        F.col("n").cast("long").alias("n"),
        F.col("t_area").cast("long").alias("t_area"),
        F.col("pi.p").alias("p_area"),
        F.col("pi.i").alias("inter"),
    )


def sweep_curve(sweep: DataFrame) -> DataFrame:
    """Per run, mode and k: the mean image score at ``t_k`` (100 rows per run)."""
    s = with_image_scores(sweep)
    g = s.groupBy("run_id", "k").agg(
        F.count(F.lit(1)).alias("images"),
        F.sum("matched_compat").alias("_mc"),
        F.sum("matched_standard").alias("_ms"),
    )
    modes = F.array(
        F.struct(F.lit("compat").alias("mode"), (F.col("_mc") / (F.col("images") * 10.0)).alias("score")),
        F.struct(F.lit("standard").alias("mode"), (F.col("_ms") / (F.col("images") * 10.0)).alias("score")),
    )
    out = g.select("run_id", "k", "images", F.inline(modes))
    return out.select("run_id", "mode", F.col("k").cast("int"), grid_threshold(F.col("k")).alias("threshold"),
                      "score", "images")


def best_threshold(curve: DataFrame, low: int = 9, high: int = 39) -> DataFrame:
    """Per run, the grid index in ``low..high`` with the highest compat score; ties to the smaller k.

    A max over a struct ordered (score, -k) picks the winner in one partial aggregation.
    """
    c = curve.where((F.col("mode") == "compat") & F.col("k").between(low, high))
    g = c.groupBy("run_id").agg(
        F.max(F.struct(F.col("score"), (-F.col("k")).alias("nk"), F.col("images"))).alias("best"))
    return g.select(
        "run_id",
        (-F.col("best.nk")).cast("int").alias("k"),
        grid_threshold(-F.col("best.nk")).alias("threshold"),
        F.col("best.score").alias("score"),
        F.col("best.images").cast("long").alias("images"),
    )
