import numpy as np
import pytest
from pyspark.sql import functions as F

from maskframe.operators import predictions, scoring


def grid(text):
    return [int(v) for row in text.split("/") for v in row]


SCORE_CASES = [
    ("11/00", "11/00", 1.0, 1.0),
    ("11/00", "00/11", 0.0, 0.0),
    ("11/00", "10/00", 0.0, 0.0),
    ("11/10", "11/00", 0.4, 0.4),
    ("11/11", "11/10", 0.5, 0.5),
    ("00/00", "00/00", 1.0, 1.0),
    ("00/00", "11/11", 1.0, 0.0),
    ("11/11", "00/00", 1.0, 0.0),
    ("00/00", "11/10", 0.5, 0.0),
    ("11/10", "00/00", 0.5, 0.0),
]


def pairs_frame(spark, cases):
    rows = [(1, f"i{k}", 2, 2, grid(t), [float(v) for v in grid(p)]) for k, (t, p, *_) in enumerate(cases)]
    return spark.createDataFrame(rows, "run_id long, id string, height int, width int, truth array<int>, "
                                       "prob array<double>")


def test_image_scores_both_conventions(spark):
    stats = scoring.pair_stats(pairs_frame(spark, SCORE_CASES), 0.5)
    got = {r.id: (r.score_compat, r.score_standard) for r in scoring.image_scores(stats).collect()}
    for k, (_, _, compat, standard) in enumerate(SCORE_CASES):
        assert got[f"i{k}"] == pytest.approx((compat, standard)), k


def brute_score(truth, pred, mode):
    t, p = int(truth.sum()), int(pred.sum())
    i = int((truth & pred).sum())
    n = truth.size
    u = t + p - i
    if t == 0 and p == 0:
        i, u = n, n
    elif mode == "compat" and t == 0:
        i, u = p, n
    elif mode == "compat" and p == 0:
        i, u = t, n
    elif t == 0 or p == 0:
        i = 0
    return sum(1 for j in range(10, 20) if 20 * i > j * u) / 10


def test_one_scan_sweep_equals_threshold_by_threshold(spark):
    rng = np.random.default_rng(11)
    rows, data = [], []
    grid_t = [k * (1.0 / 49) for k in range(49)] + [1.0]
    for k in range(12):
        truth = (rng.random(36) < rng.random()).astype(int)
        prob = np.round(rng.random(36), 2)
        prob[rng.random(36) < 0.05] = np.nan
        prob[0] = grid_t[k * 4 % 50]  # exactly on a grid threshold
        rows.append((7, f"m{k}", 6, 6, truth.tolist(), prob.tolist()))
        data.append((truth, prob))
    df = spark.createDataFrame(rows, "run_id long, id string, height int, width int, truth array<int>, "
                                     "prob array<double>")
    curve = {(r.mode, r.k): r.score for r in scoring.sweep_curve(scoring.sweep_stats(df)).collect()}
    for mode in ("compat", "standard"):
        for k, t in enumerate(grid_t):
            want = np.mean([brute_score(tr.astype(bool), (np.nan_to_num(p, nan=-1) > t), mode) for tr, p in data])
            assert curve[(mode, k)] == pytest.approx(want), (mode, k)


def test_bucket_counts_thresholds_strictly_below(spark):
    grid_t = [k * (1.0 / 49) for k in range(49)] + [1.0]
    values = sorted(set(grid_t + [np.nextafter(t, 2) for t in grid_t] + [np.nextafter(t, -1) for t in grid_t]
                        + [-0.5, 1.5, 0.0]))
    df = spark.createDataFrame([(float(v),) for v in values] + [(float("nan"),)], "q double")
    got = [r[0] for r in df.select(scoring.bucket(F.col("q"))).collect()]
    want = [sum(1 for t in grid_t if t < v) for v in values] + [0]
    assert got == want


def test_best_threshold_prefers_window_and_smaller_k(spark):
    scores = {k: 0.0 for k in range(50)}
    scores.update({8: 0.9, 40: 0.9, 9: 0.7, 39: 0.7})
    curve = spark.createDataFrame([(1, "compat", k, float(v), 3) for k, v in scores.items()],
                                  "run_id long, mode string, k int, score double, images long")
    assert scoring.best_threshold(curve).first().k == 9


def test_usable_maps_drop_conflicts_and_keep_one_copy(spark):
    rows = [(1, "a", 1, 2, [0.1, 0.2]), (1, "a", 1, 2, [0.1, 0.2]),
            (1, "b", 1, 2, [0.1, 0.2]), (1, "b", 1, 2, [0.3, 0.2]), (2, "b", 1, 2, [0.5, 0.5])]
    maps = spark.createDataFrame(rows, "run_id long, id string, height int, width int, probs array<float>")
    got = sorted((r.run_id, r.id) for r in predictions.usable_maps(maps).collect())
    assert got == [(1, "a"), (2, "b")]
