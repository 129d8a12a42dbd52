"""Preview jobs agree with the full jobs they summarise."""

import os

import numpy as np
import pytest

from maskframe.plans import evaluation


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_prediction_preview(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    pairs = sorted((r for r in evaluation.align_predictions(spark, root, run=1).collect()),
                   key=lambda r: r["id"].encode())[:60]
    scores = {r["id"]: r["score_compat"] for r in evaluation.image_score(spark, root, run=1).collect()}
    got = {r["id"]: r for r in evaluation.prediction_preview(spark, root).collect()}
    assert set(got) == {r["id"] for r in pairs}
    for p in pairs:
        prob = np.asarray(p["prob"], dtype=np.float64)
        pred = np.where(np.isnan(prob), 0, prob > 0.5).astype(np.int64)
        r = got[p["id"]]
        assert r["truth_area"] == int(np.sum(p["truth"])) and r["pred_area"] == int(pred.sum())
        assert r["score"] == pytest.approx(scores[p["id"]])
        assert np.array_equal(np.asarray(r["pred"]), pred)
        assert np.array_equal(np.asarray(r["prob"]), prob, equal_nan=True)
