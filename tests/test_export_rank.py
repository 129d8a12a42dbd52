"""The submission export and the run leaderboard checked against direct computations."""

import os

import numpy as np
import pandas as pd
import pytest

from maskframe.plans import evaluation


def rle_column_major(mask: np.ndarray) -> str:
    flat = np.concatenate([[0], mask.T.reshape(-1), [0]])
    edges = np.flatnonzero(flat[1:] != flat[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    return " ".join(f"{s} {e - s}" for s, e in zip(starts, ends))


def test_rle_helper_example():
    # 3x3 mask 010/000/101, encoded column-major.
    assert rle_column_major(np.array([[0, 1, 0], [0, 0, 0], [1, 0, 1]])) == "3 2 9 1"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_submission_encodes_thresholded_maps(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    got = {r["id"]: r["rle_mask"] for r in evaluation.export_submission(spark, root).collect()}
    own_size = {r["id"]: r for r in evaluation.binarize(spark, root).collect()}
    assert set(got) == set(own_size)
    checked = 0
    for i, row in own_size.items():
        if (row["height"], row["width"]) != (101, 101):
            continue
        mask = np.asarray(row["mask"], dtype=np.int64).reshape(101, 101)
        assert got[i] == rle_column_major(mask)
        checked += 1
    assert checked > 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_leaderboard_orders_tuned_runs(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    tuned = evaluation.tune_threshold(spark, root).toPandas()
    models = pd.read_parquet(os.path.join(root, "runs.parquet"))[["run_id", "model"]]
    models["model"] = models["model"].str.strip().str.lower()
    want = tuned.merge(models, on="run_id", how="left")
    want = want.sort_values(["score", "images", "run_id"], ascending=[False, False, True]).reset_index(drop=True)
    got = evaluation.run_leaderboard(spark, root).toPandas().sort_values("rank").reset_index(drop=True)
    assert list(got["rank"]) == list(range(1, len(want) + 1))
    assert list(got["run_id"]) == list(want["run_id"])
    assert list(got["model"].fillna("")) == list(want["model"].fillna(""))
    assert np.allclose(got["score"], want["score"]) and np.allclose(got["threshold"], want["threshold"])
