"""Choosing runs, region sizes and settings, and cross-validation, against plain versions of the same rules."""
import json
import os

import numpy as np
import pytest
from maskframe.operators import regions, splits
from maskframe.plans import training
from tests.test_jobs import brute_pairs, brute_samples, table


@pytest.fixture(scope="module")
def case(data_dir):
    root = os.path.join(data_dir, "sf0.1")
    return root, brute_pairs(root, brute_samples(root))


def flooded(mask):
    """The regions of a mask as lists of pixels, found by walking from pixel to pixel."""
    left, found = {tuple(p) for p in np.argwhere(mask)}, []
    while left:
        open_, region = [left.pop()], []
        while open_:
            y, x = open_.pop()
            region.append((y, x))
            for p in ((y - 1, x), (y + 1, x), (y, x - 1), (y, x + 1)):
                if p in left:
                    left.remove(p)
                    open_.append(p)
        found.append(region)
    return found


def sized(mask):
    """For each pixel, the size of its region, 0 outside of all."""
    out = np.zeros(mask.shape, int)
    for region in flooded(mask):
        out[tuple(np.transpose(region))] = len(region)
    return out


@pytest.mark.parametrize("share", [0, 0.3, 0.55, 0.62, 0.9, 1])
def test_regions_equal_a_flood_fill(share):
    mask = np.random.default_rng(7).random((40, 57)) < share
    label = regions.label_regions(mask)
    for region in flooded(mask):
        assert {label[p] for p in region} == {min(y * 57 + x for y, x in region)}


def test_a_spiral_is_one_region():
    mask = np.zeros((41, 41), bool)
    mask[::2] = True
    mask[1::4, -1] = mask[3::4, 0] = True
    assert set(regions.label_regions(mask)[mask]) == {0}


def test_folds_are_even(spark):
    sizes = [53, 0, 1, 7, 12, 3, 101]
    rows = [(f"{c}-{i}", c) for c, n in enumerate(sizes) for i in range(n)]
    got = splits.folds(spark.createDataFrame(rows, "id string, coverage_class int"), 5, 3).collect()
    of = dict(rows)
    assert len(got) == len(rows) == len({r.id for r in got})
    for own in [got, *([r for r in got if of[r.id] == c] for c, n in enumerate(sizes) if n)]:
        counts = np.bincount([r.fold for r in own], minlength=5)
        assert counts.max() - counts.min() <= 1


def test_cross_validation_uses_models_of_other_folds(spark, sf001, tmp_path):
    rows = training.cross_validate_presence(spark, sf001, folds=2, out=str(tmp_path / "summary")).collect()
    plain = {r.id: r for r in rows if r.features == "pixels"}
    assert {r.id: r.fold for r in rows if r.features == "pixels_depth"} == {i: r.fold for i, r in plain.items()}
    others = spark.createDataFrame([(i,) for i, r in plain.items() if r.fold == 1], "id string")
    again = {r.id: r.prob for r in training.train_logistic(spark, sf001, others).where("variant = 'orig'").collect()}
    inside = [i for i, r in plain.items() if r.fold == 0]
    assert [plain[i].prob for i in inside] == pytest.approx([again[i] for i in inside], abs=1e-4)
    summary = {r.features: r for r in spark.read.parquet(str(tmp_path / "summary")).collect()}
    assert summary["pixels"].rows == len(plain) and summary["pixels"].accuracy == pytest.approx(np.mean([(r.prob > 0.5) == r.label for r in plain.values()]))
