"""Jobs over several runs, and picture checks, against plain NumPy versions of the same rules."""
import os

import numpy as np
import pytest

from maskframe.operators import tiles
from maskframe.plans import  profiling, sampling
from tests.test_jobs import brute_pairs, brute_samples, table


@pytest.fixture(scope="module")
def case(data_dir):
    root = os.path.join(data_dir, "sf0.1")
    samples = brute_samples(root)
    return root, samples, brute_pairs(root, samples)


def test_sizes_by_class_depth_and_pictures(spark, case, tmp_path):
    root, samples, _ = case
    split = {r.id: (r.split, r.coverage_class) for r in sampling.stratified_split(spark, root).collect()}
    sizes = {(r.split, r.coverage_class): (r.samples, r.share) for r in sampling.split_sizes_by_class(spark, root).collect()}
    assert sum(n for n, _ in sizes.values()) == len(split) and set(sizes) == {(s, c) for s in ("train", "valid") for _, c in split.values()}
    for (side, c), (n, share) in sizes.items():
        own = [k for s, k in split.values() if s == side]
        assert n == own.count(c) and share == pytest.approx(n / len(own))
    for r in profiling.salt_by_depth(spark, root).collect():
        own = [s["mask"] for s in samples.values() if s["z"] is not None and s["z"] // 100 * 100 == r.band]
        assert (r.samples, r.with_salt) == (len(own), sum(m.any() for m in own)) and r.mean_coverage == pytest.approx(np.mean(own))
    rows = [("c", [1.0, 0.0], [0, 1]), ("a", [1.0, 0.0], [0, 1]), ("b", [0.0, 1.0], [1, 1]), ("d", [0.0, 1.0], [0, 1]), ("e", [0.5, 0.5], [0, 0])]
    df = spark.createDataFrame([(i, 1, 2, x, m) for i, x, m in rows], "id string, height int, width int, image array<double>, mask array<int>")
    assert {tuple(r) for r in tiles.same_pictures(df).collect()} == {
        ("a", "a", 2, 1, True), ("c", "a", 2, 1, False), ("b", "b", 2, 2, False), ("d", "b", 2, 2, False), ("e", "e", 1, 1, True)}
    kept = {r.id for r in sampling.clean_training_set(spark, root, str(tmp_path / "clean")).where("kept").collect()}
    assert {r.id for r in spark.read.parquet(str(tmp_path / "clean")).collect()} == kept <= samples.keys()


def test_class_histogram_counts_every_sample(spark, case):
    root, samples, _ = case
    classes = [int(np.ceil(s["mask"].sum() * 10 / s["mask"].size)) for s in samples.values()]
    counts, _ = np.histogram(classes, bins=10)
    got = {r.bin: r["count"] for r in profiling.class_histogram(spark, root).collect()}
    assert sorted(got) == list(range(min(got), min(got) + 10)) and [got[b] for b in sorted(got)] == counts.tolist()
