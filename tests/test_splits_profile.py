import numpy as np
import pytest
from pyspark.sql import functions as F

from maskframe.operators import profile, splits


def test_stratified_quotas_follow_largest_remainder(spark):
    rows = [(f"a{i}", 1) for i in range(10)] + [(f"b{i}", 2) for i in range(6)] + [(f"c{i}", 3) for i in range(5)]
    df = spark.createDataFrame(rows, "id string, coverage_class int")
    s = splits.stratified_split(df, seed=5)
    held = {r.coverage_class: r["count"] for r in s.where("split = 'valid'").groupBy("coverage_class").count().collect()}
    assert held == {1: 2, 2: 2, 3: 1}
    again = splits.stratified_split(df.repartition(7), seed=5)
    assert sorted(map(tuple, s.collect())) == sorted(map(tuple, again.collect()))


def test_random_split_is_exact_and_seeded(spark):
    df = spark.range(101).select(F.col("id").cast("string").alias("id"))
    a = splits.random_split(df, seed=1)
    assert a.where("split = 'test'").count() == 21
    b = splits.random_split(df.repartition(5), seed=1)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert sorted(map(tuple, splits.random_split(df, seed=2).collect())) != sorted(map(tuple, a.collect()))


def test_tail_holdout_positions(spark):
    df = spark.range(25).select(F.format_string("%03d", "id").alias("id"))
    t = {r.id: (r.position, r.split) for r in splits.tail_holdout(df.repartition(4)).collect()}
    assert [t[f"{i:03d}"][0] for i in range(25)] == list(range(1, 26))
    assert sum(1 for v in t.values() if v[1] == "valid") == 25 - int(25 * 0.9)


def test_epoch_batches_cover_every_row_each_epoch(spark):
    rows = spark.range(10).select(F.col("id").cast("string").alias("id"),
                                  F.explode(F.array(F.lit("orig"), F.lit("flip"))).alias("variant"))
    b = splits.epoch_batches(rows, epochs=3, batch_size=4, seed=9)
    per = b.groupBy("epoch", "batch").count().collect()
    assert sorted(r["count"] for r in per if r.epoch == 0) == [4, 4, 4, 4, 4]
    orders = [[r.id + r.variant for r in b.where(F.col("epoch") == e).orderBy("batch", "id", "variant").collect()]
              for e in range(3)]
    assert orders[0] != orders[1]


def test_histogram_matches_numpy(spark):
    rng = np.random.default_rng(4)
    vals = np.round(rng.random(300) ** 2, 3)
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    h = profile.histogram(df, "v").orderBy("bin").collect()
    counts, edges = np.histogram(vals, bins="fd")
    b = min(len(counts), 50)
    counts, edges = np.histogram(vals, bins=b)
    assert [r["count"] for r in h] == counts.tolist()
    assert np.allclose([r.low for r in h], edges[:-1]) and np.isclose(h[-1].high, edges[-1])


def test_histogram_of_constant_values(spark):
    df = spark.createDataFrame([(0.0,)] * 9, "v double")
    h = profile.histogram(df, "v").orderBy("bin").collect()
    assert len(h) == 3 and h[0].low == -0.5 and h[-1].high == 0.5 and sum(r["count"] for r in h) == 9


def test_exact_quantiles_match_numpy(spark):
    vals = [1, 2, 2, 3, 7, 9, 9, 9, 10]
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    got = {r.q: r.value for r in profile.quantiles(df, "v", [0.1, 0.25, 0.5, 0.75]).collect()}
    for q in (0.1, 0.25, 0.5, 0.75):
        assert got[q] == pytest.approx(np.percentile(vals, q * 100))


def test_kernel_density_matches_direct_sum(spark):
    z = np.array([100, 120, 120, 400, 650, 900], dtype=float)
    df = spark.createDataFrame([("train", int(v)) for v in z], "split string, z int")
    out = profile.kernel_density(df, "z", ["split"]).orderBy("point").collect()
    b = z.std(ddof=1) * len(z) ** -0.2
    grid = np.linspace(z.min() - 3 * b, z.max() + 3 * b, 100)
    want = np.exp(-((grid[:, None] - z[None, :]) / b) ** 2 / 2).sum(1) / (len(z) * b * np.sqrt(2 * np.pi))
    assert np.allclose([r.density for r in out], want) and np.allclose([r.x for r in out], grid)


def test_positions_follow_a_mixed_order_with_a_hot_value(spark):
    # A third of the rows share one score; the second key breaks the ties; one score is null.
    rows = [(i, 0.5 if i % 3 == 0 else (None if i == 7 else float(i % 11))) for i in range(60)]
    df = spark.createDataFrame(rows, "k long, score double").repartition(5)
    got = {r.k: r.position for r in splits.positions(df, [F.desc("score"), F.asc("k")]).collect()}
    want = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0.0), r[0]))  # desc puts nulls last
    assert [got[k] for k, _ in want] == list(range(1, 61))
