"""Versioned tables and the merges built on them: killed writes, replays, conflicts and undone deliveries."""
import os

import numpy as np
from maskframe.streaming import jobs


def ids(df):
    return sorted(r.id for r in df.collect())


def maps(spark, rows):
    return spark.createDataFrame([(run, i, 2, 2, [float(x) for x in p]) for run, i, p in rows],
                                 "run_id long, id string, height int, width int, probs array<float>")


def test_conflicts_replays_and_undone_deliveries(spark, tmp_path):
    samples = spark.createDataFrame([(i, 2, 2, [1, 0, 0, 1]) for i in "ab"], "id string, height int, width int, mask array<int>")
    table = jobs.score_table(spark, str(tmp_path / "scores"))
    right, wrong = (1, 0, 0, 1), (0, 1, 1, 0)
    first = maps(spark, [(1, "a", right), (2, "a", right), (2, "b", wrong), (3, "unknown", right)])
    second = maps(spark, [(1, "a", wrong), (2, "a", right)])
    for batch in (first, first, second, second):
        jobs.merge_map_batch(batch, samples, table)
    scores = {(r.run_id, r.id): r.score_standard for r in jobs.image_table(table.read()).collect()}
    assert scores == {(2, "a"): 1.0, (2, "b"): 0.0}  # run 1 lost its only pair
    totals = {(r.version, r.run_id): (r.images, r.score_standard) for r in jobs.version_totals(table).collect()}
    assert totals == {(1, 1): (1, 1.0), (1, 2): (2, 0.5), (2, 1): (1, 1.0), (2, 2): (2, 0.5), (3, 2): (2, 0.5), (4, 2): (2, 0.5)}
    table.restore(2)
    assert {r.run_id for r in jobs.run_totals(jobs.image_table(table.read())).collect()} == {1, 2}


def test_null_and_nan_pixels_are_no_salt(spark, tmp_path):
    samples = spark.createDataFrame([("a", 2, 2, [0, 0, 0, 0])], "id string, height int, width int, mask array<int>")
    odd = spark.createDataFrame([(1, "a", 2, 2, [None, float("nan"), 0.5, 0.1])], "run_id long, id string, height int, width int, probs array<float>")
    table = jobs.score_table(spark, str(tmp_path / "scores"))
    jobs.merge_map_batch(odd, samples, table)
    assert [r.score_standard for r in jobs.image_table(table.read()).collect()] == [1.0]
