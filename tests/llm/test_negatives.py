"""Hard negatives against a comparison of every anchor with every row."""
import math
import random

import numpy as np
from pyspark.sql import functions as F

from maskframe.llm import negatives


def brute(rows, every):
    rows = {i: (label, np.floor(256 * np.array(v, np.float32).astype(float))) for i, v, label in rows
            if None not in (i, v, label) and v and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for a, (label, q) in rows.items():
        if a % every:
            continue
        scores = sorted((-int(q @ v), i) for i, (_, v) in rows.items() if i != a and len(v) == len(q))
        for s, p in [x for x in scores if rows[x[1]][0] == label][:5]:
            window = [(t, i) for t, i in scores if rows[i][0] != label and 30 * -s <= 100 * -t <= 90 * -s][:10]
            out |= {(a, p, r, i, -s, -t) for r, (t, i) in enumerate(window, 1)}
    return out


def test_equals_all_pairs(spark):
    for seed, centres in ((1, 4), (2, 40)):
        rng = np.random.default_rng(seed)
        middle = rng.normal(size=(centres, 20)) * np.linspace(2, 0.1, 20)
        rows = [(int(i), (middle[rng.integers(centres)] + rng.normal(size=20) * 0.4).astype(np.float32).tolist(), int(rng.integers(5))) for i in range(900)]
        rows += [(1000 + i, rows[7][1], i % 5) for i in range(60)]  # made for the test: one vector under many ids
        rows += [(5000, None, 1), (5010, rows[0][1], None), (5020, [float("nan")] * 20, 1), (5030, [None] + [1.0] * 19, 1), (5040, [0.0] * 20, 1),
                 (5050, [1.0, 2.0], 1), (5051, [1.0, 2.5], 1), (5052, [0.5, 1.0], 2), (None, rows[0][1], 1), (-10, rows[3][1], 2), (5060, [], 1), (6000, rows[1][1], 77)]
        random.Random(seed).shuffle(rows)
        df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, score string").repartition(3)
        found = negatives.hard_negatives(df, F.col("vec_id") % 10 == 0)
        got = [tuple(r) for r in found.collect()]
        assert len(got) == len(set(got)) and set(got) == brute(rows, 10) and got


def test_empty_and_repeated_rows(spark):
    schema = "vec_id long, embedding array<float>, label int"
    assert negatives.hard_negatives(spark.createDataFrame([], schema), F.col("vec_id") == 0).count() == 0
    rows = [(0, [1.0, 0.0], 1), (0, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [0.5, 0.5], 2), (2, [0.5, 0.5], 2)]
    got = negatives.hard_negatives(spark.createDataFrame(rows, schema), F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 2, 65536, 32768)]
