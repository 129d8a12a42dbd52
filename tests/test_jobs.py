"""Jobs over the shared test tables, checked against brute-force NumPy versions of the same rules."""

import os
import re

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from maskframe.plans import evaluation, profiling
from maskframe.sources import png
from maskframe.streaming import jobs as streaming

GRID = [k * (1.0 / 49) for k in range(49)] + [1.0]


def table(root, name):
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pandas()


def decode_all(root):
    out = {}
    for r in table(root, "image_files").itertuples():
        m = re.search(r"/(train|test)/(images|masks)/([^/]*)\.png$", r.path)
        if not m:
            continue
        try:
            h, w, mx, px = png.decode_png(r.content)
        except Exception:
            continue
        out[(m.group(1), m.group(2), m.group(3))] = (h, w, mx, px)
    return out


def brute_samples(root):
    files = decode_all(root)
    ann = table(root, "annotations")
    depth = table(root, "depths")
    depth["id"] = depth["id"].str.strip()
    z = depth.groupby("id")["z"].max()
    samples = {}
    for i in sorted(set(ann["id"].str.strip())):
        img = files.get(("train", "images", i))
        msk = files.get(("train", "masks", i))
        if not img or not msk or img[:2] != (101, 101) or msk[:2] != (101, 101):
            continue
        if not np.isin(msk[3], [0, msk[2]]).all():
            continue
        zz = z.get(i)
        samples[i] = {"z": None if zz is None or pd.isna(zz) else int(zz), "mask": (msk[3] == msk[2]).astype(int),
                      "image": img[3] / img[2]}
    return samples


@pytest.fixture(scope="module")
def sf01(data_dir):
    return os.path.join(data_dir, "sf0.1")


@pytest.fixture(scope="module")
def truth01(sf01):
    return brute_samples(sf01)


def brute_pairs(root, samples):
    maps = table(root, "prob_maps")
    pairs = {}
    for (run, i), g in maps.groupby(["run_id", "id"]):
        distinct = {(int(r.height), int(r.width), np.asarray(r.probs, dtype=np.float32).tobytes()) for r in g.itertuples()}
        if len(distinct) != 1 or i not in samples:
            continue
        h, w, raw = distinct.pop()
        prob = np.frombuffer(raw, dtype=np.float32).astype(float)
        if (h, w) != (101, 101):
            from maskframe.functions.resize import resize_array
            prob = resize_array(prob, h, w, 101, 101)
        pairs[(int(run), i)] = (samples[i]["mask"], prob)
    return pairs


def image_matches(truth, pred, mode):
    t, p = int(truth.sum()), int(pred.sum())
    i = int((truth.astype(bool) & pred).sum())
    n, u = truth.size, t + p - i
    if t == 0 and p == 0:
        i, u = n, n
    elif mode == "compat" and (t == 0 or p == 0):
        i, u = (p if t == 0 else t), n
    elif t == 0 or p == 0:
        i = 0
    return sum(1 for j in range(10, 20) if 20 * i > j * u)


def test_threshold_sweep_against_brute_force(spark, sf01, truth01):
    pairs = brute_pairs(sf01, truth01)
    got = {(r.run_id, r.mode, r.k): r.score for r in evaluation.threshold_sweep(spark, sf01).collect()}
    by_run = {}
    for (run, _), tp in pairs.items():
        by_run.setdefault(run, []).append(tp)
    assert {k[0] for k in got} == set(by_run)
    for run, items in by_run.items():
        for mode in ("compat", "standard"):
            for k in (0, 9, 24, 25, 39, 49):
                want = np.mean([image_matches(t, np.nan_to_num(p, nan=-1.0) > GRID[k], mode) / 10 for t, p in items])
                assert got[(run, mode, k)] == pytest.approx(want), (run, mode, k)
    means = {r.run_id: r for r in evaluation.mean_score(spark, sf01).collect()}
    for run, items in by_run.items():
        want = np.mean([image_matches(t, np.nan_to_num(p, nan=-1.0) > 0.5, "compat") / 10 for t, p in items])
        assert means[run].score_compat == pytest.approx(want) and means[run].images == len(items)


def test_depth_histograms_match_numpy(spark, sf01):
    ann = set(table(sf01, "annotations")["id"].str.strip())
    depth = table(sf01, "depths")
    depth["id"] = depth["id"].str.strip()
    z = depth.groupby("id")["z"].max()
    got = profiling.depth_histogram(spark, sf01).collect()
    for split, ids in (("train", ann), ("test", set(z.index) - ann)):
        vals = np.array([z[i] for i in ids if i in z.index and not pd.isna(z[i])], dtype=float)
        q75, q25 = np.percentile(vals, [75, 25])
        h = 2 * (q75 - q25) / len(vals) ** (1 / 3)
        b = min(int(np.ceil((vals.max() - vals.min()) / h)) if h > 0 else int(np.sqrt(len(vals))), 50)
        counts, _ = np.histogram(vals, bins=b)
        rows = sorted((r for r in got if r.split == split), key=lambda r: r.bin)
        assert [r["count"] for r in rows] == counts.tolist(), split
        assert sum(r.density * (r.high - r.low) for r in rows) == pytest.approx(1.0)


def rows_of(df):
    """Sorted row tuples with NaN made comparable."""
    def norm(v):
        return "nan" if isinstance(v, float) and np.isnan(v) else v
    return sorted(tuple(norm(v) for v in r) for r in df.collect())


def test_restarted_streams_neither_lose_nor_repeat(spark, sf001, tmp_folder):
    first = rows_of(streaming.stream_ingest_images(spark, sf001, out=f"{tmp_folder}/img").select("path", "height"))
    again = rows_of(streaming.stream_ingest_images(spark, sf001, out=f"{tmp_folder}/img").select("path", "height"))
    assert first == again and len(first) == len({r[0] for r in first})
    h1 = rows_of(streaming.stream_run_history(spark, sf001, out=f"{tmp_folder}/hist"))
    h2 = rows_of(streaming.stream_run_history(spark, sf001, out=f"{tmp_folder}/hist"))
    assert h1 == h2
    s1 = rows_of(streaming.stream_score_maps(spark, sf001, out=f"{tmp_folder}/sc"))
    s2 = rows_of(streaming.stream_score_maps(spark, sf001, out=f"{tmp_folder}/sc"))
    assert s1 == s2 == rows_of(evaluation.mean_score(spark, sf001))


def test_sweep_by_class_adds_up_to_the_sweep(spark, sf01):
    by_class = evaluation.threshold_sweep_by_class(spark, sf01).collect()
    overall = {(r.run_id, r.k): r.score for r in evaluation.threshold_sweep(spark, sf01).collect()
               if r.mode == "compat"}
    totals = {}
    for r in by_class:
        n, s = totals.get((r.run_id, r.k), (0, 0.0))
        totals[(r.run_id, r.k)] = (n + r.images, s + r.images * r.score)
    assert set(totals) == set(overall)
    assert all(s / n == pytest.approx(overall[key]) for key, (n, s) in totals.items())
