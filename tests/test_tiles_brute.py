"""Tile content jobs checked against a direct pass over the decoded files in pandas."""

import os
import re

import pandas as pd
import pytest

from maskframe.plans import sampling
from maskframe.sources.png import decode_png

ROLE = re.compile(r"/(train|test)/images/([^/]*)\.png$")


@pytest.fixture(scope="module", params=["sf0.1", "odd"])
def case(request, spark, data_dir):
    root = os.path.join(data_dir, request.param)
    files = pd.read_parquet(os.path.join(root, "image_files.parquet"), columns=["path", "content"])
    images = {}
    for path, content in zip(files["path"], files["content"]):
        m = ROLE.search(path)
        if not m:
            continue
        try:
            h, w, maxval, px = decode_png(content)
        except Exception:  # not a complete PNG: not an image
            continue
        images[(m.group(1), m.group(2))] = (h, w, tuple(float(v) / maxval for v in px))
    return spark, root, images


def test_duplicates_and_blanks(case):
    spark, root, images = case
    groups = {}
    for key, content in images.items():
        groups.setdefault(content, []).append(key)
    want_dup = {}
    for members in groups.values():
        if len(members) > 1:
            first = min(members)
            for key in members:
                want_dup[key] = (f"{first[0]}/{first[1]}", len(members))
    got_dup = {(r["split"], r["id"]): (r["group"], r["members"]) for r in sampling.duplicate_tiles(spark, root).collect()}
    assert got_dup == want_dup

    want_blank = {key: px[0] for key, (_, _, px) in images.items() if px and min(px) == max(px)}
    got_blank = {(r["split"], r["id"]): r["value"] for r in sampling.blank_tiles(spark, root).collect()}
    assert got_blank.keys() == want_blank.keys()
    for key, value in want_blank.items():
        assert got_blank[key] == pytest.approx(value)


def test_approximate_distinct_is_within_five_percent(case):
    spark, root, images = case
    got = {r["split"]: r for r in sampling.approx_distinct_tiles(spark, root).collect()}
    for split in ("train", "test", "all"):
        keys = [k for k in images if split == "all" or k[0] == split]
        exact = len({images[k] for k in keys})
        assert got[split]["images"] == len(keys)
        assert abs(got[split]["distinct"] - exact) <= 0.05 * exact
