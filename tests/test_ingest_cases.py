"""Ingest and validation on a small folder built by the test, one file per kind of problem."""

import datetime as dt

import numpy as np
import pytest

from maskframe.operators import quality
from maskframe.sources import ingest
from tests.pngutil import png_bytes

ROOT = "file:/data/salt"


def made_up_folder(spark):
    """Made-up files: every name, size and defect below is invented for the test."""
    rng = np.random.default_rng(5)
    img = rng.integers(0, 256, size=(101, 101))
    mask = (rng.random((101, 101)) > 0.7).astype(int) * 255
    grey_mask = mask.copy()
    grey_mask[0, 0] = 128
    files = {
        "train/images/a.png": png_bytes(img, filter_kind=4),
        "train/masks/a.png": png_bytes(mask),
        "train/images/b.png": png_bytes(img[:, :100]),
        "train/masks/b.png": png_bytes(grey_mask),
        "train/images/c.png": png_bytes(img)[:200],
        "train/images/.DS_Store": b"\x00\x01",
        "train/masks/d.png": png_bytes(mask),
        "test/images/t1.png": png_bytes(img),
        "train/images/f.png": png_bytes(np.stack([img] * 3, axis=-1), colour=2),
        "train/masks/f.png": png_bytes((mask // 255) * 65535, depth=16),
    }
    t0 = dt.datetime(2018, 7, 1)
    rows = [(f"{ROOT}/{k}", t0, len(v), bytearray(v)) for k, v in files.items()]
    image_files = spark.createDataFrame(rows, "path string, modification_time timestamp, length long, "
                                              "content binary")
    annotations = spark.createDataFrame([("a", ""), ("b", ""), ("c ", None), ("e", ""), ("f", "")],
                                        "id string, rle_mask string")
    depths = spark.createDataFrame([("a", 10), ("f", None), ("t2", 30), ("t2", 30)], "id string, z int")
    return image_files, annotations, depths, img, mask


@pytest.fixture(scope="module")
def folder(spark):
    return made_up_folder(spark)


def test_file_issues(folder):
    image_files, annotations, depths, _, _ = folder
    got = {(r.subject.replace(ROOT + "/", ""), r.issue)
           for r in quality.file_issues(image_files, annotations, depths).collect()}
    assert got == {
        ("train/images/b.png", "bad_size"),
        ("train/masks/b.png", "not_binary"),
        ("train/images/c.png", "undecodable"),
        ("c", "missing_mask"),
        ("train/images/.DS_Store", "not_image"),
        ("train/masks/d.png", "unlisted"),
        ("test/images/t1.png", "no_depth"),
        ("t2", "missing_image"),
        ("e", "missing_image"),
        ("e", "missing_mask"),
    }


def test_training_samples_keep_only_valid_pairs(folder):
    image_files, annotations, depths, img, mask = folder
    s = {r.id: r for r in ingest.training_samples(image_files, annotations, depths).collect()}
    assert set(s) == {"a", "f"}
    assert s["a"].z == 10 and s["f"].z is None
    assert np.allclose(s["a"].image, img.reshape(-1) / 255)
    assert list(s["a"].mask) == list(s["f"].mask) == list((mask.reshape(-1) > 0).astype(int))
    pairing = {r.id: r for r in ingest.image_mask_pairing(image_files, annotations).collect()}
    assert pairing["b"].image_ok and not pairing["b"].mask_ok and not pairing["b"].paired
    assert not pairing["c"].image_ok and pairing["c"].image_height is None
