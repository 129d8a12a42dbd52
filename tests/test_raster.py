import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from maskframe.functions import raster
from maskframe.functions.resize import resize, resize_array


def grid(text):
    return [[float(v) for v in row.split()] for row in text.split("/")]


def flat(text):
    g = grid(text)
    return len(g), len(g[0]), [v for row in g for v in row]


def test_coverage_class_boundaries(spark):
    areas = [0, 1, 1020, 1021, 5100, 5101, 9180, 9181, 10201]
    expected = [0, 1, 1, 2, 5, 6, 9, 10, 10]
    df = spark.createDataFrame([(a,) for a in areas], "area int")
    got = [r[0] for r in df.select(raster.coverage_class(F.col("area"), F.lit(10201))).collect()]
    assert got == expected


RLE_CASES = [
    ("0 0 0/0 0 0/0 0 0", "", ""),
    ("1 1 1/1 1 1/1 1 1", "1 9", "1 9"),
    ("1 1 1/0 0 0/0 0 0", "1 1 4 1 7 1", "1 3"),
    ("0 1 0/0 0 0/1 0 1", "3 2 9 1", "2 1 7 1 9 1"),
    ("1 1 0/0 1 1", "1 1 3 2 6 1", "1 2 5 2"),
]


@pytest.mark.parametrize("mask,col_major,row_major", RLE_CASES)
def test_run_length_encoding(spark, mask, col_major, row_major):
    h, w, values = flat(mask)
    df = spark.createDataFrame([(h, w, [int(v) for v in values])], "height int, width int, mask array<int>")
    for order, expected in (("F", col_major), ("C", row_major)):
        r = raster.with_runs(df, "mask", "height", "width", "runs", order)
        assert r.select(raster.runs_text("runs")).first()[0] == expected


@pytest.mark.parametrize("mask,col_major,_", RLE_CASES)
def test_run_length_decoding_inverts_encoding(spark, mask, col_major, _):
    h, w, values = flat(mask)
    df = spark.createDataFrame([(h, w, col_major + "  ")], "height int, width int, rle string")
    out = raster.with_decoded_runs(df, "rle", F.col("height"), F.col("width")).first()
    assert out.rle_ok and list(out.rle_decoded) == [int(v) for v in values]
    assert out.rle_area == sum(int(v) for v in values)


@pytest.mark.parametrize("text", ["1 2 3", "0 4", "a b", "9 2", "-1 2", "1 10"])
def test_bad_run_length_text(spark, text):
    df = spark.createDataFrame([(3, 3, text)], "height int, width int, rle string")
    out = raster.with_decoded_runs(df, "rle", F.col("height"), F.col("width")).first()
    assert not out.rle_ok and out.rle_decoded is None


def test_overlapping_runs_are_allowed(spark):
    df = spark.createDataFrame([(2, 2, "1 2 2 2")], "height int, width int, rle string")
    out = raster.with_decoded_runs(df, "rle", F.col("height"), F.col("width")).first()
    assert out.rle_ok and out.rle_area == 3 and list(out.rle_decoded) == [1, 1, 1, 0]


def test_flip_and_pad(spark):
    df = spark.createDataFrame([(2, 3, [1.0, 2.0, 3.0, 4.0, 5.0, 6.0])], "height int, width int, v array<double>")
    assert df.select(raster.flip_horizontal("v", "width")).first()[0] == [3.0, 2.0, 1.0, 6.0, 5.0, 4.0]
    small = spark.createDataFrame([(2, 2, [1.0, 2.0, 3.0, 4.0])], "height int, width int, v array<double>")
    assert small.select(raster.pad("v", "height", "width", F.lit(3))).first()[0] == [1, 2, 0, 3, 4, 0, 0, 0, 0]


RESIZE_CASES = [
    ("0 1/0 0", 4, "0 .1875 .5625 .5625/0 .1875 .5625 .5625/0 .0625 .1875 .1875/0 0 0 0"),
    ("0 1 2 3/4 5 6 7/8 9 10 11/12 13 14 15", 2, "2.5 4.5/10.5 12.5"),
]


@pytest.mark.parametrize("src,size,expected", RESIZE_CASES)
def test_resize_fixed_cases(spark, src, size, expected):
    h, w, values = flat(src)
    _, _, want = flat(expected)
    df = spark.createDataFrame([(h, w, values)], "height int, width int, v array<double>")
    out = F.lit(size)
    got_udf = df.select(resize("v", "height", "width", out, out)).first()[0]
    got_expr = df.select(raster.resize_expr("v", "height", "width", out, out)).first()[0]
    assert np.allclose(got_udf, want) and np.allclose(got_expr, want)


def test_resize_forms_agree_with_nan(spark):
    rng = np.random.default_rng(3)
    img = rng.random(7 * 5)
    img[8] = np.nan
    df = spark.createDataFrame([(7, 5, img.tolist())], "height int, width int, v array<double>")
    a = np.array(df.select(resize("v", "height", "width", F.lit(11), F.lit(9))).first()[0], dtype=float)
    b = np.array(df.select(raster.resize_expr("v", "height", "width", F.lit(11), F.lit(9))).first()[0], dtype=float)
    assert np.array_equal(np.isnan(a), np.isnan(b)) and np.isnan(a).any()
    assert np.allclose(a[~np.isnan(a)], b[~np.isnan(b)])
    assert np.allclose(resize_array(np.arange(4.0), 2, 2, 2, 2), np.arange(4.0))


def test_binarize_is_strict_and_nan_is_zero(spark):
    df = spark.createDataFrame([([0.5, 0.51, float("nan"), 1.0],)], "p array<double>")
    assert df.select(raster.binarize("p", F.lit(0.5))).first()[0] == [0, 1, 0, 1]


@settings(max_examples=15, deadline=None)
@given(h=st.integers(1, 6), w=st.integers(1, 6), seed=st.integers(0, 1000))
def test_runs_rebuild_mask_and_flip_is_involution(spark, h, w, seed):
    mask = np.random.default_rng(seed).integers(0, 2, size=h * w).tolist()
    df = spark.createDataFrame([(h, w, mask)], "height int, width int, mask array<int>")
    r = raster.with_runs(df, "mask", "height", "width", "runs", "F")
    r = r.withColumn("txt", raster.runs_text("runs"))
    r = raster.with_decoded_runs(r, "txt", F.col("height"), F.col("width"))
    twice = raster.flip_horizontal(raster.flip_horizontal("mask", "width"), "width")
    row = r.select("rle_decoded", "runs", twice.alias("ff")).first()
    assert list(row.rle_decoded) == mask
    assert sum(x.length for x in row.runs) == sum(mask)
    assert list(row.ff) == mask
