import glob

import numpy as np
from pyspark.sql import functions as F

from maskframe.functions.udf import raster_udf
from maskframe.sources import csv, sinks


def brightness_rows(spark, n=80, seed=0):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        level = rng.random()
        img = np.clip(level + rng.normal(0, 0.1, 16), 0, 1)
        rows.append((f"t{i:03d}", "orig", 4, 4, int(level > 0.5), img.tolist()))
    return spark.createDataFrame(rows, "id string, variant string, height int, width int, label int, "
                                       "image array<double>")


def test_raster_udf_sees_two_dimensional_arrays(spark):
    df = spark.createDataFrame([(2, 3, [1.0, 2.0, 3.0, 4.0, 5.0, 6.0])], "height int, width int, v array<double>")
    t = raster_udf(lambda a: a.T)(F.col("v"), F.col("height"), F.col("width"))
    s = raster_udf(lambda a: a[:, 0].sum(), returns="scalar")(F.col("v"), F.col("height"), F.col("width"))
    row = df.select(t.alias("t"), s.alias("s")).first()
    assert row.t == [1.0, 4.0, 2.0, 5.0, 3.0, 6.0] and row.s == 5.0


def test_csv_inputs_keep_ids_and_submission_round_trips(spark, tmp_folder):
    with open(f"{tmp_folder}/train.csv", "w") as fh:
        fh.write("id,rle_mask\n0012345678,\n12345678e1,1 2\n")
    assert sorted(r.id for r in csv.read_ids(spark, f"{tmp_folder}/train.csv").collect()) == ["0012345678", "12345678e1"]
    lab = {r.id: r.rle_mask for r in csv.read_labelled(spark, f"{tmp_folder}/train.csv").collect()}
    assert lab == {"0012345678": "", "12345678e1": "1 2"}
    sub = spark.createDataFrame([("a", ""), ("b", "1 2")], "id string, rle_mask string").coalesce(1)
    path = sinks.write_submission(sub, f"{tmp_folder}/sub")
    text = open(glob.glob(f"{path}/part-*.csv")[0]).read().splitlines()
    assert text == ["id,rle_mask", "a,", "b,1 2"]
    back = {r.id: r.rle_mask for r in sinks.read_submission(spark, path).collect()}
    assert back == {"a": "", "b": "1 2"}
