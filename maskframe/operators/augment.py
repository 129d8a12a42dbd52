"""Augmentation: mirrored copies of samples, generated in one scan.

``explode(array('orig', 'flip'))`` doubles each row in place, so the copy never costs a second scan
or a union of two plans; image and mask are always flipped together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maskframe.functions import raster

VARIANTS = ("orig", "flip")


def mirrored(df: DataFrame, rasters: list[str], width: str = "width") -> DataFrame:
    """Adds ``variant`` and replaces each column of ``rasters`` by its mirror on ``flip`` rows."""
    d = df.withColumn("variant", F.explode(F.array(*[F.lit(v) for v in VARIANTS])))
    flipped = {c: F.when(F.col("variant") == "flip", raster.flip_horizontal(c, width)).otherwise(F.col(c))
               for c in rasters}
    return d.withColumns(flipped)


def augment_pairs(samples: DataFrame) -> DataFrame:
    return mirrored(samples, ["image", "mask"]).select("id", "variant", "image", "mask")


def augment_labelled(profiled: DataFrame) -> DataFrame:
    d = mirrored(profiled.select("id", "width", "image", F.col("presence").alias("label")), ["image"])
    return d.select("id", "variant", F.col("label").cast("int"), "image")
