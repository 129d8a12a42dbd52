"""Ingest: from the raw file listing, annotation list and depth table to validated sample tables.

The labelled set is every trimmed ``annotations.id``.  A labelled id becomes a sample when its
train image and mask both decode, the mask holds only 0 and the format maximum, and both are
101x101.  Test ids are depth ids with no annotation row at all.

Plan shape: files are decoded where they are read (path predicates prune the listing first, so
only images and masks of the wanted split are inflated) and raw bytes never cross the network.
Decoding hides the ``id`` partitioning from the planner, so a shuffle of decoded rasters by ``id``
is unavoidable for the image/mask join; every other restriction (labelled ids, depth, and later
the probability maps) is a join on ``id`` that reuses that one exchange.  Filtering files by id
*before* decoding would add a second, full shuffle of the raw bytes just to skip the few files
outside the id list.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maskframe.functions import raster
from maskframe.sources import files as fl
from maskframe.sources.tables import depth_by_id, labelled_ids

SIZE = 101


def decoded_images(image_files: DataFrame, split: str | None = None) -> DataFrame:
    """Decoded image files (not masks): ``id, split, path, ok, height, width, maxval, grey``."""
    f = fl.png_files(image_files, split=split, kind="image").select("path", "id", "split", "content")
    return fl.decoded(f)


def decoded_masks(image_files: DataFrame) -> DataFrame:
    """Decoded train mask files with a ``binary`` flag: ``id, path, ok, height, width, maxval, grey, binary``."""
    f = fl.png_files(image_files, split="train", kind="mask").select("path", "id", "content")
    d = fl.decoded(f)
    return d.withColumn("binary", F.col("ok") & raster.is_binary("grey", "maxval"))


def training_samples(image_files: DataFrame, annotations: DataFrame, depths: DataFrame,
                     size: int | None = SIZE) -> DataFrame:
    """The sample table: ``id, z, height, width, image array<double>, mask array<int>``.

    One row per labelled id whose train image and mask decode, share a size, and (unless
    ``size`` is None) are ``size`` x ``size``; the mask must be binary.  ``z`` is null when the
    depth is missing.
    """
    ids = labelled_ids(annotations)
    images = decoded_images(image_files, split="train").where("ok")
    masks = decoded_masks(image_files).where("binary")
    img = images.select(
        "id",
        F.col("height"),
        F.col("width"),
        raster.scale("grey", "maxval").alias("image"),
    )
    msk = masks.select(
        "id",
        F.col("height").alias("_mh"),
        F.col("width").alias("_mw"),
        raster.to_mask("grey", "maxval").alias("mask"),
    )
    both = img.join(msk, "id").join(ids, "id", "left_semi")
    both = both.where((F.col("height") == F.col("_mh")) & (F.col("width") == F.col("_mw")))
    if size is not None:
        both = both.where((F.col("height") == size) & (F.col("width") == size))
    both = both.join(depth_by_id(depths), "id", "left")
    return both.select("id", "z", "height", "width", "image", "mask")


def test_ids(annotations: DataFrame, depths: DataFrame) -> DataFrame:
    """Distinct trimmed depth ids with no annotation row, and their depth."""
    return depth_by_id(depths).join(labelled_ids(annotations), "id", "left_anti")


def test_samples(image_files: DataFrame, annotations: DataFrame, depths: DataFrame,
                 size: int | None = SIZE) -> DataFrame:
    """The test table: ``id, z, height, width, image`` for test ids whose image decodes at size."""
    ids = test_ids(annotations, depths)
    images = decoded_images(image_files, split="test").where("ok")
    if size is not None:
        images = images.where((F.col("height") == size) & (F.col("width") == size))
    out = images.select("id", "height", "width", raster.scale("grey", "maxval").alias("image"))
    return out.join(ids, "id").select("id", "z", "height", "width", "image")


def normalized_images(image_files: DataFrame) -> DataFrame:
    """Every decodable train or test image file, any size, scaled to 0..1."""
    d = decoded_images(image_files).where("ok")
    return d.select("id", "split", "height", "width", raster.scale("grey", "maxval").alias("pixels"))


def equalized_images(image_files: DataFrame) -> DataFrame:
    """Every decodable train or test image with each pixel replaced by the share of the image's pixels that are
    no brighter: ``id, split, height, width, pixels``."""
    def equalize(grey: pd.Series) -> pd.Series:
        out = []
        for g in grey:
            _, level, count = np.unique(g, return_inverse=True, return_counts=True)
            out.append((np.cumsum(count) / len(g))[level])
        return pd.Series(out, dtype=object)

    d = decoded_images(image_files).where("ok")
    return d.select("id", "split", "height", "width", F.pandas_udf(equalize, "array<double>")("grey").alias("pixels"))


def image_mask_pairing(image_files: DataFrame, annotations: DataFrame) -> DataFrame:
    """Per labelled id: whether its image and mask exist and decode, and their sizes."""
    ids = labelled_ids(annotations)
    images = decoded_images(image_files, split="train").where("ok").select(
        "id", F.col("height").alias("image_height"), F.col("width").alias("image_width"))
    masks = decoded_masks(image_files).where("binary").select(
        "id", F.col("height").alias("mask_height"), F.col("width").alias("mask_width"))
    # A name can only repeat under nested folders; keep one decoded file per id and role.
    images = images.groupBy("id").agg(F.min("image_height").alias("image_height"),
                                      F.min("image_width").alias("image_width"))
    masks = masks.groupBy("id").agg(F.min("mask_height").alias("mask_height"),
                                    F.min("mask_width").alias("mask_width"))
    out = ids.join(images, "id", "left").join(masks, "id", "left")
    image_ok = F.col("image_height").isNotNull()
    mask_ok = F.col("mask_height").isNotNull()
    paired = (image_ok & mask_ok & (F.col("image_height") == F.col("mask_height"))
              & (F.col("image_width") == F.col("mask_width")))
    return out.select(
        "id",
        image_ok.alias("image_ok"),
        mask_ok.alias("mask_ok"),
        F.coalesce(paired, F.lit(False)).alias("paired"),
        F.col("image_height").cast("int"),
        F.col("image_width").cast("int"),
        F.col("mask_height").cast("int"),
        F.col("mask_width").cast("int"),
    )
