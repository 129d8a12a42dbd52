"""Validation report of a raw data set: problems in files, the labelled list and the depth table.

Every check is a column predicate or an anti-join on ``id``; each file is decoded at most once and
only files named ``*.png`` are decoded at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maskframe.sources import files as fl
from maskframe.sources.tables import labelled_ids

SIZE = 101


def file_issues(image_files: DataFrame, annotations: DataFrame, depths: DataFrame, size: int = SIZE) -> DataFrame:
    """``subject, issue`` rows; see the library README for the issue vocabulary."""
    roles = fl.file_roles(image_files.select("path", "content"))
    pngs = roles.where(F.col("name").endswith(".png")).select("path", "id", "split", "kind", "content")
    return issues(roles, fl.decoded_status(pngs), annotations, depths, size)


def issues(roles: DataFrame, decoded: DataFrame, annotations: DataFrame, depths: DataFrame, size: int = SIZE) -> DataFrame:
    """The same report from a listing with roles and its decoded PNG files (``path, id, split, kind, ok,
    height, width, binary``)."""
    has_role = F.col("kind").isNotNull() & F.col("id").isNotNull()
    not_image = roles.where(~has_role).select(F.col("path").alias("subject"), F.lit("not_image").alias("issue"))
    dec = decoded.withColumnRenamed("binary", "_binary")
    role = F.col("kind").isNotNull()
    checks = F.array(
        F.when(~F.col("ok"), F.lit("undecodable")),
        F.when(role & F.col("ok") & ((F.col("height") != size) | (F.col("width") != size)), F.lit("bad_size")),
        F.when((F.col("kind") == "mask") & F.col("ok") & ~F.col("_binary"), F.lit("not_binary")),
    )
    file_checks = dec.select(F.col("path").alias("subject"), F.explode(F.array_compact(checks)).alias("issue"))

    ids = labelled_ids(annotations)
    train_files = roles.where(has_role & (F.col("split") == "train")).select("path", "id")
    unlisted = train_files.join(ids, "id", "left_anti").select(F.col("path").alias("subject"),
                                                               F.lit("unlisted").alias("issue"))
    train_images = roles.where(has_role & (F.col("split") == "train") & (F.col("kind") == "image")).select("id")
    train_masks = roles.where(has_role & (F.col("kind") == "mask")).select("id")
    test_images = roles.where(has_role & (F.col("split") == "test")).select("path", "id")
    missing_image = ids.join(train_images, "id", "left_anti").select(
        F.col("id").alias("subject"), F.lit("missing_image").alias("issue"))
    missing_mask = ids.join(train_masks, "id", "left_anti").select(
        F.col("id").alias("subject"), F.lit("missing_mask").alias("issue"))
    depth_ids = depths.select(F.trim("id").alias("id")).distinct()
    test_ids = depth_ids.join(ids, "id", "left_anti")
    missing_test = test_ids.join(test_images.select("id"), "id", "left_anti").select(
        F.col("id").alias("subject"), F.lit("missing_image").alias("issue"))
    no_depth = test_images.join(depth_ids, "id", "left_anti").select(
        F.col("path").alias("subject"), F.lit("no_depth").alias("issue"))
    parts = [not_image, file_checks, unlisted, missing_image, missing_mask, missing_test, no_depth]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()
