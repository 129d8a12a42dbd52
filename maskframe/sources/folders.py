"""Data folders as people deliver them: PNG files beside ``train.csv``, ``depths.csv`` and ``selected.csv``.

Any number of deliveries form one data set.  PNG files are decoded once, into a written table that both
the samples and the quarantine are made from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from maskframe.functions import raster
from maskframe.sources import files as fl
from maskframe.sources.tables import depth_by_id, labelled_ids

SIZE = 101
LISTS = ("train.csv", "depths.csv", "selected.csv")


def folder_files(spark: SparkSession, folder: str) -> DataFrame:
    """The files below ``folder``: ``path, modification_time, length, content``."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    return files.withColumnRenamed("modificationTime", "modification_time")


def csv_cells(files: DataFrame, name: str) -> DataFrame:
    """``cells``, the trimmed fields of every line below the header of all lists called ``name``.

    Lists have no quotes; lines end in LF or CRLF.  Ids stay text, whatever they look like.
    """
    lists = files.where(fl.file_name(F.col("path")) == name)
    lines = lists.select(F.posexplode(F.split(F.decode("content", "UTF-8"), "\r?\n")).alias("at", "line"))
    lines = lines.where((F.col("at") > 0) & (F.trim("line") != ""))
    return lines.select(F.transform(F.split("line", ","), lambda x: F.trim(x)).alias("cells"))


def lists_of(files: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``labelled (id), depths (id, z), selected (id)``, each id once; ``z`` is null where it is empty."""
    cell = F.col("cells")
    labelled = labelled_ids(csv_cells(files, "train.csv").select(cell[0].alias("id")).where("id != ''"))
    z = F.when(F.get(cell, 1) != "", F.get(cell, 1)).cast("int")
    depths = depth_by_id(csv_cells(files, "depths.csv").select(cell[0].alias("id"), z.alias("z")).where("id != ''"))
    selected = csv_cells(files, "selected.csv").select(F.explode("cells").alias("id")).where("id != ''").distinct()
    return labelled, depths, selected


def decoded_files(files: DataFrame) -> DataFrame:
    """Every PNG file decoded: ``path, modification_time, id, split, kind, ok, height, width, maxval, grey, binary``."""
    pngs = fl.file_roles(files.select("path", "modification_time", "content")).where(F.col("id").isNotNull())
    decoded = fl.decoded(pngs.select("path", "modification_time", "id", "split", "kind", "content"))
    return decoded.withColumn("binary", F.coalesce(F.col("ok") & raster.is_binary("grey", "maxval"), F.lit(False)))


def samples(decoded: DataFrame, labelled: DataFrame, depths: DataFrame, selected: DataFrame, size: int = SIZE) -> DataFrame:
    """``id, split, selected, z, height, width, image, mask``: labelled ids with a usable image and mask
    (``train``) and other ids of the depth list with a usable test image (``test``, no mask).

    Usable files are ``size`` x ``size``, and masks hold only 0 and the format maximum.  Of several usable
    files for one id and role the one modified last counts (ties: greatest path).
    """
    usable = decoded.where(F.col("ok") & F.col("kind").isNotNull() & (F.col("height") == size) & (F.col("width") == size)
                           & ((F.col("kind") == "image") | F.col("binary")))

    def latest(split: str, kind: str) -> Column:
        order = F.when((F.col("split") == split) & (F.col("kind") == kind), F.struct("modification_time", "path"))
        return F.max_by(F.struct("grey", "maxval"), order)

    # One shuffle of the rasters brings an id's image and mask together.
    by_id = usable.groupBy("id").agg(latest("train", "image").alias("_image"), latest("train", "mask").alias("_mask"), latest("test", "image").alias("_test"))
    rows = by_id.join(labelled.withColumn("_train", F.lit(True)), "id", "left").join(depths.withColumn("_known", F.lit(True)), "id", "left")
    rows = rows.join(selected.withColumn("_selected", F.lit(True)), "id", "left")
    train = F.coalesce("_train", F.lit(False))
    rows = rows.where((train & F.col("_image").isNotNull() & F.col("_mask").isNotNull()) | (~train & F.col("_known") & F.col("_test").isNotNull()))
    rows = rows.withColumns({"_picture": F.when(train, F.col("_image")).otherwise(F.col("_test")), "_mask": F.when(train, F.col("_mask"))})
    return rows.select(
        "id", F.when(train, "train").otherwise("test").alias("split"), F.coalesce("_selected", F.lit(False)).alias("selected"), "z",
        F.lit(size).alias("height"), F.lit(size).alias("width"), raster.scale("_picture.grey", "_picture.maxval").alias("image"),
        raster.to_mask("_mask.grey", "_mask.maxval").alias("mask"))
