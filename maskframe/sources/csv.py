"""CSV inputs as the competition ships them: the labelled list, the depth table and a subset list.

Ids are always read as strings with an explicit schema: schema inference would turn ids such as
``0012345678`` or ``12345678e1`` into numbers.  An empty field reads back as ''.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_labelled(spark: SparkSession, path: str) -> DataFrame:
    """The labelled list (``id`` plus annotation columns), header required: ``id, rle_mask``."""
    df = spark.read.option("header", True).schema("id string, rle_mask string").csv(path)
    return df.fillna({"rle_mask": ""})


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """Only the first column of a headed CSV, as ``id``."""
    first = spark.read.option("header", True).option("inferSchema", False).csv(path).columns[0]
    return spark.read.option("header", True).option("inferSchema", False).csv(path).select(
        F.col(f"`{first}`").cast("string").alias("id"))


def read_depths(spark: SparkSession, path: str) -> DataFrame:
    """The depth table ``id, z``."""
    return spark.read.option("header", True).schema("id string, z int").csv(path)


def read_selection(spark: SparkSession, path: str) -> DataFrame:
    """A subset list with any number of columns; every cell is read as a string."""
    return spark.read.option("header", True).option("inferSchema", False).csv(path)
