"""Readers for the data set's tables.

A data set folder holds one Parquet table per name: the file listing with bytes
(``image_files``), depth metadata (``depths``), run-length annotations (``annotations``), a subset
list (``selection``) and the outputs and logs of model runs (``runs``, ``run_history``,
``prob_maps``, ``image_scores``).  Readers only name the table; Catalyst prunes columns and pushes
filters into the Parquet scan from whatever the caller selects afterwards.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES = (
    "image_files",
    "depths",
    "annotations",
    "selection",
    "runs",
    "run_history",
    "prob_maps",
    "image_scores",
)


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the data set at ``root`` as a DataFrame."""
    return spark.read.parquet(table_path(root, name))


def labelled_ids(annotations: DataFrame) -> DataFrame:
    """Distinct labelled ids: every annotation row's id with white space trimmed."""
    return annotations.select(F.trim("id").alias("id")).distinct()


def depth_by_id(depths: DataFrame) -> DataFrame:
    """One row per trimmed depth id; identical repeated rows count once.

    Copies of an id are identical by contract; ``max`` keeps the one value (or null) without a
    second pass and stays deterministic if that ever breaks.
    """
    return depths.groupBy(F.trim("id").alias("id")).agg(F.max("z").alias("z"))
