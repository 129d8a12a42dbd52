"""A data set folder opened for one job: lazy tables and the derived sample tables.

Derived DataFrames are built once per ``Lake`` and reused as plan fragments; nothing is cached in
memory unless a job asks for it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from maskframe.operators import predictions, profile
from maskframe.sources import ingest
from maskframe.sources.tables import read_table


class Lake:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def image_files(self) -> DataFrame:
        return self.table("image_files")

    @property
    def annotations(self) -> DataFrame:
        return self.table("annotations")

    @property
    def depths(self) -> DataFrame:
        return self.table("depths")

    @cached_property
    def samples(self) -> DataFrame:
        """Validated labelled samples: ``id, z, height, width, image, mask``."""
        return ingest.training_samples(self.image_files, self.annotations, self.depths)

    @cached_property
    def profiled(self) -> DataFrame:
        """Samples with ``area, coverage, coverage_class, presence``."""
        return profile.with_profile(self.samples)

    @cached_property
    def test_samples(self) -> DataFrame:
        return ingest.test_samples(self.image_files, self.annotations, self.depths)

    def aligned_pairs(self, run: int | None = None) -> DataFrame:
        return predictions.aligned_pairs(self.table("prob_maps"), self.samples, run)
