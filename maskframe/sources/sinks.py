"""Sinks: Parquet tables, the submission CSV and training shards.

Each writer returns the table read back from storage, so callers continue from the written data
rather than re-running the plan that produced it (this also cuts the lineage).  When no path is
given the table goes to a fresh folder under the session's shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from maskframe.session import scratch_path


def write_table(df: DataFrame, name: str, path: str | None = None, partition_by: list[str] | None = None,
                mode: str = "errorifexists") -> DataFrame:
    target = path or scratch_path(df.sparkSession, name)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    # Read back with the writer's schema: an empty partitioned table has no data files to infer from.
    return df.sparkSession.read.schema(df.schema).parquet(target).select(*df.columns)


def write_submission(df: DataFrame, path: str | None = None) -> str:
    """Writes ``id, rle_mask`` as CSV with a header; an empty mask is an empty (not quoted) field."""
    target = path or scratch_path(df.sparkSession, "submission")
    (df.select("id", "rle_mask").write
     .option("header", True).option("emptyValue", "").option("quoteAll", False).csv(target))
    return target


def read_submission(spark, path: str) -> DataFrame:
    df = spark.read.option("header", True).schema("id string, rle_mask string").csv(path)
    return df.fillna({"rle_mask": ""})
