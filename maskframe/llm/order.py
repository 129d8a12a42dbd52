"""Exact ranks and running sums over groups of any size.

A group's rows are dealt into buckets that follow the wanted order.  Totals per bucket are
aggregated map-side, so a window over whole groups sees one row per bucket, and the window over rows
sees one bucket at a time: a group that holds a third of all rows is spread over all its buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 1024


def hash_bucket(key: Column, buckets: int = BUCKETS) -> Column:
    """Buckets that follow the order of a 64-bit hash."""
    return F.floor((F.shiftright(key, 32) + F.lit(2**31)) * F.lit(buckets) / F.lit(2**32))


def running(df: DataFrame, group: list[str], bucket: Column, order: list[Column], value: Column | None = None,
            before: str = "before", total: str = "total") -> DataFrame:
    """Adds ``before``, the sum of ``value`` (default: the count) over a group's earlier rows, and
    ``total``, over all of the group.  ``bucket`` must not decrease along ``order``; ``group`` columns
    must not be null.  Ties in ``order`` are numbered in any order."""
    df = df.withColumns({"_bucket": bucket.cast("long"), "_value": value if value is not None else F.lit(1).cast("long")})
    sums = df.groupBy(*group, "_bucket").agg(F.sum("_value").alias("_sum"))
    whole = Window.partitionBy(*(group or [F.lit(0)]))
    sums = sums.select(*group, "_bucket", F.sum("_sum").over(whole).alias(total),
                       (F.sum("_sum").over(whole.orderBy("_bucket")) - F.col("_sum")).alias("_offset"))
    rows = Window.partitionBy(*group, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    df = df.withColumn("_local", F.sum("_value").over(rows) - F.col("_value"))
    df = df.join(sums, [*group, "_bucket"])
    return df.withColumn(before, F.col("_offset") + F.col("_local")).drop("_bucket", "_value", "_local", "_offset")
