"""Profile jobs: per-sample salt area, coverage and class, and the distributions behind the charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maskframe.operators import profile
from maskframe.plans.lake import Lake
from maskframe.sources import ingest, sinks
from maskframe.sources.tables import depth_by_id, labelled_ids

QUANTILES = [0.1, 0.2, 0.25, 0.3, 0.4, 0.5, 0.6, 0.7, 0.75, 0.8, 0.9]


def mask_area(spark: SparkSession, root: str) -> DataFrame:
    """Salt pixels in each sample's mask."""
    return Lake(spark, root).profiled.select("id", F.col("area").cast("int"))


def presence_label(spark: SparkSession, root: str) -> DataFrame:
    """1 when a sample's mask has any salt pixel, else 0."""
    return Lake(spark, root).profiled.select("id", F.col("presence").cast("int").alias("label"))


def mask_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Salt fraction of each sample's mask at its stored size."""
    return Lake(spark, root).profiled.select("id", "coverage")


def coverage_class(spark: SparkSession, root: str) -> DataFrame:
    """Coverage and its class 0..10 (``ceil(10 * coverage)``, exact); only an empty mask is 0."""
    return Lake(spark, root).profiled.select("id", "coverage", F.col("coverage_class").cast("int"))


def coverage_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Per coverage class: samples and the range of raw coverage inside it."""
    p = Lake(spark, root).profiled
    g = p.groupBy("coverage_class").agg(
        F.count(F.lit(1)).alias("samples"),
        F.min("coverage").alias("min_coverage"),
        F.max("coverage").alias("max_coverage"),
    )
    return g.select(F.col("coverage_class").cast("int"), "samples", "min_coverage", "max_coverage")


def salt_by_depth(spark: SparkSession, root: str, width: int = 100) -> DataFrame:
    """Per depth band of ``width`` feet: samples, how many hold salt, and their mean coverage."""
    p = Lake(spark, root).profiled.where("z is not null")
    band = (F.floor(F.col("z") / width) * width).cast("int")
    g = p.groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("samples"), F.sum("presence").cast("long").alias("with_salt"), F.avg("coverage").alias("mean_coverage"))
    return g.select("band", "samples", "with_salt", (F.col("with_salt") / F.col("samples")).alias("salt_share"), "mean_coverage")


def _hist_columns(h: DataFrame, group: list[str] | None = None) -> DataFrame:
    return h.select(*(group or []), "bin", "low", "high", "count")


def coverage_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Equal-width coverage histogram with the Freedman-Diaconis bin count, at most 50 bins."""
    p = Lake(spark, root).profiled.select("coverage")
    return _hist_columns(profile.histogram(p, "coverage"))


def class_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Coverage classes in ten equal bins over [min class, max class]; classes 9 and 10 share a bin."""
    p = Lake(spark, root).profiled.select(F.col("coverage_class").cast("double").alias("coverage_class"))
    return _hist_columns(profile.histogram(p, "coverage_class", bins=F.lit(10)))


def split_depths(spark: SparkSession, root: str) -> DataFrame:
    """``split, id, z``: labelled ids as ``train`` and unlabelled depth ids as ``test``; no files read."""
    lake = Lake(spark, root)
    depth = depth_by_id(lake.depths)
    ids = labelled_ids(lake.annotations)
    train = ids.join(depth, "id", "left").select(F.lit("train").alias("split"), "id", "z")
    test = ingest.test_ids(lake.annotations, lake.depths).select(F.lit("test").alias("split"), "id", "z")
    return train.unionByName(test)


# Depth values per side, as the depth histogram and density read them (null depths left out).
_SPLIT_DEPTHS_CTE = """
d AS (SELECT trim(id) AS id, max(z) AS z FROM depths GROUP BY trim(id)),
lab AS (SELECT DISTINCT trim(id) AS id FROM annotations),
v AS (SELECT 'train' AS split, CAST(d.z AS DOUBLE) AS z FROM lab JOIN d USING (id) WHERE d.z IS NOT NULL
      UNION ALL
      SELECT 'test' AS split, CAST(d.z AS DOUBLE) AS z FROM d
      WHERE d.id NOT IN (SELECT id FROM lab) AND d.z IS NOT NULL)
"""

DEPTH_HISTOGRAM_SQL = "-- Reference SQL for depth_histogram: Freedman-Diaconis bins per side, unit area.\n" + \
    "WITH" + _SPLIT_DEPTHS_CTE + """,
st AS (SELECT split, count(*) AS n, min(z) AS z0, max(z) AS z1,
              quantile_cont(z, 0.25) AS q25, quantile_cont(z, 0.75) AS q75
       FROM v GROUP BY split),
b AS (SELECT split, n,
             CASE WHEN z0 = z1 THEN z0 - 0.5 ELSE z0 END AS lo,
             CASE WHEN z0 = z1 THEN z0 + 0.5 ELSE z1 END AS hi,
             least(CASE WHEN n < 2 THEN 1
                        WHEN q75 - q25 = 0 THEN CAST(floor(sqrt(n)) AS BIGINT)
                        ELSE CAST(ceil((z1 - z0) / (2 * (q75 - q25) / pow(n, 1.0::DOUBLE / 3))) AS BIGINT)
                   END, 50) AS nb
      FROM st),
e AS (SELECT split, n, nb, bin, lo + bin * ((hi - lo) / nb) AS low,
             CASE WHEN bin + 1 >= nb THEN hi ELSE lo + (bin + 1) * ((hi - lo) / nb) END AS high
      FROM (SELECT *, unnest(range(nb)) AS bin FROM b))
SELECT e.split, CAST(e.bin AS INTEGER) AS bin, e.low, e.high, count(v.z) AS count,
       count(v.z) / (e.n * (e.high - e.low)) AS density
FROM e LEFT JOIN v ON v.split = e.split AND v.z >= e.low
                      AND (v.z < e.high OR (e.bin = e.nb - 1 AND v.z <= e.high))
GROUP BY e.split, e.bin, e.low, e.high, e.n
"""

DEPTH_DENSITY_SQL = "-- Reference SQL for depth_density: Gaussian kernel, Scott bandwidth, 100 points.\n" + \
    "WITH" + _SPLIT_DEPTHS_CTE + """,
st AS (SELECT split, count(*) AS n, min(z) AS z0, max(z) AS z1, stddev_samp(z) AS s
       FROM v GROUP BY split HAVING count(*) >= 2),
bw AS (SELECT split, n, s * pow(n, -0.2) AS b, z0, z1 FROM st WHERE s > 0),
g AS (SELECT split, n, b, z0 - 3 * b AS x0, z1 + 3 * b AS x1, unnest(range(100)) AS point FROM bw),
x AS (SELECT split, n, b, point,
             CASE WHEN point = 99 THEN x1 ELSE x0 + point * ((x1 - x0) / 99) END AS x FROM g)
SELECT x.split, CAST(x.point AS INTEGER) AS point, x.x,
       sum(exp(-((x.x - v.z) / x.b) * ((x.x - v.z) / x.b) / 2) / (x.b * sqrt(2 * pi()))) / x.n AS density
FROM x JOIN v USING (split)
GROUP BY x.split, x.point, x.x, x.n, x.b
"""


def depth_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Per split, a Freedman-Diaconis depth histogram scaled to unit area."""
    d = split_depths(spark, root).select("split", "z")
    h = profile.histogram(d, "z", group=["split"])
    density = F.col("count") / (F.col("n") * (F.col("high") - F.col("low")))
    return h.select("split", "bin", "low", "high", "count", density.alias("density"))


def depth_density(spark: SparkSession, root: str, points: int = 100) -> DataFrame:
    """Gaussian kernel density of depth per split on a ``points``-point grid (Scott bandwidth)."""
    d = split_depths(spark, root).select("split", "z")
    return profile.kernel_density(d, "z", ["split"], points)


DEPTH_BY_SPLIT_SQL = """
-- Reference SQL for depth_by_split: counts, missing depths and moments per side.
WITH d AS (SELECT trim(id) AS id, max(z) AS z FROM depths GROUP BY trim(id)),
     lab AS (SELECT DISTINCT trim(id) AS id FROM annotations),
     s AS (SELECT 'train' AS split, lab.id, d.z FROM lab LEFT JOIN d USING (id)
           UNION ALL
           SELECT 'test' AS split, d.id, d.z FROM d WHERE d.id NOT IN (SELECT id FROM lab))
SELECT split, count(*) AS ids, count(*) - count(z) AS missing,
       CAST(min(z) AS INTEGER) AS min_z, CAST(max(z) AS INTEGER) AS max_z,
       avg(z) AS mean_z, stddev_samp(z) AS stddev_z
FROM s GROUP BY split
"""


def depth_by_split(spark: SparkSession, root: str) -> DataFrame:
    """Per split: ids, missing depths, and min, max, mean and sample stddev of depth."""
    d = split_depths(spark, root)
    g = d.groupBy("split").agg(
        F.count(F.lit(1)).alias("ids"),
        F.sum(F.when(F.col("z").isNull(), 1).otherwise(0)).alias("missing"),
        F.min("z").alias("min_z"),
        F.max("z").alias("max_z"),
        F.avg("z").alias("mean_z"),
        F.stddev_samp("z").alias("stddev_z"),
    )
    return g.select("split", F.col("ids").cast("long"), F.col("missing").cast("long"),
                    F.col("min_z").cast("int"), F.col("max_z").cast("int"), "mean_z",
                    F.when(F.isnan("stddev_z"), None).otherwise(F.col("stddev_z")).alias("stddev_z"))


def sample_preview(spark: SparkSession, root: str, limit: int = 60) -> DataFrame:
    """The first ``limit`` samples by id with depth, coverage to two places (ties to even) and class."""
    p = Lake(spark, root).profiled.select("id", "z", "coverage", "coverage_class")
    top = p.orderBy("id").limit(limit)
    return top.select("id", "z", F.bround("coverage", 2).alias("coverage"), F.col("coverage_class").cast("int"))


def sample_profile(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes the profile table and its coverage, class and depth histograms; returns the profile."""
    lake = Lake(spark, root)
    table = sinks.write_table(profile.profile(lake.samples), "sample_profile", out)
    sinks.write_table(_hist_columns(profile.histogram(table.select("coverage"), "coverage")),
                      "coverage_histogram", out and f"{out}_coverage_histogram")
    classes = table.select(F.col("coverage_class").cast("double").alias("coverage_class"))
    sinks.write_table(_hist_columns(profile.histogram(classes, "coverage_class", bins=F.lit(10))),
                      "class_histogram", out and f"{out}_class_histogram")
    sinks.write_table(depth_histogram(spark, root), "depth_histogram", out and f"{out}_depth_histogram")
    return table.select("id", "z", "area", "coverage", "coverage_class", "presence")


def approx_coverage_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate deciles and quartiles of coverage (``percentile_approx``, rank error ~1/accuracy)."""
    p = Lake(spark, root).profiled.select("coverage")
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    g = p.agg(F.percentile_approx("coverage", qs, accuracy).alias("v"))
    out = g.select(F.inline(F.arrays_zip(qs.alias("q"), F.col("v").alias("value"))))
    return out.select(F.round("q", 2).alias("q"), F.col("value").cast("double"))
