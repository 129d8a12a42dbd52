"""Data-set profile: per-sample area, coverage and class; histograms, densities and depth stats.

Exact quantiles and histograms never gather raw values in one task.  Values are first reduced to
a frequency table (``value -> count``) with partial aggregation; coverage at a fixed raster size
and integer depth both have small domains, so that table is small however many samples there are.
Order statistics, bin counts and kernel sums are then computed from frequencies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from maskframe.functions import raster

MAX_BINS = 50


def with_profile(samples: DataFrame) -> DataFrame:
    """Adds ``area``, ``coverage``, ``coverage_class`` and ``presence`` to the sample table."""
    n = F.col("height") * F.col("width")
    s = samples.withColumn("area", raster.area("mask"))
    return s.withColumns({
        "coverage": F.col("area") / n,
        "coverage_class": raster.coverage_class(F.col("area"), n),
        "presence": F.when(F.col("area") > 0, 1).otherwise(0),
    })


def profile(samples: DataFrame) -> DataFrame:
    p = with_profile(samples)
    return p.select("id", "z", F.col("area").cast("int"), "coverage", F.col("coverage_class").cast("int"),
                    F.col("presence").cast("int"))


def _frequencies(values: DataFrame, group: list[str], value: str) -> DataFrame:
    return values.where(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count(F.lit(1)).alias("freq"))


def _grouped(values: DataFrame, group: list[str] | None):
    """Ungrouped statistics run as one group keyed by a constant, so every join stays an equi-join."""
    if group:
        return values, list(group), []
    return values.withColumn("_all", F.lit(0)), ["_all"], ["_all"]


def _ranked(freq: DataFrame, group: list[str], value: str) -> DataFrame:
    """Frequency table with each value's rank span ``[_start, _cum)`` (0-based)."""
    w = Window.partitionBy(*group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    cum = freq.withColumn("_cum", F.sum("freq").over(w))
    return cum.withColumn("_start", F.col("_cum") - F.col("freq"))


def _value_at(rank: Column, value: str) -> Column:
    return F.min(F.when((F.col("_start") <= rank) & (rank < F.col("_cum")), F.col(value).cast("double")))


def order_stats(values: DataFrame, value: str, group: list[str] | None = None) -> DataFrame:
    """Per group: ``n, vmin, vmax, mean, std, q25, q75``; quantiles interpolate linearly between
    order statistics (NumPy's default), computed exactly from a frequency table."""
    values, group, extra = _grouped(values, group)
    freq = _frequencies(values, group, value)
    totals = freq.groupBy(*group).agg(
        F.sum("freq").alias("n"),
        F.min(value).alias("vmin"),
        F.max(value).alias("vmax"),
        (F.sum(F.col(value).cast("double") * F.col("freq")) / F.sum("freq")).alias("mean"),
    )
    totals = totals.withColumns({
        "_p25": (F.col("n") - 1) * 0.25,
        "_p75": (F.col("n") - 1) * 0.75,
    })
    c = _ranked(freq, group, value).join(F.broadcast(totals), group, "inner")
    var_part = F.sum(F.col("freq") * F.pow(F.col(value).cast("double") - F.col("mean"), 2))
    agg = c.groupBy(*group, "n", "vmin", "vmax", "mean", "_p25", "_p75").agg(
        _value_at(F.floor("_p25"), value).alias("_a25"), _value_at(F.ceil("_p25"), value).alias("_b25"),
        _value_at(F.floor("_p75"), value).alias("_a75"), _value_at(F.ceil("_p75"), value).alias("_b75"),
        var_part.alias("_ss"),
    )
    out = agg.select(
        *group, "n", "vmin", "vmax", "mean",
        F.when(F.col("n") > 1, F.sqrt(F.col("_ss") / (F.col("n") - 1))).alias("std"),
        (F.col("_a25") + (F.col("_b25") - F.col("_a25")) * (F.col("_p25") - F.floor("_p25"))).alias("q25"),
        (F.col("_a75") + (F.col("_b75") - F.col("_a75")) * (F.col("_p75") - F.floor("_p75"))).alias("q75"),
    )
    return out.drop(*extra)


def quantiles(values: DataFrame, value: str, qs: list[float]) -> DataFrame:
    """Exact quantiles (linear interpolation) of one column: rows ``q, value``."""
    values, group, _ = _grouped(values, None)
    freq = _frequencies(values, group, value)
    totals = freq.groupBy(*group).agg(F.sum("freq").alias("n"))
    targets = totals.select(*group, "n", F.explode(F.array(*[F.lit(float(q)) for q in qs])).alias("q"))
    targets = targets.withColumn("pos", (F.col("n") - 1) * F.col("q"))
    j = _ranked(freq, group, value).join(F.broadcast(targets), group, "inner")
    g = j.groupBy("q", "pos").agg(
        _value_at(F.floor("pos"), value).alias("a"),
        _value_at(F.ceil("pos"), value).alias("b"),
    )
    frac = F.col("pos") - F.floor("pos")
    return g.select(F.round("q", 2).alias("q"), (F.col("a") + (F.col("b") - F.col("a")) * frac).alias("value"))


def fd_bins(n: Column, vmin: Column, vmax: Column, q25: Column, q75: Column, cap: int = MAX_BINS) -> Column:
    """Freedman-Diaconis bin count, capped: 1 for n < 2, floor(sqrt(n)) when the IQR is 0."""
    h = 2 * (q75 - q25) / F.pow(n.cast("double"), 1.0 / 3.0)
    b = (F.when(n < 2, F.lit(1))
         .when(h == 0, F.floor(F.sqrt(n.cast("double"))))
         .otherwise(F.ceil((vmax - vmin) / h)))
    return F.least(b.cast("int"), F.lit(cap))


def histogram(values: DataFrame, value: str, bins: Column | None = None, group: list[str] | None = None,
              cap: int = MAX_BINS) -> DataFrame:
    """Equal-width histogram per group over ``[min, max]`` (``[min-0.5, min+0.5]`` when constant).

    Bins are closed on the left and open on the right except the last; empty bins are listed.
    ``bins`` defaults to the Freedman-Diaconis count capped at ``cap``.  Columns:
    ``*group, bin, low, high, count, n``.
    """
    values, group, extra = _grouped(values, group)
    stats = order_stats(values, value, group)
    nb = bins if bins is not None else fd_bins(F.col("n"), F.col("vmin"), F.col("vmax"), F.col("q25"),
                                                F.col("q75"), cap)
    const = F.col("vmin") == F.col("vmax")
    stats = stats.select(
        *group, "n",
        nb.alias("B"),
        F.when(const, F.col("vmin") - 0.5).otherwise(F.col("vmin")).cast("double").alias("lo"),
        F.when(const, F.col("vmin") + 0.5).otherwise(F.col("vmax")).cast("double").alias("hi"),
    )

    def edge(i: Column) -> Column:
        return F.when(i >= F.col("B"), F.col("hi")).otherwise(
            F.col("lo") + i.cast("double") * ((F.col("hi") - F.col("lo")) / F.col("B")))

    freq = _frequencies(values, group, value)
    f = freq.join(F.broadcast(stats), group, "inner")
    v = F.col(value).cast("double")
    i0 = F.least(F.greatest(F.floor((v - F.col("lo")) / (F.col("hi") - F.col("lo")) * F.col("B")),
                            F.lit(0)), F.col("B") - 1).cast("int")
    f = f.withColumn("_i0", i0)
    i1 = F.when(v < edge(F.col("_i0")), F.col("_i0") - 1).otherwise(F.col("_i0"))
    f = f.withColumn("_i1", F.greatest(i1, F.lit(0)))
    i2 = F.when((F.col("_i1") < F.col("B") - 1) & (v >= edge(F.col("_i1") + 1)), F.col("_i1") + 1).otherwise(
        F.col("_i1"))
    counts = f.withColumn("bin", i2).groupBy(*group, "bin").agg(F.sum("freq").alias("count"))
    all_bins = stats.select(*group, "n", "B", "lo", "hi",
                            F.explode(F.sequence(F.lit(0), F.col("B") - 1)).alias("bin"))
    out = all_bins.join(counts, [*group, "bin"], "left")
    return out.select(
        *group,
        F.col("bin").cast("int"),
        edge(F.col("bin")).alias("low"),
        edge(F.col("bin") + 1).alias("high"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        F.col("n").cast("long").alias("n"),
    ).drop(*extra)


def kernel_density(values: DataFrame, value: str, group: list[str], points: int = 100) -> DataFrame:
    """Gaussian KDE per group with Scott's bandwidth ``b = s * n^(-1/5)`` on ``points`` grid points
    from ``min - 3b`` to ``max + 3b``.  Groups with fewer than two values or ``s = 0`` give no rows.

    Each distinct value is expanded over the grid with ``explode`` (a bounded fan-out), weighted by
    its frequency, and summed per grid point.
    """
    stats = order_stats(values, value, group).where((F.col("n") >= 2) & (F.col("std") > 0))
    stats = stats.withColumn("b", F.col("std") * F.pow(F.col("n").cast("double"), -0.2))
    stats = stats.withColumns({"x0": F.col("vmin") - 3 * F.col("b"), "x1": F.col("vmax") + 3 * F.col("b")})
    freq = _frequencies(values, group, value)
    f = freq.join(F.broadcast(stats.select(*group, "n", "b", "x0", "x1")), group, "inner")
    f = f.withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
    step = (F.col("x1") - F.col("x0")) / F.lit(points - 1)
    x = F.when(F.col("point") == points - 1, F.col("x1")).otherwise(F.col("x0") + F.col("point") * step)
    f = f.withColumn("x", x)
    u = (F.col("x") - F.col(value).cast("double")) / F.col("b")
    k = F.exp(-u * u / 2) / (F.col("b") * F.lit((2 * 3.141592653589793) ** 0.5))
    g = f.groupBy(*group, "point").agg(
        F.first("x").alias("x"),
        (F.sum(F.col("freq") * k) / F.first("n")).alias("density"),
    )
    return g.select(*group, F.col("point").cast("int"), "x", "density")
