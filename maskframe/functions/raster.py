"""Raster expressions over ``array`` columns, all built from Spark SQL functions.

A raster is a row-major array with its ``height`` and ``width`` in sibling columns:
``pos = row * width + col``.  Everything here stays in the JVM; the array lambdas are evaluated
per element, so intermediate arrays that a lambda would otherwise rebuild for every element are
bound to columns first (see ``with_runs`` and ``with_decoded_runs``).

An array that a lambda indexes into is also referenced outside the lambda (a size check), so
the optimizer keeps it as a computed column instead of inlining its producer into the lambda.

Floating-point comparisons follow the data set's rules rather than Spark's ordering of NaN: Spark
treats NaN as larger than every number, so ``binarize`` tests for NaN explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(x) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(x)


def scale(grey, maxval) -> Column:
    """Integer samples 0..maxval to doubles 0..1."""
    m = _c(maxval).cast("double")
    return F.transform(_c(grey), lambda g: g.cast("double") / m)


def is_binary(grey, maxval) -> Column:
    """True when every sample is 0 or the format maximum."""
    m = _c(maxval)
    return F.forall(_c(grey), lambda v: (v == 0) | (v == m))


def to_mask(grey, maxval) -> Column:
    """Samples at the format maximum become 1, all others 0 (validate with ``is_binary``)."""
    m = _c(maxval)
    return F.transform(_c(grey), lambda v: F.when(v == m, 1).otherwise(0))


def area(mask) -> Column:
    """Number of ones in a 0/1 array."""
    return F.aggregate(_c(mask), F.lit(0), lambda s, x: s + x)


def coverage_class(area_, n) -> Column:
    """Smallest integer ``i`` in 0..10 with ``10 * area <= i * n``: ``ceil(10 * area / n)`` exactly."""
    a = _c(area_).cast("long")
    total = _c(n).cast("long")
    num = a * 10 + total - 1
    # Exact integer division: subtract the remainder before dividing.
    return ((num - num % total) / total).cast("int")


def binarize(values, threshold) -> Column:
    """1 where value > threshold (strict), else 0; NaN and null give 0."""
    t = _c(threshold)
    return F.transform(_c(values), lambda x: F.when(~F.isnan(x) & (x > t), 1).otherwise(0))


def flip_horizontal(values, width) -> Column:
    """Mirror left to right: the value at (row, col) comes from (row, width - 1 - col)."""
    arr = _c(values)
    w = _c(width)
    return F.transform(arr, lambda x, i: F.element_at(arr, i - i % w + (w - 1 - i % w) + 1))


def pad(values, height, width, size) -> Column:
    """Place a raster at the top left of a ``size`` x ``size`` zero canvas."""
    arr = _c(values)
    h, w, s = _c(height), _c(width), _c(size)

    def cell(i):
        r = F.floor(i / s).cast("int")
        c = i % s
        return F.when((r < h) & (c < w), F.element_at(arr, r * w + c + 1)).otherwise(F.lit(0.0))

    return F.when(F.size(arr) == h * w, F.transform(F.sequence(F.lit(0), s * s - 1), cell))


def resize_expr(values, height, width, out_height, out_width) -> Column:
    """Bilinear resize with zero outside the source; unchanged when the size already matches.

    Pure SQL form, kept as the reference for ``maskframe.functions.resize.resize``, which jobs use.

    The source coordinate of output index ``d`` is ``(d + 0.5) * in / out - 0.5`` per axis; the
    two nearest source pixels per axis are weighted by distance, and a pixel outside the source
    counts 0.  No clipping, rounding or anti-aliasing.  A tap with zero weight is skipped, so a NaN
    neighbour only spreads where it carries weight.
    """
    # ``values`` must be a bound column: an expression here would be re-evaluated per element.
    arr = _c(values)
    h, w = _c(height), _c(width)
    oh, ow = _c(out_height), _c(out_width)

    def tap(y, x):
        inside = (y >= 0) & (y < h) & (x >= 0) & (x < w)
        value = F.element_at(arr, (y * w + x + 1).cast("int")).cast("double")
        return F.when(inside, value).otherwise(F.lit(0.0))

    def weighted(weight, y, x):
        return F.when(weight == 0, F.lit(0.0)).otherwise(weight * tap(y, x))

    def cell(i):
        r = F.floor(i / ow)
        c = i % ow
        sy = (r + 0.5) * h / oh - 0.5
        sx = (c + 0.5) * w / ow - 0.5
        y0 = F.floor(sy)
        x0 = F.floor(sx)
        wy = sy - y0
        wx = sx - x0
        return (
            weighted((1 - wy) * (1 - wx), y0, x0)
            + weighted((1 - wy) * wx, y0, x0 + 1)
            + weighted(wy * (1 - wx), y0 + 1, x0)
            + weighted(wy * wx, y0 + 1, x0 + 1)
        )

    resized = F.transform(F.sequence(F.lit(0), oh * ow - 1), cell)
    return F.when((h == oh) & (w == ow), arr.cast("array<double>")).otherwise(resized)


def column_major(values, height, width) -> Column:
    """Reorder a row-major raster to column-major (down each column, then the next column)."""
    arr = _c(values)
    h, w = _c(height), _c(width)
    n = h * w
    return F.when((n > 0) & (F.size(arr) == n), F.transform(
        F.sequence(F.lit(0), n - 1),
        lambda p: F.element_at(arr, (p % h) * w + F.floor(p / h).cast("int") + 1),
    )).when(n == 0, F.array().cast("array<int>"))


def with_runs(df: DataFrame, mask: str, height: str, width: str, out: str = "runs", order: str = "F") -> DataFrame:
    """Adds ``out``: maximal runs of ones as ``array<struct<start, length>>``, 1-based.

    ``order='F'`` numbers pixels down each column (pixel p is row (p-1) mod h, column
    (p-1) div h); ``order='C'`` along each row.  Runs continue across column (or row) ends.
    """
    if order not in ("F", "C"):
        raise ValueError("order must be 'F' or 'C'")
    line = "_line"
    seq_col = column_major(mask, height, width) if order == "F" else F.col(mask)
    df = df.withColumn(line, seq_col)
    arr = F.col(line)
    n = F.size(arr)
    idx = F.sequence(F.lit(0), n - 1)
    starts = F.filter(idx, lambda p: (F.element_at(arr, p + 1) == 1)
                      & ((p == 0) | (F.element_at(arr, F.greatest(p, F.lit(1))) == 0)))
    ends = F.filter(idx, lambda p: (F.element_at(arr, p + 1) == 1)
                    & ((p == n - 1) | (F.element_at(arr, F.least(p + 2, n)) == 0)))
    runs = F.zip_with(starts, ends, lambda s, e: F.struct((s + 1).alias("start"), (e - s + 1).alias("length")))
    empty = F.array().cast("array<struct<start:int,length:int>>")
    return df.withColumn(out, F.when(n > 0, runs).otherwise(empty)).drop(line)


def runs_text(runs) -> Column:
    """Runs as ``'start length start length ...'``; no runs give ``''``."""
    return F.array_join(
        F.transform(_c(runs), lambda r: F.concat_ws(" ", r["start"].cast("string"), r["length"].cast("string"))),
        " ",
    )


def with_decoded_runs(df: DataFrame, text: str, height, width, prefix: str = "rle") -> DataFrame:
    """Parses run-length text into a row-major 0/1 mask.

    Adds ``{prefix}_ok`` (the text is pairs of positive integers whose runs stay inside the
    ``height * width`` pixels; null text counts as empty), ``{prefix}_area`` and
    ``{prefix}_decoded`` (null when not ok).  Pixels are numbered column-major from 1; overlapping
    runs are allowed.
    """
    h, w = _c(height), _c(width)
    n = h * w
    t = F.trim(F.coalesce(F.col(text), F.lit("")))
    toks = F.when(t == "", F.array().cast("array<string>")).otherwise(F.split(t, " +"))
    df = df.withColumn("_toks", toks)
    tk = F.col("_toks")
    numeric = F.forall(tk, lambda x: x.rlike(r"^[0-9]{1,18}$"))
    df = df.withColumn("_numeric", numeric & (F.size(tk) % 2 == 0))
    nums = F.when(F.col("_numeric"), F.transform(tk, lambda x: x.cast("long")))
    df = df.withColumn("_nums", nums)
    nm = F.col("_nums")
    pairs = F.when(
        F.size(nm) > 0,
        F.transform(
            F.sequence(F.lit(0), (F.size(nm) / 2).cast("int") - 1),
            lambda k: F.struct(
                F.element_at(nm, 2 * k + 1).alias("start"), F.element_at(nm, 2 * k + 2).alias("length")
            ),
        ),
    ).otherwise(F.array().cast("array<struct<start:bigint,length:bigint>>"))
    df = df.withColumn("_pairs", F.when(F.col("_numeric"), pairs))
    pr = F.col("_pairs")
    ok = F.col("_numeric") & F.forall(
        pr, lambda r: (r["start"] >= 1) & (r["length"] >= 1) & (r["start"] + r["length"] - 1 <= n)
    )
    df = df.withColumn(f"{prefix}_ok", F.coalesce(ok, F.lit(False)))
    covered = F.array_sort(F.array_distinct(F.flatten(F.transform(
        pr, lambda r: F.sequence(r["start"].cast("int"), (r["start"] + r["length"] - 1).cast("int"))
    ))))
    df = df.withColumn("_cov", F.when(F.col(f"{prefix}_ok") & (F.size(pr) > 0), covered)
                       .when(F.col(f"{prefix}_ok"), F.array().cast("array<int>")))
    cv = F.col("_cov")
    # Merge the sorted distinct positions back into maximal runs, then lay them out densely.
    first = F.filter(cv, lambda p, i: (i == 0) | (F.element_at(cv, F.greatest(i, F.lit(1))) != p - 1))
    last = F.filter(cv, lambda p, i: (i == F.size(cv) - 1) | (F.element_at(cv, F.least(i + 2, F.size(cv))) != p + 1))
    df = df.withColumn("_merged", F.arrays_zip(first.alias("s"), last.alias("e")))
    mg = F.col("_merged")

    def segment(r, i):
        prev_end = F.when(i == 0, F.lit(0)).otherwise(F.element_at(mg, F.greatest(i, F.lit(1)))["e"])
        return F.concat(F.array_repeat(F.lit(0), r["s"] - prev_end - 1), F.array_repeat(F.lit(1), r["e"] - r["s"] + 1))

    tail_start = F.when(F.size(mg) == 0, F.lit(0)).otherwise(F.element_at(mg, -1)["e"])
    dense = F.concat(
        F.flatten(F.transform(mg, segment)),
        F.array_repeat(F.lit(0), (n - tail_start).cast("int")),
    )
    df = df.withColumn("_dense", F.when(F.col(f"{prefix}_ok"), dense))
    dn = F.col("_dense")
    row_major = F.when((n > 0) & (F.size(dn) == n), F.transform(
        F.sequence(F.lit(0), n - 1),
        lambda i: F.element_at(dn, (i % w) * h + F.floor(i / w).cast("int") + 1),
    )).otherwise(F.array().cast("array<int>"))
    df = df.withColumn(f"{prefix}_decoded", F.when(F.col(f"{prefix}_ok"), row_major))
    df = df.withColumn(f"{prefix}_area", F.when(F.col(f"{prefix}_ok"), F.size(cv)))
    return df.drop("_toks", "_numeric", "_nums", "_pairs", "_cov", "_merged", "_dense")
