"""Distributed descriptive statistics.

Each statistic is one grouped or global aggregate of built-in functions, so
work is spread over the cluster and combined map-side; only the small result
(one row per column, pair, bin or group) is ever materialised.  Wide results
are turned long with ``inline`` over an array of structs.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terravigil.functions.stats import exact_sum, nan_to_null, two_sided_normal_p
from terravigil.operators.joins import scalars

WEATHER_MEASURES = ("avg_temp", "max_temp", "min_temp", "precipitation", "snow",
                    "avg_wind_speed", "humidity", "pressure")


def correlation_matrix(df: DataFrame, cols: Sequence[str] = WEATHER_MEASURES) -> DataFrame:
    """Pairwise-complete Pearson r for every ordered pair of ``cols``, long
    form ``(x, y, r, n)``; NaN counts as missing.  Null when fewer than two
    complete rows or a constant side; the diagonal is 1 when defined.

    Two distributed passes of plain sums.  The first finds each column's
    mean.  The second groups rows by which columns they have (at most 2^k
    patterns, so the shuffle is tiny) and sums the centred values and their
    products, with each column's min and max to recognise constants.  A pair
    combines the patterns that hold both of its columns.  Centring on the
    mean keeps the co-moments free of cancellation, as in a two-pass
    algorithm.
    """
    cols = list(cols)
    k = len(cols)
    clean = df.select(*[nan_to_null(c).cast("double").alias(c) for c in cols])
    means = scalars(clean, **{f"m{i}": F.avg(c) for i, c in enumerate(cols)})
    mask = sum((F.when(F.col(c).isNotNull(), F.lit(1 << i)).otherwise(F.lit(0))
                for i, c in enumerate(cols)), F.lit(0))
    centred = clean.select(mask.alias("mask"), *[
        (F.col(c) - F.lit(means[f"m{i}"] if means[f"m{i}"] is not None else 0.0)).alias(f"d{i}")
        for i, c in enumerate(cols)], *[F.col(c).alias(f"v{i}") for i, c in enumerate(cols)])
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.sum(f"d{i}").alias(f"s{i}") for i in range(k)]
    aggs += [F.min(f"v{i}").alias(f"lo{i}") for i in range(k)]
    aggs += [F.max(f"v{i}").alias(f"hi{i}") for i in range(k)]
    aggs += [F.sum(F.col(f"d{i}") * F.col(f"d{j}")).alias(f"p{i}_{j}")
             for i in range(k) for j in range(i, k)]
    # At most 2^k rows of sufficient statistics, whatever the data size; the
    # matrix is finished from them, as MLlib finishes a Gramian.
    patterns = centred.groupBy("mask").agg(*aggs).collect()
    out = []
    for i in range(k):
        for j in range(i, k):
            bits = (1 << i) | (1 << j)
            rows = [p for p in patterns if p["mask"] & bits == bits]
            n = sum(p["n"] for p in rows)
            r = None
            if n >= 2 and _varies(rows, i) and _varies(rows, j):
                if i == j:
                    r = 1.0
                else:
                    sx = sum(p[f"s{i}"] for p in rows)
                    sy = sum(p[f"s{j}"] for p in rows)
                    cxx = sum(p[f"p{i}_{i}"] for p in rows) - sx * sx / n
                    cyy = sum(p[f"p{j}_{j}"] for p in rows) - sy * sy / n
                    cxy = sum(p[f"p{i}_{j}"] for p in rows) - sx * sy / n
                    if cxx > 0 and cyy > 0:
                        r = max(-1.0, min(1.0, cxy / math.sqrt(cxx * cyy)))
            out.append((cols[i], cols[j], r, n))
            if i != j:
                out.append((cols[j], cols[i], r, n))
    return df.sparkSession.createDataFrame(out, "x string, y string, r double, n bigint")


def _varies(rows, i: int) -> bool:
    lo = min((p[f"lo{i}"] for p in rows if p[f"lo{i}"] is not None), default=None)
    hi = max((p[f"hi{i}"] for p in rows if p[f"hi{i}"] is not None), default=None)
    return lo is not None and lo < hi


def correlation_significance(matrix: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Two-sided Fisher-z significance and a strength label for each pair
    with ``x < y``, ``n > 3`` and a defined r."""
    rows = matrix.where((F.col("x") < F.col("y")) & (F.col("n") > 3) & F.col("r").isNotNull())
    z = F.atanh(F.col("r")) * F.sqrt(F.col("n") - F.lit(3))
    p = F.when(F.abs(F.col("r")) >= 1, F.lit(0.0)).otherwise(two_sided_normal_p(z))
    a = F.abs(F.col("r"))
    label = (F.when(F.col("p_value") > alpha, "Non significative")
             .when(a < 0.2, "Faible").when(a < 0.3, "Modérée").otherwise("Forte"))
    return rows.withColumn("p_value", p).withColumn("label", label).select(
        "x", "y", "r", "n", "p_value", "label")


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")]


def exact_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """``column_name`` and ``q``, the linearly interpolated quantiles of each column.

    Equal values are counted first, in parallel, so that the last step sees each
    value once however many rows hold it.
    """
    values = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), nan_to_null(c).cast("double").alias("v")) for c in cols])))
    counted = values.where(F.col("v").isNotNull()).groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("n"))
    return counted.groupBy("column_name").agg(
        F.percentile("v", F.array(*map(F.lit, probs)), F.col("n")).alias("q"))


def describe_numeric(df: DataFrame, cols: Sequence[str] | None = None,
                     exact: bool = True) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of each column,
    NaN counted as missing; quartiles interpolate linearly between order
    statistics (``exact``) or come from the bounded-memory approximation."""
    cols = list(cols) if cols is not None else numeric_columns(df)
    clean = df.select(*[nan_to_null(c).cast("double").alias(c) for c in cols])
    probs = (0.25, 0.5, 0.75)
    stats = [F.struct(F.lit(c).alias("column_name"), F.count(c).alias("count"), F.avg(c).alias("mean"),
                      F.stddev_samp(c).alias("std"), F.min(c).alias("min"), F.max(c).alias("max"),
                      (F.lit(None) if exact else F.percentile_approx(c, F.lit(probs))).alias("q"))
             for c in cols]
    rows = clean.agg(F.array(*stats).alias("s")).select(F.inline("s"))
    if exact:
        rows = rows.drop("q").join(exact_quantiles(clean, cols, probs), "column_name", "left")
    return rows.select("column_name", "count", "mean", "std", "min",
                       F.get("q", 0).alias("q25"), F.get("q", 1).alias("q50"),
                       F.get("q", 2).alias("q75"), "max")


def approx_quantiles(df: DataFrame, cols: Sequence[str],
                     probs: Sequence[float] = (0.25, 0.5, 0.75, 0.95),
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles with bounded memory per column (a Greenwald-
    Khanna summary): each answer is a value of the column whose rank is
    within ``n / accuracy`` of the exact rank.  Counts are exact."""
    arr = F.array(*[F.lit(p) for p in probs])
    structs = [F.struct(F.lit(c).alias("measure"), F.count(c).alias("n"),
                        F.percentile_approx(nan_to_null(c), arr, accuracy).alias("q"))
               for c in cols]
    rows = df.agg(F.array(*structs).alias("s")).select(F.inline("s"))
    names = [f"q{int(round(p * 100))}" for p in probs]
    return rows.select("measure", "n", *[F.get("q", i).alias(n) for i, n in enumerate(names)])


def histogram(df: DataFrame, col: str, bins: int = 30, by: str | None = None,
              all_label: str = "all") -> DataFrame:
    """Equal-width bins over each group's [min, max]; the maximum falls in
    the last bin and a constant group puts everything in bin 1.  One row per
    non-empty bin."""
    grouped = df.select((F.col(by).cast("string") if by else F.lit(all_label)).alias("group"),
                        nan_to_null(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    extent = grouped.groupBy("group").agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    joined = grouped.join(extent, "group", how="inner")
    # On decimals, so that a value on an edge falls in the bin that the edge opens.
    v, lo, hi = (F.col(c).try_cast("decimal(24,9)") for c in ("v", "lo", "hi"))
    exact_bin = F.floor(F.try_divide((v - lo) * F.lit(bins), hi - lo))
    rough_bin = F.floor((F.col("v") - F.col("lo")) / (F.col("hi") - F.col("lo")) * bins)
    raw_bin = F.coalesce(exact_bin.cast("int"), rough_bin.cast("int")) + F.lit(1)
    b = F.when(F.col("hi") > F.col("lo"), F.least(raw_bin, F.lit(bins))).otherwise(F.lit(1))
    counted = (joined.withColumn("bin", b).groupBy("group", "bin", "lo", "hi")
               .agg(F.count(F.lit(1)).alias("value_count")))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    return counted.select(
        "group", "bin",
        (F.col("lo") + (F.col("bin") - 1) * width).alias("bin_start"),
        (F.col("lo") + F.col("bin") * width).alias("bin_end"), "value_count")


def box_stats(df: DataFrame, col: str, by: str) -> DataFrame:
    """Box-plot figures per group: linear quartiles, whiskers at the furthest
    values within 1.5 IQR of the box, and the number of values outside."""
    v = nan_to_null(col).cast("double")
    rows = df.select(F.col(by), v.alias("v")).where(F.col("v").isNotNull())
    rows = rows.groupBy(by, "v").agg(F.count(F.lit(1)).alias("n"))
    quart = rows.groupBy(by).agg(
        F.percentile("v", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("n")).alias("q"))
    quart = quart.select(by, F.get("q", 0).alias("q1"), F.get("q", 1).alias("median"),
                         F.get("q", 2).alias("q3"))
    joined = rows.join(quart, by, how="inner")
    iqr = F.col("q3") - F.col("q1")
    low_fence, high_fence = F.col("q1") - iqr * 1.5, F.col("q3") + iqr * 1.5
    return joined.groupBy(by, "q1", "median", "q3").agg(
        F.min(F.when(F.col("v") >= low_fence, F.col("v"))).alias("whisker_low"),
        F.max(F.when(F.col("v") <= high_fence, F.col("v"))).alias("whisker_high"),
        F.sum(F.when((F.col("v") < low_fence) | (F.col("v") > high_fence), F.col("n")).otherwise(0))
        .alias("outlier_count"))


def hexbin_density(df: DataFrame, gridsize: int = 20, x: str = "longitude",
                   y: str = "latitude") -> DataFrame:
    """Counts in hexagonal cells over the points' extent.

    Two rectangular lattices offset by half a cell carry the hexagon
    centres; each point goes to the nearer centre (with the vertical
    distance scaled by 3, as for regular hexagons).  ``gridsize`` is the
    number of hexagons across the x extent.
    """
    pts = (df.select(nan_to_null(F.col(x).cast("double")).alias("px"),
                     nan_to_null(F.col(y).cast("double")).alias("py"))
           .where(F.col("px").isNotNull() & F.col("py").isNotNull()))
    ext = scalars(pts, x0=F.min("px"), x1=F.max("px"), y0=F.min("py"), y1=F.max("py"))
    if ext["x0"] is None:
        return pts.select(F.lit(0).alias("cell_i"), F.lit(0).alias("cell_j"),
                          F.lit(0).alias("lattice"), F.lit(0.0).alias("center_x"),
                          F.lit(0.0).alias("center_y"), F.lit(0).cast("long").alias("quake_count")
                          ).where(F.lit(False))
    nx = gridsize
    ny = max(1, int(nx / math.sqrt(3)))
    sx = (ext["x1"] - ext["x0"]) / nx or 1.0
    sy = (ext["y1"] - ext["y0"]) / ny or 1.0
    gx = (F.col("px") - F.lit(ext["x0"])) / F.lit(sx)
    gy = (F.col("py") - F.lit(ext["y0"])) / F.lit(sy)
    i1, j1 = F.round(gx), F.round(gy)
    i2, j2 = F.floor(gx), F.floor(gy)
    d1 = (gx - i1) * (gx - i1) + F.lit(3.0) * (gy - j1) * (gy - j1)
    d2 = ((gx - i2 - 0.5) * (gx - i2 - 0.5)
          + F.lit(3.0) * (gy - j2 - 0.5) * (gy - j2 - 0.5))
    first = d1 <= d2
    cells = pts.select(
        F.when(first, i1).otherwise(i2).cast("int").alias("cell_i"),
        F.when(first, j1).otherwise(j2).cast("int").alias("cell_j"),
        F.when(first, 0).otherwise(1).alias("lattice"))
    counted = cells.groupBy("cell_i", "cell_j", "lattice").agg(
        F.count(F.lit(1)).alias("quake_count"))
    off = F.col("lattice") * F.lit(0.5)
    return counted.select(
        "cell_i", "cell_j", "lattice",
        (F.lit(ext["x0"]) + (F.col("cell_i") + off) * F.lit(sx)).alias("center_x"),
        (F.lit(ext["y0"]) + (F.col("cell_j") + off) * F.lit(sy)).alias("center_y"),
        "quake_count")


def magnitude_density(df: DataFrame, cell_deg: float = 1.0) -> DataFrame:
    """Quake counts and summed magnitude per regular degree cell."""
    lat, lon = nan_to_null("latitude"), nan_to_null("longitude")
    return (df.where(lat.isNotNull() & lon.isNotNull())
            .groupBy(F.floor(lat / cell_deg).cast("int").alias("cell_lat"),
                     F.floor(lon / cell_deg).cast("int").alias("cell_lon"))
            .agg(F.count(F.lit(1)).alias("quake_count"),
                 exact_sum("magnitude").alias("magnitude_sum")))

