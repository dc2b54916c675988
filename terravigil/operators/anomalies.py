"""Anomaly detectors: rolling z-scores, drought and flood flags, seismic
swarms, climatology anomalies, compound risk and latitude incoherence.

Station windows use the blocked trailing frames of ``windows``; per-group
statistics are grouped aggregates joined back to the rows rather than
unordered windows, so a hot station or month is pre-aggregated instead of
being sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terravigil.functions import rules
from terravigil.operators import aggregates
from terravigil.functions.stats import pearson
from terravigil.operators.joins import scalars
from terravigil.operators.stats import exact_quantiles
from terravigil.operators.windows import DEFAULT_BLOCK_ROWS, station_frames

STATION_KEYS = ("station_id",)


def station_trailing(weather: DataFrame, temp_rows: int | None = 30,
                     precip_rows: int | None = 10, block_rows: int = DEFAULT_BLOCK_ROWS,
                     counts: bool = False) -> DataFrame:
    """Per station, ordered by date then ``obs_id``: the trailing mean and
    sample deviation of ``avg_temp`` over the row and ``temp_rows`` before it,
    and the trailing mean precipitation over ``precip_rows`` before it
    (``None`` skips a measure).  Frames ignore date gaps and are shorter at a
    station's start; ``counts`` adds each frame's length."""
    frames = []
    if temp_rows is not None:
        frames += [("avg_temp_30d", temp_rows, lambda: F.avg("avg_temp")),
                   ("std_temp_30d", temp_rows, lambda: F.stddev_samp("avg_temp"))]
        if counts:
            frames.append(("rows_30d", temp_rows, lambda: F.count(F.lit(1))))
    if precip_rows is not None:
        frames.append(("avg_precip_10d", precip_rows, lambda: F.avg("precipitation")))
        if counts:
            frames.append(("rows_10d", precip_rows, lambda: F.count(F.lit(1))))
    return station_frames(weather, STATION_KEYS, frames, block_rows)


def station_anomaly_candidates(trailing: DataFrame, z: float = 3.0,
                               flood: float = 50.0) -> DataFrame:
    """Rows of ``station_trailing`` on which either station detector fires;
    both detectors can then be read from this (much smaller) frame."""
    s = F.col("std_temp_30d")
    score = F.when(s.isNull() | (s == 0), F.lit(0.0)).otherwise(
        F.abs((F.col("avg_temp") - F.col("avg_temp_30d")) / s))
    p, m = F.col("precipitation"), F.col("avg_precip_10d")
    return trailing.where((score > z) | ((p == 0) & (m == 0)) | (p > flood))


def temperature_anomalies_from(trailing: DataFrame, z: float = 3.0,
                               min_rows: int = 1) -> DataFrame:
    """Rows scoring above ``z``; a frame shorter than ``min_rows`` scores 0."""
    s = F.col("std_temp_30d")
    short = F.col("rows_30d") < min_rows if min_rows > 1 else F.lit(False)
    score = F.when(s.isNull() | (s == 0) | short, F.lit(0.0)).otherwise(
        F.abs((F.col("avg_temp") - F.col("avg_temp_30d")) / s))
    return (trailing.withColumn("z_score", score).where(F.col("z_score") > z)
            .select("obs_id", "date", "station_id", "avg_temp", "avg_temp_30d", "z_score",
                    F.when(F.col("avg_temp") > F.col("avg_temp_30d"), "High")
                    .otherwise("Low").alias("anomaly_type"),
                    "latitude", "longitude"))


def temperature_anomalies(weather: DataFrame, preceding: int = 30, z: float = 3.0,
                          block_rows: int = DEFAULT_BLOCK_ROWS, min_rows: int = 1) -> DataFrame:
    """Rows whose ``avg_temp`` lies more than ``z`` trailing deviations from
    the trailing mean of its station (frame: the row and ``preceding`` rows
    before it).  The score is 0 when the deviation is null or 0, or the
    frame has fewer than ``min_rows`` rows."""
    return temperature_anomalies_from(
        station_trailing(weather, preceding, None, block_rows, counts=min_rows > 1), z, min_rows)


def precipitation_anomalies_from(trailing: DataFrame, flood: float = 50.0,
                                 min_rows: int = 1) -> DataFrame:
    """Drought and flood-risk rows; a drought needs a frame of at least
    ``min_rows`` rows."""
    p, m = F.col("precipitation"), F.col("avg_precip_10d")
    long_enough = F.col("rows_10d") >= min_rows if min_rows > 1 else F.lit(True)
    label = (F.when((p == 0) & (m == 0) & long_enough, "Sécheresse")
             .when(p > flood, "Risque inondation"))
    return (trailing.withColumn("precip_anomaly_type", label)
            .where(F.col("precip_anomaly_type").isNotNull())
            .select("obs_id", "date", "station_id", "precipitation", "avg_precip_10d",
                    "precip_anomaly_type", "latitude", "longitude"))


def precipitation_anomalies(weather: DataFrame, preceding: int = 10, flood: float = 50.0,
                            block_rows: int = DEFAULT_BLOCK_ROWS, min_rows: int = 1) -> DataFrame:
    """Drought (no rain on the row and over the frame) and flood-risk (more
    than ``flood`` mm) rows per station over trailing ``preceding + 1`` rows."""
    trailing = station_trailing(weather, None, preceding, block_rows, counts=min_rows > 1)
    return precipitation_anomalies_from(trailing, flood, min_rows)


def seismic_swarms(quakes: DataFrame, preceding: int = 7, count: int = 10,
                   factor: float = 3.0) -> DataFrame:
    """Region-days with more than ``count`` quakes, or more than ``factor``
    times the mean over the region's trailing ``preceding + 1`` active days.

    The window runs on region-day aggregates: at most one row per region and
    calendar day, however many quakes there are.
    """
    daily = aggregates.quake_region_daily(quakes)
    w = (Window.partitionBy("region").orderBy("year", "month", "day")
         .rowsBetween(-preceding, 0))
    return (daily.withColumn("avg_quakes_7d", F.avg("quake_count").over(w))
            .where((F.col("quake_count") > count)
                   | (F.col("quake_count") > F.col("avg_quakes_7d") * factor))
            .select("year", "month", "day", "region", "quake_count", "avg_magnitude",
                    "avg_depth", "avg_quakes_7d", F.lit(True).alias("is_seismic_swarm")))


# ---------------------------------------------------------------- climatology

def climatology_anomalies(weather: DataFrame, k: float = 2.0) -> DataFrame:
    """Each row scored against its station and calendar month over all years.

    ``temp_anomaly`` is the signed departure from the station-month mean;
    ``is_significant_anomaly`` is ``abs > k`` sample deviations (null when
    the deviation is unknown); ``anomaly_score`` is ``abs / deviation``, or 0
    when the deviation is not positive.
    """
    stats = (weather.groupBy("station_id", "month")
             .agg(F.avg("avg_temp").alias("avg_temp_historical"),
                  F.stddev_samp("avg_temp").alias("std_temp_historical")))
    joined = weather.join(stats, ["station_id", "month"], how="inner")
    dev = F.col("avg_temp") - F.col("avg_temp_historical")
    s = F.col("std_temp_historical")
    return joined.withColumns({
        "temp_anomaly": dev,
        "is_significant_anomaly": F.abs(dev) > s * k,
        "anomaly_score": F.when(s > 0, F.abs(dev) / s).otherwise(F.lit(0.0)),
    })


def anomalies_with_quakes(scored: DataFrame, daily_quakes: DataFrame,
                          how: str = "left") -> DataFrame:
    """Attach the UTC day's earthquake figures to each scored observation.

    With ``how="left"`` days without quakes get 0 for the three figures.
    The daily table has one row per day, so it is a small, checked side.
    """
    joined = scored.join(daily_quakes, "date", how=how)
    if how == "left":
        joined = joined.withColumns({
            "earthquake_count": F.coalesce("earthquake_count", F.lit(0).cast("long")),
            "avg_magnitude": F.coalesce("avg_magnitude", F.lit(0.0)),
            "max_magnitude": F.coalesce("max_magnitude", F.lit(0.0))})
    return joined


def scored_on_quake_days(weather: DataFrame, quakes: DataFrame, k: float = 2.0) -> DataFrame:
    """Scored observations of days with at least one earthquake anywhere."""
    scored = climatology_anomalies(weather, k)
    return anomalies_with_quakes(scored, aggregates.quake_daily_stats(quakes), how="inner")


def high_risk_observations(joined: DataFrame) -> DataFrame:
    """Significant anomalies on quake days, scored by anomaly, quake count
    and mean magnitude."""
    return (joined.where(F.col("is_significant_anomaly") & (F.col("earthquake_count") > 0))
            .withColumn("risk_score", F.col("anomaly_score") * F.col("earthquake_count")
                        * F.col("avg_magnitude"))
            .select("obs_id", "date", "station_id", "avg_temp", "temp_anomaly", "anomaly_score",
                    "earthquake_count", "avg_magnitude", "max_magnitude", "risk_score"))


def compound_risk(weather: DataFrame, quakes: DataFrame, k: float = 2.0) -> DataFrame:
    return high_risk_observations(scored_on_quake_days(weather, quakes, k))


def anomaly_quake_correlation(joined: DataFrame) -> DataFrame:
    """Pearson r of temperature anomaly and anomaly score against same-day
    quake figures, over observations of quake days; null, never an error,
    for constant or too few values."""
    rows = joined.where(F.col("earthquake_count") > 0)
    return rows.agg(
        pearson("temp_anomaly", "earthquake_count").alias("corr_temp_earthquake_count"),
        pearson("temp_anomaly", "avg_magnitude").alias("corr_temp_avg_magnitude"),
        pearson("anomaly_score", "earthquake_count").alias("corr_score_earthquake_count"))


def station_anomaly_share(scored: DataFrame) -> DataFrame:
    """Per station and calendar month: observations, significant anomalies
    and their share (unknown significance counts as not significant)."""
    return (scored.groupBy("station_id", "month")
            .agg(F.count(F.lit(1)).alias("observations"),
                 F.count_if(F.col("is_significant_anomaly")).alias("significant_anomalies"))
            .withColumn("anomaly_share", F.try_divide(
                F.col("significant_anomalies").cast("double"), F.col("observations"))))


def anomaly_summary(scored: DataFrame) -> DataFrame:
    return scored.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.avg("temp_anomaly").alias("avg_anomaly"),
        F.stddev_samp("temp_anomaly").alias("std_anomaly"),
        F.count_if(F.col("is_significant_anomaly")).alias("significant_anomalies"))


def seismic_context_summary(joined: DataFrame) -> DataFrame:
    rows = joined.where(F.col("earthquake_count") > 0)
    return rows.agg(
        F.avg("earthquake_count").alias("avg_earthquakes_per_day"),
        F.max("earthquake_count").alias("max_earthquakes_per_day"),
        F.avg("avg_magnitude").alias("avg_magnitude"))


def top_ranked(df: DataFrame, order: list, n: int) -> DataFrame:
    """The first ``n`` rows by ``order`` with ``rank`` 1..n.

    ``orderBy().limit()`` is a top-k (each task keeps only its best ``n``),
    so the ranking window only ever sees ``n`` rows.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_risk_days(risk: DataFrame, n: int = 10) -> DataFrame:
    order = [F.col("risk_score").desc(), F.col("date").asc(), F.col("station_id").asc(),
             F.col("obs_id").asc()]
    return top_ranked(risk, order, n).select(
        "rank", "obs_id", "date", "station_id", "risk_score", "anomaly_score",
        "earthquake_count", "avg_magnitude")


# ---------------------------------------------------------------- geography

def latitude_band_stats(weather: DataFrame, width: int = 5) -> DataFrame:
    return (weather.withColumn("lat_band", rules.latitude_band("latitude", width))
            .where(F.col("lat_band").isNotNull())
            .groupBy("lat_band", "month")
            .agg(F.avg("avg_temp").alias("mean_temp_lat"),
                 F.stddev_samp("avg_temp").alias("std_temp_lat")))


def attach_band_stats(weather: DataFrame, width: int = 5) -> DataFrame:
    """Each row with its latitude band and the band's monthly statistics
    (null when the latitude is)."""
    stats = latitude_band_stats(weather, width)
    banded = weather.withColumn("lat_band", rules.latitude_band("latitude", width))
    return banded.join(stats, ["lat_band", "month"], how="left")


def latitude_incoherence(weather: DataFrame, k: float = 3.0, two_sided: bool = False,
                         width: int = 5) -> DataFrame:
    """Flag rows warmer than their latitude band's monthly mean plus ``k``
    sample deviations (also colder ones with ``two_sided``); unknown is
    false.  Every row is kept."""
    joined = attach_band_stats(weather, width)
    warm = F.col("avg_temp") > F.col("mean_temp_lat") + F.col("std_temp_lat") * k
    cond = warm
    if two_sided:
        cond = warm | (F.col("avg_temp") < F.col("mean_temp_lat") - F.col("std_temp_lat") * k)
    return joined.select(
        "obs_id", "date", "station_id", "latitude", "avg_temp", "year", "month", "lat_band",
        "mean_temp_lat", "std_temp_lat",
        F.coalesce(cond, F.lit(False)).alias("is_lat_incoherent"))


# ---------------------------------------------------------------- global rules

def _lit(v) -> F.Column:
    return F.lit(v).cast("double")


def sigma_outliers(df: DataFrame, col: str = "avg_temp", k: float = 3.0,
                   keys: tuple[str, ...] = ("obs_id", "station_id", "date")) -> DataFrame:
    """Rows strictly outside the global mean +- ``k`` sample deviations, with
    the bounds, the number of such rows and their share (in percent) of the
    non-null values."""
    st = scalars(df, m=F.avg(col), s=F.stddev_samp(col), n=F.count(col))
    lower = upper = None
    if st["m"] is not None and st["s"] is not None:
        lower, upper = st["m"] - k * st["s"], st["m"] + k * st["s"]
    flagged = df.where((F.col(col) < _lit(lower)) | (F.col(col) > _lit(upper)))
    count = flagged.count() if lower is not None else 0
    pct = 100.0 * count / st["n"] if st["n"] else None
    return flagged.select(*keys, F.col(col).cast("double").alias("value"),
                          _lit(lower).alias("lower"), _lit(upper).alias("upper"),
                          F.lit(count).cast("long").alias("outlier_count"),
                          _lit(pct).alias("outlier_pct"))


def threshold_anomalies(df: DataFrame, col: str = "avg_temp", threshold: float = 5.0,
                        keys: tuple[str, ...] = ("obs_id", "station_id", "date")) -> DataFrame:
    """Rows departing from the global mean by more than ``threshold``, with
    the signed deviation and its size in sample deviations."""
    st = scalars(df, m=F.avg(col), s=F.stddev_samp(col))
    dev = F.col(col) - _lit(st["m"])
    return (df.where(F.abs(dev) > threshold)
            .select(*keys, col, dev.alias("deviation"),
                    F.try_divide(F.abs(dev), _lit(st["s"])).alias("anomaly_score")))


def extreme_events(df: DataFrame, q: float = 0.95, exact: bool = True) -> DataFrame:
    """Rows at or above the global ``q``-quantile of temperature, wind or
    precipitation, flagged by which.

    ``exact`` interpolates linearly over counted values; ``exact=False`` uses the
    bounded-memory approximation.
    """
    measures = {"hot": "avg_temp", "windy": "avg_wind_speed", "wet": "precipitation"}
    if exact:
        found = {r["column_name"]: r["q"][0]
                 for r in exact_quantiles(df, list(measures.values()), [q]).collect()}
        st = {flag: found.get(c) for flag, c in measures.items()}
    else:
        st = scalars(df, **{flag: F.percentile_approx(c, q) for flag, c in measures.items()})
    flags = {flag: F.coalesce(F.col(c) >= _lit(st[flag]), F.lit(False))
             for flag, c in measures.items()}
    return (df.withColumns(flags).where(F.col("hot") | F.col("windy") | F.col("wet"))
            .select("obs_id", "station_id", "date", "avg_temp", "avg_wind_speed",
                    "precipitation", "hot", "windy", "wet"))
