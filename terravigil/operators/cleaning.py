"""Raw to silver: renaming, imputation, range checks and derived fields.

All operators here are narrow (projections and filters): they never shuffle,
and Spark fuses them into the scan's whole-stage code.  Filters on plain raw
columns reach the Parquet reader as pushed filters.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terravigil.functions import rules, timeparts
from terravigil.functions.schemas import (FEED_PROPERTY_FIELDS, RAW_QUAKE_COLUMNS,
                                          RAW_WEATHER_COLUMNS)

WEATHER_MEASURES = ("max_temp", "min_temp", "precipitation", "snow", "avg_wind_speed")
QUAKE_MEASURES = ("magnitude", "depth", "gap", "rms")


def require_columns(df: DataFrame, columns: Iterable[str], what: str = "input") -> None:
    """Raise, naming every missing column, if ``df`` lacks any of ``columns``."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise ValueError(f"{what} is missing required columns: {', '.join(missing)}")


def fill_missing(c: str, value: float | None) -> Column:
    """Null or NaN becomes ``value``; ``None`` keeps the gap as null."""
    x = F.col(c)
    if value is None:
        return F.when(~F.isnan(x), x)
    return F.when(x.isNull() | F.isnan(x), F.lit(value)).otherwise(x)


def _in_range(c: str, low: float, high: float, allow_null: bool) -> Column:
    cond = F.col(c).between(low, high)
    return (F.col(c).isNull() | cond) if allow_null else cond


def conform_weather(raw: DataFrame) -> DataFrame:
    """Rename raw daily weather columns to the lake's names."""
    require_columns(raw, RAW_WEATHER_COLUMNS, "raw weather")
    extra = [c for c in ("humidity", "pressure") if c in raw.columns]
    return raw.select(
        F.col("obs_id"), F.col("DATE").alias("date"), F.col("STATION").alias("station_id"),
        F.col("TMAX").alias("max_temp"), F.col("TMIN").alias("min_temp"),
        F.col("PRCP").alias("precipitation"), F.col("SNOW").alias("snow"),
        F.col("AWND").alias("avg_wind_speed"), F.col("LATITUDE").alias("latitude"),
        F.col("LONGITUDE").alias("longitude"),
        F.col("INGESTION_TIMESTAMP").alias("ingestion_timestamp"), *extra)


def filter_weather_ranges(df: DataFrame, allow_null: bool = False) -> DataFrame:
    """Keep rows whose five measures lie in their closed validity ranges
    (null passes only with ``allow_null``)."""
    keep = None
    for c, (low, high) in rules.WEATHER_RANGES.items():
        cond = _in_range(c, low, high, allow_null)
        keep = cond if keep is None else keep & cond
    return df.where(keep)


def derive_weather_fields(df: DataFrame) -> DataFrame:
    """``avg_temp`` as the mean of max and min, and the date's calendar parts."""
    d = F.col("date")
    return df.withColumns({
        "avg_temp": (F.col("max_temp") + F.col("min_temp")) / 2,
        "year": F.year(d), "month": F.month(d), "day": F.dayofmonth(d)})


def clean_weather(raw: DataFrame, fill_value: float | None = 0.0) -> DataFrame:
    """Silver weather: renamed, imputed, range-checked, with ``avg_temp`` and
    calendar parts.

    Missing measures become ``fill_value`` *before* the range checks, so a
    missing reading passes them.  With ``fill_value=None`` gaps stay null and
    the checks let them through.  Swapped max and min are not repaired;
    positions, humidity and pressure are not checked.
    """
    df = conform_weather(raw)
    df = df.withColumns({c: fill_missing(c, fill_value) for c in WEATHER_MEASURES})
    return derive_weather_fields(filter_weather_ranges(df, allow_null=fill_value is None))


def conform_quakes(raw: DataFrame) -> DataFrame:
    """Rename raw catalogue columns; trim spaces around places.

    A catalogue without ``severity`` gets one derived from magnitude.
    """
    require_columns(raw, RAW_QUAKE_COLUMNS, "raw earthquakes")
    severity = (F.col("severity").cast("int") if "severity" in raw.columns
                else rules.severity_from_magnitude("magnitude"))
    return raw.select(
        F.col("earthquake_id").alias("quake_id"), F.col("magnitude"),
        F.trim(F.col("place")).alias("location"), F.col("time").alias("timestamp"),
        "longitude", "latitude", "depth", "gap", "rms", "ingestion_timestamp",
        severity.alias("severity"))


def filter_quake_ranges(df: DataFrame, allow_null_measures: bool = False) -> DataFrame:
    """Keep physically possible quakes: magnitude, depth and coordinates in
    their closed ranges.  A null position always drops."""
    keep = None
    for c, (low, high) in rules.QUAKE_RANGES.items():
        cond = _in_range(c, low, high, allow_null_measures and c in ("magnitude", "depth"))
        keep = cond if keep is None else keep & cond
    return df.where(keep)


def clean_quakes(raw: DataFrame, fill_value: float | None = 0.0) -> DataFrame:
    """Silver earthquakes: renamed, imputed, range-checked, with UTC calendar
    parts and the four-level intensity label."""
    df = conform_quakes(raw)
    df = df.withColumns({c: fill_missing(c, fill_value) for c in QUAKE_MEASURES})
    ts = F.col("timestamp")
    return filter_quake_ranges(df, fill_value is None).select(
        "quake_id", "magnitude", "location", "timestamp", "longitude", "latitude",
        "depth", "gap", "rms", "ingestion_timestamp",
        timeparts.utc_year(ts).alias("year"), timeparts.utc_month(ts).alias("month"),
        timeparts.utc_day(ts).alias("day"), "severity",
        rules.quake_intensity("magnitude").alias("intensity"))


def with_region(quakes: DataFrame) -> DataFrame:
    """Add the box ``region`` of each earthquake."""
    return quakes.withColumn("region", rules.assign_region("latitude", "longitude"))


# ---------------------------------------------------------------- feed

def flatten_feed(documents: DataFrame, ingest_date=None,
                 keep: Sequence[str] = ("snapshot_id", "file_name")) -> DataFrame:
    """One row per feature of every feed document.

    Every property keeps its name except ``time``, renamed ``time_ms``;
    ``event_time`` is that epoch-millisecond value as an instant, and
    ``longitude``, ``latitude``, ``depth_km`` are the coordinate elements
    (null where absent).  Documents landed twice give repeated rows; a
    document without features gives none.
    """
    carried = [c for c in keep if c in documents.columns]
    feats = documents.select(*carried, F.explode("features").alias("f"))
    props = [F.col(f"f.properties.{p}").alias("time_ms" if p == "time" else p)
             for p in FEED_PROPERTY_FIELDS]
    coords = F.col("f.geometry.coordinates")
    out = feats.select(
        *carried, F.col("f.id").alias("event_id"), *props, coords.alias("coords"),
        F.timestamp_millis(F.col("f.properties.time")).alias("event_time"),
        F.get(coords, 0).alias("longitude"), F.get(coords, 1).alias("latitude"),
        F.get(coords, 2).alias("depth_km"))
    if ingest_date is not None:
        out = out.withColumn("ingest_date", F.lit(ingest_date).cast("date"))
    return out


def normalize_feed_quakes(flat: DataFrame, dedupe: bool = True) -> DataFrame:
    """Typed silver earthquakes from flattened feed features.

    Features without a position are dropped.  With ``dedupe`` each event id
    keeps its latest version (greatest ``updated``); this is a grouped
    ``max_by`` with partial aggregation, so an event repeated across many
    polls never concentrates in one task.
    """
    rows = flat.where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull())
    fields = F.struct(
        F.col("mag").cast("double").alias("magnitude"),
        F.col("event_time"), F.col("latitude").cast("double").alias("latitude"),
        F.col("longitude").cast("double").alias("longitude"),
        F.col("depth_km").cast("double").alias("depth_km"),
        F.col("place"), F.col("updated"))
    if dedupe:
        rows = (rows.where(F.col("event_id").isNotNull())
                .groupBy("event_id")
                .agg(F.max_by(fields, F.struct(F.col("updated"))).alias("v")))
    else:
        rows = rows.select("event_id", fields.alias("v"))
    return rows.select(
        "event_id", "v.magnitude", "v.event_time",
        timeparts.utc_date(F.col("v.event_time")).alias("date"),
        "v.latitude", "v.longitude", "v.depth_km", "v.place", "v.updated")


# ---------------------------------------------------------------- quality

def data_quality(raw: DataFrame, as_of: datetime, fresh_days: int = 7) -> DataFrame:
    """Shares of raw weather rows that are complete, valid, consistent and
    fresh, measured before any imputation.  One row; shares in [0, 1]."""
    require_columns(raw, RAW_WEATHER_COLUMNS, "raw weather")
    raw_names = {"max_temp": "TMAX", "min_temp": "TMIN", "precipitation": "PRCP",
                 "snow": "SNOW", "avg_wind_speed": "AWND"}
    complete = None
    valid = None
    for lake_name, raw_name in raw_names.items():
        x = F.col(raw_name)
        ok = x.isNotNull() & ~F.isnan(x)
        complete = ok if complete is None else complete & ok
        low, high = rules.WEATHER_RANGES[lake_name]
        inside = x.between(low, high)
        valid = inside if valid is None else valid & inside
    consistent = F.col("TMIN") <= F.col("TMAX")
    cutoff = F.lit(as_of).cast("timestamp") - F.make_dt_interval(F.lit(fresh_days))
    fresh = F.col("INGESTION_TIMESTAMP") >= cutoff
    total = F.count(F.lit(1))

    def share(cond: Column) -> Column:
        return F.try_divide(F.count_if(F.coalesce(cond, F.lit(False))).cast("double"), total)

    return raw.agg(total.alias("total_rows"), share(complete).alias("completeness"),
                   share(valid).alias("validity"), share(consistent).alias("consistency"),
                   share(fresh).alias("freshness"))
