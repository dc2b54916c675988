"""Loading the lake's input tables from a folder.

A folder holds one Parquet file (or folder) per table, named after the
table.  Only the columns a query uses are read: Spark prunes the scan and
pushes filters into it.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from terravigil.operators import cleaning

WEATHER_OBS = "weather_obs"
WEATHER_STATIONS = "weather_stations"
QUAKE_EVENTS = "quake_events"
QUAKE_FEED = "quake_feed"
ALERT_MESSAGES = "alert_messages"
LANDED_CSV_LINES = "landed_csv_lines"

#: Report instant used by the named queries: the end of the lake's span.
DEFAULT_AS_OF = datetime(2025, 1, 1, tzinfo=timezone.utc)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def silver_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned weather observations (the silver layer) of a folder's raw table."""
    return cleaning.clean_weather(load(spark, tables_dir, WEATHER_OBS))


def silver_quakes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned earthquakes (the silver layer) of a folder's raw catalogue."""
    return cleaning.clean_quakes(load(spark, tables_dir, QUAKE_EVENTS))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over views named after the tables state what the named
# queries return; the test suite compares both.  Calendar parts are taken in
# UTC with ``timezone('UTC', ts)``.

SILVER_WEATHER_SQL = """
SELECT obs_id, d AS "date", st AS station_id, v_tmax AS max_temp, v_tmin AS min_temp,
       v_prcp AS precipitation, v_snow AS snow, v_awnd AS avg_wind_speed, lat AS latitude,
       lon AS longitude, ing AS ingestion_timestamp, humidity, pressure,
       (v_tmax + v_tmin) / 2 AS avg_temp,
       CAST(year(d) AS INTEGER) AS "year", CAST(month(d) AS INTEGER) AS "month",
       CAST(day(d) AS INTEGER) AS "day"
FROM (
  SELECT obs_id, "DATE" AS d, "STATION" AS st, "LATITUDE" AS lat, "LONGITUDE" AS lon,
    "INGESTION_TIMESTAMP" AS ing, humidity, pressure,
    CASE WHEN "TMAX" IS NULL OR isnan("TMAX") THEN 0.0 ELSE "TMAX" END AS v_tmax,
    CASE WHEN "TMIN" IS NULL OR isnan("TMIN") THEN 0.0 ELSE "TMIN" END AS v_tmin,
    CASE WHEN "PRCP" IS NULL OR isnan("PRCP") THEN 0.0 ELSE "PRCP" END AS v_prcp,
    CASE WHEN "SNOW" IS NULL OR isnan("SNOW") THEN 0.0 ELSE "SNOW" END AS v_snow,
    CASE WHEN "AWND" IS NULL OR isnan("AWND") THEN 0.0 ELSE "AWND" END AS v_awnd
  FROM weather_obs) r
WHERE v_tmax BETWEEN -50 AND 60 AND v_tmin BETWEEN -50 AND 60
  AND v_prcp BETWEEN 0 AND 1000 AND v_snow BETWEEN 0 AND 500
  AND v_awnd BETWEEN 0 AND 200
"""

SILVER_QUAKES_SQL = """
SELECT quake_id, magnitude, location, "timestamp", longitude, latitude, depth, gap, rms,
       ingestion_timestamp,
       CAST(year(timezone('UTC', "timestamp")) AS INTEGER) AS "year",
       CAST(month(timezone('UTC', "timestamp")) AS INTEGER) AS "month",
       CAST(day(timezone('UTC', "timestamp")) AS INTEGER) AS "day",
       severity,
       CASE WHEN magnitude < 4 THEN 'Faible' WHEN magnitude < 6 THEN 'Modéré'
            WHEN magnitude < 7 THEN 'Fort' ELSE 'Majeur' END AS intensity
FROM (
  SELECT earthquake_id AS quake_id,
    CASE WHEN magnitude IS NULL OR isnan(magnitude) THEN 0.0 ELSE magnitude END AS magnitude,
    trim(place, ' ') AS location, "time" AS "timestamp", longitude, latitude,
    CASE WHEN depth IS NULL OR isnan(depth) THEN 0.0 ELSE depth END AS depth,
    CASE WHEN gap IS NULL OR isnan(gap) THEN 0.0 ELSE gap END AS gap,
    CASE WHEN rms IS NULL OR isnan(rms) THEN 0.0 ELSE rms END AS rms,
    ingestion_timestamp, severity
  FROM quake_events) r
WHERE magnitude BETWEEN 0 AND 10 AND depth BETWEEN 0 AND 1000
  AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
"""

REGION_SQL = """CASE
  WHEN latitude BETWEEN 30 AND 50 AND longitude BETWEEN -130 AND -60 THEN 'USA_West'
  WHEN latitude BETWEEN 50 AND 70 AND longitude BETWEEN -180 AND -130 THEN 'Alaska'
  WHEN latitude BETWEEN 18 AND 30 AND longitude BETWEEN -160 AND -154 THEN 'Hawaii'
  ELSE 'Autre' END"""

FINE_INTENSITY_SQL = """CASE
  WHEN magnitude > 0 AND magnitude <= 3 THEN 'Très Faible'
  WHEN magnitude > 3 AND magnitude <= 4 THEN 'Faible'
  WHEN magnitude > 4 AND magnitude <= 5 THEN 'Léger'
  WHEN magnitude > 5 AND magnitude <= 6 THEN 'Modéré'
  WHEN magnitude > 6 AND magnitude <= 7 THEN 'Fort'
  WHEN magnitude > 7 AND magnitude <= 10 THEN 'Majeur' END"""

UTC_DATE_SQL = "CAST(timezone('UTC', \"timestamp\") AS DATE)"
AS_OF_SQL = "TIMESTAMPTZ '2025-01-01 00:00:00+00'"


def exact_sum_sql(x: str) -> str:
    """A total computed on decimals, as the queries compute it."""
    return f"CAST(sum(CAST({x} AS DECIMAL(38,10))) AS DOUBLE)"


def with_silver(body: str, weather: bool = True, quakes: bool = False) -> str:
    """Prefix ``body`` with CTEs ``w`` (silver weather) and/or ``q`` (silver quakes)."""
    ctes = []
    if weather:
        ctes.append(f"w AS ({SILVER_WEATHER_SQL})")
    if quakes:
        ctes.append(f"q AS ({SILVER_QUAKES_SQL})")
    head = "WITH " + ",\n".join(ctes)
    body = body.strip()
    if body.upper().startswith("WITH "):
        return head + ",\n" + body[5:]
    return head + "\n" + body


def rounded_mean_sql(x: str, places: int) -> str:
    """Half-even rounding of the exact mean of ``x`` (read as decimals with
    10 places), in integer arithmetic."""
    num = f"(CAST(sum(CAST({x} AS DECIMAL(38,10))) * 10000000000 AS HUGEINT) * {10 ** places})"
    den = f"(CAST(count({x}) AS HUGEINT) * 10000000000)"
    q = f"(floor({num} / {den}::DOUBLE)::HUGEINT)"
    fl = f"(CASE WHEN {num} - {q} * {den} < 0 THEN {q} - 1 ELSE {q} END)"
    r = f"({num} - {fl} * {den})"
    rounded = (f"(CASE WHEN 2 * {r} > {den} THEN {fl} + 1 "
               f"WHEN 2 * {r} = {den} AND {fl} % 2 <> 0 THEN {fl} + 1 ELSE {fl} END)")
    return f"(CASE WHEN count({x}) = 0 THEN NULL ELSE CAST({rounded} AS DOUBLE) / {10 ** places} END)"
