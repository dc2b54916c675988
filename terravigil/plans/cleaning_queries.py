"""Named queries of the landing and cleaning stages.

Each takes a session and a folder of input tables and returns a DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from terravigil.operators import cleaning
from terravigil.plans import tables
from terravigil.sources import landing


def silver_cleaning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw weather observations cleaned into the silver layer."""
    return tables.silver_weather(spark, tables_dir)


def quake_silver_cleaning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw earthquake records cleaned into the silver layer."""
    return tables.silver_quakes(spark, tables_dir)


def silver_normalization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed CSV files of differing layouts normalised to one silver schema."""
    return landing.normalize_landed_weather(tables.load(spark, tables_dir, tables.LANDED_CSV_LINES))


def feed_quake_normalization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Polled feed features turned into typed quakes, one current version per event."""
    feed = tables.load(spark, tables_dir, tables.QUAKE_FEED)
    return cleaning.normalize_feed_quakes(cleaning.flatten_feed(feed))


def first_available_source(spark: SparkSession, tables_dir: str,
                           order: Sequence[str] | None = None) -> DataFrame:
    """Rows of the first usable landed weather file, trying files in a given or in name order."""
    lines = tables.load(spark, tables_dir, tables.LANDED_CSV_LINES)
    return landing.first_available(lines, order)


def data_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completeness, validity, consistency and freshness of raw weather rows."""
    raw = tables.load(spark, tables_dir, tables.WEATHER_OBS)
    return cleaning.data_quality(raw, tables.DEFAULT_AS_OF)


# ---------------------------------------------------------------- reference SQL

SILVER_CLEANING_SQL = tables.with_silver("SELECT * FROM w")

QUAKE_SILVER_CLEANING_SQL = tables.with_silver("SELECT * FROM q", weather=False, quakes=True)

DATA_QUALITY_SCORES_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS total_rows,
  count(*) FILTER (WHERE "TMAX" IS NOT NULL AND NOT isnan("TMAX") AND "TMIN" IS NOT NULL
    AND NOT isnan("TMIN") AND "PRCP" IS NOT NULL AND NOT isnan("PRCP") AND "SNOW" IS NOT NULL
    AND NOT isnan("SNOW") AND "AWND" IS NOT NULL AND NOT isnan("AWND"))
    / count(*) AS completeness,
  count(*) FILTER (WHERE "TMAX" BETWEEN -50 AND 60 AND "TMIN" BETWEEN -50 AND 60
    AND "PRCP" BETWEEN 0 AND 1000 AND "SNOW" BETWEEN 0 AND 500 AND "AWND" BETWEEN 0 AND 200)
    / count(*) AS validity,
  count(*) FILTER (WHERE "TMIN" <= "TMAX") / count(*) AS consistency,
  count(*) FILTER (WHERE "INGESTION_TIMESTAMP" >= {tables.AS_OF_SQL} - INTERVAL 7 DAY)
    / count(*) AS freshness
FROM weather_obs
"""

FEED_QUAKE_NORMALIZATION_SQL = """
WITH f AS (SELECT unnest(features) AS f FROM quake_feed),
p AS (
  SELECT f.id AS event_id, f.properties.mag AS magnitude,
         timezone('UTC', epoch_ms(f.properties.time)) AS event_time,
         f.geometry.coordinates[2] AS latitude, f.geometry.coordinates[1] AS longitude,
         f.geometry.coordinates[3] AS depth_km, f.properties.place AS place,
         f.properties.updated AS updated
  FROM f)
SELECT event_id, magnitude, event_time, CAST(timezone('UTC', event_time) AS DATE) AS "date",
       latitude, longitude, depth_km, place, updated
FROM p
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND event_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY updated DESC NULLS LAST) = 1
"""
