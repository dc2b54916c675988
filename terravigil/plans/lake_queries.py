"""Named queries of the lake's storage: landing, conversion, profiling and
inventory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from terravigil.functions.schemas import FEED_PROPERTY_FIELDS
from terravigil.operators import cleaning
from terravigil.plans import tables
from terravigil.plans.jobs import run_ingest_job
from terravigil.session import work_dir
from terravigil.sources import lake

#: Ingestion day stamped by the landing query.
DEFAULT_INGEST_DATE = date(2025, 1, 1)
CONVERSION_COLUMNS = ("earthquake_id", "magnitude", "place", "time", "depth")


def landed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the raw inputs into a fresh lake and return the flattened feed.

    Recognised CSV layouts are landed as raw Parquet tables (one per header
    layout), rejected files are reported, and the feed is appended under
    the ingestion date.
    """
    root = work_dir(spark, "landing")
    lines = tables.load(spark, tables_dir, tables.LANDED_CSV_LINES)
    feed = tables.load(spark, tables_dir, tables.QUAKE_FEED)
    run_ingest_job(lines, feed, root, DEFAULT_INGEST_DATE)
    return cleaning.flatten_feed(feed, DEFAULT_INGEST_DATE)


def dataset_conversion(spark: SparkSession, tables_dir: str, fmt: str = "csv",
                       compress: bool = True) -> DataFrame:
    """Export the earthquake catalogue and read it back with its schema."""
    df = tables.load(spark, tables_dir, tables.QUAKE_EVENTS).select(*CONVERSION_COLUMNS)
    path = work_dir(spark, f"export-{fmt}")
    lake.convert_dataset(df, path, fmt, compress)
    return lake.load_dataset(spark, path, fmt, df.schema)


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns, types and counts of the raw weather table."""
    return lake.profile_table(tables.load(spark, tables_dir, tables.WEATHER_OBS))


def lake_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Datasets of the input folder with file counts and byte totals."""
    return lake.lake_inventory(spark, tables_dir)


def run_snapshot_history(spark: SparkSession, tables_dir: str, which: str = "all") -> DataFrame:
    """Two runs of the cleaned earthquakes, read back: all of them or the latest."""
    root = work_dir(spark, "snapshots")
    quakes = tables.silver_quakes(spark, tables_dir).select("quake_id", "magnitude", "timestamp")
    for run_id in ("r1", "r2"):
        lake.write_snapshot(quakes, root, "quakes", run_id)
    return lake.read_snapshots(spark, root, "quakes", which, with_run=True).select(
        "run_id", "quake_id", "magnitude", "timestamp")


# ---------------------------------------------------------------- reference SQL

def _landed_feature_sql() -> str:
    props = ",\n       ".join(
        f'f.properties."{p}" AS "{"time_ms" if p == "time" else p}"' for p in FEED_PROPERTY_FIELDS)
    return f"""
WITH d AS (SELECT snapshot_id, file_name, unnest(features) AS f FROM quake_feed)
SELECT snapshot_id, file_name, f.id AS event_id,
       {props},
       f.geometry.coordinates AS coords,
       timezone('UTC', epoch_ms(f.properties."time")) AS event_time,
       f.geometry.coordinates[1] AS longitude, f.geometry.coordinates[2] AS latitude,
       f.geometry.coordinates[3] AS depth_km, DATE '{DEFAULT_INGEST_DATE.isoformat()}' AS ingest_date
FROM d
"""


LANDED_INGEST_SQL = _landed_feature_sql()

DATASET_CONVERSION_SQL = f"SELECT {', '.join(CONVERSION_COLUMNS)} FROM quake_events"

RUN_SNAPSHOT_HISTORY_SQL = tables.with_silver("""
SELECT run_id, quake_id, magnitude, "timestamp" FROM q, (VALUES ('r1'), ('r2')) runs(run_id)
""", weather=False, quakes=True)
