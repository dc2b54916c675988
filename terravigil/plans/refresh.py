"""Keeping the daily weather-and-earthquake table up to date.

    python -m terravigil.plans.refresh --tables /data/raw --lake /data/lake

A run looks at the rows landed since the run before it, finds the days that they
concern, however old, and computes those days anew from everything landed so far.
It writes only these days, as one more run of the dataset: what earlier runs wrote
stays as it is, and readers take each day from the latest run that has it.  A run
that breaks off is never read, and the next one starts where the last complete one
ended.
"""

from __future__ import annotations

import argparse
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terravigil.functions import timeparts
from terravigil.operators import aggregates, cleaning
from terravigil.plans import tables
from terravigil.session import work_dir
from terravigil.sources import lake

DATASET = "daily"
#: What a run notes about each day beside the table's own columns.
NOTES = ("new_weather_rows", "new_quake_rows", "is_new_day")


def refresh_id(upto: datetime) -> str:
    """The run that takes in all rows landed before ``upto``; ids sort by that instant."""
    return upto.astimezone(timezone.utc).strftime("%Y%m%dT%H%M%S_%f")


def read_daily(spark: SparkSession, root: str) -> DataFrame:
    """The table as it is now: each day from the latest run that has it."""
    return lake.read_latest_by(spark, root, DATASET, "date").drop(*NOTES)


def run_daily_refresh(raw_weather: DataFrame, raw_quakes: DataFrame, root: str, upto: datetime) -> bool:
    """Take in the rows landed before ``upto``; returns whether there was anything left to do.

    The first run builds the whole table.  Repeating a run, or asking for an instant
    that the table has passed, changes nothing.  Rows without a landing time are never
    taken.
    """
    spark, run_id = raw_weather.sparkSession, refresh_id(upto)
    runs = lake.complete_runs(spark, root, DATASET)
    if runs and run_id <= runs[-1]:
        return False
    end = F.lit(upto).cast("timestamp")
    weather = cleaning.clean_weather(raw_weather.where(F.col("INGESTION_TIMESTAMP") < end))
    quakes = (cleaning.clean_quakes(raw_quakes.where(F.col("ingestion_timestamp") < end))
              .withColumn("date", timeparts.utc_date("timestamp")))

    def landed(rows: DataFrame, name: str) -> DataFrame:
        if runs:
            last = datetime.strptime(runs[-1], "%Y%m%dT%H%M%S_%f").replace(tzinfo=timezone.utc)
            rows = rows.where(F.col("ingestion_timestamp") >= F.lit(last).cast("timestamp"))
        return rows.groupBy("date").agg(F.count(F.lit(1)).alias(name))

    none = F.lit(0).cast("long")
    counts = landed(weather, "new_weather_rows").join(landed(quakes, "new_quake_rows"), "date", "full").select(
        "date", F.coalesce("new_weather_rows", none).alias("new_weather_rows"),
        F.coalesce("new_quake_rows", none).alias("new_quake_rows"))
    # One row per day.  Written first, so that its size is known when the rows of those days are picked.
    path = lake.write_table(counts, work_dir(spark, "days-concerned"))
    days = spark.read.schema(counts.schema).parquet(path)
    if runs:
        old = read_daily(spark, root).select("date", F.lit(False).alias("is_new_day"))
        noted = days.join(old, "date", "left").withColumn("is_new_day", F.coalesce("is_new_day", F.lit(True)))
    else:
        noted = days.withColumn("is_new_day", F.lit(True))
    concerned = days.select("date")
    fresh = aggregates.cross_daily(
        aggregates.weather_daily(weather.join(concerned, "date", "left_semi")),
        aggregates.quake_daily(quakes.join(concerned, "date", "left_semi")))
    lake.write_snapshot(fresh.join(noted, "date"), root, DATASET, run_id)
    return True


def read_refreshed_days(spark: SparkSession, root: str, upto: datetime) -> DataFrame:
    """The days that one run wrote, with the rows that had landed for each."""
    return lake.read_snapshots(spark, root, DATASET, run_id=refresh_id(upto))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--tables", required=True, help="folder of <table>.parquet inputs")
    parser.add_argument("--lake", required=True, help="lake root that holds the table")
    parser.add_argument("--upto", default=None, help="take rows landed before this instant, ISO-8601 (default: now)")
    args = parser.parse_args(argv)
    upto = datetime.fromisoformat(args.upto) if args.upto else datetime.now(timezone.utc)
    spark = SparkSession.builder.appName("terravigil-refresh").getOrCreate()
    run_daily_refresh(tables.load(spark, args.tables, tables.WEATHER_OBS),
                      tables.load(spark, args.tables, tables.QUAKE_EVENTS), f"{args.lake}/gold",
                      upto if upto.tzinfo else upto.replace(tzinfo=timezone.utc))


if __name__ == "__main__":
    main()
