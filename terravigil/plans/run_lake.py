"""Run the lake's batch jobs end to end.

    python -m terravigil.plans.run_lake --tables /data/raw --lake /data/lake

Lands raw inputs, cleans them, then builds the daily, anomaly, trend, risk
and long-term layers, each downstream job reading the latest complete run of
the silver layer.  Every output is a new run stamped with ``--run-id``.
"""

from __future__ import annotations

import argparse
import json
from datetime import date, datetime, timezone

from pyspark.sql import SparkSession

from terravigil.plans import jobs, tables
from terravigil.sources import lake


def run_all(spark: SparkSession, tables_dir: str, root: str, run_id: str,
            as_of: datetime, ingest_date: date) -> dict:
    def load(name):
        return tables.load(spark, tables_dir, name)
    out = {"ingest": jobs.run_ingest_job(load(tables.LANDED_CSV_LINES), load(tables.QUAKE_FEED),
                                         root, ingest_date)}
    out["normalization"] = jobs.run_normalization_job(
        load(tables.LANDED_CSV_LINES), load(tables.QUAKE_FEED), root, run_id)
    out["cleaning"] = jobs.run_cleaning_job(load(tables.WEATHER_OBS), load(tables.QUAKE_EVENTS),
                                            root, run_id)
    out["catalogue"] = jobs.run_catalogue_job(load(tables.QUAKE_EVENTS), load(tables.QUAKE_FEED), root, run_id)
    weather = lake.read_snapshots(spark, f"{root}/silver", "weather", run_id=run_id)
    quakes = lake.read_snapshots(spark, f"{root}/silver", "quakes", run_id=run_id)
    out["daily"] = jobs.run_daily_job(weather, quakes, root, run_id)
    out["anomalies"] = jobs.run_anomaly_job(weather, quakes, root, run_id)
    out["trends"] = jobs.run_trend_job(weather, quakes, root, run_id, as_of)
    out["risk"] = jobs.run_risk_job(weather, quakes, root, run_id)
    out["long_term"] = jobs.run_long_term_job(weather, root, run_id)
    out["report"] = jobs.write_lake_report(weather, quakes, f"{root}/gold/report/run_id={run_id}",
                                           as_of)
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--tables", required=True, help="folder of <table>.parquet inputs")
    parser.add_argument("--lake", required=True, help="lake root to write under")
    parser.add_argument("--run-id", default=None, help="run stamp (default: now, UTC)")
    parser.add_argument("--ingest-date", default=None, help="landing day (default: today, UTC)")
    args = parser.parse_args(argv)
    now = datetime.now(timezone.utc)
    spark = SparkSession.builder.appName("terravigil-lake").getOrCreate()
    result = run_all(spark, args.tables, args.lake, args.run_id or lake.new_run_id(now), now,
                     date.fromisoformat(args.ingest_date) if args.ingest_date else now.date())
    print(json.dumps(result, indent=2, default=str))


if __name__ == "__main__":
    main()
