"""Batch jobs of the lake: raw -> silver -> gold.

Each job composes operators, persists every output as a new stamped run
(``sources.lake.write_snapshot``) and returns the paths it wrote.  Jobs hand
over through written tables: a downstream job reads the latest complete run
of its input, which also cuts the lineage, so an executor lost late in a
long chain never forces the chain to be recomputed from raw files.

Layout under a lake ``root``::

    raw/weather_csv/<layout>/         one raw table per CSV header layout
    raw/quake_feed/ingest_date=.../   flattened feed features, appended
    silver/<name>/run_id=.../         cleaned tables
    gold/<name>/run_id=.../           aggregates, anomalies, trends, reports
"""

from __future__ import annotations

import logging
import re
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from terravigil.operators import aggregates, anomalies, catalogue, cleaning, explore, forecast, temperature_index, trends
from terravigil.session import ensure_checkpoint_dir, work_dir
from terravigil.sources import lake, landing

log = logging.getLogger(__name__)

#: Rejected file names named in logs and job results; the written
#: ``rejected_csv`` table lists all of them.
REJECTED_SAMPLE = 100


def _report_rejected(rejected: DataFrame) -> tuple[int, list[str]]:
    names = rejected.select("file_name").distinct()
    count = names.count()
    sample = sorted(r.file_name for r in names.orderBy("file_name").limit(REJECTED_SAMPLE).collect())
    for name in sample:
        log.warning("rejected landed file without a recognised column: %s", name)
    if count > len(sample):
        log.warning("... and %d more rejected files", count - len(sample))
    return count, sample


def _layout_name(header: list[str], key: str) -> str:
    """A readable folder name, made unique by the key of the exact header."""
    readable = re.sub(r"[^0-9A-Za-z]+", "_", "-".join(header)).strip("_").lower()[:80] or "empty"
    return f"{readable}_{key}"


def run_ingest_job(lines: DataFrame, feed_documents: DataFrame, root: str,
                   ingest_date: date) -> dict:
    """Land raw inputs.

    Every recognised CSV header layout becomes one raw Parquet table of text
    columns; files whose header has no recognised column are rejected, listed
    in ``raw/rejected_csv`` and named in the log and the result.  Feed
    documents are flattened to one row per feature and appended under
    ``ingest_date=<date>``: earlier days and earlier appends stay.
    """
    written = {}
    spark = lines.sparkSession
    # The lines are split once, into a folder per layout; each table then reads its own.
    split = work_dir(spark, "landed-cells")
    cells = landing.cells_by_layout(lines)
    lake.write_partitioned(cells, split, ["layout"])
    schema = cells.drop("layout").schema
    filled = {row.layout for row in spark.read.schema(cells.schema).parquet(split).select("layout").distinct().collect()}
    # One row per distinct header layout: a handful, whatever the data size.
    for row in landing.landed_csv_sets(lines).collect():
        name = f"weather_csv/{_layout_name(row.header, row.layout)}"
        own = (spark.read.schema(schema).parquet(f"{split}/layout={row.layout}") if row.layout in filled
               else spark.createDataFrame([], schema))
        written[name] = lake.write_table(landing.raw_csv_table(own, row.header), f"{root}/raw/{name}")
    rejected = landing.rejected_files(lines)
    lake.write_table(rejected, f"{root}/raw/rejected_csv")
    rejected_count, rejected_names = _report_rejected(rejected)
    flat = cleaning.flatten_feed(feed_documents)
    written["quake_feed"] = lake.append_by_ingest_date(flat, f"{root}/raw/quake_feed", ingest_date)
    return {"written": written, "rejected": rejected_names, "rejected_count": rejected_count}


def run_cleaning_job(raw_weather: DataFrame, raw_quakes: DataFrame, root: str,
                     run_id: str) -> dict:
    """Raw -> silver for the daily weather table and the earthquake catalogue,
    both partitioned by year and month.  Missing input columns fail the job
    before anything is written."""
    weather = cleaning.clean_weather(raw_weather)
    quakes = cleaning.clean_quakes(raw_quakes)
    return {
        "weather": lake.write_snapshot(weather, f"{root}/silver", "weather", run_id,
                                       by=("year", "month")),
        "quakes": lake.write_snapshot(quakes, f"{root}/silver", "quakes", run_id,
                                      by=("year", "month")),
    }


def run_normalization_job(lines: DataFrame, feed_documents: DataFrame, root: str,
                          run_id: str) -> dict:
    """Loosely shaped landed files -> silver: weather by year, feed quakes
    (latest version per event) by date, and the list of rejected files."""
    files = landing.rejected_files(lines)
    lake.write_snapshot(files, f"{root}/silver", "rejected_csv", run_id)
    rejected_count, rejected = _report_rejected(files)
    weather = landing.normalize_landed_weather(lines)
    quakes = cleaning.normalize_feed_quakes(cleaning.flatten_feed(feed_documents))
    return {
        "weather": lake.write_snapshot(weather, f"{root}/silver", "weather_landed", run_id,
                                       by=("year",)),
        "quakes": lake.write_snapshot(quakes, f"{root}/silver", "quakes_feed", run_id,
                                      by=("date",)),
        "rejected": rejected,
        "rejected_count": rejected_count,
    }


def run_landed_files_job(spark: SparkSession, csv_path: str, feed_path: str, root: str, run_id: str,
                         ingest_date: date) -> dict:
    """Every layer from landed files: weather CSV files under ``csv_path`` and feed
    documents, one per file, under ``feed_path``.

    Both are landed raw and normalised, and each day's weather is put beside its
    earthquakes in ``gold/landed_daily``.  File names and their order don't matter, nor
    does a document that landed twice.  Files that aren't weather data are rejected and
    named; they don't stop the run.
    """
    # Numbering lines takes a shuffle, so it is done once for all steps.
    numbered = landing.read_landed_lines(spark, csv_path)
    lines = spark.read.schema(numbered.schema).parquet(lake.write_table(numbered, work_dir(spark, "landed-lines")))
    documents = landing.read_feed_documents(spark, feed_path, multiline=True)
    out = {"ingest": run_ingest_job(lines, documents, root, ingest_date),
           "normalization": run_normalization_job(lines, documents, root, run_id)}
    weather, quakes = (
        lake.read_snapshots(spark, f"{root}/silver", name, run_id=run_id, schema=rows.schema) for name, rows in (
            ("weather_landed", landing.normalize_landed_weather(lines)),
            ("quakes_feed", cleaning.normalize_feed_quakes(cleaning.flatten_feed(documents)))))
    daily = aggregates.landed_daily(weather, quakes)
    out["daily"] = lake.write_snapshot(daily, f"{root}/gold", "landed_daily", run_id)
    return out


def run_catalogue_job(raw_quakes: DataFrame, feed_documents: DataFrame, root: str,
                      run_id: str) -> dict:
    """Catalogue and feed reports merged: the current version of each
    earthquake, and every report that a later one superseded."""
    gold = f"{root}/gold"
    reports = catalogue.quake_reports(raw_quakes, feed_documents)
    out = {"current": lake.write_snapshot(catalogue.current_reports(reports), gold,
                                          "quake_catalogue", run_id)}
    current = lake.read_snapshots(reports.sparkSession, gold, "quake_catalogue", run_id=run_id)
    out["history"] = lake.write_snapshot(catalogue.superseded_reports(reports, current), gold,
                                         "quake_history", run_id)
    return out


def run_daily_job(weather: DataFrame, quakes: DataFrame, root: str, run_id: str) -> dict:
    """Station-day weather and daily quakes (by year and month) and the
    cross-daily table (unpartitioned), each a new run readable as latest.
    The cross table is built from the written daily tables."""
    gold = f"{root}/gold"
    spark = weather.sparkSession
    out = {
        "weather_daily": lake.write_snapshot(aggregates.weather_daily(weather), gold,
                                             "weather_daily", run_id, by=("year", "month")),
        "quake_daily": lake.write_snapshot(aggregates.quake_daily(quakes), gold,
                                           "quake_daily", run_id, by=("year", "month")),
    }
    wd = lake.read_snapshots(spark, gold, "weather_daily", run_id=run_id)
    qd = lake.read_snapshots(spark, gold, "quake_daily", run_id=run_id)
    out["cross_daily"] = lake.write_snapshot(aggregates.cross_daily(wd, qd), gold,
                                             "cross_daily", run_id)
    return out


def run_anomaly_job(weather: DataFrame, quakes: DataFrame, root: str, run_id: str) -> dict:
    """Temperature and precipitation anomalies and seismic swarms by region.
    A detector with no rows writes nothing.

    Both station detectors share one pass of trailing frames: the rows on
    which either fires are checkpointed (to the shared checkpoint folder,
    which also cuts the lineage) and both outputs are read from them.
    """
    gold = f"{root}/gold/anomalies"
    ensure_checkpoint_dir(weather.sparkSession)
    frames = anomalies.station_anomaly_candidates(anomalies.station_trailing(weather)).checkpoint()
    return {
        "temperature": lake.write_snapshot(anomalies.temperature_anomalies_from(frames), gold,
                                           "temperature", run_id, skip_empty=True),
        "precipitation": lake.write_snapshot(anomalies.precipitation_anomalies_from(frames),
                                             gold, "precipitation", run_id, skip_empty=True),
        "seismic": lake.write_snapshot(anomalies.seismic_swarms(quakes), gold, "seismic",
                                       run_id, by=("region",), skip_empty=True),
    }


def run_trend_job(weather: DataFrame, quakes: DataFrame, root: str, run_id: str,
                  as_of: datetime) -> dict:
    """Monthly climate and seismic trends (by year), their yearly roll-ups
    and the global warming rate; yearly tables come from the written
    monthly ones."""
    gold = f"{root}/gold/trends"
    spark = weather.sparkSession
    out = {
        "climate_monthly": lake.write_snapshot(
            trends.climate_trends(trends.climate_monthly(weather)), gold, "climate_monthly",
            run_id, by=("year",)),
        "seismic_monthly": lake.write_snapshot(
            trends.seismic_trends(trends.seismic_monthly(quakes)), gold, "seismic_monthly",
            run_id, by=("year",)),
    }
    cm = lake.read_snapshots(spark, gold, "climate_monthly", run_id=run_id)
    sm = lake.read_snapshots(spark, gold, "seismic_monthly", run_id=run_id)
    cy = trends.climate_yearly(cm)
    out["climate_yearly"] = lake.write_snapshot(cy, gold, "climate_yearly", run_id)
    out["seismic_yearly"] = lake.write_snapshot(trends.seismic_yearly(sm), gold,
                                                "seismic_yearly", run_id)
    out["warming_rate"] = lake.write_snapshot(
        trends.global_warming_rate(lake.read_snapshots(spark, gold, "climate_yearly", run_id=run_id), as_of),
        gold, "warming_rate", run_id)
    return out


def run_risk_job(weather: DataFrame, quakes: DataFrame, root: str, run_id: str) -> dict:
    """Compound risk: scored observations with same-day quake figures (by
    year), their correlations, the high-risk rows, and latitude
    incoherence (by year)."""
    gold = f"{root}/gold/anomalies"
    spark = weather.sparkSession
    scored = anomalies.climatology_anomalies(weather)
    joined = anomalies.anomalies_with_quakes(scored, aggregates.quake_daily_stats(quakes))
    out = {"scored": lake.write_snapshot(joined, gold, "temperature_anomalies", run_id,
                                         by=("year",))}
    stored = lake.read_snapshots(spark, gold, "temperature_anomalies", run_id=run_id)
    out["correlation"] = lake.write_snapshot(anomalies.anomaly_quake_correlation(stored), gold,
                                             "correlation_analysis", run_id)
    out["high_risk"] = lake.write_snapshot(anomalies.high_risk_observations(stored), gold,
                                           "high_risk_days", run_id)
    out["latitude"] = lake.write_snapshot(anomalies.latitude_incoherence(weather),
                                          f"{root}/gold/geography", "lat_incoherent", run_id,
                                          by=("year",))
    return out


def run_long_term_job(weather: DataFrame, root: str, run_id: str) -> dict:
    """Station moving averages, yearly, decadal, seasonal and interannual
    statistics, warming rates and the one-row summary.  Tables derived from
    the yearly statistics read its written run."""
    gold = f"{root}/gold/trends"
    spark = weather.sparkSession
    out = {
        "daily_ma": lake.write_snapshot(trends.moving_average(trends.station_daily(weather)),
                                        gold, "daily_ma", run_id),
        "yearly": lake.write_snapshot(trends.station_yearly(weather), gold, "yearly", run_id),
        "decadal": lake.write_snapshot(trends.station_decadal(weather), gold, "decadal", run_id),
        "monthly_trends": lake.write_snapshot(trends.station_seasonality(weather), gold,
                                              "monthly_trends", run_id),
    }
    yearly = lake.read_snapshots(spark, gold, "yearly", run_id=run_id)
    out["variability"] = lake.write_snapshot(trends.interannual_variability(yearly), gold,
                                             "variability", run_id)
    out["warming_rates"] = lake.write_snapshot(trends.station_warming_rates(yearly), gold,
                                               "warming_rates", run_id)
    out["summary"] = lake.write_snapshot(trends.trend_summary(trends.station_yearly(weather, dates=True)), gold,
                                         "summary", run_id)
    return out


def run_forecast_job(station_daily: DataFrame, root: str, run_id: str, cutoff: date) -> dict:
    """Train the station temperature model on the days before ``cutoff`` and
    forecast the later ones.  Both are kept; the forecast reads the written model."""
    gold = f"{root}/gold/forecast"
    out = {"model": lake.write_snapshot(forecast.train(station_daily, cutoff), gold, "model", run_id)}
    model = lake.read_snapshots(station_daily.sparkSession, gold, "model", run_id=run_id)
    out["forecast"] = lake.write_snapshot(forecast.forecast(station_daily, model, cutoff), gold, "temperature", run_id)
    return out


def run_temperature_index_job(weather: DataFrame, root: str, run_id: str) -> dict:
    """Write the monthly anomaly of every grid cell, and from it that of the whole network."""
    gold = f"{root}/gold/temperature_index"
    cells = temperature_index.cell_anomalies(temperature_index.station_anomalies(weather))
    out = {"cells": lake.write_snapshot(cells, gold, "cells", run_id)}
    cells = lake.read_snapshots(weather.sparkSession, gold, "cells", run_id=run_id)
    out["network"] = lake.write_snapshot(temperature_index.network_index(cells), gold, "network", run_id)
    return out


def write_lake_report(weather: DataFrame, quakes: DataFrame, path: str, as_of: datetime) -> str:
    """The one-record lake report as JSON."""
    return lake.export_json(explore.lake_report(weather, quakes, as_of).coalesce(1), path)
