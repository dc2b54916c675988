"""The batch jobs write every output as a complete, readable run."""

import datetime as dt
import os

import pytest

from terravigil.plans import jobs, tables
from terravigil.sources import lake


@pytest.fixture(scope="module")
def inputs(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    return d, tables.load(spark, d, tables.WEATHER_OBS), tables.load(spark, d, tables.QUAKE_EVENTS)


def test_cleaning_then_gold_jobs(spark, inputs, tmp_path):
    d, raw_w, raw_q = inputs
    root = str(tmp_path)
    out = jobs.run_cleaning_job(raw_w, raw_q, root, "r1")
    assert os.path.isdir(out["weather"]) and any(n.startswith("year=") for n in os.listdir(out["weather"]))
    w = lake.read_snapshots(spark, f"{root}/silver", "weather")
    q = lake.read_snapshots(spark, f"{root}/silver", "quakes")
    assert w.count() == tables.silver_weather(spark, d).count()
    daily = jobs.run_daily_job(w, q, root, "r1")
    cross = lake.read_snapshots(spark, f"{root}/gold", "cross_daily")
    assert set(daily) == {"weather_daily", "quake_daily", "cross_daily"}
    assert cross.count() > 0 and "weather_seismic_correlation" in cross.columns
    anomalies = jobs.run_anomaly_job(w, q, root, "r1")
    assert set(anomalies) == {"temperature", "precipitation", "seismic"}
    trends = jobs.run_trend_job(w, q, root, "r1", dt.datetime(2025, 1, 1))
    assert lake.read_snapshots(spark, f"{root}/gold/trends", "warming_rate").count() == 1
    assert os.path.isdir(trends["climate_monthly"])
    risk = jobs.run_risk_job(w, q, root, "r1")
    assert lake.read_snapshots(spark, f"{root}/gold/anomalies", "correlation_analysis").count() == 1
    assert os.path.isdir(risk["latitude"])
    long_term = jobs.run_long_term_job(w, root, "r1")
    assert lake.read_snapshots(spark, f"{root}/gold/trends", "summary").count() == 1
    assert len(long_term) == 7


def test_detector_without_rows_writes_nothing(spark, inputs, tmp_path):
    _, raw_w, raw_q = inputs
    w = tables.silver_weather(spark, inputs[0]).where("false")
    q = tables.silver_quakes(spark, inputs[0]).where("false")
    out = jobs.run_anomaly_job(w, q, str(tmp_path), "r1")
    assert out == {"temperature": None, "precipitation": None, "seismic": None}
    assert not os.path.exists(f"{tmp_path}/gold/anomalies")


def test_cleaning_job_fails_before_writing_when_columns_are_missing(spark, inputs, tmp_path):
    _, raw_w, raw_q = inputs
    with pytest.raises(ValueError, match="INGESTION_TIMESTAMP"):
        jobs.run_cleaning_job(raw_w.drop("INGESTION_TIMESTAMP"), raw_q, str(tmp_path), "r1")
    assert not os.path.exists(f"{tmp_path}/silver")


def test_ingest_job_lands_layouts_and_appends_feed(spark, inputs, tmp_path):
    d = inputs[0]
    lines = tables.load(spark, d, tables.LANDED_CSV_LINES)
    feed = tables.load(spark, d, tables.QUAKE_FEED)
    root = str(tmp_path)
    first = jobs.run_ingest_job(lines, feed, root, dt.date(2025, 1, 1))
    jobs.run_ingest_job(lines, feed, root, dt.date(2025, 1, 1))
    jobs.run_ingest_job(lines, feed, root, dt.date(2025, 1, 2))
    assert first["rejected"], "the sample holds an error page saved as CSV"
    landed = spark.read.parquet(f"{root}/raw/quake_feed")
    n = feed.selectExpr("sum(size(features))").first()[0]
    counts = {str(r.ingest_date): r["count"] for r in landed.groupBy("ingest_date").count().collect()}
    assert counts == {"2025-01-01": 2 * n, "2025-01-02": n}
    assert len([k for k in first["written"] if k.startswith("weather_csv/")]) >= 3


def test_normalization_job(spark, inputs, tmp_path):
    d = inputs[0]
    lines = tables.load(spark, d, tables.LANDED_CSV_LINES)
    feed = tables.load(spark, d, tables.QUAKE_FEED)
    out = jobs.run_normalization_job(lines, feed, str(tmp_path), "r1")
    assert out["rejected"]
    assert any(n.startswith("date=") for n in os.listdir(out["quakes"]))


def test_lake_report_is_written_as_json(spark, inputs, tmp_path):
    d = inputs[0]
    path = jobs.write_lake_report(tables.silver_weather(spark, d), tables.silver_quakes(spark, d),
                                  str(tmp_path / "report"), dt.datetime(2025, 1, 1))
    back = spark.read.json(path).first()
    assert back.noaa_stats.total_records > 0 and " to " in back.noaa_stats.date_range


def test_whole_lake_run(spark, inputs, tmp_path):
    from terravigil.plans.run_lake import run_all
    root = str(tmp_path / "lake")
    out = run_all(spark, inputs[0], root, "20250101_000000", dt.datetime(2025, 1, 1),
                  dt.date(2025, 1, 1))
    assert set(out) == {"ingest", "normalization", "cleaning", "catalogue", "daily", "anomalies", "trends",
                        "risk", "long_term", "report"}
    summary = lake.read_snapshots(spark, f"{root}/gold/trends", "summary").first()
    assert summary.nb_stations > 0
    assert spark.read.json(out["report"]).count() == 1


def test_anomaly_job_outputs_equal_the_queries(spark, inputs, tmp_path):
    from terravigil.operators import anomalies
    d = inputs[0]
    w, q = tables.silver_weather(spark, d), tables.silver_quakes(spark, d)
    jobs.run_anomaly_job(w, q, str(tmp_path), "r1")
    for name, direct in (("temperature", anomalies.temperature_anomalies(w)),
                         ("precipitation", anomalies.precipitation_anomalies(w))):
        stored = lake.read_snapshots(spark, f"{tmp_path}/gold/anomalies", name)
        assert sorted(map(tuple, stored.select(*direct.columns).collect()), key=str) == \
            sorted(map(tuple, direct.collect()), key=str)
