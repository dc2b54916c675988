"""Physical plans of the named queries: no Python evaluation, no cartesian
products, and scans read only the columns they need."""

import os
import re

import pytest

from terravigil.plans import (alert_queries, anomaly_queries, cleaning_queries, daily_queries,
                              dashboard_queries, stats_queries, trend_queries)

LAZY = {
    name: getattr(m, name)
    for m in (cleaning_queries, daily_queries, anomaly_queries, trend_queries, dashboard_queries,
              stats_queries, alert_queries)
    for name in dir(m)
    if not name.startswith("_") and callable(getattr(m, name))
    and getattr(getattr(m, name), "__module__", "") == m.__name__
    and name not in ("parsed_alerts", "alert_stream_archive")
}


def _plan(df, capsys, mode="formatted") -> str:
    capsys.readouterr()
    df.explain(mode)
    return capsys.readouterr().out


@pytest.mark.parametrize("name", sorted(LAZY))
def test_no_python_and_no_cartesian_product(spark, data_root, capsys, name):
    df = LAZY[name](spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df, capsys)
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                 "BroadcastNestedLoopJoin", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan, f"{name} plans {node}"


def test_weather_scan_is_pruned(spark, data_root, capsys):
    df = daily_queries.daily_cross_aggregation(spark, os.path.join(data_root, "sf0.001"))
    schemas = "".join(re.findall(r"ReadSchema: struct<[^>]*>", _plan(df, capsys)))
    assert "TMAX" in schemas
    for unused in ("humidity", "pressure", "INGESTION_TIMESTAMP", "LATITUDE"):
        assert unused not in schemas


def test_station_windows_run_per_block(spark, data_root, capsys):
    df = anomaly_queries.anomaly_detection(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df, capsys, "extended")
    windows = re.findall(r"Window \[.*\]", plan)
    assert any("_block" in w for w in windows), "the trailing frame is evaluated per station block"


@pytest.mark.parametrize("name", ["anomaly_detection", "precipitation_anomalies"])
def test_short_stations_are_shuffled_once(spark, data_root, capsys, name):
    df = LAZY[name](spark, os.path.join(data_root, "sf0.001"))
    df.collect()
    ran = _plan(df, capsys, "simple").split("== Initial Plan ==")[0]
    assert ran.count("Exchange hashpartitioning") == 1 and "Join" not in ran
