"""Earthquake reports of several sources, on small inputs worked out by hand."""

import os

import numpy as np
import pytest
from terravigil.plans import alert_queries, dashboard_queries, stats_queries, tables
from terravigil.streaming import alerts
from tests.oracle import duckdb_over


def test_each_notified_alert_is_issued_once(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    want = {i for (i,) in duckdb_over(folder).sql(alert_queries.ALERT_NOTIFICATIONS_KEYS_SQL).fetchall()}
    got = [r.alert_id for r in alert_queries.alert_notifications(spark, folder).collect()]
    assert len(got) == len(set(got)) and set(got) == want
    # The same messages again, half of them at first, change nothing after a restart.
    messages = tables.load(spark, folder, tables.ALERT_MESSAGES)
    source = str(tmp_path / "messages")
    for batch in (messages.where("offset % 2 = 0"), messages):
        batch.write.mode("append").parquet(source)
        alerts.issue_notifications(alerts.replay_message_files(spark, source), str(tmp_path / "issued"),
                                   str(tmp_path / "checkpoint"), available_now=True).awaitTermination()
    again = [r.alert_id for r in alerts.read_notifications(spark, str(tmp_path / "issued")).collect()]
    assert sorted(again) == sorted(got)


def test_named_queries_take_their_parameters(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    weak = dashboard_queries.quake_selection(spark, folder, min_mag=0.0, regions=["Autre"],
                                             intensities=["Très Faible"])
    assert {(r.region, r.intensity_fine) for r in weak.collect()} == {("Autre", "Très Faible")}
    assert dashboard_queries.weather_station_filter(spark, folder, stations=[]).count() == 0
    assert dashboard_queries.station_series(spark, folder, station="no such station").count() == 0
    every = dashboard_queries.recent_quakes(spark, folder, days=20_000, min_mag=0.0).count()
    assert every == tables.silver_quakes(spark, folder).count()
    assert stats_queries.value_histogram(spark, folder, col="depth", bins=4, by=None).count() <= 4
    assert alert_queries.alert_filter(spark, folder, min_severity=99).count() == 0
