"""Alert parsing, quarantine, publishing and the restartable archive stream."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from terravigil.functions.schemas import ALERT_FIELDS, MESSAGE_SCHEMA
from terravigil.streaming import alerts

BROKER = dt.datetime(2024, 5, 1, 12, 0, 0)


def _messages(spark, values, start=0):
    rows = [(None, None if v is None else v.encode("utf-8"), "climate-alerts", 0, start + i, BROKER, 0)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


# Made-up alert messages for the test, including a retry, a test message,
# truncated JSON, a non-object, a null value and payload times with offsets.
GOOD = {"alert_id": "a1", "type": "Séisme", "severity": 3, "region": "Côte Nord",
        "latitude": 50.5, "longitude": -66.25, "timestamp": "2024-04-30T23:30:00-02:00",
        "magnitude": 4.2, "unknown_extra": 1}
VALUES = [
    json.dumps(GOOD),
    json.dumps(GOOD),
    json.dumps({"alert_id": "a2", "type": "Tempête", "timestamp": "2024-05-01T10:00:00"}),
    json.dumps({"test": True, "message": "connectivity check"}),
    '{"alert_id": "a3", "type": "Inond',
    "[1, 2]",
    None,
    json.dumps({"alert_id": "a4", "severity": 1, "region": "sierra alta ", "timestamp": "n/a"}),
]


def test_parse_is_permissive(spark):
    rows = alerts.parse_alerts(_messages(spark, VALUES), keep=("offset",)).orderBy("offset").collect()
    assert len(rows) == len(VALUES)
    assert rows[0].alert_id == "a1" and rows[0].severity == 3 and rows[0].magnitude == 4.2
    assert rows[2].type == "Tempête" and rows[2].severity is None
    assert all(rows[i].alert_id is None for i in (3, 4, 5, 6))


def test_stamp_uses_payload_time_in_utc(spark):
    rows = alerts.archive_rows(_messages(spark, VALUES)).select(
        "alert_id", "year", "month", "day", "hour").collect()
    by_id = {r.alert_id: r for r in rows if r.alert_id}
    assert (by_id["a1"].year, by_id["a1"].month, by_id["a1"].day, by_id["a1"].hour) == (
        "2024", "05", "01", "01")
    assert (by_id["a2"].day, by_id["a2"].hour) == ("01", "10")
    assert by_id["a4"].year is None


def test_quarantine_reasons(spark):
    rows = alerts.split_quarantine(_messages(spark, VALUES)).orderBy("offset").collect()
    assert [(r.offset, r.reason) for r in rows] == [
        (3, "no_alert_id"), (4, "unparsable"), (5, "unparsable"), (6, "null_value")]
    assert rows[-1].raw_value is None and rows[0].raw_value.startswith("{")


def test_defaults_filter_and_views(spark):
    parsed = alerts.valid_alerts(alerts.parse_alerts(_messages(spark, VALUES), keep=("offset",)))
    d = alerts.default_alert_fields(parsed)
    row = d.where("alert_id = 'a2'").first()
    assert (row.region, row.severity, row.latitude, row.source) == ("Inconnu", 1, 0.0, "HDFS")
    assert row.description == "Alerte non spécifiée"
    assert alerts.filter_alerts(d, 2).count() == 2
    assert alerts.filter_alerts(d, 1, types=["Temp"]).count() == 1
    assert alerts.filter_alerts(d, 1, regions=["Sierra"]).count() == 0
    assert alerts.filter_alerts(d, 1, regions=["sierra"]).count() == 1
    k = alerts.alert_kpis(parsed).first()
    assert (k.alert_count, k.top_type) == (4, "Séisme")
    latest = alerts.latest_alerts(parsed, 3).collect()
    assert [r.alert_id for r in latest] == ["a2", "a1", "a1"] and latest[0].rank == 1


def test_encoded_alerts_round_trip(spark):
    parsed = alerts.valid_alerts(alerts.parse_alerts(_messages(spark, VALUES)))
    stored = alerts.default_alert_fields(parsed)
    encoded = alerts.encode_alerts(stored)
    assert encoded.where(F.col("key").isNotNull()).count() == 0
    back = alerts.parse_alerts(encoded.select("value")).select(*stored.columns)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, stored.collect()), key=str)
    doc = json.loads(encoded.first().value.decode("utf-8"))
    assert isinstance(doc["severity"], int)


def test_archive_stream_is_exactly_once_across_restarts(spark, tmp_path):
    source = tmp_path / "incoming"
    source.mkdir()
    _messages(spark, VALUES[:4]).write.parquet(str(source / "batch1"))
    archive, ckpt = str(tmp_path / "archive"), str(tmp_path / "ckpt")

    def run():
        stream = alerts.replay_message_files(spark, str(source / "*"))
        q = alerts.archive_alerts(alerts.archive_rows(stream), archive, ckpt, available_now=True)
        q.awaitTermination()

    run()
    assert alerts.read_archive(spark, archive).count() == 4
    run()  # nothing new: nothing written twice
    assert alerts.read_archive(spark, archive).count() == 4
    _messages(spark, VALUES[4:], start=4).write.parquet(str(source / "batch2"))
    run()
    back = alerts.read_archive(spark, archive)
    assert back.count() == len(VALUES)
    assert dict(back.dtypes)["year"] == "string"
    late = back.where("alert_id = 'a1'").select("year", "month", "day").distinct().collect()
    assert [tuple(r) for r in late] == [("2024", "05", "01")]
    assert set(ALERT_FIELDS) <= set(back.columns)


def test_quake_alerts(spark):
    t = dt.datetime(2020, 1, 1)
    q = spark.createDataFrame([("q1", 4.5, 45.0, -120.0, 10.0, t, 2), ("q2", 4.6, 60.0, -150.0, 5.0, t, None)],
                              "quake_id string, magnitude double, latitude double, longitude double, "
                              "depth double, timestamp timestamp, severity int")
    rows = alerts.quake_alerts(q).collect()
    assert [(r.alert_id, r.region, r.type, r.source) for r in rows] == [("q2", "Alaska", "Séisme", "USGS")]


def test_archive_and_console_run_as_independent_queries(spark, tmp_path, capsys):
    source = tmp_path / "incoming"
    source.mkdir()
    _messages(spark, VALUES[:3]).write.parquet(str(source / "b1"))
    stream = alerts.replay_message_files(spark, str(source / "*"))
    queries = alerts.run_alert_archive(spark, stream, str(tmp_path / "archive"),
                                       str(tmp_path / "ckpt"), console=True, available_now=True)
    assert len(queries) == 2 and len({q.id for q in queries}) == 2
    assert os.path.isdir(tmp_path / "ckpt" / "archive") and os.path.isdir(tmp_path / "ckpt" / "console")
    assert alerts.read_archive(spark, str(tmp_path / "archive")).count() == 3


def test_filters_run_on_a_stream_too(spark, tmp_path):
    source = tmp_path / "incoming"
    source.mkdir()
    _messages(spark, VALUES).write.parquet(str(source / "b1"))
    stream = alerts.replay_message_files(spark, str(source / "*"))
    assert stream.isStreaming
    selected = alerts.filter_alerts(
        alerts.default_alert_fields(alerts.valid_alerts(alerts.parse_alerts(stream))), 2, ["Séisme"])
    q = (selected.writeStream.format("memory").queryName("filtered_alerts")
         .option("checkpointLocation", str(tmp_path / "ckpt")).trigger(availableNow=True).start())
    q.awaitTermination()
    got = spark.sql("SELECT alert_id FROM filtered_alerts").collect()
    assert [r.alert_id for r in got] == ["a1", "a1"]


def test_published_files_read_back_as_messages(spark, tmp_path):
    parsed = alerts.valid_alerts(alerts.parse_alerts(_messages(spark, VALUES)))
    encoded = alerts.encode_alerts(alerts.default_alert_fields(parsed))
    path = alerts.publish_to_files(encoded, str(tmp_path / "topic"))
    alerts.publish_to_files(encoded, path)
    back = spark.read.parquet(path)
    assert back.count() == 2 * encoded.count()
    again = alerts.valid_alerts(alerts.parse_alerts(back))
    assert again.count() == back.count()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_archive_query_equals_batch_parse(spark, data_root, scale):
    from terravigil.plans import alert_queries, tables
    folder = os.path.join(data_root, scale)
    if not os.path.isdir(folder):
        folder = os.path.join(os.path.dirname(data_root.rstrip("/")), scale)
    streamed = alert_queries.alert_stream_archive(spark, folder).drop("processing_timestamp")
    batch = alerts.archive_rows(tables.load(spark, folder, tables.ALERT_MESSAGES)).drop(
        "processing_timestamp").select(*streamed.columns)
    assert sorted(map(tuple, streamed.collect()), key=str) == sorted(map(tuple, batch.collect()), key=str)
