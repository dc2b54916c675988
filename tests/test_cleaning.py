"""Raw to silver cleaning at its edges."""

import datetime as dt

import pytest

from terravigil.operators import cleaning

RAW_W = ("obs_id long, DATE date, STATION string, TMAX double, TMIN double, PRCP double, "
         "SNOW double, AWND double, LATITUDE double, LONGITUDE double, "
         "INGESTION_TIMESTAMP timestamp, humidity double, pressure double")
TS = dt.datetime(2024, 1, 2, 3, 4, 5)


def _w(spark, rows):
    return spark.createDataFrame([(i, dt.date(2020, 1, 1), "S1 ", *r, 1.0, 2.0, TS, None, None)
                                  for i, r in enumerate(rows)], RAW_W)


def test_fill_then_filter_with_closed_bounds(spark):
    nan = float("nan")
    rows = [(60.0, -50.0, 0.0, 500.0, 200.0),     # all bounds, kept
            (None, nan, None, nan, None),         # all missing -> zeros, kept
            (60.1, 0.0, 0.0, 0.0, 0.0),           # too hot
            (0.0, 0.0, -0.1, 0.0, 0.0),           # negative rain
            (999.9, 0.0, 0.0, 0.0, 0.0),          # sentinel
            (5.0, 10.0, 1000.0, 0.0, 200.0)]      # swapped max/min kept as is
    out = cleaning.clean_weather(_w(spark, rows)).orderBy("obs_id").collect()
    assert [r.obs_id for r in out] == [0, 1, 5]
    assert out[1].max_temp == 0.0 and out[1].snow == 0.0 and out[1].avg_temp == 0.0
    assert out[2].max_temp == 5.0 and out[2].min_temp == 10.0 and out[2].avg_temp == 7.5
    assert out[0].station_id == "S1 " and (out[0].year, out[0].month, out[0].day) == (2020, 1, 1)


def test_keeping_gaps_lets_nulls_through(spark):
    out = cleaning.clean_weather(_w(spark, [(None, 1.0, 0.0, 0.0, 0.0)]), fill_value=None).collect()
    assert len(out) == 1 and out[0].max_temp is None and out[0].avg_temp is None


def test_missing_columns_are_named(spark):
    df = _w(spark, [(1.0, 1.0, 0.0, 0.0, 0.0)]).drop("TMAX", "AWND")
    with pytest.raises(ValueError, match="TMAX, AWND"):
        cleaning.clean_weather(df)


RAW_Q = ("earthquake_id string, magnitude double, place string, time timestamp, longitude double, "
         "latitude double, depth double, gap double, rms double, ingestion_timestamp timestamp, "
         "year int, month int, severity int")


def test_quakes_trim_spaces_only_and_drop_impossible(spark):
    t = dt.datetime(2020, 12, 31, 23, 30)
    rows = [("a", 4.0, "  near X\t ", t, -120.0, 35.0, None, None, None, t, 2020, 12, None),
            ("b", -0.1, "p", t, 0.0, 0.0, 1.0, 1.0, 1.0, t, 2020, 12, 1),      # negative magnitude
            ("c", None, "p", t, 0.0, 0.0, -1.0, 1.0, 1.0, t, 2020, 12, 1),     # above sea level
            ("d", 7.0, "p", t, None, None, 1.0, 1.0, 1.0, t, 2020, 12, 5),     # no position
            ("e", None, "p", t, 180.0, -90.0, 1000.0, 1.0, 1.0, t, 2020, 12, 2)]
    out = {r.quake_id: r for r in cleaning.clean_quakes(spark.createDataFrame(rows, RAW_Q)).collect()}
    assert set(out) == {"a", "e"}
    assert out["a"].location == "near X\t" and out["a"].depth == 0.0 and out["a"].severity is None
    assert out["a"].intensity == "Modéré" and out["e"].magnitude == 0.0
    assert out["e"].intensity == "Faible"


def test_severity_derived_only_when_absent(spark):
    t = dt.datetime(2020, 1, 1)
    df = spark.createDataFrame([("a", 5.5, "p", t, 0.0, 0.0, 1.0, 1.0, 1.0, t, 2020, 1, None)],
                               RAW_Q).drop("severity")
    assert cleaning.clean_quakes(df).first().severity == 3


def test_feed_keeps_latest_version_per_event(spark):
    from terravigil.functions.schemas import FEED_DOCUMENT_SCHEMA
    def feat(fid, mag, updated, coords):
        props = {f.name: None for f in FEED_DOCUMENT_SCHEMA["features"].dataType.elementType["properties"].dataType.fields}
        props.update(mag=mag, time=1_700_000_000_000, updated=updated, place="x")
        return {"type": "Feature", "id": fid, "properties": props,
                "geometry": {"type": "Point", "coordinates": coords}}
    docs = [
        {"type": "FeatureCollection", "metadata": None, "bbox": None,
         "features": [feat("e1", 2.0, 1, [10.0, 20.0, 5.0]), feat("e2", 3.0, 1, [1.0, None])]},
        {"type": "FeatureCollection", "metadata": None, "bbox": None,
         "features": [feat("e1", 2.5, 2, [10.0, 20.0]), feat("e3", None, 1, [1.0, 2.0, 3.0])]},
        {"type": "FeatureCollection", "metadata": None, "bbox": None, "features": []},
    ]
    df = spark.createDataFrame(docs, FEED_DOCUMENT_SCHEMA)
    flat = cleaning.flatten_feed(df, dt.date(2025, 1, 1))
    assert flat.count() == 4
    out = {r.event_id: r for r in cleaning.normalize_feed_quakes(flat).collect()}
    assert set(out) == {"e1", "e3"}
    assert out["e1"].magnitude == 2.5 and out["e1"].depth_km is None
    assert out["e3"].magnitude is None and out["e3"].date == dt.date(2023, 11, 14)


def test_data_quality_shares(spark):
    rows = [(1.0, 0.0, 0.0, 0.0, 0.0), (None, 0.0, 0.0, 0.0, 0.0), (70.0, 80.0, 0.0, 0.0, 0.0),
            (5.0, 9.0, 0.0, 0.0, 0.0)]
    q = cleaning.data_quality(_w(spark, rows), dt.datetime(2024, 1, 5), 7).first()
    assert q.total_rows == 4
    assert q.completeness == 0.75 and q.validity == 0.5 and q.consistency == 0.25
    assert q.freshness == 1.0
