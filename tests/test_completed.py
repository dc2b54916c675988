"""Gapless station series, the area-weighted temperature index and checked alerts."""

from datetime import date, datetime, timedelta, timezone

import pytest

from terravigil.operators import complete_series, temperature_index, verification

RAW = "obs_id long, DATE date, STATION string, TMAX double, TMIN double"


def test_gaps_are_filled_up_to_a_week(spark):
    first = date(2020, 2, 25)
    rows = [(1, first, "abc ", 4.0, 2.0), (1, first, "abc ", 4.0, 2.0), (2, first, "ABC", 1.0, 9.0),
            (3, first + timedelta(3), "ABC", float("nan"), 1.0),  # no reading
            (4, first + timedelta(8), " Abc", 20.0, 4.0), (5, first + timedelta(17), "ABC", 0.0, 0.0)]
    found = sorted(complete_series.complete_series(spark.createDataFrame(rows, RAW)).collect(), key=lambda r: r.date)
    assert {r.station_id for r in found} == {"ABC"}
    assert [r.date for r in found] == [first + timedelta(i) for i in range(18)]
    assert [r.status for r in found] == ["measured", *["filled"] * 7, "measured", *["missing"] * 8, "measured"]
    assert [r.avg_temp for r in found[:9]] == pytest.approx([4 + i for i in range(9)])
    assert all(r.avg_temp is None for r in found[9:17]) and [r.reading_count for r in found if r.reading_count] == [2, 1, 1]


def test_a_cell_counts_once_and_by_its_area(spark):
    places = {"a": (1.0, 1.0), "b": (2.0, 2.0), "c": (60.0, 180.0), "d": (90.0, -180.0), "lost": (95.0, 0.0)}
    rises = {"a": 1.0, "b": 3.0, "c": 8.0, "d": 0.0, "lost": 100.0}

    def index(shift):
        rows = [(year * 10, date(year, 7, 1), name, year, 7, shift + (rises[name] if year == 2020 else 0.0), *place)
                for name, place in places.items() for year in (*range(2000, 2005), 2020)]
        rows += [(1, date(2020, 7, 1), "new", 2020, 7, 50.0, 1.0, 1.0)]
        weather = spark.createDataFrame(rows, "obs_id long, date date, station_id string, year int, month int, "
                                              "avg_temp double, latitude double, longitude double")
        cells = temperature_index.cell_anomalies(temperature_index.station_anomalies(weather))
        assert {(r.cell_lat, r.cell_lon) for r in cells.collect()} == {(0, 0), (60, -180), (85, -180)}
        return {r.year: r for r in temperature_index.network_index(cells).collect()}

    found = index(0.0)
    # Cosines of 2.5, 62.5 and 87.5 degrees.
    assert found[2020].anomaly_c == pytest.approx((2 * 0.9990482 + 8 * 0.4617486) / (0.9990482 + 0.4617486 + 0.0436194))
    assert (found[2020].cell_count, found[2020].station_count) == (3, 4)
    assert found[2003].anomaly_c == pytest.approx(0) and index(7.0)[2020].anomaly_c == pytest.approx(found[2020].anomaly_c)


def test_alerts_are_confirmed_within_all_three_limits(spark):
    at = datetime(2024, 1, 1, tzinfo=timezone.utc)
    quakes = [("q1", at, 5.0, 0.0, 179.9), ("q1", at, 5.0, 0.0, 179.9), ("q2", at + timedelta(hours=24), 4.0, 0.0, -179.5)]
    # Made-up alerts: across the 180th meridian, and each limit just missed.
    alerts = [("near", at, 5.0, 0.0, -179.9), ("near", at, 5.0, 0.0, -179.9), ("late", at + timedelta(hours=48, seconds=1), 5.0, 0.0, 180.0),
              ("weak", at, 2.9, 0.0, 180.0), ("far", at, 5.0, 2.0, 180.0), ("blank", at, None, 0.0, 180.0)]
    columns = "timestamp timestamp, magnitude double, latitude double, longitude double"
    found = {r.alert_id: r for r in verification.verify_alerts(
        spark.createDataFrame([(*row, "Séisme") for row in alerts] + [("storm", at, 5.0, 0.0, 180.0, "Tempête")],
                              f"alert_id string, {columns}, type string").withColumnRenamed("timestamp", "event_time"),
        spark.createDataFrame(quakes, f"quake_id string, {columns}")).collect()}
    assert set(found) == {"near", "late", "weak", "far", "blank"}
    assert {name for name, row in found.items() if row.is_confirmed} == {"near"}
    assert (found["near"].quake_count, found["near"].quake_magnitude) == (2, 5.0)
    assert found["blank"].alerted_magnitude is None and found["far"].quake_count == 0
