"""Blocked trailing frames equal the plain window, whatever the block size."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from terravigil.operators import windows
from terravigil.operators.windows import row_positions, trailing_frames


def _rows(n_hot=300, n_cold=40, seed=7):
    rnd = random.Random(seed)
    rows = []
    oid = 0
    for station, n in (("HOT", n_hot), ("cold", n_cold), ("cold ", 5)):
        for _ in range(n):
            oid += 1
            day = rnd.randint(1, 60)
            rows.append((oid, station, day, round(rnd.uniform(-20, 40), 1)))
    # exact repeats of a row (same id, same values)
    rows += rows[:7]
    return rows


@pytest.mark.parametrize("block_rows", [4, 11, 33, 50_000])
def test_blocked_frames_match_plain_window(spark, block_rows):
    df = spark.createDataFrame(_rows(), "obs_id long, station_id string, day int, x double")
    positioned = row_positions(df, ["station_id"], "day", ["obs_id"])
    got = trailing_frames(positioned, ["station_id"], [
        ("m3", 3, lambda: F.avg("x")), ("s3", 3, lambda: F.stddev_samp("x")),
        ("m1", 1, lambda: F.sum("x"))], block_rows=block_rows)
    w = Window.partitionBy("station_id").orderBy("day", "obs_id")
    want = df.select("obs_id", "station_id", "day", "x",
                     F.avg("x").over(w.rowsBetween(-3, 0)).alias("m3"),
                     F.stddev_samp("x").over(w.rowsBetween(-3, 0)).alias("s3"),
                     F.sum("x").over(w.rowsBetween(-1, 0)).alias("m1"))

    def key(r):
        return (r.station_id, r.day, r.obs_id, r.x)

    g = sorted(got.select("obs_id", "station_id", "day", "x", "m3", "s3", "m1").collect(), key=key)
    e = sorted(want.collect(), key=key)
    assert len(g) == len(e) == len(_rows())
    for a, b in zip(g, e):
        for c in ("m3", "s3", "m1"):
            if a[c] is None or b[c] is None:
                assert a[c] is None and b[c] is None
            else:
                assert a[c] == pytest.approx(b[c], rel=1e-12, abs=1e-12)


def test_positions_are_consecutive_per_key(spark):
    df = spark.createDataFrame(_rows(), "obs_id long, station_id string, day int, x double")
    pos = row_positions(df, ["station_id"], "day", ["obs_id"])
    per_key = pos.groupBy("station_id").agg(F.min("_pos").alias("lo"), F.max("_pos").alias("hi"),
                                            F.count("*").alias("n"),
                                            F.count_distinct("_pos").alias("d")).collect()
    for r in per_key:
        assert r.lo == 0 and r.hi == r.n - 1 and r.d == r.n


def test_block_must_exceed_frame(spark):
    df = spark.createDataFrame(_rows(5, 5), "obs_id long, station_id string, day int, x double")
    pos = row_positions(df, ["station_id"], "day", ["obs_id"])
    with pytest.raises(ValueError):
        trailing_frames(pos, ["station_id"], [("m", 10, lambda: F.avg("x"))], block_rows=5)


def test_station_day_positions_need_one_offset_row_per_station_and_day(spark):
    from terravigil.operators.windows import station_day_positions
    # Ids that have nothing to do with the days.
    rows = [((i * 7_919_777) % 10_000_019 - 500, "S", i % 4) for i in range(40)]
    df = spark.createDataFrame(rows, "obs_id long, station_id string, day int")
    got = sorted((r._pos, r.obs_id) for r in station_day_positions(df, ["station_id"], "day").collect())
    assert [g[1] for g in got] == [r[0] for r in sorted(rows, key=lambda r: (r[2], r[0]))]
    assert [g[0] for g in got] == list(range(len(rows)))


@pytest.mark.parametrize("block_rows, most_long", [(4, 100), (4, 1), (100, 100), (50_000, 100)])
def test_station_frames_match_plain_window_for_long_and_short_stations(spark, monkeypatch, block_rows, most_long):
    monkeypatch.setattr(windows, "MOST_LONG_KEYS", most_long)
    # Rows without a station or a day belong to no series; one without an id or a value does.
    odd = [(901, None, 3, 1.0), (902, "HOT", None, 1.0), (903, None, None, 1.0), (None, "cold", 5, 2.0),
           (904, "cold", 6, None), (905, "", 7, 3.0)]
    df = spark.createDataFrame(_rows() + odd, "obs_id long, station_id string, day int, x double")
    got = windows.station_frames(df, ["station_id"], [("m3", 3, lambda: F.avg("x")), ("n1", 1, lambda: F.count("x"))],
                                 block_rows, day="day")
    w = Window.partitionBy("station_id").orderBy("day", "obs_id")
    want = df.where("station_id is not null and day is not null").withColumns({
        "m3": F.avg("x").over(w.rowsBetween(-3, 0)), "n1": F.count("x").over(w.rowsBetween(-1, 0))})
    assert sorted(map(repr, got.select(want.columns).collect())) == sorted(map(repr, want.collect()))


def test_long_keys_are_the_longest(spark, monkeypatch):
    df = spark.createDataFrame([(k,) for k in "aaaabbbbbccd"], "k string")
    assert {r.k for r in windows.long_keys(df, ["k"], 2).collect()} == {"a", "b"}
    monkeypatch.setattr(windows, "MOST_LONG_KEYS", 1)
    assert [r.k for r in windows.long_keys(df, ["k"], 2).collect()] == ["b"]
