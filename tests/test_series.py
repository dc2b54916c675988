"""Breaks in station series and summaries of any period."""

import math
import os
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from terravigil.operators import breaks, summaries
from terravigil.plans import tables


def _plain_score(t, x, cut):
    def error(columns):
        a = np.column_stack(columns)
        return ((x - a @ np.linalg.lstsq(a, x, rcond=None)[0])**2).sum()

    late = np.arange(len(t)) >= cut
    one, two = error([np.ones(len(t)), t]), error([~late, late, t])
    weights = np.linalg.lstsq(np.column_stack([~late, late, t]), x, rcond=None)[0]
    return (one - two) * (len(t) - 3) / two, weights[1] - weights[0]


def test_best_cut_equals_least_squares():
    rng = np.random.default_rng(6)
    t = np.sort(rng.choice(90, 60, replace=False)).astype(float)
    x = rng.normal(size=60) + 0.02 * t + 1.5 * (t > 50)
    plain = {cut: _plain_score(t, x, cut) for cut in range(12, 49)}
    best = max(plain, key=lambda cut: plain[cut][0])
    score, cut, shift = breaks.best_cut(t, x)
    assert cut == best and (score, shift) == pytest.approx(plain[best])


def test_planted_shifts_are_found_and_steady_series_left_alone(spark):
    rng = np.random.default_rng(7)
    months = [date(2000 + i // 12, i % 12 + 1, 15) for i in range(180)]
    rows = []
    for i, month in enumerate(months):
        season, noise = 10 * math.cos(2 * math.pi * i / 12), rng.normal(0, 0.3, 2).tolist()
        rows += [("moved", month, season + noise[0] + 3 * (i >= 60) - 2 * (i >= 120)),
                 ("steady", month, season + noise[1] + i / 600), ("flat", month, 5.0)]
        if i < 20:
            rows.append(("short", month, float(i > 10)))
    found = {}
    for row in breaks.series_breaks(spark.createDataFrame(rows, "station_id string, date date, avg_temp double")).collect():
        found.setdefault(row.station_id, []).append(row)
    moved = sorted(found["moved"], key=lambda r: r.start_month)
    assert [r.start_month for r in moved] == [months[i].replace(day=1) for i in (0, 60, 120)]
    assert [r.month_count for r in moved] == [60, 60, 60] and moved[0].shift_c is None
    assert [r.shift_c for r in moved[1:]] == pytest.approx([3, -2], abs=1)  # each is measured while the other is still in the series
    assert len(found["steady"]) == 1 and found["steady"][0].best_score < 20
    assert found["flat"][0].best_score == 0 and found["short"][0].best_score is None


def _plain_segments(t, x, shift=None, start=0):
    score, cut, jump = breaks.best_cut(t, x) if len(t) >= 24 else (None, 0, None)
    if score is None or score <= 20:
        return [(start, len(t), shift, score)]
    return _plain_segments(t[:cut], x[:cut], shift, start) + _plain_segments(t[cut:], x[cut:], jump, start + cut)


def test_many_series_are_cut_as_one_by_one(spark):
    rng = np.random.default_rng(8)
    rows, expected = [], {}
    for station in range(30):
        # Gaps, and a jump every so often.
        at = np.sort(rng.choice(400, rng.integers(5, 300), replace=False))
        temps = rng.normal(0, 0.5, len(at)) + rng.normal(0, 2, 9)[at // 50] + 8 * np.cos(at * np.pi / 6)
        usual = np.array([temps[at % 12 == month % 12].mean() for month in at])
        months = [date(1980 + m // 12, m % 12 + 1, 1) for m in at.tolist()]
        rows += [(str(station), month, temp) for month, temp in zip(months, temps.tolist())]
        expected[str(station)] = [(months[start], months[start + n - 1], n, shift, score)
                                  for start, n, shift, score in _plain_segments(at.astype(float), temps - usual)]
    found = {}
    for row in breaks.series_breaks(spark.createDataFrame(rows, "station_id string, date date, avg_temp double")).collect():
        found.setdefault(row.station_id, []).append(tuple(row)[1:])
    assert found.keys() == expected.keys() and max(map(len, expected.values())) > 4
    for station, parts in expected.items():
        parts_found = sorted(found[station])
        assert [part[:3] for part in parts_found] == [part[:3] for part in parts]
        for got, part in zip(parts_found, parts):
            assert got[3:] == tuple(None if v is None else pytest.approx(v, rel=1e-7) for v in part[3:])


def _right(row, temps, stations):
    """Whether an answer is as close to the observations as it promises."""
    temps = np.sort(temps)
    assert row.n == len(temps) and abs(row.station_count - len(stations)) <= max(0.05 * len(stations), 1)
    for name, q in summaries.QUANTILES.items():
        low, high = np.searchsorted(temps, row[name], "left") + 1, np.searchsorted(temps, row[name], "right")
        rank, slack = np.ceil(q * len(temps)), max(0.01 * len(temps), 1)
        assert low <= high and low - slack <= rank <= high + slack


def test_stored_summaries_answer_for_any_period(spark, data_root, tmp_path):
    weather = tables.silver_weather(spark, os.path.join(data_root, "sf0.01")).select("date", "station_id", "avg_temp").cache()
    # Dates come in three steps; the last one replaces some of the first.
    for run, dates in enumerate(["date < '2005-01-01'", "date >= '2005-01-01'", "date BETWEEN '1999-01-01' AND '1999-03-01'"]):
        summaries.add_summaries(weather.where(dates), str(tmp_path), f"r{run}")
    stored, rows = summaries.read_summaries(spark, str(tmp_path)), weather.toPandas()
    assert stored.count() == rows.date.nunique()
    answers = summaries.calendar_summaries(stored).collect()
    assert len(answers) == 1 + len({d.year for d in rows.date}) + len({(d.year, d.month) for d in rows.date})
    for row in answers:
        own = rows[(rows.date >= row.first_date) & (rows.date <= row.last_date)]
        _right(row, own.avg_temp.to_numpy(), set(own.station_id))
    first, last = date(2003, 5, 7), date(2003, 5, 7) + timedelta(days=1000)
    own = rows[(rows.date >= first) & (rows.date <= last)]
    _right(summaries.period_summary(stored, first, last).first(), own.avg_temp.to_numpy(), set(own.station_id))
    assert summaries.period_summary(stored, date(1900, 1, 1), date(1900, 1, 2)).count() == 0


def test_a_summary_stays_small(spark):
    day = spark.range(300_000).select(F.lit(date(2020, 1, 1)).alias("date"), F.col("id").cast("string").alias("station_id"),
                                      (F.col("id") % 99_991).cast("double").alias("avg_temp"))
    sizes = summaries.summarise_days(day).select(F.octet_length("stations"), F.octet_length("temperatures")).first()
    assert max(sizes) < 50_000
