"""Sudden shifts in station temperature series.

A station that moves or gets a new instrument jumps from one month to the next,
which a trend would take for warming.  Months are compared with the station's own
average for the calendar month, and a series is cut where two parallel lines fit it
much better than one, then each part again.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Months needed on either side of a cut, and the score that a cut must exceed.
LEAST_MONTHS, LEAST_SCORE = 12, 20.0
SEGMENT = "struct<start: int, months: int, shift_c: double, best_score: double, final: boolean>"
CUT = "struct<score: double, earliest: int, shift: double>"


def _squares(t: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Sums of squares and products about the means: of ``t``, of both, of ``x``."""
    t, x = t - t.mean(), x - x.mean()
    return np.array([t @ t, t @ x, x @ x])


def _error(sums: np.ndarray) -> float:
    """What a least-squares line leaves of the squares of ``x``."""
    return max(sums[2] - sums[1]**2 / sums[0], 0.0)


def best_cut(t: np.ndarray, x: np.ndarray) -> tuple[float, int, float]:
    """The highest score of any cut, the earliest place that has it, and the shift there.

    For a single series in memory; ``series_breaks`` handles those of all stations.
    """
    one = _error(_squares(t, x))
    best = (-1.0, 0, 0.0)
    for cut in range(LEAST_MONTHS, len(t) - LEAST_MONTHS + 1):
        sums = _squares(t[:cut], x[:cut]) + _squares(t[cut:], x[cut:])
        two = _error(sums)
        score = 0.0 if one < 1e-12 else np.inf if two == 0 else (one - two) * (len(t) - 3) / two
        if score > best[0]:
            slope = sums[1] / sums[0]
            best = (score, cut, x[cut:].mean() - x[:cut].mean() - slope * (t[cut:].mean() - t[:cut].mean()))
    return best


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it is named."""
    return F.transform(F.array(value), use)[0]


def _total(rows: Column, value: Callable[[Column], Column]) -> Column:
    return F.aggregate(rows, F.lit(0.0), lambda total, row: total + value(row))


def _centred(rows: Column) -> Column:
    """Series with ``t`` and ``x`` taken from their means."""
    means = F.struct(*((_total(rows, lambda row, c=c: row[c]) / F.size(rows)).alias(c) for c in "tx"))
    return _once(means, lambda mean: F.transform(
        rows, lambda row: F.struct(*((row[c] - mean[c]).alias(c) for c in "tx"))))


def _scored(before: Column, sums: Column) -> Column:
    """The cut after the months ``before``: their number and the sums of their ``t`` and ``x``."""
    # What lies between the means of both sides is no error of two parallel lines.
    weight = sums["n"] / (before["n"] * (sums["n"] - before["n"]))
    sides = F.struct(weight.alias("weight"), (sums["tt"] - before["t"] * before["t"] * weight).alias("tt"),
                     (sums["tx"] - before["t"] * before["x"] * weight).alias("tx"),
                     (sums["xx"] - before["x"] * before["x"] * weight).alias("xx"))
    one = sums["xx"] - sums["tx"] * sums["tx"] / sums["tt"]

    def score(side: Column) -> Column:
        return _once(side["xx"] - side["tx"] * side["tx"] / side["tt"], lambda two: (
            F.when(one < 1e-12, 0.0).when(two <= 0, float("inf")).otherwise((one - two) * (sums["n"] - 3) / two)))

    return _once(sides, lambda side: F.struct(
        score(side), -before["n"], (before["t"] * side["tx"] / side["tt"] - before["x"]) * side["weight"]).cast(CUT))


def _best_cut(rows: Column) -> Column:
    """As ``best_cut``, with the place negative so that the earliest is the greatest; null if too short."""

    def add(seen: Column, row: Column, sums: Column) -> Column:
        allowed = (seen["n"] >= LEAST_MONTHS) & (sums["n"] - seen["n"] >= LEAST_MONTHS)
        return F.struct((seen["n"] + 1).alias("n"), *((seen[c] + row[c]).alias(c) for c in "tx"),
                        F.greatest(seen["best"], F.when(allowed, _scored(seen, sums))).alias("best"))

    def search(rows: Column) -> Column:
        sums = F.struct(F.size(rows).alias("n"), *(
            _total(rows, lambda row, a=a, b=b: row[a] * row[b]).alias(a + b) for a, b in ("tt", "tx", "xx")))
        none = F.struct(F.lit(0).alias("n"), F.lit(0.0).alias("t"), F.lit(0.0).alias("x"),
                        F.lit(None).cast(CUT).alias("best"))
        return _once(sums, lambda sums: F.aggregate(
            rows, none, lambda seen, row: add(seen, row, sums), lambda seen: seen["best"]))

    return _once(_centred(rows), search)


def _segments(series: Column) -> Column:
    """Final parts of a series in order, with the shift that begins each and its best score."""

    def part(start: Column, months: Column, shift: Column, score: Column, final: bool) -> Column:
        return F.struct(start, months, shift, score, F.lit(final)).cast(SEGMENT)

    def cut(whole: Column) -> Column:
        start, months, shift = whole["start"], whole["months"], whole["shift_c"]

        def two(best: Column) -> Column:
            place = -best["earliest"]
            return F.array(part(start, place, shift, F.lit(None), False),
                           part(start + place, months - place, best["shift"], F.lit(None), False))

        return _once(_best_cut(F.slice(series, start + 1, months)), lambda best: F.when(
            best["score"] > LEAST_SCORE, two(best)).otherwise(F.array(part(start, months, shift, best["score"], True))))

    # Each round cuts every part once more; none is shorter than the least number of months.
    rounds = F.sequence(F.lit(1), F.greatest(F.lit(1), F.floor(F.size(series) / LEAST_MONTHS).cast("int")))
    whole = F.array(part(F.lit(0), F.size(series), F.lit(None), F.lit(None), False))
    return F.aggregate(rounds, whole, lambda parts, _: F.flatten(F.transform(
        parts, lambda one: F.when(one["final"], F.array(one)).otherwise(cut(one)))))


def series_breaks(weather: DataFrame) -> DataFrame:
    """The segments of each station's series of monthly mean temperatures.

    ``shift_c`` is how far the line jumps where the segment begins, null for a station's
    first.  ``best_score`` tells how close the segment came to being cut; null if it is too
    short to be.  What one task handles of a station is a row per month.
    """
    months = weather.groupBy("station_id", F.trunc("date", "month").alias("month")).agg(F.avg("avg_temp").alias("temp"))
    usual = F.avg("temp").over(Window.partitionBy("station_id", F.month("month")))
    elapsed = (F.year("month") * 12 + F.month("month")).cast("double")
    rows = months.select("station_id", F.struct("month", elapsed.alias("t"), (F.col("temp") - usual).alias("x")).alias("row"))
    series = rows.groupBy("station_id").agg(F.sort_array(F.collect_list("row")).alias("series"))
    return series.select("station_id", "series", F.explode(_segments(F.col("series"))).alias("part")).select(
        "station_id", F.col("series")[F.col("part.start")]["month"].alias("start_month"),
        F.col("series")[F.col("part.start") + F.col("part.months") - 1]["month"].alias("end_month"),
        F.col("part.months").cast("long").alias("month_count"), "part.shift_c", "part.best_score")
