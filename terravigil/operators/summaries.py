"""Small daily summaries that answer for any period.

Exact quantiles and distinct counts of a period need all of its observations again.
A day's summary instead holds two sketches, whose size is bounded however many
observations the day has, and which merge: one of temperatures, for quantiles, and one
of stations, for their number.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terravigil.sources import lake

DATASET = "weather_summaries"
#: Values that a temperature sketch keeps per level: ranks are off by about 0.3 %.
QUANTILE_SIZE = 1_000
#: Logarithm of a station sketch's slots: counts are off by about 0.6 %.
COUNT_SIZE = 14
QUANTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75, "q95": 0.95}


def summarise_days(weather: DataFrame) -> DataFrame:
    """One summary per date of cleaned observations."""
    return weather.groupBy("date").agg(
        F.count(F.lit(1)).alias("n"), F.hll_sketch_agg("station_id", COUNT_SIZE).alias("stations"),
        F.kll_sketch_agg_double("avg_temp", QUANTILE_SIZE).alias("temperatures"))


def add_summaries(weather: DataFrame, root: str, run_id: str) -> str:
    """Store the summaries of the dates in ``weather``, which must hold these dates whole.

    Other dates aren't touched; a date that is stored already is replaced.
    """
    return lake.write_snapshot(summarise_days(weather), root, DATASET, run_id)


def read_summaries(spark: SparkSession, root: str) -> DataFrame:
    return lake.read_latest_by(spark, root, DATASET, "date")


def _answer(summaries: DataFrame, *by: str) -> DataFrame:
    merged = summaries.groupBy(*by).agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.sum("n").alias("n"),
        F.hll_sketch_estimate(F.hll_union_agg("stations")).alias("station_count"),
        F.kll_merge_agg_double("temperatures", QUANTILE_SIZE).alias("temperatures"))
    quantiles = [F.kll_sketch_get_quantile_double("temperatures", F.lit(q)).alias(name) for name, q in QUANTILES.items()]
    return merged.where("n > 0").select(*by, "first_date", "last_date", "n", "station_count", *quantiles)


def period_summary(summaries: DataFrame, first: date, last: date) -> DataFrame:
    """Observations, stations and temperature quantiles from ``first`` to ``last``, both
    included; no row if nothing was observed."""
    return _answer(summaries.where(F.col("date").between(F.lit(first), F.lit(last))))


def calendar_summaries(summaries: DataFrame) -> DataFrame:
    """The same for each month, each year and the whole span."""
    def period(name: str, start: Column) -> Column:
        return F.struct(F.lit(name).alias("period_type"), start.alias("start"))

    periods = F.array(period("month", F.trunc("date", "month")), period("year", F.trunc("date", "year")),
                      period("all", F.lit(None).cast("date")))
    return _answer(summaries.select("*", F.inline(periods)), "period_type", "start").drop("start")
