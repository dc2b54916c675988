"""Daily station temperatures without gaps."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terravigil.functions.rules import WEATHER_RANGES

#: Days of the longest gap that is filled.
MAX_GAP_DAYS = 7
MEASURED, FILLED, MISSING = "measured", "filled", "missing"


def station_readings(raw: DataFrame) -> DataFrame:
    """Daily mean and number of the sound readings of each station.

    Spellings that differ in outer spaces or in the case of a-z are one station.  A
    reading needs a possible maximum and minimum; null and NaN are none.  Repeated
    rows count once.
    """
    station = F.translate(F.trim("STATION"), string.ascii_lowercase, string.ascii_uppercase)
    sound = F.col("TMAX").between(*WEATHER_RANGES["max_temp"]) & F.col("TMIN").between(*WEATHER_RANGES["min_temp"])
    readings = raw.where(sound).select(station.alias("station_id"), F.col("DATE").alias("date"), "obs_id",
                                       ((F.col("TMAX") + F.col("TMIN")) / 2).alias("temp")).distinct()
    return readings.groupBy("station_id", "date").agg(F.avg("temp").alias("avg_temp"), F.count(F.lit(1)).alias("reading_count"))


def complete_series(raw: DataFrame) -> DataFrame:
    """One row for each station and day from its first to its last measured day.

    ``status`` tells measured days from those filled on a straight line between the
    measured days around them, and from missing ones, whose gap is too long to fill.
    """
    # What is put in order for one station is a row per day, which the calendar bounds.
    later = Window.partitionBy("station_id").orderBy("date")
    days = (station_readings(raw)
            .withColumn("next_temp", F.lead("avg_temp").over(later))
            .withColumn("apart", F.coalesce(F.date_diff(F.lead("date").over(later), "date"), F.lit(1)))
            # Each measured day also stands for the days up to the next one.
            .withColumn("step", F.explode(F.sequence(F.lit(0), F.col("apart") - 1))))
    measured, short = F.col("step") == 0, F.col("apart") - 1 <= MAX_GAP_DAYS
    line = F.col("avg_temp") + (F.col("next_temp") - F.col("avg_temp")) * F.col("step") / F.col("apart")
    return days.select(
        "station_id", F.date_add("date", F.col("step")).alias("date"),
        F.when(measured, F.col("avg_temp")).when(short, line).alias("avg_temp"),
        F.when(measured, F.col("reading_count")).otherwise(0).alias("reading_count"),
        F.when(measured, MEASURED).when(short, FILLED).otherwise(MISSING).alias("status"))
