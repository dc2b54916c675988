"""Heat waves and dry spells: runs of consecutive days per station."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HEAT_WAVE, DRY_SPELL = "Vague de chaleur", "Sécheresse"
HOT_FROM = 35.0
LEAST_DAYS = {HEAT_WAVE: 3, DRY_SPELL: 10}


def weather_spells(weather: DataFrame) -> DataFrame:
    """Unbroken runs of hot days (``max_temp`` of 35 or more) and of days without
    precipitation, with their length and highest temperature.

    A day counts by its greatest readings; a day without readings ends a run.  Readings
    are reduced to one row per station and day first, so what is put in order for one
    station is bounded by the calendar.
    """
    days = weather.groupBy("station_id", "date").agg(F.max("max_temp").alias("peak"), F.max("precipitation").alias("rain"))
    kinds = F.array_compact(F.array(F.when(F.col("peak") >= HOT_FROM, F.lit(HEAT_WAVE)),
                                    F.when(F.col("rain") == 0, F.lit(DRY_SPELL))))
    marked = days.select("station_id", "date", "peak", F.explode(kinds).alias("spell_type"))
    # Within a run, dates and their numbers rise together.
    number = F.row_number().over(Window.partitionBy("station_id", "spell_type").orderBy("date"))
    least = F.when(F.col("spell_type") == HEAT_WAVE, LEAST_DAYS[HEAT_WAVE]).otherwise(LEAST_DAYS[DRY_SPELL])
    return (marked.withColumn("run", F.date_sub("date", number)).groupBy("station_id", "spell_type", "run")
            .agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"),
                 F.count(F.lit(1)).alias("day_count"), F.max("peak").alias("peak_temp"))
            .where(F.col("day_count") >= least).drop("run"))
