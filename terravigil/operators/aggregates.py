"""Daily aggregates of weather and earthquakes and their daily cross table.

Each aggregate is a ``groupBy().agg()`` of built-in functions, which Spark
splits into a partial aggregate before the shuffle and a final one after, so a
key holding a large share of the rows is combined map-side and never lands in
one task whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terravigil.functions import rules, timeparts
from terravigil.functions.stats import exact_sum


def weather_daily(weather: DataFrame) -> DataFrame:
    """Per station and day: mean temperatures and wind, summed precipitation
    and snow, the number of readings and a precipitation category."""
    # Grouping on the minimal key (calendar parts follow from the date) keeps
    # the output hash-partitioned on (date, station_id).
    d = F.col("date")
    return (weather.groupBy("date", "station_id")
            .agg(F.avg("max_temp").alias("avg_max_temp"),
                 F.avg("min_temp").alias("avg_min_temp"),
                 F.avg("avg_temp").alias("avg_daily_temp"),
                 F.avg("avg_wind_speed").alias("avg_wind_speed"),
                 exact_sum("precipitation").alias("total_precipitation"),
                 exact_sum("snow").alias("total_snow"),
                 F.count(F.lit(1)).alias("measurement_count"))
            .select("date", "station_id", F.year(d).alias("year"), F.month(d).alias("month"),
                    F.dayofmonth(d).alias("day"), "avg_max_temp", "avg_min_temp",
                    "avg_daily_temp", "avg_wind_speed", "total_precipitation", "total_snow",
                    "measurement_count",
                    rules.precipitation_category("total_precipitation")
                    .alias("precipitation_category")))


def quake_daily(quakes: DataFrame) -> DataFrame:
    """Per UTC day: counts and magnitude and depth figures, the number of
    quakes of severity 3 or more, and an activity level."""
    # Grouped on the day alone, so the result stays hash-partitioned on
    # ``date`` and a later join on ``date`` needs no further shuffle.
    day = timeparts.utc_date("timestamp")
    d = F.col("date")
    return (quakes.withColumn("date", day)
            .groupBy("date")
            .agg(F.count(F.lit(1)).alias("earthquake_count"),
                 F.avg("magnitude").alias("avg_magnitude"),
                 F.max("magnitude").alias("max_magnitude"),
                 F.min("magnitude").alias("min_magnitude"),
                 F.avg("depth").alias("avg_depth"),
                 F.count_if(F.col("severity") >= 3).alias("significant_quakes"))
            .select("date", F.year(d).alias("year"), F.month(d).alias("month"),
                    "earthquake_count", "avg_magnitude", "max_magnitude", "min_magnitude",
                    "avg_depth", "significant_quakes",
                    rules.activity_level("earthquake_count").alias("activity_level")))


def network_daily(station_daily: DataFrame) -> DataFrame:
    """Per day over all stations, from ``weather_daily``: the mean of station
    means, the highest station max, the lowest station min and the mean of
    station precipitation totals."""
    return station_daily.groupBy("date").agg(
        F.avg("avg_daily_temp").alias("avg_temp_all_stations"),
        F.max("avg_max_temp").alias("max_temp_day"),
        F.min("avg_min_temp").alias("min_temp_day"),
        F.avg("total_precipitation").alias("avg_precipitation"))


def cross_daily(station_daily: DataFrame, daily_quakes: DataFrame) -> DataFrame:
    """Full outer join of the network's daily weather with daily seismic
    activity.  A day missing on one side gets 0 for that side's numbers and
    activity ``Calme``; then each day gets a weather-seismic label.

    Both inputs hold one row per day, so the shuffle is bounded by the
    calendar, not by the number of observations.
    """
    net = network_daily(station_daily)
    q = daily_quakes.select("date", "earthquake_count", "avg_magnitude", "activity_level")
    joined = net.join(q, "date", "full")
    filled = joined.select(
        "date",
        F.coalesce("avg_temp_all_stations", F.lit(0.0)).alias("avg_temp_all_stations"),
        F.coalesce("max_temp_day", F.lit(0.0)).alias("max_temp_day"),
        F.coalesce("min_temp_day", F.lit(0.0)).alias("min_temp_day"),
        F.coalesce("avg_precipitation", F.lit(0.0)).alias("avg_precipitation"),
        F.coalesce("earthquake_count", F.lit(0).cast("long")).alias("earthquake_count"),
        F.coalesce("avg_magnitude", F.lit(0.0)).alias("avg_magnitude"),
        F.coalesce("activity_level", F.lit("Calme")).alias("activity_level"))
    return filled.withColumn("weather_seismic_correlation", rules.weather_seismic_label())


def landed_daily(weather: DataFrame, quakes: DataFrame) -> DataFrame:
    """Per UTC date, the normalised readings of landed weather files beside the
    earthquakes of the polled feed.  Numbers missing on a day are 0; readings and
    earthquakes without a date don't count."""
    readings = (weather.groupBy(timeparts.utc_date("date").alias("date"), "station_id")
                .agg(F.count(F.lit(1)).alias("rows"), F.sum("temp_c").alias("total"), F.count("temp_c").alias("temps"))
                .groupBy("date").agg(F.sum("rows").alias("observation_count"), F.count("station_id").alias("station_count"),
                                     F.try_divide(F.sum("total"), F.sum("temps")).alias("mean_temp_c")))
    struck = (quakes.where(F.col("date").isNotNull()).groupBy("date")
              .agg(F.count(F.lit(1)).alias("earthquake_count"), F.avg("magnitude").alias("avg_magnitude"),
                   F.max("magnitude").alias("max_magnitude")))
    joined = readings.join(struck, "date", "full")
    return joined.select("date", *[F.coalesce(c, F.lit(0).cast(joined.schema[c].dataType)).alias(c)
                                   for c in joined.columns if c != "date"])


def quake_region_daily(quakes: DataFrame) -> DataFrame:
    """Per UTC calendar day and box region: count, mean magnitude and depth."""
    return (quakes.withColumn("region", rules.assign_region("latitude", "longitude"))
            .groupBy("year", "month", "day", "region")
            .agg(F.count(F.lit(1)).alias("quake_count"),
                 F.avg("magnitude").alias("avg_magnitude"),
                 F.avg("depth").alias("avg_depth")))


def quake_daily_stats(quakes: DataFrame) -> DataFrame:
    """Per UTC day: count, mean and max magnitude (nulls skipped)."""
    return (quakes.groupBy(timeparts.utc_date("timestamp").alias("date"))
            .agg(F.count(F.lit(1)).alias("earthquake_count"),
                 F.avg("magnitude").alias("avg_magnitude"),
                 F.max("magnitude").alias("max_magnitude")))


def weekly_report(cross: DataFrame) -> DataFrame:
    """Monday-based weeks of the cross-daily table: mean temperature, summed
    precipitation and earthquakes, and the number of days."""
    return (cross.groupBy(timeparts.week_start("date").alias("week_start"))
            .agg(F.avg("avg_temp_all_stations").alias("mean_temp"),
                 F.sum("avg_precipitation").alias("total_precipitation"),
                 F.sum("earthquake_count").alias("total_quakes"),
                 F.count(F.lit(1)).alias("days")))
