"""Monthly to decadal series, direction labels and warming rates.

Month-over-month labels use an unpartitioned window, which Spark runs in one
task; it only ever sees the monthly aggregate (one row per calendar month of
the span), never observations.  Station windows run on yearly rows, at most
one per station and year.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terravigil.functions import rules, timeparts
from terravigil.functions.stats import exact_sum, ols_slope
from terravigil.operators.anomalies import top_ranked

WELL_OBSERVED = 50


def climate_monthly(weather: DataFrame) -> DataFrame:
    """Per calendar month over all stations."""
    return weather.groupBy("year", "month").agg(
        F.avg("avg_temp").alias("avg_monthly_temp"),
        F.avg("max_temp").alias("avg_max_temp"),
        F.avg("min_temp").alias("avg_min_temp"),
        exact_sum("precipitation").alias("total_precipitation"),
        exact_sum("snow").alias("total_snow"),
        F.avg("avg_wind_speed").alias("avg_wind_speed"),
        F.count(F.lit(1)).alias("measurement_count"))


def climate_trends(monthly: DataFrame) -> DataFrame:
    """Monthly climate with the neighbouring months' figures and direction
    labels.  "Previous" is the previous row present, across gaps and years."""
    w = Window.orderBy("year", "month")
    with_prev = monthly.withColumns({
        "temp_prev_month": F.lag("avg_monthly_temp").over(w),
        "temp_next_month": F.lead("avg_monthly_temp").over(w),
        "precip_prev_month": F.lag("total_precipitation").over(w)})
    return with_prev.select(
        "year", "month", "avg_monthly_temp", "avg_max_temp", "avg_min_temp",
        "total_precipitation", "total_snow", "avg_wind_speed", "measurement_count",
        "temp_prev_month", "temp_next_month",
        rules.direction_trend("avg_monthly_temp", "temp_prev_month").alias("temp_trend"),
        "precip_prev_month",
        rules.ratio_trend("total_precipitation", "precip_prev_month").alias("precip_trend"))


def climate_yearly(monthly: DataFrame) -> DataFrame:
    """Yearly figures as unweighted means (and a sum) of monthly figures."""
    return monthly.groupBy("year").agg(
        F.avg("avg_monthly_temp").alias("avg_yearly_temp"),
        exact_sum("total_precipitation").alias("total_yearly_precipitation"),
        F.avg("avg_wind_speed").alias("avg_yearly_wind_speed"))


def seismic_monthly(quakes: DataFrame) -> DataFrame:
    return quakes.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("earthquake_count"),
        F.avg("magnitude").alias("avg_magnitude"),
        F.avg("depth").alias("avg_depth"),
        F.count_if(F.col("severity") >= 3).alias("significant_quakes"),
        F.count_if(F.col("magnitude") >= 6).alias("major_quakes"))


def seismic_trends(monthly: DataFrame) -> DataFrame:
    w = Window.orderBy("year", "month")
    with_prev = monthly.withColumns({
        "quake_prev_month": F.lag("earthquake_count").over(w),
        "mag_prev_month": F.lag("avg_magnitude").over(w)})
    return with_prev.select(
        "year", "month", "earthquake_count", "avg_magnitude", "avg_depth",
        "significant_quakes", "major_quakes", "quake_prev_month",
        rules.ratio_trend("earthquake_count", "quake_prev_month").alias("quake_trend"),
        "mag_prev_month",
        rules.delta_trend("avg_magnitude", "mag_prev_month").alias("mag_trend"))


def seismic_yearly(monthly: DataFrame) -> DataFrame:
    return monthly.groupBy("year").agg(
        F.sum("earthquake_count").alias("total_earthquakes"),
        F.avg("avg_magnitude").alias("avg_yearly_magnitude"),
        F.sum("significant_quakes").alias("total_significant_quakes"),
        F.sum("major_quakes").alias("total_major_quakes"))


def global_warming_rate(yearly: DataFrame, as_of: datetime) -> DataFrame:
    """Ten times the least-squares slope of yearly mean temperature on year,
    in degrees per decade; no row with fewer than two years."""
    fit = yearly.agg(ols_slope("avg_yearly_temp", "year").alias("slope"),
                     F.count("avg_yearly_temp").alias("n"))
    return fit.where(F.col("n") >= 2).select(
        F.lit("global_warming_rate").alias("metric"),
        (F.col("slope") * 10).alias("value"),
        F.lit("°C/décennie").alias("unit"),
        F.lit(as_of).cast("timestamp").alias("calculation_date"))


# ---------------------------------------------------------------- stations

def station_daily(weather: DataFrame, temp: str = "avg_temp") -> DataFrame:
    return weather.groupBy("date", "station_id").agg(
        F.avg(temp).alias("avg_temp"), F.count(temp).alias("daily_observations"))


def moving_average(daily: DataFrame, rows: int = 30) -> DataFrame:
    """Mean of the station's last ``rows`` daily rows, shorter at the start.

    Runs on station-day rows, at most one per station and calendar day.
    """
    w = Window.partitionBy("station_id").orderBy("date").rowsBetween(-(rows - 1), 0)
    return daily.withColumn("ma30", F.avg("avg_temp").over(w))


def station_yearly(weather: DataFrame, temp: str = "avg_temp", dates: bool = False) -> DataFrame:
    """Temperature figures per station and year; with ``dates`` also the first and last
    date with a reading."""
    span = [F.min("date").alias("first_date"), F.max("date").alias("last_date")] if dates else []
    return weather.groupBy("year", "station_id").agg(
        F.avg(temp).alias("year_mean_temp"), F.min(temp).alias("year_min_temp"),
        F.max(temp).alias("year_max_temp"), F.count(temp).alias("obs_count"),
        F.stddev_samp(temp).alias("year_std_temp"), *span)


def station_decadal(weather: DataFrame, temp: str = "avg_temp") -> DataFrame:
    return weather.groupBy(rules.decade("year").alias("decade"), "station_id").agg(
        F.avg(temp).alias("decade_mean_temp"), F.count(temp).alias("decade_obs_count"),
        F.stddev_samp(temp).alias("decade_std_temp"))


def station_seasonality(weather: DataFrame, temp: str = "avg_temp") -> DataFrame:
    return weather.groupBy("station_id", "month").agg(
        F.avg(temp).alias("monthly_avg_temp"), F.stddev_samp(temp).alias("monthly_std_temp"),
        F.count(F.lit(1)).alias("monthly_obs_count"))


def interannual_variability(yearly: DataFrame) -> DataFrame:
    return yearly.groupBy("station_id").agg(
        F.stddev_samp("year_mean_temp").alias("interannual_variability"),
        F.count(F.lit(1)).alias("years_recorded"),
        F.avg("year_std_temp").alias("avg_annual_variability"))


def station_warming_rates(yearly: DataFrame, min_obs: int = WELL_OBSERVED) -> DataFrame:
    """Per station over years with more than ``min_obs`` readings: the range
    rate (max minus min yearly mean over the span of years, so never
    negative) and the signed least-squares slope; both null for one year."""
    good = yearly.where(F.col("obs_count") > min_obs)
    return good.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("years_observed"),
        F.avg("year_mean_temp").alias("overall_avg_temp"),
        F.max("year_mean_temp").alias("max_year_temp"),
        F.min("year_mean_temp").alias("min_year_temp"),
        F.try_divide(F.max("year_mean_temp") - F.min("year_mean_temp"),
                     (F.max("year") - F.min("year")).cast("double")).alias("warming_rate_c_per_year"),
        ols_slope("year_mean_temp", "year").alias("ols_slope_c_per_year"))


def top_warming_stations(rates: DataFrame, n: int = 5) -> DataFrame:
    order = [F.col("warming_rate_c_per_year").desc(), F.col("station_id").asc()]
    return top_ranked(rates.where(F.col("warming_rate_c_per_year").isNotNull()), order, n).select(
        "rank", "station_id", "warming_rate_c_per_year", "years_observed", "overall_avg_temp")


def change_since_baseline(yearly: DataFrame, min_obs: int = WELL_OBSERVED) -> DataFrame:
    """Years elapsed and change in yearly mean since the station's first
    well-observed year."""
    good = yearly.where(F.col("obs_count") > min_obs)
    w = Window.partitionBy("station_id").orderBy("year").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return good.select(
        "station_id", "year", "year_mean_temp",
        (F.col("year") - F.first("year").over(w)).cast("int").alias("year_index"),
        (F.col("year_mean_temp") - F.first("year_mean_temp").over(w)).alias("temp_diff"))


def trend_summary(yearly: DataFrame, min_obs: int = WELL_OBSERVED) -> DataFrame:
    """One row: coverage of the observations, annual statistics, warming
    rates and decades, from ``station_yearly`` with dates.

    Everything follows from one row per station and year, so observations are
    read once.  Each station's warming rate is noted on its first year only.
    """
    station = Window.partitionBy("station_id")
    good = F.col("obs_count") > min_obs
    mean, year = F.when(good, F.col("year_mean_temp")), F.when(good, F.col("year"))
    rate = F.try_divide(F.max(mean).over(station) - F.min(mean).over(station),
                        (F.max(year).over(station) - F.min(year).over(station)).cast("double"))
    first = F.col("year") == F.min("year").over(station)
    rows = yearly.select("*", F.when(first, rate).alias("rate"), rules.decade("year").alias("decade"))
    return rows.agg(
        F.min("first_date").alias("start_date"), F.max("last_date").alias("end_date"),
        F.count_distinct("station_id").alias("nb_stations"),
        F.avg("year_mean_temp").alias("avg_annual_temp"), F.stddev_samp("year_mean_temp").alias("std_annual_temp"),
        F.min("year_min_temp").alias("global_min_temp"), F.max("year_max_temp").alias("global_max_temp"),
        F.avg("rate").alias("avg_warming_rate"), F.min("rate").alias("min_warming_rate"),
        F.max("rate").alias("max_warming_rate"), F.count_distinct("decade").alias("nb_decades"),
        F.min("decade").alias("first_decade"), F.max("decade").alias("last_decade"))


def monthly_series(weather: DataFrame) -> DataFrame:
    return (weather.groupBy("year", "month")
            .agg(F.avg("avg_temp").alias("avg_monthly_temp"),
                 F.avg("precipitation").alias("avg_monthly_precip"))
            .select("year", "month", timeparts.start_of_month("year", "month").alias("date"),
                    "avg_monthly_temp", "avg_monthly_precip"))


def seasonal_profile(weather: DataFrame) -> DataFrame:
    return weather.groupBy("month").agg(
        F.avg("avg_temp").alias("mean_temp"), F.avg("avg_wind_speed").alias("mean_wind"),
        F.avg("precipitation").alias("mean_precipitation"))
