"""Named queries of monthly, yearly and long-term trends."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from terravigil.operators import aggregates, breaks, complete_series, trends
from terravigil.plans import jobs, tables
from terravigil.session import work_dir
from terravigil.sources import lake

#: First day that station temperatures are forecast for; earlier ones train the model.
FORECAST_FROM = date(2023, 1, 1)


def trend_calculation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly climate over all stations with month-over-month labels."""
    return trends.climate_trends(trends.climate_monthly(tables.silver_weather(spark, tables_dir)))


def seismic_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly seismic activity with direction labels."""
    return trends.seismic_trends(trends.seismic_monthly(tables.silver_quakes(spark, tables_dir)))


def climate_yearly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly climate as unweighted means of monthly figures."""
    return trends.climate_yearly(trends.climate_monthly(tables.silver_weather(spark, tables_dir)))


def seismic_yearly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly earthquake totals and the unweighted mean of monthly magnitudes."""
    return trends.seismic_yearly(trends.seismic_monthly(tables.silver_quakes(spark, tables_dir)))


def global_warming_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares warming rate of yearly mean temperature, per decade."""
    return trends.global_warming_rate(climate_yearly(spark, tables_dir), tables.DEFAULT_AS_OF)


def station_moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-station daily mean temperature with a trailing 30-row average."""
    return trends.moving_average(trends.station_daily(tables.silver_weather(spark, tables_dir)))


def station_yearly_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly temperature statistics per station."""
    return trends.station_yearly(tables.silver_weather(spark, tables_dir))


def station_decadal_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decadal temperature statistics per station."""
    return trends.station_decadal(tables.silver_weather(spark, tables_dir))


def station_seasonality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-station calendar-month temperature profile."""
    return trends.station_seasonality(tables.silver_weather(spark, tables_dir))


def interannual_variability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-station spread of yearly mean temperatures."""
    return trends.interannual_variability(station_yearly_stats(spark, tables_dir))


def station_warming_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-station warming rates over well-observed years."""
    return trends.station_warming_rates(station_yearly_stats(spark, tables_dir))


def top_warming_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five stations warming fastest."""
    return trends.top_warming_stations(station_warming_rates(spark, tables_dir))


def change_since_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change of yearly mean temperature since each station's first good year."""
    return trends.change_since_baseline(station_yearly_stats(spark, tables_dir))


def long_term_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row summary of coverage, annual statistics, warming rates and decades."""
    return trends.trend_summary(trends.station_yearly(tables.silver_weather(spark, tables_dir), dates=True))


def monthly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly mean temperature and precipitation with a first-of-month date."""
    return trends.monthly_series(tables.silver_weather(spark, tables_dir))


def seasonal_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean temperature, wind and precipitation by calendar month."""
    return trends.seasonal_profile(tables.silver_weather(spark, tables_dir))


def station_temperature_forecast(spark: SparkSession, tables_dir: str, cutoff: date = FORECAST_FROM) -> DataFrame:
    """Measured and forecast daily mean temperature per station, from a model of the days before."""
    root = work_dir(spark, "forecast")
    daily = aggregates.weather_daily(tables.silver_weather(spark, tables_dir)).select("station_id", "date", "avg_daily_temp")
    jobs.run_forecast_job(daily, root, "r1", cutoff)
    return lake.read_snapshots(spark, f"{root}/gold/forecast", "temperature", run_id="r1")


def station_series_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station temperature series cut where they shift suddenly."""
    return breaks.series_breaks(tables.silver_weather(spark, tables_dir))


def complete_station_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily temperatures per station without gaps: measured, filled or known to be missing."""
    return complete_series.complete_series(tables.load(spark, tables_dir, tables.WEATHER_OBS))


def gridded_temperature_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly temperature anomaly of the whole network, weighted by area."""
    root = work_dir(spark, "temperature-index")
    jobs.run_temperature_index_job(tables.silver_weather(spark, tables_dir), root, "r1")
    return lake.read_snapshots(spark, f"{root}/gold/temperature_index", "network", run_id="r1")


# ---------------------------------------------------------------- reference SQL

_MONTHLY_SQL = f"""
cm AS (
  SELECT "year", "month", avg(avg_temp) AS avg_monthly_temp, avg(max_temp) AS avg_max_temp,
         avg(min_temp) AS avg_min_temp, {tables.exact_sum_sql("precipitation")} AS total_precipitation,
         {tables.exact_sum_sql("snow")} AS total_snow, avg(avg_wind_speed) AS avg_wind_speed,
         count(*) AS measurement_count
  FROM w GROUP BY 1, 2)"""

_SEISMIC_MONTHLY_SQL = f"""
sm AS (
  SELECT "year", "month", count(*) AS earthquake_count, avg(magnitude) AS avg_magnitude,
         avg(depth) AS avg_depth, count(*) FILTER (WHERE severity >= 3) AS significant_quakes,
         count(*) FILTER (WHERE magnitude >= 6) AS major_quakes
  FROM q GROUP BY 1, 2)"""

_YEARLY_SQL = """
y AS (
  SELECT "year", station_id, avg(avg_temp) AS year_mean_temp, min(avg_temp) AS year_min_temp,
         max(avg_temp) AS year_max_temp, count(avg_temp) AS obs_count,
         stddev_samp(avg_temp) AS year_std_temp
  FROM w GROUP BY 1, 2)"""

_RATES_SQL = """
r AS (
  SELECT station_id, count(*) AS years_observed, avg(year_mean_temp) AS overall_avg_temp,
         max(year_mean_temp) AS max_year_temp, min(year_mean_temp) AS min_year_temp,
         (max(year_mean_temp) - min(year_mean_temp))
           / nullif(CAST(max("year") - min("year") AS DOUBLE), 0) AS warming_rate_c_per_year,
         regr_sxy(year_mean_temp, "year") / nullif(regr_sxx(year_mean_temp, "year"), 0)
           AS ols_slope_c_per_year
  FROM y WHERE obs_count > 50 GROUP BY 1)"""

TREND_CALCULATION_SQL = tables.with_silver(f"""
WITH {_MONTHLY_SQL},
n AS (SELECT *, lag(avg_monthly_temp) OVER o AS temp_prev_month,
             lead(avg_monthly_temp) OVER o AS temp_next_month,
             lag(total_precipitation) OVER o AS precip_prev_month
      FROM cm WINDOW o AS (ORDER BY "year", "month"))
SELECT "year", "month", avg_monthly_temp, avg_max_temp, avg_min_temp, total_precipitation,
       total_snow, avg_wind_speed, measurement_count, temp_prev_month, temp_next_month,
       CASE WHEN avg_monthly_temp > temp_prev_month THEN '↑ Hausse'
            WHEN avg_monthly_temp < temp_prev_month THEN '↓ Baisse' ELSE '→ Stable' END AS temp_trend,
       precip_prev_month,
       CASE WHEN total_precipitation > precip_prev_month * 1.5 THEN '↑ Forte hausse'
            WHEN total_precipitation > precip_prev_month THEN '↑ Hausse'
            WHEN total_precipitation < precip_prev_month * 0.5 THEN '↓ Forte baisse'
            WHEN total_precipitation < precip_prev_month THEN '↓ Baisse'
            ELSE '→ Stable' END AS precip_trend
FROM n
""")

SEISMIC_TRENDS_SQL = tables.with_silver(f"""
WITH {_SEISMIC_MONTHLY_SQL},
n AS (SELECT *, lag(earthquake_count) OVER o AS quake_prev_month,
             lag(avg_magnitude) OVER o AS mag_prev_month
      FROM sm WINDOW o AS (ORDER BY "year", "month"))
SELECT "year", "month", earthquake_count, avg_magnitude, avg_depth, significant_quakes,
       major_quakes, quake_prev_month,
       CASE WHEN earthquake_count > quake_prev_month * 1.5 THEN '↑ Forte hausse'
            WHEN earthquake_count > quake_prev_month THEN '↑ Hausse'
            WHEN earthquake_count < quake_prev_month * 0.5 THEN '↓ Forte baisse'
            WHEN earthquake_count < quake_prev_month THEN '↓ Baisse'
            ELSE '→ Stable' END AS quake_trend,
       mag_prev_month,
       CASE WHEN avg_magnitude > mag_prev_month + 0.5 THEN '↑ Hausse significative'
            WHEN avg_magnitude > mag_prev_month THEN '↑ Légère hausse'
            WHEN avg_magnitude < mag_prev_month - 0.5 THEN '↓ Baisse significative'
            WHEN avg_magnitude < mag_prev_month THEN '↓ Légère baisse'
            ELSE '→ Stable' END AS mag_trend
FROM n
""", weather=False, quakes=True)

_CLIMATE_YEARLY_SQL = f"""
WITH {_MONTHLY_SQL},
cy AS (SELECT "year", avg(avg_monthly_temp) AS avg_yearly_temp,
              {tables.exact_sum_sql("total_precipitation")} AS total_yearly_precipitation,
              avg(avg_wind_speed) AS avg_yearly_wind_speed
       FROM cm GROUP BY 1)"""

CLIMATE_YEARLY_SQL = tables.with_silver(_CLIMATE_YEARLY_SQL + "\nSELECT * FROM cy")

SEISMIC_YEARLY_SQL = tables.with_silver(f"""
WITH {_SEISMIC_MONTHLY_SQL}
SELECT "year", CAST(sum(earthquake_count) AS BIGINT) AS total_earthquakes,
       avg(avg_magnitude) AS avg_yearly_magnitude,
       CAST(sum(significant_quakes) AS BIGINT) AS total_significant_quakes,
       CAST(sum(major_quakes) AS BIGINT) AS total_major_quakes
FROM sm GROUP BY 1
""", weather=False, quakes=True)

GLOBAL_WARMING_RATE_SQL = tables.with_silver(_CLIMATE_YEARLY_SQL + f"""
SELECT 'global_warming_rate' AS metric,
       regr_sxy(avg_yearly_temp, "year") / nullif(regr_sxx(avg_yearly_temp, "year"), 0) * 10 AS "value",
       '°C/décennie' AS unit, {tables.AS_OF_SQL} AS calculation_date
FROM cy HAVING count(avg_yearly_temp) >= 2
""")

STATION_MOVING_AVERAGE_SQL = tables.with_silver("""
WITH d AS (SELECT "date", station_id, avg(avg_temp) AS avg_temp,
                  count(avg_temp) AS daily_observations
           FROM w GROUP BY 1, 2)
SELECT *, avg(avg_temp) OVER (PARTITION BY station_id ORDER BY "date"
                              ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS ma30
FROM d
""")

STATION_YEARLY_STATS_SQL = tables.with_silver(f"WITH {_YEARLY_SQL}\nSELECT * FROM y")

STATION_DECADAL_STATS_SQL = tables.with_silver("""
SELECT CAST("year" - "year" % 10 AS INTEGER) AS decade, station_id,
       avg(avg_temp) AS decade_mean_temp, count(avg_temp) AS decade_obs_count,
       stddev_samp(avg_temp) AS decade_std_temp
FROM w GROUP BY 1, 2
""")

STATION_SEASONALITY_SQL = tables.with_silver("""
SELECT station_id, "month", avg(avg_temp) AS monthly_avg_temp,
       stddev_samp(avg_temp) AS monthly_std_temp, count(*) AS monthly_obs_count
FROM w GROUP BY 1, 2
""")

INTERANNUAL_VARIABILITY_SQL = tables.with_silver(f"""
WITH {_YEARLY_SQL}
SELECT station_id, stddev_samp(year_mean_temp) AS interannual_variability,
       count(*) AS years_recorded, avg(year_std_temp) AS avg_annual_variability
FROM y GROUP BY 1
""")

STATION_WARMING_RATES_SQL = tables.with_silver(f"WITH {_YEARLY_SQL},\n{_RATES_SQL}\nSELECT * FROM r")

TOP_WARMING_STATIONS_SQL = tables.with_silver(f"""
WITH {_YEARLY_SQL},
{_RATES_SQL}
SELECT CAST(row_number() OVER (ORDER BY warming_rate_c_per_year DESC, station_id) AS INTEGER) AS "rank",
       station_id, warming_rate_c_per_year, years_observed, overall_avg_temp
FROM r WHERE warming_rate_c_per_year IS NOT NULL
QUALIFY "rank" <= 5
""")

CHANGE_SINCE_BASELINE_SQL = tables.with_silver(f"""
WITH {_YEARLY_SQL},
g AS (SELECT * FROM y WHERE obs_count > 50)
SELECT station_id, "year", year_mean_temp,
       CAST("year" - first("year") OVER s AS INTEGER) AS year_index,
       year_mean_temp - first(year_mean_temp) OVER s AS temp_diff
FROM g WINDOW s AS (PARTITION BY station_id ORDER BY "year"
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
""")

LONG_TERM_TRENDS_SQL = tables.with_silver(f"""
WITH {_YEARLY_SQL},
{_RATES_SQL},
cov AS (SELECT min("date") AS start_date, max("date") AS end_date,
               count(DISTINCT station_id) AS nb_stations,
               count(DISTINCT "year" - "year" % 10) AS nb_decades,
               CAST(min("year" - "year" % 10) AS INTEGER) AS first_decade,
               CAST(max("year" - "year" % 10) AS INTEGER) AS last_decade FROM w),
ann AS (SELECT avg(year_mean_temp) AS avg_annual_temp, stddev_samp(year_mean_temp) AS std_annual_temp,
               min(year_min_temp) AS global_min_temp, max(year_max_temp) AS global_max_temp FROM y),
wr AS (SELECT avg(warming_rate_c_per_year) AS avg_warming_rate,
              min(warming_rate_c_per_year) AS min_warming_rate,
              max(warming_rate_c_per_year) AS max_warming_rate FROM r)
SELECT start_date, end_date, nb_stations, avg_annual_temp, std_annual_temp, global_min_temp,
       global_max_temp, avg_warming_rate, min_warming_rate, max_warming_rate, nb_decades,
       first_decade, last_decade
FROM cov, ann, wr
""")

MONTHLY_SERIES_SQL = tables.with_silver("""
SELECT "year", "month", make_date("year", "month", 1) AS "date",
       avg(avg_temp) AS avg_monthly_temp, avg(precipitation) AS avg_monthly_precip
FROM w GROUP BY 1, 2
""")

SEASONAL_PROFILE_SQL = tables.with_silver("""
SELECT "month", avg(avg_temp) AS mean_temp, avg(avg_wind_speed) AS mean_wind,
       avg(precipitation) AS mean_precipitation
FROM w GROUP BY 1
""")

COMPLETE_STATION_SERIES_SQL = """
WITH r AS (SELECT DISTINCT ON (obs_id) obs_id, "DATE" AS d, (TMAX + TMIN) / 2 AS temp,
                  translate(trim("STATION", ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS station_id
           FROM weather_obs WHERE CASE WHEN NOT isnan(TMAX) THEN TMAX END BETWEEN -50 AND 60
                              AND CASE WHEN NOT isnan(TMIN) THEN TMIN END BETWEEN -50 AND 60),
m AS (SELECT station_id, d, avg(temp) AS temp, count(*) AS n FROM r GROUP BY 1, 2),
a AS (SELECT station_id, CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d FROM m GROUP BY 1),
g AS (SELECT a.station_id, a.d, m.temp, m.n,
             max(m.d) OVER before AS d0, arg_max(m.temp, m.d) OVER before AS t0,
             min(m.d) OVER after AS d1, arg_min(m.temp, m.d) OVER after AS t1
      FROM a LEFT JOIN m USING (station_id, d)
      WINDOW before AS (PARTITION BY a.station_id ORDER BY a.d ROWS UNBOUNDED PRECEDING),
             after AS (PARTITION BY a.station_id ORDER BY a.d ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT station_id, d AS "date",
       CASE WHEN n > 0 THEN temp WHEN d1 - d0 <= 8 THEN (t0 * (d1 - d) + t1 * (d - d0)) / (d1 - d0) END AS avg_temp,
       coalesce(n, 0) AS reading_count,
       CASE WHEN n > 0 THEN 'measured' WHEN d1 - d0 <= 8 THEN 'filled' ELSE 'missing' END AS status
FROM g
"""

GRIDDED_TEMPERATURE_INDEX_SQL = tables.with_silver("""
WITH m AS (SELECT station_id, "year", "month", avg(avg_temp) AS t FROM w GROUP BY 1, 2, 3),
b AS (SELECT station_id, "month", avg(t) AS base FROM m WHERE "year" BETWEEN 1995 AND 2014 GROUP BY 1, 2 HAVING count(*) >= 5),
p AS (SELECT station_id, round_even(latitude, 4) AS latitude, round_even(longitude, 4) AS longitude FROM w
      WHERE latitude IS NOT NULL AND longitude IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY "date", obs_id) = 1),
c AS (SELECT "year", "month", CASE WHEN latitude = 90 THEN 17 ELSE floor(latitude / 5) END AS i,
             CASE WHEN longitude = 180 THEN -36 ELSE floor(longitude / 5) END AS j, avg(t - base) AS a, count(*) AS n
      FROM m JOIN b USING (station_id, "month") JOIN p USING (station_id)
      WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 GROUP BY 1, 2, 3, 4)
SELECT "year", "month", sum(a * cos(radians(5 * i + 2.5))) / sum(cos(radians(5 * i + 2.5))) AS anomaly_c,
       count(*) AS cell_count, CAST(sum(n) AS BIGINT) AS station_count
FROM c GROUP BY 1, 2
""")
