"""Named queries of the daily aggregation stage."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from terravigil.operators import aggregates
from terravigil.plans import refresh, tables
from terravigil.session import work_dir

#: Landing instants between which the incremental refresh brings its table up to date.
LAST_RUN = datetime(2010, 1, 1, tzinfo=timezone.utc)
THIS_RUN = datetime(2011, 1, 1, tzinfo=timezone.utc)


def weather_daily_by_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and day weather aggregates with a precipitation category."""
    return aggregates.weather_daily(tables.silver_weather(spark, tables_dir))


def quake_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day earthquake statistics with an activity level."""
    return aggregates.quake_daily(tables.silver_quakes(spark, tables_dir))


def daily_cross_aggregation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the network's weather beside seismic activity, with a
    weather-seismic label."""
    weather = aggregates.weather_daily(tables.silver_weather(spark, tables_dir))
    quakes = aggregates.quake_daily(tables.silver_quakes(spark, tables_dir))
    return aggregates.cross_daily(weather, quakes)


def weekly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monday-based weekly roll-up of the cross-daily table."""
    return aggregates.weekly_report(daily_cross_aggregation(spark, tables_dir))


def daily_incremental_refresh(spark: SparkSession, tables_dir: str, last_run: datetime = LAST_RUN,
                              this_run: datetime = THIS_RUN) -> DataFrame:
    """The days that rows landed from ``last_run`` to ``this_run`` concern, brought up to date.

    A first run writes the daily table of ``last_run``, a second one refreshes it.
    """
    root = work_dir(spark, "daily-refresh")
    weather = tables.load(spark, tables_dir, tables.WEATHER_OBS)
    quakes = tables.load(spark, tables_dir, tables.QUAKE_EVENTS)
    for upto in (last_run, this_run):
        refresh.run_daily_refresh(weather, quakes, root, upto)
    return refresh.read_refreshed_days(spark, root, this_run)


# ---------------------------------------------------------------- reference SQL

_STATION_DAY_SQL = f"""
sd AS (
  SELECT "date", station_id, "year", "month", "day",
         avg(max_temp) AS avg_max_temp, avg(min_temp) AS avg_min_temp,
         avg(avg_temp) AS avg_daily_temp, avg(avg_wind_speed) AS avg_wind_speed,
         {tables.exact_sum_sql("precipitation")} AS total_precipitation,
         {tables.exact_sum_sql("snow")} AS total_snow,
         count(*) AS measurement_count
  FROM w GROUP BY 1, 2, 3, 4, 5)"""

_QUAKE_DAY_SQL = f"""
qd AS (
  SELECT {tables.UTC_DATE_SQL} AS "date", count(*) AS earthquake_count,
         avg(magnitude) AS avg_magnitude, max(magnitude) AS max_magnitude,
         min(magnitude) AS min_magnitude, avg(depth) AS avg_depth,
         count(*) FILTER (WHERE severity >= 3) AS significant_quakes
  FROM q GROUP BY 1)"""

WEATHER_DAILY_BY_STATION_SQL = tables.with_silver(f"""
WITH {_STATION_DAY_SQL}
SELECT *, CASE WHEN total_precipitation = 0 THEN 'Sec' WHEN total_precipitation < 5 THEN 'Léger'
               WHEN total_precipitation < 20 THEN 'Modéré' ELSE 'Fort' END AS precipitation_category
FROM sd
""")

QUAKE_DAILY_SQL = tables.with_silver(f"""
WITH {_QUAKE_DAY_SQL}
SELECT "date", CAST(year("date") AS INTEGER) AS "year", CAST(month("date") AS INTEGER) AS "month",
       earthquake_count, avg_magnitude, max_magnitude, min_magnitude, avg_depth, significant_quakes,
       CASE WHEN earthquake_count = 0 THEN 'Calme' WHEN earthquake_count < 5 THEN 'Faible'
            WHEN earthquake_count < 10 THEN 'Modéré' ELSE 'Élevé' END AS activity_level
FROM qd
""", quakes=True)

_CROSS_SQL = f"""
WITH {_STATION_DAY_SQL},
{_QUAKE_DAY_SQL},
net AS (
  SELECT "date", avg(avg_daily_temp) AS avg_temp_all_stations, max(avg_max_temp) AS max_temp_day,
         min(avg_min_temp) AS min_temp_day, avg(total_precipitation) AS avg_precipitation
  FROM sd GROUP BY 1),
j AS (
  SELECT coalesce(net."date", qd."date") AS "date",
         coalesce(avg_temp_all_stations, 0.0) AS avg_temp_all_stations,
         coalesce(max_temp_day, 0.0) AS max_temp_day, coalesce(min_temp_day, 0.0) AS min_temp_day,
         coalesce(avg_precipitation, 0.0) AS avg_precipitation,
         CAST(coalesce(earthquake_count, 0) AS BIGINT) AS earthquake_count,
         coalesce(avg_magnitude, 0.0) AS avg_magnitude,
         CASE WHEN qd."date" IS NULL OR earthquake_count = 0 THEN 'Calme'
              WHEN earthquake_count < 5 THEN 'Faible' WHEN earthquake_count < 10 THEN 'Modéré'
              ELSE 'Élevé' END AS activity_level
  FROM net FULL OUTER JOIN qd ON net."date" = qd."date"),
cross_daily AS (
  SELECT *, CASE WHEN earthquake_count > 5 AND avg_temp_all_stations > 25 THEN 'Possible'
                 WHEN earthquake_count > 0 AND max_temp_day - min_temp_day > 15 THEN 'À étudier'
                 ELSE 'Non détectée' END AS weather_seismic_correlation
  FROM j)"""

DAILY_CROSS_AGGREGATION_SQL = tables.with_silver(
    _CROSS_SQL + "\nSELECT * FROM cross_daily", quakes=True)

WEEKLY_REPORT_SQL = tables.with_silver(_CROSS_SQL + """
SELECT CAST(date_trunc('week', "date") AS DATE) AS week_start,
       avg(avg_temp_all_stations) AS mean_temp, sum(avg_precipitation) AS total_precipitation,
       CAST(sum(earthquake_count) AS BIGINT) AS total_quakes, count(*) AS days
FROM cross_daily GROUP BY 1
""", quakes=True)


def _landed_before(sql: str, instant: datetime) -> str:
    """A statement over only the raw rows landed before an instant."""
    end = f"TIMESTAMPTZ '{instant.isoformat()}'"
    return (sql.replace("FROM weather_obs)", f'FROM weather_obs WHERE "INGESTION_TIMESTAMP" < {end})')
            .replace("FROM quake_events)", f"FROM quake_events WHERE ingestion_timestamp < {end})"))


_LAST_RUN_SQL = f"TIMESTAMPTZ '{LAST_RUN.isoformat()}'"

DAILY_INCREMENTAL_REFRESH_SQL = _landed_before(tables.with_silver(_CROSS_SQL + f""",
landed AS (
  SELECT "date", ingestion_timestamp >= {_LAST_RUN_SQL} AS fresh, 1 AS weather, 0 AS quake FROM w
  UNION ALL
  SELECT {tables.UTC_DATE_SQL}, ingestion_timestamp >= {_LAST_RUN_SQL}, 0, 1 FROM q),
days AS (
  SELECT "date", CAST(coalesce(sum(weather) FILTER (WHERE fresh), 0) AS BIGINT) AS new_weather_rows,
         CAST(coalesce(sum(quake) FILTER (WHERE fresh), 0) AS BIGINT) AS new_quake_rows,
         bool_and(fresh) AS is_new_day
  FROM landed GROUP BY 1)
SELECT c.*, new_weather_rows, new_quake_rows, is_new_day
FROM cross_daily c JOIN days USING ("date") WHERE new_weather_rows + new_quake_rows > 0
""", quakes=True), THIS_RUN)
