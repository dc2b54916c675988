"""Named queries behind the dashboards: selections, headline figures,
profiles, map points and summaries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from terravigil.operators import aggregates, explore
from terravigil.plans import tables

#: Stations shown by default in the station filter: the busiest reporters.
DEFAULT_STATIONS = ("QXW99900001", "QXW00000004", "QXC00000031")
#: Station shown by default in the single-station series.
DEFAULT_STATION = "QXW99900001"
#: Default selection of the earthquake explorer.
DEFAULT_REGIONS = ("USA_West", "Alaska")
DEFAULT_INTENSITIES = ("Léger", "Modéré", "Fort", "Majeur")


def weather_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline weather figures."""
    return explore.weather_kpis(tables.silver_weather(spark, tables_dir))


def quake_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline earthquake figures."""
    return explore.quake_kpis(tables.silver_quakes(spark, tables_dir))


def station_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-station position, altitude, name and rounded means."""
    return explore.station_summary(tables.silver_weather(spark, tables_dir),
                                   tables.load(spark, tables_dir, tables.WEATHER_STATIONS))


def observations_with_station_meta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each observation with its station's name, position and altitude."""
    enriched = explore.enrich_stations(tables.silver_weather(spark, tables_dir),
                                       tables.load(spark, tables_dir, tables.WEATHER_STATIONS))
    return enriched.select("obs_id", "date", "station_id", "avg_temp", "station_name",
                           "station_latitude", "station_longitude", "altitude_m")


def quake_region_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-region earthquake statistics to two places."""
    return explore.region_summary(tables.silver_quakes(spark, tables_dir))


def region_quake_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earthquakes per region, summed from region-day counts."""
    return explore.region_totals(
        aggregates.quake_region_daily(tables.silver_quakes(spark, tables_dir)))


def intensity_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earthquakes in each of six intensity classes, zero-filled."""
    return explore.intensity_distribution(tables.silver_quakes(spark, tables_dir))


def quake_weekday_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earthquakes per weekday, Monday to Sunday."""
    return explore.weekday_profile(tables.silver_quakes(spark, tables_dir))


def quake_hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earthquakes per UTC hour of day."""
    return explore.hourly_profile(tables.silver_quakes(spark, tables_dir))


def weather_station_filter(spark: SparkSession, tables_dir: str,
                           stations: Sequence[str] = DEFAULT_STATIONS,
                           lo: float = -10.0, hi: float = 30.0) -> DataFrame:
    """Observations of chosen stations within a temperature range."""
    rows = explore.filter_weather(tables.silver_weather(spark, tables_dir), stations, lo, hi)
    return rows.select("obs_id", "date", "station_id", "avg_temp", "precipitation",
                       "avg_wind_speed")


def quake_selection(spark: SparkSession, tables_dir: str, min_mag: float = 2.5,
                    regions: Sequence[str] = DEFAULT_REGIONS,
                    intensities: Sequence[str] = DEFAULT_INTENSITIES) -> DataFrame:
    """Earthquakes above a magnitude in chosen regions and classes."""
    rows = explore.filter_quakes(tables.silver_quakes(spark, tables_dir), regions, intensities,
                                 min_mag)
    return rows.select("quake_id", "timestamp", "magnitude", "depth", "latitude", "longitude",
                       "region", "intensity_fine")


def recent_quakes(spark: SparkSession, tables_dir: str, as_of: datetime = tables.DEFAULT_AS_OF,
                  days: int = 30, min_mag: float = 3.0) -> DataFrame:
    """Earthquakes above a magnitude since some days before the report date."""
    rows = explore.recent_quakes(tables.silver_quakes(spark, tables_dir), as_of, days, min_mag)
    return rows.select("quake_id", "timestamp", "magnitude", "location", "latitude",
                       "longitude", "depth")


def quake_map_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map markers of earthquakes sized and coloured by intensity."""
    return explore.quake_map_points(tables.silver_quakes(spark, tables_dir))


def station_series(spark: SparkSession, tables_dir: str,
                   station: str = DEFAULT_STATION) -> DataFrame:
    """One station's observations in date order."""
    rows = explore.station_series(tables.silver_weather(spark, tables_dir), station)
    return rows.select("seq", "obs_id", "date", "avg_temp", "precipitation")


def dashboard_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first thousand cleaned weather rows in a stable order."""
    return explore.dashboard_sample(tables.silver_weather(spark, tables_dir))


def distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct station and year pairs for selection lists."""
    return explore.distinct_values(tables.silver_weather(spark, tables_dir),
                                   ["station_id", "year"])


def lake_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One nested summary record of cleaned weather and quakes."""
    return explore.lake_report(tables.silver_weather(spark, tables_dir),
                               tables.silver_quakes(spark, tables_dir), tables.DEFAULT_AS_OF)


# ---------------------------------------------------------------- reference SQL

def _in_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


WEATHER_KPIS_SQL = tables.with_silver(f"""
SELECT count(*) AS row_count, count(DISTINCT station_id) AS station_count,
       avg(avg_temp) AS mean_temp, avg(humidity) AS mean_humidity,
       max(avg_wind_speed) AS max_wind, {tables.exact_sum_sql("precipitation")} AS total_precipitation
FROM w
""")

QUAKE_KPIS_SQL = tables.with_silver(f"""
SELECT count(*) AS quake_count, max(magnitude) AS max_magnitude, avg(magnitude) AS mean_magnitude,
       avg(depth) AS mean_depth, max("timestamp") AS latest_event,
       count(DISTINCT {tables.REGION_SQL}) AS region_count
FROM q
""", weather=False, quakes=True)

STATION_SUMMARY_SQL = tables.with_silver(f"""
WITH pos AS (
  SELECT station_id, latitude, longitude FROM w
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY "date", obs_id) = 1),
m AS (SELECT station_id, {tables.rounded_mean_sql("avg_temp", 1)} AS mean_temp,
             {tables.rounded_mean_sql("humidity", 1)} AS mean_humidity
      FROM w GROUP BY 1)
SELECT m.station_id, s.station_name, round_even(pos.latitude, 4) AS latitude,
       round_even(pos.longitude, 4) AS longitude, s.elevation_m AS altitude_m,
       mean_temp, mean_humidity
FROM m LEFT JOIN pos USING (station_id) LEFT JOIN weather_stations s ON s.station_id = m.station_id
""")

OBSERVATIONS_WITH_STATION_META_SQL = tables.with_silver("""
SELECT w.obs_id, w."date", w.station_id, w.avg_temp, s.station_name,
       s.latitude AS station_latitude, s.longitude AS station_longitude, s.elevation_m AS altitude_m
FROM w LEFT JOIN weather_stations s ON s.station_id = w.station_id
""")

QUAKE_REGION_SUMMARY_SQL = tables.with_silver(f"""
SELECT {tables.REGION_SQL} AS region, count(*) AS quake_count,
       {tables.rounded_mean_sql("magnitude", 2)} AS mean_magnitude,
       round_even(max(magnitude), 2) AS max_magnitude,
       round_even(min(magnitude), 2) AS min_magnitude,
       {tables.rounded_mean_sql("depth", 2)} AS mean_depth,
       min("timestamp") AS first_event, max("timestamp") AS last_event
FROM q GROUP BY 1
""", weather=False, quakes=True)

REGION_QUAKE_TOTALS_SQL = tables.with_silver(f"""
WITH rd AS (SELECT "year", "month", "day", {tables.REGION_SQL} AS region, count(*) AS quake_count
            FROM q GROUP BY 1, 2, 3, 4)
SELECT region, CAST(sum(quake_count) AS BIGINT) AS total_quakes FROM rd GROUP BY 1
""", weather=False, quakes=True)

INTENSITY_DISTRIBUTION_SQL = tables.with_silver(f"""
WITH d(intensity, ordinal) AS (VALUES ('Très Faible', 1), ('Faible', 2), ('Léger', 3),
                                      ('Modéré', 4), ('Fort', 5), ('Majeur', 6)),
c AS (SELECT {tables.FINE_INTENSITY_SQL} AS intensity, count(*) AS n FROM q GROUP BY 1)
SELECT d.intensity, CAST(d.ordinal AS INTEGER) AS ordinal,
       CAST(coalesce(c.n, 0) AS BIGINT) AS quake_count
FROM d LEFT JOIN c ON c.intensity = d.intensity
""", weather=False, quakes=True)

QUAKE_WEEKDAY_PROFILE_SQL = tables.with_silver(f"""
WITH d(day_index, day_name) AS (VALUES (1, 'Monday'), (2, 'Tuesday'), (3, 'Wednesday'),
                                       (4, 'Thursday'), (5, 'Friday'), (6, 'Saturday'), (7, 'Sunday')),
c AS (SELECT isodow({tables.UTC_DATE_SQL}) AS day_index, count(*) AS quake_count FROM q GROUP BY 1)
SELECT CAST(d.day_index AS INTEGER) AS day_index, d.day_name, c.quake_count
FROM d LEFT JOIN c ON c.day_index = d.day_index
""", weather=False, quakes=True)

QUAKE_HOURLY_PROFILE_SQL = tables.with_silver("""
SELECT CAST(hour(timezone('UTC', "timestamp")) AS INTEGER) AS "hour", count(*) AS quake_count
FROM q GROUP BY 1
""", weather=False, quakes=True)

WEATHER_STATION_FILTER_SQL = tables.with_silver(f"""
SELECT obs_id, "date", station_id, avg_temp, precipitation, avg_wind_speed FROM w
WHERE station_id IN ({_in_list(DEFAULT_STATIONS)}) AND avg_temp BETWEEN -10 AND 30
""")

QUAKE_SELECTION_SQL = tables.with_silver(f"""
WITH t AS (SELECT *, {tables.REGION_SQL} AS region, {tables.FINE_INTENSITY_SQL} AS intensity_fine
           FROM q)
SELECT quake_id, "timestamp", magnitude, depth, latitude, longitude, region, intensity_fine
FROM t WHERE magnitude >= 2.5 AND region IN ({_in_list(DEFAULT_REGIONS)})
  AND intensity_fine IN ({_in_list(DEFAULT_INTENSITIES)})
""", weather=False, quakes=True)

RECENT_QUAKES_SQL = tables.with_silver(f"""
SELECT quake_id, "timestamp", magnitude, location, latitude, longitude, depth FROM q
WHERE magnitude >= 3.0 AND "timestamp" >= {tables.AS_OF_SQL} - INTERVAL 30 DAY
""", weather=False, quakes=True)

_COLOUR_SQL = "CASE " + " ".join(
    f"WHEN intensity_fine = '{k}' THEN '{v}'" for k, v in explore.INTENSITY_COLOURS.items()
) + f" ELSE '{explore.NO_CLASS_COLOUR}' END"

QUAKE_MAP_POINTS_SQL = tables.with_silver(f"""
WITH t AS (SELECT *, {tables.FINE_INTENSITY_SQL} AS intensity_fine FROM q
           WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
SELECT quake_id, latitude, longitude, magnitude, least(50.0, magnitude * 5.0) AS marker_size,
       intensity_fine, {_COLOUR_SQL} AS colour
FROM t
""", weather=False, quakes=True)

STATION_SERIES_SQL = tables.with_silver(f"""
SELECT row_number() OVER (ORDER BY "date", obs_id) AS seq, obs_id, "date", avg_temp, precipitation
FROM w WHERE station_id = '{DEFAULT_STATION}'
""")

DASHBOARD_SAMPLE_SQL = tables.with_silver("""
SELECT "date", station_id, avg_temp, precipitation, avg_wind_speed, latitude FROM w
ORDER BY "date", station_id, obs_id LIMIT 1000
""")

DISTINCT_VALUES_SQL = tables.with_silver("SELECT DISTINCT station_id, \"year\" FROM w")

LAKE_REPORT_SQL = tables.with_silver(f"""
WITH a AS (SELECT count(*) AS n, min("date") AS d0, max("date") AS d1,
                  count(DISTINCT station_id) AS s FROM w),
b AS (SELECT count(*) AS n, avg(magnitude) AS m, max(magnitude) AS mx FROM q)
SELECT {tables.AS_OF_SQL} AS generation_date,
       {{'total_records': a.n,
         'date_range': CASE WHEN a.n > 0 THEN strftime(a.d0, '%Y-%m-%d') || ' to ' ||
                                             strftime(a.d1, '%Y-%m-%d') ELSE 'N/A' END,
         'stations_count': a.s}} AS noaa_stats,
       {{'total_earthquakes': b.n, 'avg_magnitude': b.m, 'max_magnitude': b.mx}} AS usgs_stats
FROM a, b
""", quakes=True)
