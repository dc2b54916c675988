"""Named queries of anomaly detection, compound risk and geography."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from terravigil.operators import aggregates, anomalies, spells
from terravigil.plans import tables


def anomaly_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature anomalies against each station's trailing 31 observations."""
    return anomalies.temperature_anomalies(tables.silver_weather(spark, tables_dir))


def precipitation_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drought and flood-risk observations against the trailing 11 observations."""
    return anomalies.precipitation_anomalies(tables.silver_weather(spark, tables_dir))


def seismic_swarms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region-days with unusually many earthquakes."""
    return anomalies.seismic_swarms(tables.silver_quakes(spark, tables_dir))


def _quake_day_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return anomalies.scored_on_quake_days(tables.silver_weather(spark, tables_dir),
                                          tables.silver_quakes(spark, tables_dir))


def compound_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Significant station-month anomalies on earthquake days, with a risk score."""
    return anomalies.high_risk_observations(_quake_day_scores(spark, tables_dir))


def anomaly_quake_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlations of temperature anomalies with same-day earthquake activity."""
    return anomalies.anomaly_quake_correlation(_quake_day_scores(spark, tables_dir))


def anomaly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row summary of station-month anomalies over all observations."""
    return anomalies.anomaly_summary(
        anomalies.climatology_anomalies(tables.silver_weather(spark, tables_dir)))


def seismic_context_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and peak same-day earthquake context of observations on quake days."""
    return anomalies.seismic_context_summary(_quake_day_scores(spark, tables_dir))


def top_risk_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest compound-risk observations."""
    return anomalies.top_risk_days(compound_risk(spark, tables_dir))


def latitude_incoherence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations far warmer than their latitude band's monthly mean."""
    return anomalies.latitude_incoherence(tables.silver_weather(spark, tables_dir))


def quake_region_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earthquake count, mean magnitude and depth per region and UTC day,
    before any swarm filter."""
    return aggregates.quake_region_daily(tables.silver_quakes(spark, tables_dir))


def latitude_band_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and sample deviation of temperature per 5-degree latitude band
    and calendar month."""
    return anomalies.latitude_band_stats(tables.silver_weather(spark, tables_dir))


def climatology_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every observation scored against its station and calendar month,
    with the same UTC day's earthquake figures (0 on days without quakes)."""
    scored = anomalies.climatology_anomalies(tables.silver_weather(spark, tables_dir))
    joined = anomalies.anomalies_with_quakes(
        scored, aggregates.quake_daily_stats(tables.silver_quakes(spark, tables_dir)))
    return joined.select("obs_id", "date", "station_id", "year", "month", "avg_temp",
                         "avg_temp_historical", "std_temp_historical", "temp_anomaly",
                         "is_significant_anomaly", "anomaly_score", "earthquake_count",
                         "avg_magnitude", "max_magnitude")


def station_anomaly_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of significant station-month anomalies per station and month."""
    return anomalies.station_anomaly_share(
        anomalies.climatology_anomalies(tables.silver_weather(spark, tables_dir)))


def sigma_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperatures outside the global mean plus or minus three deviations."""
    return anomalies.sigma_outliers(tables.silver_weather(spark, tables_dir))


def threshold_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperatures more than 5 degrees from the global mean."""
    return anomalies.threshold_anomalies(tables.silver_weather(spark, tables_dir))


def extreme_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations at or above the 95th percentile of temperature, wind or rain."""
    return anomalies.extreme_events(tables.silver_weather(spark, tables_dir))


def weather_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heat waves and dry spells of each station, with start, end and length."""
    return spells.weather_spells(tables.silver_weather(spark, tables_dir))


# ---------------------------------------------------------------- reference SQL

ANOMALY_DETECTION_SQL = tables.with_silver("""
WITH f AS (
  SELECT obs_id, "date", station_id, avg_temp, latitude, longitude,
         avg(avg_temp) OVER win AS avg_temp_30d, stddev_samp(avg_temp) OVER win AS s
  FROM w
  WINDOW win AS (PARTITION BY station_id ORDER BY "date", obs_id
                 ROWS BETWEEN 30 PRECEDING AND CURRENT ROW)),
z AS (SELECT *, CASE WHEN s IS NULL OR s = 0 THEN 0.0
                     ELSE abs((avg_temp - avg_temp_30d) / s) END AS z_score FROM f)
SELECT obs_id, "date", station_id, avg_temp, avg_temp_30d, z_score,
       CASE WHEN avg_temp > avg_temp_30d THEN 'High' ELSE 'Low' END AS anomaly_type,
       latitude, longitude
FROM z WHERE z_score > 3
""")

PRECIPITATION_ANOMALIES_SQL = tables.with_silver("""
WITH f AS (
  SELECT obs_id, "date", station_id, precipitation, latitude, longitude,
         avg(precipitation) OVER (PARTITION BY station_id ORDER BY "date", obs_id
                                  ROWS BETWEEN 10 PRECEDING AND CURRENT ROW) AS avg_precip_10d
  FROM w),
l AS (SELECT *, CASE WHEN precipitation = 0 AND avg_precip_10d = 0 THEN 'Sécheresse'
                     WHEN precipitation > 50 THEN 'Risque inondation' END AS precip_anomaly_type
      FROM f)
SELECT obs_id, "date", station_id, precipitation, avg_precip_10d, precip_anomaly_type,
       latitude, longitude
FROM l WHERE precip_anomaly_type IS NOT NULL
""")

REGION_DAILY_SQL = f"""
rd AS (
  SELECT "year", "month", "day", {tables.REGION_SQL} AS region, count(*) AS quake_count,
         avg(magnitude) AS avg_magnitude, avg(depth) AS avg_depth
  FROM q GROUP BY 1, 2, 3, 4)"""

SEISMIC_SWARMS_SQL = tables.with_silver(f"""
WITH {REGION_DAILY_SQL},
a AS (SELECT *, avg(quake_count) OVER (PARTITION BY region ORDER BY "year", "month", "day"
                                       ROWS BETWEEN 7 PRECEDING AND CURRENT ROW) AS avg_quakes_7d
      FROM rd)
SELECT "year", "month", "day", region, quake_count, avg_magnitude, avg_depth, avg_quakes_7d,
       true AS is_seismic_swarm
FROM a WHERE quake_count > 10 OR quake_count > avg_quakes_7d * 3
""", weather=False, quakes=True)

_SCORED_SQL = f"""
WITH st AS (
  SELECT station_id, "month", avg(avg_temp) AS h, stddev_samp(avg_temp) AS s
  FROM w GROUP BY 1, 2),
sc AS (
  SELECT w.*, avg_temp - h AS temp_anomaly, abs(avg_temp - h) > s * 2 AS sig,
         CASE WHEN s > 0 THEN abs(avg_temp - h) / s ELSE 0.0 END AS anomaly_score
  FROM w JOIN st USING (station_id, "month")),
qd AS (
  SELECT {tables.UTC_DATE_SQL} AS "date", count(*) AS earthquake_count,
         avg(magnitude) AS avg_magnitude, max(magnitude) AS max_magnitude
  FROM q GROUP BY 1),
j AS (SELECT sc.*, earthquake_count, avg_magnitude, max_magnitude FROM sc JOIN qd USING ("date")),
risk AS (
  SELECT obs_id, "date", station_id, avg_temp, temp_anomaly, anomaly_score, earthquake_count,
         avg_magnitude, max_magnitude, anomaly_score * earthquake_count * avg_magnitude AS risk_score
  FROM j WHERE sig AND earthquake_count > 0)"""


def _pearson_sql(y: str, x: str) -> str:
    return (f"regr_sxy({y}, {x}) / nullif(sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})), 0)")


COMPOUND_RISK_SQL = tables.with_silver(_SCORED_SQL + "\nSELECT * FROM risk", quakes=True)

ANOMALY_QUAKE_CORRELATION_SQL = tables.with_silver(_SCORED_SQL + f"""
SELECT {_pearson_sql('temp_anomaly', 'earthquake_count')} AS corr_temp_earthquake_count,
       {_pearson_sql('temp_anomaly', 'avg_magnitude')} AS corr_temp_avg_magnitude,
       {_pearson_sql('anomaly_score', 'earthquake_count')} AS corr_score_earthquake_count
FROM j WHERE earthquake_count > 0
""", quakes=True)

ANOMALY_SUMMARY_SQL = tables.with_silver(_SCORED_SQL + """
SELECT count(*) AS total_records, avg(temp_anomaly) AS avg_anomaly,
       stddev_samp(temp_anomaly) AS std_anomaly, count(*) FILTER (WHERE sig) AS significant_anomalies
FROM sc
""", quakes=True)

SEISMIC_CONTEXT_SUMMARY_SQL = tables.with_silver(_SCORED_SQL + """
SELECT avg(earthquake_count) AS avg_earthquakes_per_day,
       max(earthquake_count) AS max_earthquakes_per_day, avg(avg_magnitude) AS avg_magnitude
FROM j WHERE earthquake_count > 0
""", quakes=True)

TOP_RISK_DAYS_SQL = tables.with_silver(_SCORED_SQL + """
SELECT CAST(row_number() OVER (ORDER BY risk_score DESC, "date", station_id, obs_id) AS INTEGER) AS "rank",
       obs_id, "date", station_id, risk_score, anomaly_score, earthquake_count, avg_magnitude
FROM risk
QUALIFY "rank" <= 10
""", quakes=True)

LATITUDE_INCOHERENCE_SQL = tables.with_silver("""
WITH b AS (SELECT *, CASE WHEN NOT isnan(latitude)
                          THEN CAST(floor(latitude / 5) * 5 AS INTEGER) END AS lat_band FROM w),
st AS (SELECT lat_band, "month", avg(avg_temp) AS mean_temp_lat,
              stddev_samp(avg_temp) AS std_temp_lat
       FROM b WHERE lat_band IS NOT NULL GROUP BY 1, 2)
SELECT obs_id, "date", station_id, latitude, avg_temp, "year", b."month", b.lat_band,
       mean_temp_lat, std_temp_lat,
       coalesce(avg_temp > mean_temp_lat + std_temp_lat * 3, false) AS is_lat_incoherent
FROM b LEFT JOIN st ON b.lat_band = st.lat_band AND b."month" = st."month"
""")

SIGMA_OUTLIERS_SQL = tables.with_silver("""
WITH s AS (SELECT avg(avg_temp) AS m, stddev_samp(avg_temp) AS sd, count(avg_temp) AS n FROM w),
f AS (SELECT obs_id, station_id, "date", avg_temp AS "value", m - 3 * sd AS lower,
             m + 3 * sd AS upper, n
      FROM w, s WHERE avg_temp < m - 3 * sd OR avg_temp > m + 3 * sd)
SELECT obs_id, station_id, "date", "value", lower, upper, count(*) OVER () AS outlier_count,
       100.0 * count(*) OVER () / n AS outlier_pct
FROM f
""")

THRESHOLD_ANOMALIES_SQL = tables.with_silver("""
WITH s AS (SELECT avg(avg_temp) AS m, stddev_samp(avg_temp) AS sd FROM w)
SELECT obs_id, station_id, "date", avg_temp, avg_temp - m AS deviation,
       abs(avg_temp - m) / nullif(sd, 0) AS anomaly_score
FROM w, s WHERE abs(avg_temp - m) > 5
""")

EXTREME_EVENTS_SQL = tables.with_silver("""
WITH p AS (SELECT quantile_cont(avg_temp, 0.95) AS pt, quantile_cont(avg_wind_speed, 0.95) AS pw,
                  quantile_cont(precipitation, 0.95) AS pp FROM w),
f AS (SELECT obs_id, station_id, "date", avg_temp, avg_wind_speed, precipitation,
             coalesce(avg_temp >= pt, false) AS hot, coalesce(avg_wind_speed >= pw, false) AS windy,
             coalesce(precipitation >= pp, false) AS wet
      FROM w, p)
SELECT * FROM f WHERE hot OR windy OR wet
""")

QUAKE_REGION_DAILY_SQL = tables.with_silver(f"WITH {REGION_DAILY_SQL}\nSELECT * FROM rd",
                                            weather=False, quakes=True)

LATITUDE_BAND_STATS_SQL = tables.with_silver("""
WITH b AS (SELECT *, CASE WHEN NOT isnan(latitude)
                          THEN CAST(floor(latitude / 5) * 5 AS INTEGER) END AS lat_band FROM w)
SELECT lat_band, "month", avg(avg_temp) AS mean_temp_lat, stddev_samp(avg_temp) AS std_temp_lat
FROM b WHERE lat_band IS NOT NULL GROUP BY 1, 2
""")

CLIMATOLOGY_ANOMALIES_SQL = tables.with_silver(f"""
WITH st AS (
  SELECT station_id, "month", avg(avg_temp) AS h, stddev_samp(avg_temp) AS s
  FROM w GROUP BY 1, 2),
qd AS (
  SELECT {tables.UTC_DATE_SQL} AS "date", count(*) AS earthquake_count,
         avg(magnitude) AS avg_magnitude, max(magnitude) AS max_magnitude
  FROM q GROUP BY 1)
SELECT obs_id, w."date", station_id, "year", w."month", avg_temp, h AS avg_temp_historical,
       s AS std_temp_historical, avg_temp - h AS temp_anomaly,
       abs(avg_temp - h) > s * 2 AS is_significant_anomaly,
       CASE WHEN s > 0 THEN abs(avg_temp - h) / s ELSE 0.0 END AS anomaly_score,
       coalesce(earthquake_count, 0) AS earthquake_count,
       coalesce(avg_magnitude, 0.0) AS avg_magnitude, coalesce(max_magnitude, 0.0) AS max_magnitude
FROM w JOIN st USING (station_id, "month") LEFT JOIN qd ON qd."date" = w."date"
""", quakes=True)

STATION_ANOMALY_SHARE_SQL = tables.with_silver("""
WITH st AS (SELECT station_id, "month", avg(avg_temp) AS h, stddev_samp(avg_temp) AS s
            FROM w GROUP BY 1, 2)
SELECT station_id, "month", count(*) AS observations,
       count(*) FILTER (WHERE abs(avg_temp - h) > s * 2) AS significant_anomalies,
       (count(*) FILTER (WHERE abs(avg_temp - h) > s * 2)) / count(*) AS anomaly_share
FROM w JOIN st USING (station_id, "month") GROUP BY 1, 2
""")

WEATHER_SPELLS_SQL = tables.with_silver("""
WITH d AS (SELECT station_id, "date", max(max_temp) AS peak, max(precipitation) AS rain FROM w GROUP BY 1, 2),
k AS (SELECT station_id, "date", peak, 'Vague de chaleur' AS spell_type, 3 AS least FROM d WHERE peak >= 35
      UNION ALL SELECT station_id, "date", peak, 'Sécheresse', 10 FROM d WHERE rain = 0),
s AS (SELECT *, CASE WHEN lag("date") OVER o = "date" - 1 THEN 0 ELSE 1 END AS begins
      FROM k WINDOW o AS (PARTITION BY station_id, spell_type ORDER BY "date")),
r AS (SELECT *, sum(begins) OVER (PARTITION BY station_id, spell_type ORDER BY "date") AS run FROM s)
SELECT station_id, spell_type, min("date") AS start_date, max("date") AS end_date, count(*) AS day_count,
       max(peak) AS peak_temp
FROM r GROUP BY station_id, spell_type, run, least HAVING count(*) >= least
""")
