"""Named queries of the hazard-alert stream and its dashboard views.

The views parse the message table in batch with the same transforms the
stream uses; ``alert_stream_archive`` runs the stream itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terravigil.operators import cleaning, explore, verification
from terravigil.plans import tables
from terravigil.session import work_dir
from terravigil.streaming import alerts, rates

#: Default dashboard filter: quake and storm alerts of severity 2 or more.
DEFAULT_TYPES = ("Séisme", "Tempête")
DEFAULT_REGIONS = ()


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.load(spark, tables_dir, tables.ALERT_MESSAGES)


def parsed_alerts(spark: SparkSession, tables_dir: str, keep=()) -> DataFrame:
    """Parsed alerts that carry an id (retried duplicates included)."""
    return alerts.valid_alerts(alerts.parse_alerts(_messages(spark, tables_dir), keep))


def _message_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message table as a file stream."""
    # As a pattern, the path may name a single file as well as a folder of part files.
    return spark.readStream.schema(alerts.MESSAGE_SCHEMA).parquet(
        f"{tables_dir.rstrip('/')}/{{{tables.ALERT_MESSAGES}.parquet}}")


def alert_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts that users are notified of, each issued once, picked from the message stream."""
    base = work_dir(spark, "alert-notifications")
    query = alerts.issue_notifications(_message_stream(spark, tables_dir), f"{base}/issued",
                                       f"{base}/checkpoint", available_now=True)
    query.awaitTermination()
    return alerts.read_notifications(spark, f"{base}/issued")


def alert_stream_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the archive stream over the message table and read the archive back.

    The table is replayed as a file stream, processed with ``availableNow``
    into a fresh archive with its own checkpoint, and read back with text
    partition columns.
    """
    base = work_dir(spark, "alert-archive")
    stream = _message_stream(spark, tables_dir)
    query = alerts.archive_alerts(alerts.archive_rows(stream), f"{base}/archive",
                                  f"{base}/checkpoint", available_now=True)
    query.awaitTermination()
    archived = alerts.read_archive(spark, f"{base}/archive")
    return archived.select(*alerts.ALERT_FIELDS, "processing_timestamp",
                           "year", "month", "day", "hour")


def alert_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that are null, not JSON objects, or lack an alert id."""
    return alerts.split_quarantine(_messages(spark, tables_dir))


def alert_filter(spark: SparkSession, tables_dir: str, min_severity: int = 2,
                 types: Sequence[str] = DEFAULT_TYPES,
                 regions: Sequence[str] = DEFAULT_REGIONS) -> DataFrame:
    """Defaulted alerts above a severity, by parts of their type and region."""
    defaulted = alerts.default_alert_fields(parsed_alerts(spark, tables_dir))
    return alerts.filter_alerts(defaulted, min_severity, types, regions)


def alert_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert count, mean severity and most frequent type."""
    return alerts.alert_kpis(parsed_alerts(spark, tables_dir))


def alert_severity_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean alert severity per UTC day of the payload time."""
    return alerts.alert_severity_daily(parsed_alerts(spark, tables_dir))


def alert_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts per type, most frequent first."""
    return explore.value_counts(parsed_alerts(spark, tables_dir), "type", "alert_count")


def alert_region_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert counts, mean severity and time span per normalised region and type."""
    return alerts.alert_region_activity(parsed_alerts(spark, tables_dir))


def alert_hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts per UTC hour of the payload time."""
    return alerts.alert_hourly_profile(parsed_alerts(spark, tables_dir))


def latest_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten newest alerts."""
    return alerts.latest_alerts(parsed_alerts(spark, tables_dir, keep=("partition", "offset")))


def alert_map_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map markers of alerts sized by severity."""
    return alerts.alert_map_points(alerts.default_alert_fields(parsed_alerts(spark, tables_dir)))


def quake_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert records for earthquakes stronger than magnitude 4.5."""
    return alerts.quake_alerts(tables.silver_quakes(spark, tables_dir))


def combine_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored (defaulted) alerts together with alerts raised from strong
    quakes, whose fields differ; duplicates kept."""
    stored = alerts.default_alert_fields(parsed_alerts(spark, tables_dir))
    raised = alerts.quake_alerts(cleaning.clean_quakes(
        tables.load(spark, tables_dir, tables.QUAKE_EVENTS)))
    raised = raised.withColumn("timestamp", F.date_format("timestamp", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"))
    return alerts.combine_alerts(stored, raised)


def publish_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Defaulted alerts encoded as unkeyed UTF-8 JSON messages."""
    return alerts.encode_alerts(alerts.default_alert_fields(parsed_alerts(spark, tables_dir)))


def alert_rate_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts per hour raised and type, counted by the stream over the message table."""
    base = work_dir(spark, "alert-rates")
    rates.publish_rates(_message_stream(spark, tables_dir), base, f"{base}/checkpoint", available_now=True).awaitTermination()
    return rates.read_rates(spark, base)


def alert_verification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earthquake alerts, each with the catalogue's earthquakes that confirm it."""
    parsed = parsed_alerts(spark, tables_dir).withColumn("event_time", alerts.event_time())
    return verification.verify_alerts(parsed, tables.silver_quakes(spark, tables_dir))


# ---------------------------------------------------------------- reference SQL

def _field_sql(name: str, kind: str) -> str:
    if kind == "string":
        return f"json_extract_string(j, '$.{name}') AS \"{name}\""
    sql_type = {"integer": "INTEGER", "double": "DOUBLE"}[kind]
    return f"TRY_CAST(json_extract(j, '$.{name}') AS {sql_type}) AS \"{name}\""


_FIELDS_SQL = ",\n       ".join(_field_sql(f.name, f.dataType.typeName())
                                for f in alerts.ALERT_SCHEMA.fields)
_ZONE_SQL = r"\d{2}:\d{2}(:\d{2}(\.\d*)?)?\s*(Z|z|[+-]\d{2}(:?\d{2})?)$"

_PARSED_SQL = f"""
WITH m AS (SELECT "partition", "offset", "timestamp" AS broker_ts, decode(value) AS v
           FROM alert_messages),
p AS (SELECT *, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS j FROM m),
parsed AS (
  SELECT "partition", "offset", {_FIELDS_SQL}
  FROM p),
a AS (
  SELECT *, TRY_CAST(CASE WHEN regexp_matches(trim("timestamp"), '{_ZONE_SQL}') THEN trim("timestamp")
                          ELSE trim("timestamp") || '+00:00' END AS TIMESTAMPTZ) AS event_time
  FROM parsed WHERE alert_id IS NOT NULL),
defaulted AS (
  SELECT alert_id, coalesce("type", 'Inconnu') AS "type", coalesce(severity, 1) AS severity,
         coalesce(region, 'Inconnu') AS region, coalesce(latitude, 0.0) AS latitude,
         coalesce(longitude, 0.0) AS longitude,
         coalesce(description, 'Alerte non spécifiée') AS description, "timestamp",
         'HDFS' AS "source"
  FROM a)"""

ALERT_QUARANTINE_SQL = """
WITH m AS (SELECT "partition", "offset", "timestamp", decode(value) AS raw_value FROM alert_messages)
SELECT * FROM (
  SELECT "partition", "offset", "timestamp", raw_value,
         CASE WHEN raw_value IS NULL THEN 'null_value'
              WHEN NOT json_valid(raw_value) OR json_type(raw_value) <> 'OBJECT' THEN 'unparsable'
              WHEN json_extract_string(raw_value, '$.alert_id') IS NULL THEN 'no_alert_id'
         END AS reason
  FROM m) r
WHERE reason IS NOT NULL
"""

ALERT_FILTER_SQL = _PARSED_SQL + """
SELECT * FROM defaulted
WHERE severity >= 2 AND (contains("type", 'Séisme') OR contains("type", 'Tempête'))
"""

ALERT_KPIS_SQL = _PARSED_SQL + """
SELECT count(*) AS alert_count, avg(severity) AS mean_severity,
       (SELECT "type" FROM a WHERE "type" IS NOT NULL GROUP BY 1
        ORDER BY count(*) DESC, "type" LIMIT 1) AS top_type
FROM a
"""

ALERT_SEVERITY_DAILY_SQL = _PARSED_SQL + """
SELECT CAST(timezone('UTC', event_time) AS DATE) AS "day", avg(severity) AS mean_severity,
       count(*) AS alert_count
FROM a GROUP BY 1
"""

ALERT_TYPE_COUNTS_SQL = _PARSED_SQL + """
SELECT "type", count(*) AS alert_count FROM a WHERE "type" IS NOT NULL GROUP BY 1
"""

ALERT_HOURLY_PROFILE_SQL = _PARSED_SQL + """
SELECT CAST(hour(timezone('UTC', event_time)) AS INTEGER) AS "hour", count(*) AS alert_count
FROM a WHERE event_time IS NOT NULL GROUP BY 1
"""

LATEST_ALERTS_SQL = _PARSED_SQL + """
SELECT CAST(row_number() OVER (ORDER BY event_time DESC NULLS LAST, alert_id, "offset", "partition") AS INTEGER)
         AS "rank", alert_id, event_time, "type", severity, region
FROM a QUALIFY "rank" <= 10
"""

ALERT_MAP_POINTS_SQL = _PARSED_SQL + """
SELECT alert_id, latitude, longitude, "type", severity, CAST(severity * 10 AS INTEGER) AS marker_size
FROM defaulted WHERE latitude IS NOT NULL AND longitude IS NOT NULL
"""

QUAKE_ALERTS_SQL = tables.with_silver(f"""
SELECT quake_id AS alert_id, 'Séisme' AS "type", 'USGS' AS "source", severity,
       {tables.REGION_SQL} AS region, latitude, longitude, magnitude, depth, "timestamp"
FROM q WHERE magnitude > 4.5
""", weather=False, quakes=True)

ALERT_REGION_ACTIVITY_SQL = _PARSED_SQL + """
SELECT lower(trim(region)) AS region_key, "type", count(*) AS alert_count,
       avg(severity) AS mean_severity, min(event_time) AS first_alert, max(event_time) AS last_alert
FROM a GROUP BY 1, 2
"""

ALERT_NOTIFICATIONS_KEYS_SQL = """
WITH m AS (SELECT CASE WHEN json_valid(decode("value")) THEN decode("value")::JSON END AS j FROM alert_messages)
SELECT DISTINCT j->>'alert_id' AS alert_id FROM m
WHERE j->>'alert_id' IS NOT NULL AND (j->>'type' IN ('Tempête', 'Inondation')
  OR (j->>'type' = 'Séisme' AND TRY_CAST(j->>'magnitude' AS DOUBLE) > 4.5))
"""

ALERT_RATE_WINDOWS_SQL = _PARSED_SQL + """
SELECT date_trunc('hour', event_time) AS window_start, "type", count(DISTINCT alert_id) AS alert_count,
       max(severity) AS max_severity
FROM a JOIN m USING ("partition", "offset")
WHERE event_time BETWEEN broker_ts - INTERVAL 7 DAY AND broker_ts + INTERVAL 1 DAY
GROUP BY 1, 2
"""

ALERT_VERIFICATION_SQL = tables.with_silver(_PARSED_SQL + """,
s AS (SELECT DISTINCT alert_id, event_time, latitude, longitude, magnitude FROM a WHERE "type" = 'Séisme'),
c AS (SELECT s.alert_id, q.quake_id, q.magnitude, q."timestamp"
      FROM s JOIN q ON q."timestamp" BETWEEN s.event_time - INTERVAL 24 HOURS AND s.event_time + INTERVAL 24 HOURS
      WHERE abs(q.magnitude - s.magnitude) <= 1 + 1e-9
        AND 2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(q.latitude - s.latitude) / 2), 2)
              + cos(radians(s.latitude)) * cos(radians(q.latitude))
                * pow(sin(radians(q.longitude - s.longitude) / 2), 2)))) <= 200),
n AS (SELECT alert_id, count(DISTINCT quake_id) AS quake_count, max(magnitude) AS quake_magnitude,
             min("timestamp") AS first_quake FROM c GROUP BY 1)
SELECT alert_id, max(s.magnitude) AS alerted_magnitude, coalesce(any_value(quake_count), 0) AS quake_count,
       any_value(quake_magnitude) AS quake_magnitude, any_value(first_quake) AS first_quake,
       coalesce(any_value(quake_count), 0) > 0 AS is_confirmed
FROM s LEFT JOIN n USING (alert_id) GROUP BY 1
""", weather=False, quakes=True)
