"""The hazard-alert stream and the views built on parsed alerts.

Messages arrive on topic ``climate-alerts`` as UTF-8 JSON.  The stream is
parsed permissively (unknown keys ignored, absent keys null, a bad message
gives a row of nulls), stamped with UTC calendar parts of its own payload
time and appended to Parquet partitioned by year, month and day.  The archive
query keeps a checkpoint, so after a stop and restart every message is
written exactly once, and a late alert lands in the partition of its own
date.  Every transform here works on a batch or a streaming frame alike.

Production reads Kafka; offline, any table or folder with the Kafka record
columns (``key``, ``value``, ``topic``, ``partition``, ``offset``,
``timestamp``) can be replayed as a file stream.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from terravigil.functions import rules, timeparts
from terravigil.functions.schemas import ALERT_FIELDS, ALERT_SCHEMA, MESSAGE_SCHEMA

TOPIC = "climate-alerts"
ARCHIVE_PARTITIONS = ("year", "month", "day")
ARCHIVE_TRIGGER = "10 seconds"

# Defaults for alert fields the dashboards need but a message may lack.
UNKNOWN = "Inconnu"
DEFAULT_SEVERITY = 1
DEFAULT_DESCRIPTION = "Alerte non spécifiée"
STORED_SOURCE = "HDFS"
QUAKE_ALERT_TYPE = "Séisme"
QUAKE_ALERT_SOURCE = "USGS"
# Types that users are always notified of; earthquakes only above a magnitude.
NOTIFIED_TYPES = ("Tempête", "Inondation")
NOTIFIED_MAGNITUDE = 4.5
NOTIFICATION_SCHEMA = ("alert_id string, type string, severity int, region string, latitude double, "
                       "longitude double, magnitude double, description string, event_time timestamp")


# ---------------------------------------------------------------- sources

def read_alert_stream(spark: SparkSession, bootstrap_servers: str, topic: str = TOPIC,
                      starting_offsets: str = "latest") -> DataFrame:
    """Subscribe to the alert topic on Kafka (needs the Spark Kafka
    connector on the class path)."""
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic).option("startingOffsets", starting_offsets)
            .load())


def replay_message_files(spark: SparkSession, folder: str, glob: str = "*.parquet",
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay Parquet files of Kafka records in ``folder`` as a stream."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


# ---------------------------------------------------------------- parsing

def message_text(value: Column | str = "value") -> Column:
    c = F.col(value) if isinstance(value, str) else value
    return c.cast("string")


def parse_alerts(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Decode each message into the 21 alert fields, keeping ``keep`` record
    columns (for example ``partition`` and ``offset``) in front."""
    data = F.from_json(message_text("value"), ALERT_SCHEMA)
    return messages.select(*keep, data.alias("_a")).select(
        *keep, *[F.col(f"_a.{f}").alias(f) for f in ALERT_FIELDS])


def event_time(ts: Column | str = "timestamp") -> Column:
    """The payload time as an instant: zone-less text is UTC, an offset is
    honoured, unparsable text is null."""
    return timeparts.parse_instant(ts)


def stamp_alerts(alerts: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Add ``processing_timestamp`` and zero-padded text ``year``, ``month``,
    ``day`` and ``hour`` of the payload time in UTC."""
    t = event_time("timestamp")
    now = F.current_timestamp() if as_of is None else F.lit(as_of).cast("timestamp")
    return alerts.withColumns({
        "processing_timestamp": now,
        "year": timeparts.utc_format(t, "yyyy"), "month": timeparts.utc_format(t, "MM"),
        "day": timeparts.utc_format(t, "dd"), "hour": timeparts.utc_format(t, "HH")})


def archive_rows(messages: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Parsed and stamped alerts, one per message, bad ones included."""
    return stamp_alerts(parse_alerts(messages), as_of)


def split_quarantine(messages: DataFrame) -> DataFrame:
    """Messages that cannot be used as alerts, with the first reason that
    applies: ``null_value``, ``unparsable`` (not a JSON object) or
    ``no_alert_id`` (also test messages)."""
    text = message_text("value")
    is_object = F.json_object_keys(text).isNotNull()
    reason = (F.when(F.col("value").isNull(), "null_value")
              .when(~is_object, "unparsable")
              .when(F.from_json(text, ALERT_SCHEMA).getField("alert_id").isNull(), "no_alert_id"))
    return (messages.select("partition", "offset", "timestamp", text.alias("raw_value"),
                            reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def valid_alerts(alerts: DataFrame) -> DataFrame:
    return alerts.where(F.col("alert_id").isNotNull())


# ---------------------------------------------------------------- sinks

def archive_alerts(stream: DataFrame, path: str, checkpoint: str,
                   trigger: str | None = ARCHIVE_TRIGGER, available_now: bool = False,
                   query_name: str | None = None) -> StreamingQuery:
    """Append parsed alerts to Parquet partitioned by year, month and day.

    The checkpoint records offsets and committed files, so a restart resumes
    where the last committed batch ended.  ``available_now`` processes what
    is there and stops (for backfills and tests); otherwise a batch runs on
    ``trigger``.
    """
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", path)
              .partitionBy(*ARCHIVE_PARTITIONS))
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=trigger)
    return writer.start()


def alerts_to_console(stream: DataFrame, checkpoint: str,
                      available_now: bool = False) -> StreamingQuery:
    """Print each batch in full (append mode, untruncated)."""
    writer = (stream.writeStream.format("console").outputMode("append")
              .option("truncate", False).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_alert_archive(spark: SparkSession, messages: DataFrame, archive_path: str,
                      checkpoint_root: str, console: bool = True,
                      available_now: bool = False, await_any: bool = True) -> list[StreamingQuery]:
    """Start the archive query and, optionally, an independent console
    query (each with its own checkpoint) and wait until either ends."""
    rows = archive_rows(messages)
    queries = [archive_alerts(rows, archive_path, f"{checkpoint_root}/archive",
                              available_now=available_now)]
    if console:
        queries.append(alerts_to_console(rows, f"{checkpoint_root}/console", available_now))
    if await_any and not available_now:
        spark.streams.awaitAnyTermination()
    else:
        for q in queries:
            q.awaitTermination()
    return queries


def notifications(messages: DataFrame) -> DataFrame:
    """Alerts worth a notification, one for each ``alert_id``, however often it is sent.

    On a stream, the ids issued so far are kept as state for good, since an alert
    may be sent again after any time.  Give a long-running query the RocksDB state
    store (``spark.sql.streaming.stateStore.providerClass``), which keeps them on disk.
    """
    wanted = F.col("type").isin(*NOTIFIED_TYPES) | (
        (F.col("type") == QUAKE_ALERT_TYPE) & (F.col("magnitude") > NOTIFIED_MAGNITUDE))
    return (valid_alerts(parse_alerts(messages)).where(wanted).dropDuplicates(["alert_id"])
            .select("alert_id", "type", "severity", "region", "latitude", "longitude", "magnitude",
                    "description", event_time("timestamp").alias("event_time")))


def issue_notifications(messages: DataFrame, path: str, checkpoint: str,
                        available_now: bool = False) -> StreamingQuery:
    """Write notifications to Parquet.  With its checkpoint a restarted query
    neither repeats nor misses any."""
    writer = (notifications(messages).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=ARCHIVE_TRIGGER)
    return writer.start()


def read_notifications(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(NOTIFICATION_SCHEMA).parquet(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the archive back with its partition columns as text."""
    schema = T.StructType(ALERT_SCHEMA.fields + [
        T.StructField("processing_timestamp", T.TimestampType())] + [
        T.StructField(c, T.StringType()) for c in (*ARCHIVE_PARTITIONS, "hour")])
    return spark.read.schema(schema).parquet(path)


# ---------------------------------------------------------------- publishing

def encode_alerts(alerts: DataFrame) -> DataFrame:
    """Unkeyed messages: the JSON object of each row's non-null fields, with
    typed values, as UTF-8 bytes."""
    return alerts.select(F.lit(None).cast("binary").alias("key"),
                         F.to_json(F.struct(*alerts.columns)).cast("binary").alias("value"))


def publish_alerts(encoded: DataFrame, bootstrap_servers: str, topic: str = TOPIC,
                   checkpoint: str | None = None):
    """Send encoded alerts to Kafka with acknowledgement from all replicas
    and 3 retries; a batch frame is written once, a streaming one runs
    continuously (and needs a checkpoint)."""
    options = {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic,
               "kafka.acks": "all", "kafka.retries": "3"}
    if encoded.isStreaming:
        writer = encoded.writeStream.format("kafka").options(**options)
        if checkpoint:
            writer = writer.option("checkpointLocation", checkpoint)
        return writer.start()
    encoded.write.format("kafka").options(**options).save()
    return None


def publish_to_files(encoded: DataFrame, path: str) -> str:
    """Offline stand-in for the topic: the same key and value columns as
    Parquet files."""
    encoded.write.mode("append").parquet(path)
    return path


# ---------------------------------------------------------------- batch views

def default_alert_fields(alerts: DataFrame) -> DataFrame:
    """The stored-alert view: missing type and region become ``Inconnu``,
    severity 1, coordinates 0.0, description ``Alerte non spécifiée``; the
    source is ``HDFS``."""
    return alerts.select(
        "alert_id",
        F.coalesce("type", F.lit(UNKNOWN)).alias("type"),
        F.coalesce("severity", F.lit(DEFAULT_SEVERITY)).alias("severity"),
        F.coalesce("region", F.lit(UNKNOWN)).alias("region"),
        F.coalesce("latitude", F.lit(0.0)).alias("latitude"),
        F.coalesce("longitude", F.lit(0.0)).alias("longitude"),
        F.coalesce("description", F.lit(DEFAULT_DESCRIPTION)).alias("description"),
        "timestamp", F.lit(STORED_SOURCE).alias("source"))


def _contains_any(col: str, needles: Sequence[str]) -> Column:
    cond = None
    for n in needles:
        c = F.col(col).contains(F.lit(n))
        cond = c if cond is None else cond | c
    return cond


def filter_alerts(alerts: DataFrame, min_severity: int = 2, types: Sequence[str] = (),
                  regions: Sequence[str] = ()) -> DataFrame:
    """Severity at least ``min_severity`` (missing counts as 1); type and
    region each containing any listed text, case-sensitive.  An empty list
    turns that test off."""
    cond = F.coalesce("severity", F.lit(DEFAULT_SEVERITY)) >= min_severity
    if types:
        cond = cond & _contains_any("type", types)
    if regions:
        cond = cond & _contains_any("region", regions)
    return alerts.where(F.coalesce(cond, F.lit(False)))


def alert_kpis(alerts: DataFrame) -> DataFrame:
    """Count, mean severity and the most frequent type (ties to the smallest)."""
    return alerts.agg(F.count(F.lit(1)).alias("alert_count"),
                      F.avg("severity").alias("mean_severity"),
                      F.mode("type", deterministic=True).alias("top_type"))


def alert_severity_daily(alerts: DataFrame) -> DataFrame:
    day = timeparts.utc_date(event_time("timestamp"))
    return alerts.groupBy(day.alias("day")).agg(
        F.avg(F.col("severity").try_cast("double")).alias("mean_severity"),
        F.count(F.lit(1)).alias("alert_count"))


def alert_region_activity(alerts: DataFrame) -> DataFrame:
    """Alerts per region (trimmed of spaces, lower-cased, so padded or
    re-cased spellings meet) and type: count, mean severity, and first and
    last payload time."""
    t = event_time("timestamp")
    return (alerts.withColumns({"region_key": F.lower(F.trim("region")), "_t": t})
            .groupBy("region_key", "type")
            .agg(F.count(F.lit(1)).alias("alert_count"), F.avg("severity").alias("mean_severity"),
                 F.min("_t").alias("first_alert"), F.max("_t").alias("last_alert")))


def alert_hourly_profile(alerts: DataFrame) -> DataFrame:
    hour = timeparts.utc_hour(event_time("timestamp"))
    return (alerts.select(hour.alias("hour")).where(F.col("hour").isNotNull())
            .groupBy("hour").agg(F.count(F.lit(1)).alias("alert_count")))


def latest_alerts(alerts: DataFrame, n: int = 10) -> DataFrame:
    """The newest ``n`` alerts by payload time (unparsable last), ties by
    ``alert_id``, ``offset`` and (when present) ``partition``, ranked 1..n."""
    ranked = alerts.withColumn("event_time", event_time("timestamp"))
    order = [F.col("event_time").desc_nulls_last(), F.col("alert_id").asc(),
             F.col("offset").asc()]
    if "partition" in alerts.columns:
        order.append(F.col("partition").asc())
    top = ranked.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order))).select(
        "rank", "alert_id", "event_time", "type", "severity", "region")


def alert_map_points(defaulted: DataFrame) -> DataFrame:
    return (defaulted.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
            .select("alert_id", "latitude", "longitude", "type", "severity",
                    (F.col("severity") * 10).cast("int").alias("marker_size")))


def combine_alerts(*frames: DataFrame) -> DataFrame:
    """Union alerts whose fields differ, by name; missing fields are null and
    duplicates are kept."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def quake_alerts(quakes: DataFrame, min_mag: float = 4.5) -> DataFrame:
    """Alerts for quakes stronger than ``min_mag``; batch or stream."""
    return quakes.where(F.col("magnitude") > min_mag).select(
        F.col("quake_id").alias("alert_id"), F.lit(QUAKE_ALERT_TYPE).alias("type"),
        F.lit(QUAKE_ALERT_SOURCE).alias("source"), "severity",
        rules.assign_region("latitude", "longitude").alias("region"),
        "latitude", "longitude", "magnitude", "depth", "timestamp")
