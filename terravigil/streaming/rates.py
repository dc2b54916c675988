"""Alerts per hour and type, counted while they arrive.

Hours are those in which alerts were raised, not received, so a late alert still
counts where it belongs.  The stream keeps the ids of each hour as long as alerts of
that hour can arrive, and publishes the counts that each batch changes.  Ids are dealt
to buckets, so that not even an hour with a flood of alerts is held in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from terravigil.sources import lake
from terravigil.streaming import alerts

DATASET = "alert_rates"
TRIGGER = "1 minute"
#: How long before and after its message's arrival an alert may claim to have been raised.
LATEST_DAYS, EARLIEST_DAYS = 7, 1
#: One alert may be from the future and the next one late, so an hour is over only after both spans.
WATERMARK = f"{LATEST_DAYS + EARLIEST_DAYS} days"
ID_BUCKETS = 16
KEYS = ("window_start", "type", "bucket")


def hourly_ids(messages: DataFrame) -> DataFrame:
    """Distinct alert ids and the greatest severity per hour, type and bucket; batch or stream."""
    rows = alerts.valid_alerts(alerts.parse_alerts(messages.withColumnRenamed("timestamp", "arrived"), keep=("arrived",)))
    rows = rows.withColumn("raised", alerts.event_time("timestamp"))
    early = F.col("arrived") - F.make_dt_interval(F.lit(LATEST_DAYS))
    late = F.col("arrived") + F.make_dt_interval(F.lit(EARLIEST_DAYS))
    return (rows.where(F.col("raised").between(early, late)).withWatermark("raised", WATERMARK)
            .groupBy(F.window("raised", "1 hour").alias("hour"), "type",
                     F.pmod(F.xxhash64("alert_id"), F.lit(ID_BUCKETS)).alias("bucket"))
            .agg(F.size(F.collect_set("alert_id")).cast("long").alias("alert_count"), F.max("severity").alias("max_severity"))
            .select(F.col("hour.start").alias("window_start"), "type", "bucket", "alert_count", "max_severity"))


def publish_rates(messages: DataFrame, path: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Publish changed counts under ``path``, one run per batch.

    A run is read once it is complete, and a batch repeated after a failure replaces
    its own run, so no alert is missed or counted twice.
    """
    def publish(changed: DataFrame, batch: int) -> None:
        lake.write_snapshot(changed.coalesce(1), path, DATASET, f"{batch:012d}")

    writer = hourly_ids(messages).writeStream.outputMode("update").foreachBatch(publish).option(
        "checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=TRIGGER)
    return writer.start()


def read_rates(spark: SparkSession, path: str) -> DataFrame:
    """The latest counts: ``window_start``, ``type``, ``alert_count`` and ``max_severity``."""
    runs = lake.read_snapshots(spark, path, DATASET, which="all")
    now = runs.groupBy(*KEYS).agg(F.max_by(F.struct("alert_count", "max_severity"), lake.RUN_COLUMN).alias("now"))
    return now.groupBy("window_start", "type").agg(F.sum("now.alert_count").alias("alert_count"),
                                                   F.max("now.max_severity").alias("max_severity"))
