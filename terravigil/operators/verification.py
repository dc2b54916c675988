"""Earthquake alerts checked against the earthquake catalogue."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terravigil.functions.stats import nan_to_null
from terravigil.operators.catalogue import EARTH_RADIUS_KM, great_circle_km

QUAKE_TYPE = "Séisme"
MAX_KM, MAX_HOURS, MAX_MAGNITUDES = 200.0, 24, 1.0 + 1e-9


def _axes(time: str) -> dict[str, Column]:
    """Position on the unit sphere, time and magnitude of a row."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat),
            "t": F.unix_micros(time), "m": F.col("magnitude")}


def verify_alerts(alerts: DataFrame, quakes: DataFrame) -> DataFrame:
    """Per ``alert_id``, the catalogue's earthquakes that confirm it.

    ``alerts`` have an ``event_time``.  A quake confirms an alert that is close to it in
    time, place and magnitude; an alert lacking one of these stays unconfirmed.  All
    rows of an id count together, and repeated alerts and quakes change nothing.
    """
    # Both sides meet in blocks twice as wide as the reach, so an alert needs one or two per axis.
    chord = 2 * math.sin(MAX_KM / (2 * EARTH_RADIUS_KM)) * (1 + 1e-6)
    reach = {"x": chord, "y": chord, "z": chord, "t": MAX_HOURS * 3_600_000_000, "m": MAX_MAGNITUDES * (1 + 1e-6)}
    alerts = (alerts.where((F.col("type") == QUAKE_TYPE) & F.col("alert_id").isNotNull())
              .select("alert_id", "event_time", "latitude", "longitude", nan_to_null("magnitude").alias("magnitude"))
              .distinct())
    placed = alerts.dropna()
    for axis, value in _axes("event_time").items():
        ends = [F.floor((value + way * reach[axis]) / (2 * reach[axis])) for way in (-1, 1)]
        placed = placed.withColumn(axis, F.explode(F.sequence(*ends)))
    placed = placed.select("alert_id", "event_time", *reach, *[F.col(c).alias(f"alert_{c}")
                                                              for c in ("latitude", "longitude", "magnitude")])
    struck = quakes.select("quake_id", "timestamp", "latitude", "longitude", "magnitude", *[
        F.floor(value / (2 * reach[axis])).alias(axis) for axis, value in _axes("timestamp").items()])
    km = great_circle_km(F.col("alert_latitude"), F.col("alert_longitude"), F.col("latitude"), F.col("longitude"))
    confirming = struck.join(placed, list(reach)).where(
        (F.abs(F.unix_micros("timestamp") - F.unix_micros("event_time")) <= reach["t"])
        & (F.abs(F.col("magnitude") - F.col("alert_magnitude")) <= MAX_MAGNITUDES) & (km <= MAX_KM))
    # Reports of one earthquake are reduced first, so that the count needs no set of ids.
    found = (confirming.groupBy("alert_id", "quake_id")
             .agg(F.max("magnitude").alias("magnitude"), F.min("timestamp").alias("timestamp")).groupBy("alert_id")
             .agg(F.count("quake_id").alias("quake_count"), F.max("magnitude").alias("quake_magnitude"),
                  F.min("timestamp").alias("first_quake")))
    count = F.coalesce("quake_count", F.lit(0))
    return (alerts.groupBy("alert_id").agg(F.max("magnitude").alias("alerted_magnitude")).join(found, "alert_id", "left")
            .select("alert_id", "alerted_magnitude", count.alias("quake_count"), "quake_magnitude", "first_quake",
                    (count > 0).alias("is_confirmed")))
