"""The weather before earthquakes, from the nearest station then reporting.

Comparing every earthquake with every station would not scale, and no fixed distance
finds a station for an earthquake in mid-ocean.  So the search widens: stations within
a short reach come first, and only earthquakes that found none go on to the next.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terravigil.functions import timeparts
from terravigil.operators.catalogue import EARTH_RADIUS_KM, cube_of, great_circle_km
from terravigil.session import work_dir
from terravigil.sources import lake

#: A reading counts for this many days after its own.
VALID_DAYS = 30
#: Reach of each pass.  The last one is half of the globe's girth, so it covers all stations.
REACHES_KM = (100.0, 400.0, 1600.0, 6400.0, math.pi * EARTH_RADIUS_KM + 1)
PLACE = ["latitude", "longitude", "day"]


def _written(df: DataFrame, label: str) -> DataFrame:
    return df.sparkSession.read.schema(df.schema).parquet(lake.write_table(df, work_dir(df.sparkSession, label)))


def _nearest_within(places: DataFrame, reporting: DataFrame, reach_km: float) -> DataFrame:
    """For each place and day, the nearest station that reports then, if any is within reach."""
    half_angle = min(reach_km / (2 * EARTH_RADIUS_KM), math.pi / 2)
    x, y, z = cube_of(2 * math.sin(half_angle) * (1 + 1e-6))
    around = reporting.select("station_id", F.col("latitude").alias("at_lat"), F.col("longitude").alias("at_lon"),
                              "valid_from", "valid_to", x.alias("x"), y.alias("y"), z.alias("z"))
    for axis in ("x", "y", "z"):
        around = around.withColumn("_step", F.explode(F.array(*map(F.lit, (-1, 0, 1))))).withColumn(
            axis, F.col(axis) + F.col("_step")).drop("_step")
    km = great_circle_km(F.col("latitude"), F.col("longitude"), F.col("at_lat"), F.col("at_lon"))
    return (places.select(*PLACE, x.alias("x"), y.alias("y"), z.alias("z")).join(around, ["x", "y", "z"])
            .where(F.col("day").between(F.col("valid_from"), F.col("valid_to"))).withColumn("km", km)
            .where(F.col("km") <= reach_km)
            .groupBy(*PLACE).agg(F.min(F.struct("km", "station_id")).alias("nearest")))


def quake_prior_weather(quakes: DataFrame, weather: DataFrame, stations: DataFrame) -> DataFrame:
    """Each earthquake with the last reading of 1 to 30 days before it.

    It comes from the nearest station that has one, ties to the smallest ``station_id``; of
    several readings of one day, the one with the greatest ``obs_id`` counts.  Without any
    such station the reading is null.  Rows of one earthquake each get a row.  Stations
    that the station list lacks take no part.
    """
    known = stations.select("station_id", "latitude", "longitude")
    # One row per station and day: what is ordered per station below is bounded by the calendar.
    readings = _written(
        weather.join(known.select("station_id"), "station_id", "left_semi").groupBy("station_id", "date")
        .agg(F.max_by(F.struct("avg_temp", "precipitation"), "obs_id").alias("reading")), "station-readings")
    in_order = Window.partitionBy("station_id").orderBy("date")
    gap = F.coalesce(F.datediff("date", F.lag("date").over(in_order)) > VALID_DAYS, F.lit(True))
    reporting = _written(
        readings.select("station_id", "date", gap.cast("int").alias("begins"))
        .withColumn("period", F.sum("begins").over(in_order)).groupBy("station_id", "period")
        .agg(F.date_add(F.min("date"), 1).alias("valid_from"), F.date_add(F.max("date"), VALID_DAYS).alias("valid_to"))
        .join(known, "station_id"), "reporting-periods")

    quakes = quakes.withColumn("day", timeparts.utc_date("timestamp"))
    left = _written(quakes.select(*PLACE).distinct(), "quake-places")
    found = []
    for reach in REACHES_KM:
        found.append(_written(_nearest_within(left, reporting, reach), "nearest-stations"))
        left = _written(left.join(found[-1], PLACE, "left_anti"), "quake-places")
        if left.isEmpty():
            break
    nearest = found[0]
    for more in found[1:]:
        nearest = nearest.unionAll(more)
    nearest = nearest.select(*PLACE, "nearest.station_id", F.col("nearest.km").alias("distance_km"))

    # The days asked for are put between the station's readings; each takes the last one before it.
    asked = nearest.select("station_id", F.col("day").alias("date")).distinct()
    both = readings.select("station_id", "date", F.struct("date", "reading").alias("last")).unionByName(
        asked.withColumn("last", F.lit(None)).withColumn("asked", F.lit(True)), allowMissingColumns=True)
    before = Window.partitionBy("station_id").orderBy(F.unix_date("date")).rangeBetween(Window.unboundedPreceding, -1)
    prior = (both.withColumn("prior", F.last("last", ignorenulls=True).over(before)).where("asked")
             .select("station_id", F.col("date").alias("day"), "prior"))
    return (quakes.join(nearest.join(prior, ["station_id", "day"]), PLACE, "left")
            .select("quake_id", "timestamp", "magnitude", "station_id", "distance_km",
                    F.col("prior.date").alias("reading_date"), "prior.reading.avg_temp", "prior.reading.precipitation"))
