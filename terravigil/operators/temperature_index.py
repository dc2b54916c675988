"""Monthly temperature anomaly of the whole network, weighted by area.

Each station is compared with its own average for the calendar month, so that
stations may come and go, and a grid cell counts once however many stations it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: The years that a station is compared with, and how many of them it must have.
BASELINE, LEAST_YEARS = (1995, 2014), 5
#: Width and height of a grid cell in degrees.
CELL = 5


def station_anomalies(weather: DataFrame) -> DataFrame:
    """Per station and month, ``anomaly_c`` against the station's own baseline, and its position.

    A station lies where its earliest reading with a position does, to 4 places.
    Stations without a possible position, and calendar months with too few baseline
    years, are left out.
    """
    # The first reading with a position; one scan gives it along with the means.
    place = F.when(F.col("latitude").isNotNull() & F.col("longitude").isNotNull(),
                   F.struct("date", "obs_id", "latitude", "longitude"))
    months = weather.groupBy("station_id", "year", "month").agg(F.avg("avg_temp").alias("temp"), F.min(place).alias("place"))
    # Both windows keep a row per month of one station, which the calendar bounds.
    station = Window.partitionBy("station_id")
    base = F.when(F.col("year").between(*BASELINE), F.col("temp"))
    calendar_month = Window.partitionBy("station_id", "month")
    return (months.withColumn("place", F.min("place").over(station))
            .withColumn("years", F.count(base).over(calendar_month))
            .withColumn("anomaly_c", F.col("temp") - F.avg(base).over(calendar_month))
            .where(F.col("years") >= LEAST_YEARS)
            .select("station_id", "year", "month", "anomaly_c", F.bround("place.latitude", 4).alias("latitude"),
                    F.bround("place.longitude", 4).alias("longitude"))
            .where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)))


def cell_anomalies(stations: DataFrame) -> DataFrame:
    """Per month and grid cell, the plain mean of its stations' anomalies.

    ``cell_lat`` and ``cell_lon`` are a cell's southern and western edge.  The pole
    belongs to the cell below it, and longitude 180 to the cell of -180.
    """
    south = F.least(F.floor(F.col("latitude") / CELL) * CELL, F.lit(90 - CELL))
    west = F.when(F.col("longitude") == 180, -180).otherwise(F.floor(F.col("longitude") / CELL) * CELL)
    return (stations.groupBy("year", "month", south.cast("int").alias("cell_lat"), west.cast("int").alias("cell_lon"))
            .agg(F.avg("anomaly_c").alias("anomaly_c"), F.count(F.lit(1)).alias("station_count")))


def network_index(cells: DataFrame) -> DataFrame:
    """Per month, the mean over all cells, each weighted by its area."""
    area = F.cos(F.radians(F.col("cell_lat") + CELL / 2))
    return cells.groupBy("year", "month").agg(
        (F.sum(F.col("anomaly_c") * area) / F.sum(area)).alias("anomaly_c"),
        F.count(F.lit(1)).alias("cell_count"), F.sum("station_count").alias("station_count"))
