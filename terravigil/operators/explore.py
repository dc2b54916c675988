"""Dashboard queries: selections, headline figures, profiles, map points and
summaries.

They are the questions the lake's dashboards ask, expressed as Spark
aggregates and filters so they run over the whole lake rather than over a
sample pulled into one process.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terravigil.functions import rules, timeparts
from terravigil.functions.stats import exact_sum, rounded_mean
from terravigil.operators.windows import station_day_positions

# Marker colour of each fine intensity class on maps; grey for no class.
INTENSITY_COLOURS = {
    "Très Faible": "#2ca02c",
    "Faible": "#98df8a",
    "Léger": "#ffdd57",
    "Modéré": "#ff9f40",
    "Fort": "#e8543f",
    "Majeur": "#8b0000",
}
NO_CLASS_COLOUR = "#808080"


# ---------------------------------------------------------------- selections

def filter_weather(weather: DataFrame, stations: Sequence[str], lo: float = -10.0,
                   hi: float = 30.0) -> DataFrame:
    """Observations of the listed stations (exact ids) with ``avg_temp`` in
    the closed range; an empty list selects nothing."""
    if not stations:
        return weather.where(F.lit(False))
    return weather.where(F.col("station_id").isin(*stations)
                         & F.col("avg_temp").between(lo, hi))


def filter_quakes(quakes: DataFrame, regions: Sequence[str], intensities: Sequence[str],
                  min_mag: float = 2.5) -> DataFrame:
    """Quakes of at least ``min_mag`` in the listed box regions and fine
    intensity classes; an empty list selects nothing."""
    tagged = quakes.withColumns({
        "region": rules.assign_region("latitude", "longitude"),
        "intensity_fine": rules.quake_intensity_fine("magnitude")})
    if not regions or not intensities:
        return tagged.where(F.lit(False))
    return tagged.where((F.col("magnitude") >= min_mag) & F.col("region").isin(*regions)
                        & F.col("intensity_fine").isin(*intensities))


def recent_quakes(quakes: DataFrame, as_of: datetime, days: int = 30,
                  min_mag: float = 3.0) -> DataFrame:
    """Quakes of at least ``min_mag`` since ``as_of - days``; later ones
    qualify too."""
    since = F.lit(as_of).cast("timestamp") - F.make_dt_interval(F.lit(days))
    return quakes.where((F.col("magnitude") >= min_mag) & (F.col("timestamp") >= since))


def station_series(weather: DataFrame, station: str) -> DataFrame:
    """One station's rows numbered 1.. by date then ``obs_id``.

    The numbering uses ``station_day_positions``, so a station holding most of the
    data is still numbered in parallel.
    """
    one = weather.where(F.col("station_id") == station)
    return station_day_positions(one, ["station_id"], "date", "obs_id").withColumn(
        "seq", F.col("_pos") + F.lit(1)).drop("_pos")


def sorted_rows(df: DataFrame, by: Sequence[str], ascending: bool | Sequence[bool] = True,
                n: int | None = None) -> DataFrame:
    """Rows sorted on ``by`` (nulls last, as dashboards show them), with an
    optional limit, which Spark runs as a distributed top-k."""
    flags = [ascending] * len(by) if isinstance(ascending, bool) else list(ascending)
    order = [F.col(c).asc_nulls_last() if a else F.col(c).desc_nulls_last()
             for c, a in zip(by, flags)]
    out = df.orderBy(*order)
    return out.limit(n) if n is not None else out


def dashboard_sample(weather: DataFrame, n: int = 1000,
                     cols: Sequence[str] = ("date", "station_id", "avg_temp", "precipitation",
                                            "avg_wind_speed", "latitude")) -> DataFrame:
    return weather.orderBy("date", "station_id", "obs_id").limit(n).select(*cols)


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(*cols).distinct()


# ---------------------------------------------------------------- headline figures

def weather_kpis(weather: DataFrame) -> DataFrame:
    return weather.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("station_id").alias("station_count"),
        F.avg("avg_temp").alias("mean_temp"),
        F.avg("humidity").alias("mean_humidity"),
        F.max("avg_wind_speed").alias("max_wind"),
        exact_sum("precipitation").alias("total_precipitation"))


def quake_kpis(quakes: DataFrame) -> DataFrame:
    tagged = quakes.withColumn("region", rules.assign_region("latitude", "longitude"))
    return tagged.agg(
        F.count(F.lit(1)).alias("quake_count"),
        F.max("magnitude").alias("max_magnitude"),
        F.avg("magnitude").alias("mean_magnitude"),
        F.avg("depth").alias("mean_depth"),
        F.max("timestamp").alias("latest_event"),
        F.count_distinct("region").alias("region_count"))


def lake_report(weather: DataFrame, quakes: DataFrame, as_of: datetime) -> DataFrame:
    """One nested record summarising the cleaned weather and quakes.

    Both inputs are stacked and reduced by one global aggregate, so the
    record costs one pass and no join.
    """
    nd, ns, nx = (F.lit(None).cast("date"), F.lit(None).cast("string"),
                  F.lit(None).cast("double"))
    stacked = weather.select(
        F.lit(True).alias("is_w"), F.col("date").alias("d"), F.col("station_id").alias("s"),
        nx.alias("m")).unionByName(quakes.select(
            F.lit(False).alias("is_w"), nd.alias("d"), ns.alias("s"),
            F.col("magnitude").cast("double").alias("m")))
    agg = stacked.agg(
        F.count_if("is_w").alias("nw"), F.min("d").alias("d0"), F.max("d").alias("d1"),
        F.count_distinct("s").alias("ns"), F.count_if(~F.col("is_w")).alias("nq"),
        F.avg("m").alias("mavg"), F.max("m").alias("mmax"))
    date_range = F.when(F.col("nw") > 0, F.concat_ws(
        " to ", F.date_format("d0", "yyyy-MM-dd"), F.date_format("d1", "yyyy-MM-dd"))
    ).otherwise(F.lit("N/A"))
    return agg.select(
        F.lit(as_of).cast("timestamp").alias("generation_date"),
        F.struct(F.col("nw").alias("total_records"), date_range.alias("date_range"),
                 F.col("ns").alias("stations_count")).alias("noaa_stats"),
        F.struct(F.col("nq").alias("total_earthquakes"), F.col("mavg").alias("avg_magnitude"),
                 F.col("mmax").alias("max_magnitude")).alias("usgs_stats"))


# ---------------------------------------------------------------- stations

def enrich_stations(weather: DataFrame, stations: DataFrame) -> DataFrame:
    """Attach name, position and altitude from the station list by exact id;
    unknown stations get nulls and no observation is lost or repeated."""
    dim = stations.select(
        "station_id", "station_name", F.col("latitude").alias("station_latitude"),
        F.col("longitude").alias("station_longitude"), F.col("elevation_m").alias("altitude_m"))
    return weather.join(dim, "station_id", how="left")


def station_summary(weather: DataFrame, stations: DataFrame) -> DataFrame:
    """Per station: its earliest reported position (by date then obs_id,
    skipping rows without one) to 4 places, altitude and name from the
    station list, and mean temperature and humidity to 1 place."""
    has_pos = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    order = F.when(has_pos, F.struct("date", "obs_id"))
    per_station = weather.groupBy("station_id").agg(
        F.min_by(F.struct("latitude", "longitude"), order).alias("pos"),
        rounded_mean("avg_temp", 1).alias("mean_temp"),
        rounded_mean("humidity", 1).alias("mean_humidity"))
    dim = stations.select("station_id", "station_name", F.col("elevation_m").alias("altitude_m"))
    joined = per_station.join(dim, "station_id", how="left")
    return joined.select(
        "station_id", "station_name", F.bround("pos.latitude", 4).alias("latitude"),
        F.bround("pos.longitude", 4).alias("longitude"), "altitude_m",
        "mean_temp", "mean_humidity")


# ---------------------------------------------------------------- quakes

def region_summary(quakes: DataFrame) -> DataFrame:
    tagged = quakes.withColumn("region", rules.assign_region("latitude", "longitude"))
    return tagged.groupBy("region").agg(
        F.count(F.lit(1)).alias("quake_count"),
        rounded_mean("magnitude", 2).alias("mean_magnitude"),
        F.bround(F.max("magnitude"), 2).alias("max_magnitude"),
        F.bround(F.min("magnitude"), 2).alias("min_magnitude"),
        rounded_mean("depth", 2).alias("mean_depth"),
        F.min("timestamp").alias("first_event"), F.max("timestamp").alias("last_event"))


def region_totals(region_daily: DataFrame) -> DataFrame:
    return region_daily.groupBy("region").agg(F.sum("quake_count").alias("total_quakes"))


def _domain(spark, rows, schema) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def intensity_distribution(quakes: DataFrame) -> DataFrame:
    """Counts of the six fine intensity classes, all present, 0 when empty."""
    spark = quakes.sparkSession
    domain = _domain(spark, [(name, i) for i, (name, _, _) in
                             enumerate(rules.FINE_INTENSITY_CLASSES, start=1)],
                     "intensity string, ordinal int")
    counts = (quakes.select(rules.quake_intensity_fine("magnitude").alias("intensity"))
              .where(F.col("intensity").isNotNull())
              .groupBy("intensity").agg(F.count(F.lit(1)).alias("quake_count")))
    # The domain has six rows; the counts have at most six.
    return (domain.join(F.broadcast(counts), "intensity", "left")
            .select("intensity", "ordinal",
                    F.coalesce("quake_count", F.lit(0).cast("long")).alias("quake_count")))


def value_counts(df: DataFrame, col: str, name: str = "count") -> DataFrame:
    """Frequency of each non-null value, most frequent first."""
    return (df.where(F.col(col).isNotNull()).groupBy(col)
            .agg(F.count(F.lit(1)).alias(name))
            .orderBy(F.col(name).desc(), F.col(col).asc()))


def weekday_profile(df: DataFrame, ts: str = "timestamp", name: str = "quake_count") -> DataFrame:
    """Seven rows, Monday to Sunday; a weekday without events has a null count."""
    spark = df.sparkSession
    domain = _domain(spark, [(i, n) for i, n in enumerate(rules.WEEKDAY_NAMES, start=1)],
                     "day_index int, day_name string")
    counts = (df.select((F.weekday(timeparts.utc_date(ts)) + 1).alias("day_index"))
              .where(F.col("day_index").isNotNull())
              .groupBy("day_index").agg(F.count(F.lit(1)).alias(name)))
    return domain.join(F.broadcast(counts), "day_index", "left").select(
        "day_index", "day_name", name)


def hourly_profile(df: DataFrame, ts: str = "timestamp", name: str = "quake_count") -> DataFrame:
    """Events per UTC hour of day; hours without events are absent."""
    return (df.select(timeparts.utc_hour(ts).alias("hour")).where(F.col("hour").isNotNull())
            .groupBy("hour").agg(F.count(F.lit(1)).alias(name)))


def quake_map_points(quakes: DataFrame) -> DataFrame:
    """Quakes with a position, sized ``min(50, 5 x magnitude)`` and coloured
    by fine intensity class."""
    palette = F.create_map(*[x for k, v in INTENSITY_COLOURS.items() for x in (F.lit(k), F.lit(v))])
    cls = rules.quake_intensity_fine("magnitude")
    return (quakes.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
            .select("quake_id", "latitude", "longitude", "magnitude",
                    F.least(F.lit(50.0), F.col("magnitude") * 5.0).alias("marker_size"),
                    cls.alias("intensity_fine"),
                    F.coalesce(F.try_element_at(palette, cls), F.lit(NO_CLASS_COLOUR)).alias("colour")))

