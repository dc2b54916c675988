"""Normalising one loosely shaped weather table read with its own header.

When a single landed CSV is loaded with ``spark.read.csv(header=True)`` its
columns vary by source.  The columns present are looked up once, on the
driver, from the schema, and the whole normalisation becomes one ``select``.
(Folders of many differently shaped files are handled line by line in
``sources.landing``.)
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terravigil.functions import timeparts
from terravigil.sources.landing import (DATE_COLUMNS, DATE_PATTERNS, LATITUDE_COLUMNS,
                                        LONGITUDE_COLUMNS, STATION_COLUMNS, TEMP_F_COLUMN,
                                        TEMPERATURE_COLUMNS, fahrenheit_to_celsius,
                                        plain_number)

# Measure columns cast to double when present.
NUMERIC_COLUMNS = ("WIND", "PRCP", "LATITUDE", "LONGITUDE", "wind_ms", "precip_mm")


def _first_present(df: DataFrame, names) -> str | None:
    for n in names:
        if n in df.columns:
            return n
    return None


def _double(c: str) -> Column:
    return plain_number(F.col(c).cast("string"))


def resolve_temperature(df: DataFrame, temp_unit: str = "C") -> Column | None:
    """``temp_c`` from the first present of TEMP, temp_c, tmax, temperature
    (exact case; a present column wins even where its value is null); a
    ``temp_f`` column overrides it.  ``temp_unit="F"`` converts the chosen
    column from Fahrenheit."""
    if TEMP_F_COLUMN in df.columns:
        return fahrenheit_to_celsius(_double(TEMP_F_COLUMN))
    name = _first_present(df, TEMPERATURE_COLUMNS)
    if name is None:
        return None
    t = _double(name)
    return fahrenheit_to_celsius(t) if temp_unit.upper() == "F" else t


def resolve_date(df: DataFrame) -> Column | None:
    """Timestamp ``date`` from the first present of DATE, date, DATE_TIME,
    read in UTC."""
    name = _first_present(df, DATE_COLUMNS)
    if name is None:
        return None
    c = F.col(name)
    if dict(df.dtypes)[name] in ("timestamp", "timestamp_ntz", "date"):
        return c.cast("timestamp")
    return timeparts.parse_utc_local(F.trim(c.cast("string")), DATE_PATTERNS)


def standardize_columns(df: DataFrame) -> dict[str, Column]:
    """Position and station columns under the lake's names, cast after
    renaming; absent ones are missing from the result."""
    out = {}
    lat = _first_present(df, LATITUDE_COLUMNS)
    lon = _first_present(df, LONGITUDE_COLUMNS)
    st = _first_present(df, STATION_COLUMNS)
    if lat:
        out["latitude"] = _double(lat)
    if lon:
        out["longitude"] = _double(lon)
    if st:
        out["station_id"] = F.col(st).cast("string")
    return out


def normalize_weather_frame(df: DataFrame, temp_unit: str = "C", defaults: bool = False,
                            as_of: datetime | None = None,
                            default_temp: float = 15.0) -> DataFrame:
    """Silver ``date, station_id, latitude, longitude, temp_c, year``.

    Absent fields are null.  With ``defaults`` an absent temperature becomes
    ``default_temp``, an absent date ``as_of``, absent coordinates 0.0 and an
    absent station an id hashed from the position.  Rows whose date does not
    parse are dropped.
    """
    date = resolve_date(df)
    temp = resolve_temperature(df, temp_unit)
    cols = standardize_columns(df)
    if defaults:
        if date is None:
            if as_of is None:
                raise ValueError("defaults need an as_of instant for a missing date")
            date = F.lit(as_of).cast("timestamp")
        temp = temp if temp is not None else F.lit(default_temp)
        cols.setdefault("latitude", F.lit(0.0))
        cols.setdefault("longitude", F.lit(0.0))
        if "station_id" not in cols:
            cols["station_id"] = F.concat(F.lit("GEN"), F.abs(F.xxhash64(
                cols["latitude"], cols["longitude"])).cast("string"))
    none_s, none_d = F.lit(None).cast("string"), F.lit(None).cast("double")
    out = df.select(
        (date if date is not None else F.lit(None).cast("timestamp")).alias("date"),
        cols.get("station_id", none_s).alias("station_id"),
        cols.get("latitude", none_d).alias("latitude"),
        cols.get("longitude", none_d).alias("longitude"),
        (temp if temp is not None else none_d).alias("temp_c"))
    return out.where(F.col("date").isNotNull()).withColumn("year", timeparts.utc_year("date"))
