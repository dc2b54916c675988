"""Fixed schemas of the lake's inputs.

Every source is read with a declared schema: inference costs a scan and
drifts between files.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Columns the cleaning job needs in raw weather and raw earthquake tables.
RAW_WEATHER_COLUMNS = ("obs_id", "DATE", "STATION", "TMAX", "TMIN", "PRCP", "SNOW",
                       "AWND", "LATITUDE", "LONGITUDE", "INGESTION_TIMESTAMP")
RAW_QUAKE_COLUMNS = ("earthquake_id", "magnitude", "place", "time", "longitude",
                     "latitude", "depth", "gap", "rms", "ingestion_timestamp")

# The 21 fields of a hazard-alert message, in wire order.
ALERT_SCHEMA = T.StructType([
    T.StructField("alert_id", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("icon", T.StringType()),
    T.StructField("severity", T.IntegerType()),
    T.StructField("region", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("description", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("confidence", T.DoubleType()),
    T.StructField("magnitude", T.DoubleType()),
    T.StructField("depth", T.DoubleType()),
    T.StructField("mag_type", T.StringType()),
    T.StructField("wind_speed", T.DoubleType()),
    T.StructField("pressure", T.DoubleType()),
    T.StructField("category", T.StringType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("duration_days", T.IntegerType()),
    T.StructField("humidity", T.DoubleType()),
])
ALERT_FIELDS = tuple(f.name for f in ALERT_SCHEMA.fields)

# The message-queue record layout a Kafka source delivers.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

FEED_PROPERTIES = T.StructType([
    T.StructField("mag", T.DoubleType()),
    T.StructField("place", T.StringType()),
    T.StructField("time", T.LongType()),
    T.StructField("updated", T.LongType()),
    T.StructField("tz", T.IntegerType()),
    T.StructField("url", T.StringType()),
    T.StructField("detail", T.StringType()),
    T.StructField("felt", T.IntegerType()),
    T.StructField("cdi", T.DoubleType()),
    T.StructField("mmi", T.DoubleType()),
    T.StructField("alert", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("tsunami", T.IntegerType()),
    T.StructField("sig", T.IntegerType()),
    T.StructField("net", T.StringType()),
    T.StructField("code", T.StringType()),
    T.StructField("ids", T.StringType()),
    T.StructField("sources", T.StringType()),
    T.StructField("types", T.StringType()),
    T.StructField("nst", T.IntegerType()),
    T.StructField("dmin", T.DoubleType()),
    T.StructField("rms", T.DoubleType()),
    T.StructField("gap", T.DoubleType()),
    T.StructField("magType", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("title", T.StringType()),
])
FEED_PROPERTY_FIELDS = tuple(f.name for f in FEED_PROPERTIES.fields)

FEED_FEATURE = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("properties", FEED_PROPERTIES),
    T.StructField("geometry", T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("coordinates", T.ArrayType(T.DoubleType())),
    ])),
])

# One GeoJSON FeatureCollection document of the earthquake feed.
FEED_DOCUMENT_SCHEMA = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("metadata", T.StructType([
        T.StructField("generated", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("api", T.StringType()),
        T.StructField("count", T.IntegerType()),
    ])),
    T.StructField("features", T.ArrayType(FEED_FEATURE)),
    T.StructField("bbox", T.ArrayType(T.DoubleType())),
])
