"""Landed weather CSV files and polled earthquake feed documents.

Landed CSV files differ in layout: each has its own header line.  Parsing is
distributed: lines are split with a quote-aware pattern, each file's header is
resolved once into a small per-file table (which column holds the date, the
temperature, the position ...), and that table is joined back to the data
lines.  No file ever passes through the driver or a single task.

Inputs are modelled as the lines of the landed files (``file_id``,
``file_name``, ``line_no`` from 1, ``line``), which is what
``read_landed_lines`` returns for a folder of text files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terravigil.functions import timeparts
from terravigil.functions.schemas import FEED_DOCUMENT_SCHEMA
from terravigil.operators.windows import POS, row_positions

# Header names, by priority, of each silver field.
TEMP_F_COLUMN = "temp_f"
TEMPERATURE_COLUMNS = ("TEMP", "temp_c", "tmax", "temperature")
DATE_COLUMNS = ("DATE", "date", "DATE_TIME")
LATITUDE_COLUMNS = ("LATITUDE", "LAT")
LONGITUDE_COLUMNS = ("LONGITUDE", "LON", "LNG")
STATION_COLUMNS = ("STATION", "STATION_ID", "station_id")
# Other measure columns the landed layouts carry.
MEASURE_COLUMNS = ("TMAX", "TMIN", "PRCP", "SNOW", "AWND", "WIND", "wind_ms",
                   "precip_mm", "NAME")
RECOGNISED_COLUMNS = (TEMP_F_COLUMN, *TEMPERATURE_COLUMNS, *DATE_COLUMNS,
                      *LATITUDE_COLUMNS, *LONGITUDE_COLUMNS, *STATION_COLUMNS,
                      *MEASURE_COLUMNS)
DATE_PATTERNS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd")
MISSING_CELLS = ("", "NA")

# A comma outside double quotes.
_FIELD_SPLIT = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
# Space, tab and carriage return around a cell.
_PAD = r"^[ \t\r]+|[ \t\r]+$"


def read_landed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of every landed text file under ``path``, numbered from 1.

    Files are read as splittable text, so a large file is spread over many
    tasks.  Lines are numbered per file with ``row_positions``: the start of
    each split orders the splits, and the read order within a split (which
    ``monotonically_increasing_id`` follows) orders its lines.
    """
    raw = (spark.read.option("recursiveFileLookup", True).text(path)
           .select(F.col("_metadata.file_path").alias("file_name"),
                   F.col("_metadata.file_block_start").alias("_split"),
                   F.monotonically_increasing_id().alias("_seq"), F.col("value").alias("line")))
    numbered = row_positions(raw, ["file_name"], "_split", ["_seq"])
    return numbered.select(F.xxhash64("file_name").alias("file_id"), "file_name",
                           (F.col(POS) + F.lit(1)).cast("int").alias("line_no"), "line")


#: A plain decimal number, spaces around it allowed.
NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def split_cells(line: Column) -> Column:
    """CSV cells of a line: split on unquoted commas, trimmed of space, tab
    and carriage return, surrounding quotes removed and doubled quotes
    unescaped."""
    return F.transform(F.split(line, _FIELD_SPLIT), _clean_cell)


def _clean_cell(cell: Column) -> Column:
    bare = F.regexp_replace(cell, _PAD, "")
    inner = F.regexp_extract(bare, r'^"(.*)"$', 1)
    return F.when(bare.rlike(r'^".*"$'), F.regexp_replace(inner, '""', '"')).otherwise(bare)


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per landed file: its header cells and whether any of them is a
    recognised column."""
    header = lines.where(F.col("line_no") == 1).select(
        "file_id", "file_name", split_cells(F.col("line")).alias("header"))
    recognised = F.array(*[F.lit(c) for c in RECOGNISED_COLUMNS])
    return header.withColumn("recognised", F.arrays_overlap("header", recognised))


def rejected_files(lines: DataFrame) -> DataFrame:
    """Files whose header has no recognised column (saved error pages)."""
    return file_headers(lines).where(~F.col("recognised")).select("file_id", "file_name")


def _place_of(*names: str) -> Column:
    """The column number, from 0, of the first of ``names`` that the header has, else null."""
    places = [F.nullif(F.array_position("header", name), F.lit(0)) for name in names]
    return (F.coalesce(*places) - 1).cast("int")


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Data lines of recognised files as maps from header name to cell text.

    Every header name is a key; a missing cell maps to null and extra cells
    are ignored.
    """
    headers = file_headers(lines).where("recognised").select("file_id", "header")
    data = lines.where(F.col("line_no") > 1).select(
        "file_id", "file_name", "line_no",
        split_cells(F.col("line")).alias("cells"))
    joined = data.join(headers, "file_id", how="inner")
    # A repeated header name stands for its first column.
    names = F.array_distinct("header")
    values = F.transform(names, lambda name: _cell_of(F.col("header"), name))
    fields = F.map_from_arrays(names, values)
    return joined.select("file_id", "file_name", "line_no", "header", fields.alias("fields"))


def _cell_of(header: Column, name: Column) -> Column:
    """The cell below the first header cell called ``name``; null without one."""
    return F.get(F.col("cells"), (F.array_position(header, name) - 1).cast("int"))


def _cell(place: str) -> Column:
    """The cell in a column given by number; null if it is missing."""
    v = F.get("cells", F.col(place))
    return F.when(~v.isin(*MISSING_CELLS), v)


def plain_number(text: Column) -> Column:
    """Text as a double; null for anything but a plain number, such as ``50F`` or ``NaN``."""
    return F.when(text.rlike(NUMBER), text.try_cast("double"))


def normalize_landed_weather(lines: DataFrame) -> DataFrame:
    """Silver weather from landed CSV files of any known layout.

    Per file the header decides, once, which column is the date, the
    temperature (``temp_f`` converted to Celsius first, else the first of
    TEMP, temp_c, tmax, temperature with exact case), the station and the
    position.  Absent fields are null.  Rows whose date does not parse are
    dropped; repeated lines stay repeated.
    """
    headers = file_headers(lines).where("recognised").select(
        "file_id", _place_of(TEMP_F_COLUMN).alias("at_temp_f"), _place_of(*TEMPERATURE_COLUMNS).alias("at_temp"),
        _place_of(*DATE_COLUMNS).alias("at_date"), _place_of(*LATITUDE_COLUMNS).alias("at_lat"),
        _place_of(*LONGITUDE_COLUMNS).alias("at_lon"), _place_of(*STATION_COLUMNS).alias("at_station"))
    data = lines.where(F.col("line_no") > 1).select("file_id", split_cells(F.col("line")).alias("cells"))
    temp = F.when(F.col("at_temp_f").isNotNull(), fahrenheit_to_celsius(plain_number(_cell("at_temp_f")))).otherwise(
        plain_number(_cell("at_temp")))
    out = data.join(headers, "file_id").select(
        timeparts.parse_utc_local(_cell("at_date"), DATE_PATTERNS).alias("date"), _cell("at_station").alias("station_id"),
        plain_number(_cell("at_lat")).alias("latitude"), plain_number(_cell("at_lon")).alias("longitude"), temp.alias("temp_c"))
    return out.where(F.col("date").isNotNull()).withColumn("year", timeparts.utc_year("date"))


def fahrenheit_to_celsius(f: Column) -> Column:
    return (f - F.lit(32.0)) * F.lit(5.0 / 9.0)


def first_available(lines: DataFrame, order: Sequence[str] | None = None) -> DataFrame:
    """Rows of the first file that has a recognised header and at least one
    data line, parsed by its header with every cell as text.

    Files are tried in the given ``order`` of file names (names not listed
    are never chosen), or in ascending name order when ``order`` is None.
    """
    data_lines = (lines.where(F.col("line_no") > 1).groupBy("file_id")
                  .agg(F.count(F.lit(1)).alias("n")))
    candidates = file_headers(lines).where("recognised").join(data_lines, "file_id")
    if order is None:
        ranked = candidates.withColumn("rank", F.col("file_name"))
    else:
        ranking = lines.sparkSession.createDataFrame(
            [(name, i) for i, name in enumerate(order)], "file_name string, rank int")
        # The ranking holds one row per listed name.
        ranked = candidates.join(F.broadcast(ranking), "file_name")
    chosen = ranked.agg(F.min_by("file_id", "rank").alias("file_id")).where(
        F.col("file_id").isNotNull())
    picked = lines.join(F.broadcast(chosen), "file_id", "left_semi")
    return parsed_lines(picked).select("file_name", "line_no", "fields")


def read_feed_documents(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Landed GeoJSON FeatureCollection documents with the fixed feed schema.

    One row per document; ``file_name`` records where each came from.
    """
    reader = spark.read.schema(FEED_DOCUMENT_SCHEMA)
    if multiline:
        reader = reader.option("multiLine", True)
    return reader.json(path).withColumn("file_name", F.col("_metadata.file_path"))


def landed_csv_sets(lines: DataFrame) -> DataFrame:
    """Recognised files grouped by header layout: one row per distinct header
    with the number of files that share it."""
    return (file_headers(lines).where("recognised")
            .groupBy("header", layout_key().alias("layout"))
            .agg(F.count_distinct("file_id").alias("file_count")))


def layout_key(header: Column | str = "header") -> Column:
    """A short key of an exact header layout."""
    return F.lower(F.hex(F.xxhash64(header)))


def cells_by_layout(lines: DataFrame) -> DataFrame:
    """The data lines of all recognised files, split into cells, with the key of their layout."""
    headers = file_headers(lines).where("recognised").select("file_id", layout_key().alias("layout"))
    return lines.where(F.col("line_no") > 1).join(headers, "file_id").select(
        "layout", "file_name", "line_no", split_cells(F.col("line")).alias("cells"))


def raw_csv_table(cells: DataFrame, header: Sequence[str]) -> DataFrame:
    """Split lines of one layout as a raw table whose columns are the header names, all text.

    A name that an earlier column has, in any case, gets its position appended.
    """
    names, taken = [], {"file_name", "line_no"}
    for i, name in enumerate(header, start=1):
        while name.lower() in taken:
            name = f"{name}_{i}"
        taken.add(name.lower())
        names.append(name)
    return cells.select("file_name", "line_no", *[F.get("cells", i).alias(n) for i, n in enumerate(names)])


__all__ = [
    "RECOGNISED_COLUMNS", "read_landed_lines", "split_cells", "file_headers", "rejected_files",
    "parsed_lines", "normalize_landed_weather", "fahrenheit_to_celsius", "first_available",
    "read_feed_documents", "landed_csv_sets", "layout_key",
    "cells_by_layout", "raw_csv_table",
]
