"""Reading and writing the lake's layers.

Layers are Parquet (Snappy) folders under a root the caller chooses.  Each run
of a job writes a *snapshot*: a ``run_id=<stamp>`` partition of the dataset,
marked complete by a ``_COMPLETE`` file written only after every data file.
Readers take the latest complete run by default, so a half-written or failed
run is never read, and two runs are never mixed up or double-counted.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

COMPLETE_MARKER = "_COMPLETE"
_EMPTY_MARK = "\u0000empty\u0000"
RUN_COLUMN = "run_id"


def new_run_id(now: datetime | None = None) -> str:
    """A sortable run stamp, ``yyyyMMdd_HHmmss`` in UTC."""
    now = now or datetime.now(timezone.utc)
    return now.astimezone(timezone.utc).strftime("%Y%m%d_%H%M%S")


# ---------------------------------------------------------------- markers

MARKER_SCHEMA = T.StructType([T.StructField(RUN_COLUMN, T.StringType()),
                              T.StructField("completed_at", T.TimestampType())])


def _readable(spark: SparkSession, path: str, fmt: str = "parquet") -> bool:
    """Whether ``path`` exists for the given reader (metadata only)."""
    try:
        spark.read.format(fmt).load(path).schema
        return True
    except AnalysisException:
        return False


def _write_marker(spark: SparkSession, target: str, run_id: str) -> None:
    marker = spark.createDataFrame([(run_id, datetime.now(timezone.utc))], MARKER_SCHEMA)
    marker.coalesce(1).write.mode("overwrite").json(f"{target}/{COMPLETE_MARKER}")


# ---------------------------------------------------------------- readers

def read_layer(spark: SparkSession, path: str, missing_ok: bool = False,
               schema: T.StructType | None = None) -> DataFrame:
    """Parquet scan with partition discovery.

    A missing path raises, unless ``missing_ok``, in which case an empty
    frame of ``schema`` is returned.
    """
    if missing_ok and not _readable(spark, path):
        if schema is None:
            raise ValueError("missing_ok needs a schema for the empty result")
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path)


def read_weather_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
                     infer: bool = False) -> DataFrame:
    """Landed weather CSV with a header; columns are text unless a schema is
    given or inference is asked for (which costs an extra scan)."""
    reader = spark.read.option("header", True)
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def read_first_available(spark: SparkSession, paths: Sequence[str]) -> DataFrame | None:
    """The first of ``paths`` that exists, is readable and has a row; CSV when
    the path mentions ``csv``, Parquet otherwise.  ``None`` if none does."""
    for path in paths:
        fmt = "csv" if "csv" in path.lower() else "parquet"
        reader = spark.read.format(fmt)
        if fmt == "csv":
            reader = reader.option("header", True)
        try:
            df = reader.load(path)
            if not df.isEmpty():
                return df
        except (AnalysisException, OSError):  # missing or unreadable: try the next one
            continue
    return None


# ---------------------------------------------------------------- writers

def write_table(df: DataFrame, path: str) -> str:
    """Unpartitioned Parquet overwrite."""
    df.write.mode("overwrite").parquet(path)
    return path


def write_partitioned(df: DataFrame, path: str, by: Sequence[str], mode: str = "overwrite") -> str:
    """Parquet partitioned by ``by``.

    Rows are first rebalanced on the partition columns so that each output
    folder gets a few well-sized files instead of one file per task.
    """
    by = list(by)
    (df.hint("rebalance", *by).write.mode(mode).partitionBy(*by).parquet(path))
    return path


def append_by_ingest_date(df: DataFrame, path: str, ingest_date) -> str:
    """Append under ``ingest_date=<date>``: the day of landing, not of the
    event.  Earlier partitions and earlier appends stay."""
    out = df.withColumn("ingest_date", F.lit(ingest_date).cast("date"))
    return write_partitioned(out, path, ["ingest_date"], mode="append")


def write_if_nonempty(df: DataFrame, path: str, by: Sequence[str] = ()) -> bool:
    """Write ``df`` unless it has no rows; returns whether it wrote."""
    if df.isEmpty():
        return False
    if by:
        write_partitioned(df, path, by)
    else:
        write_table(df, path)
    return True


def write_snapshot(df: DataFrame, root: str, name: str, run_id: str,
                   by: Sequence[str] = (), skip_empty: bool = False) -> str | None:
    """Write one run of dataset ``name`` under ``root/name/run_id=<run_id>/``.

    The run becomes visible to ``read_snapshots`` only once its
    ``_COMPLETE`` marker (a one-row table naming the run) exists, which is
    written after all data files.  Readers of the dataset itself skip the
    marker, as Spark skips folders whose names start with ``_``.
    """
    if not re.fullmatch(r"[0-9A-Za-z_\-]+", run_id):
        raise ValueError(f"run id {run_id!r} must be letters, digits, '_' or '-'")
    target = f"{root.rstrip('/')}/{name}/{RUN_COLUMN}={run_id}"
    if skip_empty and df.isEmpty():
        return None
    if by:
        write_partitioned(df, target, by)
    else:
        write_table(df, target)
    _write_marker(df.sparkSession, target, run_id)
    return target


def complete_runs(spark: SparkSession, root: str, name: str) -> list[str]:
    """Run ids of ``name`` whose marker exists, oldest first (one small row
    per run is read)."""
    pattern = f"{root.rstrip('/')}/{name}/{RUN_COLUMN}=*/{COMPLETE_MARKER}"
    try:
        markers = spark.read.schema(MARKER_SCHEMA).json(pattern)
        return sorted({r[RUN_COLUMN] for r in markers.select(RUN_COLUMN).collect()})
    except AnalysisException:
        return []


def read_snapshots(spark: SparkSession, root: str, name: str, which: str = "latest",
                   run_id: str | None = None, with_run: bool = False,
                   schema: T.StructType | None = None) -> DataFrame:
    """Read dataset ``name``: the complete run ``run_id``, else the latest
    complete run, or all complete runs.  ``with_run`` adds a ``run_id`` column, which
    all runs together always have.  A single run that may be empty and partitioned
    holds no file to tell its columns; give its ``schema``."""
    runs = complete_runs(spark, root, name)
    if run_id is not None:
        runs = [run for run in runs if run == run_id]
    if not runs:
        raise FileNotFoundError(f"no complete run of {name} under {root}")
    base = f"{root.rstrip('/')}/{name}"
    if which == "latest":
        reader = spark.read.schema(schema) if schema else spark.read
        latest = reader.parquet(f"{base}/{RUN_COLUMN}={runs[-1]}")
        return latest.withColumn(RUN_COLUMN, F.lit(runs[-1])) if with_run else latest
    if which == "all":
        # One scan over the runs' folders; the id comes from each file's path, as text.
        run = F.regexp_extract(F.col("_metadata.file_path"), f"/{RUN_COLUMN}=([^/]+)/", 1)
        return spark.read.parquet(*[f"{base}/{RUN_COLUMN}={r}" for r in runs]).withColumn(RUN_COLUMN, run)
    raise ValueError("which must be 'latest' or 'all'")


def read_latest_by(spark: SparkSession, root: str, name: str, key: str) -> DataFrame:
    """Read a dataset whose runs each hold a part of it: of every ``key``, the row of the
    latest complete run that has it."""
    runs = read_snapshots(spark, root, name, which="all")
    row = F.struct(*[c for c in runs.columns if c != RUN_COLUMN])
    return runs.groupBy(key).agg(F.max_by(row, RUN_COLUMN).alias("_row")).select("_row.*")


# ---------------------------------------------------------------- exports

def export_csv(df: DataFrame, path: str, compress: bool = False) -> str:
    """CSV with a header line and no index column.  Text keeps its
    surrounding white space, and null and empty text are told apart: null is
    an empty cell, empty text a quoted ``""``."""
    (df.write.mode("overwrite").option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("emptyValue", '""').option("compression", "gzip" if compress else "none")
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(path))
    return path


def export_json(df: DataFrame, path: str, compress: bool = False) -> str:
    """JSON lines."""
    (df.write.mode("overwrite").option("compression", "gzip" if compress else "none")
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(path))
    return path


def convert_dataset(df: DataFrame, path: str, fmt: str, compress: bool = True) -> str:
    """Write ``df`` as ``csv``, ``json`` or ``parquet``, compressed when asked."""
    if fmt == "csv":
        return export_csv(df, path, compress)
    if fmt == "json":
        return export_json(df, path, compress)
    if fmt == "parquet":
        df.write.mode("overwrite").option(
            "compression", "snappy" if compress else "none").parquet(path)
        return path
    raise ValueError(f"unknown format {fmt!r}")


def load_dataset(spark: SparkSession, path: str, fmt: str, schema: T.StructType) -> DataFrame:
    """Read back a dataset written by ``convert_dataset`` with its schema."""
    if fmt == "csv":
        # A quoted empty cell is empty text, a bare empty cell is null; read
        # the former as a marker first so the two stay apart.
        df = (spark.read.schema(schema).option("header", True).option("multiLine", True)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("emptyValue", _EMPTY_MARK)
              .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(path))
        text = {f.name for f in schema.fields if isinstance(f.dataType, T.StringType)}
        return df.select(*[
            F.when(F.col(c) == _EMPTY_MARK, F.lit("")).otherwise(F.col(c)).alias(c)
            if c in text else F.col(c) for c in df.columns])
    if fmt == "json":
        return (spark.read.schema(schema)
                .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(path))
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    raise ValueError(f"unknown format {fmt!r}")


# ---------------------------------------------------------------- metadata

def profile_table(df: DataFrame) -> DataFrame:
    """One row per column in schema order: position, name, Spark type name,
    and the table's row and column counts.

    The row count is one distributed ``count``; the schema is metadata the
    driver already holds, so the result is a small frame of one row per
    column.
    """
    rows = df.count()
    width = len(df.columns)
    return df.sparkSession.createDataFrame(
        [(i, f.name, f.dataType.simpleString(), rows, width)
         for i, f in enumerate(df.schema.fields, start=1)],
        "position int, column_name string, data_type string, row_count bigint, column_count int")


def lake_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Datasets under ``root`` with file counts and byte totals.

    A dataset is the first path element below the root (a top-level file's
    name without its extension).  Only file metadata is read: the
    ``binaryFile`` source skips file contents when they are not selected.
    """
    base = root.rstrip("/")
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .load(base).select("path", "length"))
    rel = F.regexp_replace(F.col("path"), r"^.*?" + re.escape(base.split(":", 1)[-1]) + "/", "")
    first = F.split(rel, "/").getItem(0)
    dataset = F.when(F.size(F.split(rel, "/")) > 1, first).otherwise(
        F.regexp_replace(first, r"\.[^.]*$", ""))
    return (files.where(~F.element_at(F.split("path", "/"), -1).startswith("_"))
            .groupBy(dataset.alias("dataset"))
            .agg(F.count(F.lit(1)).alias("file_count"), F.sum("length").alias("total_bytes")))
