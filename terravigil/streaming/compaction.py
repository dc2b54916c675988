"""Merging the small files of the alert archive into few per day.

    python -m terravigil.streaming.compaction --archive /data/alerts/archive --merged /data/alerts/merged

The archive stream leaves a file for every batch and day.  A compaction run copies
the records of days with several files into a new folder and then publishes a
manifest, which names the merged files to read and the stream's files that they
replace.  Publishing is one step, so readers see the old files or the new ones, never
both, and a run that breaks off changes nothing for them.

The stream's own folder is never touched, so the stream goes on beside a run and
after it; what it writes later is in no manifest and is read as well.  Replaced files
may be deleted by whoever keeps the storage, once no reader is left that started
before the run.  Only one compaction may run at a time.
"""

from __future__ import annotations

import argparse
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terravigil.session import work_dir
from terravigil.sources import lake
from terravigil.streaming import alerts

FILES, MANIFEST = "files", "manifest"
#: Size up to which the files of one day are merged into a single one.
TARGET_BYTES = 128 * 1024**2
DAY = list(alerts.ARCHIVE_PARTITIONS)


def _name(path: str) -> str:
    """A data file's day folders and name, which tell the stream's files apart however its root is written."""
    return "/".join(path.rsplit("/", len(DAY) + 1)[1:])


def _sources(spark: SparkSession, archive: str, merged: str) -> list[DataFrame]:
    """The records as they are now: those in the stream's own files, then those in merged files.

    As for any scan, the driver holds the list of files.
    """
    streamed = alerts.read_archive(spark, archive)
    if not lake.complete_runs(spark, merged, MANIFEST):
        return [streamed]
    replaced, live = set(), []
    for row in lake.read_snapshots(spark, merged, MANIFEST).toLocalIterator():
        if row.replaced:
            replaced.add(_name(row.path))
        else:
            live.append(row.path)
    left = [path for path in streamed.inputFiles() if _name(path) not in replaced]
    return [spark.read.schema(streamed.schema).option("basePath", base).parquet(*paths)
            for base, paths in ((archive, left), (f"{merged}/{FILES}", live)) if paths]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def read_compacted(spark: SparkSession, archive: str, merged: str) -> DataFrame:
    """The archive's records, each once, in the layout of ``alerts.read_archive``."""
    columns = alerts.read_archive(spark, archive).columns
    return _union([frame.select(columns) for frame in _sources(spark, archive, merged)])


def data_files(spark: SparkSession, archive: str, merged: str) -> DataFrame:
    """The files that hold the archive's records: day, ``path``, ``bytes``, ``row_count``, ``streamed``."""
    here = F.col("_metadata.file_path")
    return _union([
        frame.groupBy(*DAY, here.alias("path"), F.col("_metadata.file_size").alias("bytes"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .withColumn("streamed", ~F.col("path").contains(f"/{FILES}/{lake.RUN_COLUMN}="))
        for frame in _sources(spark, archive, merged)])


def _same_day(a: DataFrame, b: DataFrame) -> Column:
    """Days are equal; records without a valid payload time share a day of nulls."""
    return reduce(Column.__and__, [a[c].eqNullSafe(b[c]) for c in DAY])


def compact(spark: SparkSession, archive: str, merged: str, run_id: str | None = None) -> bool:
    """Merge the files of days that have more than they need; returns whether there were any.

    A day needs one file for each ``TARGET_BYTES``.  Days without new files since the last
    run are left alone, so a repeated run changes nothing.
    """
    run_id = run_id or lake.new_run_id()
    if run_id in lake.complete_runs(spark, merged, MANIFEST):
        raise ValueError(f"compaction run {run_id} exists already")
    files = data_files(spark, archive, merged)
    path = lake.write_table(files, work_dir(spark, "archive-files"))
    files = spark.read.schema(files.schema).parquet(path)
    needed = F.greatest(F.ceil(F.sum("bytes") / TARGET_BYTES), F.lit(1))
    days = (files.groupBy(*DAY).agg(needed.alias("needed"), F.count(F.lit(1)).alias("found"),
                                    F.max("streamed").alias("fresh"), F.sum("row_count").alias("row_count"))
            .where("fresh AND found > needed"))
    expected = days.agg(F.sum("row_count")).first()[0]
    if not expected:
        return False
    records = read_compacted(spark, archive, merged)
    due = records.join(days, _same_day(records, days)).select(
        *[records[c] for c in records.columns], F.pmod(F.xxhash64("alert_id", "timestamp", "description"), "needed").alias("piece"))
    target = f"{merged}/{FILES}/{lake.RUN_COLUMN}={run_id}"
    due.repartition(*DAY, "piece").drop("piece").write.mode("overwrite").partitionBy(*DAY).parquet(target)
    written = spark.read.schema(records.schema).parquet(target)
    if written.count() != expected:
        raise RuntimeError(f"merged files in {target} don't hold the {expected} records of the files they replace")

    merged_now = files.join(days, _same_day(files, days), "left_semi")
    kept = files.join(days, _same_day(files, days), "left_anti").where("NOT streamed")
    manifest = (merged_now.where("streamed").select("path", F.lit(True).alias("replaced"))
                .union(kept.select("path", F.lit(False)))
                .union(written.select(F.col("_metadata.file_path"), F.lit(False)).distinct()))
    if lake.complete_runs(spark, merged, MANIFEST):
        manifest = manifest.union(lake.read_snapshots(spark, merged, MANIFEST).where("replaced").select("path", "replaced"))
    lake.write_snapshot(manifest.coalesce(1), merged, MANIFEST, run_id)
    return True


def compact_and_report(spark: SparkSession, archive: str, merged: str) -> DataFrame:
    """Compact the archive; per day, its records read back and its files before and after."""
    def counted(label: str) -> DataFrame:
        found = data_files(spark, archive, merged).groupBy(*DAY).agg(
            F.sum("row_count").alias("row_count"), F.count(F.lit(1)).alias("files"))
        return spark.read.schema(found.schema).parquet(lake.write_table(found, work_dir(spark, label)))

    before = counted("files-before")
    compact(spark, archive, merged)
    after = counted("files-after")
    return after.join(before, _same_day(after, before)).select(
        *[after[c] for c in DAY], after.row_count, before.files.alias("files_before"), after.files.alias("files_after"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--archive", required=True, help="folder that the archive stream writes")
    parser.add_argument("--merged", required=True, help="folder for merged files and manifests")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("terravigil-compaction").getOrCreate()
    compact(spark, args.archive, args.merged)


if __name__ == "__main__":
    main()
