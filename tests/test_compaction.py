"""Compaction of the alert archive beside its stream."""

import os

import pytest

from terravigil.plans import tables
from terravigil.sources import lake
from terravigil.streaming import alerts, compaction
from tests.oracle import _key, spark_rows


class Archive:
    """An archive in a folder of its own, fed with parts of the message table."""

    def __init__(self, spark, messages, base):
        self.spark, self.messages, self.base = spark, messages, str(base)
        self.paths = f"{self.base}/archive", f"{self.base}/merged"

    def feed(self, *parts):
        for part in parts:
            # Every part spans all days, so that days get several files.
            self.messages.where(f"offset % 6 = {part}").coalesce(1).write.mode("append").parquet(f"{self.base}/messages")
        rows = alerts.archive_rows(alerts.replay_message_files(self.spark, f"{self.base}/messages", max_files_per_trigger=1))
        alerts.archive_alerts(rows, self.paths[0], f"{self.base}/checkpoint", available_now=True).awaitTermination()

    def streamed(self):
        return sorted(spark_rows(alerts.read_archive(self.spark, self.paths[0])), key=_key)

    def read(self):
        return sorted(spark_rows(compaction.read_compacted(self.spark, *self.paths)), key=_key)

    def files(self):
        return {tuple(r)[:3]: r.n for r in compaction.data_files(self.spark, *self.paths).groupBy(*compaction.DAY)
                .agg({"path": "count"}).toDF(*compaction.DAY, "n").collect()}


@pytest.fixture
def archive(spark, data_root, tmp_path):
    messages = tables.load(spark, os.path.join(data_root, "sf0.01"), tables.ALERT_MESSAGES)
    return Archive(spark, messages.where("timestamp < '2024-01-16'"), tmp_path)


def test_stream_and_compaction_take_turns(spark, archive):
    archive.feed(0, 1, 2)
    assert archive.read() == archive.streamed()
    before = archive.files()
    report = compaction.compact_and_report(spark, *archive.paths).collect()
    assert max(before.values()) > 1 and set(archive.files().values()) == {1}
    assert {tuple(r)[:3]: r.files_before for r in report} == before and {r.files_after for r in report} == {1}
    assert sum(r.row_count for r in report) == len(archive.streamed())
    assert archive.read() == archive.streamed()
    assert not compaction.compact(spark, *archive.paths, "again")
    archive.feed(3, 4)
    assert archive.read() == archive.streamed() and max(archive.files().values()) > 1
    assert compaction.compact(spark, *archive.paths, "99991231_000000")
    assert archive.read() == archive.streamed() and set(archive.files().values()) == {1}
    archive.feed(5)
    assert len(archive.read()) == archive.messages.count()


def test_a_broken_run_leaves_the_archive_whole(spark, archive, monkeypatch):
    archive.feed(0, 1)
    before, files = archive.read(), archive.files()

    def fail(*_):
        raise OSError("made up for the test: storage is gone")

    with monkeypatch.context() as broken:
        broken.setattr(lake, "_write_marker", fail)
        with pytest.raises(OSError):
            compaction.compact(spark, *archive.paths, "r1")
    assert archive.read() == before and archive.files() == files
    assert compaction.compact(spark, *archive.paths, "r1")
    assert archive.read() == before and set(archive.files().values()) == {1}


def test_days_beyond_the_target_size_keep_several_files(spark, archive, monkeypatch):
    archive.feed(0, 1, 2, 3)
    before = archive.files()
    monkeypatch.setattr(compaction, "TARGET_BYTES", 15_000)
    # Spark would put pieces as small as these into one task, and so into one file.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert compaction.compact(spark, *archive.paths, "r1")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    after = archive.files()
    assert all(1 <= after[day] <= before[day] for day in before) and max(after.values()) > 1
    assert archive.read() == archive.streamed()
    assert not compaction.compact(spark, *archive.paths, "r2")
