"""Incremental upkeep of the daily table."""

import glob
import hashlib
import os
from datetime import datetime, timedelta, timezone

import pytest

from terravigil.operators import aggregates
from terravigil.plans import refresh, tables
from terravigil.sources import lake
from tests.oracle import _close, _key, spark_rows

START = datetime(2009, 6, 1, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def raw(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    return tables.load(spark, folder, tables.WEATHER_OBS), tables.load(spark, folder, tables.QUAKE_EVENTS)


def _files(root):
    return {path: hashlib.md5(open(path, "rb").read()).hexdigest()
            for path in glob.glob(f"{root}/**/*.parquet", recursive=True)}


def _same(a, b):
    a, b = sorted(spark_rows(a), key=_key), sorted(spark_rows(b), key=_key)
    return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))


def test_several_runs_end_where_one_run_ends(spark, raw, tmp_path):
    ends = [START, START + timedelta(days=200), START + timedelta(days=201), START + timedelta(days=500)]
    for upto in ends:
        before = _files(tmp_path / "steps")
        assert refresh.run_daily_refresh(*raw, str(tmp_path / "steps"), upto)
        after = _files(tmp_path / "steps")
        assert before.items() <= after.items()  # earlier files are untouched
    assert refresh.run_daily_refresh(*raw, str(tmp_path / "once"), ends[-1])
    steps = refresh.read_daily(spark, str(tmp_path / "steps"))
    assert _same(steps, refresh.read_daily(spark, str(tmp_path / "once")))
    weather, quakes = (df.where(df[name] < ends[-1]) for df, name in
                       zip(raw, ("INGESTION_TIMESTAMP", "ingestion_timestamp")))
    from terravigil.operators import cleaning
    whole = aggregates.cross_daily(aggregates.weather_daily(cleaning.clean_weather(weather)),
                                   aggregates.quake_daily(cleaning.clean_quakes(quakes)))
    assert _same(steps, whole.select(steps.columns))


def test_repeated_and_outdated_runs_change_nothing(spark, raw, tmp_path):
    root = str(tmp_path)
    refresh.run_daily_refresh(*raw, root, START)
    before = _files(root)
    assert not refresh.run_daily_refresh(*raw, root, START)
    assert not refresh.run_daily_refresh(*raw, root, START - timedelta(days=30))
    assert _files(root) == before


def test_a_broken_run_is_taken_up_again(spark, raw, tmp_path, monkeypatch):
    root, end = str(tmp_path), START + timedelta(days=90)
    refresh.run_daily_refresh(*raw, root, START)
    before = sorted(spark_rows(refresh.read_daily(spark, root)), key=_key)

    def fail(*_):
        raise OSError("made up for the test: storage is gone")

    with monkeypatch.context() as broken:
        broken.setattr(lake, "_write_marker", fail)
        with pytest.raises(OSError):
            refresh.run_daily_refresh(*raw, root, end)
    assert sorted(spark_rows(refresh.read_daily(spark, root)), key=_key) == before
    assert refresh.run_daily_refresh(*raw, root, end)
    refresh.run_daily_refresh(*raw, str(tmp_path / "other"), end)
    assert _same(refresh.read_daily(spark, root), refresh.read_daily(spark, str(tmp_path / "other")))
