"""Snapshots, partitioned appends, exports and metadata of the lake."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from terravigil.sources import lake

SCHEMA = "id string, v double, place string, t timestamp"
# Made-up rows for the test: leading and trailing white space, empty text,
# nulls, commas and quotes, and a repeated row.
ROWS = [("a", 1.5, "  near X, Y\t", dt.datetime(2020, 1, 2, 3, 4, 5, 123456)),
        ("b", None, "", dt.datetime(2021, 6, 1)),
        ("c", -2.0, None, None),
        ("d", 0.1, 'say "hi"', dt.datetime(1999, 12, 31, 23, 59, 59)),
        ("d", 0.1, 'say "hi"', dt.datetime(1999, 12, 31, 23, 59, 59))]


def _df(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.mark.parametrize("fmt", ["csv", "json", "parquet"])
@pytest.mark.parametrize("compress", [True, False])
def test_conversion_round_trip_is_exact(spark, tmp_path, fmt, compress):
    df = _df(spark)
    path = str(tmp_path / f"out-{fmt}-{compress}")
    lake.convert_dataset(df, path, fmt, compress)
    back = lake.load_dataset(spark, path, fmt, df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    names = os.listdir(path)
    if fmt == "csv":
        data = [n for n in names if n.endswith(".csv") or n.endswith(".csv.gz")]
        assert data and all(n.endswith(".gz") == compress for n in data)


def test_csv_has_header_and_no_index(spark, tmp_path):
    path = str(tmp_path / "csv")
    lake.export_csv(_df(spark), path)
    part = [n for n in os.listdir(path) if n.endswith(".csv")][0]
    with open(os.path.join(path, part), encoding="utf-8") as fh:
        assert fh.readline().strip() == "id,v,place,t"


def test_latest_snapshot_ignores_incomplete_runs(spark, tmp_path):
    root = str(tmp_path)
    df = _df(spark)
    lake.write_snapshot(df, root, "ds", "20240101_000000")
    lake.write_snapshot(df.limit(2), root, "ds", "20240102_000000")
    # a later run whose writer died before marking it complete
    df.write.parquet(f"{root}/ds/run_id=20240103_000000")
    assert lake.complete_runs(spark, root, "ds") == ["20240101_000000", "20240102_000000"]
    assert lake.read_snapshots(spark, root, "ds").count() == 2
    every = lake.read_snapshots(spark, root, "ds", "all")
    counts = {r.run_id: r["count"] for r in every.groupBy("run_id").count().collect()}
    assert counts == {"20240101_000000": 5, "20240102_000000": 2}
    with pytest.raises(FileNotFoundError):
        lake.read_snapshots(spark, root, "other")


def test_partitioned_snapshot_and_skip_empty(spark, tmp_path):
    root = str(tmp_path)
    df = _df(spark).withColumn("year", F.year("t"))
    target = lake.write_snapshot(df, root, "p", "r1", by=("year",))
    assert any(n.startswith("year=") for n in os.listdir(target))
    assert lake.write_snapshot(df.where("false"), root, "empty", "r1", skip_empty=True) is None
    assert not os.path.exists(f"{root}/empty")


def test_ingest_date_appends_never_overwrite(spark, tmp_path):
    path = str(tmp_path / "feed")
    lake.append_by_ingest_date(_df(spark), path, dt.date(2025, 1, 1))
    lake.append_by_ingest_date(_df(spark), path, dt.date(2025, 1, 1))
    lake.append_by_ingest_date(_df(spark), path, dt.date(2025, 1, 2))
    back = spark.read.parquet(path)
    counts = {str(r.ingest_date): r["count"] for r in back.groupBy("ingest_date").count().collect()}
    assert counts == {"2025-01-01": 10, "2025-01-02": 5}


def test_profile_and_inventory(spark, tmp_path):
    prof = lake.profile_table(_df(spark)).orderBy("position").collect()
    assert [(r.position, r.column_name, r.data_type) for r in prof] == [
        (1, "id", "string"), (2, "v", "double"), (3, "place", "string"), (4, "t", "timestamp")]
    assert {(r.row_count, r.column_count) for r in prof} == {(5, 4)}
    root = str(tmp_path / "lake")
    lake.write_table(_df(spark).coalesce(1), f"{root}/alpha")
    lake.write_table(_df(spark).repartition(2), f"{root}/beta")
    inv = {r.dataset: r for r in lake.lake_inventory(spark, root).collect()}
    assert set(inv) == {"alpha", "beta"}
    assert inv["alpha"].file_count == 1 and inv["beta"].file_count == 2
    on_disk = sum(os.path.getsize(os.path.join(dp, f)) for dp, _, fs in os.walk(f"{root}/beta")
                  for f in fs if not f.startswith(("_", ".")))
    assert inv["beta"].total_bytes == on_disk


def test_readers_and_conditional_writes(spark, tmp_path):
    from pyspark.sql import types as T
    root = str(tmp_path)
    schema = T.StructType([T.StructField("id", T.StringType())])
    assert lake.read_layer(spark, f"{root}/none", missing_ok=True, schema=schema).count() == 0
    with pytest.raises(Exception):
        lake.read_layer(spark, f"{root}/none").count()
    assert not lake.write_if_nonempty(_df(spark).where("false"), f"{root}/empty")
    assert not os.path.exists(f"{root}/empty")
    assert lake.write_if_nonempty(_df(spark), f"{root}/full")
    assert lake.read_layer(spark, f"{root}/full").count() == 5
    csv_dir = tmp_path / "landing_csv"
    csv_dir.mkdir()
    (csv_dir / "w.csv").write_text("DATE,STATION,TEMP\n2020-01-01,S1,1.5\n")
    text = lake.read_weather_csv(spark, str(csv_dir))
    assert dict(text.dtypes)["TEMP"] == "string"
    typed = lake.read_weather_csv(spark, str(csv_dir), infer=True)
    assert dict(typed.dtypes)["TEMP"] == "double"
    (tmp_path / "empty_csv").mkdir()
    (tmp_path / "empty_csv" / "e.csv").write_text("DATE,STATION,TEMP\n")
    first = lake.read_first_available(
        spark, [f"{root}/missing", str(tmp_path / "empty_csv"), str(csv_dir), f"{root}/full"])
    assert first is not None and first.columns == ["DATE", "STATION", "TEMP"]
    assert lake.read_first_available(spark, [f"{root}/missing"]) is None


def test_sorted_rows_puts_nulls_last(spark):
    from terravigil.operators.explore import sorted_rows
    out = sorted_rows(_df(spark), ["v"], ascending=False, n=3).collect()
    assert [r.id for r in out][:1] == ["a"] and all(r.v is not None for r in out[:3])
    asc = sorted_rows(_df(spark), ["v", "id"]).collect()
    assert asc[-1].v is None
