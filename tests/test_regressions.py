"""Small inputs with results worked out by hand."""

import datetime as dt
import shutil

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from terravigil.functions import timeparts
from terravigil.functions.schemas import FEED_DOCUMENT_SCHEMA
from terravigil.operators import explore, stats
from terravigil.plans import alert_queries, jobs
from terravigil.sources import lake, landing
from pyspark.sql import functions as F


def _lines(spark, *files):
    rows = [(i, f"f{i}.csv", n, line) for i, lines in enumerate(files) for n, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "file_id long, file_name string, line_no int, line string")


def test_a_value_on_a_bin_edge_opens_its_bin(spark):
    df = spark.createDataFrame([(0.0,), (2.34,), (4.68,)], "v double")
    got = {(r.bin, r.value_count) for r in stats.histogram(df, "v", 30).collect()}
    assert got == {(1, 1), (16, 1), (30, 1)}


def test_quantiles_over_counted_values_match_numpy(spark):
    values = [1.0, 1.0, 1.0, 2.0, 5.5, 9.0, 9.0]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    row = stats.describe_numeric(df, ["v"]).first()
    assert [row.q25, row.q50, row.q75] == np.quantile(values, [0.25, 0.5, 0.75]).tolist()
    assert row["count"] == 7


def test_text_that_is_no_plain_number_gives_null(spark):
    lines = _lines(spark, ["DATE,STATION,TEMP", "2024-01-01,S1,50F", "2024-01-02,S1,NaN",
                           "2024-01-03,S1,12d", "2024-01-04,S1, 7.5"])
    got = [r.temp_c for r in landing.normalize_landed_weather(lines).orderBy("date").collect()]
    assert got == [None, None, None, 7.5]


def test_a_repeated_header_name_stands_for_its_first_column(spark):
    lines = _lines(spark, ["DATE,STATION,TEMP,TEMP", "2024-01-01,S1,3,4"])
    assert landing.normalize_landed_weather(lines).first().temp_c == 3.0
    assert landing.parsed_lines(lines).first().fields["TEMP"] == "3"


def test_each_header_layout_is_landed_in_its_own_table(spark, tmp_path):
    lines = _lines(spark, ["DATE,STATION,TEMP", "2024-01-01,S1,1"], ["date,STATION,TEMP", "2024-01-02,S2,2"],
                   ["DATE,TEMP,temp", "2024-01-03,3,4"], ["DATE,LAT"])
    feed = spark.createDataFrame([], FEED_DOCUMENT_SCHEMA)
    out = jobs.run_ingest_job(lines, feed, str(tmp_path), dt.date(2025, 1, 1))["written"]
    landed = {tuple(t.columns[2:]): [tuple(r)[2:] for r in t.collect()]
              for t in (spark.read.parquet(path) for name, path in out.items() if name != "quake_feed")}
    assert landed == {("DATE", "STATION", "TEMP"): [("2024-01-01", "S1", "1")],
                      ("date", "STATION", "TEMP"): [("2024-01-02", "S2", "2")],
                      ("DATE", "TEMP", "temp_3"): [("2024-01-03", "3", "4")], ("DATE", "LAT"): []}


def test_a_time_without_a_date_is_no_instant(spark):
    df = spark.createDataFrame([("12:30:00",), ("2024-01-01T12:30:00",)], "s string")
    first, second = (r[0] for r in df.select(timeparts.parse_instant(F.col("s"))).collect())
    assert first is None and second is not None


def test_a_run_reads_its_own_tables(spark, tmp_path):
    for run, n in (("r1", 1), ("r2", 2)):
        lake.write_snapshot(spark.range(n), str(tmp_path), "ds", run)
    assert lake.read_snapshots(spark, str(tmp_path), "ds", run_id="r1").count() == 1
    every = lake.read_snapshots(spark, str(tmp_path), "ds", "all")
    assert {(r.run_id, r.id) for r in every.collect()} == {("r1", 0), ("r2", 0), ("r2", 1)}


def test_a_replaced_station_list_shows_at_once(spark, tmp_path):
    weather = spark.createDataFrame([("S1", 1)], "station_id string, obs_id long")
    names = []
    for name in ("old", "new"):
        pq.write_table(pa.table({"station_id": ["S1"], "station_name": [name], "latitude": [1.0],
                                 "longitude": [2.0], "elevation_m": [3.0], "country_code": ["QX"]}),
                       tmp_path / "stations.parquet")
        stations = spark.read.parquet(str(tmp_path / "stations.parquet"))
        names.append(explore.enrich_stations(weather, stations).first().station_name)
    assert names == ["old", "new"]


def test_the_alert_archive_reads_a_folder_of_part_files(spark, data_root, tmp_path):
    folder = tmp_path / "alert_messages.parquet"
    folder.mkdir()
    shutil.copy(f"{data_root}/sf0.001/alert_messages.parquet", folder / "part-0.parquet")
    whole = alert_queries.alert_stream_archive(spark, f"{data_root}/sf0.001").count()
    assert alert_queries.alert_stream_archive(spark, str(tmp_path)).count() == whole > 0
