"""Landed CSV files parsed by their own headers, checked against Python's csv."""

import csv
import datetime as dt
import io

from terravigil.sources import landing

# Made-up landed files for the test: several layouts, an error page saved as
# CSV, and dirty lines (quoted commas, NA, empty and missing cells, CR, extra cells).
FILES = {
    "a.csv": ["DATE,STATION,LATITUDE,LONGITUDE,TEMP",
              "2022-02-22,S1,62.5,130.25,-10.5",
              "2022-02-23,S1,62.5,130.25,NA",
              "2022-02-23,S1,62.5,130.25,-10.5",
              "2022-02-23,S1,62.5,130.25,-10.5",
              "not a date,S1,1,2,3",
              "2022-02-24 ,S1 ,62.5, 130.25 ,4.0\r"],
    "b.csv": ["DATE_TIME,STATION_ID,LAT,LON,temp_f",
              "2023-10-12 23:00:00,S2,17.5,-31.25,50.0",
              "2023-10-12 13:00:00,S3,-28.5,66.25",
              "2023-10-13,S3,-28.5,66.25,32,extra"],
    "c.csv": ["date,STATION,NAME,LAT,LNG,tmax,PRCP,WIND",
              '2023-05-14,S4,"Field, QX",64.9,-152.25,0.6,0.0,3.9',
              '2023-05-14,S5,"Say ""hi""",24.5,6.25,,0.0,1.5'],
    "d.csv": ["<!DOCTYPE html>", "<html>", "<p>Service unavailable</p>"],
    "e.csv": ["date,station_id,temperature,precip_mm,wind_ms", "2020-11-06,S6,0.5,0.0,8.3"],
    "f.csv": ["DATE,STATION,LATITUDE,LONGITUDE,TMAX,TMIN,PRCP,SNOW,AWND"],
}


def _lines(spark):
    rows = [(i, name, n + 1, line) for i, (name, ls) in enumerate(FILES.items())
            for n, line in enumerate(ls)]
    return spark.createDataFrame(rows, "file_id long, file_name string, line_no int, line string")


def _brute_force():
    out = []
    for name, ls in FILES.items():
        header = [h.strip(" \t\r") for h in next(csv.reader(io.StringIO(ls[0])))]
        if not set(header) & set(landing.RECOGNISED_COLUMNS):
            continue
        for line in ls[1:]:
            cells = [c.strip(" \t\r") for c in next(csv.reader(io.StringIO(line)))]
            rec = {h: (cells[i] if i < len(cells) and cells[i] not in ("", "NA") else None)
                   for i, h in enumerate(header)}

            def first(names):
                for n in names:
                    if n in header:
                        return rec.get(n)
                return None

            def num(v):
                try:
                    return float(v)
                except (TypeError, ValueError):
                    return None
            if "temp_f" in header:
                f = num(rec.get("temp_f"))
                temp = None if f is None else (f - 32.0) * (5.0 / 9.0)
            else:
                temp = num(first(landing.TEMPERATURE_COLUMNS))
            raw = first(landing.DATE_COLUMNS)
            when = None
            for fmt in ("%Y-%m-%d %H:%M:%S", "%Y-%m-%d"):
                try:
                    when = dt.datetime.strptime(raw, fmt).replace(tzinfo=dt.timezone.utc)
                    break
                except (TypeError, ValueError):
                    pass
            if when is None:
                continue
            out.append((when, first(landing.STATION_COLUMNS), num(first(landing.LATITUDE_COLUMNS)),
                        num(first(landing.LONGITUDE_COLUMNS)), temp, when.year))
    return out


def _key(r):
    return tuple("" if v is None else str(v) for v in r)


def test_normalization_matches_python_csv(spark):
    got = [(r.date.replace(tzinfo=dt.timezone.utc), r.station_id, r.latitude, r.longitude,
            r.temp_c, r.year) for r in landing.normalize_landed_weather(_lines(spark)).collect()]
    want = _brute_force()
    assert sorted(got, key=_key) == sorted(want, key=_key)
    assert len(got) == 11


def test_error_page_is_rejected_by_name(spark):
    rejected = [r.file_name for r in landing.rejected_files(_lines(spark)).collect()]
    assert rejected == ["d.csv"]


def test_first_available_skips_rejected_and_empty_files(spark):
    lines = _lines(spark)
    rows = landing.first_available(lines, ["missing.csv", "d.csv", "f.csv", "c.csv", "a.csv"]).collect()
    assert {r.file_name for r in rows} == {"c.csv"}
    first = sorted(rows, key=lambda r: r.line_no)[0]
    assert first.fields["NAME"] == "Field, QX" and first.fields["tmax"] == "0.6"
    assert landing.first_available(lines, ["d.csv", "f.csv"]).count() == 0
    assert {r.file_name for r in landing.first_available(lines).collect()} == {"a.csv"}


def test_raw_tables_per_layout(spark):
    lines = _lines(spark)
    sets = landing.landed_csv_sets(lines).collect()
    assert len(sets) == 5
    cells = landing.cells_by_layout(lines).where("file_name = 'c.csv'")
    raw = landing.raw_csv_table(cells, FILES["c.csv"][0].split(","))
    assert raw.columns[2:] == FILES["c.csv"][0].split(",")
    assert {r.NAME for r in raw.collect()} == {"Field, QX", 'Say "hi"'}


def test_reading_landed_files_numbers_lines_across_splits(spark, tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    big = ["DATE,STATION,TEMP"] + [f"2020-01-{i % 28 + 1:02d},S{i % 5},{i / 10}" for i in range(3000)]
    (folder / "big.csv").write_text("\n".join(big) + "\n")
    (folder / "small.csv").write_text("date,station_id,temperature\r\n2020-01-01,X,1.0\r\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = landing.read_landed_lines(spark, str(folder))
        rows = lines.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    by_file = {}
    for r in rows:
        by_file.setdefault(r.file_name.rsplit("/", 1)[-1], {})[r.line_no] = r.line
    assert by_file["big.csv"] == {i + 1: line for i, line in enumerate(big)}
    assert by_file["small.csv"] == {1: "date,station_id,temperature", 2: "2020-01-01,X,1.0"}
    assert len({r.file_id for r in rows}) == 2


def test_frame_normalisation_resolves_columns_from_the_schema(spark):
    from terravigil.operators.normalize import normalize_weather_frame
    df = spark.createDataFrame([("2023-10-12 23:00:00", "S2", "17.5", "-31.25", "50.0", "9"),
                                ("bad", "S2", "1", "2", "3", "4")],
                               "DATE_TIME string, STATION_ID string, LAT string, LON string, "
                               "temp_f string, TEMP string")
    out = normalize_weather_frame(df).collect()
    assert len(out) == 1 and out[0].temp_c == (50.0 - 32.0) * (5.0 / 9.0)
    assert (out[0].station_id, out[0].latitude, out[0].year) == ("S2", 17.5, 2023)
    bare = spark.createDataFrame([("2020-01-01", "1.5")], "date string, tmax string")
    row = normalize_weather_frame(bare).first()
    assert row.temp_c == 1.5 and row.station_id is None and row.latitude is None
    filled = normalize_weather_frame(spark.createDataFrame([("x",)], "other string"),
                                     defaults=True, as_of=dt.datetime(2025, 1, 1)).first()
    assert filled.temp_c == 15.0 and filled.latitude == 0.0 and filled.station_id.startswith("GEN")


def test_first_available_maps_missing_cells_to_null(spark):
    rows = landing.first_available(_lines(spark), ["b.csv"]).collect()
    short = [r for r in rows if r.line_no == 3][0]
    assert set(short.fields) == {"DATE_TIME", "STATION_ID", "LAT", "LON", "temp_f"}
    assert short.fields["temp_f"] is None


def test_feed_documents_read_with_fixed_schema(spark, tmp_path):
    import json
    from terravigil.operators.cleaning import flatten_feed
    # A made-up feed document for the test, with an extra unknown property.
    doc = {"type": "FeatureCollection", "metadata": {"generated": 1, "count": 1},
           "features": [{"type": "Feature", "id": "ev1",
                         "properties": {"mag": 4.0, "time": 1700000000000, "updated": 5,
                                        "place": " 10 km N of X ", "unknown": "x"},
                         "geometry": {"type": "Point", "coordinates": [1.5, 2.5, 10.0]}}]}
    compact = tmp_path / "compact"
    compact.mkdir()
    (compact / "a.json").write_text(json.dumps(doc) + "\n")
    pretty = tmp_path / "pretty"
    pretty.mkdir()
    (pretty / "b.json").write_text(json.dumps(doc, indent=2))
    for folder, multiline in ((compact, False), (pretty, True)):
        docs = landing.read_feed_documents(spark, str(folder), multiline=multiline)
        row = flatten_feed(docs).first()
        assert (row.event_id, row.mag, row.place, row.latitude, row.depth_km) == (
            "ev1", 4.0, " 10 km N of X ", 2.5, 10.0)
        assert row.file_name.endswith(".json")
