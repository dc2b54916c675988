"""A full run from landed files."""

import json
from datetime import date

from terravigil.plans import jobs
from terravigil.sources import lake


def _document(*quakes):
    return json.dumps({"type": "FeatureCollection", "metadata": {"generated": 1, "count": len(quakes)}, "features": [
        {"type": "Feature", "id": i, "properties": {"mag": mag, "time": ms, "updated": updated},
         "geometry": {"type": "Point", "coordinates": [1.0, 2.0, 3.0]}} for i, mag, ms, updated in quakes]}, indent=1)


def _land(folder, names, csv, documents):
    for kind, texts in (("csv", csv), ("feed", documents)):
        (folder / kind).mkdir(parents=True)
        for name, text in zip(names, texts):
            (folder / kind / f"{name}.{'csv' if kind == 'csv' else 'json'}").write_text(text)


DAY = 86_400_000
CSV = ["DATE,STATION,LATITUDE,LONGITUDE,TEMP\n2023-01-01,A,1,2,10\n2023-01-01,A,1,2,10\r\n2023-01-01,B,1,2,NA\n",
       "DATE_TIME,STATION_ID,LAT,LON,temp_f\n2023-01-01 05:00:00,C,1,2,50\nnot a date,C,1,2,50\n2023-01-03,,1,2,\n",
       "<html><body>503: made up for the test</body></html>\n<p>2023-01-01</p>\n"]
FEED = [_document(("q1", 4.0, 19_358 * DAY, 5), ("q2", None, 19_359 * DAY, 5)),
        _document(("q1", 5.0, 19_358 * DAY, 9), ("q3", 3.0, None, 5))]


def test_all_layers_from_files(spark, tmp_path):
    _land(tmp_path / "in", "abc", CSV, FEED)
    root = str(tmp_path / "lake")
    out = jobs.run_landed_files_job(spark, str(tmp_path / "in/csv"), str(tmp_path / "in/feed"), root, "r1", date(2025, 1, 1))
    found = sorted(map(tuple, lake.read_snapshots(spark, f"{root}/gold", "landed_daily").collect()))
    assert found == [(date(2023, 1, 1), 4, 3, 10.0, 1, 5.0, 5.0), (date(2023, 1, 2), 0, 0, 0.0, 1, 0.0, 0.0),
                     (date(2023, 1, 3), 1, 0, 0.0, 0, 0.0, 0.0)]
    assert [name.rsplit("/", 1)[1] for name in out["normalization"]["rejected"]] == ["c.csv"]
    assert len(out["ingest"]["written"]) == 3
    years = lake.read_snapshots(spark, f"{root}/silver", "weather_landed").select("year").distinct().collect()
    assert {row.year for row in years} == {2023}

    # Other names in another order, and a document that lands twice.
    _land(tmp_path / "again", ["zz", "b b", "0", "é"], CSV[::-1], [*FEED[::-1], FEED[0], FEED[0]])
    jobs.run_landed_files_job(spark, str(tmp_path / "again/csv"), str(tmp_path / "again/feed"), f"{root}2", "r1", date(2025, 1, 1))
    assert sorted(map(tuple, lake.read_snapshots(spark, f"{root}2/gold", "landed_daily").collect())) == found
