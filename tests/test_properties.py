"""Property tests: detectors agree with a pandas brute force on generated
data and do not depend on how the input is partitioned."""

import datetime as dt

import numpy as np
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from terravigil.operators import anomalies

SCHEMA = ("obs_id long, date date, station_id string, avg_temp double, precipitation double, "
          "latitude double, longitude double")

rows = st.lists(
    st.tuples(st.sampled_from(["A", "A", "A", "B", "a "]), st.integers(0, 40),
              st.one_of(st.floats(-5, 5).map(lambda v: round(v, 1)), st.sampled_from([40.0, -40.0])),
              st.sampled_from([0.0, 0.0, 2.5, 60.0])),
    min_size=1, max_size=160)


def _brute_force(pdf: pd.DataFrame):
    out = []
    for _, g in pdf.sort_values(["date", "obs_id"]).groupby("station_id", sort=False):
        roll = g["avg_temp"].rolling(31, min_periods=1)
        mean, std = roll.mean(), roll.std(ddof=1)
        z = np.where(std.isna() | (std == 0), 0.0, ((g["avg_temp"] - mean) / std).abs())
        for oid, zz, m in zip(g["obs_id"], z, mean):
            if zz > 3:
                out.append((int(oid), round(float(zz), 9), round(float(m), 9)))
    return sorted(out)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows)
def test_temperature_anomalies_match_pandas_and_ignore_partitioning(spark, data):
    recs = [(i, dt.date(2020, 1, 1) + dt.timedelta(days=d), s, t, p, 0.0, 0.0)
            for i, (s, d, t, p) in enumerate(data)]
    df = spark.createDataFrame(recs, SCHEMA)
    want = _brute_force(df.toPandas())

    def run(frame):
        return sorted((r.obs_id, round(r.z_score, 9), round(r.avg_temp_30d, 9))
                      for r in anomalies.temperature_anomalies(frame, block_rows=33).collect())

    assert run(df) == want
    assert run(df.repartition(5)) == want


def test_min_rows_suppresses_short_frames(spark):
    recs = [(i, dt.date(2020, 1, 1) + dt.timedelta(days=i), "A", t, 0.0, 0.0, 0.0)
            for i, t in enumerate([0.0] * 11 + [50.0])]
    df = spark.createDataFrame(recs, SCHEMA)
    assert anomalies.temperature_anomalies(df).count() == 1
    assert anomalies.temperature_anomalies(df, min_rows=20).count() == 0
    dry = anomalies.precipitation_anomalies(df)
    assert dry.count() == 12
    assert anomalies.precipitation_anomalies(df, min_rows=5).count() == 8


def test_dry_and_flood_days_are_the_same_in_long_stations(spark):
    start = dt.date(2020, 1, 1)
    rain = [0.0] * 14 + [60.0] + [0.0] * 12 + [50.0]
    recs = [(i, start + dt.timedelta(days=i), "A", 1.0, p, 0.0, 0.0) for i, p in enumerate(rain)]
    # A repeated row counts twice; rows without a station or day are left out.
    recs += [recs[20], (90, start, None, 1.0, 60.0, 0.0, 0.0), (91, None, "A", 1.0, 60.0, 0.0, 0.0)]
    df = spark.createDataFrame(recs, SCHEMA)
    for block_rows in (12, 50_000):
        found = sorted((r.obs_id, r.precip_anomaly_type) for r in
                       anomalies.precipitation_anomalies(df, block_rows=block_rows).collect())
        assert found == [*((i, "Sécheresse") for i in range(14)), (14, "Risque inondation"),
                         *((i, "Sécheresse") for i in (24, 25, 26))]
