"""Station temperature forecasts."""

import os
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from terravigil.operators import aggregates, forecast
from terravigil.plans import tables
from terravigil.sources import lake

CUTOFF = date(2023, 1, 1)


@pytest.fixture(scope="module")
def daily(spark, data_root):
    silver = tables.silver_weather(spark, os.path.join(data_root, "sf0.01"))
    return aggregates.weather_daily(silver).select("station_id", "date", "avg_daily_temp").cache()


def _forecast(daily, tmp_path, name):
    model = lake.write_table(forecast.train(daily, CUTOFF), str(tmp_path / name))
    return forecast.forecast(daily, daily.sparkSession.read.parquet(model), CUTOFF).toPandas()


def test_error_is_at_most_half_of_the_station_mean(daily, tmp_path):
    found = _forecast(daily, tmp_path, "model")
    means = daily.where(F.col("date") < CUTOFF).groupBy("station_id").agg(F.avg("avg_daily_temp").alias("m")).toPandas()
    both = found.merge(means, on="station_id")
    assert len(found) == daily.where(F.col("date") >= CUTOFF).count()
    assert set(found.station_id[found.predicted_temp.isna()]) == set(found.station_id) - set(means.station_id)
    error = (both.predicted_temp - both.actual_temp).abs().mean()
    assert error <= 0.5 * (both.m - both.actual_temp).abs().mean()


def test_later_readings_change_no_forecast(daily, tmp_path):
    changed = daily.withColumn("avg_daily_temp", F.when(F.col("date") < CUTOFF, F.col("avg_daily_temp")).otherwise(40.0))
    a, b = (_forecast(df, tmp_path, name).sort_values(["station_id", "date"]) for df, name in
            ((daily, "a"), (changed, "b")))
    assert np.allclose(a.predicted_temp, b.predicted_temp, rtol=1e-9, equal_nan=True)


def test_short_series_follow_the_network(spark, tmp_path):
    days = spark.range(1500).select(F.date_add(F.lit(date(2019, 6, 1)), F.col("id").cast("int")).alias("date"))
    wave = 10 * F.cos(F.dayofyear("date") * 2 * np.pi / 365.25)
    long = days.select(F.lit("long").alias("station_id"), "date", (wave + 5).alias("avg_daily_temp"))
    # Made up: one station with two July days to learn from, one with none and one that starts without a temperature.
    short = long.where("date IN ('2022-07-01', '2022-07-02') OR date >= '2023-01-01'").withColumn("station_id", F.lit("short"))
    new = long.where("date >= '2023-01-01'").withColumn("station_id", F.lit("new"))
    blank = long.withColumn("station_id", F.lit("blank")).withColumn(
        "avg_daily_temp", F.when(F.col("date") >= CUTOFF, 1.0))
    found = _forecast(long.union(short).union(new).union(blank), tmp_path, "model")
    assert found[found.station_id.isin(["new", "blank"])].predicted_temp.isna().all()
    assert (found.predicted_temp - found.actual_temp)[found.station_id == "long"].abs().max() < 0.5
    assert found[found.station_id == "short"].predicted_temp.between(-30, 40).all()
    assert forecast.forecast(new, forecast.train(new, CUTOFF), CUTOFF).where("predicted_temp IS NULL").count() == new.count()
