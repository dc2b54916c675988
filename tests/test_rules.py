"""Classification ladders at their boundaries."""

import pytest
from pyspark.sql import functions as F

from terravigil.functions import rules


def _eval(spark, expr, values, typ="double"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_intensity_four_levels(spark):
    got = _eval(spark, rules.quake_intensity, [3.99, 4.0, 5.99, 6.0, 6.99, 7.0, None])
    assert got == ["Faible", "Modéré", "Modéré", "Fort", "Fort", "Majeur", "Majeur"]


def test_intensity_fine_is_right_closed(spark):
    got = _eval(spark, rules.quake_intensity_fine, [0.0, 0.1, 3.0, 3.01, 4.0, 7.0, 7.5, 10.0, 10.5, None])
    assert got == [None, "Très Faible", "Très Faible", "Faible", "Faible", "Fort", "Majeur",
                   "Majeur", None, None]


def test_precipitation_and_activity(spark):
    assert _eval(spark, rules.precipitation_category, [0.0, 4.9, 5.0, 19.9, 20.0]) == [
        "Sec", "Léger", "Modéré", "Modéré", "Fort"]
    assert _eval(spark, rules.activity_level, [0, 4, 5, 9, 10], "long") == [
        "Calme", "Faible", "Modéré", "Modéré", "Élevé"]


def test_region_boxes_are_closed_and_ordered(spark):
    df = spark.createDataFrame(
        [(30.0, -130.0), (50.0, -130.0), (50.0, -131.0), (18.0, -154.0), (29.9, -60.0), (None, None)],
        "latitude double, longitude double")
    got = [r[0] for r in df.select(rules.assign_region()).collect()]
    assert got == ["USA_West", "USA_West", "Alaska", "Hawaii", "Autre", "Autre"]


def test_trend_ladders(spark):
    df = spark.createDataFrame([(10.0, None), (10.0, 10.0), (16.0, 10.0), (11.0, 10.0),
                                (4.0, 10.0), (9.0, 10.0)], "c double, p double")
    ratio = [r[0] for r in df.select(rules.ratio_trend("c", "p")).collect()]
    assert ratio == ["→ Stable", "→ Stable", "↑ Forte hausse", "↑ Hausse", "↓ Forte baisse",
                     "↓ Baisse"]
    d = spark.createDataFrame([(2.0, 1.4), (2.0, 1.5), (1.0, 1.6), (1.0, 1.5), (1.0, None)],
                              "c double, p double")
    delta = [r[0] for r in d.select(rules.delta_trend("c", "p")).collect()]
    assert delta == ["↑ Hausse significative", "↑ Légère hausse", "↓ Baisse significative",
                     "↓ Légère baisse", "→ Stable"]


def test_latitude_band_and_decade(spark):
    assert _eval(spark, rules.latitude_band, [-0.1, 0.0, 4.99, 5.0, -90.0, float("nan"), None]) == [
        -5, 0, 0, 5, -90, None, None]
    assert _eval(spark, rules.decade, [1995, 2000, 2009], "int") == [1990, 2000, 2000]


def test_weather_seismic_label(spark):
    df = spark.createDataFrame([(6, 26.0, 10.0, 0.0), (6, 25.0, 20.0, 0.0), (0, 30.0, 40.0, 0.0),
                                (1, 10.0, 15.0, 0.0)],
                               "earthquake_count long, avg_temp_all_stations double, "
                               "max_temp_day double, min_temp_day double")
    got = [r[0] for r in df.select(rules.weather_seismic_label()).collect()]
    assert got == ["Possible", "À étudier", "Non détectée", "Non détectée"]


@pytest.mark.parametrize("mag,sev", [(3.9, 1), (4.0, 2), (5.5, 3), (6.5, 4), (7.0, 5)])
def test_severity_scale(spark, mag, sev):
    assert _eval(spark, rules.severity_from_magnitude, [mag]) == [sev]
