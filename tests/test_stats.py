"""Descriptive statistics against NumPy and exact brute force."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from terravigil.functions.stats import two_sided_normal_p
from terravigil.operators import anomalies, stats


def _frame(spark, n=400, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        a = round(rnd.gauss(10, 5), 1)
        b = None if i % 7 == 0 else round(a * 0.5 + rnd.gauss(0, 2), 1)
        c = float("nan") if i % 11 == 0 else round(rnd.uniform(0, 100), 2)
        rows.append((i, f"s{i % 3}", a, b, c, 4.0))
    return spark.createDataFrame(rows, "obs_id long, g string, a double, b double, c double, k double")


def test_correlations_are_pairwise_complete(spark):
    df = _frame(spark)
    got = {(r.x, r.y): (r.r, r.n) for r in stats.correlation_matrix(df, ["a", "b", "c", "k"]).collect()}
    assert len(got) == 16
    pdf = df.toPandas()
    for x in "abc":
        for y in "abc":
            if x == y:
                continue
            both = pdf[[x, y]].dropna()
            r, n = got[(x, y)]
            assert n == len(both)
            assert r == pytest.approx(np.corrcoef(both[x], both[y])[0, 1], rel=1e-9)
    assert got[("a", "k")][0] is None and got[("k", "k")][0] is None
    assert got[("a", "a")][0] == 1.0


def test_normal_tail_matches_erfc(spark):
    zs = [0.0, *np.linspace(0.01, 30, 400).tolist()]
    df = spark.createDataFrame([(z,) for z in zs], "z double")
    got = [r[0] for r in df.select(two_sided_normal_p("z")).collect()]
    for z, p in zip(zs, got):
        assert p == pytest.approx(math.erfc(z / math.sqrt(2)), rel=1e-9)


def test_significance_labels(spark):
    m = spark.createDataFrame([("a", "b", 0.5, 100), ("a", "c", 0.05, 100), ("a", "d", 0.25, 1000),
                               ("a", "e", 0.15, 1000), ("b", "a", 0.5, 100), ("a", "f", 1.0, 10),
                               ("a", "g", 0.9, 3)], "x string, y string, r double, n long")
    got = {r.y: (r.label, r.p_value) for r in stats.correlation_significance(m).collect()}
    assert set(got) == {"b", "c", "d", "e", "f"}
    assert got["b"][0] == "Forte" and got["c"][0] == "Non significative"
    assert got["d"][0] == "Modérée" and got["e"][0] == "Faible" and got["f"][1] == 0.0


def test_histogram_counts_sum_to_non_null_values(spark):
    df = _frame(spark)
    h = stats.histogram(df, "c", bins=7, by="g").collect()
    pdf = df.toPandas()
    for g, sub in pdf.groupby("g"):
        vals = sub["c"].dropna()
        rows = [r for r in h if r.group == g]
        assert sum(r.value_count for r in rows) == len(vals)
        counts, edges = np.histogram(vals, bins=7, range=(vals.min(), vals.max()))
        assert {r.bin: r.value_count for r in rows} == {i + 1: int(c) for i, c in enumerate(counts) if c}
    const = stats.histogram(df, "k", bins=5).collect()
    assert [(r.bin, r.value_count) for r in const] == [(1, 400)]


def test_describe_and_box_against_numpy(spark):
    df = _frame(spark)
    d = {r.column_name: r for r in stats.describe_numeric(df, ["a", "b", "c"]).collect()}
    pdf = df.toPandas()
    for c in "abc":
        v = pdf[c].dropna().to_numpy()
        assert d[c]["count"] == len(v)
        assert d[c].q25 == pytest.approx(np.percentile(v, 25), rel=1e-12)
        assert d[c].q75 == pytest.approx(np.percentile(v, 75), rel=1e-12)
        assert d[c].std == pytest.approx(np.std(v, ddof=1), rel=1e-9)
    box = {r.g: r for r in stats.box_stats(df, "a", "g").collect()}
    for g, sub in pdf.groupby("g"):
        v = sub["a"].to_numpy()
        q1, q3 = np.percentile(v, [25, 75])
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        assert box[g].whisker_low == v[v >= lo].min() and box[g].whisker_high == v[v <= hi].max()
        assert box[g].outlier_count == int(((v < lo) | (v > hi)).sum())


def test_approx_quantiles_rank_within_bound(spark):
    df = _frame(spark, n=3000)
    row = stats.approx_quantiles(df, ["a"]).first()
    v = np.sort(df.toPandas()["a"].to_numpy())
    n = len(v)
    for q, got in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75), (0.95, row.q95)):
        assert got in set(v)
        target = math.ceil(q * n)
        lo = np.searchsorted(v, got, side="left") + 1
        hi = np.searchsorted(v, got, side="right")
        assert lo - 0.001 * n - 1 <= target <= hi + 0.001 * n + 1


def test_hexbin_counts_every_point_once(spark):
    df = _frame(spark).select(F.col("a").alias("longitude"), F.col("c").alias("latitude"))
    cells = stats.hexbin_density(df, gridsize=10).collect()
    assert sum(r.quake_count for r in cells) == df.where("latitude is not null and not isnan(latitude)").count()


def test_sigma_and_threshold(spark):
    rows = [(i, "s", None, float(i % 5)) for i in range(50)] + [(99, "s", None, 100.0), (100, "s", None, None)]
    df = spark.createDataFrame(rows, "obs_id long, station_id string, date date, avg_temp double")
    out = anomalies.sigma_outliers(df).collect()
    assert [r.obs_id for r in out] == [99] and out[0].outlier_count == 1
    assert out[0].outlier_pct == pytest.approx(100 / 51)
    assert anomalies.threshold_anomalies(df, threshold=-1).count() == 51
