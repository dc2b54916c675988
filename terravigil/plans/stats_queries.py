"""Named queries of descriptive statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from terravigil.operators import stats, summaries
from terravigil.operators.cleaning import with_region
from terravigil.plans import tables
from terravigil.session import work_dir

QUANTILE_MEASURES = ("avg_temp", "max_temp", "min_temp", "precipitation", "avg_wind_speed")


def approx_weather_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles and 95th percentile of weather measures."""
    return stats.approx_quantiles(tables.silver_weather(spark, tables_dir), QUANTILE_MEASURES)


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairwise-complete correlations between weather measures, long form."""
    return stats.correlation_matrix(tables.silver_weather(spark, tables_dir))


def correlation_significance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather-measure correlations labelled by strength and significance."""
    return stats.correlation_significance(correlation_matrix(spark, tables_dir))


def numeric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and quartiles of raw weather columns."""
    return stats.describe_numeric(tables.load(spark, tables_dir, tables.WEATHER_OBS))


def value_histogram(spark: SparkSession, tables_dir: str, col: str = "magnitude",
                    bins: int = 30, by: str | None = "region") -> DataFrame:
    """Histogram of an earthquake measure, per region or another column, or overall."""
    quakes = tables.silver_quakes(spark, tables_dir)
    return stats.histogram(with_region(quakes), col, bins=bins, by=by)


def box_plot_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot figures of temperature per station."""
    return stats.box_stats(tables.silver_weather(spark, tables_dir), "avg_temp", "station_id")


def hexbin_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earthquake counts in hexagonal longitude-latitude cells."""
    return stats.hexbin_density(tables.silver_quakes(spark, tables_dir))


def magnitude_density_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Magnitude-weighted earthquake density on a one-degree grid."""
    return stats.magnitude_density(tables.silver_quakes(spark, tables_dir))


def weather_period_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature quantiles and station counts of every month, year and the whole span, from
    stored daily summaries."""
    root = work_dir(spark, "weather-summaries")
    summaries.add_summaries(tables.silver_weather(spark, tables_dir), root, "r1")
    return summaries.calendar_summaries(summaries.read_summaries(spark, root))


# ---------------------------------------------------------------- reference SQL

def _clean(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


def _correlation_pairs_sql(cols) -> str:
    """One SELECT per unordered pair, mirrored, over the silver weather CTE."""
    parts = []
    for i, x in enumerate(cols):
        for y in cols[i:]:
            a, b = _clean(x), _clean(y)
            if x == y:
                r = (f"CASE WHEN regr_count({b}, {a}) >= 2 AND regr_sxx({b}, {a}) > 0 "
                     f"THEN 1.0 END")
            else:
                r = (f"regr_sxy({b}, {a}) / nullif(sqrt(regr_sxx({b}, {a}) * "
                     f"regr_syy({b}, {a})), 0)")
            n = f"regr_count({b}, {a})"
            parts.append(f"SELECT '{x}' AS x, '{y}' AS y, {r} AS r, {n} AS n FROM w")
            if x != y:
                parts.append(f"SELECT '{y}' AS x, '{x}' AS y, {r} AS r, {n} AS n FROM w")
    return "\nUNION ALL\n".join(parts)


_MATRIX_SQL = _correlation_pairs_sql(stats.WEATHER_MEASURES)

CORRELATION_MATRIX_SQL = tables.with_silver(_MATRIX_SQL)

# The complementary error function: by the series of erf for small u, else by its integral over
# a quarter circle, whose midpoint sum converges fast.
_ERFC_SQL = """CASE WHEN u < 1
  THEN 1 - 2 / sqrt(pi()) * list_sum(list_transform(range(0, 25), lambda k: pow(-1, k) * pow(u, 2 * k + 1) / (factorial(CAST(k AS INTEGER)) * (2 * k + 1))))
  ELSE list_sum(list_transform(range(0, 400), lambda k: exp(-u * u / pow(sin((k + 0.5) * pi() / 800), 2)))) / 400 END"""

CORRELATION_SIGNIFICANCE_SQL = tables.with_silver(f"""
WITH m AS ({_MATRIX_SQL}),
s AS (SELECT *, abs(atanh(r) * sqrt(n - 3)) / sqrt(2.0) AS u FROM m
      WHERE x < y AND n > 3 AND r IS NOT NULL),
p AS (SELECT x, y, r, n, CASE WHEN abs(r) >= 1 THEN 0.0 ELSE {_ERFC_SQL} END AS p_value FROM s)
SELECT x, y, r, n, p_value,
       CASE WHEN p_value > 0.05 THEN 'Non significative' WHEN abs(r) < 0.2 THEN 'Faible'
            WHEN abs(r) < 0.3 THEN 'Modérée' ELSE 'Forte' END AS label
FROM p
""")

_RAW_DOUBLE_COLUMNS = ("TMAX", "TMIN", "PRCP", "SNOW", "AWND", "LATITUDE", "LONGITUDE",
                       "humidity", "pressure")

NUMERIC_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count({_clean(f'"{c}"')}) AS "count",
       avg({_clean(f'"{c}"')}) AS mean, stddev_samp({_clean(f'"{c}"')}) AS std,
       min({_clean(f'"{c}"')}) AS "min", quantile_cont({_clean(f'"{c}"')}, 0.25) AS q25,
       quantile_cont({_clean(f'"{c}"')}, 0.5) AS q50, quantile_cont({_clean(f'"{c}"')}, 0.75) AS q75,
       max({_clean(f'"{c}"')}) AS "max"
FROM weather_obs""" for c in _RAW_DOUBLE_COLUMNS)

VALUE_HISTOGRAM_SQL = tables.with_silver(f"""
WITH g AS (SELECT {tables.REGION_SQL} AS grp, magnitude AS v FROM q
           WHERE magnitude IS NOT NULL AND NOT isnan(magnitude)),
e AS (SELECT grp, min(v) AS lo, max(v) AS hi FROM g GROUP BY 1),
b AS (SELECT g.grp, lo, hi,
             CASE WHEN hi > lo THEN least(CAST((CAST(round((v - lo) * 1e9) AS HUGEINT) * 30)
                                // CAST(round((hi - lo) * 1e9) AS HUGEINT) AS INTEGER) + 1, 30)
                  ELSE 1 END AS bin
      FROM g JOIN e USING (grp))
SELECT grp AS "group", bin, lo + (bin - 1) * ((hi - lo) / 30.0) AS bin_start,
       lo + bin * ((hi - lo) / 30.0) AS bin_end, count(*) AS value_count
FROM b GROUP BY grp, bin, lo, hi
""", weather=False, quakes=True)

BOX_PLOT_STATS_SQL = tables.with_silver("""
WITH v AS (SELECT station_id, avg_temp AS v FROM w WHERE avg_temp IS NOT NULL AND NOT isnan(avg_temp)),
qq AS (SELECT station_id, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
              quantile_cont(v, 0.75) AS q3 FROM v GROUP BY 1),
j AS (SELECT v.*, q1, median, q3, q1 - (q3 - q1) * 1.5 AS lo, q3 + (q3 - q1) * 1.5 AS hi
      FROM v JOIN qq USING (station_id))
SELECT station_id, q1, median, q3, min(v) FILTER (WHERE v >= lo) AS whisker_low,
       max(v) FILTER (WHERE v <= hi) AS whisker_high,
       count(*) FILTER (WHERE v < lo OR v > hi) AS outlier_count
FROM j GROUP BY station_id, q1, median, q3
""")

MAGNITUDE_DENSITY_GRID_SQL = tables.with_silver(f"""
SELECT CAST(floor(latitude / 1.0) AS INTEGER) AS cell_lat,
       CAST(floor(longitude / 1.0) AS INTEGER) AS cell_lon,
       count(*) AS quake_count, {tables.exact_sum_sql("magnitude")} AS magnitude_sum
FROM q GROUP BY 1, 2
""", weather=False, quakes=True)
