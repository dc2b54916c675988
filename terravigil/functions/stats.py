"""Statistics as column expressions that never raise under ANSI mode.

Spark's ``corr`` divides by zero on a constant column when ANSI mode is on;
these forms return null instead.  All are ordinary aggregate expressions, so
Spark computes them with partial (map-side) aggregation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null, so that statistics skip it like a missing value."""
    x = _col(c)
    return F.when(~F.isnan(x), x)


def pearson(y: Column | str, x: Column | str) -> Column:
    """Pearson r over rows where both sides are non-null.

    Null for fewer than two such rows or when either side is constant.
    """
    yy, xx = _col(y), _col(x)
    return F.try_divide(F.regr_sxy(yy, xx),
                        F.sqrt(F.regr_sxx(yy, xx) * F.regr_syy(yy, xx)))


def ols_slope(y: Column | str, x: Column | str) -> Column:
    """Least-squares slope of ``y`` on ``x``; null when ``x`` does not vary."""
    yy, xx = _col(y), _col(x)
    return F.try_divide(F.regr_sxy(yy, xx), F.regr_sxx(yy, xx))


# Below this point the series of erf is used, above it the continued fraction of erfc.
ERFC_SPLIT = 2.0
ERFC_TERMS = 50


def erfc_nonneg(x: Column) -> Column:
    """Complementary error function for x >= 0 as a column expression.

    Its relative error stays below 1e-12, however small the result.
    """
    bell = F.exp(-(x * x))
    series, fraction = F.lit(1.0), x
    for k in range(ERFC_TERMS, 0, -1):
        series = F.lit(1.0) + series * x * x * F.lit(2.0 / (2 * k + 1))
        fraction = x + F.lit(k / 2.0) / fraction
    below = F.lit(1.0) - F.lit(2 / math.sqrt(math.pi)) * x * bell * series
    return F.when(x < ERFC_SPLIT, below).otherwise(bell / (F.lit(math.sqrt(math.pi)) * fraction))


def two_sided_normal_p(z: Column | str) -> Column:
    """Two-sided tail probability P(|Z| >= |z|) of a standard normal."""
    az = F.abs(_col(z))
    return F.when(F.isnull(az), None).when(
        az == float("inf"), F.lit(0.0)).otherwise(erfc_nonneg(az / F.lit(math.sqrt(2.0))))


def rounded_mean(c: Column | str, places: int) -> Column:
    """Mean rounded half-even to ``places`` decimals, computed exactly.

    Readings are summed as decimals, so a mean that sits on a rounding tie is
    rounded the same way whatever order the partial sums arrive in.
    """
    return F.bround(F.avg(_col(c).cast("decimal(38,10)")), places).cast("double")


def exact_sum(c: Column | str) -> Column:
    """Sum of readings computed on decimals, so a total is exact and the
    same whatever order partial sums meet in; returned as a double."""
    return F.sum(_col(c).cast("decimal(38,10)")).cast("double")
