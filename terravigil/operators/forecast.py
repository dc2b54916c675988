"""Station temperature forecasts from a seasonal model.

A station's daily mean is modelled as a level, a slow trend and a yearly wave with
one overtone.  Spark adds up, per station, the products that a least-squares fit
needs; what is left is one small linear system per station.  Stations with few
training days lean towards the wave of the whole network.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAYS_PER_YEAR = 365.2425
#: Training days at which a station's own readings weigh as much as the network's model.
PRIOR_DAYS = 10.0
#: The trend, in decades, is held back further: short series can't tell it from weather.
PRIOR_TREND = 5_000.0
MODEL = "station_id string, training_days long, mean double, weights array<double>"


def _terms(cutoff: date) -> list[Column]:
    """What a day contributes: a constant, decades before the cutoff, and the waves of its season."""
    days = F.datediff("date", F.lit(cutoff))
    angle = F.lit(2 * np.pi / DAYS_PER_YEAR) * days
    return [F.lit(1.0), days / (10 * DAYS_PER_YEAR), F.cos(angle), F.sin(angle), F.cos(2 * angle), F.sin(2 * angle)]


def train(daily: DataFrame, cutoff: date) -> DataFrame:
    """One row per station with a training day, that is one before ``cutoff``.

    ``daily`` has ``station_id``, ``date`` and ``avg_daily_temp``; rows without a
    temperature are skipped.  ``weights`` holds the network's model for the difference
    from the station's mean, corrected by what the station's own days say.
    """
    terms = _terms(cutoff)
    size = len(terms)
    rows = daily.where((F.col("date") < F.lit(cutoff)) & F.col("avg_daily_temp").isNotNull()).select(
        "station_id", F.col("avg_daily_temp").alias("y"), *[term.alias(f"x{i}") for i, term in enumerate(terms)])
    products = [F.sum(F.col(f"x{i}") * F.col(f"x{j}")) for i in range(size) for j in range(size)]
    sums = rows.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("training_days"), F.avg("y").alias("mean"), F.array(*products).alias("xx"),
        F.array(*[F.sum(F.col(f"x{i}") * F.col("y")) for i in range(size)]).alias("xy"))
    # About the station's mean, so that the network's model is one of differences.
    apart = F.zip_with("xy", F.slice("xx", 1, size), lambda xy, x: xy - x * F.col("mean"))
    sums = sums.withColumn("xy", apart)
    whole = sums.agg(*[F.sum(F.col("xx")[i]).alias(f"xx{i}") for i in range(size * size)],
                     *[F.sum(F.col("xy")[i]).alias(f"xy{i}") for i in range(size)]).first()
    held = np.diag([PRIOR_DAYS, PRIOR_TREND, *[PRIOR_DAYS] * (size - 2)])
    shared = np.zeros(size)
    if whole[0] is not None:
        shared = np.linalg.solve(np.reshape(whole[:size * size], (size, size)) + held, whole[size * size:])

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = np.stack(batch.xx.to_numpy()).reshape(-1, size, size) if len(batch) else np.zeros((0, size, size))
            right = np.stack(batch.xy.to_numpy()) if len(batch) else np.zeros((0, size))
            weights = np.linalg.solve(own + held, (right + held @ shared)[..., None])[..., 0]
            yield batch[["station_id", "training_days", "mean"]].assign(weights=list(weights))

    return sums.mapInPandas(solve, MODEL)


def forecast(daily: DataFrame, model: DataFrame, cutoff: date) -> DataFrame:
    """Measured and predicted mean temperature of each station and day from ``cutoff`` on.

    A station that the model doesn't know has no prediction.
    """
    predicted = F.col("mean") + sum((F.col("weights")[i] * term for i, term in enumerate(_terms(cutoff))), F.lit(0.0))
    return (daily.where(F.col("date") >= F.lit(cutoff)).join(model, "station_id", "left")
            .select("station_id", "date", F.col("avg_daily_temp").alias("actual_temp"),
                    predicted.alias("predicted_temp")))
