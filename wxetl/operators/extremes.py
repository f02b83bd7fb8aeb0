"""How much a station's extreme months can bring: return levels of precipitation."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PERIODS = (10, 50, 100)


def skewness_of_shape(shape: float) -> float:
    """The third L-moment ratio of an extreme-value distribution; it falls as the shape grows."""
    if abs(shape) < 1e-12:
        return 2 * math.log(3) / math.log(2) - 3
    return 2 * math.expm1(-shape * math.log(3)) / math.expm1(-shape * math.log(2)) - 3


def shape_of_skewness(skewness: float) -> float:
    """The shape whose L-moment ratio is ``skewness``, found by halving its range."""
    low, high = -1.0, 64.0
    while True:
        middle = (low + high) / 2
        if middle in (low, high):
            return high
        if skewness_of_shape(middle) > skewness:
            low = middle
        else:
            high = middle


def quantile(mean: float, scale: float, shape: float, probability: float) -> float:
    """A quantile of the extreme-value distribution with these first two L-moments and shape."""
    log_y = math.log(-math.log(probability))
    if abs(shape) < 1e-9:
        return mean - scale * (log_y + 0.5772156649015329) / math.log(2)
    return mean + scale * math.expm1(shape * log_y - math.lgamma(1 + shape)) / math.expm1(-shape * math.log(2))


def _levels(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for stations in batches:
        rows = []
        for s in stations.itertuples(index=False):
            shape = shape_of_skewness(s.l3 / s.l2)
            rows.append((s.station_id, s.n_years, *[quantile(s.l1, s.l2, shape, 1 - 1 / t) for t in PERIODS]))
        yield pd.DataFrame(rows, columns=["station_id", "n_years", *[f"level_{t}" for t in PERIODS]])


def rainfall_return_levels(deduped: DataFrame, min_years: int = 20) -> DataFrame:
    """The monthly precipitation exceeded on average once in 10, 50 and 100 years.

    For each station with enough complete years, the generalised extreme-value distribution
    is fitted to the wettest month of every year by its first three L-moments. Stations whose
    yearly maxima are all equal but for the largest, or the smallest, have no such fit.
    """
    finite = F.col("prcp").isNotNull() & ~F.isnan("prcp") & (F.abs("prcp") != float("inf"))
    years = (
        deduped.filter(finite)
        .groupBy("station_id", "year")
        .agg(F.count(F.lit(1)).alias("months"), F.max(F.col("prcp").cast("double")).alias("wettest"))
        .filter("months = 12")
    )
    maxima = years.groupBy("station_id").agg(F.array_sort(F.collect_list("wettest")).alias("x")).withColumn("n", F.size("x"))
    spread = (F.element_at("x", -2) > F.element_at("x", 1)) & (F.element_at("x", -1) > F.element_at("x", 2))
    n, place = F.col("n"), F.posexplode("x").alias("i", "value")
    ranked = maxima.filter(F.col("n") >= max(min_years, 3)).filter(spread).select("station_id", "n", place)
    i, value = F.col("i"), F.col("value")
    b1 = F.avg(value * i / (n - 1))
    b2 = F.avg(value * i * (i - 1) / ((n - 1) * (n - 2)))
    b0 = F.avg(value)
    moments = ranked.groupBy("station_id", F.col("n").alias("n_years")).agg(
        b0.alias("l1"), (2 * b1 - b0).alias("l2"), (6 * b2 - 6 * b1 + b0).alias("l3")
    )
    return moments.mapInPandas(_levels, "station_id string, n_years int, " + ", ".join(f"level_{t} double" for t in PERIODS))
