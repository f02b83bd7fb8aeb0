"""Models learned from the station series: imputation, climate types, unusual readings
and next-month forecasts. Fitting runs as Spark aggregations (or Spark ML); only model
coefficients, never rows, reach the driver."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxetl.functions.values import counted, index_month, index_year, month_index, value_or_null
from wxetl.operators.timeseries import newest_month


# Least-squares imputation of tavg from tmin and tmax
def fit_tavg_from_extremes(deduped: DataFrame) -> tuple[float, float, float]:
    """Exact least-squares coefficients (a, b, c) of tavg = a + b*tmin + c*tmax.

    Two passes of aggregation: means, then centred cross-products, which keeps the 2x2
    normal equations well conditioned; the solve itself is on the driver.
    """
    rows = deduped.filter(counted("tavg") & counted("tmin") & counted("tmax")).select(
        F.col("tavg").cast("double").alias("y"),
        F.col("tmin").cast("double").alias("x1"),
        F.col("tmax").cast("double").alias("x2"),
    )
    my, m1, m2, n = rows.agg(F.avg("y"), F.avg("x1"), F.avg("x2"), F.count(F.lit(1))).first()
    if not n:
        raise ValueError("no training rows with tavg, tmin and tmax")
    d1, d2, dy = F.col("x1") - m1, F.col("x2") - m2, F.col("y") - my
    s11, s12, s22, s1y, s2y = rows.agg(
        F.sum(d1 * d1), F.sum(d1 * d2), F.sum(d2 * d2), F.sum(d1 * dy), F.sum(d2 * dy)
    ).first()
    b, c = np.linalg.lstsq(np.array([[s11, s12], [s12, s22]]), np.array([s1y, s2y]), rcond=None)[0]
    return float(my - b * m1 - c * m2), float(b), float(c)


def tavg_imputation(deduped: DataFrame) -> DataFrame:
    """Predicted tavg for rows that lack it but have both tmin and tmax."""
    a, b, c = fit_tavg_from_extremes(deduped)
    gaps = deduped.filter(~counted("tavg") & counted("tmin") & counted("tmax"))
    pred = F.lit(a) + F.lit(b) * F.col("tmin").cast("double") + F.lit(c) * F.col("tmax").cast("double")
    return gaps.select("station_id", "year", "month", pred.alias("tavg_pred"))


# Monthly climate profiles of stations
def monthly_profiles(normals: DataFrame) -> DataFrame:
    """Stations with a normal tavg and prcp for all twelve months, as ordered arrays."""
    complete = normals.filter(F.col("normal_tavg").isNotNull() & F.col("normal_prcp").isNotNull())
    grouped = complete.groupBy("station_id").agg(
        F.array_sort(F.collect_list(F.struct("month", "normal_tavg", "normal_prcp"))).alias("m")
    )
    return grouped.filter(F.size("m") == 12).select(
        "station_id",
        F.transform("m", lambda x: x["normal_tavg"]).alias("t"),
        F.transform("m", lambda x: x["normal_prcp"]).alias("p"),
    )


def climate_kmeans(normals: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """Cluster stations by their standardised twelve monthly tavg and prcp normals."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler
    from pyspark.ml.functions import array_to_vector

    profiles = monthly_profiles(normals)
    features = profiles.select(
        "station_id",
        F.concat("t", "p").alias("raw"),
        F.aggregate("t", F.lit(0.0), lambda acc, x: acc + x).alias("_t"),
        F.aggregate("p", F.lit(0.0), lambda acc, x: acc + x).alias("annual_prcp"),
    ).withColumn("features_raw", array_to_vector("raw"))
    scaled = StandardScaler(inputCol="features_raw", outputCol="features", withMean=True, withStd=True).fit(features)
    data = scaled.transform(features)
    n = data.count()
    model = KMeans(k=max(1, min(k, n)), seed=seed, featuresCol="features", predictionCol="cluster").fit(data)
    return model.transform(data).select(
        "station_id",
        F.col("cluster").cast("int").alias("cluster"),
        (F.col("_t") / 12).alias("annual_tavg"),
        "annual_prcp",
    )


def climate_classification(normals: DataFrame, latitudes: DataFrame) -> DataFrame:
    """Köppen-Geiger class of each station from its monthly normals.

    Arid (B) when annual precipitation is below ten times the dryness threshold, else by
    temperature: tropical (A, coldest month >= 18 C), polar (E, warmest month < 10 C),
    temperate (C, coldest month > 0 C) or continental (D). Summer is April to September
    in the north and October to March in the south; stations without a latitude are
    taken as northern.
    """
    p = monthly_profiles(normals).join(
        latitudes.select(F.col("id").alias("station_id"), "latitude"), "station_id", "left"
    )
    north = F.coalesce(F.col("latitude") >= 0, F.lit(True))
    summer_idx = F.when(north, F.array(*[F.lit(i) for i in range(3, 9)])).otherwise(
        F.array(*[F.lit(i) for i in (9, 10, 11, 0, 1, 2)])
    )
    winter_idx = F.when(north, F.array(*[F.lit(i) for i in (9, 10, 11, 0, 1, 2)])).otherwise(
        F.array(*[F.lit(i) for i in range(3, 9)])
    )

    def pick(arr, idx):
        return F.transform(idx, lambda i: F.element_at(arr, i + 1))

    def total(arr):
        return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)

    x = p.select(
        "station_id",
        "t",
        "p",
        (total("t") / 12).alias("mat"),
        total("p").alias("map"),
        F.array_max("t").alias("thot"),
        F.array_min("t").alias("tcold"),
        F.array_min("p").alias("pdry"),
        pick(F.col("p"), summer_idx).alias("ps"),
        pick(F.col("p"), winter_idx).alias("pw"),
    )
    psum, pwin = total("ps"), total("pw")
    threshold = (
        F.when(pwin >= 0.7 * F.col("map"), 2 * F.col("mat"))
        .when(psum >= 0.7 * F.col("map"), 2 * F.col("mat") + 28)
        .otherwise(2 * F.col("mat") + 14)
    )
    arid = F.col("map") < 10 * threshold
    b_class = F.concat(
        F.lit("B"),
        F.when(F.col("map") < 5 * threshold, "W").otherwise("S"),
        F.when(F.col("mat") >= 18, "h").otherwise("k"),
    )
    a_class = F.concat(
        F.lit("A"),
        F.when(F.col("pdry") >= 60, "f").when(F.col("pdry") >= 100 - F.col("map") / 25, "m").otherwise("w"),
    )
    e_class = F.when(F.col("thot") > 0, "ET").otherwise("EF")
    seasonal = (
        F.when((F.array_min("ps") < 40) & (F.array_min("ps") < F.array_max("pw") / 3), "s")
        .when(F.array_min("pw") < F.array_max("ps") / 10, "w")
        .otherwise("f")
    )
    warm_months = F.size(F.filter("t", lambda v: v >= 10))
    heat = (
        F.when(F.col("thot") >= 22, "a")
        .when(warm_months >= 4, "b")
        .when(F.col("tcold") > -38, "c")
        .otherwise("d")
    )
    cd_class = F.concat(F.when(F.col("tcold") > 0, "C").otherwise("D"), seasonal, heat)
    klass = (
        F.when(arid, b_class)
        .when(F.col("tcold") >= 18, a_class)
        .when(F.col("thot") < 10, e_class)
        .otherwise(cd_class)
    )
    return x.select(
        "station_id",
        klass.alias("climate_class"),
        F.substring(klass, 1, 1).alias("climate_group"),
        "mat",
        "map",
        "thot",
        "tcold",
    )


# Unusual readings
def _middle(ordered: Column) -> Column:
    """The median of a sorted array."""
    n = F.size(ordered)
    low, high = F.get(ordered, F.floor((n - 1) / 2).cast("int")), F.get(ordered, F.floor(n / 2).cast("int"))
    return low * 0.5 + high * 0.5


def reading_anomaly_scores(
    deduped: DataFrame, min_years: int = 5, limit: float = 3.5, usual_spread: float = 2.0
) -> DataFrame:
    """Robust z-score of every reading's tavg against its station and calendar month.

    The normal is the median of the station's tavg for that month over all years and the
    spread the scaled median absolute deviation, so gross errors in the history (such as
    9999 placeholders) do not hide themselves by inflating the spread. Months with fewer than
    ``min_years`` years or without any spread take the mean spread of the station's other
    months, and stations that have none ``usual_spread`` degrees, so every reading is scored.
    """
    values = deduped.filter(counted("tavg")).dropna(subset=["station_id", "month"]).select(
        "station_id", "year", "month", F.col("tavg").cast("double").alias("x")
    )
    # A station's series is short, so it moves once and stays together for all further steps.
    history = F.sort_array(F.collect_list(F.struct("x", "year")))
    months = values.repartition("station_id").groupBy("station_id", "month").agg(history.alias("history"))
    centred = months.withColumn("median", _middle(F.col("history.x")))
    departures = F.transform("history.x", lambda x: F.abs(x - F.col("median")))
    own = centred.withColumn("mad", _middle(F.sort_array(departures)) * 1.4826)
    own = own.withColumn("mad", F.when((F.col("mad") > 0) & (F.size("history") >= min_years), F.col("mad")))
    wider = F.avg("mad").over(Window.partitionBy("station_id"))
    spread = own.withColumn("mad", F.coalesce("mad", wider, F.lit(usual_spread)))
    scored = spread.select("station_id", "month", "median", "mad", F.inline("history"))
    z = (F.col("x") - F.col("median")) / F.col("mad")
    return scored.select(
        "station_id",
        "year",
        "month",
        F.col("x").alias("tavg"),
        F.col("median").alias("expected_tavg"),
        F.col("mad").alias("spread"),
        z.alias("score"),
        (F.abs(z) > limit).alias("is_unusual"),
    )


# Next-month forecast
def next_month_forecast(
    deduped: DataFrame, recent_months: int = 3, persistence: float = 0.5, active_within: int = 12
) -> DataFrame:
    """Forecast each active station's next month from its climatology and recent anomaly.

    tavg: the station's mean tavg for the target calendar month plus ``persistence``
    times its mean anomaly over its last ``recent_months`` months; prcp: the station's
    mean prcp for the target calendar month. The next month is the same for all stations: the
    one after that in which most of them last reported; readings dated later don't count. A
    station is active when its latest month lies within ``active_within`` months of it.
    """
    newest = newest_month(deduped)
    rows = deduped.withColumn("_idx", month_index("year", "month")).filter(F.col("_idx") <= F.lit(newest))
    clim = rows.groupBy("station_id", "month").agg(
        F.avg(value_or_null("tavg").cast("double")).alias("clim_tavg"),
        F.avg(value_or_null("prcp").cast("double")).alias("clim_prcp"),
        F.count(value_or_null("tavg")).alias("n_years"),
    )
    latest = rows.groupBy("station_id").agg(F.max("_idx").alias("_last"))
    if newest is None:
        return deduped.sparkSession.createDataFrame(
            [], "station_id string, year int, month int, tavg_forecast double, prcp_forecast double, n_years long"
        )
    active = latest.filter(F.col("_last") >= newest - active_within + 1)
    recent = (
        rows.join(active, "station_id")
        .filter(F.col("_idx") > F.col("_last") - recent_months)
        .join(clim, ["station_id", "month"])
        .groupBy("station_id")
        .agg(F.avg(value_or_null("tavg").cast("double") - F.col("clim_tavg")).alias("_anom"))
    )
    target = active.select(
        "station_id",
        index_year(F.lit(newest + 1)).alias("year"),
        index_month(F.lit(newest + 1)).alias("month"),
    )
    joined = target.join(clim, ["station_id", "month"], "left").join(recent, "station_id", "left")
    return joined.select(
        "station_id",
        "year",
        "month",
        (F.col("clim_tavg") + persistence * F.coalesce(F.col("_anom"), F.lit(0.0))).alias("tavg_forecast"),
        F.col("clim_prcp").alias("prcp_forecast"),
        F.coalesce("n_years", F.lit(0)).alias("n_years"),
    )
