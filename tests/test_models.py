"""Models: exact least squares, held-out forecast accuracy and textbook climate classes."""

import math

import numpy as np
from pyspark.sql import functions as F

from wxetl.operators import models, timeseries
from wxetl.operators.timeseries import station_monthly_normals
from wxetl.schemas import CLEAN_READINGS


def _series(spark, station, years, tavg, prcp, tmin=None, tmax=None):
    rows = []
    for y in years:
        for m in range(1, 13):
            t = tavg(y, m)
            rows.append((y, m, t, tmin(y, m) if tmin else None, tmax(y, m) if tmax else None, prcp(y, m),
                         None, None, None, station))
    return spark.createDataFrame(rows, CLEAN_READINGS)


def test_least_squares_matches_numpy(spark):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(200):
        lo, hi = float(rng.uniform(-20, 10)), float(rng.uniform(10, 35))
        t = None if i % 10 == 0 else float(0.3 + 0.45 * lo + 0.52 * hi + rng.normal(0, 0.5))
        rows.append((2000 + i // 12, i % 12 + 1, t, lo, hi, None, None, None, None, "S"))
    df = spark.createDataFrame(rows, CLEAN_READINGS)
    a, b, c = models.fit_tavg_from_extremes(df)
    train = np.array([(r[3], r[4], r[2]) for r in rows if r[2] is not None], dtype=np.float32).astype(float)
    X = np.column_stack([np.ones(len(train)), train[:, 0], train[:, 1]])
    want = np.linalg.lstsq(X, train[:, 2], rcond=None)[0]
    assert np.allclose([a, b, c], want, rtol=1e-9, atol=1e-9)
    preds = models.tavg_imputation(df).collect()
    assert len(preds) == 20


def test_one_wrong_year_does_not_hide_the_other_stations(spark):
    rows = [(2020 + (m > 12), (m - 1) % 12 + 1, 5.0, None, None, 1.0, None, None, None, s) for s in "abcd" for m in range(1, 16 - (s == "d"))]
    rows.append((2921, 3, 5.0, None, None, 1.0, None, None, None, "c"))
    deduped = spark.createDataFrame(rows, CLEAN_READINGS)
    got = {r.station_id: (r.year, r.month) for r in models.next_month_forecast(deduped).collect()}
    assert got == {s: (2021, 4) for s in "abcd"}
    behind = {r.station_id: r.months_behind for r in timeseries.station_reporting_latency(deduped).collect()}
    assert behind == {"a": 0, "b": 0, "c": 0, "d": 1}


def test_forecast_beats_climatology_free_guess_on_held_out_month(spark):
    def tavg(y, m):
        return 10 + 10 * math.sin((m - 4) / 12 * 2 * math.pi) + 0.02 * (y - 1990)

    df = _series(spark, "S", range(1980, 2021), tavg, lambda y, m: 50.0 + m)
    held = df.filter(~((F.col("year") == 2020) & (F.col("month") == 12)))
    fc = models.next_month_forecast(held).collect()
    assert [(r.year, r.month) for r in fc] == [(2020, 12)]
    err = abs(fc[0].tavg_forecast - tavg(2020, 12))
    assert err < 1.0 and err < abs(tavg(2020, 11) - tavg(2020, 12))
    assert abs(fc[0].prcp_forecast - 62.0) < 1e-9


def test_textbook_climate_classes(spark):
    profiles = [
        ("RAIN", lambda y, m: 27.0, lambda y, m: 200.0),
        ("DESERT", lambda y, m: 30.0, lambda y, m: 2.0),
        ("ICE", lambda y, m: -30.0 + m, lambda y, m: 5.0),
        ("MARINE", lambda y, m: 10 + 7 * math.sin((m - 4) / 12 * 2 * math.pi), lambda y, m: 70.0),
    ]
    df = None
    for name, t, p in profiles:
        part = _series(spark, name, range(1991, 2021), t, p)
        df = part if df is None else df.unionByName(part)
    normals = station_monthly_normals(df)
    lat = spark.createDataFrame([(n, 45.0) for n, _, _ in profiles], "id string, latitude double")
    got = {r.station_id: r.climate_class for r in models.climate_classification(normals, lat).collect()}
    assert got == {"RAIN": "Af", "DESERT": "BWh", "ICE": "EF", "MARINE": "Cfb"}


def test_kmeans_separates_climate_types(spark):
    profiles = {
        "RAIN": (lambda y, m: 27.0 + 0.1 * (m % 2), lambda y, m: 200.0 + m),
        "DESERT": (lambda y, m: 30.0 + 0.1 * (m % 3), lambda y, m: 2.0 + 0.1 * m),
        "ICE": (lambda y, m: -30.0 + m, lambda y, m: 5.0),
    }
    df = None
    for name, (t, p) in profiles.items():
        for i in range(4):
            part = _series(spark, f"{name}{i}", range(1991, 2021), lambda y, m, t=t, i=i: t(y, m) + 0.05 * i, p)
            df = part if df is None else df.unionByName(part)
    got = {r.station_id: r.cluster for r in models.climate_kmeans(station_monthly_normals(df), k=3).collect()}
    for name in profiles:
        assert len({got[f"{name}{i}"] for i in range(4)}) == 1, name
    assert len({got[f"{name}0"] for name in profiles}) == 3


def test_anomaly_scores_flag_placeholder_values(spark):
    df = _series(spark, "S", range(1990, 2020), lambda y, m: 10.0 + (y % 3) * 0.5 + m, lambda y, m: 50.0)
    bad = spark.createDataFrame([(2020, 6, 9999.0, None, None, None, None, None, None, "S")], CLEAN_READINGS)
    scores = models.reading_anomaly_scores(df.unionByName(bad)).collect()
    flagged = {(r.year, r.month) for r in scores if r.is_unusual}
    assert flagged == {(2020, 6)}


def test_every_reading_is_scored(spark):
    short = _series(spark, "S", range(2018, 2020), lambda y, m: 10.0 + (y - 2018) * 50, lambda y, m: 50.0)
    scores = models.reading_anomaly_scores(short).collect()
    assert len(scores) == 24
    assert all(r.score is not None and r.is_unusual for r in scores)


def test_a_sudden_shift_is_found_where_it_happened(spark):
    df = _series(spark, "S", range(1980, 2010), lambda y, m: (y % 2) * 0.1 + (2.0 if y >= 1995 else 0.0), lambda y, m: 5.0)
    (row,) = timeseries.station_break_detection(df).collect()
    assert (row.n_years, row.break_year) == (30, 1995)
    assert abs(row.shift - 2.0) < 0.05
    flat = _series(spark, "F", range(1980, 2010), lambda y, m: 1.0, lambda y, m: 5.0)
    assert timeseries.station_break_detection(flat).count() == 0


def test_precipitation_percentiles_of_one_calendar_month(spark):
    rain = {2001: 10.0, 2002: 30.0, 2003: 10.0, 2004: 50.0}
    df = _series(spark, "S", range(2001, 2005), lambda y, m: 1.0, lambda y, m: rain[y])
    got = {r.year: (r.n_years, r.rank, r.percentile) for r in timeseries.precipitation_percentile_months(df).filter("month = 6").collect()}
    assert got == {2001: (4, 1, 25.0), 2002: (4, 3, 62.5), 2003: (4, 1, 25.0), 2004: (4, 4, 87.5)}
