"""Approximate counts and percentiles within their error bounds, and the stratified
sample within its statistical bounds, against exact computations."""

import math
import os

from pyspark.sql import functions as F

from wxetl.operators import analytics as A
from wxetl.functions.values import counted
from wxetl.plans.raw_zone import RawZone
from tests.conftest import assert_same_rows


def _zone(spark, data_root):
    return RawZone.open(spark, os.path.join(data_root, "sf0.01"))


def test_approx_distinct_stations_within_bounds(spark, data_root):
    zone = _zone(spark, data_root)
    exact = {
        (r.country, r.year): r.n
        for r in A.join_stations(zone.readings, zone.countries)
        .groupBy("country", "year")
        .agg(F.count_distinct("station_id").alias("n"))
        .collect()
    }
    approx = {(r.country, r.year): r.approx_stations for r in A.approx_distinct_stations(zone.readings, zone.countries).collect()}
    assert set(approx) == set(exact)
    for key, n in exact.items():
        if n < 100:
            assert approx[key] == n, key
        else:
            assert abs(approx[key] - n) <= 0.1 * n, key


def test_approx_percentiles_rank_bound(spark, data_root):
    zone = _zone(spark, data_root)
    values = {}
    for r in A.join_stations(zone.deduped.filter(counted("tavg")), zone.countries).select("country", "tavg").collect():
        values.setdefault(r.country, []).append(r.tavg)
    for r in A.approx_tavg_percentiles(zone.deduped, zone.countries).collect():
        vals = sorted(values[r.country])
        n = len(vals)
        assert r.n_values == n
        for q, got in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9, (r.country, q)


def test_sample_is_reproducible_and_within_bounds(spark, data_root):
    zone = _zone(spark, data_root)
    f = 0.05
    base = A.join_stations(zone.clean.rows, zone.countries)
    sizes = {r.country: r["count"] for r in base.groupBy("country").count().collect()}
    first = A.sample_readings_per_country(zone.clean.rows, zone.countries, f, seed=7)
    again = A.sample_readings_per_country(zone.clean.rows, zone.countries, f, seed=7)
    assert_same_rows(first.collect(), again.collect(), rel=0.0)
    got = {r.country: r["count"] for r in first.groupBy("country").count().collect()}
    for country, n in sizes.items():
        k = got.get(country, 0)
        assert abs(k - n * f) <= 4 * math.sqrt(n * f * (1 - f)) + 1, country
