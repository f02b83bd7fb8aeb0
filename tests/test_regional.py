"""Grids, neighbours, return levels and station versions on small made-up stations."""

import math
import random
from statistics import median

import pytest

from wxetl.operators import extremes, regional
from wxetl.operators import stations as S
from wxetl.schemas import CLEAN_READINGS


def km(a, b):
    (la, lo), (lb, lp) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


PLACES = {
    "mid": (48.3, 11.6), "near": (48.9, 11.1), "same": (48.3, 11.6), "east": (0.2, 179.8), "west": (-0.3, -179.9),
    "pole": (89.7, 30.0), "south": (-90.0, 0.0), "point": (10.0, 20.0), "alone": (-45.5, 100.5), "line": (-17.0, 180.0),
}


@pytest.fixture(scope="module")
def locations(spark):
    return spark.createDataFrame([(k, *v) for k, v in PLACES.items()], "id string, latitude double, longitude double")


def test_every_grid_point_within_reach_is_served(spark, locations):
    got = {(r.station_id, r.grid_lat, r.grid_lon): r.distance_km for r in regional.served_grid_points(locations).collect()}
    want = {
        (k, lat, lon): km(p, (lat, lon))
        for k, p in PLACES.items()
        for lat in range(-89, 90)
        for lon in range(-180, 180)
        if km(p, (lat, lon)) <= 100
    }
    assert got.keys() == want.keys() and all(abs(got[k] - want[k]) < 1e-6 for k in got)
    assert ("east", 0, -180) in got and ("line", -17, -180) in got and ("south", -89, 0) not in got


def test_grid_values_are_weighted_by_distance(spark, locations):
    nan = float("nan")
    values = [("mid", 10.0, 5.0), ("near", 20.0, None), ("same", nan, 9.0), ("point", nan, None), ("alone", None, 3.0)]
    rows = [(2020, 1, t, None, None, p, None, None, None, s) for s, t, p in values]
    got = {(r.grid_lat, r.grid_lon): r for r in regional.interpolated_climate_grid(spark.createDataFrame(rows, CLEAN_READINGS), locations).collect()}
    r, at = got[(49, 11)], (49, 11)
    w = {s: 1 / km(PLACES[s], at) ** 2 for s in ("mid", "near", "same") if km(PLACES[s], at) <= 100}
    assert r.n_stations == len(w)
    assert r.tavg == pytest.approx((10 * w["mid"] + 20 * w["near"]) / (w["mid"] + w["near"]))
    assert r.prcp == pytest.approx(7.0)
    assert (10, 20) not in got and got[(-45, 100)].tavg is None and got[(-45, 100)].prcp == 3.0


def test_a_year_travels_to_a_grid_point_in_one_row(spark, locations):
    rows = [(2000, m, float(m), None, None, None if m % 2 else 5.0, None, None, None, "mid") for m in range(1, 13)]
    grid = regional.interpolated_climate_grid(spark.createDataFrame(rows, CLEAN_READINGS), locations)
    # Plans are printed from the result down: months are unpacked after the move.
    plan = grid._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Generate inline") < plan.index("Exchange hashpartitioning(grid_lat")
    got = {(r.month, round(r.tavg, 9), r.prcp) for r in grid.collect()}
    assert got == {(m, float(m), None if m % 2 else 5.0) for m in range(1, 13)}


def test_neighbours_share_a_month_and_a_region(spark, locations):
    rng = random.Random(1)
    rows = [(s, y, m, rng.gauss(0, 2)) for s in PLACES for y in (2000, 2001) for m in (1, 2) if rng.random() < 0.8]
    anomalies = spark.createDataFrame(rows, "station_id string, year int, month int, anomaly double")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in regional.neighbour_consistency_check(anomalies, locations).collect()}
    want = {}
    for s, y, m, a in rows:
        others = [b for o, z, n, b in rows if o != s and (z, n) == (y, m) and km(PLACES[s], PLACES[o]) <= 100]
        if others:
            want[s, y, m] = (a, len(others), median(others), a - median(others))
    assert got.keys() == want.keys() and len(got) > 5
    assert all(got[k] == pytest.approx(want[k]) for k in got)


def test_neighbours_meet_across_tiles_without_a_join_of_pairs(spark):
    rng = random.Random(5)
    centres = [(89.5, 10.0), (-89.9, 0.0), (0.0, 179.9), (60.0, -179.95), (0.0, 0.0)]
    places = {f"S{i}": (max(-90.0, min(90.0, lat + rng.uniform(-1, 1))), (lon + rng.uniform(-2, 2) + 180) % 360 - 180)
              for i, (lat, lon) in enumerate(centres * 12)}
    locations = spark.createDataFrame([(s, *at) for s, at in places.items()], "id string, latitude double, longitude double")
    rows = [(s, 2000, m, float(i * m)) for i, s in enumerate(places) for m in (1, 2)]
    checked = regional.neighbour_consistency_check(
        spark.createDataFrame(rows, "station_id string, year int, month int, anomaly double"), locations
    )
    want = {s: n for s in places if (n := sum(o != s and km(places[s], places[o]) <= 100 for o in places))}
    assert {r.station_id: r.n_neighbours for r in checked.collect()} == want and len(want) > 20
    plan = checked._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 1


def yearly(station, maxima):
    return [(1900 + y, m, None, None, None, x if m == 7 else 0.0, None, None, None, station) for y, x in enumerate(maxima) for m in range(1, 13)]


def test_return_levels_of_known_distributions(spark):
    # Evenly spaced quantiles of distributions with a light, a middling and a heavy tail.
    shapes = {"light": 0.3, "gumbel": 0.0, "heavy": -0.2}

    def level(shape, p):
        y = -math.log(p)
        return 100 + 20 * ((1 - y**shape) / shape if shape else -math.log(y))

    rows = []
    for name, shape in shapes.items():
        rows += yearly(name, [level(shape, (i + 0.65) / 400.3) for i in range(400)])
    rows += yearly("flat", [5.0] * 30 + [9.0]) + yearly("low", [1.0] + [5.0] * 30) + yearly("short", [float(i) for i in range(19)])
    rows += yearly("skewed", [1.0] * 29 + [1.001, 900.0]) + yearly("skewed x 8", [8.0] * 29 + [8.008, 7200.0])
    rows += yearly("gap", [float(i) for i in range(20)])[1:]
    got = {r.station_id: r for r in extremes.rainfall_return_levels(spark.createDataFrame(rows, CLEAN_READINGS)).collect()}
    assert set(got) == {*shapes, "skewed", "skewed x 8"}
    for name, shape in shapes.items():
        for t in (10, 50, 100):
            assert got[name][f"level_{t}"] == pytest.approx(level(shape, 1 - 1 / t), rel=0.02)
    for r in got.values():
        assert r.level_10 < r.level_50 < r.level_100
    assert got["skewed x 8"].level_50 == pytest.approx(8 * got["skewed"].level_50, rel=1e-3)


@pytest.mark.parametrize("skewness", [-0.999999, -0.3, 0.0, 0.1699250014, 0.5, 0.999999])
def test_the_shape_gives_back_its_skewness(skewness):
    assert extremes.skewness_of_shape(extremes.shape_of_skewness(skewness)) == pytest.approx(skewness, abs=1e-12)


def test_readings_keep_the_station_of_their_time(spark):
    def snapshot(places):
        rows = [(i, "name", "NO", None, lat, 5.0, 10, "UTC", "a", "b") for i, lat in places.items()]
        columns = "id string, english_name string, country string, region string, latitude double, longitude double, elevation long, timezone string, start string, end string"
        return spark.createDataFrame(rows, columns)

    history = S.first_versions(snapshot({"moved": 1.0, "gone": 2.0, "stays": 3.0}), "2026-12-01")
    history = S.merge_versions(history, snapshot({"moved": 9.0, "new": 4.0, "stays": 3.0}), "2027-02-01")
    months = [(-5, 1), (1950, 6), (2026, 12), (2027, 1), (2027, 2), (300_000_000, 1), (2027, 13), (None, 1)]
    rows = [(y, m, None, None, None, None, None, None, None, s) for s in ("moved", "gone", "new", "stays", "other") for y, m in months]
    got = {}
    for r in S.readings_with_versions(spark.createDataFrame(rows, CLEAN_READINGS), history).collect():
        got.setdefault(r.station_id, []).append((r.year, r.latitude))
    early, late = [-5, 1950, 2026, 2027], [2027, 300_000_000]
    expected = {
        "moved": [(y, 1.0) for y in early] + [(y, 9.0) for y in late],
        "gone": [(y, 2.0) for y in early],
        "new": [(y, 4.0) for y in early + late],
        "stays": [(y, 3.0) for y in early + late],
    }
    assert {s: sorted(v) for s, v in got.items()} == {s: sorted(v) for s, v in expected.items()}
