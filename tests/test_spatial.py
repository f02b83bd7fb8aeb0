"""Neighbourhood queries against brute force on made-up coordinates."""

import math

from wxetl.operators import spatial

# Made-up stations: a dense cluster, the antimeridian, both poles and two at one point.
POINTS = [
    ("A", 10.0, 20.0), ("B", 10.05, 20.05), ("C", 10.1, 19.95), ("D", 10.3, 20.2),
    ("E", 0.0, 179.95), ("F", 0.0, -179.95), ("G", 89.95, 0.0), ("H", 89.95, 180.0),
    ("I", -89.9, 45.0), ("J", -89.9, -135.0), ("K", 45.0, 7.0), ("L", 45.0, 7.0),
    ("M", 45.1, 7.1), ("N", -33.9, 151.2), ("O", 51.5, -0.1),
    ("P1", 30.0, 30.0), ("P2", 30.0, 30.0), ("P3", 30.0, 30.0), ("P4", 30.0, 30.0), ("P5", 30.0, 30.0),
    ("Q", 30.01, 30.0), ("R", 0.0, 180.0), ("S", 0.0, -180.0),
]


def _hav(a, b):
    p1, p2 = math.radians(a[1]), math.radians(b[1])
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[2] - a[2]) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, max(0.0, h))))


def _locs(spark):
    return spark.createDataFrame(POINTS, "id string, latitude double, longitude double")


def test_pairs_within_radius(spark):
    for radius in (25.0, 150.0, 2000.0):
        got = {(r.id_a, r.id_b) for r in spatial.stations_within_radius(_locs(spark), radius).collect()}
        want = {(a[0], b[0]) for a in POINTS for b in POINTS if a[0] < b[0] and _hav(a, b) <= radius}
        assert got == want, radius


def test_nearest_stations(spark):
    by_id = {p[0]: p for p in POINTS}
    for k, dense in ((1, 4096), (3, 4096), (20, 4096), (3, 2)):
        got = {}
        for r in spatial.nearest_stations(_locs(spark), k, max_per_cell=dense).collect():
            got.setdefault(r.id, []).append((r.rank, r.neighbour_id, r.distance_km))
        for a in POINTS:
            everyone = sorted((_hav(a, b), b[0]) for b in POINTS if b[0] != a[0])
            order = everyone[:k]
            mine = sorted(got[a[0]])
            assert [x[0] for x in mine] == list(range(1, len(order) + 1)), (k, a[0])
            # Same distances in order; the ids must be the brute-force ones except where two
            # distances are equal up to rounding, where either order is right.
            for (rank, nid, dist), (want_d, want_id) in zip(mine, order):
                assert math.isclose(dist, want_d, rel_tol=1e-9, abs_tol=1e-9), (k, a[0], rank)
                assert math.isclose(_hav(a, by_id[nid]), want_d, rel_tol=1e-9, abs_tol=1e-9), (k, a[0], rank)
            exact = [o for o in order if not any(
                math.isclose(o[0], p[0], rel_tol=1e-9, abs_tol=1e-9) and o[1] != p[1] for p in everyone)]
            assert {o[1] for o in exact} <= {x[1] for x in mine}, (k, a[0])


def test_clusters(spark):
    got = {r.id: (r.cluster_id, r.cluster_size) for r in spatial.station_clusters(_locs(spark), 25.0).collect()}
    assert got["A"] == got["B"] == got["C"] == ("A", 3)
    assert got["E"] == got["F"] == got["R"] == got["S"] == ("E", 4)
    assert got["K"] == got["L"] == got["M"] == ("K", 3)
    assert got["O"] == ("O", 1)


def test_components_match_union_find(spark):
    import random

    rng = random.Random(5)
    nodes = [f"n{i:03d}" for i in range(60)]
    edges = [(nodes[i], nodes[i + 1]) for i in range(25)]  # a long chain
    edges += [tuple(sorted(rng.sample(nodes[30:], 2))) for _ in range(20)]
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    want = {n: find(n) for n in nodes}
    got = spatial.connected_components(
        spark.createDataFrame([(n,) for n in nodes], "id string"),
        spark.createDataFrame(edges, "id_a string, id_b string"),
    )
    assert {r.id: r.label for r in got.collect()} == want
