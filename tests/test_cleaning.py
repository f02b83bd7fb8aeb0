"""Cleaning of raw readings files: whole-file rejection, positional fields, typing."""

import gzip
import os

from pyspark.sql import functions as F

from wxetl.operators import readings as R
from wxetl.schemas import LINES, LISTING

GOOD = "2020,1,1.5,-2.0,4.0,30.5,10.5,1013.5,600"

# Made-up landing area covering every kind of object the cleaning must handle.
OBJECTS = {
    "raw_readings_data/01001.csv.gz": ("gzip", [GOOD, "2020,2,,,,,,,"]),
    "raw_readings_data/RAGGED.csv.gz": ("gzip", [GOOD, "2020,3,1", "2020,4,1,2,3,4,5,6,7,8,9"]),
    "raw_readings_data/NARROW.csv.gz": ("gzip", ["2020,1,1", GOOD]),
    "raw_readings_data/WIDE.csv.gz": ("gzip", [GOOD + ",1"]),
    "raw_readings_data/BLANK.csv.gz": ("gzip", ["", "   ", GOOD]),
    "raw_readings_data/EMPTY.csv.gz": ("gzip", []),
    "raw_readings_data/HTML.csv.gz": (None, ["<html>", "<body>Not Found</body>", "</html>"]),
    "raw_readings_data/CRLF.csv.gz": ("gzip", [GOOD + "\r", "2020,2,1,2,3,4,5,6,\r"]),
    "raw_readings_data/HEAD.csv.gz": ("gzip", ["year,month,tavg,tmin,tmax,prcp,wspd,pres,tsun", GOOD]),
    "raw_readings_data/A.B.csv.gz": ("gzip", [GOOD]),
    "raw_readings_data/PLAIN.csv": (None, [GOOD]),
    "raw_readings_data/UPPER.CSV.GZ": ("gzip", [GOOD]),
    "raw_readings_data/_tmp_X.csv.gz": ("gzip", [GOOD]),
    "raw_readings_data/X.csv.gz.part": ("gzip", [GOOD]),
    "raw_readings_data/notes-x.txt": (None, ["hello"]),
    "raw_readings_data_old/01001.csv.gz": ("gzip", [GOOD]),
}


def _frames(spark):
    listing = spark.createDataFrame(
        [(k, None, enc) for k, (enc, _) in OBJECTS.items()], LISTING
    ).withColumn("landed_at", F.current_timestamp())
    lines = spark.createDataFrame(
        [(k, i, line) for k, (_, ls) in OBJECTS.items() for i, line in enumerate(ls)], LINES
    )
    return listing, lines


def test_verdicts(spark):
    listing, lines = _frames(spark)
    clean = R.clean_readings(listing, lines)
    rejected = {r["object_key"].split("/")[-1]: (r["reason"], r["width"]) for r in clean.rejected.collect()}
    assert rejected == {
        "NARROW.csv.gz": ("bad_width", 3),
        "WIDE.csv.gz": ("bad_width", 10),
        "EMPTY.csv.gz": ("no_lines", None),
        "HTML.csv.gz": ("not_gzip", None),
    }
    accepted = {r["station_id"] for r in clean.readings.select("station_id").distinct().collect()}
    assert accepted == {"01001", "RAGGED", "BLANK", "CRLF", "HEAD", "A"}


def test_rows(spark):
    listing, lines = _frames(spark)
    rows = {}
    for r in R.clean_readings(listing, lines).readings.collect():
        rows.setdefault(r["station_id"], []).append(r)
    assert len(rows["01001"]) == 2
    assert rows["01001"][1]["month"] == 2 and rows["01001"][1]["tavg"] is None
    ragged = sorted(rows["RAGGED"], key=lambda r: r["month"])
    assert [r["month"] for r in ragged] == [1, 3, 4]
    assert ragged[1]["tavg"] == 1.0 and ragged[1]["tmin"] is None
    assert ragged[2]["tsun"] == 7
    assert len(rows["BLANK"]) == 1
    assert sorted(r["tsun"] for r in rows["CRLF"] if r["tsun"] is not None) == [600]
    assert len(rows["HEAD"]) == 2 and sum(r["year"] is None for r in rows["HEAD"]) == 1
    assert len(rows["A"]) == 1


def test_every_candidate_accepted_or_rejected(spark):
    listing, lines = _frames(spark)
    clean = R.clean_readings(listing, lines)
    candidates = {r[0] for r in R.list_raw_files(listing).filter("is_candidate").select("object_key").collect()}
    accepted = {r[0] for r in clean.rows.select("object_key").distinct().collect()}
    rejected = {r[0] for r in clean.rejected.select("object_key").collect()}
    assert accepted | rejected == candidates and not accepted & rejected


def test_dedupe_keeps_latest_line_of_latest_object(spark):
    rows = spark.createDataFrame(
        [
            (2020, 1, 1.0, "S", "raw/S.csv.gz", 1),
            (2020, 1, 2.0, "S", "raw/S.csv.gz", 9),
            (2020, 1, 3.0, "S", "raw/S.v2.csv.gz", 0),
            (2020, 2, 4.0, "S", "raw/S.csv.gz", 2),
            (2020, 13, 5.0, "S", "raw/S.csv.gz", 3),
            (None, 1, 6.0, "S", "raw/S.csv.gz", 4),
        ],
        "year int, month int, tavg float, station_id string, object_key string, line_no long",
    )
    for c in ("tmin", "tmax", "prcp", "wspd", "pres"):
        rows = rows.withColumn(c, F.lit(None).cast("float"))
    rows = rows.withColumn("tsun", F.lit(None).cast("int"))
    got = {(r["year"], r["month"]): r["tavg"] for r in R.dedupe_readings(rows).collect()}
    assert got == {(2020, 1): 3.0, (2020, 2): 4.0}


def test_dedupe_matches_brute_force(spark):
    import random

    rng = random.Random(11)
    rows = []
    for i in range(300):
        rows.append(
            (
                rng.choice([2019, 2020, None]),
                rng.choice([1, 2, 12, 13, None]),
                rng.choice([1.0, 2.0, float("nan"), None]),
                rng.choice(["S1", "S2"]),
                rng.choice(["raw/S.csv.gz", "raw/S.v2.csv.gz"]),
                i,
            )
        )
    df = spark.createDataFrame(rows, "year int, month int, tavg float, station_id string, object_key string, line_no long")
    for c in ("tmin", "tmax", "prcp", "wspd", "pres"):
        df = df.withColumn(c, F.lit(None).cast("float"))
    df = df.withColumn("tsun", F.lit(None).cast("int"))
    want = {}
    for y, m, t, s, o, n in rows:
        if y is None or m is None or not 1 <= m <= 12:
            continue
        best = want.get((s, y, m))
        if best is None or (o, n) > best[0]:
            want[(s, y, m)] = ((o, n), t)
    got = {(r.station_id, r.year, r.month): r.tavg for r in R.dedupe_readings(df).collect()}
    assert set(got) == set(want)
    for key, (_, t) in want.items():
        g = got[key]
        assert (g is None and t is None) or (t != t and g != g) or g == t


def test_duplicate_station_names(spark):
    from wxetl.operators.stations import duplicate_station_names
    from wxetl.schemas import CLEAN_STATIONS

    # Made-up stations: the same name with other case, spacing and Unicode composition.
    rows = [
        ("A1", "Café  Nord", "FR"),
        ("A2", "café nord ", "FR"),
        ("A3", "CAFÉ\nNORD", "FR"),
        ("A4", "Café Nord", "BE"),
        ("A5", "   ", "FR"),
        ("A6", "   ", "FR"),
        ("A1", "Café Nord", "FR"),
    ]
    df = spark.createDataFrame(
        [(i, n, c, None, None, None, None, None, "s", "e") for i, n, c in rows], CLEAN_STATIONS
    )
    got = [(r.country, r.name_key, r.n_ids, list(r.ids)) for r in duplicate_station_names(df).collect()]
    assert got == [("FR", "café nord", 3, ["A1", "A2", "A3"])]


def test_deduplication_sorts_only_what_was_dealt_to_a_task(spark):
    rows = spark.range(4).selectExpr(
        "string(id) station_id", "2000 + int(id) year", "int(id) month", *[f"float(id) {c}" for c in ("tavg", "tmin", "tmax", "prcp", "wspd", "pres")],
        "1 tsun", "'k' object_key", "id line_no",
    )
    plan = R.dedupe_readings(rows)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan[plan.index("Exchange") :]
