"""Station versions, changed values and later runs over small made-up inputs."""

import datetime
import gzip
import json
import os
from dataclasses import replace
from decimal import Decimal

from wxetl.operators import changes
from wxetl.operators import stations as S
from wxetl.schemas import CLEAN_STATIONS, READING_FIELDS


def dimension(spark, rows):
    full = [(i, name, "DE", None, 1.0, 2.0, 3, "UTC", "2000-01-01", end) for i, name, end in rows]
    return spark.createDataFrame(full, CLEAN_STATIONS)


def test_station_versions(spark):
    history = S.first_versions(dimension(spark, [("A", "x", "1"), ("B", "x", "1"), ("C", "x", "1")]), "2026-12-01")
    later = dimension(spark, [("A", "x", "2"), ("B", "X", "2"), ("D", None, "2")])
    merged = S.merge_versions(history, later, "2027-02-01")
    first, second = datetime.date(2026, 12, 1), datetime.date(2027, 2, 1)
    expected = {
        ("A", "x", "2", first, None, True),
        ("B", "x", "1", first, second, False),
        ("B", "X", "2", second, None, True),
        ("C", "x", "1", first, second, False),
        ("D", None, "2", second, None, True),
    }
    columns = ["id", "english_name", "end", "valid_from", "valid_to", "is_current"]
    for result in (merged, S.merge_versions(merged, later, "2027-02-01")):
        rows = result.select(*columns).collect()
        assert len(rows) == 5 and set(map(tuple, rows)) == expected


def clean_rows(spark, rows):
    types = ", ".join(f"{c} {'int' if c in ('year', 'month', 'tsun') else 'float'}" for c in READING_FIELDS)
    full = [(y, m, tavg, None, None, None, None, None, tsun, "A", "raw/A", n) for n, (y, m, tavg, tsun) in enumerate(rows)]
    return spark.createDataFrame(full, f"{types}, station_id string, object_key string, line_no long")


def test_value_changes(spark):
    old = clean_rows(spark, [(2000, 1, 1.0, 5), (2000, 2, 2.0, None), (2000, 3, 3.0, None), (2000, 13, 9.0, None)])
    new = clean_rows(spark, [(2000, 1, 7.0, 5), (2000, 1, 1.004, 6), (2000, 3, float("nan"), None), (2000, 4, 4.0, None)])
    found = {tuple(r)[1:] for r in changes.value_changes(old, new).collect()}
    assert found == {
        (2000, 1, "tsun", Decimal(5), Decimal(6), "revised"),
        (2000, 2, "tavg", Decimal(2), None, "removed"),
        (2000, 3, "tavg", Decimal(3), None, "removed"),
        (2000, 4, "tavg", None, Decimal(4), "added"),
    }


def write_source(folder, ids, files):
    os.makedirs(folder)
    daily = {"start": "2000-01-01", "end": "2026-12-01"}
    records = [{"id": i, "name": {"en": i}, "inventory": {"daily": daily}} for i in ids]
    with open(f"{folder}/full.json.gz", "wb") as f:
        f.write(gzip.compress(json.dumps(records).encode()))
    for name, data in files.items():
        with open(f"{folder}/{name}.csv.gz", "wb") as f:
            f.write(data)
