"""Clean CSV round trips, versioned loads and the data checks."""

import os

import pyarrow as pa
import pytest
from wxetl.operators.conform import conform_readings
from wxetl.plans import load
from wxetl.schemas import CLEAN_READINGS

# Made-up stations with awkward text: commas, quotes, backslashes, line breaks, spaces.
STATIONS = [
    ("01001", 'North Point, "Old"', "NO", None, 70.75, -8.5, 10, "Europe/Oslo", "1995-01-01", "2001-12-31"),
    ("00002", "back\\slash", "NO", "", 1.0e-4, 179.9, -5, " UTC ", "", "2001-12-31"),
    ("A.B", "line\nbreak\r\nend", None, "R1", None, None, None, None, "2000-01-01", "2000-12-31"),
    (None, "", "SE", "R2", 59.3, 18.1, 44, "Europe/Stockholm", "1990-01-01", "2020-12-31"),
]
READINGS = [
    (2020, 1, 1.5, -2.0, 4.0, 30.5, 10.5, 1013.5, 600, "01001"),
    (2020, 2, None, None, None, None, None, None, None, "01001"),
    (2020, 3, float("nan"), 1.25, 2.675, 0.125, None, None, None, "00002"),
    (None, 13, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7, "A"),
]


def _table(spark, rows):
    filled = [(2020, month, tavg, None, None, None, None, None, None, station) for station, month, tavg in rows]
    return conform_readings(spark.createDataFrame(filled, CLEAN_READINGS))


def _values(df):
    return sorted((r["station_id"] or "", r["month"], float(r["tavg"])) for r in df.collect())


def test_unknown_table_is_rejected_before_writing(spark, scratch):
    wh = os.path.join(scratch, "warehouse")
    with pytest.raises(ValueError):
        load.load_stations_table(spark, os.path.join(scratch, "none.csv"), wh, table="staging_elsewhere")
    assert not os.path.exists(wh)
