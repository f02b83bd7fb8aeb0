"""Daily refreshes; the readings and deliveries are made up for the tests."""

import datetime as dt

import pytest
from wxetl.operators.conform import conform_readings
from wxetl.plans import schedule
from wxetl.schemas import CLEAN_READINGS


def _at(day, hour, microsecond=0):
    return dt.datetime(2027, 1, day, hour, 0, 0, microsecond, tzinfo=dt.timezone.utc)


@pytest.fixture
def lines(spark):
    rows = [
        ("u/1/S1.csv.gz", 0, "2020,1,2.0,,,,,,", _at(1, 7)),  # just in time for the first run
        ("u/2/S1.csv.gz", 0, "2020,1,3.0,,,,,,", _at(1, 7, 1)),
        ("u/2/S1.csv.gz", 1, "2020,2,3.0,,,,,,", _at(1, 7, 1)),
        ("u/2/BAD.csv.gz", 0, "2020,1", _at(1, 9)),
        ("u/3/S2.csv.gz", 0, "2020,1,4.0,,,,,,", _at(4, 6)),
    ]
    return spark.createDataFrame(rows, "object_key string, line_no long, line string, delivered_at timestamp")


@pytest.fixture
def loaded(spark):
    row = (2020, 1, 1.0, None, None, None, None, None, None, "S1")
    return conform_readings(spark.createDataFrame([row, row], CLEAN_READINGS))


def test_no_deliveries_call_for_no_run(lines):
    assert schedule.run_times(lines.filter("false")) == []
