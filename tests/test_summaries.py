"""Summaries that deliveries update in part, and factsheets, on rows made up for the tests."""

import datetime as dt

import pytest

from tests.conftest import assert_same_rows
from wxetl.operators import summaries
from wxetl.operators.conform import conform_readings
from wxetl.plans import country_summary
from wxetl.schemas import CLEAN_READINGS, CLEAN_STATIONS


def _reading(station, year, month, tavg=None, tmin=None, tmax=None, prcp=None):
    return (year, month, tavg, tmin, tmax, prcp, None, None, None, station)


def _delivery(spark, day, station, *lines):
    key = f"updates/{day}/{station}.csv.gz"
    rows = [(key, i, line, dt.datetime(2027, 1, day)) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "object_key string, line_no long, line string, delivered_at timestamp")


@pytest.fixture
def countries(spark):
    pairs = [("S1", "DE"), ("S2", "DE"), ("S3", None), ("S4", "FR"), ("S4", "BE")]
    return spark.createDataFrame(pairs, "id string, country string")


@pytest.fixture
def warehouse(spark, scratch, countries):
    rows = [
        _reading("S1", 2020, 1, 1.0, -5.0, 40.0, 10.0),
        _reading("S1", 2020, 1, 1.0, -5.0, 40.0, 10.0),
        _reading("S2", 2020, 1, 4.0, -2.0, 9.0, None),
        _reading("S2", None, 3, 7.0),
        _reading("S3", 2020, 1, None),
        _reading("S4", 2020, 5, 12.0),
        _reading("S9", 2020, 5, 99.0),
    ]
    opened = country_summary.open_warehouse(spark, f"{scratch}/warehouse")
    country_summary.start(opened, conform_readings(spark.createDataFrame(rows, CLEAN_READINGS)), countries)
    return opened


def _from_scratch(warehouse, countries):
    years = summaries.station_years(warehouse.read("staging_readings"))
    return summaries.country_years(summaries.with_country_year(years, countries)).drop("country_year").collect()


def test_first_summary(warehouse):
    rows = {(r.country, r.year): r for r in country_summary.current_summary(warehouse).collect()}
    assert set(rows) == {("DE", 2020), ("DE", None), (None, 2020), ("FR", 2020), ("BE", 2020)}
    german = rows["DE", 2020]
    assert (german.n_stations, german.n_months, german.avg_tavg) == (2, 3, 2.0)
    assert (float(german.min_tmin), float(german.max_tmax), german.total_prcp) == (-5.0, 40.0, 20.0)
    assert (rows[None, 2020].n_months, rows[None, 2020].avg_tavg, rows[None, 2020].total_prcp) == (1, None, None)


def test_summary_follows_every_delivery(spark, warehouse, countries):
    deliveries = [
        _delivery(spark, 1, "S1", "2020,1,2.0,-1.0,8.0,3.0,,,"),  # the extremes of 2020 are replaced
        _delivery(spark, 2, "S3", "2020,1,5.0,,,,,,", "2021,1,6.0,,,,,,"),
        _delivery(spark, 3, "S9", "2020,5,1.0,,,,,,"),  # a station without a country
        _delivery(spark, 4, "S4", "2020,5,13.0,,,,,,"),
    ]
    for lines in deliveries:
        country_summary.apply_deliveries(warehouse, lines, countries)
        assert_same_rows(country_summary.current_summary(warehouse).collect(), _from_scratch(warehouse, countries))
    german = country_summary.current_summary(warehouse).filter("country = 'DE' and year = 2020").first()
    assert (german.n_months, float(german.min_tmin), float(german.max_tmax)) == (2, -2.0, 9.0)


def test_repeated_delivery_changes_nothing(spark, warehouse, countries):
    lines = _delivery(spark, 1, "S2", "2020,1,2.0,-1.0,8.0,3.0,,,")
    country_summary.apply_deliveries(warehouse, lines, countries)
    once = country_summary.current_summary(warehouse).collect()
    country_summary.apply_deliveries(warehouse, lines, countries)
    assert_same_rows(country_summary.current_summary(warehouse).collect(), once)


def test_factsheets(spark):
    dimension = spark.createDataFrame([("S1",) + (None,) * 9, ("S2",) + (None,) * 9], CLEAN_STATIONS)
    nan = float("nan")
    rows = [
        _reading("S1", 2001, 7, 20.0, 0.0, 31.5),
        _reading("S1", 2000, 8, 21.0, 0.0, 31.5),
        _reading("S1", 2000, 9, 10.0, 3.0, nan),
        _reading("S3", 2000, 9, 10.0, 3.0, 50.0),
    ]
    normals = [("S1", month, float(month), None if month == 5 else 1.0) for month in range(1, 13)]
    sheets = summaries.station_factsheets(
        dimension,
        spark.createDataFrame(rows, CLEAN_READINGS),
        spark.createDataFrame(normals, "station_id string, month int, normal_tavg double, normal_prcp double"),
    )
    place = (None,) * 7
    assert_same_rows(
        sheets.collect(),
        [
            ("S1", *place, 3, 2000, 2001, 6.5, None, 31.5, 2000, 8, 0.0, 2000, 8),
            ("S2", *place, 0) + (None,) * 10,
        ],
    )
