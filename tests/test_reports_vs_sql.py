"""Reports compared with their SQL statements, run in DuckDB over the same raw tables."""

import os

import duckdb
import pytest

from tests.conftest import assert_same_rows
from wxetl.plans import reports
from wxetl.plans.reports_sql import SQL_BY_REPORT

TABLES = ["station_catalogue", "landed_objects", "reading_lines", "update_lines"]
FOLDERS = ["sf0.01", "odd"]


def _duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("folder_name", FOLDERS)
@pytest.mark.parametrize("name", sorted(SQL_BY_REPORT))
def test_report_matches_sql(spark, data_root, name, folder_name):
    folder = os.path.join(data_root, folder_name)
    expected = _duck(folder).execute(SQL_BY_REPORT[name]).fetchall()
    actual = getattr(reports, name)(spark, folder).collect()
    assert_same_rows(actual, expected)
