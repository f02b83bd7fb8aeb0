"""The command line lists every report of a raw-tables folder and writes one."""

import os

from wxetl.__main__ import _report_names, main


def test_report_names_cover_the_reports():
    names = _report_names()
    assert "country_year_climate" in names and "dedupe_readings" in names
    assert all(not n.startswith("_") for n in names)


def test_report_is_written(spark, data_root, scratch):
    out = os.path.join(scratch, "climate")
    main(["report", "country_year_climate", "--folder", os.path.join(data_root, "sf0.01"), "--out", out])
    assert spark.read.parquet(out).count() > 0
