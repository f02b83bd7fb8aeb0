"""Cases in which rows could vanish, or old ones stay, without an error."""

import datetime
import gzip
import io
import threading

import pytest
from wxetl.plans.raw_zone import RawZone



def test_changed_files_open_a_new_zone(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/reading_lines.parquet")
    zone = RawZone.open(spark, scratch)
    assert RawZone.open(spark, scratch) is zone
    spark.range(3).write.mode("append").parquet(f"{scratch}/reading_lines.parquet")
    assert RawZone.open(spark, scratch) is not zone
