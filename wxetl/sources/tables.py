"""Raw landing data kept as Parquet tables in one folder.

A folder holds ``station_catalogue`` (parsed catalogue records), ``landed_objects`` (the
storage listing of the raw readings area), ``reading_lines`` (the text lines of those
objects) and ``update_lines`` (lines of later delta deliveries). ``later_catalogue``,
``later_objects`` and ``later_lines`` hold what the source serves at a later date: its whole
catalogue, and the readings files renewed or added since. Only the needed columns are read,
so Parquet column pruning and filter pushdown apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def catalogue(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "station_catalogue")


def listing(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "landed_objects").select("object_key", "landed_at", "content_encoding")


def lines(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "reading_lines").select("object_key", "line_no", "line")


def update_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "update_lines").select("object_key", "line_no", "line", "delivered_at")


def later_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "later_catalogue")


def later_listing(spark: SparkSession, folder: str) -> DataFrame:
    objects = _table(spark, folder, "later_objects")
    return objects.select("object_key", objects["modified_at"].alias("landed_at"), "content_encoding")


def later_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "later_lines").select("object_key", "line_no", "line")
