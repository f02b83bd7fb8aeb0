"""Delta deliveries: objects 'raw_readings_updates/<YYYY-MM-DD>/<station>.csv.gz'."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxetl.functions.paths import basename, file_stem


def batch_date(object_key: Column) -> Column:
    """The batch date named by the folder of a delivered object."""
    return F.to_date(F.regexp_extract(object_key, r"(?:^|/)(\d{4}-\d{2}-\d{2})/[^/]*$", 1), "yyyy-MM-dd")


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / (86400 * 1_000_000)).cast("int"))


def delivered_objects(update_lines: DataFrame) -> DataFrame:
    """One row per delivered object: batch date, station, lines and arrival time."""
    return update_lines.groupBy("object_key").agg(
        F.count(F.lit(1)).alias("n_lines"), F.max("delivered_at").alias("delivered_at")
    ).select(
        "object_key",
        file_stem(basename(F.col("object_key"))).alias("station_id"),
        batch_date(F.col("object_key")).alias("batch_date"),
        "n_lines",
        "delivered_at",
    )


def late_delivery_report(update_lines: DataFrame) -> DataFrame:
    objects = delivered_objects(update_lines)
    days = F.datediff(utc_date(F.col("delivered_at")), F.col("batch_date"))
    return objects.select(
        "object_key", "station_id", "batch_date", "delivered_at", days.cast("int").alias("days_late")
    ).filter(F.col("days_late") > 0)


def delivery_volume(objects: DataFrame) -> DataFrame:
    """Per batch date: objects, lines, stations and the latest arrival, from object rows."""
    return objects.groupBy("batch_date").agg(
        F.count_distinct("object_key").alias("n_objects"),
        F.sum("n_lines").cast("long").alias("n_lines"),
        F.count_distinct("station_id").alias("n_stations"),
        F.max("delivered_at").alias("last_delivered_at"),
    )


def delivery_volume_by_day(update_lines: DataFrame) -> DataFrame:
    return delivery_volume(delivered_objects(update_lines))
