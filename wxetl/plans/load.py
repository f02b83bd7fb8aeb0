"""Full-refresh loads of the warehouse tables from the clean CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wxetl.operators.conform import conform_readings, conform_stations
from wxetl.sources import clean_files
from wxetl.sources.warehouse import Warehouse


def load_readings_table(spark: SparkSession, clean_root: str, warehouse_root: str) -> DataFrame:
    """Replace the readings fact with the rows of the clean readings CSV folders.

    The CSV is read with a declared schema and fails on a malformed row; station ids
    longer than the text limit fail the load. A failed load leaves the previous version
    current. Loading the same input twice gives the same rows.
    """
    warehouse = Warehouse(spark, warehouse_root)
    warehouse.check_table("staging_readings")
    rows = conform_readings(clean_files.read_clean_readings(spark, clean_root))
    warehouse.publish({"staging_readings": rows})
    return warehouse.read("staging_readings")


def load_stations_table(
    spark: SparkSession, station_csv: str, warehouse_root: str, table: str = "staging_station"
) -> DataFrame:
    """Replace the station dimension with the rows of the clean station CSV, as bounded text."""
    warehouse = Warehouse(spark, warehouse_root)
    warehouse.check_table(table)
    if table != "staging_station":
        raise ValueError(f"station rows cannot be loaded into {table!r}")
    rows = conform_stations(clean_files.read_clean_stations(spark, station_csv))
    warehouse.publish({table: rows})
    return warehouse.read(table)
