"""The readings table and its summary by country and year, kept current together.

Three tables switch in one release: the readings, each station's year, and each country's year.
A delivery reads the partitions of its own stations and the station-years, never all readings.
Groups without new readings keep their rows. The stations' countries are taken as they are now;
after a change of the catalogue, ``start`` makes the summary anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wxetl.operators import summaries
from wxetl.operators.conform import conform_readings
from wxetl.plans import refresh
from wxetl.schemas import COUNTRY_YEARS_TABLE, READING_COLUMNS, READINGS_TABLE, STATION_YEARS_TABLE
from wxetl.session import materialize
from wxetl.sources.warehouse import Warehouse

TABLES = {
    "staging_readings": READINGS_TABLE,
    "station_years": STATION_YEARS_TABLE,
    "country_years": COUNTRY_YEARS_TABLE,
}


def open_warehouse(spark: SparkSession, root: str, slices: int = 1) -> Warehouse:
    return Warehouse(spark, root, TABLES, slices)


def start(warehouse: Warehouse, readings: DataFrame, countries: DataFrame) -> None:
    """Load the readings table and summarise all of it."""
    years = materialize(summaries.station_years(readings), "station-years")
    summary = summaries.country_years(summaries.with_country_year(years, countries))
    warehouse.publish({"staging_readings": readings, "station_years": years, "country_years": summary})


def apply_deliveries(warehouse: Warehouse, update_lines: DataFrame, countries: DataFrame) -> None:
    """Upsert the delivered readings, and summarise again what they belong to."""
    before = warehouse.release()
    winners = materialize(refresh.batch_winners(refresh.delivery_rows(update_lines)), "winners")
    years = winners.select("station_id", "year").distinct()
    groups = materialize(summaries.with_country_year(years, countries).select("country_year").distinct(), "groups")

    affected = warehouse.read_near("staging_readings", years, before).join(years, ["station_id", "year"], "left_semi")
    new_years = materialize(summaries.station_years(refresh.upsert(affected, winners)), "station-years")
    other_years = warehouse.read("station_years", before).join(years, ["station_id", "year"], "left_anti")
    placed = summaries.with_country_year(other_years.unionByName(new_years), countries)
    summary = summaries.country_years(placed.join(groups, "country_year", "left_semi"))

    warehouse.update_all(
        {
            "staging_readings": (conform_readings(winners.select(*READING_COLUMNS)), winners, refresh.KEY),
            "station_years": (new_years, years, ["station_id", "year"]),
            "country_years": (summary, groups, ["country_year"]),
        },
        before=before,
    )


def current_summary(warehouse: Warehouse) -> DataFrame:
    return warehouse.read("country_years").drop("country_year")
