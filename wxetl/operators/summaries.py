"""Climate summaries in a form that can be kept current, and one-row station factsheets.

A country's year is summed up in two steps: first each station's year, then the station-years
of the country. When readings change, only the station-years that hold them are made again
from readings, and only the country-years that those belong to from station-years. Extremes are
taken anew there, so a replaced extreme no longer counts. Sums are kept as exact decimals and
don't drift over many updates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxetl.functions.values import counted
from wxetl.operators.analytics import join_stations
from wxetl.schemas import COUNTRY_YEARS_TABLE, STATION_COLUMNS


def station_years(table: DataFrame) -> DataFrame:
    """Sums, counts and extremes of each station's year, from rows of the readings table."""
    return table.groupBy("station_id", "year").agg(
        F.count(F.lit(1)).alias("n_months"),
        F.sum("tavg").alias("sum_tavg"),
        F.count("tavg").alias("n_tavg"),
        F.min("tmin").alias("min_tmin"),
        F.max("tmax").alias("max_tmax"),
        F.sum("prcp").alias("sum_prcp"),
    )


def with_country_year(rows: DataFrame, countries: DataFrame) -> DataFrame:
    """Rows with a station_id and a year, once for each country of the station.

    ``country_year`` names the group by text, which is never null although both parts can be.
    """
    return join_stations(rows, countries).withColumn("country_year", F.to_json(F.struct("country", "year")))


def country_years(placed: DataFrame) -> DataFrame:
    """The summary by country and year of station-years from ``with_country_year``."""
    summed = placed.groupBy("country_year", "country", "year").agg(
        F.count(F.lit(1)).alias("n_stations"),
        F.sum("n_months").alias("n_months"),
        (F.sum("sum_tavg").cast("double") / F.nullif(F.sum("n_tavg"), F.lit(0))).alias("avg_tavg"),
        F.min("min_tmin").alias("min_tmin"),
        F.max("max_tmax").alias("max_tmax"),
        F.sum("sum_prcp").cast("double").alias("total_prcp"),
    )
    return summed.select(*COUNTRY_YEARS_TABLE.names)


def station_factsheets(dimension: DataFrame, deduped: DataFrame, normals: DataFrame) -> DataFrame:
    """One row per station: its place, reporting period, normal climate and records.

    A record belongs to the earliest month that reached it. Annual normals need all twelve
    months. What a station has no values for is null, and its ``n_months`` is 0 without readings.
    """

    def record(value: F.Column, measure: str) -> F.Column:
        return F.max(F.when(counted(measure), F.struct(value.alias("v"), -F.col("year"), -F.col("month"))))

    history = deduped.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n_months"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        record(F.col("tmax"), "tmax").alias("high"),
        record(-F.col("tmin"), "tmin").alias("low"),
    )
    annual = normals.groupBy("station_id").agg(
        F.when(F.count("normal_tavg") == 12, F.avg("normal_tavg")).alias("annual_tavg"),
        F.when(F.count("normal_prcp") == 12, F.sum("normal_prcp")).alias("annual_prcp"),
    )
    facts = history.join(annual, "station_id", "left").select(
        F.col("station_id").alias("id"),
        "n_months",
        "first_year",
        "last_year",
        "annual_tavg",
        "annual_prcp",
        F.col("high.v").alias("record_high"),
        (-F.col("high.col2")).alias("high_year"),
        (-F.col("high.col3")).alias("high_month"),
        (-F.col("low.v")).alias("record_low"),
        (-F.col("low.col2")).alias("low_year"),
        (-F.col("low.col3")).alias("low_month"),
    )
    places = dimension.select(*[c for c in STATION_COLUMNS if c not in ("start", "end")])
    return places.join(facts, "id", "left").withColumn("n_months", F.coalesce("n_months", F.lit(0)))
