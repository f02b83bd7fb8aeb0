"""Conforming clean readings and stations to the warehouse table types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxetl.schemas import MEASURE_DECIMAL, MEASURES, READING_COLUMNS, STATION_COLUMNS, TEXT_LIMIT


def conform_readings(readings: DataFrame, text_limit: int = TEXT_LIMIT) -> DataFrame:
    """Measures rounded to two decimals (halves away from zero), NaN and infinities null.

    A station id longer than the text limit makes the job fail instead of being cut.
    """
    out = []
    for c in READING_COLUMNS:
        col = F.col(c)
        if c in MEASURES:
            finite = col.isNotNull() & ~F.isnan(col) & (F.abs(col) != float("inf"))
            out.append(F.when(finite, col.try_cast(MEASURE_DECIMAL)).alias(c))
        elif c == "station_id":
            out.append(_bounded_text(col, c, text_limit))
        else:
            out.append(col)
    return readings.select(*out)


def conform_stations(stations: DataFrame, text_limit: int = TEXT_LIMIT) -> DataFrame:
    """All ten station columns as bounded text; numbers keep a text that reads back equal."""
    return stations.select(*[_bounded_text(F.col(c).cast("string"), c, text_limit) for c in STATION_COLUMNS])


def _bounded_text(col, name: str, limit: int):
    too_long = F.length(col) > limit
    message = F.concat(F.lit(f"value of {name} longer than {limit} characters: "), F.substring(col, 1, 40))
    return F.when(too_long, F.raise_error(message).cast("string")).otherwise(col).alias(name)
