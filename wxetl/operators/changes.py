"""What a load changed, and which source line each loaded reading came from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxetl.functions.casts import is_blank, strip_final_cr
from wxetl.operators.conform import conform_readings
from wxetl.operators.readings import dedupe_readings, raw_fields, typed_fields
from wxetl.schemas import MEASURE_DECIMAL, READING_FIELDS

KEY = ["station_id", "year", "month"]
VALUES = [c for c in READING_FIELDS if c not in KEY]


def value_changes(old_rows: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Every monthly value that differs between two releases, as the tables store them.

    Both sides are clean rows with their object key and line number; the last line of a
    month counts. The deduplicated sides are already dealt by the key that joins them.
    """
    old, new = (conform_readings(dedupe_readings(rows)) for rows in (old_rows, new_rows))
    both = old.alias("old").join(new.alias("new"), KEY, "full")
    pairs = F.array(
        *[
            F.struct(
                F.lit(c).alias("measure"),
                F.col(f"old.{c}").cast(MEASURE_DECIMAL).alias("old_value"),
                F.col(f"new.{c}").cast(MEASURE_DECIMAL).alias("new_value"),
            )
            for c in VALUES
        ]
    )
    change = (
        F.when(F.col("old_value").isNull(), "added").when(F.col("new_value").isNull(), "removed").otherwise("revised")
    )
    return (
        both.select(*KEY, F.inline(pairs))
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
        .withColumn("change", change)
    )


def source_lines(loaded: DataFrame, lines: DataFrame, winners: DataFrame, update_lines: DataFrame) -> DataFrame:
    """The source line of every reading in a table that deliveries have updated.

    ``loaded`` are the clean rows of the full load and ``winners`` the delivered rows that
    replaced or joined them, with their provenance. The files of ``loaded`` are few beside
    their lines, so the lines are filtered by file and typed again instead of being joined
    with the rows one by one.
    """
    files = loaded.select("object_key", "station_id").distinct()
    text = strip_final_cr(F.col("line"))
    year, month = typed_fields(raw_fields(text))[:2]
    first_load = (
        lines.join(files, "object_key")
        .filter(~is_blank(text))
        .select("station_id", year, month, "object_key", "line_no", "line")
        .join(winners.select(*KEY), KEY, "left_anti")
        .withColumn("delivered_at", F.lit(None).cast("timestamp"))
    )
    won = winners.select(*KEY, "provenance.object_key", "provenance.line_no")
    delivered = won.join(update_lines.dropDuplicates(["object_key", "line_no"]), ["object_key", "line_no"])
    columns = [*KEY, "object_key", "line_no", "line", "delivered_at"]
    return first_load.select(*columns).unionByName(delivered.select(*columns))
