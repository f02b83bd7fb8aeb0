"""Station catalogue operators: flatten, coverage filter, id lists and catalogue checks."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wxetl.functions.casts import trimmed
from wxetl.functions.values import month_index
from wxetl.schemas import STATION_COLUMNS, STATION_PATHS

TEXT_FIELDS = {"id", "english_name", "country", "region", "timezone", "start", "end"}


def flatten_stations(catalogue: DataFrame, paths: dict[str, str] | None = None) -> DataFrame:
    """Pick the ten station fields out of the nested catalogue records."""
    paths = paths or STATION_PATHS
    return catalogue.select(*[F.col(p).alias(name) for name, p in paths.items()])


def has_daily_coverage(prefix: str = "") -> F.Column:
    """Both ends of daily coverage present; an empty string counts as present."""
    return F.col(f"{prefix}start").isNotNull() & F.col(f"{prefix}end").isNotNull()


def clean_stations(catalogue: DataFrame) -> DataFrame:
    """Flattened stations with both ends of daily coverage.

    Null ids and repeated or conflicting records of one id are all kept; values are
    copied unchanged.
    """
    return flatten_stations(catalogue).filter(has_daily_coverage())


def station_ids_to_fetch(stations: DataFrame) -> DataFrame:
    """Each covered, non-null station id once, compared exactly."""
    return stations.select("id").filter(F.col("id").isNotNull()).distinct()


def station_countries(stations: DataFrame) -> DataFrame:
    """Distinct (id, country) pairs of covered stations with a non-null id."""
    return stations.filter(F.col("id").isNotNull()).select("id", "country").distinct()


def station_locations(stations: DataFrame, with_elevation: bool = True) -> DataFrame:
    """One valid location per station id.

    Locations are distinct (id, latitude, longitude[, elevation]) with latitude in
    [-90, 90] and longitude in [-180, 180]; an id with more than one such location is
    ambiguous and left out.
    """
    cols = ["id", "latitude", "longitude"] + (["elevation"] if with_elevation else [])
    valid = (
        stations.filter(F.col("id").isNotNull())
        .filter(F.col("latitude").between(-90.0, 90.0) & F.col("longitude").between(-180.0, 180.0))
        .select(*cols)
        .distinct()
    )
    return (
        valid.groupBy("id")
        .agg(F.count(F.lit(1)).alias("_n"), *[F.first(c).alias(c) for c in cols[1:]])
        .filter(F.col("_n") == 1)
        .select(*cols)
    )


def station_dimension_current(stations: DataFrame) -> DataFrame:
    """One dimension row per covered id; columns its rows disagree on become null."""
    rows = stations.filter(F.col("id").isNotNull())
    aggs = []
    for c in STATION_COLUMNS[1:]:
        agree = (F.count(c) == F.count(F.lit(1))) & (F.min(c) == F.max(c))
        aggs.append(F.when(agree, F.min(c)).alias(c))
    versions = F.count_distinct(F.struct(*STATION_COLUMNS)).alias("n_versions")
    return rows.groupBy("id").agg(*aggs, versions).select(*STATION_COLUMNS, "n_versions")


def catalogue_id_conflicts(catalogue: DataFrame) -> DataFrame:
    """Ids that occur in several catalogue records: exact repeats vs conflicting versions."""
    record = F.struct(*[F.col(c) for c in catalogue.columns])
    passing = F.col("inventory.daily.start").isNotNull() & F.col("inventory.daily.end").isNotNull()
    return (
        catalogue.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.count_distinct(record).alias("n_versions"),
            F.count_if(passing).cast("long").alias("passing_records"),
        )
        .filter(F.col("n_records") > 1)
    )


def catalogue_field_profile(catalogue: DataFrame) -> DataFrame:
    """Per flattened field: records, nulls, empty texts and distinct non-null values."""
    flat = flatten_stations(catalogue)
    aggs = [F.count(F.lit(1)).alias("n_records")]
    for c in STATION_COLUMNS:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__null"))
        if c in TEXT_FIELDS:
            aggs.append(F.count_if(trimmed(F.col(c)) == "").alias(f"{c}__empty"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"{c}__empty"))
        aggs.append(F.count_distinct(F.col(c)).alias(f"{c}__distinct"))
    one = flat.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("field"),
                F.col("n_records").cast("long").alias("n_records"),
                F.col(f"{c}__null").cast("long").alias("n_null"),
                F.col(f"{c}__empty").cast("long").alias("n_empty"),
                F.col(f"{c}__distinct").cast("long").alias("n_distinct"),
            )
            for c in STATION_COLUMNS
        ]
    )
    return one.select(F.inline(rows))


@F.pandas_udf(T.StringType())
def name_key(names: pd.Series) -> pd.Series:
    """NFKC form, case-folded, trimmed, white-space runs collapsed to one space."""

    def key(s):
        if s is None:
            return None
        return " ".join(unicodedata.normalize("NFKC", s).casefold().split())

    return names.map(key)


def duplicate_station_names(stations: DataFrame) -> DataFrame:
    """Covered stations of one country whose English names match after normalisation."""
    named = stations.filter(
        F.col("id").isNotNull() & F.col("country").isNotNull() & F.col("english_name").isNotNull()
    ).select("id", "country", "english_name")
    keyed = named.select("id", "country", name_key("english_name").alias("name_key")).filter(
        F.col("name_key") != ""
    )
    return (
        keyed.select("country", "name_key", "id")
        .distinct()
        .groupBy("country", "name_key")
        .agg(F.count(F.lit(1)).alias("n_ids"), F.array_sort(F.collect_list("id")).alias("ids"))
        .filter(F.col("n_ids") > 1)
    )


def station_density_by_country(catalogue: DataFrame, reading_station_ids: DataFrame) -> DataFrame:
    """Per catalogue country: distinct ids, covered ids and covered ids with readings."""
    records = flatten_stations(catalogue).select(
        "id", "country", has_daily_coverage().alias("covered")
    )
    with_readings = reading_station_ids.select(F.col("station_id").alias("id")).distinct()
    flagged = records.join(
        with_readings.withColumn("has_readings", F.lit(True)), "id", "left"
    )
    covered_id = F.when(F.col("covered"), F.col("id"))
    reading_id = F.when(F.col("covered") & F.col("has_readings"), F.col("id"))
    return flagged.groupBy("country").agg(
        F.count_distinct("id").alias("n_ids"),
        F.count_distinct(covered_id).alias("n_covered"),
        F.count_distinct(reading_id).alias("n_with_readings"),
    )


# Attributes whose change starts a new version of a station; coverage dates only grow.
TRACKED = [c for c in STATION_COLUMNS if c not in ("id", "start", "end")]


def first_versions(dimension: DataFrame, loaded_on: str) -> DataFrame:
    """A station history that starts with one snapshot of the dimension."""
    return dimension.select(
        *STATION_COLUMNS,
        F.lit(loaded_on).cast("date").alias("valid_from"),
        F.lit(None).cast("date").alias("valid_to"),
        F.lit(True).alias("is_current"),
    )


def merge_versions(history: DataFrame, dimension: DataFrame, loaded_on: str) -> DataFrame:
    """The history after one more snapshot of the dimension.

    A current version ends when the snapshot lacks its station or has other tracked values
    (nulls equal each other); the new values start a version of their own. An unchanged
    version takes the snapshot's coverage dates. Merging a snapshot again changes nothing.
    """
    current = history.filter("is_current").alias("old")
    both = current.join(first_versions(dimension, loaded_on).alias("new"), F.col("old.id") == F.col("new.id"), "full")
    had, has = F.col("old.id").isNotNull(), F.col("new.id").isNotNull()
    same = had & has
    for c in TRACKED:
        same &= F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}"))

    def version(attributes: str, valid_from, valid_to):
        columns = [F.col(f"{attributes}.{c}").alias(c) for c in STATION_COLUMNS]
        return F.struct(
            *columns, valid_from.alias("valid_from"), valid_to.alias("valid_to"), valid_to.isNull().alias("is_current")
        )

    day, still_open = F.lit(loaded_on).cast("date"), F.lit(None).cast("date")
    started = F.col("old.valid_from")
    versions = F.array(
        F.when(same, version("new", started, still_open)),
        F.when(had & ~same & (started < day), version("old", started, day)),
        F.when(has & ~same, version("new", day, still_open)),
    )
    merged = both.select(F.inline(F.filter(versions, lambda v: v.isNotNull())))
    return history.filter("NOT is_current").unionByName(merged)


def readings_with_versions(readings: DataFrame, history: DataFrame) -> DataFrame:
    """Every reading with its station as it was described in that month.

    A version counts for months whose first day lies in its validity; a station's first
    version also counts for all months before it. Readings without a version, or without a
    calendar month, are left out. Versions never overlap, so no reading is multiplied.
    """

    def starts(day: Column) -> Column:
        """The first month that begins on or after a day."""
        return F.year(day).cast("long") * 12 + F.month(day) - 1 + F.when(F.dayofmonth(day) > 1, 1).otherwise(0)

    first = F.min("valid_from").over(Window.partitionBy("id")) == F.col("valid_from")
    versions = history.filter("id is not null").select(
        "id",
        *TRACKED,
        "valid_from",
        F.when(~first, starts(F.col("valid_from"))).alias("from_month"),
        starts(F.col("valid_to")).alias("to_month"),
    )
    placed = readings.filter("year is not null and month between 1 and 12")
    month = month_index("year", "month")
    applies = (F.col("from_month").isNull() | (month >= F.col("from_month"))) & (F.col("to_month").isNull() | (month < F.col("to_month")))
    return placed.join(versions, (F.col("station_id") == F.col("id")) & applies).select(*readings.columns, *TRACKED, "valid_from")
