"""Cleaning of raw per-station readings files in one plan for all files.

A landing area is seen through two DataFrames:

* a listing, one row per stored object: ``object_key``, ``landed_at`` and
  ``content_encoding`` ('gzip' when the stored bytes are gzip, null for plain bytes);
* lines, one row per text line of an object: ``object_key``, ``line_no`` (ascending in
  the object) and ``line``.

``wxetl.sources`` builds both from real files or from stored tables. Cleaning never
loops over files: the per-file decision (is this file well formed?) is one partial
aggregation per object, joined back to the lines once.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxetl.functions.casts import (
    empty_to_null,
    is_blank,
    lenient_int,
    strict_float,
    strip_final_cr,
)
from wxetl.functions.paths import basename, directly_under, file_stem, is_gzip_candidate
from wxetl.schemas import INT_FIELDS, READING_COLUMNS, READING_FIELDS, READING_WIDTH
from wxetl.session import bounded_broadcast, materialize

DEFAULT_PREFIX = "raw_readings_data"


def list_raw_files(listing: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Manifest of the objects directly under ``prefix``.

    Columns: object_key, file_name, station_id, landed_at, is_candidate, is_gzip.
    """
    name = basename(F.col("object_key"))
    return listing.filter(directly_under(F.col("object_key"), prefix)).select(
        "object_key",
        name.alias("file_name"),
        file_stem(name).alias("station_id"),
        "landed_at",
        is_gzip_candidate(name).alias("is_candidate"),
        F.col("content_encoding").isNotNull().alias("is_gzip"),
    )


def _candidate_key(prefix: str | None) -> Column:
    """Objects to clean: gzip-named files directly under ``prefix``; with no prefix, all."""
    if prefix is None:
        return F.lit(True)
    # One pattern, as it is tested for every line; the same names as ``is_gzip_candidate``.
    return F.col("object_key").rlike("^" + re.escape(prefix.rstrip("/") + "/") + r"[^/_.][^/]*\.gz\z")


def candidate_objects(listing: DataFrame, prefix: str | None = DEFAULT_PREFIX) -> DataFrame:
    """Listing rows to clean, with file name, station id and whether the bytes are gzip."""
    if prefix is not None:
        return list_raw_files(listing, prefix).filter("is_candidate")
    name = basename(F.col("object_key"))
    return listing.select(
        "object_key",
        name.alias("file_name"),
        file_stem(name).alias("station_id"),
        "landed_at",
        F.lit(True).alias("is_candidate"),
        F.col("content_encoding").isNotNull().alias("is_gzip"),
    )


def text_lines(lines: DataFrame, prefix: str | None = DEFAULT_PREFIX) -> DataFrame:
    """Non-blank lines of candidate objects, without their final carriage return."""
    return (
        lines.filter(_candidate_key(prefix) & ~is_blank(F.col("line")))
        .select("object_key", "line_no", strip_final_cr(F.col("line")).alias("text"))
    )


def file_verdicts(listing: DataFrame, lines: DataFrame, prefix: str | None = DEFAULT_PREFIX) -> DataFrame:
    """One row per candidate object with the reason it is rejected (null when accepted).

    Reasons, first match wins: 'not_gzip' (stored as plain bytes), 'no_lines' (no
    non-blank line), 'bad_width' (first non-blank line has other than nine fields).
    The first line of each object is found by a partial aggregation, so a very large
    object costs one combined row per task, not one task holding all its lines.
    """
    widths = text_lines(lines, prefix).select(
        "object_key", "line_no", F.size(F.split("text", ",", -1)).alias("width")
    )
    return verdicts_from_widths(listing, widths, prefix)


def verdicts_from_widths(listing: DataFrame, widths: DataFrame, prefix: str | None = DEFAULT_PREFIX) -> DataFrame:
    """File verdicts from the field count of every non-blank line (object_key, line_no, width)."""
    candidates = candidate_objects(listing, prefix)
    first = widths.groupBy("object_key").agg(F.min_by(F.col("width"), F.col("line_no")).alias("first_width"))
    reason = (
        F.when(~F.col("is_gzip"), F.lit("not_gzip"))
        .when(F.col("first_width").isNull(), F.lit("no_lines"))
        .when(F.col("first_width") != READING_WIDTH, F.lit("bad_width"))
    )
    return candidates.join(first, "object_key", "left").select(
        "object_key",
        "file_name",
        "station_id",
        "landed_at",
        reason.alias("reason"),
        F.when(reason == "bad_width", F.col("first_width")).cast("int").alias("width"),
    )


def raw_fields(text: Column) -> list[Column]:
    """The nine positional field texts of a line; missing fields are null, extras dropped."""
    parts = F.split(text, ",", -1)
    return [F.try_element_at(parts, F.lit(i + 1)) for i in range(READING_WIDTH)]


def typed_fields(fields: list[Column]) -> list[Column]:
    """The nine fields typed by the cleaning rules."""
    out = []
    for name, raw in zip(READING_FIELDS, fields):
        typed = lenient_int(raw) if name in INT_FIELDS else strict_float(raw)
        out.append(typed.alias(name))
    return out


@dataclass
class CleanReadings:
    """Result of one cleaning pass.

    ``rows`` carries the ten reading columns plus ``object_key``, ``line_no`` and
    ``landed_at`` of the source line; ``verdicts`` has one row per candidate file; ``rejected`` the files that
    gave no readings, with the reason.
    """

    rows: DataFrame
    verdicts: DataFrame

    @property
    def readings(self) -> DataFrame:
        return self.rows.select(*READING_COLUMNS)

    @property
    def rejected(self) -> DataFrame:
        return self.verdicts.filter(F.col("reason").isNotNull()).select("object_key", "reason", "width")


def clean_readings(
    listing: DataFrame,
    lines: DataFrame,
    prefix: str | None = DEFAULT_PREFIX,
    max_broadcast_files: int | None = None,
) -> CleanReadings:
    """Turn all candidate readings files into typed monthly readings in one plan.

    Accepted files are materialized once (one row per file) and joined back to their
    lines: broadcast when the file count is within bounds, else a shuffle join whose hot
    keys adaptive execution splits.
    """
    verdicts = bounded_broadcast(file_verdicts(listing, lines, prefix), max_broadcast_files)
    accepted = verdicts.filter(F.col("reason").isNull()).select("object_key", "station_id", "landed_at")
    body = text_lines(lines, prefix).join(accepted, "object_key")
    rows = body.select(
        *typed_fields(raw_fields(F.col("text"))),
        "station_id",
        "object_key",
        "line_no",
        "landed_at",
    )
    return CleanReadings(rows=rows, verdicts=verdicts)


def typed_lines(lines: DataFrame, prefix: str | None = DEFAULT_PREFIX) -> DataFrame:
    """Every non-blank line of every candidate object, typed, with its field count.

    Writing this once lets the file verdicts and the accepted rows both come from one
    parse of the raw text.
    """
    return text_lines(lines, prefix).select(
        "object_key",
        "line_no",
        F.size(F.split("text", ",", -1)).alias("width"),
        *typed_fields(raw_fields(F.col("text"))),
    )


def clean_typed_lines(
    listing: DataFrame, typed: DataFrame, prefix: str | None = DEFAULT_PREFIX, max_broadcast_files: int | None = None
) -> CleanReadings:
    """Clean readings from already typed lines (see ``typed_lines``)."""
    verdicts = bounded_broadcast(verdicts_from_widths(listing, typed, prefix), max_broadcast_files)
    accepted = verdicts.filter(F.col("reason").isNull()).select("object_key", "station_id", "landed_at")
    rows = typed.join(accepted, "object_key").select(
        *READING_FIELDS, "station_id", "object_key", "line_no", "landed_at"
    )
    return CleanReadings(rows=rows, verdicts=verdicts)


def clean_readings_parsed_once(
    listing: DataFrame, lines: DataFrame, prefix: str | None = DEFAULT_PREFIX, max_broadcast_files: int | None = None
) -> CleanReadings:
    """Like ``clean_readings``, but the raw text is read and parsed only once.

    All candidate lines are typed and written under the shared checkpoint folder; the
    file verdicts and the accepted rows both come from that table. This pays when the
    raw text is expensive to read, such as gzip files that would be decompressed twice.
    """
    typed = materialize(typed_lines(lines, prefix), "typed-lines")
    return clean_typed_lines(listing, typed, prefix, max_broadcast_files)


def raw_rows(clean: CleanReadings, lines: DataFrame, prefix: str | None = DEFAULT_PREFIX) -> DataFrame:
    """Accepted rows before typing: the nine field texts by position."""
    accepted = clean.verdicts.filter(F.col("reason").isNull()).select("object_key")
    body = text_lines(lines, prefix).join(accepted, "object_key", "left_semi")
    return body.select(*[f.alias(n) for n, f in zip(READING_FIELDS, raw_fields(F.col("text")))])


def cast_reading_values(lines: DataFrame) -> DataFrame:
    """How each distinct raw field text converts to an integer and to a float."""
    texts = (
        lines.select(F.explode(F.split(strip_final_cr(F.col("line")), ",", -1)).alias("text"))
        .distinct()
    )
    return texts.select(
        "text",
        lenient_int(F.col("text")).alias("as_int"),
        strict_float(F.col("text")).alias("as_float"),
    )


def cast_failure_audit(raw: DataFrame) -> DataFrame:
    """Per reading column: present texts and how many of them failed to type."""
    aggs = []
    for name, typed in zip(READING_FIELDS, typed_fields([F.col(c) for c in READING_FIELDS])):
        present = empty_to_null(F.col(name)).isNotNull()
        aggs.append(F.count_if(present).alias(f"{name}__text"))
        aggs.append(F.count_if(present & typed.isNull()).alias(f"{name}__failed"))
    one = raw.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__text").cast("long").alias("n_text"),
                F.col(f"{c}__failed").cast("long").alias("n_failed"),
            )
            for c in READING_FIELDS
        ]
    )
    return one.select(F.inline(rows)).withColumn(
        "failure_rate",
        F.when(F.col("n_text") > 0, F.col("n_failed").cast("double") / F.col("n_text")),
    )


def readings_column_profile(readings: DataFrame) -> DataFrame:
    """Per measure column: rows, nulls, NaN, and range and mean of the counted values."""
    measures = ["tavg", "tmin", "tmax", "prcp", "wspd", "pres", "tsun"]
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in measures:
        v = F.col(c).cast("double")
        ok = v.isNotNull() & ~F.isnan(v)
        aggs += [
            F.count_if(v.isNull()).alias(f"{c}__null"),
            F.count_if(v.isNotNull() & F.isnan(v)).alias(f"{c}__nan"),
            F.min(F.when(ok, v)).alias(f"{c}__min"),
            F.max(F.when(ok, v)).alias(f"{c}__max"),
            F.avg(F.when(ok, v)).alias(f"{c}__mean"),
        ]
    one = readings.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col("n_rows").cast("long").alias("n_rows"),
                F.col(f"{c}__null").cast("long").alias("n_null"),
                F.col(f"{c}__nan").cast("long").alias("n_nan"),
                F.col(f"{c}__min").alias("min_value"),
                F.col(f"{c}__max").alias("max_value"),
                F.col(f"{c}__mean").alias("mean_value"),
            )
            for c in measures
        ]
    )
    return one.select(F.inline(rows))


def dedupe_readings(rows: DataFrame) -> DataFrame:
    """One row per (station_id, year, month): the latest line of the latest object.

    Rows without a usable year or month are dropped. The winner is chosen by an aggregate
    (max by object_key, then line_no), which sorts its rows. They are dealt out by station and
    month first, so no task sorts more than its share, however many rows a scan task reads; a
    station whose file was appended to many times still spreads over as many tasks as months.
    The usable-month test is evaluated inside the aggregate and applied to its result,
    so the typing of year and month runs once per line rather than again in a filter.
    """
    values = F.struct(*[F.col(c) for c in READING_FIELDS if c not in ("year", "month")])
    usable = F.col("year").isNotNull() & F.col("month").isNotNull() & F.col("month").between(1, 12)
    won = rows.repartition("station_id", "year", "month").groupBy("station_id", "year", "month").agg(
        F.max_by(values, F.struct("object_key", "line_no")).alias("v"),
        F.bool_or(usable).alias("_usable"),
    )
    return won.filter("_usable").select(
        "year",
        "month",
        *[F.col(f"v.{c}").alias(c) for c in READING_FIELDS if c not in ("year", "month")],
        "station_id",
    )
