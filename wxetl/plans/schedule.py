"""Daily refreshes of the readings table, each with a line in the log of runs.

A run takes the deliveries that arrived since the previous run. The changed readings, the log
line and the time up to which deliveries are in the table switch in one release, so a run that
is stopped and started again applies every delivery once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wxetl.operators import quality
from wxetl.operators.conform import conform_readings
from wxetl.plans import refresh
from wxetl.schemas import READING_COLUMNS, REFRESH_RUNS_TABLE
from wxetl.session import materialize
from wxetl.sources.warehouse import STAR_SCHEMA, Warehouse

TABLES: dict[str, T.StructType] = {**STAR_SCHEMA, "refresh_runs": REFRESH_RUNS_TABLE}

HOUR = 3_600_000_000  # microseconds
DAY = 24 * HOUR
REFRESHED_UNTIL = "refreshed_until"


def start(warehouse: Warehouse, readings: DataFrame, stations: DataFrame) -> None:
    """Load both tables and begin an empty log."""
    log = warehouse.spark.createDataFrame([], REFRESH_RUNS_TABLE)
    warehouse.publish({"staging_readings": readings, "staging_station": stations, "refresh_runs": log})


def run_times(update_lines: DataFrame, hour: int = 7) -> list[int]:
    """The daily run times (UTC, in microseconds since 1970) that cover all deliveries."""
    arrived = F.unix_micros("delivered_at")
    first, last = update_lines.agg(F.min(arrived), F.max(arrived)).first()
    if first is None:
        return []
    first_run, last_run = (-((hour * HOUR - t) // DAY) * DAY + hour * HOUR for t in (first, last))
    return list(range(first_run, last_run + 1, DAY))


def run(warehouse: Warehouse, update_lines: DataFrame, run_at: int) -> None:
    """Apply what arrived after the previous run and by ``run_at``, then check the tables.

    A run time that is already in the table changes nothing; only the checks are made again.
    """
    before = warehouse.release()
    until = before.get("meta", {}).get(REFRESHED_UNTIL)
    if until is None or until < run_at:
        _apply(warehouse, update_lines, until, run_at, before)
    report = quality.quality_report(warehouse.spark, warehouse.read("staging_readings"), warehouse.read("staging_station"))
    timed = report.withColumn("run_at", F.timestamp_micros(F.lit(run_at)))
    timed.write.mode("append").parquet(f"{warehouse.root}/_quality_reports")


def _apply(warehouse: Warehouse, update_lines: DataFrame, until: int | None, run_at: int, before: dict) -> None:
    arrived = F.unix_micros("delivered_at")
    batch = update_lines.filter(arrived <= run_at)
    if until is not None:
        batch = batch.filter(arrived > until)
    n_objects = batch.select("object_key").distinct().count()
    winners = materialize(refresh.batch_winners(refresh.delivery_rows(batch)), "winners")
    keys = winners.select(*refresh.KEY)
    held = warehouse.read_near("staging_readings", keys, before).join(keys, refresh.KEY, "left_semi")
    n_old_rows, n_replaced = held.agg(F.count(F.lit(1)), F.count_distinct(*refresh.KEY)).first()
    n_keys = winners.count()
    n_rows = warehouse.read("staging_readings", before).count() - n_old_rows + n_keys

    counts = {"n_objects": n_objects, "n_added": n_keys - n_replaced, "n_replaced": n_replaced, "n_rows": n_rows}
    line = warehouse.spark.range(1).select(
        F.timestamp_micros(F.lit(run_at)).alias("run_at"), *[F.lit(n).cast("long").alias(c) for c, n in counts.items()]
    )
    updates = {"refresh_runs": (line, line, ["run_at"])}
    if n_keys:
        updates["staging_readings"] = (conform_readings(winners.select(*READING_COLUMNS)), keys, refresh.KEY)
    warehouse.update_all(updates, meta={REFRESHED_UNTIL: run_at}, before=before)
