"""Physical plans: broadcast joins to the station dimension, no Python in the cleaning
plan, pushed-down filters, and a job count that does not grow with the number of files."""

import gzip
import os

from pyspark.sql import functions as F

from wxetl.operators import analytics, models, spatial, timeseries
from wxetl.plans import reports
from wxetl.schemas import CLEAN_READINGS


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_star_join_broadcasts_the_dimension(spark, data_root):
    plan = _plan(reports.star_join(spark, os.path.join(data_root, "sf0.01")))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def _write_files(folder, n):
    os.makedirs(folder)
    for i in range(n):
        # Made-up station files, one reading each.
        with open(os.path.join(folder, f"S{i:04d}.csv.gz"), "wb") as f:
            f.write(gzip.compress(f"2020,{i % 12 + 1},1,0,2,3,4,5,6\n".encode()))


def _readings(spark, *values):
    """One station's June values of successive years, as (tavg, prcp)."""
    rows = [(2000 + i, 6, t, None, None, p, None, None, None, "S") for i, (t, p) in enumerate(values)]
    return spark.createDataFrame(rows, CLEAN_READINGS)


def test_scoring_readings_moves_them_once(spark):
    scores = models.reading_anomaly_scores(_readings(spark, (1.0, None), (2.0, None), (4.0, None), (9.0, None), (5.0, None)))
    assert _plan(scores).count("Exchange ") == 1
    got = {r.year: (r.expected_tavg, round(r.score, 6)) for r in scores.collect()}
    assert got == {2000 + i: (4.0, round((x - 4) / (2 * 1.4826), 6)) for i, x in enumerate([1, 2, 4, 9, 5])}


def test_ranking_precipitation_sorts_once(spark):
    ranks = timeseries.precipitation_percentile_months(_readings(spark, (None, 5.0), (None, 1.0), (None, 5.0)))
    plan = _plan(ranks)
    assert plan.count("Sort [") == plan.count("Exchange ") == 1
    assert {r.year: (r.n_years, r.rank) for r in ranks.collect()} == {2000: (3, 2), 2001: (3, 1), 2002: (3, 2)}


def test_only_repeated_months_are_compared(spark):
    rows = _readings(spark, (1.0, 1.0), (2.0, 2.0), (3.0, float("nan")))
    again = _readings(spark, (1.0, 1.5), (2.0, 2.0)).withColumn("object_key", F.lit("b"))
    repeated = analytics.duplicate_reading_keys(rows.withColumn("object_key", F.lit("a")).union(again).union(again))
    # Plans are printed from the result down: the rows multiply only above the filter.
    plan = _plan(repeated)
    assert plan.index("Expand") < plan.index("Filter (n_rows") < plan.index("Window")
    got = {r.year: (r.n_rows, r.n_versions, r.n_objects) for r in repeated.collect()}
    assert got == {2000: (3, 2, 2), 2001: (3, 1, 2)}


def test_clusters_send_no_labels_to_the_driver(spark, monkeypatch):
    plans, materialize = [], spatial.materialize

    def planned(df, name="stage"):
        plans.append(_plan(df))
        return materialize(df, name)

    monkeypatch.setattr(spatial, "materialize", planned)
    places = spark.createDataFrame([("a", 0.0, 0.0), ("b", 0.0, 0.1), ("c", 5.0, 0.0)], "id string, latitude double, longitude double")
    clusters = spatial.station_clusters(places)
    assert not any("Broadcast" in plan for plan in [*plans, _plan(clusters)])
    assert {r.id: (r.cluster_id, r.cluster_size) for r in clusters.collect()} == {"a": ("a", 2), "b": ("a", 2), "c": ("c", 1)}
