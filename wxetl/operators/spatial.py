"""Neighbourhoods of stations on the sphere without comparing all pairs.

Stations are put into latitude-longitude cells. A station looks only into the cells
that can hold a station within the search radius: the rows within the radius in
latitude, and in each row the longitudes within reach at that row's highest latitude
(every longitude near a pole, across the antimeridian by wrapping). Candidate pairs are
then tested with the exact haversine distance, so results are exact while the work
grows with the number of close pairs rather than with the square of the stations.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxetl.functions.geo import EARTH_RADIUS_KM, haversine_km, km_to_degrees
from wxetl.session import bounded_broadcast, materialize


def _cells(lat: Column, lon: Column, cell_deg: float) -> tuple[Column, Column]:
    n_lon = int(math.ceil(360.0 / cell_deg))
    row = F.floor((lat + 90.0) / cell_deg).cast("int")
    col = F.pmod(F.floor((lon + 180.0) / cell_deg).cast("int"), F.lit(n_lon))
    return row, col


def _probe_cells(stations: DataFrame, cell_deg: float, reach_deg: Column) -> DataFrame:
    """(id, row, col) of every cell a station must look into to find all stations within
    ``reach_deg`` degrees of arc (a column, so each station can have its own reach)."""
    n_lon = int(math.ceil(360.0 / cell_deg))
    n_lat = int(math.ceil(180.0 / cell_deg))
    lat, lon = F.col("latitude"), F.col("longitude")
    lo_row = F.greatest(F.floor((lat - reach_deg + 90.0) / cell_deg), F.lit(0)).cast("int")
    hi_row = F.least(F.floor((lat + reach_deg + 90.0) / cell_deg), F.lit(n_lat - 1)).cast("int")
    rows = stations.withColumn("_reach", reach_deg).withColumn(
        "row", F.explode(F.sequence(lo_row, hi_row))
    )
    # Highest latitude the row can hold, capped at the pole.
    row_top = F.least(
        F.greatest(F.abs(F.col("row") * cell_deg - 90.0), F.abs((F.col("row") + 1) * cell_deg - 90.0)),
        F.lit(90.0),
    )
    sin_r = F.sin(F.radians(F.least(F.col("_reach"), F.lit(90.0))))
    cos_top = F.cos(F.radians(row_top))
    all_lon = (cos_top <= sin_r) | (F.col("_reach") >= 90.0)
    dlon = F.degrees(F.asin(F.least(F.lit(1.0), sin_r / F.greatest(cos_top, F.lit(1e-12)))))
    span = F.when(all_lon, F.lit(n_lon)).otherwise(F.ceil(dlon / cell_deg).cast("int") + 1)
    center = F.floor((lon + 180.0) / cell_deg).cast("int")
    offsets = F.when(
        span * 2 + 1 >= n_lon, F.sequence(F.lit(0), F.lit(n_lon - 1))
    ).otherwise(F.transform(F.sequence(-span, span), lambda o: F.pmod(center + o, F.lit(n_lon))))
    return rows.select("id", "row", F.explode(offsets).alias("col"), "_reach").distinct()


def stations_within_radius(locations: DataFrame, radius_km: float = 25.0) -> DataFrame:
    """Every unordered pair of stations at most ``radius_km`` apart, with id_a < id_b."""
    reach = km_to_degrees(radius_km)
    cell = max(reach, 0.01)
    pts = locations.select("id", "latitude", "longitude")
    row, col = _cells(F.col("latitude"), F.col("longitude"), cell)
    homes = pts.select(
        F.col("id").alias("id_b"),
        F.col("latitude").alias("lat_b"),
        F.col("longitude").alias("lon_b"),
        row.alias("row"),
        col.alias("col"),
    )
    probes = _probe_cells(pts, cell, F.lit(reach)).join(pts.hint("merge"), "id")
    pairs = probes.join(homes.hint("merge"), ["row", "col"]).filter(F.col("id") < F.col("id_b"))
    dist = haversine_km(F.col("latitude"), F.col("longitude"), F.col("lat_b"), F.col("lon_b"))
    return (
        pairs.select(F.col("id").alias("id_a"), "id_b", dist.alias("distance_km"))
        .filter(F.col("distance_km") <= radius_km)
    )


def _split_dense_cells(pts: DataFrame, cell_deg: float, max_per_cell: int = 4096) -> float:
    """Halve the cell size while some cell holds more than ``max_per_cell`` stations, so a
    dense cluster does not make every one of its stations compare with all the others.
    Sparse regions then need a few more doubling rounds, which are cheap."""
    while cell_deg > 1e-4:
        row, col = _cells(F.col("latitude"), F.col("longitude"), cell_deg)
        densest = pts.groupBy(row.alias("r"), col.alias("c")).count().agg(F.max("count")).first()[0]
        if densest is None or densest <= max_per_cell:
            break
        cell_deg /= 2
    return cell_deg


def _sites(pts: DataFrame, keep: int, salt_buckets: int = 16) -> DataFrame:
    """Stations grouped by exact coordinates: how many, and the ``keep`` smallest ids.

    Ranking runs in two steps, first within salted slices of a site and then over the
    few survivors, so a site holding a large share of all stations is not ranked in
    one task.
    """
    salted = pts.withColumn("_salt", F.pmod(F.xxhash64("id"), F.lit(salt_buckets)))
    by_slice = Window.partitionBy("latitude", "longitude", "_salt").orderBy("id")
    first = salted.withColumn("_r", F.row_number().over(by_slice)).filter(F.col("_r") <= keep)
    by_site = Window.partitionBy("latitude", "longitude").orderBy("id")
    second = first.withColumn("_r", F.row_number().over(by_site)).filter(F.col("_r") <= keep)
    ids = second.groupBy("latitude", "longitude").agg(F.array_sort(F.collect_list("id")).alias("ids"))
    counts = pts.groupBy("latitude", "longitude").agg(F.count(F.lit(1)).alias("n"))
    return counts.join(ids, ["latitude", "longitude"]).withColumn("site", F.col("ids")[0])


def nearest_stations(
    locations: DataFrame, k: int = 3, cell_deg: float | None = None, max_per_cell: int = 4096
) -> DataFrame:
    """Each station's k nearest other stations; ties by neighbour id.

    Stations at identical coordinates form one site that carries its station count and
    its k+1 smallest ids, so many stations at one point never compare with each other
    pairwise. Sites search cell rings of doubling reach until their k-th nearest station
    lies inside a reach that guarantees no closer station was missed. By default the
    cell is the arc that would hold about k sites if they were spread evenly over the
    sphere, halved while some cell is denser than ``max_per_cell`` sites.
    """
    pts = materialize(locations.select("id", "latitude", "longitude"), "knn-points")
    sites = materialize(_sites(pts, k + 1), "knn-sites")
    total = sites.count()
    if cell_deg is None:
        even = math.degrees(math.sqrt(4 * math.pi * max(k, 1) / max(total, 1)))
        cell_deg = min(max(even, 0.05), 10.0)
        cell_deg = _split_dense_cells(sites, cell_deg, max_per_cell)
    pending = sites.select(F.col("site").alias("id"), "latitude", "longitude", "n")
    reach = cell_deg
    found = []
    while True:
        # The grid coarsens as the reach grows, so a site probes a bounded number of cells.
        grid = max(cell_deg, reach / 4)
        row, col = _cells(F.col("latitude"), F.col("longitude"), grid)
        homes = sites.select(
            F.col("site").alias("nb_site"),
            F.col("latitude").alias("lat_b"),
            F.col("longitude").alias("lon_b"),
            F.col("n").alias("nb_n"),
            F.col("ids").alias("nb_ids"),
            row.alias("row"),
            col.alias("col"),
        )
        probes = _probe_cells(pending.select("id", "latitude", "longitude"), grid, F.lit(reach))
        cand = probes.join(pending, "id").join(homes, ["row", "col"]).filter(F.col("id") != F.col("nb_site"))
        cand = cand.select(
            "id",
            "n",
            "nb_site",
            "nb_n",
            "nb_ids",
            haversine_km(F.col("latitude"), F.col("longitude"), F.col("lat_b"), F.col("lon_b")).alias(
                "distance_km"
            ),
        )
        upto = Window.partitionBy("id").orderBy("distance_km", "nb_site").rowsBetween(Window.unboundedPreceding, 0)
        need = F.lit(k) - (F.col("n") - 1)
        cand = cand.withColumn("_cum", F.sum("nb_n").over(upto))
        reached = cand.groupBy("id").agg(F.min(F.when(F.col("_cum") >= need, F.col("distance_km"))).alias("_dk"))
        limit_km = math.radians(min(reach, 180.0)) * EARTH_RADIUS_KM
        status = pending.join(reached, "id", "left").withColumn(
            "_dk", F.when(need <= 0, F.lit(0.0)).otherwise(F.col("_dk"))
        )
        last_round = reach >= 180.0
        resolved = status.filter((F.col("_dk").isNotNull() & (F.col("_dk") <= limit_km)) | F.lit(last_round))
        resolved = resolved.select("id", "_dk")
        kept = cand.join(resolved, "id").filter(F.col("_dk").isNull() | (F.col("distance_km") <= F.col("_dk")))
        found.append(materialize(kept.select("id", "nb_ids", "distance_km"), "knn-found"))
        pending = materialize(pending.join(resolved, "id", "left_anti"), "knn-pending")
        if last_round or pending.count() == 0:
            break
        reach *= 2
    others = found[0]
    for more in found[1:]:
        others = others.unionByName(more)
    offers = others.select(F.col("id").alias("site"), F.explode("nb_ids").alias("neighbour_id"), "distance_km")
    own = sites.select("site", F.explode("ids").alias("neighbour_id"), F.lit(0.0).alias("distance_km"))
    offers = bounded_broadcast(offers.unionByName(own))
    members = pts.join(bounded_broadcast(sites.select("latitude", "longitude", "site")), ["latitude", "longitude"])
    joined = members.select("id", "site").join(offers, "site").filter(F.col("id") != F.col("neighbour_id"))
    order = Window.partitionBy("id").orderBy("distance_km", "neighbour_id")
    ranked = joined.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("id", F.col("rank").cast("int").alias("rank"), "neighbour_id", "distance_km")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Smallest node id of each node's connected component.

    Each round every node takes the smallest label among itself and its neighbours, then
    jumps to the label of its label (pointer jumping), which shortens long chains
    quickly. Rounds continue until no label changes, so the result is exact whatever the
    shape of the graph; labels are written out each round to keep lineage short.

    All joins are merge joins: compressed labels look small enough to broadcast long after
    they are not, and every round would send them all to the driver again.
    """
    links = edges.select(F.col("id_a").alias("src"), F.col("id_b").alias("dst"))
    links = materialize(
        links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))), "cc-edges"
    )
    labels = materialize(nodes.select("id", F.col("id").alias("label")), "cc-labels")
    while True:
        offered = links.join(labels.withColumnRenamed("id", "src").hint("merge"), "src").select(
            F.col("dst").alias("id"), F.col("label").alias("offer")
        )
        best = offered.groupBy("id").agg(F.min("offer").alias("offer"))
        step = labels.join(best.hint("merge"), "id", "left").select(
            "id", F.least("label", F.coalesce("offer", "label")).alias("label"), F.col("label").alias("_old")
        )
        parent = step.select(F.col("id").alias("label"), F.col("label").alias("_jump"))
        jumped = step.join(parent.hint("merge"), "label", "left").select(
            "id", F.least("label", F.coalesce("_jump", "label")).alias("label"), "_old"
        )
        jumped = materialize(jumped, "cc-labels")
        changed = jumped.filter(F.col("label") != F.col("_old")).limit(1).count()
        labels = jumped.drop("_old")
        if changed == 0:
            return labels


def station_clusters(locations: DataFrame, radius_km: float = 25.0) -> DataFrame:
    """Clusters of stations linked by chains of neighbours within ``radius_km``."""
    nodes = locations.select("id").distinct()
    labels = connected_components(nodes, stations_within_radius(locations, radius_km))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes.hint("merge"), "label").select("id", F.col("label").alias("cluster_id"), "cluster_size")


def neighbour_gap_fill(deduped: DataFrame, neighbours: DataFrame, max_km: float = 100.0) -> DataFrame:
    """Fill missing monthly tavg from the lowest-ranked neighbour within ``max_km`` that
    has a value for the same year and month."""
    from wxetl.functions.values import counted

    targets = deduped.filter(~counted("tavg")).select("station_id", "year", "month")
    near = neighbours.filter(F.col("distance_km") <= max_km).select(
        F.col("id").alias("station_id"), "rank", F.col("neighbour_id").alias("source_id"), "distance_km"
    )
    values = deduped.filter(counted("tavg")).select(
        F.col("station_id").alias("source_id"), "year", "month", F.col("tavg").alias("tavg_filled")
    )
    offers = targets.join(near, "station_id").join(values, ["source_id", "year", "month"])
    best = offers.groupBy("station_id", "year", "month").agg(
        F.min_by(F.struct("tavg_filled", "source_id", "distance_km"), "rank").alias("b")
    )
    return best.select("station_id", "year", "month", "b.tavg_filled", "b.source_id", "b.distance_km")
