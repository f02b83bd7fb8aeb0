"""Values of a place from the stations around it: a climate grid and a check on neighbours."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxetl.functions.geo import EARTH_RADIUS_KM, haversine_km, km_to_degrees
from wxetl.functions.values import counted, value_or_null


def served_grid_points(locations: DataFrame, radius_km: float = 100.0) -> DataFrame:
    """station_id, grid_lat, grid_lon and distance_km of every whole-degree point near a station.

    Points lie at latitudes -89 to 89 and longitudes -180 to 179. In each row of the grid a
    station looks only at the longitudes that its radius can reach there, all of them near a
    pole, and across the 180th meridian.
    """
    reach = km_to_degrees(radius_km)
    lat, lon = F.col("latitude"), F.col("longitude")
    first, last = F.greatest(F.ceil(lat - reach), F.lit(-89)), F.least(F.floor(lat + reach), F.lit(89))
    rows = locations.filter(first <= last).select("id", "latitude", "longitude", F.explode(F.sequence(first, last)).alias("grid_lat"))
    a, b = F.radians("latitude"), F.radians("grid_lat")
    # The longitude at which a point of this row is exactly as far as the radius.
    bend = (math.cos(math.radians(reach)) - F.sin(a) * F.sin(b)) / F.greatest(F.cos(a) * F.cos(b), F.lit(1e-12))
    width = F.degrees(F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), bend))))
    west = F.floor(lon - width - 1e-6)
    around = F.sequence(west, F.least(F.ceil(lon + width + 1e-6), west + 359))
    points = rows.select("id", "latitude", "longitude", "grid_lat", F.explode(around).alias("turn"))
    placed = points.withColumn("grid_lon", F.pmod(F.col("turn") + 180, F.lit(360)) - 180)
    distance = haversine_km(lat, lon, F.col("grid_lat"), F.col("grid_lon"))
    return placed.select(
        F.col("id").alias("station_id"),
        F.col("grid_lat").cast("int").alias("grid_lat"),
        F.col("grid_lon").cast("int").alias("grid_lon"),
        distance.alias("distance_km"),
    ).filter(F.col("distance_km") <= radius_km)


def interpolated_climate_grid(deduped: DataFrame, locations: DataFrame, radius_km: float = 100.0) -> DataFrame:
    """Monthly temperature and precipitation at grid points, from the stations around them.

    Each value is the mean of the stations that have it, weighted by the inverse square of
    their distance; within 1 km all stations weigh the same.

    A station's months of one year travel in one row to each of its grid points.
    """
    values = deduped.filter(counted("tavg") | counted("prcp")).select("station_id", "year", "month", "tavg", "prcp")
    months = F.collect_list(F.struct("month", "tavg", "prcp"))
    years = values.repartition("station_id").groupBy("station_id", "year").agg(months.alias("months"))
    near = F.greatest("distance_km", F.lit(1.0))
    sent = years.join(served_grid_points(locations, radius_km), "station_id").select(
        "grid_lat", "grid_lon", "year", (1 / (near * near)).alias("weight"), "months.month", "months.tavg", "months.prcp"
    )
    arrived = sent.repartition("grid_lat", "grid_lon", "year")
    offers = arrived.select("grid_lat", "grid_lon", "year", "weight", F.inline(F.arrays_zip("month", "tavg", "prcp")))

    def weighted(name: str) -> Column:
        value = value_or_null(name).cast("double")
        mean = F.sum(value * F.col("weight")) / F.sum(F.when(value.isNotNull(), F.col("weight")))
        # Rounding must not carry a mean of equal values beyond them.
        return F.when(mean.isNotNull(), F.greatest(F.min(value), F.least(F.max(value), mean))).alias(name)

    return offers.groupBy("grid_lat", "grid_lon", "year", "month").agg(
        F.count(F.lit(1)).alias("n_stations"), weighted("tavg"), weighted("prcp")
    )


def _tiles(locations: DataFrame, radius_km: float) -> DataFrame:
    """The tiles of the globe that hold a point within the radius of each station.

    ``home`` marks the tile of the station itself. All its neighbours have that tile too.
    """
    reach = km_to_degrees(radius_km) + 1e-6
    across = max(int(90 / reach), 1)
    size = 360 / across
    lat, lon = F.col("latitude"), F.col("longitude")
    sideways = F.sin(F.lit(math.radians(min(reach, 90.0)))) / F.greatest(F.cos(F.radians(lat)), F.lit(1e-12))
    width = F.when(F.abs(lat) + reach >= 90, 180.0).otherwise(F.degrees(F.asin(F.least(F.lit(1.0), sideways))) + 1e-6)
    west = F.floor((lon - width + 180) / size)
    east = F.least(F.floor((lon + width + 180) / size), west + across - 1)
    rows = locations.withColumn("row", F.explode(F.sequence(F.floor((lat - reach + 90) / size), F.floor((lat + reach + 90) / size))))
    tiles = rows.withColumn("turn", F.explode(F.sequence(west, east))).withColumn("col", F.pmod("turn", F.lit(across)))
    home = (F.col("row") == F.floor((lat + 90) / size)) & (F.col("col") == F.pmod(F.floor((lon + 180) / size), F.lit(across)))
    return tiles.select(F.col("id").alias("station_id"), "latitude", "longitude", "row", "col", home.alias("home"))


def _beside_neighbours(radius_km: float):
    """Each anomaly of a tile's own stations with the number and the median of those around it."""

    def run(table: pa.Table) -> pa.Table:
        ids = table["station_id"].combine_chunks().dictionary_encode()
        station = ids.indices.to_numpy()
        months, month = np.unique(table["year"].to_numpy() * 12 + table["month"].to_numpy(), return_inverse=True)
        _, first = np.unique(station, return_index=True)
        lat, lon = (np.radians(table[c].to_numpy()[first]) for c in ("latitude", "longitude"))
        home = table["home"].to_numpy()
        values = np.full((len(first), len(months)), np.nan)
        values[station, month] = table["anomaly"].to_numpy()
        found, middle = np.zeros(values.shape, dtype=np.int64), np.full(values.shape, np.nan)
        points = np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1)
        least = math.cos(min(radius_km / EARTH_RADIUS_KM, math.pi)) - 1e-9
        for s in np.flatnonzero(home[first]):
            near = np.flatnonzero(points @ points[s] >= least)
            a = np.sin((lat[near] - lat[s]) / 2) ** 2 + np.cos(lat[near]) * np.cos(lat[s]) * np.sin((lon[near] - lon[s]) / 2) ** 2
            near = near[(2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(a, 1))) <= radius_km) & (near != s)]
            if len(near):
                ordered = np.sort(values[near], axis=0)  # missing months last
                n = np.count_nonzero(~np.isnan(ordered), axis=0)
                halves = [np.take_along_axis(ordered, at[None], axis=0)[0] for at in (np.maximum(n - 1, 0) // 2, np.minimum(n // 2, len(near) - 1))]
                found[s], middle[s] = n, (halves[0] + halves[1]) / 2
        kept = pa.array(home & (found[station, month] > 0))
        out = table.select(["station_id", "year", "month", "anomaly"])
        out = out.append_column("n_neighbours", pa.array(found[station, month]))
        return out.append_column("neighbour_anomaly", pa.array(middle[station, month])).filter(kept)

    return run


def neighbour_consistency_check(anomalies: DataFrame, locations: DataFrame, radius_km: float = 100.0) -> DataFrame:
    """Each anomaly beside the median anomaly of the stations around it in the same month.

    ``anomalies`` has one row per station and month. The anomalies of a tile of the globe and of
    the stations just outside it meet once for each decade, so what is shuffled grows with the
    anomalies and not with the pairs of neighbours.
    """
    base = anomalies.select("station_id", "year", "month", "anomaly")
    placed = base.join(_tiles(locations, radius_km), "station_id").withColumn("decade", F.expr("year div 10"))
    schema = "station_id string, year int, month int, anomaly double, n_neighbours long, neighbour_anomaly double"
    compared = placed.groupBy("row", "col", "decade").applyInArrow(_beside_neighbours(radius_km), schema)
    return compared.withColumn("difference", F.col("anomaly") - F.col("neighbour_anomaly"))
