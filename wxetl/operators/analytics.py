"""Star-schema queries: joins of readings to stations and grouped summaries.

Station-level tables (one row per station or per station and country) are joined to
readings through a size-checked broadcast, so the readings side is not shuffled for the
join. Aggregations combine map-side before their shuffle, which keeps a station with a
very large share of the readings from landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxetl.functions.values import (
    count_counted,
    counted,
    max_counted,
    mean_counted,
    min_counted,
    sum_counted,
    value_or_null,
)
from wxetl.schemas import READING_COLUMNS, STATION_COLUMNS
from wxetl.session import bounded_broadcast


def join_stations(readings: DataFrame, stations: DataFrame, how: str = "inner") -> DataFrame:
    """Join readings to a station-level table on station_id = id (exact text)."""
    dim = bounded_broadcast(stations.withColumnRenamed("id", "station_id"))
    return readings.join(dim, "station_id", how)


def star_join(readings: DataFrame, stations: DataFrame, how: str = "inner") -> DataFrame:
    """Readings joined row by row to the station rows; repeats per id multiply readings."""
    if how not in ("inner", "left"):
        raise ValueError(f"how must be 'inner' or 'left', not {how!r}")
    joined = join_stations(readings.select(*READING_COLUMNS), stations.select(*STATION_COLUMNS), how)
    return joined.select(*READING_COLUMNS, *STATION_COLUMNS[1:])


def country_year_climate(readings: DataFrame, countries: DataFrame) -> DataFrame:
    """Yearly climate per country: stations, months, mean and extreme temperature, rain."""
    joined = join_stations(readings, countries)
    return joined.groupBy("country", "year").agg(
        F.count_distinct("station_id").alias("n_stations"),
        F.count(F.lit(1)).alias("n_months"),
        mean_counted("tavg").alias("avg_tavg"),
        min_counted("tmin").alias("min_tmin"),
        max_counted("tmax").alias("max_tmax"),
        sum_counted("prcp").alias("total_prcp"),
    )


def readings_count(readings: DataFrame) -> DataFrame:
    return readings.agg(F.count(F.lit(1)).alias("n_rows"))


def time_dimension(readings: DataFrame) -> DataFrame:
    """Calendar dimension of the (year, month) pairs that occur in the readings."""
    valid_month = F.col("month").between(1, 12)
    month_start = F.when(
        valid_month & F.col("year").between(1, 9999), F.make_date("year", "month", F.lit(1))
    )
    quarter = F.when(valid_month, ((F.col("month") - 1) / 3).cast("int") + 1)
    return (
        readings.filter(F.col("year").isNotNull() & F.col("month").isNotNull())
        .groupBy("year", "month")
        .agg(F.count(F.lit(1)).alias("n_readings"))
        .select("year", "month", month_start.alias("month_start"), quarter.alias("quarter"), "n_readings")
    )


def station_year_summary(readings: DataFrame) -> DataFrame:
    return readings.groupBy("station_id", "year").agg(
        F.count(F.lit(1)).alias("n_rows"),
        count_counted("tavg").alias("n_tavg"),
        mean_counted("tavg").alias("avg_tavg"),
        min_counted("tmin").alias("min_tmin"),
        max_counted("tmax").alias("max_tmax"),
        sum_counted("prcp").alias("total_prcp"),
        mean_counted("wspd").alias("avg_wspd"),
    )


def data_completeness(deduped: DataFrame) -> DataFrame:
    return deduped.groupBy("station_id", "year").agg(
        F.count(F.lit(1)).cast("int").alias("months_present"),
        count_counted("tavg").cast("int").alias("tavg_months"),
        count_counted("prcp").cast("int").alias("prcp_months"),
    ).withColumn("complete", F.col("tavg_months") == 12)


def duplicate_reading_keys(rows: DataFrame) -> DataFrame:
    """Station-months with several clean rows: how many, how many versions, objects.

    Counting distinct values multiplies the rows, so the station-months with a single row,
    mostly nearly all, are left out before it.
    """
    key = ["station_id", "year", "month"]
    measures = F.struct(*[F.col(c) for c in ("tavg", "tmin", "tmax", "prcp", "wspd", "pres", "tsun")])
    dated = rows.filter(F.col("year").isNotNull() & F.col("month").isNotNull())
    n_rows = F.count(F.lit(1)).over(Window.partitionBy(*key))
    repeated = dated.select(*key, measures.alias("measures"), "object_key", n_rows.alias("n_rows")).filter("n_rows > 1")
    return repeated.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("measures").alias("n_versions"),
        F.count_distinct("object_key").alias("n_objects"),
    )


def rows_per_station(readings: DataFrame) -> DataFrame:
    return readings.groupBy("station_id").agg(F.count(F.lit(1)).alias("n_rows"))


def orphan_readings(readings: DataFrame, covered_ids: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Reading station ids with no covered station row, and whether the catalogue knows them."""
    counts = rows_per_station(readings)
    orphans = counts.join(
        bounded_broadcast(covered_ids.select(F.col("id").alias("station_id"))), "station_id", "left_anti"
    )
    known = catalogue.select(F.col("id").alias("station_id")).filter(F.col("station_id").isNotNull()).distinct()
    flagged = orphans.join(known.withColumn("in_catalogue", F.lit(True)), "station_id", "left")
    return flagged.select("station_id", "n_rows", F.coalesce("in_catalogue", F.lit(False)).alias("in_catalogue"))


def stations_without_readings(stations: DataFrame, readings: DataFrame) -> DataFrame:
    ids = readings.select(F.col("station_id").alias("id")).distinct()
    covered = stations.filter(F.col("id").isNotNull()).select("id", "country").distinct()
    return covered.join(ids, "id", "left_anti")


def heavy_readings_stations(readings: DataFrame, top: int = 20) -> DataFrame:
    """The stations with the most clean rows, with their share of all rows."""
    counts = rows_per_station(readings)
    total = readings.count()
    leaders = counts.orderBy(F.desc("n_rows"), F.asc("station_id")).limit(top)
    order = Window.orderBy(F.desc("n_rows"), F.asc("station_id"))
    return leaders.select(
        F.row_number().over(order).alias("rank"),
        "station_id",
        "n_rows",
        (F.col("n_rows") / F.lit(float(max(total, 1)))).alias("share"),
    )


def station_coverage(deduped: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Each station's reading span against the monthly coverage years of its catalogue records."""
    span = deduped.groupBy("station_id").agg(
        F.min(F.struct("year", "month")).alias("first"),
        F.max(F.struct("year", "month")).alias("last"),
        F.count(F.lit(1)).alias("n_months"),
    )
    inventory = catalogue.filter(F.col("id").isNotNull()).groupBy(F.col("id").alias("station_id")).agg(
        F.min("inventory.monthly.start").alias("inv_start"),
        F.max("inventory.monthly.end").alias("inv_end"),
    )
    joined = span.join(bounded_broadcast(inventory), "station_id", "left")
    within = F.when(
        F.col("inv_start").isNotNull() & F.col("inv_end").isNotNull(),
        (F.col("first.year") >= F.col("inv_start")) & (F.col("last.year") <= F.col("inv_end")),
    )
    return joined.select(
        "station_id",
        F.col("first.year").alias("first_year"),
        F.col("first.month").alias("first_month"),
        F.col("last.year").alias("last_year"),
        F.col("last.month").alias("last_month"),
        "n_months",
        "inv_start",
        "inv_end",
        within.alias("within_inventory"),
    )


def readings_outside_inventory(deduped: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Deduplicated readings whose year lies in none of the station's monthly coverage spans."""
    spans = (
        catalogue.filter(
            F.col("id").isNotNull()
            & F.col("inventory.monthly.start").isNotNull()
            & F.col("inventory.monthly.end").isNotNull()
        )
        .select(
            F.col("id").alias("station_id"),
            F.struct(
                F.col("inventory.monthly.start").alias("s"), F.col("inventory.monthly.end").alias("e")
            ).alias("span"),
        )
        .groupBy("station_id")
        .agg(F.collect_set("span").alias("spans"))
    )
    joined = deduped.select("station_id", "year", "month").join(bounded_broadcast(spans), "station_id")
    inside = F.exists("spans", lambda s: (F.col("year") >= s["s"]) & (F.col("year") <= s["e"]))
    return joined.filter(~inside).select("station_id", "year", "month")


def quarantine_reason() -> F.Column:
    return (
        F.when(F.col("year").isNull(), F.lit("no_year"))
        .when(F.col("month").isNull() | ~F.col("month").between(1, 12), F.lit("bad_month"))
        .when(counted("tmin") & counted("tmax") & (F.col("tmin") > F.col("tmax")), F.lit("tmin_above_tmax"))
    )


def split_quarantine(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split clean rows into loadable rows and quarantined rows with a reason each."""
    tagged = rows.withColumn("reason", quarantine_reason())
    accepted = tagged.filter(F.col("reason").isNull()).select(*READING_COLUMNS)
    quarantined = tagged.filter(F.col("reason").isNotNull()).select(
        *READING_COLUMNS, "object_key", "line_no", "reason"
    )
    return accepted, quarantined


def country_region_rollup(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Counts and mean temperature by (country, region), by country and in total."""
    regions = stations.filter(F.col("id").isNotNull()).select("id", "country", "region").distinct()
    joined = join_stations(readings, regions)
    grouped = joined.rollup("country", "region").agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("station_id").alias("n_stations"),
        mean_counted("tavg").alias("avg_tavg"),
    )
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).otherwise(2)
    return grouped.select(level.alias("level"), "country", "region", "n_rows", "n_stations", "avg_tavg")


def country_year_pivot(deduped: DataFrame, countries: DataFrame) -> DataFrame:
    """Mean monthly temperature per country and year, twelve months as columns."""
    joined = join_stations(deduped, countries).withColumn("t", value_or_null("tavg").cast("double"))
    wide = joined.groupBy("country", "year").pivot("month", list(range(1, 13))).agg(F.avg("t"))
    months = [F.col(str(m)).alias(f"m{m:02d}") for m in range(1, 13)]
    out = wide.select("country", "year", *months)
    return out.filter(F.coalesce(*[F.col(f"m{m:02d}") for m in range(1, 13)]).isNotNull())


def monthly_country_timeseries(deduped: DataFrame, countries: DataFrame) -> DataFrame:
    joined = join_stations(deduped, countries)
    return joined.groupBy("country", "year", "month").agg(
        F.count_distinct("station_id").alias("n_stations"),
        mean_counted("tavg").alias("avg_tavg"),
        mean_counted("prcp").alias("avg_prcp"),
        max_counted("tmax").alias("max_tmax"),
        min_counted("tmin").alias("min_tmin"),
    )


def median_tavg_by_country_month(deduped: DataFrame, countries: DataFrame) -> DataFrame:
    """Exact quartiles (linear interpolation between closest ranks) per country and month."""
    values = join_stations(deduped.filter(counted("tavg")), countries)
    q = F.percentile(F.col("tavg").cast("double"), [0.25, 0.5, 0.75])
    return (
        values.groupBy("country", "month")
        .agg(F.count(F.lit(1)).alias("n_values"), q.alias("q"))
        .select(
            "country",
            "month",
            "n_values",
            F.col("q")[0].alias("p25"),
            F.col("q")[1].alias("median"),
            F.col("q")[2].alias("p75"),
        )
    )


def with_locations(deduped: DataFrame, locations: DataFrame) -> DataFrame:
    return join_stations(deduped, locations)


def hemisphere_season_summary(deduped: DataFrame, locations: DataFrame) -> DataFrame:
    """Seasonal means per hemisphere; December counts toward the next year's season."""
    joined = with_locations(deduped, locations)
    hemisphere = F.when(F.col("latitude") >= 0, "north").otherwise("south")
    idx = F.floor(F.pmod(F.col("month"), F.lit(12)) / 3).cast("int")
    north = F.element_at(F.array(*[F.lit(s) for s in ("winter", "spring", "summer", "autumn")]), idx + 1)
    south = F.element_at(F.array(*[F.lit(s) for s in ("summer", "autumn", "winter", "spring")]), idx + 1)
    season = F.when(F.col("latitude") >= 0, north).otherwise(south)
    season_year = F.when(F.col("month") == 12, F.col("year") + 1).otherwise(F.col("year"))
    return (
        joined.select(
            hemisphere.alias("hemisphere"),
            season_year.cast("int").alias("season_year"),
            season.alias("season"),
            "tavg",
            "prcp",
        )
        .groupBy("hemisphere", "season_year", "season")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            mean_counted("tavg").alias("avg_tavg"),
            mean_counted("prcp").alias("avg_prcp"),
        )
    )


def latitude_band_summary(deduped: DataFrame, locations: DataFrame) -> DataFrame:
    joined = with_locations(deduped, locations)
    band = F.least(F.floor(F.col("latitude") / 10) * 10, F.lit(80)).cast("int")
    decade = (F.floor(F.col("year") / 10) * 10).cast("int")
    return (
        joined.groupBy(band.alias("band_start"), decade.alias("decade"))
        .agg(
            F.count_distinct("station_id").alias("n_stations"),
            count_counted("tavg").alias("n_values"),
            mean_counted("tavg").alias("avg_tavg"),
        )
        .filter(F.col("n_values") > 0)
    )


def elevation_band_summary(deduped: DataFrame, locations: DataFrame) -> DataFrame:
    joined = with_locations(deduped, locations.filter(F.col("elevation").isNotNull()))
    band = (F.floor(F.col("elevation") / 500) * 500).cast("long")
    return (
        joined.groupBy(band.alias("band_start"))
        .agg(
            F.count_distinct("station_id").alias("n_stations"),
            count_counted("tavg").alias("n_values"),
            mean_counted("tavg").alias("avg_tavg"),
        )
        .filter(F.col("n_values") > 0)
    )


def grid_cell_climate(deduped: DataFrame, locations: DataFrame) -> DataFrame:
    joined = with_locations(deduped, locations)
    return joined.groupBy(
        F.floor("latitude").cast("int").alias("cell_lat"),
        F.floor("longitude").cast("int").alias("cell_lon"),
        "year",
    ).agg(
        F.count_distinct("station_id").alias("n_stations"),
        mean_counted("tavg").alias("avg_tavg"),
        mean_counted("prcp").alias("avg_prcp"),
    )


def elevation_temperature_correlation(
    deduped: DataFrame, locations: DataFrame, countries: DataFrame, min_stations: int = 3
) -> DataFrame:
    """Per country, Pearson correlation of station elevation and 1991-2020 mean temperature."""
    means = (
        deduped.filter(F.col("year").between(1991, 2020))
        .groupBy("station_id")
        .agg(mean_counted("tavg").alias("station_mean"))
        .filter(F.col("station_mean").isNotNull())
    )
    stations = (
        locations.filter(F.col("elevation").isNotNull())
        .select("id", "elevation")
        .join(countries, "id")
        .withColumnRenamed("id", "station_id")
    )
    joined = means.join(stations, "station_id")
    x, y = F.col("elevation").cast("double"), F.col("station_mean")
    return (
        joined.groupBy("country")
        .agg(
            F.count(F.lit(1)).alias("n_stations"),
            F.corr(x, y).alias("_corr"),
            F.stddev_pop(x).alias("_sx"),
            F.stddev_pop(y).alias("_sy"),
        )
        .filter(F.col("n_stations") >= min_stations)
        .select(
            "country",
            "n_stations",
            F.when((F.col("_sx") > 0) & (F.col("_sy") > 0), F.col("_corr")).alias("corr"),
        )
    )


def warmest_months_top_k(deduped: DataFrame, countries: DataFrame, k: int = 10) -> DataFrame:
    """The k warmest station-months per country.

    Ranking happens in two steps: first within each (country, station), which keeps at
    most k rows per station, then across the country's stations. A country holding a
    large share of all readings therefore ranks at most k rows per station in one task.
    """
    rows = join_stations(deduped.filter(counted("tavg")), countries).select(
        "country", "station_id", "year", "month", "tavg"
    )
    order = [F.desc("tavg"), F.asc("station_id"), F.asc("year"), F.asc("month")]
    per_station = rows.withColumn(
        "_r", F.row_number().over(Window.partitionBy("country", "station_id").orderBy(*order))
    ).filter(F.col("_r") <= k)
    ranked = per_station.withColumn("rank", F.row_number().over(Window.partitionBy("country").orderBy(*order)))
    return ranked.filter(F.col("rank") <= k).select("country", "rank", "station_id", "year", "month", "tavg")


def approx_distinct_stations(readings: DataFrame, countries: DataFrame, lg_k: int = 14) -> DataFrame:
    """Sketch-based count of distinct reporting stations per country and year.

    HyperLogLog sketches merge across partitions; lg_k=14 gives a relative standard error
    below 1%, and small counts stay exact in the sketch's coupon modes.
    """
    joined = join_stations(readings, countries)
    return joined.groupBy("country", "year").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("station_id", lg_k)).alias("approx_stations")
    )


def approx_tavg_percentiles(deduped: DataFrame, countries: DataFrame, accuracy: int = 10000) -> DataFrame:
    values = join_stations(deduped.filter(counted("tavg")), countries)
    q = F.percentile_approx("tavg", [0.1, 0.5, 0.9], accuracy)
    return values.groupBy("country").agg(F.count(F.lit(1)).alias("n_values"), q.alias("q")).select(
        "country", "n_values", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90")
    )


def sample_readings_per_country(
    rows: DataFrame, countries: DataFrame, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """Keep each (reading, country) row independently with probability ``fraction``.

    The coin is a hash of the row's source line and country with the seed, so the sample
    is the same for the same seed and input whatever the partitioning, and repeated
    identical lines are still drawn independently.
    """
    joined = join_stations(rows, countries)
    h = F.xxhash64(F.lit(seed), "object_key", "line_no", "country")
    u = (F.pmod(h, F.lit(1 << 53)).cast("double")) / float(1 << 53)
    return joined.filter(u < fraction).select(*READING_COLUMNS, "country")
