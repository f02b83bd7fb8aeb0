"""Per-station monthly time series: normals, anomalies, records, runs and trends.

All inputs are deduplicated readings (one row per station and calendar month), so a
station's series has at most one row per month however often its raw file repeated a
month; per-station windows therefore stay small even for the heaviest raw object.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxetl.functions.values import (
    count_counted,
    counted,
    index_month,
    index_year,
    mean_counted,
    month_index,
    value_or_null,
)

NORMAL_FIRST_YEAR = 1991
NORMAL_LAST_YEAR = 2020


def station_monthly_normals(
    deduped: DataFrame, first_year: int = NORMAL_FIRST_YEAR, last_year: int = NORMAL_LAST_YEAR
) -> DataFrame:
    """Per station and calendar month: means over the normal period and the spread of tavg."""
    period = deduped.filter(F.col("year").between(first_year, last_year))
    t = value_or_null("tavg").cast("double")
    return (
        period.groupBy("station_id", "month")
        .agg(
            count_counted("tavg").cast("int").alias("n_years"),
            F.avg(t).alias("normal_tavg"),
            mean_counted("tmin").alias("normal_tmin"),
            mean_counted("tmax").alias("normal_tmax"),
            mean_counted("prcp").alias("normal_prcp"),
            F.stddev_samp(t).alias("_sd"),
        )
        .filter(F.col("n_years") >= 1)
        .withColumn("sd_tavg", F.when(F.col("n_years") >= 2, F.col("_sd")))
        .drop("_sd")
    )


def monthly_anomalies(deduped: DataFrame, normals: DataFrame, min_years: int = 10) -> DataFrame:
    """Departure of each counted tavg from the station's normal for that calendar month."""
    usable = normals.filter(F.col("n_years") >= min_years).select("station_id", "month", "normal_tavg")
    rows = deduped.filter(counted("tavg")).select("station_id", "year", "month", "tavg")
    return rows.join(usable, ["station_id", "month"]).select(
        "station_id",
        "year",
        "month",
        "tavg",
        "normal_tavg",
        (F.col("tavg").cast("double") - F.col("normal_tavg")).alias("anomaly"),
    )


def extreme_anomaly_months(anomalies: DataFrame, normals: DataFrame, z_limit: float = 2.0) -> DataFrame:
    sd = normals.select("station_id", "month", "sd_tavg")
    joined = anomalies.join(sd, ["station_id", "month"])
    return joined.filter(
        (F.col("sd_tavg") > 0) & (F.abs("anomaly") > z_limit * F.col("sd_tavg"))
    ).select(
        "station_id",
        "year",
        "month",
        "anomaly",
        (F.col("anomaly") / F.col("sd_tavg")).alias("z"),
        F.when(F.col("anomaly") > 0, "warm").otherwise("cold").alias("direction"),
    )


def station_records(deduped: DataFrame) -> DataFrame:
    """Record high tmax and record low tmin per station and calendar month, with the year."""
    high_key = F.when(counted("tmax"), F.struct(F.col("tmax"), -F.col("year")))
    low_key = F.when(counted("tmin"), F.struct(-F.col("tmin"), -F.col("year")))
    return (
        deduped.groupBy("station_id", "month")
        .agg(
            F.max(value_or_null("tmax")).alias("record_high"),
            F.max_by("year", high_key).alias("high_year"),
            F.min(value_or_null("tmin")).alias("record_low"),
            F.max_by("year", low_key).alias("low_year"),
        )
        .filter(F.col("record_high").isNotNull() | F.col("record_low").isNotNull())
    )


def running_record_highs(deduped: DataFrame) -> DataFrame:
    """Months in which a station's tmax beat every earlier month's tmax."""
    rows = deduped.filter(counted("tmax")).select("station_id", "year", "month", "tmax")
    before = (
        Window.partitionBy("station_id")
        .orderBy("year", "month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_prev = rows.withColumn("previous_record", F.max("tmax").over(before))
    return with_prev.filter(
        F.col("previous_record").isNull() | (F.col("tmax") > F.col("previous_record"))
    ).select("station_id", "year", "month", "tmax", "previous_record")


def rolling_12m_precipitation(deduped: DataFrame) -> DataFrame:
    """Precipitation over the twelve calendar months ending at each station-month."""
    rows = deduped.select("station_id", "year", "month", "prcp").withColumn(
        "_idx", month_index("year", "month")
    )
    window = Window.partitionBy("station_id").orderBy("_idx").rangeBetween(-11, 0)
    p = value_or_null("prcp").cast("double")
    return rows.select(
        "station_id",
        "year",
        "month",
        F.sum(p).over(window).alias("prcp_12m"),
        F.count(p).over(window).cast("int").alias("months_with_prcp"),
    )


def complete_years(deduped: DataFrame) -> DataFrame:
    """Station-years whose twelve months all have a counted tavg, with the annual mean."""
    return (
        deduped.groupBy("station_id", "year")
        .agg(count_counted("tavg").alias("_n"), mean_counted("tavg").alias("annual_tavg"))
        .filter(F.col("_n") == 12)
        .select("station_id", "year", "annual_tavg")
    )


def year_over_year_change(deduped: DataFrame) -> DataFrame:
    years = complete_years(deduped)
    w = Window.partitionBy("station_id").orderBy("year")
    prev_year = F.lag("year").over(w)
    prev_value = F.lag("annual_tavg").over(w)
    return years.select(
        "station_id",
        "year",
        "annual_tavg",
        F.when(prev_year == F.col("year") - 1, F.col("annual_tavg") - prev_value).alias("change"),
    )


def station_warming_trend(deduped: DataFrame, min_years: int = 20, pivot_year: int = 2000) -> DataFrame:
    """Least-squares trend of annual mean temperature, in degrees per decade."""
    years = complete_years(deduped)
    x, y = F.col("year").cast("double"), F.col("annual_tavg")
    fit = years.groupBy("station_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_years"),
        F.covar_pop(x, y).alias("_cxy"),
        F.var_pop(x).alias("_vx"),
        F.avg(x).alias("_mx"),
        F.avg(y).alias("_my"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
    slope = F.col("_cxy") / F.col("_vx")
    return fit.filter(F.col("n_years") >= min_years).select(
        "station_id",
        "n_years",
        (slope * 10).alias("slope_per_decade"),
        (F.col("_my") + slope * (F.lit(float(pivot_year)) - F.col("_mx"))).alias("intercept"),
        "first_year",
        "last_year",
    )


def _islands(rows: DataFrame) -> DataFrame:
    """Label runs of consecutive month indexes per station (gaps-and-islands)."""
    w = Window.partitionBy("station_id").orderBy("_idx")
    return rows.withColumn("_island", F.col("_idx") - F.row_number().over(w))


def _bounds(prefix_start: str, prefix_end: str) -> list:
    return [
        index_year(F.col("_first")).alias(f"{prefix_start}_year"),
        index_month(F.col("_first")).alias(f"{prefix_start}_month"),
        index_year(F.col("_last")).alias(f"{prefix_end}_year"),
        index_month(F.col("_last")).alias(f"{prefix_end}_month"),
    ]


def longest_complete_run(deduped: DataFrame) -> DataFrame:
    """Each station's longest run of consecutive months present; earliest on ties."""
    rows = deduped.select("station_id", month_index("year", "month").alias("_idx"))
    runs = _islands(rows).groupBy("station_id", "_island").agg(
        F.min("_idx").alias("_first"), F.max("_idx").alias("_last"), F.count(F.lit(1)).alias("_n")
    )
    best = runs.groupBy("station_id").agg(
        F.max_by(F.struct("_first", "_last", "_n"), F.struct(F.col("_n"), -F.col("_first"))).alias("b")
    )
    return best.select("station_id", "b.*").select(
        "station_id", *_bounds("start", "end"), F.col("_n").cast("int").alias("n_months")
    )


def dry_spell_runs(deduped: DataFrame, threshold_mm: float = 10.0, min_months: int = 3) -> DataFrame:
    """Runs of at least ``min_months`` consecutive months with prcp below the threshold."""
    dry = deduped.filter(counted("prcp") & (F.col("prcp") < threshold_mm)).select(
        "station_id", month_index("year", "month").alias("_idx"), F.col("prcp").cast("double").alias("p")
    )
    runs = _islands(dry).groupBy("station_id", "_island").agg(
        F.min("_idx").alias("_first"),
        F.max("_idx").alias("_last"),
        F.count(F.lit(1)).alias("_n"),
        F.sum("p").alias("total_prcp"),
    )
    return runs.filter(F.col("_n") >= min_months).select(
        "station_id", *_bounds("start", "end"), F.col("_n").cast("int").alias("n_months"), "total_prcp"
    )


def missing_month_gaps(deduped: DataFrame) -> DataFrame:
    """Runs of absent calendar months between a station's first and last reading."""
    rows = deduped.select("station_id", month_index("year", "month").alias("_idx"))
    w = Window.partitionBy("station_id").orderBy("_idx")
    gaps = rows.withColumn("_prev", F.lag("_idx").over(w)).filter(F.col("_idx") - F.col("_prev") > 1)
    first, last = F.col("_prev") + 1, F.col("_idx") - 1
    return gaps.select(
        "station_id",
        index_year(first).alias("gap_start_year"),
        index_month(first).alias("gap_start_month"),
        index_year(last).alias("gap_end_year"),
        index_month(last).alias("gap_end_month"),
        (last - first + 1).cast("int").alias("n_missing"),
    )


def country_annual_anomaly(deduped: DataFrame, countries: DataFrame) -> DataFrame:
    """Per country and year, the mean departure of complete station-years from each
    station's own 1991-2020 annual mean, with the number of stations averaged."""
    years = complete_years(deduped)
    base = (
        years.filter(F.col("year").between(NORMAL_FIRST_YEAR, NORMAL_LAST_YEAR))
        .groupBy("station_id")
        .agg(F.avg("annual_tavg").alias("_normal"), F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") >= 10)
    )
    anomalies = years.join(base, "station_id").withColumn("anomaly", F.col("annual_tavg") - F.col("_normal"))
    joined = anomalies.join(countries.withColumnRenamed("id", "station_id"), "station_id")
    return joined.groupBy("country", "year").agg(
        F.count(F.lit(1)).alias("n_stations"), F.avg("anomaly").alias("mean_anomaly")
    )


def newest_month(deduped: DataFrame) -> int | None:
    """The index of the month in which most stations last reported, the later one on a tie.

    A reading with a wrong year far ahead would make a bad measure of what is new.
    """
    last = deduped.groupBy("station_id").agg(F.max(month_index("year", "month")).alias("last"))
    most = last.groupBy("last").agg(F.count(F.lit(1)).alias("n")).agg(F.max(F.struct("n", "last")).alias("most"))
    return most.select("most.last").first()[0]


def station_reporting_latency(deduped: DataFrame) -> DataFrame:
    """Each station's latest month and how many months it trails the newest month of most
    stations (0 if it is ahead), to spot stations that stopped reporting."""
    last = deduped.groupBy("station_id").agg(F.max(month_index("year", "month")).alias("_last"))
    newest = newest_month(deduped)
    if newest is None:
        return last.select("station_id", F.lit(None).cast("int").alias("last_year"),
                           F.lit(None).cast("int").alias("last_month"), F.lit(None).cast("int").alias("months_behind"))
    return last.select(
        "station_id",
        index_year(F.col("_last")).alias("last_year"),
        index_month(F.col("_last")).alias("last_month"),
        F.greatest(F.lit(newest) - F.col("_last"), F.lit(0)).cast("int").alias("months_behind"),
    )


def precipitation_percentile_months(deduped: DataFrame) -> DataFrame:
    """Each month's precipitation ranked among the same calendar month of all the station's years.

    A rank of 1 is the driest; equal values share a rank and the middle of their percentiles.
    """
    rows = deduped.filter(counted("prcp")).select("station_id", "year", "month", "prcp")
    # One order serves all three windows, so a task holds its rows sorted only once.
    driest_first = Window.partitionBy("station_id", "month").orderBy("prcp")
    n_years = F.count(F.lit(1)).over(driest_first.rangeBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    rank = F.rank().over(driest_first)
    equal = F.count(F.lit(1)).over(driest_first.rangeBetween(Window.currentRow, Window.currentRow))
    return rows.select(
        "station_id",
        "year",
        "month",
        "prcp",
        n_years.cast("int").alias("n_years"),
        rank.cast("int").alias("rank"),
        (100 * (rank - 1 + equal / 2) / n_years).alias("percentile"),
    )


def station_break_detection(deduped: DataFrame, min_years: int = 20) -> DataFrame:
    """The split of each station's complete years at which its annual means shift most.

    The statistic compares the means before and after a split on standardised values (the
    standard normal homogeneity test). Stations whose years are all equal have no split.
    """
    station = Window.partitionBy("station_id")
    value = F.col("annual_tavg")
    years = (
        complete_years(deduped)
        .withColumn("n", F.count(F.lit(1)).over(station))
        .withColumn("mean", F.avg(value).over(station))
        .withColumn("spread", F.stddev_samp(value).over(station))
        .withColumn("varied", F.min(value).over(station) < F.max(value).over(station))
        .filter((F.col("n") >= min_years) & F.col("varied"))
    )
    before = station.orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    after = station.orderBy("year").rowsBetween(0, Window.unboundedFollowing)
    z = (value - F.col("mean")) / F.col("spread")
    splits = years.select(
        "station_id",
        "year",
        "n",
        F.count(F.lit(1)).over(before).alias("k"),
        F.avg(z).over(before).alias("z_before"),
        F.avg(z).over(after).alias("z_after"),
        (F.avg(value).over(after) - F.avg(value).over(before)).alias("shift"),
    ).filter("k > 0")
    statistic = F.col("k") * F.col("z_before") ** 2 + (F.col("n") - F.col("k")) * F.col("z_after") ** 2
    # Rounding keeps equal statistics equal, so that the earliest of them wins.
    order = F.struct(F.round("statistic", 9), -F.col("year"))
    best = splits.withColumn("statistic", statistic).groupBy("station_id").agg(
        F.max_by(F.struct("n", "statistic", "year", "shift"), order).alias("b")
    )
    return best.select(
        "station_id",
        F.col("b.n").cast("int").alias("n_years"),
        "b.statistic",
        F.col("b.year").alias("break_year"),
        "b.shift",
    )
