"""Reports over a raw landing folder: each function takes (spark, folder) and returns a DataFrame.

The folder holds the raw data as tables (see ``wxetl.sources.tables``); every report
cleans what it needs with the same operators the batch job uses, so a report and the
loaded warehouse tables always agree on the cleaning rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxetl.operators import analytics as A
from wxetl.operators import changes as CH
from wxetl.operators import conform as C
from wxetl.operators import extremes
from wxetl.operators import readings as R
from wxetl.operators import regional as RG
from wxetl.operators import stations as S
from wxetl.operators import summaries
from wxetl.operators import timeseries as TS
from wxetl.plans import refresh
from wxetl.plans.raw_zone import RawZone
from wxetl.schemas import READING_COLUMNS
from wxetl.session import materialize
from wxetl.sources import tables


# Cleaning and its side outputs
def clean_readings(spark: SparkSession, folder: str) -> DataFrame:
    return RawZone.open(spark, folder).readings


def rejected_reading_files(spark: SparkSession, folder: str) -> DataFrame:
    return RawZone.open(spark, folder).clean.rejected


def list_raw_files(spark: SparkSession, folder: str) -> DataFrame:
    zone = RawZone.open(spark, folder)
    return R.list_raw_files(zone.listing, zone.prefix).drop("is_gzip")


def cast_reading_values(spark: SparkSession, folder: str) -> DataFrame:
    return R.cast_reading_values(RawZone.open(spark, folder).lines)


def cast_failure_audit(spark: SparkSession, folder: str) -> DataFrame:
    zone = RawZone.open(spark, folder)
    return R.cast_failure_audit(R.raw_rows(zone.clean, zone.lines, zone.prefix))


def readings_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return R.readings_column_profile(RawZone.open(spark, folder).readings)


def dedupe_readings(spark: SparkSession, folder: str) -> DataFrame:
    return RawZone.open(spark, folder).deduped


def quarantine_bad_readings(spark: SparkSession, folder: str) -> DataFrame:
    _, quarantined = A.split_quarantine(RawZone.open(spark, folder).clean.rows)
    return quarantined


def duplicate_reading_keys(spark: SparkSession, folder: str) -> DataFrame:
    return A.duplicate_reading_keys(RawZone.open(spark, folder).clean.rows)


def heavy_readings_stations(spark: SparkSession, folder: str) -> DataFrame:
    return A.heavy_readings_stations(RawZone.open(spark, folder).readings)


# Stations
def clean_stations_from_table(spark: SparkSession, folder: str) -> DataFrame:
    return RawZone.open(spark, folder).stations


def station_ids_to_fetch(spark: SparkSession, folder: str) -> DataFrame:
    return S.station_ids_to_fetch(RawZone.open(spark, folder).stations)


def catalogue_id_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return S.catalogue_id_conflicts(RawZone.open(spark, folder).catalogue)


def catalogue_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    return S.catalogue_field_profile(RawZone.open(spark, folder).catalogue)


def duplicate_station_names(spark: SparkSession, folder: str) -> DataFrame:
    return S.duplicate_station_names(RawZone.open(spark, folder).stations)


def station_dimension_current(spark: SparkSession, folder: str) -> DataFrame:
    return S.station_dimension_current(RawZone.open(spark, folder).stations)


def station_factsheets(spark: SparkSession, folder: str) -> DataFrame:
    zone = RawZone.open(spark, folder)
    dimension = S.station_dimension_current(zone.stations)
    return summaries.station_factsheets(dimension, zone.deduped, TS.station_monthly_normals(zone.deduped))


def station_dimension_history(
    spark: SparkSession, folder: str, first_on: str = "2026-12-01", later_on: str = "2027-02-01"
) -> DataFrame:
    """Each station's versions over the first and the later catalogue, dated as given."""
    later = S.clean_stations(tables.later_catalogue(spark, folder))
    history = S.first_versions(station_dimension_current(spark, folder), first_on)
    return S.merge_versions(history, S.station_dimension_current(later), later_on)


def release_value_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly values that a later run of the batch added, revised or removed."""
    zone = RawZone.open(spark, folder)
    return CH.value_changes(zone.fetched_rows(), zone.refetched_rows())


def station_data_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """The source line of every reading in the table that the delta deliveries updated."""
    zone = RawZone.open(spark, folder)
    winners = materialize(refresh.batch_winners(refresh.delivery_rows(zone.update_lines)), "winners")
    return CH.source_lines(zone.fetched_rows(), zone.lines, winners, zone.update_lines)


def station_density_by_country(spark: SparkSession, folder: str) -> DataFrame:
    zone = RawZone.open(spark, folder)
    return S.station_density_by_country(zone.catalogue, zone.readings)


# Star schema
def star_join(spark: SparkSession, folder: str, how: str = "inner") -> DataFrame:
    zone = RawZone.open(spark, folder)
    return A.star_join(zone.readings, zone.stations, how)


def country_year_climate(spark: SparkSession, folder: str) -> DataFrame:
    zone = RawZone.open(spark, folder)
    return A.country_year_climate(zone.readings, zone.countries)


def time_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return A.time_dimension(RawZone.open(spark, folder).readings)


def station_year_summary(spark: SparkSession, folder: str) -> DataFrame:
    return A.station_year_summary(RawZone.open(spark, folder).readings)


def data_completeness(spark: SparkSession, folder: str) -> DataFrame:
    return A.data_completeness(RawZone.open(spark, folder).deduped)


def orphan_readings(spark: SparkSession, folder: str) -> DataFrame:
    zone = RawZone.open(spark, folder)
    return A.orphan_readings(zone.readings, S.station_ids_to_fetch(zone.stations), zone.catalogue)


def stations_without_readings(spark: SparkSession, folder: str) -> DataFrame:
    zone = RawZone.open(spark, folder)
    return A.stations_without_readings(zone.stations, zone.readings)


def station_coverage(spark: SparkSession, folder: str) -> DataFrame:
    zone = RawZone.open(spark, folder)
    return A.station_coverage(zone.deduped, zone.catalogue)


def readings_outside_inventory(spark: SparkSession, folder: str) -> DataFrame:
    zone = RawZone.open(spark, folder)
    return A.readings_outside_inventory(zone.deduped, zone.catalogue)


def country_region_rollup(spark: SparkSession, folder: str) -> DataFrame:
    zone = RawZone.open(spark, folder)
    return A.country_region_rollup(zone.readings, zone.stations)


def country_year_pivot(spark: SparkSession, folder: str) -> DataFrame:
    zone = RawZone.open(spark, folder)
    return A.country_year_pivot(zone.deduped, zone.countries)


def monthly_country_timeseries(spark: SparkSession, folder: str) -> DataFrame:
    zone = RawZone.open(spark, folder)
    return A.monthly_country_timeseries(zone.deduped, zone.countries)


def median_tavg_by_country_month(spark: SparkSession, folder: str) -> DataFrame:
    zone = RawZone.open(spark, folder)
    return A.median_tavg_by_country_month(zone.deduped, zone.countries)


def hemisphere_season_summary(spark: SparkSession, folder: str) -> DataFrame:
    zone = RawZone.open(spark, folder)
    return A.hemisphere_season_summary(zone.deduped, zone.locations)


def latitude_band_summary(spark: SparkSession, folder: str) -> DataFrame:
    zone = RawZone.open(spark, folder)
    return A.latitude_band_summary(zone.deduped, zone.locations)


def elevation_band_summary(spark: SparkSession, folder: str) -> DataFrame:
    zone = RawZone.open(spark, folder)
    return A.elevation_band_summary(zone.deduped, zone.locations)


def grid_cell_climate(spark: SparkSession, folder: str) -> DataFrame:
    zone = RawZone.open(spark, folder)
    return A.grid_cell_climate(zone.deduped, zone.locations)


def elevation_temperature_correlation(spark: SparkSession, folder: str) -> DataFrame:
    zone = RawZone.open(spark, folder)
    return A.elevation_temperature_correlation(zone.deduped, zone.locations, zone.countries)


def warmest_months_top_k(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    zone = RawZone.open(spark, folder)
    return A.warmest_months_top_k(zone.deduped, zone.countries, k)


def approx_distinct_stations(spark: SparkSession, folder: str) -> DataFrame:
    zone = RawZone.open(spark, folder)
    return A.approx_distinct_stations(zone.readings, zone.countries)


def approx_tavg_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    zone = RawZone.open(spark, folder)
    return A.approx_tavg_percentiles(zone.deduped, zone.countries)


def sample_readings_per_country(
    spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    zone = RawZone.open(spark, folder)
    return A.sample_readings_per_country(zone.clean.rows, zone.countries, fraction, seed)


# Time series
def station_monthly_normals(spark: SparkSession, folder: str) -> DataFrame:
    return TS.station_monthly_normals(RawZone.open(spark, folder).deduped)


def monthly_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    deduped = RawZone.open(spark, folder).deduped
    return TS.monthly_anomalies(deduped, TS.station_monthly_normals(deduped))


def extreme_anomaly_months(spark: SparkSession, folder: str) -> DataFrame:
    deduped = RawZone.open(spark, folder).deduped
    normals = TS.station_monthly_normals(deduped)
    return TS.extreme_anomaly_months(TS.monthly_anomalies(deduped, normals), normals)


def station_records(spark: SparkSession, folder: str) -> DataFrame:
    return TS.station_records(RawZone.open(spark, folder).deduped)


def running_record_highs(spark: SparkSession, folder: str) -> DataFrame:
    return TS.running_record_highs(RawZone.open(spark, folder).deduped)


def rolling_12m_precipitation(spark: SparkSession, folder: str) -> DataFrame:
    return TS.rolling_12m_precipitation(RawZone.open(spark, folder).deduped)


def year_over_year_change(spark: SparkSession, folder: str) -> DataFrame:
    return TS.year_over_year_change(RawZone.open(spark, folder).deduped)


def station_warming_trend(spark: SparkSession, folder: str) -> DataFrame:
    return TS.station_warming_trend(RawZone.open(spark, folder).deduped)


def longest_complete_run(spark: SparkSession, folder: str) -> DataFrame:
    return TS.longest_complete_run(RawZone.open(spark, folder).deduped)


def dry_spell_runs(spark: SparkSession, folder: str) -> DataFrame:
    return TS.dry_spell_runs(RawZone.open(spark, folder).deduped)


def missing_month_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return TS.missing_month_gaps(RawZone.open(spark, folder).deduped)


# The loaded fact table, derived straight from the raw tables
def fetched_readings_table(spark: SparkSession, folder: str) -> DataFrame:
    """The readings a full batch run loads: clean rows of the fetched files, conformed."""
    return C.conform_readings(RawZone.open(spark, folder).fetched_rows().select(*READING_COLUMNS))


def fetch_requests(
    spark: SparkSession,
    folder: str,
    base_url: str = "https://data.example.org/monthly",
    landing_prefix: str = "raw_readings_data",
) -> DataFrame:
    from wxetl.operators.landing import fetch_requests as build

    return build(S.station_ids_to_fetch(RawZone.open(spark, folder).stations), base_url, landing_prefix)


# Delta deliveries
def late_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    from wxetl.operators.deliveries import late_delivery_report as report

    return report(RawZone.open(spark, folder).update_lines)


def delivery_volume_by_day(spark: SparkSession, folder: str) -> DataFrame:
    from wxetl.operators.deliveries import delivery_volume_by_day as report

    return report(RawZone.open(spark, folder).update_lines)


# Station neighbourhoods
def nearest_stations(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    from wxetl.operators import spatial

    return spatial.nearest_stations(S.station_locations(RawZone.open(spark, folder).stations, False), k)


def stations_within_radius(spark: SparkSession, folder: str, radius_km: float = 25.0) -> DataFrame:
    from wxetl.operators import spatial

    return spatial.stations_within_radius(S.station_locations(RawZone.open(spark, folder).stations, False), radius_km)


def station_clusters(spark: SparkSession, folder: str, radius_km: float = 25.0) -> DataFrame:
    from wxetl.operators import spatial

    return spatial.station_clusters(S.station_locations(RawZone.open(spark, folder).stations, False), radius_km)


def neighbour_gap_fill(spark: SparkSession, folder: str) -> DataFrame:
    from wxetl.operators import spatial

    zone = RawZone.open(spark, folder)
    neighbours = spatial.nearest_stations(S.station_locations(zone.stations, False), 3)
    return spatial.neighbour_gap_fill(zone.deduped, neighbours)


# Models
def tavg_imputation_model(spark: SparkSession, folder: str) -> DataFrame:
    from wxetl.operators import models

    return models.tavg_imputation(RawZone.open(spark, folder).deduped)


def climate_kmeans(spark: SparkSession, folder: str, k: int = 6) -> DataFrame:
    from wxetl.operators import models

    return models.climate_kmeans(TS.station_monthly_normals(RawZone.open(spark, folder).deduped), k)


def climate_classification(spark: SparkSession, folder: str) -> DataFrame:
    from wxetl.operators import models

    zone = RawZone.open(spark, folder)
    return models.climate_classification(TS.station_monthly_normals(zone.deduped), zone.locations)


def reading_anomaly_model(spark: SparkSession, folder: str) -> DataFrame:
    from wxetl.operators import models

    return models.reading_anomaly_scores(RawZone.open(spark, folder).deduped)


def next_month_forecast(spark: SparkSession, folder: str) -> DataFrame:
    from wxetl.operators import models

    return models.next_month_forecast(RawZone.open(spark, folder).deduped)


def country_annual_anomaly(spark: SparkSession, folder: str) -> DataFrame:
    zone = RawZone.open(spark, folder)
    return TS.country_annual_anomaly(zone.deduped, zone.countries)


def station_reporting_latency(spark: SparkSession, folder: str) -> DataFrame:
    return TS.station_reporting_latency(RawZone.open(spark, folder).deduped)


def precipitation_percentile_months(spark: SparkSession, folder: str) -> DataFrame:
    return TS.precipitation_percentile_months(RawZone.open(spark, folder).deduped)


def station_break_detection(spark: SparkSession, folder: str) -> DataFrame:
    return TS.station_break_detection(RawZone.open(spark, folder).deduped)


def interpolated_climate_grid(spark: SparkSession, folder: str) -> DataFrame:
    zone = RawZone.open(spark, folder)
    return RG.interpolated_climate_grid(zone.deduped, S.station_locations(zone.stations, False))


def neighbour_consistency_check(spark: SparkSession, folder: str) -> DataFrame:
    locations = materialize(S.station_locations(RawZone.open(spark, folder).stations, False), "locations")
    located = monthly_anomalies(spark, folder).join(locations, F.col("station_id") == F.col("id"), "left_semi")
    return RG.neighbour_consistency_check(materialize(located, "anomalies"), locations)


def rainfall_return_levels(spark: SparkSession, folder: str) -> DataFrame:
    return extremes.rainfall_return_levels(RawZone.open(spark, folder).deduped)


def readings_with_station_history(spark: SparkSession, folder: str) -> DataFrame:
    """The readings after a later run of the batch, each with its station as it was then."""
    readings = C.conform_readings(RawZone.open(spark, folder).refetched_rows().select(*READING_COLUMNS))
    return S.readings_with_versions(readings, station_dimension_history(spark, folder))
