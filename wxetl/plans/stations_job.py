"""Station jobs over the catalogue file itself (one gzipped multi-line JSON array)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wxetl.operators import stations as S
from wxetl.schemas import CLEAN_STATIONS, STATION_PATHS
from wxetl.sources import clean_files
from wxetl.sources.catalogue import read_catalogue


def clean_stations_job(spark: SparkSession, catalogue_path: str, station_csv: str | None = None) -> DataFrame:
    """Covered stations from the catalogue file, read with the declared schema.

    When ``station_csv`` is given, the rows are also written there as the headed
    station CSV folder.
    """
    stations = S.clean_stations(read_catalogue(spark, catalogue_path))
    if station_csv:
        clean_files.write_stations_csv(stations, station_csv)
    return stations


def _has_path(schema: T.StructType, path: str) -> bool:
    current: T.DataType = schema
    for part in path.split("."):
        if not isinstance(current, T.StructType) or part not in current.fieldNames():
            return False
        current = current[part].dataType
    return True


def scan_catalogue_inferred(spark: SparkSession, catalogue_path: str) -> DataFrame:
    """Covered stations from the catalogue with its schema inferred from the data.

    Paths absent from every record become null columns, and the location fields are
    cast to the declared number types whatever the inference chose.
    """
    raw = read_catalogue(spark, catalogue_path, schema=None)
    types = {f.name: f.dataType for f in CLEAN_STATIONS.fields}
    columns = []
    for name, path in STATION_PATHS.items():
        value = F.col(path) if _has_path(raw.schema, path) else F.lit(None)
        columns.append(value.cast(types[name]).alias(name))
    return raw.select(*columns).filter(S.has_daily_coverage())
