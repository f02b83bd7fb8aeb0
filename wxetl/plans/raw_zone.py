"""Raw landing data of one folder, with the cleaned data sets derived from it once."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxetl.functions.paths import readings_file_name
from wxetl.operators import readings as R
from wxetl.operators import stations as S
from wxetl.session import materialize
from wxetl.sources import fs, tables


def spread(df: DataFrame) -> DataFrame:
    """Give CPU-heavy text parsing at least one task per core.

    A few large Parquet row groups can make a scan with fewer tasks than cores; the
    lines are then dealt round-robin to the default parallelism. Scans that are already
    wide enough are left as they are, so large inputs pay no extra shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


# The open zones, each with the state of the folder's files when it was opened.
_OPEN: dict[tuple[str, str, str], tuple[tuple, "RawZone"]] = {}


class RawZone:
    """The catalogue, the readings listing and lines, and the delta deliveries of a folder.

    Derived data sets are built lazily. The clean readings and the deduplicated readings
    are written once under the shared checkpoint folder and read back, so every report
    on the same zone in a session reads those layers instead of cleaning raw text again.
    ``RawZone.open`` returns the session's zone of a folder, or a new one when the folder's
    files have changed; ``RawZone(...)`` always gives a fresh one.
    """

    def __init__(self, spark: SparkSession, folder: str, prefix: str = R.DEFAULT_PREFIX):
        self.spark = spark
        self.folder = folder
        self.prefix = prefix

    @classmethod
    def open(cls, spark: SparkSession, folder: str, prefix: str = R.DEFAULT_PREFIX) -> "RawZone":
        key = (spark.sparkContext.applicationId, folder, prefix)
        state = fs.fingerprint(spark, folder)
        if key not in _OPEN or _OPEN[key][0] != state:
            _OPEN[key] = (state, cls(spark, folder, prefix))
        return _OPEN[key][1]

    @classmethod
    def forget(cls, spark: SparkSession, folder: str, prefix: str = R.DEFAULT_PREFIX) -> None:
        """Drop the session's zone of a folder, e.g. after new raw data landed."""
        _OPEN.pop((spark.sparkContext.applicationId, folder, prefix), None)

    @cached_property
    def catalogue(self) -> DataFrame:
        return tables.catalogue(self.spark, self.folder)

    @cached_property
    def listing(self) -> DataFrame:
        return tables.listing(self.spark, self.folder)

    @cached_property
    def lines(self) -> DataFrame:
        return spread(tables.lines(self.spark, self.folder))

    @cached_property
    def n_lines(self) -> int:
        return tables.lines(self.spark, self.folder).count()

    @cached_property
    def update_lines(self) -> DataFrame:
        return tables.update_lines(self.spark, self.folder)

    @cached_property
    def stations(self) -> DataFrame:
        return S.clean_stations(self.catalogue)

    @cached_property
    def countries(self) -> DataFrame:
        return S.station_countries(self.stations)

    @cached_property
    def locations(self) -> DataFrame:
        return S.station_locations(self.stations)

    @cached_property
    def clean(self) -> R.CleanReadings:
        """Raw text is parsed once: all candidate lines are typed and written, the file
        verdicts come from that table, and the accepted rows are a broadcast join on it."""
        return R.clean_readings_parsed_once(self.listing, self.lines, self.prefix)

    @property
    def readings(self) -> DataFrame:
        return self.clean.readings

    @cached_property
    def deduped(self) -> DataFrame:
        return materialize(R.dedupe_readings(self.clean.rows), "deduped")

    @cached_property
    def later_clean(self) -> R.CleanReadings:
        """The files renewed or added at the source since the first fetch, cleaned."""
        listing = tables.later_listing(self.spark, self.folder)
        return R.clean_readings_parsed_once(listing, tables.later_lines(self.spark, self.folder), self.prefix)

    def fetched_rows(self) -> DataFrame:
        """Clean rows of the files a fetch of the covered stations brings in.

        A fetch copies exactly '<id>.csv.gz' for each covered id, so other files of a
        station ('<id>.v2.csv.gz') and files of uncovered ids never enter the tables.
        """
        return self.own_files(self.clean.rows).join(_fetched(self.stations), "station_id", "left_semi")

    def refetched_rows(self) -> DataFrame:
        """Clean rows of the files that are current after a later run fetched all files again.

        The source then serves the renewed files and the unchanged rest. A station keeps the
        file of the first fetch if its new one is rejected or it is no longer requested.
        """
        requested = _fetched(S.clean_stations(tables.later_catalogue(self.spark, self.folder)))
        renewed = self.own_files(self.later_clean.verdicts).join(requested, "station_id", "left_semi")
        accepted = renewed.filter(F.col("reason").isNull()).select("object_key")
        new = self.later_clean.rows.join(accepted, "object_key", "left_semi")
        # Unchanged files of stations requested only now are fetched for the first time.
        unchanged = requested.join(
            self.own_files(self.later_clean.verdicts).select("station_id"), "station_id", "left_anti"
        )
        first = _fetched(self.stations).unionByName(unchanged).distinct()
        kept = self.own_files(self.clean.rows).join(first, "station_id", "left_semi")
        return kept.join(accepted, "object_key", "left_anti").unionByName(new)

    def own_files(self, rows: DataFrame) -> DataFrame:
        """Only the rows about files named '<id>.csv.gz'."""
        own = F.concat(F.lit(self.prefix + "/"), readings_file_name(F.col("station_id")))
        return rows.filter(F.col("object_key") == own)


def _fetched(stations: DataFrame) -> DataFrame:
    return S.station_ids_to_fetch(stations).withColumnRenamed("id", "station_id")
