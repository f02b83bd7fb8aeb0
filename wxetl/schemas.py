"""Declared schemas of the raw inputs, the clean data sets and the warehouse tables."""

from pyspark.sql import types as T

# Positional names of the nine fields of a headerless readings line.
READING_FIELDS = ["year", "month", "tavg", "tmin", "tmax", "prcp", "wspd", "pres", "tsun"]
INT_FIELDS = ["year", "month", "tsun"]
MEASURES = ["tavg", "tmin", "tmax", "prcp", "wspd", "pres"]
READING_WIDTH = len(READING_FIELDS)

CLEAN_READINGS = T.StructType(
    [T.StructField(c, T.IntegerType() if c in INT_FIELDS else T.FloatType()) for c in READING_FIELDS]
    + [T.StructField("station_id", T.StringType())]
)
READING_COLUMNS = [f.name for f in CLEAN_READINGS.fields]

# Nested station catalogue record; only these paths are read, extra JSON fields are ignored.
CATALOGUE = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField(
            "name",
            T.StructType([T.StructField(k, T.StringType()) for k in ("en", "de", "fr")]),
        ),
        T.StructField("country", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField(
            "identifiers",
            T.StructType([T.StructField(k, T.StringType()) for k in ("national", "wmo", "icao")]),
        ),
        T.StructField(
            "location",
            T.StructType(
                [
                    T.StructField("latitude", T.DoubleType()),
                    T.StructField("longitude", T.DoubleType()),
                    T.StructField("elevation", T.LongType()),
                ]
            ),
        ),
        T.StructField("timezone", T.StringType()),
        T.StructField(
            "inventory",
            T.StructType(
                [
                    T.StructField(
                        "daily",
                        T.StructType(
                            [T.StructField("start", T.StringType()), T.StructField("end", T.StringType())]
                        ),
                    ),
                    T.StructField(
                        "monthly",
                        T.StructType(
                            [T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]
                        ),
                    ),
                ]
            ),
        ),
    ]
)

# Flat station row: output column name -> catalogue path.
STATION_PATHS = {
    "id": "id",
    "english_name": "name.en",
    "country": "country",
    "region": "region",
    "latitude": "location.latitude",
    "longitude": "location.longitude",
    "elevation": "location.elevation",
    "timezone": "timezone",
    "start": "inventory.daily.start",
    "end": "inventory.daily.end",
}

CLEAN_STATIONS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("english_name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("elevation", T.LongType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("start", T.StringType()),
        T.StructField("end", T.StringType()),
    ]
)
STATION_COLUMNS = [f.name for f in CLEAN_STATIONS.fields]

# Warehouse fact table: measures as fixed-point numbers, text bounded to 256 characters.
MEASURE_DECIMAL = T.DecimalType(18, 2)
TEXT_LIMIT = 256
READINGS_TABLE = T.StructType(
    [
        T.StructField(f.name, MEASURE_DECIMAL if f.name in MEASURES else f.dataType)
        for f in CLEAN_READINGS.fields
    ]
)
# Sums of each station's year, and the summary of each country's year that is made of them.
SUM_DECIMAL = T.DecimalType(28, 2)
STATION_YEARS_TABLE = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("n_months", T.LongType()),
        T.StructField("sum_tavg", SUM_DECIMAL),
        T.StructField("n_tavg", T.LongType()),
        T.StructField("min_tmin", MEASURE_DECIMAL),
        T.StructField("max_tmax", MEASURE_DECIMAL),
        T.StructField("sum_prcp", SUM_DECIMAL),
    ]
)
COUNTRY_YEARS_TABLE = T.StructType(
    [
        T.StructField("country_year", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("n_stations", T.LongType()),
        T.StructField("n_months", T.LongType()),
        T.StructField("avg_tavg", T.DoubleType()),
        T.StructField("min_tmin", MEASURE_DECIMAL),
        T.StructField("max_tmax", MEASURE_DECIMAL),
        T.StructField("total_prcp", T.DoubleType()),
    ]
)

# One line for each scheduled refresh of the readings table.
REFRESH_RUNS_TABLE = T.StructType(
    [T.StructField("run_at", T.TimestampType())]
    + [T.StructField(c, T.LongType()) for c in ("n_objects", "n_added", "n_replaced", "n_rows")]
)

# Warehouse dimension table: every column is bounded text.
STATIONS_TABLE = T.StructType([T.StructField(c, T.StringType()) for c in STATION_COLUMNS])

# Raw storage listing and raw text lines, as a landing area exposes them.
LISTING = T.StructType(
    [
        T.StructField("object_key", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("content_encoding", T.StringType()),
    ]
)
LINES = T.StructType(
    [
        T.StructField("object_key", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)
