"""wxetl: a Spark-native batch ETL and analytics library for weather-station data.

It turns a nested station catalogue and per-station files of monthly readings into a
two-table star schema (readings fact, station dimension), checks the result, and answers
climate queries over it. Every step is a DataFrame transformation, so one Spark
application handles any number of stations without one job per file.
"""

__version__ = "0.1.0"
