"""Readers and writers for the tables the jobs exchange.

Every table is addressed by a base folder and a name (``<base>/<name>.parquet``)
so the same code runs against local folders, HDFS or object stores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The 29 positional text fields of a flight extract line, in file order.
FLIGHT_FIELDS = [
    "year", "month", "day_of_month", "day_of_week", "dep_time", "crs_dep_time",
    "arr_time", "crs_arr_time", "unique_carrier", "flight_num", "tail_num",
    "actual_elapsed_time", "crs_elapsed_time", "air_time", "arr_delay",
    "dep_delay", "origin", "dest", "distance", "taxi_in", "taxi_out",
    "cancelled", "cancellation_code", "diverted", "carrier_delay",
    "weather_delay", "nas_delay", "security_delay", "late_aircraft_delay",
]

FLIGHT_TEXT_SCHEMA = T.StructType([T.StructField(f, T.StringType(), True) for f in FLIGHT_FIELDS])


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one named Parquet table below ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def read_flight_extracts(spark: SparkSession, pattern: str) -> DataFrame:
    """Read comma-separated flight extract files as 29 text fields.

    Quotes are data, not delimiters, so quoting is switched off; short lines
    get nulls in their missing fields and extra fields are ignored. Each line
    carries the name of its file as ``src_file``.
    """
    from pyspark.sql import functions as F

    raw = (spark.read.schema(FLIGHT_TEXT_SCHEMA)
           .option("header", "false")
           .option("quote", "")
           .option("escape", "")
           .option("mode", "PERMISSIVE")
           .csv(pattern))
    return raw.withColumn("src_file", F.regexp_extract(F.input_file_name(), r"([^/]+)$", 1))


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a new Parquet table; fails when ``path`` already exists."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_delimited(df: DataFrame, path: str) -> None:
    """Headerless comma-separated text; fails when ``path`` already exists."""
    (df.write.mode("errorifexists")
       .option("header", "false")
       .option("nullValue", "")
       .csv(path))
