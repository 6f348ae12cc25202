"""Readers for the raw on-time feed, the airport lookup and the status stream.

Every reader passes an explicit schema so no job pays for a schema-inference
pass over the data, and Parquet readers leave column pruning and filter
pushdown to Catalyst: a job that uses four columns reads four columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The on-time feed as delivered, under its raw column names, in stored order.
FLIGHT_RECORDS_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("fl_date", T.DateType()),
    T.StructField("op_unique_carrier", T.StringType()),
    T.StructField("op_carrier_fl_num", T.IntegerType()),
    T.StructField("crs_dep_time", T.IntegerType()),
    T.StructField("origin", T.StringType()),
    T.StructField("origin_city_name", T.StringType()),
    T.StructField("origin_state_nm", T.StringType()),
    T.StructField("dest", T.StringType()),
    T.StructField("dest_city_name", T.StringType()),
    T.StructField("dest_state_nm", T.StringType()),
    T.StructField("dep_delay", T.DoubleType()),
    T.StructField("arr_delay", T.DoubleType()),
    T.StructField("cancelled", T.StringType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("distance", T.DoubleType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("remarks", T.StringType()),
])

# The twelve raw columns the analyses use, in feed order.
RAW_FLIGHT_COLUMNS = [
    "op_unique_carrier", "origin", "origin_city_name", "origin_state_nm",
    "dest", "dest_city_name", "dest_state_nm", "dep_delay", "arr_delay",
    "cancelled", "month", "distance",
]

AIRPORTS_SCHEMA = T.StructType([
    T.StructField("airport_code", T.StringType()),
    T.StructField("airport_name", T.StringType()),
    T.StructField("city_name", T.StringType()),
    T.StructField("state_code", T.StringType()),
    T.StructField("state_name", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("utc_offset_min", T.IntegerType()),
])

STATUS_EVENTS_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("fl_date", T.DateType()),
    T.StructField("carrier", T.StringType()),
    T.StructField("flight_number", T.IntegerType()),
    T.StructField("origin", T.StringType()),
    T.StructField("dest", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("delay_minutes", T.DoubleType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("reporter", T.StringType()),
])


def table_path(data_dir: str, table: str) -> str:
    """Location of one Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_flight_records(spark: SparkSession, path: str) -> DataFrame:
    """The raw on-time feed (Parquet) with its fixed schema."""
    return spark.read.schema(FLIGHT_RECORDS_SCHEMA).parquet(path)


def read_airports(spark: SparkSession, path: str) -> DataFrame:
    """The airport lookup (Parquet): one row per airport_code."""
    return spark.read.schema(AIRPORTS_SCHEMA).parquet(path)


def read_status_events(spark: SparkSession, path: str) -> DataFrame:
    """The status message table (Parquet) read as a batch."""
    return spark.read.schema(STATUS_EVENTS_SCHEMA).parquet(path)


def default_format(path: str) -> str:
    """Parquet for object-store and distributed-file paths, CSV otherwise."""
    return "parquet" if path.startswith(("s3://", "hdfs://")) else "csv"


def load_flights(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Load raw flights from a path in the format its scheme implies.

    ``s3://`` and ``hdfs://`` paths are read as Parquet, anything else as
    headered CSV with types inferred from all rows; ``fmt`` overrides both. Parquet
    keeps its stored types and column order.
    """
    fmt = (fmt or default_format(path)).lower()
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True).option("inferSchema", True)
    return reader.load(path)
