"""File round trips and the format-by-path loader."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import types as T

from compare import assert_same_rows
from tarmac.operators.cleaning import CANONICAL_SCHEMA, canonical_flights
from tarmac.sources import files
from tarmac.sources.flights import RAW_FLIGHT_COLUMNS, default_format, load_flights


def _rows(df):
    return [tuple(r) for r in df.collect()]


# Made-up text values that stress CSV quoting: commas, quotes, spaces, accents, empty text.
TRICKY = [
    (" AA", "New York, NY", 'say "hi"', 1.5, 1),
    ("aa ", "", "Miár", float("nan"), None),
    (None, None, "Zürich ", None, 0),
]
TRICKY_SCHEMA = T.StructType([
    T.StructField("a", T.StringType()), T.StructField("b", T.StringType()), T.StructField("c", T.StringType()),
    T.StructField("d", T.DoubleType()), T.StructField("e", T.IntegerType()),
])


def test_csv_round_trip_keeps_null_apart_from_empty_text(spark, scratch_dir):
    df = spark.createDataFrame(TRICKY, TRICKY_SCHEMA)
    path = f"{scratch_dir}/csv_tricky"
    files.write_csv(df, path)
    back = files.read_csv(spark, path, TRICKY_SCHEMA)
    assert_same_rows(_rows(back), TRICKY)
    header = open([os.path.join(path, f) for f in os.listdir(path) if f.endswith(".csv")][0]).readline().strip()
    assert header == "a,b,c,d,e"


def test_csv_writer_refuses_existing_folder_unless_replacing(spark, scratch_dir):
    df = spark.createDataFrame(TRICKY, TRICKY_SCHEMA)
    path = f"{scratch_dir}/csv_twice"
    files.write_csv(df, path)
    with pytest.raises(AnalysisException):
        files.write_csv(df, path)
    files.write_csv(df.limit(1), path, replace=True)
    assert files.read_csv(spark, path, TRICKY_SCHEMA).count() == 1


def test_json_round_trip(spark, scratch_dir):
    df = spark.createDataFrame(TRICKY, TRICKY_SCHEMA)
    path = f"{scratch_dir}/json_tricky"
    files.write_json(df, path)
    back = _rows(files.read_json(spark, path, TRICKY_SCHEMA))
    assert_same_rows(back, TRICKY)


def test_csv_scan_infers_types_from_every_row(spark, scratch_dir, sf001):
    from tarmac.plans.batch import raw_flights

    raw = raw_flights(spark, sf001).select(*RAW_FLIGHT_COLUMNS)
    path = f"{scratch_dir}/feed_csv"
    files.write_csv(raw, path, empty_as_null=True)
    back = load_flights(spark, path)
    types = dict(back.dtypes)
    assert types["cancelled"] == "string" and types["month"] == "int"
    assert types["dep_delay"] == "double" and types["distance"] == "double"
    assert back.count() == raw.count()
    nans = back.where("isnan(dep_delay)").count()
    assert nans == raw.where("isnan(dep_delay)").count() and nans > 0


def test_default_format_by_scheme():
    assert default_format("s3://bucket/flights") == "parquet"
    assert default_format("hdfs://nn/flights") == "parquet"
    assert default_format("/data/flights.csv") == "csv"
    assert default_format("s3a://bucket/flights") == "csv"


def test_parquet_by_month_keeps_every_row_and_replaces(spark, scratch_dir, odd_dir):
    from tarmac.plans.batch import raw_flights

    flights = canonical_flights(raw_flights(spark, odd_dir))
    path = f"{scratch_dir}/by_month"
    files.write_flights_by_month(flights, path)
    with pytest.raises(AnalysisException):
        files.write_flights_by_month(flights, path)
    files.write_flights_by_month(flights, path, replace=True)
    back = files.read_flights_by_month(spark, path, CANONICAL_SCHEMA)
    assert back.columns == flights.columns
    assert back.count() == flights.count()
    months = {r.Month for r in back.select("Month").distinct().collect()}
    assert None in months and 0 in months and 13 in months
    assert any(d.startswith("Month=") for d in os.listdir(path))


def test_nan_survives_csv(spark, scratch_dir):
    df = spark.createDataFrame([(math.nan,)], "x double")
    path = f"{scratch_dir}/nan_csv"
    files.write_csv(df, path)
    assert math.isnan(files.read_csv(spark, path, df.schema).first().x)
