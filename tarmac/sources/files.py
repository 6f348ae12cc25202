"""File round trips: CSV, JSON lines and month-partitioned Parquet.

Writers never append silently and never remove anything on their own: they
fail on an existing folder unless the caller passes ``replace=True``, which
replaces that folder's earlier contents. Readers take an explicit
schema where one is known so nothing is inferred twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tarmac.operators.cleaning import CLEAN_COLUMNS


# A CSV file whose text may hold line breaks cannot be split between tasks.
MOST_RECORDS_PER_FILE = 1_000_000


def _mode(replace: bool) -> str:
    return "overwrite" if replace else "errorifexists"


def write_csv(df: DataFrame, path: str, replace: bool = False, empty_as_null: bool = False) -> None:
    """Write headered, comma-separated UTF-8 CSV part files into a folder.

    Leading and trailing spaces are kept (Spark trims them by default when
    writing). Null is written as an empty cell. Empty text is written as a
    quoted empty string so it reads back as empty text, unless
    ``empty_as_null`` asks for an empty cell as well (then it reads back null).
    """
    writer = (
        df.write.mode(_mode(replace))
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("escape", '"')
        .option("maxRecordsPerFile", MOST_RECORDS_PER_FILE)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if empty_as_null:
        writer = writer.option("emptyValue", "")
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read headered CSV; with no schema, infer types from every row.

    Unquoted empty cells read as null, quoted empty strings as empty text. Text may
    hold line breaks, so a file is read by one task; ``write_csv`` keeps files small.
    """
    # Spark compares every parsed cell with the null marker. The default, empty text,
    # would turn quoted empty strings into null; no text can foresee this one.
    null_marker = uuid.uuid4().hex
    reader = (
        spark.read.option("header", True)
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", null_marker)
        .option("multiLine", True)
        .option("escape", '"')
    )
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True).option("samplingRatio", 1.0)
    return reader.csv(path)


def write_json(df: DataFrame, path: str, replace: bool = False) -> None:
    """Write JSON lines: one object per row, column names as keys, nulls left out."""
    df.write.mode(_mode(replace)).option("encoding", "UTF-8").json(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON lines with a known schema; a missing key reads as null."""
    return spark.read.schema(schema).json(path)


def write_flights_by_month(flights: DataFrame, path: str, replace: bool = False) -> None:
    """Write canonical flights as Parquet partitioned by Month.

    Null, 0 and 13 months get partitions of their own. Each task writes its
    rows into the month folders it holds, so no shuffle is added and no
    month's rows have to pass through one task. A rerun with
    ``replace=True`` replaces the data set rather than adding to it; without
    it an existing folder is an error.
    """
    writer = flights.write.mode(_mode(replace)).option("partitionOverwriteMode", "static")
    writer.partitionBy("Month").parquet(path)


def read_flights_by_month(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a month-partitioned flight data set back in canonical column order."""
    df = spark.read.schema(schema).parquet(path)
    return df.select(*[c for c in CLEAN_COLUMNS if c in df.columns])
