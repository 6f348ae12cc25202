"""Incremental loading of delivery files into tables that are kept current.

The feed arrives as delivery files (``source_file``) and later files carry
corrections of earlier flights. ``CurrentFlightsTable`` keeps one row per
flight key (fl_date, carrier, flight number, origin): the delivered row with
the latest ``ingested_at``, ties to the larger ``row_id``.

A run reads only the months its new rows touch and merges them with the new rows (see
``tarmac.sources.keyed``). The files of a run are listed in ``loaded_files`` beside its data and
count once the run is committed, so loading a file twice, in any order or after a stop gives
the same table.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.functions.columns import normalized_text, parse_cancelled
from tarmac.sources.keyed import KeyedTable

FLIGHT_KEY = ["fl_date", "carrier", "op_carrier_fl_num", "origin"]

CURRENT_SCHEMA = T.StructType([
    T.StructField("fl_date", T.DateType()),
    T.StructField("carrier", T.StringType()),
    T.StructField("op_carrier_fl_num", T.IntegerType()),
    T.StructField("origin", T.StringType()),
    T.StructField("row_id", T.LongType()),
    T.StructField("dep_delay", T.DoubleType()),
    T.StructField("arr_delay", T.DoubleType()),
    T.StructField("cancelled", T.IntegerType()),
    T.StructField("distance", T.DoubleType()),
    T.StructField("ingested_at", T.TimestampType()),
])

def keyed_rows(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Feed rows in current-table form with a normalised carrier; rows missing a key part go.

    Columns named in ``keep`` are carried along unchanged.
    """
    rows = raw.select(
        *keep,
        "fl_date",
        normalized_text("op_unique_carrier").alias("carrier"),
        "op_carrier_fl_num",
        "origin",
        "row_id",
        "dep_delay",
        "arr_delay",
        parse_cancelled("cancelled").alias("cancelled"),
        "distance",
        "ingested_at",
    )
    return rows.dropna(subset=FLIGHT_KEY)


def latest_per_flight(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per flight key: the newest delivery (ingested_at, then row_id), with its columns in ``keep``.

    A ``max_by`` aggregate: partial aggregation keeps only the newest row per
    key and task before the shuffle, so a flight delivered many times costs
    one row per task, not one per delivery.
    """
    value_cols = [*(c for c in CURRENT_SCHEMA.fieldNames() if c not in FLIGHT_KEY), *keep]
    newest = F.max_by(F.struct(*value_cols), F.struct("ingested_at", "row_id"))
    return rows.groupBy(*FLIGHT_KEY).agg(newest.alias("v")).select(
        *FLIGHT_KEY, *[F.col(f"v.{c}").alias(c) for c in value_cols]
    ).select(*CURRENT_SCHEMA.fieldNames(), *keep)


def current_flights(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """What the current-flights table holds once all of ``raw`` is loaded, with further columns of the feed."""
    return latest_per_flight(keyed_rows(raw, keep), keep)


_FILES_SCHEMA = T.StructType([T.StructField("source_file", T.StringType()), T.StructField("run_id", T.StringType())])


class DeliveryTable(KeyedTable):
    """A table made from delivery files, each of which is loaded once."""

    #: feed columns that the table is made from
    FEED = ["source_file", "fl_date", "op_unique_carrier", "op_carrier_fl_num", "origin", "row_id",
            "dep_delay", "arr_delay", "cancelled", "distance", "ingested_at"]

    def loaded_files(self) -> DataFrame:
        """Delivery files loaded by committed runs (one column, source_file)."""
        try:
            files = self.spark.read.schema(_FILES_SCHEMA).parquet(f"{self.root}/loaded_files")
        except AnalysisException:
            files = self.spark.createDataFrame([], _FILES_SCHEMA)
        return files.join(self._log().select("run_id"), "run_id", "left_semi").select("source_file")

    def load(self, raw: DataFrame) -> int:
        """Load the delivery files in ``raw`` not loaded yet; return the new version.

        ``raw`` holds feed rows with their ``source_file``. Returns the current version unchanged
        when nothing is new. The new rows of the run (the increment, not the table) are cached
        while the run reads them twice: for its files and their periods, which are kept as well, and to merge them.
        """
        newest = self.newest()
        fresh = raw.select(*self.FEED)
        if newest["version"]:
            fresh = fresh.join(self.loaded_files(), "source_file", "left_anti")
        fresh = fresh.persist(StorageLevel.MEMORY_AND_DISK)
        has_key = F.col("fl_date").isNotNull() & F.col("op_carrier_fl_num").isNotNull() & F.col(
            "origin").isNotNull() & F.col("op_unique_carrier").isNotNull()
        files = fresh.select("source_file", F.when(has_key, self.period_of()).alias("period")).distinct()
        files = files.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            summary = files.agg(F.count("*").alias("files"), F.collect_set("period").alias("periods")).first()
            if not summary["files"]:
                return newest["version"]
            periods = sorted(summary["periods"])  # bounded by the calendar, not the data
            run_id = self.new_run()
            if periods:
                with self._stored(newest, periods) as stored:
                    merged = self.merge(stored, keyed_rows(fresh)).withColumn("period", self.period_of())
                    self._write(merged, newest["buckets"], run_id)
            files.select("source_file").distinct().withColumn("run_id", F.lit(run_id)).write.mode("append").parquet(f"{self.root}/loaded_files")
        finally:
            files.unpersist()
            fresh.unpersist()
        return self._replace(newest, periods, run_id)


class CurrentFlightsTable(DeliveryTable):
    """A current-flights table kept under ``root`` and loaded run by run."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 8):
        super().__init__(spark, root, CURRENT_SCHEMA, FLIGHT_KEY, buckets=buckets)

    def merge(self, stored: DataFrame, new: DataFrame) -> DataFrame:
        """The newer of a flight's stored row and its newest delivered one."""
        order = ["ingested_at", "row_id"]
        packed = F.struct(*order, *(c for c in CURRENT_SCHEMA.fieldNames() if c not in [*FLIGHT_KEY, *order]))
        newest = latest_per_flight(new).select(*FLIGHT_KEY, packed.alias("new"))
        both = stored.select(*FLIGHT_KEY, packed.alias("old")).join(newest, FLIGHT_KEY, "full")
        return self._unpacked(both.select(*FLIGHT_KEY, F.greatest("old", "new").alias("value")))


def correction_profile(raw: DataFrame) -> DataFrame:
    """Per UTC ingest date: distinct deliveries, corrections among them, and cancelled-flag flips.

    A correction is a delivered row (one per row_id) of a flight key whose
    first delivery (smallest ingested_at, then row_id) came earlier under
    another row_id; a flip is a correction whose parsed cancelled flag
    differs from the first delivery's (null-safe). The first delivery per key
    is a partial aggregate; joining it back on the key is a shuffle join in
    which adaptive execution splits a key with very many deliveries.
    """
    rows = keyed_rows(raw).dropDuplicates()
    first = rows.groupBy(*FLIGHT_KEY).agg(
        F.min_by(F.struct("row_id", "cancelled"), F.struct("ingested_at", "row_id")).alias("first")
    )
    day = F.date_from_unix_date(F.floor(F.unix_seconds("ingested_at") / 86400).cast("int"))
    joined = rows.join(first, FLIGHT_KEY, "inner")
    correction = F.col("row_id") != F.col("first.row_id")
    flip = correction & ~F.col("cancelled").eqNullSafe(F.col("first.cancelled"))
    return (
        joined.groupBy(day.alias("Ingest_Date"))
        .agg(
            F.count(F.lit(1)).alias("Deliveries"),
            F.count(F.when(correction, F.lit(1))).alias("Corrections"),
            F.count(F.when(flip, F.lit(1))).alias("Cancelled_Flips"),
        )
        .orderBy("Ingest_Date")
    )
