"""Tables that are kept current run by run, stored by calendar period and bucketed by key.

Layout under the table's root folder::

    _commits/                     append-only commit log, one row per run
    runs/<run id>/period=.../     rows of the periods that a run touched

A run merges its new rows with the stored rows of the periods they fall in and writes
those periods into its own folder. It then commits by adding one row to the log, which names
the folder of every period. Nothing is overwritten or deleted: a run stopped at any point leaves
the last commit as it was, and the next run starts from there. One writer at a time is assumed.

Rows are bucketed by key. To merge, Spark shuffles the new rows into the same buckets and leaves
the stored ones where they lie. For this the stored periods are registered for the length of a run
as an external table of the session's catalog.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("partitions", T.MapType(T.StringType(), T.StringType())),
    T.StructField("buckets", T.IntegerType()),
    T.StructField("sources", T.MapType(T.StringType(), T.StringType())),
])


class KeyedTable:
    """Rows of ``schema`` under ``root``, bucketed by ``key`` and stored by ``period`` (a date pattern) of ``fl_date``.

    ``buckets`` applies when the table is new; later runs keep its number. Each merge of a
    bucket is one task, so choose as many as make that task's share of a period small.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: list[str],
                 period: str = "yyyy-MM", buckets: int = 8):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.key = key
        self.period = period
        self._buckets = buckets

    # -- commit log ---------------------------------------------------------------
    def _log(self) -> DataFrame:
        try:
            return self.spark.read.schema(_COMMIT_SCHEMA).parquet(f"{self.root}/_commits")
        except AnalysisException:
            return self.spark.createDataFrame([], _COMMIT_SCHEMA)

    def newest(self) -> Row:
        """The newest commit; version 0 without partitions if there is none."""
        none = Row(version=0, run_id=None, partitions={}, buckets=self._buckets, sources={})
        return self._log().orderBy(F.desc("version")).first() or none

    def version(self) -> int:
        return self.newest()["version"]

    def _commit(self, version: int, run_id: str, partitions: dict[str, str], buckets: int, sources: dict[str, str]) -> None:
        row = [(version, run_id, datetime.now(timezone.utc), partitions, buckets, sources)]
        self.spark.createDataFrame(row, _COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/_commits")

    # -- reading --------------------------------------------------------------------
    def current(self, periods: list[str] | None = None) -> DataFrame:
        """The rows of the newest commit, of all periods or of those named."""
        folders = self.newest()["partitions"]
        wanted = sorted(folder for period, folder in folders.items() if periods is None or period in periods)
        if not wanted:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*wanted)

    @contextmanager
    def _stored(self, newest: Row, periods: list[str]) -> Iterator[DataFrame]:
        """Stored rows of some periods as a bucketed table; shuffles inside the block make as many partitions."""
        held = {p: newest["partitions"][p] for p in periods if p in newest["partitions"]}
        before = self.spark.conf.get("spark.sql.shuffle.partitions")
        self.spark.conf.set("spark.sql.shuffle.partitions", str(newest["buckets"]))
        name = f"stored_{uuid.uuid4().hex}"
        try:
            if not held:
                yield self.spark.createDataFrame([], self.schema)
                return
            columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in self.schema)
            key = ", ".join(self.key)
            self.spark.sql(
                f"CREATE TABLE {name} ({columns}, period STRING) USING parquet PARTITIONED BY (period) "
                f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {newest['buckets']} BUCKETS LOCATION '{self.root}/runs'")
            self.spark.sql(f"ALTER TABLE {name} ADD " + " ".join(
                f"PARTITION (period='{p}') LOCATION '{folder}'" for p, folder in held.items()))
            yield self.spark.table(name).select(*self.schema.fieldNames())
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
            self.spark.conf.set("spark.sql.shuffle.partitions", before)

    # -- writing --------------------------------------------------------------------
    def period_of(self, date: str = "fl_date") -> F.Column:
        return F.date_format(F.col(date), self.period)

    def merge(self, stored: DataFrame, new: DataFrame) -> DataFrame:
        """Rows that replace both; by default a new row takes the place of the stored one with its key."""
        values = [c for c in self.schema.fieldNames() if c not in self.key]
        packed = F.struct(*values)
        both = stored.select(*self.key, packed.alias("old")).join(new.select(*self.key, packed.alias("new")), self.key, "full")
        return self._unpacked(both.select(*self.key, F.coalesce("new", "old").alias("value")))

    def _unpacked(self, rows: DataFrame) -> DataFrame:
        return rows.select(*(F.col(c) if c in self.key else F.col(f"value.{c}").alias(c) for c in self.schema.fieldNames()))

    def _write(self, rows: DataFrame, buckets: int, run_id: str) -> None:
        """Write rows with their ``period`` into the run's folder."""
        name = f"written_{uuid.uuid4().hex}"
        try:
            rows.write.partitionBy("period").bucketBy(buckets, *self.key).sortBy(*self.key).option(
                "path", f"{self.root}/runs/{run_id}").saveAsTable(name)
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    @staticmethod
    def new_run() -> str:
        return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"

    def _replace(self, newest: Row, periods: list[str], run_id: str, sources: dict[str, str] | None = None) -> int:
        """Commit a run that wrote these periods."""
        folders = dict(newest["partitions"]) | {p: f"{self.root}/runs/{run_id}/period={p}" for p in periods}
        self._commit(newest["version"] + 1, run_id, folders, newest["buckets"], sources or {})
        return newest["version"] + 1

    def write_noting_periods(self, rows: DataFrame, path: str) -> list[Row]:
        """Write rows to Parquet files and return the periods that they fall in, found in the same pass."""
        seen = Observation()
        rows.observe(seen, F.collect_set(F.struct(self.period_of())).alias("periods")).write.parquet(path)
        return seen.get["periods"]

    def upsert(self, new: DataFrame, periods: list[Row] | None = None) -> int:
        """Merge rows (one per key) into the periods that they fall in; returns the new version.

        Doing so again with the same rows changes nothing. Without ``periods`` (one-column rows, as noted by
        ``write_noting_periods``) ``new`` is read twice, so cache it if it is costly.
        """
        newest = self.newest()
        if periods is None:
            periods = new.select(self.period_of()).distinct().collect()
        periods = sorted(r[0] for r in periods)  # bounded by the calendar
        if not periods:
            return newest["version"]
        run_id = self.new_run()
        with self._stored(newest, periods) as stored:
            self._write(self.merge(stored, new).withColumn("period", self.period_of()), newest["buckets"], run_id)
        return self._replace(newest, periods, run_id)
