"""The current-flights table: any split of files into runs, any order, repeats, restarts."""

from __future__ import annotations

import re
import uuid
from datetime import datetime, timezone

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from compare import assert_same_rows
from conftest import duck_for
from tarmac.plans.composed import INCREMENTAL_LOAD_SQL
from tarmac.plans.batch import raw_flights
from tarmac.plans import batch_sql
from tarmac.sources.carrier_months import CarrierMonthsTable
from tarmac.sources.history import FlightHistoryTable
from tarmac.sources.incremental import CurrentFlightsTable, keyed_rows


@pytest.fixture(scope="module")
def expected(sf0001):
    return duck_for(sf0001).execute(INCREMENTAL_LOAD_SQL).fetchall()


def _table(spark, scratch_dir):
    return CurrentFlightsTable(spark, f"{scratch_dir}/current-{uuid.uuid4().hex[:8]}")


def _history(spark, scratch_dir):
    return FlightHistoryTable(spark, f"{scratch_dir}/history-{uuid.uuid4().hex[:8]}")


def _months(spark, scratch_dir):
    return CarrierMonthsTable(spark, f"{scratch_dir}/months-{uuid.uuid4().hex[:8]}")


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_runs_in_reverse_order_with_a_file_loaded_twice(spark, scratch_dir, sf0001, expected):
    raw = raw_flights(spark, sf0001)
    table = _table(spark, scratch_dir)
    late = raw.where(F.col("source_file") >= "feeds/ontime/2024/07")
    early = raw.where(F.col("source_file") < "feeds/ontime/2024/07")
    v1 = table.load(late)
    v2 = table.load(early)
    v3 = table.load(raw)
    assert (v1, v2, v3) == (1, 2, 2), "nothing new in the third run"
    assert_same_rows(_rows(table.current()), expected)


def test_stop_before_commit_then_restart(spark, scratch_dir, sf0001, expected, monkeypatch):
    raw = raw_flights(spark, sf0001)
    table = _table(spark, scratch_dir)
    table.load(raw.where(F.col("source_file") < "feeds/ontime/2023/07"))

    def stopped(*args, **kwargs):
        raise RuntimeError("stopped before commit")

    monkeypatch.setattr(table, "_commit", stopped)
    with pytest.raises(RuntimeError):
        table.load(raw)
    monkeypatch.undo()
    assert table.version() == 1
    table.load(raw)
    assert_same_rows(_rows(table.current()), expected)
    loaded = table.loaded_files().distinct().count()
    assert loaded == raw.select("source_file").distinct().count()


def test_one_row_per_flight_key(spark, scratch_dir, odd_dir):
    table = _table(spark, scratch_dir)
    table.load(raw_flights(spark, odd_dir))
    cur = table.current()
    keys = ["fl_date", "carrier", "op_carrier_fl_num", "origin"]
    assert cur.count() == cur.select(*keys).distinct().count()
    assert cur.where(F.col("carrier") != F.upper(F.trim("carrier"))).count() == 0


def test_month_with_only_keyless_rows(spark, scratch_dir, sf0001, expected):
    raw = raw_flights(spark, sf0001)
    # A made-up delivery file whose only row lacks a carrier, dated in a month of its own.
    keyless = raw.limit(1).withColumn("op_unique_carrier", F.lit(None).cast("string")).withColumn(
        "fl_date", F.lit("2030-01-01").cast("date")).withColumn("source_file", F.lit("feeds/keyless.csv"))
    table = _table(spark, scratch_dir)
    assert table.load(keyless) == 1
    table.load(raw)
    assert_same_rows(_rows(table.current()), expected)


def test_loaded_files_are_listed_without_reading_the_rows_again(spark, scratch_dir, sf0001, monkeypatch):
    plans, write = {}, DataFrameWriter.parquet

    def written(self, path, *rest, **options):
        plans[path.rsplit("/", 1)[-1]] = self._df._jdf.queryExecution().executedPlan().toString()
        return write(self, path, *rest, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", written)
    table = _table(spark, scratch_dir)
    raw = raw_flights(spark, sf0001)
    # a made-up delivery file without a name
    table.load(raw.unionByName(raw.limit(3).withColumn("source_file", F.lit(None).cast("string"))))
    read = re.search(r"InMemoryRelation \[([^\]]*)\]", plans["loaded_files"]).group(1)
    assert {column.split("#")[0].strip() for column in read.split(",")} == {"source_file", "period"}
    files = [r[0] for r in table.loaded_files().collect()]
    assert len(files) == len(set(files)) == raw.select("source_file").distinct().count() + 1 and None in files


@pytest.mark.parametrize("make, sql", [(_history, "FLIGHT_VERSION_HISTORY"), (_months, "INCREMENTAL_CARRIER_MONTHS")])
def test_any_order_of_runs_repeats_and_a_stop(spark, scratch_dir, sf0001, monkeypatch, make, sql):
    raw = raw_flights(spark, sf0001)
    table = make(spark, scratch_dir)
    table.load(raw.where(F.col("source_file") >= "feeds/ontime/2024/07"))

    def stopped(*args, **kwargs):
        raise RuntimeError("stopped before commit")

    monkeypatch.setattr(table, "_commit", stopped)
    with pytest.raises(RuntimeError):
        table.load(raw.where(F.col("source_file") >= "feeds/ontime/2024"))
    monkeypatch.undo()
    table.load(raw.where(F.col("source_file") < "feeds/ontime/2023/03"))
    version = table.load(raw)
    assert table.load(raw) == version, "nothing new"
    expected = duck_for(sf0001).execute(getattr(batch_sql, sql)).fetchall()
    assert_same_rows(_rows(table.current()), expected)


def test_history_gives_flights_as_they_stood(spark, scratch_dir, sf0001, expected):
    raw = raw_flights(spark, sf0001)
    table = _history(spark, scratch_dir)
    table.load(raw)
    time = datetime(2024, 2, 1, tzinfo=timezone.utc)
    then = duck_for(sf0001).execute(INCREMENTAL_LOAD_SQL.replace("WHERE fl_date", f"WHERE ingested_at <= '{time}' AND fl_date")).fetchall()
    kept = [0, 1, 2, 3, 4, 5, 6, 7]
    columns = ["fl_date", "carrier", "op_carrier_fl_num", "origin", "row_id", "dep_delay", "arr_delay", "cancelled"]
    assert_same_rows(_rows(table.as_of(time).select(*columns)), [[r[i] for i in kept] for r in then])
    assert_same_rows(_rows(table.current().where("valid_to is null").select(*columns)), [[r[i] for i in kept] for r in expected])


def test_untouched_months_stay_where_they_are(spark, scratch_dir, sf0001):
    raw = raw_flights(spark, sf0001)
    table = _months(spark, scratch_dir)
    table.load(raw.where("fl_date < '2023-06-01'"))
    before = table.newest()["partitions"]
    table.load(raw.where("fl_date between '2023-07-01' and '2023-08-31'").withColumn("source_file", F.concat(F.lit("later/"), "source_file")))
    after = table.newest()["partitions"]
    assert {m: after[m] for m in before} == before and set(after) - set(before) == {"2023-07", "2023-08"}


def test_stored_flights_are_not_shuffled(spark, scratch_dir, sf0001):
    raw = raw_flights(spark, sf0001)
    table = _table(spark, scratch_dir)
    table.load(raw)
    newest = table.newest()
    with table._stored(newest, list(newest["partitions"])) as stored:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        try:
            plan = table.merge(stored, keyed_rows(raw))._jdf.queryExecution().executedPlan().toString()
        finally:
            spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Bucketed: true" in plan
    assert plan.count("Exchange hashpartitioning") == 1, "only the delivered rows are shuffled"
    assert not any(t.name.startswith(("stored_", "written_")) for t in spark.catalog.listTables())
