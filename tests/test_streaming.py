"""Stream jobs equal their batch form, survive a restart, and drop late messages."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from tarmac.sources.flights import STATUS_EVENTS_SCHEMA, read_status_events, table_path
from tarmac.sources.keyed import KeyedTable
from tarmac.streaming import arrivals, status

T0 = dt.datetime(2024, 3, 1, 8, 0, 0)


def _msg(event_id, minute, status_text, delay=None, late_minutes=1, origin="AAA", carrier="XX", flight=1):
    """A made-up status message; received ``late_minutes`` after its event time."""
    event_time = T0 + dt.timedelta(minutes=minute)
    return (event_id, dt.date(2024, 3, 1), carrier, flight, origin, "BBB", status_text, delay,
            event_time, event_time + dt.timedelta(minutes=late_minutes), "test")


def _land(spark, folder, batches):
    """Write each batch of messages as its own file, in order."""
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, STATUS_EVENTS_SCHEMA).coalesce(1).write.parquet(f"{folder}/arrival_{i:03d}")
    return f"{folder}/arrival_*"


@pytest.fixture()
def work(scratch_dir):
    return f"{scratch_dir}/stream-{uuid.uuid4().hex[:8]}"


MESSAGES = [
    [_msg(1, 0, "DEPARTED", 5.0), _msg(2, 10, "departed ", 70.0, flight=2), _msg(3, 20, "DELAYED", 30.0)],
    [_msg(4, 65, "DEPARTED", 61.0, flight=3), _msg(4, 65, "DEPARTED", 61.0, flight=3),
     _msg(5, 30, "DEPARTED", 100.0, late_minutes=200, flight=4)],
    [_msg(6, 400, "DEPARTED", None, flight=5), _msg(7, 130, "CANCELLED", origin="CCC", flight=6),
     _msg(8, 131, "CANCELLED", origin="CCC", flight=7), _msg(9, 132, "CANCELLED", origin="CCC", flight=8),
     _msg(10, 133, "CANCELLED", origin="CCC", flight=8)],
    [_msg(11, 800, "ARRIVED", 3.0, flight=5), _msg(12, 900, "bogus")],
]


@pytest.mark.parametrize("job", sorted(status.WINDOWED_JOBS))
def test_windowed_stream_equals_batch_across_a_restart(spark, work, job):
    source = _land(spark, f"{work}/landing", MESSAGES[:2])
    out, ckpt = f"{work}/table", f"{work}/checkpoint"
    status.start_windowed(spark, job, source, out, ckpt, files_per_batch=1).awaitTermination()
    _land(spark, f"{work}/landing2", MESSAGES[2:])
    both = f"{work}/landing*/arrival_*"
    query = status.start_windowed(spark, job, both, out, ckpt, files_per_batch=1)
    query.awaitTermination()
    final = status.finish_windows(spark, job, both, out, query)
    build = status.WINDOWED_JOBS[job][0]
    expected = build(status.read_status_batch(spark, both))
    assert_same_rows([tuple(r) for r in final.collect()], [tuple(r) for r in expected.collect()])


def test_late_and_repeated_messages(spark, work):
    source = _land(spark, f"{work}/landing", MESSAGES)
    out = f"{work}/table"
    q = status.start_windowed(spark, "carrier_hourly_delays", source, out, f"{work}/ck", files_per_batch=1)
    q.awaitTermination()
    rows = {r.window_start: r for r in status.finish_windows(spark, "carrier_hourly_delays", source, out, q).collect()}
    first_hour = rows[T0]
    assert first_hour.departures == 2 and first_hour.avg_delay == pytest.approx(37.5)
    assert first_hour.high_delay_departures == 1
    second_hour = rows[T0 + dt.timedelta(hours=1)]
    assert second_hour.departures == 1, "the repeated message counts once"


def test_cancellation_alert_counts_flights_once(spark, work):
    source = _land(spark, f"{work}/landing", MESSAGES)
    alerts = status.cancellation_alerts(status.read_status_batch(spark, source)).collect()
    assert [(r.origin, r.cancelled_flights) for r in alerts] == [("CCC", 3)]


def test_latest_status_and_restart(spark, work):
    source1 = _land(spark, f"{work}/landing", MESSAGES[:2])
    table, ckpt = f"{work}/status", f"{work}/ck"
    status.start_latest_status(spark, source1, table, ckpt, files_per_batch=1).awaitTermination()
    _land(spark, f"{work}/landing2", MESSAGES[2:])
    both = f"{work}/landing*/arrival_*"
    status.start_latest_status(spark, both, table, ckpt, files_per_batch=1).awaitTermination()
    got = {r.flight_number: r for r in status.current_status(spark, table).collect()}
    expected = {r.flight_number: r for r in status.latest_status_changes(status.read_status_batch(spark, both)).collect()}
    assert got == expected
    assert got[5].latest_status == "ARRIVED" and got[5].arr_delay == 3.0 and got[5].messages == 2
    assert got[1].latest_status == "BOGUS" and got[1].dep_delay == 5.0 and got[1].messages == 3
    assert got[3].messages == 1
    # a batch that is replayed after its table was written leaves one row per flight
    stored = KeyedTable(spark, table, status.STATUS_TABLE_SCHEMA, status.FLIGHT)
    version = stored.upsert(stored.current().where("flight_number in (1, 5)"))
    assert version == stored.version()
    assert sorted(r.flight_number for r in status.current_status(spark, table).collect()) == sorted(expected)


def test_periods_are_noted_while_changes_are_written(spark, work, monkeypatch):
    merged, upsert = [], KeyedTable.upsert

    def noted(table, new, periods):
        merged.append(({r[0] for r in periods}, {r[0] for r in new.select(table.period_of()).distinct().collect()}))
        return upsert(table, new, periods)

    monkeypatch.setattr(KeyedTable, "upsert", noted)
    later = [(20 + month, dt.date(2024, month, 1), *_msg(0, 0, "DEPARTED", 1.0)[2:]) for month in (3, 5)]
    source = _land(spark, f"{work}/landing", [MESSAGES[0], [], later])
    status.start_latest_status(spark, source, f"{work}/status", f"{work}/ck", files_per_batch=1).awaitTermination()
    assert merged and all(given == found for given, found in merged)
    assert set().union(*(given for given, _ in merged)) == {"2024-03", "2024-05"}
    assert status.current_status(spark, f"{work}/status").count() == 3


def _flight(number, day, delays, carrier="XX", minute=0):
    """Made-up departure and arrival messages of one flight."""
    time = dt.datetime.combine(day, dt.time(8)) + dt.timedelta(minutes=minute)
    return [(number * 10 + i, day, carrier, number, "AAA", "BBB", text, delay, time + dt.timedelta(hours=i), time + dt.timedelta(hours=i), "test")
            for i, (text, delay) in enumerate(delays)]


def test_arrival_estimates_across_a_restart(spark, work):
    cut = dt.date(2024, 7, 1)
    past = [m for i in range(1, 60) for m in _flight(i, dt.date(2024, 6, 1), [("DEPARTED", 10.0), (" arrived", 10.0 - i % 3 * 4)], "XX" if i % 2 else "YY")]
    past += _flight(90, cut, [("DEPARTED", 0.0), ("ARRIVED", 500.0)])
    model = arrivals.learn_or_load(spark, spark.createDataFrame(past, STATUS_EVENTS_SCHEMA), cut, f"{work}/model")
    again = arrivals.learn_or_load(spark, spark.createDataFrame([], STATUS_EVENTS_SCHEMA), cut, f"{work}/model")
    assert {r.carrier: r.change for r in model.collect()} == {r.carrier: r.change for r in again.collect()} == {None: -4, "XX": -4, "YY": -4}

    first = [_flight(101, cut, [("DEPARTED", 30.0)]), _flight(102, cut, [("DEPARTED", 5.0)], "ZZ") + _flight(103, dt.date(2024, 6, 30), [("DEPARTED", 5.0)])]
    later = [
        _flight(101, cut, [("DEPARTED", 30.0)]),  # repeated
        [(1, *_flight(101, cut, [("departed", 50.0)], minute=20)[0][1:])] + _flight(104, cut, [("DEPARTED", None)]) + _flight(105, cut, [("CANCELLED", 9.0)]),
        [(2, *_flight(101, cut, [("DEPARTED", 99.0)], minute=-20)[0][1:])],  # late, and not the last departure
    ]
    table, ckpt = f"{work}/estimates", f"{work}/ck"
    arrivals.start_arrival_estimates(spark, _land(spark, f"{work}/landing", first), model, cut, table, ckpt, files_per_batch=1).awaitTermination()
    assert {r.flight_number: r.est_arr_delay for r in arrivals.current_estimates(spark, table).collect()} == {101: 26, 102: 1}
    _land(spark, f"{work}/landing2", later)
    arrivals.start_arrival_estimates(spark, f"{work}/landing*/arrival_*", again, cut, table, ckpt, files_per_batch=1).awaitTermination()
    assert {r.flight_number: (r.dep_delay, r.est_arr_delay) for r in arrivals.current_estimates(spark, table).collect()} == {101: (50, 46), 102: (5, 1)}


def test_arrival_estimates_beat_the_departure_delay(spark, sf01):
    events = read_status_events(spark, table_path(sf01, "flight_status_events"))
    cut = dt.date(2024, 7, 1)
    flights = status.latest_status_changes(events.where(F.col("fl_date") >= F.lit(cut))).where("dep_delay is not null and arr_delay is not null")
    estimate = arrivals.estimated_arrival(arrivals.learn_changes(events, cut), F.col("dep_delay"), F.col("carrier"))
    errors = flights.agg(F.avg(F.abs(F.col("arr_delay") - estimate)), F.avg(F.abs(F.col("arr_delay") - F.col("dep_delay")))).first()
    assert errors[0] <= 0.9 * errors[1]


def test_ingest_lands_each_message_once(spark, work):
    source1 = _land(spark, f"{work}/landing", MESSAGES[:2])
    table, quarantine, ckpt = f"{work}/events", f"{work}/quarantine", f"{work}/ck"
    for q in status.start_ingest(spark, source1, table, quarantine, ckpt, files_per_batch=1):
        q.awaitTermination()
    # The same message id delivered again later, after a restart.
    _land(spark, f"{work}/landing2", MESSAGES[2:] + [[_msg(4, 65, "DEPARTED", 61.0, flight=3)]])
    both = f"{work}/landing*/arrival_*"
    for q in status.start_ingest(spark, both, table, quarantine, ckpt, files_per_batch=1):
        q.awaitTermination()
    landed = spark.read.parquet(table)
    assert landed.count() == landed.select("event_id").distinct().count() == 11
    assert {r.status for r in landed.select("status").distinct().collect()} <= {
        "SCHEDULED", "DELAYED", "DEPARTED", "ARRIVED", "CANCELLED"}
    assert [r.event_id for r in spark.read.parquet(quarantine).collect()] == [12]


def test_status_stream_on_feed_tables_equals_batch(spark, work, sf0001):
    events = read_status_events(spark, table_path(sf0001, "flight_status_events"))
    cuts = ["2023-07-01", "2024-01-01", "2024-07-01"]
    bounds = [None, *cuts, None]
    for i in range(len(bounds) - 1):
        part = events
        if bounds[i]:
            part = part.where(F.col("received_at") >= F.lit(bounds[i]).cast("timestamp"))
        if bounds[i + 1]:
            part = part.where(F.col("received_at") < F.lit(bounds[i + 1]).cast("timestamp"))
        part.coalesce(1).write.parquet(f"{work}/landing/arrival_{i:03d}")
    source = f"{work}/landing/arrival_*"
    out = f"{work}/table"
    q = status.start_windowed(spark, "airport_quarter_hour_departures", source, out, f"{work}/ck", files_per_batch=1)
    q.awaitTermination()
    final = status.finish_windows(spark, "airport_quarter_hour_departures", source, out, q)
    expected = status.airport_quarter_hour_departures(events)
    assert_same_rows([tuple(r) for r in final.collect()], [tuple(r) for r in expected.collect()])


def test_state_partitions_apply_to_the_stream_only(spark, work):
    source = _land(spark, f"{work}/landing", MESSAGES)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    q = status.start_windowed(spark, "carrier_hourly_delays", source, f"{work}/t", f"{work}/ck",
                              files_per_batch=2, partitions=3)
    q.awaitTermination()
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    ops = (q.lastProgress or {}).get("stateOperators") or []
    assert ops and all(op["numShufflePartitions"] == 3 for op in ops)
