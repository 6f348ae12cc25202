"""Connections, rebooking, cancellation rates and the fair benchmark on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import numpy as np
import pytest

from tarmac.operators.cancellations import cancellation_rates, rebooking_options
from tarmac.operators.connections import missed_connections
from tarmac.operators.fair_benchmark import fair_carrier_benchmark
from tarmac.plans import batch

EVENTS = ("event_id long, fl_date date, carrier string, flight_number int, origin string, dest string, status string, "
          "delay_minutes double, event_time timestamp")
DAY = dt.date(2024, 3, 1)
NOON = dt.datetime(2024, 3, 1, 12)


def event(number, carrier, origin, dest, status, planned, delay, **other):
    """A message of a flight that is planned for so many minutes after noon."""
    time = NOON + dt.timedelta(minutes=planned + (delay if delay is not None and delay == delay else 0))
    return (other.get("id", number * 10 + (status == "ARRIVED")), DAY, carrier, number, origin, dest, status, delay, time)


def test_connections_at_the_limits(spark):
    rows = [event(1, "AA", "BOS", "HUB", "arrived ", 0, 20.0)]
    rows += [event(10 + i, "AA", "HUB", "LAX", "DEPARTED", m, 0.0) for i, m in enumerate((44, 45, 64, 65, 240, 241))]
    rows += [
        event(20, "AA", "HUB", "BOS", "DEPARTED", 100, 0.0),  # leads back
        event(21, "BB", "HUB", "LAX", "DEPARTED", 100, 0.0),  # another carrier
        event(22, "AA", "HUB", "LAX", "DEPARTED", 100, None), event(23, "AA", "HUB", "LAX", "DEPARTED", 100, float("nan")),
        event(24, "AA", "HUB", "SFO", "DEPARTED", 50, 40.0), event(24, "AA", "HUB", "SFO", "DEPARTED", 50, 5.0, id=1),  # the later one counts
    ]
    found = missed_connections(spark.createDataFrame(rows + rows[:3], EVENTS)).collect()
    assert [tuple(r) for r in found] == [("AA", "HUB", 5, 2, 0.4)]
    assert missed_connections(spark.createDataFrame([], EVENTS)).count() == 0


@pytest.mark.parametrize("limits", [(45, 240), (30, 31), (60, 60)])
def test_connections_equal_all_pairs(spark, limits):
    draw = random.Random(4)
    flights = [(draw.choice("AB"), *draw.sample(["HUB", "BOS", "LAX", "SFO"], 2), draw.randrange(0, 2000, 5), draw.randrange(-5, 90)) for _ in range(400)]
    rows = [event(i, c, o, d, s, m + (s == "ARRIVED") * 60, float(late)) for i, (c, o, d, m, late) in enumerate(flights) for s in ("DEPARTED", "ARRIVED")]
    every, missed = Counter(), Counter()
    for c, o, d, m, late in flights:
        for c2, o2, d2, m2, late2 in flights:
            if c == c2 and d == o2 and d2 != o and limits[0] <= m2 - m - 60 <= limits[1]:
                every[c, d] += 1
                missed[c, d] += m2 + late2 - m - 60 - late < limits[0]
    found = missed_connections(spark.createDataFrame(rows, EVENTS), *limits).collect()
    assert {(r.carrier, r.airport): (r.connections, r.missed_connections) for r in found} == {k: (n, missed[k]) for k, n in every.items()}


def test_connections_join_on_time_slices(spark):
    plan = missed_connections(spark.createDataFrame([event(1, "AA", "BOS", "HUB", "ARRIVED", 0, 20.0)], EVENTS))
    text = plan._jdf.queryExecution().optimizedPlan().toString()
    assert "slice" in next(line for line in text.splitlines() if "Join Inner" in line)


FLIGHTS = "fl_date date, carrier string, op_carrier_fl_num int, origin string, dest string, crs_dep_time int, cancelled int, dep_delay double, arr_delay double"


def flight(day, carrier, number, hhmm, cancelled, dest="LAX", origin="BOS", delay=None):
    return (dt.date(2024, 3, day), carrier, number, origin, dest, hhmm, cancelled, delay, delay)


def test_rebooking_takes_the_next_flight_that_ran(spark):
    rows = [
        flight(1, "AA", 1, 900, 1), flight(1, "BB", 5, 900, 0), flight(1, "CC", 6, 1015, 1), flight(1, "CC", 9, 1030, 0), flight(1, "CC", 7, 1030, 0),
        flight(1, "AA", 3, 1031, 1), flight(4, "AA", 4, 5, 0), flight(4, "AA", 5, 10, None), flight(4, "AA", 6, 15, 1),
        flight(1, "AA", 7, None, 1), flight(1, "AA", 8, 900, 1, dest=None), flight(1, "AA", 9, 900, 1, dest="SFO"), flight(9, "AA", 10, None, 0), flight(9, "AA", 11, 700, 0, dest=None),
    ]
    found = {(r.carrier, r.flight_number): (r.next_carrier, r.next_flight_number, r.next_fl_date and r.next_fl_date.day, r.wait_minutes)
             for r in rebooking_options(spark.createDataFrame(rows, FLIGHTS)).collect()}
    nothing = (None, None, None, None)
    assert found == {
        ("AA", 1): ("CC", 7, 1, 90), ("CC", 6): ("CC", 7, 1, 15), ("AA", 3): ("AA", 4, 4, 2 * 1440 + 809 + 5),
        ("AA", 6): nothing, ("AA", 7): nothing, ("AA", 8): nothing, ("AA", 9): nothing,
    }


def test_rebooking_splits_a_busy_route(spark):
    plan = rebooking_options(spark.createDataFrame([flight(1, "AA", 1, 900, 1)], FLIGHTS))._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert len(windows) == 2 and any("day" in line.split("], [")[1] for line in windows)


def test_rebooking_of_odd_flights_as_by_brute_force(spark):
    draw = random.Random(8)
    times = [None, 2400, 2530, -5, *range(0, 2360, 9)]
    rows = [flight(draw.randrange(1, 9), draw.choice("AB"), draw.randrange(40), draw.choice(times), draw.choice([0, 0, 1, None]),
                   draw.choice(["LAX", None]), draw.choice(["BOS", "SFO", None])) for _ in range(500)]
    rows += rows[:40]

    def at(row):
        return None if row[5] is None else row[0].toordinal() * 1440 + row[5] // 100 * 60 + row[5] - int(row[5] / 100) * 100

    expected = Counter()
    for row in (r for r in rows if r[6] == 1):
        found = min(((at(r), r[1], r[2], r[0]) for r in rows if r[6] == 0 and r[3:5] == row[3:5] and row[4] and None not in (at(r), at(row))
                     and at(r) > at(row) and (row[3] or at(r) // 1440 == at(row) // 1440)), default=None)  # without an origin: the same day only
        expected[(*row[:5], *((found[3], *found[1:3], found[0] - at(row)) if found else (None,) * 4))] += 1
    assert Counter(map(tuple, rebooking_options(spark.createDataFrame(rows, FLIGHTS)).collect())) == expected


def test_rebooking_takes_current_flights_from_one_shuffle(spark, sf0001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = batch.rebooking_options(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert plan.count("FileScan") == 1 and "ReusedExchange" in plan


def test_cancellation_levels_add_up(spark):
    draw = random.Random(5)
    rows = [flight(1 + i % 28, draw.choice("AB"), i, 900, draw.choice([0, 0, 1, None]), origin=draw.choice(["BOS", "SFO", "all"])) for i in range(300)]
    found = cancellation_rates(spark.createDataFrame(rows, FLIGHTS)).collect()
    known = [r for r in rows if r[6] is not None]
    for level in ("all", "carrier", "origin", "month"):
        assert sum(r.flights for r in found if r.level == level) == len(known)
        assert sum(r.cancelled_flights for r in found if r.level == level) == sum(r[6] for r in known)
    assert cancellation_rates(spark.createDataFrame([], FLIGHTS)).count() == 0


@pytest.mark.parametrize("apart", [False, True])
def test_fair_benchmark_equals_a_direct_solution(spark, apart):
    draw = random.Random(6)
    rows = []
    for i in range(500):
        carrier, origin, month = draw.choice("ABCD"), draw.choice(["BOS", "SFO", "LAX"]), draw.randrange(1, 5)
        delay = {"A": 5, "B": 9, "C": 1, "D": 0}[carrier] + len(origin) * month + draw.gauss(0, 4) + (20 if origin == "BOS" else 0)
        rows.append((dt.date(2024, month, 3), carrier, i, origin, "X", 900, 0, delay, 0.0))
    rows += [(dt.date(2024, 1, 3), "A", 900 + i, "BOS", "X", 900, c, d, a) for i, (c, d, a) in enumerate([(None, 1.0, 1.0), (0, float("nan"), 1.0), (1, 1.0, None)])]
    if apart:  # no one else flies from there, so nothing tells its effect from the airport's
        rows += [(dt.date(2024, 1, 3), "E", 950 + i, "EVV", "X", 900, 0, 30.0, 0.0) for i in range(5)]
    found = {r.carrier: r for r in fair_carrier_benchmark(spark.createDataFrame(rows, FLIGHTS)).collect()}
    used = [r for r in rows if r[6] is not None and r[7] == r[7] and r[8] is not None]
    values = sorted({("c", r[1]) for r in used} | {("o", r[3]) for r in used} | {("m", r[0].month) for r in used}, key=str)
    design = np.array([[float(v in (("c", r[1]), ("o", r[3]), ("m", r[0].month))) for v in values] for r in used])
    effects = np.linalg.lstsq(design, np.array([r[7] for r in used]), rcond=None)[0]
    assert set(found) == {r[1] for r in used}
    for carrier, row in found.items():
        own = [r[7] for r in used if r[1] == carrier]
        assert row.flights == len(own) and row.avg_dep_delay == pytest.approx(np.mean(own))
        moved = design.copy()
        moved[:, [v[0] == "c" for v in values]] = [v[1] == carrier for v in values if v[0] == "c"]
        assert row.adjusted_dep_delay == (None if apart else pytest.approx((moved @ effects).mean()))
    assert fair_carrier_benchmark(spark.createDataFrame([], FLIGHTS)).count() == 0
