"""Results worked out by hand on a few flights made up for the tests."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from tarmac.operators import analyses, calendar, enrichment, prediction, profile
from tarmac.operators.cleaning import canonical_flights, clean_flights
from tarmac.plans import batch, composed
from tarmac.sources import files
from tarmac.sources.flights import AIRPORTS_SCHEMA, FLIGHT_RECORDS_SCHEMA

NAN = float("nan")


def feed(spark, *rows):
    """Feed rows from (carrier, day of January 2024, dep_delay, arr_delay, cancelled)."""
    full = []
    for i, (carrier, day, dep, arr, cancelled) in enumerate(rows):
        full.append({
            "row_id": i, "fl_date": dt.date(2024, 1, day), "op_unique_carrier": carrier, "op_carrier_fl_num": i + 1,
            "crs_dep_time": 905, "origin": "AAA", "dest": "BBB", "dep_delay": dep, "arr_delay": arr,
            "cancelled": cancelled, "month": 1, "distance": 100.0,
        })
    return spark.createDataFrame([tuple(r.get(c) for c in FLIGHT_RECORDS_SCHEMA.fieldNames()) for r in full], FLIGHT_RECORDS_SCHEMA)


@pytest.fixture(scope="module")
def flights(spark):
    """Four flights: two flown, one diverted without arrival delay, one cancelled without delays."""
    return feed(spark, ("AA", 1, 10.0, 5.0, "0"), ("AA", 1, 30.0, 20.0, "0"), ("AA", 2, 2.0, None, "0"), ("AA", 2, None, None, "1"))


def folder(scratch_dir):
    return f"{scratch_dir}/hand-{uuid.uuid4().hex[:8]}"


def test_cancelled_flights_without_delays_count_if_asked_for(flights):
    assert clean_flights(flights).agg(F.avg("Cancelled")).first()[0] == 0
    assert clean_flights(flights, keep_cancelled=True).agg(F.count("*"), F.sum("Cancelled")).first() == (3, 1)


def test_cancellation_rates_of_hours_and_routes(flights):
    hour = calendar.departure_hour_profile(flights).first()
    assert (hour.Dep_Hour, hour.Flights, hour.Avg_Departure_Delay, hour.Cancellation_Rate) == (9, 3, 20.0, 0.3333)
    route = calendar.carrier_route_month_trends(flights).first()
    assert (route.Flights, route.Avg_Departure_Delay, route.Avg_Arrival_Delay, route.Cancellation_Rate) == (3, 20.0, 12.5, 0.3333)


def test_on_time_rate_counts_every_flown_flight(flights):
    row = analyses.carrier_on_time_rate(canonical_flights(flights)).first()
    assert (row.Flown, row.On_Time_Arrivals, row.On_Time_Rate) == (3, 1, 0.3333)


def test_punctual_streaks(spark):
    on_time = [("AA", day, 5.0, 0.0, "0") for day in (1, 2, 5, 6, 7, 10, 11, 12)]
    late = [("AA", 8, 15.0, 0.0, "0"), ("BB", 1, 60.0, 0.0, "0"), (None, 3, -5.0, 0.0, "0"), ("BB", 2, NAN, 0.0, "0")]
    rows = {r.Airline: tuple(r)[2:] for r in calendar.carrier_punctual_streaks(feed(spark, *on_time, *late)).collect()}
    assert rows == {
        "AA": (3, dt.date(2024, 1, 5), dt.date(2024, 1, 7)), "BB": (0, None, None),
        None: (1, dt.date(2024, 1, 3), dt.date(2024, 1, 3)),
    }


def test_no_flights(spark, scratch_dir):
    none = feed(spark, ("AA", 1, 1.0, 1.0, "0")).limit(0)
    assert [tuple(r) for r in analyses.delay_quantiles(clean_flights(none)).collect()] == [(0.5, None), (0.75, None), (0.95, None)]
    out = folder(scratch_dir)
    checks = composed.flight_quality_checks_to(spark, none, out).collect()
    assert len(checks) == 10 and all((r.failed_rows, r.failed_share) == (0, None) for r in checks)
    assert composed.passed_rows(spark, out).count() == composed.quarantined_rows(spark, out).count() == 0


def test_joins_start_no_job_before_an_action(spark, flights):
    airports = spark.createDataFrame([], AIRPORTS_SCHEMA)
    group = f"building-{uuid.uuid4().hex}"
    spark.sparkContext.setJobGroup(group, "building joins")
    enrichment.airport_enrichment(clean_flights(flights), airports)
    profile.flag_repeats(flights)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup(group)


def test_rewriting_months_replaces_all_of_them(spark, scratch_dir, flights):
    out, key = folder(scratch_dir), "spark.sql.sources.partitionOverwriteMode"
    both = canonical_flights(flights).union(canonical_flights(flights).withColumn("Month", F.lit(2)))
    files.write_flights_by_month(both, out)
    before = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        files.write_flights_by_month(canonical_flights(flights), out, replace=True)
    finally:
        spark.conf.set(key, before)
    assert spark.read.parquet(out).count() == 4


def test_csv_keeps_line_breaks_quotes_and_control_characters(spark, scratch_dir):
    texts = ["one\ntwo", "\u0001", 'say "so"', "back\\", "", None, " a,b "]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    out = folder(scratch_dir)
    files.write_csv(df, out)
    assert [r.t for r in files.read_csv(spark, out, df.schema).orderBy("i").collect()] == texts


def test_a_half_saved_model_is_not_loaded(spark, scratch_dir, sf0001):
    out = folder(scratch_dir)
    spark.createDataFrame([("{}",)], "value string").write.text(f"{out}/model-stopped/metadata")
    labelled = prediction.labelled_flights(batch.raw_flights(spark, sf0001))
    prediction.fit_or_load(spark, labelled, out)
    first = spark.read.json(f"{out}/ready").collect()
    prediction.fit_or_load(spark, labelled, out)
    assert len(first) == 1 and spark.read.json(f"{out}/ready").collect() == first


def test_runs_store_every_result(spark, scratch_dir, flights):
    out = folder(scratch_dir)
    composed.quick_start_to(spark, flights, out)
    assert spark.read.parquet(f"{out}/airline_benchmark").first().Total_Flights == 2
    assert spark.read.parquet(f"{out}/statistical_summary").first().Avg_Departure_Delay == 20.0
    counts = {r.result_name: r.row_count for r in spark.read.parquet(f"{out}/result_row_counts").collect()}
    assert len(counts) == 8 and counts["airline_benchmark"] == 1 and counts["airport_analysis"] == 0
    for name in ("most_punctual_carriers", "busiest_airports", "top_travel_months", "top_high_delay_routes", "key_findings"):
        spark.read.parquet(f"{out}/{name}")
