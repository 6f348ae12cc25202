"""Hand-sized inputs: null policies, thresholds, ties, order and empty input."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tarmac.operators import analyses, strict
from tarmac.operators.cleaning import clean_flights, strict_flights
from tarmac.sources.flights import FLIGHT_RECORDS_SCHEMA

# Made-up feed rows for the test: (carrier, origin, city, state, dest, dest city,
# dest state, dep, arr, cancelled text, month, distance).
HAND_ROWS = [
    ("AA", "ATL", "Atlanta", "GA", "DFW", "Dallas", "TX", 10.0, 5.0, "0", 1, 730.0),
    ("AA", "ATL", "Atlanta", "GA", "DFW", "Dallas", "TX", 60.0, 55.0, "0", 1, 730.0),
    ("AA", "ATL", "Atlanta", "GA", "DFW", "Dallas", "TX", 61.0, 70.0, "0.00", 2, 731.0),
    ("AA", "ATL", "Atlanta", "GA", "DFW", "Dallas", "TX", 401.0, 500.0, "1.00", 2, 730.0),
    ("DL", "JFK", "New York, NY", "NY", "ATL", "Atlanta", "GA", -5.0, -10.0, "0", 3, 760.0),
    ("DL", "JFK", "New York, NY", "NY", "ATL", "Atlanta", "GA", None, None, "1", 3, 760.0),
    ("DL", "JFK", "New York, NY", "NY", "ATL", "Atlanta", "GA", 20.0, None, "0", 3, 760.0),
    ("DL", "JFK", "New York, NY", "NY", "ATL", None, "GA", 75.0, 80.0, "0", 3, 760.0),
    ("ZZ", "DEN", "Denver", "CO", "SEA", "Seattle", "WA", 0.0, 0.0, "0", 4, None),
    (None, "DEN", "Denver", "CO", "SEA", "Seattle", "WA", 4.0, 2.0, "0", 4, 1024.0),
]


def feed(spark, rows):
    cols = ["op_unique_carrier", "origin", "origin_city_name", "origin_state_nm", "dest", "dest_city_name",
            "dest_state_nm", "dep_delay", "arr_delay", "cancelled", "month", "distance"]
    fields = {f.name: f for f in FLIGHT_RECORDS_SCHEMA.fields}
    from pyspark.sql import types as T

    schema = T.StructType([fields[c] for c in cols])
    df = spark.createDataFrame(rows, schema)
    # The remaining feed columns, filled with fixed values.
    return df.select(
        F.monotonically_increasing_id().alias("row_id"), F.lit("2023-01-15").cast("date").alias("fl_date"),
        *cols, F.lit("feeds/f.csv").alias("source_file"),
    )


@pytest.fixture(scope="module")
def hand(spark):
    return feed(spark, HAND_ROWS)


def test_clean_drops_rows_missing_a_measure(hand):
    assert clean_flights(hand).count() == 8


def test_strict_drops_any_missing_but_keeps_null_distance(hand):
    rows = strict_flights(hand).collect()
    assert len(rows) == 6
    assert "Distance" not in strict_flights(hand).columns
    assert any(r.Airline == "ZZ" for r in rows)


def test_unknown_and_null_codes_share_a_name_but_not_a_group(hand):
    bench = analyses.carrier_benchmark(clean_flights(hand)).collect()
    unknown = [r for r in bench if r.Airline_Name == "Unknown Carrier"]
    assert sorted((r.Airline is None, r.Airline) for r in unknown) == [(False, "ZZ"), (True, None)]


def test_carrier_benchmark_values(hand):
    aa = {r.Airline: r for r in analyses.carrier_benchmark(clean_flights(hand)).collect()}["AA"]
    assert aa.Total_Flights == 4
    assert aa.Avg_Departure_Delay == 133.0 and aa.Avg_Arrival_Delay == 157.5
    assert aa.P75_Departure_Delay == 61.0 and aa.P95_Departure_Delay == 401.0
    assert aa.Cancellation_Rate == 0.25 and aa.Delay_StdDev == 156.1


def test_cancellation_rate_counts_only_rows_with_both_delays(hand):
    dl = {r.Airline: r for r in analyses.carrier_benchmark(clean_flights(hand)).collect()}["DL"]
    assert dl.Total_Flights == 2 and dl.Cancellation_Rate == 0.0


def test_threshold_is_strict(hand):
    late = clean_flights(hand).where(F.col("Departure_Delay") > 60).count()
    assert late == 3


def test_high_delay_routes_rounds_distance_half_up(hand):
    rows = analyses.high_delay_routes(clean_flights(hand), min_count=2).collect()
    assert [tuple(r) for r in rows] == [("ATL", "DFW", 2, 231.0, 731.0)]


def test_minimum_counts_leave_empty_results_with_full_schema(hand):
    c = clean_flights(hand)
    for df, cols in (
        (analyses.airport_performance(c), 7),
        (analyses.high_delay_routes(c), 5),
        (analyses.carrier_routes(c), 7),
    ):
        assert df.count() == 0 and len(df.columns) == cols


def test_summary_median_is_an_observed_value(hand):
    s = analyses.summary_statistics(clean_flights(hand)).first()
    assert s.Avg_Departure_Delay == 75.75 and s.Median_Delay == 10.0


def test_month_labels_for_out_of_range_months(spark):
    df = spark.createDataFrame([(0,), (1,), (12,), (13,), (None,)], "m int")
    from tarmac.functions import month_label

    assert [r.l for r in df.select(month_label("m").alias("l")).collect()] == [None, "Jan", "Dec", None, None]


def test_percent_and_fixed_text(spark):
    from tarmac.functions import fixed2_text, percent_text, thousands_text

    df = spark.createDataFrame([(0.015, 0.125, 1234567), (0.02, -0.001, 0), (0.0, None, None)], "r double, v double, n long")
    got = df.select(percent_text("r").alias("p"), fixed2_text("v").alias("f"), thousands_text("n").alias("t")).collect()
    assert [tuple(r) for r in got] == [("1.5%", "0.13", "1,234,567"), ("2.0%", "0.00", "0"), ("0.0%", None, None)]


def test_cancelled_text_parsing(spark):
    from tarmac.functions import parse_cancelled

    df = spark.createDataFrame([("0",), ("1",), ("0.00",), ("1.00",), ("",), ("NA",), (None,), ("NaN",), ("1.9",)], "c string")
    assert [r.v for r in df.select(parse_cancelled("c").alias("v")).collect()] == [0, 1, 0, 1, None, None, None, None, 1]


def test_carrier_names_match_exact_codes(spark):
    from tarmac.functions import carrier_name

    df = spark.createDataFrame([("AA",), (" AA",), ("aa",), (None,), ("WN",)], "c string")
    assert [r.n for r in df.select(carrier_name("c").alias("n")).collect()] == [
        "American Airlines", "Unknown Carrier", "Unknown Carrier", "Unknown Carrier", "Southwest Airlines",
    ]


def test_strict_join_equals_single_aggregate(spark, hand):
    s = strict_flights(hand)
    joined = strict.join_delay_and_cancel_rate(strict.carrier_avg_delay(s), strict.carrier_cancel_rate(s))
    single = strict.carrier_delay_and_cancel_rate(s)
    assert joined.collect() == single.collect()


def test_sort_orders(spark, sf001):
    from tarmac.plans import batch

    bench = batch.carrier_benchmark(spark, sf001).collect()
    keys = [(-r.Avg_Departure_Delay, r.Airline is None, r.Airline or "") for r in bench]
    assert keys == sorted(keys)
    months = [r.Month for r in batch.monthly_trends(spark, sf001).collect()]
    assert months[0] is None and months[1:] == sorted(months[1:])
    routes = batch.high_delay_routes(spark, sf001).collect()
    rk = [(-r.High_Delay_Count, r.Origin_Airport, r.Destination_Airport) for r in routes]
    assert rk == sorted(rk)


def test_empty_input_gives_zero_count_summary(spark, hand):
    empty = clean_flights(hand).where(F.lit(False))
    s = analyses.summary_statistics(empty).first()
    assert s.Total_Flights == 0 and s.Avg_Departure_Delay is None and s.Median_Delay is None


def test_distance_bands(spark, hand):
    bands = analyses.distance_impact(clean_flights(hand), width=500).collect()
    got = [(r.Band_Start, r.Band_End, r.Flights) for r in bands]
    assert got[0] == (None, None, 1)
    assert (500.0, 1000.0, 6) in got and (1000.0, 1500.0, 1) in got


def test_scorecard_rank_ties(spark):
    # Made-up clean rows: two carriers with equal mean delay share rank 1.
    rows = [("AA", "American Airlines", 10.0, 1), ("DL", "Delta Air Lines", 10.0, 0), ("UA", "United Airlines", 30.0, 0)]
    df = spark.createDataFrame(rows, "Airline string, Airline_Name string, Departure_Delay double, Cancelled int")
    ranks = {r.Airline: r.Punctuality_Rank for r in analyses.carrier_scorecard(df).collect()}
    assert ranks == {"AA": 1, "DL": 1, "UA": 3}


def test_nan_delays_are_dropped_by_cleaning(spark):
    rows = [("AA", "ATL", "A", "GA", "DFW", "D", "TX", math.nan, 1.0, "0", 1, 100.0),
            ("AA", "ATL", "A", "GA", "DFW", "D", "TX", 1.0, 1.0, "0", 1, 100.0)]
    assert clean_flights(feed(spark, rows)).count() == 1


def test_header_only_file_gives_empty_results(spark, scratch_dir):
    import os

    from tarmac.sources.flights import FLIGHT_RECORDS_SCHEMA, RAW_FLIGHT_COLUMNS
    from tarmac.sources.files import read_csv

    folder = f"{scratch_dir}/header_only"
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/part-0.csv", "w") as fh:
        fh.write(",".join(RAW_FLIGHT_COLUMNS) + "\n")
    from pyspark.sql import types as T

    schema = T.StructType([f for f in FLIGHT_RECORDS_SCHEMA.fields if f.name in RAW_FLIGHT_COLUMNS])
    raw = read_csv(spark, folder, schema)
    c = clean_flights(raw)
    assert c.count() == 0
    assert analyses.carrier_benchmark(c).count() == 0
    assert analyses.summary_statistics(c).first().Total_Flights == 0


def test_missing_column_is_an_error_and_extra_columns_are_ignored(spark, hand):
    from pyspark.errors import AnalysisException

    with pytest.raises(AnalysisException):
        clean_flights(hand.drop("cancelled")).columns
    extra = hand.withColumn("tail_number", F.lit("N123"))
    assert clean_flights(extra).columns == clean_flights(hand).columns


def _group_rows(spark, origin_rows, route_rows, carrier_rows):
    rows = []
    # Made-up airport groups of 49 and 50 departures.
    for code, n in origin_rows:
        rows += [("AA", code, "City", "ST", "DDD", "Dest", "DS", 1.0, 1.0, "0", 1, 100.0)] * n
    # Made-up routes with 4 and 5 departures over an hour late.
    for code, n in route_rows:
        rows += [("AA", "RRR", "City", "ST", code, "Dest", "DS", 61.0, 1.0, "0", 1, 100.0)] * n
    # Made-up carrier routes with 9 and 10 flights.
    for code, n in carrier_rows:
        rows += [(code, "QQQ", "City", "ST", "PPP", "Dest", "DS", 1.0, 1.0, "0", 1, 100.0)] * n
    return clean_flights(feed(spark, rows))


def test_minimum_count_boundaries(spark):
    c = _group_rows(spark, [("A49", 49), ("A50", 50)], [("R4", 4), ("R5", 5)], [("C9", 9), ("C10", 10)])
    airports = {r.Origin_Airport for r in analyses.airport_performance(c).collect()}
    assert "A50" in airports and "A49" not in airports
    routes = {r.Destination_Airport for r in analyses.high_delay_routes(c).collect()}
    assert routes == {"R5"}
    carriers = {r.Airline for r in analyses.carrier_routes(c).where("Origin_Airport = 'QQQ'").collect()}
    assert carriers == {"C10"}


def test_months_zero_thirteen_and_null_form_their_own_rows(spark):
    rows = [("AA", "ATL", "A", "GA", "DFW", "D", "TX", 5.0, 1.0, "0", m, 100.0) for m in (0, 13, None, 1)]
    months = [r.Month for r in analyses.monthly_trends(clean_flights(feed(spark, rows))).collect()]
    assert months == [None, 0, 1, 13]
