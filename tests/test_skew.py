"""Hot keys: a group of copies holding a third of all rows stays exact and is never regrouped whole."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from tarmac.operators import analyses, profile
from tarmac.operators.cleaning import clean_flights
from tarmac.operators.prediction import labelled_flights
from tarmac.plans import composed
from tarmac.sources.flights import FLIGHT_RECORDS_SCHEMA


def skewed_feed(spark, n=3000):
    """Made-up feed: row_id 0 is copied n // 3 times, the rest are distinct; one hub carrier."""
    hot = spark.range(n // 3).select(F.lit(0).cast("long").alias("row_id"))
    rest = spark.range(1, n - n // 3 + 1).select(F.col("id").alias("row_id"))
    ids = hot.unionByName(rest).repartition(7)
    return ids.select(
        "row_id",
        F.lit("2024-02-03").cast("date").alias("fl_date"),
        F.when(F.col("row_id") % 2 == 0, F.lit("AA")).otherwise(F.lit("DL")).alias("op_unique_carrier"),
        (F.col("row_id") % 9000 + 1).cast("int").alias("op_carrier_fl_num"),
        F.lit(900).alias("crs_dep_time"),
        F.lit("HUB").alias("origin"), F.lit("Hubcity").alias("origin_city_name"), F.lit("HS").alias("origin_state_nm"),
        F.lit("OUT").alias("dest"), F.lit("Outcity").alias("dest_city_name"), F.lit("OS").alias("dest_state_nm"),
        (F.col("row_id") % 90).cast("double").alias("dep_delay"),
        (F.col("row_id") % 80).cast("double").alias("arr_delay"),
        F.lit("0").alias("cancelled"), F.lit(2).alias("month"), F.lit(500.0).alias("distance"),
        F.lit("feeds/x.csv").alias("source_file"), F.lit("2024-02-04 00:00:00").cast("timestamp").alias("ingested_at"),
        F.lit(None).cast("string").alias("remarks"),
    ).select(*FLIGHT_RECORDS_SCHEMA.fieldNames())


def test_repeated_rows_with_one_hot_row_id(spark, scratch_dir):
    raw = skewed_feed(spark)
    out = f"{scratch_dir}/skew-quality-{uuid.uuid4().hex[:8]}"
    summary = {r.check_name: r.failed_rows for r in composed.flight_quality_checks_to(spark, raw, out).collect()}
    assert summary["repeated_row"] == 1000 - 1
    quarantine = composed.quarantined_rows(spark, out)
    assert quarantine.where(F.array_contains("failed_checks", "repeated_row")).count() == 999
    assert composed.passed_rows(spark, out).where("row_id = 0").count() == 1


def test_repeat_flags_with_a_hot_row_id(spark):
    raw = skewed_feed(spark)
    flagged = profile.flag_repeats(raw)
    assert flagged.where("_repeat").count() == 999
    assert flagged.where("NOT _repeat").count() == raw.select("row_id").distinct().count()


def test_model_input_keeps_one_row_per_hot_row_id(spark):
    rows = labelled_flights(skewed_feed(spark))
    assert rows.count() == 2001 and rows.where("row_id = 0").count() == 1


def test_hub_aggregates_are_exact(spark):
    raw = skewed_feed(spark)
    bench = {r.Airline: r for r in analyses.carrier_benchmark(clean_flights(raw)).collect()}
    expected = raw.groupBy("op_unique_carrier").agg(F.count("*").alias("n"), F.avg("dep_delay").alias("m")).collect()
    for r in expected:
        assert bench[r.op_unique_carrier].Total_Flights == r.n
        assert bench[r.op_unique_carrier].Avg_Departure_Delay == round(r.m + 1e-12, 2)
