"""Physical plans: JVM-only expressions, pruned and filtered scans, broadcast lookups, top-k."""

from __future__ import annotations

import re

import pytest

from tarmac.plans import batch


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def read_schema(plan: str) -> set[str]:
    m = re.search(r"ReadSchema: struct<([^>]*)>", plan)
    assert m, plan
    return {f.split(":")[0] for f in m.group(1).split(",")}


def test_no_python_in_any_batch_job(spark, sf0001):
    for name in ("carrier_benchmark", "airport_performance", "route_delay_profile", "summary_metric_labels",
                 "airport_delay_balance", "carrier_report", "dataset_profile", "year_month_trends"):
        plan = plan_of(getattr(batch, name)(spark, sf0001))
        assert "Python" not in plan and "ArrowEval" not in plan, name


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = plan_of(batch.carrier_benchmark(spark, sf0001))
    assert read_schema(plan) == {"op_unique_carrier", "dep_delay", "arr_delay", "cancelled"}


def test_filters_reach_the_scan(spark, sf0001):
    plan = plan_of(batch.high_delay_routes(spark, sf0001))
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", plan).group(1)
    assert "IsNotNull(dep_delay)" in pushed and "GreaterThan(dep_delay,60.0)" in pushed


def test_airport_lookup_is_broadcast(spark, sf0001):
    plan = plan_of(batch.airport_enrichment(spark, sf0001))
    assert plan.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in plan


def test_top_k_without_full_sort(spark, sf0001):
    plan = plan_of(batch.top_delayed_carrier_routes(spark, sf0001))
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize("job", [
    batch.carrier_benchmark, batch.airport_performance, batch.arrival_performance, batch.monthly_trends, batch.summary_statistics,
    batch.route_delay_profile,
])
def test_percentiles_come_from_counts(spark, sf0001, job):
    plan = plan_of(job(spark, sf0001))
    assert "percentile" not in plan
    assert plan.count("FileScan") == 1 and "partial_count(1)" in plan


def test_scale_settings_size_partitions_from_input():
    from tarmac.plans.tuning import scale_settings, shuffle_partitions_for

    assert shuffle_partitions_for(10 * 1024**2) == 200
    assert shuffle_partitions_for(100 * 1024**4) == 409_600
    s = scale_settings(100 * 1024**4)
    assert s["spark.sql.adaptive.skewJoin.enabled"] == "true" and s["spark.sql.files.maxPartitionBytes"] == "256m"


def test_settings_apply_to_a_session(spark):
    from tarmac.plans.tuning import apply_settings

    before = spark.conf.get("spark.sql.shuffle.partitions")
    apply_settings(spark, {"spark.sql.shuffle.partitions": "16"})
    assert spark.conf.get("spark.sql.shuffle.partitions") == "16"
    spark.conf.set("spark.sql.shuffle.partitions", before)


def test_results_do_not_depend_on_the_session_time_zone(spark, sf0001):
    from pyspark.sql import functions as F

    from tarmac.sources.flights import read_status_events, table_path
    from tarmac.streaming import status

    def rows(df):
        cols = [F.col(c).cast("long") if t == "timestamp" else F.col(c) for c, t in df.dtypes]
        return sorted(str(tuple(r)) for r in df.select(*cols).collect())

    def all_results():
        events = read_status_events(spark, table_path(sf0001, "flight_status_events"))
        return [
            rows(status.carrier_hourly_delays(events)),
            rows(status.airport_quarter_hour_departures(events)),
            rows(batch.delivery_lag_profile(spark, sf0001)),
            rows(batch.year_month_trends(spark, sf0001)),
        ]

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = all_results()
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        assert all_results() == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
