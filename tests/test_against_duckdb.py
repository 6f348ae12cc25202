"""Every batch job against its DuckDB SQL, on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from conftest import duck_for
from tarmac.plans import batch, batch_sql, composed

BATCH_JOBS = {
    "CLEAN_FLIGHTS": batch.clean_flights_job,
    "STRICT_FLIGHTS": batch.strict_flights_job,
    "CANONICAL_FLIGHTS": batch.canonical_flights_job,
    "ENGINE_BATCH_RUN": batch.engine_batch_run,
    "CARRIER_BENCHMARK": batch.carrier_benchmark,
    "AIRPORT_PERFORMANCE": batch.airport_performance,
    "MONTHLY_TRENDS": batch.monthly_trends,
    "HIGH_DELAY_ROUTES": batch.high_delay_routes,
    "CARRIER_ROUTES": batch.carrier_routes,
    "SUMMARY_STATISTICS": batch.summary_statistics,
    "BEST_TRAVEL_MONTHS": batch.best_travel_months,
    "WORST_PERFORMERS": batch.worst_performers,
    "HEADLINE_METRICS": batch.headline_metrics,
    "CARRIER_AVG_DELAY": batch.carrier_avg_delay,
    "CARRIER_CANCEL_RATE": batch.carrier_cancel_rate,
    "AIRPORT_AVG_DELAY": batch.airport_avg_delay,
    "AIRPORT_FLIGHT_COUNTS": batch.airport_flight_counts,
    "MONTHLY_AVG_DELAY": batch.monthly_avg_delay,
    "CARRIER_HIGH_DELAY_COUNTS": batch.carrier_high_delay_counts,
    "MODERATE_DELAY_ROUTES": batch.moderate_delay_routes,
    "DELAY_COST": batch.delay_cost,
    "ARRIVAL_PERFORMANCE": batch.arrival_performance,
    "DISTANCE_IMPACT": batch.distance_impact,
    "BUSIEST_ROUTES": batch.busiest_routes,
    "CARRIER_MONTH_PERFORMANCE": batch.carrier_month_performance,
    "MONTH_OVER_MONTH": batch.month_over_month,
    "RUNNING_MONTHLY_STATS": batch.running_monthly_stats,
    "NORMALIZED_TRAVEL_SCORE": batch.normalized_travel_score,
    "NUMBERED_WORST_CARRIERS": batch.numbered_worst_carriers,
    "ROUTE_RANK_IN_CARRIER": batch.route_rank_in_carrier,
    "MOST_PUNCTUAL_CARRIERS": batch.most_punctual_carriers,
    "MOST_DELAYED_CARRIERS": batch.most_delayed_carriers,
    "BUSIEST_AIRPORTS": batch.busiest_airports,
    "MOST_DELAYED_AIRPORTS": batch.most_delayed_airports,
    "TOP_TRAVEL_MONTHS": batch.top_travel_months,
    "WORST_TRAVEL_MONTHS": batch.worst_travel_months,
    "TOP_HIGH_DELAY_ROUTES": batch.top_high_delay_routes,
    "TOP_DELAYED_CARRIER_ROUTES": batch.top_delayed_carrier_routes,
    "CARRIER_DELAY_SPREAD": batch.carrier_delay_spread,
    "CARRIER_REPORT": batch.carrier_report,
    "AIRPORT_REPORT": batch.airport_report,
    "TRAVEL_REPORT": batch.travel_report,
    "SUMMARY_METRIC_LABELS": batch.summary_metric_labels,
    "ROUTE_DELAY_PROFILE": batch.route_delay_profile,
    "AIRPORT_DELAY_BALANCE": batch.airport_delay_balance,
    "CARRIER_SCORECARD": batch.carrier_scorecard,
    "MONTHLY_CARRIER_RANKING": batch.monthly_carrier_ranking,
    "YEAR_MONTH_TRENDS": batch.year_month_trends,
    "CARRIER_DELAY_BANDS": batch.carrier_delay_bands,
    "CARRIER_NAME_PREFIX": batch.carrier_name_prefix,
    "TABLE_SHAPE": batch.table_shape,
    "DATASET_PROFILE": batch.dataset_profile,
    "AIRPORT_ENRICHMENT": batch.airport_enrichment,
    "DEPARTURE_HOUR_PROFILE": batch.departure_hour_profile,
    "CARRIER_PUNCTUAL_STREAKS": batch.carrier_punctual_streaks,
    "CARRIER_ON_TIME_RATE": batch.carrier_on_time_rate,
    "DELIVERY_LAG_PROFILE": batch.delivery_lag_profile,
    "CORRECTION_PROFILE": batch.correction_profile,
    "CARRIER_ROUTE_MONTH_TRENDS": batch.carrier_route_month_trends,
    "DELAY_ESTIMATE_ACCURACY": batch.delay_estimate_accuracy,
    "CANCELLATION_RATES": batch.cancellation_rates,
    "REBOOKING_OPTIONS": batch.rebooking_options,
    "MISSED_CONNECTIONS": batch.missed_connections,
    "FLIGHT_VERSION_HISTORY": composed.flight_version_history,
    "INCREMENTAL_CARRIER_MONTHS": composed.incremental_carrier_months,
    "STRICT_SCRIPT_RUN": composed.strict_script_run,
    "QUICK_START_REPORT": composed.quick_start_report,
    "DASHBOARD_REFRESH": composed.dashboard_refresh,
    "SQL_OVER_FLIGHTS": composed.sql_over_flights,
    "FLIGHT_QUALITY_CHECKS": composed.flight_quality_checks,
    "PARQUET_SCAN": composed.parquet_scan,
    "CSV_EXPORT": composed.csv_export,
    "JSON_EXPORT": composed.json_export,
    "FLIGHTS_TO_PARQUET": composed.flights_to_parquet,
}


@pytest.fixture(scope="module", params=["sf001", "odd_dir"])
def data(request):
    d = request.getfixturevalue(request.param)
    return d, duck_for(d)


@pytest.mark.parametrize("name", sorted(BATCH_JOBS))
def test_job_matches_duckdb_sql(spark, data, name):
    d, con = data
    expected = con.execute(getattr(batch_sql, name)).fetchall()
    actual = [tuple(r) for r in BATCH_JOBS[name](spark, d).collect()]
    assert_same_rows(actual, expected)


def test_incremental_load_matches_duckdb_sql(spark, sf001):
    expected = duck_for(sf001).execute(composed.INCREMENTAL_LOAD_SQL).fetchall()
    actual = [tuple(r) for r in composed.incremental_flight_load(spark, sf001).collect()]
    assert_same_rows(actual, expected)


def test_delay_quantiles_within_rank_error(spark, sf001):
    """Each quantile is an observed value whose rank lies within 0.01 n of p n."""
    con = duck_for(sf001)
    rows = batch.delay_quantiles(spark, sf001).collect()
    assert [r.probability for r in rows] == [0.5, 0.75, 0.95]
    clean = f"({batch_sql.CLEAN_FLIGHTS_SQL})"
    n = con.execute(f"SELECT count(*) FROM {clean} c").fetchall()[0][0]
    for r in rows:
        lt, le = con.execute(
            f"SELECT count(*) FILTER (WHERE Departure_Delay < {r.quantile}), "
            f"count(*) FILTER (WHERE Departure_Delay <= {r.quantile}) FROM {clean} c"
        ).fetchall()[0]
        assert le > lt, "quantile must be an observed value"
        assert lt + 1 - 0.01 * n <= r.probability * n <= le + 0.01 * n
