"""Batch jobs over a data folder holding the feed's Parquet tables.

Each job takes a ``SparkSession`` and the folder that holds
``flight_records.parquet`` (and ``airports.parquet`` where needed), builds
its plan from the library's operators and returns a lazy DataFrame; nothing
runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import analyses, cancellations, enrichment, profile, rankings, reports, windows
from tarmac.operators import strict as strict_ops
from tarmac.operators.calendar import carrier_punctual_streaks as _carrier_punctual_streaks
from tarmac.operators.calendar import carrier_route_month_trends as _carrier_route_month_trends
from tarmac.operators.calendar import departure_hour_profile as _departure_hour_profile
from tarmac.operators.calendar import year_month_trends as _year_month_trends
from tarmac.operators.cleaning import canonical_flights, clean_flights, strict_flights
from tarmac.operators.connections import missed_connections as _missed_connections
from tarmac.operators.fair_benchmark import fair_carrier_benchmark as _fair_carrier_benchmark
from tarmac.plans.engine import FlightAnalytics
from tarmac.plans.workspace import scratch_path
from tarmac.streaming.reconcile import delay_estimate_accuracy as _delay_estimate_accuracy
from tarmac.sources.flights import read_airports, read_flight_records, read_status_events, table_path
from tarmac.sources.incremental import correction_profile as _correction_profile
from tarmac.sources.incremental import current_flights


def raw_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw feed table of a data folder."""
    return read_flight_records(spark, table_path(data_dir, "flight_records"))


def airports_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The airport lookup of a data folder."""
    return read_airports(spark, table_path(data_dir, "airports"))


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights under the engine's cleaning."""
    return clean_flights(raw_flights(spark, data_dir))


def strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights under the stricter cleaning."""
    return strict_flights(raw_flights(spark, data_dir))


# -- cleaning -------------------------------------------------------------------
def clean_flights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean(spark, data_dir)


def strict_flights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return strict(spark, data_dir)


def canonical_flights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return canonical_flights(raw_flights(spark, data_dir))


# -- engine analyses ------------------------------------------------------------
def carrier_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.carrier_benchmark(clean(spark, data_dir))


def airport_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.airport_performance(clean(spark, data_dir))


def monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.monthly_trends(clean(spark, data_dir))


def high_delay_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.high_delay_routes(clean(spark, data_dir))


def carrier_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.carrier_routes(clean(spark, data_dir))


def summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.summary_statistics(clean(spark, data_dir))


def best_travel_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.best_travel_months(monthly_trends(spark, data_dir))


def worst_performers(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.worst_performers(carrier_benchmark(spark, data_dir))


def engine_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build clean flights once, run and store the eight analyses, report each stored result's row count."""
    engine = FlightAnalytics.from_raw(spark, raw_flights(spark, data_dir), persist=True)
    try:
        engine.run_all()
        engine.write_results(scratch_path(spark, "engine_results"))
    finally:
        engine.release()
    return engine.result_row_counts()


# -- documented analyses --------------------------------------------------------
def delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.delay_quantiles(clean(spark, data_dir))


def moderate_delay_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.moderate_delay_routes(clean(spark, data_dir))


def delay_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.delay_cost(clean(spark, data_dir))


def arrival_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.arrival_performance(clean(spark, data_dir))


def distance_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.distance_impact(clean(spark, data_dir))


def busiest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.busiest_routes(clean(spark, data_dir))


def route_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.route_delay_profile(clean(spark, data_dir))


def carrier_delay_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.carrier_delay_bands(clean(spark, data_dir))


def carrier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.carrier_scorecard(clean(spark, data_dir))


def carrier_month_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.carrier_month_performance(clean(spark, data_dir))


def month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.month_over_month(carrier_month_performance(spark, data_dir))


def running_monthly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.running_monthly_stats(carrier_month_performance(spark, data_dir))


def monthly_carrier_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.monthly_carrier_ranking(carrier_month_performance(spark, data_dir))


def normalized_travel_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.normalized_travel_score(best_travel_months(spark, data_dir))


def numbered_worst_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.numbered_worst_carriers(worst_performers(spark, data_dir))


def route_rank_in_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.route_rank_in_carrier(carrier_routes(spark, data_dir))


def year_month_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return _year_month_trends(raw_flights(spark, data_dir))


def delay_estimate_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return _delay_estimate_accuracy(read_status_events(spark, table_path(data_dir, "flight_status_events")))


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    return _missed_connections(read_status_events(spark, table_path(data_dir, "flight_status_events")))


def cancellation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return cancellations.cancellation_rates(current_flights(raw_flights(spark, data_dir)))


def rebooking_options(spark: SparkSession, data_dir: str) -> DataFrame:
    return cancellations.rebooking_options(current_flights(raw_flights(spark, data_dir), ("dest", "crs_dep_time")))


def fair_carrier_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fair_carrier_benchmark(current_flights(raw_flights(spark, data_dir)))


def carrier_route_month_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return _carrier_route_month_trends(raw_flights(spark, data_dir))


def carrier_punctual_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return _carrier_punctual_streaks(raw_flights(spark, data_dir))


def departure_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return _departure_hour_profile(raw_flights(spark, data_dir))


def carrier_on_time_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.carrier_on_time_rate(canonical_flights(raw_flights(spark, data_dir)))


# -- top-k slices ---------------------------------------------------------------
def most_punctual_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.most_punctual_carriers(carrier_benchmark(spark, data_dir))


def most_delayed_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.most_delayed_carriers(carrier_benchmark(spark, data_dir))


def busiest_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.busiest_airports(airport_performance(spark, data_dir))


def most_delayed_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.most_delayed_airports(airport_performance(spark, data_dir))


def top_travel_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.top_travel_months(best_travel_months(spark, data_dir))


def worst_travel_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.worst_travel_months(best_travel_months(spark, data_dir))


def top_high_delay_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.top_high_delay_routes(high_delay_routes(spark, data_dir))


def top_delayed_carrier_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.top_delayed_carrier_routes(carrier_routes(spark, data_dir))


def carrier_delay_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.carrier_delay_spread(carrier_benchmark(spark, data_dir))


# -- reports --------------------------------------------------------------------
def headline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.headline_metrics(carrier_benchmark(spark, data_dir))


def carrier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.carrier_report(carrier_benchmark(spark, data_dir))


def airport_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.airport_report(airport_performance(spark, data_dir))


def travel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.travel_report(best_travel_months(spark, data_dir))


def summary_metric_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.summary_metric_labels(summary_statistics(spark, data_dir))


def carrier_name_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.carrier_name_prefix(carrier_benchmark(spark, data_dir))


# -- strict script ----------------------------------------------------------------
def carrier_avg_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return strict_ops.carrier_avg_delay(strict(spark, data_dir))


def carrier_cancel_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return strict_ops.carrier_cancel_rate(strict(spark, data_dir))


def airport_avg_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return strict_ops.airport_avg_delay(strict(spark, data_dir))


def airport_flight_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return strict_ops.airport_flight_counts(strict(spark, data_dir))


def monthly_avg_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return strict_ops.monthly_avg_delay(strict(spark, data_dir))


def carrier_high_delay_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return strict_ops.carrier_high_delay_counts(strict(spark, data_dir))


# -- profiles ---------------------------------------------------------------------
def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_flights(spark, data_dir)
    return profile.table_shape(raw=raw, clean=clean_flights(raw))


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.dataset_profile(raw_flights(spark, data_dir))


def delivery_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.delivery_lag_profile(raw_flights(spark, data_dir))


def correction_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return _correction_profile(raw_flights(spark, data_dir))


# -- joins with the airport lookup ----------------------------------------------
def airport_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.airport_enrichment(clean(spark, data_dir), airports_table(spark, data_dir))


def airport_delay_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.airport_delay_balance(clean(spark, data_dir), airports_table(spark, data_dir))
