"""Multi-output runs: the strict script, the demo report, the dashboard refresh,
SQL over a flights view, quality checks and file round trips.

Each run builds its cleaned input once and derives every output from it;
runs that write take an output folder, or derive a fresh one under the
session's shared checkpoint folder (``tarmac.plans.workspace``).
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.operators import analyses, prediction, profile, rankings, reports, windows
from tarmac.operators import strict as strict_ops
from tarmac.operators.cleaning import CANONICAL_SCHEMA, canonical_flights, strict_flights
from tarmac.operators.synthetic import generate_flights as generate
from tarmac.plans.batch import airports_table, clean, raw_flights
from tarmac.plans.engine import FlightAnalytics
from tarmac.plans.workspace import scratch_path, stable_path, write_tables
from tarmac.sources import files
from tarmac.sources.carrier_months import CarrierMonthsTable
from tarmac.sources.flights import FLIGHT_RECORDS_SCHEMA, RAW_FLIGHT_COLUMNS, load_flights, table_path
from tarmac.sources.history import FlightHistoryTable
from tarmac.sources.incremental import CurrentFlightsTable, DeliveryTable

# -- the stand-alone script ---------------------------------------------------------


@dataclass
class StrictScriptResults:
    carrier_avg_delay: DataFrame
    carrier_cancel_rate: DataFrame
    airport_avg_delay: DataFrame
    airport_flight_counts: DataFrame
    monthly_avg_delay: DataFrame
    carrier_high_delay_counts: DataFrame
    worst_carriers: DataFrame


def strict_script(strict: DataFrame) -> StrictScriptResults:
    """Six grouped queries and the carrier delay / cancel-rate join, all from the same flights."""
    avg_delay = strict_ops.carrier_avg_delay(strict)
    cancel_rate = strict_ops.carrier_cancel_rate(strict)
    return StrictScriptResults(
        carrier_avg_delay=avg_delay,
        carrier_cancel_rate=cancel_rate,
        airport_avg_delay=strict_ops.airport_avg_delay(strict),
        airport_flight_counts=strict_ops.airport_flight_counts(strict),
        monthly_avg_delay=strict_ops.monthly_avg_delay(strict),
        carrier_high_delay_counts=strict_ops.carrier_high_delay_counts(strict),
        worst_carriers=strict_ops.join_delay_and_cancel_rate(avg_delay, cancel_rate),
    )


def strict_script_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The script's final table: carrier mean delay joined with cancel rate, worst first."""
    return strict_script_to(spark, strict_flights(raw_flights(spark, data_dir)), scratch_path(spark, "strict_script"))


def strict_script_to(spark: SparkSession, strict: DataFrame, output_dir: str) -> DataFrame:
    """Write the script's seven results as tables of their names, from flights cleaned once; return the last."""
    strict = strict.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        results = strict_script(strict)
        written = write_tables(spark, {field.name: getattr(results, field.name) for field in fields(results)}, output_dir)
    finally:
        strict.unpersist()
    return written["worst_carriers"]


# -- the demo run ----------------------------------------------------------------------

def quick_start(engine: FlightAnalytics) -> dict[str, DataFrame]:
    """Every engine analysis, its top-k slices, the stored-result row counts and key findings."""
    out = {name: engine.result(name) for name in engine.ANALYSES}
    if None in out.values():
        out = engine.run_all()
    bench, airports, months = out["airline_benchmark"], out["airport_analysis"], out["best_travel_months"]
    out.update(
        most_punctual_carriers=rankings.most_punctual_carriers(bench),
        most_delayed_carriers=rankings.most_delayed_carriers(bench),
        busiest_airports=rankings.busiest_airports(airports),
        most_delayed_airports=rankings.most_delayed_airports(airports),
        top_travel_months=rankings.top_travel_months(months),
        worst_travel_months=rankings.worst_travel_months(months),
        top_high_delay_routes=rankings.top_high_delay_routes(out["high_delay_routes"]),
        top_delayed_carrier_routes=rankings.top_delayed_carrier_routes(out["airline_routes"]),
        result_row_counts=engine.result_row_counts(),
        key_findings=reports.key_findings(bench, months, out["statistical_summary"]),
    )
    return out


def quick_start_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The demo's one row of key findings; every other output is stored as a table beside it."""
    return quick_start_to(spark, raw_flights(spark, data_dir), scratch_path(spark, "quick_start"))


def quick_start_to(spark: SparkSession, raw: DataFrame, output_dir: str) -> DataFrame:
    """Write every output of the demo as a table of its name, from flights cleaned once; return the key findings."""
    engine = FlightAnalytics.from_raw(spark, raw, persist=True)
    try:
        engine.run_all()
        engine.write_results(output_dir)
    finally:
        engine.release()
    rest = {name: df for name, df in quick_start(engine).items() if name not in engine.ANALYSES}
    return write_tables(spark, rest, output_dir)["key_findings"]


# -- the dashboard refresh ------------------------------------------------------------

def dashboard_refresh_to(spark: SparkSession, clean_df: DataFrame, output_dir: str) -> DataFrame:
    """Write the headline row and the carrier, airport and travel report tables.

    All four come from the one clean input. The carrier benchmark feeds two
    outputs, so that small aggregate (one row per carrier) is cached for the
    refresh instead of the clean flights; each analysis reads only its own
    columns from the source. The headline row is returned as read back from
    its table.
    """
    bench = analyses.carrier_benchmark(clean_df).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        scored = windows.best_travel_months(analyses.monthly_trends(clean_df))
        tables = {
            "headline_metrics": reports.headline_metrics(bench),
            "carrier_report": reports.carrier_report(bench),
            "airport_report": reports.airport_report(analyses.airport_performance(clean_df)),
            "travel_report": reports.travel_report(scored),
        }
        written = write_tables(spark, tables, output_dir)
    finally:
        bench.unpersist()
    return written["headline_metrics"]


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard_refresh_to(spark, clean(spark, data_dir), scratch_path(spark, "dashboard"))


# -- SQL over a flights view -------------------------------------------------------

HIGH_DELAY_BY_CARRIER_SQL = """
SELECT Airline AS airline, count(*) AS flights, avg(Departure_Delay) AS avg_delay
FROM flights
WHERE Departure_Delay > 60
GROUP BY Airline
ORDER BY avg_delay DESC, airline ASC NULLS LAST
"""


def sql_over_clean_flights(spark: SparkSession, clean_df: DataFrame, query: str = HIGH_DELAY_BY_CARRIER_SQL) -> DataFrame:
    """Register clean flights as the view ``flights`` and answer ``query`` over it."""
    clean_df.createOrReplaceTempView("flights")
    return spark.sql(query)


def sql_over_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return sql_over_clean_flights(spark, clean(spark, data_dir))


# -- quality checks ------------------------------------------------------------------

def flight_quality_checks_to(spark: SparkSession, raw: DataFrame, output_dir: str) -> DataFrame:
    """Check every raw row once; write passing and quarantined rows; return failures per check.

    One pass over the raw feed writes all rows partitioned by ``outcome``
    (``passed`` rows with a null ``failed_checks``, ``quarantine`` rows with
    the names of the checks they fail); the summary then reads only the
    ``failed_checks`` column of what was written. ``passed_rows`` and
    ``quarantined_rows`` read the two parts back.
    """
    annotated = profile.annotate_quality(raw)
    failed = F.size("failed_checks") > 0
    annotated.select(
        *raw.columns,
        F.when(failed, F.col("failed_checks")).alias("failed_checks"),
        F.when(failed, F.lit("quarantine")).otherwise(F.lit("passed")).alias("outcome"),
    ).write.mode("errorifexists").partitionBy("outcome").parquet(output_dir)
    return profile.summary_from_annotated(_checked_rows(spark, output_dir, raw.schema).select("failed_checks"))


def _checked_rows(spark: SparkSession, output_dir: str, schema: T.StructType) -> DataFrame:
    """What ``flight_quality_checks_to`` wrote for rows of ``schema``, also if there were none."""
    schema = T.StructType([*schema.fields, T.StructField("failed_checks", T.ArrayType(T.StringType())),
                           T.StructField("outcome", T.StringType())])
    return spark.read.schema(schema).parquet(output_dir)


def passed_rows(spark: SparkSession, output_dir: str, schema: T.StructType = FLIGHT_RECORDS_SCHEMA) -> DataFrame:
    """Rows that failed no check, unchanged."""
    rows = _checked_rows(spark, output_dir, schema)
    return rows.where(F.col("outcome") == "passed").drop("failed_checks", "outcome")


def quarantined_rows(spark: SparkSession, output_dir: str, schema: T.StructType = FLIGHT_RECORDS_SCHEMA) -> DataFrame:
    """Rows that failed at least one check, with ``failed_checks``."""
    rows = _checked_rows(spark, output_dir, schema)
    return rows.where(F.col("outcome") == "quarantine").drop("outcome")


def flight_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return flight_quality_checks_to(spark, raw_flights(spark, data_dir), scratch_path(spark, "quality"))


# -- sources and sinks ----------------------------------------------------------------

def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw feed loaded through the format-by-path loader, format named Parquet."""
    return load_flights(spark, table_path(data_dir, "flight_records"), fmt="parquet")


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean flights written as headered CSV and read back with their schema."""
    out = scratch_path(spark, "csv_export")
    files.write_csv(clean(spark, data_dir), out)
    return files.read_csv(spark, out, CANONICAL_SCHEMA)


AIRPORT_FLIGHT_COUNTS_SCHEMA = T.StructType([
    T.StructField("Origin_Airport", T.StringType()),
    T.StructField("Origin_City", T.StringType()),
    T.StructField("Origin_State", T.StringType()),
    T.StructField("Flight_Count", T.LongType()),
])


def json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-airport departure counts written as JSON lines and read back."""
    out = scratch_path(spark, "json_export")
    counts = strict_ops.airport_flight_counts(strict_flights(raw_flights(spark, data_dir)))
    files.write_json(counts, out)
    return files.read_json(spark, out, AIRPORT_FLIGHT_COUNTS_SCHEMA)


def flights_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row in canonical form, written partitioned by Month and read back."""
    out = scratch_path(spark, "flights_by_month")
    files.write_flights_by_month(canonical_flights(raw_flights(spark, data_dir)), out, replace=True)
    return files.read_flights_by_month(spark, out, CANONICAL_SCHEMA)


# -- incremental loading ------------------------------------------------------------

INCREMENTAL_LOAD_SQL = """
SELECT fl_date, carrier, op_carrier_fl_num, origin, row_id, dep_delay, arr_delay, cancelled, distance, ingested_at
FROM (
  SELECT fl_date, upper(trim(op_unique_carrier)) AS carrier, op_carrier_fl_num, origin, row_id, dep_delay,
         arr_delay, CAST(trunc(TRY_CAST(cancelled AS DECIMAL(38, 10))) AS INTEGER) AS cancelled, distance, ingested_at,
         row_number() OVER (PARTITION BY fl_date, upper(trim(op_unique_carrier)), op_carrier_fl_num, origin
                            ORDER BY ingested_at DESC, row_id DESC) AS rn
  FROM flight_records
  WHERE fl_date IS NOT NULL AND op_unique_carrier IS NOT NULL AND op_carrier_fl_num IS NOT NULL AND origin IS NOT NULL)
WHERE rn = 1
"""


def _loaded_in_two_runs(table: DeliveryTable | CarrierMonthsTable, raw: DataFrame) -> DataFrame:
    """The first run loads the 2023 delivery folders, the second is handed every file and loads those not loaded yet."""
    table.load(raw.where(raw.source_file < "feeds/ontime/2024/"))
    table.load(raw)
    return table.current()


def incremental_flight_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed's delivery files into a new current-flights table in two runs."""
    return _loaded_in_two_runs(CurrentFlightsTable(spark, scratch_path(spark, "current_flights")), raw_flights(spark, data_dir))


def flight_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed's delivery files into a new table of all flight versions in two runs."""
    return _loaded_in_two_runs(FlightHistoryTable(spark, scratch_path(spark, "flight_history")), raw_flights(spark, data_dir))


def incremental_carrier_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep each carrier's monthly figures current over two runs of delivery files."""
    return _loaded_in_two_runs(CarrierMonthsTable(spark, scratch_path(spark, "carrier_months")), raw_flights(spark, data_dir))


# -- synthetic flights ------------------------------------------------------------------

def generate_flights_to(spark: SparkSession, airports: DataFrame, output_dir: str,
                        n: int = 100_000, seed: int = 42) -> DataFrame:
    """Generate n seeded flights, write them as headered CSV and read them back typed."""
    files.write_csv(generate(spark, airports, n=n, seed=seed), output_dir)
    fields = {f.name: f for f in FLIGHT_RECORDS_SCHEMA.fields}
    schema = T.StructType([
        T.StructField("cancelled", T.IntegerType()) if c == "cancelled" else fields[c] for c in RAW_FLIGHT_COLUMNS
    ])
    return files.read_csv(spark, output_dir, schema)


def generate_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """100,000 flights (seed 42) over the data folder's airport lookup, via CSV."""
    return generate_flights_to(spark, airports_table(spark, data_dir), scratch_path(spark, "synthetic_flights"))


# -- delay prediction -------------------------------------------------------------------

def delay_prediction_with(spark: SparkSession, raw: DataFrame, model_dir: str) -> DataFrame:
    """Fit (or load) the late-departure model and score flights from the test period."""
    labelled = prediction.labelled_flights(raw)
    model = prediction.fit_or_load(spark, labelled, model_dir)
    return prediction.score(model, labelled)


def delay_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test period; the model for this data folder is fitted once and reused by later runs."""
    model_dir = stable_path(spark, "delay_model", f"{data_dir.rstrip('/')}|{prediction.MODEL_VERSION}")
    return delay_prediction_with(spark, raw_flights(spark, data_dir), model_dir)
