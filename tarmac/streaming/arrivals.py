"""Estimates of how late a flight arrives, made as soon as its departure is known.

Flights make up time on the way, or lose some. How much is learned from past flights and saved;
a stateful stream then turns departure messages into estimates.
"""

from __future__ import annotations

from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tarmac.functions.columns import is_present
from tarmac.sources.keyed import KeyedTable
from tarmac.streaming.status import (
    FLIGHT, latest_status_changes, read_status_stream, start_upserts, with_normalized_status,
)

#: a carrier's own figure counts as much as the general one when it rests on this many flights
FIRM = 2000

MODEL_SCHEMA = T.StructType([T.StructField("carrier", T.StringType()), T.StructField("change", T.DoubleType())])

ESTIMATES_SCHEMA = T.StructType([
    T.StructField("fl_date", T.DateType()),
    T.StructField("carrier", T.StringType()),
    T.StructField("flight_number", T.IntegerType()),
    T.StructField("origin", T.StringType()),
    T.StructField("dep_delay", T.DoubleType()),
    T.StructField("est_arr_delay", T.DoubleType()),
])


def learn_changes(events: DataFrame, before: date) -> DataFrame:
    """The usual change of delay between departure and arrival, in general (null carrier) and per carrier.

    Learned from flights dated earlier than ``before``. The usual change is the median, which makes the
    absolute error of the estimates least. A carrier's own median is drawn towards the general one, the more so
    the fewer its flights.
    """
    flights = latest_status_changes(events.where(F.col("fl_date") < F.lit(before)))
    flights = flights.where(is_present("dep_delay") & is_present("arr_delay"))
    changes = flights.select("carrier", (F.col("arr_delay") - F.col("dep_delay")).alias("change"))
    medians = changes.where("carrier is not null").groupingSets([[], ["carrier"]], "carrier").agg(
        F.grouping("carrier").alias("general"), F.median("change").alias("median"), F.count("*").alias("n"))
    general = F.max(F.when(F.col("general") == 1, F.col("median"))).over(Window.partitionBy(F.lit(0)))  # one row a carrier
    weight = F.when(F.col("general") == 1, 1.0).otherwise(F.col("n") / (F.col("n") + FIRM))
    return medians.select("carrier", (general + weight * (F.col("median") - general)).alias("change"))


def learn_or_load(spark: SparkSession, events: DataFrame, before: date, model_dir: str) -> DataFrame:
    """The saved model of ``model_dir``; learned from ``events`` and saved there first if there is none."""
    try:
        return spark.read.schema(MODEL_SCHEMA).parquet(model_dir)
    except AnalysisException:
        learn_changes(events, before).coalesce(1).write.parquet(model_dir)
        return spark.read.schema(MODEL_SCHEMA).parquet(model_dir)


def estimated_arrival(model: DataFrame, dep_delay: Column, carrier: Column) -> Column:
    """Departure delay plus the carrier's usual change; without past flights, the departure delay itself."""
    changes = {r["carrier"]: r["change"] for r in model.collect()}  # one row a carrier
    change = F.lit(changes.pop(None, 0.0))
    if changes:
        own = F.create_map(*(F.lit(x) for pair in changes.items() for x in pair))
        change = F.coalesce(F.try_element_at(own, carrier), change)
    return dep_delay + change


def start_arrival_estimates(
    spark: SparkSession,
    source_dir: str,
    model: DataFrame,
    since: date,
    table_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    partitions: int | None = None,
    period: str = "yyyy-MM",
) -> StreamingQuery:
    """Estimate the arrival of flights dated ``since`` or later as their departure messages come in.

    The stream's state holds each flight's last departure message. No message is too late, and repeats
    change nothing. Changed estimates replace earlier ones in a table of one row per flight.
    """
    events = with_normalized_status(read_status_stream(spark, source_dir, files_per_batch))
    departed = events.where((F.col("fl_date") >= F.lit(since)) & (F.col("status") == "DEPARTED"))
    last = departed.groupBy(*FLIGHT).agg(F.max_by("delay_minutes", F.struct("event_time", "event_id")).alias("dep_delay"))
    estimates = last.withColumn("est_arr_delay", estimated_arrival(model, F.col("dep_delay"), F.col("carrier")))
    return start_upserts(spark, estimates, table_dir, ESTIMATES_SCHEMA, checkpoint_dir, available_now, partitions, period)


def current_estimates(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per flight whose departure delay is known."""
    return KeyedTable(spark, table_dir, ESTIMATES_SCHEMA, FLIGHT).current().where(is_present("dep_delay"))
