"""Queries over strictly cleaned flights (no missing value in any column).

Nothing is rounded and there is no minimum group size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEP = "Departure_Delay"
_AIRPORT = ["Origin_Airport", "Origin_City", "Origin_State"]


def carrier_avg_delay(strict: DataFrame) -> DataFrame:
    """Mean departure delay per carrier, most punctual first."""
    return (
        strict.groupBy("Airline", "Airline_Name")
        .agg(F.avg(DEP).alias("Avg_Departure_Delay"))
        .orderBy("Avg_Departure_Delay", F.asc_nulls_last("Airline"))
    )


def carrier_cancel_rate(strict: DataFrame) -> DataFrame:
    """Cancellation rate per carrier, highest first."""
    return (
        strict.groupBy("Airline", "Airline_Name")
        .agg(F.avg("Cancelled").alias("Cancellation_Rate"))
        .orderBy(F.desc("Cancellation_Rate"), F.asc_nulls_last("Airline"))
    )


def airport_avg_delay(strict: DataFrame) -> DataFrame:
    """Mean departure delay per origin airport, worst first."""
    return (
        strict.groupBy(*_AIRPORT)
        .agg(F.avg(DEP).alias("Avg_Delay"))
        .orderBy(F.desc("Avg_Delay"), *[F.asc_nulls_last(c) for c in _AIRPORT])
    )


def airport_flight_counts(strict: DataFrame) -> DataFrame:
    """Departures per origin airport, busiest first."""
    return (
        strict.groupBy(*_AIRPORT)
        .agg(F.count(F.lit(1)).alias("Flight_Count"))
        .orderBy(F.desc("Flight_Count"), *[F.asc_nulls_last(c) for c in _AIRPORT])
    )


def monthly_avg_delay(strict: DataFrame) -> DataFrame:
    """Mean departure delay per month of year, in month order."""
    return strict.groupBy("Month").agg(F.avg(DEP).alias("Avg_Delay")).orderBy(F.asc_nulls_first("Month"))


def carrier_high_delay_counts(strict: DataFrame, threshold: float = 60) -> DataFrame:
    """Departures strictly over ``threshold`` per carrier; carriers with none are absent."""
    return (
        strict.where(F.col(DEP) > F.lit(threshold))
        .groupBy("Airline", "Airline_Name")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), F.asc_nulls_last("Airline"))
    )


def join_delay_and_cancel_rate(avg_delay: DataFrame, cancel_rate: DataFrame) -> DataFrame:
    """Inner join of per-carrier mean delay and cancellation rate, worst first.

    Both inputs hold one row per carrier, so the join is between two small
    aggregates; Spark broadcasts one side when its runtime size allows.
    """
    return (
        avg_delay.join(cancel_rate, ["Airline", "Airline_Name"], "inner")
        .select("Airline", "Airline_Name", "Avg_Departure_Delay", "Cancellation_Rate")
        .orderBy(F.desc("Avg_Departure_Delay"), F.desc("Cancellation_Rate"), F.asc_nulls_last("Airline"))
    )


def carrier_delay_and_cancel_rate(strict: DataFrame) -> DataFrame:
    """Per carrier mean delay and cancellation rate in one aggregate, worst first.

    Gives the same rows as ``join_delay_and_cancel_rate`` over the two
    separate aggregates of the same flights, with one scan and one shuffle.
    """
    return (
        strict.groupBy("Airline", "Airline_Name")
        .agg(F.avg(DEP).alias("Avg_Departure_Delay"), F.avg("Cancelled").alias("Cancellation_Rate"))
        .orderBy(F.desc("Avg_Departure_Delay"), F.desc("Cancellation_Rate"), F.asc_nulls_last("Airline"))
    )
