"""Joins of flights with the airport lookup.

The joins carry no hint: Spark broadcasts the lookup while it is small and
otherwise shuffles both sides, where adaptive execution splits a skewed
partition (a hub airport holds a tenth of all flights).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _airport_side(airports: DataFrame, prefix: str, region: str) -> DataFrame:
    return airports.select(
        F.col("airport_code").alias(f"_{prefix}_code"),
        F.col("airport_name").alias(f"{prefix}_Airport_Name"),
        F.col("state_name").alias(f"{prefix}_{region}"),
        F.col("latitude").alias(f"{prefix}_Latitude"),
        F.col("longitude").alias(f"{prefix}_Longitude"),
    )


def airport_enrichment(clean: DataFrame, airports: DataFrame) -> DataFrame:
    """Attach origin and destination airport attributes to every clean flight.

    Left joins on the exact code: no flight is dropped or multiplied (the
    lookup has one row per code), and an unknown or null code leaves its
    attributes null.
    """
    origin = _airport_side(airports, "Origin", "Region")
    dest = _airport_side(airports, "Dest", "Region")
    flights = clean.select("Airline", "Origin_Airport", "Destination_Airport", "Departure_Delay", "Arrival_Delay")
    joined = flights.join(origin, F.col("Origin_Airport") == F.col("_Origin_code"), "left").join(
        dest, F.col("Destination_Airport") == F.col("_Dest_code"), "left"
    )
    return joined.select(
        "Airline", "Origin_Airport", "Destination_Airport", "Departure_Delay", "Arrival_Delay",
        "Origin_Airport_Name", "Origin_Region", "Origin_Latitude", "Origin_Longitude",
        "Dest_Airport_Name", "Dest_Region", "Dest_Latitude", "Dest_Longitude",
    )


def airport_delay_balance(clean: DataFrame, airports: DataFrame) -> DataFrame:
    """Per airport code: departures and arrivals side by side, with the airport's name.

    Each flight is split into its departure side and its arrival side with
    one ``stack`` and aggregated once by code, so both directions come from a
    single scan and a single shuffle instead of two aggregates and a join.
    """
    sides = clean.select(
        F.expr(
            "stack(2, Origin_Airport, 1, Departure_Delay, Destination_Airport, 0, Arrival_Delay)"
            " AS (Airport, is_departure, delay)"
        )
    ).where(F.col("Airport").isNotNull())
    dep = F.col("is_departure") == 1
    per_code = sides.groupBy("Airport").agg(
        F.count(F.when(dep, F.lit(1))).alias("Departures"),
        F.avg(F.when(dep, F.col("delay"))).alias("Avg_Departure_Delay"),
        F.count(F.when(~dep, F.lit(1))).alias("Arrivals"),
        F.avg(F.when(~dep, F.col("delay"))).alias("Avg_Arrival_Delay"),
    )
    names = airports.select(F.col("airport_code").alias("_code"), F.col("airport_name").alias("Airport_Name"))
    return per_code.join(names, F.col("Airport") == F.col("_code"), "left").select(
        "Airport", "Airport_Name", "Departures", "Avg_Departure_Delay", "Arrivals", "Avg_Arrival_Delay"
    )
