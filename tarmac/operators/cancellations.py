"""Cancelled flights among all scheduled ones: how many there are, and what their passengers could take instead.

Both take current flights, one row per flight key (``tarmac.sources.incremental.current_flights``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY = 1440  # minutes


def cancellation_rates(flights: DataFrame) -> DataFrame:
    """Flights, cancelled flights and their share: in all, per carrier, per origin and per month of year.

    Every flight with a known cancelled flag counts, with or without delays. The flights are
    counted once per carrier, origin and month; all levels are then made from those few counts.
    """
    known = flights.where("cancelled is not null")
    counts = known.groupBy("carrier", "origin", F.month("fl_date").cast("string").alias("month")).agg(
        F.count("*").alias("n"), F.count(F.when(F.col("cancelled") == 1, 1)).alias("c"))
    levels = ["carrier", "origin", "month"]
    sets = counts.groupingSets([[], *([level] for level in levels)], *levels).agg(
        *(F.grouping(level).alias(f"no_{level}") for level in levels),
        F.sum("n").alias("flights"), F.sum("c").alias("cancelled_flights"))
    level, value = F.lit("all"), F.lit("all")
    for name in levels:
        level = F.when(F.col(f"no_{name}") == 0, name).otherwise(level)
        value = F.when(F.col(f"no_{name}") == 0, F.col(name)).otherwise(value)
    return sets.select(
        level.alias("level"), value.alias("value"), "flights", "cancelled_flights",
        (F.col("cancelled_flights") / F.col("flights")).alias("cancellation_rate"))


def rebooking_options(flights: DataFrame) -> DataFrame:
    """For every cancelled flight, the next flight that ran on its route and the minutes until then.

    ``flights`` also hold ``dest`` and ``crs_dep_time`` (hhmm, local). The next flight is the one with the
    earliest scheduled departure strictly later, of any carrier; ties go to the smaller carrier, then the
    smaller number. Without one, or without a destination or time, the option is null.

    Each route is searched day by day, so a busy route is spread over many tasks. To every day with a
    cancelled flight is added the first flight of the route's next day with one, for those that find
    nothing later on their own day; it comes from a table of one row per route and day.
    """
    time = F.unix_date("fl_date").cast("long") * DAY + F.floor(F.col("crs_dep_time") / 100) * 60 + F.col("crs_dep_time") % 100
    flights = flights.withColumns({"time": time, "flight_number": F.col("op_carrier_fl_num")}).where(
        "cancelled = 1 or cancelled = 0 and dest is not null and time is not null")
    # flights that ran come before cancelled ones, so the least of several is the next to run, if any did
    flight = F.struct("cancelled", "time", "carrier", "flight_number", "fl_date")
    flights = flights.select("origin", "dest", F.floor(F.col("time") / DAY).alias("day"), "time", flight.alias("flight"))

    route_day = ["origin", "dest", "day"]
    searched = F.max(F.when(F.col("origin").isNotNull(), F.col("flight.cancelled"))) == 1
    days = flights.groupBy(*route_day).agg(F.min("flight").alias("first"), searched.alias("searched"))
    after = Window.partitionBy("origin", "dest").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    next_days = days.withColumn("flight", F.min("first").over(after)).where("searched and day is not null and flight.cancelled = 0")
    next_days = next_days.select(*route_day, "flight.time", "flight")

    later = Window.partitionBy(*route_day).orderBy(F.desc("time")).rangeBetween(Window.unboundedPreceding, -1)
    found = flights.unionByName(next_days).withColumn("later", F.min("flight").over(later)).where("flight.cancelled = 1")
    found = found.withColumn("next", F.when(F.col("later.cancelled") == 0, F.col("later")))
    return found.select(
        "flight.fl_date", "flight.carrier", "flight.flight_number", "origin", "dest", F.col("next.fl_date").alias("next_fl_date"),
        F.col("next.carrier").alias("next_carrier"), F.col("next.flight_number").alias("next_flight_number"),
        (F.col("next.time") - F.col("time")).alias("wait_minutes"))
