"""Trends by calendar year and month of the flight date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.columns import carrier_name, finite_or_null, is_present, parse_cancelled, round_half_up
from tarmac.operators.cleaning import usable


def year_month_trends(raw: DataFrame) -> DataFrame:
    """Per (year, month) of fl_date over rows that pass the engine's cleaning rule.

    Unlike ``monthly_trends``, years stay apart and rows are placed by their
    date, not by the delivered month column.
    """
    flag = parse_cancelled("cancelled")
    rows = raw.where(is_present("dep_delay") & is_present("arr_delay") & flag.isNotNull())
    return (
        rows.groupBy(F.year("fl_date").alias("Year"), F.month("fl_date").alias("Month"))
        .agg(
            F.count(F.lit(1)).alias("Flights"),
            round_half_up(F.avg("dep_delay"), 2).alias("Avg_Delay"),
            round_half_up(F.avg("arr_delay"), 2).alias("Avg_Arrival_Delay"),
            round_half_up(F.avg(flag), 4).alias("Cancellation_Rate"),
        )
        .orderBy("Year", "Month")
    )


def departure_hour_profile(raw: DataFrame, threshold: float = 60) -> DataFrame:
    """Per scheduled departure hour (crs_dep_time hhmm // 100): flights, mean delay, late share, cancel rate.

    Rows are those passing the engine's cleaning rule and all cancelled flights; means and
    shares of delays are over the known ones. A null scheduled time forms its own row. Hours come from the schedule, so the profile shows how
    delay builds up through the day.
    """
    flag = parse_cancelled("cancelled")
    rows = raw.where(usable("dep_delay", "arr_delay", flag, keep_cancelled=True))
    return (
        rows.groupBy(F.floor(F.col("crs_dep_time") / 100).cast("int").alias("Dep_Hour"))
        .agg(
            F.count(F.lit(1)).alias("Flights"),
            round_half_up(F.avg(finite_or_null("dep_delay")), 2).alias("Avg_Departure_Delay"),
            round_half_up(F.avg((finite_or_null("dep_delay") > F.lit(threshold)).cast("double")), 4).alias("High_Delay_Share"),
            round_half_up(F.avg(flag), 4).alias("Cancellation_Rate"),
        )
        .orderBy(F.asc_nulls_first("Dep_Hour"))
    )


def carrier_route_month_trends(raw: DataFrame, min_flights: int = 1) -> DataFrame:
    """Per carrier, directed route and calendar (year, month) of fl_date: flights, mean delays, cancel rate.

    Rows are those passing the engine's cleaning rule and all cancelled flights, means are
    over the known delays; codes compare as
    delivered text and carriers are named as in the clean table. Unlike
    ``carrier_routes`` the years stay apart, so a route's seasonal trouble
    shows month by month. Groups below ``min_flights`` are left out.
    """
    flag = parse_cancelled("cancelled")
    rows = raw.where(usable("dep_delay", "arr_delay", flag, keep_cancelled=True))
    agg = rows.groupBy(
        F.col("op_unique_carrier").alias("Airline"),
        F.col("origin").alias("Origin_Airport"),
        F.col("dest").alias("Destination_Airport"),
        F.year("fl_date").alias("Year"),
        F.month("fl_date").alias("Month"),
    ).agg(
        F.count(F.lit(1)).alias("Flights"),
        round_half_up(F.avg(finite_or_null("dep_delay")), 2).alias("Avg_Departure_Delay"),
        round_half_up(F.avg(finite_or_null("arr_delay")), 2).alias("Avg_Arrival_Delay"),
        round_half_up(F.avg(flag), 4).alias("Cancellation_Rate"),
    )
    return agg.where(F.col("Flights") >= min_flights).select(
        "Airline", carrier_name("Airline").alias("Airline_Name"), "Origin_Airport", "Destination_Airport",
        "Year", "Month", "Flights", "Avg_Departure_Delay", "Avg_Arrival_Delay", "Cancellation_Rate",
    )


def carrier_punctual_streaks(raw: DataFrame, limit: float = 15) -> DataFrame:
    """Per carrier, its longest run of consecutive dates with a mean departure delay under ``limit`` minutes.

    Rows are those passing the engine's cleaning rule. A date without flights ends a run; of
    equally long runs the earliest counts. A carrier without such a date has 0 days and no dates.
    """
    rows = raw.where(usable("dep_delay", "arr_delay", parse_cancelled("cancelled")))
    days = rows.groupBy(F.col("op_unique_carrier").alias("Airline"), "fl_date").agg(F.avg("dep_delay").alias("_delay"))
    days = days.withColumn("_punctual", F.col("_delay") < limit)
    order = Window.partitionBy("Airline", "_punctual").orderBy("fl_date")
    # neighbouring dates share their distance from a running number
    runs = days.withColumn("_run", F.date_sub("fl_date", F.row_number().over(order))).groupBy("Airline", "_punctual", "_run").agg(
        F.count(F.lit(1)).alias("streak_days"), F.min("fl_date").alias("first_date"), F.max("fl_date").alias("last_date"))
    best = Window.partitionBy("Airline").orderBy(F.desc("_punctual"), F.desc("streak_days"), "first_date")
    longest = runs.withColumn("_place", F.row_number().over(best)).where("_place = 1")
    return longest.select(
        "Airline", carrier_name("Airline").alias("Airline_Name"),
        F.when(F.col("_punctual"), F.col("streak_days")).otherwise(0).alias("streak_days"),
        F.when(F.col("_punctual"), F.col("first_date")).alias("first_date"),
        F.when(F.col("_punctual"), F.col("last_date")).alias("last_date"),
    )
