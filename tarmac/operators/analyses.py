"""Grouped punctuality analyses over clean flights.

Each analysis is a grouped aggregate: Spark aggregates every map task locally first, so
only small rows cross the shuffle and a hot key, such as a hub airport holding a tenth of
all departures, never lands whole in one task.

Percentiles are exact. Delays are whole minutes, so a group has few distinct ones however
many flights it has: flights are first counted per delay value, and the percentiles, means
and spread of a group are then read off those counts.

Rounding follows the reports: ``rN`` rounds half away from zero on the
decimal value (Spark ``round``).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.columns import round_half_up

DEP = "Departure_Delay"
ARR = "Arrival_Delay"


def _count() -> F.Column:
    return F.count(F.lit(1))


def _from_counts(clean: DataFrame, keys: list[str], delay: str, percentiles: dict[str, str], means: list[str]) -> DataFrame:
    """One row per group: ``keys``, ``flights``, ``mean``, ``least``, ``most`` and ``spread`` of the delay, its percentiles
    (name -> share, as text) and the means of other columns under their own names.

    A percentile is the smallest delay with at least that share of the group's flights at or below it.
    """
    counts = clean.groupBy(*keys, F.col(delay).alias("_delay")).agg(
        F.count("*").alias("_n"), *(F.sum(c).alias(f"_sum_{c}") for c in means), *(F.count(c).alias(f"_count_{c}") for c in means))
    group = Window.partitionBy(*keys)
    counts = counts.withColumns({
        "_up_to": F.sum("_n").over(group.orderBy("_delay")), "_flights": F.sum("_n").over(group),
        "_mean": F.sum(F.col("_delay") * F.col("_n")).over(group) / F.sum("_n").over(group),
    })
    return counts.groupBy(*keys).agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("flights"), F.first("_mean").alias("mean"), F.min("_delay").alias("least"), F.max("_delay").alias("most"),
        F.sqrt(F.sum(F.col("_n") * (F.col("_delay") - F.col("_mean")) ** 2) / F.sum("_n")).alias("spread"),
        *(F.min(F.when(F.col("_up_to") >= F.col("_flights") * F.lit(Decimal(p)), F.col("_delay"))).alias(name) for name, p in percentiles.items()),
        *((F.sum(f"_sum_{c}") / F.nullif(F.sum(f"_count_{c}"), F.lit(0))).alias(c) for c in means),
    )


def carrier_benchmark(clean: DataFrame) -> DataFrame:
    """Per carrier: flights, mean delays, p75/p95 departure delay, cancel rate, spread.

    Ordered by the rounded mean departure delay (latest carriers first), then
    Airline with nulls last.
    """
    found = _from_counts(clean, ["Airline", "Airline_Name"], DEP, {"p75": "0.75", "p95": "0.95"}, [ARR, "Cancelled"])
    return found.select(
        "Airline", "Airline_Name", F.col("flights").alias("Total_Flights"),
        round_half_up("mean", 2).alias("Avg_Departure_Delay"), round_half_up(ARR, 2).alias("Avg_Arrival_Delay"),
        round_half_up("p75", 2).alias("P75_Departure_Delay"), round_half_up("p95", 2).alias("P95_Departure_Delay"),
        round_half_up("Cancelled", 4).alias("Cancellation_Rate"), round_half_up("spread", 2).alias("Delay_StdDev"),
    ).orderBy(F.desc("Avg_Departure_Delay"), F.asc_nulls_last("Airline"))


def airport_performance(clean: DataFrame, min_flights: int = 50) -> DataFrame:
    """Per origin airport (code, city, state) with at least ``min_flights`` rows."""
    found = _from_counts(clean, ["Origin_Airport", "Origin_City", "Origin_State"], DEP, {"p90": "0.9"}, ["Cancelled"])
    return found.where(F.col("flights") >= min_flights).select(
        "Origin_Airport", "Origin_City", "Origin_State", F.col("flights").alias("Flight_Count"),
        round_half_up("mean", 2).alias("Avg_Departure_Delay"), round_half_up("p90", 2).alias("P90_Delay"),
        round_half_up("Cancelled", 4).alias("Cancellation_Rate"),
    )


def arrival_performance(clean: DataFrame, min_flights: int = 50) -> DataFrame:
    """Arrival side of the airport analysis: per destination with at least ``min_flights``."""
    found = _from_counts(
        clean, ["Destination_Airport", "Destination_City", "Destination_State"], ARR, {"p90": "0.9"}, ["Cancelled"])
    return found.where(F.col("flights") >= min_flights).select(
        "Destination_Airport", "Destination_City", "Destination_State", F.col("flights").alias("Flight_Count"),
        round_half_up("mean", 2).alias("Avg_Arrival_Delay"), round_half_up("p90", 2).alias("P90_Arrival_Delay"),
        round_half_up("Cancelled", 4).alias("Cancellation_Rate"),
    )


def monthly_trends(clean: DataFrame) -> DataFrame:
    """Per month of year as delivered (years merge; 0, 13 and null stay), in month order."""
    found = _from_counts(clean, ["Month"], DEP, {"p75": "0.75"}, [ARR, "Cancelled"])
    return found.select(
        "Month", F.col("flights").alias("Total_Flights"), round_half_up("mean", 2).alias("Avg_Delay"),
        round_half_up(ARR, 2).alias("Avg_Arrival_Delay"), round_half_up("p75", 2).alias("P75_Delay"),
        round_half_up("Cancelled", 4).alias("Cancellation_Rate"), round_half_up("spread", 2).alias("Delay_StdDev"),
    ).orderBy(F.asc_nulls_first("Month"))


def high_delay_routes(clean: DataFrame, threshold: float = 60, min_count: int = 5) -> DataFrame:
    """Directed routes with at least ``min_count`` departures strictly over ``threshold``."""
    agg = (
        clean.where(F.col(DEP) > F.lit(threshold))
        .groupBy("Origin_Airport", "Destination_Airport")
        .agg(
            _count().alias("High_Delay_Count"),
            round_half_up(F.avg(DEP), 2).alias("Avg_Delay"),
            round_half_up(F.avg("Distance"), 0).alias("Distance_Miles"),
        )
    )
    return agg.where(F.col("High_Delay_Count") >= min_count).orderBy(
        F.desc("High_Delay_Count"),
        F.asc_nulls_last("Origin_Airport"),
        F.asc_nulls_last("Destination_Airport"),
    )


def moderate_delay_routes(clean: DataFrame, threshold: float = 30) -> DataFrame:
    """Per directed route: count and unrounded mean of departures strictly over ``threshold``."""
    return (
        clean.where(F.col(DEP) > F.lit(threshold))
        .groupBy("Origin_Airport", "Destination_Airport")
        .agg(_count().alias("high_delay_count"), F.avg(DEP).alias("avg_delay"))
        .orderBy(
            F.desc("high_delay_count"),
            F.asc_nulls_last("Origin_Airport"),
            F.asc_nulls_last("Destination_Airport"),
        )
    )


def carrier_routes(clean: DataFrame, min_flights: int = 10) -> DataFrame:
    """Per carrier and directed route with at least ``min_flights`` rows."""
    agg = clean.groupBy("Airline", "Airline_Name", "Origin_Airport", "Destination_Airport").agg(
        _count().alias("Flight_Count"),
        round_half_up(F.avg(DEP), 2).alias("Avg_Delay"),
        round_half_up(F.avg("Distance"), 0).alias("Distance"),
    )
    return agg.where(F.col("Flight_Count") >= min_flights).orderBy(
        F.asc_nulls_last("Airline"),
        F.desc("Avg_Delay"),
        F.asc_nulls_last("Origin_Airport"),
        F.asc_nulls_last("Destination_Airport"),
    )


def summary_statistics(clean: DataFrame) -> DataFrame:
    """One row: count, departure-delay mean/min/max/median/p95/spread, cancel rate, distance.

    Only Avg_Distance is rounded (2 places). With no rows, Total_Flights is 0
    and the rest null.
    """
    found = _from_counts(clean, [], DEP, {"p50": "0.5", "p95": "0.95"}, ["Cancelled", "Distance"])
    return found.select(
        F.col("flights").alias("Total_Flights"), F.col("mean").alias("Avg_Departure_Delay"), F.col("least").alias("Min_Delay"),
        F.col("most").alias("Max_Delay"), F.col("p50").alias("Median_Delay"), F.col("p95").alias("P95_Delay"),
        F.col("spread").alias("StdDev"), F.col("Cancelled").alias("Cancellation_Rate"), round_half_up("Distance", 2).alias("Avg_Distance"),
    )


def delay_quantiles(
    clean: DataFrame,
    probabilities: tuple[float, ...] = (0.5, 0.75, 0.95),
    relative_error: float = 0.01,
) -> DataFrame:
    """Overall departure-delay quantiles, one row per probability; null without flights.

    One ``percentile_approx`` pass with accuracy ``1 / relative_error``; the
    answer stays a DataFrame (no driver round trip).
    """
    accuracy = max(1, int(round(1.0 / relative_error)))
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    q = clean.agg(F.percentile_approx(DEP, list(probabilities), accuracy).alias("q"))
    each = q.select("q", F.posexplode(probs).alias("place", "probability"))
    return each.select("probability", F.col("q")[F.col("place")].cast("double").alias("quantile"))


def delay_cost(clean: DataFrame, cost_per_minute: float = 150) -> DataFrame:
    """Per carrier: mean delay, flights and mean x cost_per_minute x flights.

    Early departures offset late ones, so the estimate can be negative.
    """
    return clean.groupBy("Airline").agg(
        F.avg(DEP).alias("Avg_Delay"),
        _count().alias("Flights"),
    ).withColumn(
        "Est_Lost_Revenue", F.col("Avg_Delay") * F.lit(float(cost_per_minute)) * F.col("Flights")
    )


def distance_impact(clean: DataFrame, width: float = 500) -> DataFrame:
    """Flights and mean delays per distance band ``[k*width, (k+1)*width)``.

    Null distances form one band with null bounds.
    """
    w = F.lit(float(width))
    band = F.floor(F.col("Distance") / w)
    return (
        clean.groupBy(band.alias("_band"))
        .agg(_count().alias("Flights"), F.avg(DEP).alias("Avg_Departure_Delay"), F.avg(ARR).alias("Avg_Arrival_Delay"))
        .select(
            (F.col("_band") * w).alias("Band_Start"),
            (F.col("_band") * w + w).alias("Band_End"),
            "Flights", "Avg_Departure_Delay", "Avg_Arrival_Delay",
        )
        .orderBy(F.asc_nulls_first("Band_Start"))
    )


def busiest_routes(clean: DataFrame) -> DataFrame:
    """Flights per directed route, busiest first."""
    return (
        clean.groupBy("Origin_Airport", "Destination_Airport")
        .agg(_count().alias("Flight_Count"))
        .orderBy(F.desc("Flight_Count"), F.asc_nulls_last("Origin_Airport"), F.asc_nulls_last("Destination_Airport"))
    )


def route_delay_profile(clean: DataFrame, threshold: float = 60) -> DataFrame:
    """Per directed route, all flights: count, mean and p90 delay, cancel rate, late share, distance."""
    late = (F.col(DEP) > F.lit(threshold)).cast("double")
    found = _from_counts(
        clean.withColumn("Late", late), ["Origin_Airport", "Destination_Airport"], DEP, {"p90": "0.9"}, ["Cancelled", "Late", "Distance"])
    return found.select(
        "Origin_Airport", "Destination_Airport", F.col("flights").alias("Flights"),
        round_half_up("mean", 2).alias("Avg_Departure_Delay"), round_half_up("p90", 2).alias("P90_Delay"),
        round_half_up("Cancelled", 4).alias("Cancellation_Rate"), round_half_up("Late", 4).alias("High_Delay_Share"),
        round_half_up("Distance", 0).alias("Avg_Distance"),
    )


def carrier_month_performance(clean: DataFrame) -> DataFrame:
    """Per carrier and month of year: flights, unrounded mean delay and cancel rate."""
    return (
        clean.groupBy("Airline", "Airline_Name", "Month")
        .agg(_count().alias("Flights"), F.avg(DEP).alias("Avg_Delay"), F.avg("Cancelled").alias("Cancellation_Rate"))
        .orderBy(F.asc_nulls_first("Airline"), F.asc_nulls_first("Month"))
    )


def carrier_delay_bands(clean: DataFrame) -> DataFrame:
    """Per carrier: departures early/on time, up to 30, 30 to 60, over 60 late; cancelled."""
    d = F.col(DEP)

    def n(cond: F.Column) -> F.Column:
        return F.count(F.when(cond, F.lit(1)))

    return clean.groupBy("Airline", "Airline_Name").agg(
        _count().alias("Flights"),
        n(d <= 0).alias("On_Time"),
        n((d > 0) & (d <= 30)).alias("Minor"),
        n((d > 30) & (d <= 60)).alias("Moderate"),
        n(d > 60).alias("Severe"),
        n(F.col("Cancelled") == 1).alias("Cancelled_Flights"),
    )


def carrier_scorecard(clean: DataFrame, threshold: float = 60, cost_per_minute: float = 150) -> DataFrame:
    """One row per carrier: volume, mean delay, cancel rate, late departures, cost and rank.

    Punctuality_Rank = 1 + carriers with a strictly lower rounded mean delay.
    The rank window runs over the per-carrier rows only, whose number is the
    number of distinct carrier codes, not the number of flights.
    """
    per = clean.groupBy("Airline", "Airline_Name").agg(
        _count().alias("Flights"),
        round_half_up(F.avg(DEP), 2).alias("Avg_Departure_Delay"),
        round_half_up(F.avg("Cancelled"), 4).alias("Cancellation_Rate"),
        F.count(F.when(F.col(DEP) > F.lit(threshold), F.lit(1))).alias("High_Delay_Flights"),
        (F.lit(float(cost_per_minute)) * F.sum(DEP)).alias("Est_Lost_Revenue"),
    )
    return per.withColumn("Punctuality_Rank", F.rank().over(Window.orderBy("Avg_Departure_Delay")))


def carrier_on_time_rate(flights: DataFrame, within_minutes: float = 15) -> DataFrame:
    """Per carrier: flown flights, arrivals less than ``within_minutes`` late, and their share.

    ``flights`` are canonical flights. Flown means Cancelled = 0, with or without
    delays; an unknown arrival delay is not on time. The rate is null for a carrier with
    no flown flight. Ordered by rate descending, then Airline.
    """
    flown = F.col("Cancelled") == 0
    on_time = flown & (F.col(ARR) < F.lit(float(within_minutes)))
    agg = flights.where(F.col("Cancelled").isNotNull()).groupBy("Airline", "Airline_Name").agg(
        F.count(F.when(flown, F.lit(1))).alias("Flown"),
        F.count(F.when(on_time, F.lit(1))).alias("On_Time_Arrivals"),
    )
    rate = F.when(F.col("Flown") > 0, F.col("On_Time_Arrivals") / F.col("Flown"))
    return agg.withColumn("On_Time_Rate", round_half_up(rate, 4)).orderBy(
        F.desc_nulls_last("On_Time_Rate"), F.asc_nulls_last("Airline")
    )
