"""Seeded synthetic raw flights, generated on the executors.

Rows come from ``spark.range(n)``; every random draw is a function of the
row id, the seed and a field number (``xxhash64``), never of a partition's
position, so the same n and seed give identical rows whatever the number of
partitions or executors. Carrier shares, delay profiles and season factors
come from ``tarmac.functions.lookups``; airports are drawn uniformly from the
airport lookup, which is indexed once and broadcast after a size check.
"""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.lookups import (
    CARRIER_DELAY_PROFILES,
    CARRIER_SHARES,
    DEFAULT_DELAY_PROFILE,
    SEASON_FACTORS,
)

DEFAULT_ROWS = 100_000
DEFAULT_SEED = 42
CANCEL_PROBABILITY = 0.015
_TWO_53 = float(2 ** 53)


def uniform(seed: int, field: int) -> Column:
    """A uniform draw in (0, 1) for the current row id, stream ``field``."""
    h = F.pmod(F.xxhash64(F.col("id"), F.lit(seed), F.lit(field)), F.lit(2 ** 53))
    return (h.cast("double") + F.lit(0.5)) / F.lit(_TWO_53)


def standard_normal(seed: int, field: int) -> Column:
    """A standard normal draw (Box-Muller over two uniform streams)."""
    u1, u2 = uniform(seed, field), uniform(seed, field + 1)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)


def floor_at(c: Column, lowest: float) -> Column:
    """max(c, lowest), keeping null as null."""
    return F.when(c < F.lit(lowest), F.lit(lowest)).otherwise(c)


def _pick_carrier(u: Column) -> Column:
    codes = list(CARRIER_SHARES)
    bounds = list(accumulate(CARRIER_SHARES[c] for c in codes))
    expr = F.lit(codes[-1])
    for code, bound in reversed(list(zip(codes[:-1], bounds[:-1]))):
        expr = F.when(u < F.lit(bound), F.lit(code)).otherwise(expr)
    return expr


def _profile(carrier: Column, index: int) -> Column:
    values = F.create_map(*[
        x for code, prof in CARRIER_DELAY_PROFILES.items() for x in (F.lit(code), F.lit(prof[index]))
    ])
    return F.coalesce(F.try_element_at(values, carrier), F.lit(DEFAULT_DELAY_PROFILE[index]))


def generate_flights(spark: SparkSession, airports: DataFrame, n: int = DEFAULT_ROWS, seed: int = DEFAULT_SEED,
                     partitions: int | None = None) -> DataFrame:
    """n synthetic raw flights in the feed's twelve columns.

    carrier by share; origin and destination two different airports drawn
    uniformly; month uniform 1-12; distance uniform [300, 2500); cancelled
    with probability 0.015. Flown rows: dep_delay = max(-30, normal(mean x
    season, sd)) and arr_delay = max(-30, dep_delay + normal(0, 10));
    cancelled rows: both delays uniform [300, 1000).
    """
    indexed = airports.select(
        (F.row_number().over(Window.orderBy("airport_code")) - 1).alias("idx"),
        F.col("airport_code").alias("code"), F.col("city_name").alias("city"), F.col("state_code").alias("state"),
    )
    n_airports = airports.count()
    if n_airports < 2:
        raise ValueError("need at least two airports to draw distinct origin and destination")

    rows = spark.range(0, n, numPartitions=partitions) if partitions else spark.range(0, n)
    carrier = _pick_carrier(uniform(seed, 1))
    month = (F.floor(uniform(seed, 4) * 12) + 1).cast("int")
    season = F.element_at(F.array(*[F.lit(f) for f in SEASON_FACTORS]), month)
    cancelled = (uniform(seed, 6) < F.lit(CANCEL_PROBABILITY)).cast("int")
    origin_idx = F.floor(uniform(seed, 2) * n_airports).cast("int")
    hop = (F.floor(uniform(seed, 3) * (n_airports - 1)) + 1).cast("int")

    base = rows.select(
        "id",
        carrier.alias("op_unique_carrier"),
        origin_idx.alias("_o"),
        F.pmod(origin_idx + hop, F.lit(n_airports)).alias("_d"),
        month.alias("month"),
        (F.lit(300.0) + uniform(seed, 5) * F.lit(2200.0)).alias("distance"),
        cancelled.alias("cancelled"),
        season.alias("_season"),
    )
    mean = _profile(F.col("op_unique_carrier"), 0) * F.col("_season")
    sd = _profile(F.col("op_unique_carrier"), 1)
    flown_dep = floor_at(mean + sd * standard_normal(seed, 7), -30.0)
    flown_arr = floor_at(F.col("_dep_flown") + F.lit(10.0) * standard_normal(seed, 9), -30.0)

    def long_delay(field: int) -> Column:
        return F.lit(300.0) + uniform(seed, field) * F.lit(700.0)

    with_delays = base.withColumn("_dep_flown", flown_dep).select(
        "*",
        F.when(F.col("cancelled") == 1, long_delay(11)).otherwise(F.col("_dep_flown")).alias("dep_delay"),
        F.when(F.col("cancelled") == 1, long_delay(12)).otherwise(flown_arr).alias("arr_delay"),
    )
    lookup = indexed
    o = lookup.select(F.col("idx").alias("_o"), F.col("code").alias("origin"), F.col("city").alias("origin_city_name"),
                      F.col("state").alias("origin_state_nm"))
    d = lookup.select(F.col("idx").alias("_d"), F.col("code").alias("dest"), F.col("city").alias("dest_city_name"),
                      F.col("state").alias("dest_state_nm"))
    joined = with_delays.join(o, "_o").join(d, "_d")
    return joined.select(
        "op_unique_carrier", "origin", "origin_city_name", "origin_state_nm",
        "dest", "dest_city_name", "dest_state_nm", "dep_delay", "arr_delay",
        "cancelled", "month", "distance",
    )
