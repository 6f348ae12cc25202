"""The seeded generator: sizes, ranges, shares and independence from partitioning."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tarmac.functions.lookups import CARRIER_SHARES, CARRIER_DELAY_PROFILES, DEFAULT_DELAY_PROFILE, SEASON_FACTORS
from tarmac.operators.synthetic import generate_flights
from tarmac.plans.batch import airports_table

N = 40_000


def test_same_rows_whatever_the_partitioning(spark, sf0001):
    airports = airports_table(spark, sf0001)
    a = generate_flights(spark, airports, n=2000, seed=7, partitions=1).collect()
    b = generate_flights(spark, airports, n=2000, seed=7, partitions=13).collect()

    def key(r):
        return tuple(str(x) for x in r)

    assert sorted(a, key=key) == sorted(b, key=key)
    c = generate_flights(spark, airports, n=2000, seed=8).collect()
    assert sorted(a, key=key) != sorted(c, key=key)


def test_distributions(spark, sf0001):
    airports = airports_table(spark, sf0001)
    df = generate_flights(spark, airports, n=N, seed=42).cache()
    assert df.count() == N
    s = df.agg(
        F.min("distance").alias("dmin"), F.max("distance").alias("dmax"),
        F.min("month").alias("mmin"), F.max("month").alias("mmax"),
        F.sum((F.col("origin") == F.col("dest")).cast("int")).alias("same"),
        F.avg("cancelled").alias("cancel"),
        F.min(F.when(F.col("cancelled") == 0, F.col("dep_delay"))).alias("flown_min"),
        F.min(F.when(F.col("cancelled") == 1, F.col("dep_delay"))).alias("cx_min"),
        F.max(F.when(F.col("cancelled") == 1, F.col("arr_delay"))).alias("cx_max"),
    ).first()
    assert 300 <= s.dmin and s.dmax < 2500 and (s.mmin, s.mmax) == (1, 12) and s.same == 0
    assert s.flown_min >= -30 and s.cx_min >= 300 and s.cx_max < 1000
    se = math.sqrt(0.015 * 0.985 / N)
    assert abs(s.cancel - 0.015) <= 4 * se
    counts = {r[0]: r[1] for r in df.groupBy("op_unique_carrier").count().collect()}
    for code, share in CARRIER_SHARES.items():
        se = math.sqrt(share * (1 - share) / N)
        assert abs(counts.get(code, 0) / N - share) <= 4 * se, code
    codes = {r[0] for r in airports.select("airport_code").collect()}
    assert {r[0] for r in df.select("origin").distinct().collect()} <= codes


def test_flown_delay_mean_per_carrier_in_january(spark, sf0001):
    airports = airports_table(spark, sf0001)
    df = generate_flights(spark, airports, n=200_000, seed=3).where("cancelled = 0 AND month = 1")
    got = {r[0]: (r[1], r[2]) for r in df.groupBy("op_unique_carrier").agg(F.avg("dep_delay"), F.count("*")).collect()}
    for code in ("AA", "NK", "HA"):
        mean, sd = CARRIER_DELAY_PROFILES.get(code, DEFAULT_DELAY_PROFILE)
        mu = mean * SEASON_FACTORS[0]
        # The floor at -30 lifts the mean a little; the bound allows for it.
        avg, n = got[code]
        assert abs(avg - mu) <= 4 * sd / math.sqrt(n) + 0.5, code
