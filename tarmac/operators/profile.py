"""Profiles and rule checks of the raw feed, before any cleaning."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.columns import finite_or_null, known_carrier, parse_cancelled


def table_shape(**stages: DataFrame) -> DataFrame:
    """Row count, column count and column names of each named table.

    ``table_shape(raw=..., clean=...)`` gives one row per stage, in the
    order given. Column names come from the schema; the row count is one
    aggregate per table.
    """
    rows = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(stage).alias("stage"),
            "rows",
            F.lit(len(df.columns)).cast("int").alias("columns"),
            F.array(*[F.lit(c) for c in df.columns]).alias("column_names"),
        )
        for stage, df in stages.items()
    ]
    return reduce(DataFrame.unionByName, rows)


def dataset_profile(raw: DataFrame) -> DataFrame:
    """One row describing the raw feed: size, distinct codes, cancellations, delay spread.

    Distinct counts are exact and compare codes as delivered text. Delay
    figures skip null and NaN values.
    """
    flag = parse_cancelled("cancelled")
    dep = finite_or_null(F.col("dep_delay"))
    arr = finite_or_null(F.col("arr_delay"))
    return raw.agg(
        F.count(F.lit(1)).alias("Total_Records"),
        F.countDistinct("op_unique_carrier").alias("Unique_Airlines"),
        F.countDistinct("origin").alias("Unique_Origins"),
        F.countDistinct("dest").alias("Unique_Destinations"),
        F.count(F.when(flag == 1, F.lit(1))).alias("Cancelled_Flights"),
        (F.lit(100.0) * F.avg(flag)).alias("Cancelled_Pct"),
        F.avg(dep).alias("Avg_Departure_Delay"),
        F.avg(arr).alias("Avg_Arrival_Delay"),
        F.min(dep).alias("Min_Departure_Delay"),
        F.max(dep).alias("Max_Departure_Delay"),
        F.stddev_samp(dep).alias("StdDev_Departure_Delay"),
    )


def _missing(c: str) -> F.Column:
    return F.col(c).isNull() | F.isnan(F.col(c))


def quality_rules() -> list[tuple[str, F.Column]]:
    """The per-row feed rules as (check name, failing condition), in report order.

    ``repeated_row`` is not a per-row rule; it is derived from row_id copies.
    """
    flag = parse_cancelled("cancelled")
    month = F.col("month")
    return [
        ("missing_dep_delay", _missing("dep_delay")),
        ("missing_arr_delay", _missing("arr_delay")),
        ("bad_cancelled", F.coalesce(~flag.isin(0, 1), F.lit(True))),
        ("bad_month", F.coalesce(~month.between(1, 12), F.lit(True))),
        ("month_date_mismatch", F.coalesce(month.between(1, 12) & (month != F.month("fl_date")), F.lit(False))),
        ("unknown_carrier", ~known_carrier("op_unique_carrier")),
        ("missing_airport", F.col("origin").isNull() | F.col("dest").isNull()),
        ("same_airport", F.coalesce(F.col("origin") == F.col("dest"), F.lit(False))),
        ("bad_distance", F.coalesce(_missing("distance") | (F.col("distance") <= 0), F.lit(True))),
    ]


CHECK_NAMES = [
    "missing_dep_delay", "missing_arr_delay", "bad_cancelled", "bad_month", "month_date_mismatch",
    "unknown_carrier", "missing_airport", "same_airport", "bad_distance", "repeated_row",
]


def flag_repeats(raw: DataFrame) -> DataFrame:
    """Add ``_repeat``: true on every copy of a row_id except one.

    Rows sharing a row_id are identical, so which copy stays does not
    matter. Each row gets a position id from its input partition. The
    repeated row_ids and their smallest position come from one aggregate
    (partial aggregation collapses even a row_id holding a third of all rows
    to one row per task), so that list has one row per repeated id. Spark
    broadcasts it while it is small; otherwise both sides are shuffled by
    row_id, where adaptive execution splits a hot row_id's partition.
    """
    tagged = raw.withColumn("_pos", F.monotonically_increasing_id())
    repeated = (
        tagged.groupBy("row_id")
        .agg(F.count(F.lit(1)).alias("_copies"), F.min("_pos").alias("_first"))
        .where(F.col("_copies") > 1)
        .select("row_id", "_first")
    )
    return (
        tagged.join(repeated, "row_id", "left")
        .withColumn("_repeat", F.coalesce(F.col("_pos") != F.col("_first"), F.lit(False)))
        .drop("_first", "_pos")
    )


def annotate_quality(raw: DataFrame) -> DataFrame:
    """Every raw row with ``failed_checks``: the names of the checks it fails."""
    flagged = flag_repeats(raw)
    rules = quality_rules() + [("repeated_row", F.col("_repeat"))]
    names = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda x: x.isNotNull()
    )
    return flagged.withColumn("failed_checks", names).drop("_repeat")


def quality_summary(raw: DataFrame) -> DataFrame:
    """Failures per check over the raw rows: all ten checks, always present.

    One aggregate pass: conditional counts for the row rules, and
    ``count - count(distinct row_id)`` for repeated rows.
    """
    counts = [F.count(F.when(cond, F.lit(1))).alias(name) for name, cond in quality_rules()]
    agg = raw.agg(
        F.count(F.lit(1)).alias("_total"),
        *counts,
        (F.count(F.lit(1)) - F.countDistinct("row_id")).alias("repeated_row"),
    )
    stacked = agg.select(
        "_total",
        F.explode(F.array(*[
            F.struct(F.lit(n).alias("check_name"), F.col(n).cast("bigint").alias("failed_rows")) for n in CHECK_NAMES
        ])).alias("c"),
    )
    return stacked.select(
        "c.check_name",
        "c.failed_rows",
        F.when(F.col("_total") > 0, F.col("c.failed_rows") / F.col("_total")).alias("failed_share"),
    )


def summary_from_annotated(annotated: DataFrame) -> DataFrame:
    """Failures per check from rows carrying ``failed_checks`` (null or empty when passing).

    Reads only the ``failed_checks`` column, so over written output it is a
    narrow scan and one small aggregate.
    """
    checks = F.coalesce(F.col("failed_checks"), F.array().cast("array<string>"))
    agg = annotated.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count(F.when(F.array_contains(checks, n), F.lit(1))).alias(n) for n in CHECK_NAMES],
    )
    stacked = agg.select(
        "_total",
        F.explode(F.array(*[
            F.struct(F.lit(n).alias("check_name"), F.col(n).cast("bigint").alias("failed_rows")) for n in CHECK_NAMES
        ])).alias("c"),
    )
    return stacked.select(
        "c.check_name",
        "c.failed_rows",
        F.when(F.col("_total") > 0, F.col("c.failed_rows") / F.col("_total")).alias("failed_share"),
    )


def delivery_lag_profile(raw: DataFrame, late_days: int = 5) -> DataFrame:
    """Per UTC ingest date: rows delivered, rows arriving ``late_days`` or more after their flight date,
    and the mean and largest lag in days.

    Repeated deliveries count as delivered rows; the lag is the whole days
    between fl_date and the UTC date of ingested_at.
    """
    # UTC calendar day from the epoch, whatever the session time zone.
    ingest_day = F.date_from_unix_date(F.floor(F.unix_seconds("ingested_at") / 86400).cast("int"))
    lag = F.datediff(ingest_day, F.col("fl_date"))
    return (
        raw.select(ingest_day.alias("Ingest_Date"), lag.alias("_lag"))
        .groupBy("Ingest_Date")
        .agg(
            F.count(F.lit(1)).alias("Rows"),
            F.count(F.when(F.col("_lag") >= late_days, F.lit(1))).alias("Late_Rows"),
            F.avg("_lag").alias("Avg_Lag_Days"),
            F.max("_lag").alias("Max_Lag_Days"),
        )
        .orderBy("Ingest_Date")
    )
