"""Compare the status stream with the on-time feed, flight by flight."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.columns import normalized_text


def reconcile_status(current_flights: DataFrame, latest_status: DataFrame) -> DataFrame:
    """Flights present in both the current feed table and the latest stream status.

    Both inputs hold one row per flight, so the equi-join on the flight key
    is one-to-one and its shuffle spreads evenly. A delay disagreement is
    flagged unless both delays are equal or both null (NaN equals nothing);
    a cancellation disagreement when the feed's flag and a CANCELLED stream
    status differ.
    """
    feed = current_flights.select(
        "fl_date",
        normalized_text("carrier").alias("carrier"),
        F.col("op_carrier_fl_num").alias("flight_number"),
        "origin",
        F.col("dep_delay").alias("feed_dep_delay"),
        F.col("cancelled").alias("feed_cancelled"),
    )
    stream = latest_status.select(
        "fl_date",
        normalized_text("carrier").alias("carrier"),
        "flight_number",
        "origin",
        F.col("dep_delay").alias("stream_dep_delay"),
        F.coalesce(F.col("latest_status") == "CANCELLED", F.lit(False)).alias("stream_cancelled"),
    )
    joined = feed.join(stream, ["fl_date", "carrier", "flight_number", "origin"], "inner")
    feed_d, stream_d = F.col("feed_dep_delay"), F.col("stream_dep_delay")
    usable = feed_d.isNotNull() & ~F.isnan(feed_d) & stream_d.isNotNull() & ~F.isnan(stream_d)
    delays_agree = (usable & (feed_d == stream_d)) | (feed_d.isNull() & stream_d.isNull())
    flags_agree = F.coalesce(F.col("feed_cancelled") == 1, F.lit(False)) == F.col("stream_cancelled")
    return joined.select(
        "fl_date", "carrier", "flight_number", "origin",
        "feed_dep_delay", "stream_dep_delay", "feed_cancelled", "stream_cancelled",
        F.when(usable, stream_d - feed_d).alias("dep_delay_diff"),
        (delays_agree & flags_agree).alias("agrees"),
    )


def delay_estimate_accuracy(events: DataFrame) -> DataFrame:
    """Per carrier and origin: how far each flight's last DELAYED estimate was from its DEPARTED delay.

    Messages are deduplicated on event_id and statuses normalised; for each
    flight the last DELAYED and the last DEPARTED message (by event time,
    then event id) with a delay are taken, and flights having both are
    compared. Two aggregates: per flight, then per carrier and origin; both
    combine map-side, so a busy flight or airport never lands whole in one
    task.
    """
    msgs = events.select(
        "event_id", "fl_date", "carrier", "flight_number", "origin", "delay_minutes", "event_time",
        normalized_text("status").alias("status"),
    ).dropDuplicates(["event_id"]).where(F.col("delay_minutes").isNotNull())
    order = F.struct("event_time", "event_id")

    def last_of(status: str) -> F.Column:
        return F.max_by(F.col("delay_minutes"), F.when(F.col("status") == status, order))

    per_flight = msgs.groupBy("fl_date", "carrier", "flight_number", "origin").agg(
        last_of("DELAYED").alias("estimate"), last_of("DEPARTED").alias("actual")
    ).where(F.col("estimate").isNotNull() & F.col("actual").isNotNull())
    error = F.col("actual") - F.col("estimate")
    return per_flight.groupBy("carrier", "origin").agg(
        F.count(F.lit(1)).alias("Flights"),
        F.avg(error).alias("Mean_Error"),
        F.avg(F.abs(error)).alias("Mean_Abs_Error"),
    )
