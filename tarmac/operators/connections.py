"""Changes of plane within one carrier, and how many of them fail through delay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.columns import is_present
from tarmac.streaming.status import FLIGHT, with_normalized_status

MINUTE = 60_000_000  # microseconds


def _movements(events: DataFrame, status: str) -> DataFrame:
    """Each flight's last message of this status: carrier, origin, dest, scheduled and actual time in microseconds.

    A flight whose last message has no delay has no such movement.
    """
    messages = with_normalized_status(events).where(F.col("status") == status)
    last = F.max_by(F.struct("dest", "delay_minutes", "event_time"), F.struct("event_time", "event_id"))
    flights = messages.groupBy(*FLIGHT).agg(last.alias("last")).where(is_present("last.delay_minutes"))
    actual = F.unix_micros("last.event_time")
    planned = actual - F.round(F.col("last.delay_minutes") * MINUTE).cast("long")
    return flights.select("carrier", "origin", F.col("last.dest").alias("dest"), planned.alias("planned"), actual.alias("actual"))


def missed_connections(events: DataFrame, min_connection: int = 45, max_connection: int = 240) -> DataFrame:
    """Per carrier and airport: planned changes of plane, those missed through delay, and their share.

    A change is planned between any arrival and departure of one carrier at an airport
    that are scheduled ``min_connection`` to ``max_connection`` minutes apart, unless it leads back
    to where the first flight came from. It is missed if less than ``min_connection`` minutes are left.

    Time is cut into slices as long as that range. A departure lies in one slice and an arrival's
    range touches two at most, so the join is on carrier, airport and slice: a hub spreads over as
    many tasks as there are slices. Flights that agree in all that counts are joined as one row
    with their number, so that denser traffic does not multiply the pairs.
    """
    width = (max_connection - min_connection) * MINUTE or 1

    def slice_of(time: F.Column) -> F.Column:
        return F.floor(time / F.lit(width))

    arrivals = _movements(events, "ARRIVED").groupBy(
        "carrier", F.col("dest").alias("airport"), F.col("origin").alias("came_from"),
        F.col("planned").alias("due_in"), F.col("actual").alias("was_in")).agg(F.count("*").alias("incoming"))
    departures = _movements(events, "DEPARTED").groupBy(
        "carrier", F.col("origin").alias("airport"), F.col("dest").alias("goes_to"),
        F.col("planned").alias("due_out"), F.col("actual").alias("was_out")).agg(F.count("*").alias("outgoing"))
    earliest, latest = F.col("due_in") + min_connection * MINUTE, F.col("due_in") + max_connection * MINUTE
    arrivals = arrivals.withColumn("slice", F.explode(F.sequence(slice_of(earliest), slice_of(latest))))
    pairs = arrivals.join(departures.withColumn("slice", slice_of(F.col("due_out"))), ["carrier", "airport", "slice"]).where(
        F.col("due_out").between(earliest, latest) & (F.col("goes_to") != F.col("came_from")))
    number = F.col("incoming") * F.col("outgoing")
    missed = F.col("was_out") - F.col("was_in") < min_connection * MINUTE
    counts = pairs.groupBy("carrier", "airport").agg(
        F.sum(number).alias("connections"), F.sum(F.when(missed, number).otherwise(0)).alias("missed_connections"))
    return counts.withColumn("missed_share", F.col("missed_connections") / F.col("connections"))
