"""Structured Streaming jobs over the flight status message stream.

Messages land as Parquet files in a folder, in the order they were received.
Every job here is a streaming DataFrame plan built by one function that
works the same on a batch DataFrame of the same rows, so the batch result is
the specification of the streaming one.

Lateness. A message counts for the windowed figures only when it was
received at most three hours after its event time. With messages arriving
in received_at order, every message seen before a kept message m has
``event_time <= received_at <= m.received_at <= m.event_time + 3h``, so an
event-time watermark of three hours never drops a kept message: the windowed
streams equal their batch form. Windows are written in append mode, each
once, when the watermark passes their end; ``finish_windows`` adds the
windows still open when a bounded replay ends.

Repeats. Copies of a message share every value, so the windowed jobs first
aggregate one row per (key, window, event_id), which combines copies inside
each task before the shuffle and whose state the watermark bounds; jobs that
accept any lateness deduplicate on event_id alone and keep every id in state.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tarmac.functions.columns import normalized_text
from tarmac.functions.lookups import FLIGHT_STATUSES
from tarmac.sources.flights import STATUS_EVENTS_SCHEMA
from tarmac.sources.keyed import KeyedTable

MAX_LATENESS = "3 hours"
FLIGHT = ["fl_date", "carrier", "flight_number", "origin"]


# -- sources ---------------------------------------------------------------------

def read_status_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Status messages landing as Parquet files in ``source_dir``, as a stream."""
    reader = spark.readStream.schema(STATUS_EVENTS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def read_status_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """The same messages read as one batch."""
    return spark.read.schema(STATUS_EVENTS_SCHEMA).parquet(source_dir)


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_partitions(spark: SparkSession, n: int | None):
    """Start streams inside this block with ``n`` state partitions, kept in RocksDB.

    A stateful stream fixes its partition count and state store at its first
    start from the session's settings, and adaptive execution does not resize
    it; the stream's session is a copy taken at start, so the settings are
    restored as soon as the stream has started. ``None`` keeps the session's
    partition count. RocksDB spills state to disk instead of holding it on the heap.
    """
    wanted = {"spark.sql.streaming.stateStore.providerClass": ROCKSDB}
    if n is not None:
        wanted["spark.sql.shuffle.partitions"] = str(n)
    before = {key: spark.conf.get(key) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


# -- shared steps ------------------------------------------------------------------

def with_normalized_status(events: DataFrame) -> DataFrame:
    """Status trimmed and upper-cased."""
    return events.withColumn("status", normalized_text("status"))


def received_in_time(events: DataFrame, max_lateness: str = MAX_LATENESS) -> DataFrame:
    """Messages received at most ``max_lateness`` after their event time."""
    return events.where(F.col("received_at") <= F.col("event_time") + F.expr(f"INTERVAL {max_lateness}"))


def _timely(events: DataFrame, status: str, max_lateness: str) -> DataFrame:
    kept = received_in_time(with_normalized_status(events).where(F.col("status") == status), max_lateness)
    return kept.withWatermark("event_time", max_lateness)


# -- windowed figures ----------------------------------------------------------------

def _per_message(events: DataFrame, status: str, key: str, length: str, max_lateness: str) -> DataFrame:
    """One row per message id (its copies collapsed) with its key and event-time window.

    An aggregate rather than ``dropDuplicates``: it combines copies inside
    each task before the shuffle, so a message delivered many times costs
    one row per task. Copies share every value, so ``max`` of the delay is
    the delay.
    """
    timely = _timely(events, status, max_lateness)
    return timely.groupBy(key, F.window("event_time", length).alias("w"), "event_id").agg(
        F.max("delay_minutes").alias("delay_minutes")
    )


def carrier_hourly_delays(events: DataFrame, max_lateness: str = MAX_LATENESS) -> DataFrame:
    """Per carrier and event-time hour: departures, mean delay, departures over 60 minutes late."""
    msgs = _per_message(events, "DEPARTED", "carrier", "1 hour", max_lateness)
    agg = msgs.groupBy("carrier", F.window(F.window_time("w"), "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("departures"),
        F.avg("delay_minutes").alias("avg_delay"),
        F.count(F.when(F.col("delay_minutes") > 60, F.lit(1))).alias("high_delay_departures"),
    )
    return agg.select(
        "carrier", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "departures", "avg_delay", "high_delay_departures",
    )


def airport_quarter_hour_departures(events: DataFrame, max_lateness: str = MAX_LATENESS) -> DataFrame:
    """Per origin airport and 15-minute event-time window: departures and mean delay."""
    msgs = _per_message(events, "DEPARTED", "origin", "15 minutes", max_lateness)
    agg = msgs.groupBy("origin", F.window(F.window_time("w"), "15 minutes").alias("w")).agg(
        F.count(F.lit(1)).alias("departures"),
        F.avg("delay_minutes").alias("avg_delay"),
    )
    return agg.select(
        "origin", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "departures", "avg_delay",
    )


def cancellation_alerts(events: DataFrame, threshold: int = 3, max_lateness: str = MAX_LATENESS) -> DataFrame:
    """(origin, hour) with at least ``threshold`` distinct cancelled flights.

    Two chained window aggregates: first one row per flight and hour (so
    repeated messages and several CANCELLED messages of a flight count once),
    then the flights per origin and hour. Both run in append mode, so an
    alert is written once, when its hour can no longer change.
    """
    cancelled = _timely(events, "CANCELLED", max_lateness)
    per_flight = cancelled.groupBy("origin", *[c for c in FLIGHT if c != "origin"], F.window("event_time", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("messages")
    )
    per_origin = per_flight.groupBy("origin", F.window(F.window_time("w"), "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("cancelled_flights")
    )
    return per_origin.where(F.col("cancelled_flights") >= threshold).select(
        "origin", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "cancelled_flights"
    )


WINDOWED_JOBS = {
    "carrier_hourly_delays": (carrier_hourly_delays, ["carrier", "window_start"], "1 hour"),
    "airport_quarter_hour_departures": (airport_quarter_hour_departures, ["origin", "window_start"], "15 minutes"),
    "cancellation_alerts": (cancellation_alerts, ["origin", "window_start"], "1 hour"),
}


def start_windowed(
    spark: SparkSession,
    job: str,
    source_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    partitions: int | None = None,
) -> StreamingQuery:
    """Start a windowed job writing closed windows to Parquet (append mode, exactly once).

    With ``available_now`` the query processes what has landed and stops;
    restarting with the same checkpoint folder resumes where it left off.
    """
    build, _, _ = WINDOWED_JOBS[job]
    stream = build(read_status_stream(spark, source_dir, files_per_batch))
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with state_partitions(spark, partitions):
        return writer.start()


def _watermark(query: StreamingQuery | None) -> str | None:
    progress = query.lastProgress if query is not None else None
    if not progress:
        return None
    return (progress.get("eventTime") or {}).get("watermark")


def finish_windows(
    spark: SparkSession,
    job: str,
    source_dir: str,
    output_dir: str,
    query: StreamingQuery | None = None,
) -> DataFrame:
    """Closed windows written by the stream plus the windows still open at its end.

    When a bounded replay ends, windows near the last watermark are still
    held in state (a chained window aggregate may lag the watermark by one
    window). They are recomputed in batch from the tail of event time only:
    rows from two window lengths before the watermark, keeping whole windows
    that start inside that tail, and leaving out any window already written.
    Without a watermark (nothing processed yet) the whole source is used.
    """
    build, keys, length = WINDOWED_JOBS[job]
    source = read_status_batch(spark, source_dir)
    written = spark.read.schema(build(source).schema).parquet(output_dir)
    wm = _watermark(query)
    cut = None
    if wm:
        cut = F.to_timestamp(F.lit(wm)) - F.expr(f"INTERVAL {length}") - F.expr(f"INTERVAL {length}")
        source = source.where(F.col("event_time") >= cut)
    tail = build(source)
    if cut is not None:
        tail = tail.where(F.col("window_start") >= cut)
    tail = tail.join(written.select(*keys), keys, "left_anti")
    return written.unionByName(tail)


# -- per-flight state ------------------------------------------------------------------

def latest_status_changes(events: DataFrame) -> DataFrame:
    """Per flight: current status and time, last departure and arrival delay, messages.

    A streaming aggregate over messages deduplicated on event_id; in update
    mode each micro-batch emits the flights whose figures changed. Nothing is
    dropped for lateness: a late message wins if its event time is newest.
    """
    msgs = with_normalized_status(events).dropDuplicates(["event_id"])
    order = F.struct("event_time", "event_id")

    def last_of(status: str) -> F.Column:
        return F.max_by(F.col("delay_minutes"), F.when(F.col("status") == status, order))

    return msgs.groupBy(*FLIGHT).agg(
        F.max_by(F.struct("status", "event_time"), order).alias("_latest"),
        last_of("DEPARTED").alias("dep_delay"),
        last_of("ARRIVED").alias("arr_delay"),
        F.count(F.lit(1)).alias("messages"),
    ).select(
        *FLIGHT,
        F.col("_latest.status").alias("latest_status"),
        F.col("_latest.event_time").alias("latest_event_time"),
        "dep_delay", "arr_delay", "messages",
    )


STATUS_TABLE_SCHEMA = T.StructType([
    T.StructField("fl_date", T.DateType()),
    T.StructField("carrier", T.StringType()),
    T.StructField("flight_number", T.IntegerType()),
    T.StructField("origin", T.StringType()),
    T.StructField("latest_status", T.StringType()),
    T.StructField("latest_event_time", T.TimestampType()),
    T.StructField("dep_delay", T.DoubleType()),
    T.StructField("arr_delay", T.DoubleType()),
    T.StructField("messages", T.LongType()),
])


def start_upserts(
    spark: SparkSession,
    changes: DataFrame,
    table_dir: str,
    schema: T.StructType,
    checkpoint_dir: str,
    available_now: bool = True,
    partitions: int | None = None,
    period: str = "yyyy-MM",
) -> StreamingQuery:
    """Write each micro-batch's changed flights (``changes``, a stream) into a table of one row per flight.

    Only the periods that the changed flights fall in are rewritten; where most messages are
    about the last days, days (``yyyy-MM-dd``) keep that small. A replayed batch
    replaces rows by equal ones, so a restart from the checkpoint cannot change the result. The changes
    are written down first, so that merging them never works out the stream's state again.
    """

    def upsert(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        table = KeyedTable(session, table_dir, schema, FLIGHT, period)
        changed = f"{table_dir}/changes/{table.new_run()}"
        periods = table.write_noting_periods(batch, changed)
        table.upsert(session.read.schema(schema).parquet(changed), periods)

    writer = changes.writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with state_partitions(spark, partitions):
        return writer.start()


def start_latest_status(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    partitions: int | None = None,
    period: str = "yyyy-MM",
) -> StreamingQuery:
    """Keep per-flight state across micro-batches and upsert changed flights into a table keyed by flight."""
    changes = latest_status_changes(read_status_stream(spark, source_dir, files_per_batch))
    return start_upserts(spark, changes, table_dir, STATUS_TABLE_SCHEMA, checkpoint_dir, available_now, partitions, period)


def current_status(spark: SparkSession, table_dir: str) -> DataFrame:
    """The table that ``start_latest_status`` keeps: one row per flight."""
    return KeyedTable(spark, table_dir, STATUS_TABLE_SCHEMA, FLIGHT).current()


# -- exactly-once landing ----------------------------------------------------------------

def known_status_messages(events: DataFrame) -> DataFrame:
    """Messages with a known status (normalised), one per event_id."""
    norm = with_normalized_status(events)
    return norm.where(F.col("status").isin(FLIGHT_STATUSES)).dropDuplicates(["event_id"])


def unknown_status_messages(events: DataFrame) -> DataFrame:
    """Messages whose normalised status is not a known one (or is null), as received."""
    norm = normalized_text("status")
    return events.where(~F.coalesce(norm.isin(FLIGHT_STATUSES), F.lit(False)))


def start_ingest(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    partitions: int | None = None,
) -> list[StreamingQuery]:
    """Land messages once per event_id in ``table_dir``; set unknown statuses aside.

    Two queries with Parquet file sinks, whose commit log makes each output
    exactly once across restarts; the landing query deduplicates on event_id
    in its state, so a repeat arriving days later or after a restart is
    still dropped.
    """
    queries = []
    for name, build, out in (
        ("landed", known_status_messages, table_dir),
        ("quarantine", unknown_status_messages, quarantine_dir),
    ):
        stream = build(read_status_stream(spark, source_dir, files_per_batch))
        writer = (
            stream.writeStream.format("parquet").outputMode("append")
            .option("path", out).option("checkpointLocation", f"{checkpoint_dir}/{name}")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        with state_partitions(spark, partitions):
            queries.append(writer.start())
    return queries
