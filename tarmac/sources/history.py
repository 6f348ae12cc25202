"""Every delivered version of each flight, with the period in which it was current."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.sources.incremental import FLIGHT_KEY, DeliveryTable

HISTORY_SCHEMA = T.StructType([
    T.StructField("fl_date", T.DateType()),
    T.StructField("carrier", T.StringType()),
    T.StructField("op_carrier_fl_num", T.IntegerType()),
    T.StructField("origin", T.StringType()),
    T.StructField("row_id", T.LongType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("valid_from", T.TimestampType()),
    T.StructField("valid_to", T.TimestampType()),
    T.StructField("dep_delay", T.DoubleType()),
    T.StructField("arr_delay", T.DoubleType()),
    T.StructField("cancelled", T.IntegerType()),
])


class FlightHistoryTable(DeliveryTable):
    """Versions of flights kept under ``root`` and loaded run by run.

    A flight's versions are ordered by ``ingested_at``, then ``row_id``, and numbered from 1. Each is
    current from its own ``ingested_at`` (``valid_from``) until the next one's (``valid_to``; null for
    the last). An older version that arrives late takes its place among the stored ones.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 8):
        super().__init__(spark, root, HISTORY_SCHEMA, FLIGHT_KEY, buckets=buckets)

    def merge(self, stored: DataFrame, new: DataFrame) -> DataFrame:
        """Stored and new versions, one row per ``row_id``, numbered and dated anew."""
        own = [*FLIGHT_KEY, "row_id", "valid_from", "dep_delay", "arr_delay", "cancelled"]
        rows = stored.select(*own).union(new.withColumnRenamed("ingested_at", "valid_from").select(*own))
        in_order = Window.partitionBy(*FLIGHT_KEY).orderBy("valid_from", "row_id")
        return rows.dropDuplicates([*FLIGHT_KEY, "row_id"]).withColumns({
            "version": F.row_number().over(in_order), "valid_to": F.lead("valid_from").over(in_order),
        }).select(*self.schema.fieldNames())

    def as_of(self, time: datetime) -> DataFrame:
        """All flights as they stood at a given time: the version of each that was current then."""
        at = F.lit(time)
        return self.current().where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (at < F.col("valid_to"))))
