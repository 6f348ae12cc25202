"""Monthly figures of each carrier, kept current as delivery files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.operators.cleaning import usable
from tarmac.sources.incremental import CurrentFlightsTable
from tarmac.sources.keyed import KeyedTable

FIGURES_SCHEMA = T.StructType([
    T.StructField("carrier", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("flights", T.LongType()),
    T.StructField("cancelled_flights", T.LongType()),
    T.StructField("timed_flights", T.LongType()),
    T.StructField("avg_dep_delay", T.DoubleType()),
    T.StructField("avg_arr_delay", T.DoubleType()),
])


def carrier_months(flights: DataFrame) -> DataFrame:
    """Per carrier, year and month: current flights, cancelled ones, and mean delays of those with both delays and the flag."""
    timed = usable("dep_delay", "arr_delay", F.col("cancelled"))
    return flights.groupBy("carrier", F.year("fl_date").alias("year"), F.month("fl_date").alias("month")).agg(
        F.count("*").alias("flights"),
        F.count(F.when(F.col("cancelled") == 1, 1)).alias("cancelled_flights"),
        F.count(F.when(timed, 1)).alias("timed_flights"),
        F.avg(F.when(timed, F.col("dep_delay"))).alias("avg_dep_delay"),
        F.avg(F.when(timed, F.col("arr_delay"))).alias("avg_arr_delay"),
    )


class CarrierMonthsTable(KeyedTable):
    """The figures of ``carrier_months`` under ``root``, beside the current flights that they come from.

    Every commit names the stored flights that each month's figures were made from. A month is worked
    out again only if its flights have been replaced since, so a run stopped between
    loading the flights and storing the figures is made good by the next one.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 8):
        super().__init__(spark, f"{root.rstrip('/')}/figures", FIGURES_SCHEMA, ["carrier"], buckets=1)
        self.flights = CurrentFlightsTable(spark, f"{root.rstrip('/')}/flights", buckets)

    def load(self, raw: DataFrame) -> int:
        """Load the delivery files in ``raw`` not counted yet and renew the months that they touch; returns the version."""
        self.flights.load(raw)
        return self.renew()

    def renew(self) -> int:
        """Bring the figures up to the stored flights."""
        newest, flights = self.newest(), self.flights.newest()["partitions"]
        changed = sorted(m for m, folder in flights.items() if newest["sources"].get(m) != folder)
        if not changed:
            return newest["version"]
        figures = carrier_months(self.flights.current(changed))
        run_id = self.new_run()
        month = F.date_format(F.make_date("year", "month", F.lit(1)), self.period)
        self._write(figures.select(*self.schema.fieldNames(), month.alias("period")), newest["buckets"], run_id)
        return self._replace(newest, changed, run_id, flights)
