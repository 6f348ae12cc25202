"""Turn raw feed rows into the canonical flight table.

Two null policies exist. The engine policy (``clean_flights``) keeps a row
when both delays and the cancelled flag are present; the stricter script
policy (``strict_flights``) drops a row when any of its eleven columns is
missing. Both are plain projections and filters, so Catalyst pushes the
filters and the column pruning of any later step down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.functions.columns import carrier_name, is_present, parse_cancelled

# Raw column -> canonical column, in output order.
CANONICAL_NAMES: list[tuple[str, str]] = [
    ("op_unique_carrier", "Airline"),
    ("origin", "Origin_Airport"),
    ("origin_city_name", "Origin_City"),
    ("origin_state_nm", "Origin_State"),
    ("dest", "Destination_Airport"),
    ("dest_city_name", "Destination_City"),
    ("dest_state_nm", "Destination_State"),
    ("dep_delay", "Departure_Delay"),
    ("arr_delay", "Arrival_Delay"),
    ("cancelled", "Cancelled"),
    ("month", "Month"),
    ("distance", "Distance"),
]

CLEAN_COLUMNS = [c for _, c in CANONICAL_NAMES] + ["Airline_Name"]
STRICT_COLUMNS = [c for c in CLEAN_COLUMNS if c != "Distance"]
MEASURE_COLUMNS = ["Departure_Delay", "Arrival_Delay", "Cancelled"]

_TYPES = {
    "Departure_Delay": "double",
    "Arrival_Delay": "double",
    "Month": "int",
    "Distance": "double",
}


def canonical_flights(raw: DataFrame) -> DataFrame:
    """Rename and type the twelve raw columns and name each carrier; drop nothing.

    Values are unchanged (text keeps case, spaces and accents) except the
    cancelled flag, which is read from text as a number (``parse_cancelled``).
    """
    cols = []
    for raw_name, name in CANONICAL_NAMES:
        if name == "Cancelled":
            cols.append(parse_cancelled(raw_name).alias(name))
        elif name in _TYPES:
            cols.append(F.col(raw_name).cast(_TYPES[name]).alias(name))
        else:
            cols.append(F.col(raw_name).cast("string").alias(name))
    return raw.select(*cols).withColumn("Airline_Name", carrier_name("Airline"))


def usable(dep_delay: str, arr_delay: str, cancelled: Column, keep_cancelled: bool = False) -> Column:
    """Whether a row has both delays and the cancelled flag; with ``keep_cancelled`` cancelled flights need no delays."""
    delays = is_present(dep_delay) & is_present(arr_delay)
    return cancelled.isNotNull() & ((delays | (cancelled == 1)) if keep_cancelled else delays)


def clean_flights(raw: DataFrame, keep_cancelled: bool = False) -> DataFrame:
    """The engine's cleaning: canonical columns, rows with both delays and the flag.

    A row is dropped when Departure_Delay, Arrival_Delay or Cancelled is null
    or NaN; nothing else is checked, so null keys stay as their own groups. Most cancelled
    flights have no delays and are dropped with them, which makes cancellation rates low;
    ``keep_cancelled`` keeps them.
    """
    keep = usable("Departure_Delay", "Arrival_Delay", F.col("Cancelled"), keep_cancelled)
    return canonical_flights(raw).where(keep)


def strict_flights(raw: DataFrame) -> DataFrame:
    """The stricter cleaning: eleven columns without Distance, no missing value.

    Empty text is not missing and stays; Airline_Name is derived afterwards
    and is never null.
    """
    flights = canonical_flights(raw).drop("Distance")
    keep = F.lit(True)
    for name in STRICT_COLUMNS:
        if name == "Airline_Name":
            continue
        keep = keep & (is_present(name) if name in ("Departure_Delay", "Arrival_Delay") else F.col(name).isNotNull())
    return flights.where(keep)


CANONICAL_SCHEMA = T.StructType([
    T.StructField("Airline", T.StringType()),
    T.StructField("Origin_Airport", T.StringType()),
    T.StructField("Origin_City", T.StringType()),
    T.StructField("Origin_State", T.StringType()),
    T.StructField("Destination_Airport", T.StringType()),
    T.StructField("Destination_City", T.StringType()),
    T.StructField("Destination_State", T.StringType()),
    T.StructField("Departure_Delay", T.DoubleType()),
    T.StructField("Arrival_Delay", T.DoubleType()),
    T.StructField("Cancelled", T.IntegerType()),
    T.StructField("Month", T.IntegerType()),
    T.StructField("Distance", T.DoubleType()),
    T.StructField("Airline_Name", T.StringType()),
])
