"""Vector columns as tables of whole numbers, and as matrices in numpy."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.batches import stored


def whole_vectors(table: DataFrame, key: str, vector: str, scale: int, dimensions: int | None = None) -> DataFrame:
    """``key`` and ``vector`` (longs), each component x as floor(scale * x), written to the shared folder.

    Vectors that are null or hold a null or non-finite component are left out. With ``dimensions``
    so are those of any other length; without it, shorter vectors are filled up with zeros.
    """
    rows = table.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector"))
    rows = rows.where(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    if dimensions is None:
        longest = rows.agg(F.max(F.size("vector"))).first()[0] or 0
        filled = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(longest) - F.size("vector")))
        rows = rows.withColumn("vector", filled)
    else:
        rows = rows.where(F.size("vector") == dimensions)
    return stored(rows.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("long"))), "vectors")


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long vectors, one row each."""
    return np.asarray(pc.list_flatten(column)).reshape(len(column), -1) if len(column) else np.zeros((0, 0), np.int64)


def total(rows: DataFrame, work: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of what ``work`` makes of all parts of the column ``vector``: an array of fixed length, empty without rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [work(matrix(batch.column(0))) for batch in batches if batch.num_rows]
        if found:
            made = sum(found)
            yield pa.RecordBatch.from_pydict({"place": np.arange(len(made), dtype=np.int32), "value": made})

    sums = rows.select("vector").mapInArrow(run, f"place int, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return np.array([r["value"] for r in sorted(sums.collect())])
