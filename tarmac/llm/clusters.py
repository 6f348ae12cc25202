"""Clusters of vectors around centroids (Lloyd's rounds), exact in whole numbers.

The nearest centroid is found by Orchard's search. Every centroid has a list of the
others, nearest first. A vector walks the list of the closest centroid that it knows,
jumps to the list of a closer one as soon as it meets it, skips what it has visited,
and stops at the first centroid that lies further than twice its present distance from
the closest: by the triangle inequality no later one can be as near.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.batches import stored
from tarmac.llm.vectors import matrix, total, whole_vectors

#: components must stay below this size, so that squared distances fit in 64 bits
LARGEST = 1 << 26


def neighbour_lists(centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each centroid all centroids, nearest first, and a quarter of their squared distances, rounded up."""
    apart = ((centroids[:, None] - centroids[None]) ** 2).sum(2)
    near = np.argsort(apart, axis=1, kind="stable")
    return near, -(-np.take_along_axis(apart, near, 1) // 4)


def nearest(rows: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each row, ties to the smaller number, and the squared distance to it."""
    near, quarter = neighbour_lists(centroids)
    cluster = np.zeros(len(rows), np.int64)
    distance = ((rows - centroids[0]) ** 2).sum(1)
    seen = np.zeros((len(rows), len(centroids)), bool)
    seen[:, 0] = True
    at = np.zeros(len(rows), np.int64)
    walking = np.arange(len(rows))
    while len(walking):
        walking = walking[at[walking] < len(centroids)]
        walking = walking[quarter[cluster[walking], at[walking]] <= distance[walking]]
        other = near[cluster[walking], at[walking]]
        at[walking] += 1
        new = ~seen[walking, other]
        row, other = walking[new], other[new]
        seen[row, other] = True
        found = ((rows[row] - centroids[other]) ** 2).sum(1)
        closer = (found < distance[row]) | ((found == distance[row]) & (other < cluster[row]))
        row = row[closer]
        cluster[row], distance[row], at[row] = other[closer], found[closer], 0
    return cluster, distance


def _moved(rows: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the floor of its vectors' mean; those without vectors stay."""
    k, dimensions = centroids.shape

    def sums(part: np.ndarray) -> np.ndarray:
        cluster, _ = nearest(part, centroids)
        out = np.zeros((k, dimensions + 1), np.int64)
        np.add.at(out, cluster, np.column_stack([part, np.ones(len(part), np.int64)]))
        return out.reshape(-1)

    out = total(rows, sums, "long").reshape(k, dimensions + 1)
    counts = out[:, -1:]
    return np.where(counts > 0, out[:, :-1] // np.maximum(counts, 1), centroids)


def cluster_vectors(
    table: DataFrame, key: str, vector: str, dimensions: int = 64, k: int = 16, rounds: int = 3, scale: int = 64, seed: int = 1
) -> DataFrame:
    """``key``, ``cluster``, ``distance`` (squared, to the cluster's centroid) and ``centroid`` of every usable vector.

    Components x count as floor(scale * x). Vectors that are null, hold null or non-finite
    components or have another number of ``dimensions`` take no part, and neither do those with a
    scaled component of 2 ** 26 or more in size. The ``k`` vectors whose ``seed:key`` has the
    smallest SHA-256 are the first centroids (all, if there are fewer). Each round assigns every
    vector to its nearest centroid and moves the centroids; then all are assigned once more.
    Repeated keys keep a row each.

    A round reads the vectors once; from each task come only the sums of its clusters, which Spark
    adds up, and the driver sees ``k`` sums.
    """
    rows = whole_vectors(table, key, vector, scale, dimensions)
    rows = rows.where(F.forall("vector", lambda x: x.between(1 - LARGEST, LARGEST - 1)))
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")), 256)
    first = rows.select(draw.alias("draw"), "vector").orderBy(F.asc_nulls_last("draw"), "vector").limit(k).collect()
    kind = rows.schema["key"].dataType.simpleString()
    schema = f"key {kind}, cluster int, distance long, centroid array<long>"
    if not first:
        return table.sparkSession.createDataFrame([], schema).withColumnRenamed("key", key)
    centroids = np.array([r["vector"] for r in first], np.int64)
    for _ in range(rounds):
        centroids = _moved(rows, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cluster, distance = nearest(matrix(batch.column(1)), centroids)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["key", "cluster", "distance"])

    found = rows.mapInArrow(assign, f"key {kind}, cluster int, distance long")
    places = F.array(*(F.array(*(F.lit(int(x)) for x in c)) for c in centroids)).cast("array<array<long>>")
    found = found.withColumn("centroid", places[F.col("cluster")])
    return stored(found, "clusters").withColumnRenamed("key", key)
