"""Exact top-k search by inner product over whole-number vectors.

Each vector is summarised at several resolutions by the mean and deviation of
its segments. From these follows the least distance, and so the highest inner
product, that two vectors can have. Pairs are dropped from the coarse to the
fine resolution once they cannot reach a query's k-th best score; the rest are
scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.plans.workspace import scratch_path

SEGMENTS = (4, 16)
SCALE = 1024


def _whole(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The usable vectors' places, and their components as whole numbers, short vectors filled up with zeros."""
    lengths = np.asarray(pc.fill_null(pc.list_value_length(vectors), -1))
    values = np.asarray(pc.fill_null(pc.list_flatten(vectors).cast(pa.float64()), np.nan))
    filled = np.maximum(lengths, 0)
    row = np.repeat(np.arange(len(lengths)), filled)
    place = np.arange(len(values)) - np.repeat(np.cumsum(filled) - filled, filled)
    usable = lengths >= 0
    usable[row[~np.isfinite(values)]] = False
    kept = usable[row]
    out = np.zeros((usable.sum(), lengths[usable].max(initial=0)), np.int64)
    out[(np.cumsum(usable) - 1)[row[kept]], place[kept]] = np.floor(SCALE * values[kept])
    return np.flatnonzero(usable), out


def _width(vectors: np.ndarray, width: int) -> np.ndarray:
    return np.pad(vectors, ((0, 0), (0, max(0, width - vectors.shape[1]))))


def _summary(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Segment means and deviations, scaled so that the inner product of two summaries bounds that of the vectors."""
    length = -(-vectors.shape[1] // segments)
    cut = _width(vectors, length * segments).reshape(len(vectors), segments, length).astype(float)
    return np.concatenate([cut.mean(2), cut.std(2)], axis=1) * length**0.5


def _best(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of each query's k highest scores, ties to the smaller id."""
    order = np.lexsort((ids, -scores, query))
    starts = np.flatnonzero(np.diff(query[order], prepend=-1))
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(starts, append=len(order)))
    return order[rank < k]


def _products(left: np.ndarray, right: np.ndarray, near: np.ndarray) -> np.ndarray:
    """Inner products of the pairs of rows marked in ``near``, each in its place; where many are, one matrix product."""
    if 16 * np.count_nonzero(near) > near.size:
        return left @ right.T
    out = np.zeros(near.shape, left.dtype)
    i, j = np.nonzero(near)
    for at in range(0, len(i), 100_000):
        some = i[at : at + 100_000], j[at : at + 100_000]
        out[some] = np.einsum("ij,ij->i", left[some[0]], right[some[1]])
    return out


def _scores(queries: np.ndarray, rows: np.ndarray, near: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number vectors, as floating-point numbers if these hold every possible sum exactly."""
    of_query, of_row = queries.astype(float), rows.astype(float)
    exact = np.abs(of_query).max(initial=0) * np.abs(of_row).max(initial=0) * rows.shape[1] < 2**53
    return _products(of_query, of_row, near) if exact else _products(queries, rows, near)


def _survivors(queries: np.ndarray, rows: np.ndarray, least: np.ndarray) -> np.ndarray:
    """Marks the pairs of a query and a row whose inner product may reach the query's ``least``."""
    near = np.ones((len(queries), len(rows)), bool)
    for segments in SEGMENTS:
        near &= _products(_summary(queries, segments), _summary(rows, segments), near) >= least[:, None] - 1
    return near


def _search(batches: Iterator[pa.RecordBatch], ids: np.ndarray, queries: np.ndarray, least: np.ndarray, k: int):
    """The k best rows of a partition for each query, as far as they may reach ``least``."""
    least = least.copy()
    best = np.zeros((3, 0), np.int64)  # query, id, score
    for batch in batches:
        for at in range(0, batch.num_rows, 1024):
            part = batch.slice(at, 1024)
            used, rows = _whole(part.column(1))
            if not len(used):
                continue
            row_ids = np.asarray(part.column(0))[used]
            width = max(rows.shape[1], queries.shape[1])
            mine, rows = _width(queries, width), _width(rows, width)
            near = _survivors(mine, rows, least)
            scores = _scores(mine, rows, near)
            query, row = np.nonzero(near & (scores >= least[:, None]))
            apart = ids[query] != row_ids[row]
            query, row = query[apart], row[apart]
            found = [query, row_ids[row], scores[query, row].astype(np.int64)]
            best = np.concatenate([best, found], axis=1)
            best = best[:, _best(*best, k)]
            full = np.bincount(best[0], minlength=len(ids)) == k
            lowest = np.full(len(ids), np.iinfo(np.int64).max)
            np.minimum.at(lowest, best[0], best[2])
            least = np.where(full, np.maximum(least, lowest), least)
    yield pa.RecordBatch.from_pydict({"query_id": ids[best[0]], "vec_id": best[1], "score": best[2]})


def top_k(
    vectors: DataFrame, queries: DataFrame, key: str, vector: str, k: int = 10, block: int = 4096, first_look: int = 50_000
) -> DataFrame:
    """For every query its ``k`` rows of highest inner product: query_id, rank (from 1), vec_id, score.

    Components x count as floor(1024 * x) and may be up to 100,000 in size. Vectors that
    are null or hold a null or non-finite component take no part; shorter ones are filled
    up with zeros. A row never matches its own key. Equal scores go to the smaller key.

    Queries go past all rows in blocks of ``block``. A first look at about ``first_look``
    rows gives each query a score that its k-th best row reaches at least, so that the
    full pass passes on few rows from each partition.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector")).where("id is not null")
    queries = queries.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector")).where("id is not null")
    share = first_look / max(rows.count(), 1)
    looked_at = rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1)
    schema, by_query = "query_id long, vec_id long, score long", Window.partitionBy("query_id")
    ranked = F.row_number().over(by_query.orderBy(F.desc("score"), "vec_id"))
    path = scratch_path(spark, "nearest")
    spark.createDataFrame([], schema).write.parquet(path)

    def run(held: list) -> None:
        used, mine = _whole(pa.array([v for _, v in held], pa.list_(pa.float64())))
        ids = np.array([i for i, _ in held], np.int64)[used]
        ids, at = np.unique(ids, return_index=True)
        if not len(ids):
            return
        shared = spark.sparkContext.broadcast((ids, mine[at]))

        def search(source: DataFrame, least: np.ndarray) -> DataFrame:
            found = source.mapInArrow(lambda batches: _search(batches, *shared.value, least, k), schema)
            return found.withColumn("rank", ranked).where(F.col("rank") <= k)

        seen = search(looked_at, np.full(len(ids), -np.inf)).where(F.col("rank") == k).select("query_id", "score").toPandas()
        least = np.full(len(ids), -np.inf)
        least[np.searchsorted(ids, seen["query_id"])] = seen["score"]
        search(rows, least).drop("rank").write.mode("append").parquet(path)

    held = []
    for row in queries.toLocalIterator():
        held.append((row["id"], row["vector"]))
        if len(held) == block:
            run(held)
            held = []
    if held:
        run(held)
    best = spark.read.schema(schema).parquet(path)
    return best.withColumn("rank", ranked).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
