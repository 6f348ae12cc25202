"""Benchmark decontamination: training texts that hold a copy of a test item, edited ones included.

Rare word triples of the test items are the seeds. Where a training text has
one, Smith-Waterman alignment of the words around it with the item tells
whether the passage is a copy with changed, added or missing words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.batches import BLOCK_BYTES, byte_blocks, find_words, text_bytes
from tarmac.plans.workspace import scratch_path

SEED_WORDS = 3
MATCH, MISMATCH, GAP = 2, -1, -1
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
_TABLE_BITS = 20


@dataclass
class Items:
    """A bounded block of test items, ready to be looked up."""

    ids: list
    words: list[np.ndarray]
    longest_bytes: int
    #: distinct seeds in order; seed i is found at places[spans[i]:spans[i + 1]] as (item, word)
    seeds: np.ndarray
    spans: np.ndarray
    places: np.ndarray
    #: for the leading bits of a seed, whether there may be one
    table: np.ndarray

    def find(self, triples: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the triples have a seed, and which."""
        at = np.flatnonzero(self.table[(triples >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)])
        seed = np.minimum(np.searchsorted(self.seeds, triples[at]), len(self.seeds) - 1)
        found = self.seeds[seed] == triples[at]
        return at[found], seed[found]


def _triples(keys: np.ndarray) -> np.ndarray:
    n = len(keys) - SEED_WORDS + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    mixed = sum(keys[i : i + n] * _MIX[i] for i in range(SEED_WORDS))
    return mixed ^ (mixed >> np.uint64(29))


def _index(ids: list, words: list[np.ndarray], longest: int, places: np.ndarray, triples: np.ndarray) -> Items:
    order = np.argsort(triples, kind="stable")
    seeds, starts = np.unique(triples[order], return_index=True)
    table = np.zeros(1 << _TABLE_BITS, bool)
    table[(seeds >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)] = True
    return Items(ids, words, longest, seeds, np.append(starts, len(order)), places[order], table)


def _prepare(rows: list[tuple]) -> Items | None:
    texts = [text.encode() for _, text in rows]
    words = [find_words(np.frombuffer(t, np.uint8), np.array([0, len(t)])).keys for t in texts]
    triples = [_triples(w) for w in words]
    places = [(i, at) for i, t in enumerate(triples) for at in range(len(t))]
    if not places:
        return None
    return _index([i for i, _ in rows], words, max(map(len, texts)), np.array(places), np.concatenate(triples))


def _rare(items: Items, texts_with: np.ndarray) -> Items:
    """Keep as seeds, for each item, those triples that at most as many texts hold as its median triple."""
    seed = np.repeat(np.arange(len(items.seeds)), np.diff(items.spans))
    item = items.places[:, 0]
    median = np.array([np.median(texts_with[seed[item == i]]) if (item == i).any() else 0 for i in range(len(items.ids))])
    kept = texts_with[seed] <= median[item]
    return _index(items.ids, items.words, items.longest_bytes, items.places[kept], items.seeds[seed[kept]])


def _align(item: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Best local alignment score of the item's words with each row of ``windows`` (0: no word)."""
    slope = -GAP * np.arange(windows.shape[1] + 1)
    last = np.zeros((len(windows), windows.shape[1] + 1), np.int32)
    best = np.zeros(len(windows), np.int32)
    for word in item:
        here = np.zeros_like(last)
        here[:, 1:] = np.maximum(last[:, :-1] + np.where(windows == word, MATCH, MISMATCH), last[:, 1:] + GAP)
        last = np.maximum(np.maximum.accumulate(np.maximum(here, 0) + slope, axis=1) - slope, 0)
        best = np.maximum(best, last.max(1))
    return best


def _aligned(items: Items, block: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
    """For each item with seeds in the block: the rows that hold them, the item, and alignment scores from 0 to 1."""
    words = find_words(block, bounds)
    at, seed = items.find(_triples(words.keys))
    same = words.rows[at] == words.rows[at + SEED_WORDS - 1]
    at, seed = at[same], seed[same]
    counts = items.spans[seed + 1] - items.spans[seed]
    place = np.repeat(items.spans[seed], counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    item, at = items.places[place, 0], np.repeat(at, counts)
    row_ends = np.searchsorted(words.rows, np.arange(len(bounds)), "left")
    for i in np.unique(item):
        query = items.words[i]
        length = len(query)
        hits = np.unique(at[item == i])
        # one window for all seeds in a stretch as long as the item, wide enough for any alignment through them
        row = words.rows[hits]
        stretch = np.unique(np.stack([row, (hits - row_ends[row]) // length]), axis=1)
        low = row_ends[stretch[0]] + (stretch[1] - 1) * length - length // 2
        span = low[:, None] + np.arange(4 * length)
        for part in range(0, len(span), 4096):
            where, rows = span[part : part + 4096], stretch[0, part : part + 4096]
            inside = (where >= row_ends[rows][:, None]) & (where < row_ends[rows + 1][:, None])
            window = np.where(inside, words.keys[np.clip(where, 0, len(words.keys) - 1)], np.uint64(0))
            yield rows, i, _align(query, window) / (MATCH * length)


def _blocks(items: DataFrame, block_bytes: int) -> Iterator[list[tuple]]:
    held, size = [], 0
    for row in items.toLocalIterator():
        held.append((row[0], row[1]))
        size += len(row[1])
        if size >= block_bytes:
            yield held
            held, size = [], 0
    if held:
        yield held


def contaminated(
    docs: DataFrame, key: str, text: str, items: DataFrame, item: str, item_text: str,
    least: float = 0.5, block_bytes: int = 4 << 20,
) -> DataFrame:
    """``key``, ``item`` and ``score`` of every text and test item that align with a score of ``least`` or more.

    The score is the best local alignment's share of a full match. Test items go through
    the corpus in blocks of ``block_bytes``, however many there are. How rare a triple is
    is counted over the whole corpus and compared within its item, so every item of three
    or more words has seeds; shorter items and null texts are never found.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where("text is not null")
    items = items.select(F.col(item).alias("item"), F.col(item_text).alias("text")).where("text is not null")
    kind = docs.schema["key"].dataType.simpleString(), items.schema["item"].dataType.simpleString()
    path = scratch_path(spark, "contaminated")
    spark.createDataFrame([], f"key {kind[0]}, item {kind[1]}, score double").write.parquet(path)
    for rows in _blocks(items, block_bytes):
        prepared = _prepare(rows)
        if prepared is None:
            continue
        every = spark.sparkContext.broadcast(prepared)

        def count(batches: Iterator[pa.RecordBatch], every=every) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(every.value.seeds), np.int64)
            for batch in batches:
                for block, bounds, _ in byte_blocks(*text_bytes(batch.column(0))):
                    words = find_words(block, bounds)
                    at, seed = every.value.find(_triples(words.keys))
                    pairs = np.unique(words.rows[at] * len(total) + seed)
                    total += np.bincount(pairs % len(total), minlength=len(total))
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"seed": used, "n": total[used]})

        counted = docs.select("text").mapInArrow(count, "seed long, n long").groupBy("seed").agg(F.sum("n").alias("n"))
        counts = counted.toPandas()
        texts_with = np.zeros(len(prepared.seeds), np.int64)
        texts_with[counts["seed"].to_numpy(int)] = counts["n"]
        rare = spark.sparkContext.broadcast(_rare(prepared, texts_with))

        def align(batches: Iterator[pa.RecordBatch], rare=rare) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows, found, scores = [], [], []
                overlap = 8 * rare.value.longest_bytes
                for block, bounds, first in byte_blocks(*text_bytes(batch.column(1)), overlap, max(BLOCK_BYTES, 2 * overlap)):
                    for row, i, score in _aligned(rare.value, block, bounds):
                        kept = score >= least
                        rows.append(first + row[kept])
                        found += [rare.value.ids[i]] * int(kept.sum())
                        scores.append(score[kept])
                if found:
                    keys = batch.column(0).take(pa.array(np.concatenate(rows)))
                    yield pa.RecordBatch.from_arrays([keys, pa.array(found), pa.array(np.concatenate(scores))], ["key", "item", "score"])

        hits = docs.mapInArrow(align, f"key {kind[0]}, item {kind[1]}, score double")
        hits.groupBy("key", "item").agg(F.max("score").alias("score")).write.mode("append").parquet(path)
    return spark.read.parquet(path).select(F.col("key").alias(key), F.col("item").alias(item), "score")
