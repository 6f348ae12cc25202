"""Text columns as bytes in numpy, and intermediate tables in the shared folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.plans.workspace import scratch_path

BLOCK_BYTES = 1 << 20
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_IN_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


@contextmanager
def _shuffles_deleted(spark: SparkSession) -> Iterator[None]:
    """Delete what each query that is made and run within shuffled, as soon as it ends."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def _write(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    spark, path = df.sparkSession, scratch_path(df.sparkSession, name)
    with _shuffles_deleted(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path), path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the session's shared folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor never forces the earlier steps to run again.
    """
    return _write(df, name)[0]


class Steps:
    """Stored tables that only later steps of the same job read, and that are deleted after those."""

    def __init__(self) -> None:
        self._written: list[tuple[DataFrame, str]] = []

    def stored(self, df: DataFrame, name: str) -> DataFrame:
        self._written.append(_write(df, name))
        return self._written[-1][0]

    def delete(self) -> None:
        """Delete what this object wrote. Whatever was made from it must be stored by then."""
        while self._written:
            table, path = self._written.pop()
            spark = table.sparkSession
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def key_bitmap(keys: DataFrame, column: str, bits: int) -> np.ndarray:
    """Marks the lowest ``bits`` bits of every key: bit k % 8 of byte k // 8 is set if a key ends in k.

    The result has 2 ** bits / 8 bytes however many keys there are. It tells which keys may be
    in the table; the fuller it is, the more others pass as well.
    """
    low = F.pmod(column, F.lit(1 << bits))
    with _shuffles_deleted(keys.sparkSession):
        parts = keys.select(low.alias("low")).groupBy(F.floor(F.col("low") / 32768).alias("place")).agg(
            F.bitmap_construct_agg(F.col("low") % 32768).alias("bits")).collect()
    out = np.zeros((1 << bits - 15, 32768 // 8), np.uint8)
    for row in parts:
        out[row["place"]] = np.frombuffer(row["bits"], np.uint8)
    return out.reshape(-1)


def remainder(key: str, divisor: int) -> Column:
    """crc32 of the key as text, modulo ``divisor``; the split between learning and held-out rows."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % divisor


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a text column and the offsets of its rows; a null row is empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_string())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def byte_blocks(
    data: np.ndarray, offsets: np.ndarray, overlap: int = 0, size: int = BLOCK_BYTES
) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Cut a text column into blocks of about ``size`` bytes: (bytes, row bounds in them, first row).

    Blocks hold whole rows, except that a longer row spans several blocks, each
    starting ``overlap`` bytes (rounded to a character) before the last one's end.
    """
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1
        if end > row:
            yield data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row], row
            row = end
            continue
        start, stop = int(offsets[row]), int(offsets[row + 1])
        while start < stop:
            cut = _character_start(data, min(start + size, stop), stop)
            yield data[start:cut], np.array([0, cut - start]), row
            start = stop if cut == stop else _character_start(data, cut - overlap, stop)
        row += 1


def _character_start(data: np.ndarray, at: int, stop: int) -> int:
    while at < stop and data[at] & 0xC0 == 0x80:
        at -= 1
    return at


def row_sums(values: np.ndarray, bounds: np.ndarray, combine: np.ufunc = np.add) -> np.ndarray:
    """Combine the values between neighbouring bounds; zeros where there are none."""
    out = np.zeros((len(bounds) - 1, *values.shape[1:]), values.dtype)
    filled = bounds[1:] > bounds[:-1]
    if filled.any():
        out[filled] = combine.reduceat(values[: bounds[-1]], bounds[:-1][filled], axis=0)
    return out


class Words(NamedTuple):
    """The words of a block of texts, one array entry each."""

    starts: np.ndarray
    lengths: np.ndarray
    #: the text that holds the word
    rows: np.ndarray
    #: the word's first eight bytes; the bytes of what follows, if it is shorter
    beginnings: np.ndarray
    #: a hash of the word's length and its first and last eight bytes
    keys: np.ndarray


def find_words(block: np.ndarray, bounds: np.ndarray) -> Words:
    """Runs of letters and digits, with A-Z in lower case; every non-ASCII byte counts as a letter."""
    text = np.concatenate([_LOWER[block], np.zeros(8, np.uint8)])
    inside = np.zeros(len(block) + 2, bool)
    inside[1:-1] = _IN_WORD[text[:-8]]
    edge = np.zeros(len(block) + 1, bool)
    edge[bounds] = True
    starts = np.flatnonzero(inside[1:-1] & (edge[:-1] | ~inside[:-2]))
    lengths = np.flatnonzero(inside[1:-1] & (edge[1:] | ~inside[2:])) + 1 - starts
    windows = np.ndarray(len(block) + 1, "<u8", text.data, strides=(1,))
    beginnings = windows[starts]
    first = beginnings & (np.uint64(0xFFFFFFFFFFFFFFFF) >> (64 - 8 * np.minimum(lengths, 8)).astype(np.uint64))
    last = windows[np.maximum(starts + lengths - 8, starts)] * (lengths > 8)
    keys = first + (last + lengths.astype(np.uint64)) * np.uint64(0xC2B2AE3D27D4EB4F)
    rows = np.searchsorted(bounds, starts, "right") - 1
    return Words(starts, lengths, rows, beginnings, keys * np.uint64(0x9E3779B97F4A7C15))


def score_texts(
    docs: DataFrame, text: str, columns: list[str], score: Callable[[pa.Array], dict[str, pa.Array]], schema: str
) -> DataFrame:
    """Add to ``columns`` what ``score`` makes of each Arrow batch of texts; ``schema`` describes the added columns."""
    sent = columns if text in columns else [*columns, text]
    at = sent.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = score(batch.column(at))
            names = [f"c{i}" for i in range(len(columns))]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(columns)], *made.values()], [*names, *made])

    kept = docs.select(*(F.col(c).alias(f"c{i}") for i, c in enumerate(sent)))
    types = ", ".join(f"c{i} {kept.schema[i].dataType.simpleString()}" for i in range(len(columns)))
    out = kept.mapInArrow(run, f"{types}, {schema}")
    return out.select(*(F.col(f"c{i}").alias(c) for i, c in enumerate(columns)), *out.columns[len(columns) :])


def learning_sample(rows: DataFrame, label: str, key: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label (all, if fewer), chosen by a hash of the key."""
    sizes = rows.groupBy(F.col(label).alias("_label")).agg(F.count("*").alias("_rows"))
    draw = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 20)) / float(1 << 20)
    return rows.join(F.broadcast(sizes), F.col(label) == F.col("_label")).where(
        draw * F.col("_rows") < per_label
    ).drop("_label", "_rows")


def labelled_texts(
    docs: DataFrame, text: str, labels: DataFrame, label: str, key: str, per_label: int
) -> tuple[DataFrame, dict[int, int]]:
    """About ``per_label`` documents of each label, 1 and 0 (key, label, text), and how many there are of each in all.

    They are chosen from the labels alone, by a hash of the key. Their bounded list goes to the
    texts, which are read where they lie and never shuffled. A document with several labels has
    the highest, and documents without text are not learned from.
    """
    known = labels.select(F.col(key).alias("key"), F.col(label).cast("long").alias("label"))
    known = known.where("key is not null and label in (0, 1)").groupBy("key").agg(F.max("label").alias("label"))
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    draw = F.pmod(F.xxhash64(F.lit("sample"), "key"), F.lit(1 << 20)) / float(1 << 20)
    size = F.when(F.col("label") == 1, sizes.get(1, 0)).otherwise(sizes.get(0, 0))
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where("text is not null")
    chosen = texts.join(F.broadcast(known.where(draw * size < per_label)), "key").dropDuplicates(["key"])
    return stored(chosen.select("key", "label", "text"), "labelled-texts"), sizes
