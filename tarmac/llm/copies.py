"""Exact copies among texts of any length.

A text's fingerprint is a polynomial in its bytes modulo a prime. Fingerprints combine:
that of two parts in a row follows from theirs and the length of the second. Texts are
hashed chunk by chunk, and the sections of a very long one by different tasks.

Equal fingerprints only suggest equal texts, so the texts behind them are compared chunk
by chunk. Each task passes on one copy of every chunk that it meets, so a text with very
many copies costs one copy a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.batches import key_bitmap, stored, text_bytes

PRIME = (1 << 61) - 1
BASE = 1_152_921_504_606_846_883
#: bytes that are hashed, and later compared, at a time
CHUNK = 1 << 16
#: bytes from which on a text is cut into sections for different tasks
SECTION = 1 << 25


@lru_cache(maxsize=4)
def _powers(prime: int) -> tuple[np.ndarray, np.ndarray]:
    """Falling powers of the base, down to 1: their upper and lower 32 bits."""
    powers = [1]
    for _ in range(CHUNK - 1):
        powers.append(powers[-1] * BASE % prime)
    falling = np.array(powers[::-1], np.uint64)
    return falling >> np.uint64(32), falling & np.uint64(0xFFFFFFFF)


def combine(left: int, right: int, right_length: int, prime: int = PRIME) -> int:
    """The fingerprint of two byte strings in a row from their fingerprints."""
    return (left * pow(BASE, right_length, prime) + right) % prime


def fingerprint(data: np.ndarray, prime: int = PRIME) -> int:
    """The sum of byte i times base ** (bytes after it), modulo the prime."""
    upper, lower = _powers(prime)
    value = 0
    for at in range(0, len(data), CHUNK):
        part = data[at : at + CHUNK].astype(np.uint64)
        here = (int(part @ upper[-len(part) :]) << 32) + int(part @ lower[-len(part) :])
        value = combine(value, here % prime, len(part), prime)
    return value


def _fingerprints(column: pa.Array, prime: int) -> list[int | None]:
    data, offsets = text_bytes(column)
    known = np.asarray(column.is_valid())
    return [fingerprint(data[a:b], prime) if k else None for a, b, k in zip(offsets[:-1], offsets[1:], known)]


def _section_rows(texts: DataFrame, section: int) -> DataFrame:
    """The sections of texts longer than ``section`` bytes, spread over all tasks: row, key, n_bytes, sha256, begin, part."""
    long = texts.where(F.col("n_bytes") > section).withColumn("row", F.monotonically_increasing_id())
    begins = long.withColumn("begin", F.explode(F.expr(f"sequence(0, n_bytes - 1, {section})")))
    part = F.substring(F.col("text").cast("binary"), (F.col("begin") + 1).cast("int"), F.lit(section))
    return begins.select("row", "key", "n_bytes", "text_sha256", "begin", part.alias("part")).repartition("row", "begin")


def _long_fingerprints(texts: DataFrame, section: int, prime: int) -> DataFrame:
    """Fingerprints of texts longer than ``section`` bytes: each section's, shifted by the bytes after it, added up."""

    def shifted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = zip(batch.column("part"), batch.column("begin").to_pylist(), batch.column("n_bytes").to_pylist())
            made = []
            for part, begin, length in parts:
                data = np.frombuffer(part.as_buffer(), np.uint8)
                made.append(combine(fingerprint(data, prime), 0, length - begin - len(data), prime))
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(made, pa.int64())], ["row", "key", "n_bytes", "text_sha256", "value"])

    kind = texts.schema["key"].dataType.simpleString()
    values = _section_rows(texts, section).mapInArrow(shifted, f"row long, key {kind}, n_bytes long, text_sha256 string, value long")
    whole = F.sum(F.col("value").cast("decimal(38,0)")) % prime
    return values.groupBy("row", "key", "n_bytes", "text_sha256").agg(whole.cast("long").alias("fingerprint")).drop("row")


def _differing(texts: DataFrame, prints: DataFrame, section: int, prime: int) -> DataFrame:
    """The (fingerprint, n_bytes) that stand for more than one text, found by comparing the texts chunk by chunk."""
    repeated = prints.groupBy("fingerprint", "n_bytes").count().where("count > 1")
    repeated = stored(repeated.select("fingerprint", "n_bytes"), "repeated-fingerprints")
    # about eight places a fingerprint; where that is over 2 ** 28 places, more texts are compared than need be
    bits = min(max(16, repeated.count().bit_length() + 3), 28)
    marks = texts.sparkSession.sparkContext.broadcast(key_bitmap(repeated, "fingerprint", bits))
    low = (1 << bits) - 1

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(0))
            found = []
            for value, begin, end in zip(_fingerprints(batch.column(0), prime), offsets[:-1].tolist(), offsets[1:].tolist()):
                place = value & low
                if marks.value[place >> 3] >> (place & 7) & 1:
                    found += [(value, end - begin, at - begin, data[at : min(at + CHUNK, end)].tobytes()) for at in range(begin, end, CHUNK)]
            columns = list(zip(*found)) or [[]] * 4
            types = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["fingerprint", "n_bytes", "at", "chunk"])

    short = texts.where(F.col("n_bytes") <= section).select("text")
    found = short.mapInArrow(chunks, "fingerprint long, n_bytes long, at long, chunk binary")
    long = prints.where(F.col("n_bytes") > section)
    if not long.isEmpty():
        long = long.join(repeated, ["fingerprint", "n_bytes"], "left_semi").select("n_bytes", "text_sha256", "fingerprint").distinct()
        parts = _section_rows(texts, section).join(long, ["n_bytes", "text_sha256"])
        at = F.explode(F.expr(f"sequence(0, length(part) - 1, {CHUNK})"))
        parts = parts.withColumn("at", at).select(
            "fingerprint", "n_bytes", (F.col("begin") + F.col("at")).alias("at"), F.substring("part", F.col("at") + 1, F.lit(CHUNK)).alias("chunk"))
        found = found.union(parts)
    different = found.distinct().groupBy("fingerprint", "n_bytes", "at").count().where("count > 1")
    return stored(different.select("fingerprint", "n_bytes").distinct(), "differing-texts")


def exact_copies(docs: DataFrame, key: str, text: str, section: int = SECTION, prime: int = PRIME) -> DataFrame:
    """One row per document: ``key``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Documents of equal text, byte for byte, form a group of ``group_size`` rows. The one with the
    largest key stays (``kept``) and names the group as ``keep_id``; of rows that also share that
    key, one stays. A null text counts as empty, and a null key as the smallest.
    """
    texts = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    texts = texts.withColumns({"n_bytes": F.octet_length("text").cast("long"), "text_sha256": F.sha2("text", 256)})
    kind = texts.schema["key"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array(_fingerprints(batch.column(3), prime), pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], values], ["key", "n_bytes", "text_sha256", "fingerprint"])

    sent = texts.select("key", "n_bytes", "text_sha256", F.when(F.col("n_bytes") <= section, F.col("text")).alias("text"))
    prints = sent.mapInArrow(run, f"key {kind}, n_bytes long, text_sha256 string, fingerprint long")
    prints = stored(prints.withColumn("row", F.monotonically_increasing_id()), "text-fingerprints")
    if not prints.where("fingerprint is null").isEmpty():
        long = _long_fingerprints(texts, section, prime).withColumn("row", -1 - F.monotonically_increasing_id())
        prints = stored(prints.where("fingerprint is not null").unionByName(long), "text-fingerprints")

    differing = _differing(texts, prints, section, prime).withColumn("differs", F.lit(True))
    prints = prints.join(differing, ["fingerprint", "n_bytes"], "left")
    prints = prints.withColumn("part", F.when(F.col("differs"), F.col("text_sha256")).otherwise(""))
    group = ["fingerprint", "n_bytes", "part"]
    sizes = prints.groupBy(*group).agg(F.count("*").alias("size"), F.max(F.struct("key", "row")).alias("last")).where("size > 1")
    sizes = stored(sizes, "text-groups")  # joined as a plain table, so that Spark can split a group of very many rows
    return prints.join(sizes, group, "left").select(
        F.col("key").alias(key),
        F.when(F.col("size").isNull(), F.col("key")).otherwise(F.col("last.key")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("last.row") == F.col("row"), F.lit(True)).alias("kept"),
        "text_sha256",
    )
