"""Packing tokenised documents into as few fixed-length sequences as possible.

Groups of pieces are packed best-fit decreasing. Dual feasible functions give
each group a number of sequences that no packing can beat. Groups above it
hand the documents of all sequences that are not full to the next round,
groups that reach it only those of their emptiest one; these mix in new
groups and are packed again.
"""

from __future__ import annotations

import json
import math
import re
import zlib
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tarmac.llm.batches import stored

#: how byte-level BPE splits a text into words before merging
_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: tiktoken fails on about a million whitespace characters in a row
_LONG_BLANK = 100_000
_BLANK = re.compile(rf"(?<!\s)\s{{{_LONG_BLANK}}}")


def byte_level_encoder(definition: str) -> Callable[[str], list[int]]:
    """Gives a text's ids by a byte-level BPE tokenizer, from the JSON text that defines it.

    Added tokens, such as one for the end of a text, keep their own ids where a text holds them.
    tiktoken is several times faster than the tokenizers library, which takes only the texts with
    very long runs of whitespace.
    """
    vocabulary = json.loads(definition)["model"]["vocab"]
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in printable}
    byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    added = {t["content"]: t["id"] for t in json.loads(definition).get("added_tokens", [])}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items() if token not in added}
    fast = tiktoken.Encoding("byte-level", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens=added)

    thorough = cache(lambda: Tokenizer.from_str(definition))

    def encode(text: str) -> list[int]:
        if len(text) >= _LONG_BLANK and _BLANK.search(text):
            return thorough().encode(text, add_special_tokens=False).ids
        return fast.encode(text, allowed_special="all")

    return encode


def tokenized_pieces(docs: DataFrame, key: str, text: str, tokenizer: str, length: int = 2048, end: int = 0) -> DataFrame:
    """The documents' token ids, each followed by id ``end``, as pieces of at most ``length`` ids.

    Per piece: ``key``, ``piece`` (from 0), ``start``, ``length`` and ``ids_crc32``. Only
    longer documents are cut; the first piece then takes what is left over. A null text is
    empty. ``tokenizer`` is the driver's path of the definition (a few MB, sent to all tasks).
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_level_encoder(definition.value)
        for batch in batches:
            rows = []
            for row, value in enumerate(batch.column(1)):
                ids = np.append(np.array(encode(value.as_py() or ""), "<u4"), np.uint32(end))
                start = 0
                for piece in range(-(-len(ids) // length)):
                    stop = start + ((len(ids) - 1) % length + 1 if piece == 0 else length)
                    rows.append((row, piece, start, stop - start, zlib.crc32(ids[start:stop].astype("<u4").tobytes())))
                    start = stop
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(columns[0]), columns[1].cast(pa.int32()), *columns[2:]],
                ["key", "piece", "start", "length", "ids_crc32"])

    plain = docs.select(F.col(key).alias("key"), F.col(text).cast("string"))
    kind = plain.schema["key"].dataType.simpleString()
    return plain.mapInArrow(cut, f"key {kind}, piece int, start long, length long, ids_crc32 long").withColumnRenamed("key", key)


def least_sequences(counts: np.ndarray) -> int:
    """A number of sequences that no packing can beat, by dual feasible functions.

    ``counts[n]`` pieces have length ``n``; the last length fills a sequence. For each
    threshold, pieces shorter than it count nothing, pieces that leave less than it count as
    full, and the others as they are. The total in full sequences is a lower bound.
    """
    full = len(counts) - 1
    number = np.append(np.cumsum(counts), 0)  # the last 0 stands for lengths below the first
    volume = np.append(np.cumsum(counts * np.arange(full + 1)), 0)
    threshold = np.arange(full // 2 + 1)
    large = number[full] - number[full - threshold]
    rest = volume[full - threshold] - volume[threshold - 1]
    return int((large + -(-rest // full)).max())


def best_fit_decreasing(lengths: np.ndarray, full: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each piece's sequence and place in it, and each sequence's fill."""
    sequence, offset, fill = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), []
    with_room: list[list[int]] = [[] for _ in range(full + 1)]
    rooms = 0  # bit r is set if a sequence has room r
    for i in np.argsort(-lengths, kind="stable"):
        n = int(lengths[i])
        fitting = rooms >> n
        if fitting:
            room = n + (fitting & -fitting).bit_length() - 1
            at = with_room[room].pop()
            if not with_room[room]:
                rooms &= ~(1 << room)
        else:
            room, at = full, len(fill)
            fill.append(0)
        sequence[i], offset[i] = at, fill[at]
        fill[at] += n
        with_room[room - n].append(at)
        rooms |= 1 << room - n
    return sequence, offset, np.array(fill, np.int64)


def pack(pieces: DataFrame, key: str, length: int = 2048, group: int = 10_000, rounds: int = 6) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces as ``tokenized_pieces`` makes them.

    A group holds about ``group`` pieces. Rounds end once the whole packing meets the lower
    bound of all pieces, or with a round of a single group, or after ``rounds`` rounds.
    """
    counts = np.zeros(length + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    least, closed, waiting, done = least_sequences(counts), None, pieces, 0

    def filler(number: int, last: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
        def fill(frame: pd.DataFrame) -> pd.DataFrame:
            frame = frame.sort_values([key, "piece", "ids_crc32"], ignore_index=True)
            lengths = frame["length"].to_numpy()
            sequence, offset, filled = best_fit_decreasing(lengths, length)
            gap = len(filled) - least_sequences(np.bincount(lengths, minlength=length + 1))
            reopened = (filled < length) & ((gap > 0) | (np.arange(len(filled)) == filled.argmin()))
            frame["sequence_id"] = (number << 56) + (int(frame["_group"].iloc[0]) << 24) + sequence
            frame["offset"] = offset
            frame["_open"] = reopened[sequence] & (not last)
            return frame.drop(columns="_group")

        return fill

    for number in range(rounds):
        size = waiting.count() if number else int(counts.sum())
        groups = max(1, math.ceil(size / group))
        last = groups == 1 or number == rounds - 1
        grouped = waiting.withColumn("_group", F.pmod(F.xxhash64(F.lit(number), key, "piece"), F.lit(groups)))
        schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in pieces.schema)}, sequence_id long, offset long, _open boolean"
        packed = stored(grouped.groupBy("_group").applyInPandas(filler(number, last), schema), "packed")
        begun, still_open = packed.where("offset = 0").agg(F.count("*"), F.count_if("_open")).first()
        last = last or done + begun == least or not still_open
        ready = packed if last else packed.where("not _open")
        closed = ready if closed is None else closed.union(ready)
        if last:
            break
        done += begun - still_open
        waiting = packed.where("_open").select(*pieces.columns)
    return closed.drop("_open")
