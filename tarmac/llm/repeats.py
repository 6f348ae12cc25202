"""Removal of long strings that an earlier document holds too.

Every string of the given length has an anchor: the place in it where a short
hash is smallest. Equal strings have equal anchors at the same distance from their
start, so only suffixes that agree in both are sorted, and only where several do.
The sort is a mergesort. It compares two suffixes by their longest common extension, which a
binary search over polynomial prefix hashes finds. Neighbours that agree over the whole length are
then compared byte by byte.

Before that, texts are cut into chunks at places that their content decides. Of
equal chunks only the earliest document's takes part in the comparison, as the
others go whole. A passage with many copies is therefore compared at its edges
only, where the chunks differ. Strings of an anchor that very many chunks hold are grouped
by their text, which Spark aggregates before it shuffles, so no task meets all of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.batches import Steps, key_bitmap, stored, text_bytes

ANCHOR = 20
#: a chunk has this many anchors on average; a power of two
CHUNK = 16
#: runs of strings up to which one task sorts all of an anchor
MOST_RUNS = 1000
#: anchors are sorted in so many parts one after another, and only one of these is on disk at a time
PARTS = 4
_BITMAP_BITS = 28
_CROWDED_BITS = 22
_BLOCK = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


class Hashes:
    """Hashes of any substring of a text, from the hashes of its prefixes."""

    def __init__(self, text: np.ndarray):
        powers = _powers(_BASE, len(text) + 1)
        self.prefixes = np.concatenate([np.zeros(1, np.uint64), np.cumsum((text + np.uint64(1)) * powers[:-1])])
        self.shift = _powers(_UNBASE, len(text) + 1)

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        value = (self.prefixes[ends] - self.prefixes[starts]) * self.shift[starts]
        return (value ^ (value >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)

    def common(self, one: np.ndarray, other: np.ndarray, most: int) -> np.ndarray:
        """How many bytes, up to ``most``, the suffixes that start at two places have in common."""
        low, high = np.zeros(len(one), np.int64), np.full(len(one), most)
        one_start, other_start = self.prefixes[one], self.prefixes[other]
        one_shift, other_shift = self.shift[one], self.shift[other]
        for _ in range(most.bit_length()):
            middle = (low + high + 1) >> 1
            same = (self.prefixes[one + middle] - one_start) * one_shift == (self.prefixes[other + middle] - other_start) * other_shift
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


class Runs(NamedTuple):
    """Runs of neighbouring strings with the same anchor, one array entry each."""

    anchors: np.ndarray
    #: where the first and the last string of the run start
    first: np.ndarray
    last: np.ndarray
    #: where the anchor is
    places: np.ndarray
    #: the text that holds the run
    rows: np.ndarray

    def where(self, chosen: np.ndarray) -> Runs:
        return Runs(*(values[chosen] for values in self))


def find_runs(text: np.ndarray, bounds: np.ndarray, length: int) -> Runs:
    """All strings of ``length`` bytes in the texts between the bounds, as runs."""
    if len(text) < length:
        return Runs(np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 4)
    hashes = Hashes(text).of(slice(0, len(text) - ANCHOR + 1), slice(ANCHOR, len(text) + 1))
    places = np.uint64((1 << 20) - 1)
    smallest = (hashes & ~places) | np.arange(len(hashes), dtype=np.uint64)
    width, wanted = 1, length - ANCHOR + 1
    while width < wanted:
        step = min(width, wanted - width)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        width += step
    anchor = (smallest & places).astype(np.int64)
    row_end = np.repeat(bounds[1:], np.diff(bounds))[: len(anchor)]
    anchor[np.arange(len(anchor)) + length > row_end] = -1
    first = np.flatnonzero(np.diff(anchor, prepend=-2))
    last = np.append(first[1:], len(anchor)) - 1
    kept = anchor[first] >= 0
    first, last = first[kept], last[kept]
    return Runs(hashes[anchor[first]], first, last, anchor[first], np.searchsorted(bounds, first, "right") - 1)


class Chunks(NamedTuple):
    """Neighbouring runs of one text, taken together, one array entry each."""

    begins: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    #: two columns: the 128 bits of a hash of the chunk's bytes
    contents: np.ndarray
    #: the chunk of every run
    of_run: np.ndarray


def find_chunks(text: np.ndarray, runs: Runs, length: int) -> Chunks:
    """Chunks begin with a text and at every anchor whose hash is a multiple of ``CHUNK``."""
    new = (runs.anchors % np.uint64(CHUNK) == 0) | (np.diff(runs.rows, prepend=-1) != 0)
    start = np.flatnonzero(new)
    begins, ends = runs.first[start], runs.last[np.append(start[1:], len(new))[: len(start)] - 1] + length
    raw = text.tobytes()
    digests = b"".join(xxhash.xxh3_128_digest(raw[a:b]) for a, b in zip(begins.tolist(), ends.tolist()))
    return Chunks(begins, ends, runs.rows[start], np.frombuffer(digests, np.uint64).reshape(-1, 2), np.cumsum(new) - 1)


def _marked(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be among those that the bitmap was made from."""
    low = (keys & np.uint64(8 * len(bits) - 1)).astype(np.int64)
    return (bits[low >> 3] >> (low & 7) & 1).astype(bool)


def _blocks(column: pa.Array, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, int, int]]:
    """Bytes, bounds of the rows in them, first row, and where in that row they begin; long rows overlap."""
    data, offsets = text_bytes(column)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + _BLOCK, "right")) - 1
        if end > row:
            yield data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row], row, 0
            row = end
            continue
        whole = data[offsets[row] : offsets[row + 1]]
        for start in range(0, len(whole) - length + 1, _BLOCK - length + 1):
            part = whole[start : start + _BLOCK]
            yield part, np.array([0, len(part)]), row, start
        row += 1


def _whole_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by anchor in parts of about ``_BLOCK`` bytes, none of which ends within an anchor."""
    held, size = [], 0
    for batch in batches:
        held.append(pa.Table.from_batches([batch]))
        size += batch.nbytes
        if size < _BLOCK:
            continue
        table = pa.concat_tables(held)
        anchors = np.asarray(table["anchor"])
        cut = int(np.searchsorted(anchors, anchors[-1])) if len(anchors) else 0
        if cut:
            yield table.slice(0, cut)
        held = [table.slice(cut)]
        size = held[0].nbytes
    if held:
        yield pa.concat_tables(held)


def sort_suffixes(text: np.ndarray, hashes: Hashes, starts: np.ndarray, groups: np.ndarray, length: int) -> np.ndarray:
    """The order of suffixes by their first ``length`` bytes within each group; equal ones keep theirs.

    Members of a group lie next to each other. All groups are sorted at once by a mergesort: every suffix
    finds its place in the neighbouring sorted part by binary search. Only those that begin alike and
    are not equal need their common extension.
    """
    order = np.arange(len(starts))
    heads = np.ndarray(len(text) - 7, ">u8", text.data, strides=(1,))[starts].astype(np.uint64)
    whole = hashes.of(starts, starts + length)
    first = np.flatnonzero(np.diff(groups, prepend=groups[:1] - 1))
    sizes = np.diff(np.append(first, len(groups)))
    begin, end = np.repeat(first, sizes), np.repeat(first + sizes, sizes)
    width = 1
    while width < sizes.max(initial=0):
        at = np.flatnonzero(end - begin > width)
        part = (at - begin[at]) // width
        later = part % 2 == 1
        others = np.minimum(begin[at] + (part ^ 1) * width, end[at])
        low, high = others.copy(), np.minimum(others + width, end[at])
        own = order[at]
        open_ = np.flatnonzero(low < high)
        while len(open_):
            middle = (low[open_] + high[open_]) >> 1
            theirs, mine = order[middle], own[open_]
            before = heads[theirs] < heads[mine]
            alike = np.flatnonzero(heads[theirs] == heads[mine])
            equal = whole[theirs[alike]] == whole[mine[alike]]
            before[alike[equal]] = later[open_[alike[equal]]]
            alike = alike[~equal]
            one, other = starts[theirs[alike]], starts[mine[alike]]
            differ = np.minimum(hashes.common(one, other, length), length - 1)
            before[alike] = text[one + differ] < text[other + differ]
            low[open_[before]] = middle[before] + 1
            high[open_[~before]] = middle[~before]
            open_ = open_[low[open_] < high[open_]]
        merged = order.copy()
        merged[begin[at] + (part & ~1) * width + (at - begin[at]) % width + low - others] = order[at]
        order, width = merged, 2 * width
    return order


def _repeated(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """From runs of strings (anchor, key, at, place, text), by anchor and key, the byte ranges that a smaller key has too."""
    for table in _whole_anchors(batches):
        if not len(table):
            continue
        texts = table["text"].combine_chunks().cast(pa.large_binary())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        text, offsets = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]
        keys, at = table["key"].combine_chunks(), np.asarray(table["at"])
        rank = np.asarray(pc.rank(keys, tiebreaker="dense")).astype(np.int64)
        anchors = np.cumsum(np.diff(np.asarray(table["anchor"]), prepend=0) != 0)

        counts = np.diff(offsets) - length + 1
        row = np.repeat(np.arange(len(counts)), counts)
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        group = anchors[row] * length + np.asarray(table["place"])[row] - within
        several = np.argsort(group, kind="stable")
        equal = np.diff(group[several]) == 0
        several = several[np.append(equal, False) | np.append(False, equal)]
        if not len(several):
            continue
        row, within, group = row[several], within[several], group[several]
        start = offsets[row] + within
        hashes = Hashes(text)
        order = sort_suffixes(text, hashes, start, group, length)
        start, row, within, group = start[order], row[order], within[order], group[order]

        same = np.append(False, (group[1:] == group[:-1]) & (hashes.of(start[1:], start[1:] + length) == hashes.of(start[:-1], start[:-1] + length)))
        again = np.flatnonzero(same)
        eights = np.ndarray(len(text) - 7, "<u8", text.data, strides=(1,))
        alike = np.ones(len(again), bool)
        for i in [*range(0, length - 8, 8), length - 8]:
            alike &= eights[start[again] + i] == eights[start[again - 1] + i]
        first = np.maximum.accumulate(np.where(same, 0, np.arange(len(same))))
        earliest = rank[row[first]]
        for one in np.unique(group[again[~alike]]):  # different strings of equal hash
            members = np.flatnonzero(group == one)
            strings = [text[start[i] : start[i] + length].tobytes() for i in members]
            for i, string in zip(members, strings):
                earliest[i] = min(rank[row[k]] for k, other in zip(members, strings) if other == string)
        gone = np.flatnonzero(earliest < rank[row])
        if not len(gone):
            continue
        gone = gone[np.lexsort((within[gone], row[gone]))]
        row, within = row[gone], within[gone]
        begins = np.flatnonzero((np.diff(within, prepend=-2) != 1) | (np.diff(row, prepend=-1) != 0))
        ends = np.append(begins[1:], len(gone)) - 1
        places = at[row] + within
        yield pa.RecordBatch.from_arrays(
            [keys.take(pa.array(row[begins])), pa.array(places[begins]), pa.array(places[ends] + length)], ["key", "begin", "end"])


def _repeated_by_text(runs: DataFrame, length: int) -> DataFrame:
    """The same ranges for anchors of very many runs.

    Of equal runs all but those of the smallest key go whole. Only the strings of the rest are looked up one by one.
    """
    known = runs.join(runs.groupBy("text").agg(F.min("key").alias("first")), "text")
    copies = known.where("key > first").select("key", F.col("at").alias("begin"), (F.col("at") + F.length("text")).alias("end"))
    starts = F.sequence(F.lit(0), F.length("text") - length)
    strings = known.where("key = first").select("key", "at", "text", F.explode(starts).alias("within")).select(
        "key", (F.col("at") + F.col("within")).alias("begin"), F.expr(f"substring(text, within + 1, {length})").alias("string"))
    earliest = strings.groupBy("string").agg(F.min("key").alias("low"), F.max("key").alias("high")).where("low < high")
    found = strings.join(earliest, "string").where("key > low").select("key", "begin", (F.col("begin") + length).alias("end"))
    return copies.union(found)


def _union(ranges: np.ndarray) -> np.ndarray:
    """Disjoint ranges with gaps between them that cover the same places."""
    if not len(ranges):
        return ranges.reshape(0, 2)
    ranges = ranges[np.argsort(ranges[:, 0], kind="stable")]
    reach = np.maximum.accumulate(ranges[:, 1])
    new = np.append(True, ranges[1:, 0] > reach[:-1])
    return np.stack([ranges[new, 0], reach[np.append(np.flatnonzero(new)[1:] - 1, len(ranges) - 1)]], axis=1)


def drop_repeats(docs: DataFrame, key: str, text: str, length: int = 50) -> DataFrame:
    """What stays of each text without every byte of a ``length``-byte string that a smaller key's text holds.

    Per document: ``key``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs), ``kept_sha256`` of
    the remaining bytes and ``removed``, the runs as [begin, end). Texts count as UTF-8 bytes, null as
    empty. Strings are judged on the input, not on what is left. Documents of the same key, or without
    one, do not count as earlier than each other.
    """
    plain = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = plain.schema["key"].dataType.simpleString()
    keyed = plain.where("key is not null and text is not null").withColumn("number", F.xxhash64("key"))
    broadcast = docs.sparkSession.sparkContext.broadcast

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, bounds, row, begun in _blocks(batch.column(1), length):
                found = find_chunks(block, find_runs(block, bounds, length), length)
                shift = begun - bounds[found.rows]
                yield pa.RecordBatch.from_arrays([
                    *(pa.array(half.view(np.int64)) for half in found.contents.T.copy()),
                    batch.column(0).take(pa.array(row + found.rows)), pa.array(found.begins + shift), pa.array(found.ends + shift),
                ], ["content", "check", "key", "begin", "end"])

    steps = Steps()
    found = steps.stored(keyed.mapInArrow(chunks, f"content long, check long, key {kind}, begin long, end long"), "chunks")
    earliest = steps.stored(found.groupBy("content", "check").agg(F.min("key").alias("low"), F.count("*").alias("n")), "earliest-chunks")
    repeated = steps.stored(earliest.where("n > 1").drop("n"), "repeated-chunks")
    copies = stored(found.join(repeated, ["content", "check"]).where("key > low").select("key", "begin", "end"), "copied-chunks")
    owners = earliest.select(F.col("content").bitwiseXOR(F.xxhash64("low")).alias("owner"))
    owned = broadcast(key_bitmap(owners, "owner", _BITMAP_BITS))
    steps.delete()

    def first_runs(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, Runs, np.ndarray, int, int]]:
        """Per block the runs in chunks that no earlier document has; a few others may be among them."""
        numbers = np.asarray(batch.column(2)).view(np.uint64)
        for block, bounds, row, begun in _blocks(batch.column(1), length):
            runs = find_runs(block, bounds, length)
            found = find_chunks(block, runs, length)
            first = _marked(owned.value, found.contents[:, 0] ^ numbers[row + found.rows])
            yield block, runs.where(first[found.of_run]), bounds, row, begun

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, runs, *_ in first_runs(batch):
                yield pa.RecordBatch.from_arrays([pa.array(runs.anchors.view(np.int64))], ["anchor"])

    shared = steps.stored(keyed.mapInArrow(anchors, "anchor long").groupBy("anchor").count().where("count > 1"), "shared-anchors")
    repeating = broadcast(key_bitmap(shared, "anchor", _BITMAP_BITS))
    crowded = broadcast(key_bitmap(shared.where(f"count > {MOST_RUNS}"), "anchor", _CROWDED_BITS))

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, runs, bounds, row, begun in first_runs(batch):
                runs = runs.where(_marked(repeating.value, runs.anchors))
                raw = block.tobytes()
                yield pa.RecordBatch.from_arrays([
                    pa.array(runs.anchors.view(np.int64)), pa.array(_marked(crowded.value, runs.anchors)),
                    batch.column(0).take(pa.array(row + runs.rows)), pa.array(runs.first - bounds[runs.rows] + begun),
                    pa.array((runs.places - runs.first).astype(np.int32)),
                    pa.array([raw[a : b + length] for a, b in zip(runs.first.tolist(), runs.last.tolist())], pa.binary()),
                ], ["anchor", "crowded", "key", "at", "place", "text"])

    runs = steps.stored(keyed.mapInArrow(strings, f"anchor long, crowded boolean, key {kind}, at long, place int, text binary"), "runs")
    ranges = copies.union(steps.stored(_repeated_by_text(runs.where("crowded"), length), "repeats-of-crowded"))
    for part in range(PARTS):
        some = runs.where(f"not crowded and pmod(anchor, {PARTS}) = {part}").drop("crowded")
        found = some.repartition("anchor").sortWithinPartitions("anchor", "key").mapInArrow(
            lambda batches: _repeated(batches, length), f"key {kind}, begin long, end long")
        ranges = ranges.union(steps.stored(found, f"repeats-{part}"))
    ranges = stored(ranges.groupBy(F.col("key").alias("_key")).agg(F.collect_list(F.array("begin", "end")).alias("ranges")), "repeats")
    steps.delete()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for value, found in zip(batch.column(1), batch.column(2)):
                raw = (value.as_py() or "").encode()
                gone = _union(np.array(found.as_py() or [], np.int64).reshape(-1, 2))
                kept, at = hashlib.sha256(), 0
                for begin, end in gone.tolist():
                    kept.update(raw[at:begin])
                    at = end
                kept.update(raw[at:])
                out.append((len(raw), int((gone[:, 1] - gone[:, 0]).sum()), len(gone), kept.hexdigest(), gone.tolist()))
            columns = list(zip(*out)) or [[]] * 5
            types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types))],
                ["key", "n_bytes", "n_removed", "n_spans", "kept_sha256", "removed"])

    joined = plain.join(ranges, F.col("key") == F.col("_key"), "left").select("key", "text", "ranges")
    out = joined.mapInArrow(digest, f"key {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, removed array<array<long>>")
    return out.withColumnRenamed("key", key)
