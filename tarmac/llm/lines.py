"""Removal of repeated and nearly repeated lines across a corpus.

Two lines are the same if they are equal or within an edit bound that grows with their
length. Edited lines are found with deletion neighbourhoods. A line is cut in two halves, and
each half is indexed under all its variants with one token left out, about one key for each
token. Tokens are words, or characters in lines of few words. Up to three changed,
added or missing tokens leave at most one of them in one of the halves, so such lines share a
variant, wherever the edits are. Lines that share one are joined and their edit distance is checked.

One copy is enough, so every line is first compared with one that has a half or phrases in common with it, and
then with the earliest that shares a variant. Those that are still without a copy are compared with all that share a variant,
however many these are, if few lines under that variant are without one. Where very many are, because they only begin or end alike,
all are indexed again by the halves of what the common half leaves, and so on until few are without a copy or nothing is left to index.

Most lines have no near copy, and few of those need variants: near copies have a piece of a half or some of
the phrases that a hash picks in common, so only lines that share such fragments with others are indexed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.batches import Steps, find_words, key_bitmap, stored, text_bytes

#: shorter lines are compared for equality only
SHORTEST_EDITED = 20
#: lines with at least this many words are cut into words, others into characters
FEWEST_WORDS = 16
#: edited tokens that leave a half with at most one of them
MOST_EDITS = 3
#: lines of fewer characters may differ by one only
_ONE_EDIT = 48
#: lines without a copy under one variant up to which each is compared with all; if more, all are indexed again by what it leaves
PAIRWISE = 16
#: places of a bitmap for each key in it, at least, as far as ``_MOST_BITS`` allows
_PLACES = 64
_MOST_BITS = 29
_BASE = 0x9E3779B97F4A7C15
_BLOCK = 1 << 21
#: words in a phrase
_PHRASE = 5
#: share of a line's phrases that a near copy has as well, at least
_COMMON = 0.25
#: lengths of halves: each is at most a quarter more than the one before
_LENGTHS = np.unique((1.25 ** np.arange(90)).astype(np.int64))


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _line_key(line: str) -> int:
    return _signed(xxhash.xxh64_intdigest(line.encode(), 42))


class Sequences:
    """The tokens of many lines one after another, with hashes of any of their subsequences without one token."""

    def __init__(self, lines: list[str]):
        data, bounds = text_bytes(pa.array(lines, pa.string()))
        self.words = find_words(data, bounds)
        counts = np.bincount(self.words.rows, minlength=len(lines))
        few = np.flatnonzero((counts < FEWEST_WORDS) & (np.diff(bounds) >= SHORTEST_EDITED))
        characters = [np.frombuffer(lines[i].encode("utf-32-le"), np.uint32) for i in few]
        sizes = np.zeros(len(lines), np.int64)
        sizes[few] = [len(c) for c in characters]
        tokens = np.concatenate([self.words.keys, *characters]).astype(np.uint64) + np.uint64(1)
        # the characters of a line follow its words
        tokens = tokens[np.argsort(np.concatenate([self.words.rows, np.repeat(few, sizes[few])]), kind="stable")]
        self.tokens = (tokens ^ (tokens >> np.uint64(29))) * np.uint64(_BASE)
        #: where the tokens of each line begin
        self.starts = np.cumsum(counts + sizes) - counts - sizes
        # a copy of a line of many words can have a few words less, so such lines are cut both ways
        many = np.flatnonzero((counts >= FEWEST_WORDS - MOST_EDITS) & (np.diff(bounds) >= SHORTEST_EDITED))
        #: lines that are long enough to be edited, once for each way they are cut, and the range of tokens of each
        self.lines = np.concatenate([many, few])
        self.many = len(many)
        self.begins = np.concatenate([self.starts[many], self.starts[few] + counts[few]])
        self.ends = self.begins + np.concatenate([counts[many], sizes[few]])
        n = len(self.tokens) + 1
        weights, self.back = (np.cumprod(np.append(np.uint64(1), np.full(n - 1, base, np.uint64))) for base in (_BASE, pow(_BASE, -1, 1 << 64)))
        self.sums = np.append(np.uint64(0), np.cumsum(self.tokens * weights[:-1]))

    def halves(self, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        """First and last halves of token ranges, in one or two lengths each: range, begin, end and kind.

        These are the longest that fit in the range and in one a tenth, or three tokens, shorter, so
        ranges whose lengths differ by no more than that have one in common.
        """
        sizes = ends - begins
        least = np.minimum(sizes * 9 // 10, sizes - MOST_EDITS)
        longer, shorter = (_LENGTHS[np.maximum(np.searchsorted(_LENGTHS, n // 2, "right") - 1, 0)] for n in (sizes, least))
        each = np.arange(len(begins))
        two = np.flatnonzero(shorter < longer)
        owner = np.concatenate([each, each, two, two])
        length = np.concatenate([longer, longer, shorter[two], shorter[two]])
        last = np.repeat([0, 1, 0, 1], [len(each), len(each), len(two), len(two)])
        begin = np.where(last == 1, ends[owner] - length, begins[owner])
        return owner, begin, begin + length, 2 * length + last

    def pieces(self) -> tuple[np.ndarray, ...]:
        """Pieces of the halves of all lines: line, begin, end and kind. Near copies of up to three edited tokens have one in common.

        One of their halves has at most one edit. What is before it is left as it was, or what is after it,
        perhaps moved by one place. Lines that may differ by one character only have a whole half in common.
        """
        owner, begin, end, kind = self.halves(self.begins, self.ends)
        short = (owner >= self.many) & ((self.ends - self.begins)[owner] < _ONE_EDIT)
        a, b, k = begin[~short], end[~short], 4 * kind[~short]
        middle = a + (b - a) // 2
        size = np.maximum(b - middle - 1, 1)
        return (
            self.lines[np.concatenate([owner[short], np.tile(owner[~short], 3)])],
            np.concatenate([begin[short], a, middle, b - size]),
            np.concatenate([end[short], middle, middle + size, b]),
            np.concatenate([4 * kind[short], k + 1, k + 2, k + 2]))

    def whole(self, begin: np.ndarray, end: np.ndarray, kind: np.ndarray) -> np.ndarray:
        """A hash of each range."""
        return _mixed((self.sums[end] - self.sums[begin]) * self.back[begin] + kind.astype(np.uint64))

    def without_one(self, begin: np.ndarray, end: np.ndarray, salt: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct hashes of each range without one of its tokens, and the range of each."""
        sizes = end - begin
        owner = np.repeat(np.arange(len(begin)), sizes)
        at = np.arange(len(owner)) - (np.cumsum(sizes) - sizes - begin)[owner]
        # leaving out either of two equal neighbours gives the same
        new = (at == begin[owner]) | (self.tokens[at] != self.tokens[at - 1])
        owner, at = owner[new], at[new]
        before, after = self.sums[at] - self.sums[begin[owner]], self.sums[end[owner]] - self.sums[at + 1]
        return _mixed((before + after * self.back[1]) * self.back[begin[owner]] + salt[owner]), owner


def _mixed(keys: np.ndarray) -> np.ndarray:
    keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    return keys ^ (keys >> np.uint64(29))


def _fragments(lines: list[str]) -> tuple[np.ndarray, np.ndarray, int]:
    """Keys of fragments of the lines, the line of each, and how many are pieces of halves.

    After the pieces come those phrases whose hash is less than their neighbours'.
    """
    held = Sequences(lines)
    line, begin, end, kind = held.pieces()
    keys = held.whole(begin, end, kind)

    words = held.words
    n = max(len(words.keys) - _PHRASE + 1, 0)
    phrases = np.zeros(n, np.uint64)
    for i in range(_PHRASE):
        phrases = (phrases ^ (phrases >> np.uint64(29))) * np.uint64(_BASE) + words.keys[i : i + n]
    # phrases across lines are put last, so neighbours in another line never count
    phrases = np.where(words.rows[:n] == words.rows[_PHRASE - 1 :][:n], _mixed(phrases), np.uint64(0xFFFFFFFFFFFFFFFF))
    least = phrases < np.uint64(0xFFFFFFFFFFFFFFFF)
    for i in range(1, _PHRASE):
        least[i:] &= phrases[i:] < phrases[:-i]
        least[:-i] &= phrases[:-i] <= phrases[i:]
    return np.concatenate([keys, phrases[least]]).view(np.int64), np.concatenate([line, words.rows[:n][least]]), len(keys)


def _blocks(lines: list[str]) -> Iterator[tuple[int, int]]:
    """Ranges of lines of about ``_BLOCK`` characters each."""
    ends = np.cumsum([len(line) for line in lines])
    begin = 0
    while begin < len(lines):
        before = ends[begin - 1] if begin else 0
        end = max(int(np.searchsorted(ends, before + _BLOCK, "right")), begin + 1)
        yield begin, end
        begin = end


def _each_line(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document its distinct lines: key, line, check, fragments; and a row without a line if any line repeats."""
    for batch in batches:
        rows, lines, repeated = [], [], []
        for row, text in enumerate(batch.column(1).to_pylist()):
            whole = [x for x in text.split("\n") if x.strip()]
            distinct = dict.fromkeys(whole)
            lines += distinct
            rows += [row] * len(distinct)
            if len(distinct) < len(whole):
                repeated.append(row)
        for begin, end in _blocks(lines):
            keys, row, _ = _fragments(lines[begin:end])
            order = np.argsort(row, kind="stable")
            offsets = np.searchsorted(row[order], np.arange(end - begin + 1)).astype(np.int32)
            encoded = [x.encode() for x in lines[begin:end]]
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(rows[begin:end], pa.int64())),
                pa.array(np.array([xxhash.xxh64_intdigest(x, 42) for x in encoded], np.uint64).view(np.int64)),
                pa.array(np.array([xxhash.xxh64_intdigest(x, 7) for x in encoded], np.uint64).view(np.int64)),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys[order])),
            ], ["key", "line", "check", "fragments"])
        none = pa.nulls(len(repeated), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(repeated, pa.int64())), none, none, pa.nulls(len(repeated), pa.list_(pa.int64()))],
            ["key", "line", "check", "fragments"])


def _marks(keys: DataFrame, column: str, name: str) -> np.ndarray:
    """A bitmap with two places for each of the keys, which are long.

    It grows with their number, so that few others pass in a large corpus as well.
    """
    steps = Steps()
    keys = steps.stored(keys.select(column), name)
    bits = min(max((keys.count() * _PLACES - 1).bit_length(), 15), _MOST_BITS)
    places = keys.select(F.explode(F.array(column, F.shiftright(column, 32))).alias("place"))
    marks = key_bitmap(places, "place", bits)
    steps.delete()
    return marks


def _marked(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    first, second = (part & (8 * len(bits) - 1) for part in (keys, keys >> 32))
    return (bits[first >> 3] >> (first & 7).astype(np.uint8) & bits[second >> 3] >> (second & 7).astype(np.uint8) & 1).astype(bool)


def _variants(batches: Iterator[pa.RecordBatch], bits: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """From rank, text, parts of it and open: variant, rank, half (its number and a hash), whole and what the half leaves.

    A part is a range of tokens and the variant that led to it; null stands for the whole line. The half itself
    comes as one more variant, which is ``whole``. With a bitmap, only variants that it marks are passed on;
    without one, all are, with nothing but the rank and, if the line is open, the same as ``last``.
    """
    for batch in batches:
        texts, ranks, parts = batch.column(1).to_pylist(), np.asarray(batch.column(0)), batch.column(2)
        opened = batch.column(3).to_numpy(zero_copy_only=False)
        for first, last in _blocks(texts):
            held = Sequences(texts[first:last])
            line, begin, end = held.lines, held.begins, held.ends
            salt = np.zeros(len(line), np.uint64)
            starts = held.starts
            if not parts.null_count:
                chosen = parts.slice(first, last - first)
                line, chosen = np.asarray(pc.list_parent_indices(chosen)), pc.list_flatten(chosen)
                salt, begin, end = (np.asarray(pc.struct_field(chosen, name)) for name in ("variant", "begin", "end"))
                salt, begin, end = salt.view(np.uint64), starts[line] + begin, starts[line] + end
            owner, a, b, kind = held.halves(begin, end)
            salt = salt[owner] + kind.astype(np.uint64)
            keys, half = held.without_one(a, b, salt)
            whole = np.arange(len(keys) + len(a)) >= len(keys)
            same = held.whole(a, b, salt)
            keys, half = np.concatenate([keys, same]), np.concatenate([half, np.arange(len(a))])
            if bits is None:
                rank = ranks[first + line[owner[half]]]
                latest = np.where(opened[first + line[owner[half]]], rank, -1)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(rank), pa.array(latest)], ["variant", "rank", "last"])
                continue
            ahead = a == begin[owner]
            rest = [np.where(ahead, b, begin[owner]) - starts[line[owner]], np.where(ahead, end[owner], a) - starts[line[owner]]]
            kept = _marked(bits, keys.view(np.int64))
            keys, half, whole = keys[kept], half[kept], whole[kept]
            yield pa.RecordBatch.from_arrays([
                pa.array(keys.view(np.int64)), pa.array(ranks[first + line[owner[half]]]),
                pa.array(half.astype(np.int32)), pa.array(same.view(np.int64)[half]), pa.array(whole),
                *(pa.array(values[half].astype(np.int32)) for values in rest)],
                ["variant", "rank", "half", "same", "whole", "begin", "end"])


def _shared_variants(lines: DataFrame, steps: Steps, name: str) -> tuple[DataFrame, DataFrame]:
    """Variants that an open line shares with an earlier one, and of each how many have it and the earliest (a).

    Lines have a rank, text, parts and whether they are open: without an earlier copy so far.
    """
    every = lines.mapInArrow(lambda batches: _variants(batches), "variant long, rank long, last long")
    counts = every.groupBy("variant").agg(F.min("rank").alias("a"), F.max("last").alias("last")).where("a < last")
    bits = lines.sparkSession.sparkContext.broadcast(_marks(counts, "variant", f"{name}-marked"))
    schema = "variant long, rank long, half int, same long, whole boolean, begin int, end int"
    found = steps.stored(lines.mapInArrow(lambda batches: _variants(batches, bits.value), schema), name)
    groups = found.groupBy("variant").agg(F.count_distinct("rank").alias("n"), F.min("rank").alias("a")).where("n > 1")
    return found, steps.stored(groups, f"{name}-shared")


def _crowded(variants: DataFrame, groups: DataFrame) -> DataFrame:
    """``rank`` and those parts of the line that are to be looked at again, for the variants of ``groups`` (variant, n).

    Lines that agree in a half share all its variants, so the half itself stands for them. The others
    count only where they hold more lines than that, which have another word in this place.
    """
    halves = variants.where("end - begin > 1").join(groups, "variant").groupBy("rank", "half").agg(
        F.collect_set(F.struct("n", "variant", "whole")).alias("held"), F.max(F.when(F.col("whole"), F.col("n"))).alias("alike"),
        *(F.first(c).alias(c) for c in ("begin", "end")))
    chosen = F.filter("held", lambda v: v["whole"] | (v["n"] > F.coalesce("alike", F.lit(0))))
    parts = halves.select("rank", "begin", "end", F.explode(chosen["variant"]).alias("variant"))
    return parts.groupBy("rank").agg(F.collect_set(F.struct("variant", "begin", "end")).alias("parts"))


def _most_edits(size: int) -> int:
    """How many characters may differ; ``size`` is the length of the longer line."""
    return max(1, min(size // 5, (size - 40) // 4))


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From b and two texts: every b whose texts are within the edit bound."""
    for batch in batches:
        near = []
        for one, other in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            most = _most_edits(max(len(one), len(other)))
            n = _common(one, other, str.startswith, lambda text, n: text[:n])
            one, other = one[n:], other[n:]
            n = _common(one, other, str.endswith, lambda text, n: text[len(text) - n :])
            near.append(_within(one[: len(one) - n], other[: len(other) - n], most))
        yield pa.RecordBatch.from_arrays([batch.column(0).filter(pa.array(near, pa.bool_()))], ["rank"])


def _within(one: str, other: str, most: int) -> bool:
    """Whether two texts are at most so many changed, added or missing characters apart.

    The table of distances between their beginnings is worked out a column at a time (Myers, 1999): bit i of ``more``
    and ``less`` tells whether the distance grows or falls by one from row i to the next.
    """
    if max(len(one), len(other)) <= most:
        return True
    if abs(len(one) - len(other)) > most:
        return False
    places, bit = dict.fromkeys(one, 0), 1
    for character in one:
        places[character] |= bit
        bit <<= 1
    every, more, less = bit - 1, bit - 1, 0
    step = max(len(other) // 8, 64)
    for at, character in enumerate(other, 1):
        equal = places.get(character, 0)
        same = (((equal & more) + more) ^ more | equal | less) & every
        up, down = less | every ^ (same | more), same & more
        up, down = up << 1 | 1, down << 1
        more, less = (down | ~(same | up)) & every, up & same
        # the distance can only be within the bound if that of the beginnings and what the rests differ in length are
        if at % step == 0 or at == len(other):
            grows, falls = (
                np.unpackbits(np.frombuffer(bits.to_bytes(len(one) // 8 + 1, "little"), np.uint8), bitorder="little")[: len(one)] for bits in (more, less))
            distances = at + np.append(0, np.cumsum(grows.astype(np.int64) - falls))
            if (distances + abs(len(one) - np.arange(len(one) + 1) - len(other) + at)).min() > most:
                return False
    return True


def _common(one: str, other: str, agrees: Callable[[str, str], bool], end: Callable[[str, int], str]) -> int:
    """How many characters two texts have in common at one end."""
    low, high = 0, min(len(one), len(other))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if agrees(one, end(other, middle)) else (low, middle - 1)
    return low


def _few_edits(pairs: DataFrame, ranked: DataFrame) -> DataFrame:
    """``rank`` of every line b that is a few edits from its a."""
    both = pairs.distinct().join(ranked.select(F.col("rank").alias("a"), F.col("text").alias("one")), "a").join(
        ranked.select(F.col("rank").alias("b"), F.col("text").alias("other")), "b")
    return both.select("b", "one", "other").mapInArrow(_edited, "rank long").distinct()


def _alike(ranked: DataFrame, bits: Broadcast) -> DataFrame:
    """For each line b the line a with which it shares the most fragments, of the earliest lines that have each."""
    def fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, ranks = batch.column(1).to_pylist(), np.asarray(batch.column(0))
            for begin, end in _blocks(texts):
                keys, row, _ = _fragments(texts[begin:end])
                known = _marked(bits.value, keys)
                yield pa.RecordBatch.from_arrays([pa.array(keys[known]), pa.array(ranks[begin + row[known]])], ["part", "b"])

    parts = ranked.select("rank", "text").mapInArrow(fragments, "part long, b long")
    first = parts.groupBy("part").agg(F.min("b").alias("a"), F.max("b").alias("last")).where("a < last").select("part", "a")
    shared = parts.join(first, "part").where("a < b").groupBy("b", "a").count()
    return shared.groupBy("b").agg(F.max(F.struct("count", (-F.col("a")).alias("a"))).alias("most")).select((-F.col("most.a")).alias("a"), "b")


def _edited_lines(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """``line`` of each line that is a few edits from an earlier one."""
    parts = lines.select(F.explode("fragments").alias("part"), F.expr("cast(line & 2147483647 as int)").alias("line"))
    shared = parts.groupBy("part").agg(F.min("line").alias("least"), F.max("line").alias("most")).where("least < most")
    bits = docs.sparkSession.sparkContext.broadcast(_marks(shared, "part", "shared-parts"))

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, places, lines = [], [], []
            for row, text in enumerate(batch.column(1).to_pylist()):
                split = text.split("\n")
                lines += split
                rows += [row] * len(split)
                places += range(len(split))
            for begin, end in _blocks(lines):
                keys, row, pieces = _fragments(lines[begin:end])
                known = _marked(bits.value, keys)
                common = np.bincount(row[pieces:][known[pieces:]], minlength=end - begin)
                phrases = np.bincount(row[pieces:], minlength=end - begin)
                some = (common > 0) & (common >= _COMMON * phrases)
                some[row[:pieces][known[:pieces]]] = True
                chosen = (begin + np.flatnonzero(some)).tolist()
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array([rows[i] for i in chosen], pa.int64())), pa.array([places[i] for i in chosen], pa.int64()),
                    pa.array([lines[i] for i in chosen], pa.string())], ["key", "at", "text"])

    kind = docs.schema["key"].dataType.simpleString()
    found = docs.mapInArrow(likely, f"key {kind}, at long, text string").where(F.length("text") >= SHORTEST_EDITED)
    likely_lines, steps = Steps(), Steps()
    found = likely_lines.stored(found.groupBy("text").agg(F.min(F.struct("key", "at")).alias("first")), "likely-lines")
    # sorted partitions are numbered in order, so the ranks follow the order of the lines
    ranked = steps.stored(found.orderBy("first", "text").select("text", F.monotonically_increasing_id().alias("rank")), "ranked-lines")
    likely_lines.delete()

    edited, level = [steps.stored(_few_edits(_alike(ranked, bits), ranked), "edited-alike")], 0
    parts = ranked.select("rank", "text", F.lit(None).cast("array<struct<variant:long,begin:int,end:int>>").alias("parts"))
    while True:
        done = reduce(DataFrame.union, edited).select("rank", F.lit(False).alias("open"))
        parts = parts.join(done, "rank", "left").select("rank", "text", "parts", F.coalesce("open", F.lit(True)).alias("open"))
        variants, groups = _shared_variants(parts, steps, f"variants-{level}")
        if groups.isEmpty():
            break
        # one earlier copy is enough, and most lines are one of the earliest that they share a variant with
        searching = _others(variants.select("variant", "rank", "whole", "same", F.expr("end - begin > 1").alias("more")), edited).join(groups, "variant").where("a < rank")
        edited.append(steps.stored(_few_edits(searching.select("a", F.col("rank").alias("b")), ranked), f"edited-{level}"))
        searching = steps.stored(_others(searching, edited[-1:]), f"searching-{level}")
        # where few lines are without a copy, each is compared with all, however many have one
        crowded = searching.where("more").groupBy("variant").agg(F.count_distinct("rank").alias("open")).where(f"open > {PAIRWISE}")
        few = searching.join(crowded, "variant", "left").where("open is null or not more").select(
            "variant", F.col("a").alias("least"), F.col("rank").alias("b"), F.when(~F.col("whole"), F.col("same")).alias("same"))
        others = variants.select("variant", F.col("rank").alias("a"), F.col("same").alias("other"))
        # lines with the same half meet under the half itself, and need not meet again under each of its variants
        pairs = few.join(others, "variant").where("least < a and a < b and (same is null or same != other)").select("a", "b")
        edited.append(steps.stored(_few_edits(pairs, ranked), f"edited-in-few-{level}"))
        crowded = _others(searching.where("more"), edited[-1:]).join(crowded, "variant", "left_semi").select("variant", "n").distinct()
        again = steps.stored(_crowded(variants, crowded), f"crowded-{level}")
        if again.isEmpty():
            break
        parts, level = ranked.join(again, "rank").select("rank", "text", "parts"), level + 1
    found = reduce(DataFrame.union, edited).join(ranked, "rank").select(F.xxhash64("text").alias("line")).distinct()
    found = stored(found, "edited-lines")
    steps.delete()
    return found


def _others(lines: DataFrame, edited: list[DataFrame]) -> DataFrame:
    """The lines whose earlier copy is not found yet."""
    return lines.join(reduce(DataFrame.union, edited), "rank", "left_anti") if edited else lines


def _strip(texts: pd.Series, gone: pd.Series) -> pd.DataFrame:
    out = []
    for text, drop in zip(texts, gone):
        if text is None:
            out.append((None, 0))
            continue
        drop, kept, lines = set(drop), [], text.split("\n")
        for line in lines:
            key = _line_key(line)
            if key not in drop:
                kept.append(line)
                if line.strip():
                    drop.add(key)
        out.append(("\n".join(kept), len(lines) - len(kept)))
    return pd.DataFrame(out, columns=["text", "removed"])


def drop_repeated_lines(docs: DataFrame, key: str, text: str, removed: str | None = None) -> DataFrame:
    """The documents with every line taken out that equals, or is a few edits from, an earlier line.

    One changed, added or missing character is allowed, and in lines of over 47 characters a quarter of
    what the longer line has beyond 40, but no more than a fifth of it. Within that, copies are found with up to
    three words edited anywhere (characters, in lines of under 16 words). With more edits, copies are found if a
    half has at most one, unless very many lines without a copy have that half, or if they share more phrases with the
    copy than with other lines. Other copies with many scattered edits can be missed.
    Lines are ordered by document key, then by place. A line is judged against all lines of
    the input, whether or not they stay. Blank lines stay. Lines of fewer than 20 characters
    go only if they equal an earlier one. Every document stays, if need be with an empty
    text; null texts and documents without a key are left as they are. Documents with the
    same key do not count as earlier than each other. ``removed`` names a column for the
    number of lines taken out.
    """
    plain = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where("key is not null and text is not null")
    kind = plain.schema["key"].dataType.simpleString()
    steps = Steps()
    lines = steps.stored(plain.mapInArrow(_each_line, f"key {kind}, line long, check long, fragments array<long>"), "lines")
    repeated = lines.where("line is not null").groupBy("line", "check").agg(
        F.count("*").alias("n"), F.min("key").alias("first")).where("n > 1").select("line", "first")
    edited = _edited_lines(plain, lines.where("line is not null")).withColumn("first", F.lit(None).cast(kind))
    repeated = repeated.join(edited.select("line"), "line", "left_anti").union(edited)
    gone = lines.select("key", "line").join(repeated, "line").where("first is null or key > first").select("key", "line")
    gone = gone.union(lines.where("line is null").select("key", "line"))
    gone = stored(gone.groupBy("key").agg(F.collect_set("line").alias("gone")), "lines-to-drop")
    steps.delete()
    joined = docs.select(F.struct(*docs.columns).alias("doc")).join(gone, F.col("doc")[key] == F.col("key"), "left")
    strip = F.pandas_udf(_strip, "text string, removed int")
    some = F.coalesce("gone", F.array().cast("array<long>"))
    whole = F.col("doc")[text]
    joined = joined.withColumn("new", strip(F.when(F.col("gone").isNotNull(), whole), some))
    changed = F.col("gone").isNotNull() & whole.isNotNull()
    out = [F.when(changed, F.col("new.text")).otherwise(whole) if c == text else F.col("doc")[c] for c in docs.columns]
    return joined.select(
        *(value.alias(c) for value, c in zip(out, docs.columns)), *([F.coalesce("new.removed", F.lit(0)).alias(removed)] if removed else []))
