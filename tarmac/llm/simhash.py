"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Links are found with deletion-variant signatures. A fingerprint is cut into so
few segments that, of two linked fingerprints, one segment differs by at most
one bit. Each fingerprint is indexed under every segment with every one of its
bits masked out, so linked fingerprints meet under an equal variant and are
then verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.batches import key_bitmap, score_texts, stored
from tarmac.llm.components import connected_components

BITS = 64
#: fingerprints under one variant up to which they are compared pair by pair
PAIRWISE = 128


def _fingerprint(text: bytes, shingle: int, piece: int = 200_000) -> int:
    words = text.lower().split()
    ones, total = np.zeros(BITS, np.int64), 0
    for at in range(0, max(1, len(words) - shingle + 1) if words else 0, piece):
        part = words[at : at + piece + shingle - 1]
        runs = [part[i:] for i in range(min(shingle, len(part)))]
        digests = b"".join([xxhash.xxh64_digest(s, 42) for s in map(b" ".join, zip(*runs))])
        bits = np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(0, dtype=np.int64)
        total += len(bits)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, key: str, text: str, shingle: int = 3) -> DataFrame:
    """``key`` and the 64-bit ``fingerprint`` (long) of each whole text.

    A bit is set if it is set in more than half of the hashes (XXH64, seed 42) of the
    text's word shingles, repeats included. Words are runs of non-space characters with
    A-Z in lower case. A shorter text is one shingle; an empty or null one has fingerprint 0.
    """

    def score(column: pa.Array) -> dict[str, pa.Array]:
        return {"fingerprint": pa.array([_fingerprint((x.as_py() or "").encode(), shingle) for x in column], pa.int64())}

    return score_texts(docs, text, [key], score, "fingerprint long")


def _variants(prints: DataFrame, masks: list[int]) -> DataFrame:
    """Each fingerprint under every mask: slot, value, print."""
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    slots = F.posexplode(F.array(*(F.lit(m).cast("long") for m in signed))).alias("slot", "mask")
    return prints.select("print", slots).select("slot", F.col("mask").bitwiseAND(F.col("print")).alias("value"), "print")


def _shared_variants(prints: DataFrame, masks: list[int]) -> DataFrame:
    """The rows of ``_variants`` whose variant several fingerprints have, and a few others.

    Only a number for each variant is shuffled to find those; a bitmap of the shared ones then
    tells the tasks which variants to pass on.
    """
    spark = prints.sparkSession
    masks = np.array(masks, np.uint64)
    slots = np.arange(len(masks), dtype=np.uint64)
    # expanding multiplies the rows, so it is spread over as many tasks as a shuffle has
    prints = stored(prints, "distinct-fingerprints").repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "print")

    def expanded(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for batch in batches:
            held = np.asarray(batch.column(0)).view(np.uint64)
            values = held[:, None] & masks
            numbers = (values + slots) * np.uint64(0x9E3779B97F4A7C15)
            yield held, values, (numbers ^ (numbers >> np.uint64(32))) * np.uint64(0xC2B2AE3D27D4EB4F)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, numbers in expanded(batches):
            yield pa.RecordBatch.from_arrays([pa.array(numbers.reshape(-1).view(np.int64))], ["number"])

    shared = prints.mapInArrow(number, "number long").groupBy("number").count().where("count > 1").select("number")
    shared = stored(shared, "shared-variants")
    bits = min(max(16, shared.count().bit_length() + 4), 28)
    marks = spark.sparkContext.broadcast(key_bitmap(shared, "number", bits))

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held, values, numbers in expanded(batches):
            low = (numbers & np.uint64((1 << bits) - 1)).astype(np.int64)
            row, slot = np.nonzero(marks.value[low >> 3] >> (low & 7).astype(np.uint8) & 1)
            found = [slot.astype(np.int32), values[row, slot].view(np.int64), held[row].view(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["slot", "value", "print"])

    return stored(prints.mapInArrow(chosen, "slot int, value long, print long"), "variants")


def links(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Pairs (src, dst) that join all distinct fingerprints (column ``print``) ``max_distance`` or fewer bits apart.

    Every such pair is connected through the result, though not always by a row of its
    own: where many fingerprints share a variant, each is also indexed under all masks of
    ``max_distance`` bits. Those under one such variant are all near enough to each other,
    so one link to the smallest connects them and no group is compared pair by pair.
    """
    if not 0 <= max_distance <= 2:
        raise ValueError("max_distance must be 0, 1 or 2")
    segments, full = max_distance // 2 + 1, (1 << BITS) - 1
    width = BITS // segments
    masks = [(((1 << width) - 1) << (i // width * width)) & ~(1 << i) for i in range(BITS)]
    if max_distance == 0:
        return prints.select(F.col("print").alias("src"), F.col("print").alias("dst")).limit(0)

    variants = _shared_variants(prints, masks)
    shared = variants.groupBy("slot", "value").agg(
        F.count("*").alias("n"), F.min("print").alias("src"), F.max("print").alias("dst")
    ).where("n > 1")
    near = F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= max_distance
    twos = shared.where("n = 2").select("src", "dst").where(near)

    several = variants.join(shared.where("n > 2").select("slot", "value", "n"), ["slot", "value"])
    several = stored(several, "several-variants")
    few = several.where(F.col("n") <= PAIRWISE)
    pairs = few.select("slot", "value", F.col("print").alias("src")).join(
        few.select("slot", "value", F.col("print").alias("dst")), ["slot", "value"]
    )
    # two fingerprints with an equal segment share all its variants, but are paired under the first only
    once = F.expr(f"(shiftrightunsigned(src ^ dst, slot) & 1) = 1 or slot % {width} = 0")
    pairs = pairs.where(F.expr("src < dst") & near & once).select("src", "dst")

    crowded = several.where(F.col("n") > PAIRWISE).select("print").distinct()
    wide = [full & ~sum(1 << i for i in bits) for bits in combinations(range(BITS), max_distance)]
    stars = _variants(crowded, wide).groupBy("slot", "value").agg(
        F.min("print").alias("src"), F.collect_set("print").alias("all")  # at most 2 ** max_distance
    ).where(F.size("all") > 1).select("src", F.explode("all").alias("dst")).where("src < dst")
    return twos.union(pairs).union(stars).distinct()


def near_duplicates(docs: DataFrame, key: str, text: str, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """One row per document: ``key``, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest key that can be reached over links between
    fingerprints ``max_distance`` or fewer bits apart. Repeated keys keep a row each.
    Only distinct fingerprints are compared, so exact copies cost nothing more.
    """
    prints = stored(fingerprints(docs, key, text, shingle), "fingerprints")
    classes = prints.groupBy(F.col("fingerprint").alias("print")).agg(F.min(key).alias("first"))
    roots = connected_components(links(classes.select("print"), max_distance))
    rooted = classes.join(roots.withColumnRenamed("node", "print"), "print", "left")
    rooted = rooted.select("print", "first", F.coalesce("root", "print").alias("root"))
    firsts = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(firsts, "root").select("print", "component_id")
    return prints.join(named, prints["fingerprint"] == named["print"], "left").select(
        key, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, key: str, text: str, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """One document of each group of ``near_duplicates``: the one with the smallest key.

    Documents of different groups all stay, also if they share a key; of rows repeated with the same key
    and text one stays. Documents without a key all stay.
    """
    text_key = F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("text_key")
    keyed = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), F.col(text).alias("text"), text_key)
    prints = stored(score_texts(
        keyed, "text", ["key", "text_key"],
        lambda column: {"print": pa.array([_fingerprint((x.as_py() or "").encode(), shingle) for x in column], pa.int64())}, "print long"), "fingerprints")
    roots = connected_components(links(prints.select("print").distinct(), max_distance)).withColumnRenamed("node", "print")
    grouped = prints.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    rows = grouped.groupBy("root", "key", "text_key").agg(F.count("*").alias("copies"))
    first = rows.groupBy("root").agg(F.min(F.struct("key", "text_key", "copies")).alias("first")).select("first.*")

    whole = docs.select(F.struct(*docs.columns).alias("doc"), F.col(key).alias("key"), text_key)
    kept = whole.join(first, ["key", "text_key"])
    once = kept.where("copies = 1").select("doc").union(kept.where("copies > 1").dropDuplicates(["key", "text_key"]).select("doc"))
    return once.union(whole.where("key is null").select("doc")).select("doc.*")
