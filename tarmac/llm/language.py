"""Language identification: multinomial naive Bayes over hashed character n-grams.

A model is a matrix of log-probabilities (n-gram bucket x language) learned
from texts of known language. Scoring looks up the rows of a text's n-grams
in the broadcast matrix and adds them up, many texts at a time in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.batches import byte_blocks, learning_sample, row_sums, score_texts, text_bytes

ORDERS = (1, 2, 3, 4)
BUCKET_BITS = 16
UNDETERMINED = "und"
_LOWER = np.array([ord(c.lower()) if len(c.lower()) == 1 else ord(c) for c in map(chr, range(0x250))], np.uint32)


@dataclass
class LanguageModel:
    languages: list[str]
    log_priors: np.ndarray
    #: one row per bucket and a last row of zeros for positions that hold no n-gram
    log_probabilities: np.ndarray


def ngram_buckets(block: np.ndarray, bounds: np.ndarray) -> tuple[Iterator[np.ndarray], np.ndarray]:
    """For each n-gram length the bucket at every character, and the texts' bounds in characters.

    N-grams are taken from lower-cased characters and never cross two texts;
    a character too near its text's end gets the bucket after the last.
    """
    starts = np.concatenate([[0], np.cumsum((block & 0xC0) != 0x80)])
    bounds = starts[bounds]
    codes = np.frombuffer(block.tobytes().decode("utf-8", "replace").encode("utf-32-le", "replace"), np.uint32)
    codes = np.where(codes < len(_LOWER), _LOWER[np.minimum(codes, len(_LOWER) - 1)], codes)
    left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(codes))

    def each() -> Iterator[np.ndarray]:
        hashed = np.zeros(len(codes), np.uint32)
        for n in range(1, max(ORDERS) + 1):
            hashed[: len(codes) - n + 1] = (hashed[: len(codes) - n + 1] + codes[n - 1 :] + n) * np.uint32(0x9E3779B1)
            mixed = (hashed ^ (hashed >> np.uint32(15))) * np.uint32(0x85EBCA6B)
            if n in ORDERS:
                yield np.where(left >= n, mixed >> np.uint32(32 - BUCKET_BITS), 1 << BUCKET_BITS)

    return each(), bounds


def fit(texts: DataFrame, text: str, lang: str, key: str, per_language: int = 3000) -> LanguageModel:
    """Learn from about ``per_language`` texts of each language; rows without a language are not used.

    The driver receives one count per language and bucket, whatever the input's
    size. Without any labelled text the model knows no language.
    """
    known = texts.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    known = known.where("lang is not null and text is not null")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            names = batch.column(0).to_pylist()
            for block, bounds, first in byte_blocks(*text_bytes(batch.column(1)), max(ORDERS) - 1):
                grams, bounds = ngram_buckets(block, bounds)
                for buckets in grams:
                    for i in range(len(bounds) - 1):
                        total = totals.setdefault(names[first + i], np.zeros((1 << BUCKET_BITS) + 1, np.int64))
                        np.add.at(total, buckets[bounds[i] : bounds[i + 1]], 1)
        for name, total in totals.items():
            used = np.flatnonzero(total[:-1])
            yield pa.RecordBatch.from_pydict({"lang": [name] * len(used), "bucket": used, "n": total[used]})

    sample = learning_sample(known, "lang", "key", per_language).select("lang", "text")
    counts = sample.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    found = counts.toPandas()
    languages = sorted(found["lang"].unique())
    matrix = np.zeros(((1 << BUCKET_BITS) + 1, len(languages)))
    matrix[found["bucket"].to_numpy(int), np.searchsorted(languages, found["lang"])] = found["n"]
    smoothed = matrix[:-1] + 0.5
    matrix[:-1] = np.log(smoothed / smoothed.sum(0)) if languages else smoothed
    sizes = dict(known.groupBy("lang").count().collect())
    priors = np.array([sizes[name] for name in languages], float)
    return LanguageModel(languages, np.log(priors / max(priors.sum(), 1)), matrix.astype(np.float32))


def identify(docs: DataFrame, model: LanguageModel, text: str, columns: list[str]) -> DataFrame:
    """``columns`` with each whole text's most likely language (``lang_pred``) and its probability (``score``).

    A text that is null or has no letter is ``und`` with score 0, as is every
    text if the model knows no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(column: pa.Array) -> dict[str, pa.Array]:
        known = shared.value
        data, offsets = text_bytes(column)
        totals = np.tile(known.log_priors, (len(column), 1))
        for block, bounds, first in byte_blocks(data, offsets, max(ORDERS) - 1):
            grams, bounds = ngram_buckets(block, bounds)
            for buckets in grams:
                totals[first : first + len(bounds) - 1] += row_sums(known.log_probabilities[buckets], bounds)
        best = totals.argmax(1)
        share = 1 / np.exp(totals - totals.max(1, keepdims=True)).sum(1)
        return {"lang_pred": pa.array(np.array(known.languages, object)[best], pa.string()), "score": pa.array(share)}

    lettered = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    marked = docs.select(*columns, F.when(lettered, F.col(text)).alias("_text"))
    if not model.languages:
        return marked.select(*columns, F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    scored = score_texts(marked.withColumn("_known", F.col("_text").isNotNull()), "_text", [*columns, "_known"], score,
                         "lang_pred string, score double")
    return scored.select(
        *columns,
        F.when(F.col("_known"), F.col("lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(F.col("_known"), F.col("score")).otherwise(0.0).alias("score"),
    )
