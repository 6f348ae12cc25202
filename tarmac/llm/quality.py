"""Text quality scores by a small convolutional network over bytes, in numpy.

Bytes are embedded, those of a repeated word apart from the others, and learned
filters slide over them. The filters' mean response is taken in overlapping chunks that cover the whole text, the largest
chunk response of each filter is kept, and these are combined into one
probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.batches import byte_blocks, labelled_texts, row_sums, score_texts, text_bytes

WIDTH, STRIDE, DIMENSIONS, FILTERS = 6, 2, 8, 16
#: bytes between the starts of chunks; a chunk is twice as long
STEP = 64


@dataclass
class QualityModel:
    embedding: np.ndarray
    filters: np.ndarray
    offsets: np.ndarray
    #: one weight for each filter and a last one for all texts
    weights: np.ndarray
    #: False if there were no examples of both labels to learn from
    fitted: bool = True

    @property
    def parameters(self) -> tuple[np.ndarray, ...]:
        return self.embedding, self.filters, self.offsets, self.weights


def _aligned(block: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text padded with zero bytes to whole steps, and the texts' bounds in steps."""
    steps = np.concatenate([[0], np.cumsum(-(-np.diff(bounds) // STEP))])
    out = np.zeros(steps[-1] * STEP + WIDTH, np.int16)
    out[np.arange(len(block)) + np.repeat(steps[:-1] * STEP - bounds[:-1], np.diff(bounds))] = _symbols(block)
    return out, steps


def _symbols(block: np.ndarray) -> np.ndarray:
    """The bytes; 256 more in words that equal the word before them, by length and first eight bytes."""
    if not len(block):
        return block.astype(np.int16)
    starts = np.concatenate([[0], np.flatnonzero(block[:-1] <= 32) + 1])
    lengths = np.diff(starts, append=len(block))
    words = np.ndarray(len(block), "<u8", np.concatenate([block, np.zeros(8, np.uint8)]).data, strides=(1,))[starts]
    words = words & (np.uint64(0xFFFFFFFFFFFFFFFF) >> (64 - 8 * np.minimum(lengths, 8)).astype(np.uint64))
    again = np.zeros(len(starts), np.int16)
    again[1:] = (words[1:] == words[:-1]) & (lengths[1:] == lengths[:-1]) & (lengths[1:] > 1)
    return block + np.repeat(again * np.int16(256), lengths)


def _responses(model: QualityModel, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The windows of embedded bytes, and every filter's response to each of them."""
    embedded = model.embedding[text]
    windows = np.lib.stride_tricks.sliding_window_view(embedded.reshape(-1), WIDTH * DIMENSIONS)
    windows = np.ascontiguousarray(windows[:: STRIDE * DIMENSIONS][: (len(text) - WIDTH) // STRIDE])
    return windows, np.maximum(windows @ model.filters + model.offsets, 0)


def _chunks(responses: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Mean response in the chunk that starts at each step; a text's last chunk is one step long."""
    means = responses.reshape(-1, STEP // STRIDE, FILTERS).mean(1)
    inner = np.ones(len(means), bool)
    inner[steps[1:][np.diff(steps) > 0] - 1] = False
    at = np.flatnonzero(inner)
    chunks = means.copy()
    chunks[at] = (means[at] + means[at + 1]) / 2
    return chunks


def _probability(pooled: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip((pooled @ weights[:-1] + weights[-1]).astype(float), -500, 500)))


def _gradients(model: QualityModel, data: np.ndarray, bounds: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    text, steps = _aligned(data, bounds)
    windows, responses = _responses(model, text)
    chunks = _chunks(responses, steps)
    pooled = row_sums(chunks, steps, np.maximum)
    error = ((_probability(pooled, model.weights) - labels) / len(labels)).astype(np.float32)
    weights = np.concatenate([error @ pooled, [error.sum()]])
    row = np.repeat(np.arange(len(labels)), np.diff(steps))
    largest = chunks == pooled[row]
    back = np.where(largest, np.outer(error, model.weights[:-1])[row], 0).astype(np.float32)
    last = np.zeros(len(back), bool)
    last[steps[1:][np.diff(steps) > 0] - 1] = True
    half = np.where(last[:, None], back, back / 2)
    half[1:] += np.where(last[:-1, None], 0, back[:-1] / 2)
    back = np.repeat(half / (STEP // STRIDE), STEP // STRIDE, axis=0) * (responses > 0)
    used = np.flatnonzero(back.any(1))
    back, windows = back[used], windows[used]
    by_byte = (back @ model.filters.T).reshape(-1, WIDTH, DIMENSIONS)
    embedding = np.zeros_like(model.embedding)
    for i in range(WIDTH):
        np.add.at(embedding, text[used * STRIDE + i], by_byte[:, i])
    return [embedding, windows.T @ back, back.sum(0), weights]


def fit(
    docs: DataFrame, text: str, labels: DataFrame, quality: str, key: str,
    per_label: int = 1500, longest: int = 20_000, epochs: int = 12,
) -> QualityModel:
    """Learn from about ``per_label`` good and as many bad documents.

    ``labels`` names documents by the same ``key`` and rates their ``quality`` (1 or 0). The driver
    trains on that sample, so a text of more than ``longest`` characters takes part with one passage
    of that length, from a place that its key decides; scoring reads whole texts. Without both kinds
    of example every text scores 0.5.
    """
    texts, _ = labelled_texts(docs, text, labels, quality, key, per_label)
    start = F.pmod(F.xxhash64(F.lit("start"), "key"), F.greatest(F.length("text") - longest + 1, F.lit(1))) + 1
    passage = F.substring("text", start.cast("int"), F.lit(longest))
    sample = texts.select("key", F.col("label").alias("good"), passage.alias("text")).toPandas().sort_values(["key", "text"])
    rated = sample["good"].to_numpy(float)
    draw = np.random.default_rng(7)
    model = QualityModel(
        draw.normal(0, 0.5, (512, DIMENSIONS)).astype(np.float32),
        draw.normal(0, (WIDTH * DIMENSIONS) ** -0.5, (WIDTH * DIMENSIONS, FILTERS)).astype(np.float32),
        np.zeros(FILTERS, np.float32),
        np.concatenate([draw.normal(0, 0.5, FILTERS), [0]]).astype(np.float32),
        fitted=0 < rated.sum() < len(rated),
    )
    if not model.fitted:
        return model
    encoded = [t.encode() for t in sample["text"]]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in model.parameters]
    count = 0
    for _ in range(epochs):
        order = draw.permutation(len(encoded))
        for at in range(0, len(order), 32):
            chosen = order[at : at + 32]
            data = np.frombuffer(b"".join(encoded[i] for i in chosen), np.uint8)
            bounds = np.concatenate([[0], np.cumsum([len(encoded[i]) for i in chosen])])
            count += 1
            for p, g, (m, v) in zip(model.parameters, _gradients(model, data, bounds, rated[chosen]), moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g**2 - v)
                p -= 0.01 * (m / (1 - 0.9**count)) / (np.sqrt(v / (1 - 0.999**count)) + 1e-8)
    return model


def score_quality(docs: DataFrame, model: QualityModel, text: str, columns: list[str]) -> DataFrame:
    """``columns`` and ``score``, the probability (0 to 1) that each whole text is of good quality.

    Empty and null texts have no chunk and get the score of an all-zero response.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(column: pa.Array) -> dict[str, pa.Array]:
        known = shared.value
        if not known.fitted:
            return {"score": pa.array(np.full(len(column), 0.5))}
        pooled = np.zeros((len(column), FILTERS), np.float32)
        for block, bounds, first in byte_blocks(*text_bytes(column), 2 * STEP):
            text, steps = _aligned(block, bounds)
            rows = slice(first, first + len(bounds) - 1)
            pooled[rows] = np.maximum(pooled[rows], row_sums(_chunks(_responses(known, text)[1], steps), steps, np.maximum))
        return {"score": pa.array(_probability(pooled, known.weights).astype(float))}

    return score_texts(docs, text, columns, score, "score double")
