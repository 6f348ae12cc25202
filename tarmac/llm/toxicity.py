"""Toxicity scores learned by weak supervision.

Many weak voters look at a text: lexicon voters fire on a whole word, pattern
voters on any word with a certain beginning. A generative label model
estimates how accurate each voter is and how far voters merely repeat each
other, and turns their votes into a probability that a text is toxic. A linear
classifier trained on those probabilities scores every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.batches import byte_blocks, find_words, labelled_texts, score_texts, text_bytes

#: lengths in bytes of the word beginnings that pattern voters look at; 0 stands for whole words
BEGINNINGS = (0, 4, 5, 6, 7)
EVIDENCE = 16.0
#: correlations below this are taken for chance
LEAST_CORRELATION = 0.2
LABEL_ERROR = 0.03


@dataclass
class ToxicityModel:
    voters: np.ndarray
    weights: np.ndarray
    bias: float


def word_keys(block: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each kind of voter, the keys of the words it looks at and the row of each word."""
    words = find_words(block, bounds)
    for n in BEGINNINGS:
        if n:
            chosen = words.lengths >= n
            keys = (words.beginnings[chosen] & np.uint64((1 << 8 * n) - 1)) + np.uint64(n)
            yield keys * np.uint64(0x9E3779B97F4A7C15), words.rows[chosen]
        else:
            yield words.keys, words.rows


def _find_voters(sample: DataFrame, toxic: int, clean: int, most: int) -> np.ndarray:
    """Keys at least eight times as common in toxic as in clean texts, the most telling first.

    Their counts must be very unlikely (log-likelihood ratio over ``EVIDENCE``) if
    toxic and clean texts used them alike.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = np.asarray(batch.column(0))
            for block, bounds, first in byte_blocks(*text_bytes(batch.column(1))):
                for keys, rows in word_keys(block, bounds):
                    order = np.lexsort((rows, keys))
                    keys, rows = keys[order], rows[order]
                    new = np.ones(len(keys), bool)
                    new[1:] = (keys[1:] != keys[:-1]) | (rows[1:] != rows[:-1])
                    found, at = np.unique(keys[new], return_inverse=True)
                    bad = labels[first + rows[new]] == 1
                    yield pa.RecordBatch.from_pydict({
                        "voter": found.view(np.int64),
                        "toxic": np.bincount(at[bad], minlength=len(found)),
                        "clean": np.bincount(at[~bad], minlength=len(found)),
                    })

    counts = sample.mapInArrow(count, "voter long, toxic long, clean long").groupBy("voter")
    counts = counts.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where("toxic > 0")
    share = toxic / (toxic + clean)
    texts = F.col("toxic") + F.col("clean")
    evidence = F.col("toxic") * F.log(F.col("toxic") / (texts * share)) + F.when(
        F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / (texts * (1 - share)))
    ).otherwise(0.0)
    telling = counts.where((F.col("toxic") / toxic >= 8 * F.col("clean") / clean) & (evidence > EVIDENCE))
    telling = telling.orderBy(F.desc(evidence), "voter").limit(most)
    return np.sort(np.array([r["voter"] for r in telling.collect()], np.int64).view(np.uint64))


def votes(column: pa.Array, voters: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each block of texts: first row, number of rows, and the (row, voter) pairs of firing voters."""
    for block, bounds, first in byte_blocks(*text_bytes(column)):
        hits = []
        for keys, rows in word_keys(block, bounds):
            at = np.minimum(np.searchsorted(voters, keys), len(voters) - 1)
            fired = voters[at] == keys
            hits.append(rows[fired] * len(voters) + at[fired])
        row, voter = np.divmod(np.unique(np.concatenate(hits)), len(voters))
        yield first, len(bounds) - 1, row, voter


def label_model(fired: np.ndarray, labels: np.ndarray, rounds: int = 20) -> np.ndarray:
    """The probability that each text is toxic, from voters of unknown accuracy.

    ``fired`` (texts x voters) says which voters fired; the others abstain. The given
    labels are taken to be wrong for ``LABEL_ERROR`` of the texts. Expectation maximisation
    estimates how often each voter fires on toxic and on clean texts. A voter that fires
    together with others beyond what the class explains counts for less, by the sum of
    those correlations.
    """
    seen = fired.astype(float)
    given = np.where(labels == 1, 1, -1) * np.log((1 - LABEL_ERROR) / LABEL_ERROR)
    toxic = 1 / (1 + np.exp(-given))
    for _ in range(rounds):
        rate = (toxic @ seen + 0.1) / (toxic.sum() + 1), ((1 - toxic) @ seen + 0.1) / ((1 - toxic).sum() + 1)
        rest = seen - np.outer(toxic, rate[0]) - np.outer(1 - toxic, rate[1])
        spread = np.sqrt((rest**2).sum(0)) + 1e-9
        together = rest.T @ rest / np.outer(spread, spread)
        weight = 1 / np.maximum(np.where(together >= LEAST_CORRELATION, together, 0).sum(1), 1)
        toxic = 1 / (1 + np.exp(-np.clip(given + seen @ (weight * np.log(rate[0] / rate[1])), -30, 30)))
    return toxic


def fit(
    docs: DataFrame, text: str, labels: DataFrame, toxic: str, key: str, per_label: int = 6000, most_voters: int = 400
) -> ToxicityModel:
    """Learn from about ``per_label`` toxic and as many clean documents.

    ``labels`` names documents by the same ``key`` and says whether they are ``toxic`` (1 or 0). The
    driver receives the voters' counts and the votes on that sample only. Without toxic or clean
    examples the model has no voters and scores every text 0.
    """
    texts, sizes = labelled_texts(docs, text, labels, toxic, key, per_label)
    if len(sizes) < 2:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -np.inf)
    sample = texts.select(F.col("label").alias("toxic"), "text")
    voters = _find_voters(sample, min(sizes[1], per_label), min(sizes[0], per_label), most_voters)
    if not len(voters):
        return ToxicityModel(voters, np.zeros(0), -np.inf)

    def cast(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fired = np.zeros((batch.num_rows, len(voters)), np.uint8)
            for first, _, row, voter in votes(batch.column(1), voters):
                fired[first + row, voter] = 1
            yield pa.RecordBatch.from_pydict({"toxic": batch.column(0), "fired": [r.tobytes() for r in fired]})

    cast_votes = sample.mapInArrow(cast, "toxic long, fired binary").toPandas()
    fired = np.frombuffer(b"".join(cast_votes["fired"]), np.uint8).reshape(-1, len(voters))
    labels = cast_votes["toxic"].to_numpy()
    posterior = label_model(fired, labels)
    true_share = np.where(labels == 1, sizes[1] / (labels == 1).sum(), sizes[0] / (labels == 0).sum())
    weights, bias = _logistic(fired.astype(float), posterior, true_share / true_share.mean())
    return ToxicityModel(voters, weights, bias)


def _logistic(x: np.ndarray, y: np.ndarray, importance: np.ndarray, ridge: float = 0.3) -> tuple[np.ndarray, float]:
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    penalty = np.diag([*[ridge] * (len(w) - 1), 1e-6])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = importance * np.maximum(p * (1 - p), 1e-4)
        step = np.linalg.solve((x.T * slope) @ x + penalty, x.T @ (importance * (y - p)) - penalty @ w)
        w += np.clip(step, -2, 2)
    return w[:-1], float(w[-1])


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str, columns: list[str]) -> DataFrame:
    """``columns`` and ``score``, the probability (0 to 1) that each whole text is toxic.

    Empty and null texts fire no voter and get the classifier's base score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(column: pa.Array) -> dict[str, pa.Array]:
        known = shared.value
        odds = np.full(len(column), known.bias)
        if len(known.voters):
            pairs = [
                (first + row) * len(known.voters) + voter for first, _, row, voter in votes(column, known.voters)
            ]
            row, voter = np.divmod(np.unique(np.concatenate([np.zeros(0, np.int64), *pairs])), len(known.voters))
            odds += np.bincount(row, known.weights[voter], len(column))
        return {"score": pa.array(1 / (1 + np.exp(-np.clip(odds, -500, 500))))}

    return score_texts(docs, text, columns, score, "score double")
