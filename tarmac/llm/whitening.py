"""Whitening of vectors along their principal components.

The components come from Golub-Kahan-Lanczos bidiagonalisation of the centred rows X:
products X v and X'u alternate, and every new v and u is made orthogonal to all before.
The small bidiagonal matrix that results has the singular values of X; its singular
vectors lead to the components.

The vectors u are as long as the table, so they are never stored. Each one is X w for a
short vector w, which tasks use to work out their own part of it. One pass over the rows
therefore gives both products of a step, and only sums of the vectors' length leave it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.vectors import matrix, total, whole_vectors

#: what is smaller than this share of the largest value counts as zero
NOTHING = 1e-12


class Components(NamedTuple):
    """Principal components of a table of vectors."""

    count: int
    #: exact sums of the components of all vectors
    sums: np.ndarray
    #: eigenvalues of the covariance, falling, and their unit eigenvectors as columns
    variances: np.ndarray
    directions: np.ndarray
    #: the trace of the covariance
    spread: float


def _centred(rows: np.ndarray, count: int, sums: np.ndarray) -> np.ndarray:
    whole, rest = np.divmod(sums, count)
    return (rows - whole) - rest / count


def _orthogonal(v: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    for _ in range(2):
        for other in others:
            v = v - (v @ other) * other
    return v


def principal_components(rows: DataFrame, most: int, steps: int | None = None) -> Components:
    """The leading ``most`` components of the column ``vector`` (equally long arrays of whole numbers).

    By default the bidiagonalisation takes as many steps as the vectors have components, which also
    finds equal eigenvalues; fewer ``steps`` are enough where the leading ones stand out. Each step
    is one pass over the rows. Components without variance are left out.
    """
    first = total(rows, lambda part: np.append(part.sum(0), len(part)), "long")
    if len(first) < 2:
        return Components(0, first[:-1], np.zeros(0), np.zeros((0, 0)), 0.0)
    sums, count = first[:-1], int(first[-1])
    size = len(sums)
    draw = np.random.default_rng(11)
    vs: list[np.ndarray] = []
    ws: list[np.ndarray] = []
    backs: list[np.ndarray] = []  # X'u for every u
    bands = np.zeros((size, size))
    new, beta, spread = draw.normal(size=size), 0.0, 0.0
    for step in range(min(steps or size, size)):
        new = _orthogonal(new, vs)
        vs.append(new / np.linalg.norm(new))
        if step:
            bands[step - 1, step] = beta
        w = vs[-1] - (beta * ws[-1] if beta else 0)
        known = np.array([w, *ws]).T

        def products(part: np.ndarray) -> np.ndarray:
            x = _centred(part, count, sums) / count**0.5
            along = x @ known
            return np.concatenate([along[:, 0] @ x, along[:, 0] @ along, [(x * x).sum()]])

        made = total(rows, products)
        back, square, overlaps, spread = made[:size], made[size], made[size + 1 : -1], float(made[-1])
        for overlap, other, its_back in zip(overlaps, ws, backs):
            w, back = w - overlap * other, back - overlap * its_back
        alpha = max(square - overlaps @ overlaps, 0) ** 0.5
        if alpha <= NOTHING * spread**0.5:
            alpha, w, back = 0.0, np.zeros(size), np.zeros(size)
        else:
            w, back = w / alpha, back / alpha
        bands[step, step] = alpha
        ws.append(w)
        backs.append(back)
        new = _orthogonal(back - alpha * vs[-1], vs)
        beta = float(np.linalg.norm(new))
        if beta <= NOTHING * spread**0.5:  # the directions so far are complete: go on with a fresh one
            new, beta = draw.normal(size=size), 0.0

    _, values, turned = np.linalg.svd(bands[: len(vs), : len(vs)])
    kept = min(most, int((values > 1e-7 * max(values[0], 1e-300)).sum()))
    directions = np.array(vs).T @ turned[:kept].T
    return Components(count, sums, values[:kept] ** 2, directions / np.linalg.norm(directions, axis=0), spread)


def whiten(table: DataFrame, key: str, vector: str, components: int = 8, scale: int = 1024, offset: int = 100_000) -> DataFrame:
    """Every usable vector along the leading components, each scaled to variance 1.

    Components x of a vector count as floor(scale * x) + offset. Per vector and component (numbered from
    1): ``key``, ``component``, ``n`` (usable vectors), ``deviation`` (the sum over dimensions of
    (n * x - sum) ** 2; null if it doesn't fit in a long), ``whitened``, ``explained`` (the component's share of the variance) and
    ``identity_error`` (how far the covariance of the result is from the identity, at most).

    Vectors that are null or hold null or non-finite components are left out; shorter ones are filled
    up with zeros. Fewer components are returned if the vectors vary in fewer directions; none if all are equal.
    """
    rows = whole_vectors(table, key, vector, scale)
    rows = rows.withColumn("vector", F.transform("vector", lambda x: x + offset))
    kind = rows.schema["key"].dataType.simpleString()
    schema = f"key {kind}, component int, n long, deviation long, whitened double, explained double"
    model = principal_components(rows, components)
    size = len(model.variances)
    if not size:
        empty = table.sparkSession.createDataFrame([], f"{schema}, identity_error double")
        return empty.withColumnRenamed("key", key)

    def projected(part: np.ndarray) -> np.ndarray:
        return _centred(part, model.count, model.sums) @ model.directions / model.variances**0.5

    def moments(part: np.ndarray) -> np.ndarray:
        made = projected(part)
        return np.concatenate([(made.T @ made).reshape(-1), made.sum(0)])

    found = total(rows, moments) / model.count
    covariance = found[: size * size].reshape(size, size) - np.outer(found[size * size :], found[size * size :])
    error = float(np.abs(covariance - np.eye(size)).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            part = matrix(batch.column(1))
            deviation = ((model.count * part - model.sums) ** 2).sum(1)  # modulo 2 ** 64, so right wherever it fits
            fits = (_centred(part, model.count, model.sums) ** 2).sum(1) * float(model.count) ** 2 < 2.0**63
            each = np.repeat(np.arange(len(part)), size)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(part))),
                pa.array(np.full(len(each), model.count)), pa.array(deviation[each], mask=~fits[each]),
                pa.array(projected(part).reshape(-1)), pa.array(np.tile(model.variances / model.spread, len(part))),
            ], ["key", "component", "n", "deviation", "whitened", "explained"])

    return rows.mapInArrow(run, schema).withColumn("identity_error", F.lit(error)).withColumnRenamed("key", key)
