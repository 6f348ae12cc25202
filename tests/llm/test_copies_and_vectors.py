"""Exact copies, clusters and whitening against brute force on small tables made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.llm import clusters, copies, whitening

CLASHING = ("key", "row", "size", "cluster", "n", "value", "fingerprint", "text_sha256")


def wider(df):
    """With further columns whose names the operations use themselves."""
    return df.select("*", *(F.lit(None).cast("string").alias(c) for c in CLASHING))


def test_fingerprints_combine():
    draw = random.Random(1)
    data = np.frombuffer(draw.randbytes(3 * copies.CHUNK + 17), np.uint8)
    whole = copies.fingerprint(data)
    expected = 0
    for byte in data.tolist():
        expected = (expected * copies.BASE + byte) % copies.PRIME
    assert whole == expected
    for cut in (0, 1, 100_000, len(data)):
        assert copies.combine(copies.fingerprint(data[:cut]), copies.fingerprint(data[cut:]), len(data) - cut) == whole


# a small prime gives many different texts the same fingerprint; short sections make most texts long ones
@pytest.mark.parametrize("prime, section", [(copies.PRIME, copies.SECTION), (copies.PRIME, 7), (5, copies.SECTION), (5, 7)])
def test_equal_texts_are_grouped(spark, prime, section):
    draw = random.Random(2)
    rows = [(i, "".join(draw.choice("ab") for _ in range(draw.randrange(4)))) for i in range(60)]
    rows += [(100 + i, "é" * (i % 3) + "some longer text " * 5) for i in range(40)]
    rows += [(200, "x" * 70_000), (201, "x" * 70_000), (202, "x" * 69_999 + "y"), (203, None), (204, ""), (205, " ")]
    rows += [(None, "ab"), (None, "of no key"), (None, "of no key"), (210, "twice"), (210, "twice"), (210, "the same key")]
    groups = defaultdict(list)
    for key, text in rows:
        groups[text or ""].append(key)
    got = copies.exact_copies(wider(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)), "doc_id", "text", section, prime).collect()
    assert len(got) == len(rows)
    found = defaultdict(list)
    for r in got:
        found[r.text_sha256].append(r)
    assert len(found) == len(groups)
    for text, keys in groups.items():
        group = found[hashlib.sha256(text.encode()).hexdigest()]
        last = max((k for k in keys if k is not None), default=None)
        assert sorted(str(r.doc_id) for r in group) == sorted(map(str, keys))
        assert {(r.keep_id, r.group_size) for r in group} == {(last, len(keys))}
        assert [r.doc_id for r in group if r.kept] == [last]


def lloyd(vectors, k, rounds, scale):
    whole = {i: np.floor(scale * np.array(v)).astype(int) for i, v in vectors}
    order = sorted(whole, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    centroids = [whole[i] for i in order[:k]]
    for left in range(rounds, -1, -1):
        found = {i: min((int(((v - c) ** 2).sum()), j) for j, c in enumerate(centroids)) for i, v in whole.items()}
        members = defaultdict(list)
        for i, (_, j) in found.items():
            members[j].append(whole[i])
        if left:
            centroids = [np.sum(members[j], 0) // len(members[j]) if members[j] else c for j, c in enumerate(centroids)]
    return {i: (j, distance, centroids[j].tolist()) for i, (distance, j) in found.items()}


@pytest.mark.parametrize("spread", [0.02, 3.0])  # at 0.02 most distances tie
def test_clusters_as_by_brute_force(spark, spread):
    draw = np.random.default_rng(3)
    vectors = [(i, (draw.normal(size=6) * spread + i % 4).tolist()) for i in range(200)] + [(300 + i, [1.0] * 6) for i in range(30)]
    odd = [(400, None), (401, [None] * 6), (402, [float("inf")] * 6), (403, [1.0] * 5), (404, [1e300] * 6), (405, [])]
    table = wider(spark.createDataFrame(vectors + odd, "vec_id long, v array<double>").repartition(4))
    got = clusters.cluster_vectors(table, "vec_id", "v", dimensions=6, k=16, rounds=3)
    assert {r.vec_id: (r.cluster, r.distance, r.centroid) for r in got.collect()} == lloyd(vectors, 16, 3, 64)
    few = clusters.cluster_vectors(table.where("vec_id in (1, 2, 400)"), "vec_id", "v", dimensions=6)
    assert {r.vec_id: r.distance for r in few.collect()} == {1: 0, 2: 0}


@pytest.mark.parametrize("directions, count", [(10, 400), (3, 60), (10, 5)])
def test_whitening_equals_a_direct_solution(spark, directions, count):
    draw = np.random.default_rng(4)
    shape = np.linalg.qr(draw.normal(size=(10, 10)))[0][:directions] * np.linspace(9, 1, directions)[:, None]
    values = (draw.normal(size=(count, directions)) @ shape + 2).round(2)
    if directions == 3:  # exactly flat in the other directions
        values[:, 3:] = 0.5
    odd = [(900, None), (901, [None] * 10), (902, [float("nan")] * 10)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)] + odd, "vec_id long, v array<double>")
    got = whitening.whiten(wider(table).drop("n").repartition(3), "vec_id", "v", components=8).toPandas()
    whole = np.floor(1024 * values).astype(int) + 100_000
    centred = whole - whole.mean(0)
    variance, axes = np.linalg.eigh(centred.T @ centred / count)
    variance, axes = variance[::-1], axes[:, ::-1]
    expected = min(8, directions, count - 1)
    assert len(got) == expected * count and set(got.component) == set(range(1, expected + 1))
    made = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    for i in range(expected):
        direct = centred @ axes[:, i] / variance[i] ** 0.5
        assert np.abs(made[:, i] * np.sign(made[:, i] @ direct) - direct).max() < 1e-6
    deviation = {i: sum((count * int(x) - int(s)) ** 2 for x, s in zip(row, whole.sum(0))) for i, row in enumerate(whole)}
    assert dict(zip(got.vec_id, got.deviation)) == deviation and set(got.n) == {count}
    assert np.allclose(got.groupby("component").explained.first(), variance[:expected] / variance.sum(), rtol=1e-9)
    assert got.identity_error.max() < 1e-9


def test_whitening_finds_equal_variances(spark):
    corners = [[float(x == i) * sign for x in range(4)] for i in range(4) for sign in (1, -1)]
    table = spark.createDataFrame(list(enumerate(corners)), "vec_id long, v array<double>")
    got = whitening.whiten(table, "vec_id", "v").toPandas()
    assert set(got.component) == {1, 2, 3, 4} and np.allclose(got.explained, 0.25) and got.identity_error.max() < 1e-9


def test_tables_without_usable_rows(spark):
    texts = wider(spark.createDataFrame([], "doc_id long, text string"))
    assert copies.exact_copies(texts, "doc_id", "text").count() == 0
    for rows in ([], [(1, None)], [(1, [None])]):
        vectors = spark.createDataFrame(rows, "vec_id long, v array<double>")
        assert clusters.cluster_vectors(vectors, "vec_id", "v").count() == 0
        assert whitening.whiten(vectors, "vec_id", "v").count() == 0
    same = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(5)], "vec_id long, v array<double>")
    assert whitening.whiten(same, "vec_id", "v").count() == 0
