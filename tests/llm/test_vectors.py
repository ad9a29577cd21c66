import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from dealbook.llm import negatives, spectrum, whitening

VECTORS = "vec_id long, label int, embedding array<float>, score string"


def made_up_vectors(count=60, dims=9, seed=3):
    """Random rows, then odd ones: copies, nulls, values that are not finite, and a short vector."""
    random = np.random.default_rng(seed)
    rows = [(i, int(random.integers(3)), (random.standard_normal(dims) * (1 + np.arange(dims))).tolist(), "own") for i in range(count)]
    rows += [(count + i, 1, rows[i][2], None) for i in range(5)]
    odd = [None, [], [1.0, None], [math.nan] * dims, [math.inf] * dims, [2.0, 1.0]]
    return rows + [(2 * count + i, 2, v, "odd") for i, v in enumerate(odd)]


def usable(rows, dims=9):
    found = {}
    for vec_id, label, vector, _ in rows:
        if vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            found[vec_id] = (label, np.array([np.float32(x) for x in vector] + [0] * (dims - len(vector)), float))
    return found


@pytest.mark.parametrize("values", [[5, 3, 1, 0.5], [2, 2, 2, 1], [7, 0, 0, 0], [1, 1 - 1e-9, 1e-3, 1e-8]])
def test_eigenpairs_are_found_in_order_also_where_they_repeat(values):
    turned, _ = np.linalg.qr(np.random.default_rng(5).standard_normal((4, 4)))
    matrix = (turned * values) @ turned.T
    found, vectors = spectrum.leading_eigenpairs((matrix + matrix.T) / 2, 3, 1e-12)
    assert np.allclose(found, [v for v in values[:3] if v > 0], atol=1e-13)
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-13)


def test_counts_of_eigenvalues_match_a_full_solution():
    matrix = np.random.default_rng(6).standard_normal((12, 12))
    matrix += matrix.T
    values, slicer = np.linalg.eigvalsh(matrix), spectrum.Slicer(matrix)
    for shift in np.linspace(values[0] - 1, values[-1] + 1, 40):
        assert slicer.above(shift) == (values > shift).sum()


def test_whitening_matches_a_plain_computation(spark):
    rows = made_up_vectors()
    got = whitening.whiten(spark.createDataFrame(rows, VECTORS), components=4, scale=64, offset=1000).toPandas()
    known = usable(rows)
    x = {i: np.floor(64 * v).astype(int) + 1000 for i, (_, v) in known.items()}
    distinct = np.unique(np.stack(list(x.values())), axis=0)
    n, mean = len(distinct), distinct.mean(0)
    values, vectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
    assert len(got) == 4 * len(x) and set(got.vec_id) == set(x) and set(got.n) == {n}
    assert got.identity_error.max() < 1e-12
    for row in got.itertuples():
        vector, value = vectors[:, -row.component], values[-row.component]
        assert row.deviation == int(((n * x[row.vec_id] - distinct.sum(0)) ** 2).sum())
        assert abs(row.whitened) == pytest.approx(abs((x[row.vec_id] - mean) @ vector) / value**0.5, abs=1e-9)
        assert row.explained == pytest.approx(value / values.sum(), rel=1e-9)


def test_vectors_without_variance_have_no_components(spark):
    same = spark.createDataFrame([(i, 0, [1.0, 2.0], None) for i in range(4)], VECTORS)
    assert whitening.whiten(same).count() == 0
    assert whitening.whiten(same.limit(0)).count() == 0
    line = spark.createDataFrame([(i, 0, [float(i), 2.0 * i], None) for i in range(4)], VECTORS)
    assert [r.component for r in whitening.whiten(line).collect()] == [1] * 4


@pytest.mark.parametrize("shape", [(1, 1, 1), (70, 65, 131), (33, 200, 40), (0, 5, 3)])
def test_fast_multiplication_is_exact(shape):
    random = np.random.default_rng(7)
    rows, inner, cols = shape
    a, b = random.integers(-(2**28), 2**28, (rows, inner)), random.integers(-(2**28), 2**28, (inner, cols))
    assert (negatives.strassen(a, b) == a @ b).all()


def brute_force_negatives(rows, is_anchor, positives, count, low, high):
    known = {i: (label, np.floor(256 * v).astype(int)) for i, (label, v) in usable(rows).items()}
    found = set()
    for anchor in filter(is_anchor, known):
        label, vector = known[anchor]
        scores = {i: int(v @ vector) for i, (_, v) in known.items() if i != anchor}
        order = sorted(scores, key=lambda i: (-scores[i], i))
        for positive in [i for i in order if known[i][0] == label][:positives]:
            top = scores[positive]
            fits = [i for i in order if known[i][0] != label and low * top <= 100 * scores[i] <= high * top]
            found |= {(anchor, positive, rank, i, top, scores[i]) for rank, i in enumerate(fits[:count], 1)}
    return found


def test_negatives_match_a_plain_search_over_many_tiles(spark, monkeypatch):
    monkeypatch.setattr(negatives, "BLOCK_COMPONENTS", 100)
    monkeypatch.setattr(negatives, "TILE_ANCHORS", 4)
    rows = made_up_vectors()
    table = spark.createDataFrame([*rows, rows[0], (None, 1, [1.0] * 9, None), (999, None, [1.0] * 9, None)], VECTORS)
    got = negatives.mine(table, F.col("vec_id") % 5 == 0, positives=3, negatives=4, low=30, high=90)
    want = brute_force_negatives(rows, lambda i: i % 5 == 0, 3, 4, 30, 90)
    assert len(want) > 50
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert negatives.mine(table.limit(0), F.col("vec_id") % 5 == 0).count() == 0


def test_shares_of_a_score_are_rounded_down_without_overflow():
    scores = np.array([7, -7, 0, 101, 2**62])
    assert negatives._share(scores, 90).tolist() == [90 * s // 100 for s in scores.tolist()]
