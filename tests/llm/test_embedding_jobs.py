"""Hard negatives and whitening against plain numpy over small made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from supportlake.llm import hard_negatives, vectors, whitening


@pytest.mark.parametrize("shape", [(1, 1, 1), (49, 50, 51), (100, 130, 257), (200, 97, 101)])
def test_strassen_equals_plain_products(shape):
    rng = np.random.default_rng(1)
    for most in (100, 2**40):
        a, b = rng.integers(-most, most, shape[:2]), rng.integers(-most, most, shape[1:])
        assert (hard_negatives.strassen(a, b) == a @ b).all()


@pytest.fixture(scope="module")
def embeddings():
    """Groups of close vectors with ties, repeated rows and unusable ones."""
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 12))
    rows = [(k, (centres[k % 6] + 0.4 * rng.normal(size=12)).round(1).tolist(), k % 3) for k in range(400)]
    rows += [(400 + k, rows[k][1], k % 3) for k in range(0, 60, 7)] + [rows[10], rows[20]]
    return rows + [(900, None, 1), (910, [1.0] * 11 + [float("nan")], 1), (920, [1.0] * 11 + [None], 2), (930, [1.0] * 12, None),
                   (None, [1.0] * 12, 1), (940, [float("inf")] * 12, 1), (950, [], 1), (960, [1.0, 2.0], 0), (970, [0.0] * 12, 0)]


@pytest.mark.parametrize("block", [8192, 37])
def test_hard_negatives_equal_a_plain_loop(spark, embeddings, block, monkeypatch):
    monkeypatch.setattr(hard_negatives, "CANDIDATES_PER_BLOCK", block)
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_BLOCK", block)
    rows = spark.createDataFrame(embeddings, "vec_id long, embedding array<double>, label int").withColumn("place", F.lit("x"))
    found = hard_negatives.hard_negatives(rows, F.col("id") % 10 == 0)
    used = [(k, np.floor(256 * np.asarray(v)).astype(int), label) for k, v, label in embeddings
            if k is not None and label is not None and v and None not in v and np.isfinite(v).all()]
    expected = []
    for a, (anchor, vector, label) in enumerate(used):
        if anchor % 10:
            continue
        scored = sorted((-int(vector @ other), k, b) for b, (k, other, _) in enumerate(used) if b != a and len(other) == len(vector))
        for score, positive, _ in [x for x in scored if used[x[2]][2] == label][:5]:
            near = [x for x in scored if used[x[2]][2] != label and -50 * score <= -100 * x[0] <= -95 * score][:3]
            expected += [(anchor, positive, rank, x[1], -score, -x[0]) for rank, x in enumerate(near, 1)]
    assert sorted(map(tuple, found.collect())) == sorted(expected) and len(expected) > 300
    assert hard_negatives.hard_negatives(rows.where("false"), F.col("id") % 10 == 0).count() == 0


@pytest.mark.parametrize("size,count", [(1, 4), (20, 20), (90, 7)])
def test_eigenpairs_equal_a_full_decomposition(size, count):
    rows = np.random.default_rng(size).normal(size=(300, size)) * np.linspace(1, 3, size)
    matrix = rows.T @ rows / 300
    values, pairs = whitening.largest_eigenpairs(lambda columns: matrix @ columns, size, count)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:count], rtol=1e-12)
    assert np.abs(matrix @ pairs - pairs * values).max() < 1e-12 * values[0]


def test_whitening_equals_numpy(spark, embeddings):
    rows = spark.createDataFrame(embeddings, "vec_id long, embedding array<double>, label int").withColumn("id", F.lit("x"))
    rows = rows.withColumn("embedding", F.transform(vectors.fixed_point(F.col("embedding"), 64), lambda x: x + 1_000_000))
    fitted = whitening.fit_whitening(rows, count=5, tile=50)
    found = whitening.whiten(rows, fitted).toPandas()
    used = [v for _, v, _ in embeddings if v and len(v) == 12 and None not in v and np.isfinite(v).all()]
    x = np.floor(64 * np.asarray(used)).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    centred = fit - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    white = (x - sums / n) @ (axes / np.sqrt(values))[:, ::-1][:, :5]
    assert len(found) == 5 * len(x) and set(found["n"]) == {n} and found["identity_error"].max() < 1e-10
    assert sorted(found["deviation"]) == sorted(np.repeat(((n * x - sums)**2).sum(1), 5))
    for k in range(5):
        assert np.allclose(np.sort(np.abs(found.loc[found["component"] == k + 1, "whitened"])), np.sort(np.abs(white[:, k])), atol=1e-8)


def test_whitening_of_few_or_no_vectors(spark):
    rows = spark.createDataFrame([(1, [5, 5]), (2, [5, 5]), (3, None)], "vec_id long, embedding array<long>")
    assert whitening.whiten(rows, whitening.fit_whitening(rows)).count() == 0
    none = rows.where("false")
    assert whitening.fit_whitening(none) is None and whitening.whiten(none, None).count() == 0
    line = spark.createDataFrame([(k, [k, 2 * k, 2**55 * (k % 2)]) for k in range(4)], "vec_id long, embedding array<long>")
    found = whitening.whiten(line, whitening.fit_whitening(line)).collect()
    assert {row["component"] for row in found} == {1} and all(row["deviation"] is None for row in found)
