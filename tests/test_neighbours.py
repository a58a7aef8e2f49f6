"""Nearest-neighbour joins against a full product over small made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from supportlake.operators import neighbours
from supportlake.operators.neighbours import nearest_join
from supportlake.plans import documents


def units(rng, n, centres):
    rows = centres[rng.integers(0, len(centres), n)] + 0.5 * rng.normal(size=(n, centres.shape[1])) / np.sqrt(centres.shape[1])
    return (rows / np.linalg.norm(rows, axis=1, keepdims=True)).astype(np.float32)


@pytest.fixture(scope="module")
def sides(spark):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(30, 24)) / np.sqrt(24)
    known, asking = units(rng, 3000, centres), units(rng, 400, centres)
    known[1500:1600] = known[7]
    frames = [spark.createDataFrame([(k, row.tolist()) for k, row in enumerate(side)], "id long, vector array<float>")
              for side in (known, asking)]
    products = (asking.astype(float)[:, None] * known.astype(float)).sum(2)
    best = np.argsort(-products, axis=1, kind="stable")[:, :5]
    return *frames, {(a, rank + 1, b) for a, row in enumerate(best.tolist()) for rank, b in enumerate(row)}, products


def test_exact_join_equals_a_full_product(spark, sides, monkeypatch):
    known, asking, expected, _ = sides
    monkeypatch.setattr(neighbours, "KNOWN_PER_BLOCK", 700)
    monkeypatch.setattr(neighbours, "ASKING_PER_BLOCK", 150)
    found = nearest_join(asking, known, 5).collect()
    assert {(row["id"], row["rank"], row["found_id"]) for row in found} == expected


def test_cells_keep_the_recall_and_fill_every_list(spark, sides):
    known, asking, expected, products = sides
    found = nearest_join(asking, known, 5, recall=0.95).collect()
    assert len(found) == len(expected) == 2000
    assert all(abs(row["score"] - products[row["id"], row["found_id"]]) < 1e-12 for row in found)
    fifth = np.sort(products, axis=1)[:, -5]
    assert np.mean([row["score"] >= fifth[row["id"]] - 1e-12 for row in found]) >= 0.9
    few = nearest_join(asking, known.where("id % 1000 = 0"), 5, recall=0.5)
    assert few.count() == 3 * 400
    assert nearest_join(asking, known.where("false"), 5, recall=0.9).count() == 0 == nearest_join(asking, known.where("false"), 5).count()


def test_similar_issues_reach_the_exact_ones(spark, sf_mid):
    exact = documents.similar_resolved_issues(spark, sf_mid, recall=None).collect()
    found = documents.similar_resolved_issues(spark, sf_mid).collect()
    last = {}
    for row in exact:
        last[row["issue_id"]] = min(last.get(row["issue_id"], 2.0), row["similarity"])
    assert len(found) == len(exact) == 3 * len(last) > 0
    assert np.mean([row["similarity"] >= last[row["issue_id"]] for row in found]) >= 0.9


def test_leading_scores_hold_the_largest():
    rng = np.random.default_rng(4)
    for n, k in ((5, 9), (100, 7), (5000, 40), (3000, 1)):
        scores = rng.integers(0, 900, n).astype(float)
        found = neighbours.leading(scores, k)
        least = np.sort(scores)[-min(n, k)]
        assert set(np.flatnonzero(scores >= least)) <= set(found.tolist())
        assert len(found) < 10 * k + 20


def test_few_rows_are_sorted_for_a_sample(spark):
    rows = spark.range(0, 20_000, 1, 50)
    low = neighbours.low_hashes(rows, 20_000, 300)
    place = F.xxhash64("id")
    assert 300 < low.count() < 900
    assert low.orderBy(place).limit(300).collect() == rows.orderBy(place).limit(300).collect()
    assert neighbours.low_hashes(rows, 20_000, 30_000).count() == 20_000
