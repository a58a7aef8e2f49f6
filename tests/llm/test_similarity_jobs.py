"""Joins and searches against brute force over small made-up rows."""

import re

import numpy as np
import pytest

from supportlake.llm import near_vectors, nearest_vectors, shingle_join
from supportlake.llm.components import connected_components


def groups_of(n, linked):
    root = list(range(n))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in linked:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return [find(x) for x in range(n)]


def test_components_of_paths_stars_and_loops(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, 101 + k) for k in range(30)] + [(7, 7), (200, 201), (201, 200)]
    found = {row["vertex"]: row["root"] for row in
             connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{k: 0 for k in range(41)}, **{k: 100 for k in range(100, 131)}, 200: 200, 201: 200}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(4)
    words = [f"w{k}" for k in range(3000)]
    out = [None, "", " \t\n", "one", "ONE", "one two", "one two three", "One  Two\nthree", "x y", "y x"]
    for size in (5, 12, 40, 150, 700):
        for _ in range(6):
            base = rng.choice(words, size).tolist()
            out.append(" ".join(base))
            for changes in (0, 1, size // 60, size // 25, size // 12):
                copy = list(base)
                for place in rng.integers(0, size, changes):
                    copy[place] = rng.choice(words)
                out.append(" ".join(copy))
    chain = rng.choice(words, 120).tolist()
    for k in range(40):
        chain[3 * k] = "changed"
        out.append(" ".join(chain))
    return out


@pytest.mark.parametrize("percent,words,tile", [(90, 3, 3000), (80, 5, 3000), (80, 1, 7)])
def test_similar_documents_equal_brute_force(spark, texts, percent, words, tile):
    sets = []
    for text in texts:
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(found[k:k + words]) for k in range(max(1, len(found) - words + 1))} if found else set())
    linked = [(a, b) for b in range(len(sets)) for a in range(b)
              if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    want = groups_of(len(sets), linked)
    docs = spark.createDataFrame([(k, text, 0) for k, text in enumerate(texts)], "doc_id long, text string, keys int")
    out = shingle_join.similar_documents(docs, percent, words, tile=tile).toPandas().set_index("doc_id")
    assert [out.component_id[k] for k in range(len(sets))] == want
    assert [out.n_shingles[k] for k in range(len(sets))] == [len(s) for s in sets]


def test_one_document_of_each_group_stays(spark, texts):
    rows = [(k, text, "kept") for k, text in enumerate(texts[10:40])]
    rows += [(3, texts[13], "kept"), (None, texts[13], None), (None, "only here", None), (50, None, None), (50, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, own_set string")
    groups = shingle_join.similar_documents(docs).toPandas()
    kept = shingle_join.keep_one(docs).toPandas()
    with_text = kept[kept.text.notna()]
    names = groups[groups.n_shingles > 0].component_id
    assert list(kept.columns) == docs.columns and kept.text.isna().sum() == 2
    assert sorted(with_text.doc_id.dropna()) == sorted(names.dropna().unique())
    assert with_text.doc_id.isna().sum() == 1


@pytest.mark.parametrize("percent", [80, 90])
def test_sets_that_are_just_similar_enough_share_a_key(percent):
    rng = np.random.default_rng(percent)
    bands = shingle_join.size_bands(1 << 20)
    for _ in range(1500):
        union = int(rng.integers(1, 600))
        differ = (100 - percent) * union // 100
        only_left = int(rng.integers(0, differ + 1))
        shingles = rng.integers(0, 2**64, union, dtype=np.uint64)
        left, right = np.sort(shingles[differ - only_left:]), np.sort(np.delete(shingles, slice(differ - only_left, differ)))
        keys = [shingle_join.segment_sums(side, percent, bands) for side in (left, right)]
        assert np.intersect1d(*keys).size


def test_unlike_sets_share_no_key():
    rng = np.random.default_rng(1)
    bands = shingle_join.size_bands(1 << 20)
    keys = np.concatenate([np.unique(shingle_join.segment_sums(np.sort(rng.integers(0, 2**64, 250, dtype=np.uint64)), 80, bands))
                           for _ in range(500)])
    assert len(np.unique(keys)) == len(keys)


def test_link_sets_handles_many_equal_shingles_on_one_bit():
    same_bit = np.arange(1, 400, dtype=np.uint64) * np.uint64(shingle_join.BITS)
    assert shingle_join.link_sets([same_bit, same_bit[:380], same_bit[:100]], 90).tolist() == [0, 0, 2]


@pytest.fixture(scope="module")
def embeddings(spark):
    rng = np.random.default_rng(6)
    rows = rng.normal(size=(300, 12))
    for k in range(0, 120, 3):
        rows[k + 1] = rows[k] + rng.normal(size=12) * 0.25
    rows[200:230] = rows[200] + rng.normal(size=(30, 12)) * 0.1
    rows[240:260] = rows[240]
    rows[261] = rows[260] * 1000
    vectors = rows.astype(np.float32).astype(float).tolist()
    vectors += [None, [], [0.0] * 12, [None] + [1.0] * 11, [float("nan")] * 12, [float("inf")] + [0.0] * 11, [1.0, 2.0]]
    frame = spark.createDataFrame([(k, v, "x") for k, v in enumerate(vectors)],
                                  "vec_id long, embedding array<float>, weight string")
    return frame, np.asarray(vectors[:300])


@pytest.mark.parametrize("tile", [8192, 20, 5])
def test_near_vectors_equal_brute_force(embeddings, tile):
    frame, rows = embeddings
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    want = groups_of(300, zip(*np.nonzero(np.triu(near))))
    out = near_vectors.near_vectors(frame, tile=tile).toPandas().sort_values("vec_id")
    assert out.n_links.tolist() == near.sum(1).tolist() + [0] * 7
    assert out.component_id.tolist() == want + list(range(300, 307))
    assert (out.kept == (out.vec_id == out.component_id)).all()


def test_nearest_vectors_find_nearly_all_and_order_ties(embeddings):
    frame, rows = embeddings
    out = nearest_vectors.nearest_vectors(frame, every=10, k=15).toPandas().sort_values(["query_id", "rank"])
    found = 0
    for query, part in out.groupby("query_id"):
        scores = (rows * rows[query]).sum(1)
        order = [k for k in np.lexsort((np.arange(300), -scores)) if k != query][:15]
        found += len(set(order) & set(part.vec_id))
        assert part["rank"].tolist() == list(range(1, 16))
        assert np.allclose(part.score, scores[part.vec_id])
        assert part.vec_id.tolist() == sorted(part.vec_id, key=lambda k: (-part.score[part.vec_id == k].iloc[0], k))
    assert found >= 0.95 * 15 * 30 and out.query_id.nunique() == 30
    few = nearest_vectors.nearest_vectors(frame.where("vec_id < 4"), every=10, k=15).toPandas()
    assert few.vec_id.nunique() == 3
    assert nearest_vectors.nearest_vectors(frame.limit(0), every=10).count() == 0


def test_near_vectors_write_no_more_than_a_few_copies_of_the_input(spark):
    def written() -> int:
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return sum(files.apply(k).length() for k in range(files.size()))

    rows = np.random.default_rng(9).normal(size=(4000, 64)).astype(np.float32)
    frame = spark.createDataFrame([(k, row) for k, row in enumerate(rows.tolist())], "vec_id long, embedding array<float>")
    before = written()
    out = near_vectors.near_vectors(frame, tile=400)
    assert out.where("n_links = 0 and kept").count() == 4000
    assert written() - before < 5 * rows.nbytes
