import numpy as np
from pyspark.sql import functions as F

from supportlake.operators import search as S
from supportlake.operators.vectors import sparse_vectors
from supportlake.plans import documents


def make_inputs(spark, n_docs=40, per_doc=5, dim=16, n_req=12, seed=3):
    # Made-up unit vectors; requests share the chunk scope rules of the keyword leg.
    rng = np.random.default_rng(seed)
    chunks, vecs = [], []
    for d in range(n_docs):
        for i in range(per_doc):
            v = rng.normal(size=dim)
            v /= np.linalg.norm(v)
            vecs.append(v)
            chunks.append((f"D{d}:{i}", f"D{d}", "r1" if d % 3 else "r2", "ISSUE" if d % 2 else "PR",
                           i, f"text {d} {i}", [float(x) for x in v]))
    cdf = spark.createDataFrame(chunks, "chunk_uid string, doc_uid string, repo string, doc_type string, "
                                        "chunk_index long, chunk_text string, dense_vector array<double>")
    cdf = cdf.withColumn("dense_vector", F.col("dense_vector").cast("array<float>"))
    reqs = []
    for r in range(n_req):
        q = rng.normal(size=dim)
        q /= np.linalg.norm(q)
        reqs.append((r, f"q{r}", "r1" if r % 4 == 0 else None, ["ISSUE"] if r % 5 == 0 else None, 3,
                     [float(x) for x in q]))
    rdf = spark.createDataFrame(reqs, "request_id long, query_text string, repo string, "
                                      "doc_types array<string>, top_k int, dense_vector array<double>")
    rdf = rdf.withColumn("dense_vector", F.col("dense_vector").cast("array<float>"))
    return chunks, np.array(vecs, dtype=np.float32), reqs, cdf, rdf


def brute(chunks, reqs):
    out = {}
    for rid, _, repo, types, k, q in reqs:
        q = np.asarray(q, dtype=np.float32).astype(np.float64)
        scored = []
        for cu, du, crepo, ctype, _, _, v in chunks:
            if (repo is None or crepo == repo) and (types is None or ctype in types):
                v32 = np.asarray(v, dtype=np.float32).astype(np.float64)
                scored.append((-float(np.dot(q, v32)), cu, du))
        scored.sort()
        best = {}
        for s, cu, du in scored[:min(50, 3 * k)]:
            best.setdefault(du, (s, cu))
        out[rid] = [cu for s, cu in sorted(best.values())[:k]]
    return out


def run(cdf, rdf, recall=None):
    got = {}
    for r in S.finish(S.dense_candidates(rdf, cdf, recall), cdf).orderBy("request_id", "rank").collect():
        got.setdefault(r.request_id, []).append(r.chunk_uid)
    return got


def test_search_equals_brute_force(spark):
    chunks, _, reqs, cdf, rdf = make_inputs(spark)
    assert run(cdf, rdf) == brute(chunks, reqs)


def test_all_cells_equal_exact_search(spark):
    chunks, _, reqs, cdf, rdf = make_inputs(spark)
    assert run(cdf, rdf, recall=1.0) == brute(chunks, reqs)


def test_few_cells_keep_most_hits(spark):
    chunks, _, reqs, cdf, rdf = make_inputs(spark)
    want, got = brute(chunks, reqs), run(cdf, rdf, recall=0.9)
    found = sum(len(set(got.get(r, [])) & set(v)) for r, v in want.items())
    assert found / sum(len(v) for v in want.values()) >= 0.85


def test_whole_hybrid_search(spark, sf_small):
    """Every request's list: both legs scored in plain Python, fused 0.6 to 0.4, best chunk per document."""
    chunks, postings, vectors, asking, valid = documents._dense_inputs(spark, sf_small)
    vector = {row["chunk_uid"]: np.asarray(row["dense_vector"], float) for row in vectors.collect()}
    about = {row["chunk_uid"]: row for row in chunks.drop("chunk_text").collect()}
    terms = {}
    for row in postings.collect():
        terms.setdefault(row["chunk_uid"], {})[row["slot"]] = row["weight"]
    words = {}
    for row in sparse_vectors(valid, "request_id", "query_text").collect():
        words.setdefault(row["request_id"], {})[row["slot"]] = row["weight"]
    want = {}
    for ask in asking.collect():
        inside = [uid for uid, chunk in about.items() if (ask["repo"] is None or ask["repo"] == chunk["repo"])
                  and (ask["doc_types"] is None or chunk["doc_type"] in ask["doc_types"])]
        dense = {uid: float((vector[uid] * np.asarray(ask["dense_vector"], float)).sum()) for uid in inside}
        own = words[ask["request_id"]]
        sparse = {uid: sum(n * terms[uid].get(slot, 0) for slot, n in own.items()) for uid in inside
                  if own.keys() & terms.get(uid, {}).keys()}
        most, fused = min(50, 3 * ask["top_k"]), {}
        for leg, weight in ((dense, 0.6), (sparse, 0.4)):
            for uid in sorted(leg, key=lambda uid: (-leg[uid], uid))[:most]:
                fused[uid] = fused.get(uid, 0) + weight * (0.5 + np.arctan(leg[uid]) / np.pi)
        best = {}
        for uid in sorted(fused, key=lambda uid: (-round(fused[uid], 12), uid))[:most]:
            best.setdefault(about[uid]["doc_uid"], round(fused[uid], 9))
        want[ask["request_id"]] = sorted(best.values(), reverse=True)[:ask["top_k"]]
    got = {}
    for row in documents.hybrid_search(spark, sf_small).orderBy("request_id", "rank").collect():
        got.setdefault(row["request_id"], []).append(round(row["score"], 9))
    assert got == {k: v for k, v in want.items() if v} and got


def test_only_the_best_rows_of_a_block_leave_it(spark, monkeypatch):
    """A word that every made-up chunk has does not make a row for every pair."""
    chunks = spark.range(300).selectExpr("concat('D', id) AS chunk_uid", "concat('D', id) AS doc_uid", "'r' AS repo", "'PR' AS doc_type",
                                         "concat('mail ', id) AS chunk_text")
    valid = spark.range(40).selectExpr("id AS request_id", "'mail' AS query_text", "CAST(NULL AS string) AS repo",
                                       "CAST(NULL AS array<string>) AS doc_types", "2 AS top_k")
    seen = []
    monkeypatch.setattr(S, "_top_prefetch", lambda scored: seen.append(scored) or scored)
    S.sparse_candidates(valid, sparse_vectors(chunks, "chunk_uid", "chunk_text"), chunks.drop("chunk_text"))
    found = seen[0].collect()
    assert len(found) == 40 * 6
    assert {row["chunk_uid"] for row in found} == {"D0", "D1", "D10", "D100", "D101", "D102"}


def test_chunks_are_never_broadcast(spark, sf_small):
    _, _, vectors, asking, _ = documents._dense_inputs(spark, sf_small)
    for frame in (vectors, asking):
        assert "Broadcast" not in frame._jdf.queryExecution().executedPlan().toString()
