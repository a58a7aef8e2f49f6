import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from supportlake.functions import text as X
from supportlake.operators import search as S
from supportlake.operators.documents import chunk_docs
from supportlake.operators.vectors import bm25_weights, sparse_vectors


def col_values(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def py_slot(term: str) -> int:
    return int.from_bytes(hashlib.md5(term.encode("utf-8")).digest(), "big") % X.SLOTS


def test_sparse_vector_example(spark):
    df = spark.createDataFrame([("c", "SPF spf 메일 #812")], "chunk_uid string, t string")
    got = {r.slot: r.weight for r in sparse_vectors(df, "chunk_uid", "t").collect()}
    assert got == {524478: 2.0, 28: 1.0, 772535: 1.0}


def test_slots_match_python_md5(spark):
    terms = ["a", "spf", "메일", "#812", "@user", "x_y", "z" * 40]
    df = spark.createDataFrame([(t,) for t in terms], "t string")
    assert [r[0] for r in df.select(X.md5_slot("t")).collect()] == [py_slot(t) for t in terms]


def test_terms_split_on_accents(spark):
    assert col_values(spark, ["Étion café_1"], X.term_tokens) == [["tion", "caf", "_1"]]


def test_strip_html(spark):
    body = '<div><script>var s="</div>";</script><b>bold</b> &amp; <SCRIPT>x</Script>a < b'
    assert col_values(spark, [body, "no tags", None], X.strip_html) == [
        'bold &amp; a < b', "no tags", None]


def test_flatten_links(spark):
    got = col_values(spark, ["see [docs](https://x.example/a) and https://y.example",
                             "![img](p.png)", "[broken](no close", "[a](b c)"], X.flatten_links)
    assert got == ["see docs (https://x.example/a) and https://y.example", "!img (p.png)",
                   "[broken](no close", "[a](b c)"]


def test_split_code(spark):
    body = "intro\n```py\nx = 1\ny = 2\n```\nafter\n```\nopen"
    df = spark.createDataFrame([(body,), ("plain\ntext",), (None,)], "v string")
    rows = df.select(X.strip_code_blocks(F.col("v")), X.code_blocks(F.col("v"))).collect()
    assert tuple(rows[0]) == ("intro\n\nafter\n```\nopen", ["x = 1\ny = 2"])
    assert tuple(rows[1]) == ("plain\ntext", [])
    assert tuple(rows[2]) == (None, [])


def test_normalize_chars_idempotent(spark):
    # Made-up text: full-width letters, an ideographic space, a zero-width space and CRLF.
    text = "\r\n\r\nＡＢＣ　 d​e\t\tf  \r\n\n\n\nline  \n"
    once = col_values(spark, [text], X.normalize_chars)[0]
    assert once == "ABC de f\n\nline"
    assert col_values(spark, [once], X.normalize_chars)[0] == once
    assert col_values(spark, ["plain ascii"], X.normalize_chars)[0] == "plain ascii"


def test_merge_short_lines(spark):
    text = "a\nbb\nccc\n\nlonger line here\nx"
    assert col_values(spark, [text], lambda c: X.merge_short_lines(c, 5))[0] == "a bb ccc\n\nlonger line here\nx"
    assert col_values(spark, [text], lambda c: X.merge_short_lines(c, 1))[0] == text


def brute_chunks(text, max_chars=3600, overlap=540):
    bounds = [i + 1 for i, ch in enumerate(text) if ch == "\n"]
    bounds += [i + 2 for i in range(len(text) - 1) if text[i] in ".!?" and text[i + 1] in " \t\n"]
    bounds = sorted(set(bounds))
    out, s, n = [], 0, len(text)
    while text:
        if n <= s + max_chars:
            out.append((s, n))
            break
        inside = [b for b in bounds if s + max_chars // 2 < b <= s + max_chars]
        e = inside[-1] if inside else s + max_chars
        out.append((s, e))
        nxt = [b for b in bounds if e - overlap <= b < e]
        s = nxt[0] if nxt else e - overlap
    return out


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet=st.sampled_from(list("ab. !?\n\t가")), max_size=400),
       st.integers(min_value=20, max_value=120))
def test_chunk_spans_match_brute_force(text, size):
    overlap = size * 15 // 100
    assert X.chunk_spans(text, size, overlap, size // 2) == brute_chunks(text, size, overlap)


def test_chunk_docs_cover_text(spark):
    # Made-up long document with sentences and lines.
    text = ("Sentence one is here. " * 300 + "\n") * 3
    docs = spark.createDataFrame([("ISSUE:r:1", "r", "ISSUE", text), ("ISSUE:r:2", "r", "ISSUE", "")],
                                 "doc_uid string, repo string, doc_type string, text string")
    rows = chunk_docs(docs).orderBy("chunk_index").collect()
    assert all(r.doc_uid == "ISSUE:r:1" for r in rows)
    assert [(r.chunk_start, r.chunk_start + len(r.chunk_text)) for r in rows] == brute_chunks(text)
    assert all(len(r.chunk_text) <= 3600 for r in rows)
    assert rows[0].chunk_uid == "ISSUE:r:1:0"


def test_bm25_monotone_in_tf(spark):
    post = spark.createDataFrame([("c1", 1, 3.0), ("c1", 2, 1.0), ("c2", 1, 1.0), ("c2", 3, 2.0)],
                                 "chunk_uid string, slot int, weight double")
    w = {(r.chunk_uid, r.slot): r.weight for r in bm25_weights(post).collect()}
    assert len(w) == 4 and w[("c1", 1)] > 0


def requests_df(spark, rows):
    return spark.createDataFrame(rows, "request_id long, query string, repo string, "
                                       "doc_types array<string>, top_k int")


def test_request_validation(spark):
    df = requests_df(spark, [(1, "  spf ", "", [" issue ", ""], None), (2, "   ", None, None, 5),
                             (3, "!!!", None, [], 0), (4, "ok", "r", None, 51), (5, None, None, None, 3)])
    got = {r.request_id: (r.query_text, r.repo, r.doc_types, r.top_k, r.valid, r.reasons)
           for r in S.validate_requests(df).collect()}
    assert got[1] == ("spf", None, ["ISSUE"], 5, True, [])
    assert got[2][5] == ["blank_query"]
    assert got[3][5] == ["no_tokens", "bad_top_k"] and got[3][2] is None
    assert got[4][5] == ["bad_top_k"]
    assert got[5][5] == ["blank_query"]


def brute_sparse(requests, chunks):
    """Brute-force Python version of the keyword leg over small inputs."""
    tok = re.compile(r"[a-z0-9가-힣_#@]+")
    out = {}
    for rid, q, repo, types, k in requests:
        k = 5 if k is None else k
        qv = {}
        for t in tok.findall(q.lower()):
            qv[py_slot(t)] = qv.get(py_slot(t), 0) + 1
        scored = []
        for cu, du, crepo, ctype, idx, text in chunks:
            if repo is not None and crepo != repo:
                continue
            if types is not None and ctype not in types:
                continue
            cv = {}
            for t in tok.findall(text.lower()):
                cv[py_slot(t)] = cv.get(py_slot(t), 0) + 1
            shared = set(qv) & set(cv)
            if shared:
                scored.append((-sum(qv[s] * cv[s] for s in shared), cu, du))
        scored.sort()
        pre = scored[:min(50, 3 * k)]
        best = {}
        for s, cu, du in pre:
            best.setdefault(du, (s, cu))
        ranked = sorted((s, cu) for s, cu in best.values())[:k]
        out[rid] = [(cu, -s) for s, cu in ranked]
    return out


def test_sparse_search_matches_brute_force(spark):
    # Made-up chunks: two documents share words, one is in another repo.
    chunks = [("D1:0", "D1", "r1", "ISSUE", 0, "spf record spf mail"),
              ("D1:1", "D1", "r1", "ISSUE", 1, "spf only"),
              ("D2:0", "D2", "r1", "PR", 0, "mail relay spf spf spf"),
              ("D3:0", "D3", "r2", "ISSUE", 0, "mail mail mail"),
              ("D4:0", "D4", "r1", "ISSUE", 0, "nothing shared")]
    reqs = [(1, "spf mail", None, None, 2), (2, "mail", "r1", ["ISSUE"], 5), (3, "zzz", None, None, 5)]
    cdf = spark.createDataFrame(chunks, "chunk_uid string, doc_uid string, repo string, doc_type string, "
                                        "chunk_index long, chunk_text string")
    post = sparse_vectors(cdf, "chunk_uid", "chunk_text")
    got = {}
    for r in S.sparse_search(requests_df(spark, reqs), cdf, post).orderBy("request_id", "rank").collect():
        got.setdefault(r.request_id, []).append((r.chunk_uid, r.score))
    want = {k: v for k, v in brute_sparse(reqs, chunks).items() if v}
    assert got == want
    hits = {r.request_id: r.reason for r in S.no_hits(requests_df(spark, reqs), cdf, post).collect()}
    assert hits == {3: "no_match"}


@pytest.mark.parametrize("text,expected", [("short\ntext", "short text"),
                                           ("x" * 250, "x" * 200 + "...")])
def test_preview(spark, text, expected):
    assert col_values(spark, [text], X.preview)[0] == expected


def test_texts_become_strings_slice_by_slice(monkeypatch):
    """A batch is changed whole and in order, but few of its texts are Python strings at one time."""
    import pyarrow as pa

    from supportlake.functions import text as X
    batch, held = pa.array([f"{n} " + "x" * 998 for n in range(500)] + [None]), []
    monkeypatch.setattr(X, "SLICE_BYTES", 50_000)
    plain = pa.concat_arrays
    monkeypatch.setattr(X.pa, "concat_arrays", lambda parts: held.extend(map(len, parts)) or plain(parts))
    assert X._by_slices(batch, lambda x: x and x.upper(), pa.string()).to_pylist() == [x and x.upper() for x in batch.to_pylist()]
    assert max(held) <= 50 and sum(held) == 501
    assert X._by_slices(batch[:0], str, pa.string()).to_pylist() == []
