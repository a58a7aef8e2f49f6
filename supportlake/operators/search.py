"""Batch hybrid search: a table of requests against a table of chunks.

Both legs compare blocks of requests with blocks of chunks, and only the best few
rows of a block leave its task. The sparse leg adds up the terms that a request and
a chunk share, the dense leg multiplies vectors; the approximate leg does so within
nearby cells. Each leg keeps a per-request top-k, the legs are fused, and
the chunk text is joined on last.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supportlake.functions.text import preview, term_tokens
from supportlake.operators.common import top_n_per_group
from supportlake.operators.neighbours import Scopes, best_pairs, in_cells, join_blocks, leading
from supportlake.operators.vectors import sparse_vectors

DEFAULT_TOP_K = 5
MAX_TOP_K = 50
MAX_PREFETCH = 50
WEIGHTS = (0.6, 0.4)


def validate_requests(requests: DataFrame) -> DataFrame:
    """Normalised requests with ``valid`` and the ``reasons`` a request is rejected."""
    text = F.regexp_replace(F.col("query"), r"^[ \t\n\r]+|[ \t\n\r]+\z", "")
    types = F.filter(F.transform(F.col("doc_types"), lambda x: F.upper(F.trim(x))),
                     lambda x: x.isNotNull() & (x != F.lit("")))
    out = requests.select(
        "request_id", text.alias("query_text"),
        F.when(F.col("repo") != F.lit(""), F.col("repo")).alias("repo"),
        F.when(F.size(types) > 0, types).alias("doc_types"),
        F.coalesce(F.col("top_k"), F.lit(DEFAULT_TOP_K)).cast("int").alias("top_k"))
    blank = F.col("query_text").isNull() | (F.col("query_text") == F.lit(""))
    reasons = F.array_compact(F.array(
        F.when(blank, F.lit("blank_query")),
        F.when(~blank & (F.size(term_tokens("query_text")) == 0), F.lit("no_tokens")),
        F.when((F.col("top_k") < 1) | (F.col("top_k") > MAX_TOP_K), F.lit("bad_top_k"))))
    return out.withColumn("reasons", reasons).withColumn("valid", F.size("reasons") == 0) \
        .select("request_id", "query_text", "repo", "doc_types", "top_k", "valid", "reasons")


def prefetch(top_k: Column) -> Column:
    return F.least(F.lit(MAX_PREFETCH), top_k * 3)


def in_scope(req_repo: Column, req_types: Column, repo: Column, doc_type: Column) -> Column:
    return ((req_repo.isNull() | (repo == req_repo))
            & (req_types.isNull() | F.coalesce(F.array_contains(req_types, doc_type), F.lit(False))))


def _top_prefetch(scored: DataFrame) -> DataFrame:
    """Best ``prefetch`` chunks per request (score desc, chunk_uid asc)."""
    top = top_n_per_group(scored, ["request_id"], [F.col("score").desc(), F.col("chunk_uid").asc()],
                          MAX_PREFETCH, "_r")
    return top.where(F.col("_r") <= F.col("_prefetch")).drop("_r")


def _scopes(asked: pd.DataFrame, base: pd.DataFrame) -> Scopes:
    """Requests of a block by scope, with the chunks of the block in it."""
    repo, kind = base["_repo"].to_numpy(), base["_type"].to_numpy().astype(str)
    members: dict[tuple, list[int]] = {}
    for row, (name, types) in enumerate(zip(asked["_qrepo"], asked["_qtypes"])):
        scope = name if isinstance(name, str) else None, None if types is None else tuple(sorted(set(types)))
        members.setdefault(scope, []).append(row)
    found = []
    for (name, types), rows in members.items():
        inside = np.ones(len(base), bool) if name is None else repo == name
        found.append((np.asarray(rows), inside if types is None else inside & np.isin(kind, types)))
    return found


#: Columns that each leg returns.
_CANDIDATES = "request_id long, chunk_uid string, doc_uid string, _prefetch int, top_k int, score double"


def _candidates(asked: pd.DataFrame, base: pd.DataFrame, rows: np.ndarray, columns: np.ndarray, scores: np.ndarray) -> pd.DataFrame:
    out = asked[["request_id", "_prefetch", "top_k"]].iloc[rows].reset_index(drop=True)
    return out.assign(chunk_uid=base["chunk_uid"].to_numpy()[columns], doc_uid=base["doc_uid"].to_numpy()[columns], score=scores)


def _asking(valid: DataFrame, *more: Column) -> DataFrame:
    return valid.select("request_id", F.col("repo").alias("_qrepo"), F.col("doc_types").alias("_qtypes"), "top_k",
                        prefetch(F.col("top_k")).alias("_prefetch"), *more)


def _shared_terms(asked: pd.DataFrame, base: pd.DataFrame) -> pd.DataFrame:
    """The best chunks of a block for each request, by the terms they share."""
    base = base.sort_values("chunk_uid", ignore_index=True)
    slots = np.concatenate(base["_slots"].to_list()).astype(np.int64)
    chunk = np.repeat(np.arange(len(base)), base["_slots"].str.len())
    # Chunks and weights of each slot; a slot that a chunk has twice counts twice.
    pairs, inverse = np.unique(slots * len(base) + chunk, return_inverse=True)
    weights = np.bincount(inverse, np.concatenate(base["_weights"].to_list()))
    slots, chunk = np.divmod(pairs, len(base))
    rows, columns, scores = [np.zeros(0, int)], [np.zeros(0, int)], [np.zeros(0)]
    for members, inside in _scopes(asked, base):
        for row in members.tolist():
            found = np.zeros(len(base))
            own = asked["_qslots"].iat[row]
            for low, high, weight in zip(np.searchsorted(slots, own), np.searchsorted(slots, own, "right"), asked["_qweights"].iat[row]):
                found[chunk[low:high]] += weight * weights[low:high]
            found *= inside
            near = leading(found, int(asked["_prefetch"].iat[row]))
            near = near[found[near] > 0]
            best = near[np.argsort(-found[near], kind="stable")[:int(asked["_prefetch"].iat[row])]]
            rows.append(np.full(len(best), row))
            columns.append(best)
            scores.append(found[best])
    return _candidates(asked, base, np.concatenate(rows), np.concatenate(columns), np.concatenate(scores))


def sparse_candidates(valid: DataFrame, postings: DataFrame, meta: DataFrame) -> DataFrame:
    """(request_id, chunk_uid, doc_uid, score, _prefetch, top_k) by sparse inner product.

    ``postings``: (chunk_uid, slot, weight) with weights above 0; ``meta``: (chunk_uid, doc_uid, repo, doc_type).
    """
    terms = sparse_vectors(valid, "request_id", "query_text")
    vectors = terms.groupBy("request_id").agg(F.collect_list("slot").alias("_qslots"), F.collect_list("weight").alias("_qweights"))
    # At most one row per slot, of which there are a million.
    asked_for = F.broadcast(terms.select("slot").distinct())
    chunks = (postings.join(asked_for, "slot", "left_semi").join(meta.hint("merge"), "chunk_uid")
              .groupBy("chunk_uid", "doc_uid", F.col("repo").alias("_repo"), F.col("doc_type").alias("_type"))
              .agg(F.collect_list("slot").alias("_slots"), F.collect_list("weight").alias("_weights")))
    asking, chunks = in_cells(_asking(valid).join(vectors.hint("merge"), "request_id"), chunks, "_qslots", "_slots", None, None)
    return _top_prefetch(join_blocks(asking, chunks, _shared_terms, _CANDIDATES))


def finish(cands: DataFrame, chunks: DataFrame) -> DataFrame:
    """Each document's best candidate, then the top_k documents, with previews."""
    best = top_n_per_group(cands, ["request_id", "doc_uid"],
                           [F.col("score").desc(), F.col("chunk_uid").asc()], 1, "_d") \
        .where(F.col("_d") == 1)
    ranked = top_n_per_group(best, ["request_id"], [F.col("score").desc(), F.col("chunk_uid").asc()],
                             MAX_TOP_K, "rank").where(F.col("rank") <= F.col("top_k"))
    # Of the texts only the previews travel.
    c = chunks.select("chunk_uid", "repo", "doc_type", "chunk_index", preview("chunk_text").alias("preview"))
    return ranked.join(c.hint("merge"), "chunk_uid").select(
        "request_id", F.col("rank").cast("int"), "chunk_uid", "doc_uid", "repo", "doc_type",
        "chunk_index", "score", "preview")


def sparse_search(requests: DataFrame, chunks: DataFrame, postings: DataFrame) -> DataFrame:
    """Keyword leg for every valid request."""
    valid = validate_requests(requests).where("valid")
    meta = chunks.select("chunk_uid", "doc_uid", "repo", "doc_type")
    return finish(sparse_candidates(valid, postings, meta), chunks)


# ---------------------------------------------------------------- dense leg

def dense_candidates(valid_vectors: DataFrame, chunk_vectors: DataFrame, recall: float | None = None) -> DataFrame:
    """(request_id, chunk_uid, doc_uid, score, _prefetch, top_k): the best chunks in scope by inner product.

    ``valid_vectors`` are requests with a ``dense_vector``, ``chunk_vectors`` chunks with theirs. The result is
    exact, or with ``recall`` limited to the cells that hold that share of the exact candidates (see ``in_cells``).
    """
    asking = _asking(valid_vectors, F.col("dense_vector").alias("_qv"))
    chunks = chunk_vectors.select("chunk_uid", "doc_uid", F.col("repo").alias("_repo"), F.col("doc_type").alias("_type"), "dense_vector")

    def wanted(asked: pd.DataFrame) -> np.ndarray:
        return asked["_prefetch"].to_numpy()

    def compare(asked: pd.DataFrame, base: pd.DataFrame) -> pd.DataFrame:
        return _candidates(asked, base, *best_pairs(
            np.stack(asked["_qv"].to_list()), np.stack(base["dense_vector"].to_list()), base["chunk_uid"].to_numpy(), wanted(asked),
            _scopes(asked, base)))

    asking, chunks = in_cells(asking, chunks, "_qv", "dense_vector", recall, wanted, _scopes)
    return _top_prefetch(join_blocks(asking, chunks, compare, _CANDIDATES))


def fuse(dense: DataFrame, sparse: DataFrame, weights: tuple[float, float] = WEIGHTS,
         rescale: str | None = "arctan") -> DataFrame:
    """Weighted sum of the two candidate lists; a missing leg adds 0.

    ``rescale='arctan'`` maps each leg's score ``x`` to ``0.5 + atan(x)/pi``
    first, so raw term counts do not swamp unit-vector scores.
    """
    def leg(df: DataFrame, w: float) -> DataFrame:
        s = F.col("score")
        if rescale == "arctan":
            s = F.lit(0.5) + F.atan(s) / F.lit(math.pi)
        return df.select("request_id", "chunk_uid", "doc_uid", "_prefetch", "top_k",
                         (s * F.lit(float(w))).alias("score"))

    both = leg(dense, weights[0]).unionByName(leg(sparse, weights[1]))
    fused = both.groupBy("request_id", "chunk_uid", "doc_uid", "_prefetch", "top_k") \
        .agg(F.sum("score").alias("score"))
    return _top_prefetch(fused)


def scope_exists(valid: DataFrame, chunks: DataFrame) -> DataFrame:
    """request_ids of valid requests with at least one chunk inside their filters.

    Each request shape is matched with equi-joins against the distinct
    (repo, doc_type) pairs of the chunks.
    """
    pairs = chunks.select("repo", "doc_type").distinct()
    r = valid.select("request_id", "repo", "doc_types")
    both = r.where(F.col("repo").isNotNull() & F.col("doc_types").isNotNull()) \
        .select("request_id", "repo", F.explode("doc_types").alias("doc_type")) \
        .join(pairs, ["repo", "doc_type"], "left_semi").select("request_id")
    repo_only = r.where(F.col("repo").isNotNull() & F.col("doc_types").isNull()) \
        .join(pairs.select("repo").distinct(), "repo", "left_semi").select("request_id")
    types_only = r.where(F.col("repo").isNull() & F.col("doc_types").isNotNull()) \
        .select("request_id", F.explode("doc_types").alias("doc_type")) \
        .join(pairs.select("doc_type").distinct(), "doc_type", "left_semi").select("request_id")
    any_chunk = pairs.limit(1).select(F.lit(1).alias("_one"))
    unscoped = r.where(F.col("repo").isNull() & F.col("doc_types").isNull()) \
        .withColumn("_one", F.lit(1)).join(any_chunk, "_one", "left_semi").select("request_id")
    return both.unionByName(repo_only).unionByName(types_only).unionByName(unscoped).distinct()


def no_hits(requests: DataFrame, chunks: DataFrame, postings: DataFrame) -> DataFrame:
    """Valid requests whose keyword leg returns nothing, with the reason.

    A request has a hit as soon as one of its slots occurs in its scope, so slots are
    matched against their distinct (repo, type) pairs and nothing is scored.
    """
    valid = validate_requests(requests).where("valid")
    places = postings.join(chunks.select("chunk_uid", F.col("repo").alias("_repo"), F.col("doc_type").alias("_type")), "chunk_uid") \
        .select("slot", "_repo", "_type").distinct()
    asked = sparse_vectors(valid, "request_id", "query_text").select("request_id", "slot") \
        .join(valid.select("request_id", "repo", "doc_types"), "request_id")
    hits = asked.join(places, "slot").where(in_scope(F.col("repo"), F.col("doc_types"), F.col("_repo"), F.col("_type"))) \
        .select("request_id").distinct()
    scoped = scope_exists(valid, chunks).withColumn("_scoped", F.lit(True))
    missing = valid.join(hits, "request_id", "left_anti").join(scoped, "request_id", "left")
    return missing.select("request_id", "query_text", "repo",
                          F.when(F.col("_scoped"), F.lit("no_match")).otherwise(F.lit("empty_scope"))
                          .alias("reason"))
