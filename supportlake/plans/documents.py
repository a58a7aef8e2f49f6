"""Document, vector and search jobs over the tracker landings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supportlake.functions import text as X
from supportlake.operators import documents as D
from supportlake.operators import search as S
from supportlake.operators import vectors as V
from supportlake.operators.neighbours import nearest_join
from supportlake.plans.collection import sync_collection
from supportlake.plans.common import DEFAULT_RUN_DATE, lake_of
from supportlake.plans.tracker import silver_frame
from supportlake.session import ensure_checkpoint_dir
from supportlake.sources.lake import VersionedTable, list_dirs
from supportlake.sources.tables import read_landing, read_table

# Minimum line length below which short lines are merged, for the rule's own job.
SHORT_LINE_MIN = 40
DEFAULT_MODEL = "hashed-projection-64"


def _issues(spark, source_dir, upto=None):
    return silver_frame(spark, source_dir, "issue", upto)


def _body_rule(spark: SparkSession, source_dir: str, rule) -> DataFrame:
    return _issues(spark, source_dir).select("issue_id", rule(F.col("body")).alias("text"))


def text_strip_html(spark: SparkSession, source_dir: str) -> DataFrame:
    return _body_rule(spark, source_dir, X.strip_html)


def text_flatten_links(spark: SparkSession, source_dir: str) -> DataFrame:
    return _body_rule(spark, source_dir, X.flatten_links)


def text_nfkc_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    return _body_rule(spark, source_dir, X.normalize_chars)


def text_merge_short_lines(spark: SparkSession, source_dir: str,
                           min_len: int = SHORT_LINE_MIN) -> DataFrame:
    return _body_rule(spark, source_dir, lambda c: X.merge_short_lines(c, min_len))


def text_split_code(spark: SparkSession, source_dir: str) -> DataFrame:
    return _issues(spark, source_dir).select(
        "issue_id", X.strip_code_blocks(F.col("body")).alias("text"),
        X.code_blocks(F.col("body")).alias("code_blocks"))


def _sources(spark: SparkSession, source_dir: str, comments: bool = True) -> DataFrame:
    c = silver_frame(spark, source_dir, "comment") if comments else None
    return D.doc_sources(_issues(spark, source_dir), silver_frame(spark, source_dir, "pull"), c)


def text_strip_emoji(spark: SparkSession, source_dir: str) -> DataFrame:
    return _sources(spark, source_dir).select("doc_uid", "doc_type",
                                              X.strip_decoration(F.col("body")).alias("text"))


def text_markdown(spark: SparkSession, source_dir: str) -> DataFrame:
    return _sources(spark, source_dir).select("doc_uid", "doc_type",
                                              X.normalize_markdown(F.col("body")).alias("text"))


def compose_text(spark: SparkSession, source_dir: str) -> DataFrame:
    return _sources(spark, source_dir, comments=False).select(
        "doc_uid", "doc_type", X.compose_text("doc_type", "title", "body").alias("text"))


def docs_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold documents: one cleaned text per issue, pull request and comment thread."""
    lake = lake_of(spark, source_dir)
    target = lake.path("gold", "documents")
    D.build_docs(*[silver_frame(spark, source_dir, entity) for entity in ("issue", "pull", "comment")]) \
        .write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


# ---------------------------------------------------------------- chunks and vectors

def chunks_frame(spark: SparkSession, source_dir: str, upto: date | None = None) -> DataFrame:
    texts = D.raw_doc_texts(_issues(spark, source_dir, upto),
                            silver_frame(spark, source_dir, "pull", upto))
    return D.chunk_docs(texts)


def doc_chunks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chunks of issue and pull-request texts, written to the gold chunk table."""
    lake = lake_of(spark, source_dir)
    target = lake.path("gold", "chunks")
    chunks_frame(spark, source_dir).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def sparse_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    return V.sparse_vectors(chunks_frame(spark, source_dir), "chunk_uid", "chunk_text") \
        .select("chunk_uid", "slot", "weight")


def bm25_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    # The postings feed four aggregates and joins; compute them once.
    return V.bm25_weights(sparse_vectors(spark, source_dir).checkpoint(eager=True))


def _requests(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "search_requests")


def dense_embed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dense vectors of every chunk and every search request (kind, id, dense_vector)."""
    chunks = V.embed(chunks_frame(spark, source_dir), "chunk_uid", "chunk_text") \
        .select(F.lit("chunk").alias("kind"), F.col("chunk_uid").alias("id"), "dense_vector")
    valid = S.validate_requests(_requests(spark, source_dir))
    reqs = V.embed(valid.select(F.col("request_id").cast("string").alias("rid"),
                                F.coalesce("query_text", F.lit("")).alias("query_text")),
                   "rid", "query_text") \
        .select(F.lit("request").alias("kind"), F.col("rid").alias("id"), "dense_vector")
    return chunks.unionByName(reqs)


# First sync date of the incremental vector sync; the second is the newest landing.
SYNC_FROM = date(2025, 6, 30)


def _hashed(spark, source_dir, upto):
    return V.with_hash(chunks_frame(spark, source_dir, upto)).select("chunk_uid", "content_hash",
                                                                     "chunk_text", "doc_uid", "repo",
                                                                     "doc_type", "chunk_index")


def vector_sync_plan(spark: SparkSession, source_dir: str, d1: date = SYNC_FROM,
                     d2: date | None = None, model: str = DEFAULT_MODEL,
                     prev_model: str | None = None) -> DataFrame:
    prev = _hashed(spark, source_dir, d1).withColumn("model", F.lit(prev_model or model))
    cur = _hashed(spark, source_dir, d2)
    return V.plan_sync(prev, cur, model, prev_model)


def vector_sync(spark: SparkSession, source_dir: str, d1: date = SYNC_FROM,
                d2: date | None = None, model: str = DEFAULT_MODEL,
                encoder: V.Encoder | None = None) -> DataFrame:
    """Sync the vector collection to the landings up to ``d2`` and return its state, one row per chunk.

    It starts from the newest state stored between ``d1`` and ``d2``; without one, ``d1`` is synced first. ``d2``
    defaults to the newest landing date. Repeating a sync embeds nothing and changes no state.
    """
    d2 = d2 or max(read_landing(spark, source_dir, entity).agg(F.max("ingest_date")).first()[0] or d1
                   for entity in ("issue", "pull"))
    lake = lake_of(spark, source_dir)
    ensure_checkpoint_dir(spark)
    root = lake.path("state", "vector_sync")

    def state_of(day: date) -> VersionedTable:
        return VersionedTable(spark, f"{root}/synced={day.isoformat()}")

    def sync(day: date, previous: DataFrame | None) -> DataFrame:
        # Compared, embedded and stored below: the landings are parsed once.
        current = _hashed(spark, source_dir, day).checkpoint(eager=True)
        if previous is None:
            previous = current.where("false").select("chunk_uid", "content_hash", F.lit(model).alias("model"),
                                                     F.lit(day).alias("synced_on"))
        plan = V.plan_sync(previous, current, model).checkpoint(eager=True)
        sync_collection(lake, "vector_collection", current, model, day, encoder)
        return state_of(day).merge(V.sync_state(plan, previous, model, day), lambda _, new: new) \
            if state_of(day).current_version() is None or not plan.where("status <> 'unchanged'").isEmpty() else previous

    stored = [date.fromisoformat(name.removeprefix("synced=")) for name in list_dirs(spark, root) if name.startswith("synced=")]
    known = [day for day in stored if d1 <= day <= d2 and state_of(day).current_version() is not None]
    previous = state_of(max(known)).read() if known else sync(d1, None)
    return sync(d2, previous)


#: Name of the offline encoder's vectors in the knowledge index.
INDEX_MODEL = "hashed-projection-1024"


def knowledge_index(spark: SparkSession, source_dir: str, model: str = INDEX_MODEL, encoder: V.Encoder | None = None,
                    run_date: date = DEFAULT_RUN_DATE) -> DataFrame:
    """The search collection over issues, pull requests and comment threads: chunks with sparse and dense vectors.

    Writes the gold documents and their chunks, embeds only texts that the model has not seen, and
    brings the collection in line with the chunks. Name the model anew when another encoder is given.
    """
    lake = lake_of(spark, source_dir)
    target = lake.path("gold", "document_chunks")
    V.with_hash(D.chunk_docs(docs_build(spark, source_dir), keep_empty=True)).write.mode("overwrite").parquet(target)
    index = sync_collection(lake, "knowledge_index", spark.read.parquet(target).drop("chunk_start"), model, run_date,
                            encoder or V.hashed_projection_encoder(1024))
    return index.select("chunk_uid", "doc_uid", "doc_type", "repo", "chunk_index", "chunk_text", "sparse_vector", "dense_vector")


# ---------------------------------------------------------------- search

def search_request_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.validate_requests(_requests(spark, source_dir))


def _search_inputs(spark: SparkSession, source_dir: str):
    chunks = chunks_frame(spark, source_dir).checkpoint(eager=True)
    postings = V.sparse_vectors(chunks, "chunk_uid", "chunk_text")
    return chunks, postings


def sparse_search(spark: SparkSession, source_dir: str) -> DataFrame:
    chunks, postings = _search_inputs(spark, source_dir)
    return S.sparse_search(_requests(spark, source_dir), chunks, postings)


def search_no_hits(spark: SparkSession, source_dir: str) -> DataFrame:
    chunks, postings = _search_inputs(spark, source_dir)
    return S.no_hits(_requests(spark, source_dir), chunks, postings)


def _dense_inputs(spark: SparkSession, source_dir: str):
    chunks, postings = _search_inputs(spark, source_dir)
    vectors = V.embed(chunks, "chunk_uid", "chunk_text").join(
        chunks.select("chunk_uid", "doc_uid", "repo", "doc_type").hint("merge"), "chunk_uid")
    valid = S.validate_requests(_requests(spark, source_dir)).where("valid")
    return chunks, postings, vectors, V.embed(valid, "request_id", "query_text").join(valid.hint("merge"), "request_id"), valid


def dense_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """Semantic leg: the exact best chunks by inner product."""
    chunks, _, vectors, asking, _ = _dense_inputs(spark, source_dir)
    return S.finish(S.dense_candidates(asking, vectors), chunks)


def approx_dense_search(spark: SparkSession, source_dir: str, recall: float = 0.9) -> DataFrame:
    """Dense search that visits only nearby cells: as many as finding the share ``recall`` of the hits takes."""
    chunks, _, vectors, asking, _ = _dense_inputs(spark, source_dir)
    return S.finish(S.dense_candidates(asking, vectors, recall), chunks)


def hybrid_search(spark: SparkSession, source_dir: str, rescale: str | None = "arctan") -> DataFrame:
    """Dense and keyword legs fused 0.6 / 0.4, best chunk per document, top k."""
    chunks, postings, vectors, asking, valid = _dense_inputs(spark, source_dir)
    sparse = S.sparse_candidates(valid, postings, chunks.select("chunk_uid", "doc_uid", "repo", "doc_type"))
    return S.finish(S.fuse(S.dense_candidates(asking, vectors), sparse, rescale=rescale), chunks)


def similar_resolved_issues(spark: SparkSession, source_dir: str, k: int = 3, recall: float | None = 0.95) -> DataFrame:
    """For every open issue the ``k`` most similar closed ones with their days to close, so that known solutions are found.

    Issues without a term are left out. ``recall`` is the share of the exact rows to aim at; None finds all.
    """
    text = F.concat(F.coalesce("title", F.lit("")), F.lit("\n"), F.coalesce("body", F.lit("")))
    issues = _issues(spark, source_dir).select("issue_id", "state", "lead_time", text.alias("text")) \
        .where(F.size(X.term_tokens("text")) > 0).checkpoint(eager=True)
    vectors = V.embed(issues, "issue_id", "text").join(issues.select("issue_id", "state"), "issue_id") \
        .select(F.col("issue_id").alias("id"), F.col("dense_vector").alias("vector"), "state").checkpoint(eager=True)
    found = nearest_join(vectors.where("state = 'OPEN'"), vectors.where("state = 'CLOSED'"), k, recall)
    closed = issues.select(F.col("issue_id").alias("found_id"), F.col("lead_time").alias("days_to_close"))
    return found.join(closed, "found_id").select(F.col("id").alias("issue_id"), "rank", F.col("found_id").alias("similar_issue_id"),
                                                 F.col("score").alias("similarity"), "days_to_close")
