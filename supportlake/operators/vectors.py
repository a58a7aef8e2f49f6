"""Sparse and dense vectors of chunks and queries, and incremental vector sync."""

from __future__ import annotations

from datetime import date
from typing import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, StructField, StructType

from supportlake.functions.text import md5_slot, term_tokens


def sparse_vectors(df: DataFrame, key: str, text: str) -> DataFrame:
    """(key, slot, weight): hashed term counts; colliding terms add up."""
    terms = df.select(key, F.explode(term_tokens(text)).alias("_t"))
    return (terms.groupBy(key, md5_slot("_t").alias("slot"))
            .agg(F.count(F.lit(1)).cast("double").alias("weight")))


def bm25_weights(postings: DataFrame, key: str = "chunk_uid", k1: float = 1.2,
                 b: float = 0.75) -> DataFrame:
    """BM25 re-weighting of raw term-count postings.

    Document frequency is one row per slot; the slot space is fixed at
    one million entries, so that table has a proven size bound and is broadcast.
    """
    dl = postings.groupBy(key).agg(F.sum("weight").alias("_dl"))
    stats = dl.agg(F.count(F.lit(1)).alias("_n"), F.avg("_dl").alias("_avgdl")).first()
    n, avgdl = int(stats["_n"]), float(stats["_avgdl"] or 0.0)
    df_slot = postings.groupBy("slot").agg(F.count(F.lit(1)).alias("_df"))
    idf = F.log(F.lit(1.0) + (F.lit(float(n)) - F.col("_df") + F.lit(0.5)) / (F.col("_df") + F.lit(0.5)))
    tf = F.col("weight")
    norm = tf + F.lit(k1) * (F.lit(1.0 - b) + F.lit(b) * F.col("_dl") / F.lit(avgdl if avgdl else 1.0))
    return (postings.join(F.broadcast(df_slot), "slot").join(dl, key)
            .select(key, "slot", (idf * tf * F.lit(k1 + 1.0) / norm).alias("weight")))


# ---------------------------------------------------------------- dense

Encoder = Callable[[list[str]], np.ndarray]


def hashed_projection_encoder(dim: int = 64, seed: int = 7) -> Encoder:
    """A deterministic offline encoder: signed feature hashing of terms, L2-normalised.

    It exercises the batching and storage path without a model service; it
    has no semantic quality.
    """
    import hashlib
    import re

    pattern = re.compile(r"[a-z0-9가-힣_#@]+")
    known: dict[str, tuple[int, float]] = {}

    def place(term: str) -> tuple[int, float]:
        v = int.from_bytes(hashlib.blake2b(term.encode("utf-8"), digest_size=8, key=str(seed).encode()).digest(), "big")
        return v % dim, 1.0 if (v >> 63) & 1 else -1.0

    def encode(texts: list[str]) -> np.ndarray:
        out = np.zeros((len(texts), dim), dtype=np.float32)
        if len(known) > 200_000:
            known.clear()
        for i, t in enumerate(texts):
            for term in pattern.findall((t or "").lower()):
                if term not in known:
                    known[term] = place(term)
                slot, sign = known[term]
                out[i, slot] += sign
            norm = np.linalg.norm(out[i])
            if norm > 0:
                out[i] /= norm
        return out

    return encode


def embed(df: DataFrame, key: str, text: str, encoder: Encoder | None = None,
          batch_size: int = 64, attempts: int = 3, backoff_s: float = 0.5) -> DataFrame:
    """(key, dense_vector) for every row, encoded in batches with retries.

    Batches run inside executors (``mapInPandas``); a failing batch is retried
    ``attempts`` times with linear back-off before the task fails (and Spark
    retries the task).
    """
    enc = encoder or hashed_projection_encoder()
    key_type = df.schema[key].dataType
    schema = StructType([StructField(key, key_type), StructField("dense_vector", ArrayType(FloatType()))])

    def run(batches):
        import time
        for pdf in batches:
            for lo in range(0, len(pdf), batch_size):
                part = pdf.iloc[lo:lo + batch_size]
                texts = [t if isinstance(t, str) else "" for t in part[text].tolist()]
                for attempt in range(attempts):
                    try:
                        vecs = enc(texts)
                        break
                    except Exception:
                        if attempt == attempts - 1:
                            raise
                        time.sleep(backoff_s * (attempt + 1))
                yield pd.DataFrame({key: part[key].values,
                                    "dense_vector": [np.asarray(v, dtype=np.float32).tolist()
                                                     for v in vecs]})

    return df.select(key, text).mapInPandas(run, schema)


# ---------------------------------------------------------------- sync

def with_hash(chunks: DataFrame) -> DataFrame:
    return chunks.withColumn("content_hash", F.sha2(F.col("chunk_text"), 256))


def plan_sync(previous: DataFrame, current: DataFrame, model: str,
              prev_model: str | None = None) -> DataFrame:
    """New, changed, unchanged or deleted per chunk between a sync state and now.

    ``previous`` has (chunk_uid, content_hash[, model]); ``current`` has
    (chunk_uid, content_hash).
    """
    prev = previous.select("chunk_uid", F.col("content_hash").alias("previous_hash"),
                           (F.col("model") if "model" in previous.columns
                            else F.lit(prev_model or model)).alias("_pm"))
    cur = current.select("chunk_uid", F.col("content_hash").alias("current_hash"))
    j = prev.join(cur, "chunk_uid", "full")
    status = (F.when(F.col("previous_hash").isNull(), F.lit("new"))
              .when(F.col("current_hash").isNull(), F.lit("deleted"))
              .when((F.col("previous_hash") != F.col("current_hash")) | (F.col("_pm") != F.lit(model)),
                    F.lit("changed"))
              .otherwise(F.lit("unchanged")))
    return j.select("chunk_uid", status.alias("status"), "previous_hash", "current_hash")


def sync_state(plan: DataFrame, previous_state: DataFrame, model: str, synced_on: date) -> DataFrame:
    """Sync state after a sync: pending chunks stamped ``synced_on``, others keep theirs."""
    prev = previous_state.select("chunk_uid", F.col("synced_on").alias("_prev_on"))
    live = plan.where(F.col("status") != F.lit("deleted")).join(prev, "chunk_uid", "left")
    pending = F.col("status").isin("new", "changed")
    return live.select("chunk_uid", F.col("current_hash").alias("content_hash"),
                       F.lit(model).alias("model"),
                       F.when(pending, F.lit(synced_on).cast("date")).otherwise(F.col("_prev_on"))
                       .alias("synced_on"),
                       pending.alias("embedded"))
