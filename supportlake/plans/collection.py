"""The vector collection: chunks with their vectors, kept equal to the current chunks at the least cost.

Vectors are stored by the hash of their text and the model, so a text is embedded
once, whichever chunks carry it. The collection is cut into buckets by document,
and a sync rewrites only the buckets in which a chunk is new, changed or gone.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supportlake.operators import vectors as V
from supportlake.session import ensure_checkpoint_dir
from supportlake.sources.lake import Lake, list_dirs, path_exists, stored_rows, write_partitions

BUCKETS = 32


def text_vectors(lake: Lake, chunks: DataFrame, model: str, encoder: V.Encoder | None) -> DataFrame:
    """Sparse and dense vectors per ``content_hash``; texts that ``model`` has not embedded yet are embedded and added."""
    ensure_checkpoint_dir(lake.spark)
    path = lake.path("state", "text_vectors")
    wanted = chunks.groupBy("content_hash").agg(F.min("chunk_uid").alias("chunk_uid"))
    if path_exists(lake.spark, f"{path}/_SUCCESS"):
        known = lake.spark.read.parquet(path).where(F.col("model") == model)
        wanted = wanted.join(known.select("content_hash"), "content_hash", "left_anti")
    wanted = wanted.checkpoint(eager=True)
    if not wanted.isEmpty():
        texts = chunks.join(wanted, ["content_hash", "chunk_uid"], "left_semi").select("content_hash", "chunk_text")
        sparse = V.sparse_vectors(texts, "content_hash", "chunk_text").groupBy("content_hash").agg(
            F.sort_array(F.collect_list(F.struct("slot", "weight"))).alias("sparse_vector"))
        new = V.embed(texts, "content_hash", "chunk_text", encoder).join(sparse, "content_hash", "left")
        none = F.array().cast("array<struct<slot:int,weight:double>>")
        (new.select("content_hash", F.coalesce("sparse_vector", none).alias("sparse_vector"), "dense_vector",
                    F.lit(model).alias("model")).write.mode("append").partitionBy("model").parquet(path))
    return lake.spark.read.parquet(path).where(F.col("model") == model).drop("model")


def read_collection(lake: Lake, name: str) -> DataFrame | None:
    """The stored collection, or None before its first sync."""
    path = lake.path("gold", name)
    written = any(folder.startswith("bucket=") for folder in list_dirs(lake.spark, path))
    return stored_rows(lake.spark.read.parquet(path)) if written else None


def sync_collection(lake: Lake, name: str, chunks: DataFrame, model: str, synced_on: date,
                    encoder: V.Encoder | None = None) -> DataFrame:
    """Make the gold table ``name`` hold exactly ``chunks``, each with its vectors, and return it.

    ``chunks`` has chunk_uid, doc_uid, repo, doc_type, chunk_index, chunk_text and content_hash.
    The sync state of a chunk is kept in its row: content_hash, model and synced_on, the day
    on which it was last embedded. Without changes nothing is written.
    """
    chunks = chunks.withColumn("bucket", F.pmod(F.xxhash64("doc_uid"), F.lit(BUCKETS)).cast("int"))
    stored = read_collection(lake, name)
    if stored is None:
        none = chunks.where("false").withColumns({"model": F.lit(model), "synced_on": F.lit(synced_on)})
        stored = none.withColumns({"sparse_vector": F.lit(None).cast("array<struct<slot:int,weight:double>>"),
                                   "dense_vector": F.lit(None).cast("array<float>")})
    state = stored.select("chunk_uid", F.col("bucket").alias("old_bucket"), F.col("content_hash").alias("old_hash"),
                          F.col("model").alias("old_model"), F.col("synced_on").alias("old_date"))
    # Stored first, as the table that is read here is written below.
    plan = chunks.select("chunk_uid", "bucket", "content_hash").join(state, "chunk_uid", "full").select(
        "chunk_uid", F.coalesce("bucket", "old_bucket").alias("bucket"), "old_date",
        ((F.col("content_hash").eqNullSafe(F.col("old_hash"))) & (F.col("old_model") == model)).alias("same")).checkpoint(eager=True)
    touched = plan.where(~F.coalesce("same", F.lit(False))).select("bucket").distinct().checkpoint(eager=True)
    if not touched.isEmpty():
        dated = plan.select("chunk_uid", F.when(F.col("same"), F.col("old_date")).otherwise(F.lit(synced_on)).alias("synced_on"))
        # At most BUCKETS rows.
        rows = chunks.join(F.broadcast(touched), "bucket", "left_semi").join(dated, "chunk_uid").join(
            text_vectors(lake, chunks, model, encoder), "content_hash")
        write_partitions(rows.withColumn("model", F.lit(model)), lake.path("gold", name), ["bucket"], processed=touched)
    synced = read_collection(lake, name)
    return stored if synced is None else synced
