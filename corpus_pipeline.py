"""From raw documents to packed training sequences, stage by stage.

Every stage but the last returns the columns of ``documents``. Each stage is
written as Parquet and read again before the next one starts, so a lost executor
or a failed run costs at most one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from supportlake.llm import packing, quality, secret_scan, shingle_join
from supportlake.llm.tokens import vocabulary
from supportlake.session import work_dir

#: What a secret is replaced with.
MASK = "[SECRET]"


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules accept; the rules are learnt from the labelled ones."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    ensemble = quality.fit_quality(docs, labels, F.col("doc_id").isNotNull())
    return (quality.score_quality(docs, ensemble, out="_quality")
            .where(F.col("_quality") >= quality.REJECT_BELOW).drop("_quality"))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with a Jaccard similarity of 0.8 or more over five-word shingles."""
    return shingle_join.keep_one(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with every secret in their texts masked."""
    columns = docs.columns
    masked = secret_scan.find_secrets(docs, secret_scan.fit_network(docs), spans_col="_secrets", mask=MASK)
    n_chars = F.when(F.size("_secrets") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long")
    return masked.withColumn("n_chars", n_chars).select(*columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all documents' tokens in training sequences."""
    return packing.pack(packing.token_pieces(docs, vocabulary("word_bpe_49k.json")))


STAGES = [
    ("quality", good_quality),
    ("near copies", without_near_copies),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the last one's result."""
    folder = f"{work_dir(spark)}/corpus-pipeline/{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
