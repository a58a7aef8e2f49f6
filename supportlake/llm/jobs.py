"""The operators of this package applied to whole tables of a source folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from supportlake.llm import (byte_bpe, language_model, main_text, near_vectors, nearest_vectors, packing, quality,
                             secret_scan, shingle_join, token_files, url_filter)
from supportlake.llm.tokens import vocabulary

#: Curated crawl rules; the longest that fits a URL decides.
CRAWL_RULES = [url_filter.Rule("com", "/", "allow"), url_filter.Rule("example.com", "/en/", "block"),
               url_filter.Rule("www.example.com", "/en/", "allow"), url_filter.Rule("net", "/es/", "block"),
               url_filter.Rule("net", "/fr/", "block")]


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's tokens placed in sequences of at most 4096, as few as best fit needs."""
    pieces = packing.token_pieces(_table(spark, source_dir, "documents"), vocabulary("word_bpe_49k.json"))
    return packing.pack(pieces)


def byte_bpe_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Byte-level BPE ids of every document, and the bytes they decode to, as checksums."""
    ranks = vocabulary("byte_bpe_50k.tiktoken")
    return byte_bpe.decode_ids(byte_bpe.encode_texts(_table(spark, source_dir, "documents"), ranks), ranks)


def token_file_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents' tokens written to searchable files and read back: place, length and checksum of each."""
    path = token_files.write_token_files(_table(spark, source_dir, "documents"), vocabulary("word_bpe_49k.json"))
    return token_files.read_token_files(spark, path)


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log10 probability of every document by a byte model and by word frequencies.

    Both learn from the documents whose id's checksum leaves another remainder than 2 by 7.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return language_model.score_texts(_table(spark, source_dir, "documents"), held_out)


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document by rules learnt from four fifths of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = _table(spark, source_dir, "documents")
    ensemble = quality.fit_quality(docs, _table(spark, source_dir, "labels"), ~held_out)
    return quality.score_quality(docs, ensemble).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= quality.REJECT_BELOW).cast("int").alias("predicted"))


def page_main_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = _table(spark, source_dir, "pages")
    return main_text.extract_main_text(pages, main_text.fit_weights(pages))


def secret_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in every document: findings per pattern, their checksum, and all places including the network's."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    found = secret_scan.find_secrets(docs, secret_scan.fit_network(docs)).drop("text")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def of_kind(kind: str) -> Column:
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long")

    by_pattern = F.filter("spans", lambda x: x["kind"] != "model")
    return found.select("doc_id", *[of_kind(kind).alias(f"n_{kind}") for kind in secret_scan.KINDS[:3]],
                        F.sha2(joined(by_pattern), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def similar_document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles have a Jaccard similarity of 0.9 or more."""
    return shingle_join.similar_documents(_table(spark, source_dir, "documents"), percent=90, words=3)


def near_vector_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more."""
    return near_vectors.near_vectors(_table(spark, source_dir, "embeddings"))


def nearest_vector_lists(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest embeddings by inner product for every twentieth one."""
    return nearest_vectors.nearest_vectors(_table(spark, source_dir, "embeddings"), every=20)


def crawl_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block for every page's URL: by the curated rules, else by trees learnt from the URLs that these decide."""
    pages = _table(spark, source_dir, "pages").select("page_id", "url")
    parts = pages.withColumns({"host": url_filter.url_host(F.col("url")), "path": url_filter.url_path(F.col("url"))})
    rule = url_filter.longest_rule(F.col("host"), F.col("path"), CRAWL_RULES)
    fitted = url_filter.fit_url_filter(parts.withColumn("blocked", rule["verdict"] == "block"))
    return url_filter.judge_urls(pages, CRAWL_RULES, fitted).drop("url")
