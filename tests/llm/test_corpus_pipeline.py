"""The stages from documents to packed sequences, and input columns that clash with inner names."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from supportlake.llm import packing, quality, secret_scan, shingle_join


@pytest.fixture(scope="module")
def folder(spark, sf_small, tmp_path_factory):
    """Documents of the small tables with made-up additions: two copies of each tenth text, and a made-up password."""
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    copies = docs.where("doc_id % 10 = 0 and length(text) > 200").withColumn("more", F.explode(F.array(F.lit(10**6), F.lit(2 * 10**6)))) \
        .withColumn("doc_id", F.col("doc_id") + F.col("more")).drop("more")
    keyed = docs.where("doc_id % 10 = 1").withColumns({
        "doc_id": F.col("doc_id") + 3 * 10**6, "text": F.concat(F.lit("password = Ab9xYz12kLm4 "), F.reverse("text"))})
    docs.union(copies).union(keyed).write.parquet(f"{path}/documents.parquet")
    spark.read.parquet(f"{sf_small}/labels.parquet").write.parquet(f"{path}/labels.parquet")
    return path


def test_every_stage_takes_effect_and_the_run_equals_them(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found, columns = [docs.cache()], docs.columns
    for _, stage in corpus_pipeline.STAGES:
        found.append(stage(spark, found[-1], folder).cache())
    raw, good, single, clean, packed = found
    assert all(table.columns == columns for table in (good, single, clean))
    bad = spark.read.parquet(f"{folder}/labels.parquet").where("quality = 0").select("doc_id")
    assert good.join(bad, "doc_id").count() <= 0.1 * bad.count() and 0 < good.count() < raw.count()
    groups = shingle_join.similar_documents(good)
    assert single.count() == groups.where("n_shingles = 0 or component_id = doc_id").count() < good.count()
    assert clean.count() == single.count() and clean.where("text like '%Ab9xYz12kLm4%'").count() == 0
    assert single.where("text like '%Ab9xYz12kLm4%'").count() > 0
    assert packed.select("doc_id").distinct().count() == clean.count()
    result = corpus_pipeline.run(spark, folder)
    assert result.select("doc_id", "piece", "length", "ids_crc32").exceptAll(packed.select("doc_id", "piece", "length", "ids_crc32")).count() == 0
    assert result.count() == packed.count()


def test_inner_names_may_be_columns_of_the_input(spark):
    names = ["_stats", "_text_hash", "_row", "_bin", "_offset", "a.b"]
    docs = spark.createDataFrame([(k, "some words of a text " * 3, 7, *range(6)) for k in range(3)],
                                 "doc_id long, text string, length int, " + ", ".join(f"`{name}` int" for name in names))
    rules = quality.RuleEnsemble([((("words", True, 3.0),), 1.0)], 0.0)
    for out, n in ((quality.score_quality(docs, rules), 3), (shingle_join.keep_one(docs), 1), (packing.pack(docs), 3),
                   (secret_scan.find_secrets(docs, None), 3)):
        rows = out.collect()
        assert len(rows) == n and out.columns[:len(docs.columns)] == docs.columns
        assert all([row[name] for name in names] == list(range(6)) for row in rows)


def test_many_rows_without_an_id(spark):
    docs = spark.createDataFrame([(None, f"text {k // 2} with its own words {k // 2} to share {k // 2}") for k in range(400)], "doc_id long, text string")
    assert shingle_join.keep_one(docs).count() == 200
