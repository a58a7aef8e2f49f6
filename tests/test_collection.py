"""Document cleaning and the vector collection over small made-up landings."""

import json
from datetime import date
from pathlib import Path

import numpy as np
import pytest

from supportlake.operators.vectors import embed
from supportlake.plans import documents
from supportlake.plans.collection import read_collection
from supportlake.plans.common import lake_of
from tests.helpers import plain_rows

DAY, LATER = date(2025, 1, 1), date(2025, 2, 1)


def land(spark, folder, issues, comments=()):
    """Write made-up landings: (day, number, body) of issues and (number, id, body) of comments."""
    def line(**fields):
        return json.dumps({"repo": "r", "author": "ann", "title": "t", "state": "OPEN", "created_at": "2025-01-01T00:00:00Z"} | fields)

    tables = {"tracker_issues": [(day, line(id=n, number=n, body=body, updated_at=f"{day}T00:00:00Z")) for day, n, body in issues],
              "tracker_pulls": [], "tracker_comments": [(DAY, line(id=k, number=n, body=body, updated_at="2025-01-01T00:00:00Z"))
                                                        for n, k, body in comments]}
    for name, rows in tables.items():
        spark.createDataFrame(rows, "ingest_date date, line string").write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return str(folder)


def recording(folder: Path):
    """An encoder that notes every text it is given."""
    folder.mkdir()

    def encode(texts):
        import uuid
        (folder / uuid.uuid4().hex).write_text(json.dumps(texts))
        return np.asarray([[len(text), 1.0] for text in texts], np.float32)

    return encode, lambda: sorted(text for file in folder.iterdir() for text in json.loads(file.read_text()))


def failing(texts):
    raise RuntimeError("nothing should be embedded")


def test_a_comment_that_starts_with_code_leaves_its_neighbours_alone(spark, tmp_path):
    source = land(spark, tmp_path, [(DAY, 1, "issue")], [(1, 1, "before"), (1, 2, "```\ncode\n```"), (1, 3, "```\nopen fence"), (1, 4, "after")])
    thread = documents.docs_build(spark, source).where("doc_type = 'COMMENT'").collect()
    assert len(thread) == 1 and thread[0]["code_blocks"] == ["code"]
    assert "before" in thread[0]["text"] and "after" in thread[0]["text"] and "\ncode" not in thread[0]["text"]


def test_index_embeds_each_text_once_and_follows_the_landings(spark, tmp_path):
    long = "A sentence of this text. " * 400
    source = land(spark, tmp_path / "in", [(DAY, 1, "same"), (DAY, 2, "same"), (DAY, 3, long), (DAY, 4, "old")])
    encoder, seen = recording(tmp_path / "first")
    first = documents.knowledge_index(spark, source, "test", encoder)
    rows = {row["chunk_uid"]: row for row in first.collect()}
    assert len(rows) == 7 and all(f"{row['doc_uid']}:0" in rows for row in rows.values())
    assert len(seen()) == len({row["chunk_text"] for row in rows.values()}) < 7
    assert rows["ISSUE:r:1:0"]["sparse_vector"] == sorted(rows["ISSUE:r:1:0"]["sparse_vector"]) != []
    before = plain_rows(first)
    assert plain_rows(documents.knowledge_index(spark, source, "test", failing)) == before

    land(spark, tmp_path / "in", [(DAY, 1, "same"), (DAY, 2, "same"), (DAY, 3, long), (DAY, 4, "old"), (LATER, 3, "short now"), (LATER, 4, "same")])
    encoder, seen = recording(tmp_path / "second")
    rows = {row["chunk_uid"]: row for row in documents.knowledge_index(spark, source, "test", encoder, LATER).collect()}
    assert set(rows) == {f"ISSUE:r:{n}:0" for n in (1, 2, 3, 4)} and len(seen()) == 1
    assert rows["ISSUE:r:4:0"]["dense_vector"] == rows["ISSUE:r:1:0"]["dense_vector"]
    dates = {row["chunk_uid"]: row["synced_on"] for row in read_collection(lake_of(spark, source), "knowledge_index").collect()}
    assert [uid for uid, day in sorted(dates.items()) if day == LATER] == ["ISSUE:r:3:0", "ISSUE:r:4:0"]


def test_repeated_syncs_keep_the_collection(spark, tmp_path):
    source = land(spark, tmp_path, [(DAY, 1, "one"), (DAY, 2, "two"), (LATER, 2, "two changed"), (LATER, 3, "three")])
    state = documents.vector_sync(spark, source, DAY, LATER)
    expected = {("ISSUE:r:1:0", DAY, False), ("ISSUE:r:2:0", LATER, True), ("ISSUE:r:3:0", LATER, True)}
    stored = plain_rows(read_collection(lake_of(spark, source), "vector_collection"))
    assert {(row["chunk_uid"], row["synced_on"], row["embedded"]) for row in state.collect()} == expected and len(stored) == 3
    for start in (DAY, LATER):
        again = documents.vector_sync(spark, source, start, LATER, encoder=failing)
        assert {(row["chunk_uid"], row["synced_on"], row["embedded"]) for row in again.collect()} == expected
        assert plain_rows(read_collection(lake_of(spark, source), "vector_collection")) == stored


def test_index_of_nothing(spark, tmp_path):
    assert documents.knowledge_index(spark, land(spark, tmp_path, []), "test", failing).count() == 0


@pytest.mark.parametrize("failures", [2, 3])
def test_embedding_goes_in_batches_and_tries_three_times(spark, tmp_path, failures):
    def encode(texts):
        calls = len(list(tmp_path.iterdir()))
        (tmp_path / str(calls)).write_text(str(len(texts)))
        if calls < failures:
            raise RuntimeError("the model is not ready")
        return np.ones((len(texts), 2), np.float32)

    rows = spark.range(10).selectExpr("id", "cast(id as string) as text").coalesce(1)
    vectors = embed(rows, "id", "text", encode, batch_size=4, backoff_s=0)
    if failures == 3:
        with pytest.raises(Exception, match="not ready"):
            vectors.collect()
    else:
        assert vectors.count() == 10
        assert [(tmp_path / str(k)).read_text() for k in range(5)] == ["4", "4", "4", "4", "2"]
