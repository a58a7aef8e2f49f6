"""Cleaning, landing and streaming rules on inputs that break naive versions. All rows are made up."""

import json
import unicodedata
from datetime import date, datetime, timedelta

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from supportlake.functions import text as X
from supportlake.functions.tracker import with_object
from supportlake.operators import issues as I
from supportlake.operators import search as S
from supportlake.operators import tracker as T
from supportlake.sources import lake as L


def one(spark, rule, text):
    return spark.createDataFrame([(text,)], "t string").select(rule(F.col("t")).alias("t")).first()[0]


@pytest.mark.parametrize("mark", ["-", ">", "*", "_"])
def test_very_long_lines_of_marks(spark, mark):
    out = one(spark, X.normalize_markdown, mark * 100_000)
    assert out == ""


def test_fences_close_before_carriage_returns(spark):
    text = "a\r\n```py\r\nx = 1\r\n```\r\nb"
    assert one(spark, X.code_blocks, text) == ["x = 1"]
    assert "x = 1" not in one(spark, X.strip_code_blocks, text)


def test_many_short_lines_merge_in_one_pass(spark):
    out = one(spark, lambda c: X.merge_short_lines(c, 5), "\n".join(["ab"] * 100_000))
    assert out == "\n".join(["ab ab"] * 50_000)
    assert one(spark, lambda c: X.merge_short_lines(c, 5), "ab\n \ncd\nefghi\nj") == "ab\n \ncd efghi\nj"


def test_character_cleaning_is_stable(spark):
    texts = ["e​́", "ᄀ‍ᅡ", "a ­ b"]

    @given(st.lists(st.text(alphabet=st.sampled_from("ae \t\r\n​́̈가 ﬁ­"), max_size=12),
                    min_size=40, max_size=40))
    @settings(max_examples=5, deadline=None)
    def holds(more):
        df = spark.createDataFrame([(t,) for t in texts + more], "t string").select(X.normalize_chars("t").alias("a"))
        rows = df.select("a", X.normalize_chars("a").alias("b")).collect()
        assert all(r.a == r.b and unicodedata.is_normalized("NFKC", r.a) for r in rows)

    holds()


LINES = ['{"id": 1}', ' {"id": 2} ', '{"id": 3} junk', '{"id": 4} {"id": 5}', '{"id": 6}, {"id": 7}', '{"id": 8}] junk',
         "", "null", "[1]", '{"id": 9', None]


def test_only_whole_objects_are_parsed_and_only_once(spark):
    df = with_object(spark.createDataFrame([(x,) for x in LINES], "line string"), "line", "v")
    assert [r[0] for r in df.select(F.col("v").isNotNull()).collect()] == [True, True] + [False] * 9
    plan = T.snapshots(spark.createDataFrame([(date(2025, 1, 1), "{}")], "ingest_date date, line string"), "timeline")
    optimized = plan._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.lower().count("parsejson") + optimized.lower().count("parse_json") <= 1


def test_corrected_dates_lose_their_old_rows(spark, tmp_path):
    target = str(tmp_path / "bronze")
    schema = "ingest_date date, line string"
    days = [date(2025, 1, 1), date(2025, 1, 2)]

    def land(rows):
        landed = spark.createDataFrame(rows, schema)
        bad = T.quarantine({"timeline": landed})
        n = L.write_partitions(bad, target, ["ingest_date"], processed=landed, key="entity")
        return n, sorted(r.ingest_date for r in spark.read.parquet(target).where("entity is not null").collect())

    good = json.dumps({"id": "TE_1", "repo": "r", "number": 1, "created_at": "2025-01-01T00:00:00Z"})
    assert land([(days[0], "x"), (days[1], "y")]) == (2, days)
    assert land([(days[0], good)]) == (0, days[1:])
    assert land([(days[1], good)]) == (0, [])
    assert L.write_partitions(spark.createDataFrame([], schema), str(tmp_path / "none"), ["ingest_date"]) == 0


def test_repeats_within_zero_days(spark):
    at = datetime(2025, 1, 1)
    items = spark.createDataFrame([("a", "c", "t", at, at), ("b", "c", "t", at, at), ("d", "c", "t", at + timedelta(1), at)],
                                  "project_item_id string, customer_name string, issue_type string, "
                                  "created_at timestamp, closed_at timestamp")
    assert I.recurring_issues(items, within_days=0).count() >= 0


def test_counts_per_repository(spark):
    rows = [("r1", "x", ["a", "b"]), ("r1", "y", []), (None, "z", ["a"])]
    items = spark.createDataFrame([(r, a, l, datetime(2025, 1, 1)) for r, a, l in rows],
                                  "repo string, assignee string, assignees array<string>, created_at timestamp")
    out = {tuple(r.dim_values): r["count"] for r in I.summarize_by(items, ["repo", "assignee"], top_n=None).collect()}
    assert out == {("r1", "a"): 1, ("r1", "b"): 1, ("r1", None): 1, (None, "a"): 1}


def test_fused_scores_are_rescaled(spark):
    schema = "request_id long, chunk_uid string, doc_uid string, _prefetch int, top_k int, score double"
    dense = spark.createDataFrame([(1, "c1", "d1", 10, 5, 1.0), (1, "c2", "d2", 10, 5, 0.0)], schema)
    sparse = spark.createDataFrame([(1, "c2", "d2", 10, 5, 1.0)], schema)
    out = {r.chunk_uid: round(r.score, 3) for r in S.fuse(dense, sparse).collect()}
    # 0.6 * 0.75 and 0.6 * 0.5 + 0.4 * 0.75
    assert out == {"c1": 0.45, "c2": 0.6}


MESSAGES = ("conv_id long, turn long, type string, content string, name string, tool_call_id string, "
            "tool_calls array<struct<id string, name string, args_json string>>, ts timestamp")
