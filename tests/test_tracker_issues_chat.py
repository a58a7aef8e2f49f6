from datetime import date, datetime, timezone

from pyspark.sql import functions as F
from supportlake.functions.common import utc_timestamp, whole_days
from supportlake.operators import issues as I
from supportlake.operators import tracker as T
from supportlake.plans import tracker as TR
from tests.helpers import plain_rows


def landing(spark, rows):
    return spark.createDataFrame([(date.fromisoformat(d), line) for d, line in rows],
                                 "ingest_date date, line string")


def test_timestamp_forms(spark):
    df = spark.createDataFrame([(v,) for v in [
        "2025-03-02T10:11:12Z", "2025-03-02T10:11:12.123456Z", "2025-03-02T19:11:12+09:00",
        "2025-03-02 10:11:12", "", "N/A", "2025-13-02T10:11:12Z", None]], "v string")
    got = [r[0] for r in df.select(F.unix_micros(utc_timestamp("v"))).collect()]
    base = int(datetime(2025, 3, 2, 10, 11, 12, tzinfo=timezone.utc).timestamp() * 1e6)
    assert got == [base, base + 123000, base, base, None, None, None, None]


def test_rules_and_newest_snapshot(spark):
    # Made-up landed lines: two snapshots of one issue, a late older one, and broken lines.
    new = '{"id": 1, "repo": "r", "number": 5, "state": " closed ", "author": " Ann ", "labels": ["Bug ", "bug", ""], "created_at": "2025-01-01T00:00:00Z", "updated_at": "2025-01-03T00:00:00Z", "closed_at": "2025-01-02T12:00:00Z"}'
    old = '{"id": 1, "repo": "r", "number": 5, "state": "OPEN", "labels": ["x"], "created_at": "2025-01-01T00:00:00Z", "updated_at": "2025-01-02T00:00:00Z"}'
    rows = [("2025-01-03", new), ("2025-01-05", old), ("2025-01-05", "null"), ("2025-01-05", "{}"),
            ("2025-01-05", "{'id': 2}"), ("2025-01-05", '{"id": 3, "repo": "r", "state": "DRAFT"}')]
    land = landing(spark, rows)
    q = {r.line: r.rules for r in T.quarantine({"issue": land}).collect()}
    assert q["null"] == ["not_object"] and q["{'id': 2}"] == ["not_object"]
    assert q["{}"] == ["no_id", "no_parent", "bad_state", "bad_created_at"]
    assert q['{"id": 3, "repo": "r", "state": "DRAFT"}'] == ["no_parent", "bad_state", "bad_created_at"]
    silver = T.conform(land, "issue").collect()
    assert len(silver) == 1
    s = silver[0]
    assert (s.state, s.author, s.labels, s.ingest_date) == ("CLOSED", "ann", ["bug"], date(2025, 1, 3))
    assert abs(s.lead_time - 1.5) < 1e-12
    pairs = T.explode_mapping(T.conform(land, "issue"), "issue_id", "labels", "label_name").collect()
    assert [(p.issue_id, p.label_name) for p in pairs] == [(1, "bug")]


def test_issue_silver_rerun_is_unchanged(spark, sf_small):
    first = plain_rows(TR.issues_silver(spark, sf_small))
    assert plain_rows(TR.issues_silver(spark, sf_small)) == first
    ids = [r[0] for r in first]
    assert len(ids) == len(set(ids))


def test_incremental_equals_full(spark, sf_small):
    inc = plain_rows(TR.tracker_incremental_upsert(spark, sf_small))
    full = TR.silver_frame(spark, sf_small, "issue").select(*TR.INCREMENTAL_COLUMNS)
    assert inc == plain_rows(full)


def test_whole_days_truncate(spark):
    df = spark.createDataFrame([(datetime(2025, 1, 1, 23), datetime(2025, 1, 2, 1)),
                                (datetime(2025, 1, 3), datetime(2025, 1, 1, 1))], "a timestamp, b timestamp")
    assert [r[0] for r in df.select(whole_days("a", "b")).collect()] == [0, -1]


def items_df(spark, rows):
    return spark.createDataFrame(rows, "project_item_id string, customer_name string, created_at timestamp")


def test_summary_share_of_returned_rows(spark):
    rows = [(f"i{i}", f"c{i:02d}", datetime(2025, 1, 1)) for i in range(25)]
    out = I.summarize(items_df(spark, rows), "customer").collect()
    assert len(out) == 20 and all(abs(r.share_pct - 5.0) < 1e-9 for r in out)


def test_pages_concatenate_to_list(spark):
    rows = [(f"i{i:03d}", "c", datetime(2025, 1, 1 + i % 20)) for i in range(57)]
    df = items_df(spark, rows).withColumn("issue_number", F.lit(1)).withColumn("title", F.lit("t")) \
        .withColumn("status", F.lit("s"))
    pages = []
    for off in range(0, 60, 10):
        pages += [r.project_item_id for r in I.page(df, 10, off).orderBy("position").collect()]
    full = [r.project_item_id for r in df.orderBy(*I.newest_first()).collect()]
    assert pages == full
    assert I.page(df, 10, 100).count() == 0


MSG_SCHEMA = ("conv_id long, turn long, type string, content string, name string, tool_call_id string, "
              "tool_calls array<struct<id:string,name:string,args_json:string>>, ts timestamp")


def test_ndjson_files_land_as_lines(spark, tmp_path):
    from supportlake.sources.tracker import read_ndjson

    # Made-up export lines, one of them truncated.
    (tmp_path / "issues.ndjson").write_text(
        '{"id": 9, "repo": "r", "number": 1, "state": "OPEN", "created_at": "2025-01-01T00:00:00Z"}\n'
        '{"id": 10, "repo": "r"\n', encoding="utf-8")
    lines = read_ndjson(spark, str(tmp_path / "issues.ndjson"), date(2025, 1, 2))
    accepted, rejected = T.bronze({"issue": lines})
    assert [(r.entity_key, r.ingest_date) for r in accepted.collect()] == [("9", date(2025, 1, 2))]
    assert [r.reason for r in rejected.collect()] == ["not_object"]


def test_detail_view_broadcasts_no_texts(spark, sf_small):
    frames = [TR.silver_frame(spark, sf_small, entity) for entity in ("issue", "pull", "item", "comment", "timeline")]
    assert "Broadcast" not in I.detail_view(*frames)._jdf.queryExecution().executedPlan().toString()
