"""Each job with a DuckDB statement of its result must return exactly those rows."""

import pytest

from supportlake.plans import issues, pipeline
from supportlake.plans.sql import nightly_counts_sql, oracle_sql_for
from tests.helpers import duck_rows, duck_with_tables, plain_rows
# Statements with timestamps nested in arrays; compared by their own test.
NESTED = {"issue_detail_view"}


def test_nightly_counts_match_statements(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    df = pipeline.nightly_refresh(spark, src)
    assert plain_rows(df) == duck_rows(duck_with_tables(src), nightly_counts_sql(), df.columns, set())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_detail_view_matches_sql(spark, data_dir, folder):
    from pyspark.sql import functions as F

    src = f"{data_dir}/{folder}"
    df = issues.issue_detail_view(spark, src)
    df = df.withColumn("recent_comments", F.transform("recent_comments", lambda x: x.withField(
        "created_at", F.unix_micros(x["created_at"])))) \
        .withColumn("timeline", F.transform("timeline", lambda x: x.withField(
            "created_at", F.unix_micros(x["created_at"]))))
    sql = f"""SELECT * REPLACE (
        list_transform(recent_comments, lambda x: {{'comment_id': x.comment_id, 'author': x.author,
                       'created_at': epoch_us(x.created_at), 'body': x.body}}) AS recent_comments,
        list_transform(timeline, lambda x: {{'event_uid': x.event_uid, 'event': x.event, 'actor': x.actor,
                       'detail': x.detail, 'created_at': epoch_us(x.created_at)}}) AS timeline)
        FROM ({oracle_sql_for("issue_detail_view")})"""
    ts = {"created_at", "closed_at", "merged_at"}
    assert plain_rows(df) == duck_rows(duck_with_tables(src), sql, df.columns, ts)
