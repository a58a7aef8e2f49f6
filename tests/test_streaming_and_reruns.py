import tempfile
from datetime import date

import pytest
from pyspark.sql import functions as F
from supportlake.plans import pipeline, tracker
from supportlake.sources.tables import read_landing
from supportlake.operators.issues import overdue_items
from supportlake.streaming.alerts import current_alerts, stream_alerts
from supportlake.streaming.tracker import current_table, stream_upsert
from tests.helpers import plain_rows

COLUMNS = ["issue_id", "repo", "number", "state", "author", "labels", "updated_at", "closed_at",
           "lead_time"]


@pytest.mark.parametrize("compact_every", [2, 8])
def test_stream_upsert_resumes_without_loss_or_duplicates(spark, sf_small, compact_every):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = read_landing(spark, sf_small, "issue").select("ingest_date", "line")
    cut = F.lit(date(2025, 1, 1))
    # The landing table is written as arriving files: older days first, the rest after a stop.
    lines.where(F.col("ingest_date") < cut).coalesce(2).write.mode("append").parquet(f"{root}/landing")
    q = stream_upsert(spark, f"{root}/landing", f"{root}/silver", f"{root}/ckpt", f"{root}/bad",
                      compact_every=compact_every)
    q.awaitTermination()
    lines.where(F.col("ingest_date") >= cut).coalesce(3).write.mode("append").parquet(f"{root}/landing")
    q = stream_upsert(spark, f"{root}/landing", f"{root}/silver", f"{root}/ckpt", f"{root}/bad",
                      compact_every=compact_every)
    q.awaitTermination()
    q = stream_upsert(spark, f"{root}/landing", f"{root}/silver", f"{root}/ckpt", f"{root}/bad",
                      compact_every=compact_every)
    q.awaitTermination()
    got = plain_rows(current_table(spark, f"{root}/silver").select(*COLUMNS))
    want = plain_rows(tracker.silver_frame(spark, sf_small, "issue").select(*COLUMNS))
    assert got == want


def test_live_alerts_survive_a_restart_and_late_lines(spark, sf_small):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = read_landing(spark, sf_small, "item").select("ingest_date", "line")
    targets = {"버그": 3.0, "일반": 7.0}
    # The newer half of the lines arrives first.
    for older in (False, True):
        lines.where((F.col("ingest_date") < F.lit(date(2025, 1, 1))) == older).coalesce(2).write.mode("append").parquet(f"{root}/landing")
        stream_alerts(spark, f"{root}/landing", f"{root}/out", targets, compact_every=2).awaitTermination()
    days = spark.createDataFrame(list(targets.items()), "issue_type string, target_days double")
    expected = overdue_items(tracker.silver_frame(spark, sf_small, "item"), days, lines.agg(F.max("ingest_date")).first()[0])
    found = plain_rows(current_alerts(spark, f"{root}/out"))
    assert found and found == plain_rows(expected)


def test_nightly_refresh_rerun_changes_nothing(spark, sf_small):
    first = sorted(tuple(r) for r in pipeline.nightly_refresh(spark, sf_small).collect())
    second = sorted(tuple(r) for r in pipeline.nightly_refresh(spark, sf_small).collect())
    assert first == second
    counts = {r[0]: r[2] for r in first}
    assert counts["issues_silver"] == tracker.silver_frame(spark, sf_small, "issue").count()
    assert {r[1] for r in first} == {"bronze", "silver", "gold"}
