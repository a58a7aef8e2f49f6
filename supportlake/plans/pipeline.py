"""The nightly run and ad-hoc SQL over the lake."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from supportlake.plans import issues as IS
from supportlake.plans import sheets as SH
from supportlake.plans import tracker as TR
from supportlake.plans.common import DEFAULT_RUN_DATE, lake_of, record_counts
from supportlake.plans.tracker import SILVER_NAMES, silver_frame
from supportlake.sources.lake import register_tables
from supportlake.sources.tables import read_landing

# Steps of the nightly run that execute at the same time.
PARALLEL_STEPS = 4

REPORT_SCHEMA = StructType([StructField("table_name", StringType()),
                            StructField("layer", StringType()),
                            StructField("rows", LongType())])


def nightly_steps(run_date: date):
    """(table name, layer, job) in run order; each job writes its table and returns it."""
    return [
        ("sheet_bronze_ingest", "bronze", lambda s, d: SH.sheet_bronze_ingest(s, d, run_date)),
        ("tracker_bronze_ingest", "bronze", TR.tracker_bronze_ingest),
        ("usage_silver", "silver", SH.usage_silver),
        ("contracts_silver", "silver", lambda s, d: SH.contracts_silver(s, d, run_date)),
        ("contacts_silver", "silver", lambda s, d: SH.contacts_silver(s, d, run_date)),
        ("issues_silver", "silver", TR.issues_silver),
        ("pulls_silver", "silver", TR.pulls_silver),
        ("comments_silver", "silver", TR.comments_silver),
        ("project_items_silver", "silver", TR.project_items_silver),
        ("timeline_silver", "silver", TR.timeline_silver),
        ("issue_labels_silver", "silver", TR.issue_labels_silver),
        ("issue_assignees_silver", "silver", TR.issue_assignees_silver),
        ("pr_labels_silver", "silver", TR.pr_labels_silver),
        ("customer_master", "gold", lambda s, d: SH.customer_master(s, d, run_date)),
        ("usage_analytics", "gold", lambda s, d: SH.usage_analytics(s, d, run_date)),
        ("revenue_rank", "gold", lambda s, d: SH.revenue_rank(s, d, run_date)),
    ]


def nightly_refresh(spark: SparkSession, source_dir: str,
                    run_date: date = DEFAULT_RUN_DATE) -> DataFrame:
    """Run every layer for ``run_date`` and report each written table's row count.

    Reruns for the same date rewrite the same partitions and versions, so the
    tables and counts do not change.
    """
    def run(step):
        name, layer, job = step
        return name, layer, int(job(spark, source_dir).count())

    # Every step reads the raw tables and writes its own table, so steps are
    # independent; running a few at once overlaps their driver-side commits.
    with ThreadPoolExecutor(max_workers=PARALLEL_STEPS) as pool:
        report = list(pool.map(run, nightly_steps(run_date)))
    record_counts(lake_of(spark, source_dir), "nightly_refresh",
                  {name: rows for name, _, rows in report}, run_date)
    return spark.createDataFrame(report, REPORT_SCHEMA)


# Items per status and type created in a period, as an example parameterised query.
ITEMS_BY_STATUS_SQL = """
SELECT status, issue_type, COUNT(*) AS items,
       COUNT(closed_at) AS closed_items
FROM silver_project_items
WHERE created_at >= CAST(:start AS TIMESTAMP) AND created_at < CAST(:end AS TIMESTAMP)
GROUP BY status, issue_type
"""


def run_sql(spark: SparkSession, source_dir: str, sql: str, params: dict | None = None) -> DataFrame:
    """SQL over all layers; values are bound as named parameters, never pasted into the text.

    Every table that a job has stored is the view ``<layer>_<table>``, such as
    ``bronze_tracker_issue`` or ``gold_customer_master``, and a raw tracker landing is
    ``landing_<entity>``. Silver entities that are not stored yet are worked out from the landings.
    """
    stored = register_tables(spark, lake_of(spark, source_dir).root, sql)
    for entity, table in SILVER_NAMES.items():
        if f"silver_{table}" in sql.lower() and f"silver_{table}" not in stored:
            silver_frame(spark, source_dir, entity).createOrReplaceTempView(f"silver_{table}")
        if f"landing_{entity}" in sql.lower():
            read_landing(spark, source_dir, entity).createOrReplaceTempView(f"landing_{entity}")
    return spark.sql(sql, args=params or {})


def ad_hoc_sql(spark: SparkSession, source_dir: str, sql: str = ITEMS_BY_STATUS_SQL,
               params: dict | None = None) -> DataFrame:
    """Any question over the layers in SQL; by default, items per status and type created in a period."""
    return run_sql(spark, source_dir, sql, params or {"start": "2024-01-01T00:00:00Z", "end": "2026-01-01T00:00:00Z"})


#: Rows of each tracker entity from landing to gold.
RECONCILIATION_SQL = """
WITH landed AS (
  SELECT 'issue' AS entity, count(*) AS landed FROM landing_issue
  UNION ALL SELECT 'pull', count(*) FROM landing_pull
  UNION ALL SELECT 'comment', count(*) FROM landing_comment
  UNION ALL SELECT 'item', count(*) FROM landing_item
  UNION ALL SELECT 'timeline', count(*) FROM landing_timeline),
bronze AS (
  SELECT entity, count(*) AS bronze_rows, count(DISTINCT entity_key) AS bronze_keys FROM (
    SELECT entity, entity_key FROM bronze_tracker_issue
    UNION ALL SELECT entity, entity_key FROM bronze_tracker_pull
    UNION ALL SELECT entity, entity_key FROM bronze_tracker_comment
    UNION ALL SELECT entity, entity_key FROM bronze_tracker_item
    UNION ALL SELECT entity, entity_key FROM bronze_tracker_timeline)
  GROUP BY entity),
rejected AS (SELECT entity, count(*) AS rejected_rows FROM quarantine_tracker_rejected GROUP BY entity),
silver AS (
  SELECT 'issue' AS entity, count(*) AS silver_rows FROM silver_issues
  UNION ALL SELECT 'pull', count(*) FROM silver_pull_requests
  UNION ALL SELECT 'comment', count(*) FROM silver_comments
  UNION ALL SELECT 'item', count(*) FROM silver_project_items
  UNION ALL SELECT 'timeline', count(*) FROM silver_timeline_events),
gold AS (
  SELECT 'issue' AS entity, count_if(doc_type = 'ISSUE') AS gold_rows FROM gold_issue_detail
  UNION ALL SELECT 'pull', count_if(doc_type = 'PR') FROM gold_issue_detail)
SELECT entity, landed, coalesce(bronze_rows, 0) AS bronze_rows, coalesce(rejected_rows, 0) AS rejected_rows,
       coalesce(bronze_keys, 0) AS bronze_keys, silver_rows, gold_rows
FROM landed LEFT JOIN bronze USING (entity) LEFT JOIN rejected USING (entity)
LEFT JOIN silver USING (entity) LEFT JOIN gold USING (entity)
"""


def layer_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the tracker tables of every layer, then reconcile their rows per entity in SQL."""
    def land(spark: SparkSession, source_dir: str) -> None:
        TR.land_tracker(spark, source_dir, lake_of(spark, source_dir))

    steps = [land, IS.issue_detail_view, TR.issues_silver, TR.pulls_silver, TR.comments_silver, TR.project_items_silver,
             TR.timeline_silver]
    with ThreadPoolExecutor(max_workers=PARALLEL_STEPS) as pool:
        list(pool.map(lambda step: step(spark, source_dir), steps))
    return run_sql(spark, source_dir, RECONCILIATION_SQL)
