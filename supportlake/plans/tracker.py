"""Issue-tracker jobs: bronze landing, quarantine, silver entities and checks."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supportlake.functions.common import utc_month
from supportlake.operators import tracker as T
from supportlake.plans.common import lake_of, record_counts
from supportlake.sources.lake import (Lake, VersionedTable, read_increment, write_partitions,
                                      write_sorted)
from supportlake.sources.tables import TRACKER_LANDINGS, read_landing

SILVER_NAMES = {"issue": "issues", "pull": "pull_requests", "comment": "comments",
                "item": "project_items", "timeline": "timeline_events"}

SILVER_COLUMNS = {
    "issue": ["issue_id", "repo", "number", "title", "body", "state", "author", "labels",
              "assignees", "created_at", "updated_at", "closed_at", "created_date", "lead_time",
              "ingest_date"],
    "pull": ["pr_id", "repo", "number", "title", "body", "state", "author", "labels", "assignees",
             "draft", "created_at", "updated_at", "closed_at", "merged_at", "created_date",
             "lead_time", "ingest_date"],
    "comment": ["comment_id", "repo", "number", "author", "body", "created_at", "updated_at",
                "ingest_date"],
    "item": ["project_item_id", "repo", "issue_number", "title", "body", "status",
             "customer_name", "issue_type", "assignee", "assignees", "channel", "platform",
             "created_at", "closed_at", "updated_at", "ingest_date"],
    "timeline": ["event_uid", "repo", "number", "event", "actor", "detail", "created_at",
                 "ingest_date"],
}


def landings(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {e: read_landing(spark, source_dir, e) for e in TRACKER_LANDINGS}


def silver_frame(spark: SparkSession, source_dir: str, entity: str,
                 upto: date | None = None) -> DataFrame:
    """Silver rows of an entity computed from the landings (``ingest_date <= upto``)."""
    landing = read_landing(spark, source_dir, entity)
    if upto is not None:
        landing = read_increment(landing, None, upto)
    return T.conform(landing, entity).select(*SILVER_COLUMNS[entity])


# ---------------------------------------------------------------- bronze

def land_tracker(spark: SparkSession, source_dir: str, lake: Lake,
                 counts: dict | None = None, entities: tuple[str, ...] | None = None,
                 start: date | None = None, end: date | None = None) -> None:
    """Write the bronze tables (all five, or ``entities``) and the rejected lines.

    Only landing dates from ``start`` to ``end`` are read, and those present are
    replaced, also where every line of a date is rejected.
    """
    wanted = entities or tuple(TRACKER_LANDINGS)
    landed = {e: read_increment(read_landing(spark, source_dir, e), start, end) for e in wanted}
    accepted, rejected = T.bronze(landed)

    def land(entity: str) -> tuple[str, int]:
        name = f"bronze_tracker_{entity}"
        rows = write_partitions(accepted.where(F.col("entity") == F.lit(entity)),
                                lake.path("bronze", f"tracker_{entity}"), ["ingest_date"], None, name,
                                landed[entity], "entity_key")
        return name, rows

    # The tables are independent: submit their writes together so one table's
    # per-partition commit work overlaps the others' tasks.
    with ThreadPoolExecutor(max_workers=len(wanted)) as pool:
        for name, rows in pool.map(land, wanted):
            if counts is not None:
                counts[name] = rows
    # Rejected lines are few; one flat table per run avoids a folder per landing date.
    target = "tracker_rejected" if entities is None else "tracker_rejected_" + "_".join(wanted)
    rejected.write.mode("overwrite").parquet(lake.path("quarantine", target))


def read_bronze(spark: SparkSession, lake: Lake, entity: str) -> DataFrame:
    return spark.read.parquet(lake.path("bronze", f"tracker_{entity}")).where("entity_key is not null")


def tracker_bronze_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the tracker exports as bronze and return the landed rows."""
    lake = lake_of(spark, source_dir)
    counts: dict = {}
    land_tracker(spark, source_dir, lake, counts)
    record_counts(lake, "tracker_bronze_ingest", counts)
    out = None
    for entity in TRACKER_LANDINGS:
        part = read_bronze(spark, lake, entity).select("entity", "entity_key", "ingest_date", "raw")
        out = part if out is None else out.unionByName(part)
    return out


def tracker_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed lines that break a conformance rule, written by landing date."""
    lake = lake_of(spark, source_dir)
    target = lake.path("quarantine", "tracker_rules")
    landed = landings(spark, source_dir)
    dates = reduce(DataFrame.union, [landing.select("ingest_date") for landing in landed.values()])
    write_partitions(T.quarantine(landed), target, ["ingest_date"], processed=dates, key="entity")
    return (spark.read.parquet(target).where("entity is not null")
            .select("entity", "ingest_date", "line", "rules"))


# ---------------------------------------------------------------- silver

def merge_silver(spark: SparkSession, lake: Lake, entity: str, updates: DataFrame,
                 counts: dict | None = None) -> DataFrame:
    """Merge conformed rows into the versioned silver table of ``entity``."""
    table = VersionedTable(spark, lake.path("silver", SILVER_NAMES[entity]))
    return table.merge(updates, T.merge_newest(entity), counts, f"silver_{SILVER_NAMES[entity]}")


def conform_job(spark: SparkSession, source_dir: str, entity: str,
                counts: dict | None = None) -> DataFrame:
    lake = lake_of(spark, source_dir)
    landing = read_landing(spark, source_dir, entity)
    # The snapshots this run rejects, with their rule names (a flat table per entity).
    T.quarantine({entity: landing}).write.mode("overwrite") \
        .parquet(lake.path("quarantine", f"silver_{SILVER_NAMES[entity]}"))
    merged = merge_silver(spark, lake, entity, T.conform(landing, entity), counts)
    return merged.select(*SILVER_COLUMNS[entity])


def issues_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    return conform_job(spark, source_dir, "issue")


def pulls_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    return conform_job(spark, source_dir, "pull")


def comments_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    return conform_job(spark, source_dir, "comment")


def project_items_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    return conform_job(spark, source_dir, "item")


def timeline_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    return conform_job(spark, source_dir, "timeline")


MAPPINGS = {
    "issue_labels": ("issue", "issue_id", "labels", "label_name"),
    "issue_assignees": ("issue", "issue_id", "assignees", "assignee"),
    "pr_labels": ("pull", "pr_id", "labels", "label_name"),
}


def mapping_job(spark: SparkSession, source_dir: str, mapping: str,
                counts: dict | None = None) -> DataFrame:
    """Rebuild the pairs of every parent present in this run's silver rows."""
    entity, key, array_col, out_col = MAPPINGS[mapping]
    lake = lake_of(spark, source_dir)
    parents = silver_frame(spark, source_dir, entity)
    pairs = T.explode_mapping(parents, key, array_col, out_col)
    table = VersionedTable(spark, lake.path("silver", mapping))
    merged = table.merge(pairs, lambda cur, new: T.replace_children(cur, parents, new, key),
                         counts, f"silver_{mapping}")
    return merged.select(key, out_col)


def issue_labels_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    return mapping_job(spark, source_dir, "issue_labels")


def issue_assignees_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    return mapping_job(spark, source_dir, "issue_assignees")


def pr_labels_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    return mapping_job(spark, source_dir, "pr_labels")


# ---------------------------------------------------------------- incremental

def incremental_upsert(spark: SparkSession, bronze: DataFrame, table: VersionedTable,
                       start: date | None, end: date | None) -> DataFrame:
    """Merge the bronze issue partitions in ``[start, end]`` into ``table``.

    Only those landing partitions are read (partition pruning on
    ``ingest_date``); the newest-row rule makes reruns and late snapshots
    harmless.
    """
    lines = read_increment(bronze, start, end).select("ingest_date", F.col("raw").alias("line"))
    return table.merge(T.conform(lines, "issue"), T.merge_newest("issue"))


# First landing date processed by the incremental run; earlier dates are the
# table it starts from.
INCREMENT_START = date(2025, 7, 1)

INCREMENTAL_COLUMNS = ["issue_id", "repo", "number", "state", "updated_at", "closed_at",
                       "lead_time", "ingest_date"]


def tracker_incremental_upsert(spark: SparkSession, source_dir: str,
                               start: date = INCREMENT_START, end: date | None = None) -> DataFrame:
    """Bring silver issues up to ``end`` by merging only the landing dates from ``start``."""
    lake = lake_of(spark, source_dir)
    table = VersionedTable(spark, lake.path("silver", "issues_incremental"))
    # Only the first run needs the dates before ``start``, to build the table that it adds to.
    land_tracker(spark, source_dir, lake, entities=("issue",),
                 start=None if table.current_version() is None else start, end=end)
    bronze = read_bronze(spark, lake, "issue")
    if table.current_version() is None:
        before = read_increment(bronze, None, date.fromordinal(start.toordinal() - 1))
        table.write_version(T.conform(before.select("ingest_date", F.col("raw").alias("line")),
                                      "issue"), 0)
    out = incremental_upsert(spark, bronze, table, start, end)
    return out.select(*INCREMENTAL_COLUMNS)


# ---------------------------------------------------------------- checks and layout

def tracker_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    s = {e: silver_frame(spark, source_dir, e) for e in SILVER_NAMES}
    return T.orphans(s["issue"], s["pull"], s["comment"], s["timeline"], s["item"])


def project_items_sorted_layout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rewrite silver items by creation month, sorted by customer and time."""
    lake = lake_of(spark, source_dir)
    items = silver_frame(spark, source_dir, "item").withColumn("created_month",
                                                               utc_month("created_at"))
    target = lake.path("silver", "project_items_by_month")
    write_sorted(items, target, ["created_month"], ["customer_name", "created_at", "project_item_id"])
    # The schema is given, as a table without rows has no files.
    back = spark.read.schema(items.schema).parquet(target)
    return back.select("project_item_id", F.col("created_month").cast("string"),
                       "customer_name", "status", "created_at")
