"""Issue analytics jobs over the silver tracker entities."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from supportlake.operators import issues as I
from supportlake.operators import marts
from supportlake.operators.tracker import explode_mapping, snapshots
from supportlake.plans.common import DEFAULT_RUN_DATE, lake_of
from supportlake.plans.sheets import build_contracts_silver, build_master, build_usage_silver
from supportlake.plans.tracker import silver_frame
from supportlake.sources.tables import read_landing


def _items(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver_frame(spark, source_dir, "item")


def items_list(spark: SparkSession, source_dir: str, start: date | None = None,
               end: date | None = None, status: str | None = None,
               customer: str | None = None, limit: int = 50) -> DataFrame:
    return I.list_items(_items(spark, source_dir), start, end, status, customer, limit)


def items_list_multi(spark: SparkSession, source_dir: str, start: date | None = None,
                     end: date | None = None, status_in=None, customer_in=None,
                     category_in=None, assignee_in=None, limit: int = 200) -> DataFrame:
    return I.list_items_multi(_items(spark, source_dir), start, end, status_in, customer_in,
                              category_in, assignee_in, limit)


def items_page(spark: SparkSession, source_dir: str, size: int = 25, offset: int = 25,
               start: date | None = None, end: date | None = None, status: str | None = None,
               customer: str | None = None) -> DataFrame:
    return I.page(_items(spark, source_dir), size, offset, start, end, status, customer)


def issues_summary(spark: SparkSession, source_dir: str, by: str = "customer",
                   start: date | None = None, end: date | None = None) -> DataFrame:
    return I.summarize(_items(spark, source_dir), by, start, end)


def issues_summary_multi(spark: SparkSession, source_dir: str,
                         dims: tuple[str, ...] = ("customer_name", "issue_type", "assignee"),
                         start: date | None = None, end: date | None = None, top_n: int = 10,
                         min_count: int = 1) -> DataFrame:
    return I.summarize_by(_items(spark, source_dir), list(dims), start, end, top_n, min_count)


def issues_summary_repo(spark: SparkSession, source_dir: str, dims: tuple[str, ...] = ("repo", "assignee"),
                        start: date | None = None, end: date | None = None, top_n: int | None = None,
                        min_count: int = 1) -> DataFrame:
    """Items per repository, here crossed with the people they are assigned to."""
    return I.summarize_by(_items(spark, source_dir), list(dims), start, end, top_n, min_count)


def lead_time_kpi(spark: SparkSession, source_dir: str, start: date | None = None,
                  end: date | None = None, closed_status: str = I.DONE_STATUS) -> DataFrame:
    return I.lead_time(_items(spark, source_dir), start, end, closed_status)


def lead_time_by_group(spark: SparkSession, source_dir: str, by: str = "customer",
                       start: date | None = None, end: date | None = None,
                       closed_status: str = I.DONE_STATUS) -> DataFrame:
    return I.lead_time_by(_items(spark, source_dir), by, start, end, closed_status)


def issue_detail_lookup(spark: SparkSession, source_dir: str, repo: str | None = None) -> DataFrame:
    """Detail of every issue number present in silver items (one lookup per number)."""
    items = _items(spark, source_dir)
    numbers = items.select("issue_number").where(F.col("issue_number").isNotNull()).distinct()
    return I.issue_detail(items, numbers, repo)


def issue_detail_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold detail view, written to the gold table and read back."""
    s = {e: silver_frame(spark, source_dir, e) for e in ("issue", "pull", "item", "comment", "timeline")}
    view = I.detail_view(s["issue"], s["pull"], s["item"], s["comment"], s["timeline"])
    target = lake_of(spark, source_dir).path("gold", "issue_detail")
    view.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


# Target days to close per issue type, used when no targets are given:
# outage '장애' 1, bug '버그' 3, improvement '개선' 14, general '일반' 7.
DEFAULT_SLA_TARGETS = {"장애": 1.0, "버그": 3.0, "개선": 14.0, "일반": 7.0}
DEFAULT_SLA_AS_OF = datetime(2025, 12, 31, 23, 59, 59, tzinfo=timezone.utc)


def sla_compliance(spark: SparkSession, source_dir: str, targets: dict | None = None,
                   as_of: datetime = DEFAULT_SLA_AS_OF) -> DataFrame:
    t = targets or DEFAULT_SLA_TARGETS
    tdf = spark.createDataFrame([(k, float(v)) for k, v in t.items()],
                                StructType([StructField("issue_type", StringType()),
                                            StructField("target_days", DoubleType())]))
    return I.sla_compliance(_items(spark, source_dir), tdf, as_of)


def recurring_issues(spark: SparkSession, source_dir: str, within_days: int = 30) -> DataFrame:
    return I.recurring_issues(_items(spark, source_dir), within_days)


def top_keywords(spark: SparkSession, source_dir: str, n: int = 10,
                 stopwords: list[str] | None = None) -> DataFrame:
    return I.top_keywords(_items(spark, source_dir), n, stopwords)


def monthly_ticket_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return I.monthly_trend(_items(spark, source_dir))


def assignee_workload(spark: SparkSession, source_dir: str) -> DataFrame:
    return I.assignee_workload(_items(spark, source_dir))


def first_response_time(spark: SparkSession, source_dir: str) -> DataFrame:
    return I.first_response(silver_frame(spark, source_dir, "issue"),
                            silver_frame(spark, source_dir, "comment"))


def issue_activity_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return I.activity_daily(silver_frame(spark, source_dir, "timeline"))


def support_load_by_customer(spark: SparkSession, source_dir: str,
                             run_date: date = DEFAULT_RUN_DATE) -> DataFrame:
    return marts.support_load(build_master(spark, source_dir, run_date), _items(spark, source_dir)) \
        .select("customer_name", "domain", "contract_users", "items", "open_items", "outages",
                "items_per_100_users")


def customer_health(spark: SparkSession, source_dir: str,
                    run_date: date = DEFAULT_RUN_DATE) -> DataFrame:
    return marts.customer_health(build_master(spark, source_dir, run_date),
                                 build_usage_silver(spark, source_dir), _items(spark, source_dir))


def pr_merge_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hours from opening to merge of merged pull requests, per repository."""
    return I.merge_time(silver_frame(spark, source_dir, "pull"))


def label_usage_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many issues created in each month carry each label (current labels)."""
    issues = silver_frame(spark, source_dir, "issue")
    return I.label_usage(issues, explode_mapping(issues, "issue_id", "labels", "label_name"))


def item_context(spark: SparkSession, source_dir: str) -> DataFrame:
    """What an agent needs when an item comes in: contract and usage at that time, and the customer's earlier items."""
    return I.item_context(_items(spark, source_dir), build_contracts_silver(spark, source_dir),
                          build_usage_silver(spark, source_dir))


def backlog_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open items at the end of every day per issue type, with that day's openings and closings."""
    return I.backlog_daily(_items(spark, source_dir))


def item_status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long each project item stayed in each status."""
    return I.status_history(snapshots(read_landing(spark, source_dir, "item"), "item"))


def segment_interests(spark: SparkSession, source_dir: str, run_date: date = DEFAULT_RUN_DATE,
                      stopwords: list[str] | None = None) -> DataFrame:
    """What each marketing segment writes about more than others do, for choosing campaign topics."""
    return marts.segment_interests(build_master(spark, source_dir, run_date), _items(spark, source_dir), stopwords)
