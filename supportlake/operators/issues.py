"""Issue analytics over silver project items, issues, comments and timeline.

Date filters are whole UTC days: ``start`` from 00:00 UTC, ``end`` up to the
start of the next day, so the end day counts in full.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supportlake.functions.common import (days_between, pct_change, utc_date, utc_month,
                                          whole_days)
from supportlake.functions.text import item_terms
from supportlake.operators.common import global_row_number, latest_per_key, top_n_per_group
from supportlake.operators.marts import contract_order
from supportlake.operators.timeline import as_of_join, running

# Dimension names accepted by the summaries and the item columns they read.
SUMMARY_AXES = {"customer": "customer_name", "type": "issue_type", "assignee": "assignee",
                "status": "status"}
MULTI_AXES = ("repo", "customer_name", "issue_type", "status", "assignee", "channel", "platform")

# Status of a finished project item ('완료', done).
DONE_STATUS = "완료"


def _utc_midnight(d: date) -> Column:
    return F.lit(f"{d.isoformat()}T00:00:00Z").cast("timestamp")


def in_days(col: str, start: date | None, end: date | None) -> Column:
    """``col`` within the whole UTC days from ``start`` to ``end`` (either open)."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(col) >= _utc_midnight(start))
    if end is not None:
        cond = cond & (F.col(col) < _utc_midnight(end + timedelta(days=1)))
    return cond


def newest_first() -> list:
    return [F.col("created_at").desc_nulls_last(), F.col("project_item_id").asc_nulls_last()]


def filter_items(items: DataFrame, start: date | None = None, end: date | None = None,
                 status: str | None = None, customer: str | None = None) -> DataFrame:
    cond = in_days("created_at", start, end)
    if status is not None:
        cond = cond & (F.col("status") == F.lit(status))
    if customer is not None:
        cond = cond & F.coalesce(F.col("customer_name").contains(F.lit(customer)), F.lit(False))
    return items.where(cond)


def _numbered(top: DataFrame, order: list[Column], start_at: int = 0) -> DataFrame:
    # ``top`` is already cut to a small, fixed number of rows.
    return top.withColumn("position",
                          (F.row_number().over(Window.orderBy(*order)) + F.lit(start_at)).cast("int"))


def list_items(items: DataFrame, start: date | None = None, end: date | None = None,
               status: str | None = None, customer: str | None = None,
               limit: int = 50) -> DataFrame:
    """Newest matching items, at most ``limit``, numbered from 1."""
    top = filter_items(items, start, end, status, customer).orderBy(*newest_first()).limit(int(limit))
    return _numbered(top, newest_first()).select(
        "position", "issue_number", "title", "status", "customer_name", "assignee", "created_at",
        "closed_at")


def list_items_multi(items: DataFrame, start: date | None = None, end: date | None = None,
                     status_in: list[str] | None = None, customer_in: list[str] | None = None,
                     category_in: list[str] | None = None, assignee_in: list[str] | None = None,
                     limit: int = 200) -> DataFrame:
    """Newest items passing every given any-of filter (empty lists mean no filter)."""
    cond = in_days("created_at", start, end)
    for col, values in (("status", status_in), ("customer_name", customer_in),
                        ("issue_type", category_in)):
        if values:
            cond = cond & F.coalesce(F.col(col).isin(list(values)), F.lit(False))
    if assignee_in:
        wanted = F.array(*[F.lit(a.strip().lower()) for a in assignee_in])
        cond = cond & F.coalesce(F.arrays_overlap(F.col("assignees"), wanted), F.lit(False))
    top = items.where(cond).orderBy(*newest_first()).limit(int(limit))
    return _numbered(top, newest_first()).select(
        "position", "project_item_id", "issue_number", "title", "status", "customer_name",
        "issue_type", "assignees", "created_at")


def page(items: DataFrame, size: int, offset: int, start: date | None = None,
         end: date | None = None, status: str | None = None,
         customer: str | None = None) -> DataFrame:
    """Rows ``offset+1`` to ``offset+size`` of the newest-first list."""
    rows = filter_items(items, start, end, status, customer).orderBy(*newest_first()) \
        .offset(int(offset)).limit(int(size))
    out = _numbered(rows, newest_first(), int(offset))
    return out.select(F.col("position").cast("bigint"), "project_item_id", "issue_number", "title",
                      "status", "created_at")


def summarize(items: DataFrame, by: str, start: date | None = None, end: date | None = None,
              top: int = 20) -> DataFrame:
    """Top ``top`` groups by item count, with each group's share of the returned rows."""
    col = SUMMARY_AXES[by]
    counts = items.where(in_days("created_at", start, end)).groupBy(F.col(col).alias("category")) \
        .agg(F.count(F.lit(1)).alias("count"))
    kept = counts.orderBy(F.col("count").desc(), F.col("category").asc_nulls_last()).limit(int(top))
    # ``kept`` has at most ``top`` rows, so the share's window is tiny.
    total = F.sum("count").over(Window.partitionBy(F.lit(1)))
    return kept.select("category", "count", (F.col("count") / total * F.lit(100.0)).alias("share_pct"))


def summarize_by(items: DataFrame, dims: list[str], start: date | None = None,
                 end: date | None = None, top_n: int | None = 10, min_count: int = 1) -> DataFrame:
    """Counts over several axes; an item counts once per assignee (or once with NULL).

    ``top_n`` None returns every group.
    """
    if not dims:
        raise ValueError("dims must not be empty")
    for d in dims:
        if d not in MULTI_AXES:
            raise ValueError(f"unknown dimension {d!r}")
    df = items.where(in_days("created_at", start, end))
    if "assignee" in dims:
        df = df.drop("assignee").select("*", F.explode_outer("assignees").alias("assignee"))
    counts = df.groupBy(*dims).agg(F.count(F.lit(1)).alias("count")) \
        .where(F.col("count") >= F.lit(int(min_count)))
    order = [F.col("count").desc()] + [F.col(d).asc_nulls_last() for d in dims]
    kept = counts if top_n is None else counts.orderBy(*order).limit(int(top_n))
    return kept.select(F.array(*[F.col(d).cast("string") for d in dims]).alias("dim_values"), "count")


def closed_items(items: DataFrame, start: date | None = None, end: date | None = None,
                 closed_status: str = DONE_STATUS) -> DataFrame:
    return items.where((F.col("status") == F.lit(closed_status)) & F.col("closed_at").isNotNull()
                       & in_days("closed_at", start, end)) \
        .withColumn("days", whole_days("created_at", "closed_at"))


def lead_aggs() -> list:
    return [F.count(F.lit(1)).alias("count"), F.avg("days").alias("avg_days"),
            F.min("days").alias("min_days"), F.max("days").alias("max_days")]


def lead_time(items: DataFrame, start: date | None = None, end: date | None = None,
              closed_status: str = DONE_STATUS) -> DataFrame:
    """Count and mean, min, max whole days to close, always one row."""
    return closed_items(items, start, end, closed_status).agg(*lead_aggs())


def lead_time_by(items: DataFrame, by: str, start: date | None = None, end: date | None = None,
                 closed_status: str = DONE_STATUS) -> DataFrame:
    """Lead-time KPI per group, slowest groups first (``position`` from 1)."""
    col = SUMMARY_AXES[by]
    groups = closed_items(items, start, end, closed_status) \
        .groupBy(F.col(col).alias("category")).agg(*lead_aggs())
    ranked = global_row_number(groups, [F.col("avg_days").desc_nulls_last(),
                                        F.col("category").asc_nulls_last()], "position")
    return ranked.select(F.col("position").cast("int"), "category", "count", "avg_days",
                         "min_days", "max_days")


def issue_detail(items: DataFrame, numbers: DataFrame, repo: str | None = None,
                 body_chars: int = 500) -> DataFrame:
    """One item per requested issue number (lowest repo, then lowest item id)."""
    cand = items if repo is None else items.where(F.col("repo") == F.lit(repo))
    wanted = numbers.select(F.col(numbers.columns[0]).cast("int").alias("issue_number")).distinct()
    hits = cand.join(wanted, "issue_number", "left_semi")
    best = latest_per_key(hits, ["issue_number"], [F.col("repo").asc_nulls_last(),
                                                   F.col("project_item_id").asc_nulls_last()])
    return best.select("issue_number", "repo", "project_item_id", "title", "status", "customer_name",
                       "assignee", "created_at", "closed_at",
                       F.substring("body", 1, int(body_chars)).alias("body"))


def sla_compliance(items: DataFrame, targets: DataFrame, as_of: datetime) -> DataFrame:
    """Share of items per type closed within the type's target days, as of ``as_of``.

    ``targets`` has columns ``issue_type`` and ``target_days``; it is a
    caller-supplied lookup with one row per type.
    """
    as_of_ts = F.lit(as_of).cast("timestamp")
    known = items.where(F.col("created_at") <= as_of_ts)
    t = targets.select("issue_type", F.col("target_days").cast("double"))
    joined = known.join(F.broadcast(t), "issue_type")
    met = (F.col("closed_at").isNotNull() & (F.col("closed_at") <= as_of_ts)
           & ((F.unix_micros("closed_at") - F.unix_micros("created_at"))
              <= F.col("target_days") * F.lit(86400.0 * 1e6)))
    per_type = joined.groupBy("issue_type").agg(F.count(F.lit(1)).alias("items"),
                                                F.count_if(met).alias("met"))
    out = t.join(per_type, "issue_type", "left") \
        .withColumn("items", F.coalesce("items", F.lit(0)).cast("bigint")) \
        .withColumn("met", F.coalesce("met", F.lit(0)).cast("bigint"))
    return out.select("issue_type", "target_days", "items", "met",
                      (F.col("items") - F.col("met")).alias("open_or_late"),
                      F.when(F.col("items") > 0, F.col("met") / F.col("items") * F.lit(100.0))
                      .alias("met_pct"))


def overdue_items(items: DataFrame, targets: DataFrame, day: date | None) -> DataFrame:
    """Items that were not closed within their type's target days, as known at 00:00 UTC on ``day``.

    ``targets`` is a caller-supplied lookup with one row per type: ``issue_type`` and ``target_days``.
    ``hours_late`` runs up to the closing, or up to that moment for an open item. Without a day there are no rows.
    """
    clock = F.timestamp_seconds(F.unix_date(F.lit(day).cast("date")).cast("bigint") * 86400)
    deadline = F.timestamp_micros((F.unix_micros("created_at") + F.col("target_days") * F.lit(86400.0 * 1e6)).cast("bigint"))
    late = items.join(F.broadcast(targets), "issue_type").withColumn("deadline", deadline).where(
        (F.col("deadline") <= clock) & (F.col("closed_at").isNull() | (F.col("closed_at") > F.col("deadline"))))
    hours = (F.unix_micros(F.coalesce("closed_at", clock)) - F.unix_micros("deadline")) / F.lit(3600.0 * 1e6)
    return late.select("project_item_id", "customer_name", "issue_type", "assignee", "deadline", "closed_at",
                       hours.alias("hours_late"))


def recurring_issues(items: DataFrame, within_days: int = 30) -> DataFrame:
    """Per customer and type: items, repeats within ``within_days`` and mean lead days.

    The previous item of a group is found inside fixed time buckets of
    ``within_days``: within a bucket by a window, and for a bucket's first
    item from the last item of the immediately preceding bucket (an older
    predecessor is always too far back).  Windows therefore never span a
    whole customer's history.
    """
    width = int(within_days) * 86400 * 1000000
    keys = ["customer_name", "issue_type"]
    df = items.where(F.col("customer_name").isNotNull() & F.col("issue_type").isNotNull()) \
        .select(*keys, "project_item_id", "created_at", "closed_at") \
        .withColumn("_us", F.unix_micros("created_at")) \
        .withColumn("_bucket", F.floor(F.col("_us") / F.lit(max(width, 1))).cast("bigint"))
    w = Window.partitionBy(*keys, "_bucket").orderBy("_us", "project_item_id")
    df = df.withColumn("_prev", F.lag("_us").over(w))
    last_in_bucket = df.groupBy(*keys, "_bucket").agg(F.max("_us").alias("_last")) \
        .select(*keys, (F.col("_bucket") + 1).alias("_bucket"), "_last")
    df = df.join(last_in_bucket, keys + ["_bucket"], "left") \
        .withColumn("_prev", F.coalesce("_prev", "_last"))
    repeat = F.col("_prev").isNotNull() & ((F.col("_us") - F.col("_prev")) <= F.lit(width))
    closed = F.col("closed_at").isNotNull()
    out = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("items"),
        F.count_if(repeat).alias("repeats"),
        F.avg(F.when(closed, days_between("created_at", "closed_at"))).alias("mean_lead_days"))
    return out.where(F.col("items") >= 2)


def top_keywords(items: DataFrame, n: int = 10, stopwords: list[str] | None = None) -> DataFrame:
    """The ``n`` most-mentioned terms of item titles and bodies per creation month."""
    terms = items.select(utc_month("created_at").alias("month"), F.explode(item_terms()).alias("term"))
    if stopwords:
        terms = terms.where(~F.col("term").isin(list(stopwords)))
    counts = terms.groupBy("month", "term").agg(F.count(F.lit(1)).alias("mentions"))
    top = top_n_per_group(counts, ["month"], [F.col("mentions").desc(), F.col("term").asc()], n)
    return top.select("month", F.col("rank").cast("int"), "term", "mentions")


def monthly_trend(items: DataFrame) -> DataFrame:
    """Items per month and type, with growth against the previous month row of the type."""
    counts = items.groupBy(utc_month("created_at").alias("month"), "issue_type") \
        .agg(F.count(F.lit(1)).alias("items"))
    w = Window.partitionBy("issue_type").orderBy("month")
    return counts.withColumn("growth_pct", pct_change(F.col("items"), F.lag("items").over(w))) \
        .select("month", "issue_type", "items", "growth_pct")


def assignee_workload(items: DataFrame) -> DataFrame:
    """Open and closed items and mean lead days per assignee (NULL for unassigned)."""
    per = items.select(F.explode_outer("assignees").alias("assignee"), "created_at", "closed_at")
    closed = F.col("closed_at").isNotNull()
    return per.groupBy("assignee").agg(
        F.count_if(~closed).alias("open_items"),
        F.count_if(closed).alias("closed_items"),
        F.avg(F.when(closed, days_between("created_at", "closed_at"))).alias("mean_lead_days"))


def first_response(issues: DataFrame, comments: DataFrame) -> DataFrame:
    """First comment by someone other than the author, per issue."""
    i = issues.select("issue_id", "repo", "number", "created_at", F.col("author").alias("_author"))
    c = comments.select("repo", "number", F.col("author").alias("_c_author"),
                        F.col("created_at").alias("_c_at"))
    other = (F.col("_c_author").isNull() | F.col("_author").isNull()
             | (F.col("_c_author") != F.col("_author")))
    responses = i.join(c, ["repo", "number"]).where(other & (F.col("_c_at") >= F.col("created_at"))) \
        .groupBy("issue_id").agg(F.min("_c_at").alias("first_response_at"))
    out = i.join(responses, "issue_id", "left")
    hours = (F.unix_millis("first_response_at") - F.unix_millis("created_at")) / F.lit(3600000.0)
    return out.select("issue_id", "repo", "number", "created_at", "first_response_at",
                      hours.alias("response_hours"))


def activity_daily(timeline: DataFrame) -> DataFrame:
    """Events and distinct issues per day and event type, with the busiest issue.

    Events are first counted per issue (partial aggregation absorbs a hot
    issue); the busiest issue is then a ``min`` over (−count, repo, number).
    """
    per_issue = timeline.groupBy(utc_date("created_at").alias("day"), "event", "repo", "number") \
        .agg(F.count(F.lit(1)).alias("_n"))
    out = per_issue.groupBy("day", "event").agg(
        F.sum("_n").cast("bigint").alias("events"),
        F.count(F.lit(1)).alias("issues"),
        F.min(F.struct((-F.col("_n")).alias("n"), F.col("repo").alias("repo"),
                       F.col("number").alias("number"))).alias("_top"))
    return out.select("day", "event", "events", "issues",
                      F.concat(F.col("_top.repo"), F.lit("#"), F.col("_top.number").cast("string"))
                      .alias("top_issue"))


RECENT_COMMENTS = 5


def detail_view(issues: DataFrame, pulls: DataFrame, items: DataFrame, comments: DataFrame,
                timeline: DataFrame, recent: int = RECENT_COMMENTS) -> DataFrame:
    """One wide row per issue and pull request with project fields, comments and timeline.

    Children are aggregated to one row per (repo, number) before the join, so
    nothing fans out. They hold whole texts, so they are merged, never sent whole to every task.
    """
    base = issues.select(F.lit("ISSUE").alias("doc_type"), "repo", "number", "title", "state",
                         "author", "labels", "assignees", "created_at", "closed_at",
                         F.lit(None).cast("timestamp").alias("merged_at")) \
        .unionByName(pulls.select(F.lit("PR").alias("doc_type"), "repo", "number", "title", "state",
                                  "author", "labels", "assignees", "created_at", "closed_at",
                                  "merged_at"))
    project = latest_per_key(items.where(F.col("repo").isNotNull()), ["repo", "issue_number"],
                             [F.col("project_item_id").asc()]) \
        .select("repo", F.col("issue_number").alias("number"),
                F.col("status").alias("project_status"), "customer_name", "issue_type",
                F.lit("ISSUE").alias("doc_type"))
    last = top_n_per_group(comments, ["repo", "number"],
                           [F.col("created_at").desc_nulls_last(), F.col("comment_id").desc()],
                           recent, "_r")
    recent_c = last.groupBy("repo", "number").agg(F.array_sort(F.collect_list(F.struct(
        F.col("created_at").alias("k1"), F.col("comment_id").alias("k2"),
        F.col("author"), F.col("body")))).alias("_c"))
    recent_c = recent_c.select("repo", "number", F.transform("_c", lambda x: F.struct(
        x["k2"].alias("comment_id"), x["author"].alias("author"), x["k1"].alias("created_at"),
        x["body"].alias("body"))).alias("recent_comments"))
    events = timeline.groupBy("repo", "number").agg(F.array_sort(F.collect_list(F.struct(
        F.col("created_at").alias("k1"), F.col("event_uid").alias("k2"), "event", "actor",
        "detail"))).alias("_t"))
    events = events.select("repo", "number", F.transform("_t", lambda x: F.struct(
        x["k2"].alias("event_uid"), x["event"].alias("event"), x["actor"].alias("actor"),
        x["detail"].alias("detail"), x["k1"].alias("created_at"))).alias("timeline"))
    out = base.join(project.hint("merge"), ["doc_type", "repo", "number"], "left") \
        .join(recent_c.hint("merge"), ["repo", "number"], "left") \
        .join(events.hint("merge"), ["repo", "number"], "left")
    empty_c = F.array().cast("array<struct<comment_id:bigint,author:string,created_at:timestamp,body:string>>")
    empty_t = F.array().cast("array<struct<event_uid:string,event:string,actor:string,detail:string,created_at:timestamp>>")
    return out.select("doc_type", "repo", "number", "title", "state", "author", "labels", "assignees",
                      "created_at", "closed_at", "merged_at", "project_status", "customer_name",
                      "issue_type", F.coalesce("recent_comments", empty_c).alias("recent_comments"),
                      F.coalesce("timeline", empty_t).alias("timeline"))


def view_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Entries of the detail view that are new, gone or changed, with the names of the columns that differ.

    Should several rows share type, repository and number, their sets of values are compared.
    """
    keys = ["doc_type", "repo", "number"]
    columns = [name for name in new.columns if name not in keys]

    def values(name: str, side: str) -> Column:
        # A null is a value too, so each value is wrapped.
        return F.sort_array(F.collect_set(F.when(F.col("_side") == side, F.struct(name))))

    both = old.withColumn("_side", F.lit("old")).unionByName(new.withColumn("_side", F.lit("new")))
    entries = both.groupBy(*keys).agg(
        F.bool_or(F.col("_side") == "old").alias("_old"), F.bool_or(F.col("_side") == "new").alias("_new"),
        F.array_compact(F.array(*[F.when(values(name, "old") != values(name, "new"), F.lit(name)) for name in columns]))
        .alias("_differ"))
    change = F.when(~F.col("_old"), "new").when(~F.col("_new"), "gone").when(F.size("_differ") > 0, "changed")
    return entries.withColumn("change", change).where("change is not null").select(
        *keys, "change", F.when(F.col("change") == "changed", F.col("_differ")).alias("changed_columns"))


def merge_time(pulls: DataFrame) -> DataFrame:
    """Merged pull requests per repository with mean, minimum and maximum hours to merge."""
    merged = pulls.where(F.col("merged_at").isNotNull()) \
        .withColumn("_h", (F.unix_millis("merged_at") - F.unix_millis("created_at")) / F.lit(3600000.0))
    return merged.groupBy("repo").agg(F.count(F.lit(1)).alias("merged_prs"),
                                      F.avg("_h").alias("avg_hours"), F.min("_h").alias("min_hours"),
                                      F.max("_h").alias("max_hours"))


def label_usage(issues: DataFrame, labels: DataFrame) -> DataFrame:
    """Issues carrying each label, per UTC creation month of the issue."""
    months = issues.select("issue_id", utc_month("created_at").alias("month"))
    return labels.join(months, "issue_id").groupBy("month", "label_name") \
        .agg(F.count(F.lit(1)).alias("issues"))


def item_context(items: DataFrame, contracts: DataFrame, usage: DataFrame) -> DataFrame:
    """Each item with its customer's contract, usage and earlier items as they were when it was created.

    The contract is the newest one dated on or before the creation day (UTC), the
    usage that of the contract's domain in the newest month before the creation
    month. Earlier items of the same customer are counted, with those still open
    at that moment, and the last of them is named.
    """
    day_us = 86400 * 1000000
    columns = ["domain", "contract_status", "contract_gb", "contract_users", "contract_date"]
    dated = contracts.where("contract_date is not null and customer_name is not null")
    known = latest_per_key(dated, ["customer_name", "contract_date"], contract_order()).select(
        "customer_name", (F.unix_date("contract_date").cast("long") * day_us).alias("at"), F.lit("").alias("id"),
        F.lit(0).alias("step"), F.struct(*columns).alias("contract"))
    created, closed = F.unix_micros("created_at"), F.unix_micros("closed_at")
    # A closing counts for items created at that moment or later. One dated before the item itself follows it at once.
    late = closed > created
    openings = items.select("customer_name", created.alias("at"), F.col("project_item_id").alias("id"), F.lit(1).alias("step"),
                            F.lit(1).alias("opened"), F.col("project_item_id").alias("opened_id"), "created_at")
    closings = items.where("closed_at is not null").select(
        "customer_name", F.greatest(closed, created).alias("at"), F.when(late, "").otherwise(F.col("project_item_id")).alias("id"),
        F.when(late, 0).otherwise(2).alias("step"), F.lit(1).alias("closed"))
    events = openings.unionByName(known, allowMissingColumns=True).unionByName(closings, allowMissingColumns=True)
    seen = running(events, ["customer_name"], ["at", "id", "step"],
                   {"earlier_items": "opened", "closed_items": "closed"},
                   {"last_contract": "contract", "previous_item_id": "opened_id"}).where("opened = 1")
    named = F.col("customer_name").isNotNull()
    rows = seen.select(
        F.col("opened_id").alias("project_item_id"), "customer_name", "created_at",
        *[F.when(named, F.col(f"last_contract.{name}")).alias(name) for name in columns],
        F.when(named, F.col("earlier_items")).otherwise(0).cast("bigint").alias("earlier_items"),
        F.when(named, F.col("earlier_items") - F.col("closed_items")).otherwise(0).cast("bigint").alias("open_items"),
        F.when(named, F.col("previous_item_id")).alias("previous_item_id"))
    months = usage.where(F.col("usage_month").rlike(r"^[0-9]{4}-(0[1-9]|1[0-2])\z"))
    out = as_of_join(rows, months, "domain", utc_month("created_at"), F.col("usage_month"),
                     ["usage_month", "usage_bytes", "active_users"], inclusive=False)
    return out.select("project_item_id", "customer_name", "created_at", *columns, "usage_month", "usage_bytes",
                      "active_users", "earlier_items", "open_items", "previous_item_id")


def backlog_daily(items: DataFrame) -> DataFrame:
    """Items opened, closed and still open per UTC day and issue type, on every day of the calendar.

    An item closed before its creation counts as closed on its first day.
    """
    opened, closed = utc_date("created_at"), utc_date("closed_at")
    moves = items.where("created_at is not null").select("issue_type", F.explode(F.array_compact(F.array(
        F.struct(opened.alias("day"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
        F.when(closed.isNotNull(), F.struct(F.greatest(opened, closed).alias("day"), F.lit(0).alias("opened"),
                                            F.lit(1).alias("closed")))))).alias("move")).select("issue_type", "move.*")
    days = moves.groupBy("day", "issue_type").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed")) \
        .checkpoint(eager=True)
    first, last = days.agg(F.min("day"), F.max("day")).first()
    calendar = days.select("issue_type").distinct().select(
        F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))).alias("day"), "issue_type",
        F.lit(0).alias("opened"), F.lit(0).alias("closed"))
    whole = days.unionByName(calendar).groupBy("day", "issue_type").agg(
        F.sum("opened").cast("bigint").alias("opened"), F.sum("closed").cast("bigint").alias("closed"))
    before = running(whole, ["issue_type"], ["day"], {"opened_before": "opened", "closed_before": "closed"})
    return before.select("day", "issue_type", "opened", "closed",
                         (F.col("opened_before") - F.col("closed_before") + F.col("opened") - F.col("closed")).alias("open_items"))


def status_history(snapshots: DataFrame) -> DataFrame:
    """Periods that each project item spent in one status, from all its snapshots, to find where items wait.

    Snapshots without a status or an update time do not count; of several with one update time the
    last landed one does. The last period of an item is open: its ``until`` and ``hours`` are null.
    A busy item's snapshots are spread over tasks; only its changes of status meet in one window.
    """
    known = snapshots.where("updated_at is not null and status <> ''") \
        .select("project_item_id", "status", "updated_at", "ingest_date", "source_line")
    moments = latest_per_key(known, ["project_item_id", "updated_at"],
                             [F.col("ingest_date").desc_nulls_last(), F.col("source_line").desc()])
    seen = running(moments.select("project_item_id", "updated_at", "status"), ["project_item_id"], ["updated_at"],
                   lasts={"_before": "status"})
    w = Window.partitionBy("project_item_id").orderBy("since")
    periods = seen.where("_before is null or _before <> status").withColumnRenamed("updated_at", "since") \
        .withColumn("until", F.lead("since").over(w))
    return periods.select("project_item_id", F.row_number().over(w).alias("period"), "status", "since", "until",
                          ((F.unix_millis("until") - F.unix_millis("since")) / F.lit(3600000.0)).alias("hours"))
