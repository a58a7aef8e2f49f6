"""DuckDB SQL stating what some jobs return, over the raw tables.

Each ``oracle/*.sql`` file computes one result from tables registered under
their raw names (``usage_sheet``, ``chat_messages``, ...).  A ``{name}`` inside a
file stands for the SQL of the fragment of that name (see ``FRAGMENTS``); ``{name@yyyy-mm-dd}`` for
the same over landing lines up to that date.
"""

from __future__ import annotations

import re
from pathlib import Path

ORACLE_DIR = Path(__file__).with_name("oracle")

# Query name -> file computing its result.
ORACLE_FILES = {
    "usage_silver": "usage_monthly_maxima.sql",
    "contacts_silver": "contacts_with_flag.sql",
    "contracts_silver": "contracts_typed.sql",
    "revenue_by_csp": "active_contracts_by_csp.sql",
    "revenue_by_sector": "active_contracts_by_sector.sql",
    "usage_analytics": "usage_growth_and_tier.sql",
    "customer_master": "newest_contract_with_contacts_and_usage.sql",
    "revenue_rank": "active_contracts_dense_rank.sql",
    "contract_headroom": "headroom_against_contract.sql",
    "marketing_segments": "customers_by_sector_and_tier.sql",
    "contract_book_as_of": "newest_contract_by_date.sql",
    "domain_orphans": "unmatched_sheet_domains.sql",
    "usage_spikes": "usage_jumps.sql",
    "issues_silver": "newest_issue_snapshot.sql",
    "pulls_silver": "newest_pull_snapshot.sql",
    "comments_silver": "newest_comment_snapshot.sql",
    "project_items_silver": "newest_item_snapshot.sql",
    "timeline_silver": "newest_timeline_line.sql",
    "issue_labels_silver": "issue_label_pairs.sql",
    "issue_assignees_silver": "issue_assignee_pairs.sql",
    "pr_labels_silver": "pr_label_pairs.sql",
    "items_list": "newest_items_first.sql",
    "items_list_multi": "newest_items_first_wide.sql",
    "items_page": "second_page_of_items.sql",
    "issues_summary": "top_customers_share.sql",
    "issues_summary_multi": "top_customer_type_assignee.sql",
    "lead_time_kpi": "done_lead_time.sql",
    "lead_time_by_group": "done_lead_time_per_customer.sql",
    "issue_detail_lookup": "first_item_per_number.sql",
    "sla_compliance": "items_within_target.sql",
    "recurring_issues": "repeat_requests.sql",
    "monthly_ticket_trend": "items_per_month_and_type.sql",
    "assignee_workload": "per_assignee_load.sql",
    "support_load_by_customer": "items_per_master_customer.sql",
    "first_response_time": "first_other_comment.sql",
    "issue_activity_daily": "events_per_day_and_type.sql",
    "tracker_orphans": "children_without_parent.sql",
    "tracker_bronze_ingest": "landed_objects_with_id.sql",
    "tracker_quarantine": "broken_rules_per_line.sql",
    "search_request_validation": "normalised_requests.sql",
    "project_items_sorted_layout": "items_by_creation_month.sql",
    "pr_merge_time": "hours_to_merge.sql",
    "label_usage_monthly": "labels_per_month.sql",
    "doc_chunks": "sentence_chunks.sql",
    "sparse_vectors": "term_slot_counts.sql",
    "bm25_weights": "bm25_reweighted.sql",
    "sparse_search": "keyword_top_documents.sql",
    "search_no_hits": "requests_without_hits.sql",
    "text_strip_html": "bodies_without_html.sql",
    "text_flatten_links": "bodies_with_flat_links.sql",
    "text_split_code": "bodies_without_fenced_code.sql",
    "vector_sync_plan": "chunk_changes_since_june.sql",
    "vector_sync": "sync_state_after_second_sync.sql",
    "tracker_incremental_upsert": "issues_incremental_columns.sql",
    "tracker_stream_upsert": "issues_stream_columns.sql",
    "compose_text": "titled_documents.sql",
    "ad_hoc_sql": "items_by_status_and_type.sql",
    "sheet_bronze_ingest": "landed_sheets.sql",
    "text_merge_short_lines": "bodies_with_merged_lines.sql",
    "text_strip_emoji": "texts_without_emoji.sql",
    "text_markdown": "texts_with_plain_markdown.sql",
    "customer_health": "account_attention.sql",
    "issue_detail_view": "issue_and_pr_details.sql",
    "item_context": "items_as_they_came_in.sql",
    "backlog_daily": "open_items_per_day.sql",
    "layer_reconciliation": "tracker_rows_per_layer.sql",
    "detail_view_upkeep": "nightly_detail_changes.sql",
    "item_status_history": "item_status_periods.sql",
    "storage_forecast": "months_until_storage_is_full.sql",
    "segment_interests": "terms_per_segment.sql",
}

# Building blocks that other files use by name, in dependency order.
FRAGMENTS = {
    "contracts": "contracts_typed.sql",
    "usage": "usage_monthly_maxima.sql",
    "contacts": "contacts_with_flag.sql",
    "contacts_per_domain": "contacts_per_domain.sql",
    "master": "newest_contract_with_contacts_and_usage.sql",
    "distinct_messages": "distinct_messages.sql",
    "issue_snapshots": "issue_snapshots.sql",
    "pull_snapshots": "pull_snapshots.sql",
    "comment_snapshots": "comment_snapshots.sql",
    "item_snapshots": "item_snapshots.sql",
    "timeline_snapshots": "timeline_lines.sql",
    "issues": "newest_issue_snapshot.sql",
    "pulls": "newest_pull_snapshot.sql",
    "comments": "newest_comment_snapshot.sql",
    "items": "newest_item_snapshot.sql",
    "timeline": "newest_timeline_line.sql",
    "done_items": "done_item_days.sql",
    "stream_chunks": "stream_chunks.sql",
    "chunk_texts": "chunk_texts.sql",
    "chunks": "sentence_chunks.sql",
    "postings": "term_slot_counts.sql",
    "requests": "normalised_requests.sql",
    "keyword_search": "keyword_top_documents.sql",
    "answers": "answers_assembled.sql",
    "documents": "comment_threads.sql",
    "headroom": "headroom_against_contract.sql",
    "support": "items_per_master_customer.sql",
    "usage_analytics": "usage_growth_and_tier.sql",
    "bronze": "landed_objects_with_id.sql",
    "details": "issue_and_pr_details.sql",
}

# Tables of the nightly run with their layer; the row count of each is that of its statement.
NIGHTLY_TABLES = [
    ("sheet_bronze_ingest", "bronze"), ("tracker_bronze_ingest", "bronze"), ("usage_silver", "silver"),
    ("contracts_silver", "silver"), ("contacts_silver", "silver"), ("issues_silver", "silver"),
    ("pulls_silver", "silver"), ("comments_silver", "silver"), ("project_items_silver", "silver"),
    ("timeline_silver", "silver"), ("issue_labels_silver", "silver"), ("issue_assignees_silver", "silver"),
    ("pr_labels_silver", "silver"), ("customer_master", "gold"), ("usage_analytics", "gold"),
    ("revenue_rank", "gold")]

# Slot of a term: its MD5 digest as an unsigned 128-bit number modulo 10^6, from
# the two 64-bit halves (2^64 mod 10^6 = 551616); ``{slot:col}`` in a file.
TERM_SLOT = ("((CAST(('0x' || substr(md5({c}), 1, 16)) AS UBIGINT) % 1000000) * 551616 "
             "+ CAST(('0x' || substr(md5({c}), 17, 16)) AS UBIGINT) % 1000000) % 1000000")

# End of the chunk starting at ``w.s`` in ``t`` (text end, else the last boundary
# in (s+1800, s+3600], else s+3600); ``{chunk_end}`` in a file.
CHUNK_END = ("(CASE WHEN t.n <= w.s + 3600 THEN t.n ELSE coalesce(list_max(list_filter(t.bounds, "
             "lambda b: b > w.s + 1800 AND b <= w.s + 3600)), w.s + 3600) END)")

# ISO timestamp text (date, 'T' or space, time, optional fraction, 'Z', offset or
# nothing for UTC) to a UTC timestamp cut to the millisecond; ``{ts:col}`` in a file.
TIMESTAMP_TEXT = (
    "CASE WHEN regexp_full_match({c}, '([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})[T ]([0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]+)?)(Z|[+-][0-9]{{2}}:[0-9]{{2}})?') "
    "THEN date_trunc('millisecond', TRY_CAST(regexp_extract({c}, '^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1) || 'T' "
    "|| regexp_extract({c}, '[T ]([0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]+)?)', 1) "
    "|| coalesce(nullif(regexp_extract({c}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$', 1), ''), 'Z') AS TIMESTAMPTZ)) END")


def _read(name: str) -> str:
    return (ORACLE_DIR / name).read_text(encoding="utf-8")


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


# Estimated tokens of a text: 0 when NULL or empty, else Hangul syllables div 2
# plus other characters div 4 plus 1; ``{est:col}`` in a file.
TOKEN_ESTIMATE = (
    "(CASE WHEN {c} IS NULL OR {c} = '' THEN 0 ELSE "
    "length(regexp_replace({c}, '[^가-힣]', '', 'g')) // 2 "
    "+ (length({c}) - length(regexp_replace({c}, '[^가-힣]', '', 'g'))) // 4 + 1 END)")


def _timestamps(sql: str) -> str:
    sql = re.sub(r"\{ts:([A-Za-z_][A-Za-z0-9_]*)\}", lambda m: TIMESTAMP_TEXT.format(c=m.group(1)), sql)
    sql = re.sub(r"\{est:([A-Za-z_][A-Za-z0-9_.]*)\}", lambda m: TOKEN_ESTIMATE.format(c=m.group(1)), sql)
    sql = re.sub(r"\{slot:([A-Za-z_][A-Za-z0-9_.]*)\}", lambda m: TERM_SLOT.format(c=m.group(1)), sql)
    return sql.replace("{chunk_end}", CHUNK_END)


LANDINGS = ("tracker_issues", "tracker_pulls", "tracker_comments", "tracker_items", "tracker_timeline")


def _as_of(sql: str, day: str) -> str:
    """The statement over landing lines with ingest_date on or before ``day``."""
    for t in LANDINGS:
        sql = re.sub(rf"\bFROM {t}\b", f"FROM (SELECT * FROM {t} WHERE ingest_date <= DATE '{day}')", sql)
    return sql


def expand(sql: str, depth: int = 0) -> str:
    """The statement with its fragments and short forms written out."""
    if depth > 8:
        raise ValueError("fragments nest too deeply")
    sql = _timestamps(sql)
    for key, day in set(re.findall(r"\{([a-z_]+)@([0-9]{4}-[0-9]{2}-[0-9]{2})\}", sql)):
        body = _as_of(expand(_strip_comments(_read(FRAGMENTS[key])), depth + 1), day)
        sql = sql.replace("{" + key + "@" + day + "}", body)
    for key, name in FRAGMENTS.items():
        token = "{" + key + "}"
        if token in sql:
            sql = sql.replace(token, expand(_strip_comments(_read(name)), depth + 1))
    return sql


def oracle_sql_for(query: str) -> str:
    return expand(_read(ORACLE_FILES[query]))


def nightly_counts_sql() -> str:
    """Rows per table of the nightly run, from the statements of the tables' own queries."""
    parts = [f"SELECT '{name}' AS table_name, '{layer}' AS layer, "
             f"(SELECT CAST(count(*) AS BIGINT) FROM ({oracle_sql_for(name)})) AS rows"
             for name, layer in NIGHTLY_TABLES]
    return "\nUNION ALL\n".join(parts)


def oracle_queries() -> dict[str, str]:
    out = {q: oracle_sql_for(q) for q in ORACLE_FILES}
    out["nightly_refresh"] = nightly_counts_sql()
    return out
