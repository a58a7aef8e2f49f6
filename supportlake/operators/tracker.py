"""Issue-tracker landings to bronze, quarantine and conformed silver entities.

Each landing row is one exported JSON line: a snapshot of an issue, pull
request, comment, project-board item or timeline event on its landing day.
Snapshots arrive repeated, late and out of order; silver keeps the newest
valid snapshot per entity.  The newest-row choice is a per-key
``row_number() == 1``, which Spark limits per key before the shuffle, so a
hot entity does not move all of its snapshots.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supportlake.functions.common import days_between, utc_date
from supportlake.functions.tracker import (field, handle, handle_list, present, ts_field,
                                           with_object)
from supportlake.operators.common import latest_per_key


@dataclass(frozen=True)
class EntitySpec:
    entity: str
    key: str
    id_type: str
    parents: tuple[str, ...]
    states: tuple[str, ...] | None = None


ENTITIES = {
    "issue": EntitySpec("issue", "issue_id", "bigint", ("repo", "number"), ("OPEN", "CLOSED")),
    "pull": EntitySpec("pull", "pr_id", "bigint", ("repo", "number"), ("OPEN", "CLOSED", "MERGED")),
    "comment": EntitySpec("comment", "comment_id", "bigint", ("repo", "number")),
    "item": EntitySpec("item", "project_item_id", "string", ("issue_number",)),
    "timeline": EntitySpec("timeline", "event_uid", "string", ("repo", "number")),
}

# Rule names in the order they are checked.
RULES = ("not_object", "no_id", "no_parent", "bad_state", "bad_created_at")


def _state(v: Column) -> Column:
    return F.upper(F.trim(field(v, "state")))


def rule_violations(spec: EntitySpec, v: Column, obj: Column) -> Column:
    """Names of the conformance rules a line breaks, in rule order."""
    has_parents = F.lit(True)
    for p in spec.parents:
        has_parents = has_parents & present(v, p)
    checks = [F.when(~present(v, "id"), F.lit("no_id")),
              F.when(~has_parents, F.lit("no_parent"))]
    if spec.states is not None:
        ok_state = F.coalesce(_state(v).isin(list(spec.states)), F.lit(False))
        checks.append(F.when(~ok_state, F.lit("bad_state")))
    checks.append(F.when(ts_field(v, "created_at").isNull(), F.lit("bad_created_at")))
    return F.when(~obj, F.array(F.lit("not_object"))).otherwise(F.array_compact(F.array(*checks)))


def checked(landing: DataFrame, entity: str) -> DataFrame:
    """Landing rows with the parsed line ``_v`` and their broken ``rules``."""
    spec = ENTITIES[entity]
    df = with_object(landing.select("ingest_date", "line"), "line", "_v")
    obj = F.col("_v").isNotNull()
    return df.withColumn("rules", rule_violations(spec, F.col("_v"), obj))


def quarantine(landings: dict[str, DataFrame]) -> DataFrame:
    """Every landed line that breaks a rule, repeats included, with the rules it breaks."""
    parts = []
    for entity, landing in landings.items():
        parts.append(checked(landing, entity)
                     .where(F.size("rules") > 0)
                     .select(F.lit(entity).alias("entity"), "ingest_date", "line", "rules"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def bronze(landings: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Accepted bronze rows and rejected lines with a reason.

    A line is accepted when it is a JSON object with a non-null ``id``;
    bronze keeps repeats.
    """
    accepted, rejected = [], []
    for entity, landing in landings.items():
        df = with_object(landing.select("ingest_date", "line"), "line", "_v")
        obj = F.col("_v").isNotNull()
        ok = obj & present(F.col("_v"), "id")
        reason = F.when(~obj, F.lit("not_object")).otherwise(F.lit("no_id"))
        tagged = df.withColumn("_ok", ok).withColumn("_reason", reason)
        accepted.append(tagged.where("_ok").select(
            F.lit(entity).alias("entity"), field(F.col("_v"), "id").alias("entity_key"),
            "ingest_date", F.col("line").alias("raw")))
        rejected.append(tagged.where(~F.col("_ok")).select(
            F.lit(entity).alias("entity"), "ingest_date", "line", F.col("_reason").alias("reason")))
    acc, rej = accepted[0], rejected[0]
    for a, r in zip(accepted[1:], rejected[1:]):
        acc, rej = acc.unionByName(a), rej.unionByName(r)
    return acc, rej


def _typed(entity: str, v: Column) -> list[Column]:
    spec = ENTITIES[entity]
    key = field(v, "id", spec.id_type).alias(spec.key)
    created = ts_field(v, "created_at")
    if entity in ("issue", "pull"):
        closed = ts_field(v, "closed_at")
        state = _state(v)
        if entity == "pull":
            state = F.when(state == F.lit("MERGED"), F.lit("CLOSED")).otherwise(state)
        cols = [key, field(v, "repo").alias("repo"), field(v, "number", "int").alias("number"),
                field(v, "title").alias("title"), field(v, "body").alias("body"),
                state.alias("state"), handle(field(v, "author")).alias("author"),
                handle_list(field(v, "labels", "array<string>")).alias("labels"),
                handle_list(field(v, "assignees", "array<string>")).alias("assignees")]
        if entity == "pull":
            cols.append(field(v, "draft", "boolean").alias("draft"))
        cols += [created.alias("created_at"), ts_field(v, "updated_at").alias("updated_at"),
                 closed.alias("closed_at")]
        if entity == "pull":
            cols.append(ts_field(v, "merged_at").alias("merged_at"))
        cols += [utc_date(created).alias("created_date"),
                 days_between(created, closed).alias("lead_time")]
        return cols
    if entity == "comment":
        return [key, field(v, "repo").alias("repo"), field(v, "number", "int").alias("number"),
                handle(field(v, "author")).alias("author"), field(v, "body").alias("body"),
                created.alias("created_at"), ts_field(v, "updated_at").alias("updated_at")]
    if entity == "item":
        def t(name: str) -> Column:
            return F.trim(field(v, name)).alias(name)

        return [key, field(v, "repo").alias("repo"),
                field(v, "issue_number", "int").alias("issue_number"), t("title"),
                field(v, "body").alias("body"), t("status"), t("customer_name"), t("issue_type"),
                handle(field(v, "assignee")).alias("assignee"),
                handle_list(field(v, "assignees", "array<string>")).alias("assignees"),
                t("channel"), t("platform"), created.alias("created_at"),
                ts_field(v, "closed_at").alias("closed_at"),
                ts_field(v, "updated_at").alias("updated_at")]
    if entity == "timeline":
        return [key, field(v, "repo").alias("repo"), field(v, "number", "int").alias("number"),
                handle(field(v, "event")).alias("event"), handle(field(v, "actor")).alias("actor"),
                field(v, "detail").alias("detail"), created.alias("created_at")]
    raise ValueError(entity)


def snapshots(landing: DataFrame, entity: str) -> DataFrame:
    """Valid typed snapshots with their landing date and source line."""
    df = checked(landing, entity).where(F.size("rules") == 0)
    return df.select(*_typed(entity, F.col("_v")), "ingest_date",
                     F.col("line").alias("source_line"))


def snapshot_order(entity: str) -> list[Column]:
    order = [] if entity == "timeline" else [F.col("updated_at").desc_nulls_last()]
    return order + [F.col("ingest_date").desc_nulls_last(), F.col("source_line").desc_nulls_last()]


def newest(snaps: DataFrame, entity: str) -> DataFrame:
    """The newest snapshot per entity key (keeps ``source_line`` for later merges)."""
    return latest_per_key(snaps, [ENTITIES[entity].key], snapshot_order(entity))


def conform(landing: DataFrame, entity: str) -> DataFrame:
    """Silver rows of one entity from its landing rows (``source_line`` kept)."""
    return newest(snapshots(landing, entity), entity)


def merge_newest(entity: str):
    """Merge function for a versioned silver table: newest row per key wins."""

    def _merge(current: DataFrame | None, updates: DataFrame) -> DataFrame:
        both = updates if current is None else current.unionByName(updates)
        return newest(both, entity)

    return _merge


def explode_mapping(silver: DataFrame, key: str, array_col: str, out_col: str) -> DataFrame:
    """Parent-to-value pairs from an already normalised array column."""
    return (silver.select(key, F.explode(array_col).alias(out_col))
            .where(F.col(out_col).isNotNull() & (F.col(out_col) != F.lit("")))
            .distinct())


def replace_children(existing: DataFrame | None, parents: DataFrame, pairs: DataFrame,
                     key: str) -> DataFrame:
    """Replace all pairs of each parent in ``parents`` by its new ``pairs``."""
    if existing is None:
        return pairs
    kept = existing.join(parents.select(key).distinct(), key, "left_anti")
    return kept.unionByName(pairs)


def orphans(issues: DataFrame, pulls: DataFrame, comments: DataFrame, timeline: DataFrame,
            items: DataFrame) -> DataFrame:
    """Children whose parent issue or pull request is not in silver."""
    parents = issues.select("repo", "number").unionByName(pulls.select("repo", "number")).distinct()
    issue_parents = issues.select("repo", F.col("number").alias("issue_number")).distinct()
    c = comments.join(parents, ["repo", "number"], "left_anti").select(
        F.lit("comment").alias("child_entity"), F.col("comment_id").cast("string").alias("child_key"),
        "repo", "number")
    t = timeline.join(parents, ["repo", "number"], "left_anti").select(
        F.lit("timeline").alias("child_entity"), F.col("event_uid").alias("child_key"),
        "repo", "number")
    i = items.join(issue_parents, ["repo", "issue_number"], "left_anti").select(
        F.lit("item").alias("child_entity"), F.col("project_item_id").alias("child_key"),
        "repo", F.col("issue_number").alias("number"))
    return c.unionByName(t).unionByName(i)
