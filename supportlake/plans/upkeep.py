"""The gold detail view kept current from new landings alone, with a report of what changed.

Every run takes in the landing dates that no earlier run has taken in. It adds the
newest snapshots among them to the silver tables and works out again only the issues and
pull requests that these touch, as they were before and as they are now. The run is
recorded last: one that stopped half-way is repeated with the same number and
writes the same files again.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supportlake.operators import issues as I
from supportlake.operators import tracker as T
from supportlake.plans.common import lake_of
from supportlake.session import ensure_checkpoint_dir
from supportlake.sources.lake import Lake, list_dirs, stored_rows, write_partitions
from supportlake.sources.tables import TRACKER_LANDINGS, read_landing
from supportlake.streaming.tracker import MergeOnReadTable

#: Nights that a run without dates catches up with.
DEFAULT_NIGHTS = (date(2025, 3, 31), date(2025, 9, 30), date(2026, 1, 31))
#: Parts of the stored view; a run rewrites those with a touched entry.
VIEW_PARTS = 64
#: Runs after which the additions to a silver table are folded into a new base.
COMPACT_EVERY = 8
_CHANGES = "night date, doc_type string, repo string, number int, change string, changed_columns array<string>"


def _stored(spark: SparkSession, path: str, column: str) -> DataFrame | None:
    """Rows of a table partitioned by ``column``, or None before anything was written."""
    written = any(folder.startswith(f"{column}=") for folder in list_dirs(spark, path))
    return stored_rows(spark.read.parquet(path)) if written else None


def _of(rows: DataFrame, places: DataFrame, number: str = "number", how: str = "left_semi") -> DataFrame:
    """Rows whose repository and number are among ``places``, or with "left_anti" all others; a null number equals a null."""
    places = places.select(F.col("repo").alias("_repo"), F.col("number").alias("_number"))
    return rows.join(places, (F.col("repo") == F.col("_repo")) & F.col(number).eqNullSafe(F.col("_number")), how)


def _part(parts: int = VIEW_PARTS) -> Column:
    return F.pmod(F.xxhash64("repo", "number"), F.lit(parts)).cast("int")


def _details(tables: dict[str, DataFrame], places: DataFrame) -> DataFrame:
    part = {entity: _of(rows, places, "issue_number" if entity == "item" else "number") for entity, rows in tables.items()}
    return I.detail_view(part["issue"], part["pull"], part["item"], part["comment"], part["timeline"])


def keep_details_current(spark: SparkSession, landings: dict[str, DataFrame], lake: Lake, night: date) -> bool:
    """Take in all landing dates up to ``night`` that are new, and update the view. False if there are none.

    ``landings`` has the landed lines of every tracker entity. Without new dates nothing is written.
    """
    ensure_checkpoint_dir(spark)
    record, view_path = lake.path("state", "detail_runs"), lake.path("gold", "detail_current")
    dates = reduce(DataFrame.union, [rows.select(F.lit(entity).alias("entity"), "ingest_date")
                                     for entity, rows in landings.items()])
    new = dates.where(F.col("ingest_date") <= F.lit(night)).distinct()
    done = _stored(spark, record, "run")
    run = 0
    if done is not None:
        run = done.agg(F.max("run")).first()[0] + 1
        new = new.join(done, ["entity", "ingest_date"], "left_anti")
    new = new.checkpoint()
    if new.isEmpty():
        return False

    tables = {entity: MergeOnReadTable(spark, lake.path("state", f"detail_{entity}"), entity) for entity in landings}

    def take_in(entity: str) -> tuple[DataFrame | None, DataFrame, DataFrame]:
        """The silver table before and after this run, and the places of entries that may have changed."""
        # One row per landing date.
        own = F.broadcast(new.where(F.col("entity") == entity).select("ingest_date"))
        table, key, number = tables[entity], T.ENTITIES[entity].key, "issue_number" if entity == "item" else "number"
        table.write_delta(T.conform(landings[entity].join(own, "ingest_date", "left_semi"), entity), run)
        before, after = table.read(run - 1) if run else None, table.read(run)
        places = added = spark.read.parquet(f"{table.path}/delta/batch={run}")
        if before is not None:
            # An entry may also have left its earlier place.
            places = added.unionByName(before.join(added.select(key), key, "left_semi"))
        return before, after, places.select("repo", F.col(number).alias("number")).where("repo is not null").distinct()

    # The tables are independent, so their writes overlap.
    with ThreadPoolExecutor(len(landings)) as pool:
        before, after, places = (dict(zip(landings, column)) for column in zip(*pool.map(take_in, landings)))
        touched = reduce(DataFrame.union, places.values()).distinct().checkpoint()
        found = pool.submit(lambda: _details(after, touched).checkpoint())
        old = _details(before, touched).checkpoint() if run else None
        current = found.result()
    old = current.where("false") if old is None else old

    this_run = spark.range(1).select(F.lit(run).alias("run"))
    changes = I.view_changes(old, current).select(F.lit(night).alias("night"), "*", F.lit(run).alias("run"))
    write_partitions(changes, lake.path("gold", "detail_changes"), ["run"], processed=this_run)
    parts = touched.select(_part().alias("part")).distinct().checkpoint()
    stored = _stored(spark, view_path, "part")
    rows = current.withColumn("part", _part())
    if stored is not None:
        # At most VIEW_PARTS rows.
        kept = _of(stored.join(F.broadcast(parts), "part", "left_semi"), touched, how="left_anti")
        # Stored first, as these parts are overwritten below.
        rows = rows.unionByName(kept.checkpoint())
    write_partitions(rows, view_path, ["part"], processed=parts)
    if (run + 1) % COMPACT_EVERY == 0:
        with ThreadPoolExecutor(len(tables)) as pool:
            list(pool.map(lambda table: table.compact(run), tables.values()))
    write_partitions(new.withColumn("run", F.lit(run)), record, ["run"])
    return True


def current_details(spark: SparkSession, lake: Lake) -> DataFrame | None:
    """The stored detail view, or None before the first run."""
    view = _stored(spark, lake.path("gold", "detail_current"), "part")
    return None if view is None else view.drop("part")


def detail_view_upkeep(spark: SparkSession, source_dir: str, nights: tuple[date, ...] = DEFAULT_NIGHTS) -> DataFrame:
    """Update the detail view night by night and return what each night changed.

    ``nights`` ascend. One that an earlier call has already run is not repeated; its stored changes are returned.
    """
    lake = lake_of(spark, source_dir)
    landings = {entity: read_landing(spark, source_dir, entity) for entity in TRACKER_LANDINGS}
    for night in nights:
        keep_details_current(spark, landings, lake, night)
    changes = _stored(spark, lake.path("gold", "detail_changes"), "run")
    if changes is None:
        return spark.createDataFrame([], _CHANGES)
    return changes.where(F.col("night").isin(list(nights))).drop("run")
