"""Lake layout and table writers.

Tables live at ``<root>/<layer>/<name>`` as Parquet.  Writers never rewrite
more than they must: partitioned tables replace only the partitions present in
the frame (dynamic partition overwrite), snapshots replace one
``snapshot_date``, and keyed tables are merged into a new version folder so a
job never overwrites the files it is reading.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from supportlake.session import lake_root

LAYERS = ("bronze", "silver", "gold", "quarantine", "state")


@dataclass
class Lake:
    """A folder of layered tables."""

    spark: SparkSession
    root: str
    counts: dict = field(default_factory=dict)

    @classmethod
    def for_source(cls, spark: SparkSession, source_dir: str) -> "Lake":
        return cls(spark, lake_root(spark, source_dir))

    def path(self, layer: str, name: str) -> str:
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer!r}")
        return f"{self.root}/{layer}/{name}"

    def read(self, layer: str, name: str, schema: StructType | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(layer, name))

    def exists(self, layer: str, name: str) -> bool:
        return path_exists(self.spark, self.path(layer, name))


#: Column that is true only in the row standing for a partition without rows.
EMPTIED = "_emptied"


def stored_rows(table: DataFrame) -> DataFrame:
    """A stored table without the rows that stand for emptied partitions."""
    if EMPTIED not in table.columns:
        return table
    return table.where(F.col(EMPTIED).isNull()).drop(EMPTIED)


def read_layer(spark: SparkSession, root: str, layer: str, name: str) -> DataFrame:
    """Real rows of a lake table by its layer and name; of a versioned table, its newest version."""
    lake = Lake(spark, root)
    versioned = VersionedTable(spark, lake.path(layer, name)).read()
    return stored_rows(lake.read(layer, name)) if versioned is None else versioned


def register_tables(spark: SparkSession, root: str, sql: str | None = None) -> list[str]:
    """Make stored tables queryable as temporary views ``<layer>_<table>``; return their names.

    With ``sql`` only the tables whose view it mentions are opened.
    """
    mentioned = None if sql is None else set(re.findall(r"[a-z0-9_]+", sql.lower()))
    views = []
    for layer in LAYERS:
        for name in list_dirs(spark, f"{root}/{layer}"):
            view = f"{layer}_{name}"
            if mentioned is None or view.lower() in mentioned:
                read_layer(spark, root, layer, name).createOrReplaceTempView(view)
                views.append(view)
    return views


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _hadoop_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]


def write_counted(df: DataFrame, writer_fn, name: str, counts: dict | None = None,
                  counted: str | None = None) -> int:
    """Run ``writer_fn(df)`` and return the number of rows written (those with a ``counted`` value, if given).

    Rows that stand for emptied partitions do not count.

    The count is an observed metric of the write itself, so the plan runs once.
    """
    obs = Observation(name)
    real = F.when(F.col(EMPTIED).isNull(), 1) if EMPTIED in df.columns else F.lit(1)
    observed = df.observe(obs, F.count(F.col(counted) if counted else real).alias("rows"))
    writer_fn(observed)
    try:
        rows = int(obs.get.get("rows", 0))
    except Py4JJavaError as error:
        # Spark drops the metric of a plan that it knows to be empty.
        if "AssertionError" not in str(error.java_exception):
            raise
        rows = 0
    if counts is not None:
        counts[name] = rows
    return rows


def _clustered(df: DataFrame, by: list[str]) -> DataFrame:
    """Rows hash-clustered by ``by`` into the session's shuffle width, hot values split."""
    width = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return df.hint("rebalance", width, *by)


def write_partitions(df: DataFrame, target: str, by: list[str], counts: dict | None = None,
                     name: str | None = None, processed: DataFrame | None = None,
                     key: str | None = None) -> int:
    """Replace only the partitions of ``target`` that occur in ``df`` or in ``processed``.

    A processed partition without rows must lose its old ones, so each gets a
    row that is null but for the partition columns and ``EMPTIED``; ``stored_rows``
    leaves these out.  Where a column ``key`` is never null in real rows, readers may go by that too.
    """
    if processed is not None:
        df = df.withColumn(EMPTIED, F.lit(None).cast("boolean")).unionByName(
            processed.select(*by).distinct().withColumn(EMPTIED, F.lit(True)), allowMissingColumns=True)

    def _write(frame: DataFrame) -> None:
        # Cluster rows by partition value so each folder gets few files; the
        # rebalance lets adaptive execution split a hot value.
        (_clustered(frame, by).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy(*by)
         .parquet(target))

    return write_counted(df, _write, name or target, counts, key)


def write_snapshot(df: DataFrame, target: str, run_date: date, counts: dict | None = None,
                   name: str | None = None, date_col: str = "snapshot_date") -> int:
    """Stamp the run date and replace that day's partition, also when ``df`` is empty."""
    stamped = df.withColumn(date_col, F.lit(run_date).cast("date"))
    day = df.sparkSession.range(1).select(F.lit(run_date).cast("date").alias(date_col))
    return write_partitions(stamped, target, [date_col], counts, name, processed=day)


def write_sorted(df: DataFrame, target: str, by: list[str], sort: list[str],
                 counts: dict | None = None, name: str | None = None) -> int:
    """Replace a whole table, partitioned by ``by`` and sorted inside each file.

    Rows are clustered by the partition columns first so each task writes few
    files, then sorted so Parquet min/max statistics skip row groups on
    filters over the sort columns.
    """

    def _write(frame: DataFrame) -> None:
        (_clustered(frame, by)
         .sortWithinPartitions(*[F.col(c) for c in by + sort])
         .write.mode("overwrite").partitionBy(*by).parquet(target))

    return write_counted(df, _write, name or target, counts)


def read_snapshot(spark: SparkSession, target: str, run_date: date, date_col: str = "snapshot_date") -> DataFrame:
    """Rows that a run date stored; only its own folder is opened."""
    folder = f"{target}/{date_col}={run_date.isoformat()}"
    return stored_rows(spark.read.option("basePath", target).parquet(folder))


def read_increment(df: DataFrame, start, end, date_col: str = "ingest_date") -> DataFrame:
    """Rows whose partition date is within ``[start, end]`` (either end open).

    On a table partitioned by ``date_col`` this prunes whole folders.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(date_col) >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col(date_col) <= F.lit(end).cast("date"))
    return df.where(cond)


def read_as_of(df: DataFrame, date_col: str, as_of) -> DataFrame:
    """The newest snapshot partition at or before ``as_of``.

    The latest eligible date is a one-row aggregate, joined back with a
    broadcast semi-join (one row, so the broadcast is bounded).
    """
    eligible = df.where(F.col(date_col) <= F.lit(as_of).cast("date"))
    newest = eligible.agg(F.max(date_col).alias(date_col))
    return eligible.join(F.broadcast(newest), on=date_col, how="left_semi")


_VERSION = re.compile(r"^v=(\d+)$")


class VersionedTable:
    """A keyed table whose merges each write a new version folder.

    ``<path>/v=<n>`` holds complete versions; the newest one with a
    ``_SUCCESS`` marker is current.  A merge reads the current version and
    writes the next, so the files being read are never overwritten and a
    failed merge leaves the previous version current.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def versions(self) -> list[int]:
        found = []
        for name in list_dirs(self.spark, self.path):
            m = _VERSION.match(name)
            if m and path_exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
                found.append(int(m.group(1)))
        return sorted(found)

    def current_version(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def read(self, version: int | None = None) -> DataFrame | None:
        v = self.current_version() if version is None else version
        if v is None:
            return None
        return self.spark.read.parquet(f"{self.path}/v={v}")

    def write_version(self, df: DataFrame, version: int, counts: dict | None = None,
                      name: str | None = None) -> int:
        target = f"{self.path}/v={version}"
        return write_counted(df, lambda f: f.write.mode("overwrite").parquet(target),
                             name or self.path, counts)

    def merge(self, updates: DataFrame, merge_fn, counts: dict | None = None,
              name: str | None = None) -> DataFrame:
        """Write ``merge_fn(current_or_None, updates)`` as the next version."""
        current_v = self.current_version()
        current = self.read(current_v) if current_v is not None else None
        merged = merge_fn(current, updates)
        nxt = 0 if current_v is None else current_v + 1
        self.write_version(merged, nxt, counts, name)
        return self.read(nxt)
