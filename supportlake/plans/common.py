"""Shared pieces of the jobs: run date, lake, row-count audit."""

from __future__ import annotations

import threading
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from supportlake.sources.lake import Lake

# Run date used when a job is started without one.
DEFAULT_RUN_DATE = date(2026, 1, 1)

AUDIT_SCHEMA = StructType([
    StructField("job", StringType()), StructField("step", StringType()),
    StructField("rows", LongType()), StructField("run_date", DateType())])


def lake_of(spark: SparkSession, source_dir: str) -> Lake:
    return Lake.for_source(spark, source_dir)


def counted(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    """Attach a row counter that fills in when the frame is next computed."""
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


# Jobs may run side by side; writes into the one audit table take turns.
_AUDIT_LOCK = threading.Lock()


def record_counts(lake: Lake, job: str, counts: dict, run_date: date | None = None) -> None:
    """Replace a job's per-step row counts in the audit table."""
    rows = [(job, step, int(n), run_date) for step, n in counts.items()]
    if not rows:
        return
    df = lake.spark.createDataFrame(rows, AUDIT_SCHEMA)
    with _AUDIT_LOCK:
        (df.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("job").parquet(lake.path("state", "audit")))
