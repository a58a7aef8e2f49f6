"""Project items that missed their target time, kept current while tracker landings stream in.

Each micro-batch adds its item snapshots to a merge-on-read table and writes the
alerts as they now stand; the newest complete list is the current one. So a late
snapshot may add, change or withdraw an alert, and a batch that is run again after a
failure or a restart writes the same folders again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from supportlake.operators import issues as I
from supportlake.operators import tracker as T
from supportlake.sources.lake import list_dirs, path_exists
from supportlake.streaming.tracker import LANDING_SCHEMA, MergeOnReadTable


def alert_batch(spark: SparkSession, root: str, targets: dict[str, float], compact_every: int = 8):
    """The ``foreachBatch`` function that takes in one batch of landed item lines."""
    days = spark.createDataFrame([(kind, float(n)) for kind, n in targets.items()], "issue_type string, target_days double")

    def _run(batch: DataFrame, batch_id: int) -> None:
        items = MergeOnReadTable(spark, f"{root}/items", "item")
        lines = batch.select("ingest_date", "line").persist()
        items.write_delta(T.conform(lines, "item"), batch_id)
        # Lines that break a rule move the clock too.
        lines.agg(F.max("ingest_date").alias("day")).write.mode("overwrite").parquet(f"{root}/clock/batch={batch_id}")
        lines.unpersist()
        latest = spark.read.parquet(f"{root}/clock").where(F.col("batch") <= batch_id).agg(F.max("day")).first()[0]
        I.overdue_items(items.read(batch_id), days, latest).write.mode("overwrite").parquet(f"{root}/alerts/batch={batch_id}")
        if (batch_id + 1) % compact_every == 0:
            items.compact(batch_id)

    return _run


def stream_alerts(spark: SparkSession, landing_dir: str, root: str, targets: dict[str, float], max_files_per_batch: int = 1,
                  available_now: bool = True, compact_every: int = 8) -> StreamingQuery:
    """Start the stream from ``landing_dir`` (Parquet files of ingest_date, line); its tables and checkpoint are below ``root``.

    ``targets`` has the days within which an item of each type is to be closed; other types give no alerts.
    """
    stream = (spark.readStream.schema(LANDING_SCHEMA).option("maxFilesPerTrigger", int(max_files_per_batch))
              .parquet(landing_dir))
    writer = (stream.writeStream.foreachBatch(alert_batch(spark, root, targets, compact_every))
              .option("checkpointLocation", f"{root}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_alerts(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest complete list of alerts, or None before the first batch."""
    done = [int(name.removeprefix("batch=")) for name in list_dirs(spark, f"{root}/alerts")
            if name.startswith("batch=") and path_exists(spark, f"{root}/alerts/{name}/_SUCCESS")]
    return spark.read.parquet(f"{root}/alerts/batch={max(done)}") if done else None
