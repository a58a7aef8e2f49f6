"""Issue landings as a stream, merged into the silver issue table batch by batch.

The table is merge-on-read: each micro-batch writes only its own conformed
rows as a delta (``delta/batch=<id>``), and the current table is the newest
row per key over the latest base and the deltas after it.  Every
``compact_every`` batches the deltas are folded into a new base
(``base/upto=<id>``).  A batch re-run after a failure or a restart rewrites the
same delta and the same base, so no line is lost or applied twice, and a batch
costs its own size rather than the table's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StringType, StructField, StructType

from supportlake.operators import tracker as T
from supportlake.sources.lake import list_dirs, path_exists

LANDING_SCHEMA = StructType([StructField("ingest_date", DateType()), StructField("line", StringType())])


class MergeOnReadTable:
    """Base snapshots plus per-batch deltas of one keyed silver entity."""

    def __init__(self, spark: SparkSession, path: str, entity: str = "issue"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.entity = entity

    def _complete(self, folder: str, prefix: str) -> list[int]:
        out = []
        for name in list_dirs(self.spark, f"{self.path}/{folder}"):
            if name.startswith(prefix) and path_exists(self.spark, f"{self.path}/{folder}/{name}/_SUCCESS"):
                out.append(int(name[len(prefix):]))
        return sorted(out)

    def write_delta(self, rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.path}/delta/batch={batch_id}")

    def read(self, upto: int | None = None, base_before: int | None = None) -> DataFrame | None:
        """The table as of batch ``upto`` (default: every complete batch).

        ``base_before`` restricts the base to one compacted before that batch.
        """
        bases = [b for b in self._complete("base", "upto=")
                 if (upto is None or b <= upto) and (base_before is None or b < base_before)]
        base = bases[-1] if bases else -1
        deltas = [d for d in self._complete("delta", "batch=")
                  if d > base and (upto is None or d <= upto)]
        paths = ([f"{self.path}/base/upto={base}"] if bases else []) + \
            [f"{self.path}/delta/batch={d}" for d in deltas]
        if not paths:
            return None
        frame = self.spark.read.parquet(*paths)
        return frame if not deltas else T.newest(frame, self.entity)

    def compact(self, upto: int) -> None:
        # Built from earlier bases only, so a replayed batch never reads the folder it rewrites.
        current = self.read(upto, base_before=upto)
        if current is not None:
            current.write.mode("overwrite").parquet(f"{self.path}/base/upto={upto}")


def merge_batch(spark: SparkSession, table_path: str, quarantine_path: str, compact_every: int = 8):
    """The ``foreachBatch`` function that merges one batch of landed lines."""

    def _run(batch: DataFrame, batch_id: int) -> None:
        table = MergeOnReadTable(spark, table_path)
        lines = batch.select("ingest_date", "line").persist()
        T.quarantine({"issue": lines}).write.mode("overwrite") \
            .parquet(f"{quarantine_path}/batch={batch_id}")
        table.write_delta(T.conform(lines, "issue"), batch_id)
        lines.unpersist()
        if (batch_id + 1) % compact_every == 0:
            table.compact(batch_id)

    return _run


def stream_upsert(spark: SparkSession, landing_dir: str, table_path: str, checkpoint: str,
                  quarantine_path: str, max_files_per_batch: int = 1,
                  available_now: bool = True, compact_every: int = 8) -> StreamingQuery:
    """Start the stream from ``landing_dir`` (Parquet files of ingest_date, line)."""
    stream = (spark.readStream.schema(LANDING_SCHEMA)
              .option("maxFilesPerTrigger", int(max_files_per_batch))
              .parquet(landing_dir))
    writer = (stream.writeStream.foreachBatch(merge_batch(spark, table_path, quarantine_path, compact_every))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_table(spark: SparkSession, table_path: str) -> DataFrame | None:
    return MergeOnReadTable(spark, table_path).read()
