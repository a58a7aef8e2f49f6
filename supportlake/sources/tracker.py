"""Issue-tracker exports as landed NDJSON files."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_ndjson(spark: SparkSession, path: str, ingest_date: date) -> DataFrame:
    """One row per line of the NDJSON files at ``path``: (ingest_date, line).

    Lines are kept as text; parsing and validation happen in the bronze and
    silver steps, so a truncated or malformed line never fails the read.  A
    last line without a newline is kept as well.
    """
    return spark.read.text(path, wholetext=False).select(
        F.lit(ingest_date).cast("date").alias("ingest_date"), F.col("value").alias("line"))
