"""Readers for the raw input tables of a landing folder.

A landing folder holds one Parquet dataset per raw table: the three
spreadsheet exports, the five issue-tracker landings, the chat tables and the
search requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SHEETS = {"usage": "usage_sheet", "contract": "contract_sheet", "contact": "contact_sheet"}

# Tracker landings and the entity name of their rows, in landing order.
TRACKER_LANDINGS = {"issue": "tracker_issues", "pull": "tracker_pulls",
                    "comment": "tracker_comments", "item": "tracker_items",
                    "timeline": "tracker_timeline"}

# Columns that hold instants in the chat tables; stored zone-less in some exports.
_TS_COLUMNS = {"chat_messages": ["ts"], "chat_stream": ["ts"], "chat_changes": ["changed_at"],
               "search_requests": ["asked_at"]}


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One raw table; zone-less timestamps are read as UTC instants."""
    df = spark.read.parquet(table_path(source_dir, name))
    for c in _TS_COLUMNS.get(name, []):
        if c in df.columns and df.schema[c].dataType.typeName() == "timestamp_ntz":
            utc_text = F.concat(F.date_format(F.col(c), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("Z"))
            df = df.withColumn(c, utc_text.cast("timestamp"))
    return df


def read_sheet(spark: SparkSession, source_dir: str, sheet: str) -> DataFrame:
    return read_table(spark, source_dir, SHEETS[sheet])


def read_landing(spark: SparkSession, source_dir: str, entity: str) -> DataFrame:
    return read_table(spark, source_dir, TRACKER_LANDINGS[entity])
