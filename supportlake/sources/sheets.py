"""Spreadsheet exports as text, from Parquet or CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Quotes are doubled inside a cell, and a backslash is an ordinary character.
CSV_OPTIONS = {"header": True, "quote": '"', "escape": '"', "encoding": "UTF-8",
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def ingest_sheet(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Load a spreadsheet export with every column as text, names kept.

    In CSV files an empty cell is NULL and "" is empty text. Cells may hold line breaks, so each file is read
    by one task; export large sheets as several files. NUL characters are not kept.
    """
    if fmt == "csv":
        # The reader turns empty cells into the null value; as no cell can hold NUL, "" stays apart from them.
        return spark.read.options(**CSV_OPTIONS, nullValue="\0", multiLine=True, inferSchema=False).csv(path)
    return as_text(spark.read.parquet(path))


def export_csv(sheet: DataFrame, path: str) -> None:
    """Write a sheet as CSV files that ``ingest_sheet`` gives back cell by cell."""
    as_text(sheet).write.options(**CSV_OPTIONS, nullValue="", emptyValue='""').csv(path)


def as_text(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in df.columns])
