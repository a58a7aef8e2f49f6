"""Sheet jobs: bronze landing, silver cleansing and the gold marts.

Every job takes the Spark session and the folder of raw tables, writes its
table into that folder's lake and returns what it wrote, read back.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DateType, IntegerType, LongType, StringType, StructField,
                               StructType)

from supportlake.operators import marts
from supportlake.operators.sheets import clean_contacts, clean_contracts, clean_usage
from supportlake.plans.common import DEFAULT_RUN_DATE, counted, lake_of, record_counts
from supportlake.sources.lake import Lake, read_as_of, read_snapshot, write_partitions, write_snapshot
from supportlake.sources.sheets import as_text, ingest_sheet
from supportlake.sources.tables import SHEETS, read_sheet

USAGE_SCHEMA = StructType([
    StructField("mail_count", IntegerType()), StructField("usage_bytes", LongType()),
    StructField("active_users", IntegerType()), StructField("usage_month", StringType()),
    StructField("domain", StringType())])

BOOK_SCHEMA = StructType([
    StructField("customer_name", StringType()), StructField("domain", StringType()),
    StructField("contract_status", StringType()), StructField("contract_gb", IntegerType()),
    StructField("contract_users", IntegerType()), StructField("contract_date", DateType()),
    StructField("snapshot_date", DateType())])

#: The last day of every quarter in 2024 and 2025.
QUARTER_ENDS = tuple(date(year, month, day) for year in (2024, 2025)
                     for month, day in ((3, 31), (6, 30), (9, 30), (12, 31)))


# ---------------------------------------------------------------- bronze

def land_sheets(spark: SparkSession, source_dir: str, lake: Lake, run_date: date,
                counts: dict | None = None) -> list[tuple[str, int, list[str]]]:
    """Write the three sheets to bronze for ``run_date``; return (sheet, rows, columns)."""
    landed = []
    for sheet, table in SHEETS.items():
        raw = read_sheet(spark, source_dir, sheet)
        rows = write_snapshot(as_text(raw), lake.path("bronze", f"{sheet}_sheet"), run_date, counts,
                              f"bronze_{sheet}_sheet", "ingest_date")
        landed.append((sheet, rows, list(raw.columns)))
    return landed


def sheet_bronze_ingest(spark: SparkSession, source_dir: str,
                        run_date: date = DEFAULT_RUN_DATE) -> DataFrame:
    """Land the sheets as text bronze tables and report what each one holds."""
    lake = lake_of(spark, source_dir)
    land_sheets(spark, source_dir, lake, run_date)
    parts = []
    for sheet in SHEETS:
        landed = read_snapshot(spark, lake.path("bronze", f"{sheet}_sheet"), run_date, "ingest_date")
        cols = [c for c in read_sheet(spark, source_dir, sheet).columns]
        parts.append(landed.agg(F.count(F.lit(1)).alias("rows_written")).select(
            F.lit(sheet).alias("sheet"), F.lit(run_date).cast("date").alias("ingest_date"),
            F.col("rows_written").cast("bigint"),
            F.array(*[F.lit(c) for c in cols]).cast(ArrayType(StringType())).alias("columns")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def csv_bronze_ingest(spark: SparkSession, folder: str, lake: Lake, run_date: date = DEFAULT_RUN_DATE) -> DataFrame:
    """Land the sheets' CSV exports, one folder of files per sheet below ``folder``, as text bronze tables.

    Returns every landed row as its sheet and cells in column order. A rerun replaces only its own date.
    """
    out = []
    for sheet in SHEETS:
        exported = ingest_sheet(spark, f"{folder}/{sheet}", "csv")
        target = lake.path("bronze", f"{sheet}_csv")
        write_snapshot(exported, target, run_date, None, f"bronze_{sheet}_csv", "ingest_date")
        landed = read_snapshot(spark, target, run_date, "ingest_date")
        out.append(landed.select(F.lit(sheet).alias("sheet"), F.array(*[F.col(f"`{c}`") for c in exported.columns]).alias("cells")))
    return reduce(DataFrame.unionByName, out)


# ---------------------------------------------------------------- silver

def build_usage_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_usage(read_sheet(spark, source_dir, "usage"))


def build_contracts_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_contracts(read_sheet(spark, source_dir, "contract"))


def build_contacts_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_contacts(read_sheet(spark, source_dir, "contact"))


def write_usage_silver(spark: SparkSession, source_dir: str, lake: Lake,
                       counts: dict | None = None) -> int:
    """Write silver usage partitioned by month, replacing only the months present."""
    raw, seen = counted(read_sheet(spark, source_dir, "usage"), "usage_raw")
    local: dict = {}
    rows = write_partitions(clean_usage(raw), lake.path("silver", "usage"), ["usage_month"],
                            local, "usage_silver")
    step_counts = {"usage_raw": seen.get.get("rows", 0), "usage_silver": rows}
    record_counts(lake, "usage_silver", step_counts)
    if counts is not None:
        counts.update(step_counts)
    return rows


def read_usage_silver(spark: SparkSession, lake: Lake) -> DataFrame:
    # An empty month text lands in the default partition and reads back as
    # NULL; NULL months never reach silver, so NULL here means ''.
    df = spark.read.schema(USAGE_SCHEMA).parquet(lake.path("silver", "usage"))
    return df.select(F.coalesce("usage_month", F.lit("")).alias("usage_month"), "domain",
                     "mail_count", "usage_bytes", "active_users")


def usage_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver usage: one row per month text and domain, metrics at their maxima."""
    lake = lake_of(spark, source_dir)
    write_usage_silver(spark, source_dir, lake)
    return read_usage_silver(spark, lake)


def contracts_silver(spark: SparkSession, source_dir: str,
                     run_date: date = DEFAULT_RUN_DATE) -> DataFrame:
    """Silver contracts stamped with the run's ingest date."""
    lake = lake_of(spark, source_dir)
    raw, seen = counted(read_sheet(spark, source_dir, "contract"), "contract_raw")
    rows = write_snapshot(clean_contracts(raw), lake.path("silver", "contracts"), run_date, None, "contracts_silver",
                          "ingest_date")
    record_counts(lake, "contracts_silver",
                  {"contract_raw": seen.get.get("rows", 0), "contracts_silver": rows}, run_date)
    return read_snapshot(spark, lake.path("silver", "contracts"), run_date, "ingest_date").drop("ingest_date")


def contacts_silver(spark: SparkSession, source_dir: str,
                    run_date: date = DEFAULT_RUN_DATE) -> DataFrame:
    """Silver contacts stamped with the run's ingest date."""
    lake = lake_of(spark, source_dir)
    write_snapshot(build_contacts_silver(spark, source_dir), lake.path("silver", "contacts"), run_date, None,
                   "contacts_silver", "ingest_date")
    return read_snapshot(spark, lake.path("silver", "contacts"), run_date, "ingest_date").drop("ingest_date")


# ---------------------------------------------------------------- gold

def build_master(spark: SparkSession, source_dir: str, run_date: date | None = None) -> DataFrame:
    return marts.customer_master(build_contracts_silver(spark, source_dir),
                                 build_contacts_silver(spark, source_dir),
                                 build_usage_silver(spark, source_dir), run_date)


def write_gold(spark: SparkSession, df: DataFrame, lake: Lake, name: str, run_date: date,
               counts: dict | None = None) -> DataFrame:
    target = lake.path("gold", name)
    write_snapshot(df, target, run_date, counts, name)
    return read_snapshot(spark, target, run_date)


def customer_master(spark: SparkSession, source_dir: str,
                    run_date: date = DEFAULT_RUN_DATE) -> DataFrame:
    """Gold customer master snapshot for ``run_date``."""
    lake = lake_of(spark, source_dir)
    counts: dict = {}
    out = write_gold(spark, marts.customer_master(build_contracts_silver(spark, source_dir),
                                                  build_contacts_silver(spark, source_dir),
                                                  build_usage_silver(spark, source_dir)),
                     lake, "customer_master", run_date, counts)
    record_counts(lake, "customer_master", counts, run_date)
    return out


def usage_analytics(spark: SparkSession, source_dir: str,
                    run_date: date = DEFAULT_RUN_DATE) -> DataFrame:
    """Gold monthly usage with growth rates and tiers, snapshot for ``run_date``."""
    lake = lake_of(spark, source_dir)
    out = write_gold(spark, marts.usage_analytics(build_usage_silver(spark, source_dir)),
                     lake, "usage_analytics", run_date)
    return out.drop("snapshot_date")


def revenue_rank(spark: SparkSession, source_dir: str,
                 run_date: date = DEFAULT_RUN_DATE) -> DataFrame:
    """Gold revenue rank snapshot for ``run_date``."""
    lake = lake_of(spark, source_dir)
    out = write_gold(spark, marts.revenue_rank(build_contracts_silver(spark, source_dir)),
                     lake, "revenue_rank", run_date)
    return out.drop("snapshot_date")


def revenue_by_csp(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.revenue_by_csp(build_contracts_silver(spark, source_dir))


def revenue_by_sector(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.revenue_by_sector(build_contracts_silver(spark, source_dir))


def contract_headroom(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.contract_headroom(build_master(spark, source_dir))


def storage_forecast(spark: SparkSession, source_dir: str, run_date: date = DEFAULT_RUN_DATE, window: int = 12) -> DataFrame:
    """When each customer's storage will outgrow its contract at the present trend."""
    return marts.storage_forecast(build_master(spark, source_dir, run_date), build_usage_silver(spark, source_dir), window)


def usage_spikes(spark: SparkSession, source_dir: str, min_pct: float = 50.0) -> DataFrame:
    return marts.usage_spikes(build_usage_silver(spark, source_dir), min_pct)


def marketing_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.marketing_segments(build_master(spark, source_dir))


# Date of the contract book reconstructed by default.
DEFAULT_AS_OF = date(2024, 12, 31)


def contract_book_as_of(spark: SparkSession, source_dir: str,
                        as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return marts.contract_book_as_of(build_contracts_silver(spark, source_dir), as_of)


def contract_book_changes(spark: SparkSession, source_dir: str, run_dates: tuple[date, ...] = QUARTER_ENDS,
                          start: date = date(2025, 2, 15), end: date = date(2025, 11, 15)) -> DataFrame:
    """What changed in the contract book between two past dates, for renewal reviews.

    Each run date stores the book of that day as a snapshot and replaces only its own.
    The two books are then read from the newest snapshots at or before ``start`` and ``end``.
    """
    contracts = build_contracts_silver(spark, source_dir)
    stored = spark.createDataFrame([(day,) for day in run_dates], "snapshot_date date")
    books = spark.createDataFrame([], BOOK_SCHEMA)
    for day in run_dates:
        books = books.unionByName(marts.contract_book_as_of(contracts, day).withColumn("snapshot_date", F.lit(day)))
    target = lake_of(spark, source_dir).path("gold", "contract_book")
    # An empty book is a snapshot too: its partition holds one row without a contract date.
    write_partitions(books, target, ["snapshot_date"], processed=stored, key="contract_date")
    snapshots = spark.read.schema(BOOK_SCHEMA).parquet(target)
    old, new = (read_as_of(snapshots, "snapshot_date", day).where("contract_date is not null") for day in (start, end))
    return marts.book_changes(old, new)


def domain_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.domain_orphans(build_usage_silver(spark, source_dir),
                                build_contacts_silver(spark, source_dir),
                                build_contracts_silver(spark, source_dir))
