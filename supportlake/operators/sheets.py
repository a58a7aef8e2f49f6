"""Spreadsheet exports to silver: usage, contracts and contacts.

Source column names are parameters; the defaults are the column names of the
landed exports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supportlake.functions.sheets import (contract_id, contract_status, dotted_date,
                                          dotted_month, flag, grouped_int, nonblank)

USAGE_COLUMNS = {"month": "extract_date", "domain": "domain_name", "mail_count": "mail_count",
                 "usage_bytes": "size_bytes", "active_users": "active_users"}

CONTRACT_COLUMNS = {"row_no": "row_no", "customer_name": "customer_name",
                    "domain": "domain_name", "public_sector_type": "public_class",
                    "csp": "csp", "contract_gb": "contract_gb",
                    "contract_users": "contract_user", "open_date": "first_open_date",
                    "contract_date": "contract_date"}

CONTACT_COLUMNS = {"domain": "domain_name", "contact_name": "contact_name", "email": "email",
                   "phone": "phone", "title": "job_title", "current_flag": "current_flag"}


def normalize_headers(df: DataFrame) -> DataFrame:
    """Delete CR and LF from column names (multi-line spreadsheet headers)."""
    return df.toDF(*[c.replace("\r", "").replace("\n", "") for c in df.columns])


def dedupe_by_max(df: DataFrame, keys: list[str], metrics: list[str]) -> DataFrame:
    """One row per key with each metric at its own maximum (values may mix rows)."""
    return df.groupBy(*keys).agg(*[F.max(m).alias(m) for m in metrics])


def clean_usage(raw: DataFrame, columns: dict | None = None) -> DataFrame:
    """Silver usage: one row per (usage_month, domain), metrics at their maxima."""
    c = {**USAGE_COLUMNS, **(columns or {})}
    typed = raw.select(
        dotted_month(c["month"]).alias("usage_month"),
        F.trim(F.col(c["domain"])).alias("domain"),
        grouped_int(c["mail_count"], "int").alias("mail_count"),
        grouped_int(c["usage_bytes"], "bigint").alias("usage_bytes"),
        grouped_int(c["active_users"], "int").alias("active_users"),
    ).where(nonblank("domain") & F.col("usage_month").isNotNull())
    out = dedupe_by_max(typed, ["usage_month", "domain"],
                        ["mail_count", "usage_bytes", "active_users"])
    return out.select("usage_month", "domain", "mail_count", "usage_bytes", "active_users")


def clean_contracts(raw: DataFrame, columns: dict | None = None) -> DataFrame:
    """Silver contracts: typed rows, one per kept sheet row (no deduplication).

    A missing contract date falls back to the first opening date.
    """
    c = {**CONTRACT_COLUMNS, **(columns or {})}
    raw = normalize_headers(raw)
    open_date = dotted_date(c["open_date"])
    if c["contract_date"] in raw.columns:
        contract_date = F.coalesce(dotted_date(c["contract_date"]), open_date)
    else:
        contract_date = open_date
    out = raw.select(
        contract_id(c["row_no"]).alias("id"),
        contract_status(c["row_no"]).alias("contract_status"),
        F.trim(F.col(c["customer_name"])).alias("customer_name"),
        F.trim(F.col(c["domain"])).alias("domain"),
        F.trim(F.col(c["public_sector_type"])).alias("public_sector_type"),
        F.trim(F.col(c["csp"])).alias("csp"),
        grouped_int(c["contract_gb"], "int", null_as="0").alias("contract_gb"),
        grouped_int(c["contract_users"], "int", null_as="0").alias("contract_users"),
        open_date.alias("open_date"),
        contract_date.alias("contract_date"),
    )
    return out.where(nonblank("domain") & nonblank("customer_name"))


def clean_contacts(raw: DataFrame, columns: dict | None = None) -> DataFrame:
    """Silver contacts: one row per sheet row with a domain; repeats stay."""
    c = {**CONTACT_COLUMNS, **(columns or {})}
    out = raw.select(
        F.trim(F.col(c["domain"])).alias("domain"),
        F.trim(F.col(c["contact_name"])).alias("contact_name"),
        F.trim(F.col(c["email"])).alias("email"),
        F.trim(F.col(c["phone"])).alias("phone"),
        F.trim(F.col(c["title"])).alias("title"),
        flag(c["current_flag"]).alias("is_current_contact"),
    )
    return out.where(nonblank("domain"))
