"""Customer, usage and contract marts (gold) built from silver sheets.

Every per-domain input is aggregated to one row per domain before it is
joined, so joins never fan out.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supportlake.functions.common import pct_change, ratio_pct, usage_tier
from supportlake.functions.text import item_terms
from supportlake.operators.common import global_dense_rank, latest_per_key
from supportlake.session import ensure_checkpoint_dir


def contract_order() -> list:
    """Newest contract first; the remaining columns break ties deterministically."""
    return [
        F.col("contract_date").desc_nulls_last(),
        F.col("open_date").desc_nulls_last(),
        F.col("id").desc_nulls_last(),
        F.col("contract_gb").desc_nulls_last(),
        F.col("contract_users").desc_nulls_last(),
        F.col("domain").asc_nulls_last(),
        F.col("csp").asc_nulls_last(),
        F.col("public_sector_type").asc_nulls_last(),
        F.col("contract_status").asc_nulls_last(),
    ]


MASTER_COLUMNS = ["customer_name", "domain", "contract_status", "csp", "public_sector_type",
                  "contract_gb", "contract_users", "open_date", "contract_date",
                  "total_contacts", "active_contacts", "latest_usage_month",
                  "latest_usage_bytes", "latest_active_users"]


def latest_contracts(contracts: DataFrame) -> DataFrame:
    """The newest contract row per customer_name."""
    return latest_per_key(contracts, ["customer_name"], contract_order())


def contact_counts(contacts: DataFrame) -> DataFrame:
    """Total and current contacts per domain (a NULL flag is not current)."""
    return contacts.groupBy("domain").agg(
        F.count(F.lit(1)).alias("total_contacts"),
        F.count_if(F.col("is_current_contact") == F.lit(True)).alias("active_contacts"))


def latest_usage(usage: DataFrame) -> DataFrame:
    """Newest usage month (code-point order) per domain with its bytes and users."""
    latest = latest_per_key(usage, ["domain"], [F.col("usage_month").desc()])
    return latest.select("domain",
                         F.col("usage_month").alias("latest_usage_month"),
                         F.col("usage_bytes").alias("latest_usage_bytes"),
                         F.col("active_users").alias("latest_active_users"))


def customer_master(contracts: DataFrame, contacts: DataFrame, usage: DataFrame,
                    run_date: date | None = None) -> DataFrame:
    """Each customer's newest contract with contact counts and latest usage of its domain."""
    master = (latest_contracts(contracts)
              .join(contact_counts(contacts), "domain", "left")
              .join(latest_usage(usage), "domain", "left")
              .withColumn("total_contacts", F.coalesce("total_contacts", F.lit(0)).cast("bigint"))
              .withColumn("active_contacts", F.coalesce("active_contacts", F.lit(0)).cast("bigint"))
              .select(*MASTER_COLUMNS))
    if run_date is not None:
        master = master.withColumn("snapshot_date", F.lit(run_date).cast("date"))
    return master


def period_growth(df: DataFrame, key: str, period: str, metrics: dict[str, str]) -> DataFrame:
    """Percent change of each metric against the previous row of the same key.

    ``metrics`` maps a metric column to its output column.  The previous row
    is the one just before in ``period`` order, whatever the gap.
    """
    w = Window.partitionBy(key).orderBy(F.col(period).asc())
    out = df
    for metric, name in metrics.items():
        out = out.withColumn(name, pct_change(F.col(metric), F.lag(metric).over(w)))
    return out


def usage_analytics(usage: DataFrame) -> DataFrame:
    """Monthly usage per domain with byte and user growth and a usage tier."""
    grown = period_growth(usage, "domain", "usage_month",
                          {"usage_bytes": "usage_growth_rate", "active_users": "user_growth_rate"})
    return grown.select("domain", "usage_month", "usage_bytes", "active_users", "mail_count",
                        "usage_growth_rate", "user_growth_rate",
                        usage_tier("usage_bytes").alias("usage_tier"))


USAGE_METRICS = ["mail_count", "usage_bytes", "active_users"]


def usage_spikes(usage: DataFrame, min_pct: float = 50.0) -> DataFrame:
    """Domain months where a metric grew by at least ``min_pct`` over the previous row."""
    w = Window.partitionBy("domain").orderBy(F.col("usage_month").asc())
    lagged = usage.select("domain", "usage_month", *USAGE_METRICS,
                          *[F.lag(m).over(w).alias(f"_prev_{m}") for m in USAGE_METRICS])
    stacked = lagged.select(
        "domain", "usage_month",
        F.explode(F.array(*[
            F.struct(F.lit(m).alias("metric"),
                     F.col(f"_prev_{m}").cast("bigint").alias("previous_value"),
                     F.col(m).cast("bigint").alias("value"))
            for m in USAGE_METRICS])).alias("s"))
    out = stacked.select("domain", "usage_month", "s.metric", "s.previous_value", "s.value") \
        .withColumn("growth_pct", pct_change(F.col("value"), F.col("previous_value")))
    return out.where(F.col("growth_pct") >= F.lit(float(min_pct)))


def active_contracts(contracts: DataFrame) -> DataFrame:
    return contracts.where(F.col("contract_status") == F.lit("ACTIVE"))


def revenue_by_csp(contracts: DataFrame) -> DataFrame:
    """ACTIVE contract rows, gigabytes and users per cloud provider."""
    return active_contracts(contracts).groupBy("csp").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.sum("contract_gb").cast("bigint").alias("total_contract_gb"),
        F.sum("contract_users").cast("bigint").alias("total_contract_users"),
        F.avg("contract_gb").alias("avg_contract_gb"))


def revenue_by_sector(contracts: DataFrame) -> DataFrame:
    """ACTIVE contract rows, gigabytes and users per public-sector class."""
    return active_contracts(contracts).groupBy("public_sector_type").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.sum("contract_gb").cast("bigint").alias("total_contract_gb"),
        F.sum("contract_users").cast("bigint").alias("total_contract_users"))


# Rank cut-offs of the revenue tiers, smallest first.
REVENUE_TIERS = [("Top 10", 10), ("Top 50", 50)]


def revenue_rank(contracts: DataFrame) -> DataFrame:
    """Global dense rank of ACTIVE contracts by contracted GB (NULL last) with tiers."""
    ranked = global_dense_rank(active_contracts(contracts), "contract_gb", "revenue_rank")
    tier = None
    for name, cut in REVENUE_TIERS:
        cond = F.col("revenue_rank") <= F.lit(cut)
        tier = F.when(cond, F.lit(name)) if tier is None else tier.when(cond, F.lit(name))
    return ranked.select("customer_name", "domain", "csp", "contract_gb", "contract_users",
                         "revenue_rank", tier.otherwise(F.lit("Others")).alias("revenue_tier"))


GB = 10 ** 9


def contract_headroom(master: DataFrame) -> DataFrame:
    """Spare or exceeded storage (1 GB = 10^9 bytes) and seats against the contract."""
    used_gb = F.col("latest_usage_bytes").cast("double") / F.lit(float(GB))
    return master.select(
        "customer_name", "domain",
        used_gb.alias("used_gb"),
        (F.col("contract_gb").cast("double") - used_gb).alias("storage_headroom_gb"),
        ratio_pct(used_gb, F.col("contract_gb")).alias("storage_use_pct"),
        (F.col("contract_users").cast("bigint") - F.col("latest_active_users").cast("bigint"))
        .alias("seat_headroom"),
        ratio_pct(F.col("latest_active_users"), F.col("contract_users")).alias("seat_use_pct"),
        (used_gb > F.col("contract_gb").cast("double")).alias("over_storage"),
        (F.col("latest_active_users") > F.col("contract_users")).alias("over_seats"))


def marketing_segments(master: DataFrame) -> DataFrame:
    """Customer counts by public-sector class and usage tier."""
    return (master.withColumn("usage_tier", usage_tier("latest_usage_bytes"))
            .groupBy("public_sector_type", "usage_tier")
            .agg(F.count(F.lit(1)).alias("customers")))


def contract_book_as_of(contracts: DataFrame, as_of: date) -> DataFrame:
    """Each customer's newest contract among those dated on or before ``as_of``."""
    known = contracts.where(F.col("contract_date") <= F.lit(as_of).cast("date"))
    return latest_contracts(known).select("customer_name", "domain", "contract_status",
                                          "contract_gb", "contract_users", "contract_date")


def book_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Customers whose entry differs between two contract books: new, gone or changed, with both entries."""
    names = {"domain": "domain", "contract_status": "status", "contract_gb": "gb", "contract_users": "users",
             "contract_date": "contract_date"}

    def side(book: DataFrame, prefix: str) -> DataFrame:
        return book.select(F.col("customer_name").alias(f"{prefix}_name"), F.lit(True).alias(f"in_{prefix}"),
                           *[F.col(name).alias(f"{prefix}_{short}") for name, short in names.items()])

    both = side(old, "old").join(side(new, "new"), F.col("old_name").eqNullSafe(F.col("new_name")), "full")
    same = F.lit(True)
    for short in names.values():
        same = same & F.col(f"old_{short}").eqNullSafe(F.col(f"new_{short}"))
    change = (F.when(F.col("in_old").isNull(), "new").when(F.col("in_new").isNull(), "gone")
              .when(~same, "changed"))
    return (both.withColumn("change", change).where("change is not null")
            .select(F.coalesce("old_name", "new_name").alias("customer_name"), "change",
                    *[f"{prefix}_{short}" for short in names.values() for prefix in ("old", "new")]))


def domain_orphans(usage: DataFrame, contacts: DataFrame, contracts: DataFrame) -> DataFrame:
    """Usage and contact domains that match no contract domain exactly."""
    known = contracts.select("domain").distinct()

    def orphan_rows(df: DataFrame, source: str) -> DataFrame:
        per_domain = df.groupBy("domain").agg(F.count(F.lit(1)).alias("rows"))
        return (per_domain.join(known, "domain", "left_anti")
                .select(F.lit(source).alias("source"), "domain", "rows"))

    return orphan_rows(usage, "usage").unionByName(orphan_rows(contacts, "contact"))


def support_load(master: DataFrame, items: DataFrame) -> DataFrame:
    """Project items, open items and outages per master customer against seats."""
    per_customer = items.where(F.col("customer_name").isNotNull()).groupBy("customer_name").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_if(F.col("closed_at").isNull()).alias("open_items"),
        F.count_if(F.col("issue_type") == F.lit(OUTAGE_TYPE)).alias("outages"))
    out = master.select("customer_name", "domain", "contract_users") \
        .join(per_customer, "customer_name", "left")
    for c in ("items", "open_items", "outages"):
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("bigint"))
    return out.withColumn("items_per_100_users", ratio_pct(F.col("items"), F.col("contract_users")))


# Issue type of service outages ('장애').
OUTAGE_TYPE = "장애"


def customer_health(master: DataFrame, usage: DataFrame, items: DataFrame) -> DataFrame:
    """One row per customer combining usage trend, headroom and support load.

    ``attention`` lists the reasons an account manager should look:
    'over_storage', 'over_seats', 'usage_drop' (latest byte growth at or below
    -20 %), 'open_outage' (an outage item still open) and 'heavy_support'
    (more than 10 items per 100 seats).
    """
    trend = latest_per_key(usage_analytics(usage), ["domain"], [F.col("usage_month").desc()]) \
        .select("domain", F.col("usage_growth_rate").alias("latest_usage_growth_pct"),
                F.col("user_growth_rate").alias("latest_user_growth_pct"), "usage_tier")
    open_outages = (items.where((F.col("issue_type") == F.lit(OUTAGE_TYPE)) & F.col("closed_at").isNull()
                                & F.col("customer_name").isNotNull())
                    .groupBy("customer_name").agg(F.count(F.lit(1)).alias("open_outages")))
    head = contract_headroom(master)
    load = support_load(master, items).select("customer_name", "items", "open_items", "outages",
                                              "items_per_100_users")
    out = (head.join(load, "customer_name", "left")
           .join(trend, "domain", "left")
           .join(open_outages, "customer_name", "left")
           .withColumn("open_outages", F.coalesce("open_outages", F.lit(0)).cast("bigint")))
    reasons = F.array_compact(F.array(
        F.when(F.col("over_storage"), F.lit("over_storage")),
        F.when(F.col("over_seats"), F.lit("over_seats")),
        F.when(F.col("latest_usage_growth_pct") <= F.lit(-20.0), F.lit("usage_drop")),
        F.when(F.col("open_outages") > 0, F.lit("open_outage")),
        F.when(F.col("items_per_100_users") > F.lit(10.0), F.lit("heavy_support"))))
    return out.select("customer_name", "domain", F.coalesce("usage_tier", F.lit("Small")).alias("usage_tier"),
                      "latest_usage_growth_pct", "latest_user_growth_pct", "used_gb",
                      "storage_use_pct", "seat_use_pct", "items", "open_items", "outages",
                      "open_outages", "items_per_100_users", reasons.alias("attention"))


def storage_forecast(master: DataFrame, usage: DataFrame, window: int = 12) -> DataFrame:
    """Months until each customer's storage outgrows its contract, at the trend of its domain's last months.

    The trend is the least-squares line through the usage of the last ``window`` calendar months up to
    the domain's newest one; months without usage count as time passed. ``slope_gb`` is rounded on the
    exact ratio. ``months_left`` is 0 for a contract already exceeded, and null without a limit or growth.
    """
    month = F.col("usage_month")
    points = usage.where(F.col("usage_bytes").isNotNull() & month.rlike(r"^[0-9]{4}-(0[1-9]|1[0-2])\z")).select(
        "domain", "usage_month", "usage_bytes", F.col("usage_bytes").cast("decimal(20,0)").alias("y"),
        (F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int")).alias("m"))
    # x counts months back from the newest one, so the line's slope is that of -x.
    recent = points.withColumn("x", (F.max("m").over(Window.partitionBy("domain")) - F.col("m")).cast("decimal(10,0)")) \
        .where(F.col("x") < F.lit(int(window)))
    sums = recent.groupBy("domain").agg(
        F.count("y").alias("points"), F.max("usage_month").alias("latest_month"),
        (F.max_by("usage_bytes", "usage_month") / F.lit(float(GB))).alias("latest_gb"),
        (F.sum("x") * F.sum("y") - F.count("y") * F.sum(F.col("x") * F.col("y"))).alias("rise"),
        (F.count("y") * F.sum(F.col("x") * F.col("x")) - F.sum("x") * F.sum("x")).alias("spread"))
    thousandths = F.expr("sign(rise) * ((2 * abs(rise) + 1000000 * spread) div nullif(2000000 * spread, 0))")
    trend = sums.withColumn("slope_gb", thousandths.cast("double") / F.lit(1000.0)).drop("rise", "spread")
    out = master.select("customer_name", "domain", "contract_gb").join(trend, "domain", "left")
    left = (F.when(F.col("latest_gb") > F.col("contract_gb"), F.lit(0.0))
            .when(F.col("slope_gb") > 0, (F.col("contract_gb") - F.col("latest_gb")) / F.col("slope_gb")))
    return out.select("customer_name", "domain", "contract_gb", F.coalesce("points", F.lit(0)).cast("bigint").alias("points"),
                      "latest_month", "latest_gb", "slope_gb", left.alias("months_left"))


def segment_interests(master: DataFrame, items: DataFrame, stopwords: list[str] | None = None) -> DataFrame:
    """Terms that the customers of each marketing segment write about, against all customers.

    An item counts once per term. ``lift`` above 1 means that a larger share of the segment's
    items mentions the term than of the items of all segments together.
    """
    segment = ["public_sector_type", "usage_tier"]
    members = master.select("customer_name", "public_sector_type", usage_tier("latest_usage_bytes").alias("usage_tier"))
    terms = F.array_except(item_terms(), F.lit([word.lower() for word in stopwords or []]).cast("array<string>"))
    # Every item also gives one row without a term, which counts the segment's items.
    mentions = items.join(members, "customer_name").select(*segment, F.explode(F.array_append(terms, F.lit(None))).alias("term"))
    ensure_checkpoint_dir(items.sparkSession)
    counts = mentions.groupBy(*segment, "term").agg(F.count(F.lit(1)).alias("items")).checkpoint()
    sizes = counts.where("term is null").select(F.col("public_sector_type").alias("_sector"), F.col("usage_tier").alias("_tier"),
                                                F.col("items").alias("segment_items"))
    everything = sizes.agg(F.sum("segment_items")).scalar()
    found = counts.where("term is not null").withColumn("_all", F.sum("items").over(Window.partitionBy("term"))) \
        .join(sizes, F.col("public_sector_type").eqNullSafe(F.col("_sector")) & (F.col("usage_tier") == F.col("_tier")))
    share, overall = ratio_pct("items", "segment_items"), ratio_pct("_all", everything)
    return found.select(*segment, "term", "items", "segment_items", share.alias("share_pct"), overall.alias("overall_pct"),
                        (share / overall).alias("lift"))
