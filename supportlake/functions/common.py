"""Column expressions shared by several domains: time, growth rates, tiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO timestamp text: date, 'T' or space, time with optional fraction, then
# 'Z', a +HH:MM / -HH:MM offset, or nothing (read as UTC).
_ISO_TS = (r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)"
           r"(Z|[+-][0-9]{2}:[0-9]{2})?\z")


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utc_timestamp(col) -> Column:
    """ISO 8601 text to a UTC timestamp cut to the millisecond, NULL when malformed.

    The zone is always made explicit before the cast, so the session time zone
    never changes the result.
    """
    c = _c(col)
    zone = F.regexp_extract(c, _ISO_TS, 4)
    normalized = F.concat(F.regexp_extract(c, _ISO_TS, 1), F.lit("T"),
                          F.regexp_extract(c, _ISO_TS, 2),
                          F.when(zone == F.lit(""), F.lit("Z")).otherwise(zone))
    parsed = normalized.try_cast("timestamp")
    return F.when(c.rlike(_ISO_TS), F.date_trunc("millisecond", parsed))


def utc_wallclock(col) -> Column:
    """A timestamp as its UTC wall-clock time (timestamp_ntz), independent of the session zone."""
    return F.convert_timezone(None, F.lit("UTC"), _c(col))


def utc_date(col) -> Column:
    return F.to_date(utc_wallclock(col))


def utc_month(col) -> Column:
    """``'yyyy-MM'`` of a timestamp in UTC."""
    return F.date_format(utc_wallclock(col), "yyyy-MM")


def days_between(start, end) -> Column:
    """Exact elapsed days (fractional) between two timestamps."""
    return (F.unix_millis(_c(end)) - F.unix_millis(_c(start))) / F.lit(86400000.0)


def whole_days(start, end) -> Column:
    """Whole elapsed days, truncated toward zero (23:00 to 01:00 is 0)."""
    diff_us = F.unix_micros(_c(end)) - F.unix_micros(_c(start))
    day_us = F.lit(86400 * 1000000)
    q = F.abs(diff_us).cast("bigint") / day_us
    return (F.signum(diff_us) * F.floor(q)).cast("bigint")


def pct_change(cur, prev) -> Column:
    """Percent change from ``prev`` to ``cur``, rounded half away from zero to 2 decimals.

    The rounding is done on the exact integer ratio (decimal arithmetic), so
    a value like 1.005 rounds to 1.01 as on paper.  NULL unless ``prev`` is
    positive and ``cur`` is not NULL.
    """
    c = _c(cur).cast("decimal(38,0)")
    p = _c(prev).cast("decimal(38,0)")
    d = c - p
    num = F.abs(d) * F.lit(20000) + p
    den = p * F.lit(2)
    # Decimal division keeps only 6 places; correct the floor so it is exact.
    q0 = F.floor(num / den)
    hundredths = F.when(q0 * den > num, q0 - 1).otherwise(q0)
    value = (F.signum(d) * hundredths / F.lit(100)).cast("double")
    return F.when(p.isNotNull() & (p > 0) & c.isNotNull(), value)


# Usage tiers by bytes stored: lower bounds, largest first.
USAGE_TIERS = [("Enterprise", 10 ** 12), ("Large", 10 ** 11), ("Medium", 10 ** 10)]


def usage_tier(col) -> Column:
    """Tier name of a byte count; NULL and anything below 10^10 is Small."""
    c = _c(col)
    expr = None
    for name, low in USAGE_TIERS:
        cond = c >= F.lit(low)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit("Small"))


def ratio_pct(num, den) -> Column:
    """``num / den * 100`` as a double, NULL when either is NULL or ``den`` is 0."""
    n, d = _c(num).cast("double"), _c(den).cast("double")
    return F.when(d.isNotNull() & (d != 0) & n.isNotNull(), n / d * F.lit(100.0))
