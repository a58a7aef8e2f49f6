"""Column expressions for cells of spreadsheet exports.

Every cell of an export is nullable text.  These expressions turn the dotted
Korean date notation, comma-grouped numbers and free-form flags into typed
values without ever failing a row (ANSI-safe ``try_*`` functions only).
Character classes are written out (``[0-9]``, ``\\z``) so that Java regexes
behave the same as RE2 and Python ones.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-cell 'YY. M. D' with optional spaces after the dots.
_DOTTED_WHOLE = r"^([0-9]{2})\. *([0-9]{1,2})\. *([0-9]{1,2})\z"
# The same notation anywhere in the cell.
_DOTTED_ANY = r"([0-9]{2})\. *([0-9]{1,2})\. *([0-9]{1,2})"
_ISO_LOOSE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"

# Flag words read as true / false (compared trimmed and lower-cased).
TRUE_WORDS = ["true", "t", "yes", "y", "1"]
FALSE_WORDS = ["false", "f", "no", "n", "0"]

# Contract-number cells that carry a status word instead of a number:
# '종료' is a terminated contract, '예정' a scheduled one.
STATUS_WORDS = {"종료": "TERMINATED", "예정": "SCHEDULED"}


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def dotted_month(col) -> Column:
    """``'25. 7. 31'`` to ``'2025-07'``; other text passes, ``'2025-7'`` gets a zero."""
    c = _c(col)
    whole = F.concat(F.lit("20"), F.regexp_extract(c, _DOTTED_WHOLE, 1), F.lit("-"),
                     F.lpad(F.regexp_extract(c, _DOTTED_WHOLE, 2), 2, "0"))
    return F.when(c.isNull(), F.lit(None).cast("string")) \
        .when(c.rlike(_DOTTED_WHOLE), whole) \
        .otherwise(F.regexp_replace(c, r"-([0-9])\z", "-0$1"))


def dotted_date(col) -> Column:
    """First ``YY. M. D`` in the cell as ``20YY-M-D``; then an exact ``yyyy-M-d`` date or NULL."""
    c = _c(col)
    rewritten = F.regexp_replace(c, _DOTTED_ANY, "20$1-$2-$3")
    return F.when(rewritten.rlike(_ISO_LOOSE),
                  F.try_to_date(rewritten, "yyyy-M-d"))


def grouped_int(col, dtype: str = "int", null_as: str | None = None) -> Column:
    """Comma-grouped number text to an integer type; junk and overflow give NULL.

    A decimal fraction is cut off first ('12.5' to 12), so no cast ever rounds.
    """
    c = _c(col)
    if null_as is not None:
        c = F.coalesce(c, F.lit(null_as))
    plain = F.regexp_replace(F.regexp_replace(c, ",", ""), r"\.[0-9]*\z", "")
    return F.when(plain.rlike(r"^ *[+-]?[0-9]+ *\z"), plain.try_cast(dtype))


def contract_id(col) -> Column:
    """A contract-number cell as an int when it is only digits."""
    c = _c(col)
    return F.when(c.rlike(r"^[0-9]+\z"), c.try_cast("int"))


def contract_status(col) -> Column:
    """Status encoded in the contract-number cell; anything else is ACTIVE."""
    c = _c(col)
    expr = F.when(F.lit(False), F.lit(None))
    for word, status in STATUS_WORDS.items():
        expr = expr.when(c == F.lit(word), F.lit(status))
    return F.coalesce(expr.otherwise(F.lit("ACTIVE")), F.lit("ACTIVE"))


def flag(col) -> Column:
    """Free-form yes/no cell to a boolean, NULL when it is neither."""
    c = F.lower(F.trim(_c(col)))
    return F.when(c.isin(TRUE_WORDS), F.lit(True)) \
        .when(c.isin(FALSE_WORDS), F.lit(False)) \
        .otherwise(F.lit(None).cast("boolean"))


def nonblank(col) -> Column:
    """True when the value is neither NULL nor empty."""
    c = _c(col)
    return c.isNotNull() & (c != F.lit(""))
