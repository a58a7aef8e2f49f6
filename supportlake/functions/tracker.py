"""Column expressions over landed issue-tracker JSON lines.

A line is parsed once into a VARIANT; fields are then read from it with typed
``try_variant_get``, so a missing field, a wrong type or a malformed line
gives NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supportlake.functions.common import utc_timestamp


# Follows the text inside an array, so that text after the first JSON value is noticed.
_LAST = "end of the line"


def with_object(df: DataFrame, column: str, out: str) -> DataFrame:
    """Add the text of ``column`` as a VARIANT, NULL unless it is exactly one JSON object.

    The JSON parser stops after the first value. So the text is parsed as the first of
    two array elements. Generating the result as a row of its own keeps the parse
    from being repeated in every filter and column that uses it.
    """
    text = F.col(column)
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_LAST}"]')))

    def only_object(array: Column) -> Column:
        alone = ((F.size(F.try_variant_get(array, "$", "array<variant>")) == 2)
                 & (F.try_variant_get(array, "$[1]", "string") == _LAST))
        return F.when(alone & text.rlike(r"^[ \t\n\r]*\{"), F.try_variant_get(array, "$[0]", "variant"))

    return df.select("*", F.explode(F.transform(F.array(wrapped), only_object)).alias(out))


def field(v: Column, name: str, dtype: str = "string") -> Column:
    return F.try_variant_get(v, f"$.{name}", dtype)


def present(v: Column, name: str) -> Column:
    """The field exists and is not JSON null."""
    return F.coalesce(field(v, name, "string").isNotNull(), F.lit(False))


def ts_field(v: Column, name: str) -> Column:
    return utc_timestamp(field(v, name, "string"))


def handle(col: Column) -> Column:
    """Handles and event names: lower-cased and trimmed."""
    return F.lower(F.trim(col))


def handle_list(col: Column) -> Column:
    """A list of handles or labels: lower-cased, trimmed, no empties or repeats, sorted.

    A missing list gives an empty array.
    """
    cleaned = F.transform(F.coalesce(col, F.array().cast("array<string>")), lambda x: F.lower(F.trim(x)))
    kept = F.filter(cleaned, lambda x: x.isNotNull() & (x != F.lit("")))
    return F.array_sort(F.array_distinct(kept))
