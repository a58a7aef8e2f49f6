"""What was known at a point in time: running totals and last values per key, and as-of joins.

Rows are range-partitioned by key and time, so the history of a busy key is
spread over many tasks. Each part works out its own totals; what a part starts
from is the sum of the parts before it.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supportlake.session import ensure_checkpoint_dir


def running(df: DataFrame, keys: list[str], order: list[str], sums: dict[str, str] | None = None,
            lasts: dict[str, str] | None = None) -> DataFrame:
    """Add totals and last non-null values over the rows before each row.

    ``sums`` and ``lasts`` map a new column to the column it is taken from. Rows
    before a row have equal ``keys`` (null equals null) and come earlier by the
    columns ``order``, nulls first; give these a unique end. Sums start at 0,
    last values at null.
    """
    ensure_checkpoint_dir(df.sparkSession)
    sums, lasts = sums or {}, lasts or {}
    width = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    # The sampled ranges may differ when they are worked out again, so the parts are stored.
    placed = (df.repartitionByRange(width, *keys, *order).withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    rows = Window.partitionBy("_part", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inside = placed.select("*", *[F.sum(column).over(rows).alias(f"_in_{name}") for name, column in sums.items()],
                           *[F.last(column, ignorenulls=True).over(rows).alias(f"_in_{name}")
                             for name, column in lasts.items()])

    parts = placed.groupBy("_part", *keys).agg(
        F.count(F.lit(1)).alias("_rows"), *[F.sum(column).alias(name) for name, column in sums.items()],
        *[F.max_by(column, F.when(F.col(column).isNotNull(), F.struct(*order))).alias(name)
          for name, column in lasts.items()])
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select(
        F.col("_part").alias("_p"), *[F.col(key).alias(f"_k{n}") for n, key in enumerate(keys)],
        F.count("_rows").over(earlier).alias("_before"),
        *[F.sum(name).over(earlier).alias(f"_out_{name}") for name in sums],
        *[F.last(name, ignorenulls=True).over(earlier).alias(f"_out_{name}") for name in lasts]).where("_before > 0")
    same = reduce(and_, [F.col(key).eqNullSafe(F.col(f"_k{n}")) for n, key in enumerate(keys)], F.col("_part") == F.col("_p"))
    # Only the first key of a part can have begun in an earlier one, so there is at most one row per part.
    joined = inside.join(F.broadcast(carried), same, "left")
    return joined.select(
        *df.columns,
        *[(F.coalesce(f"_in_{name}", F.lit(0)) + F.coalesce(f"_out_{name}", F.lit(0))).alias(name) for name in sums],
        *[F.coalesce(f"_in_{name}", f"_out_{name}").alias(name) for name in lasts])


def as_of_join(left: DataFrame, right: DataFrame, key: str, left_time: Column, right_time: Column, columns: list[str],
               inclusive: bool = True) -> DataFrame:
    """Every left row with ``columns`` of the newest right row of its ``key`` at or before its time.

    ``inclusive=False`` asks for an earlier time. Both times must have one type. Give
    right rows one entry per key and time. Left rows without key, time or match get nulls.
    """
    before, after = (0, 1) if inclusive else (1, 0)
    known = right.where(F.col(key).isNotNull() & right_time.isNotNull()).select(
        F.col(key).alias("_key"), right_time.alias("_time"), F.lit(before).alias("_side"), F.lit(None).cast("long").alias("_id"),
        F.struct(*columns).alias("_known"))
    asking = left.select(F.col(key).alias("_key"), left_time.alias("_time"), F.lit(after).alias("_side"),
                         F.monotonically_increasing_id().alias("_id"), F.struct("*").alias("_row"))
    both = asking.unionByName(known, allowMissingColumns=True)
    found = running(both, ["_key"], ["_time", "_side", "_id"], lasts={"_last": "_known"}).where("_row is not null")
    return found.select("_row.*", *[F.col(f"_last.{name}").alias(name) for name in columns])
