"""Generic DataFrame operators used across domains."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supportlake.session import ensure_checkpoint_dir


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep the first row per key under ``order`` (give it a unique tie-breaker).

    ``row_number() == 1`` lets Spark insert a partial per-key limit before the
    shuffle (WindowGroupLimit), so a hot key ships one row per map task, not
    all of its rows.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1)
            .drop("_rn"))


def top_n_per_group(df: DataFrame, keys: list[str], order: list[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """First ``n`` rows per group, numbered from 1 in ``rank_col``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= F.lit(int(n))))


def global_row_number(df: DataFrame, order: list[Column], out: str) -> DataFrame:
    """Position (from 1) of every row under a total ``order``, computed in parallel.

    The frame is range-partitioned and sorted by ``order``; a row's position
    is its index inside its range partition plus the sizes of the earlier
    partitions.  Only the per-partition sizes (one row per partition) are
    combined globally, so no single task sees all rows.  The sorted frame is
    checkpointed so the range split is computed once.
    """
    ensure_checkpoint_dir(df.sparkSession)
    cols = df.columns
    placed = (df.orderBy(*order)
              .withColumn("_mid", F.monotonically_increasing_id())
              .withColumn("_part", F.shiftright(F.col("_mid"), 33))
              .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)))
              .drop("_mid")
              .checkpoint(eager=True))
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part")
                                    .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_off"))
    # offsets holds one row per range partition: a small, fixed size.
    return (placed.join(F.broadcast(offsets), "_part")
            .select(*cols, (F.col("_off") + F.col("_pos") + 1).alias(out)))


def global_dense_rank(df: DataFrame, col: str, out: str, ascending: bool = False) -> DataFrame:
    """Dense rank of ``col`` over the whole frame without a single-partition window.

    The distinct non-NULL values get their position under the order (see
    ``global_row_number``) and are joined back; NULL ranks after every value,
    as one value.
    """
    v = F.col("_v").asc() if ascending else F.col("_v").desc()
    values = df.select(F.col(col).alias("_v")).where(F.col("_v").isNotNull()).distinct()
    ranked = global_row_number(values, [v], out)
    # A single number: how many distinct non-NULL values there are.
    total = int(ranked.agg(F.coalesce(F.max(out), F.lit(0))).first()[0])
    joined = df.join(ranked, df[col] == ranked["_v"], "left").drop("_v")
    return joined.withColumn(out, F.coalesce(F.col(out), F.lit(total + 1)).cast("int"))
