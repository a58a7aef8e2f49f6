"""Nearest-neighbour joins as matrix products of blocks.

Vectors meet in cells. A busy cell is cut into blocks of both sides, each pair of
blocks is one matrix product in one task, and only the best few rows per asking
vector leave it. An exact join uses a single cell; an approximate one many, of
which each vector visits only the nearest.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from supportlake.operators.common import top_n_per_group
from supportlake.session import ensure_checkpoint_dir

#: Rows of each side that one task compares, at most. Every row travels once per block of the other side.
KNOWN_PER_BLOCK, ASKING_PER_BLOCK = 131_072, 65_536
#: Known rows below which a block is not cut further to keep all cores busy.
SMALL_BLOCK = 4096
#: Asking rows by scope, each with the known rows in it (a mask, or None for all).
Scopes = list[tuple[np.ndarray, np.ndarray | None]]
#: Vectors that cells are fitted on, and asking vectors on which recall is measured, at most.
FIT_VECTORS, FIT_ASKING = 20_000, 500


def as_matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_list()).astype(np.float64)


def leading(scores: np.ndarray, k: int, slack: float = 0.0) -> np.ndarray:
    """Places of all scores that are among the ``k`` largest, or may be if each is off by up to half of ``slack``."""
    wide = len(scores) // 32
    # The k-th largest of the maxima of separate groups is no larger than the k-th largest score.
    tops = scores[:32 * wide].reshape(32, wide).max(0) if wide >= k else scores
    k = min(k, len(tops))
    return np.flatnonzero(scores >= np.partition(tops, len(tops) - k)[len(tops) - k] - slack) if k > 0 else np.zeros(0, int)


def best_pairs(asked: np.ndarray, known: np.ndarray, keys: np.ndarray, k: np.ndarray,
               scopes: Scopes | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(asking row, known row, inner product) of the ``k`` best known rows for each asking one, equals by smaller key.

    Products in single precision find the rows near the limit; these are scored again in double precision.
    """
    rows, columns, scores = [np.zeros(0, int)], [np.zeros(0, int)], [np.zeros(0)]
    order = np.argsort(keys, kind="stable")
    for members, inside in scopes or [(np.arange(len(asked)), None)]:
        place = order if inside is None else order[inside[order]]
        base = known[place].astype(np.float32)
        longest = float(np.sqrt((base * base).sum(1).max())) if len(base) else 0.0
        for low in range(0, len(members) if len(base) else 0, 64):
            some = members[low:low + 64]
            for row, found in zip(some.tolist(), asked[some].astype(np.float32) @ base.T):
                own, wanted = asked[row].astype(np.float64), int(k[row])
                near = place[leading(found, wanted, (len(own) + 4) * 2.0**-22 * longest * float(np.sqrt((own * own).sum())))]
                exact = (known[near].astype(np.float64) * own).sum(1)
                best = np.argsort(-exact, kind="stable")[:wanted]
                rows.append(np.full(len(best), row))
                columns.append(near[best])
                scores.append(exact[best])
    return np.concatenate(rows), np.concatenate(columns), np.concatenate(scores)


def join_blocks(asking: DataFrame, known: DataFrame, compare: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
                schema: str) -> DataFrame:
    """Apply ``compare`` to every pair of blocks of asking and known rows with the same ``cell``.

    Column names of the two sides must differ, except for the cell.
    """
    ensure_checkpoint_dir(asking.sparkSession)
    sizes = known.groupBy("cell").count().withColumnRenamed("count", "_known").join(
        asking.groupBy("cell").count().withColumnRenamed("count", "_asking"), "cell").checkpoint(eager=True)
    total = sizes.agg(F.sum("_known")).first()[0] or 0
    per_block = min(KNOWN_PER_BLOCK, max(SMALL_BLOCK, -(-total // asking.sparkSession.sparkContext.defaultParallelism)))
    blocks = sizes.select("cell", F.ceil(F.col("_known") / per_block).cast("int").alias("_kb"),
                          F.ceil(F.col("_asking") / ASKING_PER_BLOCK).cast("int").alias("_ab")).checkpoint(eager=True)

    def dealt(side: DataFrame, own: str, other: str, asks: bool) -> DataFrame:
        """One block of its own kind for each row, and every block of the other kind."""
        def every(n: str) -> Column:
            return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

        # One row per cell.
        placed = side.join(F.broadcast(blocks), "cell").withColumn(own[1:], F.pmod(F.xxhash64(*side.columns), F.col(own)).cast("int"))
        return placed.withColumn(other[1:], every(other)).drop("_kb", "_ab").withColumn("_asks", F.lit(asks))

    both = dealt(asking, "_ab", "_kb", True).unionByName(dealt(known, "_kb", "_ab", False), allowMissingColumns=True)
    own, other = [name for name in asking.columns if name != "cell"], [name for name in known.columns if name != "cell"]

    def run(part: pd.DataFrame) -> pd.DataFrame:
        asks = part["_asks"].to_numpy(bool)
        if asks.all() or not asks.any():
            return pd.DataFrame(columns=[column.split()[0] for column in schema.split(", ")])
        return compare(part.loc[asks, own].reset_index(drop=True), part.loc[~asks, other].reset_index(drop=True))

    return both.groupBy("cell", "ab", "kb").applyInPandas(run, schema)


class Cells:
    """Unit centres of groups of similar vectors, and how many of them to visit."""

    def __init__(self, centres: np.ndarray, probes: int):
        self.centres, self.probes = centres, probes

    @classmethod
    def fit(cls, known: np.ndarray, asking: np.ndarray, n_known: int, k: np.ndarray, recall: float,
            scopes: Scopes | None = None) -> Cells:
        """Group a sample of known vectors, and visit as many cells as finding the share ``recall`` of its best rows takes."""
        cells = max(1, min(1024, int(math.sqrt(n_known)), len(known) // 8))
        centres = known[np.linspace(0, len(known) - 1, cells).astype(int)]
        for _ in range(5):
            home = (known @ centres.T).argmax(1)
            sums = np.zeros_like(centres)
            np.add.at(sums, home, known)
            sizes = np.linalg.norm(sums, axis=1, keepdims=True)
            centres = np.where(sizes > 0, sums / np.maximum(sizes, 1e-12), centres)
        home = (known @ centres.T).argmax(1)
        rows, columns, _ = best_pairs(asking, known, np.arange(len(known)), k, scopes)
        visited = (-(asking @ centres.T)).argsort(1).argsort(1)
        ranks = np.sort(visited[rows, home[columns]])
        return cls(centres, int(ranks[min(len(ranks) - 1, int(recall * len(ranks)))]) + 1 if len(ranks) else cells)

    def home(self, vector: Column) -> Column:
        centres = self.centres

        @F.pandas_udf(IntegerType())
        def nearest(vectors: pd.Series) -> pd.Series:
            return pd.Series((as_matrix(vectors) @ centres.T).argmax(1))

        return nearest(vector)

    def visited(self, vector: Column, sizes: np.ndarray, k: int) -> Column:
        """The nearest cells: ``probes`` of them, or more where these hold fewer than ``k`` rows."""
        centres, probes = self.centres, self.probes

        @F.pandas_udf(ArrayType(IntegerType()))
        def nearest(vectors: pd.Series) -> pd.Series:
            order = (-(as_matrix(vectors) @ centres.T)).argsort(1, kind="stable")
            enough = np.maximum((np.cumsum(sizes[order], axis=1) < k).sum(1) + 1, probes)
            return pd.Series([cells[:n].tolist() for cells, n in zip(order, enough)])

        return nearest(vector)


def low_hashes(rows: DataFrame, n: int, most: int) -> DataFrame:
    """About twice ``most`` of the ``n`` rows, or all: those with the lowest hashes.

    Sorting all rows for the first ``most`` would send that many from every partition to the driver.
    """
    return rows.where(F.xxhash64(*rows.columns) <= min(2**63 - 1, 2**65 * most // n - 2**63))


def in_cells(asking: DataFrame, known: DataFrame, asking_vector: str, known_vector: str, recall: float | None,
             wanted: Callable[[pd.DataFrame], np.ndarray],
             scope: Callable[[pd.DataFrame, pd.DataFrame], Scopes] | None = None) -> tuple[DataFrame, DataFrame]:
    """Both sides with the ``cell`` in which they meet: one for all, or with ``recall`` the nearest of many.

    Cells are fitted, and the share ``recall`` of the exact rows measured, on at most ``FIT_VECTORS`` known and
    ``FIT_ASKING`` asking rows, chosen by hash. ``wanted`` gives the number of rows that each asking row is to
    find, ``scope`` which known rows the asking rows may have.
    """
    ensure_checkpoint_dir(known.sparkSession)
    asking, known = asking.checkpoint(eager=True), known.checkpoint(eager=True)
    n_known, n_asking = (0, 0) if recall is None else (known.count(), asking.count())
    if not n_known or not n_asking:
        return asking.withColumn("cell", F.lit(0)), known.withColumn("cell", F.lit(0))

    seen, asked = [low_hashes(rows, n, most).orderBy(F.xxhash64(*rows.columns)).limit(most).toPandas()
                   for rows, n, most in ((known, n_known, FIT_VECTORS), (asking, n_asking, FIT_ASKING))]
    cells = Cells.fit(as_matrix(seen[known_vector]), as_matrix(asked[asking_vector]), n_known, wanted(asked), recall,
                      scope and scope(asked, seen))
    placed = known.withColumn("cell", cells.home(F.col(known_vector))).checkpoint(eager=True)
    # One number per cell.
    sizes = np.zeros(len(cells.centres), np.int64)
    for cell, n in placed.groupBy("cell").count().collect():
        sizes[cell] = n
    visited = cells.visited(F.col(asking_vector), sizes, int(wanted(asked).max()))
    return asking.withColumn("cell", F.explode(visited)).checkpoint(eager=True), placed


def nearest_join(asking: DataFrame, known: DataFrame, k: int, recall: float | None = None) -> DataFrame:
    """The ``k`` known vectors with the largest inner product for each asking one: id, rank, found_id, score.

    Both sides have an ``id`` (one type, unique) and a ``vector`` (unit length, one size). Equal scores go by
    smaller id. Scores are exact. With ``recall`` only nearby cells are visited, as many as finding that share of
    the exact rows takes on a sample; every vector still gets ``k`` rows if there are as many.
    """
    def wanted(asked: pd.DataFrame) -> np.ndarray:
        return np.full(len(asked), k)

    def compare(asked: pd.DataFrame, base: pd.DataFrame) -> pd.DataFrame:
        rows, columns, scores = best_pairs(np.stack(asked["asking_vector"].to_list()), np.stack(base["vector"].to_list()), base["id"].to_numpy(),
                                           wanted(asked))
        return pd.DataFrame({"id": asked["asking_id"].to_numpy()[rows], "found_id": base["id"].to_numpy()[columns], "score": scores})

    id_type = known.schema["id"].dataType.simpleString()
    asking = asking.select(F.col("id").alias("asking_id"), F.col("vector").alias("asking_vector"))
    asking, known = in_cells(asking, known.select("id", "vector"), "asking_vector", "vector", recall, wanted)
    found = join_blocks(asking, known, compare, f"id {id_type}, found_id {id_type}, score double")
    best = top_n_per_group(found, ["id"], [F.col("score").desc(), F.col("found_id")], k)
    return best.select("id", "rank", "found_id", "score")
