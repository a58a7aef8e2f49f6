"""Nearest neighbours by inner product with randomly rotated one-bit codes.

Each vector is kept as the signs of its rotated components and two correction
scalars. They give an estimate of every inner product and a bound for its error.
Only vectors whose estimate may still reach a query's best ones are scored exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from supportlake.llm import vectors
from supportlake.operators.common import top_n_per_group
from supportlake.session import ensure_checkpoint_dir

#: Vectors and queries that meet in one task.
VECTORS_PER_BLOCK, QUERIES_PER_BLOCK = 8192, 1024
#: Standard errors around an estimate; about one estimate in a hundred lies further off.
ERROR_WIDTH = 2.6


class OneBitCodes:
    """Packed signs of rotated vectors with their lengths and correction factors."""

    def __init__(self, rows: np.ndarray):
        self.size = rows.shape[1]
        self.lengths = np.sqrt((rows.astype(np.float64)**2).sum(1))
        turned = vectors.unit(rows) @ vectors.rotation(self.size)
        self.bits = np.packbits(turned > 0, axis=1)
        # Inner product of each unit vector with its own code.
        self.fit = np.abs(turned).sum(1) / np.sqrt(self.size)

    def estimate(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Estimated inner products (query by vector) and how far off each may be."""
        signs = np.unpackbits(self.bits, axis=1, count=self.size).astype(np.float32) * 2 - 1
        turned = queries.astype(np.float64) @ vectors.rotation(self.size)
        found = (turned / np.sqrt(self.size)).astype(np.float32) @ signs.T * (self.lengths / self.fit).astype(np.float32)
        spread = self.lengths * np.sqrt(np.maximum(0, 1 - self.fit**2)) / self.fit / np.sqrt(max(1, self.size - 1))
        off = ERROR_WIDTH * np.sqrt((turned**2).sum(1))[:, None] * spread + 1e-5 * np.abs(found)
        return found, off.astype(np.float32)


def block_neighbours(rows: np.ndarray, ids: np.ndarray, places: np.ndarray, queries: np.ndarray,
                     query_places: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query the row numbers and exact scores of its ``k`` nearest in this block, itself left out."""
    codes, exact = OneBitCodes(rows), rows.astype(np.float64)
    out = []
    for low in range(0, len(queries), 128):
        found, off = codes.estimate(queries[low:low + 128])
        for estimate, error, query, place in zip(found, off, queries[low:low + 128], query_places[low:low + 128]):
            certain = estimate - error
            certain[places == place] = -np.inf
            least = np.partition(certain, -k)[-k] if len(certain) > k else -np.inf
            chosen = np.flatnonzero((estimate + error >= least) & (places != place))
            scores = (exact[chosen] * query.astype(np.float64)).sum(1)
            best = np.lexsort((ids[chosen], -scores))[:k]
            out.append((chosen[best], scores[best]))
    return out


def nearest_vectors(embeddings: DataFrame, every: int, k: int = 20, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows of each query by inner product: query_id, rank (from 1), id and score.

    Queries are the rows whose id is divisible by ``every``. All other rows are
    candidates, copies included; equal scores are ordered by id. Rows without a
    usable vector or id take no part, and vectors of different lengths never meet.
    """
    ensure_checkpoint_dir(embeddings.sparkSession)
    dtype = vectors.storage(embeddings, vector_col)
    rows = (embeddings.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
            .where(vectors.usable(F.col("vector")) & F.col("id").isNotNull()).checkpoint()
            .withColumns({"place": F.monotonically_increasing_id(), "size": F.size("vector")}))
    is_query = F.col("id") % every == 0
    n_rows, n_queries = rows.agg(F.count("*"), F.count(F.when(is_query, 1))).first()
    row_blocks, query_blocks = max(1, -(-n_rows // VECTORS_PER_BLOCK)), max(1, -(-n_queries // QUERIES_PER_BLOCK))

    def block(n: int) -> Column:
        return F.pmod(F.xxhash64("place"), F.lit(n)).cast("int")

    def every_block(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    # Blocks of vectors meet blocks of queries: the number of rows sent grows with the blocks, not with the pairs.
    both = (rows.withColumns({"asks": F.lit(False), "b": block(row_blocks)}).withColumn("q", every_block(query_blocks))
            .unionByName(rows.where(is_query).withColumns({"asks": F.lit(True), "q": block(query_blocks)})
                         .withColumn("b", every_block(row_blocks))))

    def search(part: pd.DataFrame) -> pd.DataFrame:
        base, asked = part[~part["asks"]].sort_values("place"), part[part["asks"]].sort_values("place")
        if base.empty or asked.empty:
            return pd.DataFrame({"query_place": [], "query_id": [], "id": [], "score": []})
        ids = base["id"].to_numpy()
        found = block_neighbours(vectors.matrix(base["vector"].tolist(), dtype), ids, base["place"].to_numpy(),
                                 vectors.matrix(asked["vector"].tolist(), dtype), asked["place"].to_numpy(), k)
        sizes = [len(chosen) for chosen, _ in found]
        return pd.DataFrame({
            "query_place": np.repeat(asked["place"].to_numpy(), sizes), "query_id": np.repeat(asked["id"].to_numpy(), sizes),
            "id": ids[np.concatenate([chosen for chosen, _ in found])], "score": np.concatenate([s for _, s in found])})

    found = both.groupBy("size", "b", "q").applyInPandas(search, "query_place long, query_id long, id long, score double")
    best = top_n_per_group(found, ["query_place"], [F.col("score").desc(), F.col("id")], k)
    return best.select("query_id", "rank", F.col("id").alias(id_col), "score")
