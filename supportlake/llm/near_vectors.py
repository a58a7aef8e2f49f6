"""Near-duplicate embeddings by an exact join over low-dimensional blocks.

Unit vectors with a cosine of at least c are at most sqrt(2 - 2c) apart. Rotated
and cut into blocks, at least one block of such a pair keeps within its share of
the squared distance. So each block is range-joined on its own with that
radius: vectors of one side lie in the cell of their nearest pivot, those of the other
side visit every cell that the radius may reach. Every candidate is then verified in
double precision, and counted only in the block where the pair is closest.

Vectors are stored once, packed into tiles. Each pair of tiles is joined by a task that
reads both from where they are stored, so what is written grows with the vectors and
not with the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from supportlake.llm import vectors
from supportlake.llm.components import connected_components
from supportlake.session import ensure_checkpoint_dir

BLOCKS = 4
#: Vectors of a tile: at least TILE, more where there would be over MOST_TILES tiles, and at most about LARGEST_TILE.
TILE, MOST_TILES, LARGEST_TILE = 8192, 32, 131_072
#: Pivots of a pair of tiles.
PIVOTS = 64


def _blocks(size: int) -> list[slice]:
    edges = np.linspace(0, size, min(BLOCKS, size) + 1).astype(int).tolist()
    return [slice(a, b) for a, b in zip(edges, edges[1:])]


def cells_of(rotated: np.ndarray, pivots: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """The nearest pivot of each row, and for each row and pivot whether a neighbour may live in that pivot's cell."""
    apart = (rotated**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * rotated @ pivots.T
    home = apart.argmin(1)
    between = np.sqrt(np.asarray([((pivots - pivot)**2).sum(1) for pivot in pivots]))[home]
    # A neighbour in another cell lies beyond the plane halfway between the two pivots.
    return home, apart - apart[np.arange(len(home)), home][:, None] <= 2 * between * (radius + 1e-7) + 1e-9


def _candidates(left: np.ndarray, right: np.ndarray, radius: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of one block that are within ``radius``, give or take rounding, each once."""
    pivots = left[::-(-len(left) // PIVOTS)]
    home, reach = cells_of(left, pivots, radius)[0], cells_of(right, pivots, radius)[1]
    # One product gives the squared distances.
    low, high = left.astype(np.float32), right.astype(np.float32)
    asking = np.hstack((-2 * low, (low * low).sum(1)[:, None], np.ones((len(low), 1), np.float32)))
    asked = np.hstack((high, np.ones((len(high), 1), np.float32), (high * high).sum(1)[:, None]))
    for cell in range(len(pivots)):
        lefts, rights = np.flatnonzero(home == cell), np.flatnonzero(reach[:, cell])
        others = asked[rights].T
        for at in range(0, len(lefts), 256):
            near = asking[lefts[at:at + 256]] @ others
            a, b = np.divmod(np.flatnonzero(near <= np.float32(radius**2 + 1e-5)), max(1, len(rights)))
            yield lefts[a + at], rights[b]


def tile_links(left: np.ndarray, right: np.ndarray | None, weights: np.ndarray,
               cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Total weight of the vectors linked with each row, and the lowest row it is connected with.

    Rows of ``left`` are compared with those of ``right``, which are numbered after
    them, or with each other if ``right`` is None.
    """
    units = left if right is None else np.concatenate((left, right))
    first = 0 if right is None else len(left)
    blocks = _blocks(units.shape[1])
    budget = (2 - 2 * cosine) * np.asarray([b.stop - b.start for b in blocks]) / units.shape[1]
    rotated = units @ vectors.rotation(units.shape[1])
    linked, root = np.zeros(len(units), np.int64), np.arange(len(units))
    for k, block in enumerate(blocks):
        for lefts, rights in _candidates(rotated[:len(left), block], rotated[first:, block], np.sqrt(budget[k])):
            rights = rights + first
            lefts, rights = lefts[rights > lefts], rights[rights > lefts]
            for at in range(0, len(lefts), 1 << 15):
                a, b = lefts[at:at + (1 << 15)], rights[at:at + (1 << 15)]
                apart = np.add.reduceat((rotated[a] - rotated[b])**2, [x.start for x in blocks], axis=1) / budget
                apart[apart < 1e-12] = 0
                ok = (apart.argmin(1) == k) & ((units[a] * units[b]).sum(1) >= cosine)
                a, b = a[ok], b[ok]
                np.add.at(linked, a, weights[b])
                np.add.at(linked, b, weights[a])
                while len(a):
                    least = np.minimum(root[a], root[b])
                    np.minimum.at(root, root[a], least)
                    np.minimum.at(root, root[b], least)
                    root = root[root]
                    apart_still = root[a] != root[b]
                    a, b = a[apart_still], b[apart_still]
    while (root[root] != root).any():
        root = root[root]
    return linked, root


def near_vectors(embeddings: DataFrame, cosine: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding",
                 tile: int = TILE) -> DataFrame:
    """Links and groups of all vectors whose cosine is at least ``cosine``.

    One row per input row: id, n_links (other rows linked directly),
    component_id (smallest id reachable) and kept (the row names its group).
    Rows without a usable vector link with nothing, and vectors of different
    lengths never link. Rows with a null id take part under a null id.
    """
    ensure_checkpoint_dir(embeddings.sparkSession)
    dtype = vectors.storage(embeddings, vector_col)
    rows = (embeddings.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
            .withColumn("own", F.when(vectors.usable(F.col("vector")), F.xxhash64("vector"))).checkpoint())
    # Equal vectors are one vertex with a weight.
    usable = rows.where("own is not null")
    distinct = usable.groupBy("own").agg(F.count("*").alias("weight"))
    n = distinct.count()
    n_tiles = max(1, min(-(-n // tile), MOST_TILES), -(-n // LARGEST_TILE))

    def pack(part: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"tile": part["tile"].iloc[:1], "size": part["size"].iloc[:1],
                             "owns": [part["own"].to_numpy().tobytes()], "weights": [part["weight"].to_numpy().tobytes()],
                             "vectors": [vectors.matrix(part["vector"].tolist(), dtype).tobytes()]})

    # More ranges than tiles, so that each tile gets a partition of its own.
    tiles = (usable.groupBy("own").agg(F.first("vector").alias("vector"), F.count("*").alias("weight"))
             .select("*", F.size("vector").alias("size"), F.pmod("own", F.lit(n_tiles)).cast("int").alias("tile"))
             .repartitionByRange(4 * n_tiles, "tile").groupBy("tile", "size")
             .applyInPandas(pack, "tile int, size int, owns binary, weights binary, vectors binary").checkpoint())

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pair in batch.itertuples():
                same = pair.tile == pair.other_tile
                left, right = (vectors.unit(np.frombuffer(side, dtype).reshape(-1, pair.size))
                               for side in (pair.vectors, pair.other_vectors))
                own, weight = (np.frombuffer(first if same else first + second, np.int64) for first, second in
                               ((pair.owns, pair.other_owns), (pair.weights, pair.other_weights)))
                linked, root = tile_links(left, None if same else right, weight, cosine)
                some = linked > 0
                yield pd.DataFrame({"own": own[some], "linked": linked[some], "root": own[root[some]]})

    others = tiles.toDF(*[f"other_{name}" for name in tiles.columns])
    # Each task reads its two tiles as stored; a join on keys would send every tile to all others.
    found = (tiles.hint("shuffle_replicate_nl").join(others, F.expr("size = other_size and tile <= other_tile"))
             .mapInPandas(compare, "own long, linked long, root long").checkpoint())
    groups = connected_components(found.select(F.col("own").alias("a"), F.col("root").alias("b")))
    facts = (distinct.join(found.groupBy("own").agg(F.sum("linked").alias("linked")), "own", "left")
             .join(groups.withColumnRenamed("vertex", "own"), "own", "left")
             .select("own", (F.col("weight") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"),
                     F.coalesce("root", "own").alias("root")))
    joined = rows.select("id", "own").join(facts, "own", "left")
    names = joined.where("root is not null").groupBy("root").agg(F.min("id").alias("component_id"))
    component = F.coalesce("component_id", "id")
    return joined.join(names, "root", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))
