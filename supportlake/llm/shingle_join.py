"""Near-duplicate documents by exact Jaccard similarity of word shingles, searched with signature trees.

Three steps find the groups without comparing all documents:

1. Two sets as alike as asked for differ in few shingles. So if the hash range is
   cut into more segments than that, they agree in all but a few segments. Each
   document is keyed by its fullest segments, one more than may differ, and two
   similar ones then share a key. Empty segments are the last ones used, as they
   would connect unlike documents. Documents that share a key are candidates, and
   linked candidates form clusters.
2. Within a cluster, a signature tree holds for every node how many shingles of
   one document can fall on each bit, and the range of set sizes. Pairs of nodes
   are followed down only while their largest possible overlap is enough.
   Pairs already known to be connected are skipped, and the rest are compared exactly.
3. The links found are joined into groups.

Large clusters are cut into parts, and every pair of parts is searched on its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from supportlake.llm.components import connected_components
from supportlake.llm.texts import free_name, in_chunks, mix, word_hashes
from supportlake.session import ensure_checkpoint_dir

#: Signature width, documents in a leaf, and documents of a cluster that one task compares.
BITS, LEAF, TILE = 1024, 16, 3000
_BAND_GROWTH = 1.5
#: Segments for each one that two similar sets may need; more leave a better choice, but each holds less.
_SPREAD = 1.35


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Distinct shingle hashes of each text, ascending. A text with fewer words has one shingle, its whole sequence."""
    hashes, first = word_hashes(texts)
    rolled = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for k in range(words):
        rolled = mix(rolled + hashes[k:k + len(rolled)] * np.uint64(2 * k + 3))
    out = []
    for low, high in zip(first[:-1].tolist(), first[1:].tolist()):
        if high - low >= words:
            out.append(np.unique(rolled[low:high - words + 1]))
        elif high > low:
            whole = np.full(1, high - low, np.uint64)
            for value in hashes[low:high]:
                whole = mix(whole * np.uint64(31) + value)
            out.append(whole)
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def size_bands(largest: int) -> np.ndarray:
    """Lower ends of the size bands up to ``largest``."""
    ends = [1]
    while ends[-1] <= largest:
        ends.append(int(ends[-1] * _BAND_GROWTH) + 1)
    return np.asarray(ends)


def segment_sums(shingles: np.ndarray, percent: int, bands: np.ndarray) -> np.ndarray:
    """Keys of which two sets with a Jaccard similarity of ``percent`` or more share at least one.

    A set is keyed in the band of its size, and in the next band if a similar larger set can lie there.
    Segments are ranked alike for all sets, by how many shingles they hold. If all but d of the segments
    of two sets are equal, then the first d + 1 of each have one in common.
    """
    size = len(shingles)
    if not size:
        return np.zeros(0, np.uint64)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(shingles))))
    largest = size * 100 // percent
    first, last = np.searchsorted(bands, [size, largest], "right") - 1
    keys = []
    for band in range(first, last + 1):
        most = int(bands[band + 1]) - 1
        # |x - y| + |y - x| <= (100 - percent) / (100 + percent) * (|x| + |y|)
        segments = int(((100 - percent) * 2 * most // (100 + percent) + 1) * _SPREAD)
        differ = (100 - percent) * (size + min(most, largest)) // (100 + percent)
        cuts = np.searchsorted(shingles, (np.arange(1, segments) * (2.0**64 / segments)).astype(np.uint64))
        edges = np.concatenate(([0], cuts, [size]))
        own = sums[edges[1:]] - sums[edges[:-1]]
        own = mix(own + mix(np.arange(segments, dtype=np.uint64) + np.uint64(band << 32)))
        if differ + 1 < segments:
            held = np.minimum(np.diff(edges), 255).astype(np.uint64)
            rank = ((np.uint64(255) - held) << np.uint64(56)) | (own >> np.uint64(8))
            own = own[np.argpartition(rank, differ)[:differ + 1]]
        keys.append(own)
    return np.concatenate(keys)


class _Groups:
    """Union-find over row numbers."""

    def __init__(self, n: int):
        self.parent = np.arange(n)

    def root(self, x: int) -> int:
        while self.parent[x] != x:
            self.parent[x] = x = self.parent[self.parent[x]]
        return int(x)

    def roots(self) -> np.ndarray:
        while (self.parent[self.parent] != self.parent).any():
            self.parent = self.parent[self.parent]
        return self.parent

    def join(self, x: int, y: int) -> None:
        x, y = self.root(x), self.root(y)
        self.parent[max(x, y)] = min(x, y)


def link_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the lowest row number it is connected with by links of at least ``percent`` similarity."""
    n = len(sets)
    sizes = np.asarray([len(s) for s in sets])
    groups = _Groups(n)
    flat, owner = np.concatenate(sets), np.repeat(np.arange(n), sizes)
    # Groups of near copies: compare everything with a few centres first, as most pairs need no look then.
    for _ in range(16):
        roots = groups.roots()
        alone = np.flatnonzero(np.bincount(roots, minlength=n)[roots] == 1)
        if len(alone) < 2 * LEAF:
            break
        centre = int(alone[len(alone) // 2])
        place = np.minimum(np.searchsorted(sets[centre], flat), sizes[centre] - 1)
        common = np.bincount(owner[sets[centre][place] == flat], minlength=n)
        linked = np.flatnonzero(100 * common >= percent * (sizes + sizes[centre] - common))
        for row in linked.tolist():
            groups.join(centre, row)
    # Rows of a group stand together, so that whole nodes belong to one group.
    order = np.lexsort((sizes, groups.roots()))
    leaves = 1 << max(0, (-(-n // LEAF) - 1).bit_length())
    counts = np.zeros((leaves, BITS), np.uint8)
    low, high, group = np.full(leaves, 1 << 60), np.zeros(leaves, np.int64), np.full(leaves, -2)
    signature = np.zeros((n, BITS), np.uint8)
    spots, times = np.unique(owner * BITS + (flat % np.uint64(BITS)).astype(np.int64), return_counts=True)
    signature.ravel()[spots] = np.minimum(times, 255)
    saturated = bool(times.max(initial=0) > 255)
    roots = groups.roots()
    for leaf in range(-(-n // LEAF)):
        rows = order[leaf * LEAF:(leaf + 1) * LEAF]
        counts[leaf] = signature[rows].max(0)
        low[leaf], high[leaf] = sizes[rows].min(), sizes[rows].max()
        group[leaf] = roots[rows[0]] if (roots[rows] == roots[rows[0]]).all() else -1
    levels = [(counts, low, high, group)]
    while len(levels[-1][0]) > 1:
        counts, low, high, group = levels[-1]
        same = np.where((group[::2] == group[1::2]) | (group[1::2] == -2), group[::2], -1)
        levels.append((np.maximum(counts[::2], counts[1::2]), np.minimum(low[::2], low[1::2]),
                       np.maximum(high[::2], high[1::2]), same))
    pairs = np.zeros((1, 2), np.int64)
    for depth in range(len(levels) - 1, -1, -1):
        counts, low, high, group = levels[depth]
        if depth < len(levels) - 1:
            children = 2 * pairs[:, None, :] + np.array([[0, 0], [0, 1], [1, 0], [1, 1]])
            pairs = children.reshape(-1, 2)
            pairs = pairs[pairs[:, 0] <= pairs[:, 1]]
        a, b = pairs.T
        open_pairs = (group[a] != -2) & (group[b] != -2) & ~((group[a] == group[b]) & (group[a] >= 0))
        open_pairs &= (100 * high[a] >= percent * low[b]) & (100 * high[b] >= percent * low[a])
        pairs = pairs[open_pairs]
        if not saturated:
            pairs = pairs[_may_overlap(counts, counts, pairs, low, low, percent)]
    for a, b in pairs.tolist():
        left, right = order[a * LEAF:(a + 1) * LEAF], order[b * LEAF:(b + 1) * LEAF]
        x, y = (side.ravel() for side in np.meshgrid(left, right, indexing="ij"))
        rows = np.column_stack((x, y))[(x < y) if a == b else np.ones(len(x), bool)]
        if not saturated:
            rows = rows[_may_overlap(signature, signature, rows, sizes, sizes, percent)]
        for x, y in rows.tolist():
            if groups.root(x) != groups.root(y):
                common = len(np.intersect1d(sets[x], sets[y], assume_unique=True))
                if 100 * common >= percent * (sizes[x] + sizes[y] - common):
                    groups.join(x, y)
    return groups.roots()


def _may_overlap(left: np.ndarray, right: np.ndarray, pairs: np.ndarray, low_left: np.ndarray,
                 low_right: np.ndarray, percent: int) -> np.ndarray:
    """Pairs whose bits leave room for the overlap that their smallest sets would need."""
    out = np.zeros(len(pairs), bool)
    for at in range(0, len(pairs), 4096):
        a, b = pairs[at:at + 4096].T
        most = np.minimum(left[a], right[b]).sum(1, dtype=np.int64)
        out[at:at + 4096] = (100 + percent) * most >= percent * (low_left[a] + low_right[b])
    return out


def similar_documents(docs: DataFrame, percent: int = 80, words: int = 5, id_col: str = "doc_id",
                      text_col: str = "text", tile: int = TILE, carry_hash: bool = False) -> DataFrame:
    """Groups of documents linked by shingle sets with a Jaccard similarity of ``percent`` or more.

    One row per input row: id, n_shingles and component_id, the smallest id
    reachable by links. Words are lower-cased in A-Z and split at ASCII white
    space. Null, empty and blank texts have no shingles and link with nothing.
    Rows with a null id take part, but never name a group that has another id.
    With ``carry_hash``, text_hash (xxhash64 of the text) and root (the group) come too.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
            .withColumn("text_hash", F.xxhash64("text")))
    bands = size_bands(1 << 40)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in in_chunks(batches):
            sets = shingle_sets(batch.column("text"), words)
            own = np.asarray([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
            # Of equal sets in a task only the first needs keys.
            keys = [segment_sums(s if name not in seen and not seen.add(name) else s[:0], percent, bands)
                    for s, name in zip(sets, own.tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("text_hash"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(own),
                 pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, keys)]), pa.int32()),
                                          pa.array(np.concatenate(keys).view(np.int64)))],
                names=["id", "text_hash", "n_shingles", "own_set", "keys"])

    # own_set stands for the text's set: equal sets are one vertex, however many rows have them.
    rows = docs.mapInArrow(keyed, "id long, text_hash long, n_shingles long, own_set long, "
                                  "keys array<long>").checkpoint()
    keys = rows.select(F.explode("keys").alias("key"), "own_set").repartition("key").sortWithinPartitions("key")
    clusters = connected_components(keys.mapInArrow(_link_runs, "a long, b long"))
    clusters = clusters.select(F.col("vertex").alias("own_set"), F.col("root").alias("cluster")).checkpoint()
    # One row stands for each distinct set; its text is read again, which is cheaper than keeping all sets.
    chosen = (rows.select("id", "text_hash", "own_set").join(clusters, "own_set").groupBy("own_set", "cluster")
              .agg(F.min(F.struct(F.col("id").isNull().alias("missing"), "id", "text_hash")).alias("pick"))
              .select("pick.id", "pick.text_hash", "own_set", "cluster"))
    links = _links(docs, chosen, clusters, percent, words, tile)
    groups = connected_components(links).select(F.col("vertex").alias("own_set"), "root")
    placed = (rows.drop("keys").join(groups, "own_set", "left")
              .withColumn("root", F.when(F.col("n_shingles") > 0, F.coalesce("root", "own_set"))))
    names = placed.where("root is not null").groupBy("root").agg(F.min("id").alias("component_id"))
    return placed.join(names, "root", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"),
        *(["text_hash", "root"] if carry_hash else []))


def _link_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link every set with the first one of its key; rows come sorted by key."""
    last_key, leader = None, 0
    for batch in batches:
        keys, own = batch.column("key").to_numpy(), batch.column("own_set").to_numpy()
        if not len(keys):
            continue
        starts = np.concatenate(([True], keys[1:] != keys[:-1]))
        leaders = own[np.maximum.accumulate(np.where(starts, np.arange(len(keys)), 0))]
        if keys[0] == last_key:
            leaders[keys == last_key] = leader
        last_key, leader = keys[-1], leaders[-1]
        linked = leaders != own
        pairs = np.unique(np.column_stack((own[linked], leaders[linked])), axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])


def _links(docs: DataFrame, chosen: DataFrame, clusters: DataFrame, percent: int, words: int, tile: int) -> DataFrame:
    """Links (a, b) between distinct sets, enough of them to connect every group."""

    def with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches):
            sets = shingle_sets(batch.column("text"), words)
            own = np.asarray([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
            right = np.flatnonzero(own == batch.column("own_set").to_numpy())
            yield pa.RecordBatch.from_arrays(
                [batch.column("own_set").take(pa.array(right)), batch.column("cluster").take(pa.array(right)),
                 pa.array([sets[k].tobytes() for k in right], pa.binary())], names=["own_set", "cluster", "shingles"])

    parts = (clusters.groupBy("cluster").agg(F.count("*").alias("n"))
             .select("cluster", F.ceil(F.col("n") / tile).cast("int").alias("parts")))
    # The hash of the text keeps rows with one id, or without any, from meeting each other.
    same_row = docs["id"].eqNullSafe(chosen["id"]) & (docs["text_hash"] == chosen["text_hash"])
    texts = docs.join(chosen, same_row).select("text", "own_set", "cluster")
    sets = texts.mapInArrow(with_sets, "own_set long, cluster long, shingles binary").join(parts, "cluster")
    part = F.pmod(F.xxhash64("own_set"), F.col("parts")).cast("int")
    tiles = (sets.withColumn("part", part)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("cluster", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
                     "own_set", "shingles"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("own_set").sort_values("own_set", ignore_index=True)
        roots = link_sets([np.frombuffer(s, np.uint64) for s in rows["shingles"]], percent)
        own = rows["own_set"].to_numpy()
        moved = roots != np.arange(len(own))
        return pd.DataFrame({"a": own[moved], "b": own[roots[moved]]})

    return tiles.groupBy("cluster", "low", "high").applyInPandas(compare, "a long, b long")


def keep_one(docs: DataFrame, percent: int = 80, words: int = 5, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """One row of every group of similar documents: the one with the smallest id (null last), then a fixed text.

    Texts without words stay, as they link with nothing. All columns are kept as they are.
    """
    groups = similar_documents(docs, percent, words, id_col, text_col, carry_hash=True).checkpoint()
    linked = groups.where("n_shingles > 0")
    chosen = (linked.groupBy("root").agg(F.min(F.struct(F.col(id_col).isNull().alias("missing"), F.col(id_col).alias("id"),
                                                        "text_hash")).alias("pick"))
              .select(F.col("pick.id").alias("_id"), F.col("pick.text_hash").alias("_hash")))
    repeats = (linked.groupBy(F.col(id_col).alias("_id2"), F.col("text_hash").alias("_hash2")).count().where("count > 1"))
    repeats = chosen.join(repeats, F.col("_id").eqNullSafe(F.col("_id2")) & (F.col("_hash") == F.col("_hash2")), "left_semi")
    dropped = linked.select(F.col(id_col).alias("_id"), F.col("text_hash").alias("_hash")).distinct().exceptAll(chosen)
    own_hash = free_name(docs.columns, "_text_hash")
    docs = docs.withColumn(own_hash, F.xxhash64(F.col(text_col).cast("string")))

    def same(other: DataFrame) -> Column:
        return docs[id_col].eqNullSafe(other["_id"]) & (docs[own_hash] == other["_hash"])

    # Rows that repeat id and text are rare: only they are shuffled to keep one of each.
    others = dropped.union(repeats)
    single = docs.join(others, same(others), "left_anti")
    once = docs.join(repeats, same(repeats), "left_semi").dropDuplicates([id_col, own_hash])
    return single.union(once).drop(own_hash)
