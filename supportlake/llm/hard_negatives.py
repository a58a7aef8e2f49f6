"""Hard negatives for contrastive training: rows of other labels that score close to an anchor's positives.

Vectors become whole numbers, so every score is exact. Blocks of anchors meet
blocks of candidates; their scores are one matrix product by Strassen's
recursion. Each block keeps only the best few of an anchor, and such short
lists merge in any order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from supportlake.llm import vectors
from supportlake.operators.common import top_n_per_group
from supportlake.session import ensure_checkpoint_dir

#: Candidates and anchors that meet in one task.
CANDIDATES_PER_BLOCK, ANCHORS_PER_BLOCK = 8192, 1024
#: Matrices with a side up to this long are multiplied directly.
LEAF = 48
NONE = np.iinfo(np.int64).min


def _direct(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    bound = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if bound < 2**53:
        # Doubles hold every sum exactly, and their product is far faster.
        return (a.astype(float) @ b.astype(float)).astype(np.int64)
    return a @ b


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Product of two int64 matrices with seven half-size products instead of eight, exact modulo 2^64."""
    (rows, inner), columns = a.shape, b.shape[1]
    if min(rows, inner, columns) <= LEAF:
        return _direct(a, b)
    # Zero rows and columns make every side even.
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    i, k, j = (side // 2 for side in (*a.shape, b.shape[1]))
    a11, a12, a21, a22 = a[:i, :k], a[:i, k:], a[i:, :k], a[i:, k:]
    b11, b12, b21, b22 = b[:k, :j], b[:k, j:], b[k:, :j], b[k:, j:]
    out = np.empty((2 * i, 2 * j), np.int64)
    whole = strassen(a11 + a22, b11 + b22)
    low, right = strassen(a21 + a22, b11), strassen(a11, b12 - b22)
    left, top = strassen(a22, b21 - b11), strassen(a11 + a12, b22)
    out[:i, :j] = whole + left - top + strassen(a12 - a22, b21 + b22)
    out[:i, j:] = right + top
    out[i:, :j] = low + left
    out[i:, j:] = whole - low + right + strassen(a21 - a11, b11 + b12)
    return out[:rows, :columns]


def best(scores: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The ``k`` highest scores of each row, earlier columns first among equals: (rows, columns, scores) per rank.

    ``scores`` is used up; NONE marks pairs that do not count.
    """
    rows = np.arange(len(scores))
    for _ in range(min(k, scores.shape[1])):
        columns = scores.argmax(1)
        found = scores[rows, columns]
        scores[rows, columns] = NONE
        real = found != NONE
        yield rows[real], columns[real], found[real]


def _same_label(asked: pd.DataFrame, base: pd.DataFrame) -> np.ndarray:
    codes = pd.factorize(pd.concat((asked["label"], base["label"])))[0].astype(np.int32)
    return codes[:len(asked), None] == codes[len(asked):]


def _usable_rows(embeddings: DataFrame, scale: int, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """place, id, label, size and whole numbers (packed int32) of all rows that take part."""
    rows = (embeddings.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"),
                              vectors.fixed_point(F.col(vector_col), scale).alias("numbers"))
            .where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("numbers") > 0)
                   & F.forall("numbers", lambda x: x.isNotNull())))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed, sizes = [], []
            for numbers in batch.column("numbers"):
                values = numbers.values.to_numpy(zero_copy_only=False)
                most = int(2**31 / np.sqrt(len(values))) - 1
                packed.append(np.clip(values, -most, most).astype("<i4").tobytes())
                sizes.append(len(values))
            yield pa.record_batch({"id": batch.column("id"), "label": batch.column("label"),
                                   "size": pa.array(sizes, pa.int32()), "numbers": pa.array(packed, pa.binary())})

    return (rows.mapInArrow(pack, "id long, label string, size int, numbers binary").checkpoint()
            .withColumn("place", F.monotonically_increasing_id()))


def _meet(rows: DataFrame, anchors: DataFrame, search: Callable[[pd.DataFrame, pd.DataFrame, np.ndarray], pd.DataFrame],
          schema: str) -> DataFrame:
    """Apply ``search`` to every block of anchors with every block of rows and their scores."""
    sizes = [max(1, -(-table.count() // most)) for table, most in ((rows, CANDIDATES_PER_BLOCK), (anchors, ANCHORS_PER_BLOCK))]

    def dealt(table: DataFrame, own: int, asks: bool) -> DataFrame:
        """Each row lies in one block of its kind and goes to all blocks of the other kind."""
        names = ("a", "r") if asks else ("r", "a")
        return table.withColumns({"asks": F.lit(asks), names[0]: F.pmod(F.xxhash64("place"), F.lit(sizes[own])).cast("int"),
                                  names[1]: F.explode(F.sequence(F.lit(0), F.lit(sizes[1 - own] - 1)))})

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        base = part[~part["asks"]].sort_values(["id", "place"], ignore_index=True)
        asked = part[part["asks"]].reset_index(drop=True)
        if base.empty or asked.empty:
            return pd.DataFrame(columns=[column.split()[0] for column in schema.split(", ")])
        left, right = (np.frombuffer(b"".join(side["numbers"]), "<i4").reshape(len(side), -1).astype(np.int64)
                       for side in (asked, base))
        return search(asked, base, strassen(left, right.T))

    both = dealt(anchors, 1, True).unionByName(dealt(rows, 0, False), allowMissingColumns=True)
    return both.groupBy("size", "a", "r").applyInPandas(compare, schema)


def hard_negatives(embeddings: DataFrame, is_anchor: Column, scale: int = 256, positives: int = 5, negatives: int = 3,
                   window: tuple[int, int] = (50, 95), id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label") -> DataFrame:
    """For each anchor and each of its nearest positives, the highest-scoring negatives within a window.

    A score is the inner product of two vectors whose components are multiplied
    by ``scale`` and rounded down. Positives are an anchor's ``positives`` best
    other rows of its label; negatives are rows of other labels whose score lies
    between the two percentages of the positive's score. Equal scores are ordered
    by id. Columns: anchor_id, positive_id, rank (from 1), negative_id,
    positive_score, negative_score.

    ``is_anchor`` is an expression over a column id. Rows without id or label, or
    whose vector is null, empty or has a null or non-finite component, take no
    part; vectors of different lengths never meet. Repeated rows count each.
    Components whose products might not fit a long (about 1 million for 64
    components at scale 256) count as the largest that do.
    """
    ensure_checkpoint_dir(embeddings.sparkSession)
    rows = _usable_rows(embeddings, scale, id_col, vector_col, label_col)
    anchors = rows.where(is_anchor)

    def find_positives(asked: pd.DataFrame, base: pd.DataFrame, scores: np.ndarray) -> pd.DataFrame:
        scores[~_same_label(asked, base) | (asked["place"].to_numpy()[:, None] == base["place"].to_numpy())] = NONE
        return pd.concat([pd.DataFrame({"place": asked["place"].to_numpy()[a], "positive_id": base["id"].to_numpy()[b],
                                        "positive_place": base["place"].to_numpy()[b], "positive_score": found})
                          for a, b, found in best(scores, positives)])

    near = _meet(rows, anchors, find_positives, "place long, positive_id long, positive_place long, positive_score long")
    near = top_n_per_group(near, ["place"], [F.col("positive_score").desc(), F.col("positive_id"), F.col("positive_place")],
                           positives)
    # At most ``positives`` entries an anchor.
    lists = near.groupBy("place").agg(F.sort_array(F.collect_list(F.struct("rank", "positive_id", "positive_score"))).alias("near"))
    asking = anchors.join(lists, "place").select(
        "*", F.col("near.positive_id").alias("ids"), F.col("near.positive_score").alias("scores")).drop("near").checkpoint()

    def find_negatives(asked: pd.DataFrame, base: pd.DataFrame, scores: np.ndarray) -> pd.DataFrame:
        scores[_same_label(asked, base)] = NONE
        out = []
        for k in range(positives):
            has = np.flatnonzero(asked["scores"].str.len().to_numpy() > k)
            wanted = [(ids[k], found[k]) for ids, found in zip(asked["ids"].to_numpy()[has], asked["scores"].to_numpy()[has])]
            ids, limits = (np.asarray(side, np.int64) for side in (zip(*wanted) if wanted else ((), ())))
            # Whole-number bounds of the window, without products that could overflow.
            low, high = (sign * ((limits // 100) * sign * share + ((limits % 100) * sign * share) // 100)
                         for sign, share in ((-1, window[0]), (1, window[1])))
            inside = np.where(scores[has] <= high[:, None], scores[has], NONE)
            for a, b, found in best(inside, negatives):
                ok = found >= low[a]
                a, b = a[ok], b[ok]
                out.append(pd.DataFrame({
                    "place": asked["place"].to_numpy()[has[a]], "anchor_id": asked["id"].to_numpy()[has[a]], "positive": k,
                    "positive_id": ids[a], "negative_id": base["id"].to_numpy()[b],
                    "negative_place": base["place"].to_numpy()[b], "positive_score": limits[a], "negative_score": found[ok]}))
        return pd.concat(out)

    hard = _meet(rows, asking, find_negatives, "place long, anchor_id long, positive int, positive_id long, "
                 "negative_id long, negative_place long, positive_score long, negative_score long")
    hard = top_n_per_group(hard, ["place", "positive"], [F.col("negative_score").desc(), F.col("negative_id"),
                                                          F.col("negative_place")], negatives)
    return hard.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
