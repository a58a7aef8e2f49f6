"""Pack documents into training sequences of a fixed length with hierarchical best fit.

Pieces are dealt evenly over shards and each shard packs its own, largest
first, into the fullest sequence that still has room. Best fit leaves at most
one sequence of a shard half full or emptier, so nearly everything is final at
once. The few underfull sequences of many shards then meet as items of a further
best-fit round, level by level, until one group is left.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from supportlake.llm.texts import free_name, in_chunks
from supportlake.llm.tokens import remembered_tokenizer
from supportlake.session import ensure_checkpoint_dir

SEQUENCE_TOKENS = 4096
#: Pieces that one shard packs; enough of them leave hardly any gap.
PIECES_PER_SHARD = 8192
#: Shards whose underfull sequences meet in one group of the next round.
FAN_IN = 32


def token_pieces(docs: DataFrame, vocabulary_json: str, end_id: int = 1, capacity: int = SEQUENCE_TOKENS,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token counts of every document, cut into pieces of at most ``capacity`` tokens.

    Each document is its text's ids followed by ``end_id``, so an empty or null
    text is one token. Only documents longer than ``capacity`` are cut. Returns
    id, piece, start, length and the checksum ids_crc32 of the piece's ids as
    little-endian unsigned 32-bit integers.
    """

    shared = docs.sparkSession.sparkContext.broadcast({"vocabulary": vocabulary_json})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = remembered_tokenizer(shared.value)
        end = np.asarray([end_id], "<u4")
        for batch in in_chunks(batches):
            rows = []
            for doc, ids in zip(batch.column("id").to_pylist(), tokenizer.encode(batch.column("text"))):
                ids = np.concatenate((ids, end))
                for start in range(0, len(ids), capacity):
                    piece = ids[start:start + capacity]
                    rows.append((doc, start // capacity, start, len(piece), zlib.crc32(piece.tobytes())))
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, kind) for values, kind in
                 zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                names=["id", "piece", "start", "length", "ids_crc32"])

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(cut, "id long, piece int, start long, length long, ids_crc32 long")
            .withColumnRenamed("id", id_col))


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset of each item, placed largest first into the fullest bin with room."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    by_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set while a bin has r tokens of room
    made = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, made = capacity, made, made + 1
        bins[i], offsets[i] = chosen, capacity - room
        left = room - length
        if left:
            if not by_room.setdefault(left, []):
                rooms |= 1 << left
            by_room[left].append(chosen)
    return bins, offsets


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, length_col: str = "length",
         pieces_per_shard: int = PIECES_PER_SHARD, fan_in: int = FAN_IN) -> DataFrame:
    """Add sequence_id and offset to rows that each hold 1 to ``capacity`` tokens.

    Repeated rows are packed as often as they occur. Sequence numbers are
    arbitrary; the pieces of a sequence follow each other without gaps from 0.
    """
    spark = pieces.sparkSession
    ensure_checkpoint_dir(spark)
    row, into, shift = (free_name(pieces.columns, name) for name in ("_row", "_bin", "_offset"))
    pieces = pieces.checkpoint().withColumn(row, F.monotonically_increasing_id())
    shards = max(1, -(-pieces.count() // pieces_per_shard))

    def pack_shard(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("_row")
        bins, offsets = best_fit(part["_length"].to_numpy(), capacity)
        return pd.DataFrame({"_row": part["_row"], "_shard": key[0], "_bin": bins + (int(key[0]) << 32),
                             "_offset": offsets, "_length": part["_length"]})

    placed = (pieces.select(F.col(row).alias("_row"), F.col(length_col).cast("long").alias("_length"),
                            F.pmod(F.xxhash64(row), F.lit(shards)).alias("_shard"))
              .groupBy("_shard").applyInPandas(
                  pack_shard, "_row long, _shard long, _bin long, _offset long, _length long").checkpoint())
    bins = placed.groupBy("_shard", "_bin").agg(F.sum("_length").alias("fill")).where(F.col("fill") < capacity)
    moves = _merge_underfull(bins, shards, capacity, fan_in)
    placed = placed.select("_row", "_bin", "_offset")
    if moves is not None:
        placed = (placed.join(moves, "_bin", "left")
                  .select("_row", F.coalesce("_into", "_bin").alias("_bin"),
                          (F.col("_offset") + F.coalesce("_shift", F.lit(0))).alias("_offset")))
    return (pieces.join(placed.toDF(row, into, shift), row)
            .withColumns({"sequence_id": F.col(into), "offset": F.col(shift)}).drop(row, into, shift))


def _merge_underfull(bins: DataFrame, shards: int, capacity: int, fan_in: int) -> DataFrame | None:
    """Where underfull bins go: _bin, _into and _shift, for the bins that took part in a round.

    A merge needs a bin that is at most half full, and a shard has at most one.
    So a group can use at most ``fan_in`` roomy partners, and passing on the
    half-full bins with the ``fan_in`` emptiest others of each shard loses no merge.
    """
    if shards == 1:
        return None
    moves = None
    level = bins.select(F.col("_shard").alias("group"), F.col("_bin").alias("bin"), "fill")
    while shards > 1:
        shards = -(-shards // fan_in)

        def emptiest(part: pd.DataFrame) -> pd.DataFrame:
            small = int((2 * part["fill"] <= capacity).sum())
            return part.sort_values(["fill", "bin"]).head(small + fan_in)

        def merge(part: pd.DataFrame) -> pd.DataFrame:
            part = part.sort_values(["fill", "bin"], ascending=False)
            chosen, shift = best_fit(part["fill"].to_numpy(), capacity)
            part = part.assign(_into=part["bin"].groupby(chosen).transform("first"), _shift=shift)
            return part.assign(total=part["fill"].groupby(chosen).transform("sum")).drop(columns="fill")

        kept = level.groupBy("group").applyInPandas(emptiest, "group long, bin long, fill long")
        merged = (kept.withColumn("group", F.floor(F.col("group") / fan_in)).groupBy("group")
                  .applyInPandas(merge, "group long, bin long, _into long, _shift long, total long").checkpoint())
        step = merged.select(F.col("bin").alias("_bin"), "_into", "_shift")
        if moves is None:
            moves = step
        else:
            later = step.select(F.col("_bin").alias("_into"), F.col("_into").alias("_last"),
                                F.col("_shift").alias("_more"))
            moves = moves.join(later, "_into", "left").select(
                "_bin", F.coalesce("_last", "_into").alias("_into"),
                (F.col("_shift") + F.coalesce("_more", F.lit(0))).alias("_shift"))
        level = (merged.where((F.col("bin") == F.col("_into")) & (F.col("total") < capacity))
                 .select("group", "bin", F.col("total").alias("fill")))
    return moves
