"""Byte-level BPE of whole texts, with long texts pre-tokenised in overlapping windows.

Each window is split on its own. Where the boundaries of two neighbours meet
inside their overlap, both would go on alike, so the pieces are stitched there.
If they never meet, the left window grows until they do or the text ends.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from supportlake.llm.texts import in_chunks

#: Split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WINDOW_CHARS = 50_000
OVERLAP_CHARS = 500
#: Pieces whose ids one worker remembers; further new pieces are encoded each time they occur.
REMEMBERED_PIECES = 600_000


class ByteBpe:
    """Encodes and decodes texts by a file of BPE ranks."""

    def __init__(self, ranks_text: str, pattern: str = SPLIT_PATTERN):
        import regex
        import tiktoken

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(str.split, ranks_text.splitlines())}
        self._encoding = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self._split = regex.compile(pattern).findall
        self._bytes = {rank: token for token, rank in ranks.items()}
        self._ids: dict[str, bytes] = {}

    def pieces(self, text: str, window: int = WINDOW_CHARS, overlap: int = OVERLAP_CHARS) -> list[str]:
        """The matches of the split pattern, in order; they cover the whole text."""
        if len(text) <= window + overlap:
            return self._split(text)
        done, start = [], 0
        while start < len(text):
            end, extra = start + window, overlap
            while True:
                left = self._split(text[start:end + extra])
                if end + extra >= len(text):
                    return done + left
                bounds = list(accumulate(map(len, left), initial=start))
                # The last two pieces may change with what follows the window.
                seen = {place: k for k, place in enumerate(bounds[:-2]) if place > end}
                meeting = next((place for place in accumulate(map(len, self._split(text[end:end + 2 * extra])),
                                                              initial=end) if place in seen), None)
                if meeting is not None:
                    break
                extra *= 2
            done += left[:seen[meeting]]
            start = meeting
        return done

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a text as unsigned 32-bit integers; null counts as empty."""
        pieces = self.pieces(text or "")
        known = self._ids
        new = {piece: np.asarray(self._encoding.encode_ordinary(piece), "<u4").tobytes()
               for piece in set(pieces).difference(known)}
        if len(known) + len(new) <= REMEMBERED_PIECES:
            known.update(new)
            return np.frombuffer(b"".join(map(known.__getitem__, pieces)), "<u4")
        return np.frombuffer(b"".join([known.get(piece) or new[piece] for piece in pieces]), "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of all ids end to end."""
        return b"".join(map(self._bytes.__getitem__, ids.tolist()))


def remembered_bpe(shared: dict) -> ByteBpe:
    """The encoder of this worker with the pieces it has met in earlier tasks; ``shared`` is a broadcast dictionary."""
    if "bpe" not in shared:
        shared["bpe"] = ByteBpe(shared["ranks"])
    return shared["bpe"]


def encode_texts(docs: DataFrame, ranks_text: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Ids of every text as a binary column of little-endian unsigned 32-bit integers: id, n_tokens, ids."""

    shared = docs.sparkSession.sparkContext.broadcast({"ranks": ranks_text})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = remembered_bpe(shared.value)
        for batch in in_chunks(batches):
            ids = [bpe.encode(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([len(x) for x in ids], pa.int64()),
                 pa.array([x.tobytes() for x in ids], pa.binary())], names=["id", "n_tokens", "ids"])

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(encode, "id long, n_tokens long, ids binary").withColumnRenamed("id", id_col))


def decode_ids(encoded: DataFrame, ranks_text: str, id_col: str = "doc_id") -> DataFrame:
    """Checksums of the ids and of the bytes they decode to: id, n_tokens, ids_sha256, decoded_sha256."""

    shared = encoded.sparkSession.sparkContext.broadcast({"ranks": ranks_text})

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = remembered_bpe(shared.value)
        for batch in batches:
            kept = [x or b"" for x in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("n_tokens"),
                 pa.array([hashlib.sha256(x).hexdigest() for x in kept]),
                 pa.array([hashlib.sha256(bpe.decode(np.frombuffer(x, "<u4"))).hexdigest() for x in kept])],
                names=["id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return (encoded.select(F.col(id_col).alias("id"), "n_tokens", "ids")
            .mapInArrow(decode, "id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
            .withColumnRenamed("id", id_col))
