"""Score texts with prediction by partial matching over bytes, beside a word-frequency baseline.

The model predicts each byte from up to four bytes before it. It starts at the
longest context it has seen. If the byte never followed that context, it escapes
to the next shorter one, where the bytes already ruled out are excluded, down to
a uniform choice among bytes never seen. All counts come from every training text.

The probability of a byte depends only on itself and the four before it. So it is
worked out once for each such string of the corpus. The TABLE_ENTRIES most frequent
strings and words are sent to the executors as tables; what the rarer ones add
reaches the documents through joins. No count is left out, whatever the size of the input.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from supportlake.llm.counting import KeyCounts, KeyTable
from supportlake.llm.texts import in_chunks, text_bytes, word_hashes
from supportlake.session import ensure_checkpoint_dir

#: Bytes of context.
ORDER = 4
TABLE_ENTRIES = 4_000_000
#: Grams that are scored together, at least, if a task has so many.
GRAMS_AT_ONCE = 500_000
#: Stands for the end of a text among the word hashes.
END_WORD = np.uint64(0x656E64)
_WORD, _GRAM = 0, 1
#: Mask for three bytes.
_MIDDLE = (1 << 24) - 1


def byte_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each byte with the four before it as one integer, which of them count, and where each text starts.

    A text is preceded by four zero bytes and closed by one, so an empty text has one byte to predict.
    """
    data, offsets = text_bytes(texts)
    lengths = np.diff(offsets)
    padded = np.zeros(len(data) + (ORDER + 1) * len(lengths), np.uint8)
    starts = offsets[:-1] + (ORDER + 1) * np.arange(len(lengths))
    places = np.arange(len(data)) + np.repeat((ORDER + 1) * np.arange(len(lengths)) + ORDER, lengths)
    padded[places] = data
    grams = padded.astype(np.uint64)
    for back in range(1, ORDER + 1):
        grams[back:] |= padded[:-back].astype(np.uint64) << np.uint64(8 * back)
    counted = np.ones(len(padded), bool)
    counted[(starts[:, None] + np.arange(ORDER)).ravel()] = False
    return grams, counted, starts


def _ending(order: int) -> np.uint64:
    """Mask for the last order + 1 bytes of a gram."""
    return np.uint64((1 << 8 * (order + 1)) - 1)


class PartialMatching:
    """Log10 probabilities of bytes after contexts of up to ``order`` bytes.

    ``grams`` are distinct strings of order + 1 bytes with their counts. The levels that ``shorter`` has are
    taken from it, so ``grams`` may then be a part of the corpus that has all strings with the same middle.
    """

    def __init__(self, grams: np.ndarray, counts: np.ndarray, order: int = ORDER, shorter: PartialMatching | None = None):
        self._levels = list(shorter._levels) if shorter else []
        for size in range(len(self._levels), order + 1):
            # The count of a shorter string is the sum over what stands before it.
            keys, place = np.unique(grams & _ending(size), return_inverse=True)
            n = np.bincount(place, counts, len(keys))
            contexts, first = np.unique(keys >> np.uint64(8), return_index=True)
            own = np.repeat(np.arange(len(contexts)), np.diff(np.append(first, len(keys))))
            total, kinds = np.bincount(own, n, len(contexts)), np.bincount(own, minlength=len(contexts))
            level = {"keys": keys, "contexts": contexts, "n": n, "total": total, "kinds": kinds, "log_n": np.log10(n),
                     "log_all": np.log10(total + kinds), "escape": np.log10(kinds / (total + kinds))}
            if size:  # what is left in the shorter context once this one's bytes are excluded
                below = self._levels[-1]
                shorter_own = np.searchsorted(below["contexts"], contexts & (_ending(size - 1) >> np.uint64(8)))
                same = below["n"][np.searchsorted(below["keys"], keys & _ending(size - 1))]
                rest = below["total"][shorter_own] - np.bincount(own, same, len(contexts))
                new = below["kinds"][shorter_own] - kinds
                void = new <= 0
                level["log_rest"] = np.log10(np.where(void, 1, rest + new))
                level["rest_escape"] = np.where(void, 0, np.log10(np.where(void, 1, new) / np.where(void, 1, rest + new)))
            self._levels.append(level)
        self._unseen = -np.log10(max(1, 256 - len(self._levels[0]["keys"])))

    def log10(self, grams: np.ndarray) -> np.ndarray:
        """Log10 probability of the last byte of each gram after the bytes before it."""
        out, left = np.zeros(len(grams)), np.arange(len(grams))
        total, escape = np.full(len(grams), np.nan), np.zeros(len(grams))  # nan: no context has been met yet
        for order in range(ORDER, -1, -1):
            level = self._levels[order]
            if not len(level["keys"]):
                continue
            keys = grams[left] & _ending(order)
            own = np.minimum(np.searchsorted(level["contexts"], keys >> np.uint64(8)), len(level["contexts"]) - 1)
            known = level["contexts"][own] == keys >> np.uint64(8)
            place = np.minimum(np.searchsorted(level["keys"], keys), len(level["keys"]) - 1)
            hit = known & (level["keys"][place] == keys)
            fresh = np.isnan(total[left])
            total[left] = np.where(fresh & known, level["log_all"][own], total[left])
            escape[left] = np.where(fresh & known, level["escape"][own], escape[left])
            out[left[hit]] += level["log_n"][place[hit]] - total[left[hit]]
            lost = known & ~hit
            out[left[lost]] += escape[left[lost]]
            if order:
                total[left[lost]], escape[left[lost]] = level["log_rest"][own[lost]], level["rest_escape"][own[lost]]
            left = left[~hit]
        out[left] += self._unseen
        return out


def corpus_counts(docs: DataFrame) -> DataFrame:
    """How often each word hash (kind 0) and each gram of five bytes (kind 1) occurs: kind, key, n, uses.

    ``n`` counts training texts only, ``uses`` all. Words are counted in training texts only.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = {(_WORD, True): KeyCounts(), (_GRAM, True): KeyCounts(), (_GRAM, False): KeyCounts()}

        def handed_over(every: bool) -> Iterator[pa.RecordBatch]:
            for (kind, trains), own in counts.items():
                if every or own.full:
                    keys, uses = own.drain()
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(keys), kind, np.int32)), pa.array(keys.view(np.int64)),
                         pa.array(uses * trains), pa.array(uses)], names=["kind", "key", "n", "uses"])

        for batch in in_chunks(batches):
            for trains in (True, False):
                texts = batch.column("text").filter(pc.equal(batch.column("held_out"), not trains))
                if not len(texts):
                    continue
                if trains:
                    words, _ = word_hashes(texts)
                    counts[_WORD, True].add(np.concatenate((words, np.full(len(texts), END_WORD))))
                grams, counted, _ = byte_grams(texts)
                counts[_GRAM, trains].add(grams[counted])
            yield from handed_over(False)
        yield from handed_over(True)

    return (docs.select("text", "held_out").mapInArrow(count, "kind int, key long, n long, uses long")
            .groupBy("kind", "key").agg(F.sum("n").alias("n"), F.sum("uses").alias("uses")))


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Key, n and uses of grams in order of their middle; those with the same middle stay together."""
    held: list[tuple[np.ndarray, ...]] = []

    def joined() -> tuple[np.ndarray, ...]:
        return tuple(np.concatenate(column) for column in zip(*held))

    for batch in batches:
        held.append(tuple(batch.column(name).to_numpy() for name in ("key", "n", "uses")))
        if sum(len(keys) for keys, *_ in held) >= GRAMS_AT_ONCE:
            columns = joined()
            middle = columns[0] >> 8 & _MIDDLE
            last = int(np.argmax(middle == middle[-1]))
            if last:
                yield tuple(column[:last] for column in columns)
            held = [tuple(column[last:] for column in columns)]
    if held:
        yield joined()


def gram_scores(grams: DataFrame) -> DataFrame:
    """Log10 probability of the last byte of each gram after its first four: key, uses, score.

    Grams with the same three bytes in the middle hold all that the two longest contexts need, and there are at
    most 65,536 of them. The counts of up to three bytes, of which UTF-8 allows a few million, go to every task.
    """
    short = (grams.where(F.col("n") > 0).groupBy(F.col("key").bitwiseAND(F.lit(_MIDDLE)).alias("key"))
             .agg(F.sum("n").alias("n")).toArrow())
    sent = grams.sparkSession.sparkContext.broadcast(
        (short["key"].to_numpy().view(np.uint64), short["n"].to_numpy()))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shorter = None
        for keys, n, uses in _whole_groups(batches):
            shorter = shorter or PartialMatching(*sent.value, order=2)
            own = keys.view(np.uint64)
            model = PartialMatching(own[n > 0], n[n > 0], shorter=shorter)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(uses), pa.array(model.log10(own))],
                                             names=["key", "uses", "score"])

    middle = F.shiftright("key", 8).bitwiseAND(F.lit(_MIDDLE))
    return (grams.select("key", "n", "uses", middle.alias("middle")).repartition("middle")
            .sortWithinPartitions("middle").mapInArrow(score, "key long, uses long, score double"))


def _least_uses(scores: DataFrame, table_entries: int) -> int:
    """The smallest number of uses that at most ``table_entries`` grams reach."""
    total = scores.agg(F.sum("uses")).first()[0] or 0
    least = total // table_entries + 1
    found = {row["uses"]: row["count"] for row in scores.groupBy(
        F.least("uses", F.lit(least)).alias("uses")).count().collect()}
    room = table_entries - found.get(least, 0)
    while least > 1 and found.get(least - 1, 0) <= room:
        least -= 1
        room -= found.get(least, 0)
    return least


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text",
                table_entries: int = TABLE_ENTRIES) -> DataFrame:
    """Log10 probabilities of every text by a model of the texts that are not held out.

    Returns id, held_out, n_tokens (words and one end), n_known (those seen in
    training), train_tokens, base_score (word frequencies with add-one smoothing)
    and score (the byte model). A null text counts as empty; a null in
    ``held_out`` counts as training. Repeated rows are scored and counted each.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"),
                       F.coalesce(held_out, F.lit(False)).alias("held_out"))
    counts = corpus_counts(docs).checkpoint()
    sizes = {row["kind"]: row for row in counts.groupBy("kind").agg(
        F.sum("n").alias("total"), F.count("*").alias("kinds")).collect()}
    tokens, kinds = (sizes[_WORD]["total"], sizes[_WORD]["kinds"]) if _WORD in sizes else (0, 0)
    least_word = -(-tokens // table_entries)
    words = counts.where(F.col("kind") == _WORD).select("key", "n")
    common = words.where(F.col("n") >= least_word).toPandas()
    grams = gram_scores(counts.where(F.col("kind") == _GRAM)).checkpoint()
    least_gram = _least_uses(grams, table_entries)
    frequent = grams.where(F.col("uses") >= least_gram).select("key", "score").toArrow()
    sent = docs.sparkSession.sparkContext.broadcast(
        (frequent["key"].to_numpy().view(np.uint64), frequent["score"].to_numpy(),
         common["key"].to_numpy(np.int64).view(np.uint64), common["n"].to_numpy(np.int64)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram_keys, gram_logs, keys, n = sent.value
        gram_table, table = KeyTable(gram_keys), KeyTable(keys)
        gram_logs = np.append(gram_logs, 0)
        logs, seen = np.append(np.log10(n + 1), 0), np.append(np.ones(len(n), np.int64), 0)
        end = table.find(np.asarray([END_WORD]))[0]
        for batch in in_chunks(batches):
            grams, counted, starts = byte_grams(batch.column("text"))
            scores, rare_gram = np.zeros(len(grams)), np.zeros(len(grams), bool)
            rows = gram_table.find(grams[counted])
            scores[counted], rare_gram[counted] = gram_logs[rows], rows < 0
            hashes, first = word_hashes(batch.column("text"))
            rows = table.find(hashes)
            sums = np.concatenate(([0], np.cumsum(logs[rows])))
            known = np.concatenate(([0], np.cumsum(seen[rows])))
            rare = rows < 0
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("held_out"), pa.array(np.diff(first) + 1),
                 pa.array(known[first[1:]] - known[first[:-1]] + seen[end]),
                 pa.array(sums[first[1:]] - sums[first[:-1]] + logs[end]), pa.array(np.add.reduceat(scores, starts)),
                 pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(rare)))[first].astype(np.int32)),
                                          pa.array(hashes[rare].view(np.int64))),
                 pa.ListArray.from_arrays(
                     pa.array(np.concatenate(([0], np.cumsum(rare_gram)))[np.append(starts, len(grams))].astype(np.int32)),
                     pa.array(grams[rare_gram].view(np.int64)))],
                names=["id", "held_out", "n_tokens", "n_known", "logs", "score", "rare", "rare_grams"])

    scored = docs.mapInArrow(score, "id long, held_out boolean, n_tokens long, n_known long, logs double, "
                                    "score double, rare array<long>, rare_grams array<long>").checkpoint()
    scored = scored.withColumn("_row", F.monotonically_increasing_id())
    rare = (scored.select("_row", F.explode("rare").alias("key"))
            .join(words.where(F.col("n") < least_word), "key")
            .groupBy("_row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("more_logs")))
    rare_grams = (scored.select("_row", F.explode("rare_grams").alias("key"))
                  .join(grams.where(F.col("uses") < least_gram).select("key", F.col("score").alias("gram_score")), "key")
                  .groupBy("_row").agg(F.sum("gram_score").alias("more_score")))
    return (scored.drop("rare", "rare_grams").join(rare, "_row", "left").join(rare_grams, "_row", "left").select(
        F.col("id").alias(id_col), "held_out", "n_tokens",
        (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", F.lit(0.0))
         - F.col("n_tokens") * F.log10(F.lit(float(tokens + kinds + 1)))).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", F.lit(0.0))).alias("score")))
