"""Find secrets in texts: fixed patterns, and a small character network for everything that looks like a key.

The patterns' findings stand as they are. They also label the candidates that
train the network. A candidate is a long token with a digit; the network reads
it with the text around it. Half of the training candidates are shown without
what stands before them, so that a key is also known by its own characters.
As the patterns know only keys with a telling name or form, random keys are set into
the surroundings of harmless candidates and learnt as secrets too. So secrets may be
as rare as they like. Only texts with fewer than 20 different harmless candidates in all
teach the network nothing; then the fixed patterns work alone.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from supportlake.llm.texts import in_chunks
from supportlake.session import ensure_checkpoint_dir

#: Kinds in the order in which findings at one place are listed.
KINDS = ("assign", "access", "hex", "model")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_LONG_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{16,}")
#: Cheap tests that a text must pass before the patterns are tried on it.
_MAY_ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]"""
_MAY_HOLD = r"AKIA[A-Z0-9]{12}|[0-9a-f]{32}"

#: Characters of context on either side, and characters of a candidate read at once.
CONTEXT, WINDOW = 24, 48
#: Labelled candidates that one task trains on at once. More are dealt to several tasks, whose weights are averaged.
TRAINING_CANDIDATES = 20_000
#: Passes over all candidates where there are several tasks.
ROUNDS = 3
#: Share of labelled secrets that the threshold must still find.
LEAST_RECALL = 0.98


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Findings of the fixed patterns as (kind, start, end), by start and then kind."""
    found = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 16]
    found += [("hex", *m.span()) for m in _LONG_HEX.finditer(text)]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


def candidate_spans(text: str) -> list[tuple[int, int]]:
    """Tokens of 16 or more key characters with at least one digit."""
    return [m.span() for m in _CANDIDATE.finditer(text)]


def _windows(text: str, start: int, end: int) -> list[str]:
    """The candidate with its surroundings; a long one is read in several overlapping windows."""
    before = text[max(0, start - CONTEXT):start].rjust(CONTEXT, "\0")
    after = text[end:end + CONTEXT].ljust(CONTEXT, "\0")
    return [before + text[low:min(end, low + WINDOW)].ljust(WINDOW, "\0") + after
            for low in range(start, max(start + 1, end - WINDOW // 2), WINDOW // 2)]


def _codes(windows: list[str]) -> np.ndarray:
    """Characters as small numbers: ASCII as it is, everything else as one."""
    codes = np.array(windows, dtype=f"<U{2 * CONTEXT + WINDOW}").view(np.uint32).reshape(len(windows), -1)
    return np.where(codes < 127, codes, 127).astype(np.int64)


#: Characters that keys are made of: hexadecimal, letters and digits, and the two Base64 alphabets.
_KEY_CHARACTERS = (string.digits + "abcdef", string.digits + string.ascii_uppercase, string.digits + string.ascii_letters,
                   string.digits + string.ascii_letters + "-_", string.digits + string.ascii_letters + "+/")


def random_keys(n: int, seed: int = 0) -> list[str]:
    """Made-up keys of 20 to 64 random characters, each a candidate."""
    rng = np.random.default_rng(seed)
    keys = ["".join(rng.choice(list(_KEY_CHARACTERS[k % len(_KEY_CHARACTERS)]), rng.integers(19, 64))) for k in range(n)]
    return [key + str(digit) for key, digit in zip(keys, rng.integers(0, 10, n))]


def with_random_keys(windows: list[str], seed: int = 0) -> list[str]:
    """The windows with a random key in place of the candidate that each shows."""
    return [window[:CONTEXT] + key[:WINDOW].ljust(WINDOW, "\0") + window[-CONTEXT:]
            for window, key in zip(windows, random_keys(len(windows), seed))]


@dataclass
class KeyNetwork:
    """Character embedding, one convolution with maxima over context and candidate, and a logistic output."""

    embedding: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    offset: float
    scale: float = 1.0
    shift: float = 0.0
    threshold: float = 2.0

    WIDTH = 5

    def _forward(self, codes: np.ndarray) -> tuple:
        seen = self.embedding[codes]
        patches = np.lib.stride_tricks.sliding_window_view(seen, self.WIDTH, axis=1)
        patches = patches.reshape(*patches.shape[:2], -1)
        active = np.maximum(patches @ self.filters + self.bias, 0)
        inner = slice(CONTEXT, CONTEXT + WINDOW - self.WIDTH + 1)
        around = np.r_[0:CONTEXT, CONTEXT + WINDOW - self.WIDTH + 1:active.shape[1]]
        pooled = np.concatenate((active[:, inner].max(1), active[:, around].max(1), active[:, inner].mean(1)), axis=1)
        return patches, active, inner, around, pooled, pooled @ self.output + self.offset

    def probability(self, windows: list[str]) -> np.ndarray:
        """Probability that each window shows a secret, if secrets are as frequent as in training."""
        odds = self.odds(_codes(windows)) if windows else np.zeros(0)
        return 1 / (1 + np.exp(-np.clip(self.scale * odds + self.shift, -30, 30)))

    @classmethod
    def train(cls, windows: list[str], secret: np.ndarray, epochs: int = 12, size: int = 6, n_filters: int = 16,
              least_recall: float = LEAST_RECALL) -> KeyNetwork | None:
        """Fit on four fifths of the windows; calibrate and choose the threshold on the rest.

        Returns None unless there are 20 of either class, as nothing could be learnt.
        """
        secret = np.asarray(secret, float)
        if min(secret.sum(), len(secret) - secret.sum()) < 20:
            return None
        rng = np.random.default_rng(3)
        codes = _codes(windows)
        blind = rng.random(len(codes)) < 0.5
        codes[blind, :CONTEXT] = 0
        order = rng.permutation(len(codes))
        held, used = order[:len(order) // 5], order[len(order) // 5:]
        net = cls(rng.normal(0, 0.5, (128, size)), rng.normal(0, 0.2, (size * cls.WIDTH, n_filters)),
                  np.zeros(n_filters), rng.normal(0, 0.2, 3 * n_filters), 0.0)
        moments = [(np.zeros_like(v), np.zeros_like(v)) for v in net.values()]
        share, step = secret[used].mean(), 0
        for _ in range(max(epochs, 2000 // max(1, len(used) // 64))):
            rng.shuffle(used)
            step = net.descend(codes[used], secret[used], share, moments, step)
            if step >= 2000:
                break
        return net.calibrated(net.odds(codes[held]), secret[held], np.ones(len(held)), least_recall)

    def values(self) -> list[np.ndarray]:
        """All weights that training changes."""
        return [self.embedding, self.filters, self.bias, self.output, np.array([self.offset])]

    def with_values(self, flat: np.ndarray) -> KeyNetwork:
        """A network of this shape with the given weights, one after the other."""
        values = self.values()
        parts = np.split(np.asarray(flat, float), np.cumsum([v.size for v in values])[:-1])
        *weights, offset = [part.reshape(v.shape).copy() for part, v in zip(parts, values)]
        return KeyNetwork(*weights, float(offset[0]))

    def odds(self, codes: np.ndarray) -> np.ndarray:
        """Log odds of a secret, before calibration."""
        out = [self._forward(codes[low:low + 1024])[-1] for low in range(0, len(codes), 1024)]
        return np.concatenate(out) if out else np.zeros(0)

    def descend(self, codes: np.ndarray, secret: np.ndarray, share: float, moments: list[tuple[np.ndarray, np.ndarray]],
                step: int, rate: float = 0.005) -> int:
        """One pass of Adam over the rows, after ``step`` earlier steps; ``share`` of all rows are secrets."""
        values = self.values()
        for low in range(0, len(codes), 64):
            step += 1
            slopes = self._slopes(codes[low:low + 64], secret[low:low + 64], share)
            for value, slope, (first, second) in zip(values, slopes, moments):
                first += 0.1 * (slope - first)
                second += 0.001 * (slope**2 - second)
                value -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
            self.offset = float(values[4][0])
        return step

    def _slopes(self, codes: np.ndarray, secret: np.ndarray, share: float) -> list[np.ndarray]:
        patches, active, inner, around, pooled, odds = self._forward(codes)
        weight = np.where(secret > 0, 0.5 / share, 0.5 / (1 - share))
        error = weight * (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - secret) / len(codes)
        back = error[:, None] * self.output
        n = self.filters.shape[1]
        d_active = np.zeros_like(active)
        rows, columns = np.arange(len(codes))[:, None], np.arange(n)[None]
        d_active[rows, inner.start + active[:, inner].argmax(1), columns] += back[:, :n]
        d_active[rows, around[active[:, around].argmax(1)], columns] += back[:, n:2 * n]
        d_active[:, inner] += back[:, None, 2 * n:] / (inner.stop - inner.start)
        d_active *= active > 0
        flat = d_active.reshape(-1, n)
        d_patches = (flat @ self.filters.T).reshape(*active.shape[:2], -1, self.WIDTH)
        d_embedding = np.zeros_like(self.embedding)
        for k in range(self.WIDTH):
            np.add.at(d_embedding, codes[:, k:k + active.shape[1]], d_patches[..., k])
        return [d_embedding, patches.reshape(len(flat), -1).T @ flat, flat.sum(0), pooled.T @ error,
                np.array([error.sum()])]

    def calibrated(self, odds: np.ndarray, secret: np.ndarray, counts: np.ndarray,
                   least_recall: float = LEAST_RECALL) -> KeyNetwork:
        """Scale the output to probabilities (Platt) and choose the threshold, from odds that occur ``counts`` times.

        The weakest secret that the recall needs must pass. The threshold lies halfway, in log odds, between it
        and the strongest harmless candidate below it, as secrets not seen here may score a little lower.
        """
        counts = counts / counts.sum()
        size = max(1.0, float((odds**2 * counts).sum()))
        for _ in range(500):
            error = 1 / (1 + np.exp(-np.clip(self.scale * odds + self.shift, -30, 30))) - secret
            self.scale -= 0.05 * float((error * odds * counts).sum()) / size
            self.shift -= 0.5 * float((error * counts).sum())
        odds = np.clip(self.scale * odds + self.shift, -30, 30)
        order = np.argsort(odds)
        order = order[secret[order] > 0]
        passed = np.cumsum(counts[order])
        weakest = float(odds[order][np.searchsorted(passed, (1 - least_recall) * passed[-1])]) if len(order) else 0.0
        harmless = odds[(secret == 0) & (odds < weakest)]
        middle = (weakest + float(harmless.max())) / 2 if len(harmless) else weakest
        self.threshold = 1 / (1 + np.exp(-middle))
        return self


def _worth_reading(texts: pa.Array) -> np.ndarray:
    """Texts that may hold a finding or candidate."""
    assigns = pc.match_substring_regex(texts, _MAY_ASSIGN)
    holds = pc.match_substring_regex(texts, _MAY_HOLD)
    digits = pc.match_substring_regex(texts, "[0-9]")
    return pc.or_(pc.or_(assigns, holds), digits).fill_null(False).to_numpy(zero_copy_only=False)


def _continued(network: KeyNetwork, labelled: DataFrame, n: int, most: int) -> KeyNetwork:
    """Train on all ``n`` labelled windows, dealt to tasks of about ``most``, and calibrate on a fifth of them.

    Every task starts a round with the same weights and passes once over its own windows; then the weights are averaged.
    """
    n_parts = -(-n // most)

    def pack(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("window")
        number, windows, secret = int(part["part"].iloc[0]), part["window"].tolist(), part["secret"].to_numpy(bool)
        invented = with_random_keys([window for window, known in zip(windows, secret) if not known], number + 1)
        codes, secret = _codes(windows + invented).astype(np.uint8), np.append(secret, np.ones(len(invented), bool))
        rng = np.random.default_rng(number)
        codes[rng.random(len(codes)) < 0.5, :CONTEXT] = 0
        order = rng.permutation(len(codes))
        return pd.DataFrame({"part": [number], "codes": [codes[order].tobytes()], "secret": [secret[order].tobytes()],
                             "secrets": [int(secret.sum())], "rows": [len(secret)]})

    # More ranges than parts, so that each part gets a task of its own.
    parts = (labelled.withColumn("part", F.pmod(F.xxhash64("window"), F.lit(n_parts)).cast("int"))
             .repartitionByRange(4 * n_parts, "part").groupBy("part")
             .applyInPandas(pack, "part int, codes binary, secret binary, secrets long, rows long").checkpoint())
    share = parts.agg(F.sum("secrets") / F.sum("rows")).first()[0]

    def examples(batches: Iterator[pd.DataFrame], held: bool) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for batch in batches:
            for part in batch.itertuples():
                codes = np.frombuffer(part.codes, np.uint8).reshape(part.rows, -1).astype(np.int64)
                own = slice(0, part.rows // 5) if held else slice(part.rows // 5, None)
                yield part.part, codes[own], np.frombuffer(part.secret, bool)[own].astype(float)

    for turn in range(ROUNDS):
        def learn(batches: Iterator[pd.DataFrame], start: KeyNetwork = network, turn: int = turn) -> Iterator[pd.DataFrame]:
            for number, codes, secret in examples(batches, held=False):
                own = start.with_values(np.concatenate([v.ravel() for v in start.values()]))
                order = np.random.default_rng((number, turn)).permutation(len(codes))
                own.descend(codes[order], secret[order], share, [(np.zeros_like(v), np.zeros_like(v)) for v in own.values()],
                            0, rate=0.002)
                flat = np.concatenate([v.ravel() for v in own.values()])
                # Whole numbers add up to the same sum in any order.
                yield pd.DataFrame({"place": np.arange(len(flat)), "rows": len(codes),
                                    "value": np.rint(flat * 2**24).astype(np.int64) * len(codes)})

        mean = (parts.mapInPandas(learn, "place int, rows long, value long").groupBy("place")
                .agg((F.sum("value") / F.sum("rows")).alias("value")).toPandas().sort_values("place"))
        network = network.with_values(mean["value"].to_numpy() / 2**24)

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, codes, secret in examples(batches, held=True):
            odds = np.clip(network.odds(codes), -100, 100)
            yield pd.DataFrame({"odds": np.rint(odds * 100).astype(int), "secret": secret})

    # Counted by hundredths of the log odds, so that few rows remain whatever the size of the table.
    seen = parts.mapInPandas(judge, "odds int, secret double").groupBy("odds", "secret").count().toPandas()
    return network.calibrated(seen["odds"].to_numpy() / 100, seen["secret"].to_numpy(), seen["count"].to_numpy())


def fit_network(docs: DataFrame, text_col: str = "text", most: int = TRAINING_CANDIDATES) -> KeyNetwork | None:
    """Train on all candidates, labelled by the fixed patterns.

    Training begins with at most ``most`` / 2 of each class, in the order of a hash. If there are more, it goes on over
    all of them in parallel tasks, which also choose the threshold.
    Each harmless one is also learnt with a random key in its place, as a secret. Returns None if the texts hold
    fewer than 20 different harmless windows. ``find_secrets`` then reports what the fixed patterns find, and
    keys without a telling name or form stay unfound.
    """
    ensure_checkpoint_dir(docs.sparkSession)

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches):
            windows, secret = [], []
            for row in np.flatnonzero(_worth_reading(batch.column("text"))).tolist():
                text = batch.column("text")[row].as_py()
                found = pattern_spans(text)
                for start, end in candidate_spans(text):
                    known = any(a < end and start < b for _, a, b in found)
                    own = _windows(text, start, end)
                    windows += own
                    secret += [known] * len(own)
            yield pa.RecordBatch.from_arrays([pa.array(windows, pa.string()), pa.array(secret, pa.bool_())],
                                             names=["window", "secret"])

    labelled = (docs.select(F.col(text_col).cast("string").alias("text"))
                .mapInArrow(candidates, "window string, secret boolean")
                .groupBy("window").agg(F.max("secret").alias("secret")).checkpoint())
    known, others = (labelled.where(F.col("secret") == secret).orderBy(F.xxhash64("window"), "window").limit(most // 2)
                     for secret in (True, False))
    sample = known.union(others).orderBy(F.xxhash64("window"), "window").toPandas()
    windows, secret = sample["window"].tolist(), sample["secret"].to_numpy(bool)
    invented = with_random_keys([window for window, known in zip(windows, secret) if not known])
    network = KeyNetwork.train(windows + invented, np.append(secret, np.ones(len(invented), bool)))
    n = labelled.count()
    return network if network is None or n == len(windows) else _continued(network, labelled, n, most)


def text_spans(text: str, network: KeyNetwork | None) -> list[tuple[str, int, int]]:
    """All findings in a text. The network adds candidates that no pattern has found; it removes nothing."""
    found = pattern_spans(text)
    if network is None:
        return found
    more = [span for span in candidate_spans(text) if not any(a < span[1] and span[0] < b for _, a, b in found)]
    windows = [_windows(text, *span) for span in more]
    likely = network.probability([window for own in windows for window in own])
    place = 0
    for span, own in zip(more, windows):
        if likely[place:place + len(own)].max() >= network.threshold:
            found.append(("model", *span))
        place += len(own)
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


SPANS = ArrayType(StructType([StructField("kind", StringType()), StructField("start", IntegerType()),
                              StructField("end", IntegerType())]))
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def find_secrets(docs: DataFrame, network: KeyNetwork | None, text_col: str = "text", spans_col: str = "spans",
                 mask: str | None = None) -> DataFrame:
    """Add the findings of every text as an array of (kind, start, end), in code points with an exclusive end.

    Null and empty texts have none. With ``mask``, each finding in the text is replaced by it.
    """
    fields = [field for field in docs.schema if field.name != spans_col] + [StructField(spans_col, SPANS)]
    names = [field.name for field in fields]
    # Arrow batches take no names with dots, so columns go by number.
    schema = StructType([StructField(f"c{n}", field.dataType) for n, field in enumerate(fields)])
    text_at = names.index(text_col)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches, f"c{text_at}"):
            texts = batch.column(text_at)
            found: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            masked = {}
            for row in np.flatnonzero(_worth_reading(texts)).tolist():
                text = texts[row].as_py()
                spans = text_spans(text, network)
                found[row] = [{"kind": kind, "start": start, "end": end} for kind, start, end in spans]
                if mask is not None and spans:
                    masked[row] = _masked(text, spans, mask)
            if masked:
                values = texts.to_pylist()
                for row, text in masked.items():
                    values[row] = text
                texts = pa.array(values, texts.type)
            columns = [texts if n == text_at else batch.column(n) for n in range(len(names) - 1)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(found, _ARROW_SPANS)], names=schema.names)

    quoted = [f"`{name.replace('`', '``')}`" for name in names[:-1]]
    return docs.select(*quoted).toDF(*schema.names[:-1]).mapInArrow(scan, schema).toDF(*names)


def _masked(text: str, spans: list[tuple[str, int, int]], mask: str) -> str:
    parts, place = [], 0
    for _, start, end in spans:
        if start >= place:
            parts += [text[place:start], mask]
        place = max(place, end)
    return "".join([*parts, text[place:]])
