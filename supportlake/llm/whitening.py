"""Whitening: vectors projected on their leading principal components, each scaled to variance one.

The covariance matrix is never formed. Spark jobs multiply it with a few vectors
at a time, and a Jacobi-Davidson iteration on the driver, which holds only such
vectors, finds its largest eigenvalues from these products. Vectors hold whole
numbers (see ``vectors.fixed_point``), so their count, sums and deviations are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from supportlake.session import ensure_checkpoint_dir

#: Vectors that a task multiplies at once.
TILE = 4096
#: Residuals are done at this many rounding errors of the largest eigenvalue.
ROUNDINGS = 64


def minres(multiply: Callable[[np.ndarray], np.ndarray], right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of symmetric systems, one per column of ``right``, that share their products."""
    def over(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.divide(a, b, out=np.zeros(np.broadcast_shapes(np.shape(a), np.shape(b))), where=b > 1e-300)

    solution, before, use, use_before = (np.zeros_like(right) for _ in range(4))
    left = np.linalg.norm(right, axis=0)
    now, length = over(right, left), np.zeros(right.shape[1])
    cosine = cosine_before = np.ones(right.shape[1])
    sine = sine_before = np.zeros(right.shape[1])
    for _ in range(steps):
        image = multiply(now)
        along = (now * image).sum(0)
        image = image - along * now - length * before
        longer = np.linalg.norm(image, axis=0)
        # One more column of the tridiagonal matrix, turned into triangular form.
        corner = cosine * along - cosine_before * sine * length
        pivot = np.hypot(corner, longer)
        use, use_before = over(now - sine_before * length * use_before
                               - (sine * along + cosine_before * cosine * length) * use, pivot), use
        cosine_before, sine_before = cosine, sine
        cosine, sine = over(corner, pivot), over(longer, pivot)
        solution = solution + cosine * left * use
        left = -sine * left
        before, now, length = now, over(image, longer), longer
    return solution


def largest_eigenpairs(multiply: Callable[[np.ndarray], np.ndarray], size: int, count: int, inner: int = 5,
                       rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and unit eigenvectors of a symmetric matrix of ``size`` rows.

    The matrix is known only by its products. Every round solves the projected
    correction equation of all open pairs together, with ``inner`` products, and
    adds the corrections to the search space. A pair is locked once its residual
    is at the level of rounding errors.
    """
    count = min(count, size)
    most = min(size, max(4 * count, count + 24))
    locked, values = np.zeros((size, 0)), np.zeros(0)
    space = np.linalg.qr(np.random.default_rng(size).normal(size=(size, count)))[0]
    images = multiply(space)
    for _ in range(rounds):
        small = space.T @ images
        found, turn = np.linalg.eigh((small + small.T) / 2)
        found, turn = found[::-1], turn[:, ::-1]
        space, images = space @ turn, images @ turn
        errors = images - space * found
        wanted = count - len(values)
        done = np.linalg.norm(errors[:, :wanted], axis=0) <= ROUNDINGS * np.finfo(float).eps * max(
            found[0], values.max(initial=0), np.finfo(float).tiny)
        # Pairs are locked in falling order, so none is taken before a larger one.
        ready = int(np.argmin(done)) if not done.all() else wanted
        locked, values = np.hstack((locked, space[:, :ready])), np.concatenate((values, found[:ready]))
        if len(values) == count:
            break
        space, images, found, errors = space[:, ready:], images[:, ready:], found[ready:], errors[:, ready:]
        open_pairs = np.flatnonzero(~done[ready:])
        ritz, shift = space[:, open_pairs], found[open_pairs]

        def projected(columns: np.ndarray) -> np.ndarray:
            columns = columns - locked @ (locked.T @ columns)
            return columns - ritz * (ritz * columns).sum(0)

        def corrected(columns: np.ndarray) -> np.ndarray:
            columns = projected(columns)
            return projected(multiply(columns) - columns * shift)

        new = projected(minres(corrected, -projected(errors[:, open_pairs]), inner))
        if space.shape[1] + new.shape[1] > most - len(values):
            keep = max(len(open_pairs), most - len(values) - new.shape[1])
            space, images = space[:, :keep], images[:, :keep]
        held = np.hstack((locked, space))
        new = new / np.maximum(np.linalg.norm(new, axis=0), 1e-300)
        for _ in range(3):
            new = new - held @ (held.T @ new)
            left, sizes, _ = np.linalg.svd(new, full_matrices=False)
            new = left[:, sizes > 1e-10 * max(sizes.max(initial=0), 1e-6)]
        new = new[:, :size - held.shape[1]]
        if not new.shape[1]:
            # The whole space is searched: what is left of the residuals is rounding.
            locked, values = np.hstack((locked, space[:, :count - len(values)])), np.concatenate(
                (values, found[:count - len(values)]))
            break
        space, images = np.hstack((space, new)), np.hstack((images, multiply(new)))
    order = np.argsort(-values, kind="stable")
    return values[order], locked[:, order]


@dataclass
class Whitening:
    """Leading components of a table of whole-number vectors."""

    size: int
    #: Subtracted from every number before it is stored; it changes no result.
    low: int
    dtype: str
    #: Number of different vectors, and their sums (less ``low``) in each dimension.
    n: int
    sums: list[int]
    eigenvalues: np.ndarray
    components: np.ndarray
    #: Share of each component in the whole variance.
    explained: np.ndarray
    #: Largest deviation of the whitened vectors' covariance from the identity.
    identity_error: float

    def centred(self, stored: np.ndarray) -> np.ndarray:
        return stored - np.asarray([s / self.n for s in self.sums])

    def whitened(self, stored: np.ndarray) -> np.ndarray:
        return self.centred(stored) @ (self.components / np.sqrt(self.eigenvalues))

    def deviations(self, stored: np.ndarray) -> list[int | None]:
        """Exact sum of (n x - S)^2 of each vector; None where no long can hold it."""
        if self.size * (self.n * (int(np.iinfo(self.dtype).max) + 1))**2 < 2**63:
            return ((self.n * stored.astype(np.int64) - np.asarray(self.sums, np.int64))**2).sum(1).tolist()
        about = (self.centred(stored)**2).sum(1) * float(self.n)**2
        out: list[int | None] = [None] * len(stored)
        for row in np.flatnonzero(about < 2.0**63 * 1.001).tolist():
            exact = sum((self.n * x - s)**2 for x, s in zip(stored[row].tolist(), self.sums))
            out[row] = exact if exact < 2**63 else None
        return out


def _numbers(column: pa.Array, size: int, low: int, dtype: str) -> np.ndarray:
    """Vectors of one Arrow batch as they are stored."""
    return (column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, size) - low).astype(dtype)


def _complete(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Id and vector of rows whose vector has components and none that is null."""
    vector = F.col(vector_col).cast("array<long>")
    return (vectors.select(F.col(id_col).alias("id"), vector.alias("vector"))
            .where((F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull())))


def _added(tiles: DataFrame, size: int, dtype: str, per_tile: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of one array per tile over all tiles; each task sends its own sum once."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for data in batch.column("data"):
                part = per_tile(np.frombuffer(data.as_py(), dtype).reshape(-1, size)).astype(np.longdouble)
                total = part if total is None else total + part
        if total is not None:
            values = total.ravel().astype(float)
            yield pa.record_batch({"place": pa.array(np.arange(len(values), dtype=np.int32)), "value": pa.array(values)})

    rows = tiles.mapInArrow(add, "place int, value double").groupBy("place").agg(F.sum("value")).collect()
    return np.asarray([value for _, value in sorted(rows)])


def fit_whitening(vectors: DataFrame, count: int = 16, id_col: str = "vec_id", vector_col: str = "embedding",
                  tile: int = TILE) -> Whitening | None:
    """Find up to ``count`` leading components of the different vectors of a table.

    Equal vectors count once. Vectors that are null, empty or hold a null take no
    part, nor do those of another length than the commonest one (the longest of
    several). Components whose variance is nothing but rounding are left out, as they cannot be scaled. Without
    vectors the result is None.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = _complete(vectors, id_col, vector_col)
    lengths = rows.groupBy(F.size("vector").alias("size")).agg(
        F.count("*").alias("n"), F.min(F.array_min("vector")).alias("low"), F.max(F.array_max("vector")).alias("high")).collect()
    if not lengths:
        return None
    size, _, low, high = max(lengths, key=lambda row: (row["n"], row["size"]))
    dtype = np.min_scalar_type(high - low).str

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stored = _numbers(batch.column("vector"), size, low, dtype)
            yield pa.record_batch({"data": pa.array([row.tobytes() for row in stored], pa.binary())})

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[bytes] = []
        for batch in batches:
            held += batch.column("data").to_pylist()
            while len(held) >= tile:
                yield pa.record_batch({"data": pa.array([b"".join(held[:tile])], pa.binary())})
                held = held[tile:]
        if held:
            yield pa.record_batch({"data": pa.array([b"".join(held)], pa.binary())})

    tiles = (rows.where(F.size("vector") == size).select("vector").mapInArrow(pack, "data binary").distinct()
             .mapInArrow(join, "data binary").checkpoint())

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = [0] * (size + 1)
        for batch in batches:
            for data in batch.column("data"):
                stored = np.frombuffer(data.as_py(), dtype).reshape(-1, size)
                sums = stored.sum(0, dtype=np.int64 if stored.itemsize < 8 else object)
                total = [a + int(b) for a, b in zip(total, [*sums, len(stored)])]
        yield pa.record_batch({"place": pa.array(range(size + 1), pa.int32()), "total": pa.array(map(str, total))})

    exact = tiles.mapInArrow(totals, "place int, total string").groupBy("place").agg(
        F.sum(F.col("total").cast("decimal(38,0)"))).collect()
    *sums, n = [int(total) for _, total in sorted(exact)]
    result = Whitening(size, low, dtype, n, sums, np.zeros(0), np.zeros((size, 0)), np.zeros(0), 0.0)

    def multiply(columns: np.ndarray) -> np.ndarray:
        def product(stored: np.ndarray) -> np.ndarray:
            centred = result.centred(stored)
            return centred.T @ (centred @ columns)

        return _added(tiles, size, dtype, product).reshape(columns.shape) / n

    whole = _added(tiles, size, dtype, lambda stored: (result.centred(stored)**2).sum(0)).sum() / n
    values, components = largest_eigenpairs(multiply, size, count)
    real = values > max(size, 64) * np.finfo(float).eps * values.max(initial=0)
    found = Whitening(size, low, dtype, n, sums, values[real], components[:, real], values[real] / max(whole, 1e-300), 0.0)
    if real.any():
        def spread(stored: np.ndarray) -> np.ndarray:
            white = found.whitened(stored)
            return np.vstack((white.T @ white, white.sum(0)))

        seen = _added(tiles, size, dtype, spread).reshape(-1, int(real.sum())) / n
        found.identity_error = float(np.abs(seen[:-1] - np.outer(seen[-1], seen[-1]) - np.eye(len(seen) - 1)).max())
    return found


def whiten(vectors: DataFrame, fitted: Whitening | None, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per vector and component: its whitened coordinate, and figures of the component.

    Columns: the id, component (from 1), n, deviation (null where no long can
    hold it), whitened, explained and identity_error. Rows that ``fit_whitening``
    leaves out have none; repeated rows have theirs each.
    """
    dtype_of_id = dict(vectors.dtypes)[id_col]
    schema = (f"id {dtype_of_id}, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    if fitted is None or not len(fitted.eigenvalues):
        return vectors.sparkSession.createDataFrame([], schema).withColumnRenamed("id", id_col)
    count = len(fitted.eigenvalues)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stored = _numbers(batch.column("vector"), fitted.size, fitted.low, fitted.dtype)
            rows, places = np.repeat(np.arange(len(stored)), count), np.tile(np.arange(count), len(stored))
            yield pa.record_batch({
                "id": batch.column("id").take(pa.array(rows)), "component": pa.array((places + 1).astype(np.int32)),
                "n": pa.array(np.full(len(rows), fitted.n)),
                "deviation": pa.array(fitted.deviations(stored), pa.int64()).take(pa.array(rows)),
                "whitened": pa.array(fitted.whitened(stored).ravel()), "explained": pa.array(fitted.explained[places]),
                "identity_error": pa.array(np.full(len(rows), fitted.identity_error))})

    return (_complete(vectors, id_col, vector_col).where(F.size("vector") == fitted.size)
            .mapInArrow(project, schema).withColumnRenamed("id", id_col))
