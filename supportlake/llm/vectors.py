"""Usable vectors of an embeddings table, as numpy matrices inside tasks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F


def usable(vector: Column) -> Column:
    """True for vectors without null, NaN or infinite components that are not zero or empty."""
    number = vector.cast("array<double>")
    return F.coalesce(F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                      & F.exists(number, lambda x: x != 0), F.lit(False))


def fixed_point(vector: Column, scale: int) -> Column:
    """Every component times ``scale``, rounded down to a long; null where it is null or not finite.

    Components that no long can hold count as the nearest of plus or minus 2^62.
    """
    def rounded(x: Column) -> Column:
        x = x.cast("double")
        most = F.lit(float(2**62))
        return F.when(~F.isnan(x) & (F.abs(x) < float("inf")),
                      F.floor(F.greatest(-most, F.least(most, x * scale))).cast("long"))

    return F.transform(vector, rounded)


def storage(docs: DataFrame, vector_col: str) -> str:
    """Type of the components as they travel: single precision only where the column has no more."""
    return "<f4" if docs.schema[vector_col].dataType.elementType.typeName() == "float" else "<f8"


def matrix(vectors: list[np.ndarray], dtype: str) -> np.ndarray:
    """Vectors of one length stacked as stored."""
    return np.stack([np.asarray(vector, dtype) for vector in vectors])


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length one in double precision, also where squares would overflow or vanish."""
    rows = rows.astype(np.float64)
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


def rotation(size: int) -> np.ndarray:
    """A random orthogonal matrix, the same for each size."""
    q, r = np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))
    return q * np.sign(np.diag(r))
