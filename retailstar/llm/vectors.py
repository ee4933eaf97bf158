"""Vectors as exact whole numbers, for operators whose results must not depend on rounding."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_vectors(rows: DataFrame, id: str, vector: str, *keep) -> tuple[DataFrame, int]:
    """(``_id``, ``x`` and the columns ``keep``), and the length of the vectors.

    ``x`` holds ``floor(256 * c)`` of each component ``c`` as a long.  Vectors that are null, or hold a null or
    non-finite component, are left out.  A vector shorter than the longest one is filled up with zeros.
    """
    finite = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf")))
    kept = rows.filter(F.col(vector).isNotNull() & finite)
    length = kept.agg(F.coalesce(F.max(F.size(vector)), F.lit(0))).first()[0]
    x = F.transform(vector, lambda c: F.floor(256 * c.cast("double")))
    filled = F.concat(x, F.array_repeat(F.lit(0).cast("long"), F.lit(length) - F.size(vector)))
    return kept.select(F.col(id).alias("_id"), filled.alias("x"), *keep), length


def matrix(column: pa.Array, length: int) -> np.ndarray:
    """One row for each vector of an Arrow list column."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), length)


def packed(x: np.ndarray) -> tuple[bytes, int]:
    """Whole numbers as little-endian bytes of the smallest width that holds them all."""
    width = next(w for w in (2, 4, 8) if w == 8 or not x.size or max(-int(x.min()), int(x.max())) < 1 << 8 * w - 1)
    return x.astype(f"<i{width}").tobytes(), width


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of two matrices of whole numbers.

    Floating point is exact as long as no sum can pass the bits of its fraction.  Results must fit in a long.
    """
    most = np.sqrt(_squares(a).max(initial=0) * _squares(b).max(initial=0))
    kind = np.float32 if most < 1 << 23 else np.float64 if most < 1 << 52 else np.int64
    return a.astype(kind) @ b.astype(kind).T


def _squares(x: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", x.astype(float), x.astype(float))
