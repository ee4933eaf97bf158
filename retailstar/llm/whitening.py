"""Whitening of embeddings: uncorrelated components of unit variance.

Spark sums the moments of all different vectors.  They are whole numbers centred on the nearest whole mean, so
the sums are exact, and what rounding the mean leaves is taken off afterwards.  The eigenvectors of the
covariance are first found in single precision and then refined in extended precision by Ogita and Aishima's
iterations, which need matrix products only.  Eigenvalues too close to tell apart at some step form a cluster:
a small eigenproblem within it, shifted by its mean, sets its vectors apart before the iterations go on.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.llm.vectors import matrix, whole_vectors
from retailstar.sources.warehouse import run_folder

ITERATIONS = 12
NEAR = 16
"""Eigenvalues closer than so many times the error bound form a cluster, which keeps each step small."""
NO_VARIANCE = 1e-12
"""Components with less than this share of the variance are none: whitening would divide by zero."""


def eigenvectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, largest first, and its unit eigenvectors as columns."""
    a = a.astype(np.longdouble)
    scale = np.abs(a).max(initial=0) or np.longdouble(1)
    a, one = a / scale, np.eye(len(a), dtype=np.longdouble)
    x = np.linalg.eigh(a.astype(np.float32))[1][:, ::-1].astype(np.longdouble)
    for _ in range(ITERATIONS):
        r, s = one - x.T @ x, x.T @ a @ x
        s = (s + s.T) / 2
        value = np.diag(s) / (1 - np.diag(r))
        near = NEAR * (np.linalg.norm((s - np.diag(value)).astype(float)) + np.linalg.norm(a.astype(float)) * np.linalg.norm(r.astype(float))) + 1e-17
        gap = value[None, :] - value[:, None]
        apart = np.abs(gap) > near
        step = np.where(apart, (s + value[None, :] * r) / np.where(apart, gap, 1), r / 2)
        x = x + x @ step
        if np.abs(step).max(initial=0) < 1e-18:
            break
        order = np.argsort(-value, kind="stable")
        x, value = x[:, order], value[order]
        for cluster in np.split(np.arange(len(a)), np.flatnonzero(-np.diff(value) > near) + 1):
            if len(cluster) > 1:
                part = x[:, cluster]
                shifted = part.T @ (a @ part) - value[cluster].mean() * (part.T @ part)
                x[:, cluster] = part @ np.linalg.eigh(shifted.astype(float))[1][:, ::-1].astype(np.longdouble)
    x = x / np.sqrt((x * x).sum(axis=0))
    value = (x * (a @ x)).sum(axis=0)
    order = np.argsort(-value, kind="stable")
    return value[order] * scale, x[:, order]


def _sums(rows: DataFrame, length: int, values) -> np.ndarray:
    """The sum over all rows of ``values(matrix)``, an array of one shape for any matrix.  Spark adds the sums of the tasks."""
    nothing = values(np.zeros((0, length), np.int64))
    whole = nothing.dtype == np.int64

    def run(batches):
        total = nothing
        for batch in batches:
            total = total + values(matrix(batch["x"], length))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["slot", "value"])

    sums = rows.select("x").mapInArrow(run, f"slot long, value {'long' if whole else 'double'}")
    added = F.sum(F.col("value").cast("decimal(38,0)") if whole else F.col("value"))
    result = np.zeros(nothing.size, object if whole else float)
    for row in sums.groupBy("slot").agg(added.alias("value")).collect():
        result[row.slot] = int(row.value) if whole else row.value
    return result.reshape(nothing.shape)


def whiten(rows: DataFrame, id: str = "vec_id", vector: str = "embedding", components: int = 4) -> DataFrame:
    """One row for each usable vector and component: ``id``, ``component`` (from 1) and ``whitened``.

    Vectors become whole numbers and are fitted once for each different one, so copies have no weight of their own.
    Null vectors, and those with null or non-finite parts, are left out.  There are fewer components where the
    vectors vary in fewer directions, and so no rows for a table with less than two different vectors.

    Also ``n`` (different vectors), ``deviation`` (n squared times the squared distance from their mean, exact; null
    beyond 38 digits), ``explained`` (the component's share of the variance) and ``identity_error`` (how far the
    covariance of ``whitened`` is from the identity, over all different vectors).
    """
    spark = rows.sparkSession
    vectors, length = whole_vectors(rows, id, vector)
    folder = run_folder(spark, "whitening")
    vectors.select("x").distinct().write.parquet(folder)
    fit = spark.read.parquet(folder)

    totals = _sums(fit, length, lambda x: np.append(x.sum(axis=0), len(x)).astype(np.int64))
    n, total = int(totals[-1]), totals[:-1]
    middle = np.array([(2 * int(s) + n) // (2 * n) for s in total] if n else [0] * length, dtype=np.int64)
    rest = np.array([int(s) - n * int(m) for s, m in zip(total, middle)], dtype=np.longdouble) / max(n, 1)

    def products(x):
        centred = (x - middle).astype(float)
        return centred.T @ centred

    value, axes = eigenvectors(_sums(fit, length, products).astype(np.longdouble) / max(n, 1) - np.outer(rest, rest))
    variance = value.sum()
    k = int((value[:components] > NO_VARIANCE * variance).sum()) if variance > 0 else 0
    axes, share = (axes[:, :k] / np.sqrt(value[:k])).astype(float), (value[:k] / (variance or 1)).astype(float)
    rest = rest.astype(float)

    def project(x):
        return ((x - middle).astype(float) - rest) @ axes

    def spread(x):
        white = project(x)
        return np.vstack([white.T @ white, white.sum(axis=0)])

    checked = _sums(fit, length, spread) / max(n, 1)
    error = float(np.abs(checked[:-1] - np.outer(checked[-1], checked[-1]) - np.eye(k)).max(initial=0))

    def run(batches):
        for batch in batches:
            x = matrix(batch["x"], length)
            white = project(x)
            repeat = lambda values: pa.array(np.repeat(values, k))
            yield pa.RecordBatch.from_arrays([
                batch["_id"].take(repeat(np.arange(len(x)))), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(white.ravel()), pa.array(np.full(k * len(x), n)), _deviations(x, n, total).take(repeat(np.arange(len(x)))),
                pa.array(np.tile(share, len(x))), pa.array(np.full(k * len(x), error)),
            ], names=names)

    names = [id, "component", "whitened", "n", "deviation", "explained", "identity_error"]
    kind = rows.schema[id].dataType.simpleString()
    return vectors.mapInArrow(run, f"`{id}` {kind}, component int, whitened double, n long, deviation decimal(38,0), explained double, identity_error double")


def _deviations(x: np.ndarray, n: int, total: np.ndarray) -> pa.Array:
    """The sum of ``(n * x - total) ** 2`` for each row, in longs where they suffice and else in Python's numbers."""
    most = n * int(np.abs(x).max(initial=0)) + max((abs(int(s)) for s in total), default=0)
    if most * most * x.shape[1] >= 1 << 63:
        x = x.astype(object)
    found = ((n * x - total.astype(x.dtype)) ** 2).sum(axis=1)
    if x.dtype == object:
        return pa.array([v if v < 10**38 else None for v in found.tolist()], pa.decimal128(38, 0))
    return pa.array(found).cast(pa.decimal128(38, 0))
