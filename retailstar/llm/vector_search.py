"""Exact search for the largest inner products, by an index of pivots and distances.

Every vector is keyed by its nearest pivot and its distance from it, and the index is sorted by these keys, so a run
of it is an annulus around a pivot.  By the triangle inequality, a query as far from that pivot as it is can't be
nearer to the annulus than the difference of the distances, which bounds its inner products there.

A query is first compared with the annulus it lies in.  That gives it a score to beat.  Then it expands through the
annuli of each part of the index, the most promising first, and stops where the bounds fall below its score.
Queries and index meet in blocks: each task takes one part of the index and one group of queries.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailstar.llm.sequences import sample
from retailstar.llm.vectors import inner_products, matrix, packed, whole_vectors
from retailstar.sources.warehouse import run_folder

PIVOTS = 64
"""Vectors taken as pivots, at most: a sample of fixed size.  It changes how much is skipped, not the results."""
ANNULUS, BLOCK, GROUP = 1024, 8192, 1 << 16
"""Vectors in an annulus, in a row of the index or of queries, and queries in a group, at most."""
AT_ONCE = 256
"""Queries compared with an annulus at once."""
SLACK = 1e-6
"""Relative error allowed in distances."""


def _distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    x, pivots = x.astype(float), pivots.astype(float)
    squares = (x * x).sum(axis=1)[:, None] + (pivots * pivots).sum(axis=1) - 2 * x @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def _best(query: np.ndarray, id: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` highest scores of each query, ties to the smaller id."""
    order = np.lexsort([id, -score, query])
    query, id, score = query[order], id[order], score[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    return query[place < k], id[place < k], score[place < k]


def expand(queries: np.ndarray, own: np.ndarray, least: np.ndarray, x: np.ndarray, id: np.ndarray, key: np.ndarray, pivots: np.ndarray, k: int):
    """(query, id, score) of what may be among the best ``k`` of each query, in a sorted part of the index.

    ``own`` holds the queries' ids and ``least`` the scores they have to reach.  ``key`` holds pivot and distance of each ``x``.
    """
    cuts = np.flatnonzero(np.diff(key[0])) + 1
    starts = np.unique(np.concatenate([np.arange(0, len(x), ANNULUS), cuts]))
    ends = np.append(starts[1:], len(x))
    squares, norms = np.maximum.reduceat((x.astype(float) ** 2).sum(axis=1), starts), (queries.astype(float) ** 2).sum(axis=1)
    away = _distances(queries, pivots)[:, key[0][starts].astype(int)]
    gap = np.maximum(np.maximum(away - key[1][ends - 1], key[1][starts] - away) - SLACK * (1 + away), 0)
    bound = (norms[:, None] + squares - gap**2) / 2 * (1 + SLACK) + 1
    found = []
    for at in range(0, len(queries), AT_ONCE):
        some = np.arange(at, min(at + AT_ONCE, len(queries)))
        best = (np.empty(0, np.int64),) * 3
        reach = least[some].astype(float)
        for ring in np.argsort(-(bound[some] - reach[:, None]).max(axis=0), kind="stable"):
            open_ = np.flatnonzero(bound[some, ring] >= reach)
            if not len(open_):
                continue
            a, b = starts[ring], ends[ring]
            scores = inner_products(queries[some[open_]], x[a:b])
            scores[own[some[open_]][:, None] == id[a:b]] = -np.inf if scores.dtype.kind == "f" else np.iinfo(np.int64).min
            limit = np.maximum(np.partition(scores, -k, axis=1)[:, -k], reach[open_]) if b - a > k else np.maximum(scores.min(axis=1), reach[open_])
            row, place = np.nonzero((scores >= limit[:, None]) & (own[some[open_]][:, None] != id[a:b]))
            best = _best(np.append(best[0], some[open_][row]), np.append(best[1], id[a:b][place]), np.append(best[2], scores[row, place].astype(np.int64)), k)
            full = np.flatnonzero(np.bincount(best[0] - at, minlength=len(some)) == k)
            last = np.searchsorted(best[0], full + at, side="right") - 1
            reach[full] = np.maximum(reach[full], best[2][last])
        found.append(best)
    return tuple(np.concatenate(part) for part in zip(*found)) if found else (np.empty(0, np.int64),) * 3


def search(rows: DataFrame, queries: Column, id: str = "vec_id", vector: str = "embedding", k: int = 5) -> DataFrame:
    """The ``k`` rows with the highest inner products for each row where ``queries`` holds, itself excepted.

    Columns: ``query_id``, ``rank`` (from 1), ``id`` and ``score``.  Components become whole numbers (``floor(256 * c)``),
    so scores are exact; ties go to the smaller id.  Ids are whole numbers.  Rows with a null vector, or with null or
    non-finite components, take no part; a query has fewer results where there are fewer other rows.
    """
    spark, folder = rows.sparkSession, run_folder(spark=rows.sparkSession, job="vector-index")
    vectors, length = whole_vectors(rows, id, vector, F.coalesce(queries, F.lit(False)).alias("query"))
    some = vectors.select("_id", "x")
    some = sample(some, F.xxhash64("_id"), PIVOTS).toArrow().combine_chunks() if length else None
    pivots = np.unique(matrix(some["x"].combine_chunks(), length), axis=0) if some else np.zeros((1, length), np.int64)

    def keys(batches):
        for batch in batches:
            far = _distances(matrix(batch["x"], length), pivots)
            pivot = far.argmin(axis=1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(pivot.astype(np.int32)), pa.array(far[np.arange(len(far)), pivot])], names=[*batch.schema.names, "pivot", "distance"])

    # Equal vectors have equal keys; the id keeps them from meeting in one task.
    order = ["pivot", "distance", "_id"]
    keyed = vectors.select(F.col("_id").cast("long"), "x", "query").mapInArrow(keys, "_id long, x array<long>, query boolean, pivot int, distance double")
    keyed.repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(f"{folder}/keyed")
    index = spark.read.parquet(f"{folder}/keyed")

    def pack(batches):
        """Rows of up to ``BLOCK`` vectors, and with each the queries among them with the scores they reach there."""
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                part = batch.slice(at, BLOCK)
                x, ids, key = matrix(part["x"], length), part["_id"].to_numpy(), np.stack([part["pivot"].to_numpy(), part["distance"].to_numpy()])
                asked = np.flatnonzero(part["query"].to_numpy(zero_copy_only=False))
                least = np.full(len(asked), np.iinfo(np.int64).min)
                query, _, score = expand(x[asked], ids[asked], least, x, ids, key, pivots, k)
                full = np.flatnonzero(np.bincount(query, minlength=len(asked)) == k)
                least[full] = score[np.searchsorted(query, full, side="right") - 1]
                for who, floors in ((slice(None), None), (asked, least)):
                    if len(ids[who]):
                        data, width = packed(x[who])
                        yield pa.RecordBatch.from_arrays([
                            pa.array([floors is not None]), pa.array([len(ids[who])]), pa.array([ids[who].tobytes()]), pa.array([data]), pa.array([width]),
                            pa.array([key.tobytes() if floors is None else floors.tobytes()])], names=["query", "n", "ids", "x", "width", "more"])

    index.mapInArrow(pack, "query boolean, n long, ids binary, x binary, width long, more binary").write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")

    def merge(batches):
        """Rows of queries joined to rows of up to ``BLOCK``."""
        for batch in batches:
            ends = np.cumsum(batch["n"].to_numpy())
            for run in np.split(np.arange(len(batch)), np.flatnonzero(np.diff(ends // BLOCK)) + 1):
                row = {c: [batch[c][int(i)].as_py() for i in run] for c in batch.schema.names}
                data, width = packed(np.concatenate([np.frombuffer(x, f"<i{w}") for x, w in zip(row["x"], row["width"])]))
                yield pa.RecordBatch.from_arrays([pa.array([b"".join(row["ids"])]), pa.array([data]), pa.array([width]), pa.array([b"".join(row["more"])])], names=asked_names)

    asked_names = ["q_ids", "q_x", "q_width", "q_more"]
    asked = blocks.filter("query").drop("query").mapInArrow(merge, "q_ids binary, q_x binary, q_width long, q_more binary")
    sizes = {r.query: r.n for r in blocks.groupBy("query").agg(F.sum("n").alias("n")).collect()}
    parts, groups = math.ceil(math.sqrt(sizes.get(False, 0) / ANNULUS)), math.ceil(sizes.get(True, 0) / GROUP)

    def dealt(side: DataFrame, ids: str, own: str, places: int, other: str, copies: int) -> DataFrame:
        """Give each row a place on its own axis, and a copy of it for each place on the other axis."""
        return side.withColumn(own, F.pmod(F.xxhash64(ids), F.lit(max(places, 1)))).withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(copies, 1) - 1).cast("long"))))

    shelves = dealt(blocks.filter("not query").select("ids", "x", "width", "more"), "ids", "part", parts, "group", groups)
    asked = dealt(asked, "q_ids", "group", groups, "part", parts)

    def compare(batches):
        read = lambda row, prefix: np.frombuffer(row[f"{prefix}x"], f"<i{row[f'{prefix}width']}").reshape(-1, length)
        for batch in batches:
            for i in range(len(batch)):
                row = {c: batch[c][i].as_py() for c in batch.schema.names}
                own, ids = np.frombuffer(row["q_ids"], np.int64), np.frombuffer(row["ids"], np.int64)
                query, id, score = expand(
                    read(row, "q_"), own, np.frombuffer(row["q_more"], np.int64), read(row, ""), ids, np.frombuffer(row["more"]).reshape(2, -1), pivots, k)
                yield pa.RecordBatch.from_arrays([pa.array(own[query]), pa.array(id), pa.array(score)], names=["query_id", "id", "score"])

    pairs = shelves.join(asked, ["part", "group"]).drop("part", "group").mapInArrow(compare, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return pairs.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id), "score")
