"""Keyed operators: first row per key, insert-if-absent, and key integrity checks.

Loads are insert-only: a key that is already stored is never updated, and among
new rows the earliest one (in source order) wins.  In Spark this is a
``row_number`` window filtered to 1, which the optimizer turns into a
``WindowGroupLimit`` on both sides of the shuffle, so a hot key is cut to one
row per map task before it is exchanged, followed by a left anti join against
the stored keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Largest number of distinct batch keys broadcast to filter a stored key column.
KEY_BROADCAST_MAX_ROWS = 1_000_000


def distinct_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct rows over a projection (partial aggregation before the shuffle)."""
    return df.select(*cols).distinct()


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
) -> DataFrame:
    """The earliest whole row per key, by ``order_by``.

    ``order_by`` must be unique within a key, or rows tied on it must be equal,
    for the result to be deterministic.  The whole row is kept together; taking
    ``first`` per column would mix lines.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def insert_if_absent(
    batch: DataFrame,
    existing: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column] | None = None,
) -> DataFrame:
    """Rows of ``batch`` whose key does not occur in ``existing``.

    With ``order_by`` the batch is first cut to its earliest row per key;
    without it the batch must already hold one row per key (see
    :func:`first_per_key`).  Only the key columns of ``existing`` are read.
    Stored rows always win, so running the same batch twice adds nothing the
    second time.

    When the batch holds few keys (at most ``KEY_BROADCAST_MAX_ROWS`` different
    ones, which are counted first), the batch keys are
    broadcast to filter the stored key column before the anti join, so a daily
    load does not shuffle every stored key.
    """
    if order_by is not None:
        batch = first_per_key(batch, keys, order_by)
    stored = existing.select(*keys)
    batch_keys = batch.select(*keys).distinct()
    if batch_keys.count() <= KEY_BROADCAST_MAX_ROWS:
        # A batch much smaller than the stored table (a daily load): filter the stored
        # key column map-side against the broadcast batch keys, so it is never shuffled.
        stored = stored.join(F.broadcast(batch_keys), on=list(keys), how="left_semi")
    return batch.join(stored.distinct(), on=list(keys), how="left_anti")


def primary_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Key values that are NULL or held by several rows, with how many rows hold them.

    Columns: ``key_value`` (text; dates as yyyy-MM-dd) and ``rows``.
    """
    counts = df.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.where(F.col("_key").isNull() | (F.col("rows") > 1)).select(
        F.col("_key").cast("string").alias("key_value"), "rows"
    )


def foreign_key_violations(fact: DataFrame, fk: str, dim: DataFrame, pk: str) -> DataFrame:
    """Non-NULL foreign key values of ``fact`` absent from ``dim[pk]``, with the number of fact rows holding each.

    The fact side is pre-aggregated to one row per value before the anti join,
    so the join shuffles distinct values rather than fact rows.
    """
    values = (
        fact.where(F.col(fk).isNotNull())
        .groupBy(F.col(fk).alias("_value"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    keys = dim.select(F.col(pk).alias("_value")).distinct()
    return values.join(keys, on="_value", how="left_anti").select(
        F.col("_value").cast("string").alias("value"), "rows"
    )
