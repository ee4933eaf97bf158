"""Bring a stored warehouse under its declared keys."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.operators.keys import first_per_key
from retailstar.schema import FOREIGN_KEYS, TABLES, primary_key
from retailstar.sources.warehouse import Warehouse


def with_broken_keys(rows: DataFrame, name: str, stored: Mapping[str, DataFrame]) -> DataFrame:
    """Add ``broken_keys``: the foreign key columns whose non-NULL value has no dimension row."""
    broken = []
    for fact, column, dim, key in FOREIGN_KEYS:
        if fact == name:
            known = stored[dim].select(F.col(key).alias(column)).distinct().withColumn(f"_{column}", F.lit(True))
            rows = rows.join(known, column, "left")
            broken.append(F.when(F.col(column).isNotNull() & F.col(f"_{column}").isNull(), F.lit(column)))
    keys = F.array_compact(F.array(*broken)) if broken else F.array().cast("array<string>")
    return rows.withColumn("broken_keys", keys)


def repair_warehouse(
    spark: SparkSession, stored: Mapping[str, DataFrame], repaired: Warehouse, quarantine: str
) -> DataFrame:
    """Write ``stored`` to ``repaired`` with one row per primary key and no fact row without its dimension rows.

    Of rows that repeat a key the first in column order stays.  Fact rows with a foreign key absent from
    its dimension go to ``<quarantine>/<table>`` with all their columns and ``broken_keys``.  Returns
    ``table_name, rows_before, repeats_removed, quarantined, rows_after``.
    """
    counts = []
    for name in TABLES:
        rows, key = stored[name], primary_key(name)
        # Ordered by every column, so both writes below see the same row of a repeated key.
        single = with_broken_keys(first_per_key(rows, [key], rows.columns), name, stored)
        repaired.append(name, single.where(F.size("broken_keys") == 0))
        moved = 0
        if any(fact == name for fact, *_ in FOREIGN_KEYS):
            path = f"{quarantine}/{name}"
            single.where(F.size("broken_keys") > 0).select(*rows.columns, "broken_keys").write.parquet(path)
            moved = spark.read.parquet(path).count()
        before, after = rows.count(), repaired.count(name)
        counts.append((name, before, before - moved - after, moved, after))
    return spark.createDataFrame(
        counts, "table_name string, rows_before bigint, repeats_removed bigint, quarantined bigint, rows_after bigint")
