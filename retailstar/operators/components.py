"""Connected components of links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.sources.warehouse import run_folder


def _to_least(links: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) with the smallest ``b`` of each ``a`` as ``least``.  The sums are small, so a very common id can be split."""
    return links.join(links.groupBy("a").agg(F.min("b").alias("least")), "a")


def components(links: DataFrame) -> DataFrame:
    """(``id``, ``component``) for each id that occurs in ``links`` (``a``, ``b``): the smallest id it can reach.

    Each round links the larger neighbours of every id with its smallest one, and then the smaller neighbours.  That
    halves long chains about every round, and ends when each id is linked with the smallest of its component alone.
    Every round is written to the checkpoint folder, so lost executors cost no more than the current one.
    """
    spark, folder = links.sparkSession, run_folder(links.sparkSession, "components")
    ordered = lambda rows, a, b: rows.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b").distinct()
    edges, before, round_ = ordered(links, "a", "b"), None, 0
    while True:
        edges.write.parquet(f"{folder}/{round_}")
        edges = spark.read.parquet(f"{folder}/{round_}")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        before, round_ = now, round_ + 1
        both = edges.union(edges.select("b", "a"))
        large = _to_least(both).where("b > a").select("b", F.least("a", "least").alias("least"))
        small = _to_least(ordered(large, "b", "least"))
        edges = ordered(small.select("b", "least").union(small.select("a", "least")), "b", "least")
