"""Connected components of links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """(``id``, ``component``) for each id that occurs in ``links`` (``a``, ``b``): the smallest id it can reach.

    Each round gives every id the smallest label among its neighbours' and then the label of that
    label, so chains shorten by half or more.  Labels are aggregated before they are shuffled, so an
    id with very many links is no burden.  Each round is written to the checkpoint folder.
    """
    edges = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    labels = edges.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("least"))
    labels = labels.select("id", F.least("id", "least").alias("label")).checkpoint()
    while True:
        near = edges.join(labels, edges.b == labels.id).groupBy("a").agg(F.min("label").alias("near"))
        closer = labels.join(near, labels.id == near.a).select("id", "label", F.least("label", "near").alias("next"))
        jumps = labels.select(F.col("id").alias("next"), F.col("label").alias("jump"))
        moved = closer.join(jumps, "next").select("id", F.col("jump").alias("next"), "label").checkpoint()
        changed = not moved.filter("next <> label").isEmpty()
        labels = moved.select("id", F.col("next").alias("label"))
        if not changed:
            return labels.withColumnRenamed("label", "component")
