"""Joins of facts to dimensions.

Dimensions carry no broadcast hint: Spark broadcasts a side whose files are small and shuffles any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_dimension(
    fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str | None = None,
    dim_cols: tuple[str, ...] = (),
) -> DataFrame:
    """Inner join of a fact to a dimension on one key, keeping the fact columns and ``dim_cols``."""
    dim_key = dim_key or fact_key
    side = dim.select(F.col(dim_key).alias("_dim_key"), *dim_cols)
    joined = fact.join(side, fact[fact_key] == side["_dim_key"], "inner")
    return joined.drop("_dim_key")
