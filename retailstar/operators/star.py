"""Dimensions and facts of the star schema, built from clean lines.

Every builder takes the clean lines (see :func:`retailstar.operators.cleaning.clean_lines`)
and the columns that give their source order.  Dimensions keep the attributes of
the first line that mentions a key and draw on all clean lines; each fact keeps
only the first clean line of each order.  All text keys and attributes are
stored as warehouse text, so a missing value is the text 'nan'.  ``keep`` names
ordering columns to carry along, such as the load that first brought a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailstar.functions.columns import warehouse_text, weekday_name
from retailstar.operators.keys import distinct_rows, first_per_key
from retailstar.schema import FACTS, LINE_ID, WAREHOUSE_SCHEMAS

# Default source order of clean lines: file name, then line number.
SOURCE_ORDER: list[str] = list(LINE_ID)


def _first_by_key(
    lines: DataFrame, key: str, attrs: Sequence[str], order_by: Sequence[str | Column], keep: Sequence[str] = ()
) -> DataFrame:
    order_cols = [c for c in order_by if isinstance(c, str)]
    cols = [warehouse_text(c).alias(c) for c in [key, *attrs]]
    picked = lines.select(*cols, *order_cols)
    return first_per_key(picked, [key], order_by).select(key, *attrs, *keep)


def dim_customer(lines: DataFrame, order_by: Sequence[str | Column] = SOURCE_ORDER, keep: Sequence[str] = ()) -> DataFrame:
    """One row per customer id with the name, segment, state and region of its first clean line."""
    return _first_by_key(
        lines, "customer_id", ["customer_name", "segment", "state", "region"], order_by, keep
    )


def dim_product(lines: DataFrame, order_by: Sequence[str | Column] = SOURCE_ORDER, keep: Sequence[str] = ()) -> DataFrame:
    """One row per product id with the name, category and sub-category of its first clean line."""
    return _first_by_key(
        lines, "product_id", ["product_name", "category", "sub_category"], order_by, keep
    )


def dim_region(lines: DataFrame, order_by: Sequence[str | Column] = SOURCE_ORDER, keep: Sequence[str] = ()) -> DataFrame:
    """One row per region text; country, state and city come from the first line with that region."""
    order_cols = [c for c in order_by if isinstance(c, str)]
    picked = lines.select(
        warehouse_text("region_id").alias("region_id"),
        *[warehouse_text(c).alias(c) for c in ["country", "region", "state", "city"]],
        *order_cols,
    )
    return first_per_key(picked, ["region_id"], order_by).select(
        *WAREHOUSE_SCHEMAS["dim_region"].fieldNames(), *keep
    )


def _distinct_keys(lines: DataFrame, key: str, keep: Sequence[str]) -> DataFrame:
    """The different values of ``key``, each with the first of the columns ``keep``."""
    if not keep:
        return distinct_rows(lines, [key])
    return lines.groupBy(key).agg(*[F.min(c).alias(c) for c in keep])


def date_attributes(dates: DataFrame, date_col: str = "date_id", keep: Sequence[str] = ()) -> DataFrame:
    """Year, month, quarter and full weekday name of each date."""
    d = F.col(date_col)
    return dates.select(
        d.alias(date_col),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.quarter(d).alias("quarter"),
        weekday_name(d).alias("weekday"), *keep,
    )


def dim_date(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per distinct order date of the clean lines, with its calendar attributes."""
    dates = _distinct_keys(lines.where(F.col("order_date").isNotNull()), "order_date", keep)
    return date_attributes(dates.withColumnRenamed("order_date", "date_id"), keep=keep)


def dim_shipmode(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per distinct ship-mode warehouse text; the key equals the name."""
    modes = _distinct_keys(lines.withColumn("ship_mode", warehouse_text("ship_mode")), "ship_mode", keep)
    return modes.select(F.col("ship_mode").alias("ship_mode_id"), "ship_mode", *keep)


def fact_lines(lines: DataFrame, order_by: Sequence[str | Column] = SOURCE_ORDER) -> DataFrame:
    """The columns of clean lines that the facts store, and those that give the source order."""
    stored = {"order_id", *[c for t in FACTS for c in WAREHOUSE_SCHEMAS[t].fieldNames()], *[c for c in order_by if isinstance(c, str)]}
    return lines.select(*[c for c in lines.columns if c in stored])


def first_lines(lines: DataFrame, order_by: Sequence[str | Column] = SOURCE_ORDER) -> DataFrame:
    """The first clean line of each order (order id as warehouse text), whole.

    All three facts are projections of this one result, so a loader computes it
    once and reuses it.
    """
    keyed = lines.withColumn("order_id", warehouse_text("order_id"))
    return first_per_key(keyed, ["order_id"], order_by)


def _fact_columns(first: DataFrame, table: str, renames: dict[str, str], keep: Sequence[str] = ()) -> DataFrame:
    text_keys = {"order_id", "customer_id", "product_id", "region_id", "ship_mode_id"}
    cols = []
    for name in WAREHOUSE_SCHEMAS[table].fieldNames():
        src = renames.get(name, name)
        c = warehouse_text(src) if name in text_keys else F.col(src)
        cols.append(c.alias(name))
    return first.select(*cols, *keep)


def fact_customer_behavior(first: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Customer-behaviour fact from the first line of each order; date_id is the order date."""
    return _fact_columns(first, "fact_customer_behavior", {"date_id": "order_date"}, keep)


def fact_sales(first: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Sales fact from the first line of each order."""
    return _fact_columns(first, "fact_sales", {}, keep)


def fact_shipping(first: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Shipping fact from the first line of each order (no quantity)."""
    return _fact_columns(first, "fact_shipping", {}, keep)


def star_tables(lines: DataFrame, first: DataFrame | None = None,
                order_by: Sequence[str | Column] = SOURCE_ORDER, keep: Sequence[str] = ()) -> dict[str, DataFrame]:
    """All eight tables as lazy DataFrames, dimensions first.

    Pass ``first`` (the result of :func:`first_lines`, typically persisted) to
    share it between the three facts.
    """
    first = first if first is not None else first_lines(lines, order_by)
    return {
        "dim_customer": dim_customer(lines, order_by, keep),
        "dim_product": dim_product(lines, order_by, keep),
        "dim_date": dim_date(lines, keep),
        "dim_region": dim_region(lines, order_by, keep),
        "dim_shipmode": dim_shipmode(lines, keep),
        "fact_customer_behavior": fact_customer_behavior(first, keep),
        "fact_sales": fact_sales(first, keep),
        "fact_shipping": fact_shipping(first, keep),
    }
