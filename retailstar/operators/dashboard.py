"""The ten dashboard analyses over the stored warehouse, and their chart series.

Each query takes ``wh``, a mapping of table name to DataFrame, and joins one
fact to one dimension.  The joins are inner and many-to-one in intent, but the
tables are taken as stored: a repeated fact row counts each time and a key
stored twice in a dimension matches twice.

Plan shape: the fact is first aggregated by its join key (partial aggregation
happens before the shuffle), then joined to the dimension and aggregated again
by the dimension attribute.  Summing per key and then summing the per-key sums
of every matching dimension row gives exactly the sum over the joined rows, so
the join sees one row per key instead of one row per fact row.  Spark
broadcasts a dimension whose files are small.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailstar.functions.columns import calendar_age_days, chart_value, month_label
from retailstar.operators.cleaning import require_not_null
from retailstar.operators.joins import join_dimension
from retailstar.schema import TOTAL

Warehouse = Mapping[str, DataFrame]


def _grouped_sum(
    fact: DataFrame, dim: DataFrame, key: str, dim_key: str, group: list[str],
    measure: str, out: str, out_type=TOTAL,
) -> DataFrame:
    per_key = fact.groupBy(key).agg(F.sum(measure).alias("_part"))
    joined = join_dimension(per_key, dim, key, dim_key, tuple(group))
    total = F.sum("_part")
    if out_type is not None:
        total = total.cast(out_type)
    return joined.groupBy(*group).agg(total.alias(out))


def sales_by_region(wh: Warehouse) -> DataFrame:
    """Total sales per region name (fact_sales joined to dim_region)."""
    return _grouped_sum(wh["fact_sales"], wh["dim_region"], "region_id", "region_id",
                        ["region"], "sales", "total_sales")


def sales_over_time(wh: Warehouse) -> DataFrame:
    """Monthly sales in calendar order (fact_sales.order_date joined to dim_date)."""
    res = _grouped_sum(wh["fact_sales"], wh["dim_date"], "order_date", "date_id",
                       ["year", "month"], "sales", "total_sales")
    return res.orderBy("year", "month")


def sales_by_category(wh: Warehouse) -> DataFrame:
    """Total sales per product category (fact_sales joined to dim_product)."""
    return _grouped_sum(wh["fact_sales"], wh["dim_product"], "product_id", "product_id",
                        ["category"], "sales", "total_sales")


def quantity_by_segment(wh: Warehouse) -> DataFrame:
    """Units per customer segment (fact_customer_behavior joined to dim_customer)."""
    return _grouped_sum(wh["fact_customer_behavior"], wh["dim_customer"], "customer_id",
                        "customer_id", ["segment"], "quantity", "total_quantity",
                        out_type="bigint")


def profit_over_time(wh: Warehouse) -> DataFrame:
    """Monthly profit in calendar order (fact_customer_behavior joined to dim_date)."""
    res = _grouped_sum(wh["fact_customer_behavior"], wh["dim_date"], "date_id", "date_id",
                       ["year", "month"], "profit", "total_profit")
    return res.orderBy("year", "month")


def sales_by_ship_mode(wh: Warehouse) -> DataFrame:
    """Total sales per ship mode (fact_shipping joined to dim_shipmode)."""
    return _grouped_sum(wh["fact_shipping"], wh["dim_shipmode"], "ship_mode_id",
                        "ship_mode_id", ["ship_mode"], "sales", "total_sales")


def purchase_value_by_segment(wh: Warehouse) -> DataFrame:
    """Total sales per customer segment (fact_customer_behavior joined to dim_customer)."""
    return _grouped_sum(wh["fact_customer_behavior"], wh["dim_customer"], "customer_id",
                        "customer_id", ["segment"], "sales", "total_purchase_value")


def product_totals(wh: Warehouse) -> DataFrame:
    """Total sales per product name; products that share a name pool together."""
    return _grouped_sum(wh["fact_sales"], wh["dim_product"], "product_id", "product_id",
                        ["product_name"], "sales", "total_sales")


def top_k(df: DataFrame, measure: str, k: int, tie_break: str) -> DataFrame:
    """The ``k`` rows with the largest ``measure``, a NULL ranking above every number; ties by ``tie_break``."""
    return df.orderBy(F.desc_nulls_first(measure), F.asc(tie_break)).limit(k)


def top_products(wh: Warehouse, k: int = 10) -> DataFrame:
    """The ``k`` product names with the largest total sales."""
    return top_k(product_totals(wh), "total_sales", k, "product_name")


def top_products_with_ties(wh: Warehouse, k: int = 10) -> DataFrame:
    """The names with the ``k`` largest total sales and every name tied at the last place; NULL ranks highest."""
    totals = product_totals(wh)
    # The least total among the first k; NULL when all of them are NULL, and then no number ranks.
    least = top_k(totals, "total_sales", k, "product_name").agg(F.min("total_sales")).scalar()
    return totals.where(F.col("total_sales").isNull() | (F.col("total_sales") >= least))


def delivery_ages(fact_shipping: DataFrame) -> DataFrame:
    """Shipping rows with both dates, with their calendar delivery age in days."""
    rows = require_not_null(fact_shipping, ["order_date", "ship_date"])
    return rows.withColumn("delivery_days", calendar_age_days("ship_date", "order_date"))


def _grouped_mean(fact: DataFrame, dim: DataFrame, value: Column, out: str) -> DataFrame:
    per_key = fact.groupBy("ship_mode_id").agg(
        F.sum(value).alias("_sum"), F.count(value).alias("_n")
    )
    joined = join_dimension(per_key, dim, "ship_mode_id", "ship_mode_id", ("ship_mode",))
    mean = F.sum("_sum").cast("double") / F.sum("_n")
    return joined.groupBy("ship_mode").agg(mean.alias(out))


def avg_delivery_time_by_ship_mode(wh: Warehouse) -> DataFrame:
    """Mean calendar delivery age in days per ship mode, over shipping rows with both dates."""
    ages = delivery_ages(wh["fact_shipping"])
    return _grouped_mean(ages, wh["dim_shipmode"], F.col("delivery_days"), "avg_delivery_time")


def avg_profit_by_ship_mode(wh: Warehouse) -> DataFrame:
    """Mean profit per ship mode over shipping rows with a profit; modes without one are absent."""
    rows = require_not_null(wh["fact_shipping"], ["profit"])
    return _grouped_mean(rows, wh["dim_shipmode"], F.col("profit"), "avg_profit")


# Series name, query, label columns, value column, ordered result?
SERIES = [
    ("region", sales_by_region, ["region"], "total_sales", False),
    ("time", sales_over_time, ["year", "month"], "total_sales", True),
    ("category", sales_by_category, ["category"], "total_sales", False),
    ("customer_segment", quantity_by_segment, ["segment"], "total_quantity", False),
    ("profit_time", profit_over_time, ["year", "month"], "total_profit", True),
    ("ship_mode", sales_by_ship_mode, ["ship_mode"], "total_sales", False),
    ("purchase_value", purchase_value_by_segment, ["segment"], "total_purchase_value", False),
    ("product", top_products, ["product_name"], "total_sales", True),
    ("delivery_time", avg_delivery_time_by_ship_mode, ["ship_mode"], "avg_delivery_time", False),
    ("profit_by_shipmode", avg_profit_by_ship_mode, ["ship_mode"], "avg_profit", False),
]


def _series(name: str, result: DataFrame, label_cols: list[str], value_col: str,
            ordered: bool) -> DataFrame:
    if len(label_cols) == 2:
        label = month_label(*label_cols)
    else:
        label = F.coalesce(F.col(label_cols[0]).cast("string"), F.lit("None"))
    shaped = result.select(
        F.lit(name).alias("series"),
        label.alias("label"),
        chart_value(value_col).alias("value"),
        *[F.col(c).alias(f"_o{i}") for i, c in enumerate(label_cols)],
        F.col(value_col).alias("_v"),
    )
    if name == "product":
        order = [F.desc_nulls_first("_v"), F.asc("_o0")]
    elif ordered:
        order = [F.col(f"_o{i}") for i in range(len(label_cols))]
    else:
        order = [F.col("label")]
    # Results are aggregated and small; the window orders rows within one series.
    w = Window.partitionBy("series").orderBy(*order)
    return shaped.select("series", F.row_number().over(w).alias("position"), "label", "value")


def dashboard_series(wh: Warehouse) -> DataFrame:
    """Label and value series of all ten queries: ``series, position, label, value``.

    Labels are the group text, or ``YYYY-MM`` for the monthly series; values are
    doubles with NULL shown as 0.0.  Positions follow the query order for the
    ordered series and the label order for the others.
    """
    parts = [_series(n, q(wh), cols, v, o) for n, q, cols, v, o in SERIES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
