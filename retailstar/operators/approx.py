"""Approximate analytics for large tables: sketches instead of exact distinct counts and sorts.

* distinct customers per month use HyperLogLog++ (``approx_count_distinct``),
  whose partial sketches merge across tasks without shuffling customer ids;
* delivery-age quantiles use ``percentile_approx`` (a mergeable quantile
  summary) with rank error 1/accuracy;
* the top products use double instead of exact decimal arithmetic.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailstar.functions.columns import warehouse_text
from retailstar.operators import cleaning
from retailstar.operators.dashboard import delivery_ages
from retailstar.operators.joins import join_dimension

Warehouse = Mapping[str, DataFrame]
# Size of a stored customer summary as a power of two: about 0.4% standard error in at most 64 KiB.
SKETCH_BUCKETS = 16


def approx_distinct_customers_by_month(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers (warehouse text) per order month of the clean lines."""
    lines = cleaning.clean_lines(raw)
    return lines.groupBy(
        F.year("order_date").alias("year"), F.month("order_date").alias("month")
    ).agg(
        F.approx_count_distinct(warehouse_text("customer_id"), rsd).cast("double").alias(
            "customers_estimate")
    )


def approx_delivery_time_quantiles(wh: Warehouse, accuracy: int = 10_000) -> DataFrame:
    """Estimated median and 90th percentile of delivery age per ship mode.

    Each returned value is one of the ages of that mode, with rank error at most
    1/``accuracy`` of the mode's row count.
    """
    ages = delivery_ages(wh["fact_shipping"]).select("ship_mode_id", "delivery_days")
    joined = join_dimension(ages, wh["dim_shipmode"], "ship_mode_id", "ship_mode_id",
                            ("ship_mode",))
    q = F.percentile_approx("delivery_days", [0.5, 0.9], accuracy)
    return joined.groupBy("ship_mode").agg(q.alias("_q")).select(
        "ship_mode", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_top_products(wh: Warehouse, k: int = 10) -> DataFrame:
    """Estimated ``k`` best-selling product names with estimated totals (double arithmetic).

    Names whose sales are all NULL are left out.
    """
    per_product = wh["fact_sales"].groupBy("product_id").agg(
        F.sum(F.col("sales").cast("double")).alias("_part"))
    joined = join_dimension(per_product, wh["dim_product"], "product_id", "product_id",
                            ("product_name",))
    totals = joined.groupBy("product_name").agg(F.sum("_part").alias("total_sales_estimate"))
    return totals.where(F.col("total_sales_estimate").isNotNull()).orderBy(
        F.desc("total_sales_estimate"), F.asc("product_name")).limit(k)


def customer_sketches(lines: DataFrame, buckets: int = SKETCH_BUCKETS) -> DataFrame:
    """One small summary of the buying customers for each order month (``month``, ``customers``), to be stored.

    Summaries of one month from several loads may be stored next to each other: they are merged when read.
    """
    month = F.date_format("order_date", "yyyy-MM").alias("month")
    return lines.groupBy(month).agg(F.hll_sketch_agg(warehouse_text("customer_id"), buckets).alias("customers"))


def distinct_customers(sketches: DataFrame) -> DataFrame:
    """Estimated distinct customers of every period from one stored month to another, from the summaries alone.

    Each first month takes in the later ones one by one, so a period costs one merge.
    """
    months = sketches.groupBy("month").agg(F.hll_union_agg("customers").alias("customers"))
    every = months.agg(F.collect_list("month")).scalar()  # there are few months
    periods = months.withColumn("from_month", F.explode(every)).where(F.col("from_month") <= F.col("month"))
    merged = F.hll_union_agg("customers").over(Window.partitionBy("from_month").orderBy("month"))
    return periods.select("from_month", F.col("month").alias("to_month"), F.hll_sketch_estimate(merged).cast("double").alias("customers_estimate"))
