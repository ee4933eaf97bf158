"""Dashboard totals that every load brings up to date from the rows it adds.

The totals are stored as partial sums: one row per load, total and fact key, such as the sales of one product.  A load
appends the sums of its own fact rows and nothing stored is read again.  Adding up the sums of all loads and joining the
dimensions gives the dashboard, and leaving out later loads gives the dashboard of any earlier day.  A fact row counts
from the load that has both it and its dimension row, so a dimension row that comes late brings older facts in.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailstar.functions.columns import calendar_age_days, chart_value, month_label
from retailstar.operators.cleaning import clean_lines
from retailstar.operators.keys import insert_if_absent
from retailstar.operators.star import SOURCE_ORDER, first_lines, star_tables
from retailstar.plans.etl import drop_day
from retailstar.schema import DIMENSIONS, FACTS, TOTAL, primary_key
from retailstar.sources.warehouse import Warehouse, run_folder

# The load of everything that was stored before the first one; it sorts before every other.
BEFORE = ""
TOTALS_SCHEMA = "load string, fact string, fact_key string, measure string, key string, total decimal(28,4), n bigint"
TOP_PRODUCTS = 10


@dataclass(frozen=True)
class Series:
    """One chart: a measure of a fact summed (or averaged) by a label of the dimension that its key points to."""

    name: str
    fact: str
    key: str
    measure: str
    dimension: str
    label: str
    mean: bool = False
    top: int | None = None


SERIES = [
    Series("region", "fact_sales", "region_id", "sales", "dim_region", "region"),
    Series("time", "fact_sales", "order_date", "sales", "dim_date", "month"),
    Series("category", "fact_sales", "product_id", "sales", "dim_product", "category"),
    Series("customer_segment", "fact_customer_behavior", "customer_id", "quantity", "dim_customer", "segment"),
    Series("profit_time", "fact_customer_behavior", "date_id", "profit", "dim_date", "month"),
    Series("ship_mode", "fact_shipping", "ship_mode_id", "sales", "dim_shipmode", "ship_mode"),
    Series("purchase_value", "fact_customer_behavior", "customer_id", "sales", "dim_customer", "segment"),
    Series("product", "fact_sales", "product_id", "sales", "dim_product", "product_name", top=TOP_PRODUCTS),
    Series("delivery_time", "fact_shipping", "ship_mode_id", "delivery_days", "dim_shipmode", "ship_mode", mean=True),
    Series("profit_by_shipmode", "fact_shipping", "ship_mode_id", "profit", "dim_shipmode", "ship_mode", mean=True),
]


def partial_sums(fact: str, rows: DataFrame, load: str | Column = "load") -> DataFrame:
    """The sums of fact rows by load and key, for every total that the dashboard needs of this fact."""
    if fact == "fact_shipping":
        rows = rows.withColumn("delivery_days", calendar_age_days("ship_date", "order_date"))
    wanted = sorted({(s.key, s.measure) for s in SERIES if s.fact == fact})
    values = F.array(*[
        F.struct(F.lit(key).alias("fact_key"), F.lit(measure).alias("measure"), F.col(key).cast("string").alias("key"), F.col(measure).cast("decimal(18,4)").alias("value"))
        for key, measure in wanted])
    loads = F.col(load) if isinstance(load, str) else load
    return rows.select(loads.alias("load"), F.inline(values)).groupBy("load", F.lit(fact).alias("fact"), "fact_key", "measure", "key").agg(
        F.sum("value").cast(TOTAL).alias("total"), F.count("value").alias("n"))


def _labels(series: Series, rows: DataFrame) -> DataFrame:
    label = month_label("year", "month") if series.label == "month" else F.coalesce(F.col(series.label), F.lit("None"))
    return rows.select("load", F.col(primary_key(series.dimension)).cast("string").alias("key"), label.alias("label"))


def series_after_loads(totals: DataFrame, dimensions: Mapping[str, DataFrame], loads: Sequence[str]) -> DataFrame:
    """The ten series as they stood after each of ``loads``: ``load, series, label, value``.

    ``totals`` holds the partial sums of all loads, and ``dimensions`` the dimension rows, each with the ``load`` that
    brought it.  Repeated dimension rows count each time, as in a join.  There must be few enough loads for a list.
    """
    parts = []
    for s in SERIES:
        own = totals.where((F.col("fact") == s.fact) & (F.col("fact_key") == s.key) & (F.col("measure") == s.measure))
        # A NULL key names nothing, so the join drops it.
        joined = own.join(_labels(s, dimensions[s.dimension]).withColumnRenamed("load", "_since"), "key")
        changes = joined.groupBy("label", F.greatest("load", "_since").alias("since")).agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
        by_load = Window.partitionBy("label").orderBy("since")
        until = changes.select(
            "label", "since", F.lead("since").over(by_load).alias("until"),
            F.sum("total").over(by_load).alias("total"), F.sum("n").over(by_load).alias("n"))
        shown = F.filter(F.array(*map(F.lit, loads)), lambda m: (m >= F.col("since")) & (F.col("until").isNull() | (m < F.col("until"))))
        rows = until.withColumn("load", F.explode(shown))
        if s.mean:
            rows = rows.where("n > 0").withColumn("total", F.col("total").cast("double") / F.col("n"))
        if s.top:
            best = Window.partitionBy("load").orderBy(F.desc_nulls_first("total"), "label")
            rows = rows.withColumn("_place", F.row_number().over(best)).where(F.col("_place") <= s.top)
        parts.append(rows.select("load", F.lit(s.name).alias("series"), "label", chart_value("total").alias("value")))
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out


def load_history(spark: SparkSession, raw: DataFrame, wh: Warehouse, load: Column) -> DataFrame:
    """Load ``raw`` into ``wh`` in ascending ``load``, keep the totals current, and return the series after each load.

    Every load appends only keys that no earlier one stored, and a key's row comes from its first line in the first
    load that has it.  So the new rows of all loads are found in one pass and appended together, dimensions first, each
    with its load; the stored tables and totals are those of loading one after another.
    """
    folder = run_folder(spark, "loads")
    order = ["load", *SOURCE_ORDER]
    loads = sorted(r.load for r in raw.select(load.alias("load")).distinct().collect() if r.load is not None)
    if not loads:
        return spark.createDataFrame([], "load string, series string, label string, value double")
    lines = clean_lines(raw).withColumn("load", load).persist(StorageLevel.MEMORY_AND_DISK)
    first = first_lines(lines, order).persist(StorageLevel.MEMORY_AND_DISK)
    sums = f"{folder}/totals"

    def add(name: str) -> None:
        """Append the new rows of one table and, for a fact, their sums."""
        if name in FACTS:
            partial_sums(name, wh.table(name), F.lit(BEFORE)).write.parquet(f"{sums}/{name}")
        insert_if_absent(batch[name], wh.table(name), [primary_key(name)]).write.parquet(f"{folder}/{name}")
        new = spark.read.parquet(f"{folder}/{name}")
        if name in FACTS:
            partial_sums(name, new).write.mode("append").parquet(f"{sums}/{name}")
        else:
            wh.table(name).withColumn("load", F.lit(BEFORE)).write.parquet(f"{folder}/{name}_before")
        wh.append(name, new)

    try:
        first.count()  # fills both caches before the tables are written at the same time
        wh.create()
        batch = star_tables(lines, first, order, keep=["load"])
        for names in (DIMENSIONS, FACTS):
            with ThreadPoolExecutor(max_workers=len(names)) as pool:
                list(pool.map(add, names))
    finally:
        first.unpersist()
        lines.unpersist()
    totals = spark.read.schema(TOTALS_SCHEMA).parquet(*[f"{sums}/{name}" for name in FACTS])
    dimensions = {name: spark.read.parquet(f"{folder}/{name}_before").unionByName(spark.read.parquet(f"{folder}/{name}")) for name in DIMENSIONS}
    return series_after_loads(totals, dimensions, loads)


def monthly_history(spark: SparkSession, raw: DataFrame, wh: Warehouse) -> DataFrame:
    """Load the drop files month by month, by the day in their names, and return what the dashboard showed after each month."""
    return load_history(spark, raw, wh, F.date_format(drop_day(), "yyyy-MM")).withColumnRenamed("load", "load_month")
