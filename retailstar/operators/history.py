"""History of attributes: which ones held when, and which were valid on a given day.

The dimensions keep the attributes a key was first seen with.  Here each key gets one version for every run of its
order dates with equal attributes.  Lines are summed per key and day before anything is put in order, so a customer
with a tenth of all lines costs one row a day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailstar.functions.columns import warehouse_text
from retailstar.schema import TOTAL, WAREHOUSE_SCHEMAS

# Dimensions with a history; the first column of each table is its key.
HISTORIES = {name: WAREHOUSE_SCHEMAS[f"dim_{name}"].fieldNames() for name in ("customer", "product")}
ATTRIBUTES = [column for columns in HISTORIES.values() for column in columns[1:]]


def attribute_history(lines: DataFrame) -> DataFrame:
    """One row per version of a customer's or product's attributes, from clean lines.

    On each of its order dates a key has the attributes of its first clean line of that date; a version is a
    longest run of successive order dates with equal attributes.  ``valid_to`` is the day before the next version,
    NULL for the last.  ``lines`` and ``sales`` cover all of the key's lines dated within the version.
    """
    kinds = F.array(*[
        F.struct(
            F.lit(name).alias("dimension"), warehouse_text(key).alias("key"),
            F.struct(*[(warehouse_text(c) if c in columns else F.lit(None).cast("string")).alias(c) for c in ATTRIBUTES]).alias("attributes"))
        for name, (key, *columns) in HISTORIES.items()
    ])
    of_lines = lines.select(F.inline(kinds), "order_date", "src_file", "line_no", "sales")
    days = of_lines.groupBy("dimension", "key", "order_date").agg(
        F.min_by("attributes", F.struct("src_file", "line_no")).alias("attributes"), F.count(F.lit(1)).alias("lines"), F.sum("sales").alias("sales"))
    by_date = Window.partitionBy("dimension", "key").orderBy("order_date")
    before = F.lag("attributes").over(by_date)
    version = F.sum(F.when(before.isNull() | (F.col("attributes") != before), 1).otherwise(0)).over(by_date)
    versions = days.withColumn("version", version).groupBy("dimension", "key", "version").agg(
        F.min("order_date").alias("valid_from"), F.first("attributes").alias("attributes"), F.sum("lines").alias("lines"),
        F.coalesce(F.sum("sales"), F.lit(0)).cast(TOTAL).alias("sales"))
    next_from = F.lead("valid_from").over(Window.partitionBy("dimension", "key").orderBy("valid_from"))
    return versions.select("dimension", "key", "valid_from", F.date_sub(next_from, 1).alias("valid_to"), "attributes.*", "lines", "sales")


def with_valid_attributes(rows: DataFrame, history: DataFrame, dimension: str, key: str | Column, date: str | Column) -> DataFrame:
    """Add the attributes that were valid for each row's key on its date (an as-of join).

    Dates before a key's first version get that version, since nothing earlier is known; unknown keys and rows without
    a date get NULLs.  Only the different keys and dates are put in order next to the versions, however many rows have them.
    """
    columns = HISTORIES[dimension][1:]
    rows = rows.withColumns({"_key": warehouse_text(key), "_date": F.col(date) if isinstance(date, str) else date})
    versions = history.where(F.col("dimension") == dimension).select(
        F.col("key").alias("_key"), F.col("valid_from").alias("_date"), F.struct(*columns).alias("_valid"))
    asked = rows.select("_key", "_date").where("_date is not null").distinct().withColumn("_valid", F.lit(None).cast(versions.schema["_valid"].dataType))
    # At equal dates the version comes before the rows that ask for it.
    order = Window.partitionBy("_key").orderBy("_date", F.col("_valid").isNull())
    last = F.last("_valid", ignorenulls=True).over(order)
    first = F.first("_valid", ignorenulls=True).over(order.rowsBetween(0, Window.unboundedFollowing))
    found = asked.union(versions).withColumn("_found", F.coalesce(last, first)).where("_valid is null").select("_key", "_date", "_found")
    return rows.join(found, ["_key", "_date"], "left").select(
        *[F.col(f"`{c}`") for c in rows.columns if c not in ("_key", "_date")], *[F.col(f"_found.{c}").alias(f"valid_{c}") for c in columns])


def sales_by_valid_segment(lines: DataFrame) -> DataFrame:
    """Sales of clean lines by year and the segment the customer belonged to on the order date, next to the segment first seen."""
    history = attribute_history(lines)
    first = history.where(F.col("dimension") == "customer").groupBy("key").agg(F.min_by("segment", "valid_from").alias("first_segment"))
    per_day = lines.groupBy("customer_id", "order_date").agg(F.sum("sales").alias("sales"))
    dated = with_valid_attributes(per_day, history, "customer", "customer_id", "order_date").withColumn("key", warehouse_text("customer_id"))
    return dated.join(first, "key").groupBy(F.year("order_date").alias("year"), F.col("valid_segment").alias("segment"), "first_segment").agg(
        F.coalesce(F.sum("sales"), F.lit(0)).cast(TOTAL).alias("sales"))


def customer_active_periods(fact_customer_behavior: DataFrame, gap_days: int = 90) -> DataFrame:
    """Runs of each customer's order dates in which each is at most ``gap_days`` after the one before.

    Repeated rows of an order count once.  Orders are summed per customer and day before the days are put in order.
    """
    orders = fact_customer_behavior.select("customer_id", "order_id", "date_id", "sales").distinct()
    days = orders.groupBy("customer_id", "date_id").agg(F.count_distinct("order_id").alias("orders"), F.sum("sales").alias("sales"))
    by_date = Window.partitionBy("customer_id").orderBy("date_id")
    paused = F.datediff("date_id", F.lag("date_id").over(by_date)) > gap_days
    periods = days.withColumn("period", F.sum(F.when(paused, 1).otherwise(0)).over(by_date)).groupBy("customer_id", "period")
    return periods.agg(
        F.min("date_id").alias("period_start"), F.max("date_id").alias("period_end"), F.sum("orders").alias("orders"),
        F.coalesce(F.sum("sales"), F.lit(0)).cast(TOTAL).alias("purchase_value")).drop("period")
