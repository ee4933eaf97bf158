"""Reports on the raw lines and checks of the stored warehouse.

Line reports explain what cleaning and first-line selection do to the source;
warehouse checks find breaches of the keys the schema declares but Parquet
does not enforce.  All of them are aggregations or joins that run distributed;
where a check only needs a few columns, only those are read.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.functions.columns import (
    calendar_age_days,
    null_if_missing,
    parse_mdy_date,
    warehouse_text,
)
from retailstar.operators import cleaning
from retailstar.operators.keys import foreign_key_violations as fk_violations
from retailstar.operators.keys import primary_key_violations as pk_violations
from retailstar.operators.star import date_attributes, fact_sales, first_lines
from retailstar.schema import ATTRIBUTE_FIELDS, FACTS, FOREIGN_KEYS, TABLES, primary_key

Warehouse = Mapping[str, DataFrame]


# ---------------------------------------------------------------- raw lines


def rejection_flags(raw: DataFrame) -> DataFrame:
    """Raw lines with boolean fault columns and the ``reasons`` list, computed from the raw text."""
    flags = raw.withColumns(
        {
            "invalid_order_date": parse_mdy_date("order_date").isNull(),
            "invalid_ship_date": parse_mdy_date("ship_date").isNull(),
            "missing_region": null_if_missing("region").isNull(),
        }
    )
    reasons = F.array_compact(
        F.array(*[F.when(F.col(r), F.lit(r)) for r in cleaning.REJECTION_REASONS])
    )
    return flags.withColumn("reasons", reasons)


def quarantine_lines(raw: DataFrame) -> DataFrame:
    """Every raw line that cleaning drops, all raw fields kept, with the list of reasons."""
    flagged = rejection_flags(raw)
    return flagged.where(F.size("reasons") > 0).drop(*cleaning.REJECTION_REASONS)


def rejection_summary_by_file(raw: DataFrame) -> DataFrame:
    """Per source file: lines read, lines with each fault, and clean lines."""
    flagged = rejection_flags(raw.select("src_file", "order_date", "ship_date", "region"))
    counts = [F.count(F.when(F.col(r), F.lit(1))).alias(r) for r in cleaning.REJECTION_REASONS]
    return flagged.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("lines"),
        *counts,
        F.count(F.when(F.size("reasons") == 0, F.lit(1))).alias("clean_lines"),
    )


def rejection_counts(raw: DataFrame) -> DataFrame:
    """Lines per fault, and clean lines, as ``reason, lines``; reasons with no lines give 0."""
    flagged = rejection_flags(raw.select("order_date", "ship_date", "region"))
    totals = flagged.agg(
        *[F.count(F.when(F.col(r), F.lit(1))).alias(r) for r in cleaning.REJECTION_REASONS],
        F.count(F.when(F.size("reasons") == 0, F.lit(1))).alias("clean"),
    )
    names = cleaning.REJECTION_REASONS + ["clean"]
    stacked = F.explode(F.array(*[F.struct(F.lit(n).alias("reason"), F.col(n).alias("lines"))
                                  for n in names]))
    return totals.select(stacked.alias("r")).select("r.reason", "r.lines")


def duplicate_lines(raw: DataFrame) -> DataFrame:
    """Raw rows that occur two or more times, identical in every column: ``src_file, line_no, copies``.

    Candidates are found first by counting rows per (file, line) on just those
    two columns; only candidate rows are then grouped on every column.
    """
    repeated = (
        raw.groupBy("src_file", "line_no").count().where(F.col("count") > 1).select("src_file", "line_no")
    )
    candidates = raw.join(repeated, ["src_file", "line_no"], "left_semi")
    whole = candidates.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))
    return whole.where(F.col("copies") > 1).select("src_file", "line_no", "copies")


def _keyed_clean(raw: DataFrame, keep=()) -> DataFrame:
    return cleaning.clean_lines(raw, keep).withColumn("order_id", warehouse_text("order_id"))


def orders_across_files(raw: DataFrame) -> DataFrame:
    """Orders whose clean lines lie in two or more source files, with the first and last file."""
    lines = _keyed_clean(raw)
    per_order = lines.groupBy("order_id").agg(
        F.countDistinct("src_file").alias("files"),
        F.min("src_file").alias("first_file"),
        F.max("src_file").alias("last_file"),
    )
    return per_order.where(F.col("files") >= 2)


def discarded_order_lines(raw: DataFrame) -> DataFrame:
    """Per order with two or more clean lines: the lines the facts drop and their sales.

    One aggregation per order: the first line is the minimum of
    (file, line, sales), so the discarded sales are the sum minus the first
    line's sales, NULL when no discarded line has a sales value.
    """
    lines = _keyed_clean(raw)
    per_order = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("clean_lines"),
        F.sum("sales").alias("_sum"),
        F.count("sales").alias("_n"),
        F.min(F.struct("src_file", "line_no", "sales")).alias("_first"),
    )
    first_sales = F.col("_first.sales")
    others = F.col("_n") - F.when(first_sales.isNotNull(), 1).otherwise(0)
    discarded = F.when(others > 0, F.col("_sum") - F.coalesce(first_sales, F.lit(0)))
    return per_order.where(F.col("clean_lines") >= 2).select(
        "order_id",
        "clean_lines",
        (F.col("clean_lines") - 1).alias("discarded_lines"),
        discarded.cast("decimal(28,4)").alias("discarded_sales"),
    )


def late_lines(raw: DataFrame, max_days: int = 30) -> DataFrame:
    """Clean lines received more than ``max_days`` days after their order date."""
    lines = _keyed_clean(raw, keep=("received_at",))
    days_late = F.datediff(F.to_date("received_at"), F.col("order_date"))
    return lines.select("src_file", "line_no", "order_id", "order_date",
                        days_late.cast("int").alias("days_late")).where(
        F.col("days_late") > max_days
    )


def ignored_corrections(stored_sales: DataFrame, raw: DataFrame) -> DataFrame:
    """Orders whose new first line differs from the stored sales fact in any column.

    NULL compares equal only to NULL.  Returns ``order_id, stored_sales, line_sales``.
    """
    new = fact_sales(first_lines(cleaning.clean_lines(raw)))
    cols = [c for c in new.columns if c != "order_id"]
    s = stored_sales.select("order_id", *[F.col(c).alias(f"s_{c}") for c in cols])
    joined = new.join(s, "order_id", "inner")
    same = F.lit(True)
    for c in cols:
        same = same & F.col(c).eqNullSafe(F.col(f"s_{c}"))
    return (
        joined.where(~same)
        .select("order_id", F.col("s_sales").alias("stored_sales"), F.col("sales").alias("line_sales"))
        .dropDuplicates(["order_id"])
    )


def attribute_drift(raw: DataFrame) -> DataFrame:
    """Customers and products whose clean lines carry two or more attribute tuples."""
    fields = ["customer_id", "customer_name", "segment", "state", "region",
              "product_id", "product_name", "category", "sub_category"]
    lines = cleaning.clean_lines(raw).select(*[warehouse_text(c).alias(c) for c in fields])
    specs = [
        ("customer", "customer_id", ["customer_name", "segment", "state", "region"]),
        ("product", "product_id", ["product_name", "category", "sub_category"]),
    ]
    parts = []
    for dim, key, attrs in specs:
        variants = lines.groupBy(F.col(key).alias("key")).agg(
            F.countDistinct(*attrs).alias("variants")
        )
        parts.append(variants.where(F.col("variants") >= 2).select(
            F.lit(dim).alias("dimension"), "key", "variants"))
    return parts[0].unionByName(parts[1])


def stringified_lines(raw: DataFrame) -> DataFrame:
    """Clean lines with every text attribute as warehouse text (missing becomes 'nan')."""
    lines = cleaning.clean_lines(raw)
    return cleaning.stringify(lines, ATTRIBUTE_FIELDS).select("src_file", "line_no", *ATTRIBUTE_FIELDS)


def region_counts(raw: DataFrame) -> DataFrame:
    """Clean lines per region text, after filling missing regions with 'Unknown'."""
    lines = cleaning.fill_default(cleaning.clean_lines(raw))
    return lines.groupBy("region").agg(F.count(F.lit(1)).alias("lines"))


def customer_tuples(raw: DataFrame) -> DataFrame:
    """Distinct customer attribute tuples over the clean lines, as warehouse text."""
    cols = ["customer_id", "customer_name", "segment", "state", "region"]
    lines = cleaning.clean_lines(raw)
    return lines.select(*[warehouse_text(c).alias(c) for c in cols]).distinct()


def hot_keys(raw: DataFrame, min_share: float = 0.01,
             columns: tuple[str, ...] = ("customer_id", "product_id", "order_id")) -> DataFrame:
    """Keys that hold at least ``min_share`` of all clean lines, per key column (as warehouse text).

    These are the keys that make one task of a load or a join much larger than
    the others.  Counting is a partial aggregation per key, so a hot key is
    already collapsed to one row per task before the shuffle.  Columns:
    ``key_column, key, lines, share``.
    """
    lines = cleaning.clean_lines(raw).select(*[warehouse_text(c).alias(c) for c in columns])
    total = lines.count()
    parts = []
    for c in columns:
        counts = lines.groupBy(F.col(c).alias("key")).agg(F.count(F.lit(1)).alias("lines"))
        parts.append(counts.where(F.col("lines") >= F.lit(min_share * total)).select(
            F.lit(c).alias("key_column"), "key", "lines",
            (F.col("lines") / F.lit(total)).alias("share")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- stored warehouse


def primary_key_violations(wh: Warehouse) -> DataFrame:
    """Per table: key values that are NULL or held by several rows (``table_name, key_value, rows``)."""
    parts = [
        pk_violations(wh[t], primary_key(t)).select(F.lit(t).alias("table_name"), "key_value", "rows")
        for t in TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def foreign_key_violations(wh: Warehouse) -> DataFrame:
    """Fact key values with no dimension row (``fact_table, fk_column, value, rows``)."""
    parts = [
        fk_violations(wh[fact], col, wh[dim], pk).select(
            F.lit(fact).alias("fact_table"), F.lit(col).alias("fk_column"), "value", "rows")
        for fact, col, dim, pk in FOREIGN_KEYS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def integrity_audit(wh: Warehouse) -> DataFrame:
    """Violations per check: ``pk:TABLE`` for eight primary keys and ``fk:TABLE.COLUMN`` for nine foreign keys."""
    pk = primary_key_violations(wh).groupBy(
        F.concat(F.lit("pk:"), F.col("table_name")).alias("check_name")
    ).agg(F.sum("rows").alias("violations"))
    fk = foreign_key_violations(wh).groupBy(
        F.concat(F.lit("fk:"), F.col("fact_table"), F.lit("."), F.col("fk_column")).alias("check_name")
    ).agg(F.sum("rows").alias("violations"))
    names = [f"pk:{t}" for t in TABLES] + [f"fk:{f}.{c}" for f, c, _, _ in FOREIGN_KEYS]
    spark = wh[TABLES[0]].sparkSession
    checks = spark.createDataFrame([(n,) for n in names], "check_name string")
    found = pk.unionByName(fk)
    return checks.join(found, "check_name", "left").select(
        "check_name", F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations")
    )


def fact_consistency(wh: Warehouse) -> DataFrame:
    """Orders present in some of the three facts but not all, with a presence flag per fact."""
    flags = {"fact_customer_behavior": "in_customer_behavior", "fact_sales": "in_sales",
             "fact_shipping": "in_shipping"}
    tagged = None
    for t in FACTS:
        part = wh[t].select("order_id").distinct().select(
            "order_id", *[F.lit(t == other).alias(flags[other]) for other in FACTS])
        tagged = part if tagged is None else tagged.unionByName(part)
    per_order = tagged.groupBy("order_id").agg(*[F.max(f).alias(f) for f in flags.values()])
    all_three = F.col("in_customer_behavior") & F.col("in_sales") & F.col("in_shipping")
    return per_order.where(~all_three)


def product_name_collisions(dim_product: DataFrame) -> DataFrame:
    """Product names held by two or more distinct product ids."""
    per_name = dim_product.groupBy("product_name").agg(
        F.countDistinct("product_id").alias("product_ids"))
    return per_name.where(F.col("product_ids") >= 2)


def sales_star_join(wh: Warehouse) -> DataFrame:
    """Sales fact rows joined to customer, product, region and date dimensions (inner, exact)."""
    f = wh["fact_sales"]
    cust = wh["dim_customer"].select("customer_id", "customer_name", "segment")
    prod = wh["dim_product"].select("product_id", "product_name", "category")
    reg = wh["dim_region"].select("region_id", "region")
    dates = wh["dim_date"].select(F.col("date_id").alias("order_date"), "year", "month")
    joined = f.join(reg, "region_id").join(dates, "order_date").join(cust, "customer_id").join(
        prod, "product_id")
    return joined.select("order_id", "customer_name", "segment", "product_name", "category",
                         "region", "year", "month", "sales", "quantity", "profit")


def order_date_attributes(fact: DataFrame) -> DataFrame:
    """Calendar attributes of every distinct order date of a fact."""
    dates = fact.where(F.col("order_date").isNotNull()).select("order_date").distinct()
    return date_attributes(dates, "order_date")


def delivery_age_per_order(fact_shipping: DataFrame) -> DataFrame:
    """Calendar delivery age in days of each shipping row (NULL when a date is missing)."""
    return fact_shipping.select(
        "order_id", "ship_mode_id",
        calendar_age_days("ship_date", "order_date").alias("delivery_days"))


def complete_shipping_rows(fact_shipping: DataFrame) -> DataFrame:
    """Shipping rows with both an order date and a ship date."""
    return cleaning.require_not_null(fact_shipping, ["order_date", "ship_date"])
