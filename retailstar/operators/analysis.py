"""Analyses beyond the dashboard: full sales with subtotals, customer scores and product pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailstar.functions.columns import warehouse_text
from retailstar.operators.cleaning import clean_lines
from retailstar.sources.warehouse import keep_rows, scratch_root

# Value ranges in which customers are ranked side by side, and the score scale.
RANK_RANGES = 200
TOP_SCORE = 5


def current_lines(clean: DataFrame) -> DataFrame:
    """Clean lines with copies and replaced lines removed.

    A line read twice (same file and line number) stays once.  Lines of one order and product stay only
    from the last file that holds any of them; lines missing either id all stay.
    """
    # Shuffled before copies are looked for, so that a task holds one part of the shuffle and not a whole file split.
    lines = clean.repartition("src_file", "line_no").dropDuplicates(["src_file", "line_no"])
    # Lines without an id are each a group of their own, so that they do not meet in one task.
    alone = F.when(F.col("order_id").isNull() | F.col("product_id").isNull(),
                   F.concat_ws(":", "src_file", "line_no"))
    same = Window.partitionBy("order_id", "product_id", "_alone")
    latest = lines.withColumn("_alone", alone).withColumn("_last", F.max("src_file").over(same))
    return latest.where(F.col("src_file") == F.col("_last")).drop("_alone", "_last")


def current_sales_report(raw: DataFrame) -> DataFrame:
    """Orders, quantity, sales and profit by region, category and month, with every subtotal.

    A NULL region, category or month stands for all its values.  Orders are first summed one by one, so the
    subtotals are taken over orders rather than lines.
    """
    group = ["region", "category", "month"]
    lines = current_lines(clean_lines(raw)).withColumns({
        "region": warehouse_text("region"), "category": warehouse_text("category"),
        "month": F.date_format("order_date", "yyyy-MM"),
    })
    measures = ["quantity", "sales", "profit"]
    per_order = lines.groupBy(*group, "order_id").agg(*[F.sum(m).alias(m) for m in measures])
    return per_order.cube(*group).agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("quantity").alias("quantity"),
        *[F.sum(m).cast("decimal(28,4)").alias(m) for m in ("sales", "profit")],
    )


def _score(customers: DataFrame, value: str) -> Column:
    """Score 1 to 5 of ``value``: 1 + the whole part of 5 * (customers strictly below) / (all customers).

    Equal values are counted together, then ranked within value ranges of about equal size, so no task
    sorts all customers.  What is left is the smallest value of each score.
    """
    counts = customers.groupBy(F.col(value).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    cuts = counts.agg(F.percentile_approx("value", [i / RANK_RANGES for i in range(1, RANK_RANGES)]))
    ranged = counts.withColumn("cuts", cuts.scalar()).select(
        "value", "n", F.size(F.filter("cuts", lambda c: c < F.col("value"))).alias("range"))
    totals = ranged.groupBy("range").agg(F.sum("n").alias("in_range"))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    offsets = totals.select(
        "range", F.coalesce(F.sum("in_range").over(earlier), F.lit(0)).alias("before"),
        F.sum("in_range").over(Window.partitionBy()).alias("customers"))
    lower = Window.partitionBy("range").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    below = F.col("before") + F.coalesce(F.sum("n").over(lower), F.lit(0))
    scored = ranged.join(offsets, "range").select(
        "value", (1 + F.floor(TOP_SCORE * below / F.col("customers"))).cast("int").alias("score"))
    steps = scored.groupBy("score").agg(F.min("value").alias("least"))
    return steps.agg(F.collect_list(F.struct("least", "score"))).scalar()


def customer_value_scores(fact_customer_behavior: DataFrame) -> DataFrame:
    """Last order, number of orders and purchase value per customer, each scored from 1 (lowest) to 5.

    Repeated rows of an order count once; customers with equal values get equal scores.  The totals are
    stored once and read for each score.
    """
    scratch_root(fact_customer_behavior.sparkSession)
    orders = fact_customer_behavior.select("customer_id", "order_id", "date_id", "sales").distinct()
    customers = orders.groupBy("customer_id").agg(
        F.max("date_id").alias("last_order"),
        F.count_distinct("order_id").alias("orders"),
        F.sum(F.coalesce("sales", F.lit(0).cast("decimal(18,4)"))).alias("purchase_value"),
    ).checkpoint()
    scores = {"recency": "last_order", "frequency": "orders", "monetary": "purchase_value"}
    out = customers.withColumns({f"_{name}": _score(customers, value) for name, value in scores.items()})
    reached = {
        # The highest score whose least value the customer reaches.
        name: F.expr(f"array_max(transform(filter(_{name}, step -> step.least <= {value}), step -> step.score))")
        for name, value in scores.items()
    }
    return out.withColumns(reached).select("customer_id", "last_order", "orders", "purchase_value", *scores)


def baskets(raw: DataFrame) -> DataFrame:
    """The different products (``product_id``) of each ``order_id`` over all its clean lines, stored once."""
    return keep_rows(clean_lines(raw).select("order_id", "product_id").dropna().distinct(), "baskets")


def products_bought_together(raw: DataFrame) -> DataFrame:
    """Pairs of products that share an order, in how many orders, and how much more often than by chance.

    An order's products are taken from all its clean lines and count once.  ``lift`` is the number of shared
    orders over the number expected if both products were bought independently.
    """
    bought = baskets(raw)
    first, second = (bought.withColumnRenamed("product_id", name) for name in ("product_a", "product_b"))
    pairs = (
        first.join(second, "order_id").where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
    )
    sold = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    total = bought.agg(F.count_distinct("order_id")).scalar()
    return (
        pairs.join(sold.toDF("product_a", "_a"), "product_a").join(sold.toDF("product_b", "_b"), "product_b")
        .select("product_a", "product_b", "orders",
                (F.col("orders").cast("double") * total / (F.col("_a").cast("double") * F.col("_b"))).alias("lift"))
    )
