"""Sets of products that are bought together again and again."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.sources.warehouse import keep_rows

# A basket's products are cut to those frequent beside a set where these are at most so many; a longer list costs more than it saves.
CUT_TO = 256


def product_sets(baskets: DataFrame, least_orders: int = 3, least_products: int = 3) -> DataFrame:
    """``products`` (in order) and ``orders`` of each set that at least ``least_orders`` baskets hold.

    ``baskets`` has each ``order_id`` and ``product_id`` once.  A set is left out if a further product lies in
    every basket that holds it; the larger set stands for it.  Each round adds one product to the sets of the
    round before, and with it all others that those baskets share.  A set is only taken where the added
    product comes before all others that it brings, so every set is reached once, and the many smaller
    sets within a large one are never listed.

    Products and sets are numbers until the end.  Of a basket that holds a set, only the products that may still
    join the set are kept, and none if no product can be added.
    """
    spark = baskets.sparkSession
    often = baskets.groupBy("product_id").count().filter(F.col("count") >= least_orders)
    names = keep_rows(often.select("product_id", F.monotonically_increasing_id().alias("item")), "product_numbers")
    orders = baskets.join(names, "product_id").groupBy("order_id").agg(F.collect_list("item").alias("items"))
    orders = keep_rows(orders.filter(F.size("items") >= least_products).select("items"), "baskets")
    total = orders.count()
    everywhere = orders.select(F.explode("items").alias("item")).groupBy("item").count().filter(F.col("count") == total)
    shared = [r.item for r in everywhere.collect()]  # no more than the smallest basket holds
    sets = spark.createDataFrame([(0, shared, total)], "set long, products array<long>, orders long")
    found = [sets]
    # One row per set and basket that holds it, with the basket's other products; only those after ``last`` may be added.
    held = orders.select(F.lit(0).cast("long").alias("set"), F.lit(-1).cast("long").alias("last"), F.array_except("items", F.lit(shared).cast("array<long>")).alias("items"))
    while not held.isEmpty():
        grown = held.select("set", "items", F.explode(F.filter("items", lambda x: x > F.col("last"))).alias("added"))
        counts = grown.select("set", "added", F.explode("items").alias("item")).groupBy("set", "added", "item").agg(F.count(F.lit(1)).alias("n"))
        # The added product lies in all baskets of the larger set, so its count is the highest.
        larger = counts.filter(F.col("n") >= least_orders).groupBy("set", "added").agg(
            F.max("n").alias("orders"), F.collect_list(F.struct("item", "n")).alias("beside"))
        larger = larger.select(
            "set", "added", "orders", F.expr("transform(filter(beside, x -> x.n = orders), x -> x.item)").alias("brought"),
            F.expr("transform(filter(beside, x -> x.n < orders), x -> x.item)").alias("others"))
        larger = keep_rows(larger.filter(F.array_min("brought") == F.col("added")).withColumn("larger", F.monotonically_increasing_id()), "product_sets")
        sets = keep_rows(larger.join(sets.select("set", "products"), "set").select(
            F.col("larger").alias("set"), F.concat("products", "brought").alias("products"), "orders"), "product_sets")
        found.append(sets)
        # A set can only grow by products that lie beside it in enough baskets.
        open_sets = larger.filter(F.exists("others", lambda x: x > F.col("added"))).select(
            "set", "added", "larger", "brought", F.when(F.size("others") <= CUT_TO, F.col("others")).alias("others"))
        rest = F.when(F.col("others").isNull(), F.array_except("items", "brought")).otherwise(F.array_intersect("items", "others"))
        held = grown.join(open_sets, ["set", "added"]).select(F.col("larger").alias("set"), F.col("added").alias("last"), rest.alias("items"))
        held = keep_rows(held.filter(F.exists("items", lambda x: x > F.col("last"))), "baskets")
    large = [
        f.filter((F.size("products") >= least_products) & (F.col("orders") >= least_orders)).withColumn("round", F.lit(i))
        for i, f in enumerate(found)
    ]
    named = reduce(DataFrame.union, large).select("round", "set", "orders", F.explode("products").alias("item")).join(names, "item")
    return named.groupBy("round", "set", "orders").agg(F.sort_array(F.collect_list("product_id")).alias("products")).select("products", "orders")
