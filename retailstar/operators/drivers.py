"""What drove each month's change in sales.

Lines are first summed by month and all attributes, which leaves far fewer rows than lines.  Each step then sums the
changes of every combination of attributes at once and sets the largest aside, for all months side by side.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.functions.columns import warehouse_text
from retailstar.schema import TOTAL
from retailstar.sources.warehouse import run_folder

ATTRIBUTES = ["region", "state", "segment", "category", "sub_category", "ship_mode"]
PARTS = 5


def monthly_changes(lines: DataFrame, attributes: list[str] = ATTRIBUTES) -> DataFrame:
    """Change in sales from the month before (``month``, the attributes, ``change``), for months where both have lines."""
    first = F.trunc("order_date", "month").alias("month")
    sums = lines.groupBy(first, *[warehouse_text(a).alias(a) for a in attributes]).agg(F.coalesce(F.sum("sales"), F.lit(0)).cast(TOTAL).alias("sales"))
    months = lines.select(first).distinct()
    both = months.join(months.select(F.add_months("month", 1).alias("month")), "month")  # few rows
    sides = F.array(F.struct("month", F.col("sales").alias("change")), F.struct(F.add_months("month", 1).alias("month"), (-F.col("sales")).cast(TOTAL).alias("change")))
    return sums.select(*attributes, F.inline(sides)).join(both, "month", "left_semi").groupBy("month", *attributes).agg(F.sum("change").cast(TOTAL).alias("change"))


def change_drivers(changes: DataFrame, attributes: list[str] = ATTRIBUTES, parts: int = PARTS) -> DataFrame:
    """The slices of each month with the largest changes, one after another, and what is left as part 0.

    A slice fixes one or more attributes; NULL stands for any value.  After each part its rows are set aside.  Ties go to
    the slice that fixes fewest attributes, then to the first by its attributes, fixed ones first.  A month has fewer
    parts if no other slice has changed.  The parts of a month add up to its whole change.
    """
    spark, folder = changes.sparkSession, run_folder(changes.sparkSession, "drivers")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    left = stored(changes, "changes0")
    slices = [["month", *some] for size in range(1, len(attributes) + 1) for some in combinations(attributes, size)]
    months, found = left.select("month").distinct(), []
    for part in range(1, parts + 1):
        sums = left.groupingSets(slices, "month", *attributes).agg(F.sum("change").cast(TOTAL).alias("change")).where("change <> 0")
        fixed = reduce(lambda a, b: a + b, [F.col(a).isNotNull().cast("int") for a in attributes])
        order = [(-F.abs("change")).alias("size"), fixed.alias("fixed"), *[c for a in attributes for c in (F.col(a).isNull().alias(f"no_{a}"), F.col(a))]]
        best = stored(sums.groupBy("month").agg(F.min(F.struct(*order, "change")).alias("best")).select("month", *[f"best.{a}" for a in attributes], "best.change"), f"part{part}")
        found.append(best.select("month", F.lit(part).alias("part"), *attributes, "change"))
        taken = best.select("month", *[F.col(a).alias(f"_{a}") for a in attributes])
        inside = reduce(lambda a, b: a & b, [taken[f"_{a}"].isNull() | (taken[f"_{a}"] == left[a]) for a in attributes])
        left = stored(left.join(taken, (left["month"] == taken["month"]) & inside, "left_anti"), f"changes{part}")
    rest = months.join(left.groupBy("month").agg(F.sum("change").alias("change")), "month", "left").select(
        "month", F.lit(0).alias("part"), *[F.lit(None).cast("string").alias(a) for a in attributes], F.coalesce("change", F.lit(0)).cast(TOTAL).alias("change"))
    return reduce(DataFrame.union, found, rest).withColumn("month", F.date_format("month", "yyyy-MM"))
