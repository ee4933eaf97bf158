"""Totals kept current by loads equal fresh dashboard queries after every load."""

from __future__ import annotations

from pyspark.sql import functions as F

from expected_tables import data_dir
from retailstar.operators.dashboard import dashboard_series
from retailstar.plans import etl, jobs
from retailstar.plans.dashboard_totals import load_history
from retailstar.schema import TABLES
from retailstar.sources.warehouse import Warehouse


def rounded(rows):
    return sorted((r.series, r.label, round(r.value, 5)) for r in rows)


def test_equals_fresh_queries_after_each_load(spark, tmp_path):
    tables = data_dir("odd")
    raw = jobs.order_lines(spark, tables)
    load = F.when(F.col("src_file") < "drop_2021-06", "1").when(F.col("src_file") < "drop_2021-07", "2").when(F.col("src_file") >= "drop_2024-06", "3")
    raw = raw.where(load.isNotNull())
    # Without some dimension rows, which only the second load brings back for facts stored before.
    stored = jobs.stored(spark, tables)
    stored["dim_customer"] = stored["dim_customer"].where("customer_id <> 'OS-00000000'")
    stored["dim_product"] = stored["dim_product"].where(F.xxhash64("product_id") % 2 == 0)
    one, many = Warehouse(spark, str(tmp_path / "one")), Warehouse(spark, str(tmp_path / "many"))
    one.seed(stored), many.seed(stored)
    shown = load_history(spark, raw, many, load).collect()
    for number in "123":
        etl.refresh_warehouse(spark, raw.where(load == number), one)
        assert rounded(r for r in shown if r.load == number) == rounded(dashboard_series(one.tables()).collect())
    for name in TABLES:
        assert one.table(name).exceptAll(many.table(name)).count() == 0 and one.count(name) == many.count(name)


def test_nothing_to_load(spark, tmp_path):
    raw = jobs.order_lines(spark, data_dir("sf0.001")).limit(0)
    assert load_history(spark, raw, Warehouse(spark, str(tmp_path)), F.lit("1")).count() == 0
