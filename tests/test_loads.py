"""Load properties on the odd tables (repeats, nulls, duplicate keys): reruns, prefixes, keys, totals."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from expected_tables import data_dir
from retailstar.operators import audits, dashboard
from retailstar.plans import etl, jobs
from retailstar.schema import TABLES
from retailstar.sources.warehouse import Warehouse


def rows_of(wh):
    return {t: sorted(map(tuple, wh.table(t).collect()), key=str) for t in TABLES}


@pytest.fixture(scope="module")
def raw(spark):
    return jobs.order_lines(spark, data_dir("odd"))


@pytest.fixture(scope="module")
def built(spark, raw):
    wh = Warehouse(spark, os.path.join(tempfile.mkdtemp(prefix="load-"), "warehouse"))
    etl.build_warehouse(spark, raw, wh.root)
    return wh


def test_keys_hold_after_build(built):
    t = built.tables()
    assert audits.primary_key_violations(t).count() == 0
    assert audits.foreign_key_violations(t).count() == 0
    ids = [set(r[0] for r in t[f].select("order_id").collect()) for f in
           ["fact_customer_behavior", "fact_sales", "fact_shipping"]]
    assert ids[0] == ids[1] == ids[2]


def test_rerun_adds_nothing(spark, raw, built):
    before = rows_of(built)
    stats = etl.refresh_warehouse(spark, raw, built).collect()
    assert all(r.rows_added == 0 for r in stats)
    assert rows_of(built) == before


def test_prefix_then_rest_equals_one_load(spark, raw, built):
    files = sorted(r.src_file for r in raw.select("src_file").distinct().collect())
    cut = files[len(files) // 3]
    wh = Warehouse(spark, os.path.join(tempfile.mkdtemp(prefix="prefix-"), "warehouse"))
    etl.refresh_warehouse(spark, raw.where(F.col("src_file") < cut), wh)
    etl.refresh_warehouse(spark, raw.where(F.col("src_file") >= cut), wh)
    assert rows_of(wh) == rows_of(built)


def test_incremental_runs_in_chunks_equal_one_load(spark, raw, built):
    root = tempfile.mkdtemp(prefix="incr-")
    wh = Warehouse(spark, os.path.join(root, "warehouse"))
    ledger = os.path.join(root, "ledger")
    loaded = []
    while (n := etl.ingest_new_files(spark, raw, wh, ledger, max_files=400)) > 0:
        loaded.append(n)
    assert len(loaded) >= 2
    assert rows_of(wh) == rows_of(built)
    assert etl.ingest_new_files(spark, raw, wh, ledger) == 0


def test_totals_agree_across_queries(built):
    t = built.tables()

    def total(df, col):
        return df.agg(F.sum(col)).first()[0]

    # In a built warehouse every fact row joins exactly one row of each dimension.
    one_each = t
    s1 = total(dashboard.sales_by_region(one_each), "total_sales")
    s3 = total(dashboard.sales_by_category(one_each), "total_sales")
    s6 = total(dashboard.sales_by_ship_mode(one_each), "total_sales")
    s7 = total(dashboard.purchase_value_by_segment(one_each), "total_purchase_value")
    s2 = total(dashboard.sales_over_time(one_each), "total_sales")
    direct = total(t["fact_sales"], "sales")
    assert s1 == s2 == s3 == s6 == s7 == direct


def test_replay_ends_at_build(spark, raw, built):
    replay = etl.daily_load_replay(raw).orderBy("drop_day").collect()
    assert replay[-1].total_orders == built.count("fact_sales")
    assert sum(r.new_orders for r in replay) == replay[-1].total_orders


def test_uncached_load_equals_cached(spark, raw, built):
    from retailstar.operators import cleaning

    wh = Warehouse(spark, os.path.join(tempfile.mkdtemp(prefix="uncached-"), "warehouse"))
    etl.load_batch(wh, cleaning.clean_lines(raw), cache_lines=False)
    assert rows_of(wh) == rows_of(built)
    stats = etl.load_batch(wh, cleaning.clean_lines(raw), cache_lines=False)
    assert all(added == 0 for _, _, added, _ in stats)


def test_facts_shuffle_only_what_they_store(spark, raw, built, monkeypatch):
    from retailstar.operators import cleaning, star

    shuffled = []

    def first_lines(lines, order_by):
        shuffled.extend(lines.columns)
        return star.first_lines(lines, order_by)

    monkeypatch.setattr(etl, "first_lines", first_lines)
    wh = Warehouse(spark, os.path.join(tempfile.mkdtemp(prefix="narrow-"), "warehouse"))
    etl.load_batch(wh, cleaning.clean_lines(raw))
    assert sorted(shuffled) == sorted([
        "src_file", "line_no", "order_id", "customer_id", "product_id", "region_id", "ship_mode_id",
        "order_date", "ship_date", "sales", "quantity", "discount", "profit"])
    assert rows_of(wh) == rows_of(built)
