"""Approximate queries stay within their stated error of exact answers computed by brute force in DuckDB."""

from __future__ import annotations

from pyspark.sql import functions as F

from expected_tables import data_dir, duck
from retailstar.operators import approx
from retailstar.operators.cleaning import clean_lines
from retailstar.plans import jobs
from retailstar.plans.reference_sql import CLEAN_LINES_CTE


def test_distinct_customers_within_five_percent(spark):
    tables = data_dir("sf0.01")
    got = {(r.year, r.month): r.customers_estimate
           for r in jobs.approx_distinct_customers_by_month(spark, tables).collect()}
    exact = dict(((y, m), n) for y, m, n in duck(tables).execute(
        f"WITH {CLEAN_LINES_CTE} SELECT year(order_date), month(order_date), "
        "count(DISTINCT coalesce(customer_id, 'nan')) FROM clean GROUP BY 1, 2").fetchall())
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


def test_delivery_quantiles_have_bounded_rank_error(spark):
    tables = data_dir("sf0.01")
    got = {r.ship_mode: (r.p50, r.p90) for r in jobs.approx_delivery_time_quantiles(spark, tables).collect()}
    ages = {}
    for mode, age in duck(tables).execute(
            "SELECT s.ship_mode, epoch(age(f.ship_date, f.order_date)) / 86400 FROM fact_shipping f "
            "JOIN dim_shipmode s ON f.ship_mode_id = s.ship_mode_id "
            "WHERE f.ship_date IS NOT NULL AND f.order_date IS NOT NULL").fetchall():
        ages.setdefault(mode, []).append(age)
    assert set(got) == set(ages)
    for mode, values in ages.items():
        n = len(values)
        for q, v in zip((0.5, 0.9), got[mode]):
            assert v in values
            assert sum(x < v for x in values) <= (q + 0.01) * n
            assert sum(x <= v for x in values) >= (q - 0.01) * n


def test_top_products_estimate(spark):
    tables = data_dir("sf0.01")
    got = {r.product_name: r.total_sales_estimate for r in jobs.approx_top_products(spark, tables).collect()}
    exact = dict(duck(tables).execute(
        "SELECT p.product_name, CAST(sum(f.sales) AS DOUBLE) FROM fact_sales f JOIN dim_product p "
        "ON f.product_id = p.product_id GROUP BY 1 HAVING sum(f.sales) IS NOT NULL").fetchall())
    assert len(got) == min(10, len(exact))
    tenth = sorted(exact.values(), reverse=True)[min(10, len(exact)) - 1]
    for name, total in exact.items():
        if total > 1.01 * tenth:
            assert name in got
    for name, est in got.items():
        assert abs(est - exact[name]) <= 0.01 * abs(exact[name])


def test_customers_of_any_period_from_stored_summaries(spark, tmp_path):
    """Also when each month's summary was stored in two parts."""
    tables = data_dir("sf0.01")
    bought = duck(tables).execute(f"WITH {CLEAN_LINES_CTE} SELECT DISTINCT strftime(order_date, '%Y-%m'), coalesce(customer_id, 'nan') FROM clean").fetchall()
    customers = {}
    for month, customer in bought:
        customers.setdefault(month, set()).add(customer)
    months = sorted(customers)
    exact = {(a, b): len(set().union(*(customers[m] for m in months[i : j + 1]))) for i, a in enumerate(months) for j, b in enumerate(months) if i <= j}
    lines = clean_lines(jobs.order_lines(spark, tables))
    for part in (0, 1):
        approx.customer_sketches(lines.where(F.col("line_no") % 2 == part)).write.mode("append").parquet(str(tmp_path / "stored"))
    for found in (approx.distinct_customers(spark.read.parquet(str(tmp_path / "stored"))), jobs.distinct_customers_any_period(spark, tables)):
        got = {(r.from_month, r.to_month): r.customers_estimate for r in found.collect()}
        assert set(got) == set(exact) and all(abs(got[k] - n) <= 0.05 * n for k, n in exact.items())
