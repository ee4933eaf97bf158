"""Physical plans: no Python UDFs, no cartesian products, pruned scans, first-row limits before shuffles."""

from __future__ import annotations

import pytest

from expected_tables import data_dir
from retailstar.operators.analysis import current_lines
from retailstar.operators.cleaning import clean_lines
from retailstar.plans import jobs

LIGHT_JOBS = [
    "sales_by_region", "sales_over_time", "sales_by_category", "quantity_by_segment",
    "profit_over_time", "sales_by_ship_mode", "purchase_value_by_segment", "top_products",
    "avg_delivery_time_by_ship_mode", "avg_profit_by_ship_mode", "dashboard_series",
    "sales_star_join", "warehouse_integrity_audit", "fact_consistency_check",
    "dim_customer_from_lines", "dim_region_from_lines", "fact_sales_from_lines",
    "discarded_order_lines", "orders_across_files", "attribute_drift_report",
    "duplicate_line_report", "ignored_corrections", "rejection_summary_by_file",
    "approx_distinct_customers_by_month", "approx_delivery_time_quantiles", "daily_load_replay",
]
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "FlatMapGroupsInPandas", "MapInPandas"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LIGHT_JOBS)
def test_no_python_or_cartesian_operators(spark, name):
    text = plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for op in FORBIDDEN:
        assert op not in text, f"{name} plans {op}"


def test_first_line_per_key_is_limited_before_the_shuffle(spark):
    df = jobs.dim_customer_from_lines(spark, data_dir("sf0.001"))
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in text


def test_dashboard_scan_reads_only_needed_columns(spark):
    df = jobs.sales_by_region(spark, data_dir("sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<region_id:string,sales:decimal(18,4)>" in text


def test_fact_is_aggregated_before_the_dimension_join(spark):
    df = jobs.sales_by_category(spark, data_dir("sf0.001"))
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    first_join = min(text.find("Join"), len(text))
    assert "HashAggregate" in text[first_join:], "fact side is not aggregated below the join"


def test_raw_lines_are_not_shuffled_to_be_cleaned(spark):
    text = plan_text(jobs.normalize_missing_tokens(spark, data_dir("sf0.001")))
    assert "RoundRobinPartitioning" not in text and "Exchange" not in text


def test_copies_are_looked_for_after_the_shuffle(spark):
    """So that no task sorts a whole file split of lines."""
    text = plan_text(current_lines(clean_lines(jobs.order_lines(spark, data_dir("sf0.001")))))
    scan_side = text[text.rindex("Exchange hashpartitioning(src_file"):]
    assert "Aggregate" not in scan_side
