"""Runnable jobs over a folder of tables.

Every job takes a ``SparkSession`` and ``tables``, a folder holding the raw
lines as ``order_lines.parquet`` and the stored warehouse as
``<table>.parquet``, and returns a DataFrame.  Jobs that load or stage data
write under a new run folder inside the session's checkpoint folder (see
:func:`retailstar.sources.warehouse.run_folder`) and return what they wrote,
read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailstar.operators import accounts, analysis, approx, audits, bundles, cleaning, dashboard, drivers, history, star
from retailstar.plans import dashboard_totals, etl, repair
from retailstar.operators.keys import insert_if_absent
from retailstar.schema import LINE_ID, TEXT_FIELDS
from retailstar.sources import csv as csv_io
from retailstar.sources.warehouse import Warehouse, read_snapshot, read_table, run_folder


def order_lines(spark: SparkSession, tables: str) -> DataFrame:
    """The raw order lines of a tables folder, as they are stored."""
    return spark.read.parquet(f"{tables}/order_lines.parquet")


def stored(spark: SparkSession, tables: str, *names: str) -> dict[str, DataFrame]:
    """Stored warehouse tables of a tables folder (all eight when no name is given)."""
    return read_snapshot(spark, tables, names) if names else read_snapshot(spark, tables)


def _clean(spark: SparkSession, tables: str) -> DataFrame:
    return cleaning.clean_lines(order_lines(spark, tables))


def _seeded(spark: SparkSession, tables: str, job: str) -> Warehouse:
    wh = Warehouse(spark, f"{run_folder(spark, job)}/warehouse")
    wh.seed(stored(spark, tables))
    return wh


# ---------------------------------------------------------------- cleaning


def normalize_missing_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Raw lines with every missing-value token in the text fields turned into NULL."""
    raw = order_lines(spark, tables)
    return cleaning.normalize_missing(raw).select(*LINE_ID, *TEXT_FIELDS)


def parse_line_dates(spark: SparkSession, tables: str) -> DataFrame:
    """Order and ship dates of the raw lines parsed from month/day/year text; bad ones NULL."""
    raw = order_lines(spark, tables).select(*LINE_ID, "order_date", "ship_date")
    return cleaning.parse_dates(raw)


def coerce_measures(spark: SparkSession, tables: str) -> DataFrame:
    """Sales, quantity, discount and profit texts parsed as decimal(18,4); bad ones NULL."""
    raw = order_lines(spark, tables).select(*LINE_ID, "sales", "quantity", "discount", "profit")
    return cleaning.coerce_numeric(raw)


def cast_measures(spark: SparkSession, tables: str) -> DataFrame:
    """Parsed measures in storage types: quantity truncated toward zero to an int."""
    raw = order_lines(spark, tables).select(*LINE_ID, "sales", "quantity", "discount", "profit")
    return cleaning.cast_measures(cleaning.coerce_numeric(raw))


def invalid_order_dates(spark: SparkSession, tables: str) -> DataFrame:
    """Report of raw lines whose order date is missing or invalid, before anything is dropped."""
    return cleaning.invalid_order_dates(cleaning.typed_lines(order_lines(spark, tables)))


def invalid_regions(spark: SparkSession, tables: str) -> DataFrame:
    """Report of raw lines whose region is missing, before anything is dropped."""
    return cleaning.invalid_regions(cleaning.typed_lines(order_lines(spark, tables)))


def drop_incomplete_lines(spark: SparkSession, tables: str) -> DataFrame:
    """(src_file, line_no) of the lines cleaning keeps: valid order date, ship date and region."""
    return _clean(spark, tables).select(*LINE_ID)


def transform_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Clean the lines, write both reports and stage the clean lines as UTF-8 CSV; return the staged lines."""
    folder = run_folder(spark, "transform_lines")
    etl.transform(order_lines(spark, tables), folder)
    return csv_io.read_staged_csv(spark, f"{folder}/clean_lines")


def stringify_missing_text(spark: SparkSession, tables: str) -> DataFrame:
    """Clean lines with every text attribute as the warehouse stores it ('nan' when missing)."""
    return audits.stringified_lines(order_lines(spark, tables))


def derive_line_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Region and ship-mode key columns of each clean line."""
    return _clean(spark, tables).select(*LINE_ID, "region_id", "ship_mode_id")


def fill_unknown_region(spark: SparkSession, tables: str) -> DataFrame:
    """Clean lines per region text after filling missing regions with 'Unknown'."""
    return audits.region_counts(order_lines(spark, tables))


def distinct_dimension_tuples(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct customer attribute tuples offered to the customer dimension."""
    return audits.customer_tuples(order_lines(spark, tables))


def line_rejection_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Write dropped lines with all raw fields and their reasons to a quarantine table; return it."""
    path = f"{run_folder(spark, 'quarantine')}/quarantined_lines"
    audits.quarantine_lines(order_lines(spark, tables)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("src_file", "line_no", "order_id", "reasons")


def rejection_summary_by_file(spark: SparkSession, tables: str) -> DataFrame:
    """Per drop file: lines read, lines per fault, and clean lines."""
    return audits.rejection_summary_by_file(order_lines(spark, tables))


def duplicate_line_report(spark: SparkSession, tables: str) -> DataFrame:
    """Raw lines ingested two or more times, identical in every column."""
    return audits.duplicate_lines(order_lines(spark, tables))


def orders_across_files(spark: SparkSession, tables: str) -> DataFrame:
    """Orders whose clean lines arrived in two or more drop files."""
    return audits.orders_across_files(order_lines(spark, tables))


def discarded_order_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Per order, the clean lines the facts drop (only the first line is kept) and their sales."""
    return audits.discarded_order_lines(order_lines(spark, tables))


def late_lines_report(spark: SparkSession, tables: str) -> DataFrame:
    """Clean lines received more than 30 days after their order date."""
    return audits.late_lines(order_lines(spark, tables), 30)


def attribute_drift_report(spark: SparkSession, tables: str) -> DataFrame:
    """Customers and products whose clean lines carry more than one attribute tuple."""
    return audits.attribute_drift(order_lines(spark, tables))


def hot_keys_report(spark: SparkSession, tables: str) -> DataFrame:
    """Customer, product and order keys holding at least 1% of the clean lines."""
    return audits.hot_keys(order_lines(spark, tables), 0.01)


# ---------------------------------------------------------------- star tables from lines


def first_line_per_order(spark: SparkSession, tables: str) -> DataFrame:
    """The first clean line (by file, then line number) of every order."""
    return star.first_lines(_clean(spark, tables)).select("order_id", *LINE_ID)


def dim_customer_from_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Customer dimension: first-seen attributes per customer id over all clean lines."""
    return star.dim_customer(_clean(spark, tables))


def dim_product_from_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Product dimension: first-seen name, category and sub-category per product id."""
    return star.dim_product(_clean(spark, tables))


def dim_region_from_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Region dimension: one row per region text with the first-seen country, state and city."""
    return star.dim_region(_clean(spark, tables))


def dim_date_from_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Date dimension: the order dates of the clean lines with their calendar attributes."""
    return star.dim_date(_clean(spark, tables))


def dim_shipmode_from_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Ship-mode dimension: the distinct ship modes of the clean lines."""
    return star.dim_shipmode(_clean(spark, tables))


def fact_customer_behavior_from_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Customer-behaviour fact: the first clean line of each order."""
    return star.fact_customer_behavior(star.first_lines(_clean(spark, tables)))


def fact_sales_from_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Sales fact: the first clean line of each order."""
    return star.fact_sales(star.first_lines(_clean(spark, tables)))


def fact_shipping_from_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Shipping fact: the first clean line of each order, with both dates."""
    return star.fact_shipping(star.first_lines(_clean(spark, tables)))


# ---------------------------------------------------------------- staging and tables


def write_staged_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Stage the clean lines as UTF-8 CSV and return the files read back with the clean-line schema."""
    path = f"{run_folder(spark, 'staged_csv')}/clean_lines"
    csv_io.write_staged_csv(_clean(spark, tables), path)
    return csv_io.read_staged_csv(spark, path)


def append_warehouse_table(spark: SparkSession, tables: str) -> DataFrame:
    """Append the ship modes of the lines to a copy of the stored ship-mode table, without key checks."""
    wh = Warehouse(spark, f"{run_folder(spark, 'append')}/warehouse")
    wh.append("dim_shipmode", stored(spark, tables, "dim_shipmode")["dim_shipmode"])
    wh.append("dim_shipmode", star.dim_shipmode(_clean(spark, tables)))
    return wh.table("dim_shipmode")


def read_warehouse_table(spark: SparkSession, tables: str) -> DataFrame:
    """The stored shipping fact with its stored types."""
    return read_table(spark, f"{tables}/fact_shipping.parquet", "fact_shipping")


def complete_shipping_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Stored shipping rows that have both an order date and a ship date."""
    return audits.complete_shipping_rows(stored(spark, tables, "fact_shipping")["fact_shipping"])


def unseen_fact_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Sales-fact rows made from the lines whose order is not stored yet: what a load may append."""
    batch = star.fact_sales(star.first_lines(_clean(spark, tables)))
    return insert_if_absent(batch, stored(spark, tables, "fact_sales")["fact_sales"], ["order_id"])


# ---------------------------------------------------------------- stored warehouse checks


def sales_star_join(spark: SparkSession, tables: str) -> DataFrame:
    """Stored sales rows joined to customer, product, region and date dimensions."""
    return audits.sales_star_join(stored(spark, tables))


def date_attributes(spark: SparkSession, tables: str) -> DataFrame:
    """Calendar attributes of every order date in the stored sales fact."""
    return audits.order_date_attributes(stored(spark, tables, "fact_sales")["fact_sales"])


def delivery_age_per_order(spark: SparkSession, tables: str) -> DataFrame:
    """Calendar delivery age in days of every stored shipping row."""
    return audits.delivery_age_per_order(stored(spark, tables, "fact_shipping")["fact_shipping"])


def ignored_corrections(spark: SparkSession, tables: str) -> DataFrame:
    """Orders whose new lines disagree with the stored sales fact: corrections a load ignores."""
    fact = stored(spark, tables, "fact_sales")["fact_sales"]
    return audits.ignored_corrections(fact, order_lines(spark, tables))


def warehouse_integrity_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Violation counts of the eight primary keys and nine foreign keys of the stored warehouse."""
    return audits.integrity_audit(stored(spark, tables))


def fact_consistency_check(spark: SparkSession, tables: str) -> DataFrame:
    """Orders present in some stored facts but missing from others."""
    return audits.fact_consistency(stored(spark, tables))


def primary_key_violations(spark: SparkSession, tables: str) -> DataFrame:
    """Stored key values that are NULL or held by several rows, per table."""
    return audits.primary_key_violations(stored(spark, tables))


def foreign_key_violations(spark: SparkSession, tables: str) -> DataFrame:
    """Stored fact key values with no dimension row, per fact and column."""
    return audits.foreign_key_violations(stored(spark, tables))


def product_name_collisions(spark: SparkSession, tables: str) -> DataFrame:
    """Product names shared by several product ids, which the top-products chart pools."""
    return audits.product_name_collisions(stored(spark, tables, "dim_product")["dim_product"])


def repair_warehouse(spark: SparkSession, tables: str) -> DataFrame:
    """Write the stored tables with one row per key, quarantining fact rows without their dimension rows."""
    folder = run_folder(spark, "repair")
    return repair.repair_warehouse(
        spark, stored(spark, tables), Warehouse(spark, f"{folder}/warehouse"), f"{folder}/quarantine")


# ---------------------------------------------------------------- analyses


def current_sales_report(spark: SparkSession, tables: str) -> DataFrame:
    """Sales of all order lines by region, category and month with subtotals, resent lines counted once."""
    return analysis.current_sales_report(order_lines(spark, tables))


def customer_value_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Customers scored by how recently, how often and for how much they bought."""
    return analysis.customer_value_scores(
        stored(spark, tables, "fact_customer_behavior")["fact_customer_behavior"])


def products_bought_together(spark: SparkSession, tables: str) -> DataFrame:
    """Products bought in the same order, how often, and how much more than by chance."""
    return analysis.products_bought_together(order_lines(spark, tables))


def product_sets_bought_together(spark: SparkSession, tables: str) -> DataFrame:
    """Sets of three or more products that share at least three orders."""
    return bundles.product_sets(analysis.baskets(order_lines(spark, tables)))


# ---------------------------------------------------------------- dashboard


def sales_by_region(spark: SparkSession, tables: str) -> DataFrame:
    """Total sales per region of the stored warehouse."""
    return dashboard.sales_by_region(stored(spark, tables))


def sales_over_time(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly sales of the stored warehouse, in calendar order."""
    return dashboard.sales_over_time(stored(spark, tables))


def sales_by_category(spark: SparkSession, tables: str) -> DataFrame:
    """Total sales per product category of the stored warehouse."""
    return dashboard.sales_by_category(stored(spark, tables))


def quantity_by_segment(spark: SparkSession, tables: str) -> DataFrame:
    """Units sold per customer segment of the stored warehouse."""
    return dashboard.quantity_by_segment(stored(spark, tables))


def profit_over_time(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly profit of the stored warehouse, in calendar order."""
    return dashboard.profit_over_time(stored(spark, tables))


def sales_by_ship_mode(spark: SparkSession, tables: str) -> DataFrame:
    """Total sales per ship mode of the stored warehouse."""
    return dashboard.sales_by_ship_mode(stored(spark, tables))


def purchase_value_by_segment(spark: SparkSession, tables: str) -> DataFrame:
    """Total purchase value per customer segment of the stored warehouse."""
    return dashboard.purchase_value_by_segment(stored(spark, tables))


def top_products(spark: SparkSession, tables: str) -> DataFrame:
    """The ten product names with the largest total sales in the stored warehouse."""
    return dashboard.top_products(stored(spark, tables))


def top_products_with_ties(spark: SparkSession, tables: str) -> DataFrame:
    """The ten best-selling product names, with every name tied at the tenth place."""
    return dashboard.top_products_with_ties(stored(spark, tables))


def avg_delivery_time_by_ship_mode(spark: SparkSession, tables: str) -> DataFrame:
    """Mean calendar delivery age per ship mode of the stored warehouse."""
    return dashboard.avg_delivery_time_by_ship_mode(stored(spark, tables))


def avg_profit_by_ship_mode(spark: SparkSession, tables: str) -> DataFrame:
    """Mean profit per ship mode of the stored warehouse."""
    return dashboard.avg_profit_by_ship_mode(stored(spark, tables))


def dashboard_series(spark: SparkSession, tables: str) -> DataFrame:
    """The ten dashboard results of the stored warehouse as chart series."""
    return dashboard.dashboard_series(stored(spark, tables))


def approx_distinct_customers_by_month(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct buying customers per order month (HyperLogLog)."""
    return approx.approx_distinct_customers_by_month(order_lines(spark, tables))


def approx_delivery_time_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated median and 90th percentile of delivery age per ship mode."""
    return approx.approx_delivery_time_quantiles(stored(spark, tables))


def approx_top_products(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated ten best-selling product names with estimated totals."""
    return approx.approx_top_products(stored(spark, tables))


# ---------------------------------------------------------------- loads


def build_warehouse(spark: SparkSession, tables: str) -> DataFrame:
    """Build a new warehouse from the raw lines; return the row count of each table."""
    folder = run_folder(spark, "build")
    return etl.build_warehouse(spark, order_lines(spark, tables), f"{folder}/warehouse",
                                    f"{folder}/reports")


def dashboard_from_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Build a new warehouse from the raw lines and return the ten dashboard series over it."""
    folder = run_folder(spark, "dashboard")
    etl.build_warehouse(spark, order_lines(spark, tables), f"{folder}/warehouse")
    return dashboard.dashboard_series(Warehouse(spark, f"{folder}/warehouse").tables())


def refresh_warehouse(spark: SparkSession, tables: str) -> DataFrame:
    """Refresh a copy of the stored warehouse with the raw lines; return rows before, added and after."""
    wh = _seeded(spark, tables, "refresh")
    return etl.refresh_warehouse(spark, order_lines(spark, tables), wh)


def reload_is_idempotent(spark: SparkSession, tables: str) -> DataFrame:
    """Refresh a copy of the stored warehouse twice with the same lines; return the second run's counts."""
    return etl.reload_warehouse(spark, order_lines(spark, tables), _seeded(spark, tables, "reload"))


def refreshed_dashboard(spark: SparkSession, tables: str) -> DataFrame:
    """Refresh a copy of the stored warehouse with the lines, then return the ten series over it."""
    wh = _seeded(spark, tables, "refresh")
    return etl.refreshed_dashboard(spark, order_lines(spark, tables), wh)


def daily_etl_run(spark: SparkSession, tables: str) -> DataFrame:
    """Extract, transform and load the raw lines into a copy of the stored warehouse; report metrics."""
    folder = run_folder(spark, "daily")
    wh = Warehouse(spark, f"{folder}/warehouse")
    wh.seed(stored(spark, tables))
    return etl.daily_etl_run(spark, order_lines(spark, tables), wh, f"{folder}/stage")


def incremental_file_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Load the drop files not yet recorded into a copy of the stored warehouse; return the file ledger."""
    folder = run_folder(spark, "incremental")
    wh = Warehouse(spark, f"{folder}/warehouse")
    wh.seed(stored(spark, tables))
    ledger = f"{folder}/loaded_files"
    raw = order_lines(spark, tables)
    while etl.ingest_new_files(spark, raw, wh, ledger) > 0:
        pass
    return spark.read.parquet(ledger)


def daily_load_replay(spark: SparkSession, tables: str) -> DataFrame:
    """Orders each drop day adds when the days are loaded one at a time into an empty warehouse."""
    return etl.daily_load_replay(order_lines(spark, tables))


# ---------------------------------------------------------------- history


def attribute_history(spark: SparkSession, tables: str) -> DataFrame:
    """Versions of each customer's and product's attributes, and what was sold under them."""
    return history.attribute_history(_clean(spark, tables))


def sales_by_valid_segment(spark: SparkSession, tables: str) -> DataFrame:
    """Sales by year and the segment that customers belonged to on the order date."""
    return history.sales_by_valid_segment(_clean(spark, tables))


def customer_active_periods(spark: SparkSession, tables: str) -> DataFrame:
    """When each customer was active, with the orders and purchase value of each period."""
    return history.customer_active_periods(stored(spark, tables, "fact_customer_behavior")["fact_customer_behavior"])


def dashboard_history(spark: SparkSession, tables: str) -> DataFrame:
    """Load the drop files month by month into a copy of the stored warehouse; return the ten series after each month."""
    return dashboard_totals.monthly_history(spark, order_lines(spark, tables), _seeded(spark, tables, "history"))


def distinct_customers_any_period(spark: SparkSession, tables: str) -> DataFrame:
    """Store one summary of customers per order month, then estimate the distinct customers of every period from them."""
    folder = run_folder(spark, "customer-sketches")
    approx.customer_sketches(_clean(spark, tables)).write.parquet(folder)
    return approx.distinct_customers(spark.read.parquet(folder))


def merge_customer_accounts(spark: SparkSession, tables: str) -> DataFrame:
    """The buyer of each web shop account."""
    return accounts.merge_accounts(spark.read.parquet(f"{tables}/customer_account.parquet"))


def sales_change_drivers(spark: SparkSession, tables: str) -> DataFrame:
    """The parts of the business that explain each month's change in sales."""
    return drivers.change_drivers(drivers.monthly_changes(analysis.current_lines(_clean(spark, tables))))
