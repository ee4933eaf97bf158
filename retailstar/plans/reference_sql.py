"""Reference SQL (DuckDB dialect) stating what the jobs in :mod:`retailstar.plans.jobs` return.

Each constant is one self-contained query over the tables registered as views
under their own names (``order_lines``, ``dim_customer``, ...).  The tests run
these in DuckDB and compare the Spark results with them, so they describe the
same rules in a second, independent form: cleaning, first line per order,
first-seen dimension attributes, and the dashboard aggregates.
"""

from __future__ import annotations

from retailstar.schema import MISSING_TOKENS, TEXT_FIELDS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
_DEC = "' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *'"


def _missing(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END"


def _date(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN CAST(try_strptime({c}, '%m/%d/%Y') AS DATE) END")


def _dec(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, {_DEC}) THEN TRY_CAST(trim({c}) AS DECIMAL(18,4)) END"


_TEXT = [c for c in TEXT_FIELDS if c not in ("order_date", "ship_date", "sales", "quantity",
                                            "discount", "profit")]

# Raw lines with missing tokens as NULL, parsed dates and measures.
TYPED_LINES_CTE = (
    "typed AS (SELECT src_file, line_no, received_at, "
    + ", ".join(f"{_missing(c)} AS {c}" for c in _TEXT)
    + f", {_date('order_date')} AS order_date, {_date('ship_date')} AS ship_date, "
    + f"{_dec('sales')} AS sales, TRY_CAST(trunc({_dec('quantity')}) AS INTEGER) AS quantity, "
    + f"{_dec('discount')} AS discount, {_dec('profit')} AS profit FROM order_lines)"
)

# Clean lines: valid order date, ship date and region; derived key columns.
CLEAN_LINES_CTE = (
    TYPED_LINES_CTE
    + ", clean AS (SELECT *, region AS region_id, coalesce(ship_mode, 'nan') AS ship_mode_id "
    "FROM typed WHERE order_date IS NOT NULL AND ship_date IS NOT NULL AND region IS NOT NULL)"
)

# First clean line of each order (order id as warehouse text).
FIRST_LINES_CTE = (
    CLEAN_LINES_CTE
    + ", first AS (SELECT * EXCLUDE (rn) FROM (SELECT * REPLACE (coalesce(order_id, 'nan') AS order_id), "
    "row_number() OVER (PARTITION BY coalesce(order_id, 'nan') ORDER BY src_file, line_no) AS rn "
    "FROM clean) WHERE rn = 1)"
)


def _wt(c: str) -> str:
    return f"coalesce({c}, 'nan') AS {c}"


def _first_seen(key: str, attrs: list[str]) -> str:
    cols = ", ".join(_wt(c) for c in [key, *attrs])
    names = ", ".join([key, *attrs])
    return (f"WITH {CLEAN_LINES_CTE} SELECT {names} FROM (SELECT {cols}, row_number() OVER "
            f"(PARTITION BY coalesce({key}, 'nan') ORDER BY src_file, line_no) AS rn FROM clean) "
            "WHERE rn = 1")


NORMALIZE_MISSING_TOKENS_SQL = (
    "SELECT src_file, line_no, " + ", ".join(f"{_missing(c)} AS {c}" for c in TEXT_FIELDS)
    + " FROM order_lines"
)
PARSE_LINE_DATES_SQL = (
    f"SELECT src_file, line_no, {_date('order_date')} AS order_date, "
    f"{_date('ship_date')} AS ship_date FROM order_lines"
)
COERCE_MEASURES_SQL = (
    f"SELECT src_file, line_no, {_dec('sales')} AS sales, {_dec('quantity')} AS quantity, "
    f"{_dec('discount')} AS discount, {_dec('profit')} AS profit FROM order_lines"
)
CAST_MEASURES_SQL = (
    f"SELECT src_file, line_no, {_dec('sales')} AS sales, "
    f"TRY_CAST(trunc({_dec('quantity')}) AS INTEGER) AS quantity, "
    f"{_dec('discount')} AS discount, {_dec('profit')} AS profit FROM order_lines"
)
INVALID_ORDER_DATES_SQL = (
    f"WITH {TYPED_LINES_CTE} SELECT src_file, line_no, order_id, order_date FROM typed "
    "WHERE order_date IS NULL"
)
INVALID_REGIONS_SQL = (
    f"WITH {TYPED_LINES_CTE} SELECT src_file, line_no, order_id, region FROM typed "
    "WHERE region IS NULL"
)
DROP_INCOMPLETE_LINES_SQL = f"WITH {CLEAN_LINES_CTE} SELECT src_file, line_no FROM clean"
CLEAN_LINES_SQL = (
    f"WITH {CLEAN_LINES_CTE} SELECT src_file, line_no, row_id, order_id, order_date, ship_date, "
    "ship_mode, customer_id, customer_name, segment, country, city, state, postal_code, region, "
    "product_id, category, sub_category, product_name, sales, quantity, discount, profit, "
    "region_id, ship_mode_id FROM clean"
)
STRINGIFY_MISSING_TEXT_SQL = (
    f"WITH {CLEAN_LINES_CTE} SELECT src_file, line_no, "
    + ", ".join(_wt(c) for c in ["order_id", "ship_mode", "customer_id", "customer_name",
                                 "segment", "country", "city", "state", "region", "product_id",
                                 "category", "sub_category", "product_name"])
    + " FROM clean"
)
DERIVE_LINE_KEYS_SQL = f"WITH {CLEAN_LINES_CTE} SELECT src_file, line_no, region_id, ship_mode_id FROM clean"
FILL_UNKNOWN_REGION_SQL = (
    f"WITH {CLEAN_LINES_CTE} SELECT coalesce(region, 'Unknown') AS region, count(*) AS lines "
    "FROM clean GROUP BY 1"
)
DISTINCT_DIMENSION_TUPLES_SQL = (
    f"WITH {CLEAN_LINES_CTE} SELECT DISTINCT "
    + ", ".join(_wt(c) for c in ["customer_id", "customer_name", "segment", "state", "region"])
    + " FROM clean"
)
FIRST_LINE_PER_ORDER_SQL = f"WITH {FIRST_LINES_CTE} SELECT order_id, src_file, line_no FROM first"
DIM_CUSTOMER_FROM_LINES_SQL = _first_seen("customer_id", ["customer_name", "segment", "state", "region"])
DIM_PRODUCT_FROM_LINES_SQL = _first_seen("product_id", ["product_name", "category", "sub_category"])
DIM_REGION_FROM_LINES_SQL = (
    f"WITH {CLEAN_LINES_CTE} SELECT region_id, country, region, state, city FROM ("
    "SELECT region_id, coalesce(country, 'nan') AS country, region, coalesce(state, 'nan') AS state, "
    "coalesce(city, 'nan') AS city, row_number() OVER (PARTITION BY region_id ORDER BY src_file, line_no) AS rn "
    "FROM clean) WHERE rn = 1"
)
DIM_DATE_FROM_LINES_SQL = (
    f"WITH {CLEAN_LINES_CTE} SELECT DISTINCT order_date AS date_id, CAST(year(order_date) AS INTEGER) AS year, "
    "CAST(month(order_date) AS INTEGER) AS month, CAST(quarter(order_date) AS INTEGER) AS quarter, "
    "dayname(order_date) AS weekday FROM clean"
)
DIM_SHIPMODE_FROM_LINES_SQL = (
    f"WITH {CLEAN_LINES_CTE} SELECT DISTINCT ship_mode_id, ship_mode_id AS ship_mode FROM clean"
)
FACT_CUSTOMER_BEHAVIOR_FROM_LINES_SQL = (
    f"WITH {FIRST_LINES_CTE} SELECT order_id, {_wt('customer_id')}, {_wt('product_id')}, "
    "order_date AS date_id, sales, quantity, discount, profit FROM first"
)
FACT_SALES_FROM_LINES_SQL = (
    f"WITH {FIRST_LINES_CTE} SELECT order_id, {_wt('customer_id')}, {_wt('product_id')}, "
    "region_id, order_date, sales, quantity, discount, profit FROM first"
)
FACT_SHIPPING_FROM_LINES_SQL = (
    f"WITH {FIRST_LINES_CTE} SELECT order_id, {_wt('customer_id')}, {_wt('product_id')}, "
    "ship_mode_id, order_date, ship_date, sales, discount, profit FROM first"
)
UNSEEN_FACT_ROWS_SQL = (
    f"WITH {FIRST_LINES_CTE} SELECT order_id, {_wt('customer_id')}, {_wt('product_id')}, "
    "region_id, order_date, sales, quantity, discount, profit FROM first "
    "WHERE order_id NOT IN (SELECT order_id FROM fact_sales WHERE order_id IS NOT NULL)"
)
LINE_REJECTION_QUARANTINE_SQL = (
    "SELECT src_file, line_no, order_id, reasons FROM (SELECT src_file, line_no, order_id, list_filter(["
    f"CASE WHEN {_date('order_date')} IS NULL THEN 'invalid_order_date' END, "
    f"CASE WHEN {_date('ship_date')} IS NULL THEN 'invalid_ship_date' END, "
    f"CASE WHEN {_missing('region')} IS NULL THEN 'missing_region' END], lambda x: x IS NOT NULL) AS reasons "
    "FROM order_lines) WHERE len(reasons) > 0"
)
REJECTION_SUMMARY_BY_FILE_SQL = (
    f"WITH {TYPED_LINES_CTE} SELECT src_file, count(*) AS lines, "
    "count(*) FILTER (WHERE order_date IS NULL) AS invalid_order_date, "
    "count(*) FILTER (WHERE ship_date IS NULL) AS invalid_ship_date, "
    "count(*) FILTER (WHERE region IS NULL) AS missing_region, "
    "count(*) FILTER (WHERE order_date IS NOT NULL AND ship_date IS NOT NULL AND region IS NOT NULL) "
    "AS clean_lines FROM typed GROUP BY src_file"
)
DUPLICATE_LINE_REPORT_SQL = (
    "SELECT src_file, line_no, copies FROM (SELECT *, count(*) AS copies FROM order_lines "
    "GROUP BY ALL) WHERE copies > 1"
)
ORDERS_ACROSS_FILES_SQL = (
    f"WITH {CLEAN_LINES_CTE} SELECT coalesce(order_id, 'nan') AS order_id, "
    "count(DISTINCT src_file) AS files, min(src_file) AS first_file, max(src_file) AS last_file "
    "FROM clean GROUP BY 1 HAVING count(DISTINCT src_file) >= 2"
)
DISCARDED_ORDER_LINES_SQL = (
    f"WITH {CLEAN_LINES_CTE} SELECT order_id, count(*) AS clean_lines, count(*) - 1 AS discarded_lines, "
    "CAST(sum(sales) FILTER (WHERE rn > 1) AS DECIMAL(28,4)) AS discarded_sales FROM ("
    "SELECT coalesce(order_id, 'nan') AS order_id, sales, row_number() OVER "
    "(PARTITION BY coalesce(order_id, 'nan') ORDER BY src_file, line_no) AS rn FROM clean) "
    "GROUP BY order_id HAVING count(*) >= 2"
)
LATE_LINES_REPORT_SQL = (
    f"WITH {CLEAN_LINES_CTE} SELECT src_file, line_no, coalesce(order_id, 'nan') AS order_id, "
    "order_date, CAST(CAST(received_at AS DATE) - order_date AS INTEGER) AS days_late FROM clean "
    "WHERE CAST(received_at AS DATE) - order_date > 30"
)
IGNORED_CORRECTIONS_SQL = (
    f"WITH {FIRST_LINES_CTE}, new AS (SELECT order_id, {_wt('customer_id')}, {_wt('product_id')}, "
    "region_id, order_date, sales, quantity, discount, profit FROM first) "
    "SELECT DISTINCT n.order_id, s.sales AS stored_sales, n.sales AS line_sales "
    "FROM new n JOIN fact_sales s ON n.order_id = s.order_id "
    "WHERE n.customer_id IS DISTINCT FROM s.customer_id OR n.product_id IS DISTINCT FROM s.product_id "
    "OR n.region_id IS DISTINCT FROM s.region_id OR n.order_date IS DISTINCT FROM s.order_date "
    "OR n.sales IS DISTINCT FROM s.sales OR n.quantity IS DISTINCT FROM s.quantity "
    "OR n.discount IS DISTINCT FROM s.discount OR n.profit IS DISTINCT FROM s.profit"
)
ATTRIBUTE_DRIFT_REPORT_SQL = (
    f"WITH {CLEAN_LINES_CTE}, w AS (SELECT "
    + ", ".join(_wt(c) for c in ["customer_id", "customer_name", "segment", "state", "region",
                                 "product_id", "product_name", "category", "sub_category"])
    + " FROM clean) "
    "SELECT 'customer' AS dimension, customer_id AS key, count(DISTINCT (customer_name, segment, state, region)) "
    "AS variants FROM w GROUP BY customer_id HAVING variants >= 2 UNION ALL "
    "SELECT 'product', product_id, count(DISTINCT (product_name, category, sub_category)) FROM w "
    "GROUP BY product_id HAVING count(DISTINCT (product_name, category, sub_category)) >= 2"
)

HOT_KEYS_REPORT_SQL = (
    f"WITH {CLEAN_LINES_CTE}, w AS (SELECT coalesce(customer_id, 'nan') AS customer_id, "
    "coalesce(product_id, 'nan') AS product_id, coalesce(order_id, 'nan') AS order_id FROM clean), "
    "t AS (SELECT count(*) AS n FROM w) "
    "SELECT key_column, key, lines, lines / (SELECT n FROM t) AS share FROM ("
    "SELECT 'customer_id' AS key_column, customer_id AS key, count(*) AS lines FROM w GROUP BY 2 UNION ALL "
    "SELECT 'product_id', product_id, count(*) FROM w GROUP BY 2 UNION ALL "
    "SELECT 'order_id', order_id, count(*) FROM w GROUP BY 2) "
    "WHERE lines >= 0.01 * (SELECT n FROM t)"
)

# ---------------------------------------------------------------- stored warehouse

SALES_STAR_JOIN_SQL = (
    "SELECT f.order_id, c.customer_name, c.segment, p.product_name, p.category, r.region, d.year, "
    "d.month, f.sales, f.quantity, f.profit FROM fact_sales f "
    "JOIN dim_customer c ON f.customer_id = c.customer_id JOIN dim_product p ON f.product_id = p.product_id "
    "JOIN dim_region r ON f.region_id = r.region_id JOIN dim_date d ON f.order_date = d.date_id"
)
DATE_ATTRIBUTES_SQL = (
    "SELECT DISTINCT order_date, CAST(year(order_date) AS INTEGER) AS year, "
    "CAST(month(order_date) AS INTEGER) AS month, CAST(quarter(order_date) AS INTEGER) AS quarter, "
    "dayname(order_date) AS weekday FROM fact_sales WHERE order_date IS NOT NULL"
)
DELIVERY_AGE_PER_ORDER_SQL = (
    "SELECT order_id, ship_mode_id, CASE WHEN ship_date IS NULL OR order_date IS NULL THEN NULL "
    "ELSE epoch(age(ship_date, order_date)) / 86400 END AS delivery_days FROM fact_shipping"
)
COMPLETE_SHIPPING_ROWS_SQL = (
    "SELECT * FROM fact_shipping WHERE order_date IS NOT NULL AND ship_date IS NOT NULL"
)
READ_WAREHOUSE_TABLE_SQL = "SELECT * FROM fact_shipping"
PRIMARY_KEY_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST({k} AS VARCHAR) AS key_value, count(*) AS rows FROM {t} "
    f"GROUP BY {k} HAVING {k} IS NULL OR count(*) > 1"
    for t, k in [("dim_customer", "customer_id"), ("dim_product", "product_id"),
                 ("dim_date", "date_id"), ("dim_region", "region_id"),
                 ("dim_shipmode", "ship_mode_id"), ("fact_customer_behavior", "order_id"),
                 ("fact_sales", "order_id"), ("fact_shipping", "order_id")]
)
_FKS = [
    ("fact_customer_behavior", "customer_id", "dim_customer", "customer_id"),
    ("fact_customer_behavior", "product_id", "dim_product", "product_id"),
    ("fact_customer_behavior", "date_id", "dim_date", "date_id"),
    ("fact_sales", "customer_id", "dim_customer", "customer_id"),
    ("fact_sales", "product_id", "dim_product", "product_id"),
    ("fact_sales", "region_id", "dim_region", "region_id"),
    ("fact_shipping", "customer_id", "dim_customer", "customer_id"),
    ("fact_shipping", "product_id", "dim_product", "product_id"),
    ("fact_shipping", "ship_mode_id", "dim_shipmode", "ship_mode_id"),
]
FOREIGN_KEY_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS fact_table, '{c}' AS fk_column, CAST({c} AS VARCHAR) AS value, count(*) AS rows "
    f"FROM {f} WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {k} FROM {d} WHERE {k} IS NOT NULL) GROUP BY {c}"
    for f, c, d, k in _FKS
)
WAREHOUSE_INTEGRITY_AUDIT_SQL = (
    "WITH pk AS (" + PRIMARY_KEY_VIOLATIONS_SQL + "), fk AS (" + FOREIGN_KEY_VIOLATIONS_SQL + "), "
    "checks(check_name) AS (VALUES "
    + ", ".join(f"('pk:{t}')" for t in ["dim_customer", "dim_product", "dim_date", "dim_region",
                                         "dim_shipmode", "fact_customer_behavior", "fact_sales",
                                         "fact_shipping"])
    + ", " + ", ".join(f"('fk:{f}.{c}')" for f, c, _, _ in _FKS) + ") "
    "SELECT check_name, CAST(coalesce((SELECT sum(rows) FROM pk WHERE 'pk:' || table_name = check_name), "
    "(SELECT sum(rows) FROM fk WHERE 'fk:' || fact_table || '.' || fk_column = check_name), 0) AS BIGINT) "
    "AS violations FROM checks"
)
FACT_CONSISTENCY_CHECK_SQL = (
    "WITH ids AS (SELECT order_id FROM fact_customer_behavior UNION SELECT order_id FROM fact_sales "
    "UNION SELECT order_id FROM fact_shipping) SELECT order_id, "
    "order_id IN (SELECT order_id FROM fact_customer_behavior) AS in_customer_behavior, "
    "order_id IN (SELECT order_id FROM fact_sales) AS in_sales, "
    "order_id IN (SELECT order_id FROM fact_shipping) AS in_shipping FROM ids "
    "WHERE NOT (in_customer_behavior AND in_sales AND in_shipping)"
)
PRODUCT_NAME_COLLISIONS_SQL = (
    "SELECT product_name, count(DISTINCT product_id) AS product_ids FROM dim_product "
    "GROUP BY product_name HAVING count(DISTINCT product_id) >= 2"
)
SALES_BY_REGION_SQL = (
    "SELECT r.region, CAST(sum(f.sales) AS DECIMAL(28,4)) AS total_sales FROM fact_sales f "
    "JOIN dim_region r ON f.region_id = r.region_id GROUP BY r.region"
)
SALES_OVER_TIME_SQL = (
    "SELECT d.year, d.month, CAST(sum(f.sales) AS DECIMAL(28,4)) AS total_sales FROM fact_sales f "
    "JOIN dim_date d ON f.order_date = d.date_id GROUP BY d.year, d.month ORDER BY d.year, d.month"
)
SALES_BY_CATEGORY_SQL = (
    "SELECT p.category, CAST(sum(f.sales) AS DECIMAL(28,4)) AS total_sales FROM fact_sales f "
    "JOIN dim_product p ON f.product_id = p.product_id GROUP BY p.category"
)
QUANTITY_BY_SEGMENT_SQL = (
    "SELECT c.segment, CAST(sum(f.quantity) AS BIGINT) AS total_quantity FROM fact_customer_behavior f "
    "JOIN dim_customer c ON f.customer_id = c.customer_id GROUP BY c.segment"
)
PROFIT_OVER_TIME_SQL = (
    "SELECT d.year, d.month, CAST(sum(f.profit) AS DECIMAL(28,4)) AS total_profit "
    "FROM fact_customer_behavior f JOIN dim_date d ON f.date_id = d.date_id "
    "GROUP BY d.year, d.month ORDER BY d.year, d.month"
)
SALES_BY_SHIP_MODE_SQL = (
    "SELECT s.ship_mode, CAST(sum(f.sales) AS DECIMAL(28,4)) AS total_sales FROM fact_shipping f "
    "JOIN dim_shipmode s ON f.ship_mode_id = s.ship_mode_id GROUP BY s.ship_mode"
)
PURCHASE_VALUE_BY_SEGMENT_SQL = (
    "SELECT c.segment, CAST(sum(f.sales) AS DECIMAL(28,4)) AS total_purchase_value "
    "FROM fact_customer_behavior f JOIN dim_customer c ON f.customer_id = c.customer_id GROUP BY c.segment"
)
TOP_PRODUCTS_SQL = (
    "SELECT p.product_name, CAST(sum(f.sales) AS DECIMAL(28,4)) AS total_sales FROM fact_sales f "
    "JOIN dim_product p ON f.product_id = p.product_id GROUP BY p.product_name "
    "ORDER BY total_sales DESC NULLS FIRST, p.product_name LIMIT 10"
)
AVG_DELIVERY_TIME_BY_SHIP_MODE_SQL = (
    "SELECT s.ship_mode, avg(epoch(age(f.ship_date, f.order_date)) / 86400) AS avg_delivery_time "
    "FROM fact_shipping f JOIN dim_shipmode s ON f.ship_mode_id = s.ship_mode_id "
    "WHERE f.ship_date IS NOT NULL AND f.order_date IS NOT NULL GROUP BY s.ship_mode"
)
AVG_PROFIT_BY_SHIP_MODE_SQL = (
    "SELECT s.ship_mode, CAST(sum(f.profit) AS DOUBLE) / count(f.profit) AS avg_profit "
    "FROM fact_shipping f JOIN dim_shipmode s ON f.ship_mode_id = s.ship_mode_id "
    "WHERE f.profit IS NOT NULL GROUP BY s.ship_mode"
)
DAILY_LOAD_REPLAY_SQL = (
    f"WITH {FIRST_LINES_CTE}, days AS (SELECT DISTINCT CAST(regexp_extract(src_file, "
    "'([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS drop_day FROM order_lines), "
    "added AS (SELECT CAST(regexp_extract(src_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS drop_day, "
    "count(*) AS n FROM first GROUP BY 1) "
    "SELECT d.drop_day, CAST(coalesce(a.n, 0) AS BIGINT) AS new_orders, "
    "CAST(sum(coalesce(a.n, 0)) OVER (ORDER BY d.drop_day) AS BIGINT) AS total_orders "
    "FROM days d LEFT JOIN added a USING (drop_day)"
)

# ---------------------------------------------------------------- loads

# (table, stored key column, batch key expression over the clean lines)
_LOAD_KEYS = [
    ("dim_customer", "customer_id", "coalesce(customer_id, 'nan')"),
    ("dim_product", "product_id", "coalesce(product_id, 'nan')"),
    ("dim_date", "date_id", "order_date"),
    ("dim_region", "region_id", "region_id"),
    ("dim_shipmode", "ship_mode_id", "ship_mode_id"),
    ("fact_customer_behavior", "order_id", "coalesce(order_id, 'nan')"),
    ("fact_sales", "order_id", "coalesce(order_id, 'nan')"),
    ("fact_shipping", "order_id", "coalesce(order_id, 'nan')"),
]

BUILD_WAREHOUSE_SQL = f"WITH {CLEAN_LINES_CTE} " + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(DISTINCT {e}) AS row_count FROM clean" for t, _, e in _LOAD_KEYS
)


def _added(t: str, k: str, e: str) -> str:
    return (f"(SELECT count(DISTINCT {e}) FROM clean WHERE {e} NOT IN "
            f"(SELECT {k} FROM {t} WHERE {k} IS NOT NULL))")


REFRESH_WAREHOUSE_SQL = f"WITH {CLEAN_LINES_CTE} " + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows_before, {_added(t, k, e)} AS rows_added, "
    f"(SELECT count(*) FROM {t}) + {_added(t, k, e)} AS rows_after"
    for t, k, e in _LOAD_KEYS
)
DAILY_ETL_RUN_SQL = (
    f"WITH {CLEAN_LINES_CTE} "
    "SELECT 'lines_read' AS metric, count(*) AS value FROM order_lines UNION ALL "
    "SELECT 'invalid_order_dates', count(*) FROM typed WHERE order_date IS NULL UNION ALL "
    "SELECT 'invalid_regions', count(*) FROM typed WHERE region IS NULL UNION ALL "
    "SELECT 'clean_lines', count(*) FROM clean UNION ALL "
    + " UNION ALL ".join(f"SELECT 'added_{t}', {_added(t, k, e)}" for t, k, e in _LOAD_KEYS)
)
INCREMENTAL_FILE_INGEST_SQL = (
    f"WITH {TYPED_LINES_CTE} SELECT src_file, count(*) AS lines, count(*) FILTER (WHERE order_date IS NOT NULL "
    "AND ship_date IS NOT NULL AND region IS NOT NULL) AS clean_lines FROM typed GROUP BY src_file"
)
APPEND_WAREHOUSE_TABLE_SQL = (
    f"WITH {CLEAN_LINES_CTE} SELECT ship_mode_id, ship_mode FROM dim_shipmode UNION ALL "
    "SELECT DISTINCT ship_mode_id, ship_mode_id FROM clean"
)

TOP_PRODUCTS_WITH_TIES_SQL = (
    "SELECT product_name, total_sales FROM (SELECT *, rank() OVER (ORDER BY total_sales DESC NULLS FIRST) AS place "
    "FROM (SELECT p.product_name, CAST(sum(f.sales) AS DECIMAL(28,4)) AS total_sales FROM fact_sales f "
    "JOIN dim_product p ON f.product_id = p.product_id GROUP BY p.product_name)) WHERE place <= 10"
)
CURRENT_SALES_REPORT_SQL = (
    f"WITH {CLEAN_LINES_CTE}, once AS (SELECT DISTINCT src_file, line_no, order_id, product_id, region, "
    "coalesce(category, 'nan') AS category, strftime(order_date, '%Y-%m') AS month, quantity, sales, profit FROM clean), "
    "latest AS (SELECT order_id, product_id, max(src_file) AS src_file FROM once GROUP BY 1, 2) "
    "SELECT region, category, month, count(DISTINCT order_id) AS orders, CAST(sum(quantity) AS BIGINT) AS quantity, "
    "CAST(sum(sales) AS DECIMAL(28,4)) AS sales, CAST(sum(profit) AS DECIMAL(28,4)) AS profit FROM once o "
    "WHERE order_id IS NULL OR product_id IS NULL OR EXISTS (SELECT 1 FROM latest l WHERE l.order_id = o.order_id "
    "AND l.product_id = o.product_id AND l.src_file = o.src_file) GROUP BY CUBE (region, category, month)"
)
CUSTOMER_VALUE_SCORES_SQL = (
    "WITH c AS (SELECT customer_id, max(date_id) AS last_order, count(DISTINCT order_id) AS orders, "
    "CAST(sum(coalesce(sales, 0)) AS DECIMAL(28,4)) AS purchase_value "
    "FROM (SELECT DISTINCT * FROM fact_customer_behavior) GROUP BY 1) SELECT *, "
    + ", ".join(f"CAST(1 + 5 * (rank() OVER (ORDER BY {value}) - 1) // count(*) OVER () AS INTEGER) AS {score}"
                for score, value in [("recency", "last_order"), ("frequency", "orders"), ("monetary", "purchase_value")])
    + " FROM c"
)
PRODUCTS_BOUGHT_TOGETHER_SQL = (
    f"WITH {CLEAN_LINES_CTE}, b AS (SELECT DISTINCT order_id, product_id FROM clean "
    "WHERE order_id IS NOT NULL AND product_id IS NOT NULL), "
    "n AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1), "
    "p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders FROM b x "
    "JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2) "
    "SELECT product_a, product_b, orders, CAST(orders AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM b) "
    "/ (CAST(a.n AS DOUBLE) * c.n) AS lift FROM p JOIN n a ON a.product_id = product_a JOIN n c ON c.product_id = product_b"
)
RELOAD_IS_IDEMPOTENT_SQL = (
    f"SELECT table_name, rows_after AS rows_before, 0 AS rows_added, rows_after FROM ({REFRESH_WAREHOUSE_SQL})"
)

# Query name -> reference SQL.
_VERSION_COLUMNS = {"customer": ["customer_id", "customer_name", "segment", "state", "region"],
                    "product": ["product_id", "product_name", "category", "sub_category"]}


def _versions(dimension: str) -> str:
    key, *attrs = _VERSION_COLUMNS[dimension]
    every = [c for columns in _VERSION_COLUMNS.values() for c in columns[1:]]
    row = ", ".join(f"coalesce({c}, 'nan')" for c in attrs)
    named = ", ".join(f"any_value(a[{attrs.index(c) + 1}]) AS {c}" if c in attrs else f"NULL::VARCHAR AS {c}" for c in every)
    return f"""SELECT '{dimension}' AS dimension, key, min(d) AS valid_from,
        CAST(lead(min(d)) OVER (PARTITION BY key ORDER BY min(d)) - INTERVAL 1 DAY AS DATE) AS valid_to, {named},
        CAST(sum(n) AS BIGINT) AS lines, CAST(coalesce(sum(s), 0) AS DECIMAL(28,4)) AS sales
        FROM (SELECT *, sum(CASE WHEN before IS NOT NULL AND before = a THEN 0 ELSE 1 END) OVER (PARTITION BY key ORDER BY d) AS v
        FROM (SELECT *, lag(a) OVER (PARTITION BY key ORDER BY d) AS before
        FROM (SELECT coalesce({key}, 'nan') AS key, order_date AS d, arg_min([{row}], (src_file, line_no)) AS a, count(*) AS n, sum(sales) AS s
        FROM clean GROUP BY ALL))) GROUP BY key, v"""


ATTRIBUTE_HISTORY_SQL = f"WITH {CLEAN_LINES_CTE} {_versions('customer')} UNION ALL {_versions('product')}"
SALES_BY_VALID_SEGMENT_SQL = (
    f"WITH {CLEAN_LINES_CTE}, versions AS ({_versions('customer')}) SELECT year(order_date) AS year, v.segment, f.first_segment, "
    "CAST(coalesce(sum(c.sales), 0) AS DECIMAL(28,4)) AS sales FROM clean c JOIN versions v ON coalesce(c.customer_id, 'nan') = v.key "
    "AND c.order_date >= v.valid_from AND (v.valid_to IS NULL OR c.order_date <= v.valid_to) "
    "JOIN (SELECT key, arg_min(segment, valid_from) AS first_segment FROM versions GROUP BY key) f ON f.key = v.key GROUP BY ALL"
)
CUSTOMER_ACTIVE_PERIODS_SQL = (
    "SELECT customer_id, min(d) AS period_start, max(d) AS period_end, count(*) AS orders, CAST(coalesce(sum(sales), 0) AS DECIMAL(28,4)) AS purchase_value "
    "FROM (SELECT *, sum(CASE WHEN d - before > 90 THEN 1 ELSE 0 END) OVER (PARTITION BY customer_id ORDER BY d, order_id) AS period "
    "FROM (SELECT *, lag(d) OVER (PARTITION BY customer_id ORDER BY d, order_id) AS before "
    "FROM (SELECT DISTINCT customer_id, order_id, date_id AS d, sales FROM fact_customer_behavior))) GROUP BY customer_id, period"
)

REFERENCE_SQL = {
    "attribute_history": ATTRIBUTE_HISTORY_SQL,
    "sales_by_valid_segment": SALES_BY_VALID_SEGMENT_SQL,
    "customer_active_periods": CUSTOMER_ACTIVE_PERIODS_SQL,
    "normalize_missing_tokens": NORMALIZE_MISSING_TOKENS_SQL,
    "parse_line_dates": PARSE_LINE_DATES_SQL,
    "coerce_measures": COERCE_MEASURES_SQL,
    "cast_measures": CAST_MEASURES_SQL,
    "invalid_order_dates": INVALID_ORDER_DATES_SQL,
    "invalid_regions": INVALID_REGIONS_SQL,
    "drop_incomplete_lines": DROP_INCOMPLETE_LINES_SQL,
    "transform_lines": CLEAN_LINES_SQL,
    "write_staged_csv": CLEAN_LINES_SQL,
    "stringify_missing_text": STRINGIFY_MISSING_TEXT_SQL,
    "derive_line_keys": DERIVE_LINE_KEYS_SQL,
    "fill_unknown_region": FILL_UNKNOWN_REGION_SQL,
    "distinct_dimension_tuples": DISTINCT_DIMENSION_TUPLES_SQL,
    "first_line_per_order": FIRST_LINE_PER_ORDER_SQL,
    "dim_customer_from_lines": DIM_CUSTOMER_FROM_LINES_SQL,
    "dim_product_from_lines": DIM_PRODUCT_FROM_LINES_SQL,
    "dim_region_from_lines": DIM_REGION_FROM_LINES_SQL,
    "dim_date_from_lines": DIM_DATE_FROM_LINES_SQL,
    "dim_shipmode_from_lines": DIM_SHIPMODE_FROM_LINES_SQL,
    "fact_customer_behavior_from_lines": FACT_CUSTOMER_BEHAVIOR_FROM_LINES_SQL,
    "fact_sales_from_lines": FACT_SALES_FROM_LINES_SQL,
    "fact_shipping_from_lines": FACT_SHIPPING_FROM_LINES_SQL,
    "unseen_fact_rows": UNSEEN_FACT_ROWS_SQL,
    "line_rejection_quarantine": LINE_REJECTION_QUARANTINE_SQL,
    "rejection_summary_by_file": REJECTION_SUMMARY_BY_FILE_SQL,
    "duplicate_line_report": DUPLICATE_LINE_REPORT_SQL,
    "orders_across_files": ORDERS_ACROSS_FILES_SQL,
    "discarded_order_lines": DISCARDED_ORDER_LINES_SQL,
    "late_lines_report": LATE_LINES_REPORT_SQL,
    "ignored_corrections": IGNORED_CORRECTIONS_SQL,
    "attribute_drift_report": ATTRIBUTE_DRIFT_REPORT_SQL,
    "hot_keys_report": HOT_KEYS_REPORT_SQL,
    "sales_star_join": SALES_STAR_JOIN_SQL,
    "date_attributes": DATE_ATTRIBUTES_SQL,
    "delivery_age_per_order": DELIVERY_AGE_PER_ORDER_SQL,
    "complete_shipping_rows": COMPLETE_SHIPPING_ROWS_SQL,
    "read_warehouse_table": READ_WAREHOUSE_TABLE_SQL,
    "primary_key_violations": PRIMARY_KEY_VIOLATIONS_SQL,
    "foreign_key_violations": FOREIGN_KEY_VIOLATIONS_SQL,
    "warehouse_integrity_audit": WAREHOUSE_INTEGRITY_AUDIT_SQL,
    "fact_consistency_check": FACT_CONSISTENCY_CHECK_SQL,
    "product_name_collisions": PRODUCT_NAME_COLLISIONS_SQL,
    "sales_by_region": SALES_BY_REGION_SQL,
    "sales_over_time": SALES_OVER_TIME_SQL,
    "sales_by_category": SALES_BY_CATEGORY_SQL,
    "quantity_by_segment": QUANTITY_BY_SEGMENT_SQL,
    "profit_over_time": PROFIT_OVER_TIME_SQL,
    "sales_by_ship_mode": SALES_BY_SHIP_MODE_SQL,
    "purchase_value_by_segment": PURCHASE_VALUE_BY_SEGMENT_SQL,
    "top_products": TOP_PRODUCTS_SQL,
    "avg_delivery_time_by_ship_mode": AVG_DELIVERY_TIME_BY_SHIP_MODE_SQL,
    "avg_profit_by_ship_mode": AVG_PROFIT_BY_SHIP_MODE_SQL,
    "daily_load_replay": DAILY_LOAD_REPLAY_SQL,
    "build_warehouse": BUILD_WAREHOUSE_SQL,
    "refresh_warehouse": REFRESH_WAREHOUSE_SQL,
    "daily_etl_run": DAILY_ETL_RUN_SQL,
    "incremental_file_ingest": INCREMENTAL_FILE_INGEST_SQL,
    "append_warehouse_table": APPEND_WAREHOUSE_TABLE_SQL,
    "top_products_with_ties": TOP_PRODUCTS_WITH_TIES_SQL,
    "current_sales_report": CURRENT_SALES_REPORT_SQL,
    "customer_value_scores": CUSTOMER_VALUE_SCORES_SQL,
    "products_bought_together": PRODUCTS_BOUGHT_TOGETHER_SQL,
    "reload_is_idempotent": RELOAD_IS_IDEMPOTENT_SQL,
}
