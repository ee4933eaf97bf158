"""Column names, table schemas and key declarations of the retail warehouse.

Raw order lines arrive as CSV text.  The warehouse is a star schema of five
dimensions and three facts keyed by natural keys; the first column of every
table is its primary key.
"""

from __future__ import annotations

import re

from pyspark.sql import types as T

# CSV header of each source field, and the snake_case name used everywhere else.
SOURCE_HEADERS = {
    "Row ID": "row_id",
    "Order ID": "order_id",
    "Order Date": "order_date",
    "Ship Date": "ship_date",
    "Ship Mode": "ship_mode",
    "Customer ID": "customer_id",
    "Customer Name": "customer_name",
    "Segment": "segment",
    "Country": "country",
    "City": "city",
    "State": "state",
    "Postal Code": "postal_code",
    "Region": "region",
    "Product ID": "product_id",
    "Category": "category",
    "Sub-Category": "sub_category",
    "Product Name": "product_name",
    "Sales": "sales",
    "Quantity": "quantity",
    "Discount": "discount",
    "Profit": "profit",
}

# The 19 source columns the warehouse load uses (Row ID and Postal Code are carried only).
LOADED_HEADERS = [
    "Order ID", "Order Date", "Ship Date", "Ship Mode", "Customer ID",
    "Customer Name", "Segment", "Country", "City", "State", "Region",
    "Product ID", "Category", "Sub-Category", "Product Name",
    "Sales", "Quantity", "Discount", "Profit",
]

# Every text field of a raw line, in source order.
TEXT_FIELDS = list(SOURCE_HEADERS.values())

# Cell values that a CSV reader with default settings treats as missing.
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]

# Text stored in the warehouse for a missing attribute.
MISSING_TEXT = "nan"

MEASURES = ["sales", "quantity", "discount", "profit"]
MONEY = T.DecimalType(18, 4)
TOTAL = T.DecimalType(28, 4)

# Columns that identify a raw line and give file order.
LINE_ID = ["src_file", "line_no"]

# Text attributes that the dimensions and facts store as warehouse text.
ATTRIBUTE_FIELDS = [
    "order_id", "ship_mode", "customer_id", "customer_name", "segment",
    "country", "city", "state", "region", "product_id", "category",
    "sub_category", "product_name",
]


_TYPES = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "date": T.DateType(),
    "double": T.DoubleType(),
    "decimal(18,4)": MONEY,
    "decimal(28,4)": TOTAL,
}


def _struct(spec: str) -> T.StructType:
    """Schema from ``"name type, name type, ..."`` text (no Spark session needed)."""
    fields = re.findall(r"(\w+) (decimal\(\d+,\d+\)|\w+)", spec)
    return T.StructType([T.StructField(n, _TYPES[t], True) for n, t in fields])


CLEAN_LINE_SCHEMA = _struct(
    "src_file string, line_no bigint, row_id string, order_id string, order_date date, "
    "ship_date date, ship_mode string, customer_id string, customer_name string, "
    "segment string, country string, city string, state string, postal_code string, "
    "region string, product_id string, category string, sub_category string, "
    "product_name string, sales decimal(18,4), quantity int, discount decimal(18,4), "
    "profit decimal(18,4), region_id string, ship_mode_id string"
)

RAW_LINE_SCHEMA = _struct(
    "src_file string, line_no bigint, "
    + ", ".join(f"{c} string" for c in TEXT_FIELDS)
)

WAREHOUSE_SCHEMAS = {
    "dim_customer": _struct(
        "customer_id string, customer_name string, segment string, state string, region string"
    ),
    "dim_product": _struct(
        "product_id string, product_name string, category string, sub_category string"
    ),
    "dim_date": _struct(
        "date_id date, year int, month int, quarter int, weekday string"
    ),
    "dim_region": _struct(
        "region_id string, country string, region string, state string, city string"
    ),
    "dim_shipmode": _struct("ship_mode_id string, ship_mode string"),
    "fact_customer_behavior": _struct(
        "order_id string, customer_id string, product_id string, date_id date, "
        "sales decimal(18,4), quantity int, discount decimal(18,4), profit decimal(18,4)"
    ),
    "fact_sales": _struct(
        "order_id string, customer_id string, product_id string, region_id string, "
        "order_date date, sales decimal(18,4), quantity int, discount decimal(18,4), "
        "profit decimal(18,4)"
    ),
    "fact_shipping": _struct(
        "order_id string, customer_id string, product_id string, ship_mode_id string, "
        "order_date date, ship_date date, sales decimal(18,4), discount decimal(18,4), "
        "profit decimal(18,4)"
    ),
}

DIMENSIONS = ["dim_customer", "dim_product", "dim_date", "dim_region", "dim_shipmode"]
FACTS = ["fact_customer_behavior", "fact_sales", "fact_shipping"]
# Load order: dimensions before the facts that reference them.
TABLES = DIMENSIONS + FACTS


def primary_key(table: str) -> str:
    """The primary key of a warehouse table: its first column."""
    return WAREHOUSE_SCHEMAS[table].fieldNames()[0]


# (fact table, column, dimension table, dimension column) for the nine foreign keys.
FOREIGN_KEYS = [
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
