"""Cleaning of raw order lines: missing tokens, typed dates and measures, validity.

Every function here is a narrow transformation (project or filter), so a chain
of them fuses into one scan stage with no shuffle.  Filters on parsed columns
cannot be pushed into the file scan, but only the columns a caller selects
are read.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.functions.columns import (
    in_date_range,
    null_if_missing,
    parse_decimal,
    parse_mdy_date,
    truncate_to_int,
    warehouse_text,
)
from retailstar.schema import (
    CLEAN_LINE_SCHEMA,
    MEASURES,
    MISSING_TOKENS,
    TEXT_FIELDS,
)

# Reasons a raw line is dropped, in the order they are reported.
REJECTION_REASONS = ["invalid_order_date", "invalid_ship_date", "missing_region"]
# Columns a clean line must have.
REQUIRED = ["order_date", "ship_date", "region"]


def normalize_missing(
    df: DataFrame,
    cols: Sequence[str] | None = None,
    tokens: Iterable[str] = MISSING_TOKENS,
) -> DataFrame:
    """Replace missing-value tokens with NULL in the given text columns (default: all source fields present)."""
    cols = [c for c in (cols or TEXT_FIELDS) if c in df.columns]
    tokens = list(tokens)
    return df.withColumns({c: null_if_missing(c, tokens) for c in cols})


def parse_dates(
    df: DataFrame,
    cols: Sequence[str] = ("order_date", "ship_date"),
    valid_years: tuple[int, int] | None = None,
) -> DataFrame:
    """Parse month/day/year text columns into dates; bad or impossible dates become NULL.

    ``valid_years`` optionally limits dates to an inclusive range of years
    (for example the range a downstream system can store); by default every
    real calendar day with a four-digit year is kept.
    """
    parsed = {c: parse_mdy_date(c) for c in cols}
    if valid_years:
        parsed = {c: in_date_range(p, *valid_years) for c, p in parsed.items()}
    return df.withColumns(parsed)


def coerce_numeric(df: DataFrame, cols: Sequence[str] = MEASURES) -> DataFrame:
    """Parse measure texts as decimal(18,4); unparseable text becomes NULL."""
    return df.withColumns({c: parse_decimal(c) for c in cols})


def cast_measures(df: DataFrame) -> DataFrame:
    """Storage types for parsed measures: quantity is truncated toward zero to an int."""
    return df.withColumn("quantity", truncate_to_int("quantity"))


def typed_lines(raw: DataFrame) -> DataFrame:
    """Raw lines with missing tokens as NULL, dates parsed and measures cast to storage types.

    Dates and measures are parsed from the raw text; a missing token never
    parses, so the order of these steps does not matter.
    """
    return cast_measures(coerce_numeric(parse_dates(normalize_missing(raw))))


def invalid_order_dates(typed: DataFrame) -> DataFrame:
    """Lines whose order date is missing or invalid, before any line is dropped."""
    return typed.where(F.col("order_date").isNull()).select(
        "src_file", "line_no", "order_id", "order_date"
    )


def invalid_regions(typed: DataFrame) -> DataFrame:
    """Lines whose region is missing, before any line is dropped."""
    return typed.where(F.col("region").isNull()).select(
        "src_file", "line_no", "order_id", "region"
    )


def drop_incomplete(df: DataFrame, cols: Sequence[str] = REQUIRED) -> DataFrame:
    """Keep rows with a value in every one of ``cols``."""
    return df.dropna(how="any", subset=list(cols))


def fill_default(df: DataFrame, defaults: Mapping[str, str] | None = None) -> DataFrame:
    """Fill missing values with defaults; a missing region becomes 'Unknown'."""
    return df.fillna(dict(defaults or {"region": "Unknown"}))


def derive_keys(df: DataFrame) -> DataFrame:
    """Key columns of a line: region_id is the region text, ship_mode_id the ship-mode warehouse text."""
    return df.withColumns(
        {
            "region_id": F.col("region").cast("string"),
            "ship_mode_id": warehouse_text("ship_mode"),
        }
    )


def stringify(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Cast columns to text, storing a missing value as 'nan'."""
    return df.withColumns({c: warehouse_text(c) for c in cols})


def require_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where every one of ``cols`` is non-NULL."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def clean_lines(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The clean lines: typed raw lines with a valid order date, ship date and region.

    Text columns keep their exact text with missing values as NULL; region_id and
    ship_mode_id are derived.  ``keep`` names extra raw columns to carry along
    (e.g. ``received_at`` for streaming order).
    """
    return clean_typed(typed_lines(raw), keep)


def clean_typed(typed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Clean lines from already typed lines (see :func:`typed_lines`)."""
    out = derive_keys(fill_default(drop_incomplete(typed)))
    cols = [
        F.col(f.name) if f.name in out.columns else F.lit(None).cast(f.dataType).alias(f.name)
        for f in CLEAN_LINE_SCHEMA.fields
    ]
    return out.select(*cols, *[c for c in keep if c in typed.columns])
