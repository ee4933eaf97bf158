"""Column functions checked against brute force: Python's calendar arithmetic and DuckDB's ``age``."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from retailstar.functions.columns import (
    calendar_age_days,
    null_if_missing,
    parse_decimal,
    parse_mdy_date,
    truncate_to_int,
    warehouse_text,
)


def one_col(spark, values, expr, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_missing_tokens_are_exact(spark):
    got = one_col(spark, ["NA", " NA", "na", "", "None", "west", "#N/A N/A", None], null_if_missing)
    assert got == [None, " NA", "na", None, None, "west", None, None]


def test_month_day_year_dates(spark):
    texts = ["1/5/2017", "01/05/2017", "2/30/2017", "2/29/2024", "2/29/2023", " 3/3/2022",
             "1/5/23", "2023-02-11", "soon", "12/31/1999", "4/31/2020", None]
    got = one_col(spark, texts, parse_mdy_date)
    assert got == [dt.date(2017, 1, 5), dt.date(2017, 1, 5), None, dt.date(2024, 2, 29), None,
                   None, None, None, None, dt.date(1999, 12, 31), None, None]


def test_plain_decimals_only(spark):
    texts = [" 12.50 ", "1e3", "1,234.56", "$45.10", "12%", "12,5", "abc", "-", "12.5.1",
             "-1.5", ".5", "5.", "+7", "0.00005", "(3)"]
    got = one_col(spark, texts, parse_decimal)
    d = Decimal
    assert got == [d("12.5"), d("1000"), None, None, None, None, None, None, None, d("-1.5"),
                   d("0.5"), d("5"), d("7"), d("0.0001"), None]


def test_quantity_truncates_toward_zero(spark):
    got = one_col(spark, ["3.7", "-1.5", "2", "99999999999", "x"],
                  lambda c: truncate_to_int(parse_decimal(c)))
    assert got == [3, -1, 2, None, None]


def test_warehouse_text(spark):
    assert one_col(spark, [None, "x", "nan"], warehouse_text) == ["nan", "x", "nan"]


@pytest.mark.parametrize("start,end,days", [
    ((2021, 2, 1), (2021, 3, 1), 30.0),
    ((2021, 1, 5), (2021, 2, 15), 40.0),
    ((2020, 1, 1), (2021, 1, 1), 365.25),
    ((2017, 1, 15), (2017, 2, 15), 30.0),
    ((2017, 3, 10), (2017, 3, 8), -2.0),
    ((2020, 2, 29), (2020, 2, 29), 0.0),
])
def test_calendar_age_examples(spark, start, end, days):
    df = spark.createDataFrame([(dt.date(*start), dt.date(*end))], "a date, b date")
    assert df.select(calendar_age_days("b", "a")).first()[0] == days


def test_calendar_age_matches_duckdb_age_on_random_pairs(spark):
    rng = random.Random(7)
    base = dt.date(2016, 1, 1)
    pairs = [(base + dt.timedelta(days=rng.randrange(3000)),
              base + dt.timedelta(days=rng.randrange(3000))) for _ in range(3000)]
    pairs += [(dt.date(2020, 1, 31), dt.date(2020, 3, 1)), (dt.date(2019, 12, 31), dt.date(2020, 2, 29)),
              (None, dt.date(2020, 1, 1))]
    df = spark.createDataFrame(pairs, "a date, b date")
    got = [r[0] for r in df.select(calendar_age_days("b", "a")).collect()]
    con = duckdb.connect()
    con.execute("CREATE TABLE p(i INTEGER, a DATE, b DATE)")
    con.executemany("INSERT INTO p VALUES (?, ?, ?)", [(i, a, b) for i, (a, b) in enumerate(pairs)])
    expected = [r[0] for r in con.execute(
        "SELECT epoch(age(b, a)) / 86400 FROM p ORDER BY i").fetchall()]
    assert got == expected


def test_line_breaks_and_year_zero_are_not_parsed(spark):
    df = spark.createDataFrame([("5\n", "1/1/0000"), ("5", "1/1/2020\n")], "n string, d string")
    got = df.select(parse_decimal("n"), parse_mdy_date("d")).collect()
    assert [r[0] is None for r in got] == [True, False] and all(r[1] is None for r in got)
