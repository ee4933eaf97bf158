"""Attribute versions and active periods on small made-up tables, against values worked out by hand or by a plain loop."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from retailstar.operators.history import attribute_history, customer_active_periods, with_valid_attributes

DAY = dt.date(2021, 1, 1)
LINES = ("src_file string, line_no long, order_date date, customer_id string, customer_name string, segment string, state string, region string, "
         "product_id string, product_name string, category string, sub_category string, sales decimal(18,4)")


def day(n: int) -> dt.date:
    return DAY + dt.timedelta(n)


def line(place, on, customer, segment, sales=1, product="p"):
    return ("f", place, day(on), customer, "Ann", segment, "Ohio", "East", product, "Desk", "Furniture", None, None if sales is None else Decimal(sales))


def test_attributes_that_return_start_a_new_version(spark):
    lines = [
        line(1, 0, "a", "Consumer", 5), line(2, 0, "a", "Corporate", 7),  # the first line of a day decides
        line(3, 4, "a", "Corporate"), line(4, 9, "a", "Consumer", None), line(5, 2, "a", "Consumer"), line(5, 2, "a", "Consumer"),  # a copy
        line(6, 3, None, None),
    ]
    got = attribute_history(spark.createDataFrame(lines, LINES)).where("dimension = 'customer'").orderBy("key", "valid_from").collect()
    assert [(r.key, r.segment, r.valid_from, r.valid_to, r.lines, r.sales, r.product_name) for r in got] == [
        ("a", "Consumer", day(0), day(3), 4, Decimal(14), None), ("a", "Corporate", day(4), day(8), 1, Decimal(1), None),
        ("a", "Consumer", day(9), None, 1, Decimal(0), None), ("nan", "nan", day(3), None, 1, Decimal(1), None)]


def test_rows_get_the_attributes_valid_on_their_date(spark):
    pick = random.Random(3)
    lines = [line(i, pick.randrange(40), pick.choice("abc"), pick.choice(["Consumer", "Corporate"])) for i in range(60)]
    history = attribute_history(spark.createDataFrame(lines, LINES)).cache()
    asked = [(i, pick.choice(["a", "b", "c", "x", None]), day(pick.randrange(-5, 50)) if pick.random() < 0.9 else None) for i in range(80)]
    rows = spark.createDataFrame([(*a, "kept") for a in asked * 2], "id long, who string, on date, segment string")
    got = with_valid_attributes(rows, history, "customer", "who", "on").collect()
    versions = sorted((r for r in history.collect() if r.dimension == "customer"), key=lambda r: r.valid_from)

    def valid(who, on):
        own = [v for v in versions if v.key == who]
        if not own or on is None:
            return None
        return ([v for v in own if v.valid_from <= on] or own[:1])[-1].segment

    assert sorted((r.id, r.valid_segment or "") for r in got) == sorted((i, valid(who, on) or "") for i, who, on in asked * 2)
    assert {r.segment for r in got} == {"kept"}


def test_active_periods(spark):
    rows = [("a", "1", 0, 5), ("a", "1", 0, 5), ("a", "2", 0, None), ("a", "3", 90, 1), ("a", "4", 181, 2), ("b", "5", 3, None)]
    table = spark.createDataFrame([(c, o, day(d), None if s is None else Decimal(s)) for c, o, d, s in rows], "customer_id string, order_id string, date_id date, sales decimal(18,4)")
    got = sorted(tuple(r) for r in customer_active_periods(table).collect())
    assert got == [("a", day(0), day(90), 3, Decimal(6)), ("a", day(181), day(181), 1, Decimal(2)), ("b", day(3), day(3), 1, Decimal(0))]
    assert customer_active_periods(table.limit(0)).count() == 0
