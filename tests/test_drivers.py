"""Drivers of change against an exhaustive search over made-up lines."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal
from itertools import combinations

import pytest

from expected_tables import data_dir
from retailstar.operators.analysis import current_lines
from retailstar.operators.cleaning import clean_lines
from retailstar.operators.drivers import ATTRIBUTES, change_drivers, monthly_changes
from retailstar.plans import jobs


def exhaustive(lines, parts=5):
    months, rows = {r[0].replace(day=1) for r in lines}, []
    for month in months:
        before = (month - dt.timedelta(1)).replace(day=1)
        if before not in months:
            continue
        left = [(tuple(a or "nan" for a in r[1:7]), (r[7] or 0) * (1 if r[0].replace(day=1) == month else -1)) for r in lines if r[0].replace(day=1) in (month, before)]
        for part in range(1, parts + 1):
            sums = defaultdict(Decimal)
            for attributes, sales in left:
                for size in range(1, 7):
                    for some in combinations(range(6), size):
                        sums[tuple(attributes[i] if i in some else None for i in range(6))] += sales
            key = lambda s: (-abs(sums[s]), sum(a is not None for a in s), [(a is None, a or "") for a in s])
            best = min((s for s in sums if sums[s]), key=key, default=None)
            if best is None:
                break
            rows.append((month.strftime("%Y-%m"), part, *best, sums[best]))
            left = [x for x in left if not all(b is None or a == b for a, b in zip(x[0], best))]
        rows.append((month.strftime("%Y-%m"), 0, *[None] * 6, sum((s for _, s in left), Decimal(0))))
    return sorted(rows, key=lambda r: r[:2])


@pytest.mark.parametrize("values", [2, 3])
def test_equals_exhaustive_search(spark, values):
    pick = random.Random(values)
    value = lambda: pick.choice([*"ABC"[:values], None] if pick.random() < 0.1 else "ABC"[:values])
    lines = [(dt.date(2021, pick.choice([1, 2, 3, 5, 6, 12]), 3), *[value() for _ in range(6)], pick.choice([None, Decimal(pick.randrange(-2, 6))])) for _ in range(150)]
    lines += [(dt.date(2022, 1, 9), *"AAAAAA", Decimal(3)), (dt.date(2022, 2, 9), *"AAAAAA", Decimal(3))]  # nothing changed
    table = spark.createDataFrame(lines, "order_date date, " + ", ".join(f"{a} string" for a in ATTRIBUTES) + ", sales decimal(18,4)")
    got = sorted(map(tuple, change_drivers(monthly_changes(table)).collect()), key=lambda r: r[:2])
    assert got == exhaustive(lines)


def test_parts_add_up(spark):
    tables = data_dir("sf0.001")
    got, total = defaultdict(Decimal), defaultdict(Decimal)
    for r in jobs.sales_change_drivers(spark, tables).collect():
        got[r.month] += r.change
    for r in current_lines(clean_lines(jobs.order_lines(spark, tables))).select("order_date", "sales").collect():
        total[r.order_date.replace(day=1)] += r.sales or 0
    months = {m.strftime("%Y-%m"): total[m] - total[b] for m in list(total) if (b := (m - dt.timedelta(1)).replace(day=1)) in total}
    assert got == months
