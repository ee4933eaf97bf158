"""Loads against a brute-force Python model of the rules, on generated lines with odd rows.

The lines are made up for the test: a few customers (one of them on most
lines), products whose attributes change between lines, orders split across
files, repeated identical lines, missing-value tokens, impossible dates and
text that is not a number.  Two batches are loaded insert-if-absent and every
table is compared with the model.
"""

from __future__ import annotations

import datetime as dt
import os
import random
import re
import tempfile
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest
from pyspark.sql import functions as F

from retailstar.plans import etl
from retailstar.schema import MISSING_TOKENS, TABLES, TEXT_FIELDS
from retailstar.sources.warehouse import Warehouse

TOKENS = set(MISSING_TOKENS)


def missing(v):
    return None if v is None or v in TOKENS else v


def mdy(v):
    v = missing(v)
    if v is None or not re.fullmatch(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", v):
        return None
    m, d, y = (int(x) for x in v.split("/"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def dec(v):
    v = missing(v)
    if v is None or not re.fullmatch(r" *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *", v):
        return None
    try:
        q = Decimal(v.strip()).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return q if abs(q) < Decimal(10) ** 14 else None


def truncated(q):
    if q is None:
        return None
    i = int(q)
    return i if -2**31 <= i < 2**31 else None


def wt(v):
    return "nan" if v is None else v


def model(lines, stored=None):
    """Tables after loading ``lines`` insert-if-absent on top of ``stored`` (dicts keyed by primary key)."""
    tables = {t: dict(stored[t]) if stored else {} for t in TABLES}
    clean = []
    for r in sorted(lines, key=lambda r: (r["src_file"], r["line_no"])):
        t = {c: missing(r[c]) for c in TEXT_FIELDS}
        od, sd = mdy(r["order_date"]), mdy(r["ship_date"])
        if od is None or sd is None or t["region"] is None:
            continue
        t.update(order_date=od, ship_date=sd, sales=dec(r["sales"]), quantity=truncated(dec(r["quantity"])),
                 discount=dec(r["discount"]), profit=dec(r["profit"]))
        clean.append(t)

    def offer(table, key, row):
        tables[table].setdefault(key, row)

    seen = {t: set() for t in TABLES}
    for t in clean:
        rows = {
            "dim_customer": (wt(t["customer_id"]), (wt(t["customer_id"]), wt(t["customer_name"]), wt(t["segment"]),
                                                     wt(t["state"]), t["region"])),
            "dim_product": (wt(t["product_id"]), (wt(t["product_id"]), wt(t["product_name"]), wt(t["category"]),
                                                   wt(t["sub_category"]))),
            "dim_date": (t["order_date"], (t["order_date"], t["order_date"].year, t["order_date"].month,
                                            (t["order_date"].month - 1) // 3 + 1, t["order_date"].strftime("%A"))),
            "dim_region": (t["region"], (t["region"], wt(t["country"]), t["region"], wt(t["state"]), wt(t["city"]))),
            "dim_shipmode": (wt(t["ship_mode"]), (wt(t["ship_mode"]), wt(t["ship_mode"]))),
        }
        oid = wt(t["order_id"])
        c, p = wt(t["customer_id"]), wt(t["product_id"])
        rows["fact_customer_behavior"] = (oid, (oid, c, p, t["order_date"], t["sales"], t["quantity"],
                                                 t["discount"], t["profit"]))
        rows["fact_sales"] = (oid, (oid, c, p, t["region"], t["order_date"], t["sales"], t["quantity"],
                                     t["discount"], t["profit"]))
        rows["fact_shipping"] = (oid, (oid, c, p, wt(t["ship_mode"]), t["order_date"], t["ship_date"],
                                        t["sales"], t["discount"], t["profit"]))
        for table, (key, row) in rows.items():
            if key not in seen[table]:
                seen[table].add(key)
                offer(table, key, row)
    return tables


def generate(seed: int, files: list[str]):
    rng = random.Random(seed)
    customers = [("C0", "Hot Buyer", "Corporate")] + [(f"C{i}", f"Name {i}", "Consumer") for i in range(1, 6)]
    lines, order = [], 0
    for f in files:
        n = rng.randint(20, 40)
        line_no = 2
        for _ in range(n):
            if rng.random() < 0.3 or order == 0:
                order += 1
            cust = customers[0] if rng.random() < 0.4 else rng.choice(customers)
            pid = f"P{rng.randint(1, 6)}"
            row = {
                "src_file": f, "line_no": line_no, "received_at": dt.datetime(2021, 3, 1),
                "row_id": str(line_no), "order_id": rng.choice([f"O{order}"] * 12 + ["", "NA"]),
                "order_date": rng.choice(["1/5/2021", "01/15/2021", "2/30/2021", "3/3/2021", " 3/3/2021", "soon",
                                          "12/31/2020", "2/29/2024"]),
                "ship_date": rng.choice(["1/9/2021", "2/1/2021", "N/A", "3/10/2021"]),
                "ship_mode": rng.choice(["Standard Class", "First Class ", "", "NaN", "SAME DAY"]),
                "customer_id": cust[0], "customer_name": rng.choice([cust[1], cust[1].upper()]),
                "segment": rng.choice([cust[2], "Home Office", "null"]), "country": "United States",
                "city": rng.choice(["Austin", "Reno", "None"]), "state": rng.choice(["Texas", "Nevada"]),
                "postal_code": "73301", "region": rng.choice(["West", "west", "NA", "Central", " East"]),
                "product_id": pid, "category": rng.choice(["Furniture", "Technology"]),
                "sub_category": "Chairs", "product_name": rng.choice([f"Item {pid}", f"Item {pid} v2", "#N/A"]),
                "sales": rng.choice(["10.5", "1e3", "1,234.56", "$4", " 12.50 ", "-3.14159", "abc", ""]),
                "quantity": rng.choice(["2", "3.7", "-1.5", "two", "99999999999"]),
                "discount": rng.choice(["0", "0.2", "NaN"]), "profit": rng.choice(["1.5", "-2", "n/a", "0.00005"]),
            }
            lines.append(row)
            if rng.random() < 0.1:
                lines.append(dict(row))  # the same line delivered twice
            line_no += 1
    return lines


def spark_rows(wh):
    return {t: sorted(map(tuple, wh.table(t).collect()), key=str) for t in TABLES}


def model_rows(tables):
    return {t: sorted(tables[t].values(), key=str) for t in TABLES}


@pytest.mark.parametrize("seed", [1, 2])
def test_two_batch_load_matches_model(spark, seed):
    files = [f"drop_2021-03-0{d}_00{k}.csv" for d in (1, 2, 3) for k in (0, 1)]
    lines = generate(seed, files)
    cols = ["src_file", "line_no", "received_at", *TEXT_FIELDS]
    df = spark.createDataFrame([tuple(r[c] for c in cols) for r in lines],
                               "src_file string, line_no bigint, received_at timestamp, "
                               + ", ".join(f"{c} string" for c in TEXT_FIELDS))
    first_files, rest = files[:3], files[3:]
    wh = Warehouse(spark, os.path.join(tempfile.mkdtemp(prefix="model-"), "warehouse"))
    etl.refresh_warehouse(spark, df.where(F.col("src_file").isin(first_files)), wh)
    stored = model([r for r in lines if r["src_file"] in first_files])
    assert spark_rows(wh) == model_rows(stored)
    etl.refresh_warehouse(spark, df.where(F.col("src_file").isin(rest)), wh)
    after = model([r for r in lines if r["src_file"] in rest], stored)
    assert spark_rows(wh) == model_rows(after)
    assert model_rows(after) == model_rows(model(lines))
