"""Completed orders from the stream equal a plain loop over all lines, also after a stop."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from expected_tables import data_dir
from retailstar.operators.cleaning import clean_lines
from retailstar.streaming.orders import completed_orders, start_completed_orders
from test_streaming import land

PAUSE = dt.timedelta(days=30)


def expected(raw):
    """Runs of each order that a later line of the table completes."""
    lines = clean_lines(raw, keep=["received_at"]).where("order_id is not null").dropDuplicates(["src_file", "line_no"])
    by_order, newest = defaultdict(list), raw.agg(F.max("received_at")).first()[0]
    for r in lines.select("order_id", "received_at", "src_file", "quantity", "sales").collect():
        by_order[r.order_id].append(r)
    total = lambda values: sum(v for v in values if v is not None) if any(v is not None for v in values) else None
    found = []
    for order, rows in by_order.items():
        rows.sort(key=lambda r: r.received_at)
        cuts = [0, *(i for i in range(1, len(rows)) if rows[i].received_at - rows[i - 1].received_at > PAUSE), len(rows)]
        for a, b in zip(cuts, cuts[1:]):
            run = rows[a:b]
            if newest - run[-1].received_at > PAUSE:
                files = [r.src_file for r in run]
                found.append((order, min(files), max(files), len(run), total([r.quantity for r in run]), total([r.sales for r in run])))
    return sorted(found)


def test_stream_equals_a_loop_and_resumes(spark, tmp_path):
    raw = spark.read.parquet(data_dir("odd") + "/order_lines.parquet").where("src_file < 'drop_2021-08'").cache()
    newest = raw.agg(F.max("received_at")).first()[0]
    some = clean_lines(raw).select("src_file", "line_no").first()
    line = raw.where((F.col("src_file") == some.src_file) & (F.col("line_no") == some.line_no)).limit(1)
    # Made-up lines: a gap of exactly the pause, one just above it, and a last line that is not clean but completes orders.
    extra = [("A", 0, "1/5/2021"), ("B", 0, "1/5/2021"), ("A", 30, "1/5/2021"), ("B", 31, "1/5/2021"), ("C", 62, "soon")]
    for i, (order, days, date) in enumerate(extra):
        raw = raw.unionByName(line.withColumns({
            "order_id": F.lit(order), "order_date": F.lit(date), "src_file": F.lit(f"drop_2022-01-0{i + 1}_000.csv"),
            "received_at": F.lit(newest + dt.timedelta(days=days)).cast(raw.schema["received_at"].dataType)}))
    files = sorted(r.src_file for r in raw.select("src_file").distinct().collect())  # also the order of arrival
    landing, table, checkpoint = (str(tmp_path / name) for name in ("landing", "orders", "checkpoint"))
    seen = []
    for part in (files[: len(files) // 2], files[len(files) // 2 :]):
        land(spark, raw, landing, part, 1_600_000_000 + 100_000 * len(seen))
        start_completed_orders(spark, landing, table, checkpoint, files_per_batch=40).awaitTermination()
        seen.append(completed_orders(spark, table).count())
    assert 0 < seen[0] < seen[1]
    assert sorted(map(tuple, completed_orders(spark, table).collect())) == expected(raw)
