"""Streaming ingest: a stopped stream resumes from its checkpoint without loss or repeats."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from expected_tables import data_dir
from retailstar.plans import etl, jobs
from retailstar.schema import TABLES
from retailstar.sources.warehouse import Warehouse
from retailstar.streaming import ingest


def land(spark, raw, landing, files, start_time):
    """Write the given drop files of ``raw`` into ``landing``, one Parquet file each, oldest first."""
    parts = tempfile.mkdtemp(prefix="parts-")
    subset = raw.where(F.col("src_file").isin(files)).withColumn(
        "received_at", F.col("received_at").cast("timestamp_ntz"))
    subset.select(*ingest.LANDED_COLUMNS, F.col("src_file").alias("_file")).repartition("_file") \
        .write.mode("overwrite").partitionBy("_file").parquet(parts)
    os.makedirs(landing, exist_ok=True)
    for i, part_dir in enumerate(sorted(glob.glob(os.path.join(parts, "_file=*")))):
        target = os.path.join(landing, os.path.basename(part_dir)[len("_file="):] + ".parquet")
        os.rename(glob.glob(os.path.join(part_dir, "part-*"))[0], target)
        os.utime(target, (start_time + i, start_time + i))


def rows_of(wh):
    return {t: sorted(map(tuple, wh.table(t).collect()), key=str) for t in TABLES}


@pytest.fixture(scope="module")
def raw(spark):
    return spark.read.parquet(os.path.join(data_dir("odd"), "order_lines.parquet"))


def test_restarted_stream_equals_one_build(spark, raw):
    files = sorted(r.src_file for r in raw.select("src_file").distinct().collect())
    half = len(files) // 2
    root = tempfile.mkdtemp(prefix="stream-")
    landing, checkpoint = os.path.join(root, "landing"), os.path.join(root, "checkpoint")
    wh = Warehouse(spark, os.path.join(root, "warehouse"))

    land(spark, raw, landing, files[:half], 1_600_000_000)
    ingest.start_warehouse_ingest(spark, landing, wh, checkpoint, files_per_batch=300).awaitTermination()
    first_run = wh.count("fact_sales")
    land(spark, raw, landing, files[half:], 1_700_000_000)
    ingest.start_warehouse_ingest(spark, landing, wh, checkpoint, files_per_batch=300).awaitTermination()
    assert wh.count("fact_sales") > first_run

    built = Warehouse(spark, os.path.join(root, "built"))
    etl.build_warehouse(spark, jobs.order_lines(spark, data_dir("odd")), built.root)
    assert rows_of(wh) == rows_of(built)

    counts = os.path.join(root, "counts")
    q = ingest.start_rejection_counts(spark, landing, counts, os.path.join(root, "counts_checkpoint"))
    q.awaitTermination()
    streamed = dict(map(tuple, ingest.current_rejection_counts(spark, counts).collect()))
    summary = jobs.rejection_summary_by_file(spark, data_dir("odd")).groupBy().sum().first()
    assert streamed["clean"] == summary["sum(clean_lines)"]
    assert streamed["missing_region"] == summary["sum(missing_region)"]


def test_replayed_micro_batch_adds_nothing(spark, raw):
    wh = Warehouse(spark, os.path.join(tempfile.mkdtemp(prefix="replay-"), "warehouse"))
    load = ingest.load_micro_batch(wh)
    batch = raw.where(F.col("src_file") < "drop_2022").withColumn(
        "received_at", F.col("received_at").cast("timestamp_ntz"))
    load(batch, 0)
    once = rows_of(wh)
    load(batch, 0)
    assert rows_of(wh) == once


def test_many_small_files_share_a_micro_batch(spark, tmp_path):
    """Made-up lines, one in each of 1,200 files."""
    line = pa.table({c: pa.array([1 if c == "line_no" else dt.datetime(2021, 1, 1) if c == "received_at" else "x"]) for c in ingest.LANDED_COLUMNS})
    (tmp_path / "landing").mkdir()
    for i in range(1200):
        pq.write_table(line, tmp_path / "landing" / f"{i:04d}.parquet")
    query = ingest.start_rejection_counts(spark, str(tmp_path / "landing"), str(tmp_path / "counts"), str(tmp_path / "checkpoint"))
    query.awaitTermination()
    assert [p.numInputRows for p in query.recentProgress if p.numInputRows] == [1200]
    assert {r.reason: r.lines for r in ingest.current_rejection_counts(spark, str(tmp_path / "counts")).collect()}["clean"] == 0


def test_state_has_few_partitions(spark, raw, tmp_path, monkeypatch):
    monkeypatch.setattr(ingest, "STATE_PARTITIONS", 3)
    landing, checkpoint, before = str(tmp_path / "landing"), tmp_path / "checkpoint", spark.conf.get("spark.sql.shuffle.partitions")
    land(spark, raw, landing, [raw.first().src_file], 1_600_000_000)
    ingest.start_rejection_counts(spark, landing, str(tmp_path / "counts"), str(checkpoint)).awaitTermination()
    assert sorted(p.name for p in (checkpoint / "state" / "0").iterdir() if p.name.isdigit()) == ["0", "1", "2"]
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_small_loads_are_stored_in_few_files(spark, raw, tmp_path, monkeypatch):
    """However many shuffle partitions there are, the tables of a small micro-batch take no task for each."""
    files, keep = {}, etl.keep_rows

    def kept(rows, job):
        stored = keep(rows, job)
        files[job] = max(files.get(job, 0), len(stored.inputFiles()))
        return stored

    monkeypatch.setattr(etl, "keep_rows", kept)
    landing, wh = str(tmp_path / "landing"), Warehouse(spark, str(tmp_path / "warehouse"))
    wh.create()
    land(spark, raw, landing, [r.src_file for r in raw.select("src_file").distinct().orderBy("src_file").limit(4).collect()], 1_600_000_000)
    ingest.start_warehouse_ingest(spark, landing, wh, str(tmp_path / "checkpoint")).awaitTermination()
    assert wh.count("fact_sales") > 0
    assert files == {"first_lines": 1, "batch_rows": 1, "new_rows": 1}
