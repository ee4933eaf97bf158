"""Continuous loading of drop files with Structured Streaming.

Drop files land in a folder as Parquet, one or several drops in a file, each line carrying
its ``src_file`` and ``received_at``.  The file source picks them up oldest first, a bounded number
of bytes per micro-batch, and records its progress in the checkpoint folder.

* :func:`start_warehouse_ingest` cleans each micro-batch and loads it into
  the warehouse with the insert-if-absent rules of a daily refresh, first
  meaning earliest ``(received_at, src_file, line_no)``.  A micro-batch that is
  replayed after a failure appends nothing twice, because every append is
  keyed; no line is dropped for lateness, since there is no watermark.
* :func:`start_rejection_counts` keeps running counts of rejected and kept
  lines as a stateful streaming aggregation, checkpointed with the stream, and
  rewrites the current counts to a table after each micro-batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from retailstar.operators import audits, cleaning
from retailstar.plans.etl import load_batch, write_reports
from retailstar.schema import TEXT_FIELDS
from retailstar.sources.warehouse import Warehouse

# Landed lines: the raw text fields plus where and when each line arrived.
LANDED_COLUMNS = ["line_no", "received_at", *TEXT_FIELDS, "src_file"]
LANDED_SCHEMA = ", ".join(
    f"{c} {'bigint' if c == 'line_no' else 'timestamp_ntz' if c == 'received_at' else 'string'}"
    for c in LANDED_COLUMNS
)
# Source order of streamed lines.
ARRIVAL_ORDER = ["received_at", "src_file", "line_no"]
# Size of the files in a micro-batch.  Each one costs some dozen Spark jobs, so many small files share one.
BATCH_BYTES = 1 << 30
# Partitions of a stream's state.  Every state task reports on all of them, so the reports grow with the square of this.
STATE_PARTITIONS = 64
REASONS = cleaning.REJECTION_REASONS + ["clean"]


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Run a block with another value of a session setting."""
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def start_stateful(spark: SparkSession, writer: DataStreamWriter, available_now: bool) -> StreamingQuery:
    """Start a stream that keeps state, in at most ``STATE_PARTITIONS`` partitions."""
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    key = "spark.sql.shuffle.partitions"
    with setting(spark, key, str(min(int(spark.conf.get(key)), STATE_PARTITIONS))):
        return writer.start()  # a stream keeps the settings it was started with


def read_landed_lines(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream of raw lines from drop files landing under ``landing``, oldest files first.

    A micro-batch takes files of ``BATCH_BYTES`` in all, or ``files_per_batch`` files if given.
    """
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    return spark.readStream.schema(LANDED_SCHEMA).option(*limit).parquet(landing)


def load_micro_batch(wh: Warehouse, report_dir: str | None = None):
    """``foreachBatch`` function: report, clean and load one micro-batch into ``wh``.

    The reports and each dimension read just their own columns of the landed files.  Streams turn adaptive
    execution off; a load keeps no state and needs it, or each of its shuffles runs all partitions, however small.
    """

    def run(batch: DataFrame, epoch_id: int) -> None:
        with setting(batch.sparkSession, "spark.sql.adaptive.enabled", "true"):
            if report_dir:
                write_reports(cleaning.typed_lines(batch), f"{report_dir}/batch={epoch_id}")
            lines = cleaning.clean_lines(batch, keep=("received_at",))
            load_batch(Warehouse(batch.sparkSession, wh.root), lines, order_by=ARRIVAL_ORDER, cache_lines=False)

    return run


def start_warehouse_ingest(
    spark: SparkSession, landing: str, wh: Warehouse, checkpoint: str,
    report_dir: str | None = None, files_per_batch: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Start loading landed drop files into ``wh``; with ``available_now`` it stops when caught up.

    Tables that do not exist yet are created by the first micro-batch.
    """
    writer = (
        read_landed_lines(spark, landing, files_per_batch)
        .writeStream.foreachBatch(load_micro_batch(wh, report_dir))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def reason_rows(raw: DataFrame) -> DataFrame:
    """One row per (line, reason): each fault of a rejected line, or 'clean' for a kept line."""
    flagged = audits.rejection_flags(raw.select("order_date", "ship_date", "region"))
    reasons = F.when(F.size("reasons") == 0, F.array(F.lit("clean"))).otherwise(F.col("reasons"))
    return flagged.select(F.explode(reasons).alias("reason"))


def start_rejection_counts(
    spark: SparkSession, landing: str, table: str, checkpoint: str,
    files_per_batch: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Start the running count of lines per reason; the current counts are rewritten to ``table``."""
    spark.createDataFrame([], "reason string, lines bigint").write.mode("ignore").parquet(table)
    counts = reason_rows(read_landed_lines(spark, landing, files_per_batch)).groupBy("reason").agg(
        F.count(F.lit(1)).alias("lines"))

    def publish(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    writer = (
        counts.writeStream.outputMode("complete").foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    return start_stateful(spark, writer, available_now)


def current_rejection_counts(spark: SparkSession, table: str) -> DataFrame:
    """The published running counts, with every reason present (0 when none yet)."""
    all_reasons = spark.createDataFrame([(r,) for r in REASONS], "reason string")
    published = spark.read.schema("reason string, lines bigint").parquet(table)
    return all_reasons.join(published, "reason", "left").select(
        "reason", F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"))
