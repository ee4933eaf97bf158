"""Full totals of each order, reported once its lines have stopped arriving.

The lines of an order form a session: it stays open while each line arrives within the pause after the one before.  The
newest arrival of any line moves the watermark, and an order whose pause has passed by then is written, once, and its
state dropped.  Open sessions are part of the stream's checkpoint, so a restart neither loses nor repeats an order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from retailstar.operators.cleaning import REQUIRED, typed_lines
from retailstar.schema import TOTAL
from retailstar.streaming.ingest import read_landed_lines, start_stateful

PAUSE = "720 hours"
COMPLETED_SCHEMA = "order_id string, first_file string, last_file string, lines bigint, quantity bigint, sales decimal(28,4)"


def order_runs(raw: DataFrame, pause: str = PAUSE) -> DataFrame:
    """Runs of each order's clean lines in which each arrives at most ``pause`` after the one before, with their totals.

    Lines missing an order id are left out, and copies of a line (same file and number) count once.  On a stream, in
    append mode, a run comes out when a line arrives later than ``pause`` after its last one.
    """
    # Wall-clock time counted as if in UTC, so that no change of clocks shortens a pause.
    arrived = F.timestamp_micros(F.expr("timestampdiff(microsecond, timestamp_ntz'1970-01-01 00:00:00', received_at)"))
    # One millisecond of delay keeps a file that arrives at the same moment as the newest line.
    lines = typed_lines(raw).withColumn("arrived", arrived).withWatermark("arrived", "1 millisecond")
    clean = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in [*REQUIRED, "order_id"]])
    # Depends on the arrival, so that Spark can't drop lines before they have moved the watermark.
    kept = lines.where(F.when(F.col("arrived").isNotNull(), clean)).select("order_id", "src_file", "line_no", "arrived", "quantity", "sales")
    return kept.dropDuplicates(["src_file", "line_no", "arrived"]).groupBy("order_id", F.session_window("arrived", pause)).agg(
        F.min("src_file").alias("first_file"), F.max("src_file").alias("last_file"), F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("quantity"), F.sum("sales").cast(TOTAL).alias("sales")).drop("session_window")


def start_completed_orders(
    spark: SparkSession, landing: str, table: str, checkpoint: str, files_per_batch: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Start writing completed orders of landed drop files to the Parquet folder ``table``; each is written once."""
    runs = order_runs(read_landed_lines(spark, landing, files_per_batch))
    writer = runs.writeStream.outputMode("append").format("parquet").option("path", table).option("checkpointLocation", checkpoint)
    return start_stateful(spark, writer, available_now)


def completed_orders(spark: SparkSession, table: str) -> DataFrame:
    """The orders written so far."""
    return spark.read.schema(COMPLETED_SCHEMA).parquet(table)
