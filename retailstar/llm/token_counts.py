"""Token counts of the documents in flat token files that have no index.

Such a file is nothing but token ids, two or four bytes each, with an end-of-document id after each
document.  Blocks of any file are searched for that id at the same time.  A document may span blocks, so
a prefix scan over short summaries of the blocks (how many ends, and where the last one is) first tells
each block how many documents end before it and where its first one begins.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailstar.sources.warehouse import scratch_root

BLOCK_TOKENS = 1 << 22


def open_path(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path within it.  ``file:/x``, as Spark writes it, counts as a local path."""
    return fs.FileSystem.from_uri(path.replace("file:/", "file:///", 1) if path.startswith("file:/") and not path.startswith("file://") else path)


def _ends(path: str, start: int, n: int, separator: int, width: int) -> np.ndarray:
    """Places in the file, in tokens, of the separators in one block."""
    system, inner = open_path(path)
    with system.open_input_file(inner) as file:
        data = file.read_at(n * width, start * width)
    return np.flatnonzero(np.frombuffer(data, f"<u{width}") == separator) + start


def document_lengths(spark: SparkSession, folder: str, separator: int, width: int = 2, block: int = BLOCK_TOKENS) -> DataFrame:
    """One row per document of all files in ``folder``.

    Columns: ``file`` (its name), ``place`` (of the document in the file, from 0), ``start`` (its first token),
    ``n_tokens`` (without the separator) and ``closed`` (false for tokens after a file's last separator).
    Empty documents count; empty files have none.
    """
    scratch_root(spark)
    # Only names and sizes are read here: Spark leaves out the content column.
    files = spark.read.format("binaryFile").load(folder).select("path", F.floor(F.col("length") / width).alias("size")).filter("size > 0")
    blocks = files.select("path", "size", F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(block).cast("long"))).alias("start"))
    blocks = blocks.withColumn("n", F.least(F.lit(block), F.col("size") - F.col("start"))).repartition("path", "start")

    def summaries(batches):
        for rows in batches:
            found = [_ends(r["path"], r["start"], r["n"], separator, width) for r in rows.to_pylist()]
            yield pa.RecordBatch.from_arrays([
                rows["path"], rows["size"], rows["start"], rows["n"], pa.array([len(f) for f in found], pa.int64()),
                pa.array([int(f[-1]) if len(f) else None for f in found], pa.int64())], names=["path", "size", "start", "n", "ends", "last"])

    scanned = blocks.mapInArrow(summaries, "path string, size long, start long, n long, ends long, last long").checkpoint()
    before = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    scanned = scanned.select(
        "path", "size", "start", "n", F.coalesce(F.sum("ends").over(before), F.lit(0)).alias("place"),
        (F.coalesce(F.max("last").over(before), F.lit(-1)) + 1).alias("begin")).repartition("path", "start")

    def documents(batches):
        for rows in batches:
            for r in rows.to_pylist():
                ends = _ends(r["path"], r["start"], r["n"], separator, width)
                starts = np.append(r["begin"], ends + 1)
                tail = r["start"] + r["n"] == r["size"] and starts[-1] < r["size"]
                ends = np.append(ends, r["size"]) if tail else ends
                starts, closed = starts[: len(ends)], np.ones(len(ends), dtype=bool)
                closed[len(ends) - tail :] = False
                yield pa.RecordBatch.from_arrays([
                    pa.array([r["path"].rsplit("/", 1)[-1]] * len(ends), pa.string()), pa.array(r["place"] + np.arange(len(ends))),
                    pa.array(starts), pa.array(ends - starts), pa.array(closed)], names=["file", "place", "start", "n_tokens", "closed"])

    return scanned.mapInArrow(documents, "file string, place long, start long, n_tokens long, closed boolean")
