"""Exact duplicates by composable polynomial fingerprints.

A text is cut into chunks, each chunk is hashed as a polynomial modulo two primes, and the
chunk hashes combine by length-shifted arithmetic: ``h(ab) = h(a) * B**len(b) + h(b)``.  Texts
with equal fingerprints are then compared chunk by chunk.  The comparison is an aggregation
(the least and the greatest chunk at each place must agree), so a group of any size is reduced
before it is shuffled and never meets in one task.

Texts are equal when they are identical after each run of ASCII white space is replaced by one
space.  Null counts as the empty text, and all empty texts are equal.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from retailstar.llm.text import blocks, utf8
from retailstar.sources.warehouse import scratch_root

PRIMES = (2147483647, 2147483629)
BASES = (1103515245, 1566083941)
CHUNK = 4096
COMPARED_CHUNK = 1 << 16
"""Characters compared at once."""


def _powers(base: int, prime: int) -> np.ndarray:
    powers = [1]
    for _ in range(CHUNK):
        powers.append(powers[-1] * base % prime)
    return np.array(powers[::-1], dtype=np.int64)  # powers[0] shifts by a whole chunk


_TABLES = [_powers(b, p) for b, p in zip(BASES, PRIMES)]


def combine(left: int, right: int, right_length: int, base: int, prime: int) -> int:
    """Hash of two neighbouring parts from the hashes of each."""
    return (left * pow(base, right_length, prime) + right) % prime


def fingerprint(data: bytes, primes: tuple[int, int] = PRIMES) -> int:
    """62-bit fingerprint of one text: both hashes side by side."""
    values = np.frombuffer(data, np.uint8).astype(np.int64)
    result = 0
    for base, prime, powers in zip(BASES, primes, _TABLES if primes == PRIMES else [_powers(b, p) for b, p in zip(BASES, primes)]):
        if len(values) <= CHUNK:
            h = int(values @ powers[len(powers) - len(values) :]) % prime
        else:
            padded = np.concatenate([np.zeros(-len(values) % CHUNK, np.int64), values])  # leading zeros add nothing
            h = 0
            for part in (padded.reshape(-1, CHUNK) @ powers[1:] % prime).tolist():
                h = (h * int(powers[0]) + part) % prime
        result = result << 31 | h
    return result


def normalized(data: bytes) -> bytes:
    """Each run of ASCII white space as one space."""
    words = data.split()
    if not words:
        return b" " if data else b""
    return b" " * data[:1].isspace() + b" ".join(words) + b" " * data[-1:].isspace()


def _with_fingerprints(docs: DataFrame, keep: list[str], text: str, primes, digest=False, spaced=False) -> DataFrame:
    """The columns of ``keep`` and the fingerprint, length, digest and normalised text of each row."""
    fields = StructType([docs.schema[c] for c in keep]).add("_print", "long").add("_bytes", "long")
    if digest:
        fields = fields.add("_sha", "string")
    if spaced:
        fields = fields.add("_text", "string")

    def run(batches):
        for rows in blocks(batches, text):
            data, offsets = utf8(rows[text])
            data = data.tobytes()
            texts = [normalized(data[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
            columns = [rows[c] for c in keep]
            columns += [pa.array([fingerprint(t, primes) for t in texts], pa.int64()), pa.array([len(t) for t in texts], pa.int64())]
            if digest:
                columns.append(pa.array([hashlib.sha256(t).hexdigest() for t in texts]))
            if spaced:
                columns.append(pa.array(texts, pa.binary()).cast(pa.string()))
            yield pa.RecordBatch.from_arrays(columns, names=fields.names)

    return docs.select(*dict.fromkeys([*keep, text])).mapInArrow(run, fields)


def _chunk_ranges(docs: DataFrame, text: str, primes) -> DataFrame:
    """The least and the greatest chunk at each place of all texts with one fingerprint and length.

    Each task reduces its copies of a text to one before anything is shuffled.
    """
    chunks = _with_fingerprints(docs, [], text, primes, spaced=True).select(
        "_print", "_bytes",
        F.posexplode(F.transform(
            F.sequence(F.lit(0), F.floor(F.length("_text") / COMPARED_CHUNK).cast("int")),
            lambda i: F.substring(F.col("_text"), i * COMPARED_CHUNK + 1, F.lit(COMPARED_CHUNK)),
        )).alias("place", "chunk"),
    )
    return chunks.groupBy("_print", "_bytes", "place").agg(F.min("chunk").alias("least"), F.max("chunk").alias("greatest"))


def _prints_differ(docs: DataFrame, text: str, primes) -> bool:
    """Whether any two texts with the same fingerprint and length differ, compared chunk by chunk."""
    return not _chunk_ranges(docs, text, primes).filter("least <> greatest").isEmpty()


def duplicate_groups(docs: DataFrame, id: str = "doc_id", text: str = "text", primes=PRIMES) -> DataFrame:
    """One row per document: ``id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    ``keep_id`` is the smallest id among equal texts and the only one kept.  Rows without an id
    give way to any row that has one.  Rows that repeat an id and a text are one document and are
    kept or dropped together; ``group_size`` counts rows.  An empty table gives an empty result.
    """
    scratch_root(docs.sparkSession)
    docs = docs.select(F.col(id).alias("_id"), F.col(text).alias("text"))
    prints = _with_fingerprints(docs, ["_id"], "text", primes, digest=True).checkpoint()
    key = ["_print", "_bytes"]
    if _prints_differ(docs, "text", primes):
        key.append("_sha")
    # Stored, so that the join shuffles both sides anew and Spark can split a group that holds many rows.
    groups = prints.groupBy(*key).agg(F.min("_id").alias("keep_id"), F.count("*").alias("group_size")).checkpoint()
    return prints.join(groups, key).select(
        F.col("_id").alias(id), "keep_id", "group_size",
        F.col("_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("_sha").alias("text_sha256"),
    )


def drop_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", primes=PRIMES) -> DataFrame:
    """The documents, whole rows, without those whose text equals that of a smaller id.

    Exactly one row of each group of equal texts stays, also when rows repeat or lack an id.
    """
    columns = docs.columns
    named = docs.toDF(*[f"c{i}" for i in range(len(columns))])
    id, text = f"c{columns.index(id)}", f"c{columns.index(text)}"
    differ = _prints_differ(named, text, primes)
    rows = _with_fingerprints(named, named.columns, text, primes, digest=differ)
    first = Window.partitionBy("_print", "_bytes", *["_sha"] * differ).orderBy(F.col(id).asc_nulls_last())
    return rows.withColumn("_row", F.row_number().over(first)).filter("_row = 1").select(*named.columns).toDF(*columns)
