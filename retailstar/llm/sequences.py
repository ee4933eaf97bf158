"""Texts of different lengths side by side, so that one numpy call advances all of them by a word."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def time_major(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(order, active, longest): how to walk sequences in step.

    ``first`` holds where each sequence begins, and the total.  ``order`` lists all elements by
    their place in the sequence, and within a place by sequence length, longest first; ``active``
    is the number of sequences that reach each place, so the first rows of a state are always
    those that go on.  ``longest`` lists the sequences in that order.
    """
    length = np.diff(first)
    longest = np.argsort(-length, kind="stable")
    rank = np.empty(len(length), np.int64)
    rank[longest] = np.arange(len(length))
    active = np.cumsum(np.bincount(length, minlength=1)[::-1])[::-1][1:]
    place = np.arange(first[-1]) - np.repeat(first[:-1], length)
    order = np.empty(first[-1], np.int64)
    order[np.concatenate([[0], np.cumsum(active)])[place] + np.repeat(rank, length)] = np.arange(first[-1])
    return order, active, longest


def crc_remainder(id: str, divisor: int):
    """crc32 of the id as text, modulo ``divisor``: a fixed split of documents into parts."""
    return F.crc32(F.col(id).cast("string").cast("binary")) % divisor


def sample(rows: DataFrame, order: Column, most: int) -> DataFrame:
    """At most ``most`` rows: those that come first by a hash.  Only the hashes are sorted, not the rows."""
    last = rows.select(order.alias("order")).orderBy("order").limit(most).agg(F.max("order")).first()[0]
    return rows.filter(order <= F.lit(last)).limit(most)
