"""Exact duplicates against a dictionary of normalised texts."""

import hashlib
import re

import pytest
from retailstar.llm.exact_dedup import BASES, CHUNK, PRIMES, _chunk_ranges, combine, drop_duplicates, duplicate_groups, fingerprint

ROWS = [
    (5, "a  b\tc"), (3, "a b c"), (9, "a b\n\rc"), (4, " a b c"), (7, None), (6, ""), (8, " "), (2, "\t\n"),
    (1, "a b"), (10, "a b"), (11, "long " * 40_000), (12, "long  " * 40_000), (13, "long " * 39_999 + "lonh "), (14, "\0a"), (15, "a"),
]


def expected(rows):
    groups = {}
    for i, t in rows:
        groups.setdefault(re.sub("[ \t-\r]+", " ", t or ""), []).append(i)
    return {i: (min(g), len(g), i == min(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}


def test_fingerprints_combine():
    a, b = b"x" * 3000 + b"\0y", b"end of the text" * 700
    for k, (base, prime) in enumerate(zip(BASES, PRIMES)):
        part = lambda t: fingerprint(t) >> 31 * (1 - k) & 0x7FFFFFFF
        assert combine(part(a), part(b), len(b), base, prime) == part(a + b)
    assert len(a + b) > 2 * CHUNK


@pytest.mark.parametrize("primes", [PRIMES, (3, 2)])
def test_groups(spark, primes):
    """Small primes make unequal texts share fingerprints; the comparison must part them."""
    docs = spark.createDataFrame([(i, t, "x") for i, t in ROWS], "doc_id long, text string, kept string").repartition(3)
    got = {r[0]: tuple(r)[1:] for r in duplicate_groups(docs, primes=primes).collect()}
    assert got == expected(ROWS)
    kept = drop_duplicates(docs, primes=primes)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({k for k, *_ in expected(ROWS).values()})


def test_repeated_rows_null_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a"), (1, "a"), (1, "a"), (None, "b"), (None, "b")], "doc_id long, text string")
    assert sorted(map(tuple, drop_duplicates(docs).collect()), key=str) == [(1, "a"), (None, "b")]
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in duplicate_groups(docs).collect()) == [
        (0, 0, 2, True), (0, 0, 2, True), (0, 1, 3, False), (1, 1, 3, True), (1, 1, 3, True)]
    assert drop_duplicates(docs.limit(0)).count() == duplicate_groups(docs.limit(0)).count() == 0


def test_copies_meet_before_the_shuffle(spark):
    """Texts are reduced within each task; whole texts are neither joined nor exchanged as they are."""
    plan = _chunk_ranges(spark.createDataFrame([(1, "a")], "doc_id long, text string"), "text", PRIMES)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and plan.count("Exchange") == 1
    assert "partial_min" in plan[plan.index("Exchange"):]
