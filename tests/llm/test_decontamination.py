"""Benchmark matches against a brute-force search for every window."""

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from retailstar.llm.decontamination import _WORD_BYTES, _Items, _search, find_matches, remove_contaminated
from retailstar.llm.text import Words, utf8

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def brute_force(text, items, window):
    doc, hit, found, longest = words(text), set(), set(), 0
    for item, t in items:
        w = words(t)
        n = min(window, len(w))
        for i in range(len(w) - n + 1) if w else ():
            for j in range(len(doc) - n + 1):
                if doc[j : j + n] == w[i : i + n]:
                    hit |= set(range(j, j + n))
                    found.add(str(item))
                    k = n
                    while i + k < len(w) and j + k < len(doc) and w[i + k] == doc[j + k]:
                        k += 1
                    longest = max(longest, k)
    return len(doc), len(hit), sorted(found), longest


@pytest.mark.parametrize("block_words", [30, 10_000])
def test_against_brute_force(spark, block_words):
    rng = random.Random(3)
    text = lambda n: "".join(rng.choice(["a", "B", "é", "zz9"]) + rng.choice([" ", ", ", "\n", "_"]) for _ in range(n))
    items = [(i, text(rng.choice([0, 1, 3, 5, 8, 12]))) for i in range(2, 14)] + [(5, "only once here")]
    docs = [(i, text(rng.choice([0, 2, 6, 20, 60]))) for i in range(60)] + [(90, None), (91, "x ONLY once, here é"), (92, items[3][1] * 3)]
    docs += [(93, docs[5][1])]
    bench = spark.createDataFrame([*items, (99, None)], "item_id long, text string")
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, items string").repartition(3)
    for window in (4, 10):
        got = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.longest_match) for r in find_matches(table, bench, window=window, block_words=block_words).collect()}
        want = {i: brute_force(t, items, window) for i, t in docs}
        assert got == want
        kept = remove_contaminated(table, bench, window=window, block_words=block_words)
        assert kept.schema == table.schema
        assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, w in want.items() if w[1] == 0)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    bench = spark.createDataFrame([], "item_id long, text string")
    assert find_matches(docs, bench).select("n_words", "n_hit", "longest_match").collect() == [(2, 0, 0)]
    assert find_matches(docs.limit(0), bench).count() == 0
    assert remove_contaminated(docs, bench).count() == 1


def test_memory_of_a_long_item_with_many_copies():
    """Every place of a match is kept once for each suffix of the item, not once for each word it goes on."""
    text = pa.array([" ".join(f"w{i}" for i in range(1000))] * 200)
    found = Words(*utf8(text), _WORD_BYTES)
    hashes = found.hashes()
    items = _Items(["a"], hashes[:1000], np.array([0, 1000]), 10)
    tracemalloc.start()
    (place, length, _), (deep, at, _) = _search(found, hashes, items)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(place) == len(at) == 200 * 991 and set(length) == {10}
    assert sorted(at[deep == 1000]) == list(range(0, 200_000, 1000))
    assert peak < 200e6
