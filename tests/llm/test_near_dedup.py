"""Near duplicates against all pairs of small tables."""

import random

import pytest
from retailstar.llm import near_dedup
from retailstar.llm.near_dedup import drop_near_duplicates, near_duplicates


def shingles(text, size):
    words = (text or "").encode().lower().split()
    if not words:
        return set()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))}


def brute_force(docs, size, percent):
    sets, component = {i: shingles(t, size) for i, t in docs}, {i: i for i, _ in docs}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(component[a], component[b])
            changed |= component[a] != component[b]
            component[a] = component[b] = least
    return {i: (len(sets[i]), component[i], component[i] == i) for i in sets}


@pytest.mark.parametrize("size,percent", [(3, 85), (5, 80)])
def test_against_all_pairs(spark, size, percent):
    """Families of copies, one larger than a node that is compared whole, with texts near the limit."""
    rng = random.Random(11)
    vocabulary = [f"w{i}" for i in range(3000)]
    docs = []
    for family in [1] * 30 + [2, 3, 5, 8, 13] + [250]:
        base = rng.choices(vocabulary, k=rng.randint(60, 200))
        for _ in range(family):
            words = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 3, 5, 8]) if family > 1 else 0):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            docs.append((" " if rng.random() < 0.5 else "\n").join(words))
    docs += [None, "", " \t", "One", "one", "two words", "Two  words", "é É", "é é", " ".join(vocabulary * 3)]
    rng.shuffle(docs)
    docs = list(enumerate(docs, 100))
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, component string").repartition(4)
    got = {r[0]: tuple(r)[1:] for r in near_duplicates(table, shingle=size, percent=percent).collect()}
    want = brute_force(docs, size, percent)
    assert got == want
    kept = drop_near_duplicates(table, shingle=size, percent=percent)
    assert kept.columns == table.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, w in want.items() if w[2])


@pytest.mark.parametrize("small_node,block", [(2000, 1 << 22), (40, 5000)])
def test_linked_with_one_of_many(spark, monkeypatch, small_node, block):
    """Each odd document is linked with one member of a family, and lies just below the limit with all others."""
    monkeypatch.setattr(near_dedup, "SMALL_NODE", small_node)
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", block)
    core, docs = [f"c{i}" for i in range(400)], []
    for i in range(150):
        docs.append(core + [f"m{i}_{k}" for k in range(4)])
    for i in range(12):
        own = [f"e{i}_{k}" for k in range(70)]
        docs += [core + own[:6], core + own]
    docs = [(i, " ".join(words)) for i, words in enumerate(docs)]
    want = brute_force(docs, 1, 85)
    assert {w[1] for w in want.values()} == {0}
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    assert {r[0]: tuple(r)[1:] for r in near_duplicates(table, shingle=1, percent=85).collect()} == want


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b"), (2, "a b"), (2, "a b"), (3, "a b"), (None, None)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in near_duplicates(docs).collect())
    assert got == [(0, 0, True), (0, 0, True), (2, 2, True), (2, 2, True), (3, 2, False)]
    assert near_duplicates(docs.limit(0)).count() == drop_near_duplicates(docs.limit(0)).count() == 0
