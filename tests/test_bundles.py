"""Sets of products against all intersections of made-up baskets."""

from __future__ import annotations

import random

import pytest

from retailstar.operators import bundles
from retailstar.operators.bundles import product_sets
from retailstar.sources.warehouse import keep_rows


def exhaustive(baskets):
    """A set that no further product can join is what some baskets have in common."""
    common = set(baskets)
    while True:
        more = common | {a & b for a in common for b in baskets}
        if more == common:
            break
        common = more
    counts = {s: sum(s <= b for b in baskets) for s in common if len(s) >= 3}
    return sorted((sorted(s), n) for s, n in counts.items() if n >= 3)


def found(spark, baskets):
    rows = [(f"o{i}", p) for i, basket in enumerate(baskets) for p in basket]
    got = product_sets(spark.createDataFrame(rows, "order_id string, product_id string"))
    return sorted((r.products, r.orders) for r in got.collect())


@pytest.mark.parametrize("always", ["", "m", "amz"])
def test_sets_equal_all_intersections(spark, always):
    """Also where some products lie in every basket."""
    rng = random.Random(7)
    baskets = [frozenset(rng.sample("abcdeFG h", rng.randint(3, 7))) | set(always) for _ in range(25)]
    want = exhaustive(baskets)
    assert len(want) > 20
    assert found(spark, baskets) == want


def test_large_sets_and_no_sets(spark):
    """A set of forty products has 2**40 subsets; only the set itself is given."""
    large = frozenset(f"p{i:02d}" for i in range(40))
    assert found(spark, [large] * 3 + [frozenset("ab")] * 9) == [(sorted(large), 3)]
    assert found(spark, [large] * 2) == found(spark, []) == []


def test_baskets_that_no_set_can_grow_in_are_dropped(spark, monkeypatch):
    """Where no two products share enough baskets, nothing is left after the first round."""
    kept = []

    def keep(rows, job):
        kept.append((job, keep_rows(rows, job)))
        return kept[-1][1]

    monkeypatch.setattr(bundles, "keep_rows", keep)
    baskets = [frozenset([f"a{i}", f"b{j}", f"c{(i + j) % 9}"]) for i in range(9) for j in range(9)] + [frozenset("xyz")] * 3
    assert found(spark, baskets) == [(["x", "y", "z"], 3)]
    assert [rows.count() for job, rows in kept if job == "baskets"] == [84, 0]


@pytest.mark.parametrize("cut_to", [0, 2])
def test_sets_do_not_depend_on_cutting_baskets(spark, monkeypatch, cut_to):
    monkeypatch.setattr(bundles, "CUT_TO", cut_to)
    rng = random.Random(3)
    baskets = [frozenset(rng.sample("abcdefgh", rng.randint(3, 6))) for _ in range(20)]
    assert found(spark, baskets) == exhaustive(baskets)
