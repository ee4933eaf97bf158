"""Components of made-up graphs."""

from __future__ import annotations

import random

import pytest

from retailstar.operators.components import components


@pytest.mark.parametrize("kind", ["chain", "star", "random", "none"])
def test_smallest_reachable_id(spark, kind):
    pick = random.Random(4)
    ids = pick.sample(range(10_000), 400)
    links = {
        "chain": list(zip(ids, ids[1:])), "star": [(ids[7], i) for i in ids], "none": [],
        "random": [tuple(pick.sample(ids, 2)) for _ in range(220)] * 2,
    }[kind]
    label = {i: i for link in links for i in link if link[0] != link[1]}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if a != b and label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    got = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(got) == len(label) and dict(map(tuple, got)) == label
