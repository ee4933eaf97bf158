"""URL verdicts: rules by hand, the models on hosts that the rules don't cover, and their ratios from plain counts."""

import math
import random
from collections import Counter

import pytest
from retailstar.llm.url_filter import ORDERS, SMOOTHING, Models, Rule, judge

RULES = [Rule("allow", "org", "/"), Rule("block", "bad.org", "/x"), Rule("block", "com", "/casino")]


def test_rules_and_models(spark):
    urls = [f"http://site{i}.org/garden/rose-{i}" for i in range(200)] + [f"https://h{i}.com/casino-bonus-{i}" for i in range(200)]
    special = [
        "HTTP://A.Bad.ORG/xyz?q", "http://bad.org/", "http://notbad.org/x", "http://org/", "http://a.org", "no scheme", None, "://",
        "http://shop.net/garden/rose-777", "http://shop.net/casino-bonus-12", "a://b://c.org/d#e",
    ]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls + special)], "page_id long, url string, rule string")
    got = {r.page_id: r for r in judge(pages, RULES).collect()}
    assert len(got) == len(urls + special)
    rows = [got[len(urls) + i] for i in range(len(special))]
    assert [(r.host, r.path) for r in rows[:8]] == [
        ("a.bad.org", "/xyz"), ("bad.org", "/"), ("notbad.org", "/x"), ("org", "/"), ("a.org", ""), ("", ""), ("", ""), ("", "")]
    assert [r.rule for r in rows[:8]] == ["bad.org/x", "org/", "org/", "org/", None, None, None, None]
    assert [r.verdict for r in rows[:4]] == ["block", "allow", "allow", "allow"]
    assert (rows[8].verdict, rows[9].verdict) == ("allow", "block")
    assert (rows[10].host, rows[10].path) == ("b:", "//c.org/d")
    assert {r.verdict for r in got.values()} == {"allow", "block"}
    assert judge(pages.limit(0), RULES).count() == 0


def plain_ratio(url, labelled):
    """The difference of both log-likelihoods per byte, from counts of strings."""
    logs = []
    for allowed in (True, False):
        contexts, following = Counter(), Counter()
        for text in (b"\0" * ORDERS + u.encode() for u, a in labelled if a == allowed):
            for i in range(ORDERS, len(text)):
                for order in range(ORDERS):
                    contexts[order, text[i - order : i]] += 1
                    following[order, text[i - order : i + 1]] += 1
        text, log = b"\0" * ORDERS + url.encode(), 0
        for i in range(ORDERS, len(text)):
            chance = 1 / 256
            for order in range(ORDERS):
                chance = (following[order, text[i - order : i + 1]] + SMOOTHING * chance) / (contexts[order, text[i - order : i]] + SMOOTHING)
            log += math.log(chance)
        logs.append(log)
    return (logs[0] - logs[1]) / len(url.encode()) if url else 0


@pytest.mark.parametrize("shared", [0, 40, 1 << 20])
def test_ratios_equal_plain_counts(spark, shared):
    """However many counts are broadcast, and how many come by a join."""
    rng = random.Random(5)
    labelled = list({"".join(rng.choices("abé/?", k=rng.randint(1, 12))): rng.random() < 0.5 for _ in range(60)}.items())
    urls = ["".join(rng.choices("abcé/?", k=rng.randint(1, 30))) for _ in range(30)] + ["", "a" * 3000]
    models = Models(spark.createDataFrame(labelled, "_url string, _allowed boolean"), shared)
    assert len(models.shared.value.gram) <= shared
    got = {r._url: r.ratio for r in models.ratios(spark.createDataFrame([(u,) for u in urls], "_url string")).collect()}
    assert got == pytest.approx({u: plain_ratio(u, labelled) for u in urls})


def test_query_strings_count(spark):
    urls = [f"http://a{i}.org/p?topic=garden-{i}" for i in range(100)] + [f"http://b{i}.com/casino?topic=poker-{i}" for i in range(100)]
    special = ["http://shop.net/p?topic=garden-5", "http://shop.net/p?topic=poker-5"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls + special)], "page_id long, url string")
    got = {r.page_id: r for r in judge(pages, RULES).collect()}
    assert got[200].path == got[201].path and got[200].ratio > got[201].ratio
