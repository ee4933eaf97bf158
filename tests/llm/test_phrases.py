"""Phrases against exhaustive counts."""

import random
import re
from collections import Counter, defaultdict

import pytest

from retailstar.llm import phrases
from retailstar.llm.phrases import collocations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def exhaustive(docs, longest, least, best):
    counts, total, rows = defaultdict(Counter), Counter(), []
    for text, lang in docs:
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        within = {p[i : i + k] for p, a in found.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if f[p[i : i + k]] <= a}
        scored = []
        for p in found.keys() - within:
            score, k = min((1000 * f[p] * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        rows += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:best])]
    return sorted(rows)


@pytest.mark.parametrize("block, broadcast", [(1 << 23, 1 << 26), (300, 1 << 26), (300, 700)])
def test_equals_exhaustive_counts(spark, monkeypatch, block, broadcast):
    monkeypatch.setattr(phrases, "BLOCK", block)
    monkeypatch.setattr(phrases, "BROADCAST", broadcast)
    pick = random.Random(5)
    words, ends = ["a", "B", "b", "the", "of", "Öl", "öl", "new york", "x\ty", "1"], [" ", " ", "  ", ", ", ".\n", "\r\n", "\x0b", " ? "]
    text = lambda n: "".join(pick.choice(words) + pick.choice(ends) for _ in range(n))
    docs = [(text(pick.randrange(60)), pick.choice(["en", "de", None, "und"])) for _ in range(150)]
    docs += [(None, "en"), ("", None), (" .. ", "fr"), ("a b c d e f g " * 40, "en"), ("one", "it"), (text(3000), "de")] + [("same words again, same words again", "en")] * 30
    table = spark.createDataFrame([(i, t, l, 1, "x") for i, (t, l) in enumerate(docs)], "doc_id long, text string, lang string, n int, block string")
    for longest, least, best in ((5, 4, 2000), (3, 10, 7), (2, 1, 5)):
        assert sorted(map(tuple, collocations(table, longest=longest, least=least, best=best).collect())) == exhaustive(docs, longest, least, best)
    assert collocations(table.limit(0)).count() == 0


def test_phrases_are_stored_once(spark, monkeypatch, tmp_path):
    """A relation has a row for each block of text, not one for each phrase too; counts are summed in several parts."""
    monkeypatch.setattr(phrases, "run_folder", lambda *_: str(tmp_path))
    monkeypatch.setattr(phrases, "PART", 10)
    docs = [("one two three four five six. " * 9, "en"), ("two three, five six one two", "de")] * 8
    table = spark.createDataFrame(docs, "text string, lang string").coalesce(1)
    assert sorted(map(tuple, collocations(table, least=3).collect())) == exhaustive(docs, 5, 3, 2000)
    assert [spark.read.parquet(f"{tmp_path}/places{k}").count() for k in range(1, 6)] == [1] * 5


def test_stored_counts_are_compressed(spark, monkeypatch, tmp_path):
    """Spark passes rows on compressed, so a block of text with many different phrases takes little of its memory."""
    monkeypatch.setattr(phrases, "run_folder", lambda *_: str(tmp_path))
    pick = random.Random(3)
    docs = [(" ".join(str(pick.randrange(100)) for _ in range(2000)), "en") for _ in range(10)]
    found = collocations(spark.createDataFrame(docs, "text string, lang string").coalesce(1), least=3)
    assert sorted(map(tuple, found.collect())) == exhaustive(docs, 5, 3, 2000)
    count, size = spark.read.parquet(f"{tmp_path}/places2").selectExpr("sum(phrases)", "sum(octet_length(counts))").first()
    assert count > 5000 and size < 12 * count  # a count and two ids have 24 bytes
