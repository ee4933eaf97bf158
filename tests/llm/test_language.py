"""Language identification on small invented languages, and the field's marginals against all labelings."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
from retailstar.llm.language import _LETTERS, LONGEST_WORD, features, fit, fit_documents, keep_known, languages, marginals
from retailstar.llm.text import Words, utf8


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(0)
    first, moves = np.array([0, 3, 3, 4, 8]), rng.normal(size=(3, 3))
    scores = rng.normal(size=(8, 3))
    got, expected = marginals(scores, first, moves)
    want, pairs = np.zeros((8, 3)), np.zeros((3, 3))
    for a, b in zip(first, first[1:]):
        weights = {}
        for path in product(range(3), repeat=b - a):
            weights[path] = np.exp(sum(scores[a + i, y] for i, y in enumerate(path)) + sum(moves[x, y] for x, y in zip(path, path[1:])))
        for path, w in weights.items() if b > a else ():
            for i, y in enumerate(path):
                want[a + i, y] += w / sum(weights.values())
            for x, y in zip(path, path[1:]):
                pairs[x, y] += w / sum(weights.values())
    assert np.allclose(got, want) and np.allclose(expected, pairs)


def _text(rng, language, n):
    ends = {"aa": ["ung", "heit", "lich"], "bb": ["tion", "eau", "eux"]}[language]
    return " ".join(rng.choice("bdfgklmn") + rng.choice("aeiou") + rng.choice(ends) for _ in range(n))


def test_documents(spark):
    rng = random.Random(2)
    rows = [(i, _text(rng, lang := rng.choice(["aa", "bb"]), rng.randint(3, 60)), lang) for i in range(300)]
    odd = [(900, None, "aa"), (901, "", "aa"), (902, "12 !? 😀", "bb"), (903, _text(rng, "aa", 30), None), (None, _text(rng, "aa", 20) + " " + _text(rng, "bb", 70), None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string").repartition(3)
    model = fit_documents(docs.filter("doc_id % 3 > 0"))
    got = {r.doc_id: r for r in languages(docs, model).collect()}
    held_out = [r for r in rows if r[0] % 3 == 0]
    assert sum(got[i].lang_pred == lang for i, _, lang in held_out) > 0.97 * len(held_out)
    assert [got[i].lang_pred for i in (900, 901, 902, 903, None)] == ["und", "und", "und", "aa", "bb"]
    assert all(0 <= r.score <= 1 for r in got.values()) and 0.6 < got[None].score < 0.9
    kept = keep_known(docs, model)
    assert kept.schema == docs.schema and kept.count() == len(rows) + 2
    assert languages(docs.limit(0), model).count() == 0
    assert {r.lang_pred for r in languages(docs, fit([], [])).collect()} == {"und"}


def test_all_trigrams_are_features():
    """Also in long words and in writing without spaces, where a whole sentence is one run of letters."""
    text = "donaudampfschifffahrt 我们今天下午去公园散步然后回家吃晚饭"
    data, offsets = utf8(pa.array([text]))
    words = Words(data, offsets, _LETTERS, LONGEST_WORD)
    assert words.length.max() == LONGEST_WORD and words.length.sum() == len(text.encode()) - 1
    plain = features(words, words.hashes(), np.arange(len(words)))
    for at in np.flatnonzero(_LETTERS[data]):
        changed = data.copy()
        changed[at] ^= 1
        other = Words(changed, offsets, _LETTERS, LONGEST_WORD)
        assert (features(other, other.hashes(), np.arange(len(other)))[:, 7:] != plain[:, 7:]).any()
