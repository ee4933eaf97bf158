"""Language model: counts and base scores by hand, a distribution that sums to one, and gain on held-out text."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
from retailstar.llm import language_model
from retailstar.llm.gru import backward, forward
from retailstar.llm.language_model import score_documents, tokens


def test_gradient():
    random = np.random.default_rng(0)
    inputs, weights = random.normal(size=(4, 2, 9)), random.normal(size=(3, 9))
    aim, state = random.normal(size=(4, 2, 3)), np.zeros((2, 3))
    loss = lambda x, w: (forward(x, w, state)[0].astype(float) * aim).sum()
    d_inputs, d_weights = backward(aim, weights, forward(inputs, weights, state, keep=True)[1])
    for values, gradient in ((inputs, d_inputs), (weights, d_weights)):
        for at in [(1,) * values.ndim, (0,) * values.ndim]:
            moved = [values.copy(), values.copy()]
            moved[0][at] += 0.01
            moved[1][at] -= 0.01
            change = [loss(m, weights) if values is inputs else loss(inputs, m) for m in moved]
            assert abs((change[0] - change[1]) / 0.02 - gradient[at]) < 1e-3


def test_gradient_of_predictions():
    random = np.random.default_rng(1)
    w = language_model.train(random.integers(0, 256, 500), np.array([0, 500]))
    w = {name: x.astype(float) for name, x in w.items()}
    states, target = random.normal(size=(40, language_model.STATES)), random.integers(0, 256, 40)
    loss = lambda: -language_model.predict(w, states, target)[0].mean()
    _, d_states, gradients = language_model.predict(w, states, target, learning=True)
    for values, gradient in [(states, d_states), *((w[name], g) for name, g in gradients.items())]:
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        before = values[at]
        values[at] = before + 0.01
        up = loss()
        values[at] = before - 0.01
        assert abs((up - loss()) / 0.02 - gradient[at]) < 1e-4 + 0.01 * abs(gradient[at])
        values[at] = before


def test_scores(spark, monkeypatch):
    """With few broadcast counts most tokens take the join; the results must not depend on it."""
    rng = random.Random(1)
    words = [[f"{c}{i}{c}" for i in range(40)] for c in "xy"]
    text = lambda: " ".join(rng.choices(words[rng.randrange(2)], k=rng.randint(1, 60)))
    docs = [(i, text()) for i in range(400)] + [(900, None), (901, " \n"), (902, "X1X never seen"), (903, "x1x"), (903, "x1x")]
    table = spark.createDataFrame([(*d, 1.0) for d in docs], "doc_id long, text string, score double").repartition(3)
    training = table.filter("doc_id < 300")
    split = lambda t: [*(t or "").lower().split(), None]
    counts = Counter(w for i, t in docs if i < 300 for w in split(t))
    total = sum(counts.values())
    results = []
    for frequent in (language_model.FREQUENT, 100):
        monkeypatch.setattr(language_model, "FREQUENT", frequent)
        rows = score_documents(table, training).collect()
        assert len(rows) == len(docs)
        got = {r.doc_id: r for r in rows}
        for i, t in docs:
            base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in split(t))
            assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(split(t)), sum(w in counts for w in split(t)), total)
            assert abs(got[i].base_score - base) < 1e-6
        results.append(got)
    assert all(abs(results[0][i].score - results[1][i].score) < 1e-3 for i in results[0])
    held_out = [results[0][i] for i in range(300, 400)]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out) + 0.15 * sum(r.n_tokens for r in held_out)
    assert score_documents(table.limit(0), training).count() == 0
    assert score_documents(table, training.limit(0)).filter("n_known = 0").count() == len(docs)


def test_learns_from_all_documents(spark):
    """The network begins with a single document, so what follows what can only come from all the others."""
    rng = random.Random(5)
    words = [[f"{c}{i}{c}" for i in range(40)] for c in "xy"]
    docs = [(i, " ".join(rng.choices(words[i % 2], k=40))) for i in range(4000)]
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(2)
    rows = score_documents(table.filter("doc_id >= 3800"), table.filter("doc_id < 3800"), documents=1).collect()
    assert sum(r.score - r.base_score for r in rows) > 0.15 * sum(r.n_tokens for r in rows)


def test_chances_sum_to_one():
    """Over all known tokens and an unknown one of each class, after the same beginning."""
    rng = np.random.default_rng(2)
    weights = language_model.train(rng.integers(0, 256, 3000), np.array([0, 1000, 3000]))
    model = language_model.Model(np.empty(0, np.int64), np.empty(0), np.empty(0), np.zeros(1 << 16, np.int64), np.zeros(256), weights)
    nexts = [model.class_scores(np.array([5, 7, c]), np.array([0, 3]))[2] for c in range(256)]
    assert abs(sum(10.0**x for x in nexts) - 1) < 1e-4
    assert tokens(pa.array(["a b", None]))[2].tolist() == [0, 3, 4]
