"""Log-likelihood of documents under a gated recurrent language model.

The output softmax is factored twice: the network predicts a group of classes and then the class of the next token
within it, and the token follows from its share of the class.  The most frequent tokens are classes of their own, all others are classed
by their last two bytes.  Token counts come from all training documents; Spark sums them.  The recurrent
weights begin with a fit on some documents.  From there each task learns from all training documents of
its partition by truncated backpropagation, and the weights of the tasks are averaged by their tokens.

Scoring carries the state through the whole document.  The counts of the most frequent tokens are
broadcast (their number is fixed), those of all others are joined.

Tokens are words (A-Z lower-cased, split at ASCII white space), and one end per document.
"""

from __future__ import annotations

from copy import deepcopy
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.llm.gru import Adagrad, add_rows, backward, forward
from retailstar.llm.sequences import sample, time_major
from retailstar.llm.text import Words, blocks, mix, not_space, utf8
from retailstar.sources.warehouse import scratch_root

TRAINING_DOCUMENTS = 1500
"""Documents that the recurrent weights begin with, at most; then they learn from all training documents."""
FREQUENT = 1 << 18
"""Tokens whose counts are broadcast."""
OWN, CLASSES, GROUP, STATES = 96, 256, 16, 24
"""Classes of a single token, classes in all and in a group, and size of the state."""
END = 1
"""Hash of the end of a document."""
LANES, STEPS, EPOCHS = 64, 24, 3
LANE = 1024
"""Tokens in a lane, at most, before there are more lanes."""
BLOCK = 1 << 21
_NOT_SPACE = not_space()


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, ending, first): the tokens of each text with its end, and where each text's begin."""
    words = Words(*utf8(column), _NOT_SPACE)
    first = words.first + np.arange(len(words.first))
    place = np.arange(len(words)) + words.text
    hashes, ending = np.full(first[-1], END, np.uint64), np.zeros(first[-1], np.int64)
    hashes[place] = words.hashes()
    last = words.start + words.length - 1
    before = np.where(words.length > 1, words.data[np.maximum(last - 1, 0)], 0).astype(np.int64)
    lower = lambda b: b + 32 * ((b >= 65) & (b <= 90))
    ending[place] = lower(before) << 8 | lower(words.data[last].astype(np.int64)) if len(words) else 0
    return hashes.view(np.int64), ending, first


def count_tokens(texts: DataFrame) -> DataFrame:
    """(``token``, ``ending``, ``n``) over all rows of ``_text``."""

    def run(batches):
        for rows in blocks(batches, "_text", 1 << 23):
            hashes, ending, _ = tokens(rows["_text"])
            token, one, n = np.unique(hashes, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(token), pa.array(ending[one]), pa.array(n)], names=["token", "ending", "n"])

    return texts.select("_text").mapInArrow(run, "token long, ending long, n long").groupBy("token", "ending").agg(F.sum("n").alias("n"))


@dataclass
class Model:
    """Classes of tokens, the log10 of each class's total, and the network."""

    token: np.ndarray  # the frequent tokens in order, with their counts and classes
    count: np.ndarray
    own: np.ndarray
    class_of_ending: np.ndarray
    log_total: np.ndarray
    weights: dict[str, np.ndarray]

    def look_up(self, hashes: np.ndarray, ending: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(count, class) of tokens; count -1 for those that aren't frequent."""
        if not len(self.token):
            return np.full(len(hashes), -1), self.class_of_ending[ending]
        at = np.minimum(np.searchsorted(self.token, hashes), len(self.token) - 1)
        found = self.token[at] == hashes
        own = np.where(found, self.own[at], -1)
        return np.where(found, self.count[at], -1), np.where(own >= 0, own, self.class_of_ending[ending])

    def class_scores(self, classes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """log10 of the chance of each token's class after all tokens before it in its text."""
        w, (order, active, _) = self.weights, time_major(first)
        before = np.concatenate([[CLASSES], classes[:-1]])
        before[first[:-1]] = CLASSES  # the start of a text
        seen, target, result = before[order], classes[order], np.empty(len(order), np.float32)
        state, at, states, begun = np.zeros((active[0] if len(active) else 0, STATES), np.float32), 0, [], 0
        for n in active.tolist():
            state = forward(w["enter"][seen[at : at + n]][None], w["recur"], state[:n])[0][0]
            states.append(state)
            at += n
            if at - begun >= 8192 or at == len(order):
                result[begun:at] = predict(w, np.concatenate(states), target[begun:at])[0]
                states, begun = [], at
        by_token = np.empty_like(result)
        by_token[order] = result / np.float32(np.log(10))
        return by_token


def _softmax(scores: np.ndarray, target: np.ndarray, learning: bool) -> tuple[np.ndarray, np.ndarray | None]:
    """log of the chance of each row's target, and with ``learning`` the gradient of its negative by the scores."""
    rows = np.arange(len(target))
    np.clip(scores, -80, 80, out=scores)  # within what a float's exponential can hold
    chosen, chances = scores[rows, target], np.exp(scores, out=scores)
    total = chances @ np.ones(chances.shape[1], np.float32)
    if learning:
        chances /= total[:, None]
        chances[rows, target] -= 1
    return chosen - np.log(total), chances if learning else None


def predict(w: dict[str, np.ndarray], states: np.ndarray, target: np.ndarray, learning: bool = False):
    """log of the chance of each target class after a state, and the gradients of the mean of its negative (states, weights)."""
    group, member = target // GROUP, target % GROUP
    order = np.argsort(group.astype(np.int8), kind="stable")
    bounds = np.searchsorted(group[order], np.arange(CLASSES // GROUP + 1))
    parts = [slice(a, b) for a, b in zip(bounds, bounds[1:])]
    within, scores = states[order], np.empty((len(states), GROUP), np.float32)
    for g, part in enumerate(parts):
        scores[part] = within[part] @ w["member"][g] + w["member_bias"][g]
    chance, d_member = _softmax(scores, member[order], learning)
    result, d_group = _softmax(states @ w["group"] + w["group_bias"], group, learning)
    result[order] += chance
    if not learning:
        return result, None, None
    d_group /= len(states)
    d_member /= len(states)
    d_states = d_group @ w["group"].T
    d_states[order] += np.concatenate([d_member[part] @ w["member"][g].T for g, part in enumerate(parts)])
    return result, d_states, {
        "group": states.T @ d_group, "group_bias": d_group.sum(axis=0),
        "member": np.stack([within[part].T @ d_member[part] for part in parts]), "member_bias": np.stack([d_member[part].sum(axis=0) for part in parts])}


def train(classes: np.ndarray, first: np.ndarray, seed: int = 1, steps: Adagrad | None = None) -> dict[str, np.ndarray]:
    """New weights, fitted on the given texts; ``steps`` keeps what is needed to go on."""
    random = np.random.default_rng(seed)
    normal = lambda *shape: random.normal(0, 0.1, shape).astype(np.float32)
    w = {"enter": normal(CLASSES + 1, 3 * STATES), "recur": normal(STATES, 3 * STATES), "group": normal(STATES, CLASSES // GROUP), "member": normal(CLASSES // GROUP, STATES, GROUP)}
    seen = np.bincount(classes, minlength=CLASSES).reshape(-1, GROUP) + 0.1
    w["group_bias"], w["member_bias"] = np.log(seen.sum(axis=1)).astype(np.float32), np.log(seen).astype(np.float32)
    learn(w, steps or Adagrad(0.05), classes, first, EPOCHS)
    return w


def learn(w: dict[str, np.ndarray], steps: Adagrad, classes: np.ndarray, first: np.ndarray, epochs: int = 1) -> None:
    """Truncated backpropagation: the texts run in parallel lanes, and each window starts from the state the last one left."""
    before = np.concatenate([[CLASSES], classes[:-1]])[: len(classes)]
    before[first[:-1]] = CLASSES
    lanes = min(max(LANES, len(classes) // LANE), len(classes))
    length = -(-len(classes) // lanes) if lanes else 0
    seen, target = (np.resize(x, (lanes, length)).T for x in (before, classes))  # the last lane ends with the first tokens
    for _ in range(epochs if length else 0):
        state = np.zeros((lanes, STATES), np.float32)
        for at in range(0, length, STEPS):
            x, y = seen[at : at + STEPS], target[at : at + STEPS].ravel()
            states, kept = forward(w["enter"][x], w["recur"], state, keep=True)
            state, flat = states[-1], states.reshape(-1, STATES)
            _, d_states, gradients = predict(w, flat, y, learning=True)
            d_inputs, gradients["recur"] = backward(d_states.reshape(states.shape), w["recur"], kept)
            rows, d_enter = add_rows(x.ravel().astype(np.int16), d_inputs.reshape(-1, 3 * STATES))
            steps.step("enter", w["enter"], d_enter, rows)
            for name, gradient in gradients.items():
                steps.step(name, w[name], gradient)


def learn_everywhere(texts: DataFrame, model: Model, steps: Adagrad) -> dict[str, np.ndarray]:
    """The model's weights after each partition of ``_text`` went on learning from them, averaged by tokens in Spark."""
    shared = texts.sparkSession.sparkContext.broadcast((model, steps))

    def run(batches):
        model, (w, steps), n = shared.value[0], deepcopy((shared.value[0].weights, shared.value[1])), 0
        for rows in blocks(batches, "_text", BLOCK):
            hashes, ending, first = tokens(rows["_text"])
            learn(w, steps, model.look_up(hashes, ending)[1], first)
            n += len(hashes)
        if n:
            flat = np.concatenate([*(x.ravel() for x in w.values()), [1]]).astype(np.float64) * n
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat)], names=["slot", "value"])

    sums = texts.select("_text").mapInArrow(run, "slot long, value double").groupBy("slot").agg(F.sum("value").alias("value")).toArrow().sort_by("slot")
    values, at, w = sums["value"].to_numpy(), 0, {}
    for name, old in model.weights.items():
        w[name] = (values[at : at + old.size] / values[-1]).astype(np.float32).reshape(old.shape)
        at += old.size
    return w


def _least_count(counts: DataFrame) -> int:
    """The count from which on there are at most ``FREQUENT`` tokens; counts are told apart to within 1%."""
    step = F.when(F.col("n") < 128, F.col("n")).otherwise(F.floor(F.log(F.col("n") / 128) * 100) + 128)
    found, seen = 1 << 62, 0
    for row in sorted(counts.groupBy(step.alias("step")).agg(F.min("n").alias("n"), F.count("*").alias("tokens")).collect(), reverse=True):
        seen += row.tokens
        if seen > FREQUENT:
            break
        found = row.n
    return found


def _build(counts: DataFrame, texts: pa.Array, learned: DataFrame) -> Model:
    """Choose the classes from the counts, and fit the network on the given texts and then on all of ``learned``."""
    frequent = counts.filter(F.col("n") >= _least_count(counts)).select("token", "ending", "n").toArrow().sort_by([("n", "descending"), ("token", "ascending")])
    token, ending, n = (frequent[c].to_numpy() for c in ("token", "ending", "n"))
    own = np.where(np.arange(len(token)) < OWN, np.arange(len(token)), -1)
    totals = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).toArrow()  # at most 65,536 rows
    mass = np.zeros(1 << 16)
    mass[totals["ending"].to_numpy()] = totals["n"].to_numpy() + 0.5 * totals["kinds"].to_numpy()
    np.subtract.at(mass, ending[:OWN], n[:OWN] + 0.5)
    class_of_ending = OWN + 1 + (mix(np.arange(1 << 16, dtype=np.uint64)) % np.uint64(32)).astype(np.int64)
    common = np.argsort(-mass, kind="stable")[: CLASSES - OWN - 33]
    class_of_ending[common] = np.arange(OWN + 33, CLASSES)
    total = np.bincount(class_of_ending, mass, CLASSES) + 0.5  # and one unknown token in each class
    total[: len(token[:OWN])] = n[:OWN] + 0.5
    order = np.argsort(token)
    model = Model(token[order], n[order], own[order], class_of_ending, np.log10(np.maximum(total, 0.5)), {})
    hashes, endings, first = tokens(texts)
    steps = Adagrad(0.05)
    model.weights = train(model.look_up(hashes, endings)[1], first, steps=steps)
    if len(hashes):
        model.weights = learn_everywhere(learned, model, steps)
    return model


def score_documents(docs: DataFrame, training: DataFrame, id: str = "doc_id", text: str = "text", documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """Score all rows of ``docs`` by a model of ``training``.

    Columns: ``id``, ``n_tokens``, ``n_known`` (tokens that occur in training), ``train_tokens``,
    ``base_score`` (log10 probability by smoothed token counts alone) and ``score`` (by the model).

    A null text is empty: only its end is scored.  Repeated rows are scored each.  Without training
    texts every token is unknown.
    """
    scratch_root(docs.sparkSession)
    learned = training.select(F.col(id).alias("_id"), F.coalesce(text, F.lit("")).alias("_text"))
    counts = count_tokens(learned).checkpoint()
    size = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("kinds")).first()
    some = sample(learned, F.xxhash64(F.col("_id").cast("string"), F.lit(23)), documents).select("_text").toArrow() if size.n else None
    model = _build(counts, some[0].combine_chunks() if some else pa.array([], pa.string()), learned)
    shared, everything = docs.sparkSession.sparkContext.broadcast(model), np.log10(size.n + 0.5 * (size.kinds + 1))

    def run(batches):
        row = TaskContext.get().partitionId() << 33
        for rows in blocks(batches, "_text", BLOCK):
            hashes, ending, first = tokens(rows["_text"])
            count, classes = shared.value.look_up(hashes, ending)
            chance = shared.value.class_scores(classes, first).astype(np.float64) - shared.value.log_total[classes]
            total = lambda x: np.add.reduceat(x, first[:-1])
            number, seen = row + np.arange(len(rows)), count >= 0
            yield pa.RecordBatch.from_arrays([
                rows["_id"], pa.array(number), pa.array(mix(number.astype(np.uint64)).view(np.int64)), pa.array(np.diff(first)),
                pa.array(total(chance)), pa.array(total(np.where(seen, np.log10(count + 1.5 - seen), 0))), pa.array(total(seen.astype(np.int64))), pa.nulls(len(rows), pa.int64()),
            ], names=names)
            # Tokens whose counts must be joined: once for each text, with how often it has them.
            rare, text = hashes[~seen], np.repeat(np.arange(len(rows)), np.diff(first))[~seen]
            order = np.lexsort([rare, text])
            rare, text = rare[order], text[order]
            new = np.flatnonzero(np.concatenate([[True], (rare[1:] != rare[:-1]) | (text[1:] != text[:-1])])) if len(rare) else np.empty(0, np.int64)
            nothing = pa.nulls(len(new), pa.float64())
            yield pa.RecordBatch.from_arrays([
                rows["_id"].take(pa.array(text[new])), pa.array(number[text[new]]), pa.array(rare[new]), pa.nulls(len(new), pa.int64()),
                nothing, nothing, pa.nulls(len(new), pa.int64()), pa.array(np.diff(new, append=len(rare)))], names=names)
            row += len(rows)

    names = ["_id", "_row", "token", "n_tokens", "chance", "logs", "known", "times"]
    kind = docs.schema[id].dataType.simpleString()
    rows = docs.select(F.col(id).alias("_id"), F.col(text).alias("_text")).mapInArrow(
        run, f"_id {kind}, _row long, token long, n_tokens long, chance double, logs double, known long, times long")
    joined = rows.join(counts.select("token", "n"), "token", "left")
    logs = F.sum(F.coalesce("logs", F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)))
    known = F.sum(F.coalesce("known", F.when(F.col("n").isNotNull(), F.col("times")), F.lit(0)))
    return joined.groupBy("_row").agg(
        F.min("_id").alias(id), F.sum("n_tokens").alias("n_tokens"), known.alias("n_known"), logs.alias("logs"), F.sum("chance").alias("chance"),
    ).select(
        id, "n_tokens", "n_known", F.lit(size.n).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * float(everything)).alias("base_score"), (F.col("logs") + F.col("chance")).alias("score"))
