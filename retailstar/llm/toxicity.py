"""Toxicity of texts: a bidirectional gated recurrent network with attention pooling.

Each word enters as itself and as its characters (affixes and trigrams).  The network reads windows of
some dozen words that overlap by half, in both directions, pools the states by attention, and scores
every window of a text; the text is as toxic as its worst window.

Labels mark whole documents, so training picks windows by the current scores: the worst ones of toxic
documents must score high, and those of clean documents must score low.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.llm.gru import Adagrad, add_rows, backward, forward, sigmoid
from retailstar.llm.language import BUCKETS, LONGEST_WORD, features
from retailstar.llm.sequences import sample
from retailstar.llm.text import Words, blocks, letters_and_digits, utf8

TRAINING_DOCUMENTS = 1500
"""Labelled documents of each label, at most, that the network is fitted on."""
WINDOW, STRIDE = 24, 12
EPOCHS = 4
WORD_BITS, INPUTS, STATES = 20, 8, 8
BLOCK = 1 << 21
_WORD_BYTES = letters_and_digits()


class _Text:
    """The words of a block of texts as inputs, and the windows over them."""

    def __init__(self, column: pa.Array):
        words = Words(*utf8(column), _WORD_BYTES, LONGEST_WORD)
        hashes = words.hashes()
        _, one, self.kind = np.unique(hashes, return_index=True, return_inverse=True)
        self.word = (hashes[one] >> np.uint64(64 - WORD_BITS)).astype(np.int64)
        self.characters = features(words, hashes, one)[:, 1:]
        length = np.diff(words.first)
        count = np.where(length > 0, np.maximum(0, -((WINDOW - length) // STRIDE)) + 1, 0)
        self.text = np.repeat(np.arange(len(length)), count)
        begin = words.first[:-1][self.text] + (np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)) * STRIDE
        at = begin[:, None] + np.arange(WINDOW)
        self.windows = np.where(at < words.first[1:][self.text][:, None], self.kind[np.minimum(at, len(words) - 1)], len(one)) if len(words) else at


class Network:
    def __init__(self, seed: int = 3):
        random = np.random.default_rng(seed)
        normal = lambda *shape, scale=0.3: random.normal(0, scale, shape).astype(np.float32)
        self.words, self.characters = normal(1 << WORD_BITS, INPUTS, scale=0.01), normal(BUCKETS, INPUTS, scale=0.01)
        self.enter = [normal(INPUTS, 3 * STATES) for _ in range(2)]
        self.recur = [normal(STATES, 3 * STATES) for _ in range(2)]
        self.attend, self.out = normal(2 * STATES), normal(2 * STATES)
        self.bias = np.full(1, -2, np.float32)

    def inputs(self, word: np.ndarray, characters: np.ndarray) -> np.ndarray:
        """One row for each different word, and a last one of zeros for places past a text's end."""
        rows = self.words[word] + sum(self.characters[c] for c in characters.T) / characters.shape[1]
        return np.concatenate([rows, np.zeros((1, INPUTS), np.float32)])

    def score(self, rows: np.ndarray, windows: np.ndarray, keep: bool = False):
        """Log-odds of each window; with ``keep`` also what the gradient needs."""
        steps, both, kept = windows.T, [], []
        state = np.zeros((len(windows), STATES), np.float32)
        for direction in (0, 1):
            states, k = forward((rows @ self.enter[direction])[steps[:: 1 - 2 * direction]], self.recur[direction], state, keep)
            both.append(states[:: 1 - 2 * direction])
            kept.append(k)
        states = np.concatenate(both, axis=2)
        weight = np.where(steps < len(rows) - 1, np.exp(np.clip(states @ self.attend, -20, 20)), 0)
        weight /= weight.sum(axis=0)
        pooled = (weight[:, :, None] * states).sum(axis=0)
        return (pooled @ self.out + self.bias, (states, weight, pooled, kept)) if keep else pooled @ self.out + self.bias

    def learn(self, text: _Text, which: np.ndarray, label: np.ndarray, steps: Adagrad) -> None:
        """One gradient step on some windows."""
        used, windows = np.unique(np.append(text.windows[which], len(text.word)), return_inverse=True)
        windows, word, characters = windows[:-1].reshape(-1, WINDOW), text.word[used[:-1]], text.characters[used[:-1]]
        rows = self.inputs(word, characters)
        score, (states, weight, pooled, kept) = self.score(rows, windows, keep=True)
        d = ((sigmoid(score) - label) / len(which)).astype(np.float32)
        d_pooled = d[:, None] * self.out
        d_weight = weight * (states @ self.out * d - (pooled @ self.out) * d)
        d_states = weight[:, :, None] * d_pooled + d_weight[:, :, None] * self.attend
        d_rows = np.zeros_like(rows)
        for direction in (0, 1):
            turn, part = slice(None, None, 1 - 2 * direction), slice(direction * STATES, (direction + 1) * STATES)
            d_inputs, d_recur = backward(d_states[turn, :, part], self.recur[direction], kept[direction])
            kinds, sums = add_rows(windows.T[turn].ravel(), d_inputs.reshape(-1, 3 * STATES))
            d_rows[kinds] += sums @ self.enter[direction].T
            steps.step(f"enter{direction}", self.enter[direction], rows[kinds].T @ sums)
            steps.step(f"recur{direction}", self.recur[direction], d_recur)
        steps.step("out", self.out, pooled.T @ d)
        steps.step("bias", self.bias, d.sum(keepdims=True))
        steps.step("attend", self.attend, np.einsum("tb,tbs->s", d_weight, states))
        steps.step("words", self.words, *reversed(add_rows(word, d_rows[:-1])))
        width = characters.shape[1]
        slot, sums = add_rows(characters.ravel(), np.repeat(d_rows[:-1] / width, width, axis=0))
        steps.step("characters", self.characters, sums[slot > 0], slot[slot > 0])

    def worst(self, text: _Text, texts: int) -> tuple[np.ndarray, np.ndarray]:
        """(score of each text, score of each window); a text without words scores as low as can be."""
        rows = self.inputs(text.word, text.characters)
        parts = [self.score(rows, w) for w in np.array_split(text.windows, len(text.windows) // 4096 + 1) if len(w)]
        windows = np.concatenate(parts) if parts else np.empty(0, np.float32)
        result = np.full(texts, -20, np.float32)
        np.maximum.at(result, text.text, windows)
        return result, windows


def _lexicon(text: _Text, kinds: np.ndarray, of: np.ndarray, label: np.ndarray) -> np.ndarray:
    """For each different word: how much more often toxic documents have it, shrunk where they are few."""
    pairs = np.unique(np.stack([kinds, of]), axis=1)
    toxic, clean = (np.bincount(pairs[0][label[pairs[1]] == x], minlength=len(text.word)) for x in (1, 0))
    odds = np.log((toxic + 0.3) / (label.sum() + 1)) - np.log((clean + 0.3) / ((1 - label).sum() + 1))
    return (odds * (toxic + clean) / (toxic + clean + 5)).astype(np.float32)


def fit(texts: list[str], labels: list[int], rounds: int = 2, seed: int = 3) -> Network:
    """Train on whole texts.  The first input of each word starts from the lexicon of the given texts."""
    network, label = Network(seed), np.array(labels, np.int64)
    text = _Text(pa.array(texts, pa.string()))
    if not len(text.windows) or len(set(labels)) < 2:
        return network
    windows = text.windows
    filled = windows < len(text.word)
    lexicon = _lexicon(text, windows[filled], np.broadcast_to(text.text[:, None], windows.shape)[filled], label)
    network.words[text.word, 0] += lexicon
    score = np.append(lexicon, -9)[windows].max(axis=1)
    random, steps = np.random.default_rng(seed), Adagrad(0.05)
    for _ in range(rounds):
        order = np.lexsort([-score, text.text])
        first = np.searchsorted(text.text[order], np.arange(len(label)))
        top = order[first[np.diff(first, append=len(order)) > 0]]
        clean = np.flatnonzero(label[text.text] == 0)
        chosen = np.concatenate([top, random.choice(clean, min(len(clean), len(top)), replace=False)])
        for _ in range(EPOCHS):
            for part in np.array_split(random.permutation(chosen), min(len(chosen), len(chosen) // 256 + 12)):
                network.learn(text, part, label[text.text[part]], steps)
        score = network.worst(text, len(label))[1]
    return network


def fit_documents(docs: DataFrame, id: str = "doc_id", text: str = "text", label: str = "toxic", documents: int = TRAINING_DOCUMENTS) -> Network:
    """Fit on at most ``documents`` rows of each label (0 and 1); rows without a text or a label are left out."""
    order, rows = F.xxhash64(F.col(id).cast("string"), F.lit(5)), docs.filter(F.col(text).isNotNull())
    parts = [sample(rows.filter(F.col(label) == x), order, documents).select(text).toArrow()[0].to_pylist() for x in (0, 1)]
    return fit(parts[0] + parts[1], [0] * len(parts[0]) + [1] * len(parts[1]))


def toxicity(docs: DataFrame, network: Network, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id`` and ``score`` (0 to 1, higher: likelier toxic) of each document, from all windows of its text.

    A text without words, null included, scores close to 0.  An empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def run(batches):
        for rows in blocks(batches, "_text", BLOCK):
            score, _ = shared.value.worst(_Text(rows["_text"]), len(rows))
            yield pa.RecordBatch.from_arrays([rows["_id"], pa.array(sigmoid(score.astype(np.float64)))], names=[id, "score"])

    kind = docs.schema[id].dataType.simpleString()
    return docs.select(F.col(id).alias("_id"), F.col(text).alias("_text")).mapInArrow(run, f"`{id}` {kind}, score double")
