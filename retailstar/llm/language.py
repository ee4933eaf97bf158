"""Language of mixed-language text with a linear-chain conditional random field.

Every word gets a probability for each language from its affixes, its character n-grams and itself
(the lexicon), and from its neighbours through learned transitions, by forward-backward over the
whole text.  A document's language is the one with the largest share of its words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.llm.sequences import sample, time_major
from retailstar.llm.text import Words, blocks, mix, utf8

TRAINING_DOCUMENTS = 2000
"""Labelled documents that the model is fitted on: those with the smallest hash of their id."""
BUCKETS = 1 << 18
UNKNOWN = "und"
BLOCK = 1 << 21
"""Text bytes labelled at once."""
LONGEST_WORD = 18
"""Bytes in a word, at most; longer runs of letters, as in writing without spaces, are cut into several."""
_WINDOW, _EPOCHS = 48, 3
_LETTERS = np.zeros(256, dtype=bool)
_LETTERS[97:123] = _LETTERS[65:91] = _LETTERS[128:] = True
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)


def features(words: Words, hashes: np.ndarray, which: np.ndarray) -> np.ndarray:
    """Buckets (0: none) of the word itself, its prefixes and suffixes of 1 to 3 bytes and all its trigrams."""
    start, length = words.start[which], words.length[which]
    byte = lambda at: _LOWER[words.data[np.minimum(at, len(words.data) - 1)]]
    head, tail = [byte(start + k) for k in range(LONGEST_WORD)], [byte(np.maximum(start + length - 1 - k, 0)) for k in range(3)]
    code = lambda kind, parts: sum(p << np.uint64(8 * k) for k, p in enumerate(parts)) + np.uint64(kind << 32)
    columns = [hashes[which]]
    columns += [np.where(length >= k, code(k, head[:k]), 0) for k in (1, 2, 3)] + [np.where(length >= k, code(k + 3, tail[:k]), 0) for k in (1, 2, 3)]
    columns += [np.where(length >= k + 3, code(7, head[k : k + 3]), 0) for k in range(LONGEST_WORD - 2)]
    found = np.stack(columns, axis=1)
    return np.where(found > 0, mix(found) % np.uint64(BUCKETS - 1) + np.uint64(1), 0).astype(np.int64)


def marginals(scores: np.ndarray, first: np.ndarray, transition: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward: the probability of each label for each word, and the expected transitions."""
    order, active, _ = time_major(first)
    emission = np.exp(scores - scores.max(axis=1, keepdims=True))[order]
    moves, result = np.exp(transition), np.empty_like(emission)
    at, state = 0, None
    for n in active.tolist():
        state = emission[at : at + n] * (state[:n] @ moves if at else 1)
        state /= state.sum(axis=1, keepdims=True)
        result[at : at + n] = state
        at += n
    expected, after = np.zeros_like(transition), np.empty((0, scores.shape[1]), scores.dtype)
    for n in active[::-1].tolist():
        at -= n
        back = np.ones((n, scores.shape[1]), scores.dtype)
        if len(after):
            back[: len(after)] = after @ moves.T
            weight = (result[at : at + len(after)] * back[: len(after)]).sum(axis=1, keepdims=True)
            expected += (result[at : at + len(after)] / weight).T @ after * moves
        result_now = result[at : at + n] * back
        result[at : at + n] = result_now / result_now.sum(axis=1, keepdims=True)
        after = emission[at : at + n] * back
        after /= after.sum(axis=1, keepdims=True)
    by_word = np.empty_like(result)
    by_word[order] = result
    return by_word, expected


@dataclass
class Model:
    labels: list[str]
    weights: np.ndarray
    transition: np.ndarray

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        """(language, share of the words) of each text."""
        data, offsets = utf8(column)
        words = Words(data, offsets, _LETTERS, LONGEST_WORD)
        share = np.zeros((len(column), max(1, len(self.labels))), np.float32)
        if len(words) and self.labels:
            hashes = words.hashes()
            _, one, kind = np.unique(hashes, return_index=True, return_inverse=True)
            scores = sum(self.weights[f] for f in features(words, hashes, one).T)[kind]
            by_word, _ = marginals(scores, words.first, self.transition)
            filled = np.flatnonzero(np.diff(words.first))
            share[filled] = np.add.reduceat(by_word, words.first[:-1][filled]) / np.diff(words.first)[filled, None]
        ascii_ = np.concatenate([[0], np.cumsum(_LETTERS[data] & (data < 128))])[offsets]
        letter = np.diff(ascii_) > 0
        for i in np.flatnonzero(~letter & (np.diff(words.first) > 0)).tolist():
            letter[i] = any(map(str.isalpha, data[offsets[i] : offsets[i + 1]].tobytes().decode()))
        best = share.argmax(axis=1)
        known = letter & bool(self.labels)
        return [self.labels[b] if k else UNKNOWN for b, k in zip(best, known)], np.where(known, share.max(axis=1), 0).clip(0, 1)


def fit(texts: list[str], languages: list[str], seed: int = 1) -> Model:
    """Fit the field on whole texts, in stretches of some dozen words, by stochastic gradient steps."""
    labels = sorted(set(languages))
    weights = np.zeros((BUCKETS, max(1, len(labels))), np.float32)
    transition, speed = np.zeros((len(labels), len(labels)), np.float32), np.full_like(weights, 1e-2)
    words = Words(*utf8(pa.array(texts, pa.string())), _LETTERS, LONGEST_WORD)
    if not len(words):
        return Model(labels, weights, transition)
    hashes = words.hashes()
    _, one, kind = np.unique(hashes, return_index=True, return_inverse=True)
    table = features(words, hashes, one)
    label = np.array([labels.index(x) for x in languages])[words.text]
    place = np.arange(len(words)) - words.first[words.text]
    begin = np.append(np.flatnonzero(place % _WINDOW == 0), len(words))
    random = np.random.default_rng(seed)
    for _ in range(_EPOCHS):
        for part in np.array_split(random.permutation(len(begin) - 1), len(begin) // 400 + 1):
            size = begin[part + 1] - begin[part]
            first = np.concatenate([[0], np.cumsum(size)])
            at = np.arange(first[-1]) + np.repeat(begin[part] - first[:-1], size)
            found = table[kind[at]]
            by_word, expected = marginals(weights[found].sum(axis=1), first, transition)
            miss = -by_word
            miss[np.arange(len(at)), label[at]] += 1
            used, slot = np.unique(found, return_inverse=True)
            step = np.stack([np.bincount(slot.ravel(), np.repeat(m, found.shape[1]), len(used)) for m in miss.T], axis=1)
            step[used == 0] = 0
            speed[used] += step**2
            weights[used] += 0.3 * step / np.sqrt(speed[used])
            seen = np.bincount(label[at[first[:-1]]], np.maximum(size - 1, 0), len(labels))
            transition += 0.5 * ((np.diag(seen) - expected) / len(at) - 0.01 * transition).astype(np.float32)
    return Model(labels, weights, transition)


def fit_documents(docs: DataFrame, id: str = "doc_id", text: str = "text", language: str = "lang", documents: int = TRAINING_DOCUMENTS) -> Model:
    """Fit on at most ``documents`` rows that have a text and a language."""
    rows = docs.filter(F.col(text).isNotNull() & F.col(language).isNotNull())
    rows = sample(rows, F.xxhash64(F.col(id).cast("string"), F.lit(17)), documents).select(text, language).toArrow()
    return fit(rows[0].to_pylist(), rows[1].to_pylist())


def languages(docs: DataFrame, model: Model, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, ``lang_pred`` and ``score`` (0 to 1) for each document, from its whole text.

    A null text, one without letters, and any text where the model knows no language, is ``und``
    with score 0.  Repeated rows get the same answer each; an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for rows in blocks(batches, "_text", BLOCK):
            language, score = shared.value.predict(rows["_text"])
            yield pa.RecordBatch.from_arrays([rows["_id"], pa.array(language, pa.string()), pa.array(score, pa.float64())], names=[id, "lang_pred", "score"])

    kind = docs.schema[id].dataType.simpleString()
    return docs.select(F.col(id).alias("_id"), F.col(text).alias("_text")).mapInArrow(run, f"`{id}` {kind}, lang_pred string, score double")


def keep_known(docs: DataFrame, model: Model, text: str = "text", least: float = 0.35) -> DataFrame:
    """The documents, whole rows, that are in a known language: its share of the words is at least ``least``."""
    shared, place = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index(text)

    def run(batches):
        for rows in batches:
            named = pa.RecordBatch.from_arrays(rows.columns, names=["_text" if i == place else f"c{i}" for i in range(rows.num_columns)])
            for part in blocks([named], "_text", BLOCK):
                language, score = shared.value.predict(part["_text"])
                keep = pa.array([x != UNKNOWN and s >= least for x, s in zip(language, score)])
                yield pa.RecordBatch.from_arrays(part.filter(keep).columns, names=rows.schema.names)

    return docs.mapInArrow(run, docs.schema)
