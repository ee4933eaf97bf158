"""Benchmark decontamination with suffix arrays over the training texts.

Each task cuts its documents into shards and sorts the suffixes of a shard, word by word.
Every suffix of every benchmark item is then binary-searched in that array: the range of
matching training suffixes is narrowed by one word at a time until it is empty, which gives the
longest verbatim match and all places where each window of the item occurs.

Only runs of words that the benchmark also uses can match, so a shard's array holds just those
runs of at least the shortest window's length; nothing that could match is left out.

Tasks hash the items and store them in blocks of a bounded size in the checkpoint folder.  A search
reads one block after the other, so neither the driver nor a task ever holds the whole benchmark.
"""

from __future__ import annotations

import pickle
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.llm.text import Words, blocks, letters_and_digits, utf8
from retailstar.llm.token_counts import open_path
from retailstar.sources.warehouse import run_folder

WINDOW = 10
SHARD_BYTES = 1 << 22
BLOCK_WORDS = 2_000_000
"""Benchmark words in one block, at most, but for an item that is longer (some 40 bytes each)."""

_WORD_BYTES = letters_and_digits()


class _Items:
    """A block of benchmark items: their word hashes in a row, and where each item begins."""

    def __init__(self, ids: list[str | None], hashes: np.ndarray, first: np.ndarray, window: int):
        self.ids = np.array(ids, dtype=object)
        self.vocabulary, words = np.unique(hashes, return_inverse=True)
        self.words = np.append(words.astype(np.int32) + 1, np.int32(0))
        length = np.diff(first)
        item = np.repeat(np.arange(len(ids)), length)
        self.item = item
        self.end = np.repeat(first[1:], length)
        self.need = np.minimum(window, np.repeat(length, length))
        self.shortest = int(self.need.min()) if len(item) else window


def _store_items(benchmark: DataFrame, id: str, text: str, window: int, size: int) -> list[str]:
    """Write the items in blocks of up to ``size`` words, and return the blocks' paths."""
    folder = run_folder(benchmark.sparkSession, "benchmark")
    system, inner = open_path(folder)
    system.create_dir(inner)
    rows = benchmark.select(F.col(id).cast("string").alias("id"), F.col(text).alias("_text")).filter("_text is not null")
    total = rows.agg(F.sum(F.octet_length("_text"))).first()[0] or 0

    def run(batches):
        system, inner = open_path(folder)
        paths, ids, hashes, held = [], [], [], 0

        def write():
            first = np.cumsum([0, *map(len, hashes)])
            paths.append(f"{inner}/{TaskContext.get().partitionId():05d}-{len(paths):05d}")
            with system.open_output_stream(paths[-1]) as out:
                out.write(pickle.dumps(_Items(ids, np.concatenate(hashes), first, window)))

        for part in blocks(batches, "_text", SHARD_BYTES):
            found = Words(*utf8(part["_text"]), _WORD_BYTES)
            of_text = np.split(found.hashes(), found.first[1:-1])
            for item, words in zip(part["id"].to_pylist(), of_text):
                if ids and held + len(words) > size:
                    write()
                    ids, hashes, held = [], [], 0
                if len(words):
                    ids.append(item)
                    hashes.append(words)
                    held += len(words)
        if ids:
            write()
        yield pa.RecordBatch.from_arrays([pa.array([p.rsplit("/", 1)[-1] for p in paths], pa.string())], names=["name"])

    # A word and what parts it from the next take two bytes at least, so few blocks are left half full.
    stored = rows.repartition(1 + total // (8 * BLOCK_WORDS)).mapInArrow(run, "name string")
    return [f"{folder}/{r.name}" for r in stored.collect()]


@lru_cache(maxsize=1)
def _read_items(path: str) -> _Items:
    system, inner = open_path(path)
    with system.open_input_stream(inner) as file:
        return pickle.loads(file.read())


def suffix_array(words: np.ndarray, run_end: np.ndarray) -> np.ndarray:
    """Order of all suffixes of ``words``, each read up to the end of its run (prefix doubling)."""
    n = len(words)
    rank, place, longest = words.astype(np.int64), np.arange(n), int((run_end - np.arange(n)).max(initial=0))
    order, k = np.argsort(rank, kind="stable"), 1
    while k < longest:
        after = place + k
        key = rank << 32 | np.where(after < run_end, rank[np.minimum(after, n - 1)] + 1, 0)
        order = np.argsort(key, kind="stable")
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[:1]]) != 0)
        k *= 2
        if n and rank[order[-1]] == n - 1:
            break
    return order


def _bound(words, order, low, high, depth, target, above: bool):
    """For each range of the array: its first suffix whose word at ``depth`` is not less than (or is above) ``target``."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) >> 1
        at = words[np.minimum(order[np.minimum(middle, len(order) - 1)] + depth, len(words) - 1)]
        right = open_ & ((at <= target) if above else (at < target))
        high = np.where(open_ & ~right, middle, high)
        low = np.where(right, middle + 1, low)
    return low


def _search(found: Words, hashes: np.ndarray, items: _Items):
    """Occurrences (first word, length, item) of windows, and the longest match (length, word, item) of each text."""
    at = np.minimum(np.searchsorted(items.vocabulary, hashes), len(items.vocabulary) - 1)
    word = np.where(items.vocabulary[at] == hashes, at + 1, 0).astype(np.int32)
    begins = np.zeros(len(word) + 1, dtype=bool)
    begins[found.first] = True  # a run ends at a word strange to the items or where the next text begins
    starts = np.flatnonzero((word > 0) & (begins[:-1] | (np.concatenate([[0], word[:-1]]) == 0)))
    breaks = np.flatnonzero(begins | np.append(word == 0, True))
    run_end = breaks[np.searchsorted(breaks, starts, side="right")]
    keep = run_end - starts >= items.shortest
    long, length = starts[keep], (run_end - starts)[keep]
    if not len(long):
        return None
    # The kept runs side by side, each closed by a 0 that matches nothing.
    begin = np.concatenate([[0], np.cumsum(length + 1)])
    source = np.arange(begin[-1]) - np.repeat(begin[:-1] - long, length + 1)
    closing = begin[1:] - 1
    kept = word[np.minimum(source, len(word) - 1)]
    kept[closing] = 0
    order = suffix_array(kept, np.repeat(closing, length + 1))
    kept = np.append(kept, np.int32(0))

    def places(low, high, suffix):
        """All places in ranges of the array, and the item of the suffix that each range belongs to."""
        count = high - low
        at = np.arange(count.sum()) + np.repeat(low - np.cumsum(count) + count, count)
        return source[order[at]], np.repeat(items.item[suffix], count)

    suffix = np.arange(len(items.item))
    low, high, depth = np.zeros(len(suffix), np.int64), np.full(len(suffix), len(order)), 0
    hits, longest = [], []

    def end_matches(low, high, suffix):
        """Matches that go no further: each place is kept once for each suffix, however long they are."""
        whole = items.need[suffix] <= depth
        place, item = places(low[whole], high[whole], suffix[whole])
        longest.append((np.full(len(place), depth), place, item))

    while len(suffix):
        target = items.words[suffix + depth]
        narrow, wide = (_bound(kept, order, low, high, depth, target, above) for above in (False, True))
        end_matches(low, narrow, suffix)
        end_matches(wide, high, suffix)
        depth += 1
        live = narrow < wide
        suffix, low, high = suffix[live], narrow[live], wide[live]
        whole = items.need[suffix] == depth
        if whole.any():
            place, item = places(low[whole], high[whole], suffix[whole])
            hits.append((place, np.full(len(place), depth), item))
        more = suffix + depth < items.end[suffix]
        end_matches(low[~more], high[~more], suffix[~more])
        suffix, low, high = suffix[more], low[more], high[more]
    join = lambda parts: [np.concatenate(x) for x in zip(*parts)]
    return (join(hits), join(longest)) if hits else None


FIELDS = "n_words long, n_hit long, items array<string>, longest_match long, longest_at long, longest_item string"


def _scan(rows: pa.RecordBatch, items_paths: list[str]) -> dict[str, list]:
    """The columns of ``FIELDS`` for a shard of texts."""
    found = Words(*utf8(rows["_text"]), _WORD_BYTES)
    hashes, texts = found.hashes(), len(rows)
    cover = np.zeros(len(found) + 1, np.int64)
    items, best = [set() for _ in range(texts)], [(0, None, None)] * texts
    for path in items_paths if len(found) else ():
        block = _read_items(path)
        result = _search(found, hashes, block)
        if result is None:
            continue
        (place, length, item), (deep, at, of) = result
        np.add.at(cover, place, 1)
        np.add.at(cover, place + length, -1)
        pairs = np.unique(np.stack([found.text[place], item]), axis=1)
        for t, i in pairs.T.tolist():
            items[t].add(block.ids[i])
        order = np.lexsort([of, at, -deep, found.text[at]])
        text, first = np.unique(found.text[at][order], return_index=True)
        for t, k in zip(text.tolist(), order[first].tolist()):
            if deep[k] > best[t][0]:
                best[t] = (int(deep[k]), int(at[k] - found.first[t]), block.ids[of[k]])
    hit = np.concatenate([[0], np.cumsum(np.cumsum(cover[:-1]) > 0)])[found.first]
    return {
        "n_words": np.diff(found.first), "n_hit": np.diff(hit), "items": [sorted(x for x in s if x is not None) for s in items],
        "longest_match": [b[0] for b in best], "longest_at": [b[1] for b in best], "longest_item": [b[2] for b in best],
    }


def find_matches(
    docs: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text",
    item_id: str = "item_id", item_text: str = "text", window: int = WINDOW, block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """One row per document: where and how far it repeats the benchmark.

    ``n_words`` counts its words (A-Z lower-cased, split at ASCII signs and spaces), ``n_hit`` those
    inside an occurrence of ``window`` successive words of an item; an item of fewer words is one
    window.  ``items`` lists the items with such windows, as strings in order.  ``longest_match``
    is the longest run of words shared with one item from a window on, ``longest_at`` its first
    word in the document and ``longest_item`` the item.

    Null texts have no words, items without words match nothing, items without an id count as
    hits but are not listed, repeated items are listed once, and an empty table on either side
    gives rows without hits or no rows.
    """
    items = _store_items(benchmark, item_id, item_text, window, block_words)

    def run(batches):
        for rows in blocks(batches, "_text", SHARD_BYTES):
            result = _scan(rows, items)
            yield pa.RecordBatch.from_arrays(
                [rows["_id"], *[pa.array(result[n], t) for n, t in _ARROW.items()]], names=[id, *_ARROW])

    rows = docs.select(F.col(id).alias("_id"), F.col(text).alias("_text"))
    return rows.mapInArrow(run, f"`{id}` {docs.schema[id].dataType.simpleString()}, {FIELDS}")


_ARROW = {
    "n_words": pa.int64(), "n_hit": pa.int64(), "items": pa.list_(pa.string()),
    "longest_match": pa.int64(), "longest_at": pa.int64(), "longest_item": pa.string(),
}


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text",
    window: int = WINDOW, block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """The documents, whole rows, that repeat no window of the benchmark.  No row moves between tasks."""
    items = _store_items(benchmark, item_id, item_text, window, block_words)
    place = docs.columns.index(text)

    def run(batches):
        for rows in batches:
            named = pa.RecordBatch.from_arrays(rows.columns, names=["_text" if i == place else f"c{i}" for i in range(rows.num_columns)])
            for part in blocks([named], "_text", SHARD_BYTES):
                clean = pa.array(np.asarray(_scan(part, items)["n_hit"]) == 0)
                yield pa.RecordBatch.from_arrays(part.filter(clean).columns, names=rows.schema.names)

    return docs.mapInArrow(run, docs.schema)
