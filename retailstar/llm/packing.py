"""Best-fit packing of tokenised documents into training sequences of a fixed length.

How many pieces there are of each length decides how well they pack, not which pieces they are.
So the plan is made on a table of counts by length, whose size is bounded by the sequence length:

1. Martello-Toth reduction: sets of pieces that provably dominate every other way to fill their
   sequence are fixed, which shrinks the instance: two pieces that fill a sequence exactly, or a
   piece and the largest one beside it where no two would fit.
2. Best-fit decreasing packs the remainder, all equal sequences in one step.

Spark counts the lengths, numbers the pieces of each length by partial sums over partitions, and
each piece then finds its place in the plan by its length and number.
"""

from __future__ import annotations

import base64
import os
from bisect import bisect_left, insort
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from retailstar.llm.text import BYTE_VALUES, blocks, span_hashes, utf8
from retailstar.sources.warehouse import scratch_root

SEQUENCE = 2048
END = 0
ENCODED_BYTES = 1 << 18
"""Text bytes encoded at once."""

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SPECIAL = ("<|endoftext|>", 50256)


def packed(ids) -> bytes:
    return np.asarray(ids, dtype="<u4").tobytes()


@lru_cache(maxsize=1)
def _encoding(path: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoding of a file of ranks, and the bytes in each of its tokens."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    sizes[list(ranks.values())] = [len(t) for t in ranks]
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={SPECIAL[0]: SPECIAL[1]}), sizes


_CUT_BEFORE = np.zeros(256, dtype=bool)
_CUT_BEFORE[0x21:0x7F] = _CUT_BEFORE[0xC3:0xE0] = _CUT_BEFORE[0xE4:0xF5] = True  # first bytes of characters, none of them white space


def encode(data: np.ndarray, offsets: np.ndarray, path: str, special: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of the texts that lie between ``offsets`` of ``data``, and where each text's ids begin.

    The vocabulary's pattern always begins a new token at a single space before a visible
    character.  The texts are cut there, and each different part is encoded once.  Without ``special``,
    the name of a special token is text like any other.
    """
    encoding, sizes = _encoding(path)
    if special and SPECIAL[0].encode() in data.tobytes():  # special tokens may span such places
        texts = [encoding.encode(data[a:b].tobytes().decode(), allowed_special="all") for a, b in zip(offsets, offsets[1:])]
        return np.array([i for ids in texts for i in ids], dtype="<u4"), np.cumsum([0, *map(len, texts)])
    cut = np.append((data[:-1] == 32) & _CUT_BEFORE[data[1:]], False) if len(data) else np.zeros(0, bool)
    last = offsets[(offsets > 0) & (offsets <= len(data))] - 1
    cut[last] = False  # a space that ends a text
    heads = np.unique(offsets[:-1][np.diff(offsets) > 0])
    heads = heads[~cut[heads]]
    cut[heads] = True
    start = np.flatnonzero(cut)
    end = np.append(start[1:], len(data))[: len(start)]
    _, first, part = np.unique(span_hashes(data, start, BYTE_VALUES), return_index=True, return_inverse=True)
    # Parts that begin a text without a space can't stand behind another part, so they are encoded alone.
    alone = np.isin(start[first], heads)
    order = np.argsort(alone, kind="stable")
    length = (end - start)[first[order]]
    ends = np.cumsum(length)
    joined = data[np.arange(length.sum()) + np.repeat(start[first[order]] - ends + length, length)].tobytes()
    at = int(length[: len(first) - alone.sum()].sum())
    ids = encoding.encode_ordinary(joined[:at].decode())
    for n in length[len(first) - alone.sum() :].tolist():
        ids += encoding.encode_ordinary(joined[at : at + n].decode())
        at += n
    ids = np.array(ids, dtype="<u4")
    bounds = np.searchsorted(np.cumsum(sizes[ids]), ends, side="right")
    place = np.empty(len(first), np.int64)
    place[order] = np.arange(len(first))
    begin, count = np.append(0, bounds[:-1])[: len(first)][place][part], np.diff(bounds, prepend=0)[place][part]
    total = np.append(0, np.cumsum(count))
    return ids[np.arange(total[-1]) + np.repeat(begin - total[:-1], count)], total[np.searchsorted(start, offsets)]


def vocabulary(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def token_pieces(docs: DataFrame, id: str = "doc_id", text: str = "text", path: str | None = None, size: int = SEQUENCE) -> DataFrame:
    """Documents as token ids, each closed by ``END``, in pieces of at most ``size`` tokens.

    Columns: ``id``, ``piece`` (from 0), ``start`` (tokens before it), ``length``, ``ids`` (binary,
    little-endian, 32 bits each).  Only documents longer than ``size`` are cut, into full pieces
    after a first one that may be shorter.  A null text is an empty one: a single ``END``.
    """
    path = path or vocabulary()
    names = [id, "piece", "start", "length", "ids"]

    def run(batches):
        for rows in blocks(batches, "_text", ENCODED_BYTES):
            tokens, first = encode(*utf8(rows["_text"]), path)
            at, out = [], []
            for row, (a, b) in enumerate(zip(first.tolist(), first[1:].tolist())):
                ids, n = tokens[a:b].tobytes() + packed([END]), b - a + 1
                bounds = [0, *range(n % size or size, n + 1, size)] if n > size else [0, n]
                for piece, (a, b) in enumerate(zip(bounds, bounds[1:])):
                    at.append(row)
                    out.append((piece, a, b - a, ids[4 * a : 4 * b]))
            piece, start, length, ids = zip(*out)
            yield pa.RecordBatch.from_arrays(
                [rows["_id"].take(pa.array(at)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary())], names=names)

    kind = docs.schema[id].dataType.simpleString()
    return docs.select(F.col(id).alias("_id"), F.col(text).alias("_text")).mapInArrow(
        run, f"`{id}` {kind}, piece int, start long, length long, ids binary")


def reduce(counts: dict[int, int], size: int) -> tuple[list[tuple], dict[int, int]]:
    """Fix dominating sets.  Returns them as ((length, pieces) per sequence, sequences), and what is left."""
    left, fixed = {k: v for k, v in counts.items() if v}, []

    def fix(lengths: list[int], times: int) -> None:
        fixed.append((tuple((x, lengths.count(x)) for x in dict.fromkeys(lengths)), times))
        for x in lengths:
            left[x] -= times
        for x in set(lengths):
            if not left[x]:
                del left[x]

    changed = True
    while changed:
        changed = False
        for long in sorted(left, reverse=True):
            while long in left:
                lengths, room = sorted(left), size - long
                own = left[long]
                others = [x for x in lengths[:3] for _ in range(min(2, left[x] - (x == long)))][:2]
                if not others or others[0] > room:
                    fix([long], own if long > room else 1)
                elif room in left and (room != long or own > 1):
                    fix([long, room], own // 2 if room == long else min(own, left[room]))
                elif len(others) < 2 or sum(others) > room:
                    best = lengths[bisect_left(lengths, room + 1) - 1]
                    if best == long and own == 1:
                        best = lengths[lengths.index(long) - 1]
                    fix([long, best], own // 2 if best == long else min(own, left[best]))
                else:
                    break
                changed = True
    return fixed, left


def best_fit(counts: dict[int, int], size: int) -> list[tuple]:
    """Best-fit decreasing on counts: each piece goes where it leaves the least room."""
    open_: dict[int, list[tuple]] = defaultdict(list)  # by room left: (pieces, sequences)
    rooms: list[int] = []

    def put(room: int, filled: tuple, times: int) -> None:
        if times:
            if not open_[room]:
                insort(rooms, room)
            open_[room].append((filled, times))

    for length in sorted(counts, reverse=True):
        n = counts[length]
        while n:
            k = bisect_left(rooms, length)
            room, filled, times = (rooms[k], *open_[rooms[k]].pop()) if k < len(rooms) else (size, (), n)
            if k < len(rooms) and not open_[room]:
                rooms.pop(k)
            each = room // length
            full = min(times, n // each)
            put(room - each * length, (*filled, (length, each)), full)
            n -= full * each
            if full < times and n and n < each:
                put(room - n * length, (*filled, (length, n)), 1)
                full, n = full + 1, 0
            if filled:
                put(room, filled, times - full)
    return [group for groups in open_.values() for group in groups]


class Plan:
    """Where the k-th piece of each length goes."""

    def __init__(self, counts: dict[int, int], size: int):
        fixed, left = reduce(counts, size)
        used, sequence, runs = defaultdict(int), 0, []
        for filled, times in fixed + best_fit(left, size):
            offset = 0
            for length, each in filled:
                runs.append((length, used[length], each, sequence, offset))
                used[length] += each * times
                offset += length * each
            sequence += times
        self.sequences = sequence
        self.runs = np.array(sorted(runs), dtype=np.int64).reshape(-1, 5)

    def place(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(sequence, offset) of pieces by length and number."""
        run = self.runs[np.searchsorted(self.runs[:, 0] << 44 | self.runs[:, 1], length << 44 | number, side="right") - 1]
        row, slot = np.divmod(number - run[:, 1], run[:, 2])
        return run[:, 3] + row, run[:, 4] + slot * length


def pack(pieces: DataFrame, size: int = SEQUENCE) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``size``.

    The pieces of a sequence follow each other without gaps from offset 0.  The rows are written
    to the checkpoint folder once, since they are read twice: to number the pieces of each length
    and to place them.  Equal rows are packed like any others; an empty table stays empty.
    """
    scratch_root(pieces.sparkSession)
    fields = pieces.schema
    numbered = pieces.mapInArrow(_number, StructType([*fields, StructField("_part", IntegerType()), StructField("_number", LongType())])).checkpoint()
    parts = numbered.groupBy("_part", "length").agg((F.max("_number") + 1).alias("n"))
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_before", F.coalesce(F.sum("n").over(before), F.lit(0))).checkpoint()
    plan = Plan({r.length: r.n for r in parts.groupBy("length").agg(F.sum("n").alias("n")).collect()}, size)
    plan = pieces.sparkSession.sparkContext.broadcast(plan)  # its size depends on the sequence length only
    columns = fields.names

    def run(batches):
        for rows in batches:
            number = rows["_number"].to_numpy() + rows["_before"].to_numpy()
            sequence, offset = plan.value.place(rows["length"].to_numpy(), number)
            yield pa.RecordBatch.from_arrays([*[rows[c] for c in columns], pa.array(sequence), pa.array(offset)], names=[*columns, "sequence_id", "offset"])

    placed = StructType([*fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return numbered.join(parts.select("_part", "length", "_before"), ["_part", "length"]).mapInArrow(run, placed)


def _number(batches):
    """Number the rows of each length within the task."""
    part, seen = TaskContext.get().partitionId(), defaultdict(int)
    for rows in batches:
        length = rows["length"].to_numpy()
        order = np.argsort(length, kind="stable")
        kinds, first, n = np.unique(length[order], return_index=True, return_counts=True)
        number = np.empty(len(length), np.int64)
        number[order] = np.arange(len(length)) - np.repeat(first - [seen[k] for k in kinds.tolist()], n) if len(length) else 0
        for k, c in zip(kinds.tolist(), n.tolist()):
            seen[k] += c
        yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(np.full(len(length), part, np.int32)), pa.array(number)], names=[*rows.schema.names, "_part", "_number"])
