"""Packing: token ids against the tokenizers library, and plans against exhaustive search."""

import os
import random
import struct
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings, strategies as st
from tokenizers import Tokenizer

from retailstar.llm.packing import Plan, encode, pack, reduce, token_pieces, vocabulary
from retailstar.llm.text import utf8


@settings(max_examples=150, deadline=None)
@given(st.text(st.sampled_from("ab'st  \n\t\x0b\x1c\x85\xa0　é漢1٣!|.😀"), max_size=30))
def test_ids_equal_the_tokenizers_library(text):
    reference = _reference()
    for texts in ([text, "", text + " ", text[3:]], [text, f"{text} <|endoftext|>{text}"]):
        assert encoded(texts) == [reference.encode(t, add_special_tokens=False).ids for t in texts]


def encoded(texts):
    ids, first = encode(*utf8(pa.array(texts, pa.string())), vocabulary())
    return [ids[a:b].tolist() for a, b in zip(first, first[1:])]


def _reference(known=[]):
    if not known:
        known.append(Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
    return known[0]


def fewest(items, size):
    """Least number of sequences, by trying every set that can hold the first item."""
    if not items:
        return 0
    first, *rest = items
    best = len(items)
    for k in range(len(rest) + 1):
        for chosen in combinations(range(len(rest)), k):
            if first + sum(rest[i] for i in chosen) <= size:
                best = min(best, 1 + fewest([x for i, x in enumerate(rest) if i not in chosen], size))
    return best


def test_reduction_keeps_an_optimum():
    rng = random.Random(5)
    for _ in range(60):
        size = rng.choice([7, 12, 20])
        items = sorted((rng.randint(1, size) for _ in range(rng.randint(1, 7))), reverse=True)
        counts = {x: items.count(x) for x in items}
        fixed, left = reduce(counts, size)
        rest = [x for x, n in left.items() for _ in range(n)]
        assert sum(t for _, t in fixed) + fewest(rest, size) == fewest(items, size), (size, items)
        assert all(sum(x * n for x, n in filled) <= size for filled, _ in fixed)


def test_plan_places_every_piece_once():
    rng = random.Random(6)
    for _ in range(40):
        size = rng.choice([10, 64, 2048])
        counts = {rng.randint(1, size): rng.choice([1, 2, 7, 1000]) for _ in range(rng.randint(1, 60))}
        plan, filled = Plan(counts, size), defaultdict(list)
        for length, n in counts.items():
            for s, o in zip(*plan.place(np.full(n, length), np.arange(n))):
                filled[int(s)].append((int(o), length))
        assert len(filled) == plan.sequences
        for places in filled.values():
            at = 0
            for offset, length in sorted(places):
                assert offset == at
                at += length
            assert at <= size
        assert plan.sequences <= 1.25 * sum(k * n for k, n in counts.items()) / size + 1 or max(counts) > size // 3


def test_documents_round_trip(spark):
    texts = [(1, "one two"), (2, None), (3, ""), (4, "many words " * 50), (5, "x" * 7), (6, "one two"), (None, "no id")]
    docs = spark.createDataFrame([(*t, 0) for t in texts], "doc_id long, text string, offset int").repartition(3)
    rows = pack(token_pieces(docs, size=16), size=16).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for i, text in texts:
        pieces = sorted(by_doc[i], key=lambda r: r.piece)
        ids = b"".join(p.ids for p in pieces)
        assert list(struct.unpack(f"<{len(ids) // 4}I", ids)) == [*encoded([text])[0], 0]
        assert [p.piece for p in pieces] == list(range(len(pieces))) and all(p.length == 16 for p in pieces[1:])
        assert [p.start for p in pieces] == [sum(q.length for q in pieces[:k]) for k in range(len(pieces))]
    for places in by_sequence.values():
        assert sum(n for _, n in places) <= 16
        assert sorted(o for o, _ in places) == [sum(n for o, n in places if o < at) for at in sorted(o for o, _ in places)]
    assert pack(token_pieces(docs.limit(0))).count() == 0
