"""Document lengths in flat token files against a plain split, with documents that span blocks."""

import random

import numpy as np
from retailstar.llm.token_counts import document_lengths


def test_against_plain_split(spark, tmp_path):
    rng, want = random.Random(9), {}
    for file in range(6):
        ids = [rng.choice([7, 7, 7, 1, 2, 3]) for _ in range(rng.choice([1, 40, 333]))] if file else []
        if file == 3:
            ids = [5] * 100  # no separator at all
        np.array(ids, "<u4").tofile(tmp_path / f"{file}.bin")
        start = place = 0
        for at, token in enumerate(ids):
            if token == 7:
                want[f"{file}.bin", place] = (start, at - start, True)
                start, place = at + 1, place + 1
        if start < len(ids):
            want[f"{file}.bin", place] = (start, len(ids) - start, False)
    for block in (9, 1000):
        rows = document_lengths(spark, f"file://{tmp_path}", 7, width=4, block=block).collect()
        assert {(r.file, r.place): (r.start, r.n_tokens, r.closed) for r in rows} == want and len(rows) == len(want)
