"""How batches of texts are cut into blocks."""

import pyarrow as pa
from retailstar.llm.text import BLOCK_ROWS, blocks


def test_blocks_are_cut_by_bytes_and_rows():
    texts = ["a" * 10, None, "b" * 100, "c"] + [""] * (2 * BLOCK_ROWS)
    parts = [p["text"].to_pylist() for p in blocks([pa.RecordBatch.from_arrays([pa.array(texts)], names=["text"])], size=20)]
    assert sum(parts, []) == texts
    assert parts[:2] == [["a" * 10, None], ["b" * 100]]
    assert max(map(len, parts)) == BLOCK_ROWS
