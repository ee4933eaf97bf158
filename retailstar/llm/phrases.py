"""Phrases whose words belong together, found level by level with sorted occurrence relations (SETM).

The relation of a level lists every place where a phrase of that length stands that may be frequent, in text order.
It is stored in rows of a few million bytes of text: the different phrases with their counts, the number of the phrase
at each place, and whether the place directly follows the one before in the same piece of text.  The next level

1. keeps the places of frequent phrases (a semi-join: by a broadcast table while it is small, else by the phrases of each row),
2. merges each place with the one that directly follows it: two phrases that overlap in all but one word,
3. counts the longer phrases, first within each row and then over all rows.

A phrase is known by the phrases without its last and without its first word, so hashes never stand for phrases.  Counts
are summed before they are shuffled, so a word or phrase that fills a third of the table is one line for each row.  Most
pairs of words are rare, and there are many: their counts are shuffled as compressed arrays, one for each row and part.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailstar.llm.text import Words, blocks, lower_ascii, mix, utf8
from retailstar.sources.warehouse import run_folder

LONGEST, LEAST, BEST = 5, 100, 2000
BLOCK = 1 << 23
"""Text bytes in a row of the relations; a longer text is a row of its own."""
BROADCAST = 1 << 26
"""Bytes of frequent phrases that are broadcast at most; larger tables are joined."""
PART = 1 << 20
"""Counts of longer phrases that are summed at once, on average."""
UNKNOWN = "und"

_BREAKS = np.zeros(256, dtype=bool)
_BREAKS[[*b".,;:!?\n\x0b\x0c\r"]] = True
_IN_WORD = ~_BREAKS
_IN_WORD[[32, 9]] = False
_LOWER = lower_ascii(np.arange(256, dtype=np.uint8))
_PLACES = "block long, phrases long, follows binary, codes binary, counts binary, words array<string>, totals map<string, long>"


def _packed(numbers: np.ndarray) -> bytes:
    """How many bytes the numbers have, then compressed the first byte of every number, the second ones and so on.

    Compressed here, since Spark and Arrow hold several copies of a row at once while they pass it on.
    """
    data = np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    plain = pa.decompress(memoryview(data)[8:], int.from_bytes(data[:8], "little"), "zstd")
    return np.frombuffer(plain, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _level(block: int, codes: np.ndarray, follows: np.ndarray, counts: np.ndarray, words: pa.Array | None = None, totals: pa.Array | None = None) -> pa.RecordBatch:
    """The row of one block; ``counts`` holds the count of each phrase and, from the second level on, its head and its tail."""
    return pa.RecordBatch.from_arrays([
        pa.array([block]), pa.array([counts.shape[1]]), *(pa.array([x], pa.binary()) for x in (np.packbits(follows).tobytes(), _packed(codes.astype(np.int32)), _packed(counts))),
        pa.nulls(1, pa.list_(pa.string())) if words is None else pa.ListArray.from_arrays([0, len(words)], words),
        pa.nulls(1, pa.map_(pa.string(), pa.int64())) if totals is None else totals,
    ], names=["block", "phrases", "follows", "codes", "counts", "words", "totals"])


def _rows(batches):
    for rows in batches:
        for i in range(len(rows)):
            yield rows.slice(i, 1)


def _counts(row: pa.RecordBatch) -> np.ndarray:
    """The counts, heads and tails of a row of longer phrases."""
    return _unpacked(row["counts"][0].as_py(), np.int64).reshape(3, -1)


def _name(word: pa.Array, lang: pa.Array) -> pa.Array:
    """A word and its language in one text; words hold no tabs."""
    return pc.binary_join_element_wise(word, lang, "\t")


def _words(batches):
    """The first level: the words of each piece of text."""
    block = TaskContext.get().partitionId() << 32
    for rows in blocks(batches, "_text", BLOCK):
        data, offsets = utf8(rows["_text"])
        words = Words(data, offsets, _IN_WORD)
        # Numbers that grow by one within a piece and by more between pieces and texts.
        place = np.arange(len(words)) + words.text + np.cumsum(_BREAKS[data], dtype=np.int32)[words.start]
        ends = np.append(0, np.cumsum(words.length)).astype(np.int32)
        spelled = pa.Array.from_buffers(pa.binary(), len(words), [None, pa.py_buffer(ends), pa.py_buffer(_LOWER[data[_IN_WORD[data]]])]).dictionary_encode()
        langs = rows["_lang"].dictionary_encode()
        kinds = max(len(spelled.dictionary), 1)
        both = langs.indices.to_numpy()[words.text].astype(np.int64) * kinds + spelled.indices.to_numpy()
        different, codes, count = np.unique(both, return_inverse=True, return_counts=True)
        lang, word = langs.dictionary.take(pa.array(different // kinds)), spelled.dictionary.take(pa.array(different % kinds)).cast(pa.string())
        total = np.bincount(different // kinds, count, len(langs.dictionary)).astype(np.int64)
        totals = pa.MapArray.from_arrays([0, len(total)], langs.dictionary, pa.array(total))
        yield _level(block, codes, np.diff(place, prepend=-1) == 1, count[None], _name(word, lang), totals)
        block += 1


class FrequentWords:
    """Ids of frequent words by word and language."""

    def __init__(self, name: pa.Array, id: pa.Array):
        self.names, self.id = name, id.to_numpy()

    def find(self, row: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Which words of a row are frequent, and their ids."""
        place = pc.fill_null(pc.index_in(row["words"].flatten(), value_set=self.names), -1).to_numpy()
        code = np.flatnonzero(place >= 0)
        return code, self.id[place[code]]


class FrequentPhrases:
    """Ids of frequent phrases by their heads and tails."""

    def __init__(self, head: pa.Array, tail: pa.Array, id: pa.Array):
        head, tail, id = head.to_numpy(), tail.to_numpy(), id.to_numpy()
        self.heads, self.tails = np.unique(head), np.unique(tail)
        key = np.searchsorted(self.heads, head) * len(self.tails) + np.searchsorted(self.tails, tail)
        order = np.argsort(key)
        self.key, self.id = key[order], id[order]

    def find(self, row: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Which phrases of a row are frequent, and their ids."""
        _, head, tail = _counts(row)
        if not len(self.id):
            return np.empty(0, np.int64), self.id
        at = [np.minimum(np.searchsorted(known, x), len(known) - 1) for known, x in ((self.heads, head), (self.tails, tail))]
        key = at[0] * len(self.tails) + at[1]
        place = np.minimum(np.searchsorted(self.key, key), len(self.key) - 1)
        code = np.flatnonzero((self.heads[at[0]] == head) & (self.tails[at[1]] == tail) & (self.key[place] == key))
        return code, self.id[place[code]]


def _longer(shared=None):
    """The next level of each row, from its places and the frequent phrases among them: broadcast, or listed in the row."""

    def run(batches):
        for row in _rows(batches):
            if shared:
                code, id = shared.value.find(row)
            else:
                frequent = row["frequent"].flatten()
                code, id = frequent.field("code").to_numpy(), frequent.field("id").to_numpy()
            codes = _unpacked(row["codes"][0].as_py(), np.int32)
            follows = np.unpackbits(np.frombuffer(row["follows"][0].as_py(), np.uint8), count=len(codes)).astype(bool)
            known = np.full(codes.max(initial=0) + 1, -1)
            known[code] = np.arange(len(code))
            known = known[codes]
            second = np.flatnonzero((known[1:] >= 0) & (known[:-1] >= 0) & follows[1:]) + 1
            pairs, codes, count = np.unique(known[second - 1] * len(id) + known[second], return_inverse=True, return_counts=True)
            head, tail = np.divmod(pairs, max(len(id), 1))
            yield _level(row["block"][0].as_py(), codes, np.diff(second, prepend=-1) == 1, np.stack([count, id[head], id[tail]]))

    return run


def _word_lines(batches):
    """The number, name and count of each word of each row."""
    for row in _rows(batches):
        count = _unpacked(row["counts"][0].as_py(), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(count), row["block"][0].as_py())), pa.array(np.arange(len(count), dtype=np.int32)), row["words"].flatten(), pa.array(count)], names=["block", "code", "name", "n"])


def _lines(batches):
    """The number, head and tail of each longer phrase of each row."""
    for row in _rows(batches):
        _, head, tail = _counts(row)
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(head), row["block"][0].as_py())), pa.array(np.arange(len(head), dtype=np.int32)), pa.array(head), pa.array(tail)], names=["block", "code", "head", "tail"])


def _dealt(parts: int):
    """The counts of each row in up to ``parts`` compressed arrays; all counts of a phrase go to the same part."""

    def run(batches):
        for row in _rows(batches):
            counts = _counts(row)
            _, head, tail = counts.astype(np.uint64)
            part = (mix(mix(head) + tail) % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            size = np.bincount(part, minlength=parts)
            used = np.flatnonzero(size)
            arrays = np.split(counts[:, order], np.cumsum(size[used])[:-1], axis=1) if len(used) else []
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array([_packed(x) for x in arrays], pa.binary())], names=["part", "counts"])

    return run


def _summed(least: int):
    """The phrases of one part that occur ``least`` times in all."""

    def run(rows: pa.Table) -> pa.Table:
        count, head, tail = np.concatenate([_unpacked(x.as_py(), np.int64).reshape(3, -1) for x in rows["counts"]], axis=1)
        order = np.lexsort((tail, head))
        head, tail = head[order], tail[order]
        first = np.flatnonzero(np.append(True, (np.diff(head) != 0) | (np.diff(tail) != 0)))
        total = np.add.reduceat(count[order], first)
        first, total = first[total >= least], total[total >= least]
        return pa.table({"head": head[first], "tail": tail[first], "a": total})

    return run


def collocations(
    docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = LONGEST, least: int = LEAST, best: int = BEST,
) -> DataFrame:
    """The ``best`` phrases of each language, by how much more often their parts meet than by chance.

    Texts are lower-cased (A-Z) and split into pieces at line breaks and any of ``.,;:!?``, and pieces into words at spaces
    and tabs.  A phrase has 2 to ``longest`` words and occurs at least ``least`` times within pieces.  Cut in two, its
    parts occur ``l`` and ``r`` times, and with ``n`` words in all its score is floor(1000 * a * n / (l * r)); the cut with
    the lowest score counts, at a tie the first one.  Phrases that never occur outside of one longer phrase are dropped.

    Columns: ``lang``, ``rank`` (from 1; by score, then ``a``, then the phrase), ``phrase``, ``a`` (its occurrences), ``l``,
    ``r``, ``n`` and ``score``.  A null text is empty and a null language is ``und``.  Repeated rows count each time.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "phrases")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = docs.select(F.col(text).alias("_text"), F.coalesce(F.col(lang).cast("string"), F.lit(UNKNOWN)).alias("_lang"))
    level, key = stored(texts.mapInArrow(_words, _PLACES), "places1"), ["name"]
    total = level.select(F.explode("totals").alias("lang", "n")).groupBy("lang").agg(F.sum("n").alias("total"))
    levels = []
    for length in range(1, longest + 1):
        if length == 1:
            lines = level.mapInArrow(_word_lines, "block long, code int, name string, n long")
            counts = lines.groupBy("name").agg(F.sum("n").alias("a")).filter(F.col("a") >= least)
            word = F.substring_index("name", "\t", 1)
            found = counts.select("name", F.expr("substring(name, instr(name, '\t') + 1)").alias("lang"), word.alias("phrase"), word.alias("last"), "a", F.array("a").alias("heads"), F.array("a").alias("tails"))
        else:
            lines = level.mapInArrow(_lines, "block long, code int, head long, tail long")
            parts = 1 + (level.agg(F.sum("phrases")).first()[0] or 0) // PART
            dealt = level.select("counts").mapInArrow(_dealt(parts), "part long, counts binary")
            counts = dealt.groupBy("part").applyInArrow(_summed(least), "head long, tail long, a long")
            heads = levels[-1].select(F.col("id").alias("head"), "lang", F.col("phrase").alias("start"), "heads")
            tails = levels[-1].select(F.col("id").alias("tail"), "last", "tails")
            found = counts.join(heads, "head").join(tails, "tail").select(
                "head", "tail", "lang", F.concat_ws(" ", "start", "last").alias("phrase"), "last", "a",
                F.concat("heads", F.array("a")).alias("heads"), F.concat("tails", F.array("a")).alias("tails"))
        levels.append(stored(found.withColumn("id", F.monotonically_increasing_id()), f"frequent{length}"))
        if length < longest:
            places, shared, frequent = level.drop("totals"), None, levels[-1].select(*key, "id")
            size = F.lit(24) if length > 1 else F.octet_length("name") + 24
            if frequent.agg(F.coalesce(F.sum(size), F.lit(0))).first()[0] <= BROADCAST:
                table = frequent.toArrow().combine_chunks()
                columns = [c.combine_chunks() for c in table.columns]
                shared = spark.sparkContext.broadcast((FrequentPhrases if length > 1 else FrequentWords)(*columns))
            else:
                here = lines.join(frequent, key).groupBy("block").agg(F.collect_list(F.struct("code", "id")).alias("frequent"))
                places = places.join(here, "block")
            level, key = stored(places.mapInArrow(_longer(shared), _PLACES), f"places{length + 1}"), ["head", "tail"]

    phrases = []
    for length, found in enumerate(levels[1:], 2):
        if length < longest:
            within = levels[length].select(F.explode(F.array("head", "tail")).alias("id"), F.col("a").alias("_whole"))
            found = found.join(within.groupBy("id").agg(F.max("_whole").alias("_whole")), "id", "left").filter("_whole is null or _whole < a")
        phrases.append(found.select("lang", "phrase", "a", "heads", "tails"))
    cut = F.expr("""array_min(transform(sequence(1, size(heads) - 1), k -> struct(
        (1000 * cast(a as decimal(17, 0)) * cast(total as decimal(17, 0)))
        div (cast(heads[k - 1] as decimal(19, 0)) * cast(tails[size(heads) - k - 1] as decimal(19, 0))) as score, k as k)))""")
    every = phrases[0]
    for more in phrases[1:]:
        every = every.union(more)
    scored = every.join(total, "lang").withColumn("cut", cut)
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)
    return ranked.select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", F.expr("heads[cut.k - 1]").alias("l"),
        F.expr("tails[size(heads) - cut.k - 1]").alias("r"), F.col("total").alias("n"), F.col("cut.score").alias("score"))
