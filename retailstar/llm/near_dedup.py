"""Near duplicates by a chosen-path similarity join.

A document is the set of its distinct word shingles.  Each tree branches documents by selected
minwise tokens: documents that share the token of a selected hash function go to the same node.
Small nodes are compared exhaustively.  In a larger node every document is compared with the node's
leader; those like it are linked through it and leave, the others branch again by further selected
tokens, so that a family of copies of any size costs a few comparisons each instead of one for each
pair.  Independent trees are repeated until the wanted share of similar pairs has met.  All candidate
pairs are then confirmed on the full sets.

The first candidates of a node are only as many as can connect it.  Where the full sets leave it in
several components, one task compares the full sets of all members that have candidates in another
component, until each such pair is refuted or connected.  What left a large node with its leader is
compared in the same way with what is near the leader but not connected with it.

Documents with the same set share one representative from the start.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailstar.llm.components import components
from retailstar.llm.text import Words, blocks, mix, not_space, utf8
from retailstar.sources.warehouse import scratch_root

SHINGLE, PERCENT, RECALL = 5, 80, 0.9999
TOKENS = 128
"""Minwise tokens in a sketch, one byte each."""
SMALL_NODE = 2000
PAIRED_NODE = 8
"""Up to this size every like pair of a node is a candidate; in larger ones those of spanning forests."""
FORESTS = 3
BLOCK_SHINGLES = 1 << 22
"""Shingles that a task holds of one node; larger nodes are cut into blocks, and each two blocks compared."""
SURELY_LIKE = 0.06
"""So far above the wanted similarity an estimate must be for a document to leave with its leader."""
ERRORS = 4
"""Standard errors below the wanted similarity at which a pair still counts as a candidate."""
HASH_BITS = 48

_random = np.random.default_rng(7)
_FACTORS = _random.integers(0, 1 << 63, 1024, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MASKS = _random.integers(0, 1 << 63, 1024, dtype=np.uint64)
_NOT_SPACE = not_space()


def shingle_sets(rows: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, first): the distinct 48-bit shingle hashes of each text in order, and where each text's begin.

    Words are lower-cased (A-Z) and split at ASCII white space; fewer than ``size`` words are one
    shingle.  ``rows`` must be fewer than 65,536.
    """
    words = Words(*utf8(rows["_text"]), _NOT_SPACE)
    hashes, place = words.hashes(), np.arange(len(words))
    end = words.first[1:][words.text]
    joined = np.zeros(len(words), np.uint64)
    for k in range(size):
        there = np.flatnonzero(place + k < end)
        joined[there] = mix((joined[there] ^ hashes[there + k]) + np.uint64(k + 1))
    begins = (place + size <= end) | (place == words.first[:-1][words.text])
    # Sort by text, then hash, as one number.
    both = np.sort(words.text[begins].astype(np.uint64) << np.uint64(HASH_BITS) | joined[begins] >> np.uint64(64 - HASH_BITS))
    both = both[np.diff(both, prepend=np.uint64(1 << 64 - 1)) != 0]
    first = np.searchsorted(both >> np.uint64(HASH_BITS), np.arange(len(words.first), dtype=np.uint64))
    return both & np.uint64((1 << HASH_BITS) - 1), first


def _signatures(shingle: int, trees: int):
    """Map texts to the size and hash of their set, a sketch of it, and a first token for each tree."""

    def run(batches):
        for rows in blocks(batches, "_text"):
            hashes, first = shingle_sets(rows, shingle)
            filled, n = np.flatnonzero(np.diff(first)), len(rows)
            sketch, roots, total = np.zeros((n, TOKENS), np.uint8), np.zeros((n, trees), np.int64), np.zeros(n, np.int64)
            if len(filled):
                spread, begin = mix(hashes), first[:-1][filled]
                total[filled] = np.add.reduceat(spread, begin).view(np.int64)
                for t in range(trees):
                    least = np.minimum.reduceat((spread ^ _MASKS[t]) * _FACTORS[t], begin)
                    roots[filled, t] = mix(least + np.uint64(t)).view(np.int64)
                short = (spread >> np.uint64(32)).astype(np.uint32)
                for t in range(TOKENS):
                    factor, mask = _FACTORS[t].astype(np.uint32), (_MASKS[t] >> np.uint64(20)).astype(np.uint32)
                    least = np.minimum.reduceat((short ^ mask) * factor, begin)
                    sketch[filled, t] = (least * np.uint32(0x9E3779B1)) >> np.uint32(24)
            yield pa.RecordBatch.from_arrays([
                rows["_id"], pa.array(np.diff(first)), pa.array(total), pa.array([s.tobytes() for s in sketch], pa.binary()),
                pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * trees), pa.array(roots.ravel())),
            ], names=["_id", "n_shingles", "_set", "_sketch", "_roots"])

    return run


def _estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Similarity of sets from their sketches; tokens also agree by chance, once in 256."""
    return ((a == b).mean(axis=1, dtype=np.float32) - 1 / 256) * (256 / 255)


def _sketches(column: pa.Array) -> np.ndarray:
    return utf8(column)[0].reshape(-1, TOKENS)


def _by_node(pairs):
    """Apply ``pairs`` to batches of whole nodes; the rows come sorted by node."""

    def run(batches):
        held = None
        for rows in batches:
            rows = pa.Table.from_batches([*([held] if held else []), rows]).combine_chunks().to_batches()[0]
            node = rows["node"].to_numpy()
            cut = int(np.searchsorted(node, node[-1]))  # the last node may go on in the next batch
            yield pairs(rows.slice(0, cut))
            held = rows.slice(cut)
        if held:
            yield pairs(held)

    return run


def _found(rows: pa.RecordBatch, pairs: list[np.ndarray], unfinished: list[int]) -> pa.RecordBatch:
    """Pairs of places in ``rows`` as ids, then the nodes that have further candidates."""
    a, b = (pa.array(x) for x in np.concatenate([np.empty((2, 0), np.int64), *pairs], axis=1))
    nothing = pa.nulls(len(unfinished), rows["_id"].type)
    return pa.RecordBatch.from_arrays([
        pa.concat_arrays([rows["_id"].take(a), nothing]), pa.concat_arrays([rows["_id"].take(b), nothing]),
        pa.concat_arrays([pa.nulls(len(a), pa.int64()), pa.array(unfinished, pa.int64())]),
    ], names=["a", "b", "node"])


def _compare_all(least: float):
    """First candidate pairs of each node, from the estimates of all its pairs."""

    def pairs(rows):
        node, sketch = rows["node"].to_numpy(), _sketches(rows["_sketch"])
        first = np.append(np.flatnonzero(np.diff(node, prepend=~node[:1])), len(node))
        size, found, unfinished = np.repeat(np.diff(first), np.diff(first)), [], []
        for k in range(1, PAIRED_NODE):
            left = np.flatnonzero((node[:-k] == node[k:]) & (size[k:] <= PAIRED_NODE))
            for part in np.array_split(left, len(left) // 50_000 + 1):
                like = part[_estimate(sketch[part], sketch[part + k]) >= least]
                found.append(np.stack([like, like + k]))
        for at in np.flatnonzero(np.diff(first) > PAIRED_NODE):
            own = sketch[first[at] : first[at + 1]]
            joining, like = joining_pairs(own, least)
            found.append(joining + first[at])
            if like > joining.shape[1]:
                unfinished.append(node[first[at]])
        return _found(rows, found, unfinished)

    return _by_node(pairs)


def _between_components(least: float):
    """The members of each node that have a candidate in another component (``_part``) of the node."""

    def members(rows):
        node, part, sketch = rows["node"].to_numpy(), rows["_part"].to_numpy(), _sketches(rows["_sketch"])
        first, open_ = np.append(np.flatnonzero(np.diff(node, prepend=~node[:1])), len(node)), np.zeros(len(node), dtype=bool)
        for begin, end in zip(first[:-1], first[1:]):
            own = part[begin:end]
            for one in _outside_largest(own):
                other = begin + np.flatnonzero(own != own[one])
                like = other[_estimate(sketch[other], sketch[begin + one]) >= least]
                open_[like] = True
                open_[begin + one] |= len(like) > 0
        return rows.select(["node", "_id", "_part"]).filter(pa.array(open_))

    return _by_node(members)


def _outside_largest(part: np.ndarray) -> np.ndarray:
    """Places of all members but those of the largest component: each pair of components has one of them."""
    _, own, size = np.unique(part, return_inverse=True, return_counts=True)
    return np.flatnonzero(own != size.argmax())


def _connect(percent: int):
    """Links between the components of each node, from the full sets, until no similar pair lies in two components."""

    def links(rows):
        node, part, hashes = rows["node"].to_numpy(), rows["_part"].to_numpy().copy(), rows["_hashes"]
        first, found = np.append(np.flatnonzero(np.diff(node, prepend=~node[:1])), len(node)), []
        for begin, end in zip(first[:-1], first[1:]):
            own, sets = part[begin:end], hashes.slice(begin, end - begin)
            size = sets.value_lengths().to_numpy().astype(np.int64)
            start = np.cumsum(size) - size
            different, code = np.unique(sets.flatten().to_numpy(), return_inverse=True)
            for one in _outside_largest(own):
                has = np.zeros(len(different), np.int64)
                has[code[start[one] : start[one] + size[one]]] = 1
                common = np.add.reduceat(has[code], start)
                similar = common * 100 >= (size + size[one] - common) * percent
                for other in np.flatnonzero(similar & (own != own[one])):
                    if own[other] != own[one]:
                        found.append((begin + one, begin + other))
                        own[own == own[other]] = own[one]
        a, b = (pa.array(x) for x in np.array(found, np.int64).reshape(-1, 2).T)
        return pa.RecordBatch.from_arrays([rows["_id"].take(a), rows["_id"].take(b)], names=["a", "b"])

    return _by_node(links)


def joining_pairs(sketch: np.ndarray, least: float) -> tuple[np.ndarray, int]:
    """Edge-disjoint maximum spanning forests of a node's members (2 rows), and how many pairs reach ``least`` in all.

    At any threshold such a forest connects the same members as all pairs do, so it can stand for
    them.  Further forests make up for most pairs that the full sets then refute.
    """
    n, tree, like = len(sketch), [], 0
    for forest in range(FORESTS):
        best, near, left = np.full(n, -1.0), np.zeros(n, np.int64), np.ones(n, dtype=bool)
        new, found = 0, []
        for _ in range(n - 1):
            left[new] = False
            estimate = _estimate(sketch, sketch[new])
            if forest == 0:
                like += np.count_nonzero(estimate[left] >= least)
            for a, b in tree:
                estimate[b[a == new]] = estimate[a[b == new]] = -1
            closer = estimate > best
            best[closer], near[closer] = estimate[closer], new
            new = int(np.where(left, best, -2).argmax())
            if best[new] >= least:
                found.append((near[new], new))
        tree.append(np.array(found, np.int64).reshape(-1, 2).T)
    return np.concatenate(tree, axis=1), like


def _branch(least: float, like: float, wanted: float):
    """Compare documents of large nodes with their leader, and send those not clearly like it to further nodes.

    A node selects one token, and a second one so often that a pair of the wanted similarity
    meets in one further node on average.  Rows with both ``a`` and ``node`` are what is near the leader
    ``a``: by the triangle inequality nothing else can be linked with a document that left.
    """
    near = 2 * least + like - wanted - 1

    def run(batches):
        for rows in batches:
            if len(rows) == 0:
                continue
            sketch, node = _sketches(rows["_sketch"]), rows["node"].to_numpy().view(np.uint64)
            estimate = _estimate(sketch, _sketches(rows["_leader_sketch"]))
            pair = np.flatnonzero(estimate >= least)
            nothing = lambda n, kind: pa.nulls(n, kind)
            id, around = rows["_id"], pa.array(np.flatnonzero(estimate >= near))
            yield pa.RecordBatch.from_arrays(
                [rows["_leader"].take(around), id.take(around), rows["node"].take(around), rows["_sketch"].take(around), pa.array(estimate >= like).take(around)],
                names=names)
            yield pa.RecordBatch.from_arrays(
                [rows["_leader"].take(pa.array(pair)), id.take(pa.array(pair)), nothing(len(pair), pa.int64()), nothing(len(pair), pa.binary()), nothing(len(pair), pa.bool_())],
                names=names)
            for k in range(2):
                choice = mix(node + np.uint64(k + 1))
                goes = np.flatnonzero((estimate < like) & ((k == 0) | (choice >> np.uint64(40) < (1 / wanted - 1) * (1 << 24))))
                token = sketch[goes, (choice[goes] % np.uint64(TOKENS)).astype(np.int64)]
                child = mix(choice[goes] ^ (token.astype(np.uint64) + np.uint64(1))).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [nothing(len(goes), id.type), id.take(pa.array(goes)), pa.array(child), rows["_sketch"].take(pa.array(goes)), nothing(len(goes), pa.bool_())],
                    names=names)

    names = ["a", "_id", "node", "_sketch", "left"]
    return run


def _least(wanted: float) -> float:
    return wanted - ERRORS * math.sqrt(wanted * (1 - wanted) / TOKENS)


def _different(pairs: DataFrame) -> DataFrame:
    return pairs.filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _union(tables: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, tables)


def _candidates(sets: DataFrame, wanted: float, kind: str) -> tuple[DataFrame, DataFrame, DataFrame | None]:
    """(pairs, unfinished, led) from all trees.

    ``pairs`` of ids (``a`` < ``b``) have sketches that are alike enough.  ``unfinished`` are the members of
    small nodes with further such pairs, and ``led`` what is near the leaders of large nodes.
    """
    least = _least(wanted)
    rows = sets.select("_id", F.explode("_roots").alias("node"))
    shared = rows.groupBy("node").count().filter("count > 1")
    level = rows.join(shared, "node").join(sets.select("_id", "_sketch"), "_id").select("node", "_id", "_sketch", "count").checkpoint()
    found, unfinished, led = [], [], []
    while True:
        small = level.filter(F.col("count") <= SMALL_NODE).select("node", "_id", "_sketch")
        compared = small.repartition("node").sortWithinPartitions("node").mapInArrow(_compare_all(least), f"a {kind}, b {kind}, node long").checkpoint()
        found.append(compared.select("a", "b"))
        unfinished.append(small.join(compared.filter("node is not null").select("node"), "node", "left_semi"))
        large = level.filter(F.col("count") > SMALL_NODE).drop("count")
        if large.isEmpty():
            break
        leader = large.groupBy("node").agg(F.min_by(F.struct("_id", "_sketch"), F.xxhash64("_id", "node")).alias("_first"))
        joined = large.join(leader, "node").select("node", "_id", "_sketch", F.col("_first._id").alias("_leader"), F.col("_first._sketch").alias("_leader_sketch"))
        branched = joined.mapInArrow(_branch(least, wanted + SURELY_LIKE, wanted), f"a {kind}, _id {kind}, node long, _sketch binary, left boolean").checkpoint()
        found.append(branched.filter("node is null").select("a", F.col("_id").alias("b")))
        led.append(branched.filter("a is not null and node is not null"))
        rows = branched.filter("a is null").select("node", "_id", "_sketch")
        level = rows.join(rows.groupBy("node").count().filter("count > 1"), "node").checkpoint()
    return _different(_union(found)).checkpoint(), _union(unfinished), _union(led) if led else None


def _around_leaders(led: DataFrame, reached: DataFrame) -> DataFrame:
    """Nodes in which all that left with a leader meets all that is near this leader, but in another component.

    Both sides are cut into blocks, and each two blocks are a node.
    """
    leaders = led.select("node", F.col("a").alias("id")).distinct().join(reached, "id", "left").select("node", F.coalesce("component", "id").alias("_first"))
    rows = led.join(reached, led._id == reached.id, "left").join(leaders, "node").select(
        "node", "_id", "_sketch", "left", (F.coalesce("component", "_id") != F.col("_first")).alias("apart")).checkpoint()
    number = lambda side: F.ceil(F.count_if(side) / SMALL_NODE)
    rows = rows.join(rows.groupBy("node").agg(number(F.col("left")).alias("n_left"), number(F.col("apart")).alias("n_apart")).filter("n_apart > 0"), "node")
    block, each = lambda n: F.pmod(F.xxhash64("_id"), n), lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    left = rows.filter("left").select("node", "_id", "_sketch", block("n_left").alias("i"), each("n_apart").alias("j"))
    apart = rows.filter("apart").select("node", "_id", "_sketch", each("n_left").alias("i"), block("n_apart").alias("j"))
    return left.union(apart).select(F.xxhash64("node", "i", "j").alias("node"), "_id", "_sketch").dropDuplicates(["node", "_id"])


def _links(docs: DataFrame, sets: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links (``a``, ``b``) that connect the same documents as all similar pairs which meet in a node."""
    kind, wanted = sets.schema["_id"].dataType.simpleString(), percent / 100
    pairs, nodes, led = _candidates(sets, wanted, kind)
    links = similar_pairs(docs, pairs, shingle, percent).select("a", "b").checkpoint()
    if led is None and nodes.isEmpty():
        return links
    reached = components(links)
    if led is not None:
        nodes = nodes.unionByName(_around_leaders(led, reached))
    parts = nodes.join(reached, nodes._id == reached.id, "left").select("node", "_id", "_sketch", F.xxhash64(F.coalesce("component", "_id")).alias("_part"))
    open_ = parts.repartition("node").sortWithinPartitions("node").mapInArrow(
        _between_components(_least(wanted)), f"node long, _id {kind}, _part long").checkpoint()
    sized = open_.join(sets.select("_id", "n_shingles"), "_id")
    sized = sized.join(sized.groupBy("node").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("n")), "node")
    own = sized.withColumn("i", F.pmod(F.xxhash64("_id"), "n")).withColumn("j", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1)))
    blocked = own.select(F.xxhash64("node", F.least("i", "j"), F.greatest("i", "j")).alias("node"), "_id", "_part")
    # Rows that repeat an id may differ in text; any of them can link it, as in the first comparison.
    full = blocked.join(_full_sets(docs, open_.select("_id").distinct(), shingle), "_id").select("node", "_id", "_part", "_hashes")
    connected = reached.filter("id <> component").select(F.col("id").alias("a"), F.col("component").alias("b"))
    return connected.union(full.repartition("node").sortWithinPartitions("node").mapInArrow(_connect(percent), f"a {kind}, b {kind}").checkpoint())


def _full_sets(docs: DataFrame, ids: DataFrame, shingle: int) -> DataFrame:
    """(``_id``, ``_hashes``) of the documents in ``ids``."""
    kind = docs.schema["_id"].dataType.simpleString()

    def run(batches):
        for rows in blocks(batches, "_text"):
            hashes, first = shingle_sets(rows, shingle)
            yield pa.RecordBatch.from_arrays(
                [rows["_id"], pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(hashes.view(np.int64)))], names=["_id", "_hashes"])

    return docs.join(ids, "_id", "left_semi").mapInArrow(run, f"_id {kind}, _hashes array<long>")


def similar_pairs(docs: DataFrame, pairs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) of ids whose full sets are similar, with the share of shingles they have in common."""
    sets = _full_sets(docs, pairs.select(F.col("a").alias("_id")).union(pairs.select("b")).distinct(), shingle)
    left, right = sets.toDF("a", "_left"), sets.toDF("b", "_right")
    common = F.size(F.array_intersect("_left", "_right"))
    joined = pairs.join(left, "a").join(right, "b").select("a", "b", common.alias("common"), (F.size("_left") + F.size("_right") - common).alias("all"))
    return joined.filter(F.col("common") * 100 >= F.col("all") * percent).select("a", "b", (F.col("common") / F.col("all")).alias("similarity"))


def near_duplicates(
    docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = SHINGLE, percent: int = PERCENT, recall: float = RECALL,
) -> DataFrame:
    """One row per document: ``id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when they share at least ``percent`` of the shingles that either has;
    ``component_id`` is the smallest id that can be reached by links, and only that document is kept.
    ``recall`` is the wanted share of links found; a link missed by all trees is often made up for
    by another path.  Documents without words are linked with nothing.  Rows that repeat an id are
    one document.  Rows without an id stand alone: their ``component_id`` is null and they are kept.
    """
    scratch_root(docs.sparkSession)
    docs = docs.select(F.col(id).alias("_id"), F.col(text).alias("_text"))
    kind, wanted = docs.schema["_id"].dataType.simpleString(), percent / 100
    trees = math.ceil(math.log(1 - recall) / math.log(1 - wanted**3))
    signed = docs.mapInArrow(
        _signatures(shingle, trees), f"_id {kind}, n_shingles long, _set long, _sketch binary, _roots array<long>").checkpoint()
    filled = signed.filter("n_shingles > 0 and _id is not null")
    first = Window.partitionBy("_set", "n_shingles").orderBy("_id")
    sets = filled.withColumn("_row", F.row_number().over(first)).filter("_row = 1").drop("_row").checkpoint()
    same = filled.join(sets.select("_set", "n_shingles", F.col("_id").alias("_first")), ["_set", "n_shingles"]).select("_id", "_first")
    twins = same.filter("_id <> _first").select(F.col("_first").alias("a"), F.col("_id").alias("b"))
    reached = components(_links(docs, sets, shingle, percent).union(twins))
    return signed.join(reached, signed._id == reached.id, "left").select(
        F.col("_id").alias(id), "n_shingles", F.coalesce("component", "_id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("_id"), F.lit(True)).alias("kept"))


def drop_near_duplicates(
    docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = SHINGLE, percent: int = PERCENT, recall: float = RECALL,
) -> DataFrame:
    """The documents, whole rows, without those that a smaller id reaches by links."""
    columns = docs.columns
    named = docs.toDF(*[f"c{i}" for i in range(len(columns))])
    id, text = f"c{columns.index(id)}", f"c{columns.index(text)}"
    dropped = near_duplicates(named, id, text, shingle, percent, recall).filter("not kept").select(id).distinct()
    return named.join(dropped, id, "left_anti").select(*named.columns).toDF(*columns)
