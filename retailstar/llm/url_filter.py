"""URL filter: character language models of accepted and of rejected URLs.

Rules for hosts and paths decide the URLs that they fit, and label what the models learn from.  Each
model is a variable-order Markov chain over bytes: the estimate of a longer context is smoothed with
that of the next shorter one.  Any other URL is judged by the difference of the two log-likelihoods per
character, against a limit that is calibrated on labelled URLs kept out of the counts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailstar.llm.text import blocks, mix, utf8
from retailstar.sources.warehouse import scratch_root

ORDERS = 6
"""Contexts of 0 to 5 characters."""
SHARED_GRAMS = 1 << 20
"""Counts, at most, that every task holds: those of the most frequent contexts.  All others reach their URLs by a join."""
SMOOTHING = 4.0
BLOCK = 1 << 17
"""URL bytes handled at once."""
BINS = 2000
RANGE = 10.0
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """A verdict for a host, its subdomains, and the paths that begin with ``path``."""

    verdict: str
    host: str
    path: str

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def url_parts(url: Column) -> tuple[Column, Column]:
    """(host, path): after the first ``://``; both empty where there is none."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def _grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(grams, text): for each order and byte the hashes of its context and of context and byte, and its text."""
    data, offsets = utf8(column)
    length = np.diff(offsets)
    text = np.repeat(np.arange(len(length)), length)
    place = np.arange(len(data)) - offsets[:-1][text]
    context, grams = np.zeros(len(data), np.uint64), []
    for order in range(ORDERS):
        if order:
            before = np.where(place >= order, data[np.maximum(np.arange(len(data)) - order, 0)].astype(np.uint64) + np.uint64(1), 0)
            context = context * np.uint64(257) + before + np.uint64(1)
        grams.append((mix(context + np.uint64(order << 56)), mix(context * np.uint64(257) + data + np.uint64((order << 56) + (1 << 55)))))
    return np.array(grams, np.uint64).reshape(ORDERS, 2, len(data)).view(np.int64), text


def _count(urls: DataFrame) -> DataFrame:
    """How often accepted and rejected URLs have each gram, from rows of ``_url`` and ``_allowed``."""

    def run(batches):
        for rows in blocks(batches, "_url", BLOCK):
            grams, text = _grams(rows["_url"])
            allowed = rows["_allowed"].to_numpy(zero_copy_only=False).astype(bool)[text]
            kinds, which = np.unique(grams, return_inverse=True)
            which = which.reshape(-1, len(text))
            accepted, all_ = np.bincount(which[:, allowed].ravel(), minlength=len(kinds)), np.bincount(which.ravel(), minlength=len(kinds))
            yield pa.RecordBatch.from_arrays([pa.array(kinds), pa.array(accepted), pa.array(all_ - accepted)], names=["gram", "accepted", "rejected"])

    counts = urls.mapInArrow(run, "gram long, accepted long, rejected long")
    return counts.groupBy("gram").agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected"))


class Counts:
    """Counts by gram, in order of the grams."""

    def __init__(self, gram: np.ndarray, accepted: np.ndarray, rejected: np.ndarray):
        order = np.argsort(gram)
        self.gram = gram[order]
        self.both = np.concatenate([np.stack([rejected, accepted], axis=1)[order], np.zeros((1, 2), np.int64)])  # the last row: not found

    def find(self, grams: np.ndarray) -> np.ndarray:
        """The row of each gram in ``both``."""
        at = np.searchsorted(self.gram, grams)
        return np.where(np.append(self.gram, 0)[at] == grams, at, len(self.gram)) if len(self.gram) else np.zeros(grams.shape, np.int64)


def log_ratio(column: pa.Array, counts: Counts, own: Counts | None = None) -> np.ndarray:
    """Log-likelihood of each text as accepted minus as rejected, per character; 0 for an empty text.

    ``own`` has counts that ``counts`` lacks.
    """
    grams, text = _grams(column)
    chance = np.full((len(text), 2), 1 / 256)
    for order in grams:
        context, following = (counts.both[counts.find(g)] + (own.both[own.find(g)] if own else 0) for g in order)
        chance = (following + SMOOTHING * chance) / (context + SMOOTHING)
    logs = np.log(chance)
    return np.bincount(text, logs[:, 1] - logs[:, 0], len(column)) / np.maximum(np.bincount(text, minlength=len(column)), 1)


class Models:
    """Both language models: a broadcast table of frequent grams, and a Spark table of the others, if there are any."""

    def __init__(self, labelled: DataFrame, shared: int = SHARED_GRAMS):
        counts = _count(labelled).checkpoint()
        size = F.floor(F.log2(F.col("accepted") + F.col("rejected"))).cast("int")
        by_size = {r.size: r["count"] for r in counts.groupBy(size.alias("size")).count().collect()}  # at most 63 rows
        least, held = 64, 0
        while least and held + by_size.get(least - 1, 0) <= shared:
            least -= 1
            held += by_size.get(least, 0)
        frequent = counts.filter(size >= least).toArrow()
        self.shared = labelled.sparkSession.sparkContext.broadcast(Counts(*(frequent[c].to_numpy() for c in counts.columns)))
        self.rare = counts.filter(size < least) if least else None

    def ratios(self, urls: DataFrame) -> DataFrame:
        """``_url`` and ``ratio`` for each different URL."""
        shared, urls = self.shared, urls.select("_url").distinct()

        def run(batches):
            for rows in blocks(batches, "_url", BLOCK):
                own = None
                if "_own" in rows.schema.names:
                    found = rows["_own"].flatten()
                    gram, first = np.unique(found.field("gram").to_numpy(), return_index=True)
                    own = Counts(gram, *(found.field(c).to_numpy()[first] for c in ("accepted", "rejected")))
                yield pa.RecordBatch.from_arrays([rows["_url"], pa.array(log_ratio(rows["_url"], shared.value, own))], names=["_url", "ratio"])

        def missing(batches):
            for rows in blocks(batches, "_url", BLOCK):
                grams, text = _grams(rows["_url"])
                text = np.broadcast_to(text, grams.shape)[lacks := shared.value.find(grams) == len(shared.value.gram)]
                pairs = np.unique(np.stack([text, grams[lacks]]), axis=1)
                yield pa.RecordBatch.from_arrays([rows["_url"].take(pa.array(pairs[0])), pa.array(pairs[1])], names=["_url", "gram"])

        if self.rare is not None:
            needed = urls.mapInArrow(missing, "_url string, gram long").join(self.rare, "gram")
            own = needed.groupBy("_url").agg(F.collect_list(F.struct("gram", "accepted", "rejected")).alias("_own"))  # no more than the URL has grams
            urls = urls.join(own, "_url", "left")
        return urls.mapInArrow(run, "_url string, ratio double")


def _limit(ratios: DataFrame) -> float:
    """The ratio from which on a URL is accepted: least sum of both error rates on labelled URLs."""
    place = F.floor((F.greatest(F.lit(-RANGE), F.least(F.lit(RANGE), "ratio")) + RANGE) / (2 * RANGE) * BINS)
    table = np.zeros((2, BINS + 1))
    for row in ratios.groupBy("_allowed", place.alias("bin")).count().collect():  # at most 2 * (BINS + 1) rows
        table[int(row._allowed), row.bin] = row["count"]
    if not table.sum(axis=1).all():
        return 0.0
    below = np.concatenate([np.zeros((2, 1)), np.cumsum(table / table.sum(axis=1, keepdims=True), axis=1)], axis=1)
    error = below[1] + 1 - below[0]
    best = np.flatnonzero(error <= error.min() + 1e-12)
    return float(best[len(best) // 2] / BINS * 2 * RANGE - RANGE)


def judge(pages: DataFrame, rules: list[Rule], id: str = "page_id", url: str = "url", shared: int = SHARED_GRAMS) -> DataFrame:
    """One row per page: ``id``, ``host``, ``path``, ``rule``, ``verdict`` (allow or block) and ``ratio``.

    The longest rule that fits decides; ``rule`` is null where none does, and the models decide by the
    whole URL.  Pages without a URL, or with one that has no ``://``, have an empty host and path; a null
    or empty URL has the ratio 0.  Where the rules label URLs of one kind only, the limit is 0.  Counts
    are taken over different URLs, so a repeated one weighs no more.
    """
    scratch_root(pages.sparkSession)
    host, path = url_parts(F.col(url))
    rows = pages.select(F.col(id).alias("_id"), host.alias("host"), path.alias("path"), F.coalesce(url, F.lit("")).alias("_url"))
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = r.fits(F.col("host"), F.col("path"))
        rule, verdict = F.when(fits, r.host + r.path).otherwise(rule), F.when(fits, r.verdict).otherwise(verdict)
    rows = rows.withColumns({"rule": rule, "_verdict": verdict})
    labelled = rows.filter("rule is not null").select("_url", (F.col("_verdict") == "allow").alias("_allowed")).distinct()
    held_out = F.crc32(F.col("_url").cast("binary")) % 5 == 0
    models = Models(labelled.filter(~held_out), shared)
    ratios = models.ratios(rows).checkpoint()
    limit = _limit(labelled.filter(held_out).join(ratios, "_url"))
    chosen = F.when(F.col("ratio") >= limit, "allow").otherwise("block")
    return rows.join(ratios, "_url").select(F.col("_id").alias(id), "host", "path", "rule", F.coalesce("_verdict", chosen).alias("verdict"), "ratio")
