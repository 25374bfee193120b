"""Benchmark decontamination: short test items inside long documents.

An item leaks into a document if at least 0.8 of its five-word shingles occur
there. Whole-document MinHash can't see a short item in a long text, so items
are partitioned by size, and each size class searches windows of matching
length. A window and an item share a signature value with a chance that no
longer depends on the document's length. Documents that share any value with an
item are verified by exact shingle containment. The shortest items have too few
signature values for that: all their shingles are looked up in the whole document.
An item of fewer than five words is one shingle, however short it is.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHINGLE = 5
CONTAINMENT = 0.8

WORD = re.compile(r"\w+")

#: Letters of scripts that put no spaces between words, each a word of its own:
#: Thai, Lao, Myanmar, Khmer, kana and Chinese characters.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")

#: Signature values of a window: one hash function, its range cut into bins.
BINS = 128

#: Shingles of the smallest windows' halves; larger classes double it.
BLOCK = 16

#: Items of fewer shingles are a class of their own, found by any of their shingles:
#: smaller hashes in the same bins can hide all of their few signature values.
FEW_SHINGLES = 8
EVERY_SHINGLE = -1

#: Characters of items searched for in one pass over the documents. The items
#: and their signatures are sent to every executor, so this bounds their size
#: (about 100 MB); a larger benchmark takes several passes.
ITEM_CHARACTERS = 16_000_000

#: Shingles of a document searched at a time, if no item is longer.
SPAN = 1 << 17


def words_of(text: str | None) -> list[str]:
    return WORD.findall(UNSPACED.sub(r" \g<0> ", (text or "").lower()))


def shingle_hashes(words: list[str]) -> np.ndarray:
    """A 64-bit hash of each run of five words."""
    one = np.fromiter((zlib.crc32(w.encode("utf-8", "surrogatepass")) for w in words), np.uint64, len(words))
    n = max(0, len(one) - SHINGLE + 1)
    mixed = np.zeros(n, np.uint64)
    for k in range(SHINGLE):
        mixed = (mixed ^ one[k : k + n]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed


def size_class(shingles: int) -> int:
    """How often to double ``BLOCK`` so that a window's half holds the item, with a quarter to spare for edits."""
    if shingles < FEW_SHINGLES:
        return EVERY_SHINGLE
    return max(0, int(np.ceil(np.log2(max(1, 1.25 * shingles) / BLOCK))))


def block_signatures(hashes: np.ndarray) -> np.ndarray:
    """The smallest hash in each bin, for each block of ``BLOCK`` shingles."""
    blocks = -(-len(hashes) // BLOCK)
    smallest = np.full(blocks * BINS, np.iinfo(np.uint64).max)
    at = np.arange(len(hashes)) // BLOCK * BINS + (hashes >> np.uint64(57)).astype(np.int64)
    np.minimum.at(smallest, at, hashes)
    return smallest.reshape(blocks, BINS)


class Items:
    """Benchmark items, searchable by signature values."""

    def __init__(self, ids: list[int], texts: list[str]):
        words = [words_of(t) for t in texts]
        self.ids = ids
        self.shingles = [frozenset(zip(*(w[k:] for k in range(SHINGLE)), strict=False)) for w in words]
        keys: dict[int, list[tuple[int, int]]] = {}
        #: Items of fewer words than a shingle has, by their number of words.
        self.short: dict[int, dict[tuple[str, ...], list[int]]] = {}
        for n, w in enumerate(words):
            if 0 < len(w) < SHINGLE:
                self.short.setdefault(len(w), {}).setdefault(tuple(w), []).append(n)
            if hashes := shingle_hashes(w).tolist():
                k = size_class(len(hashes))
                smallest: dict[int, int] = {}
                for h in hashes:
                    smallest[h >> 57] = min(h, smallest.get(h >> 57, h))
                values = set(hashes) if k == EVERY_SHINGLE else smallest.values()
                keys.setdefault(k, []).extend((h, n) for h in values)
        self.classes = {}
        for k, pairs in sorted(keys.items()):
            pairs.sort()
            self.classes[k] = np.array([h for h, _ in pairs], np.uint64), np.array([n for _, n in pairs])
        # one bit for each key's upper bits rules out most values at little cost
        self.shift = np.uint64(64 - 24)
        self.seen = {k: np.zeros(1 << 24, bool) for k in self.classes}
        for k, (values, _) in self.classes.items():
            self.seen[k][self._slot(values)] = True

    def _slot(self, values: np.ndarray) -> np.ndarray:
        return ((values * np.uint64(0xD6E8FEB86659FD93)) >> self.shift).astype(np.int64)

    def candidates(self, hashes: np.ndarray) -> set[int]:
        """Items that share a signature value with some window of the document, or any shingle if they are short."""
        found: set[int] = set()
        longest = BLOCK << max([0, *self.classes])
        step = max(SPAN, 4 * longest)
        for at in range(0, len(hashes), step):
            signature, doubled = block_signatures(hashes[at : at + step + 2 * longest]), 0
            for k, (values, items) in self.classes.items():
                if k == EVERY_SHINGLE:
                    windows = hashes[at : at + step]
                else:
                    for _ in range(k - doubled):
                        if len(signature) % 2:
                            signature = np.vstack([signature, np.full((1, BINS), np.iinfo(np.uint64).max)])
                        signature = np.minimum(signature[::2], signature[1::2])
                    doubled = k
                    windows = np.minimum(signature[:-1], signature[1:]) if len(signature) > 1 else signature
                likely = windows[self.seen[k][self._slot(windows)]]
                if len(likely):
                    low, high = np.searchsorted(values, likely), np.searchsorted(values, likely, "right")
                    for a, b in set(zip(low[high > low].tolist(), high[high > low].tolist(), strict=True)):
                        found.update(items[a:b].tolist())
        return found

    def leaks(self, text: str | None) -> list[tuple[int, float]]:
        """``(item id, containment)`` of the items that the text holds."""
        words = words_of(text)
        whole = [
            (self.ids[n], 1.0)
            for size, items in self.short.items()
            for run in items.keys() & set(zip(*(words[k:] for k in range(size)), strict=False))
            for n in items[run]
        ]
        candidates = self.candidates(shingle_hashes(words))
        if not candidates:
            return sorted(whole)
        wanted = frozenset().union(*(self.shingles[n] for n in candidates))
        there = {s for s in zip(*(words[k:] for k in range(SHINGLE)), strict=False) if s in wanted}
        shares = ((self.ids[n], len(self.shingles[n] & there) / len(self.shingles[n])) for n in candidates)
        return sorted(whole + [(i, share) for i, share in shares if share >= CONTAINMENT])


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id`` and ``containment`` for each benchmark item in each document.

    Words are runs of letters, digits and underscores, in lower case; in scripts
    without spaces each letter is one. Items without a word or ``item_id`` are not
    searched for. Documents without a leak give no row. Repeated documents and
    items each count.
    """
    columns = [F.explode(leaks("text")).alias("leak") for leaks in _searches(docs.sparkSession, benchmark)]
    return reduce(DataFrame.union, [docs.select("doc_id", leak).select("doc_id", "leak.*") for leak in columns])


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark item.

    Each row is judged by its own text, whatever its ``doc_id``. NULL and empty
    texts hold nothing.
    """
    # the number only keeps an item without an id from being passed over
    items = benchmark.withColumn("item_id", F.lit(0))
    return reduce(lambda rows, leaks: rows.where(F.size(leaks("text")) == 0), _searches(docs.sparkSession, items), docs)


def _searches(spark: SparkSession, benchmark: DataFrame) -> list[Callable[[str], Column]]:
    """Functions that list a text's leaks, each for as many items as one pass can search for."""
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("item_id is not null and text is not null")
    characters = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = -(-characters // ITEM_CHARACTERS) or 1
    searches = []
    for k in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).toPandas()
        searches.append(_leaks_of(spark.sparkContext.broadcast((rows["item_id"].tolist(), rows["text"].tolist()))))
    return searches


def _leaks_of(items: Broadcast) -> Callable[[str], Column]:
    @F.pandas_udf("array<struct<item_id: long, containment: double>>")
    def leaks(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        searchable = Items(*items.value)
        for texts in batches:
            yield pd.Series([[{"item_id": i, "containment": c} for i, c in searchable.leaks(t)] for t in texts])

    return leaks
