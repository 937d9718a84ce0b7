"""Benchmark passages inside documents.

For an item of m words every m-word window of a text is a candidate.  A window's
64-bit SimHash over its five-word shingles lies within ``RADIUS`` bits of the
item's if the two are alike, and of ``RADIUS + 1`` blocks of bits at least one must
then be equal: the blocks find all fingerprints within the radius.  The shares of
common shingles, each weighted by how often it occurs, then decide exactly.

A text shorter than the item is one window as a whole.  It is compared with every
item that shares enough shingles with it, without fingerprints.  An item of fewer
than five words is one shingle, looked up among the windows of its own length.

Only items that share as many shingles with a stretch of text as the threshold takes
are looked for in it, so the cost follows the passages shared, not the number of items.  Words are runs without ASCII white space, A-Z lower-cased.  Null
and empty texts and items match nothing.  Repeated documents and items each give their own rows.

The items are read in blocks of ``ITEMS`` that travel with the tasks; a longer
list costs another look at the texts for each block.
"""

from __future__ import annotations

import sys
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apronflow.functions.shipping import ship_by_value
from apronflow.llm.fingerprints import Fingerprints

WIDTH = 5
RADIUS = 19
ITEMS = 20_000
#: Windows that are compared at once.
STRETCH = 4096


class Owners:
    """Which items hold a shingle, and how often."""

    def __init__(self, shingles: list[np.ndarray]):
        every = np.concatenate([np.empty(0, np.uint64), *shingles])
        order = np.argsort(every)
        self.n_items = len(shingles)
        self.items = np.repeat(np.arange(len(shingles)), [len(s) for s in shingles])[order]  # of known[k]: from first[k] to first[k + 1]
        self.known, first = np.unique(every[order], return_index=True)
        self.first = np.append(first, len(every))

    def find(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where ``shingles`` has known ones, and their numbers in ``known``."""
        if not len(self.known):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        at = np.minimum(np.searchsorted(self.known, shingles), len(self.known) - 1)
        places = np.flatnonzero(self.known[at] == shingles)
        return places, at[places]

    def common(self, known: np.ndarray) -> np.ndarray:
        """For each item a bound on the shingles that it shares with these."""
        known, times = np.unique(known, return_counts=True)
        n = self.first[known + 1] - self.first[known]
        at = np.arange(n.sum()) + np.repeat(self.first[known] - np.cumsum(n) + n, n)
        return np.bincount(self.items[at], np.repeat(times, n), self.n_items)


class Passages:
    """One block of items, and the search for them."""

    def __init__(self, items: list[tuple[int, str]], threshold: float):
        self.prints, self.threshold = Fingerprints(), threshold
        by_length: dict[int, list] = {}
        self.short: dict[int, dict[int, list]] = {}  # number of words, fingerprint, items
        for item, text in items:
            shingles, words = self.prints.word_windows(text, WIDTH)
            if words >= WIDTH:
                by_length.setdefault(words, []).append((item, shingles))
            elif words:
                self.short.setdefault(words, {}).setdefault(int(shingles[0]), []).append(item)
        edges = np.linspace(0, 64, RADIUS + 2).astype(int)
        self.blocks = [(np.uint64(a), np.uint64((1 << int(b - a)) - 1)) for a, b in zip(edges, edges[1:])]
        self.by_length = {m: (found, Owners([s for _, s in found]), *self._blocks(np.concatenate([self._simhash(s, len(s)) for _, s in found])))
                          for m, found in by_length.items()}
        self.items = [x for found in by_length.values() for x in found]
        self.sizes = np.array([len(s) for _, s in self.items], np.int64)
        self.owners = Owners([s for _, s in self.items])
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.owners.known & np.uint64(0xFFFFF)] = True

    def _simhash(self, shingles: np.ndarray, n: int) -> np.ndarray:
        """The fingerprint of every window of n shingles."""
        bits = np.unpackbits(shingles.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        total = np.zeros((len(bits) + 1, 64), np.int32)
        np.cumsum(bits, axis=0, out=total[1:])
        return np.packbits(2 * (total[n:] - total[:-n]) > n, axis=1, bitorder="little").view(np.uint64).ravel()

    def _blocks(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return prints, np.stack([(prints >> shift) & mask for shift, mask in self.blocks])

    def search(self, text: str | None) -> list[tuple[int, float, int, int]]:
        """Item, similarity, first word and number of words of the best window for each item found."""
        shingles, words = self.prints.word_windows(text, WIDTH)
        hits = np.flatnonzero(self.maybe[shingles & np.uint64(0xFFFFF)])
        out = self._short_items(text) if self.short else []
        found, known = self.owners.find(shingles[hits])
        hits = hits[found]
        if len(hits):
            out += [(item, alike, 0, words) for item, alike in self._longer_items(shingles, known)]
            for m in self.by_length:
                out += self._items_of(m, shingles, hits)
        return out

    def _items_of(self, m: int, shingles: np.ndarray, hits: np.ndarray) -> list[tuple[int, float, int, int]]:
        """``search`` for the items of m words; ``hits`` are the places of item shingles."""
        items, owners, prints, blocks = self.by_length[m]
        n = m - WIDTH + 1
        needed = 2 * self.threshold / (1 + self.threshold) * n - 1e-6  # common shingles at the threshold
        best: dict[int, tuple[float, int]] = {}
        if n > len(shingles) or len(hits) < needed:
            return []
        found, known = owners.find(shingles[hits])
        hits = hits[found]
        for run in np.split(np.arange(len(hits)), np.flatnonzero(np.diff(hits) >= n) + 1):
            if len(run) < needed:
                continue
            for low in range(max(0, hits[run[0]] - n + 1), min(len(shingles) - n, hits[run[-1]]) + 1, STRETCH):
                high = min(low + STRETCH, len(shingles) - n + 1, hits[run[-1]] + 1)  # windows begin before this
                a, b = np.searchsorted(hits, [low, high + n - 1])
                likely = np.flatnonzero(owners.common(known[a:b]) >= needed) if b - a >= needed else []
                if not len(likely):
                    continue
                own, parts = self._blocks(self._simhash(shingles[low:high + n - 1], n))
                near = np.zeros((len(own), len(likely)), bool)
                for x, y in zip(parts, blocks[:, likely]):
                    near |= x[:, None] == y
                at, item = np.nonzero(near)
                item = likely[item]
                close = np.bitwise_count(own[at] ^ prints[item]) <= RADIUS
                for i, k in zip((low + at[close]).tolist(), item[close].tolist()):
                    alike = similarity(shingles[i:i + n], items[k][1])
                    if alike >= self.threshold and alike > best.get(k, (0.0, 0))[0]:
                        best[k] = alike, i
        return [(items[k][0], alike, at, m) for k, (alike, at) in best.items()]

    def _short_items(self, text: str | None) -> list[tuple[int, float, int, int]]:
        """The first place of each item of fewer than WIDTH words."""
        out = []
        for m, found in self.short.items():
            windows, _ = self.prints.word_windows(text, m)
            keys = np.array(sorted(found), np.uint64)
            at = np.minimum(np.searchsorted(keys, windows), len(keys) - 1)
            places = np.flatnonzero(keys[at] == windows)
            which, first = np.unique(at[places], return_index=True)
            out += [(item, 1.0, int(places[i]), m) for k, i in zip(which, first) for item in found[int(keys[k])]]
        return out

    def _longer_items(self, shingles: np.ndarray, known: np.ndarray) -> list[tuple[int, float]]:
        """Items with more shingles than the text that are like all of it; ``known`` has the places of its item shingles."""
        if len(known) < self.threshold * (len(shingles) + 1) - 1e-6:
            return []
        common = self.owners.common(known)
        maybe = np.flatnonzero((self.sizes > len(shingles)) & (common >= self.threshold * self.sizes - 1e-6))
        alike = [(self.items[k][0], similarity(shingles, self.items[k][1])) for k in maybe]
        return [x for x in alike if x[1] >= self.threshold]


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity: common over all occurrences."""
    values, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = np.bincount(at[:len(a)], minlength=len(values)), np.bincount(at[len(a):], minlength=len(values))
    return float(np.minimum(x, y).sum() / np.maximum(x, y).sum())


def _blocks_of(benchmark: DataFrame):
    rows = benchmark.filter(F.col("text").isNotNull()).select("item_id", "text").toLocalIterator()
    return batched(((r["item_id"], r["text"]) for r in rows), ITEMS)


def find_passages(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One row for each document and benchmark item that it contains."""
    kind, item_kind = (t.schema[c].dataType.simpleString() for t, c in ((docs, "doc_id"), (benchmark, "item_id")))
    shape = f"doc_id {kind}, item_id {item_kind}, similarity double, first_word long, n_words long"
    found = docs.sparkSession.createDataFrame([], shape)
    for items in _blocks_of(benchmark):
        def search(batches, items=items):
            passages = Passages(items, threshold)
            for batch in batches:
                rows = [(i, *x) for i, text in enumerate(batch.column(1)) for x in passages.search(text.as_py())]
                at, item, alike, first, words = zip(*rows) if rows else ([],) * 5
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(at, pa.int64())), pa.array(item, pa.int64()),
                     pa.array(alike, pa.float64()), pa.array(first, pa.int64()), pa.array(words, pa.int64())],
                    ["doc_id", "item_id", "similarity", "first_word", "n_words"])
        found = found.unionByName(docs.select("doc_id", "text").mapInArrow(search, shape))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item, columns unchanged."""
    for items in _blocks_of(benchmark):
        def clean(batches, items=items):
            passages = Passages(items, threshold)
            for batch in batches:
                yield batch.filter(pa.array([not passages.search(text.as_py()) for text in batch.column("text")], pa.bool_()))
        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def contaminated_documents(spark, folder: str) -> DataFrame:
    """Which documents contain which benchmark items, and where."""
    return find_passages(spark.read.parquet(f"{folder}/documents.parquet"),
                         spark.read.parquet(f"{folder}/benchmark.parquet"))


ship_by_value(__name__)
