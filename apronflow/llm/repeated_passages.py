"""Long byte strings that occur more than once, found by a difference cover.

To find all repeats of ``LENGTH`` bytes it is not needed to look at every position.
Positions are sampled by a difference cover: residues such that any two places
of the corpus have a common offset, shorter than the period, at which both are
sampled.  Two equal strings therefore hold sampled places at one common offset.

The strings that hold a sampled place are told apart by ranges of that offset.  A
range has two names: its ``core``, which all its strings contain, and its
``whole``, which they cover together.  All ranges are sorted by core, then whole, and
each is compared with its neighbours:

1. Neither shares the core: none of the strings occurs again.
2. One shares the whole: all of them do.
3. One shares the core, but not the whole: the range is split, and its parts are named
   and sorted in turn, down to single strings.  Of equal wholes only the first and the last can have
   such a neighbour, so copies of a passage cost no more than two.

Only ranges that the edge of a repeated passage cuts get to the third case.

Names are two 64-bit fingerprints, which a match must share, instead of ranks from
sorted triples: that brings equal strings side by side without an order of all suffixes,
which would take a record for each byte.  The sort is by range and includes the place,
so a passage that many documents share is spread over tasks.

Texts are UTF-8 bytes, null is empty.  Matches do not cross documents.  doc_id
identifies a text; rows that repeat an id with the same text repeat its strings,
and without an id the text stands for itself.
"""

from __future__ import annotations

import sys
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from apronflow.functions.shipping import ship_by_value
from apronflow.llm.fingerprints import Fingerprints, scramble
from apronflow.llm.stages import stored

LENGTH = 400
#: The order of the cover; its period is ORDER**2 + ORDER + 1, a prime, with ORDER + 1 residues.
ORDER = 17


def difference_cover(q: int = ORDER) -> np.ndarray:
    """Which residues of the period are sampled: the exponents of x whose power has
    no x**2 term modulo an irreducible cubic over the integers modulo q."""
    period = q * q + q + 1
    a, b = next((a, b) for a in range(q) for b in range(1, q) if all((x ** 3 - a * x - b) % q for x in range(q)))
    sampled, (low, mid, high) = np.zeros(period, bool), (1, 0, 0)
    for i in range(period):
        sampled[i] = high == 0
        low, mid, high = b * high % q, (low + a * high) % q, mid
    return sampled


COVER = difference_cover()
PERIOD = len(COVER)
#: Offsets in a range, from step to step.
WIDTHS = (PERIOD, ORDER + 1, 1)
#: Names sent to Spark at a time.
BATCH = 1 << 19


def _data(text: pa.StringScalar) -> np.ndarray:
    return np.frombuffer(text.as_buffer() if text.is_valid else b"", np.uint8)


def _pack(at: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """One number for a sampled place and a range of offsets, both ends included."""
    return (at << 20) + (low << 10) + high


def _strings(n: int, ranges: np.ndarray):
    """Place and range, and the offsets of the range whose strings lie within the text."""
    at, low, high = ranges >> 20, (ranges >> 10) & 1023, ranges & 1023
    return at, low, high, np.maximum(low, at + LENGTH - n), np.minimum(high, at)


def _split(ranges: np.ndarray, width: int) -> np.ndarray:
    at, low, high = (x[:, None] for x in (ranges >> 20, (ranges >> 10) & 1023, ranges & 1023))
    start = low + np.arange(0, int((high - low).max(initial=0)) + 1, width)
    return _pack(at, start, np.minimum(start + width - 1, high))[start <= high]


def _named(docs: DataFrame, width: int) -> DataFrame:
    """row, range, core and whole: for all sampled places, or for the parts of the ranges in ``open``."""
    def read(batches):
        prints, others = Fingerprints(), Fingerprints(seed=8)
        for batch in batches:
            found, size = [], 0
            for i in range(batch.num_rows):
                data = _data(batch.column(1)[i])
                if len(data) >= LENGTH:
                    if width == PERIOD:
                        at = np.flatnonzero(np.resize(COVER, len(data)))
                        ranges = _pack(at, 0, PERIOD - 1)
                    else:
                        ranges = _split(batch.column(2)[i].values.to_numpy(), width)
                    at, low, high, first, last = _strings(len(data), ranges)
                    inside = first <= last
                    at, low, high, first, last = (x[inside] for x in (at, low, high, first, last))
                    prefix = prints.prefix(data)
                    core = prints.spans(prefix, at - low, at - high + LENGTH) ^ scramble(low.astype(np.uint64))
                    whole = others.spans(others.prefix(data), at - last, at - first + LENGTH) ^ scramble(_pack(first, last, 0).astype(np.uint64))
                    found.append((np.full(len(at), batch.column(0)[i].as_py()), ranges[inside], core.view(np.int64), whole.view(np.int64)))
                    size += len(at)
                if found and (size > BATCH or i == batch.num_rows - 1):
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)],
                                                     ["row", "range", "core", "whole"])
                    found, size = [], 0

    return docs.mapInArrow(read, "row long, range long, core long, whole long")


def _by_text(ranges: DataFrame) -> DataFrame:
    """One row per text; a text has fewer places than bytes."""
    return ranges.groupBy("row").agg(F.collect_list("range").alias("ranges"))


def _compare(batches):
    """Ranges of one sorted part that share a name with a neighbour.

    Its first and last row have neighbours in other parts too, so they are always handed on, with their names."""
    def rows(table, same, other, keep, edge):
        hidden = [pa.array(table[k][keep], mask=~edge[keep]) for k in (2, 3)]
        return pa.RecordBatch.from_arrays(
            [pa.array(table[0][keep]), pa.array(table[1][keep]), pa.array(same[keep]), pa.array(other[keep]), *hidden],
            ["row", "range", "same", "other", "core", "whole"])

    kept, first = None, True  # The last row waits for its next neighbour, with what the one before told.
    for batch in batches:
        if not batch.num_rows:
            continue
        table = [batch.column(k).to_numpy() for k in range(4)]
        held = 0 if kept is None else 1
        if held:
            table = [np.append(old, new) for old, new in zip(kept[0], table)]
        core, whole = table[2][1:] == table[2][:-1], table[3][1:] == table[3][:-1]
        same, other = np.zeros(len(table[0]), bool), np.zeros(len(table[0]), bool)
        for flags, pairs in ((same, core & whole), (other, core & ~whole)):
            flags[1:] |= pairs
            flags[:-1] |= pairs
        if held:
            same[0] |= kept[1]
            other[0] |= kept[2]
        edge = np.zeros(len(same), bool)
        edge[0] = first
        keep = same | other | edge
        keep[-1] = False
        if len(keep) > 1:
            yield rows(table, same, other, keep, edge)
            first = False
        kept = [x[-1:] for x in table], same[-1], other[-1]
    if kept is not None:
        one = np.ones(1, bool)
        yield rows(kept[0], one & kept[1], one & kept[2], one, one)


def neighbours(names: DataFrame) -> DataFrame:
    """row, range, same (whole occurs again) and other (core occurs in another whole) of ranges that share a name."""
    order = ["core", "whole", "row", "range"]
    found = stored(names.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _compare, "row long, range long, same boolean, other boolean, core long, whole long"), "compared")
    # Two rows a part, so one task can hold them all.
    edges, line = found.filter("core IS NOT NULL"), Window.orderBy(*order)
    core, whole = ([F.coalesce(F.col(c) == move(c).over(line), F.lit(False)) for move in (F.lag, F.lead)] for c in ("core", "whole"))
    edges = edges.select("row", "range", (F.col("same") | (core[0] & whole[0]) | (core[1] & whole[1])).alias("same"),
                         (F.col("other") | (core[0] & ~whole[0]) | (core[1] & ~whole[1])).alias("other"))
    return found.filter("core IS NULL").select("row", "range", "same", "other").unionByName(edges)


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """row and range of all strings that occur again, for texts (row, text)."""
    found, texts = [], docs
    for width in WIDTHS:
        compared = neighbours(_named(texts, width))
        found.append(compared.filter("same").select("row", "range"))
        texts = docs.join(_by_text(compared.filter("other").select("row", "range")), "row")
    return reduce(DataFrame.unionByName, found)


def _cut(data: np.ndarray, ranges: np.ndarray) -> tuple[int, int, int, bytes]:
    """Bytes, bytes removed, runs removed and what is left."""
    _, _, _, first, last = _strings(len(data), ranges)
    at = ranges >> 20
    marks = np.zeros(len(data) + 1, np.int64)
    np.add.at(marks, at - last, 1)
    np.add.at(marks, at - first + LENGTH, -1)
    gone = np.cumsum(marks)[:-1] > 0
    spans = int(gone[:1].sum() + (np.diff(gone.astype(np.int8)) == 1).sum())
    return len(data), int(gone.sum()), spans, data[~gone].tobytes()


def remove_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and the remaining bytes of every row."""
    doc_id = F.col("doc_id").cast("long")
    rows = docs.select(F.coalesce(doc_id, F.xxhash64("text")).alias("row"), doc_id.alias("doc_id"), "text")
    found = _by_text(repeated_ranges(rows.select("row", "text")))

    def cut(batches):
        none = np.empty(0, np.int64)
        for batch in batches:
            out = [_cut(_data(text), ranges.values.to_numpy() if ranges.is_valid else none)
                   for text, ranges in zip(batch.column(1), batch.column(2))]
            counts = [pa.array([x[k] for x in out], pa.int64()) for k in range(3)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *counts, pa.array([x[3] for x in out], pa.binary())],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return rows.join(found, "row", "left").select("doc_id", "text", "ranges").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeat_report(spark, folder: str) -> DataFrame:
    """What every document keeps once all repeated 400-byte strings are gone."""
    return remove_repeats(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


ship_by_value(__name__)
