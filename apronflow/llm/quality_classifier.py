"""Text quality by learned subword embeddings.

Every word and every character n-gram within a word has a vector, found by a hash.
A document is the mean of the vectors in its whole text, and a softmax layer turns that
mean into the chance of either label.  Vectors and layer are learned together by
stochastic gradient descent.

Tasks turn texts into counts of at most ``BUCKETS`` features, in training too, so
neither the driver nor a task ever holds more of a long text than one piece.  The
model is fitted on at most ``PER_LABEL`` labelled documents of either label,
chosen by a hash of their id; each counts as many times as the documents that it
stands for, so the scores follow the true shares of the labels.

Case and punctuation count.  Null, empty and blank texts have the mean vector 0 and get the
score that the layer gives it.  Rows map one to one.  Without labels of both
kinds every score is the share of good ones, or one half without any label.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apronflow.functions.shipping import ship_by_value
from apronflow.llm.fingerprints import scramble
from apronflow.llm.language_id import held_out

BUCKETS = 1 << 14
DIMENSIONS = 16
NGRAMS = (1, 2, 3, 4)
PER_LABEL = 1500
#: A word after itself: one feature for all words, so that stuttering is learned for words never seen.
REPEAT = np.uint64(1)
#: A text is good from this score on: a corpus loses more by dropping good texts than by keeping some bad ones.
THRESHOLD = 0.3
#: Texts are read in pieces of about this many characters, cut at white space where there is any.
PIECE = 1 << 18


def pieces(text: str):
    at = 0
    while at < len(text):
        end = at + PIECE
        if end < len(text):
            end = max(text.rfind(" ", at, end), text.rfind("\n", at, end)) + 1 or end
            end = end if end > at else at + PIECE
        yield text[at:end]
        at = end


def subword_counts(text: str) -> np.ndarray:
    """How often each hashed word and character n-gram occurs; n-grams may hold the gaps around their word."""
    counts = np.zeros(BUCKETS, np.int64)

    def add(hashes):
        counts[:] += np.bincount((scramble(hashes) >> np.uint64(50)).astype(np.int64), minlength=BUCKETS)

    for piece in pieces(text):
        words = piece.split()
        if not words:
            continue
        letters = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le", "surrogatepass"), np.uint32)
        codes, gap = scramble(letters + np.uint64(1)), letters == 32
        gaps_so_far, starts = np.cumsum(gap), np.flatnonzero(gap)[:-1] + 1
        for n in NGRAMS:
            size = max(len(codes) - n + 1, 0)
            x = codes[:size]
            for i in range(1, n):
                x = x * np.uint64(0x9E3779B97F4A7C15) + codes[i:i + size]
            if n > 2:
                x = x[gaps_so_far[n - 2:n - 2 + size] == gaps_so_far[:size]]
            add(x + np.uint64(n))
        # Letters times their places within the word.
        names = (np.add.reduceat(codes * np.arange(len(codes), dtype=np.uint64), starts)
                 - np.add.reduceat(codes, starts) * (starts - 1).astype(np.uint64))
        add(names)
        add(np.full(np.count_nonzero(names[1:] == names[:-1]), REPEAT))
    return counts


def shares(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Features of a text and their shares of all its features."""
    counts = subword_counts(text or "")
    at = np.flatnonzero(counts)
    return at, (counts[at] / max(counts.sum(), 1)).astype(np.float32)


@dataclass
class Embeddings:
    vectors: np.ndarray
    layer: np.ndarray
    bias: np.ndarray

    def chances(self, at: np.ndarray, share: np.ndarray) -> np.ndarray:
        x = share @ self.vectors[at] @ self.layer + self.bias
        e = np.exp(x - x.max())
        return e / e.sum()


def fit(rows: list[tuple[np.ndarray, np.ndarray, int, float]], passes: int = 8, rate: float = 1.0, seed: int = 5) -> Embeddings:
    """Learn from (features, shares, label, weight), the weights being 1 on average."""
    rng = np.random.default_rng(seed)
    total = np.array([1e-6, 1e-6]) + [sum(w for *_, label, w in rows if label == k) for k in (0, 1)]
    model = Embeddings(rng.uniform(-1, 1, (BUCKETS, DIMENSIONS)) / DIMENSIONS, np.zeros((DIMENSIONS, 2)), np.log(total / total.sum()))
    if min(total) < 1e-3:
        return model
    done, steps = 0, passes * len(rows)
    for _ in range(passes):
        for i in rng.permutation(len(rows)):
            at, share, label, weight = rows[i]
            mean = share @ model.vectors[at]
            off = -model.chances(at, share)
            off[label] += 1
            step = rate * (1 - done / steps) * min(weight, 5.0)
            back = model.layer @ off
            model.layer += step * np.outer(mean, off)
            model.bias += 0.1 * step * off
            # A feature's own step grows with the root of its share: rare ones would hardly move by their share.
            model.vectors[at] += step * np.sqrt(share)[:, None] * back
            done += 1
    return model


def labelled_features(docs: DataFrame, labels: DataFrame, per_label: int = PER_LABEL) -> list[tuple[np.ndarray, np.ndarray, int, float]]:
    """Training rows: features, shares, label and weight.  Texts stay in their tasks."""
    known = labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    sizes = {r["quality"]: r["count"] for r in known.groupBy("quality").count().collect()}
    chosen: dict = {}
    for kind in sorted(sizes):
        ids = known.filter(F.col("quality") == kind).select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label)
        chosen |= {r["doc_id"]: kind for r in ids.collect()}
    if not chosen:
        return []

    def read(batches):
        for batch in batches:
            found = [shares(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([at.astype(np.int32) for at, _ in found], pa.list_(pa.int32())),
                 pa.array([share for _, share in found], pa.list_(pa.float32()))], ["doc_id", "at", "share"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = (docs.filter(F.col("doc_id").isin(list(chosen))).select("doc_id", "text")
            .mapInArrow(read, f"doc_id {kind}, at array<int>, share array<float>").toArrow())
    weight = {k: n / min(n, per_label) for k, n in sizes.items()}
    mean = sum(sizes.values()) / sum(min(n, per_label) for n in sizes.values())
    out = [(i.as_py(), at.values.to_numpy(), share.values.to_numpy())
           for i, at, share in zip(rows["doc_id"], rows["at"], rows["share"])]
    out.sort(key=lambda x: (x[0], x[1].tobytes(), x[2].tobytes()))
    return [(at, share, chosen[i], weight[chosen[i]] / mean) for i, at, share in out]


def score_quality(docs: DataFrame, model: Embeddings, threshold: float = THRESHOLD) -> DataFrame:
    """doc_id, held_out, score and predicted of every row."""
    shared = docs.sparkSession.sparkContext.broadcast((model.vectors @ model.layer, model.bias))

    def score(batches):
        # The layer is linear in the mean, so each feature's vector can pass through it once and for all.
        seen = Embeddings(shared.value[0], np.eye(2), shared.value[1])
        for batch in batches:
            scores = [float(seen.chances(*shares(text.as_py()))[1]) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(scores, pa.float64()),
                 pa.array([int(x >= threshold) for x in scores], pa.int32())], ["doc_id", "held_out", "score", "predicted"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text").mapInArrow(
        score, f"doc_id {kind}, held_out boolean, score double, predicted int")


def quality_scores(spark, folder: str) -> DataFrame:
    """Quality of every document, learned from the labels of four fifths of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return score_quality(docs, fit(labelled_features(docs, spark.read.parquet(f"{folder}/labels.parquet"))))


ship_by_value(__name__)
