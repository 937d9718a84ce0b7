"""Toxic spans by a linear-chain conditional random field.

Each word is a position with two states, harmless and toxic.  Only documents
are labelled, so training first labels words: a word or word stem that is far
more frequent in toxic documents than in others marks its occurrences there.  The
chain then learns how much each such clue, and a toxic neighbour, count.

Forward-backward gives every clue's probability of being toxic within its whole
text.  Their sum, calibrated on the training documents, is the document's score;
clues above one half are the offending spans.  Words without any clue all look
alike to the chain, so a stretch of them is one power of a 2x2 matrix: long
texts are scored whole, and exactly, at the price of reading them.

Null and empty texts have no clue and get the lowest score.  Rows map one to one.
Without labels of both kinds, every score is the share of toxic labels.
"""

from __future__ import annotations

import re
import sys
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apronflow.functions.shipping import ship_by_value
from apronflow.llm.language_id import held_out

#: Most labelled documents of either kind that the model is fitted on.
PER_LABEL = 1000
STEMS = (4, 5)
#: A clue is at least this many times as frequent in toxic documents, and more
#: often there than chance explains for the best of all words.
MIN_RATIO = 20.0


def clues_of(word: str) -> list[str]:
    """The word itself and its stems, all of which may be clues."""
    return [word, *(f"{word[:n]}*" for n in STEMS if len(word) > n)]


class Chain:
    """The fitted field; see the module's description."""

    def __init__(self, rate: float):
        self.words = re.compile(r"\w+")
        self.weight: dict[str, float] = {}
        self.starts: set[str] = set()
        self.bias, self.moves = -4.0, np.zeros((2, 2))
        self.slope, self.shift = 0.0, float(np.log((rate + 1e-6) / (1 - rate + 1e-6)))
        self.powers: dict[int, np.ndarray] = {}

    def _weigh(self, word: str) -> float | None:
        found = [self.weight[c] for c in clues_of(word) if c in self.weight]
        return sum(found) if found else None

    def clues(self, text: str) -> list[tuple[int, float]]:
        """Word number and weight of every word with a clue."""
        starts = self.starts
        near = [(i, w) for i, w in enumerate(self.words.findall(text.lower())) if w[:4] in starts]
        return [(i, x) for i, w in near if (x := self._weigh(w)) is not None]

    def _between(self, n: int) -> np.ndarray:
        """Moves over n words without a clue, scaled."""
        if n not in self.powers:
            step = np.exp(self.moves) * np.array([1.0, np.exp(self.bias)])
            m = np.linalg.matrix_power(step / np.abs(np.linalg.eigvals(step)).max(), n) @ np.exp(self.moves)
            self.powers[n] = m / m.sum()
        return self.powers[n]

    def marginals(self, at: list[int], weights: list[float]) -> np.ndarray:
        """Probability of the toxic state at each clue."""
        seen = [np.array([1.0, np.exp(min(self.bias + w, 50.0))]) for w in weights]
        ahead, back = [], [np.ones(2)]
        state = np.array([1.0, np.exp(self.bias)])
        for i, x in enumerate(seen):
            state = (state @ self._between(at[i] - (at[i - 1] + 1 if i else 0))) * x
            state = state / state.sum()
            ahead.append(state)
        for i in range(len(seen) - 1, 0, -1):
            b = self._between(at[i] - at[i - 1] - 1) @ (seen[i] * back[-1])
            back.append(b / b.sum())
        both = np.array(ahead) * np.array(back[::-1])
        return both[:, 1] / both.sum(axis=1)

    def expected(self, text: str) -> float:
        """Expected number of toxic words."""
        found = self.clues(text)
        return float(self.marginals(*map(list, zip(*found))).sum()) if found else 0.0

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-self.shift - self.slope * np.log(self.expected(text or "") + 0.01))))

    def spans(self, text: str) -> list[tuple[int, int, float]]:
        """Start, end and probability of the offending words, in characters."""
        words = [(m.start(), m.end(), self._weigh(m[0].lower())) for m in self.words.finditer(text)]
        at = [i for i, w in enumerate(words) if w[2] is not None]
        if not at:
            return []
        p = self.marginals(at, [words[i][2] for i in at])
        return [(*words[i][:2], float(x)) for i, x in zip(at, p) if x >= 0.5]


def _find_clues(texts: list[str], labels: np.ndarray, words: re.Pattern) -> list[str]:
    seen = [Counter(), Counter()]
    for text, label in zip(texts, labels):
        seen[label].update({c for w in set(words.findall(text.lower())) for c in clues_of(w)})
    n = np.bincount(labels, minlength=2)
    common = {c: k for c, k in seen[1].items() if k >= 3}
    needed = np.log(max(len(common), 1)) + 3

    def evidence(toxic: int, other: int) -> float:
        share = toxic / (toxic + other)
        return toxic * np.log(share / (n[1] / n.sum())) + (other * np.log((1 - share) / (n[0] / n.sum())) if other else 0.0)

    return sorted(c for c, k in common.items() if evidence(k, seen[0][c]) > needed
                  and (k + 0.5) / (n[1] + 1) >= MIN_RATIO * (seen[0][c] + 0.5) / (n[0] + 1))


def fit(rows: list[tuple[str, int]], steps: int = 100, width: int = 24, l2: float = 1e-3) -> Chain:
    """Fit the field on labelled texts by gradient ascent on the words around clues."""
    texts, labels = [text for text, _ in rows], np.array([label for _, label in rows], int)
    chain = Chain(labels.mean() if len(rows) else 0.0)
    clues = _find_clues(texts, labels, chain.words) if len(set(labels)) == 2 else []
    if not clues:
        return chain
    index = {c: i for i, c in enumerate(clues)}
    chain.starts = {c.rstrip("*")[:4] for c in clues}
    sequences, states = [], []
    for text, label in zip(texts, labels):
        words = chain.words.findall(text.lower())
        found = {i: [index[c] for c in clues_of(w) if c in index] for i, w in enumerate(words) if w[:4] in chain.starts}
        found = {i: c for i, c in found.items() if c}
        for start in range(0, max(len(words), 1), width):  # the last part is padded with harmless words
            part = [found.get(i, []) for i in range(start, start + width)]
            if any(part) or start == 0:
                sequences.append(part)
                states.append([int(bool(c) and label == 1) for c in part])
    y = np.array(states)
    where = [(s, t, c) for s, part in enumerate(sequences) for t, cs in enumerate(part) for c in cs]
    s, t, c = map(np.array, zip(*where))
    weight, bias, moves = np.zeros(len(clues)), -4.0, np.zeros((2, 2))
    rate = [np.full(len(clues), 1e-8), 1e-8, np.full((2, 2), 1e-8)]
    moved = np.zeros((2, 2))
    np.add.at(moved, (y[:, :-1].ravel(), y[:, 1:].ravel()), 1)
    for _ in range(steps):
        toxic = np.full(y.shape, bias)
        np.add.at(toxic, (s, t), weight[c])
        seen = np.stack([np.ones(y.shape), np.exp(np.clip(toxic, -50, 50))], axis=2)
        ahead, back, step = np.empty(seen.shape), np.ones(seen.shape), np.exp(moves)
        ahead[:, 0] = seen[:, 0] / seen[:, 0].sum(1, keepdims=True)
        for k in range(1, width):
            x = (ahead[:, k - 1] @ step) * seen[:, k]
            ahead[:, k] = x / x.sum(1, keepdims=True)
        for k in range(width - 2, -1, -1):
            x = (seen[:, k + 1] * back[:, k + 1]) @ step.T
            back[:, k] = x / x.sum(1, keepdims=True)
        p = ahead * back
        p = p[:, :, 1] / p.sum(2)
        pair = ahead[:, :-1, :, None] * step * (seen * back)[:, 1:, None, :]
        pair = (pair / pair.sum((2, 3), keepdims=True)).sum((0, 1))
        off = y - p
        grads = [np.bincount(c, off[s, t], len(clues)) / len(y) - l2 * weight, off.sum() / len(y) - l2 * bias,
                 (moved - pair) / len(y) - l2 * moves]
        rate = [r + g * g for r, g in zip(rate, grads)]
        weight, bias, moves = (x + 0.5 * g / np.sqrt(r) for x, g, r in zip((weight, bias, moves), grads, rate))
    chain.weight, chain.bias, chain.moves = dict(zip(clues, weight.tolist())), float(bias), moves
    x = np.log(np.array([chain.expected(text) for text in texts]) + 0.01)
    a, b = 1.0, 0.0
    for _ in range(50):  # Newton steps of a one-variable logistic regression
        p = 1 / (1 + np.exp(-a * x - b))
        v = p * (1 - p) + 1e-9
        g = np.array([((labels - p) * x).sum() - 0.1 * a, (labels - p).sum()])
        h = np.array([[(v * x * x).sum() + 0.1, (v * x).sum()], [(v * x).sum(), v.sum()]])
        a, b = np.array([a, b]) + np.clip(np.linalg.solve(h, g), -1, 1)
    chain.slope, chain.shift = float(a), float(b)
    return chain


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int = PER_LABEL) -> list[tuple[str, int]]:
    """Distinct training texts and labels.  The ids are chosen by hash from the
    labels alone, ``per_label`` of either kind at most, so no text is shuffled."""
    known = labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    label: dict = {}
    for kind in (0, 1):
        rows = known.filter(F.col("toxic") == kind).select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label)
        label |= {r["doc_id"]: kind for r in rows.collect()}
    if not label:
        return []
    rows = docs.filter(F.col("doc_id").isin(list(label)) & F.col("text").isNotNull()).select("doc_id", "text").collect()
    return sorted({r["text"]: label[r["doc_id"]] for r in rows}.items())


def score_documents(docs: DataFrame, chain: Chain) -> DataFrame:
    """doc_id, held_out, score, predicted and the offending spans of every row."""
    chain.powers = {}
    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("p", pa.float64())]))

    def score(batches):
        for batch in batches:
            scores, found = [], []
            for text in batch.column("text"):
                text = text.as_py() or ""
                scores.append(chain.score(text))
                found.append([dict(zip(("start", "end", "p"), x)) for x in chain.spans(text)] if scores[-1] >= 0.5 else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(scores, pa.float64()),
                 pa.array([int(x >= 0.5) for x in scores], pa.int32()), pa.array(found, spans)],
                ["doc_id", "held_out", "score", "predicted", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text").mapInArrow(
        score, f"doc_id {kind}, held_out boolean, score double, predicted int, "
               "spans array<struct<start:int,end:int,p:double>>")


def toxicity_scores(spark, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return score_documents(docs, fit(labelled_sample(docs, spark.read.parquet(f"{folder}/labels.parquet"))))


ship_by_value(__name__)
