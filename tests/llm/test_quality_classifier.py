"""The quality classifier on made-up texts: held-out accuracy, odd rows and its features against plain counts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from apronflow.llm import quality_classifier as quality


def text(rng: random.Random, good: bool) -> str:
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(rng.randint(30, 120))]
    if good:
        return " ".join(words).capitalize() + "."
    return rng.choice([" ".join(w + rng.choice("#*%") * 3 for w in words), " ".join(words[:3] * 9).upper(),
                       " ".join(w for w in words[:9] for _ in range(8))])


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(3)
    rows = [(i, text(rng, i % 4 > 0), "en") for i in range(1200)]
    odd = [(5000, None, None), (5001, "", "en"), (5002, " \n\t", "en"), (5003, "word " * 200_000, "en"), (0, rows[0][1], "en"),
           (None, "no id", "en"), (5004, "x" * 600_000, "en"), (5005, "  é中😀", "en")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, score string").repartition(4)
    labels = spark.createDataFrame([(i, int(i % 4 > 0), 9) for i in range(1200)] + [(5000, 1, 0), (None, 1, 0), (7, None, 0)],
                                   "doc_id long, quality int, score int")
    return docs, labels


def test_held_out_texts_are_told_apart(tables):
    docs, labels = tables
    scored = quality.score_quality(docs, quality.fit(quality.labelled_features(docs, labels))).collect()
    assert len(scored) == docs.count()
    assert all(0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.3) for r in scored)
    unseen = [r for r in scored if r["held_out"] and r["doc_id"] is not None and r["doc_id"] < 1200]
    right = [r["predicted"] == int(r["doc_id"] % 4 > 0) for r in unseen]
    assert len(unseen) > 150 and np.mean(right) > 0.97


def test_held_out_labels_are_never_read(tables):
    docs, labels = tables
    flipped = labels.selectExpr("doc_id", "if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality) AS quality")
    a, b = (quality.labelled_features(docs, x) for x in (labels, flipped))
    assert len(a) == len(b) and all(x[2:] == y[2:] and (x[0] == y[0]).all() for x, y in zip(a, b))


def test_without_labels_all_scores_are_equal(tables):
    docs, labels = tables
    none = quality.score_quality(docs, quality.fit(quality.labelled_features(docs, labels.limit(0))))
    assert {round(r["score"], 6) for r in none.collect()} == {0.5}
    only = quality.score_quality(docs, quality.fit(quality.labelled_features(docs, labels.filter("quality = 1"))))
    assert min(r["score"] for r in only.collect()) > 0.99
    assert quality.score_quality(docs.limit(0), quality.fit([])).count() == 0


def test_every_word_and_ngram_is_counted_once():
    words = "one two two é中😀 x".split()
    padded = f" {' '.join(words)} "
    ngrams = sum(" " not in padded[i + 1:i + n - 1] for n in quality.NGRAMS for i in range(len(padded) - n + 1))
    assert quality.subword_counts("one two  two\né中😀 x").sum() == ngrams + len(words) + 1


def test_long_texts_are_read_to_the_end():
    unit = "ab cd ef gh " * 1000
    once, many = quality.subword_counts(unit), quality.subword_counts(unit * 60)
    assert np.allclose(many / many.sum(), once / once.sum(), atol=1e-3)
