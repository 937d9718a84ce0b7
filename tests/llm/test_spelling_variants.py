"""Near words against a comparison of all pairs, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter
from zlib import crc32

import pytest

from apronflow.llm import spelling_variants as spelling


def counted(rows):
    seen = Counter()
    for doc_id, text in rows:
        for run in re.findall(spelling.WORD, text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = crc32(f"{doc_id}:{run}".encode())
            if h % 199 == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            seen[run] += 1
    return {w: n for w, n in seen.items() if len(w) >= 6 and n >= 5}


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(words):
    forms, out = {}, {}
    for w, n in words.items():
        others = [x for x in words if near(w, x)]
        best = min(others, key=lambda x: (-words[x], x), default=None)
        forms[w] = best if best and words[best] >= 5 * n else None
        out[w] = (n, len(others), words.get(forms[w]))
    def root(w):
        return root(forms[w]) if forms[w] else w
    return {(w, forms[w], root(w), *x) for w, x in out.items()}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    base = ["".join(rng.choices("abcé", k=rng.randint(6, 9))) for _ in range(250)]
    base += ["ÀÉÎabc", "x" * 400, "x" * 401, "abcabc", "cbacba"]
    weights = [rng.choice([1, 1, 3, 20, 120]) for _ in base]
    texts = [" ".join(rng.choices(base, weights, k=150)) for _ in range(300)]
    texts += ["chainword " * 150 + "chainwor " * 26, "Chainwo-" * 5, None, "", "été 12 ×÷", "xabcdefÉ1" * 7]
    return list(enumerate(texts)) + [(0, texts[0])]


def test_forms_equal_a_comparison_of_all_pairs(spark, rows, monkeypatch):
    monkeypatch.setattr(spelling, "LEAF_WORDS", 5)
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in rows], "doc_id long, text string, word string, n int").repartition(5)
    counts = spelling.word_counts(docs).filter("n >= 5")
    want = expected(counted(rows))
    found = [tuple(r) for r in spelling.spelling_forms(counts).collect()]
    assert len(found) == len(want) and set(found) == want
    assert any(form and root != form for _, form, root, *_ in want)


def test_dealing_words_to_many_tasks_changes_nothing(spark, rows):
    words = counted(rows)
    table = spark.createDataFrame(list(words.items()), "word string, n long")
    trees = spelling.upper_trees(table, sample=120, task_words=15)
    assert any(isinstance(tree, tuple) for tree in trees.values())
    parts = spelling.deal(table, trees).groupBy("leaf").applyInArrow(
        spelling._leaf_neighbours, "word string, n_near long, near string, near_n long").groupBy("word").sum("n_near")
    assert {tuple(r) for r in parts.collect()} == {(w, k) for w, _, _, _, k, _ in expected(words) if k}


def test_runs_longer_than_a_piece_stay_whole(monkeypatch):
    monkeypatch.setattr(spelling, "PIECE", 7)
    text = "One twothree FOURÉ, five  sixseveneight!"
    assert sum(spelling.read_runs(text, re.compile(spelling.WORD)), []) == ["one", "twothree", "fourÉ", "five", "sixseveneight"]


def test_no_text_has_no_word(spark):
    docs = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert spelling.spelling_forms(spelling.word_counts(docs)).count() == 0
