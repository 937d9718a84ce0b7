"""The search for benchmark passages equals a comparison of every item with every window."""

import random
from collections import Counter

import pytest

from apronflow.llm import decontamination
from apronflow.llm.decontamination import WIDTH, Passages


def shingles(words):
    return Counter(tuple(words[i:i + WIDTH]) for i in range(max(1, len(words) - WIDTH + 1)))


def every_window(items, text, threshold):
    words, found = text.split(), {}
    for item, passage in items:
        size = min(len(passage.split()), len(words))
        known = shingles(passage.split())
        for i in range(len(words) - size + 1):
            own = shingles(words[i:i + size])
            alike = (own & known).total() / (own | known).total()
            if alike >= threshold and alike > found.get(item, 0):
                found[item] = alike
    return found


@pytest.mark.parametrize("seed", range(2))
def test_edited_passages_in_long_texts(seed, monkeypatch):
    """Made-up words; many items share a phrase, some repeat themselves, and one long text holds passages in rows."""
    monkeypatch.setattr(decontamination, "STRETCH", 50)
    draw = random.Random(seed)
    words = lambda n: [f"w{draw.randrange(400)}" for _ in range(n)]
    phrase = words(12)
    items = [(i, " ".join((phrase if i % 3 else []) + words(draw.choice([5, 9, 30, 31])) * (1 + (i % 7 == 0)))) for i in range(60)]
    texts = []
    for n_parts in (1, 3, 15):
        parts = []
        for _ in range(n_parts):
            part = draw.choice(items)[1].split()
            for _ in range(draw.randrange(2)):
                part[draw.choice([0, -1, draw.randrange(len(part))])] = "edited"
            parts += words(draw.randrange(30)) + part
        texts.append(" ".join(parts))
    passages, n_found = Passages(items, 0.8), 0
    for text in [*texts, " ".join(phrase * 9)]:
        want = every_window(items, text, 0.8)
        assert {item: round(alike, 9) for item, alike, _, _ in passages.search(text)} == {i: round(x, 9) for i, x in want.items()}
        n_found += len(want)
    assert n_found > 9
