"""The segment scan and the fingerprint search against plain versions, on made-up rows."""

import random

import numpy as np

from shoplake.llm import contamination
from shoplake.llm.toxicity import ToxicityModel, segments


def best_segments(scores, first, end):
    """The segment of the highest sum, then those on both sides of it."""
    best = (0.0, -1, -1)
    for a in range(first, end):
        for b in range(a + 1, end + 1):
            best = max(best, (float(scores[a:b].sum()), -a, -b)) if scores[a:b].sum() > best[0] + 1e-9 else best
    if best[1] > 0 or best[2] == -1 and best[0] == 0:
        return []
    a, b = -best[1], -best[2]
    return best_segments(scores, first, a) + [(a, b)] + best_segments(scores, b, end)


def test_segments_equal_plain_search():
    pick = random.Random(5)
    for _ in range(200):
        scores = np.array([pick.choice([-3.0, -1.2, 0.7, 2.9]) + pick.random() / 8 for _ in range(pick.randrange(16))])
        assert [(a, b) for a, b, _ in segments(scores)] == best_segments(scores, 0, len(scores))


def test_every_segment_is_evidence():
    found = [(i, i + 1, 7.0) for i in range(100)]
    assert ToxicityModel({}).evidence(found, 20_000) == 20.0


def test_changed_word_is_found():
    """Items of 50 words with the middle word changed keep a similarity of 0.8."""
    pick = random.Random(11)
    items = [(i, " ".join(f"w{pick.randrange(10**6)}" for _ in range(50))) for i in range(400)]
    index = contamination.ItemIndex(items, 5, 0.8, 19)
    missed = 0
    for i, text in items:
        words = text.split()
        words[25] = "other"
        missed += i not in [hit[0] for hit in index.find("before it " + " ".join(words) + " behind it")]
    assert missed <= 2
