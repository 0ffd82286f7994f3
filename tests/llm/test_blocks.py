"""Which sets of n-grams meet as possibly similar."""

import numpy as np

from shoplake.llm import jaccard


def test_common_phrases_join_no_blocks():
    """Sets that share only a few common n-grams have no signature in common."""
    pick = np.random.default_rng(5)
    common = pick.integers(0, 2**63, 8, dtype=np.uint64)
    seen = set()
    for _ in range(400):
        grams = np.unique(np.concatenate([common, pick.integers(0, 2**63, 100, dtype=np.uint64)]))
        own = set(jaccard.part_signatures(grams, 0.8, jaccard.parts_needed(0.8)).tolist())
        assert own and not own & seen
        seen |= own


def test_similar_sets_meet():
    """Sets at the threshold meet, whatever their size."""
    pick = np.random.default_rng(6)
    wanted = jaccard.parts_needed(0.8)
    for size in [*range(5, 40), *range(40, 1500, 37)]:
        for _ in range(10):
            grams = pick.integers(0, 2**63, size, dtype=np.uint64)
            differ = size // 9  # on each side: at least 80 percent of the union is shared
            a, b = grams[differ:], np.concatenate([grams[2 * differ:], pick.integers(0, 2**63, differ, dtype=np.uint64)])
            both = [set(jaccard.part_signatures(np.unique(x), 0.8, wanted).tolist()) for x in (a, b)]
            if 100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b)):
                assert both[0] & both[1], size
