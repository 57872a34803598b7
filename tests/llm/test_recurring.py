"""Counts of values over many sorted arrays, taken part by part."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from paysight.llm.recurring import total_counts


@pytest.mark.parametrize("at_once", [1, 7, 1 << 19])
@pytest.mark.parametrize("highest", [3, 1000, 2**64 - 1])
def test_total_counts(at_once, highest):
    random = np.random.default_rng(5)
    common = random.integers(0, highest, 40, np.uint64, endpoint=True)
    values = [np.unique(random.choice(common, n)) for n in (1, 30, 200, 5)]
    counts = [random.integers(1, 200, len(v)).astype(np.uint8) for v in values]
    total = Counter()
    for v, c in zip(values, counts):
        total.update(dict(zip(v.tolist(), c.tolist())))
    found = total_counts(values, counts, at_once)
    assert [f.tolist() for f in found] == [[min(total[x], 255) for x in v.tolist()] for v in values]
