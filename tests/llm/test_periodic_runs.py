"""Periodic runs against a search that tries every period."""

from __future__ import annotations

import random

import numpy as np
import pytest

from paysight.llm.periodic_runs import find_runs, periodic_runs


def slow_runs(words, least, times):
    found = {}
    for period in range(1, len(words)):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(least, times * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


@pytest.mark.parametrize("least, times", [(6, 4), (4, 2), (10, 3), (2, 2)])
def test_runs_match_brute_force(least, times):
    pick = random.Random(least)
    for _ in range(400):
        words = [pick.randrange(pick.choice([1, 2, 3, 9])) for _ in range(pick.randrange(40))]
        block = words[: pick.randrange(1, 6)]
        words += block * pick.randrange(6) + words[:3]
        found = find_runs(np.array([*words, 99]), least, times)
        assert list(zip(*(f.tolist() for f in found))) == slow_runs(words, least, times), words


def test_documents_keep_the_first_period(spark):
    schema = "doc_id long, text string, id string, body string, runs int"
    long = "a b c " * 30_000
    texts = [None, "", " \n", "one", "x x x x x x", "p  q\tp q p q p q r", "x x x x x", long, long, "x " * 5, "x"]
    rows = [(i if i else None, t, "i", "b", 1) for i, t in enumerate(texts)]
    found = periodic_runs(spark.createDataFrame([*rows, rows[5]], schema)).collect()
    assert len(found) == len(rows) + 1
    by_id = {r.doc_id: (r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in found}
    assert by_id[None] == by_id[1] == by_id[2] == (0, [], "")
    assert by_id[4] == (6, [(0, 6, 1)], "x")
    assert by_id[5] == (9, [(0, 8, 2)], "p q r")
    assert by_id[6] == (5, [], "x x x x x")
    assert by_id[7] == by_id[8] == (90_000, [(0, 90_000, 3)], "a b c")
    assert by_id[9] == (5, [], "x x x x x") and by_id[10] == (1, [], "x")
    assert periodic_runs(spark.createDataFrame([], schema)).count() == 0
