"""Passages that repeat themselves at once, such as looping output of a generator.

A run is a longest stretch of words with a period: words that far apart are equal.  Each
batch of texts gets one suffix array over its words.  Where two neighbouring groups of
suffixes part after ``depth`` common words, a suffix of the smaller group whose place plus
or minus ``depth`` lies in the other one marks a square, the same ``depth`` words twice,
that ends where its run ends.  Rotating the square to the left as far as words agree
gives the run, and squares of the same stretch merge to its smallest period.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysight.llm.words import Words, sliced, split_words

RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def suffix_ranks(codes: np.ndarray) -> list[np.ndarray]:
    """Ranks of all places by their next 1, 2, 4, ... codes; the last ranks are the suffixes' own, all different.

    Every stretch of equal codes must end before the last place.  Places with equal codes
    share the rank of the first of them.
    """
    places = np.argsort(codes, kind="stable")
    keys, ranks = codes[places], np.zeros(len(codes), np.int32)
    levels, width, base = [], 1, np.zeros(len(codes), np.int64)
    while True:
        at = np.arange(len(places))
        new = np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)]
        first = np.maximum.accumulate(np.where(new, at, 0))
        ranks[places] = base + first
        levels.append(ranks.copy())
        last = np.concatenate([new[1:], [True]])[: len(keys)]
        tied = places[~(new & last)]
        if not len(tied):
            return levels
        group = ranks[tied].astype(np.int64)
        keys = group * len(codes) + ranks[tied + width]
        order = np.argsort(keys, kind="stable")
        places, keys, group = tied[order], keys[order], group[order]
        # A group's suffixes keep its place in the order, so their ranks count on from it.
        opens = np.concatenate([[True], group[1:] != group[:-1]])
        base = group - np.maximum.accumulate(np.where(opens, np.arange(len(group)), 0))
        width *= 2


def agreeing(levels: list[np.ndarray], left: np.ndarray, right: np.ndarray, back: bool = False) -> np.ndarray:
    """How many codes agree from the places ``left`` and ``right`` on, or before them; ``left`` is the lower."""
    total = np.zeros(len(left), np.int64)
    for level in range(len(levels) - 2, -1, -1):
        ranks, width = levels[level], 1 << level
        if back:
            a, b = left - total - width, right - total - width
            total += width * ((a >= 0) & (ranks[np.maximum(a, 0)] == ranks[b]))
        else:
            total += width * (ranks[left + total] == ranks[right + total])
    return total


def _groups(places: np.ndarray, depths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the two groups of suffixes that part at each place begin and end.

    ``depths`` say how many words the suffixes before and at ``places`` share; elsewhere
    they share too few to matter.
    """
    starts, ends, open_ = [0] * len(places), [0] * len(places), []
    before = -1
    shared = depths.tolist()
    for k, place in enumerate(places.tolist()):
        if place != before + 1:
            for o in open_:
                ends[o] = before + 1
            open_, floor = [], place - 1
        depth = shared[k]
        while open_ and shared[open_[-1]] >= depth:
            ends[open_.pop()] = place
        starts[k] = place - (k - open_[-1]) if open_ else floor
        open_.append(k)
        before = place
    for o in open_:
        ends[o] = before + 1
    return np.array(starts, np.int64), np.array(ends, np.int64)


def find_runs(codes: np.ndarray, least: int, times: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run of ``least`` codes and ``times`` periods or more.

    Sorted by start, then period.  The last code occurs nowhere else.
    """
    none = np.zeros(0, np.int64)
    if len(codes) < 2:
        return none, none, none
    levels = suffix_ranks(codes)
    ranks = levels[-1]
    suffixes = np.empty(len(codes), np.int64)
    suffixes[ranks] = np.arange(len(codes))
    # Long runs also hold squares of several periods; the shortest that every run is sure to hold.
    shortest = min(max(least, times * q) // (2 * q) * q for q in range(1, least + 1))
    places = np.flatnonzero(levels[0][suffixes[1:]] == levels[0][suffixes[:-1]]) + 1
    pair = np.sort(np.stack([suffixes[places - 1], suffixes[places]]), axis=0)
    depths = agreeing(levels, *pair)
    places, depths = places[depths >= shortest], depths[depths >= shortest]
    if not len(places):
        return none, none, none
    starts, ends = _groups(places, depths)
    upper = ends - places < places - starts
    first, size = np.where(upper, places, starts), np.where(upper, ends - places, places - starts)
    each = np.repeat(np.arange(len(places)), size)
    own = suffixes[np.arange(len(each)) - np.repeat(np.cumsum(size) - size, size) + first[each]]
    low, high = np.where(upper, starts, places)[each], np.where(upper, places, ends)[each]
    squares = []
    for step in (depths[each], -depths[each]):
        other = own + step
        valid = (other >= 0) & (other < len(codes))
        rank = ranks[np.where(valid, other, 0)]
        hit = valid & (rank >= low) & (rank < high)
        squares.append(np.stack([np.minimum(own, other)[hit], depths[each][hit]]))
    at, period = np.concatenate(squares, axis=1)
    start, end = at - agreeing(levels, at, at + period, back=True), at + 2 * period
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    new = np.concatenate([[True], (np.diff(start) != 0) | (np.diff(end) != 0)])[: len(start)]
    start, end, period = start[new], end[new], period[new]
    whole = period.copy()
    for q in range(shortest - 1, 0, -1):
        period[(whole % q == 0) & (agreeing(levels, start, start + q) >= end - start - q)] = q
    long = end - start >= np.maximum(least, times * period)
    start, end, period = start[long], end[long], period[long]
    order = np.lexsort((period, start))
    return start[order], (end - start)[order], period[order]


def _coded(words: Words) -> np.ndarray:
    """A number for every word and for the end of every text; texts share no numbers."""
    texts = words.texts()
    codes = np.empty(len(words.index) + len(words.bounds) - 1, np.int64)
    ends = words.bounds[1:] + np.arange(len(words.bounds) - 1)
    codes[np.arange(len(words.index)) + texts] = words.index + texts * len(words.distinct)
    codes[ends] = np.arange(len(ends)) + len(ends) * len(words.distinct)
    return codes


def _described(ids: pa.Array, texts: pa.Array, least: int, times: int) -> pa.RecordBatch:
    words = split_words(texts)
    start, length, period = find_runs(_coded(words), least, times)
    begins = words.bounds[:-1] + np.arange(len(texts))
    text = np.searchsorted(begins, start, "right") - 1
    offsets = np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)
    runs = pa.StructArray.from_arrays(
        [pa.array(start - begins[text]), pa.array(length), pa.array(period)], names=["start", "length", "period"]
    )
    inside = np.zeros(len(words.index) + 1, np.int64)
    np.add.at(inside, start - text + period, 1)
    np.add.at(inside, start - text + length, -1)
    kept = np.cumsum(inside)[:-1] == 0
    left = pa.DictionaryArray.from_arrays(words.index[kept], pa.array(words.distinct, pa.string())).cast(pa.string())
    bounds = np.concatenate([[0], np.cumsum(kept)])[words.bounds].astype(np.int32)
    collapsed = pc.binary_join(pa.ListArray.from_arrays(bounds, left), " ")
    return pa.record_batch(
        [ids, pa.array(np.diff(words.bounds)), pa.ListArray.from_arrays(offsets, runs).cast(RUNS), collapsed],
        names=["id", "n_words", "runs", "collapsed"],
    )


def periodic_runs(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 6, times: int = 4
) -> DataFrame:
    """Runs of every document and its text without their repetitions.

    Returns a row for every row: the id, ``n_words``, ``runs`` (``start`` as a word number
    from 0, ``length`` and ``period`` in words, by start and period) of at least ``least``
    words and ``times`` periods, and ``collapsed``: the words outside runs and the first
    period of each run, joined by one space.  A null text is an empty one and has no
    words.  Ids may be null or repeat; other columns are left out.

    Texts are handled where they are, a few megabytes at a time; a longer text alone,
    with about 200 bytes of memory for each of its words.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in sliced(batch, "body"):
                yield _described(part.column("id"), part.column("body"), least, times)

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("body"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, n_words long, " \
        "runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return rows.mapInArrow(work, schema).withColumnRenamed("id", id_col)
