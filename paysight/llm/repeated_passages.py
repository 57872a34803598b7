"""Removing passages that occur more than once anywhere in the corpus.

A passage recurs when a window of consecutive words does.  Sending every window
would move more bytes than the texts have, so the work goes in three steps:

1. every window names its anchor, the phrase in it with the smallest hash; equal
   windows name equal anchors, and anchors that occur once are settled;
2. only windows around recurring anchors are compared as a whole, which confirms
   the recurring passages;
3. each chunk of documents compiles its confirmed passages into an Aho-Corasick
   automaton of short phrases, spaced so that every recurring window contains one
   in full.  All documents stream through the automaton of their chunk; each hit
   leads to the windows around it, which are checked against the confirmed ones.

Automata are sharded with the documents: a shard holds the phrases that occur in
it and nothing else, so its size follows the chunk and not the corpus.
"""

from __future__ import annotations

import hashlib

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from paysight.llm.recurring import VALUES, chunked, pack, recurring, with_recurring
from paysight.llm.words import Words, inside, split_words, window_hashes


def _one_array(table: pa.Table, name: str) -> pa.Array:
    return pa.concat_arrays(table.column(name).chunks)


def anchors(hashes: np.ndarray, window: int) -> np.ndarray:
    """For every window place, the smallest phrase hash inside the window."""
    phrase = window // 2
    found = window_hashes(hashes, phrase)
    within, width = window - phrase + 1, 1
    while width < within:  # running minimum by doubling
        step = min(width, within - width)
        found = np.minimum(found[:-step], found[step:]) if len(found) > step else found[:0]
        width += step
    return found


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(values, return_counts=True)


class PhraseAutomaton:
    """Finds the places in word sequences at which any of its phrases starts."""

    def __init__(self, phrases: np.ndarray):
        self.length = phrases.shape[1] if phrases.ndim == 2 else 0
        self.machine = ahocorasick.Automaton(ahocorasick.STORE_LENGTH, ahocorasick.KEY_SEQUENCE)
        for phrase in phrases.tolist():
            self.machine.add_word(tuple(phrase))
        if len(phrases):
            self.machine.make_automaton()

    def places(self, words: np.ndarray) -> np.ndarray:
        if not len(self.machine):
            return np.zeros(0, np.int64)
        ends = np.fromiter((end for end, _ in self.machine.iter(tuple(words.tolist()))), np.int64)
        return ends - self.length + 1


def covered_words(words: Words, confirmed: np.ndarray, window: int) -> np.ndarray:
    """Which words a confirmed window covers; ``confirmed`` are sorted window hashes."""
    total = len(words.index)
    covered = np.zeros(total + 1, np.int64)
    if not len(confirmed) or total < window:
        return covered[:total] > 0
    found = window_hashes(words.hashes(), window)
    fits = inside(words.bounds, window, len(found))

    def known(places: np.ndarray) -> np.ndarray:
        at = np.searchsorted(confirmed, found[places])
        return places[confirmed[np.minimum(at, len(confirmed) - 1)] == found[places]]

    # One occurrence of each confirmed window in this chunk gives the phrases.
    places = known(np.flatnonzero(fits))
    _, first = np.unique(found[places], return_index=True)
    sources = np.sort(places[first])
    length = (window + 1) // 2
    step = window - length + 1
    # Within each run of neighbouring windows, phrases start every ``step`` words;
    # the run's last window gets one of its own.
    run = np.flatnonzero(np.diff(sources, prepend=-2) != 1)
    begin, end = sources[run], sources[np.append(run[1:], len(sources)) - 1] + window
    starts = np.concatenate([np.arange(a, b - length + 1, step) for a, b in zip(begin, end)] + [end - length])
    phrases = np.unique(words.index[np.unique(starts)[:, None] + np.arange(length)], axis=0)
    hits = PhraseAutomaton(phrases).places(words.index)
    near = np.zeros(len(found) + 1, np.int64)
    np.add.at(near, np.clip(hits - (window - length), 0, len(found)), 1)
    np.add.at(near, np.clip(hits + 1, 0, len(found)), -1)
    exact = known(np.flatnonzero((np.cumsum(near)[:-1] > 0) & fits))
    np.add.at(covered, exact, 1)
    np.add.at(covered, exact + window, -1)
    return np.cumsum(covered)[:total] > 0


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every document without the words of passages that also occur elsewhere.

    A word goes when any window of ``window`` consecutive words over it also
    starts at another place, in the same document or another.  Windows are judged
    on the texts as given.  Columns: ``id_col``, ``n_words``, ``n_removed``,
    ``kept`` (the words left, joined by one space) and ``kept_sha256``.

    A null text has no words; texts shorter than a window lose nothing.  Rows that
    repeat an id are documents of their own, so equal ones remove each other.
    Other columns are ignored.
    """
    key = docs.schema[id_col].dataType.simpleString()
    rows, _, ranges = chunked(docs, id_col, text_col)

    def name_anchors(table: pa.Table) -> pa.Table:
        words = split_words(_one_array(table, "body"))
        found = anchors(words.hashes(), window)
        named = np.unique(found[inside(words.bounds, window, len(found))])
        # Each place of an anchor counts, as repeats may lie inside one window.
        phrases = window_hashes(words.hashes(), window // 2)
        phrases = phrases[inside(words.bounds, window // 2, len(phrases))]
        at = np.searchsorted(named, phrases)
        at = at[named[np.minimum(at, len(named) - 1)] == phrases] if len(named) else at[:0]
        return pack(table.column("chunk")[0].as_py(), ranges, named, np.bincount(at, minlength=len(named)))

    def name_windows(chunk: int, table: pa.Table, shared: np.ndarray, _: np.ndarray) -> pa.Table:
        words = split_words(_one_array(table, "body")) if len(table) else None
        if words is None or not len(shared) or len(words.index) < window:
            return pack(chunk, ranges, np.zeros(0, np.uint64), np.zeros(0, np.int64))
        found = anchors(words.hashes(), window)
        at = np.minimum(np.searchsorted(shared, found), len(shared) - 1)
        open_ = (shared[at] == found) & inside(words.bounds, window, len(found))
        return pack(chunk, ranges, *_distinct(window_hashes(words.hashes(), window)[open_]))

    def remove(_: int, table: pa.Table, confirmed: np.ndarray, __: np.ndarray) -> pa.Table:
        if not len(table):
            return pa.table({n: pa.array([], t) for n, t in zip(names, kinds)})
        words = split_words(_one_array(table, "body"))
        gone = covered_words(words, confirmed, window)
        so_far = np.concatenate([[0], np.cumsum(gone)])[words.bounds]
        kept = []
        for a, b, n in zip(words.bounds, words.bounds[1:], np.diff(so_far)):
            own = words.index[a:b] if not n else words.index[a:b][~gone[a:b]]
            kept.append(" ".join(map(words.distinct.__getitem__, own.tolist())))
        digests = [hashlib.sha256(k.encode()).hexdigest() for k in kept]
        columns = [_one_array(table, "id"), np.diff(words.bounds), np.diff(so_far), kept, digests]
        return pa.table(dict(zip(names, columns)))

    names = [id_col, "n_words", "n_removed", "kept", "kept_sha256"]
    kinds = [docs.select(id_col).limit(0).toArrow().schema.field(0).type, pa.int64(), pa.int64(), pa.string(), pa.string()]
    shared = recurring(rows.groupBy("chunk").applyInArrow(name_anchors, VALUES))
    confirmed = recurring(with_recurring(rows, shared, name_windows, VALUES))
    schema = f"`{id_col}` {key}, n_words long, n_removed long, kept string, kept_sha256 string"
    return with_recurring(rows, confirmed, remove, schema)
