"""Words of many texts at once, as numpy arrays.

Words are runs of anything but space, tab, line feed, vertical tab, form feed and
carriage return.  Arrow splits a batch of texts and names its distinct words, so
work on the words themselves is done once per distinct word.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


class Words(NamedTuple):
    """``distinct[index]`` are all words in a row; text ``i`` has those from ``bounds[i]`` to ``bounds[i + 1]``."""

    distinct: list[str]
    index: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word."""
        each = np.fromiter(map(xxhash.xxh3_64_intdigest, self.distinct), np.uint64, len(self.distinct))
        return each[self.index]

    def texts(self) -> np.ndarray:
        """The number of the text that each word is in."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Split texts without nulls; ``lower`` turns A-Z to a-z first."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    coded = split.flatten().dictionary_encode()
    index = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    bounds = split.offsets.to_numpy().astype(np.int64)
    bounds = bounds - bounds[0] if len(bounds) else np.zeros(1, np.int64)
    distinct = coded.dictionary.to_pylist()
    if "" in distinct:  # white space at either end of a text gives an empty piece
        real = index != distinct.index("")
        bounds = np.concatenate([[0], np.cumsum(real)])[bounds]
        index = index[real]
    return Words(distinct, index, bounds)


def in_slices(work: Callable[[pa.Array], np.ndarray], texts: pa.Array, most: int = 4 << 20) -> np.ndarray:
    """``work``'s rows for all texts, computed for about ``most`` bytes at a time to bound its memory."""
    if len(texts) < 2 or pc.sum(pc.binary_length(texts)).as_py() <= most:
        return work(texts)
    half = len(texts) // 2
    return np.concatenate([in_slices(work, part, most) for part in (texts[:half], texts[half:])])


def sliced(batch: pa.RecordBatch, column: str, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices of whole rows with at most ``most`` bytes in ``column``, or a single row with more."""
    ends, first = np.cumsum(pc.binary_length(batch.column(column)).to_numpy(), dtype=np.int64), 0
    while first < batch.num_rows:
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + most, "right")))
        yield batch.slice(first, last - first)
        first = last


def give_back_memory() -> None:
    """Return freed memory to the system; a worker would otherwise keep the most it ever held for all its later tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # other C libraries than glibc have none
    if trim:
        trim(0)


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; different values stay different."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` consecutive words, at the place of the first; ends run over."""
    out = np.zeros(max(0, len(hashes) - length + 1), np.uint64)
    for i in range(length):
        out = (out + hashes[i : i + len(out)]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return mix64(out)


def inside(bounds: np.ndarray, length: int, total: int) -> np.ndarray:
    """Which of ``total`` window places hold a window that ends in the text where it starts."""
    fits = np.zeros(total + 1, np.int64)
    last = np.maximum(bounds[1:] - length + 1, bounds[:-1])
    np.add.at(fits, np.minimum(bounds[:-1], total), 1)
    np.add.at(fits, np.minimum(last, total), -1)
    return np.cumsum(fits)[:total] > 0
