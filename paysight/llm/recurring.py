"""Finding values that occur in more than one place, without moving the places.

Documents are dealt into chunks of a few megabytes.  Every chunk sends its distinct
values, packed and split by value range, and gets back those that recur, with a
count.  A value in a million documents is sent once per chunk at most, and rows
carry thousands of values each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysight.llm.words import give_back_memory

#: Bytes of text in a chunk, and of text whose values meet in one range.
CHUNK_BYTES = 6 << 20
RANGE_BYTES = 24 << 20
VALUES = "range long, chunk long, found binary, counts binary"


def chunked(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, int, int]:
    """The documents with their chunk, clustered by it, and the numbers of chunks and ranges."""
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("body"))
    size = rows.agg(F.sum(F.octet_length("body").cast("long"))).first()[0] or 0
    chunks = size // CHUNK_BYTES + 1
    return (
        rows.withColumn("chunk", F.pmod(F.xxhash64("id", "body"), F.lit(chunks))).repartition(int(chunks), "chunk"),
        int(chunks),
        int(size // RANGE_BYTES + 1),
    )


def _planes(values: np.ndarray, coarse: bool) -> bytes:
    """Values as four rows of 16 bits, lowest first; ``coarse`` leaves the lowest out.

    The upper bits of sorted values repeat, so Spark's shuffle compresses their row away.
    """
    return np.ascontiguousarray(values.view(np.uint16).reshape(-1, 4).T[int(coarse) :]).tobytes()


def _values(planes: bytes, n: int) -> np.ndarray:
    out = np.zeros((n, 4), np.uint16)
    if n:
        found = np.frombuffer(planes, np.uint16).reshape(-1, n)
        out[:, 4 - len(found) :] = found.T
    return out.reshape(-1).view(np.uint64)


def pack(chunk: int, ranges: int, values: np.ndarray, counts: np.ndarray, coarse: bool = False) -> pa.Table:
    """Sorted distinct 64-bit values of a chunk, one row for each range that has any.

    ``coarse`` values travel and compare without their lowest 16 bits.
    """
    spans = (values >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
    cuts = np.searchsorted(spans, np.arange(ranges + 1, dtype=np.uint64))
    full = np.flatnonzero(np.diff(cuts))
    few = np.minimum(counts, 255).astype(np.uint8)
    own = [slice(cuts[r], cuts[r + 1]) for r in full]
    parts = [(_planes(values[o], coarse), few[o].tobytes()) for o in own]
    return pa.table(
        {
            "range": pa.array(full, pa.int64()),
            "chunk": pa.array(np.full(len(full), chunk), pa.int64()),
            "found": pa.array([p[0] for p in parts], pa.binary()),
            "counts": pa.array([p[1] for p in parts], pa.binary()),
        }
    )


def unpack(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """All values and counts of a table in rising order of the values."""
    each = table.column("counts").to_pylist()
    counts = np.frombuffer(b"".join(each), np.uint8)
    found = [_values(f, len(c)) for f, c in zip(table.column("found").to_pylist(), each)]
    values = np.concatenate(found or [np.zeros(0, np.uint64)])
    order = np.argsort(values)
    return values[order], counts[order]


def total_counts(values: list[np.ndarray], counts: list[np.ndarray], at_once: int = 1 << 19) -> list[np.ndarray]:
    """For every value of every array, its count over all arrays, up to 255.

    The arrays are sorted, so they are cut at the same values and added up in parts of
    about ``at_once`` values, which bounds the memory that sorting takes.
    """
    parts = sum(map(len, values)) // at_once + 1
    low, high = min(int(v[0]) for v in values), max(int(v[-1]) for v in values)
    edges = np.array([low + (high - low) * i // parts for i in range(1, parts)], np.uint64)
    cuts = [np.concatenate([[0], np.searchsorted(v, edges), [len(v)]]).astype(np.int64) for v in values]
    totals = [np.empty(len(v), np.uint8) for v in values]
    for part in range(parts):
        spans = [slice(c[part], c[part + 1]) for c in cuts]
        own = np.concatenate([v[span] for v, span in zip(values, spans)])
        if not len(own):
            continue
        order = np.argsort(own, kind="stable")
        first = np.flatnonzero(np.concatenate([[True], np.diff(own[order]) > 0]))
        each = np.concatenate([c[span] for c, span in zip(counts, spans)])[order].astype(np.int64)
        total = np.minimum(np.add.reduceat(each, first), 255)
        found = np.empty(len(own), np.uint8)
        found[order] = np.repeat(total, np.diff(np.append(first, len(own))))
        ends = np.cumsum([span.stop - span.start for span in spans])
        for out, span, end in zip(totals, spans, ends):
            out[span] = found[end - (span.stop - span.start) : end]
    return totals


def recurring(packed: DataFrame) -> DataFrame:
    """For every chunk, those of its values that occur at least twice in all, with their count up to 255."""

    def meet(table: pa.Table) -> pa.Table:
        give_back_memory()
        counts = [np.frombuffer(c, np.uint8) for c in table.column("counts").to_pylist()]
        packed_values = table.column("found").to_pylist()
        coarse = len(packed_values[0]) < 8 * len(counts[0])
        values = [_values(f, len(c)) for f, c in zip(packed_values, counts)]
        answers = []
        for own, total in zip(values, total_counts(values, counts)):
            keep = total > 1
            answers.append((_planes(own[keep], coarse), total[keep].tobytes()))
        return pa.table(
            {
                "range": table.column("range"),
                "chunk": table.column("chunk"),
                "found": pa.array([a for a, _ in answers], pa.binary()),
                "counts": pa.array([b for _, b in answers], pa.binary()),
            }
        )

    return packed.groupBy("range").applyInArrow(meet, VALUES)


def with_recurring(
    rows: DataFrame, answers: DataFrame, work: Callable[[int, pa.Table, np.ndarray, np.ndarray], pa.Table], schema: str
) -> DataFrame:
    """Run ``work`` on every chunk's documents together with its recurring values and their counts."""

    def both(left: pa.Table, right: pa.Table) -> Iterator[pa.Table] | pa.Table:
        give_back_memory()
        return work(left.column("chunk")[0].as_py() if len(left) else -1, left, *unpack(right))

    return rows.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(both, schema)
