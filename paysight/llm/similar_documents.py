"""Groups of documents whose word shingles overlap by a Jaccard similarity.

The join is exact.  It narrows the corpus in steps that never lose a link:

1. Shingles are counted over all documents.  A document needs most of its shingles
   to occur elsewhere too, or it has no partner.
2. Two similar sets share one of their rarest shingles; how many rarest ones must be
   looked at follows from the threshold.  Equal sets are merged first, and each set
   is tied to the first set of every such shingle, which gives candidate groups
   without listing pairs.
3. Candidate groups are joined by inverted lists ordered by set size.  Only the
   block of a list with fitting sizes is read, and a set's overlaps are taken over
   from the set before it: only lists of shingles in which the two differ are
   read.  Groups beyond ``BLOCK`` sets are joined block against block.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysight.llm.components import components
from paysight.llm.recurring import VALUES, chunked, pack, recurring, with_recurring
from paysight.llm.words import give_back_memory, inside, mix64, split_words, window_hashes
from paysight.session import materialize, staged

#: Most sets that one task joins with another block of as many.
BLOCK = 1500
#: Entries of inverted lists that are counted at once, about.
ENTRIES = 1 << 20
COARSE = ~np.uint64(0xFFFF)


def shingle_sets(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles in rising order, and where each text's begin.

    Texts with fewer than ``length`` words have their whole sequence as one shingle.
    """
    words = split_words(texts, lower=True)
    hashes, n = words.hashes(), np.diff(words.bounds)
    found = window_hashes(hashes, length)
    fits = inside(words.bounds, length, len(found))
    own, values = words.texts()[: len(found)][fits], found[fits]
    short = np.flatnonzero((n > 0) & (n < length))
    whole = np.zeros(len(short), np.uint64)
    for i in range(length - 1):
        there = n[short] > i
        whole[there] = mix64(whole[there] * np.uint64(31) + hashes[words.bounds[short[there]] + i] + np.uint64(1))
    own, values = np.concatenate([own, short]), np.concatenate([values, whole])
    order = np.lexsort((values, own))
    own, values = own[order], values[order]
    new = np.ones(len(own), bool)
    new[1:] = (own[1:] != own[:-1]) | (values[1:] != values[:-1])
    return values[new], np.searchsorted(own[new], np.arange(len(n) + 1))


def least_overlap(size: np.ndarray | int, percent: int) -> np.ndarray | int:
    """Shingles that a set of ``size`` shares with any partner, at least."""
    return -(-size * percent // 100)


class _Lists:
    """Inverted lists of a block of sets: for each shingle, the places of the sets that have it."""

    def __init__(self, sets: list[np.ndarray]):
        self.n = len(sets)
        values = np.concatenate(sets)
        order = np.argsort(values, kind="stable")
        self.shingles, first = np.unique(values[order], return_index=True)
        self.sets = np.repeat(np.arange(self.n), list(map(len, sets)))[order]
        self.first = np.append(first, len(values))

    def overlaps(self, some: np.ndarray) -> np.ndarray:
        """How many of these shingles each set has."""
        at = np.minimum(np.searchsorted(self.shingles, some), len(self.shingles) - 1)
        at = at[self.shingles[at] == some]
        size, shared = self.first[at + 1] - self.first[at], np.zeros(self.n, np.int64)
        # Near copies share all their lists, so only so many entries are laid out at once.
        parts = np.searchsorted(np.cumsum(size) // ENTRIES, np.arange(size.sum() // ENTRIES + 2))
        for a, b in zip(parts, parts[1:]):
            own = size[a:b]
            where = np.repeat(self.first[at[a:b]] - (np.cumsum(own) - own), own) + np.arange(own.sum())
            shared += np.bincount(self.sets[where], minlength=self.n)
        return shared


def similar_sets(sets: list[np.ndarray], percent: int, left: np.ndarray, right: np.ndarray) -> list[tuple[int, int]]:
    """Links that join the same sets as all pairs with ``percent`` similarity do, fewer than there are sets.

    Only pairs of a set marked in ``left`` and one marked in ``right`` are compared.
    """
    size = np.array(list(map(len, sets)))
    order = np.lexsort(([int(s[0]) for s in sets], size))
    sized, group, links, at = size[order], np.arange(len(sets)), [], 0
    while at < len(order):
        # Sets of like size look up partners of their own size and above, in one block of lists.
        end = int(np.searchsorted(sized, sized[at] * 100 // percent, "right"))
        stop = int(np.searchsorted(sized, sized[end - 1] * 100 // percent, "right"))
        block = order[at:stop]
        lists = _Lists([sets[i] for i in block])
        known, shared = None, np.zeros(0, np.int64)
        for i in sorted(order[at:end], key=lambda i: int(sets[i][0])):
            own = sets[i]
            if known is not None:
                gone = np.setdiff1d(known, own, assume_unique=True)
                new = np.setdiff1d(own, known, assume_unique=True)
            if known is not None and len(gone) + len(new) < len(own):
                shared = shared - lists.overlaps(gone) + lists.overlaps(new)
            else:
                shared = lists.overlaps(own)
            known = own
            alike = 100 * shared >= percent * (size[block] + len(own) - shared)
            alike &= (left[i] & right[block]) | (right[i] & left[block])
            for j in block[alike]:
                if group[i] != group[j]:
                    links.append((int(i), int(j)))
                    group[group == group[j]] = group[i]
        at = end
    return links


def similar_documents(
    docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every document with the group of documents that links of similar shingle sets join.

    Texts are split into words with A-Z in lower case; a document's set holds its
    distinct runs of ``words`` words, or its whole sequence if it has fewer.  Two
    documents link when the intersection of their sets is at least ``percent`` of
    the union.  Columns: ``id_col``, ``n_shingles`` and ``component_id``, the
    smallest id reachable by links.

    Null texts and texts without words have an empty set and link with nothing.
    Rows that repeat an id are listed one by one; a null id links with nothing and
    is its own component.  Other columns are ignored.  Ids must be integers.
    """
    rows, _, ranges = chunked(docs, id_col, text_col)

    def count(table: pa.Table) -> pa.Table:
        give_back_memory()
        values, _ = shingle_sets(_body(table), words)
        return pack(table.column("chunk")[0].as_py(), ranges, *np.unique(values & COARSE, return_counts=True), coarse=True)

    def narrow(chunk: int, table: pa.Table, shared: np.ndarray, counts: np.ndarray) -> pa.Table:
        if not len(table):
            return KEPT.empty_table()
        values, bounds = shingle_sets(_body(table), words)
        often = np.ones(len(values), np.int64)
        if len(shared):
            at = np.minimum(np.searchsorted(shared, values & COARSE), len(shared) - 1)
            often = np.where(shared[at] == values & COARSE, counts[at].astype(np.int64), 1)
        n = np.diff(bounds)
        repeated = np.diff(np.concatenate([[0], np.cumsum(often > 1)])[bounds])
        digests, sets, rare = [], [], []
        ids = table.column("id").to_pylist()
        for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
            if a == b or ids[i] is None or repeated[i] < least_overlap(n[i], percent):
                digests.append(None), sets.append(None), rare.append(None)
                continue
            own = values[a:b]
            prefix = np.lexsort((own, often[a:b]))[: n[i] - least_overlap(n[i], percent) + 1]
            digests.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest())
            sets.append(own.tobytes())
            rare.append(own[prefix][often[a:b][prefix] > 1].view(np.int64))
        row = (chunk << 32) + np.arange(len(ids))
        return pa.table({"row": row, "id": ids, "n": n, "digest": digests, "sets": sets, "rare": rare}, schema=KEPT)

    counted = recurring(rows.groupBy("chunk").applyInArrow(count, VALUES))
    narrowed = with_recurring(rows, counted, narrow, "row long, id long, n long, digest binary, sets binary, rare array<long>")
    kept = staged(narrowed, "shingle-sets")

    # Equal sets have equal rare shingles. The sets themselves stay where they are, known by the row of their first document.
    sets = materialize(
        kept.where("digest is not null")
        .groupBy("digest")
        .agg(F.min("id").alias("first"), F.min_by("row", "id").alias("row"), F.first("rare").alias("rare"))
    )
    rare = sets.select("first", F.explode("rare").alias("shingle"))
    heads = rare.groupBy("shingle").agg(F.min("first").alias("head"), F.count("*").alias("n")).where("n > 1")
    tied = rare.join(heads, "shingle").where("first <> head").select(F.col("first").alias("a"), F.col("head").alias("b"))
    candidates = components(tied.distinct())

    groups = candidates.groupBy("label").agg(F.count("*").alias("size"))
    # Written first, the few bytes of each candidate can be sent to the sets instead of moving them all.
    groups = candidates.join(groups, "label").join(sets.select("first", "row"), F.col("node") == F.col("first"))
    groups = staged(groups.select("row", "first", "label", "size"), "candidate-groups")
    placed = (
        kept.select("row", "sets")
        .join(groups, "row")
        .withColumn("blocks", F.ceil(F.col("size") / BLOCK).cast("long"))
        .withColumn("block", F.pmod(F.xxhash64("first"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select("label", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"), "block", "first", "sets")
    )

    def join(table: pa.Table) -> pa.Table:
        table = table.sort_by("first")  # so that a task that runs again finds the same links
        own = [np.frombuffer(s, np.uint64) for s in table.column("sets").to_pylist()]
        firsts, block = table.column("first").to_numpy(), table.column("block").to_numpy()
        x, y = table.column("x")[0].as_py(), table.column("y")[0].as_py()
        links = np.array(similar_sets(own, percent, block == x, block == y), np.int64).reshape(-1, 2)
        return pa.table({"a": firsts[links[:, 0]], "b": firsts[links[:, 1]]})

    joined = components(placed.groupBy("label", "x", "y").applyInArrow(join, "a long, b long"))
    named = sets.select("digest", "first").join(joined, F.col("first") == F.col("node"), "left")
    named = named.select("digest", F.coalesce("label", "first").alias("component_id"))
    return (
        kept.select("id", "n", "digest")
        .join(named, "digest", "left")
        .select(
            F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
        )
    )


KEPT = pa.schema(
    [
        ("row", pa.int64()),
        ("id", pa.int64()),
        ("n", pa.int64()),
        ("digest", pa.binary()),
        ("sets", pa.binary()),
        ("rare", pa.list_(pa.int64())),
    ]
)


def _body(table: pa.Table) -> pa.Array:
    return pa.concat_arrays(table.column("body").chunks)
