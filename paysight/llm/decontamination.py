"""Finding benchmark items in a corpus, verbatim or paraphrased.

1. Every text becomes a row of term numbers over the benchmark's vocabulary, so the
   texts are split once.
2. Passages of the corpus, weighted by TF-IDF, give a latent semantic space by a
   randomised singular value decomposition: one pass adds every passage, with a random
   sign, to a random column of a sketch, partition by partition, and the driver
   factors the sketches' sum, whose size depends on the vocabulary alone.  The
   benchmark's items count as much as the corpus, so the space holds what tells them
   apart.
3. Overlapping passages of all documents are compared with all items in that space.
4. Close pairs are read word by word: the longest common subsequence must cover most
   of the item, and most of its answer, the item's most telling words, must be there.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysight.llm.words import give_back_memory, sliced
from paysight.session import materialize

#: Passages are two blocks of words long and start at every block.
BLOCK_WORDS = 16
#: Blocks that are looked at together, which bounds a task's memory.
SLICE = 4096
MARKS = ".,;:!?\"'()[]*#$%&|"


class Items(NamedTuple):
    """Benchmark items as term numbers from 1 up; 0 stands for any other word."""

    ids: list
    terms: list[np.ndarray]
    vocabulary: list[str]


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Words in lower case without marks at either end, and where each text's begin."""
    split = pc.ascii_split_whitespace(pc.utf8_lower(texts))
    return pc.utf8_trim(split.flatten(), MARKS), split.offsets.to_numpy().astype(np.int64) - split.offsets[0].as_py()


def read_items(rows: list) -> Items:
    ids, texts = [r[0] for r in rows if r[1]], [r[1] for r in rows if r[1]]
    if not ids:
        return Items([], [], [])
    words, bounds = split_terms(pa.array(texts))
    coded = pc.if_else(pc.equal(words, ""), None, words).dictionary_encode()
    terms = coded.indices.fill_null(-1).to_numpy().astype(np.int64) + 1
    own = [terms[a:b][terms[a:b] > 0] for a, b in zip(bounds, bounds[1:])]
    full = [i for i, t in enumerate(own) if len(t)]
    return Items([ids[i] for i in full], [own[i] for i in full], coded.dictionary.to_pylist())


def common_subsequence(item: dict[int, int], size: int, words: list[int]) -> int:
    """Length of the longest common subsequence; ``item`` has a bit for each place of a term."""
    full = (1 << size) - 1
    row = full
    for word in words:
        if places := item.get(word):
            both = row & places
            row = ((row + both) | (row - both)) & full
    return size - row.bit_count()


class Space(NamedTuple):
    """``terms`` maps term numbers to latent vectors, ``items`` are the items' unit vectors."""

    terms: np.ndarray
    items: np.ndarray
    weight: np.ndarray


def _rows(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for text in batch.column("terms"):
        yield np.frombuffer(text.as_buffer(), np.uint32)


def _blocks(batch: pa.RecordBatch, words: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Slices of a batch: known terms, their block, each block's document, and its first word there."""
    terms, block, doc, first, n = [], [], [], [], 0
    for i, text in enumerate(_rows(batch)):
        # Texts longer than a slice are cut with one block in common.
        for a in range(0, max(len(text), 1), (SLICE - 1) * words):
            part = text[a : a + SLICE * words]
            known = np.flatnonzero(part)
            terms.append(part[known]), block.append(known // words + n)
            size = -(-len(part) // words)
            doc.append(np.full(size, i)), first.append(a + np.arange(size) * words)
            n += size
            if n >= SLICE:
                yield tuple(map(np.concatenate, (terms, block, doc, first)))
                terms, block, doc, first, n = [], [], [], [], 0
    if n:
        yield tuple(map(np.concatenate, (terms, block, doc, first)))


def _sums(table: np.ndarray, terms: np.ndarray, block: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` blocks, the sum of its terms' rows in ``table``; ``block`` rises."""
    size = np.bincount(block, minlength=n)
    order = np.argsort(-size, kind="stable")
    first, longest = (np.cumsum(size) - size)[order], size[order]
    total = np.zeros((n, table.shape[1]), np.float32)
    # The i-th terms of all blocks that have so many are added at once.
    for i in range(longest[0] if n else 0):
        some = np.searchsorted(-longest, -i)
        total[:some] += table[terms[first[:some] + i]]
    out = np.empty_like(total)
    out[order] = total
    return out


def latent_space(coded: DataFrame, items: Items, dimensions: int) -> Space:
    """Fit the space on all documents; see the module's text."""
    size = len(items.vocabulary) + 1

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, docs = np.zeros(size, np.int64), 0
        for batch in batches:
            for text in _rows(batch):
                total[np.unique(text)] += 1
                docs += 1
        total[0] = docs
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], ["term", "n"])

    found = np.zeros(size)
    for term, n in coded.mapInArrow(frequencies, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        found[term] = n
    weight = np.log((1 + found[0]) / (1 + found)).astype(np.float32) + 0.1
    weight[0] = 0
    width = dimensions + 16

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random = np.random.default_rng(TaskContext.get().partitionId())
        total = np.zeros(size * width, np.float32)
        for batch in batches:
            for terms, block, doc, _ in _blocks(batch, 2 * BLOCK_WORDS):
                column, sign = random.integers(0, width, len(doc)), random.choice([-1.0, 1.0], len(doc))
                total += np.bincount(terms.astype(np.int64) * width + column[block], sign[block], len(total))
        total = total.reshape(size, width)
        for part in range(0, size, 256):
            rows = total[part : part + 256]
            yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([rows.tobytes()], pa.binary())], ["part", "sums"])

    def add(table: pa.Table) -> pa.Table:
        total = np.sum([np.frombuffer(s.as_buffer(), np.float32) for s in table.column("sums")], axis=0, dtype=np.float32)
        return pa.table({"part": table.column("part")[:1], "sums": pa.array([total.tobytes()], pa.binary())})

    schema = "part long, sums binary"
    parts = coded.mapInArrow(sketch, schema).groupBy("part").applyInArrow(add, schema).orderBy("part").collect()
    corpus = np.frombuffer(b"".join(bytes(p.sums) for p in parts), np.float32).reshape(-1, width)
    corpus = corpus * weight[:, None] if len(corpus) else np.zeros((size, width), np.float32)

    counts = np.zeros((len(items.ids), size), np.float32)
    for row, terms in zip(counts, items.terms):
        np.add.at(row, terms, 1)
    counts *= weight
    own = counts.T @ np.random.default_rng(3).choice(np.float32([-1, 1]), (len(counts), width))
    both = np.hstack([m / max(np.linalg.norm(m), 1e-9) for m in (corpus, own)])
    basis = np.linalg.svd(both, full_matrices=False)[0][:, :dimensions]
    latent = counts @ basis
    return Space(weight[:, None] * basis, latent / np.maximum(np.linalg.norm(latent, axis=1), 1e-9)[:, None], weight)


def contaminated_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    similarity: float = 0.5,
    overlap: float = 0.7,
    answer: float = 0.6,
    dimensions: int = 256,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
) -> DataFrame:
    """Documents that hold benchmark items: one row for each document and item found.

    A passage qualifies from a latent cosine of ``similarity``.  The longest common
    subsequence must then cover the share ``overlap`` of the item's words, and the
    share ``answer`` of its five rarest words must stand in the passage.  Columns:
    ``id_col``, ``item_col``, ``overlap`` and ``first_word``, where the passage starts.

    The benchmark, of fixed size, goes to every task; documents stay distributed.
    Null or empty texts and items match nothing, and rows that repeat an id are
    listed once for each item.  Other columns are ignored.
    """
    key, item_key = (t.schema[c].dataType.simpleString() for t, c in ((docs, id_col), (benchmark, item_col)))
    items = read_items(benchmark.select(item_col, text_col).collect())
    schema = f"id {key}, item {item_key}, overlap double, first_word long"
    named = [F.col("id").alias(id_col), F.col("item").alias(item_col), "overlap", "first_word"]
    if not items.ids:
        return docs.sparkSession.createDataFrame([], schema).select(*named)
    vocabulary = pa.array(items.vocabulary)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in sliced(whole, "body")):
            words, bounds = split_terms(batch.column("body"))
            terms = pc.index_in(words, vocabulary).fill_null(-1).to_numpy() + 1
            data = pa.py_buffer(terms.astype(np.uint32).tobytes())
            offsets = pa.py_buffer((4 * bounds).astype(np.int32).tobytes())
            column = pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, offsets, data])
            yield pa.RecordBatch.from_arrays([batch.column("id"), column], ["id", "terms"])
        give_back_memory()

    rows = docs.where(F.length(text_col) > 0).select(F.col(id_col).alias("id"), F.col(text_col).alias("body"))
    coded = materialize(rows.mapInArrow(code, f"id {key}, terms binary"))
    shared = docs.sparkSession.sparkContext.broadcast(latent_space(coded, items, dimensions))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        space, places, telling = shared.value, [], []
        for terms in items.terms:
            bits: dict[int, int] = defaultdict(int)
            for i, term in enumerate(terms.tolist()):
                bits[term] |= 1 << i
            places.append(dict(bits))
            telling.append(set(sorted(bits, key=lambda t: -space.weight[t])[:5]))
        for batch in batches:
            texts, found = list(_rows(batch)), {}
            for terms, block, doc, first in _blocks(batch, BLOCK_WORDS):
                half = _sums(space.terms, terms, block, len(doc))
                whole = half.copy()
                whole[:-1][doc[1:] == doc[:-1]] += half[1:][doc[1:] == doc[:-1]]
                whole /= np.maximum(np.linalg.norm(whole, axis=1), 1e-9)[:, None]
                for b, i in zip(*np.nonzero(whole @ space.items.T >= similarity)):
                    size = len(items.terms[i])
                    start = max(0, int(first[b]) - size)
                    near = texts[doc[b]][start : int(first[b]) + 2 * BLOCK_WORDS + size].tolist()
                    share = common_subsequence(places[i], size, near) / size
                    if share >= overlap and len(telling[i] & set(near)) >= answer * len(telling[i]):
                        old = found.get((doc[b], i), (0, 0))
                        found[doc[b], i] = max(old, (share, -start))
            if found:
                at = pa.array([int(d) for d, _ in found])
                own = pa.array([items.ids[i] for _, i in found])
                shares, starts = zip(*found.values())
                columns = [batch.column("id").take(at), own, pa.array(shares), pa.array([-s for s in starts], pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "item", "overlap", "first_word"])

    return coded.mapInArrow(search, schema).groupBy("id", "item").agg(
        F.max("overlap").alias("overlap"), F.min("first_word").alias("first_word")
    ).select(*named)
