"""Token ids in directly addressable codes, written and read back with Spark.

Ids are cut into 8-bit chunks.  The first level holds the lowest chunk of every
id, the next level the second chunk of those ids that need one, and so on.  A
bitmap per level says which ids go on, and a directory counts its set bits by
block, so the place of an id's next chunk is one lookup and one short count away:
any token is read without decoding those before it.

Documents are written in ascending id order.  Each stored row is one segment of
whole documents with its codes in one binary value; Spark's own writer commits
the files, so lost tasks leave nothing half written.
"""

from __future__ import annotations

import re
import string
import struct
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paysight.llm.words import give_back_memory, sliced

MAGIC = b"DAC1"
#: Bytes of bitmap that one entry of the directory covers.
BLOCK = 64
#: Most ids in a segment, unless one document alone has more.
SEGMENT_IDS = 1 << 20
#: A worker forgets its encoded words when it knows this many, which bounds its memory.
KNOWN_WORDS = 1_200_000


def pack(ids: np.ndarray) -> bytes:
    """Encode unsigned 32-bit ids: header, then chunks, bitmap and directory of every level."""
    levels, sizes, rest = [], [], ids.astype(np.uint32)
    while len(rest) or not levels:
        more = rest > 255
        bitmap = np.packbits(more, bitorder="little")
        bitmap = np.pad(bitmap, (0, -len(bitmap) % BLOCK))
        ones = np.bitwise_count(bitmap).reshape(-1, BLOCK).sum(axis=1, dtype=np.uint32)
        directory = np.concatenate([[0], np.cumsum(ones)[:-1]]) if len(ones) else ones
        levels += [rest.astype(np.uint8).tobytes(), bitmap.tobytes(), directory.astype("<u4").tobytes()]
        sizes.append(len(rest))
        rest = rest[more] >> 8
    return MAGIC + struct.pack(f"<I{len(sizes)}Q", len(sizes), *sizes) + b"".join(levels)


class Codes:
    """Random access to packed ids; nothing is decoded before it is asked for."""

    def __init__(self, packed: bytes):
        if packed[:4] != MAGIC:
            raise ValueError("not a packed id segment")
        (levels,) = struct.unpack_from("<I", packed, 4)
        sizes = struct.unpack_from(f"<{levels}Q", packed, 8)
        at, self.levels, self.size = 8 + 8 * levels, [], sizes[0]
        for n in sizes:
            blocks = -(-n // (8 * BLOCK))
            chunks = np.frombuffer(packed, np.uint8, n, at)
            bitmap = np.frombuffer(packed, np.uint8, blocks * BLOCK, at + n)
            directory = np.frombuffer(packed, "<u4", blocks, at + n + blocks * BLOCK)
            self.levels.append((chunks, bitmap, directory))
            at += n + blocks * (BLOCK + 4)

    def __getitem__(self, i: int) -> int:
        return int(self.read(i, i + 1)[0])

    def read(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` (excluded).

        Consecutive ids go on to consecutive places of the next level, so one
        rank lookup per level serves the whole range.
        """
        if not 0 <= start <= stop <= self.size:
            raise IndexError("outside the segment")
        out, own = np.zeros(stop - start, np.uint32), np.arange(stop - start)
        for level, (chunks, bitmap, directory) in enumerate(self.levels):
            if start == stop:
                break
            out[own] |= chunks[start:stop].astype(np.uint32) << np.uint32(8 * level)
            first = start // 8
            bits = np.unpackbits(bitmap[first : -(-stop // 8)], bitorder="little")[start - 8 * first :][: stop - start]
            block = start // (8 * BLOCK)
            ahead = np.unpackbits(bitmap[block * BLOCK : first + 1], bitorder="little")[: start - 8 * BLOCK * block]
            own = own[bits == 1]
            start = int(directory[block]) + int(ahead.sum())
            stop = start + len(own)
        return out


class KnownWords:
    """Ids of the words met so far, in a few arrays: about a fifth of what a dict of strings takes.

    Words are known by 128-bit hashes, which are kept in the order of their first half.
    """

    def __init__(self):
        self.forget()

    def forget(self) -> None:
        self.hashes, self.others = np.zeros(0, np.uint64), np.zeros(0, np.uint64)
        self.first, self.size, self.ids = np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0, "<u4")

    def places(self, words: list[str], learn: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        """Where each word's ids begin in ``ids`` and how many it has; ``learn`` gives those of words not yet known."""
        if len(self.hashes) > KNOWN_WORDS:
            self.forget()
        hashes, others = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, words)), np.uint64).reshape(-1, 2).T
        first, size, new = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64), np.ones(len(words), bool)
        if len(self.hashes):
            at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            new = (self.hashes[at] != hashes) | (self.others[at] != others)
            first[~new], size[~new] = self.first[at[~new]], self.size[at[~new]]
        if new.any():
            ids, size[new] = learn([words[i] for i in np.flatnonzero(new)])
            first[new] = len(self.ids) + np.cumsum(size[new]) - size[new]
            self.ids = np.concatenate([self.ids, ids])
            order = np.flatnonzero(new)[np.argsort(hashes[new])]
            into = np.searchsorted(self.hashes, hashes[order])
            for name, values in (("hashes", hashes), ("others", others), ("first", first), ("size", size)):
                setattr(self, name, np.insert(getattr(self, name), into, values[order]))
        return first, size


class WordIds:
    """Encodes texts with the tokenizers library, each distinct word once.

    Where white space only separates (``apart``), a text's ids are its words' ids
    in a row; other tokenizers get whole texts.
    """

    def __init__(self, tokenizer: str):
        self.library = Tokenizer.from_str(tokenizer)
        self.library.no_truncation()
        self.library.no_padding()
        probes = ["a", "bc", "1", "x", ".", "don't", "Q"]
        self.apart = not self.encode(["", " ", "\n"])[0] and all(
            self.encode([space.join(probes)])[0] == b"".join(self.encode(probes)) for space in (" ", "\n", "\t  ")
        )
        letters = list(string.ascii_uppercase)
        self.caseless = self.encode(letters) == self.encode([x.lower() for x in letters])
        self.special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.apart &= not any(re.search(r"\s", s) for s in self.special)
        self.known = KnownWords()

    def encode(self, texts: list[str]) -> list[bytes]:
        found = self.library.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def learn(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words in a row and how many each has: many are encoded in one text and taken apart by the places of their ids."""
        ids, sizes = [], []
        for i in range(0, len(words), 1000):
            some = words[i : i + 1000]
            found = self.library.encode(" ".join(some), add_special_tokens=False)
            starts = np.cumsum([0, *(len(w) + 1 for w in some)])
            places = np.fromiter((a for a, _ in found.offsets), np.int64, len(found))
            ids.append(np.array(found.ids, "<u4"))
            sizes.append(np.diff(np.searchsorted(places, starts)))
        return np.concatenate(ids), np.concatenate(sizes)

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and where each text begins in it (with the end of the last)."""
        if not self.apart:
            each = self.encode(texts.to_pylist())
            return np.frombuffer(b"".join(each), "<u4"), np.cumsum([0, *(len(x) // 4 for x in each)])
        split = pc.ascii_split_whitespace(pc.ascii_lower(texts) if self.caseless else texts)
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.to_pylist()
        begin, own = self.known.places(words, self.learn)
        index = coded.indices.to_numpy(zero_copy_only=False)
        ends = np.cumsum(own[index])
        total = int(ends[-1]) if len(ends) else 0
        where = np.repeat(begin[index] - (ends - own[index]), own[index]) + np.arange(total)
        places = split.offsets.to_numpy() - split.offsets[0].as_py()
        bounds = np.concatenate([[0], ends])[places]
        ids = self.known.ids[where]
        return self._with_special(texts, ids, bounds, index, places, coded.dictionary)

    def _with_special(
        self, texts: pa.Array, ids: np.ndarray, bounds: np.ndarray, index: np.ndarray, places: np.ndarray, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """The ids with those of texts that hold a special string, in any case, as the library gives them for the whole text."""
        holds, lower = np.zeros(len(words), bool), pc.ascii_lower(words)
        for special in pc.ascii_lower(pa.array(self.special, pa.string())).to_pylist():
            holds |= pc.match_substring(lower, special).to_numpy(zero_copy_only=False)
        if not holds.any():
            return ids, bounds
        own = np.unique(np.searchsorted(places, np.flatnonzero(holds[index]), "right") - 1)
        parts, sizes, at = [], np.diff(bounds), 0
        for text, whole in zip(own.tolist(), self.encode(texts.take(pa.array(own)).to_pylist())):
            parts += [ids[at : bounds[text]], np.frombuffer(whole, "<u4")]
            sizes[text], at = len(whole) // 4, bounds[text + 1]
        return np.concatenate([*parts, ids[at:]]), np.concatenate([[0], np.cumsum(sizes)])


@lru_cache(maxsize=1)
def word_ids(tokenizer: str) -> WordIds:
    """One encoder for all tasks of a Python worker, so that words stay known from task to task."""
    encoder = WordIds(tokenizer)
    give_back_memory()  # reading the tokenizer frees much of what it took
    return encoder


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every whole text, append ``end_id`` and write all ids to ``path`` in ascending id order.

    A null text counts as empty and gives the end id alone.  Null ids come first;
    rows that repeat an id are all written, ordered by text.  Other columns are
    ignored; an empty table writes a table without segments.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())
    key = docs.schema[id_col].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        give_back_memory()
        part, seq, before = TaskContext.get().partitionId(), 0, 0
        words = word_ids(tokenizer.value)
        for batch in (part for whole in batches for part in sliced(whole, "body")):
            ids, bounds = words.of(batch.column("body"))
            ids = np.insert(ids, bounds[1:], end_id)
            bounds = bounds + np.arange(len(bounds))
            first = 0
            while first < batch.num_rows:
                last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + SEGMENT_IDS, "right")) - 1)
                starts = bounds[first : last + 1] - bounds[first]
                own = batch.column("id").slice(first, last - first)
                codes = pack(ids[bounds[first] : bounds[last]])
                row = [part, seq, before, int(starts[-1]), pa.ListArray.from_arrays([0, len(own)], own), starts, codes]
                yield pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array([x]) for x in row], NAMES)
                first, seq, before = last, seq + 1, before + int(starts[-1])
        give_back_memory()

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("body"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", "body")
    ordered.mapInArrow(encode, SCHEMA.format(key=key)).write.parquet(path)


NAMES = ["part", "seq", "before", "n_ids", "doc_ids", "starts", "codes"]
SCHEMA = "part long, seq long, before long, n_ids long, doc_ids array<{key}>, starts array<long>, codes binary"


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """One row per written document, read from its codes.

    Columns: ``id_col``; ``start``, the ids of all documents before it;
    ``n_tokens`` with the end id; ``ids_crc32``, the checksum of its ids as
    little-endian 32-bit integers.
    """
    table = spark.read.parquet(path)
    key = table.schema["doc_ids"].dataType.elementType.simpleString()
    parts = table.groupBy("part").agg(F.sum("n_ids").alias("n"))
    offsets = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("offset"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                value = lambda name: batch.column(name)[row]
                codes, starts = Codes(value("codes").as_py()), value("starts").values.to_numpy()
                sums = [zlib.crc32(codes.read(a, b).astype("<u4").tobytes()) for a, b in zip(starts, starts[1:])]
                n = len(sums)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(n, value("part").as_py())),
                        value("doc_ids").values,
                        pa.array(value("before").as_py() + starts[:-1]),
                        pa.array(np.diff(starts)),
                        pa.array(sums, pa.int64()),
                    ],
                    ["part", "id", "start", "n_tokens", "ids_crc32"],
                )

    found = table.mapInArrow(decode, f"part long, id {key}, start long, n_tokens long, ids_crc32 long")
    return found.join(offsets, "part").select(
        F.col("id").alias(id_col), (F.col("offset") + F.col("start")).alias("start"), "n_tokens", "ids_crc32"
    )
