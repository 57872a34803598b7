"""Token counts of a byte-pair vocabulary, by merging symbols without naming tokens.

A text starts as a linked list of characters.  A heap holds every adjacent pair
that forms a known piece; the best-ranked pair is merged, its neighbours form new
pairs, and so on until no pair is left.  Each merge makes one token less, so the
count is the number of starting symbols minus the number of merges.

No piece holds a space after another character, so a run of spaces with the word
behind it never merges with what stands before it.  Words repeat, so each worker
merges a word once and looks up its count afterwards.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A worker forgets its counted words when it knows this many, which bounds its memory.
KNOWN_WORDS = 1_500_000
SPACE_MARK = "▁"


class PieceCounter(dict):
    """Token counts of words under a sentencepiece BPE model; counts a word when first asked."""

    def __init__(self, model: bytes):
        super().__init__()
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        plain = [
            i
            for i in range(library.get_piece_size())
            if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))
        ]
        self.rank = {library.id_to_piece(i).replace(SPACE_MARK, " "): -library.get_score(i) for i in plain}
        self.bytewise = any(library.is_byte(i) for i in range(library.get_piece_size()))
        inner = "".join(p.lstrip(" ") for p in self.rank)
        if " " in inner:
            raise ValueError("the vocabulary joins words across spaces")
        if not self.bytewise or library.encode("Ａ   é", out_type=str)[-1] != "́":
            raise ValueError("the model must keep texts as they are and spell unknown characters in bytes")
        # Line feeds stand alone in most vocabularies; cutting there makes words repeat more often.
        feed = "" if any("\n" in p and len(p) > 1 for p in self.rank) else r"\n"
        self.lines = bool(feed)
        self.words = re.compile(rf" +[^ {feed}]*|[^ {feed}]+" + (r"|\n" if feed else ""))

    def __missing__(self, word: str) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        self[word] = count = self.merged(word)
        return count

    def merged(self, word: str) -> int:
        rank = self.rank
        count = sum(1 if c in rank else len(c.encode()) for c in word)
        piece = list(word)
        after = list(range(1, len(piece) + 1))
        before = list(range(-1, len(piece) - 1))
        pairs = [(rank[p], i, p) for i, p in enumerate(map("".join, zip(piece, piece[1:]))) if p in rank]
        heapq.heapify(pairs)
        while pairs:
            _, left, joined = heapq.heappop(pairs)
            right = after[left]
            # A side that has merged meanwhile makes the pair void.
            if piece[left] is None or right >= len(piece) or piece[left] + piece[right] != joined:
                continue
            piece[left], piece[right] = joined, None
            after[left] = beyond = after[right]
            count -= 1
            if beyond < len(piece):
                before[beyond] = left
                if (p := joined + piece[beyond]) in rank:
                    heapq.heappush(pairs, (rank[p], left, p))
            if (first := before[left]) >= 0 and (p := piece[first] + joined) in rank:
                heapq.heappush(pairs, (rank[p], first, p))
        return count

    def count(self, text: str) -> int:
        if not text:
            return 0
        # The library puts one space before every text and treats its own mark as a space.
        return sum(map(self.__getitem__, self.words.findall(" " + text.replace(SPACE_MARK, " "))))

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Token counts of many texts.

        Most texts have single spaces only.  Arrow splits those and names their
        distinct words, so that each is looked up once for all of them.
        """
        spaced = pc.replace_substring(texts, "\n", " \n") if self.lines else texts
        odd = pc.match_substring_regex(spaced, f"  |^ |^$|^\n| $|{SPACE_MARK}").to_numpy(zero_copy_only=False)
        split = pc.split_pattern(spaced.filter(pa.array(~odd)), " ")
        coded = split.flatten().dictionary_encode()
        each = (
            self["\n"] + (self[word[1:]] if len(word) > 1 else 0) if self.lines and word[0] == "\n" else self[" " + word]
            for word in coded.dictionary.to_pylist()
        )
        each = np.fromiter(each, np.int64, len(coded.dictionary))
        ends = np.concatenate([[0], np.cumsum(each[coded.indices.to_numpy(zero_copy_only=False)])])
        out = np.zeros(len(texts), np.int64)
        out[~odd] = np.diff(ends[split.offsets.to_numpy() - (split.offsets[0].as_py() if len(split) else 0)])
        out[odd] = [self.count(text) for text in texts.filter(pa.array(odd)).to_pylist()]
        return out


@lru_cache(maxsize=1)
def piece_counter(model: bytes) -> PieceCounter:
    """One counter for all tasks of a Python worker, so that words stay known from task to task."""
    return PieceCounter(model)


def token_counts(
    docs: DataFrame, model_path: str, limit: int = 4096, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Bytes and tokens of every whole text, as the sentencepiece model at ``model_path`` counts them.

    Columns: ``id_col``, ``n_bytes`` (UTF-8), ``n_tokens`` without begin and end
    tokens, and ``over_limit``, true above ``limit`` tokens.  The driver reads the
    model file and sends it to the tasks.

    A null text counts as empty: 0 bytes, 0 tokens.  Rows with repeated or null
    ids are counted like any other.  Other columns are ignored.
    """
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    key = docs.schema[id_col].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = piece_counter(model.value)
        for batch in batches:
            counts = counter.counts(batch.column("body"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("n_bytes"), pa.array(counts)], ["id", "n_bytes", "n_tokens"]
            )

    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("body")
    )
    counted = rows.mapInArrow(count, f"id {key}, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
