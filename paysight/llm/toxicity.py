"""Toxicity by a support vector machine over a string subsequence kernel.

Two strings are alike when they share subsequences of three characters, gaps
allowed within a span of eight; every character skipped halves the weight.  An
insult with inserted characters or marks between its letters stays close to the
plain one.  A Nystroem approximation over landmark strings makes the machine
linear, and because the kernel is a product over subsequences, the trained machine
folds into one table of subsequence weights: scoring a string costs the same
however many landmarks there are.

Labels belong to texts, strings are learned from them: those that are much likelier
in toxic than in clean texts, counted by their different surroundings.  Each string is
judged by its own counts, so a rare language's insults are learned beside common ones.
Equal strings are alike beyond their subsequences: a learned insult always counts as
strong, and a word known from clean texts never does, however close it is to an insult.
A text is as toxic as its strings; a logistic curve over the strongest string, the sum
of all strong ones and the sum expected in a clean text of its length gives the score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysight.llm.words import in_slices, mix64, split_words
from paysight.session import materialize

#: Most labelled texts of either class that the machine learns from.
TEXTS_PER_CLASS = 4000
CLEAN_STRINGS, LANDMARKS = 2000, 200
#: A toxic string is at least so many times likelier in toxic texts, and its counts are
#: exp(EVIDENCE) times likelier than they would be if it were as common in clean ones.
LIKELIER, EVIDENCE = 4, 8
#: Rounds that add the clean strings scored worst, and how many strings each adds.
HARD_ROUNDS, HARD_STRINGS = 3, 1000
SPAN, DECAY, SYMBOLS = 8, 0.5, 64
_PAIRS = [(j, k) for k in range(2, SPAN) for j in range(1, k)]


def _symbols() -> np.ndarray:
    """Bytes as one of 64 symbols: letters and digits are their own, other bytes share the rest."""
    table = 37 + np.arange(256) % (SYMBOLS - 37)
    for i, c in enumerate("abcdefghijklmnopqrstuvwxyz0123456789"):
        table[ord(c)] = table[ord(c.upper())] = 1 + i
    table[0] = 0  # where a string begins
    return table.astype(np.int32)


class Strings:
    """The subsequences of many strings, laid out so that one weight table scores them all."""

    def __init__(self, strings: list[str]):
        raw = [b"\0" + s.encode() for s in strings]
        size = np.fromiter(map(len, raw), np.int64, len(raw))
        self.codes = _symbols()[np.frombuffer(b"".join(raw), np.uint8)]
        self.starts, self.size = np.cumsum(size) - size, size
        left = np.repeat(self.starts + size, size) - np.arange(len(self.codes))
        self.first = [np.flatnonzero(left > k) for k in range(SPAN)]
        weight = np.array([sum(DECAY ** (2 * (k - 2)) for _, k in _PAIRS if k < n) for n in range(SPAN + 1)])
        self.norm = np.sqrt(np.maximum(self._each(weight[np.minimum(left, SPAN)]), 1e-9))

    def _each(self, values: np.ndarray) -> np.ndarray:
        so_far = np.concatenate([[0.0], np.cumsum(values)])
        return so_far[self.starts + self.size] - so_far[self.starts]

    def subsequences(self) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Places of first characters, the subsequences that start there, and their weight."""
        c = self.codes
        for j, k in _PAIRS:
            i = self.first[k]
            yield i, (c[i] * SYMBOLS + c[i + j]) * SYMBOLS + c[i + k], DECAY ** (k - 2)

    def scores(self, table: np.ndarray, subsequences: list | None = None) -> np.ndarray:
        """Every string's score; ``subsequences`` may be listed once for many tables."""
        total = np.zeros(len(self.codes))
        for i, found, weight in subsequences or self.subsequences():
            total[i] += weight * table[found]
        return self._each(total) / self.norm

    def table(self, weights: np.ndarray) -> np.ndarray:
        """The subsequence table whose scores are the weighted sum of kernels with these strings."""
        out = np.zeros(SYMBOLS**3)
        own = np.repeat(weights / self.norm, self.size)
        for i, found, weight in self.subsequences():
            out += np.bincount(found, weight * own[i], len(out))
        return out


def train_strings(toxic: list[str], clean: list[str], landmarks: int = LANDMARKS, cost: float = 10.0) -> tuple[np.ndarray, float]:
    """Fit the machine on strings; gives its subsequence table and its offset.

    Every string also counts with a mark between its letters and with one
    character inserted, so that the machine sees such disguises on both sides.
    """
    random = np.random.default_rng(11)

    def disguised(strings: list[str]) -> list[str]:
        more = [random.choice(list(".-*_")).join(s) for s in strings]
        for s in strings:
            at = random.integers(1, max(2, len(s)))
            more.append(s[:at] + random.choice(list("abcdefghijklmnopqrstuvwxyz*.-")) + s[at:])
        return strings + more

    # Evenly over all toxic strings: in alphabetical order every stem keeps some.
    chosen = sorted(toxic)[:: -(-len(toxic) // (landmarks * 2 // 3))]
    chosen += clean[: landmarks - len(chosen)]
    strings = Strings(disguised(toxic) + disguised(clean))
    y = np.concatenate([np.ones(3 * len(toxic)), -np.ones(3 * len(clean))])
    one = Strings(chosen)
    unit = np.eye(len(chosen))
    tables, listed = (one.table(row) for row in unit), list(strings.subsequences())
    kernels = [(strings.scores(t, listed), one.scores(t)) for t in tables]
    values, vectors = np.linalg.eigh(np.array([k for _, k in kernels]))
    root = vectors / np.sqrt(np.maximum(values, 1e-3)) @ vectors.T
    z = np.column_stack([np.array([k for k, _ in kernels]).T @ root, np.ones(len(y))])
    balance = cost * np.where(y > 0, len(y) / max(1, 2 * (y > 0).sum()), len(y) / max(1, 2 * (y < 0).sum()))
    w = np.zeros(z.shape[1])
    ridge = np.diag([*np.ones(len(w) - 1), 1e-3])
    for _ in range(30):  # Newton steps on the squared hinge loss settle in a few rounds
        active = y * (z @ w) < 1
        za = z[active] * balance[active, None]
        new = np.linalg.solve(ridge + z[active].T @ za, za.T @ y[active])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return one.table(root @ w[:-1]).astype(np.float32), float(w[-1])


def text_strength(texts: pa.Array, table: np.ndarray, offset: float, toxic: list[str], clean: list[str]) -> np.ndarray:
    """Three numbers for every text: its strongest string, the sum of its strong strings, each at most 1, and its words.

    Strings listed in ``toxic`` score at least 1, those in ``clean`` at most 0.
    """
    words = split_words(texts, lower=True)
    each = Strings(words.distinct).scores(table) + offset if words.distinct else np.zeros(0)
    distinct = pa.array(words.distinct, pa.string())
    for known, limit, value in ((toxic, np.maximum, 1.0), (clean, np.minimum, 0.0)):
        at = pc.is_in(distinct, pa.array(known, pa.string())).to_numpy(zero_copy_only=False)
        each[at] = limit(each[at], value)
    n = np.diff(words.bounds)
    values = each[words.index]
    most = np.full(len(n), -1.0)
    if len(values):
        most[n > 0] = np.maximum(np.maximum.reduceat(values, words.bounds[:-1][n > 0]), -1.0)
    so_far = np.concatenate([[0.0], np.cumsum(np.clip(2 * values - 1, 0, 1))])
    return np.column_stack([np.minimum(most, 2.0), np.maximum(np.diff(so_far[words.bounds]), 0), n])


def _evidence(all_bad: int, all_good: int) -> Column:
    """How much better a word's own share of toxic surroundings explains its counts than the share of all words does."""
    total = F.col("bad") + F.col("good")
    parts = [
        F.when(F.col(own) > 0, F.col(own) * F.log(F.col(own) * (all_bad + all_good) / (total * max(1, every)))).otherwise(0.0)
        for own, every in (("bad", all_bad), ("good", all_good))
    ]
    return parts[0] + parts[1]


def _scored(words: DataFrame, table: np.ndarray) -> DataFrame:
    """The words with the scores that a subsequence table gives them."""
    shared = words.sparkSession.sparkContext.broadcast(table)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                scores = Strings(batch.column("word").to_pylist()).scores(shared.value)
                yield pa.RecordBatch.from_arrays([batch.column("word"), pa.array(scores)], ["word", "score"])

    return words.select("word").mapInArrow(score, "word string, score double")


def _curve(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a logistic curve, by Newton steps with a small penalty."""
    z, w = np.column_stack([x, np.ones(len(x))]), np.zeros(x.shape[1] + 1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        slope = z.T @ (y - p) - 1e-2 * w
        w = w + np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + 1e-2 * np.eye(len(w)), slope)
    return w


def toxicity_scores(
    docs: DataFrame,
    labels: DataFrame,
    held_out: str = "false",
    threshold: float = 0.5,
    texts_per_class: int = TEXTS_PER_CLASS,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> DataFrame:
    """Score every whole text of ``docs`` for toxicity as ``labels`` marks it.

    The machine learns from at most ``texts_per_class`` labelled texts of either
    class, picked by a hash of the id.  ``held_out`` is a SQL condition on the id
    column; labels of such rows are never used.  Columns: ``id_col``,
    ``held_out``, ``score`` from 0 to 1 and ``predicted``, 1 from ``threshold`` on.

    A null text counts as empty, and an empty text scores like one without any
    toxic string.  Rows that repeat an id are scored one by one; null labels and
    labels of unknown ids are not used.  Without labels of both classes every
    score is the share of toxic labels, or 0 without any.
    """
    spark = docs.sparkSession
    key = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("body"))
    marked = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull() & ~F.expr(held_out)).select(
        F.col(id_col).alias("id"), (F.col(label_col) == 1).alias("toxic")
    )
    picked = [marked.where(F.col("toxic") == t).orderBy(F.xxhash64("id"), "id").limit(texts_per_class) for t in (True, False)]
    # At most twice texts_per_class ids.
    sample = rows.join(F.broadcast(picked[0].unionByName(picked[1])), "id")

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = split_words(batch.column("body"), lower=True)
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False)[words.texts()]
            hashes = words.hashes()
            around = mix64(np.roll(hashes, 1)) ^ hashes
            _, first = np.unique(around + toxic.astype(np.uint64), return_index=True)
            own = pa.array(words.distinct, pa.string()).take(pa.array(words.index[first]))
            columns = [own, pa.array(around[first].view(np.int64)), pa.array(toxic[first])]
            yield pa.RecordBatch.from_arrays(columns, ["word", "around", "toxic"])

    # A word that only comes back with its neighbour belongs to a copied passage, so it counts once.
    pairs = sample.mapInArrow(surroundings, "word string, around long, toxic boolean").groupBy("word", "around")
    counted = pairs.agg(F.max("toxic").alias("bad"), F.min("toxic").alias("only_bad")).groupBy("word")
    words = counted.agg(
        F.sum(F.col("bad").cast("int")).alias("bad"), F.sum((~F.col("only_bad")).cast("int")).alias("good")
    ).where(F.length("word").between(1, 40))
    words = materialize(words)
    all_bad, all_good = (n or 0 for n in words.agg(F.sum("bad"), F.sum("good")).first())
    likelier = F.col("bad") * all_good >= LIKELIER * F.col("good") * all_bad
    toxic = [row.word for row in words.where(likelier & (_evidence(all_bad, all_good) >= EVIDENCE)).orderBy("word").collect()]
    harmless = words.where((F.col("good") > 0) & ~likelier)
    clean = [row.word for row in harmless.orderBy(F.xxhash64("word"), "word").limit(CLEAN_STRINGS).collect()]
    share = marked.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    table, offset, spared = np.zeros(SYMBOLS**3, np.float32), 0.0, []
    if toxic and clean:
        table, offset = train_strings(toxic, clean)
        for _ in range(HARD_ROUNDS):
            hardest = _scored(harmless, table).orderBy(F.desc("score"), "word").limit(HARD_STRINGS).collect()
            clean = list(dict.fromkeys(clean + [row.word for row in hardest]))
            table, offset = train_strings(toxic, clean)
        # A single use in a clean text may be chance.
        spared = [row.word for row in _scored(harmless.where("good > 1"), table).where(F.col("score") > -offset).collect()]
    shared = spark.sparkContext.broadcast(table)

    def strength(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = in_slices(lambda texts: text_strength(texts, shared.value, offset, toxic, spared), batch.column("body"))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, x.T.copy())], ["id", "most", "sum", "words"])

    numbers = "most double, sum double, words double"
    known = sample.select(F.col("toxic").alias("id"), "body").mapInArrow(strength, f"id boolean, {numbers}").collect()
    y, x = np.array([row[0] for row in known], float), np.array([row[1:] for row in known]).reshape(-1, 3)
    # What a clean text's strong strings add up to for each of its words.
    usual = float(x[y == 0, 1].sum() / max(1.0, x[y == 0, 2].sum()))
    if 0 < y.sum() < len(y):
        curve = _curve(np.column_stack([x[:, 0], np.log1p(x[:, 1]), np.log1p(usual * x[:, 2])]), y)
    else:
        curve = np.array([0.0, 0.0, 0.0, np.log((share + 1e-9) / (1 - share + 1e-9))])

    scored = rows.mapInArrow(strength, f"id {key}, {numbers}")
    terms = [F.col("most"), F.log1p("sum"), F.log1p(usual * F.col("words")), F.lit(1.0)]
    score = 1 / (1 + F.exp(-sum(float(weight) * term for weight, term in zip(curve, terms))))
    return scored.select(F.col("id").alias(id_col), score.alias("score")).select(
        id_col,
        F.coalesce(F.expr(held_out), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
