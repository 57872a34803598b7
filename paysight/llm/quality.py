"""Document quality from character and word statistics.

One pass turns each whole text into a few statistics, a table far smaller than the
texts.  Random Fourier features of the standardised statistics approximate a
Gaussian kernel; every partition of the labelled rows sums its share of the
normal equations, the sums are added up in Spark, and the driver solves one small
system for the ridge weights.  Raw scores become probabilities by isotonic
regression over score bins counted in Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysight.llm.words import give_back_memory, in_slices, split_words
from paysight.session import materialize

STATISTICS = (
    "upper case among letters",
    "digits",
    "letters beyond ASCII",
    "commas and points",
    "exclamation and question marks",
    "other marks",
    "line feeds",
    "characters per word",
    "log of words",
    "distinct among words",
    "words equal to the one before",
)
BINS = 1000


def text_statistics(texts: pa.Array) -> np.ndarray:
    """A row of ``STATISTICS`` for every text; an empty text gives zeros."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    kind = np.zeros(256, np.uint8)
    kind[33:127] = 5
    for characters, k in (("ABCDEFGHIJKLMNOPQRSTUVWXYZ", 1), ("abcdefghijklmnopqrstuvwxyz", 2), ("0123456789", 3)):
        kind[list(characters.encode())] = k
    kind[192:] = 4  # the first byte of a longer character
    kind[list(b".,;:'\"-")] = 6
    kind[list(b"!?")] = 7
    kind[10] = 8
    kinds = kind[data]
    count = {}
    for k in range(1, 9):
        so_far = np.concatenate([[0], np.cumsum(kinds == k, dtype=np.int64)])
        count[k] = np.diff(so_far[offsets])
    words = split_words(texts)
    n, own = np.diff(words.bounds), words.texts()
    several = np.maximum(n, 1)
    size = np.maximum(np.diff(offsets), 1)
    pairs = np.unique(own * (len(words.distinct) + 1) + words.index)
    distinct = np.bincount(pairs // (len(words.distinct) + 1), minlength=len(n))
    again = (words.index[1:] == words.index[:-1]) & (own[1:] == own[:-1])
    repeats = np.bincount(own[1:][again], minlength=len(n))
    letters = np.maximum(count[1] + count[2] + count[4], 1)
    marks = [count[k] / several for k in (6, 7, 5)]
    columns = [count[1] / letters, count[3] / size, count[4] / letters, *marks, count[8] / several]
    columns += [np.minimum(np.diff(offsets) / several, 50), np.log1p(n), distinct / several, repeats / several]
    return np.column_stack(columns)


class QualityModel(NamedTuple):
    center: np.ndarray
    spread: np.ndarray
    waves: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    levels: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        scaled = np.clip((statistics - self.center) / self.spread, -8, 8)
        waves = np.cos(scaled @ self.waves + self.phases) * np.sqrt(2 / len(self.phases))
        return np.column_stack([waves, np.ones(len(scaled))])

    def bins(self, statistics: np.ndarray) -> np.ndarray:
        """Raw scores from -0.5 to 1.5 in equal bins."""
        raw = self.features(statistics) @ self.weights
        return np.clip((raw + 0.5) / 2 * BINS, 0, BINS - 1).astype(np.int64)


def isotonic(total: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """The rising sequence of shares closest to ``ones / total``, by pooling neighbours that fall.

    Bins without rows take values between those of the nearest bins with rows.
    """
    pools: list[list[float]] = []
    for place in np.flatnonzero(total):
        pools.append([total[place], ones[place], place, place])
        while len(pools) > 1 and pools[-2][1] * pools[-1][0] >= pools[-1][1] * pools[-2][0]:
            n, one, _, last = pools.pop()
            pools[-1] = [pools[-1][0] + n, pools[-1][1] + one, pools[-1][2], last]
    if not pools:
        return np.full(len(total), 0.5)
    places = [x for p in pools for x in (p[2], p[3])]
    return np.interp(np.arange(len(total)), places, [p[1] / p[0] for p in pools for _ in (0, 1)])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), len(STATISTICS))


def fit_quality(statistics: DataFrame, features: int = 256, width: float = 3.0, ridge: float = 1e-3) -> QualityModel:
    """Fit on all rows of ``statistics`` (array) and ``label`` (0 or 1).

    ``width`` is the kernel's width in standard deviations.  The driver receives
    ``features`` squared sums and ``BINS`` counts, whatever the number of rows.
    """
    k = len(STATISTICS)
    value = [F.col("statistics")[i] for i in range(k)]
    first = statistics.agg(*[f(v) for f in (F.avg, F.stddev_pop) for v in value]).first()
    numbers = np.array([x or 0.0 for x in first])
    random = np.random.default_rng(7)
    model = QualityModel(
        numbers[:k],
        np.maximum(numbers[k:], 1e-3),
        random.normal(0, 1 / width, (k, features)),
        random.uniform(0, 2 * np.pi, features),
        np.zeros(features + 1),
        np.zeros(BINS),
    )

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((features + 1, features + 2))
        for batch in batches:
            z = model.features(_matrix(batch.column("statistics")))
            total += z.T @ np.column_stack([z, batch.column("label").to_numpy()])
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total))), pa.array(list(total))], ["place", "sums"])

    def add(table: pa.Table) -> pa.Table:
        total = np.sum(table.column("sums").to_pylist(), axis=0)
        return pa.table({"place": table.column("place")[:1], "sums": pa.array([total])})

    schema = "place long, sums array<double>"
    summed = statistics.mapInArrow(sums, schema).groupBy("place").applyInArrow(add, schema)
    equations = np.array([row.sums for row in summed.orderBy("place").collect()]).reshape(-1, features + 2)
    if not len(equations) or not equations[-1, -2]:
        return model._replace(levels=np.full(BINS, 0.5))
    penalty = ridge * equations[-1, -2] * np.eye(features + 1)
    penalty[-1, -1] = 0
    model = model._replace(weights=np.linalg.solve(equations[:, :-1] + penalty, equations[:, -1]))

    def binned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = pa.array(model.bins(_matrix(batch.column("statistics"))))
            yield pa.RecordBatch.from_arrays([bins, batch.column("label")], ["bin", "label"])

    counts = np.zeros((BINS, 2))
    rows = statistics.mapInArrow(binned, "bin long, label double").groupBy("bin").agg(F.count("*"), F.sum("label"))
    for place, total, ones in rows.collect():
        counts[place] = total, ones
    return model._replace(levels=isotonic(counts[:, 0], counts[:, 1]))


def quality_scores(
    docs: DataFrame,
    labels: DataFrame,
    held_out: str = "false",
    threshold: float = 0.7,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> DataFrame:
    """Score every whole text of ``docs`` for quality as ``labels`` marks it.

    ``held_out`` is a SQL condition on the id column; labels of such rows are
    never used.  Columns: ``id_col``, ``held_out``, ``score`` from 0 to 1 and
    ``predicted``, 1 from ``threshold`` on.

    A null text counts as empty and gets the score that the model gives empty
    texts.  Rows that repeat an id are scored one by one; null labels and labels
    of unknown ids are not used.  Without any label every score is 0.5.
    """
    key = docs.schema[id_col].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array(in_slices(text_statistics, batch.column("body")).ravel())
            each = pa.ListArray.from_arrays(np.arange(batch.num_rows + 1, dtype=np.int32) * len(STATISTICS), values)
            yield pa.RecordBatch.from_arrays([batch.column("id"), each], ["id", "statistics"])
        give_back_memory()

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("body"))
    statistics = materialize(rows.mapInArrow(describe, f"id {key}, statistics array<double>"))
    marked = labels.where(F.col(label_col).isNotNull() & ~F.expr(held_out)).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")
    )
    model = fit_quality(statistics.join(marked, "id").select("statistics", "label"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.levels[model.bins(_matrix(batch.column("statistics")))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(scores)], ["id", "score"])

    scored = statistics.mapInArrow(score, f"id {key}, score double").withColumnRenamed("id", id_col)
    return scored.select(
        id_col,
        F.coalesce(F.expr(held_out), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
