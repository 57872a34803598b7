"""Hard negatives for contrastive training: rows that score near a positive but have another label.

Anchors are dealt into spanning trees whose edges join near anchors.  For a row c and an
anchor a below its parent p, the inner products differ by at most |a - p| * |c|, so scores
known at the parent bound those of its children, down the tree.  Only rows whose bounds
overlap what an anchor still looks for are scored.  Two passes over all rows find each
anchor's positives and then the negatives in the positives' score windows.

Scores are whole numbers: every component times ``scale`` is rounded down first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysight.session import materialize, run_dir

#: Anchors in a tree on average, and trees that one pass over the rows serves.
TREE_ANCHORS = 1024
TREES_AT_ONCE = 16
#: Rows scored at a time.
CHUNK = 4096
#: Scaled components end here, so that scores stay exact in floating point.
LARGEST = 1 << 20


class Tree(NamedTuple):
    """Anchors in an order in which every parent comes before its children; the first has none (-1)."""

    ids: np.ndarray
    labels: np.ndarray
    points: np.ndarray
    parents: np.ndarray
    edges: np.ndarray


def spanning_tree(ids: np.ndarray, labels: np.ndarray, points: np.ndarray) -> Tree:
    """The shortest tree over all points: the nearest point outside joins next."""
    n = len(ids)
    order, parents, edges = np.zeros(n, np.int64), np.full(n, -1), np.zeros(n)
    square = (points**2).sum(axis=1)
    nearest, distance, outside = np.full(n, -1), np.full(n, np.inf), np.ones(n, bool)
    new = 0
    for place in range(n):
        order[place], parents[place], outside[new] = new, nearest[new], False
        edges[place] = distance[new] if place else 0.0
        apart = np.maximum(square + square[new] - 2 * (points @ points[new]), 0)
        closer = outside & (apart < distance)
        distance[closer], nearest[closer] = apart[closer], place
        new = int(np.argmin(np.where(outside, distance, np.inf)))
    return Tree(ids[order], labels[order], points[order], parents, np.sqrt(edges))


def climb(tree: Tree, points: np.ndarray, wanted: Callable) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each anchor, the rows that ``wanted(anchor, low, high)`` chooses by their score bounds, and their scores."""
    norms = np.sqrt((points**2).sum(axis=1))
    low, high = np.empty((2, len(tree.ids), len(points)))
    for a, parent in enumerate(tree.parents):
        # Half a point covers what rounding adds to a bound.
        if parent < 0:
            low[a], high[a], rows = -np.inf, np.inf, np.arange(len(points))
        else:
            reach = tree.edges[a] * norms + 0.5
            low[a], high[a] = low[parent] - reach, high[parent] + reach
            rows = np.flatnonzero(wanted(a, low[a], high[a]))
        scores = points[rows] @ tree.points[a]
        low[a, rows] = high[a, rows] = scores
        yield a, rows, scores


def best(scores: np.ndarray, ids: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` highest scores with their ids, ties by smaller id; repeated rows count once."""
    if len(scores) > 4 * count:
        near = scores >= np.partition(scores, -2 * count)[-2 * count]
        if len(np.unique(ids[near])) >= count:
            scores, ids = scores[near], ids[near]
    order = np.lexsort((ids, -scores))
    scores, ids = scores[order], ids[order]
    new = np.concatenate([[True], (np.diff(scores) != 0) | (np.diff(ids) != 0)])[: len(ids)]
    return scores[new][:count], ids[new][:count]


def _matrix(vectors: pa.Array, scale: int, width: int) -> np.ndarray:
    """Scaled vectors as rows of whole numbers; shorter ones end in zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    values = np.asarray(vectors.flatten(), np.float64)
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < lengths[:, None]] = np.clip(np.floor(values * scale), -LARGEST, LARGEST)
    return out


def _chunks(batches: Iterator[pa.RecordBatch], scale: int, width: int) -> Iterator[tuple[np.ndarray, ...]]:
    for batch in batches:
        for first in range(0, batch.num_rows, CHUNK):
            part = batch.slice(first, CHUNK)
            yield part["id"].to_numpy(), part["label"].to_numpy(), _matrix(part["vector"], scale, width)


def _positives(trees: list[Tree], count: int, scale: int, width: int) -> Callable:
    """Each task's best rows of an anchor's own label."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [[(np.zeros(0), np.zeros(0, np.int64))] * len(t.ids) for t in trees]
        for ids, labels, points in _chunks(batches, scale, width):
            for tree, found in zip(trees, held):

                def wanted(a: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
                    scores = found[a][0]
                    near = labels == tree.labels[a]
                    return near & (high >= scores[-1]) if len(scores) == count else near

                for a, rows, scores in climb(tree, points, wanted):
                    own = (labels[rows] == tree.labels[a]) & (ids[rows] != tree.ids[a])
                    if own.any():
                        both = np.concatenate([found[a][0], scores[own]]), np.concatenate([found[a][1], ids[rows[own]]])
                        found[a] = best(*both, count)
        for tree, found in zip(trees, held):
            for anchor, (scores, ids) in zip(tree.ids, found):
                if len(ids):
                    yield pa.record_batch(
                        [pa.array(np.full(len(ids), anchor)), pa.array(ids), pa.array(scores.astype(np.int64))],
                        names=["anchor_id", "positive_id", "positive_score"],
                    )

    return search


def _negatives(
    trees: list[Tree], positives: dict[int, list[tuple[int, int]]], count: int, window: tuple[int, int], scale: int, width: int
) -> Callable:
    """Each task's best rows of other labels within the score window of every positive."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # For each positive: its id and score, the window's ends, and the best scores and ids so far.
        held = [
            [
                [
                    [p, s, -(-window[0] * s // 100), window[1] * s // 100, np.zeros(0), np.zeros(0, np.int64)]
                    for p, s in positives.get(int(anchor), ())
                    if window[0] * s <= window[1] * s
                ]
                for anchor in tree.ids
            ]
            for tree in trees
        ]
        for ids, labels, points in _chunks(batches, scale, width):
            for tree, found in zip(trees, held):

                def wanted(a: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
                    if not found[a]:
                        return np.zeros(len(low), bool)
                    least = min(f[4][-1] if len(f[4]) == count else f[2] for f in found[a])
                    return (labels != tree.labels[a]) & (high >= least) & (low <= max(f[3] for f in found[a]))

                for a, rows, scores in climb(tree, points, wanted):
                    other = labels[rows] != tree.labels[a]
                    rows, scores = rows[other], scores[other]
                    for f in found[a]:
                        inside = (scores >= (f[4][-1] if len(f[4]) == count else f[2])) & (scores <= f[3])
                        if inside.any():
                            both = np.concatenate([f[4], scores[inside]]), np.concatenate([f[5], ids[rows[inside]]])
                            f[4], f[5] = best(*both, count)
        for tree, found in zip(trees, held):
            rows = [(a, *f[:2], f[5], f[4]) for a, each in zip(tree.ids, found) for f in each if len(f[5])]
            if rows:
                sizes = [len(r[3]) for r in rows]
                yield pa.record_batch(
                    [
                        *[pa.array(np.repeat(np.array([r[c] for r in rows], np.int64), sizes)) for c in range(3)],
                        pa.array(np.concatenate([r[3] for r in rows])),
                        pa.array(np.concatenate([r[4] for r in rows]).astype(np.int64)),
                    ],
                    names=["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"],
                )

    return search


def _anchor_trees(anchors: DataFrame, scale: int, width: int) -> tuple[DataFrame, int]:
    """Anchors dealt into trees by a hash, each built in a task of its own; and how many trees there are."""
    one_each = anchors.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    trees = one_each.count() // TREE_ANCHORS + 1

    def grow(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        points = _matrix(table["vector"].combine_chunks(), scale, width)
        tree = spanning_tree(table["id"].to_numpy(), table["label"].to_numpy(), points)
        return pa.table({"tree": table["tree"][:1], **{name: [column.tobytes()] for name, column in tree._asdict().items()}})

    dealt = one_each.withColumn("tree", F.pmod(F.xxhash64("id"), F.lit(trees)))
    schema = "tree long, ids binary, labels binary, points binary, parents binary, edges binary"
    return materialize(dealt.groupBy("tree").applyInArrow(grow, schema)), trees


def _read_trees(grown: DataFrame, first: int, width: int) -> list[Tree]:
    """``TREES_AT_ONCE`` trees from ``first`` on."""
    rows = grown.where(F.col("tree").between(first, first + TREES_AT_ONCE - 1)).collect()
    return [
        Tree(
            np.frombuffer(r.ids, np.int64),
            np.frombuffer(r.labels, np.int64),
            np.frombuffer(r.points, np.float64).reshape(-1, width),
            np.frombuffer(r.parents, np.int64),
            np.frombuffer(r.edges, np.float64),
        )
        for r in rows
    ]


def _ranked(found: DataFrame, by: list[str], score: str, name: str, count: int) -> DataFrame:
    """The first ``count`` rows of each group over what all tasks found; a repeated row counts once."""
    order = Window.partitionBy("anchor_id").orderBy(*by, F.desc(score), name)
    groups = Window.partitionBy("anchor_id", *by).orderBy(F.desc(score), name)
    again = F.lag(F.struct(*by, score, name)).over(order).eqNullSafe(F.struct(*by, score, name))
    once = found.withColumn("again", again).where("not again").drop("again")
    return once.withColumn("rank", F.row_number().over(groups)).where(F.col("rank") <= count)


def hard_negatives(
    spark: SparkSession,
    vectors: DataFrame,
    is_anchor: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
    scale: int = 256,
) -> DataFrame:
    """The hardest negatives for every anchor and each of its best positives.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.  ``is_anchor`` selects the anchors.  An anchor's
    positives are the ``positives`` rows of its label with the highest inner product, itself
    left out; negatives have another label and a score from ``window[0]`` to ``window[1]``
    percent of the positive's.  Higher scores come first, ties by smaller id.

    Rows without an id, a label or a vector, or with a null or non-finite component, take no
    part.  Vectors shorter than the longest one end in zeros.  Repeated rows count once; an
    anchor id with several rows takes the smallest by label and vector.  Anchors without
    positives, and positives without negatives, give no rows.

    Anchors are searched ``TREES_AT_ONCE`` trees at a time, against all rows.
    """
    odd = F.exists(F.col(vector_col), lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    rows = (
        vectors.withColumn("is_anchor", is_anchor)
        .where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & ~odd)
        .select(
            F.col(id_col).cast("long").alias("id"),
            F.col(label_col).cast("long").alias("label"),
            F.col(vector_col).alias("vector"),
            F.coalesce("is_anchor", F.lit(False)).alias("is_anchor"),
        )
    )
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    grown, trees = _anchor_trees(rows.where("is_anchor").drop("is_anchor"), scale, width)
    # Every task keeps its best rows for all anchors at hand, so rows are read by as many tasks as run at once.
    rows = rows.drop("is_anchor").coalesce(max(1, spark.sparkContext.defaultParallelism))
    folder = run_dir(spark, "hard-negatives")
    for first in range(0, trees, TREES_AT_ONCE):
        group = _read_trees(grown, first, width)
        found = rows.mapInArrow(
            _positives(group, positives, scale, width), "anchor_id long, positive_id long, positive_score long"
        )
        own: dict[int, list[tuple[int, int]]] = {}
        for r in _ranked(found, [], "positive_score", "positive_id", positives).collect():
            own.setdefault(r.anchor_id, []).append((r.positive_id, r.positive_score))
        found = rows.mapInArrow(
            _negatives(group, own, negatives, window, scale, width),
            "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long",
        )
        ranked = _ranked(found, ["positive_id", "positive_score"], "negative_score", "negative_id", negatives)
        ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").write.parquet(
            f"{folder}/trees={first}"
        )
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    return spark.read.schema(schema).parquet(f"{folder}/*")
