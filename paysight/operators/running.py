"""Running (prefix) aggregates that scale past one task per group.

A plain ``sum(...).over(Window.partitionBy(k).orderBy(t))`` sends every row of
group ``k`` to one task.  When one group holds a large share of the data (one
day, one segment, or the whole stream for a global order), that task is the
job.  This operator splits the ordered rows of each group into chunks taken
from a key that rises with the order (an arrival second, a line number range),
and computes:

1. the running value inside each (group, chunk), in parallel;
2. one total per (group, chunk), a table that grows with the number of chunks
   (a time span), not with the rows;
3. the running total of earlier chunks per group, over this small table;

then adds 3 to 1.  ``sum``, ``max`` and ``min`` are associative, so the result equals
the single-window value exactly.  The input is read once and shuffled once, by (group,
chunk): steps 1 and 2 are fed by the same shuffle, and the totals join the rows where
they are.  A chunk holds what arrives in one time slice, bounded by the ingest rate
rather than by the table size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_AGG = {"sum": F.sum, "max": F.max, "min": F.min}


def _combine(fn: str, local: Column, carry: Column) -> Column:
    if fn == "sum":
        return F.coalesce(local, F.lit(0)) + F.coalesce(carry, F.lit(0))
    if fn == "max":
        return F.greatest(local, carry)
    return F.least(local, carry)


def running_aggregate(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    aggs: Mapping[str, tuple[str, str | Column]],
    chunk: Column,
    inclusive: bool = True,
) -> DataFrame:
    """Add running aggregates over ``order`` within each ``by`` group.

    ``aggs`` maps an output name to ``(fn, column)`` with ``fn`` in
    ``sum``/``max``/``min``.  ``chunk`` must not decrease along ``order``.
    ``inclusive=True`` covers every row up to and including the current row and
    its ties (rows equal in all ``order`` columns); ``inclusive=False`` covers
    the rows strictly before, and needs ``order`` to be unique within a group.
    Running sums over no rows are 0; max and min over no rows are null.

    Give ``df`` only the columns that the result is read for: where Spark can leave some
    out of the rows, it shuffles the totals' input on its own.
    """
    # As a struct, equal keys meet even where they are null.
    base = df.withColumn("__key", F.struct(*by, chunk.alias("chunk"))).repartition("__key")
    local_w = Window.partitionBy("__key").orderBy(*order)
    local_w = (
        local_w.rangeBetween(Window.unboundedPreceding, Window.currentRow)
        if inclusive
        else local_w.rowsBetween(Window.unboundedPreceding, -1)
    )
    local = base.select("*", *[_AGG[fn](col).over(local_w).alias(f"__loc_{name}") for name, (fn, col) in aggs.items()])
    # Spark runs the shuffle once for rows and totals as long as both read all its columns,
    # which the checksum makes the totals do.
    totals = base.groupBy("__key").agg(
        F.max(F.xxhash64(*base.columns)).alias("__read"),
        *[_AGG[fn](col).alias(f"__tot_{name}") for name, (fn, col) in aggs.items()],
    )
    groups = [F.col("__key")[c] for c in by]
    carry_w = Window.partitionBy(*groups).orderBy(F.col("__key.chunk")).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.where("__read is not null").select(
        "__key",
        *[_AGG[fn](f"__tot_{name}").over(carry_w).alias(f"__car_{name}") for name, (fn, _) in aggs.items()],
    )
    out = local.join(carry, "__key", "left").select(
        *df.columns,
        *[_combine(fn, F.col(f"__loc_{name}"), F.col(f"__car_{name}")).alias(name) for name, (fn, _) in aggs.items()],
    )
    return out
