"""Gap-based sessions without one task per group.

A session is a maximal run of events in which each event follows the previous
one by at most ``gap_ms``.  Events are bucketed by ``gap_ms``: inside one
bucket consecutive events are less than ``gap_ms`` apart, so sessions can only
break between consecutive non-empty buckets.  The per-bucket (min, max) table
grows with the time span, not the rows; the session starts are found on it and
joined back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysight.functions import timecols as tc


def sessionize(df: DataFrame, by: Sequence[str], ts_ms: str, gap_ms: int, out: str = "session_start_ms") -> DataFrame:
    """Add ``out``: the epoch ms of the first event of the row's session."""
    by = list(by)
    rows = df.withColumn("__bucket", tc.floor_to(ts_ms, gap_ms))
    buckets = rows.groupBy(*by, "__bucket").agg(F.min(ts_ms).alias("__lo"), F.max(ts_ms).alias("__hi"))
    w = Window.partitionBy(*by).orderBy("__bucket")
    starts = (
        buckets.withColumn("__prev_hi", F.lag("__hi").over(w))
        .withColumn(
            "__start",
            F.when(F.col("__prev_hi").isNull() | (F.col("__lo") - F.col("__prev_hi") > gap_ms), F.col("__lo")),
        )
        .withColumn(out, F.max("__start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .select(*by, "__bucket", out)
    )
    return rows.join(starts, on=[*by, "__bucket"], how="inner").drop("__bucket")
