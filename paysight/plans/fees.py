"""Keyed five-minute fee windows, running fee totals and count-or-timeout snapshots."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysight.functions import timecols as tc
from paysight.operators.running import running_aggregate

WINDOW_MS = 300_000
# Lines per chunk of a running fee total; a chunk is a line_no range, so it is bounded.
LINE_CHUNK = 100_000


def with_window(events: DataFrame, window_ms: int = WINDOW_MS) -> DataFrame:
    """Add the epoch-aligned window of each event: ``__ws`` (ms) and ``window_start``."""
    ws = tc.floor_to("time", window_ms)
    return events.withColumn("__ws", ws).withColumn("window_start", tc.instant(ws))


def keyed_window_sum(events: DataFrame, window_ms: int = WINDOW_MS) -> DataFrame:
    """Per (id, window): fee total, events, and the time of the first-arrived event."""
    w = with_window(events, window_ms)
    agg = w.groupBy("id", "__ws").agg(
        F.sum(F.col("fee").cast("bigint")).alias("fee_sum"),
        F.count("*").cast("bigint").alias("events"),
        F.min_by("time", "line_no").alias("first_time"),
    )
    return agg.select(
        "id",
        tc.instant("__ws").alias("window_start"),
        tc.instant(F.try_add("__ws", F.lit(window_ms))).alias("window_end"),
        "fee_sum",
        "events",
        "first_time",
    )


def running_window_sum(events: DataFrame, window_ms: int = WINDOW_MS) -> DataFrame:
    """Each event with its (id, window) fee total so far in line order."""
    w = with_window(events, window_ms).select("line_no", "id", "__ws", F.col("fee").cast("bigint").alias("__fee"))
    out = running_aggregate(
        w, ["id", "__ws"], ["line_no"], {"running_fee": ("sum", "__fee")}, F.floor(F.col("line_no") / LINE_CHUNK)
    )
    return out.select("line_no", "id", tc.instant("__ws").alias("window_start"), F.col("running_fee").cast("bigint").alias("running_fee"))


def running_keyed_sum(events: DataFrame) -> DataFrame:
    """Each event with its id's fee total so far in line order, no window."""
    w = events.select("line_no", "id", F.col("fee").cast("bigint").alias("__fee"))
    out = running_aggregate(
        w, ["id"], ["line_no"], {"running_fee": ("sum", "__fee")}, F.floor(F.col("line_no") / LINE_CHUNK)
    )
    return out.select("line_no", "id", F.col("running_fee").cast("bigint").alias("running_fee"))


SNAPSHOT_SCHEMA = "id int, __ws bigint, at_line bigint, cause string, running_fee bigint"


def _snapshots(size: int, interval_ms: int):
    """Fold rows sorted by id, window and line; a window's state is a few numbers, whatever its length."""

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key = last_line = deadline = None
        pending = total = 0
        out: list[tuple] = []

        def close() -> None:
            if deadline is not None:
                out.append((*key, last_line, "timeout", total))
            if key is not None:
                out.append((*key, last_line, "final", total))

        def taken() -> pd.DataFrame:
            rows = pd.DataFrame(out, columns=["id", "__ws", "at_line", "cause", "running_fee"])
            out.clear()
            return rows

        for batch in batches:
            columns = [batch[c].tolist() for c in ("id", "__ws", "line_no", "fee", "__received_ms")]
            for own_id, window, line_no, fee, received in zip(*columns):
                if (own_id, window) != key:
                    close()
                    key, deadline, pending, total = (own_id, window), None, 0, 0
                if deadline is not None and received >= deadline:
                    out.append((*key, last_line, "timeout", total))
                    pending, deadline = 0, None
                total += fee
                last_line = line_no
                pending += 1
                if deadline is None:
                    deadline = received + interval_ms
                if pending == size:
                    out.append((*key, last_line, "count", total))
                    pending, deadline = 0, None
            yield taken()
        close()
        yield taken()

    return fold


def count_or_timeout_snapshots(
    parsed: DataFrame, size: int = 3, interval_ms: int = 60_000, window_ms: int = WINDOW_MS
) -> DataFrame:
    """Snapshots of each (id, window) total every ``size`` events, when a pending event
    has waited ``interval_ms`` of processing time (``received_at``), and at window close.

    ``parsed`` are parsed fee lines.  Each task reads its windows in line order and
    keeps the state of one at a time.
    """
    events = with_window(parsed.where(F.col("reason").isNull()), window_ms).select(
        "id", "__ws", "line_no", "fee", tc.epoch_ms("received_at").alias("__received_ms")
    )
    ordered = events.repartition("id", "__ws").sortWithinPartitions("id", "__ws", "line_no")
    found = ordered.mapInPandas(_snapshots(size, interval_ms), SNAPSHOT_SCHEMA)
    return found.select("id", tc.instant("__ws").alias("window_start"), "at_line", "cause", "running_fee")


# Cross-check statements in DuckDB SQL over the view ``fee_lines``.
FEE_EVENTS_SQL_CTES = """
WITH parts AS (
  SELECT line_no, value, string_split(value, ',') AS f FROM fee_lines
),
fields AS (
  SELECT line_no, len(f) AS n,
    trim(f[1], ' ' || chr(9) || chr(13)) AS a, trim(f[2], ' ' || chr(9) || chr(13)) AS b,
    trim(f[3], ' ' || chr(9) || chr(13)) AS c
  FROM parts
),
events AS (
  SELECT line_no,
    CASE WHEN regexp_full_match(a, '-?[0-9]+') THEN TRY_CAST(a AS INTEGER) END AS id,
    CASE WHEN regexp_full_match(b, '-?[0-9]+') THEN TRY_CAST(b AS BIGINT) END AS time,
    CASE WHEN regexp_full_match(c, '-?[0-9]+') THEN TRY_CAST(c AS INTEGER) END AS fee
  FROM fields WHERE n >= 3
)
"""

DELIMITED_INGEST_SQL = FEE_EVENTS_SQL_CTES + """
SELECT line_no, id, time, fee FROM events WHERE id IS NOT NULL AND time IS NOT NULL AND fee IS NOT NULL
"""

KEYED_WINDOW_SUM_SQL = FEE_EVENTS_SQL_CTES + """
SELECT id, epoch_ms(time - (((time % 300000) + 300000) % 300000)) AS window_start,
       epoch_ms(time - (((time % 300000) + 300000) % 300000) + 300000) AS window_end,
       sum(CAST(fee AS BIGINT)) AS fee_sum, count(*) AS events, arg_min(time, line_no) AS first_time
FROM events WHERE id IS NOT NULL AND time IS NOT NULL AND fee IS NOT NULL GROUP BY ALL
"""

RUNNING_KEYED_SUM_SQL = FEE_EVENTS_SQL_CTES + """
SELECT line_no, id, sum(CAST(fee AS BIGINT)) OVER (PARTITION BY id ORDER BY line_no) AS running_fee
FROM events WHERE id IS NOT NULL AND time IS NOT NULL AND fee IS NOT NULL
"""

RUNNING_WINDOW_SUM_SQL = FEE_EVENTS_SQL_CTES + """
SELECT line_no, id, epoch_ms(time - (((time % 300000) + 300000) % 300000)) AS window_start,
       sum(CAST(fee AS BIGINT)) OVER (PARTITION BY id, time - (((time % 300000) + 300000) % 300000)
                                      ORDER BY line_no) AS running_fee
FROM events WHERE id IS NOT NULL AND time IS NOT NULL AND fee IS NOT NULL
"""
