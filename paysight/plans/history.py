"""Per-payment histories in arrival order, snapshots and sessions.

Arrival order is (timestamp, partition, offset); identical copies of one
message tie.  Every running value is computed with
:func:`paysight.operators.running.running_aggregate`, which splits each group
into arrival-minute chunks, so no day, segment or global order runs in a
single task.  Distinct counts so far are sums of first-arrival events: an
account adds one to its group at its earliest arrival.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysight.config import BOARD_KEYS, DEFAULT_RULES, MINUTE_MS, BoardRules
from paysight.functions import timecols as tc
from paysight.operators.running import running_aggregate
from paysight.operators.sessions import sessionize
from paysight.plans import routing
from paysight.sources import cdc

# Arrival-time width of one chunk of a running aggregate, in microseconds.
ARRIVAL_CHUNK_US = 60_000_000

ORDER = ["__t", "partition", "offset"]


def with_arrival_key(df: DataFrame) -> DataFrame:
    """Add ``__t``, the arrival instant in microseconds, the first arrival-order key."""
    return df.withColumn("__t", F.unix_micros("arrival_ts"))


def arrival_chunk(chunk_us: int = ARRIVAL_CHUNK_US) -> Column:
    return F.floor(F.col("__t") / F.lit(chunk_us))


def _first_arrivals(seg: DataFrame, weights: dict[str, Column]) -> DataFrame:
    """One event per (local_date, segment, account) at the account's earliest arrival, kind 0."""
    first = seg.groupBy("local_date", "segment", "acc_num").agg(F.min(F.struct(*ORDER)).alias("__k"))
    return first.select(
        "local_date",
        "segment",
        "acc_num",
        F.col("__k.__t").alias("__t"),
        F.col("__k.partition").alias("partition"),
        F.col("__k.offset").alias("offset"),
        F.lit(0).alias("__kind"),
        *[w.alias(name) for name, w in weights.items()],
    )


def _with_first_arrival_sums(
    seg: DataFrame,
    by: list[str],
    weights: dict[str, Column],
    extra: dict | None = None,
    chunk_us: int = ARRIVAL_CHUNK_US,
    unread: tuple[str, ...] = (),
    seen: DataFrame | None = None,
) -> DataFrame:
    """Each row of ``seg`` with running sums of first-arrival weights up to its arrival (ties included).

    Columns that the result is not read for are named in ``unread`` and left behind.
    """
    events = _first_arrivals(seg, weights)
    if seen is not None:
        events = events.join(seen, ["local_date", "segment", "acc_num"], "left_anti")
    rows = seg.select("*", F.lit(1).alias("__kind"), *[F.lit(0).alias(name) for name in weights])
    both = rows.unionByName(events, allowMissingColumns=True)
    aggs = {f"__sum_{name}": ("sum", name) for name in weights}
    aggs.update(extra or {})
    out = running_aggregate(both.drop(*unread), by, [*ORDER, "__kind"], aggs, arrival_chunk(chunk_us))
    return out.where(F.col("__kind") == 1)


def running_distinct(valid: DataFrame, rules: BoardRules = DEFAULT_RULES, chunk_us: int = ARRIVAL_CHUNK_US) -> DataFrame:
    """For each segment payment row, its (local_date, segment) distinct-account count so far."""
    return running_distinct_rows(with_arrival_key(routing.segment_payments(valid, rules)), chunk_us=chunk_us)


def running_distinct_rows(seg: DataFrame, chunk_us: int = ARRIVAL_CHUNK_US, seen: DataFrame | None = None) -> DataFrame:
    """As :func:`running_distinct`, for routed rows with ``__t``.  Accounts ``seen`` before add nothing."""
    seg = seg.select("partition", "offset", "arrival_ts", "local_date", "segment", "acc_num", "__t")
    out = _with_first_arrival_sums(seg, ["local_date", "segment"], {"__w": F.lit(1)}, chunk_us=chunk_us, seen=seen)
    return out.select(
        "partition",
        "offset",
        "arrival_ts",
        "local_date",
        "segment",
        "acc_num",
        F.col("__sum___w").cast("bigint").alias("n_so_far"),
        "__t",
    )


def _board_weights(rules: BoardRules) -> dict[str, Column]:
    return {f"__w_{seg}": F.when(F.col("segment") == F.lit(seg), 1).otherwise(0) for seg, _ in BOARD_KEYS}


def board_history(
    valid: DataFrame, rules: BoardRules = DEFAULT_RULES, with_last_canteen_time: bool = False, chunk_us: int = ARRIVAL_CHUNK_US
) -> DataFrame:
    """The dated board after each segment payment row, in arrival order."""
    used = ["partition", "offset", "arrival_ts", "local_date", "segment", "acc_num", "__t"]
    used += ["channel", "deal_time"] if with_last_canteen_time else []
    seg = with_arrival_key(routing.segment_payments(valid, rules)).select(*used)
    extra = {}
    if with_last_canteen_time:
        canteen_row = (F.col("__kind") == 1) & (F.col("channel") == F.lit("canteen"))
        extra["__last"] = ("max", F.when(canteen_row, F.struct(*ORDER, F.col("deal_time"))))
    out = _with_first_arrival_sums(seg, ["local_date"], _board_weights(rules), extra, chunk_us, unread=("acc_num",))
    cols = [
        "partition",
        "offset",
        "arrival_ts",
        "local_date",
        "segment",
        *[F.col(f"__sum___w_{seg}").cast("bigint").alias(key) for seg, key in BOARD_KEYS],
    ]
    if with_last_canteen_time:
        cols.append(F.col("__last.deal_time").alias("last_canteen_time"))
    return out.select(*cols)


def board_history_reset(valid: DataFrame, rules: BoardRules = DEFAULT_RULES, chunk_us: int = ARRIVAL_CHUNK_US) -> DataFrame:
    """The undated live board after each segment payment row, carried across days.

    A row sets its segment's number to its running distinct count, except that
    a day's first breakfast diner (count 1) zeroes the other three numbers.  So
    a segment's number is the count of its latest row if that row arrived after
    the latest reset, else 0; breakfast's is the latest breakfast count.  These
    are running maxima of (position, count) over the global arrival order.
    """
    return reset_boards(running_distinct(valid, rules, chunk_us), chunk_us)


def reset_boards(counted: DataFrame, chunk_us: int = ARRIVAL_CHUNK_US, standing: Mapping[str, int] | None = None) -> DataFrame:
    """The carried board after each row of :func:`running_distinct`, going on from the numbers in ``standing``."""
    pos = F.struct(*ORDER)
    c = F.col("n_so_far")
    seg = F.col("segment")
    aggs = {"__reset": ("max", F.when((seg == F.lit("breakfast")) & (c == 1), pos))}
    for name, _ in BOARD_KEYS:
        aggs[f"__last_{name}"] = ("max", F.when(seg == F.lit(name), F.struct(pos.alias("p"), c.alias("c"))))
    out = running_aggregate(counted, [], ORDER, aggs, arrival_chunk(chunk_us))
    nums = []
    for name, key in BOARD_KEYS:
        last, held = F.col(f"__last_{name}"), F.lit((standing or {}).get(key, 0))
        if name == "breakfast":
            value = F.when(last.isNotNull(), last.getField("c")).otherwise(held)
        else:
            reset = F.col("__reset")
            counts = last.isNotNull() & (reset.isNull() | (last.getField("p") > reset))
            value = F.when(counts, last.getField("c")).when(reset.isNotNull(), F.lit(0)).otherwise(held)
        nums.append(value.cast("bigint").alias(key))
    return out.select("partition", "offset", "arrival_ts", "segment", *nums)


def late_rows(valid: DataFrame, rules: BoardRules = DEFAULT_RULES, chunk_us: int = ARRIVAL_CHUNK_US) -> DataFrame:
    """Segment payments a bounded-delay watermark would drop because their window had closed.

    The watermark before a row is the largest deal_time among valid payments
    arriving strictly before it, minus the delay.  One row per position.
    """
    used = ["partition", "offset", "arrival_ts", "local_date", "segment", "acc_num", "deal_time", "__t"]
    rows = with_arrival_key(routing.route(valid, rules)).select(*used).dropDuplicates(["partition", "offset"])
    out = running_aggregate(rows, [], ORDER, {"__wm": ("max", "deal_time")}, arrival_chunk(chunk_us), inclusive=False)
    w = F.col("__wm") - F.lit(rules.watermark_delay_ms)
    late = out.where(
        F.col("segment").isNotNull()
        & F.col("__wm").isNotNull()
        & (routing.segment_window_end(rules) - F.lit(1) <= w)
    )
    return late.select(
        "partition", "offset", "arrival_ts", "local_date", "segment", "acc_num", "deal_time", w.alias("watermark_ms")
    )


def late_impact(valid: DataFrame, late: DataFrame, rules: BoardRules = DEFAULT_RULES) -> DataFrame:
    """Per (local_date, segment): all accounts, accounts on time, late positions, accounts missed."""
    seg = routing.segment_payments(valid, rules)
    late_pos = late.select("partition", "offset", F.lit(True).alias("__late"))
    flagged = seg.join(late_pos, ["partition", "offset"], "left")
    is_late = F.coalesce(F.col("__late"), F.lit(False))
    agg = flagged.groupBy("local_date", "segment").agg(
        F.count_distinct("acc_num").cast("bigint").alias("all_accounts"),
        F.count_distinct(F.when(~is_late, F.col("acc_num"))).cast("bigint").alias("on_time_accounts"),
        F.count_distinct(F.when(is_late, F.struct("partition", "offset"))).cast("bigint").alias("late_payments"),
    )
    return agg.withColumn("missed", F.col("all_accounts") - F.col("on_time_accounts"))


def periodic_snapshots(valid: DataFrame, rules: BoardRules = DEFAULT_RULES, tick_ms: int = MINUTE_MS) -> DataFrame:
    """Cumulative distinct accounts per (local_date, segment) at every event-time tick.

    Ticks are raw-clock multiples of ``tick_ms`` after the group's first
    payment, up to its window end; each tick counts accounts whose first
    payment is strictly before it.  The tick grid of a group is bounded by the
    day's length, so the cumulative window runs over at most a day of ticks.
    """
    seg = routing.segment_payments(valid, rules)
    first = seg.groupBy("local_date", "segment", "acc_num").agg(F.min("deal_time").alias("__first"))
    counts = first.groupBy(
        "local_date", "segment", tc.add(tc.floor_to("__first", tick_ms), tick_ms).alias("__tick")
    ).agg(F.count("*").alias("__new"))
    bounds = seg.groupBy("local_date", "segment").agg(
        F.min("deal_time").alias("__f"), F.min(routing.segment_window_end(rules)).alias("__end")
    )
    grid = bounds.select(
        "local_date",
        "segment",
        F.explode(F.sequence(tc.add(tc.floor_to("__f", tick_ms), tick_ms), F.col("__end"), F.lit(tick_ms))).alias(
            "__tick"
        ),
    )
    w = Window.partitionBy("local_date", "segment").orderBy("__tick").rowsBetween(Window.unboundedPreceding, 0)
    snap = grid.join(counts, ["local_date", "segment", "__tick"], "left").withColumn(
        "n", F.sum(F.coalesce(F.col("__new"), F.lit(0))).over(w).cast("bigint")
    )
    return snap.select(
        "local_date", "segment", tc.instant(tc.add("__tick", -rules.offset_ms)).alias("tick_ts"), "n"
    )


def distinct_idle_expiry(valid: DataFrame, rules: BoardRules = DEFAULT_RULES, idle_ms: int = 6 * 3_600_000) -> DataFrame:
    """Distinct accounts per segment over sessions that expire after ``idle_ms`` without payments."""
    seg = routing.segment_payments(valid, rules).withColumn("__ts", tc.epoch_ms("event_ts"))
    sess = sessionize(seg, ["segment"], "__ts", idle_ms, "__start")
    agg = sess.groupBy("segment", "__start").agg(
        F.max("__ts").alias("__last"),
        F.count("*").cast("bigint").alias("payments"),
        F.count_distinct("acc_num").cast("bigint").alias("n"),
    )
    return agg.select(
        "segment",
        tc.instant("__start").alias("session_start"),
        tc.instant(F.col("__last") + F.lit(idle_ms)).alias("session_end"),
        "payments",
        "n",
    )


# Cross-check statements in DuckDB SQL: distinct counts as window aggregates over arrival order.
_SEG = cdc.DECODED_SQL_CTES + """, seg AS (SELECT * FROM routed WHERE segment IS NOT NULL)
"""
_ARRIVAL_RANGE = """ORDER BY arrival_ts, "partition", "offset" RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"""

RUNNING_DISTINCT_SQL = _SEG + f"""
SELECT "partition", "offset", arrival_ts, local_date, segment, acc_num,
  count(DISTINCT acc_num) OVER (PARTITION BY local_date, segment {_ARRIVAL_RANGE}) AS n_so_far
FROM seg
"""

BOARD_HISTORY_SQL = _SEG + f"""
SELECT "partition", "offset", arrival_ts, local_date, segment,
  count(DISTINCT CASE WHEN segment = 'breakfast' THEN acc_num END) OVER (PARTITION BY local_date {_ARRIVAL_RANGE})
    AS breakfastNum,
  count(DISTINCT CASE WHEN segment = 'lunch' THEN acc_num END) OVER (PARTITION BY local_date {_ARRIVAL_RANGE})
    AS lunchNum,
  count(DISTINCT CASE WHEN segment = 'dinner' THEN acc_num END) OVER (PARTITION BY local_date {_ARRIVAL_RANGE})
    AS dinnerNum,
  count(DISTINCT CASE WHEN segment = 'supermarket' THEN acc_num END) OVER (PARTITION BY local_date {_ARRIVAL_RANGE})
    AS supermarketNum
FROM seg
"""

LATE_ROWS_SQL = cdc.DECODED_SQL_CTES + """
, positions AS (SELECT DISTINCT * FROM routed),
marked AS (
  SELECT *, max(deal_time) OVER (ORDER BY arrival_ts, "partition", "offset"
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3000 AS watermark_ms
  FROM positions
)
SELECT "partition", "offset", arrival_ts, local_date, segment, acc_num, deal_time, watermark_ms
FROM marked
WHERE segment IS NOT NULL AND watermark_ms IS NOT NULL
  AND deal_time - (((deal_time % 86400000) + 86400000) % 86400000)
      + CASE segment WHEN 'supermarket' THEN 86400000 WHEN 'breakfast' THEN 32400000
                     WHEN 'lunch' THEN 46800000 ELSE 68400000 END - 1 <= watermark_ms
"""
