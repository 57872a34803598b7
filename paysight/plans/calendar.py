"""Calendar columns of decoded payments, from the arrival instant and the wall clock.

The arrival instant ``t`` (epoch ms) gives a readable UTC+8 label, the UTC
day start, the replay start (UTC day start minus eight hours, which between
00:00 and 08:00 local is the previous local midnight), the local day start and
the previous local day start.  The wall clock ``deal_time`` gives that day's
meal boundaries, comparable with raw ``deal_time``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysight.config import DAY_MS, DEFAULT_RULES, HOUR_MS, BoardRules
from paysight.functions import timecols as tc


def enrich(decoded_rows: DataFrame, rules: BoardRules = DEFAULT_RULES) -> DataFrame:
    t = tc.epoch_ms("arrival_ts")
    d = F.col("deal_time")
    off = F.lit(rules.offset_ms)
    utc_day_start = tc.floor_to(t, DAY_MS)
    local_day_start = t - F.pmod(t + off, F.lit(DAY_MS))
    hours = sorted({h for m in rules.meals for h in (m.start_hour, m.end_hour)})
    day = tc.floor_to(d, DAY_MS)
    return decoded_rows.select(
        "partition",
        "offset",
        t.alias("arrival_ms"),
        F.concat(t.cast("string"), F.lit("|"), tc.wall_label(t + off)).alias("arrival_label"),
        (F.floor(t / F.lit(DAY_MS)) == F.floor(tc.add(d, -rules.offset_ms) / F.lit(DAY_MS))).alias("same_utc_day"),
        utc_day_start.alias("utc_day_start"),
        (utc_day_start - off).alias("replay_start"),
        local_day_start.alias("local_day_start"),
        (local_day_start - F.lit(DAY_MS)).alias("prev_local_day_start"),
        F.array(*[tc.add(day, h * HOUR_MS) for h in hours]).alias("meal_bounds"),
    )
