"""Channel and segment routing of valid payments.

Supermarket dealers form the supermarket channel and count at any hour of the
local day; every other counted dealer is a canteen, counted only inside the
breakfast, lunch and dinner ranges (start included, end excluded).  Routing
reads the wall clock of ``deal_time``: its time of day modulo one day is the
UTC+8 time of day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysight.config import DAY_MS, DEFAULT_RULES, BoardRules
from paysight.functions import timecols as tc


def channel(rules: BoardRules = DEFAULT_RULES) -> Column:
    return F.when(F.col("dealer_num").isin(*rules.supermarket_dealers), F.lit("supermarket")).otherwise(
        F.lit("canteen")
    )


def segment(rules: BoardRules = DEFAULT_RULES, inclusive_end: bool = False) -> Column:
    """The segment of a valid payment, or null for canteen payments between meals.

    ``inclusive_end`` also counts a meal's last instant (the end boundary itself).
    """
    m = tc.ms_of_day("deal_time")
    expr = F.when(F.col("dealer_num").isin(*rules.supermarket_dealers), F.lit(rules.supermarket.name))
    for meal in rules.meals:
        upper = (m <= meal.end_ms) if inclusive_end else (m < meal.end_ms)
        expr = expr.when((m >= meal.start_ms) & upper, F.lit(meal.name))
    return expr


def segment_window_end(rules: BoardRules = DEFAULT_RULES) -> Column:
    """Raw wall-clock epoch ms at which the row's segment window closes on its local date."""
    day_start = tc.floor_to("deal_time", DAY_MS)
    expr = None
    for s in rules.segments:
        cond = F.col("segment") == F.lit(s.name)
        expr = F.when(cond, tc.add(day_start, s.end_ms)) if expr is None else expr.when(cond, tc.add(day_start, s.end_ms))
    return expr


def route(valid: DataFrame, rules: BoardRules = DEFAULT_RULES) -> DataFrame:
    """Valid payments with ``channel`` and ``segment`` columns added."""
    return valid.withColumn("channel", channel(rules)).withColumn("segment", segment(rules))


ROUTED_COLUMNS = (
    "partition",
    "offset",
    "jour_no",
    "acc_num",
    "dealer_num",
    "deal_time",
    "local_date",
    "channel",
    "segment",
)


def segment_payments(valid: DataFrame, rules: BoardRules = DEFAULT_RULES) -> DataFrame:
    """Valid payments that fall in a segment."""
    return route(valid, rules).where(F.col("segment").isNotNull())
