"""Distinct-visitor counts over valid payments: per day, segment, channel, week, span.

Inputs are valid payments (see :func:`paysight.sources.cdc.valid_payments`);
repeated rows never change a distinct count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysight.config import BOARD_KEYS, DAY_MS, DEFAULT_RULES, HOUR_MS, MINUTE_MS, BoardRules
from paysight.functions import timecols as tc
from paysight.operators import distinct as D
from paysight.plans import routing
from paysight.sources import cdc


def segment_counts(valid: DataFrame, rules: BoardRules = DEFAULT_RULES) -> DataFrame:
    """Distinct accounts per (local_date, segment), the union of the four segment counts."""
    seg = routing.segment_payments(valid, rules)
    return D.set_distinct(seg, ["local_date", "segment"], "acc_num", "n")


def one_segment_daily(valid: DataFrame, name: str, rules: BoardRules = DEFAULT_RULES) -> DataFrame:
    """Distinct accounts per local_date for one segment."""
    seg = routing.segment_payments(valid, rules).where(F.col("segment") == F.lit(name))
    return D.set_distinct(seg, ["local_date"], "acc_num", "n")


def distinct_accounts_daily(valid: DataFrame) -> DataFrame:
    """Exact distinct paying accounts per local_date at all counted dealers, by bitmaps."""
    return D.bitmap_distinct(valid, ["local_date"], "acc_num", "accounts")


def distinct_channel_daily(valid: DataFrame, rules: BoardRules = DEFAULT_RULES) -> DataFrame:
    """Exact distinct accounts per (local_date, channel) over the whole day."""
    routed = routing.route(valid, rules)
    return D.set_distinct(routed, ["local_date", "channel"], "acc_num", "accounts")


def approx_segment_counts(valid: DataFrame, rules: BoardRules = DEFAULT_RULES, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct accounts per (local_date, segment)."""
    seg = routing.segment_payments(valid, rules)
    return D.approx_distinct(seg, ["local_date", "segment"], "acc_num", "n_est", rsd)


def board_from_counts(counts: DataFrame) -> DataFrame:
    """Pivot (local_date, segment, n) into one four-number board per local_date."""
    return counts.groupBy("local_date").agg(
        *[
            F.coalesce(F.max(F.when(F.col("segment") == F.lit(seg), F.col("n"))), F.lit(0)).cast("bigint").alias(key)
            for seg, key in BOARD_KEYS
        ]
    )


def daily_board(valid: DataFrame, rules: BoardRules = DEFAULT_RULES) -> DataFrame:
    """The dated board: per local_date, distinct accounts of each segment, 0 when none."""
    return board_from_counts(segment_counts(valid, rules))


def week_start(date_col: str) -> F.Column:
    """The Monday on or before a date."""
    d = F.col(date_col)
    return F.date_sub(d, F.pmod(F.dayofweek(d) + F.lit(5), F.lit(7)).cast("int"))


def segment_span_distinct(valid: DataFrame, rules: BoardRules = DEFAULT_RULES) -> DataFrame:
    seg = routing.segment_payments(valid, rules)
    return seg.groupBy("segment").agg(
        F.count_distinct("acc_num").cast("bigint").alias("accounts"),
        F.count_distinct("local_date").cast("bigint").alias("days"),
    )


def weekly_segment_visitors(valid: DataFrame, rules: BoardRules = DEFAULT_RULES) -> DataFrame:
    seg = routing.segment_payments(valid, rules).withColumn("week_start", week_start("local_date"))
    return seg.groupBy("week_start", "segment").agg(
        F.count_distinct("acc_num").cast("bigint").alias("accounts"),
        F.count_distinct("local_date").cast("bigint").alias("days"),
    )


def approx_span_distinct(valid: DataFrame, rules: BoardRules = DEFAULT_RULES, lg_k: int = 14) -> DataFrame:
    """Estimated distinct accounts per (week, segment) and per segment over the whole span.

    Daily sketches are unioned into weeks and into the whole span, so the span
    estimate is the same however the input is split.
    """
    seg = routing.segment_payments(valid, rules).withColumn("week_start", week_start("local_date"))
    daily = D.hll_sketches(seg, ["week_start", "local_date", "segment"], "acc_num", lg_k)
    weekly = D.merge_sketches(daily, ["week_start", "segment"], "accounts_est")
    span = D.merge_sketches(daily, ["segment"], "accounts_est").select(
        F.lit(None).cast("date").alias("week_start"), "segment", "accounts_est"
    )
    return weekly.unionByName(span)


def segment_overlap(valid: DataFrame, rules: BoardRules = DEFAULT_RULES) -> DataFrame:
    seg = routing.segment_payments(valid, rules)
    per_acc = seg.groupBy("local_date", "acc_num").agg(F.count_distinct("segment").cast("int").alias("segments_used"))
    return per_acc.groupBy("local_date", "segments_used").agg(F.count("*").cast("bigint").alias("accounts"))


def repeat_diners(valid: DataFrame, rules: BoardRules = DEFAULT_RULES) -> DataFrame:
    seg = routing.segment_payments(valid, rules)
    per_acc = seg.groupBy("segment", "acc_num").agg(F.count_distinct("local_date").cast("int").alias("days_active"))
    return per_acc.groupBy("segment", "days_active").agg(F.count("*").cast("bigint").alias("accounts"))


def new_accounts_daily(valid: DataFrame) -> DataFrame:
    """Active accounts per day and those whose first valid payment is that day."""
    first = valid.groupBy("acc_num").agg(F.min("local_date").alias("local_date"))
    new = first.groupBy("local_date").agg(F.count("*").cast("bigint").alias("new_accounts"))
    active = D.set_distinct(valid, ["local_date"], "acc_num", "active_accounts")
    return active.join(new, "local_date", "left").select(
        "local_date", "active_accounts", F.coalesce("new_accounts", F.lit(0)).cast("bigint").alias("new_accounts")
    )


def hourly_channel_visitors(valid: DataFrame, rules: BoardRules = DEFAULT_RULES) -> DataFrame:
    routed = (
        routing.route(valid, rules)
        .withColumn("hour", F.floor(tc.ms_of_day("deal_time") / F.lit(HOUR_MS)).cast("int"))
        .dropDuplicates(["partition", "offset"])
    )
    return routed.groupBy("local_date", "hour", "channel").agg(
        F.count_distinct("acc_num").cast("bigint").alias("accounts"),
        F.count("*").cast("bigint").alias("payments"),
    )


def segment_payment_volume(valid: DataFrame, rules: BoardRules = DEFAULT_RULES) -> DataFrame:
    """Source payments and distinct accounts per (local_date, segment).

    A payment is its jour_no when present (replays and retries count once),
    otherwise its (partition, offset).
    """
    seg = routing.segment_payments(valid, rules)
    payment_key = F.struct(
        F.col("jour_no"),
        F.when(F.col("jour_no").isNull(), F.col("partition")).alias("p"),
        F.when(F.col("jour_no").isNull(), F.col("offset")).alias("o"),
    )
    return seg.groupBy("local_date", "segment").agg(
        F.count_distinct(payment_key).cast("bigint").alias("payments"),
        F.count_distinct("acc_num").cast("bigint").alias("accounts"),
    )


def meal_windows(valid: DataFrame, rules: BoardRules = DEFAULT_RULES) -> DataFrame:
    """Canteen meal windows per local_date with their true instants and counts."""
    seg = routing.segment_payments(valid, rules).where(F.col("channel") == F.lit("canteen"))
    day_start = tc.floor_to("deal_time", DAY_MS)
    grouped = seg.groupBy("local_date", "segment").agg(
        F.min(day_start).alias("__day"),
        F.count("*").cast("bigint").alias("payments"),
        F.count_distinct("acc_num").cast("bigint").alias("accounts"),
    )
    start = F.lit(None).cast("bigint")
    end = F.lit(None).cast("bigint")
    for meal in rules.meals:
        cond = F.col("segment") == F.lit(meal.name)
        start = F.when(cond, F.lit(meal.start_ms)).otherwise(start)
        end = F.when(cond, F.lit(meal.end_ms)).otherwise(end)
    return grouped.select(
        "local_date",
        "segment",
        tc.instant(F.try_add("__day", start - F.lit(rules.offset_ms))).alias("window_start"),
        tc.instant(F.try_add("__day", end - F.lit(rules.offset_ms))).alias("window_end"),
        "payments",
        "accounts",
    )


def meal_counts_inclusive(valid: DataFrame, rules: BoardRules = DEFAULT_RULES) -> DataFrame:
    """Distinct diners per day and meal with both ends of each meal range included."""
    canteen = (
        valid.withColumn("channel", routing.channel(rules))
        .where(F.col("channel") == F.lit("canteen"))
        .withColumn("meal", routing.segment(rules, inclusive_end=True))
        .where(F.col("meal").isNotNull())
    )
    return D.set_distinct(canteen, ["local_date", "meal"], "acc_num", "n")


def arrival_day_counts(valid: DataFrame, rules: BoardRules = DEFAULT_RULES) -> DataFrame:
    seg = routing.segment_payments(valid, rules).withColumn(
        "arrival_date", tc.local_date_of_instant("arrival_ts", rules.offset_ms)
    )
    return D.set_distinct(seg, ["arrival_date", "segment"], "acc_num", "n")


def interval_deltas(valid: DataFrame, rules: BoardRules = DEFAULT_RULES) -> DataFrame:
    """Distinct accounts and payments per event-time minute on its own."""
    seg = routing.segment_payments(valid, rules).withColumn("__minute", tc.floor_to("deal_time", MINUTE_MS))
    return seg.groupBy("local_date", "segment", "__minute").agg(
        F.count("*").cast("bigint").alias("payments"),
        F.count_distinct("acc_num").cast("bigint").alias("n"),
    ).select(
        "local_date",
        "segment",
        tc.instant(tc.add("__minute", -rules.offset_ms)).alias("interval_start"),
        "payments",
        "n",
    )


def payments_since(valid: DataFrame, as_of_ms: int, rules: BoardRules = DEFAULT_RULES) -> DataFrame:
    """Valid payments dated on or after the UTC+8 calendar date of the instant ``as_of_ms``."""
    day_start_raw = as_of_ms + rules.offset_ms - (as_of_ms + rules.offset_ms) % DAY_MS
    return valid.where(F.col("deal_time") >= F.lit(day_start_raw))


def arrival_delay_profile(valid: DataFrame) -> DataFrame:
    """How long valid payments took to reach the topic, per local_date."""
    delay = tc.epoch_ms("arrival_ts") - tc.epoch_ms("event_ts")
    d = valid.withColumn("__delay", delay)

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    x = F.col("__delay")
    return d.groupBy("local_date").agg(
        F.count("*").cast("bigint").alias("payments"),
        count_if(x < 0).alias("early"),
        count_if((x >= 0) & (x <= 3_000)).alias("within_3s"),
        count_if((x > 3_000) & (x <= 60_000)).alias("within_1m"),
        count_if((x > 60_000) & (x <= 3_600_000)).alias("within_1h"),
        count_if(x > 3_600_000).alias("over_1h"),
        F.max(x).cast("bigint").alias("max_delay_ms"),
    )


# Cross-check statements in DuckDB SQL over the raw tables, composed on the decoding rules.
_CTES = cdc.DECODED_SQL_CTES

SEGMENT_COUNTS_SQL = _CTES + """
SELECT local_date, segment, count(DISTINCT acc_num) AS n FROM routed WHERE segment IS NOT NULL GROUP BY ALL
"""

DAILY_BOARD_SQL = _CTES + """
SELECT local_date,
  count(DISTINCT acc_num) FILTER (WHERE segment = 'breakfast') AS breakfastNum,
  count(DISTINCT acc_num) FILTER (WHERE segment = 'lunch') AS lunchNum,
  count(DISTINCT acc_num) FILTER (WHERE segment = 'dinner') AS dinnerNum,
  count(DISTINCT acc_num) FILTER (WHERE segment = 'supermarket') AS supermarketNum
FROM routed WHERE segment IS NOT NULL GROUP BY local_date
"""

BOARD_JSON_SQL = "WITH board AS (" + DAILY_BOARD_SQL + """)
SELECT local_date, '{"breakfastNum":' || breakfastNum || ',"lunchNum":' || lunchNum || ',"dinnerNum":' || dinnerNum
       || ',"supermarketNum":' || supermarketNum || '}' AS board FROM board
"""


def _segment_daily_sql(name: str) -> str:
    return _CTES + f"""
SELECT local_date, count(DISTINCT acc_num) AS n FROM routed WHERE segment = '{name}' GROUP BY local_date
"""


SUPERMARKET_DAILY_SQL = _segment_daily_sql("supermarket")
BREAKFAST_DAILY_SQL = _segment_daily_sql("breakfast")
LUNCH_DAILY_SQL = _segment_daily_sql("lunch")
DINNER_DAILY_SQL = _segment_daily_sql("dinner")

DISTINCT_ACCOUNTS_DAILY_SQL = _CTES + """
SELECT local_date, count(DISTINCT acc_num) AS accounts FROM valid GROUP BY local_date
"""

DISTINCT_CHANNEL_DAILY_SQL = _CTES + """
SELECT local_date, channel, count(DISTINCT acc_num) AS accounts FROM routed GROUP BY ALL
"""

SEGMENT_SPAN_DISTINCT_SQL = _CTES + """
SELECT segment, count(DISTINCT acc_num) AS accounts, count(DISTINCT local_date) AS days
FROM routed WHERE segment IS NOT NULL GROUP BY segment
"""

WEEKLY_SEGMENT_VISITORS_SQL = _CTES + """
SELECT CAST(date_trunc('week', local_date) AS DATE) AS week_start, segment,
       count(DISTINCT acc_num) AS accounts, count(DISTINCT local_date) AS days
FROM routed WHERE segment IS NOT NULL GROUP BY ALL
"""

SEGMENT_OVERLAP_SQL = _CTES + """
SELECT local_date, segments_used, count(*) AS accounts FROM (
  SELECT local_date, acc_num, count(DISTINCT segment) AS segments_used
  FROM routed WHERE segment IS NOT NULL GROUP BY ALL) GROUP BY ALL
"""

REPEAT_DINERS_SQL = _CTES + """
SELECT segment, days_active, count(*) AS accounts FROM (
  SELECT segment, acc_num, count(DISTINCT local_date) AS days_active
  FROM routed WHERE segment IS NOT NULL GROUP BY ALL) GROUP BY ALL
"""

NEW_ACCOUNTS_DAILY_SQL = _CTES + """
, firsts AS (SELECT acc_num, min(local_date) AS first_day FROM valid GROUP BY acc_num)
SELECT v.local_date, count(DISTINCT v.acc_num) AS active_accounts,
       count(DISTINCT v.acc_num) FILTER (WHERE f.first_day = v.local_date) AS new_accounts
FROM valid v JOIN firsts f USING (acc_num) GROUP BY v.local_date
"""

HOURLY_CHANNEL_VISITORS_SQL = _CTES + """
SELECT local_date, CAST(floor((((deal_time % 86400000) + 86400000) % 86400000) / 3600000) AS INTEGER) AS hour,
       channel, count(DISTINCT acc_num) AS accounts, count(DISTINCT ("partition", "offset")) AS payments
FROM routed GROUP BY ALL
"""

SEGMENT_PAYMENT_VOLUME_SQL = _CTES + """
SELECT local_date, segment,
  count(DISTINCT CASE WHEN jour_no IS NOT NULL THEN 'j' || jour_no ELSE 'p' || "partition" || ':' || "offset" END)
    AS payments,
  count(DISTINCT acc_num) AS accounts
FROM routed WHERE segment IS NOT NULL GROUP BY ALL
"""

MEAL_COUNTS_INCLUSIVE_SQL = _CTES + """
SELECT local_date, meal, count(DISTINCT acc_num) AS n FROM (
  SELECT local_date, acc_num,
    CASE WHEN m BETWEEN 21600000 AND 32400000 THEN 'breakfast'
         WHEN m BETWEEN 39600000 AND 46800000 THEN 'lunch'
         WHEN m BETWEEN 57600000 AND 68400000 THEN 'dinner' END AS meal
  FROM (SELECT *, ((deal_time % 86400000) + 86400000) % 86400000 AS m FROM routed WHERE channel = 'canteen'))
WHERE meal IS NOT NULL GROUP BY ALL
"""

ARRIVAL_DAY_COUNTS_SQL = _CTES + """
SELECT CAST(epoch_ms(epoch_ms(arrival_ts) + 28800000) AS DATE) AS arrival_date, segment,
       count(DISTINCT acc_num) AS n
FROM routed WHERE segment IS NOT NULL GROUP BY ALL
"""

INTERVAL_DELTAS_SQL = _CTES + """
SELECT local_date, segment, epoch_ms(deal_time - (((deal_time % 60000) + 60000) % 60000) - 28800000) AS interval_start,
       count(*) AS payments, count(DISTINCT acc_num) AS n
FROM routed WHERE segment IS NOT NULL GROUP BY ALL
"""

ARRIVAL_DELAY_PROFILE_SQL = _CTES + """
SELECT local_date, count(*) AS payments,
  count(*) FILTER (WHERE d < 0) AS early,
  count(*) FILTER (WHERE d BETWEEN 0 AND 3000) AS within_3s,
  count(*) FILTER (WHERE d > 3000 AND d <= 60000) AS within_1m,
  count(*) FILTER (WHERE d > 60000 AND d <= 3600000) AS within_1h,
  count(*) FILTER (WHERE d > 3600000) AS over_1h,
  max(d) AS max_delay_ms
FROM (SELECT local_date, epoch_ms(arrival_ts) - (deal_time - 28800000) AS d FROM valid) GROUP BY local_date
"""
