"""Operational reports: ingestion health, capture lag, dealers' daily and hourly traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysight.config import DEFAULT_RULES, HOUR_MS, BoardRules
from paysight.functions import timecols as tc
from paysight.sources import cdc


def quarantine_report(parsed: DataFrame, rules: BoardRules = DEFAULT_RULES) -> DataFrame:
    """Per UTC+8 arrival date: messages, decoded, quarantined and tombstones (copies counted)."""
    reason = cdc.quarantine_reason(rules)

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    return (
        parsed.withColumn("arrival_date", tc.local_date_of_instant("arrival_ts", rules.offset_ms))
        .groupBy("arrival_date")
        .agg(
            F.count("*").cast("bigint").alias("messages"),
            count_if(F.col("decode_error").isNull()).alias("decoded"),
            count_if(reason.isNotNull()).alias("quarantined"),
            count_if(F.col("decode_error") == F.lit("tombstone")).alias("tombstones"),
        )
    )


def dealer_daily_visitors(decoded_rows: DataFrame, dealers: DataFrame, rules: BoardRules = DEFAULT_RULES) -> DataFrame:
    """Successful inserted payments and distinct accounts per (local_date, dealer), any fee type.

    The merchant list is small; the join is left to the optimizer, which
    broadcasts it only when its measured size is under the broadcast threshold.
    """
    paid = (
        decoded_rows.where(
            cdc.is_insert(rules)
            & (F.col("rec_flag") == F.lit(rules.success_flag))
            & F.col("acc_num").isNotNull()
            & F.col("dealer_num").isNotNull()
        )
        .select("partition", "offset", "local_date", "dealer_num", "acc_num")
        .dropDuplicates(["partition", "offset"])
    )
    counts = paid.groupBy("local_date", "dealer_num").agg(
        F.count("*").cast("bigint").alias("payments"),
        F.count_distinct("acc_num").cast("bigint").alias("accounts"),
    )
    names = dealers.select("dealer_num", "dealer_name").dropDuplicates(["dealer_num"])
    return counts.join(names, "dealer_num", "left").select(
        "local_date", "dealer_num", "dealer_name", "payments", "accounts"
    )


def dealer_hourly_load(decoded_rows: DataFrame, rules: BoardRules = DEFAULT_RULES) -> DataFrame:
    """Purchases per dealer and UTC+8 hour of day: in total, their days, and the busiest day's.

    Every dealer counts, with or without a usable account.  Within an hour of a date a
    payment counts once, whatever copies and retries exist; rows without jour_no count
    once per position.
    """
    alone = F.col("jour_no").isNull()
    purchases = decoded_rows.where(
        cdc.is_insert(rules)
        & (F.col("rec_flag") == F.lit(rules.success_flag))
        & F.col("fee_num").isin(*rules.fee_types)
        & F.col("dealer_num").isNotNull()
    ).select(
        "local_date",
        "dealer_num",
        F.floor(tc.ms_of_day("deal_time") / HOUR_MS).cast("int").alias("hour"),
        "jour_no",
        F.when(alone, F.col("partition")).alias("own_partition"),
        F.when(alone, F.col("offset")).alias("own_offset"),
    )
    loads = purchases.distinct().groupBy("local_date", "dealer_num", "hour").agg(F.count("*").alias("load"))
    return loads.groupBy("dealer_num", "hour").agg(
        F.sum("load").alias("payments"), F.count("*").alias("days"), F.max("load").alias("peak_payments")
    )


def export_late_capture(decoded_rows: DataFrame, books: DataFrame, rules: BoardRules = DEFAULT_RULES) -> DataFrame:
    """Exported payments whose first captured insert arrived on a UTC+8 day after their export, with the days between.

    ``decoded_rows`` hold every message captured, repairs included.
    """
    first = cdc.inserts(decoded_rows, rules).groupBy("jour_no").agg(F.min("arrival_ts").alias("first_arrival_ts"))
    exported = books.select("jour_no", "export_date").distinct()
    days = F.date_diff(tc.local_date_of_instant("first_arrival_ts", rules.offset_ms), F.col("export_date"))
    late = exported.join(first, "jour_no").withColumn("days_late", days).where("days_late > 0")
    return late.select("jour_no", "export_date", "first_arrival_ts", "days_late")


# Cross-check statements in DuckDB SQL.
DEALER_HOURLY_LOAD_SQL = cdc.DECODED_SQL_CTES + """
, loads AS (
  SELECT local_date, dealer_num, CAST((((deal_time % 86400000) + 86400000) % 86400000) // 3600000 AS INTEGER) AS hour,
         count(DISTINCT coalesce(CAST(jour_no AS VARCHAR), "partition" || ':' || "offset")) AS load
  FROM decoded
  WHERE op = 'c' AND rec_flag = '1' AND fee_num IN ('50', '98', '100') AND dealer_num IS NOT NULL GROUP BY ALL
)
SELECT dealer_num, hour, sum(load) AS payments, count(*) AS days, max(load) AS peak_payments FROM loads GROUP BY ALL
"""

EXPORT_LATE_CAPTURE_SQL = cdc.DECODED_SQL_CTES.replace("FROM cdc_messages", f"FROM {cdc.ALL_MESSAGES_SQL}") + """
, arrived AS (SELECT jour_no, min(arrival_ts) AS first_arrival_ts FROM decoded WHERE op = 'c' GROUP BY jour_no)
SELECT DISTINCT jour_no, export_date, first_arrival_ts,
       date_diff('day', export_date, CAST(first_arrival_ts + INTERVAL 8 HOUR AS DATE)) AS days_late
FROM payment_books JOIN arrived USING (jour_no)
WHERE CAST(first_arrival_ts + INTERVAL 8 HOUR AS DATE) > export_date
"""
