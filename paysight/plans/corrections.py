"""What later corrections and deletions do to boards that count inserts only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysight.config import DEFAULT_RULES, BoardRules
from paysight.functions import timecols as tc
from paysight.operators.merge import latest_per_key
from paysight.plans import exports, routing
from paysight.sources import cdc


def final_payments(messages: DataFrame, rules: BoardRules = DEFAULT_RULES) -> DataFrame:
    """Payments that count by the values their last change left, with ``local_date``."""
    state = exports.current_state(latest_per_key(exports.changes(messages), ["jour_no"]))
    in_ms = ~F.col("deal_time").between(cdc.INT32_MIN, cdc.INT32_MAX)
    counted = state.where(cdc.has_valid_codes(rules) & F.col("acc_num").isNotNull() & in_ms)
    return counted.withColumn("local_date", tc.wall_date("deal_time"))


def correction_impact(messages: DataFrame, rules: BoardRules = DEFAULT_RULES) -> DataFrame:
    """Per local_date and segment, the accounts on the board and those that final values leave there.

    ``overcounted`` accounts are only on the board, because each of their payments there was
    reversed, moved or deleted; ``undercounted`` ones come in by a correction.  Payments
    without a jour_no cannot be corrected and count on both sides.
    """
    valid = cdc.valid_payments(cdc.decode_messages(messages, rules), rules)
    columns = ["local_date", "dealer_num", "deal_time", "acc_num"]
    inserted = valid.select(*columns, F.lit(True).alias("on_board"), F.col("jour_no").isNull().alias("at_last"))
    final = final_payments(messages, rules).select(*columns, F.lit(False).alias("on_board"), F.lit(True).alias("at_last"))
    accounts = (
        routing.segment_payments(inserted.unionByName(final), rules)
        .groupBy("local_date", "segment", "acc_num")
        .agg(F.bool_or("on_board").alias("on_board"), F.bool_or("at_last").alias("at_last"))
    )
    return accounts.groupBy("local_date", "segment").agg(
        F.count_if("on_board").alias("board_accounts"),
        F.count_if("at_last").alias("final_accounts"),
        F.count_if(~F.col("at_last")).alias("overcounted"),
        F.count_if(~F.col("on_board")).alias("undercounted"),
    )
