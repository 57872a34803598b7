"""Compact JSON rendering of boards and exported payments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paysight.config import BOARD_KEYS


def board_json() -> Column:
    """``{"breakfastNum":B,"lunchNum":L,"dinnerNum":D,"supermarketNum":S}``, keys in
    this order, no spaces, from the four board columns."""
    return F.to_json(F.struct(*[F.col(key).cast("bigint").alias(key) for _, key in BOARD_KEYS]))


def payment_json() -> Column:
    """``{"accNum":A,"feeNum":F,"dealerNum":D,"dealTime":T,"recFlag":R}``; nulls are written."""
    return F.to_json(
        F.struct(
            F.col("acc_num").alias("accNum"),
            F.col("fee_num").alias("feeNum"),
            F.col("dealer_num").alias("dealerNum"),
            F.col("deal_time").alias("dealTime"),
            F.col("rec_flag").alias("recFlag"),
        ),
        {"ignoreNullFields": "false"},
    )
