"""Distinct-count operators: exact by bitmap, exact by set, and approximate.

All three are mergeable aggregates, so Spark combines partial results on the
map side before the shuffle and a hot group never gathers its raw rows in one
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bitmap_distinct(df: DataFrame, by: Sequence[str], value: str, out: str) -> DataFrame:
    """Exact distinct count of a BIGINT column per group, with compact bitmaps.

    Values are split into buckets of 32,768 consecutive ids; each bucket is a
    fixed 4 KiB bitmap, merged map-side.  Buckets are disjoint, so their counts
    add up exactly, over the whole 64-bit range (negative ids included).
    """
    v = F.col(value).cast("bigint")
    per_bucket = (
        df.where(v.isNotNull())
        .groupBy(*by, F.bitmap_bucket_number(v).alias("__bucket"))
        .agg(F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position(v))).alias("__n"))
    )
    return per_bucket.groupBy(*by).agg(F.sum("__n").cast("bigint").alias(out))


def set_distinct(df: DataFrame, by: Sequence[str], value: str, out: str) -> DataFrame:
    """Exact distinct count per group; Spark de-duplicates (group, value) pairs
    map-side, then counts, so no group's set is held in one place."""
    return df.groupBy(*by).agg(F.count_distinct(value).cast("bigint").alias(out))


def approx_distinct(df: DataFrame, by: Sequence[str], value: str, out: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct count per group (relative standard deviation ``rsd``)."""
    return df.groupBy(*by).agg(F.approx_count_distinct(value, rsd).cast("bigint").alias(out))


def hll_sketches(df: DataFrame, by: Sequence[str], value: str, lg_k: int = 14) -> DataFrame:
    """One mergeable HLL sketch per group, in column ``sketch``."""
    return df.groupBy(*by).agg(F.hll_sketch_agg(F.col(value).cast("bigint"), lg_k).alias("sketch"))


def merge_sketches(sketches: DataFrame, by: Sequence[str], out: str) -> DataFrame:
    """Union sketches to coarser groups and estimate; the estimate does not depend on the split."""
    return sketches.groupBy(*by).agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).cast("bigint").alias(out)
    )
