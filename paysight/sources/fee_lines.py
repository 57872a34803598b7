"""Parsing of delimited fee lines ``id,time,fee`` into typed fee events.

Fields are split on commas; blanks (space, tab, carriage return) around a
field are ignored, and fields after the third are ignored.  A line parses when
id and fee are 32-bit integers and time is a 64-bit integer (epoch ms of the
true instant).  Other lines are set aside with a reason.  ``event_ts`` is null for
times beyond the range of TIMESTAMP; ``time`` keeps them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysight.functions import timecols as tc
from paysight.sources.cdc import integer_text

BLANKS = " \t\r"


def parse_lines(lines: DataFrame) -> DataFrame:
    """All lines with ``id``, ``time``, ``fee``, ``event_ts`` and ``reason`` (null when parsed)."""
    # At most four pieces: the fourth holds any extra fields, which are ignored,
    # so a line with thousands of fields never builds a large array.
    parts = F.split(F.col("value"), ",", 4)

    def field(i: int):
        return F.btrim(F.try_element_at(parts, F.lit(i)), F.lit(BLANKS))

    staged = lines.select(
        "*",
        F.size(parts).alias("__n"),
        integer_text(field(1), "int").alias("id"),
        integer_text(field(2), "bigint").alias("time"),
        integer_text(field(3), "int").alias("fee"),
    )
    stripped = F.btrim(F.col("value"), F.lit(BLANKS))
    reason = (
        F.when(stripped == F.lit(""), F.lit("empty_line"))
        .when(stripped.startswith("#"), F.lit("comment_line"))
        .when(F.col("__n") < 3, F.lit("too_few_fields"))
        .when(F.col("id").isNull(), F.lit("bad_id"))
        .when(F.col("time").isNull(), F.lit("bad_time"))
        .when(F.col("fee").isNull(), F.lit("bad_fee"))
    )
    return staged.select(
        "line_no",
        "received_at",
        "value",
        "id",
        "time",
        "fee",
        tc.instant("time").alias("event_ts"),
        reason.alias("reason"),
    )


FEE_EVENT_COLUMNS = ("line_no", "id", "time", "fee", "event_ts")


def fee_events(parsed: DataFrame) -> DataFrame:
    """Parsed lines as typed fee events, repeated lines kept."""
    return parsed.where(F.col("reason").isNull()).select(*FEE_EVENT_COLUMNS)


def fee_quarantine(parsed: DataFrame) -> DataFrame:
    """Lines that do not parse, with the reason."""
    return parsed.where(F.col("reason").isNotNull()).select("line_no", "value", "reason")
