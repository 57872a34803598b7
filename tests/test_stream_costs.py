"""What streaming jobs read, move and work out stays in step with their messages.  All messages are made up."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from paysight.sources.tables import MESSAGE_SCHEMA
from paysight.streaming import jobs as streams

NOON = datetime(2026, 3, 2, 4, tzinfo=timezone.utc)
MESSAGES = 100


@pytest.fixture
def landed(spark, tmp_path):
    """Lunch payments of as many accounts, a minute's worth, in one stream partition; the last one is cut off."""
    rows = []
    for i in range(MESSAGES):
        at = NOON + timedelta(milliseconds=100 * i)
        wall = int(at.timestamp() * 1000) + 8 * 3_600_000
        after = {"JourNo": i, "AccNum": 500 + i, "FeeNum": 50, "DealerNum": 1001, "RecFlag": 1, "DealTime": wall}
        body = json.dumps({"before": None, "after": after, "op": "c"})
        body = body[:-1] if i == MESSAGES - 1 else body
        rows.append((None, bytearray(body.encode()), "made-up", 0, i, at, 0))
    folder = str(tmp_path / "messages")
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(folder)
    return folder


def test_segment_counts_decode_each_message_once(spark, landed, tmp_path):
    decoded = spark.sparkContext.accumulator(0)

    @F.udf("binary")
    def noted(value):
        decoded.add(1)
        return value

    source = streams.message_stream(spark, landed).withColumn("value", noted("value"))
    # An empty last batch, which only moves the watermark, reads nothing.
    streams.segment_counts_job(spark, source, str(tmp_path / "counts"), str(tmp_path / "checkpoint"))
    counts = streams.read_segment_counts(spark, str(tmp_path / "counts")).collect()
    assert [(r.segment, r.n) for r in counts] == [("lunch", MESSAGES - 1)]
    assert decoded.value == MESSAGES


def test_ingestion_moves_the_text_of_quarantined_messages_only(spark, landed):
    rows = streams._sorted_out(spark.read.schema(MESSAGE_SCHEMA).parquet(landed)).collect()
    assert len(rows) == MESSAGES
    assert [r.offset for r in rows if r.value is not None] == [r.offset for r in rows if r.reason] == [MESSAGES - 1]


def test_landing_deals_one_block_of_positions_over_several_tasks(spark, landed, tmp_path, monkeypatch):
    monkeypatch.setattr(streams, "MESSAGES_PER_TASK", 20, raising=False)
    streams.raw_landing_job(spark, landed, str(tmp_path / "landing"), str(tmp_path / "checkpoint"))
    files = list(Path(tmp_path, "landing").rglob("part-*.parquet"))
    assert len(files) > 1
    assert spark.read.parquet(str(tmp_path / "landing")).select("offset").distinct().count() == MESSAGES
