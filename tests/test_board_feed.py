"""The live feed against a plain walk over the messages, whatever the cut into batches."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from paysight import jobs
from paysight.plans import routing
from paysight.sources.tables import read_table
from paysight.streaming.feed import FEED_SCHEMA, board_feed_job
from tests.conftest import data_dir

KEYS = {"breakfast": "breakfastNum", "lunch": "lunchNum", "dinner": "dinnerNum", "supermarket": "supermarketNum"}


def walked(spark, src):
    """The feed as one reader would write it, message by message."""
    late = {(r.partition, r.offset) for r in jobs.late_rows(spark, src).collect()}
    rows = routing.segment_payments(jobs.valid_payments(spark, src)).dropDuplicates(["partition", "offset"]).collect()
    board, accounts, feed = dict.fromkeys(KEYS.values(), 0), {}, []
    for r in sorted(rows, key=lambda r: (r.arrival_ts, r.partition, r.offset)):
        if (r.partition, r.offset) in late:
            continue
        seen = accounts.setdefault((r.local_date, r.segment), set())
        seen.add(r.acc_num)
        if r.segment == "breakfast" and len(seen) == 1:
            board = dict.fromkeys(board, 0)
        board[KEYS[r.segment]] = len(seen)
        feed.append((r.partition, r.offset, dict(board)))
    return feed


@pytest.mark.parametrize("cuts", [[1.0], [0.2, 0.21, 0.7, 1.0]])
def test_feed_is_the_same_however_it_is_cut(spark, cuts):
    src = os.path.join(data_dir(), "odd")
    base, published = tempfile.mkdtemp(prefix="feed-"), []
    messages = read_table(spark, src, "cdc_messages")
    times = messages.select(F.unix_micros("timestamp").alias("t")).approxQuantile("t", cuts, 0.0)
    before = -1
    for part, until in enumerate(times):
        arrived = F.unix_micros("timestamp")
        rows = messages.where((arrived > before) & (arrived <= until))
        if part:  # messages of earlier parts are delivered again
            rows = rows.unionByName(messages.where(arrived <= before).limit(200))
        rows.coalesce(1).write.mode("append").parquet(f"{base}/in")
        # Every part is a stop and a restart from the checkpoint.
        board_feed_job(
            spark, f"{base}/in", f"{base}/feed", f"{base}/cp", publish=lambda rows, _: published.extend(rows.collect())
        )
        before = until
    expected = walked(spark, src)
    assert [(r.partition, r.offset, json.loads(r.board)) for r in published] == expected
    stored = spark.read.schema(FEED_SCHEMA).parquet(f"{base}/feed").orderBy("arrival_ts", "partition", "offset").collect()
    assert [(r.partition, r.offset, json.loads(r.board)) for r in stored] == expected
