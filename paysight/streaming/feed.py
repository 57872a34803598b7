"""The live dashboard feed: one board after every counted payment, in arrival order.

Each micro-batch is worked out in parallel with the same running aggregates as the batch
history.  What a payment needs to know of earlier batches is carried in three small logs:
the positions handled so far, the accounts seen in windows that are still open, and one
row with the board's numbers and the latest payment time.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysight.config import BOARD_KEYS, DEFAULT_RULES, BoardRules
from paysight.functions import render
from paysight.functions import timecols as tc
from paysight.operators.batches import BatchLog, PositionLedger
from paysight.operators.merge import read_keyed_table
from paysight.operators.running import running_aggregate
from paysight.plans import history, routing
from paysight.session import run_dir
from paysight.sources import cdc
from paysight.streaming import jobs as streams
from paysight.streaming.sinks import overwrite_batch

FEED_SCHEMA = "partition int, offset bigint, arrival_ts timestamp, board string"
ACCOUNTS = "local_date date, segment string, acc_num bigint"
STANDING = "latest bigint, " + ", ".join(f"{key} bigint" for _, key in BOARD_KEYS)
ROW_COLUMNS = ("partition", "offset", "arrival_ts", "acc_num", "deal_time", "local_date", "segment", "__t")


def on_time(valid: DataFrame, latest: int | None, rules: BoardRules) -> DataFrame:
    """Payments of a segment whose window was open when they arrived; ``latest`` is the time of the
    latest payment of earlier batches."""
    rows = running_aggregate(
        valid, [], history.ORDER, {"__before": ("max", "deal_time")}, history.arrival_chunk(), inclusive=False
    )
    before = F.greatest("__before", F.lit(latest).cast("bigint"))
    closed = routing.segment_window_end(rules) - F.lit(1) <= before - F.lit(rules.watermark_delay_ms)
    return rows.where(F.col("segment").isNotNull() & ~F.coalesce(closed, F.lit(False))).drop("__before")


def visitors_so_far(taken: DataFrame, accounts: DataFrame) -> DataFrame:
    """``taken`` with its segment's distinct accounts up to each payment, those in ``accounts`` seen before."""
    before = accounts.groupBy("local_date", "segment").agg(F.count("*").alias("__held"))
    counted = history.running_distinct_rows(taken, seen=accounts).join(F.broadcast(before), ["local_date", "segment"], "left")
    return counted.withColumn("n_so_far", F.col("n_so_far") + F.coalesce("__held", F.lit(0))).drop("__held")


def board_feed_job(
    spark: SparkSession,
    source: str | DataFrame,
    feed_path: str,
    checkpoint: str,
    publish: Callable[[DataFrame, int], None] | None = None,
    start: datetime | None = None,
    max_files: int | None = None,
    trigger: dict | None = None,
    rules: BoardRules = DEFAULT_RULES,
) -> None:
    """Publish the dashboard's undated board after every counted payment.

    Messages are read in the order in which they arrived (``timestamp``, ``partition``,
    ``offset``), those before ``start`` not at all.  A payment is dropped when its segment's
    window had closed; a day's first breakfast sets the other three numbers to 0.  Every
    position counts once, so neither the cut into batches nor copies, stops and restarts
    change the feed.  ``publish`` gets each batch's boards in order, with the batch's number;
    a retried batch is published again.  ``feed_path`` keeps all boards and, like the state,
    belongs to ``checkpoint``.
    """
    ledger = PositionLedger(f"{checkpoint}/feed-positions")
    accounts = BatchLog(f"{checkpoint}/feed-accounts", ACCOUNTS)
    standing = BatchLog(f"{checkpoint}/feed-standing", f"batch_id bigint, {STANDING}")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if start is not None:
            batch = cdc.arrived_since(batch, int(start.timestamp() * 1000))
        ok = cdc.is_valid_payment(rules) & F.col("decode_error").isNull()
        routed = routing.route(cdc.parse_messages(batch, rules), rules).withColumn("__ok", F.coalesce(ok, F.lit(False)))
        rows = history.with_arrival_key(routed).select("__ok", *ROW_COLUMNS).dropDuplicates(["partition", "offset"])
        rows = ledger.unseen(rows, batch_id, "partition", "offset").persist()
        valid = rows.where("__ok").drop("__ok")
        last = standing.held(spark, batch_id).orderBy(F.desc("batch_id")).drop("batch_id").first()
        last = last.asDict() if last else {"latest": None} | {key: 0 for _, key in BOARD_KEYS}
        taken = on_time(valid, last["latest"], rules).persist()
        seen = accounts.held(spark, batch_id).join(taken.select("local_date").distinct(), "local_date", "left_semi")
        # The boards read the counts several times.
        counted = visitors_so_far(taken, seen).persist()
        feed = history.reset_boards(counted, standing=last).persist()

        ordered = feed.withColumn("board", render.board_json()).select("partition", "offset", "arrival_ts", "board")
        ordered = ordered.orderBy("arrival_ts", "partition", "offset")
        overwrite_batch(ordered, feed_path, batch_id)
        if publish is not None:
            publish(ordered, batch_id)

        latest = valid.agg(F.max("deal_time")).first()[0]
        end = feed.orderBy(F.desc("arrival_ts"), F.desc("partition"), F.desc("offset")).first()
        now = {key: end[key] if end else last[key] for _, key in BOARD_KEYS}
        now["latest"] = max((v for v in (latest, last["latest"]) if v is not None), default=None)
        state = spark.createDataFrame([{"batch_id": batch_id} | now], standing.schema)
        standing.add(state, batch_id, lambda held: held.limit(0))
        # Windows of days before the latest payment's have closed, up to the watermark's delay.
        open_from = tc.wall_date(F.lit(now["latest"]).cast("bigint") - F.lit(rules.watermark_delay_ms + 1))
        new = taken.select("local_date", "segment", "acc_num").distinct()
        new = new.join(seen, ["local_date", "segment", "acc_num"], "left_anti")
        accounts.add(new, batch_id, lambda held: held.where(F.coalesce(F.col("local_date") >= open_from, F.lit(True))))
        ledger.record(rows, batch_id, "partition", "offset")
        for kept in (feed, counted, taken, rows):
            kept.unpersist()

    source = streams.message_stream(spark, source, max_files)
    streams.run_stream(source.writeStream.foreachBatch(write_batch), checkpoint, trigger)


def board_feed_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard's feed as the live job publishes it from the change stream."""
    base = run_dir(spark, "board_feed_stream")
    board_feed_job(spark, streams.table_stream_path(tables_dir, "cdc_messages"), f"{base}/feed", f"{base}/_checkpoint")
    return read_keyed_table(spark, f"{base}/feed", FEED_SCHEMA).select("partition", "offset", "arrival_ts", "board")
