"""Streaming jobs over the change stream and the fee-line stream.

Every job reads a stream with a fixed schema (a Kafka source in production,
or a folder of landed Parquet files), keeps its progress in a checkpoint
folder, and writes tables idempotently, so stopping and restarting from the
checkpoint gives the same tables as one uninterrupted run.

The ``*_job`` functions take explicit paths; the ``(spark, tables_dir)``
functions run a job over a table folder once to completion
(``availableNow``) in a fresh folder under the session's work folder and
return the resulting table.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysight.boards import BoardTable, to_feed
from paysight.config import DAY_MS, DEFAULT_RULES, HOUR_MS, MINUTE_MS, BoardRules
from paysight.functions import render
from paysight.functions import timecols as tc
from paysight.operators.batches import PositionLedger
from paysight.operators.merge import MergedTable, key_range, read_keyed_table, read_merged
from paysight.plans import exports, routing
from paysight.session import run_dir
from paysight.sources import cdc
from paysight.sources import fee_lines as fl
from paysight.sources.tables import FEE_LINE_SCHEMA, MESSAGE_SCHEMA, table_path
from paysight.streaming.sinks import land, landed_before, overwrite_batch, read_or_none

FEE_CHUNK = 1_000_000
#: Landing whole messages, a task gets about so many.
MESSAGES_PER_TASK = 250_000
ONE_WATERMARK = "spark.sql.streaming.statefulOperator.allowMultiple"


# --- sources -----------------------------------------------------------------------------


def _stream(spark: SparkSession, source: str | DataFrame, schema: T.StructType, max_files: int | None) -> DataFrame:
    if isinstance(source, DataFrame):
        return source
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def message_stream(spark: SparkSession, source: str | DataFrame, max_files: int | None = None) -> DataFrame:
    """Change messages as a stream: a folder of landed Parquet files, or any streaming
    DataFrame with the columns of a Kafka record, such as ``spark.readStream.format("kafka")`` gives."""
    return _stream(spark, source, MESSAGE_SCHEMA, max_files)


def fee_line_stream(spark: SparkSession, source: str | DataFrame, max_files: int | None = None) -> DataFrame:
    """Fee lines as a stream: a folder of Parquet files or a streaming DataFrame with their columns."""
    return _stream(spark, source, FEE_LINE_SCHEMA, max_files)


def run_stream(writer, checkpoint: str, trigger: dict | None = None) -> None:
    """Run a query until it ends and surface its error.

    By default it takes what is available now and stops; with another ``trigger``,
    such as ``{"processingTime": "5 seconds"}``, it runs until it is stopped.
    """
    conf = SparkSession.active().conf
    # With several stateful operators allowed, Spark drops late rows one batch later,
    # by the watermark before the previous batch.  A query keeps the setting it starts with.
    before = conf.get(ONE_WATERMARK, None)
    conf.set(ONE_WATERMARK, "false")
    try:
        query = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()
    finally:
        conf.unset(ONE_WATERMARK) if before is None else conf.set(ONE_WATERMARK, before)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _arrival_date(rules: BoardRules = DEFAULT_RULES):
    return tc.local_date_of_instant("arrival_ts", rules.offset_ms)


# --- ingestion -------------------------------------------------------------------------------

TYPED_SCHEMA = """partition int, offset bigint, arrival_ts timestamp, op string, jour_no bigint, acc_num bigint,
    fee_num string, dealer_num string, rec_flag string, deal_time bigint, event_ts timestamp, local_date date"""
TYPED_TABLE_COLUMNS = (*cdc.DECODED_COLUMNS, "arrival_date")
QUARANTINE_TABLE_COLUMNS = (*cdc.QUARANTINE_COLUMNS, "arrival_date")


POSITION_SCHEMA = "partition int, offset bigint"


def _batch_name(spark: SparkSession, batch_id: int) -> str:
    """A batch's name in tables that other streams may write to as well; a stream keeps its id with its checkpoint."""
    return f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"


def _ledger(checkpoint: str) -> PositionLedger:
    return PositionLedger(f"{checkpoint}/landed-positions")


def _sorted_out(batch: DataFrame) -> DataFrame:
    """Decoded messages with the ``reason`` of those to set aside; only these take their text along, as ``value``."""
    parsed = cdc.parse_messages(batch, keep_raw=True).withColumn("reason", cdc.quarantine_reason())
    text = F.when(F.col("reason").isNotNull(), F.col("value_text"))
    return parsed.withColumn("arrival_date", _arrival_date()).select(*TYPED_TABLE_COLUMNS, text.alias("value"), "reason")


def cdc_ingest_job(
    spark: SparkSession, source: str | DataFrame, typed_path: str, quarantine_path: str, checkpoint: str, max_files: int | None = None,
    trigger: dict | None = None,
) -> None:
    """Land typed payments and quarantined messages, each position once, in one of the two."""
    ledger = _ledger(checkpoint)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        name, held = _batch_name(spark, batch_id), None
        if batch_id == 0:
            tables = [landed_before(spark, path, POSITION_SCHEMA, name) for path in (typed_path, quarantine_path)]
            held = tables[0].unionByName(tables[1])
        parsed = ledger.unseen(_sorted_out(batch), batch_id, "partition", "offset", held).dropDuplicates(["partition", "offset"]).persist()
        typed = parsed.where(F.col("reason").isNull()).select(*TYPED_TABLE_COLUMNS)
        quarantined = parsed.where(F.col("reason").isNotNull()).select(*QUARANTINE_TABLE_COLUMNS)
        land(typed, typed_path, "arrival_date", name)
        land(quarantined, quarantine_path, "arrival_date", name)
        ledger.record(parsed, batch_id, "partition", "offset", held)
        parsed.unpersist()

    run_stream(message_stream(spark, source, max_files).writeStream.foreachBatch(write_batch), checkpoint, trigger)


def raw_landing_job(spark: SparkSession, source: str | DataFrame, landing_path: str, checkpoint: str, max_files: int | None = None,
    trigger: dict | None = None,
) -> None:
    """Land every message as text, partitioned by UTC+8 arrival date, each position once."""
    ledger = _ledger(checkpoint)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        name = _batch_name(spark, batch_id)
        held = landed_before(spark, landing_path, POSITION_SCHEMA, name) if batch_id == 0 else None
        # Whole messages move once, to as many tasks as their number asks for.
        tasks = batch.count() // MESSAGES_PER_TASK + 1
        dealt = batch.repartition(tasks, "partition", "offset")
        rows = ledger.unseen(cdc.raw_text(dealt), batch_id, "partition", "offset", held).persist()
        land(rows, landing_path, "arrival_date", name)
        ledger.record(rows, batch_id, "partition", "offset", held)
        rows.unpersist()

    run_stream(message_stream(spark, source, max_files).writeStream.foreachBatch(write_batch), checkpoint, trigger)


def fee_ingest_job(
    spark: SparkSession, source: str | DataFrame, events_path: str, quarantine_path: str, checkpoint: str, max_files: int | None = None,
    trigger: dict | None = None, windowed: bool = False,
) -> None:
    """Land parsed fee events and unparsable lines, each line_no once, in one of the two.

    ``windowed`` is for a job that keeps window totals as well: a line whose time no window
    can hold enters no total, so it is set aside like an unparsable one.
    """
    ledger, one_source = _ledger(checkpoint), F.lit(0)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        name, held = _batch_name(spark, batch_id), None
        if batch_id == 0:
            tables = [landed_before(spark, path, "line_no bigint", name) for path in (events_path, quarantine_path)]
            held = tables[0].unionByName(tables[1])
        parsed = ledger.unseen(fl.parse_lines(batch).dropDuplicates(["line_no"]), batch_id, one_source, "line_no", held)
        if windowed:
            beyond = F.when(F.col("event_ts").isNull(), F.lit("time_beyond_windows"))
            parsed = parsed.withColumn("reason", F.coalesce("reason", beyond))
        parsed = parsed.withColumn("__chunk", F.floor(F.col("line_no") / FEE_CHUNK)).persist()
        land(parsed.where(F.col("reason").isNull()).select(*fl.FEE_EVENT_COLUMNS, "__chunk"), events_path, "__chunk", name)
        bad = parsed.where(F.col("reason").isNotNull()).select("line_no", "value", "reason", "__chunk")
        land(bad, quarantine_path, "__chunk", name)
        ledger.record(parsed, batch_id, one_source, "line_no", held)
        parsed.unpersist()

    run_stream(fee_line_stream(spark, source, max_files).writeStream.foreachBatch(write_batch), checkpoint, trigger)


FEE_WINDOW_SCHEMA = "id int, window_start timestamp, window_end timestamp, fee_sum bigint, events bigint"


# --- fee windows -------------------------------------------------------------------------------


def _watermark(delay_ms: int) -> str:
    """Spark drops a window that ends at or before the watermark; a window's last
    millisecond decides here, so the delay is one millisecond shorter."""
    return f"{delay_ms - 1} milliseconds"


def _fee_window_totals(
    spark: SparkSession, source: str | DataFrame, max_files: int | None, delay_ms: int = 1000
) -> DataFrame:
    events = fl.parse_lines(fee_line_stream(spark, source, max_files)).where(
        F.col("reason").isNull() & F.col("event_ts").isNotNull()
    )
    return (
        events.withWatermark("event_ts", _watermark(delay_ms))
        .groupBy("id", F.window("event_ts", "5 minutes").alias("w"))
        .agg(F.sum(F.col("fee").cast("bigint")).alias("fee_sum"), F.count("*").cast("bigint").alias("events"))
        .select("id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "fee_sum", "events")
    )


def window_sum_job(spark: SparkSession, source: str | DataFrame, totals_path: str, checkpoint: str, max_files: int | None = None,
    trigger: dict | None = None,
) -> None:
    """Keep five-minute fee totals per id under a one-second watermark, upserted per batch."""

    totals = MergedTable(spark, totals_path, ["id", "window_start"], tc.wall_date(tc.epoch_ms("window_start")))

    def write_batch(updates: DataFrame, batch_id: int) -> None:
        totals.merge(updates.withColumn("__order", F.struct(F.lit(batch_id).alias("b"))))

    writer = _fee_window_totals(spark, source, max_files).writeStream.outputMode("update").foreachBatch(write_batch)
    run_stream(writer, checkpoint, trigger)


def closed_windows_job(spark: SparkSession, source: str | DataFrame, out_path: str, checkpoint: str, max_files: int | None = None,
    trigger: dict | None = None,
) -> None:
    """Append each fee window once, after the watermark has closed it."""
    writer = _fee_window_totals(spark, source, max_files).writeStream.outputMode("append").format("parquet").option(
        "path", out_path
    )
    run_stream(writer, checkpoint, trigger)


# --- live segment counts and the board ------------------------------------------------------------

SEGMENT_COUNT_COLUMNS = ("local_date", "segment", "bucket", "n")


def _segment_windows(valid: DataFrame, rules: BoardRules) -> DataFrame:
    """Union of one windowed bitmap aggregate per segment, so each segment's window
    closes at its own end (24:00, 09:00, 13:00, 19:00 local) under the shared watermark."""
    branches = []
    for seg in rules.segments:
        size_h = seg.end_hour - seg.start_hour
        start_h = (seg.start_hour - rules.utc_offset_hours) % size_h
        acc = F.col("acc_num")
        branches.append(
            # Reading the event time keeps this filter above the watermark, which every
            # valid payment advances, whatever its segment.
            valid.where(F.when(F.col("event_ts").isNotNull(), F.col("segment") == F.lit(seg.name)))
            .groupBy(
                F.window("event_ts", f"{size_h} hours", startTime=f"{start_h} hours").alias("w"),
                F.bitmap_bucket_number(acc).alias("bucket"),
            )
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(acc)).alias("bits"))
            .select(F.lit(seg.name).alias("segment"), "w", "bucket", "bits")
        )
    return reduce(DataFrame.unionByName, branches)


def _live_valid(stream: DataFrame, rules: BoardRules) -> DataFrame:
    routed = routing.route(cdc.valid_payments(cdc.decode_messages(stream, rules), rules), rules)
    # All segments read this one shuffle of small rows, so that messages are decoded once.  The
    # watermark comes after it: it keeps the segments' filters from making four shuffles of it.
    shared = routed.select("event_ts", "segment", "acc_num").repartition("event_ts", "acc_num")
    return shared.withWatermark("event_ts", _watermark(rules.watermark_delay_ms))


def _counts_from_updates(updates: DataFrame, rules: BoardRules) -> DataFrame:
    return updates.select(
        tc.wall_date(tc.epoch_ms("w.start") + F.lit(rules.offset_ms)).alias("local_date"),
        "segment",
        "bucket",
        F.bitmap_count("bits").cast("bigint").alias("n"),
    )


def read_segment_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """(local_date, segment, n) from the per-bucket live counts table."""
    per_bucket = read_merged(spark, counts_path, "local_date date, segment string, bucket bigint, n bigint")
    return per_bucket.groupBy("local_date", "segment").agg(F.sum("n").cast("bigint").alias("n"))


def segment_counts_job(
    spark: SparkSession,
    source: str | DataFrame,
    counts_path: str,
    checkpoint: str,
    board_path: str | None = None,
    feed_path: str | None = None,
    publish: Callable[[DataFrame, int], None] | None = None,
    max_files: int | None = None,
    trigger: dict | None = None,
    rules: BoardRules = DEFAULT_RULES,
) -> None:
    """Live distinct accounts per (local_date, segment), bucketed by account bitmap.

    Each batch upserts the touched (date, segment, bucket) counts; counts only
    grow, so the larger count wins.  With ``board_path``, the boards of the
    touched dates are rebuilt and upserted, and with ``feed_path`` each changed
    board is published as a JSON line keyed by local_date.  ``publish`` gets the
    same rows (``local_date``, ``board``) with the batch's number, to send them on,
    for example to a Kafka topic; a retried batch is published again.
    """
    from paysight.jobs import write_board_table
    from paysight.plans.counts import board_from_counts

    counts_table = MergedTable(spark, counts_path, ["local_date", "segment", "bucket"], F.col("local_date"))

    def write_batch(updates: DataFrame, batch_id: int) -> None:
        rows = _counts_from_updates(updates, rules).persist()
        counts_table.merge(rows.withColumn("__order", F.struct("n")))
        if board_path is not None:
            touched = rows.select("local_date").distinct()
            counts = read_segment_counts(spark, counts_path).join(touched, "local_date", "left_semi")
            board = board_from_counts(counts).withColumn("board", render.board_json()).persist()
            write_board_table(board, board_path, with_json=True)
            if feed_path is not None:
                overwrite_batch(board.select("local_date", "board"), feed_path, batch_id)
            if publish is not None:
                publish(board.select("local_date", "board"), batch_id)
            board.unpersist()
        rows.unpersist()

    live = _segment_windows(_live_valid(message_stream(spark, source, max_files), rules), rules)
    run_stream(live.writeStream.outputMode("update").foreachBatch(write_batch), checkpoint, trigger)


def served_boards_job(
    spark: SparkSession, source: str | DataFrame, boards: BoardTable, checkpoint: str,
    publish: Callable[[DataFrame], None] | None = None, max_files: int | None = None, trigger: dict | None = None,
    rules: BoardRules = DEFAULT_RULES,
) -> None:
    """Add the accounts of each batch's payments to ``boards``, a table that repairs write to as well."""

    def write_batch(updates: DataFrame, batch_id: int) -> None:
        date = tc.wall_date(tc.epoch_ms("w.start") + F.lit(rules.offset_ms)).alias("local_date")
        boards.add_accounts(updates.select(date, "segment", "bucket", "bits"), publish)

    live = _segment_windows(_live_valid(message_stream(spark, source, max_files), rules), rules)
    run_stream(live.writeStream.outputMode("update").foreachBatch(write_batch), checkpoint, trigger)


# --- late audit and minute snapshots, with the watermark kept in a table ---------------------------


def _previous_watermark(spark: SparkSession, wm_path: str, batch_id: int) -> int | None:
    held = read_or_none(spark, wm_path)
    if held is None:
        return None
    row = held.where(F.col("batch_id") < batch_id).agg(F.max("max_deal_time")).first()
    return row[0] if row is not None else None


def _record_watermark(spark: SparkSession, wm_path: str, batch_id: int, previous: int | None, batch_max: int | None) -> None:
    values = [v for v in (previous, batch_max) if v is not None]
    high = max(values) if values else None
    spark.createDataFrame([(high,)], "max_deal_time bigint").write.mode("overwrite").parquet(
        f"{wm_path}/batch_id={batch_id}"
    )


def _latest_time(valid: DataFrame) -> int | None:
    """The latest payment time, as Spark's watermark sees it: times that no TIMESTAMP holds do not move it."""
    return valid.where(F.col("event_ts").isNotNull()).agg(F.max("deal_time")).first()[0]


def late_audit_job(
    spark: SparkSession, source: str | DataFrame, late_path: str, state_path: str, checkpoint: str, max_files: int | None = None,
    trigger: dict | None = None,
    rules: BoardRules = DEFAULT_RULES,
) -> None:
    """Record every segment payment the live job drops: the watermark before a batch is
    the largest deal_time of earlier batches minus the delay, and a payment whose
    segment window ended at or before it is dropped."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        valid = routing.route(cdc.valid_payments(cdc.decode_messages(batch, rules), rules), rules).persist()
        previous = _previous_watermark(spark, state_path, batch_id)
        if previous is not None:
            w = previous - rules.watermark_delay_ms
            late = valid.where(
                F.col("segment").isNotNull() & (routing.segment_window_end(rules) - F.lit(1) <= F.lit(w))
            ).select(
                "partition", "offset", "arrival_ts", "local_date", "segment", "acc_num", "deal_time",
                F.lit(w).cast("bigint").alias("watermark_ms"),
            ).dropDuplicates(["partition", "offset"])
        else:
            late = valid.limit(0).select(
                "partition", "offset", "arrival_ts", "local_date", "segment", "acc_num", "deal_time",
                F.lit(None).cast("bigint").alias("watermark_ms"),
            )
        overwrite_batch(late, late_path, batch_id)
        batch_max = _latest_time(valid)
        _record_watermark(spark, state_path, batch_id, previous, batch_max)
        valid.unpersist()

    run_stream(message_stream(spark, source, max_files).writeStream.foreachBatch(write_batch), checkpoint, trigger)


SNAPSHOT_ACCOUNTS_SCHEMA = "acc_num bigint, first_time bigint, batch_id int, local_date date"
SNAPSHOTS_SCHEMA = "tick_ts timestamp, n bigint, batch_id int, local_date date"


def supermarket_snapshot_job(
    spark: SparkSession, source: str | DataFrame, snapshots_path: str, state_path: str, checkpoint: str,
    max_files: int | None = None,
    trigger: dict | None = None, rules: BoardRules = DEFAULT_RULES,
) -> None:
    """Publish each day's cumulative distinct supermarket visitors at every event-time
    minute, once, when the watermark reaches the minute.

    Kept payments are those whose day had not closed before their batch.  Each
    account's first payment time per day is kept in a table; a tick emitted in
    a batch lies after the previous watermark and at or before the new one.
    """
    seg_name = rules.supermarket.name
    accounts_path = f"{state_path}/accounts"
    wm_path = f"{state_path}/watermark"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        valid = routing.route(cdc.valid_payments(cdc.decode_messages(batch, rules), rules), rules).persist()
        previous = _previous_watermark(spark, wm_path, batch_id)
        seg = valid.where(F.col("segment") == F.lit(seg_name))
        if previous is not None:
            seg = seg.where(routing.segment_window_end(rules) - F.lit(1) > F.lit(previous - rules.watermark_delay_ms))
        firsts = seg.groupBy("local_date", "acc_num").agg(F.min("deal_time").alias("first_time"))
        overwrite_batch(firsts, accounts_path, batch_id, "local_date")
        batch_max = _latest_time(valid)
        _record_watermark(spark, wm_path, batch_id, previous, batch_max)
        values = [v for v in (previous, batch_max) if v is not None]
        if values:
            new_wm = max(values) - rules.watermark_delay_ms
            # Days that closed before this batch are complete and are not read again.
            open_from = F.lit(None) if previous is None else tc.wall_date(F.lit(previous - rules.watermark_delay_ms - 1))
            is_open = F.coalesce(F.col("local_date") >= open_from, F.lit(True))
            held = read_keyed_table(spark, accounts_path, SNAPSHOT_ACCOUNTS_SCHEMA).where(
                is_open & (F.col("batch_id") <= batch_id)
            )
            written = read_keyed_table(spark, snapshots_path, SNAPSHOTS_SCHEMA).where(
                is_open & (F.col("batch_id") < batch_id)
            )
            overwrite_batch(_new_ticks(held, written, new_wm, rules), snapshots_path, batch_id, "local_date")
        valid.unpersist()

    run_stream(message_stream(spark, source, max_files).writeStream.foreachBatch(write_batch), checkpoint, trigger)


def _new_ticks(accounts: DataFrame, written: DataFrame, watermark: int, rules: BoardRules) -> DataFrame:
    """Every minute tick that the watermark has reached and that is not written yet, with its count.

    Ticks of a date run from the minute after its earliest payment to the end of the
    day.  New accounts are counted per minute, and a running sum over the minutes of a
    date, at most 1,440, gives the count at each tick.
    """
    first = accounts.groupBy("local_date", "acc_num").agg(F.min("first_time").alias("first_time"))
    # A payment exactly on a minute counts from the next one on.
    tick = tc.floor_to("first_time", MINUTE_MS) + F.lit(MINUTE_MS)
    minutes = first.groupBy("local_date", tick.alias("tick")).agg(F.count("*").alias("new"))
    bounds = minutes.groupBy("local_date").agg(F.min("tick").alias("lo"))
    day_end = tc.floor_to(F.col("lo") - F.lit(1), DAY_MS) + F.lit(DAY_MS)
    hi = F.least(day_end, F.lit(watermark - watermark % MINUTE_MS))
    due = bounds.where(F.col("lo") <= hi).select(
        "local_date", F.explode(F.sequence("lo", hi, F.lit(MINUTE_MS))).alias("tick")
    )
    so_far = Window.partitionBy("local_date").orderBy("tick")
    counted = due.join(minutes, ["local_date", "tick"], "left").select(
        "local_date",
        tc.instant(F.col("tick") - F.lit(rules.offset_ms)).alias("tick_ts"),
        F.sum(F.coalesce("new", F.lit(0))).over(so_far).cast("bigint").alias("n"),
    )
    return counted.join(written.select("local_date", "tick_ts"), ["local_date", "tick_ts"], "left_anti")


# --- de-duplicated payments, current state, ingestion health ---------------------------------------


DEDUP_SCHEMA = """partition int, offset bigint, arrival_ts timestamp, jour_no bigint, acc_num bigint, fee_num string,
    dealer_num string, deal_time bigint, event_ts timestamp, local_date date"""


def dedup_payments_job(
    spark: SparkSession,
    source: str | DataFrame,
    out_path: str,
    checkpoint: str,
    max_files: int | None = None,
    trigger: dict | None = None,
) -> None:
    """Keep a table with one row per source payment: the earliest-arriving valid row per
    jour_no, and rows without jour_no once per position.

    Each batch is merged by key, so a copy that arrives days later changes nothing, and
    an earlier row that arrives later takes the place of the one held.
    """
    from paysight.jobs import PAYMENT_KEY_RANGE

    ranges = F.coalesce(key_range("key", PAYMENT_KEY_RANGE), -1 - key_range("key_offset", PAYMENT_KEY_RANGE))
    payments = MergedTable(spark, out_path, ["key", "key_partition", "key_offset"], ranges)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        alone = F.col("jour_no").isNull()
        rows = cdc.valid_payments(cdc.decode_messages(batch)).select(
            "*",
            F.col("jour_no").alias("key"),
            F.when(alone, F.col("partition")).alias("key_partition"),
            F.when(alone, F.col("offset")).alias("key_offset"),
            F.struct(-F.unix_micros("arrival_ts"), -F.col("partition"), -F.col("offset")).alias("__order"),
        )
        payments.merge(rows)

    run_stream(message_stream(spark, source, max_files).writeStream.foreachBatch(write_batch), checkpoint, trigger)


def read_dedup_payments(spark: SparkSession, out_path: str) -> DataFrame:
    return read_merged(spark, out_path, DEDUP_SCHEMA)


def payments_upsert_job(spark: SparkSession, source: str | DataFrame, state_path: str, checkpoint: str, max_files: int | None = None,
    trigger: dict | None = None,
) -> None:
    """Merge each batch of inserts, updates, reads and deletes into the current-state table."""

    from paysight.jobs import payments_table

    state = payments_table(spark, state_path)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        state.merge(exports.changes(batch))

    run_stream(message_stream(spark, source, max_files).writeStream.foreachBatch(write_batch), checkpoint, trigger)


QUARANTINE_COUNTS_SCHEMA = "arrival_date date, messages bigint, decoded bigint, quarantined bigint, tombstones bigint"


def quarantine_counts_job(
    spark: SparkSession, source: str | DataFrame, counts_path: str, checkpoint: str, max_files: int | None = None,
    trigger: dict | None = None,
    rules: BoardRules = DEFAULT_RULES,
) -> None:
    """Running message, decoded, quarantined and tombstone counts per UTC+8 arrival date."""
    parsed = cdc.parse_messages(message_stream(spark, source, max_files), rules)
    reason = cdc.quarantine_reason(rules)

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    counts = parsed.groupBy(_arrival_date(rules).alias("arrival_date")).agg(
        F.count("*").cast("bigint").alias("messages"),
        count_if(F.col("decode_error").isNull()).alias("decoded"),
        count_if(reason.isNotNull()).alias("quarantined"),
        count_if(F.col("decode_error") == F.lit("tombstone")).alias("tombstones"),
    )

    counts_table = MergedTable(spark, counts_path, ["arrival_date"], F.col("arrival_date"))

    def write_batch(updates: DataFrame, batch_id: int) -> None:
        counts_table.merge(updates.withColumn("__order", F.struct("messages")))

    run_stream(counts.writeStream.outputMode("update").foreachBatch(write_batch), checkpoint, trigger)


# --- runs over a table folder -----------------------------------------------------------------------


def table_stream_path(tables_dir: str, name: str) -> str:
    """Stream source path of one table file.

    A file stream source reads a folder or a glob; ending the file name in a
    one-character class makes a glob that matches only this file.
    """
    path = table_path(tables_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def stream_cdc_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed payments landed by the ingestion stream."""
    base = run_dir(spark, "stream_cdc_ingest")
    cdc_ingest_job(spark, table_stream_path(tables_dir, "cdc_messages"), f"{base}/typed", f"{base}/quarantine", f"{base}/_checkpoint")
    return read_keyed_table(spark, f"{base}/typed", TYPED_SCHEMA)


def stream_raw_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages landed as text by the landing stream."""
    from paysight.jobs import read_landing

    base = run_dir(spark, "stream_raw_landing")
    raw_landing_job(spark, table_stream_path(tables_dir, "cdc_messages"), f"{base}/landing", f"{base}/_checkpoint")
    return read_landing(spark, f"{base}/landing")


def stream_delimited_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed fee events landed by the fee-line stream."""
    base = run_dir(spark, "stream_delimited_ingest")
    fee_ingest_job(spark, table_stream_path(tables_dir, "fee_lines"), f"{base}/events", f"{base}/quarantine", f"{base}/_checkpoint")
    return read_keyed_table(spark, f"{base}/events", "line_no bigint, id int, time bigint, fee int, event_ts timestamp")


def stream_window_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-minute fee totals per id kept by the fee stream, with unparsable lines quarantined."""
    base = run_dir(spark, "stream_window_sum")
    source = table_stream_path(tables_dir, "fee_lines")
    fee_ingest_job(spark, source, f"{base}/events", f"{base}/quarantine", f"{base}/_checkpoint_ingest", windowed=True)
    window_sum_job(spark, source, f"{base}/totals", f"{base}/_checkpoint")
    return read_merged(spark, f"{base}/totals", FEE_WINDOW_SCHEMA)


def stream_closed_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fee windows emitted once each, after the watermark closed them."""
    base = run_dir(spark, "stream_closed_windows")
    source = table_stream_path(tables_dir, "fee_lines")
    fee_ingest_job(spark, source, f"{base}/events", f"{base}/quarantine", f"{base}/_checkpoint_ingest", windowed=True)
    closed_windows_job(spark, source, f"{base}/closed", f"{base}/_checkpoint")
    return read_keyed_table(spark, f"{base}/closed", FEE_WINDOW_SCHEMA)


def stream_segment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final live distinct-account counts per local date and segment."""
    base = run_dir(spark, "stream_segment_counts")
    segment_counts_job(spark, table_stream_path(tables_dir, "cdc_messages"), f"{base}/counts", f"{base}/_checkpoint")
    return read_segment_counts(spark, f"{base}/counts")


def stream_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live board table, with each changed board published as JSON, and quarantined messages."""
    from paysight.jobs import BOARD_COLUMNS

    base = run_dir(spark, "stream_board")
    source = table_stream_path(tables_dir, "cdc_messages")
    segment_counts_job(
        spark, source, f"{base}/counts", f"{base}/_checkpoint", board_path=f"{base}/board", feed_path=f"{base}/feed"
    )
    cdc_ingest_job(spark, source, f"{base}/typed", f"{base}/quarantine", f"{base}/_checkpoint_ingest")
    schema = "breakfastNum bigint, lunchNum bigint, dinnerNum bigint, supermarketNum bigint, board string, local_date date"
    return spark.read.schema(schema).parquet(f"{base}/board").select(*BOARD_COLUMNS, "board")


def merged_board_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live job's boards and the repaired days in one table, as the dashboard reads it.

    The live job drops late payments; a repaired day counts them, too.
    """
    from paysight.jobs import BOARD_COLUMNS, repaired_boards

    base = run_dir(spark, "merged_board_table")
    served, publish = BoardTable(spark, f"{base}/served"), to_feed(f"{base}/feed")
    served_boards_job(spark, table_stream_path(tables_dir, "cdc_messages"), served, f"{base}/_checkpoint", publish)
    repaired, changed = repaired_boards(spark, tables_dir, f"{base}/repaired", f"{base}/repaired-feed")
    served.add_accounts(repaired.accounts_of(changed), publish)
    return served.read().select(*BOARD_COLUMNS, render.board_json().alias("board"))


def stream_late_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segment payments the live job dropped as late, with the watermark it applied."""
    base = run_dir(spark, "stream_late_audit")
    late_audit_job(spark, table_stream_path(tables_dir, "cdc_messages"), f"{base}/late", f"{base}/_state", f"{base}/_checkpoint")
    return spark.read.parquet(f"{base}/late").drop("batch_id")


def supermarket_snapshot_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative distinct supermarket visitors per day at each event-time minute, from the stream."""
    base = run_dir(spark, "supermarket_snapshot_stream")
    supermarket_snapshot_job(
        spark, table_stream_path(tables_dir, "cdc_messages"), f"{base}/snapshots", f"{base}/_state", f"{base}/_checkpoint"
    )
    snaps = read_keyed_table(spark, f"{base}/snapshots", SNAPSHOTS_SCHEMA)
    return snaps.select("local_date", "tick_ts", "n")


def stream_dedup_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid payments once per source payment, from the stream."""
    base = run_dir(spark, "stream_dedup_payments")
    dedup_payments_job(spark, table_stream_path(tables_dir, "cdc_messages"), f"{base}/payments", f"{base}/_checkpoint")
    return read_dedup_payments(spark, f"{base}/payments")


def stream_payments_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current-state payments table kept in step with the stream."""
    base = run_dir(spark, "stream_payments_upsert")
    payments_upsert_job(spark, table_stream_path(tables_dir, "cdc_messages"), f"{base}/state", f"{base}/_checkpoint")
    return exports.current_state(read_merged(spark, f"{base}/state", exports.STATE_SCHEMA))


def stream_quarantine_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live ingestion-health counts per UTC+8 arrival date."""
    base = run_dir(spark, "stream_quarantine_counts")
    quarantine_counts_job(spark, table_stream_path(tables_dir, "cdc_messages"), f"{base}/counts", f"{base}/_checkpoint")
    return read_merged(spark, f"{base}/counts", QUARANTINE_COUNTS_SCHEMA)
