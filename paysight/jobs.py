"""Runnable jobs: each takes a session and the folder holding the input tables.

Every job reads whole tables from ``tables_dir`` (``<name>.parquet``) and
returns its result as a DataFrame.  Jobs that write tables put them in a fresh
folder under the session's shared work folder (``spark.checkpoint.dir``) and
return the table as written.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysight.boards import BoardTable, to_feed
from paysight.config import DEFAULT_RULES
from paysight.functions import render
from paysight.functions import timecols as tc
from paysight.operators.merge import MergedTable, key_range, read_keyed_table
from paysight.plans import corrections, counts, documents, exports, fees, history, reports, routing
from paysight.session import materialize, run_dir, staged
from paysight.sources import cdc
from paysight.sources import fee_lines as fl
from paysight.sources.tables import read_table, spread

UTC8 = timezone(timedelta(hours=8))
# Payment keys per partition of keyed payment tables; keys rise with time.
PAYMENT_KEY_RANGE = 10_000_000


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "cdc_messages"))


def _parsed(spark: SparkSession, tables_dir: str, keep_raw: bool = False) -> DataFrame:
    return cdc.parse_messages(_messages(spark, tables_dir), keep_raw=keep_raw)


def _decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cdc.decode_messages(_messages(spark, tables_dir))


def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cdc.valid_payments(_decoded(spark, tables_dir))


def _epoch_ms(moment: datetime) -> int:
    return int(moment.timestamp() * 1000)


# --- ingestion and cleaning -------------------------------------------------


def cdc_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded change messages with typed payment fields and the corrected event time."""
    return _decoded(spark, tables_dir)


def cdc_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that do not decode, inserts with missing codes, or unusable accounts."""
    return cdc.quarantine(_parsed(spark, tables_dir, keep_raw=True))


def cdc_inserts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded insert messages only."""
    return cdc.inserts(_decoded(spark, tables_dir))


def cdc_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per topic position; re-delivered copies removed."""
    return cdc.dedup_positions(_messages(spark, tables_dir))


def valid_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful inserted payments of counted fee types at counted dealers."""
    return _valid(spark, tables_dir)


def typed_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inserted payments in the export's integer-typed shape, one row per position."""
    return cdc.typed_payments(_decoded(spark, tables_dir))


def channel_routing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid payments with their channel and segment."""
    return routing.route(_valid(spark, tables_dir)).select(*routing.ROUTED_COLUMNS)


def normalize_event_time(spark: SparkSession, tables_dir: str, hours: int = -8) -> DataFrame:
    """Shift decoded wall-clock times by whole hours and back."""
    d = _decoded(spark, tables_dir)
    shifted = tc.shift_hours("deal_time", hours)
    return d.select(
        "partition",
        "offset",
        "deal_time",
        shifted.alias("shifted_ms"),
        tc.instant(shifted).alias("shifted_ts"),
        tc.shift_hours(shifted, -hours).alias("restored_ms"),
    )


def replay_from_timestamp(
    spark: SparkSession,
    tables_dir: str,
    as_of: datetime = datetime(2026, 3, 16, 7, 0, tzinfo=UTC8),
    start: datetime | None = None,
) -> DataFrame:
    """Messages that arrived at or after ``start`` (default: the UTC+8 midnight of ``as_of``)."""
    start_ms = _epoch_ms(start) if start is not None else cdc.local_midnight_ms(_epoch_ms(as_of))
    return cdc.arrived_since(_messages(spark, tables_dir), start_ms)


def payments_since_midnight(
    spark: SparkSession, tables_dir: str, as_of: datetime = datetime(2026, 3, 20, 7, 30, tzinfo=UTC8)
) -> DataFrame:
    """Valid payments dated on or after the UTC+8 date of ``as_of``."""
    return counts.payments_since(_valid(spark, tables_dir), _epoch_ms(as_of))


def quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingestion health per UTC+8 arrival date."""
    return reports.quarantine_report(_parsed(spark, tables_dir))


def arrival_delay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival delay buckets of valid payments per local date."""
    return counts.arrival_delay_profile(_valid(spark, tables_dir))


# --- counts and boards ---------------------------------------------------------


def segment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct accounts per local date and segment."""
    return counts.segment_counts(_valid(spark, tables_dir))


def supermarket_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.one_segment_daily(_valid(spark, tables_dir), "supermarket")


def breakfast_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.one_segment_daily(_valid(spark, tables_dir), "breakfast")


def lunch_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.one_segment_daily(_valid(spark, tables_dir), "lunch")


def dinner_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.one_segment_daily(_valid(spark, tables_dir), "dinner")


def distinct_bitmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct paying accounts per local date over the 64-bit range, by bitmaps."""
    return counts.distinct_accounts_daily(_valid(spark, tables_dir))


def distinct_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct accounts per local date and channel."""
    return counts.distinct_channel_daily(_valid(spark, tables_dir))


def distinct_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct accounts per local date and segment."""
    return counts.approx_segment_counts(_valid(spark, tables_dir))


BOARD_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("breakfastNum", T.LongType()),
        T.StructField("lunchNum", T.LongType()),
        T.StructField("dinnerNum", T.LongType()),
        T.StructField("supermarketNum", T.LongType()),
        T.StructField("local_date", T.DateType()),
    ]
)
BOARD_COLUMNS = ("local_date", "breakfastNum", "lunchNum", "dinnerNum", "supermarketNum")


def write_board_table(board: DataFrame, path: str, with_json: bool = False) -> None:
    """Write boards partitioned by local_date, replacing only the dates present in ``board``."""
    cols = [*BOARD_COLUMNS, "board"] if with_json else list(BOARD_COLUMNS)
    (
        board.select(*cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("local_date")
        .parquet(path)
    )


def read_board_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(BOARD_TABLE_SCHEMA).parquet(path).select(*BOARD_COLUMNS)


def build_daily_board(spark: SparkSession, messages: DataFrame, board_path: str) -> DataFrame:
    """Decode and validate messages, and write their dated boards to ``board_path``."""
    write_board_table(counts.daily_board(cdc.valid_payments(cdc.decode_messages(messages))), board_path)
    return read_board_table(spark, board_path)


def daily_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four-number board per local date, written to a board table."""
    return build_daily_board(spark, _messages(spark, tables_dir), run_dir(spark, "daily_board"))


def board_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's board as the dashboard's compact JSON text."""
    board = counts.daily_board(_valid(spark, tables_dir))
    return board.select("local_date", render.board_json().alias("board"))


def segment_span_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.segment_span_distinct(_valid(spark, tables_dir))


def weekly_segment_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.weekly_segment_visitors(_valid(spark, tables_dir))


def approx_span_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.approx_span_distinct(_valid(spark, tables_dir))


def segment_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.segment_overlap(_valid(spark, tables_dir))


def repeat_diners(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.repeat_diners(_valid(spark, tables_dir))


def new_accounts_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.new_accounts_daily(_valid(spark, tables_dir))


def hourly_channel_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.hourly_channel_visitors(_valid(spark, tables_dir))


def segment_payment_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.segment_payment_volume(_valid(spark, tables_dir))


def meal_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.meal_windows(_valid(spark, tables_dir))


def meal_counts_inclusive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.meal_counts_inclusive(_valid(spark, tables_dir))


def arrival_day_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.arrival_day_counts(_valid(spark, tables_dir))


def interval_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.interval_deltas(_valid(spark, tables_dir))


def dealer_daily_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.dealer_daily_visitors(_decoded(spark, tables_dir), read_table(spark, tables_dir, "dealers"))


def dealer_hourly_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.dealer_hourly_load(_decoded(spark, tables_dir))


# --- repairs and corrections -------------------------------------------------------------


def _recovered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded messages read again from the source after capture gaps."""
    return cdc.decode_messages(spread(read_table(spark, tables_dir, "cdc_repairs")))


def repaired_boards(spark: SparkSession, tables_dir: str, path: str, feed_path: str) -> tuple[BoardTable, DataFrame]:
    """Boards of all captured messages, then repaired with the recovered ones; the table and the boards that changed."""
    table = BoardTable(spark, path)
    table.add(_valid(spark, tables_dir))
    return table, table.add(cdc.valid_payments(_recovered(spark, tables_dir)), publish=to_feed(feed_path))


def board_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily boards that change when messages recovered after capture gaps are added."""
    base = run_dir(spark, "board_backfill")
    return repaired_boards(spark, tables_dir, f"{base}/boards", f"{base}/feed")[1]


def correction_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each day's board is off once later corrections and deletions are applied."""
    return corrections.correction_impact(_messages(spark, tables_dir))


# --- arrival-order histories, snapshots and sessions --------------------------------


def _valid_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid payments written once as a table, for plans that read them twice."""
    return staged(_valid(spark, tables_dir), "valid-payments")


def running_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each segment payment with its day's segment distinct-account count so far."""
    return history.running_distinct(_valid_once(spark, tables_dir)).drop("__t")


def board_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dated board after each counted payment, in arrival order."""
    return history.board_history(_valid_once(spark, tables_dir))


def board_with_last_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dated board after each counted payment, with the latest arrived canteen payment's time."""
    return history.board_history(_valid_once(spark, tables_dir), with_last_canteen_time=True)


def board_history_reset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The undated live board sequence with the first-breakfast reset."""
    return history.board_history_reset(_valid_once(spark, tables_dir))


def write_feed(feed: DataFrame, path: str) -> None:
    """Write the board feed as JSON lines, ordered by arrival."""
    feed.orderBy("arrival_ts", "partition", "offset").write.mode("overwrite").json(path)


def board_feed_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published dashboard feed: one compact JSON board per counted payment."""
    boards = history.board_history_reset(_valid_once(spark, tables_dir))
    feed = boards.select("partition", "offset", "arrival_ts", render.board_json().alias("board"))
    path = run_dir(spark, "board_feed_json")
    write_feed(feed, path)
    return spark.read.schema(feed.schema).json(path)


def late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counted payments a three-second watermark would drop."""
    return history.late_rows(_valid(spark, tables_dir))


def late_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts the live board missed per day and segment because of late arrival."""
    valid = _valid_once(spark, tables_dir)
    return history.late_impact(valid, history.late_rows(valid))


def periodic_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative distinct accounts per day and segment at every event-time minute."""
    return history.periodic_snapshots(_valid_once(spark, tables_dir))


def distinct_idle_expiry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct accounts per segment over sessions ending after six idle hours."""
    return history.distinct_idle_expiry(_valid(spark, tables_dir))


# --- fee lines --------------------------------------------------------------------------


def _fee_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "fee_lines"))


def _fee_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fl.fee_events(fl.parse_lines(_fee_lines(spark, tables_dir)))


def ingest_fee_lines(lines: DataFrame, events_path: str, quarantine_path: str) -> None:
    """Write typed fee events and quarantined lines; every line lands in exactly one."""
    parsed = materialize(fl.parse_lines(lines))
    fl.fee_events(parsed).write.mode("overwrite").parquet(events_path)
    fl.fee_quarantine(parsed).write.mode("overwrite").parquet(quarantine_path)


def delimited_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed fee events from raw fee lines, with unparsable lines set aside."""
    base = run_dir(spark, "delimited_ingest")
    ingest_fee_lines(_fee_lines(spark, tables_dir), f"{base}/events", f"{base}/quarantine")
    return spark.read.parquet(f"{base}/events").select(*fl.FEE_EVENT_COLUMNS)


def keyed_window_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fee totals per id and five-minute window with the first-arrived event's time."""
    return fees.keyed_window_sum(_fee_events(spark, tables_dir))


def running_window_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fee event with its window's fee total so far."""
    return fees.running_window_sum(_fee_events(spark, tables_dir))


def running_keyed_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fee event with its id's fee total so far."""
    return fees.running_keyed_sum(_fee_events(spark, tables_dir))


def count_or_timeout_snapshots(spark: SparkSession, tables_dir: str, size: int = 3, interval_ms: int = 60_000) -> DataFrame:
    """Fee window snapshots every ``size`` events or after ``interval_ms`` of waiting, and at close."""
    return fees.count_or_timeout_snapshots(fl.parse_lines(_fee_lines(spark, tables_dir)), size, interval_ms)


# --- documents ----------------------------------------------------------------------------


def token_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count of each document line's last token, in document order."""
    return documents.token_count(spread(read_table(spark, tables_dir, "documents")))


# --- the nightly export and current state ------------------------------------------------


def _books(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "payment_books")


def payment_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported payments as compact JSON with five numeric fields."""
    return exports.payment_json(_books(spark, tables_dir))


def export_daily_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily board built from the nightly export."""
    return exports.export_daily_board(_books(spark, tables_dir))


def export_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments missing from the capture or the export, or captured with other values."""
    return exports.export_reconciliation(_decoded(spark, tables_dir), _books(spark, tables_dir))


def export_late_capture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported payments captured only after their export night."""
    captured = _decoded(spark, tables_dir).unionByName(_recovered(spark, tables_dir))
    return reports.export_late_capture(captured, _books(spark, tables_dir))


PAYMENTS_SCHEMA = """jour_no bigint, acc_num bigint, fee_num int, dealer_num int, rec_flag int, deal_time bigint,
    event_ts timestamp, local_date date, export_date date"""


def load_payment_books(spark: SparkSession, books: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Merge usable export rows into a payments table keyed by jour_no; quarantine the rest."""
    usable = exports.export_usable(books).withColumn("__order", F.struct("export_date"))
    payments = MergedTable(spark, table_path, ["jour_no"], key_range("jour_no", PAYMENT_KEY_RANGE))
    payments.merge(usable)
    exports.export_quarantine(books).write.mode("overwrite").parquet(quarantine_path)
    return payments.read(PAYMENTS_SCHEMA).select(
        "jour_no", "acc_num", "fee_num", "dealer_num", "rec_flag", "deal_time", "event_ts", "local_date", "export_date"
    )


def payment_books_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nightly export validated and loaded as a payments table keyed by jour_no."""
    base = run_dir(spark, "payment_books_ingest")
    return load_payment_books(spark, _books(spark, tables_dir), f"{base}/payments", f"{base}/quarantine")


def payments_table(spark: SparkSession, path: str) -> MergedTable:
    """The current-state table of source payments at ``path``."""
    return MergedTable(spark, path, ["jour_no"], key_range("jour_no", PAYMENT_KEY_RANGE))


def payments_current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of each source payment after all inserts, updates, reads and deletes."""
    state = payments_table(spark, run_dir(spark, "payments_current_state"))
    state.merge(exports.changes(_messages(spark, tables_dir)))
    return exports.current_state(state.read(exports.STATE_SCHEMA))


# --- landing ------------------------------------------------------------------------------------


def raw_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message landed unparsed as text, partitioned by UTC+8 arrival date."""
    path = run_dir(spark, "raw_landing")
    land_raw(spark, _messages(spark, tables_dir), path)
    return read_landing(spark, path)


LANDING_COLUMNS = ("partition", "offset", "arrival_ts", "arrival_date", "key_text", "value_text")


def land_raw(spark: SparkSession, messages: DataFrame, path: str) -> None:
    """Append messages as text to a landing table, skipping positions it already holds."""
    from paysight.streaming.sinks import land, landed_before

    name, rows = uuid.uuid4().hex, cdc.raw_text(messages)
    held = landed_before(spark, path, "partition int, offset bigint, arrival_date date", name)
    # Copies of a message arrive at the same instant, so only the dates at hand are looked up.
    held = held.join(rows.select("arrival_date").distinct(), "arrival_date", "left_semi")
    land(rows.join(held, ["partition", "offset"], "left_anti"), path, "arrival_date", name)


LANDING_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("key_text", T.StringType()),
        T.StructField("value_text", T.StringType()),
        T.StructField("arrival_date", T.DateType()),
    ]
)


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    """The landed messages; none before the first landing."""
    return read_keyed_table(spark, path, LANDING_SCHEMA).select(*LANDING_COLUMNS)


def valid_payments_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity rules applied to raw message text, without decoding time fields."""
    return cdc.valid_payments_raw(_messages(spark, tables_dir))


def calendar_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day starts, meal boundaries, same-day flag and a readable label per decoded payment."""
    from paysight.plans.calendar import enrich

    return enrich(_decoded(spark, tables_dir))
