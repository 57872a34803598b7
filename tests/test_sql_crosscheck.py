"""Each query equals its cross-check statement in DuckDB SQL, as a multiset of rows."""

from __future__ import annotations

import pytest

from paysight import boards, jobs
from paysight.plans import counts, documents, fees, history, reports
from paysight.sources import cdc
from tests.helpers import assert_same

CASES = {
    "cdc_decode": (jobs.cdc_decode, cdc.CDC_DECODE_SQL),
    "cdc_quarantine": (jobs.cdc_quarantine, cdc.CDC_QUARANTINE_SQL),
    "valid_payments": (jobs.valid_payments, cdc.VALID_PAYMENTS_SQL),
    "segment_counts": (jobs.segment_counts, counts.SEGMENT_COUNTS_SQL),
    "daily_board": (jobs.daily_board, counts.DAILY_BOARD_SQL),
    "board_json": (jobs.board_json, counts.BOARD_JSON_SQL),
    "supermarket_daily": (jobs.supermarket_daily, counts.SUPERMARKET_DAILY_SQL),
    "breakfast_daily": (jobs.breakfast_daily, counts.BREAKFAST_DAILY_SQL),
    "lunch_daily": (jobs.lunch_daily, counts.LUNCH_DAILY_SQL),
    "dinner_daily": (jobs.dinner_daily, counts.DINNER_DAILY_SQL),
    "distinct_bitmap": (jobs.distinct_bitmap, counts.DISTINCT_ACCOUNTS_DAILY_SQL),
    "distinct_set": (jobs.distinct_set, counts.DISTINCT_CHANNEL_DAILY_SQL),
    "segment_span_distinct": (jobs.segment_span_distinct, counts.SEGMENT_SPAN_DISTINCT_SQL),
    "weekly_segment_visitors": (jobs.weekly_segment_visitors, counts.WEEKLY_SEGMENT_VISITORS_SQL),
    "segment_overlap": (jobs.segment_overlap, counts.SEGMENT_OVERLAP_SQL),
    "repeat_diners": (jobs.repeat_diners, counts.REPEAT_DINERS_SQL),
    "new_accounts_daily": (jobs.new_accounts_daily, counts.NEW_ACCOUNTS_DAILY_SQL),
    "hourly_channel_visitors": (jobs.hourly_channel_visitors, counts.HOURLY_CHANNEL_VISITORS_SQL),
    "segment_payment_volume": (jobs.segment_payment_volume, counts.SEGMENT_PAYMENT_VOLUME_SQL),
    "meal_counts_inclusive": (jobs.meal_counts_inclusive, counts.MEAL_COUNTS_INCLUSIVE_SQL),
    "arrival_day_counts": (jobs.arrival_day_counts, counts.ARRIVAL_DAY_COUNTS_SQL),
    "interval_deltas": (jobs.interval_deltas, counts.INTERVAL_DELTAS_SQL),
    "arrival_delay_profile": (jobs.arrival_delay_profile, counts.ARRIVAL_DELAY_PROFILE_SQL),
    "running_distinct": (jobs.running_distinct, history.RUNNING_DISTINCT_SQL),
    "board_history": (jobs.board_history, history.BOARD_HISTORY_SQL),
    "late_rows": (jobs.late_rows, history.LATE_ROWS_SQL),
    "delimited_ingest": (jobs.delimited_ingest, fees.DELIMITED_INGEST_SQL),
    "keyed_window_sum": (jobs.keyed_window_sum, fees.KEYED_WINDOW_SUM_SQL),
    "running_keyed_sum": (jobs.running_keyed_sum, fees.RUNNING_KEYED_SUM_SQL),
    "running_window_sum": (jobs.running_window_sum, fees.RUNNING_WINDOW_SUM_SQL),
    "board_backfill": (jobs.board_backfill, boards.BOARD_BACKFILL_SQL),
    "dealer_hourly_load": (jobs.dealer_hourly_load, reports.DEALER_HOURLY_LOAD_SQL),
    "export_late_capture": (jobs.export_late_capture, reports.EXPORT_LATE_CAPTURE_SQL),
    "token_count": (jobs.token_count, documents.TOKEN_COUNT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_crosscheck_sql(spark, tables_dir, name):
    job, sql = CASES[name]
    assert_same(job(spark, tables_dir), tables_dir, sql)
