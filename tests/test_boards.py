"""Boards that the live job and repairs share, and what corrections do to them.

All messages, ids and times here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

import pytest

from paysight import jobs
from paysight.boards import BoardTable
from paysight.config import DEFAULT_RULES
from paysight.sources import cdc
from paysight.streaming import jobs as streams
from tests.test_messages import DAY, body, lines, messages, stream_of

HOUR = 3_600_000
MARCH_4, MARCH_5 = dt.date(2026, 3, 4), dt.date(2026, 3, 5)


def valid(spark, *accounts_and_times):
    values = [body(account=str(a), jour=i, dealer="1001", time=DAY + t) for i, (a, t) in enumerate(accounts_and_times)]
    return cdc.valid_payments(cdc.decode_messages(messages(spark, values)))


def numbers(boards):
    return {r.local_date: (r.breakfastNum, r.lunchNum, r.dinnerNum, r.supermarketNum) for r in boards.collect()}


def test_only_changed_days_are_published(spark, tmp_path):
    table, published = BoardTable(spark, str(tmp_path)), []
    publish = lambda boards: published.append({r.local_date: json.loads(r.board)["lunchNum"] for r in boards.collect()})
    table.add(valid(spark, (1, 12 * HOUR), (2, 12 * HOUR), (-5, 36 * HOUR)))
    late = valid(spark, (1, 12 * HOUR + 1), (2**40, 36 * HOUR), (2**40, 36 * HOUR))
    assert numbers(table.add(late, publish)) == {MARCH_5: (0, 2, 0, 0)}
    assert numbers(table.add(late, publish)) == {}
    assert published == [{MARCH_5: 2}, {}]
    assert numbers(table.read()) == {MARCH_4: (0, 2, 0, 0), MARCH_5: (0, 2, 0, 0)}


def test_a_repair_cut_off_before_the_boards_change_is_repeated(spark, tmp_path):
    def killed(_):
        raise KeyboardInterrupt

    table, more = BoardTable(spark, str(tmp_path)), valid(spark, (1, 7 * HOUR), (2, 7 * HOUR))
    table.add(valid(spark, (1, 7 * HOUR)))
    with pytest.raises(KeyboardInterrupt):
        table.add(more, killed)
    assert numbers(table.read()) == {MARCH_4: (1, 0, 0, 0)}
    assert numbers(BoardTable(spark, str(tmp_path)).add(more)) == {MARCH_4: (2, 0, 0, 0)}


def test_live_updates_and_repairs_keep_each_other(spark, tmp_path):
    table = BoardTable(spark, f"{tmp_path}/boards")
    times = [(1, 7 * HOUR), (2, 7 * HOUR + 1), (3, 12 * HOUR), (4, 7 * HOUR + 2)]
    values = [body(account=str(a), jour=a, dealer="1001", time=DAY + t) for a, t in times]
    table.add(valid(spark, (9, 7 * HOUR)))
    source = stream_of(spark, messages(spark, values), "offset", f"{tmp_path}/in")
    streams.served_boards_job(spark, source, table, f"{tmp_path}/cp")
    assert numbers(table.read()) == {MARCH_4: (3, 1, 0, 0)}
    table.add(valid(spark, (9, 7 * HOUR), (10, 12 * HOUR)))
    # The live job drops account 4: lunch had closed its window.
    assert numbers(table.read()) == {MARCH_4: (3, 2, 0, 0)}


def test_repaired_days_are_exact_and_others_live(spark, tables_dir):
    repaired = numbers(jobs.board_backfill(spark, tables_dir))
    captured, served = numbers(jobs.daily_board(spark, tables_dir)), numbers(streams.merged_board_table(spark, tables_dir))
    assert repaired and repaired.items() <= served.items()
    for day in served.keys() - repaired.keys():
        assert all(live <= full for live, full in zip(served[day], captured[day]))


def plain_segment(dealer, time):
    if dealer in DEFAULT_RULES.supermarket_dealers:
        return "supermarket"
    return next((m.name for m in DEFAULT_RULES.meals if m.start_ms <= time % (24 * HOUR) < m.end_ms), None)


def test_corrections_by_sets(spark, tables_dir):
    board, final, days = defaultdict(set), defaultdict(set), {}

    def count(side, r):
        side[(r.deal_time // (24 * HOUR), plain_segment(r.dealer_num, r.deal_time))].add(r.acc_num)

    for r in jobs.valid_payments(spark, tables_dir).collect():
        count(board, r)
        if r.jour_no is None:
            count(final, r)
    for r in jobs.payments_current_state(spark, tables_dir).collect():
        codes = r.rec_flag == "1" and r.fee_num in DEFAULT_RULES.fee_types and r.dealer_num in DEFAULT_RULES.dealers
        if codes and r.acc_num is not None and r.deal_time is not None and not -(2**31) <= r.deal_time < 2**31:
            count(final, r)
    for day, segment in board.keys() | final.keys():
        if segment is not None:
            a, b = board[day, segment], final[day, segment]
            days[dt.date(1970, 1, 1) + dt.timedelta(days=day), segment] = (len(a), len(b), len(a - b), len(b - a))
    found = jobs.correction_impact(spark, tables_dir).collect()
    assert {(r[0], r[1]): tuple(r[2:]) for r in found} == days and len(found) == len(days)


def test_corrections_of_made_up_payments(spark, tmp_path):
    def change(op, jour, account, flag="1", time=DAY):
        image = {"JourNo": jour, "AccNum": account, "FeeNum": "50", "DealerNum": "1003", "RecFlag": flag, "DealTime": time}
        return json.dumps({"before": image if op == "d" else None, "after": None if op == "d" else image, "op": op})

    values = [change("c", 1, 7), change("c", 2, 7), change("c", 3, 8), change("c", 4, 9), change("c", 5, 10, flag="0")]
    values += [change("u", 1, 7, flag="0"), change("d", 3, 8), change("u", 4, 9, time=DAY + 24 * HOUR), change("u", 5, 10)]
    values += [change("c", None, 11), change("r", 6, 12)]
    messages(spark, values).coalesce(1).write.parquet(f"{tmp_path}/cdc_messages.parquet")
    found = {r.local_date: tuple(r[2:]) for r in jobs.correction_impact(spark, str(tmp_path)).collect()}
    # The board holds 7, 8, 9 and 11; in the end these are 7, 10, 11 and 12, and 9 has moved on a day.
    assert found == {MARCH_4: (4, 4, 2, 2), MARCH_5: (0, 1, 0, 1)}


def test_fee_lines_beyond_windows_are_set_aside(spark, tmp_path):
    values = [f"1,{DAY},5", f"1,{DAY * 1_000_000},7", "junk"]
    source = stream_of(spark, lines(spark, values), "line_no", f"{tmp_path}/in")
    streams.fee_ingest_job(spark, source, f"{tmp_path}/e", f"{tmp_path}/q", f"{tmp_path}/cp", windowed=True)
    assert [r.line_no for r in spark.read.parquet(f"{tmp_path}/e").collect()] == [0]
    aside = {r.line_no: r.reason for r in spark.read.parquet(f"{tmp_path}/q").collect()}
    assert aside == {1: "time_beyond_windows", 2: "too_few_fields"}
