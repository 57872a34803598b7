"""Golden cases built in the test: boundaries, the reset board, bad messages,
bitmap edge values, fee windows and time columns.

All messages, accounts and lines below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from paysight.operators.distinct import bitmap_distinct
from paysight.plans import calendar, counts, fees, history
from paysight.sources import cdc
from paysight.sources import fee_lines as fl
from paysight.sources.tables import FEE_LINE_SCHEMA, MESSAGE_SCHEMA

UTC = dt.timezone.utc
BASE_ARRIVAL = dt.datetime(2023, 2, 17, 0, 0, tzinfo=UTC)

# (seq, DealTime, AccNum, DealerNum, overrides) for payments on 2023-02-17/18 (UTC+8 wall clock).
GOLDEN = [
    (1, 1676611800000, "10", "1003", {}),
    (2, 1676613599999, "1", "1001", {}),
    (3, 1676613600000, "1", "1001", {}),
    (4, 1676614200000, "11", "1009", {"FeeNum": "98"}),
    (5, 1676614800000, "1", "1002", {"FeeNum": "100"}),
    (6, 1676624399999, "2", "1004", {}),
    (7, 1676624400000, "3", "1001", {}),
    (8, 1676631600000, "1", "1007", {}),
    (9, 1676631660000, "4", "1001", {"op": "u"}),
    (10, 1676631720000, "4", "1001", {"RecFlag": "0"}),
    (11, 1676631780000, "4", "1001", {"FeeNum": "7"}),
    (12, 1676631840000, "4", "1005", {}),
    (13, 1676649600000, "2", "1015", {}),
    (14, 1676678399999, "10", "1003", {}),
    (15, 1676678400000, "10", "1003", {}),
    (16, 1676701800000, "5", "1008", {}),
]

# Board after each counted payment: (seq, reset board, dated board), breakfast/lunch/dinner/supermarket.
EXPECTED_BOARDS = {
    1: ((0, 0, 0, 1), (0, 0, 0, 1)),
    3: ((1, 0, 0, 0), (1, 0, 0, 1)),
    4: ((1, 0, 0, 2), (1, 0, 0, 2)),
    5: ((1, 0, 0, 0), (1, 0, 0, 2)),
    6: ((2, 0, 0, 0), (2, 0, 0, 2)),
    8: ((2, 1, 0, 0), (2, 1, 0, 2)),
    13: ((2, 1, 1, 0), (2, 1, 1, 2)),
    14: ((2, 1, 1, 2), (2, 1, 1, 2)),
    15: ((2, 1, 1, 1), (0, 0, 0, 1)),
    16: ((1, 0, 0, 0), (1, 0, 0, 1)),
}


def message(deal_time, acc, dealer, overrides):
    after = {"AccNum": acc, "FeeNum": "50", "DealerNum": dealer, "RecFlag": "1", "DealTime": deal_time}
    op = overrides.get("op", "c")
    after.update({k: v for k, v in overrides.items() if k != "op"})
    return json.dumps({"before": None, "after": after, "source": {}, "op": op}, separators=(",", ":"))


def messages_df(spark, bodies):
    rows = [
        (None, None if b is None else b.encode(), "t", 0, i, BASE_ARRIVAL + dt.timedelta(seconds=i), 0)
        for i, b in enumerate(bodies)
    ]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


@pytest.fixture
def golden(spark):
    return messages_df(spark, [message(t, a, d, o) for _, t, a, d, o in GOLDEN])


def boards_by_seq(df, cols):
    out = {}
    for r in df.collect():
        out[r["offset"] + 1] = tuple(r[c] for c in cols)
    return out


BOARD_COLS = ["breakfastNum", "lunchNum", "dinnerNum", "supermarketNum"]


def test_golden_daily_board(golden):
    board = counts.daily_board(cdc.valid_payments(cdc.decode_messages(golden)))
    got = {r["local_date"].isoformat(): tuple(r[c] for c in BOARD_COLS) for r in board.collect()}
    assert got == {"2023-02-17": (2, 1, 1, 2), "2023-02-18": (1, 0, 0, 1)}


def test_golden_reset_board(golden):
    valid = cdc.valid_payments(cdc.decode_messages(golden))
    reset = boards_by_seq(history.board_history_reset(valid), BOARD_COLS)
    dated = boards_by_seq(history.board_history(valid), BOARD_COLS)
    assert set(reset) == set(EXPECTED_BOARDS)
    for seq, (want_reset, want_dated) in EXPECTED_BOARDS.items():
        assert reset[seq] == want_reset, seq
        assert dated[seq] == want_dated, seq


def test_reset_board_splits_into_many_chunks(golden):
    """The two-level running aggregate gives the same boards with one-second chunks."""
    valid = cdc.valid_payments(cdc.decode_messages(golden))
    fine = boards_by_seq(history.board_history_reset(valid, chunk_us=1_000_000), BOARD_COLS)
    coarse = boards_by_seq(history.board_history_reset(valid, chunk_us=10**15), BOARD_COLS)
    assert fine == coarse


GOOD = '{"before":null,"after":{"AccNum":"1","FeeNum":"50","DealerNum":"1007","RecFlag":"1","DealTime":1676631600000},"source":{},"op":"c"}'


@pytest.mark.parametrize(
    "body, decodes, quarantined",
    [
        (GOOD, True, False),
        (GOOD[:-5], False, True),
        ("", False, True),
        (None, False, True),
        (GOOD.replace('"', "'"), False, True),
        ('{"schema":{},"payload":' + GOOD + "}", False, True),
        (GOOD.replace('"source":{}', '"source":"x"'), False, True),
        (GOOD.replace("1676631600000", '"1676631600000"'), False, True),
        (GOOD.replace("1676631600000", "1.5"), False, True),
        (GOOD.replace("1676631600000", "1000"), False, True),
        (GOOD.replace('"op":"c"', '"op":"c","extra":1'), True, False),
        (GOOD.replace('"RecFlag":"1"', '"RecFlag":1'), True, False),
        (GOOD.replace('"FeeNum":"50",', ""), True, True),
        (GOOD.replace('"AccNum":"1"', '"AccNum":"x"'), True, True),
        (GOOD.replace('"AccNum":"1"', '"AccNum":"3000000000"'), True, False),
    ],
)
def test_bad_and_unusual_messages(spark, body, decodes, quarantined):
    parsed = cdc.parse_messages(messages_df(spark, [body]), keep_raw=True)
    assert (cdc.decoded(parsed).count() == 1) == decodes
    assert (cdc.quarantine(parsed).count() == 1) == quarantined


def test_account_text_forms(spark):
    bodies = [GOOD.replace('"AccNum":"1"', f'"AccNum":{a}') for a in ('"007"', "7", '" 7"', '"-3"')]
    accs = [r["acc_num"] for r in cdc.decode_messages(messages_df(spark, bodies)).orderBy("offset").collect()]
    assert accs == [7, 7, None, -3]


def test_dealer_sent_as_number_routes_to_supermarket(spark):
    body = GOOD.replace('"DealerNum":"1007"', '"DealerNum":1003')
    rows = counts.segment_counts(cdc.valid_payments(cdc.decode_messages(messages_df(spark, [body])))).collect()
    assert [(r["segment"], r["n"]) for r in rows] == [("supermarket", 1)]


def test_bitmap_distinct_over_64_bit_range(spark):
    values = [0, 1, 1, -1, 32768, 32769, -32768, 2147483647, -2147483648, 2**62, -(2**63)]
    df = spark.createDataFrame([(1, v) for v in values], "g int, v bigint")
    assert bitmap_distinct(df, ["g"], "v", "n").first()["n"] == len(set(values))


def fee_df(spark, lines):
    rows = [(i + 1, BASE_ARRIVAL + dt.timedelta(seconds=i), v) for i, v in enumerate(lines)]
    return spark.createDataFrame(rows, FEE_LINE_SCHEMA)


def test_fee_windows_ordered_series(spark):
    lines = [f"1,{1676602800000 + 60000 * i},{i}" for i in range(12)]
    events = fl.fee_events(fl.parse_lines(fee_df(spark, lines)))
    sums = {(r["first_time"], r["fee_sum"]) for r in fees.keyed_window_sum(events).collect()}
    assert sums == {(1676602800000, 10), (1676603100000, 35), (1676603400000, 21)}
    running = [r["running_fee"] for r in fees.running_window_sum(events).orderBy("line_no").collect()]
    assert running == [0, 1, 3, 6, 10, 5, 11, 18, 26, 35, 10, 21]


@pytest.mark.parametrize(
    "line, ok",
    [
        ("1,1676602800000,3", True),
        (" 1 ,\t1676602800000 , 3\r", True),
        ("1,1676602800000,3,extra,more", True),
        ("# comment", False),
        ("", False),
        ("1,1676602800000", False),
        ("1,1676602800000,x", False),
        ("1,2023-02-17,3", False),
        ("3000000000,1676602800000,3", False),
        ("1,1676602800000,-2147483648", True),
    ],
)
def test_fee_line_parsing(spark, line, ok):
    parsed = fl.parse_lines(fee_df(spark, [line]))
    assert fl.fee_events(parsed).count() == (1 if ok else 0)
    assert fl.fee_quarantine(parsed).count() == (0 if ok else 1)


def test_count_or_timeout_snapshots(spark):
    # Four lines of one window; the fourth arrives more than a minute after the third.
    start = 1676602800000
    lines = [f"1,{start + 1000 * i},{i + 1}" for i in range(4)]
    rows = [
        (1, BASE_ARRIVAL, lines[0]),
        (2, BASE_ARRIVAL + dt.timedelta(seconds=1), lines[1]),
        (3, BASE_ARRIVAL + dt.timedelta(seconds=2), lines[2]),
        (4, BASE_ARRIVAL + dt.timedelta(seconds=100), lines[3]),
    ]
    parsed = fl.parse_lines(spark.createDataFrame(rows, FEE_LINE_SCHEMA))
    snaps = fees.count_or_timeout_snapshots(parsed, size=3, interval_ms=60_000)
    got = sorted((r["at_line"], r["cause"], r["running_fee"]) for r in snaps.collect())
    assert got == [(3, "count", 6), (4, "final", 10), (4, "timeout", 10)]


def test_time_columns(spark):
    body = GOOD.replace("1676631600000", "1677064204000")
    df = messages_df(spark, [body]).withColumn("timestamp", F.timestamp_millis(F.lit(1676588400000)))
    row = calendar.enrich(cdc.decode_messages(df)).first()
    assert row["replay_start"] == 1676476800000
    assert row["local_day_start"] == 1676563200000
    assert row["prev_local_day_start"] == 1676476800000
    assert row["arrival_label"] == "1676588400000|2023-02-17 07:00:00"
    assert row["meal_bounds"] == [1677024000000 + h * 3600000 for h in (6, 9, 11, 13, 16, 19)]


def test_idle_sessions_join_at_exactly_the_gap(spark, golden):
    hour = 3_600_000
    times = [1676611800000, 1676611800000 + 6 * hour, 1676611800000 + 12 * hour + 1]
    bodies = [message(t, str(i), "1003", {}) for i, t in enumerate(times)]
    out = history.distinct_idle_expiry(cdc.valid_payments(cdc.decode_messages(messages_df(spark, bodies))))
    assert sorted((r["payments"], r["n"]) for r in out.collect()) == [(1, 1), (2, 2)]


def test_periodic_snapshots_reach_the_final_count(spark, golden):
    valid = cdc.valid_payments(cdc.decode_messages(golden))
    snaps = history.periodic_snapshots(valid)
    final = {
        (r["local_date"], r["segment"]): r["n"]
        for r in snaps.groupBy("local_date", "segment").agg(F.max("n").alias("n")).collect()
    }
    exact = {(r["local_date"], r["segment"]): r["n"] for r in counts.segment_counts(valid).collect()}
    assert final == exact


def test_golden_meal_windows(golden):
    rows = counts.meal_windows(cdc.valid_payments(cdc.decode_messages(golden))).withColumn(
        "start", F.date_format("window_start", "dd HH:mm")
    ).withColumn("end", F.date_format("window_end", "dd HH:mm"))
    got = sorted((r["segment"], r["start"], r["end"], r["payments"], r["accounts"]) for r in rows.collect())
    assert got == [
        ("breakfast", "16 22:00", "17 01:00", 3, 2),
        ("breakfast", "17 22:00", "18 01:00", 1, 1),
        ("dinner", "17 08:00", "17 11:00", 1, 1),
        ("lunch", "17 03:00", "17 05:00", 1, 1),
    ]


def test_golden_last_canteen_time(golden):
    valid = cdc.valid_payments(cdc.decode_messages(golden))
    rows = history.board_history(valid, with_last_canteen_time=True).collect()
    times = {seq: time for seq, time, *_ in GOLDEN}
    latest = {1: None, 3: 3, 4: 3, 5: 5, 6: 6, 8: 8, 13: 13, 14: 13, 15: None, 16: 16}
    assert {r["offset"] + 1: r["last_canteen_time"] for r in rows} == {s: times.get(n) for s, n in latest.items()}


def test_inserts_copies_and_typed_codes(spark):
    odd = GOOD.replace('"FeeNum":"50"', '"FeeNum":"050"').replace('"RecFlag":"1"', '"RecFlag":"x"')
    raw = messages_df(spark, [GOOD, odd, GOOD.replace('"op":"c"', '"op":"C"'), GOOD.replace('"op":"c"', '"op":"u"')])
    twice = raw.unionByName(raw)
    rows = cdc.decode_messages(twice)
    assert sorted(r["offset"] for r in cdc.inserts(rows).collect()) == [0, 0, 1, 1]
    assert sorted(r["offset"] for r in cdc.dedup_positions(twice).collect()) == [0, 1, 2, 3]
    typed = cdc.typed_payments(rows).orderBy("offset").collect()
    assert [(r["fee_num"], r["dealer_num"], r["rec_flag"]) for r in typed] == [(50, 1007, 1), (50, 1007, None)]
