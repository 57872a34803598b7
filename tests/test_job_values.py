"""Jobs over small made-up tables give values worked out by hand."""

from __future__ import annotations

import datetime as dt

from paysight import jobs
from paysight.streaming import jobs as streams
from tests.test_messages import DAY, body, lines, messages, stream_of

HOUR = 3_600_000
LAST = 2**63 - 1


def tables(spark, tmp_path, **named):
    for name, rows in named.items():
        rows.coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_times_at_the_ends_of_64_bits(spark, tmp_path):
    times = [LAST, -(2**63), DAY + 8 * HOUR, -LAST, LAST - HOUR]
    src = tables(spark, tmp_path, cdc_messages=messages(spark, [body(time=t, jour=i) for i, t in enumerate(times)]))
    found = jobs.normalize_event_time(spark, src).collect()
    assert {r.deal_time: r.shifted_ms for r in found} == {
        LAST: LAST - 8 * HOUR,
        -(2**63): None,
        DAY + 8 * HOUR: DAY,
        -LAST: None,
        LAST - HOUR: LAST - 9 * HOUR,
    }
    assert all(r.restored_ms == r.deal_time for r in found if r.shifted_ms is not None)
    bounds = {r.offset: r.meal_bounds for r in jobs.calendar_enrich(spark, src).collect()}
    assert bounds[2] == [DAY + h * HOUR for h in (6, 9, 11, 13, 16, 19)]
    assert len(bounds) == 5 and bounds[1] == [None] * 6
    deltas = {(r.local_date, r.n) for r in jobs.interval_deltas(spark, src).collect()}
    assert (dt.date(2026, 3, 4), 1) in deltas
    ticks = [r for r in jobs.periodic_snapshots(spark, src).collect() if r.local_date == dt.date(2026, 3, 4)]
    assert len(ticks) == 16 * 60 and {r.n for r in ticks} == {1}
    assert jobs.late_rows(spark, src).where(f"deal_time = {DAY + 8 * HOUR}").count() == 1


def test_an_impossible_time_does_not_close_windows(spark, tmp_path):
    times = [DAY + 7 * HOUR, (DAY + 7 * HOUR) * 1_000_000, DAY + 8 * HOUR, DAY + 12 * HOUR, DAY + 8 * HOUR + 1]
    raw = messages(spark, [body(account=str(i), jour=i, dealer="1001", time=t) for i, t in enumerate(times)])
    source = stream_of(spark, raw, "offset", f"{tmp_path}/in")
    streams.segment_counts_job(spark, source, f"{tmp_path}/n", f"{tmp_path}/cp")
    live = {r.segment: r.n for r in streams.read_segment_counts(spark, f"{tmp_path}/n").collect()}
    streams.late_audit_job(spark, source, f"{tmp_path}/late", f"{tmp_path}/state", f"{tmp_path}/cp2")
    late = [r.offset for r in spark.read.parquet(f"{tmp_path}/late").collect()]
    assert (live, late) == ({"breakfast": 2, "lunch": 1}, [4])


def test_replay_and_landing(spark, tmp_path):
    raw = messages(spark, [body(), None, "broken"])
    raw = raw.unionByName(raw.limit(1))
    src = tables(spark, tmp_path, cdc_messages=raw)
    second = dt.datetime(2026, 3, 4, 0, 0, 1, tzinfo=dt.timezone.utc)
    assert sorted(r.offset for r in jobs.replay_from_timestamp(spark, src, start=second).collect()) == [1, 2]
    # Messages arrive from 08:00 on, UTC+8; the local day began at 16:00 UTC.
    assert jobs.replay_from_timestamp(spark, src, as_of=second).count() == 4
    assert jobs.replay_from_timestamp(spark, src, as_of=second + dt.timedelta(hours=16)).count() == 0
    landed = {r.offset: (str(r.arrival_date), r.value_text) for r in jobs.raw_landing(spark, src).collect()}
    assert landed == {0: ("2026-03-04", body()), 1: ("2026-03-04", None), 2: ("2026-03-04", "broken")}


def test_landing_twice_adds_only_what_is_new(spark, tmp_path):
    raw = messages(spark, [body(), None, "broken"])
    jobs.land_raw(spark, raw.limit(2), f"{tmp_path}/landing")
    jobs.land_raw(spark, raw, f"{tmp_path}/landing")
    assert sorted(r.offset for r in jobs.read_landing(spark, f"{tmp_path}/landing").collect()) == [0, 1, 2]
    # A stream that starts on a table with rows leaves them alone, too.
    source = stream_of(spark, messages(spark, [body(), None, "broken", "new", "new"]), "offset", f"{tmp_path}/in")
    streams.raw_landing_job(spark, source, f"{tmp_path}/landing", f"{tmp_path}/cp")
    assert sorted(r.offset for r in jobs.read_landing(spark, f"{tmp_path}/landing").collect()) == [0, 1, 2, 3, 4]


def test_payments_since_midnight(spark, tmp_path):
    times = [DAY - 1, DAY, DAY + 30 * HOUR]
    src = tables(spark, tmp_path, cdc_messages=messages(spark, [body(time=t) for t in times]))
    noon = dt.datetime(2026, 3, 4, 12, tzinfo=jobs.UTC8)
    assert sorted(r.deal_time for r in jobs.payments_since_midnight(spark, src, as_of=noon).collect()) == times[1:]


def test_closed_windows_come_once(spark, tmp_path):
    values = [f"1,{DAY},5", f"1,{DAY + 1},6", "junk", f"2,{DAY + 2},1", f"1,{DAY + 301_000},7", f"1,{DAY + 3},100"]
    source = stream_of(spark, lines(spark, values), "line_no", f"{tmp_path}/in")
    for _ in range(2):
        streams.closed_windows_job(spark, source, f"{tmp_path}/out", f"{tmp_path}/cp")
    found = streams.read_keyed_table(spark, f"{tmp_path}/out", streams.FEE_WINDOW_SCHEMA).collect()
    assert sorted((r.id, r.fee_sum, r.events) for r in found) == [(1, 11, 2), (2, 1, 1)]


def test_payment_json(spark, tmp_path):
    schema = "jour_no bigint, acc_num bigint, fee_num int, dealer_num int, deal_time bigint, rec_flag int, export_date date"
    rows = [(9, 7, 50, 1001, DAY, 1, dt.date(2026, 3, 5)), (8, None, 98, None, -1, 0, dt.date(2026, 3, 5))]
    src = tables(spark, tmp_path, payment_books=spark.createDataFrame(rows, schema))
    assert {r.jour_no: r.json for r in jobs.payment_json(spark, src).collect()} == {
        9: f'{{"accNum":7,"feeNum":50,"dealerNum":1001,"dealTime":{DAY},"recFlag":1}}',
        8: '{"accNum":null,"feeNum":98,"dealerNum":null,"dealTime":-1,"recFlag":0}',
    }
