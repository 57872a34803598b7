"""Decoding of odd but possible messages and fee times, and streams cut into one row per batch.

All messages, ids and times here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from paysight.plans import exports, fees
from paysight.sources import cdc
from paysight.sources import fee_lines as fl
from paysight.sources.tables import FEE_LINE_SCHEMA, MESSAGE_SCHEMA
from paysight.streaming import jobs as streams

DAY = 1_772_582_400_000  # 2026-03-04 00:00 on the wall clock


def body(account="7", time=DAY, op="c", jour=1, dealer="1003", **more):
    image = {"JourNo": jour, "AccNum": account, "FeeNum": "50", "DealerNum": dealer, "RecFlag": "1", "DealTime": time}
    return json.dumps({"before": None, "after": image, "source": {}, "op": op} | more)


def messages(spark, values):
    start = dt.datetime(2026, 3, 4, tzinfo=dt.timezone.utc)
    rows = [
        (None, v.encode() if isinstance(v, str) else v, "t", 0, i, start + dt.timedelta(seconds=i), 0)
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_one_json_object(spark):
    good = [body() + "\n", "\t\r\n" + body() + " ", body()]
    bad = [body() + body(), body() + " junk}", body() + "] {}", "NaN", b"\xff" + body().encode(), "", "[]", body()[:-3]]
    bad.append(body().replace('"7"', '"\xff"').encode("latin-1"))
    raw = messages(spark, good + bad)
    kept = list(range(len(good)))
    assert sorted(r.offset for r in cdc.decode_messages(raw).collect()) == kept
    assert sorted(r.offset for r in cdc.valid_payments_raw(raw).collect()) == kept
    assert sorted(r["__order"].offset for r in exports.changes(raw).collect()) == kept
    assert cdc.quarantine(cdc.parse_messages(raw, keep_raw=True)).count() == len(bad)


def test_huge_time_and_account_text(spark):
    values = [body(time=DAY * 1_000_000), body(time=-(2**63)), body(account="7\n"), body(account="-07")]
    rows = {r.offset: r for r in cdc.decode_messages(messages(spark, values)).collect()}
    assert rows[0].deal_time == DAY * 1_000_000 and rows[0].event_ts is None and rows[0].local_date is None
    assert rows[1].deal_time == -(2**63)
    assert rows[2].acc_num is None and rows[3].acc_num == -7


def test_quoted_before_key_keeps_the_time(spark):
    (row,) = exports.changes(messages(spark, [body(before={"JourNo": "1"})])).collect()
    assert (row.jour_no, row.deal_time) == (1, DAY)


def lines(spark, values):
    start = dt.datetime(2026, 3, 4, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(i, start + dt.timedelta(seconds=i), v) for i, v in enumerate(values)], FEE_LINE_SCHEMA)


def test_far_fee_times(spark):
    parsed = fl.parse_lines(lines(spark, ["1,9999999999999,7", "1,1772582400000000000,5", "1,9223372036854775,4"]))
    events = fl.fee_events(parsed)
    far = events.where("event_ts is not null").selectExpr("time", "unix_millis(event_ts) as ms").collect()
    assert [(r.time, r.ms) for r in far] == [(9999999999999, 9999999999999)]
    sums = {r.first_time: r.fee_sum for r in fees.keyed_window_sum(events).select("first_time", "fee_sum").collect()}
    assert sums == {9999999999999: 7, 1772582400000000000: 5, 9223372036854775: 4}
    found = fees.count_or_timeout_snapshots(parsed).select("at_line", "cause", "running_fee").collect()
    assert sorted(map(tuple, found)) == sorted((i, c, f) for i, f in ((0, 7), (1, 5), (2, 4)) for c in ("final", "timeout"))


def stream_of(spark, frame, order, folder):
    """A stream that brings one row per batch, in order."""
    rows = frame.orderBy(order).collect()
    for i, row in enumerate(rows):
        spark.createDataFrame([row], frame.schema).coalesce(1).write.mode("append").parquet(f"{folder}/{i:03d}")
    return spark.readStream.schema(frame.schema).option("maxFilesPerTrigger", 1).parquet(f"{folder}/*")


def test_fee_stream_drops_late_lines(spark, tmp_path):
    values = [f"1,{DAY + 1000},5", f"1,{DAY + 300_999},1", f"1,{DAY + 2000},9", f"1,{DAY + 302_000},2", f"1,{DAY + 3000},90"]
    source = stream_of(spark, lines(spark, values), "line_no", f"{tmp_path}/in")
    streams.window_sum_job(spark, source, f"{tmp_path}/out", f"{tmp_path}/cp")
    got = streams.read_merged(spark, f"{tmp_path}/out", streams.FEE_WINDOW_SCHEMA)
    # The watermark reaches the first window's last millisecond with the second line.
    assert sorted((r.fee_sum, r.events) for r in got.collect()) == [(3, 2), (5, 1)]


def test_live_counts_and_late_audit_cover_each_payment_once(spark, tmp_path):
    hour = 3_600_000
    times = [8 * hour, 9 * hour + 2999, 8 * hour + 5, 11 * hour, 8 * hour + 6]
    values = [body(account=str(i), jour=i, dealer="1001", time=DAY + t) for i, t in enumerate(times)]
    raw, published = messages(spark, values), []
    source = stream_of(spark, raw, "offset", f"{tmp_path}/in")
    publish = lambda rows, batch: published.extend(r.board for r in rows.collect())
    streams.segment_counts_job(
        spark, source, f"{tmp_path}/n", f"{tmp_path}/cp", board_path=f"{tmp_path}/board", publish=publish
    )
    live = {r.segment: r.n for r in streams.read_segment_counts(spark, f"{tmp_path}/n").collect()}
    streams.late_audit_job(spark, source, f"{tmp_path}/late", f"{tmp_path}/state", f"{tmp_path}/cp2")
    late = sorted(r.offset for r in spark.read.parquet(f"{tmp_path}/late").collect())
    assert (live, late) == ({"breakfast": 1, "lunch": 1}, [2, 4])
    assert json.loads(published[-1])["lunchNum"] == 1


def test_snapshots_hold_every_tick(spark, tmp_path):
    minute = 60_000
    times = [120 * minute + 1, 122 * minute + 5000, 116 * minute + 1, 124 * minute + 5000]
    values = [body(account=str(i), jour=i, time=DAY + t) for i, t in enumerate(times)]
    source = stream_of(spark, messages(spark, values), "offset", f"{tmp_path}/in")
    streams.supermarket_snapshot_job(spark, source, f"{tmp_path}/out", f"{tmp_path}/state", f"{tmp_path}/cp")
    rows = streams.read_keyed_table(spark, f"{tmp_path}/out", streams.SNAPSHOTS_SCHEMA).collect()
    ticks = {round(r.tick_ts.replace(tzinfo=dt.timezone.utc).timestamp() * 1000) + 8 * 3_600_000 - DAY: r.n for r in rows}
    assert sorted(t // minute for t in ticks) == list(range(117, 125)) and len(rows) == 8
    assert ticks[117 * minute] == 1 and ticks[124 * minute] == 3


def test_deduplicated_table_holds_each_payment_once(spark, tmp_path):
    source = stream_of(spark, messages(spark, [body(), body(), body(jour=2), body()]), "offset", f"{tmp_path}/in")
    streams.dedup_payments_job(spark, source, f"{tmp_path}/out", f"{tmp_path}/cp")
    assert sorted((r.jour_no, r.offset) for r in streams.read_dedup_payments(spark, f"{tmp_path}/out").collect()) == [(1, 0), (2, 2)]
