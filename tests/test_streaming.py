"""Streaming jobs: split input over several files and micro-batches, stop and restart
from the checkpoint, and compare the final tables with the batch queries."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from paysight import jobs
from paysight.operators.merge import read_merged
from paysight.plans import exports
from paysight.sources.tables import read_table
from paysight.streaming import jobs as S
from tests.conftest import data_dir
from tests.helpers import rows_of

PARTS = 4


@pytest.fixture(scope="module")
def split_tables(spark):
    """The odd tables split into PARTS files each, in arrival order, as two landing folders."""
    base = tempfile.mkdtemp(prefix="paysight-stream-")
    src = os.path.join(data_dir(), "odd")
    for name, order in (("cdc_messages", ["timestamp", "partition", "offset"]), ("fee_lines", ["line_no"])):
        df = read_table(spark, src, name).withColumn("__part", F.ntile(PARTS).over(_w(order)))
        for part in range(1, PARTS + 1):
            folder = os.path.join(base, name, "first" if part <= PARTS // 2 else "second")
            df.where(F.col("__part") == part).drop("__part").coalesce(1).write.mode("append").parquet(folder)
    return base, src


def _w(order):
    from pyspark.sql import Window

    return Window.orderBy(*order)


def _run_twice(run, base, name):
    """Run on the first half of the files, then again after the second half lands."""
    live = tempfile.mkdtemp(prefix=f"live-{name}-", dir=base)
    halves = [os.path.join(base, name, h) for h in ("first", "second")]
    for half in halves:
        for f in sorted(os.listdir(half)):
            if f.endswith(".parquet"):
                os.link(os.path.join(half, f), os.path.join(live, f"{os.path.basename(half)}-{f}"))
        run(live)
    return live


def _same(a, b, cols):
    assert rows_of([r.asDict() for r in a.select(*cols).collect()], cols) == rows_of(
        [r.asDict() for r in b.select(*cols).collect()], cols
    )


def test_cdc_ingest_restart_equals_batch(spark, split_tables):
    base, src = split_tables
    out = tempfile.mkdtemp(prefix="ingest-", dir=base)
    _run_twice(
        lambda live: S.cdc_ingest_job(spark, live, f"{out}/typed", f"{out}/quarantine", f"{out}/cp", max_files=1),
        base,
        "cdc_messages",
    )
    typed = spark.read.parquet(f"{out}/typed")
    quarantined = spark.read.parquet(f"{out}/quarantine")
    expected_q = jobs.cdc_quarantine(spark, src).dropDuplicates(["partition", "offset"])
    expected_t = jobs.cdc_decode(spark, src).join(expected_q, ["partition", "offset"], "left_anti").dropDuplicates(
        ["partition", "offset"]
    )
    _same(typed, expected_t, ["partition", "offset", "op", "acc_num", "fee_num", "deal_time", "local_date"])
    _same(quarantined, expected_q, ["partition", "offset", "value"])


def test_payments_upsert_equals_batch_state(spark, split_tables):
    base, src = split_tables
    out = tempfile.mkdtemp(prefix="upsert-", dir=base)
    _run_twice(lambda live: S.payments_upsert_job(spark, live, f"{out}/state", f"{out}/cp", max_files=1), base, "cdc_messages")
    streamed = exports.current_state(read_merged(spark, f"{out}/state", exports.STATE_SCHEMA))
    _same(streamed, jobs.payments_current_state(spark, src), list(exports.STATE_COLUMNS))


def test_quarantine_counts_equal_report(spark, split_tables):
    base, src = split_tables
    out = tempfile.mkdtemp(prefix="qc-", dir=base)
    _run_twice(lambda live: S.quarantine_counts_job(spark, live, f"{out}/counts", f"{out}/cp", max_files=1), base, "cdc_messages")
    cols = ["arrival_date", "messages", "decoded", "quarantined", "tombstones"]
    _same(read_merged(spark, f"{out}/counts", S.QUARANTINE_COUNTS_SCHEMA), jobs.quarantine_report(spark, src), cols)


def test_live_segment_counts_within_late_bounds(spark, split_tables):
    base, src = split_tables
    out = tempfile.mkdtemp(prefix="seg-", dir=base)
    _run_twice(
        lambda live: S.segment_counts_job(
            spark, live, f"{out}/counts", f"{out}/cp", board_path=f"{out}/board", max_files=1
        ),
        base,
        "cdc_messages",
    )
    live = {(r["local_date"], r["segment"]): r["n"] for r in S.read_segment_counts(spark, f"{out}/counts").collect()}
    hi = {(r["local_date"], r["segment"]): r["n"] for r in jobs.segment_counts(spark, src).collect()}
    impact = {(r["local_date"], r["segment"]): r["on_time_accounts"] for r in jobs.late_impact(spark, src).collect()}
    assert live
    for key, n in live.items():
        assert impact[key] <= n <= hi[key], key


def test_fee_ingest_restart_equals_batch(spark, split_tables):
    base, src = split_tables
    out = tempfile.mkdtemp(prefix="fees-", dir=base)
    _run_twice(
        lambda live: S.fee_ingest_job(spark, live, f"{out}/events", f"{out}/quarantine", f"{out}/cp", max_files=1),
        base,
        "fee_lines",
    )
    cols = ["line_no", "id", "time", "fee"]
    _same(spark.read.parquet(f"{out}/events"), jobs.delimited_ingest(spark, src), cols)
    lines = read_table(spark, src, "fee_lines").count()
    landed = spark.read.parquet(f"{out}/events").count() + spark.read.parquet(f"{out}/quarantine").count()
    assert landed == lines


def test_dedup_payments_one_row_per_payment(spark, split_tables):
    base, src = split_tables
    out = tempfile.mkdtemp(prefix="dedup-", dir=base)
    _run_twice(lambda live: S.dedup_payments_job(spark, live, f"{out}/p", f"{out}/cp", max_files=1), base, "cdc_messages")
    got = S.read_dedup_payments(spark, f"{out}/p")
    valid = jobs.valid_payments(spark, src)
    assert got.where("jour_no is not null").count() == valid.where("jour_no is not null").select("jour_no").distinct().count()
    assert got.where("jour_no is not null").select("jour_no").distinct().count() == got.where("jour_no is not null").count()
