"""Laws that tie queries together, and error bounds of the estimates."""

from __future__ import annotations

from pyspark.sql import functions as F

from paysight import jobs


def _map(df, key, value):
    return {tuple(r[k] for k in key): r[value] for r in df.collect()}


def test_estimates_within_stated_error(spark, tables_dir):
    exact = _map(jobs.segment_counts(spark, tables_dir), ["local_date", "segment"], "n")
    est = _map(jobs.distinct_approx(spark, tables_dir), ["local_date", "segment"], "n_est")
    assert set(est) == set(exact)
    errs = [abs(est[k] - exact[k]) / exact[k] for k in exact]
    assert max(errs) <= 0.10 and sum(errs) / len(errs) <= 0.03

    weekly = _map(jobs.weekly_segment_visitors(spark, tables_dir), ["week_start", "segment"], "accounts")
    span = _map(jobs.segment_span_distinct(spark, tables_dir), ["segment"], "accounts")
    approx = _map(jobs.approx_span_distinct(spark, tables_dir), ["week_start", "segment"], "accounts_est")
    truth = dict(weekly)
    truth.update({(None, s): n for (s,), n in span.items()})
    assert set(approx) == set(truth)
    errs = [abs(approx[k] - truth[k]) / truth[k] for k in truth]
    assert max(errs) <= 0.05 and sum(errs) / len(errs) <= 0.02


def test_overlap_and_loyalty_sums(spark, tables_dir):
    seg = jobs.segment_counts(spark, tables_dir)
    per_day = _map(seg.groupBy("local_date").agg(F.sum("n").alias("s")), ["local_date"], "s")
    overlap = jobs.segment_overlap(spark, tables_dir).groupBy("local_date").agg(
        F.sum(F.col("accounts") * F.col("segments_used")).alias("s")
    )
    assert _map(overlap, ["local_date"], "s") == per_day

    per_seg = _map(seg.groupBy("segment").agg(F.sum("n").alias("s")), ["segment"], "s")
    loyalty = jobs.repeat_diners(spark, tables_dir).groupBy("segment").agg(
        F.sum(F.col("accounts") * F.col("days_active")).alias("s"), F.sum("accounts").alias("a")
    )
    assert _map(loyalty, ["segment"], "s") == per_seg
    span = _map(jobs.segment_span_distinct(spark, tables_dir), ["segment"], "accounts")
    assert _map(loyalty, ["segment"], "a") == span


def test_snapshots_never_fall_and_end_at_the_count(spark, tables_dir):
    snaps = jobs.periodic_snapshots(spark, tables_dir)
    from pyspark.sql import Window

    w = Window.partitionBy("local_date", "segment").orderBy("tick_ts")
    assert snaps.withColumn("prev", F.lag("n").over(w)).where("n < prev").count() == 0
    last = snaps.groupBy("local_date", "segment").agg(F.max_by("n", "tick_ts").alias("n"))
    assert _map(last, ["local_date", "segment"], "n") == _map(
        jobs.segment_counts(spark, tables_dir), ["local_date", "segment"], "n"
    )


def test_late_impact_bounds(spark, tables_dir):
    rows = jobs.late_impact(spark, tables_dir).collect()
    assert rows
    for r in rows:
        assert 0 <= r["missed"] <= r["late_payments"]
        if r["late_payments"] == 0:
            assert r["missed"] == 0


def test_current_state_has_no_deleted_or_repeated_payment(spark, tables_dir):
    state = jobs.payments_current_state(spark, tables_dir)
    assert state.where("last_op = 'd'").count() == 0
    assert state.count() == state.select("jour_no").distinct().count()


def test_every_line_lands_once(spark, tables_dir):
    from paysight.sources import fee_lines as fl
    from paysight.sources.tables import read_table

    lines = read_table(spark, tables_dir, "fee_lines")
    parsed = fl.parse_lines(lines)
    assert fl.fee_events(parsed).count() + fl.fee_quarantine(parsed).count() == lines.count()
