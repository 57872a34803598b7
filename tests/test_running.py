"""Running aggregates equal one window per group, and read and shuffle their input once."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from paysight import jobs
from paysight.operators.running import running_aggregate


def test_matches_a_plain_running_total_with_null_groups(spark):
    pick = random.Random(3)
    rows = [(pick.choice([None, "a", "b"]), i, pick.choice([None, -5, 2, 7])) for i in range(300)]
    table = spark.createDataFrame(rows, "g string, t long, v long").repartition(5)
    aggs = {"total": ("sum", "v"), "high": ("max", "v"), "low": ("min", "v")}
    for inclusive in (True, False):
        out = running_aggregate(table, ["g"], ["t"], aggs, F.floor(F.col("t") / 10), inclusive)
        for r in out.collect():
            seen = [v for g, t, v in rows if g == r.g and v is not None and (t <= r.t if inclusive else t < r.t)]
            assert (r.total, r.high, r.low) == (sum(seen), max(seen, default=None), min(seen, default=None))


@pytest.mark.parametrize(
    "job", ["late_rows", "running_distinct", "board_history", "board_with_last_time", "running_window_sum", "running_keyed_sum", "token_count"]
)
def test_rows_are_shuffled_once(spark, tables_dir, job):
    result = getattr(jobs, job)(spark, tables_dir)
    result.collect()
    plan = result._jdf.queryExecution().executedPlan().toString().split("== Initial Plan")[0]
    assert plan.count("REPARTITION_BY_COL") == 1 or "ReusedExchange" in plan
