"""Merged tables keep the last writer's rows, and only whole versions show."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from paysight.operators.merge import MergedTable, key_range, read_merged

SCHEMA = "k bigint, v string"


def updates(spark, *rows):
    return spark.createDataFrame(rows, "k bigint, v string, at bigint").withColumn("__order", F.struct("at")).drop("at")


def table(spark, path):
    return {r.k: r.v for r in read_merged(spark, path, SCHEMA).collect()}


def test_last_writer_wins_in_any_order(spark, tmp_path):
    merged = MergedTable(spark, str(tmp_path), ["k"], key_range("k", 10))
    assert table(spark, str(tmp_path)) == {}
    merged.merge(updates(spark))
    merged.merge(updates(spark, (1, "a", 1), (1, "b", 2), (25, "c", 1), (None, "n", 1)))
    old = merged.read(SCHEMA)
    merged.merge(updates(spark, (1, "late", 1), (2, "d", 3)))
    merged.merge(updates(spark, (2, "d", 3), (None, "m", 5)))
    assert table(spark, str(tmp_path)) == {1: "b", 2: "d", 25: "c", None: "m"}
    assert {r.k: r.v for r in old.collect()} == {1: "b", 25: "c", None: "n"}
    for n in range(4):
        merged.merge(updates(spark, (1, f"v{n}", 10 + n)))
    assert table(spark, str(tmp_path)) == {1: "v3", 2: "d", 25: "c", None: "m"}
    held = [f for _, folders, _ in os.walk(tmp_path / "data") for f in folders if f == "__part=0"]
    assert len(held) == 3, "replaced partitions are deleted after two more versions"


def test_a_merge_cut_off_before_its_commit_loses_nothing(spark, tmp_path, monkeypatch):
    merged = MergedTable(spark, str(tmp_path), ["k"])
    merged.merge(updates(spark, *[(k, "old", 1) for k in range(50)]))

    def killed(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
        m.setattr(MergedTable, "_commit", killed)
        merged.merge(updates(spark, *[(k, "new", 2) for k in range(25, 75)]))
    assert table(spark, str(tmp_path)) == dict.fromkeys(range(50), "old")
    MergedTable(spark, str(tmp_path), ["k"]).merge(updates(spark, *[(k, "new", 2) for k in range(25, 75)]))
    assert table(spark, str(tmp_path)) == dict.fromkeys(range(25), "old") | dict.fromkeys(range(25, 75), "new")
