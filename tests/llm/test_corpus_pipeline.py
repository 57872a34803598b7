"""Stages of the corpus pipeline on documents whose ids are null or repeat.

Texts are made up for the tests.
"""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from tests.llm.test_operators import words

DOCUMENT = "doc_id long, text string"


def kept(stage, spark, rows, folder):
    return Counter(map(tuple, stage(spark, spark.createDataFrame(rows, DOCUMENT), str(folder)).collect()))


def test_quality_drops_single_rows(spark, tmp_path):
    good = [words(60, i) for i in range(200)]
    bad = [" ".join(w.upper() + "!!" for w in text.split()) for text in good]
    rows = [(2 * i + k, text) for i in range(190) for k, text in enumerate((good[i], bad[i]))]
    labels = [(i, 1 - i % 2) for i, _ in rows]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    more = [(None, good[190]), (None, bad[190]), (900, good[191]), (900, bad[191])]
    found = kept(corpus_pipeline.good_documents, spark, rows + more, tmp_path)
    assert [found[row] for row in more] == [1, 0, 1, 0]


def test_decontamination_drops_single_rows(spark, tmp_path):
    item, clean = "which river crosses the old town of varn answer the silver lomen river", words(80, 1)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    leak = f"{words(30, 2)} {item} {words(30, 3)}"
    rows = [(None, clean), (None, leak), (7, clean), (7, leak), (8, words(50, 4))]
    assert kept(corpus_pipeline.without_benchmark, spark, rows, tmp_path) == Counter([rows[0], rows[2], rows[4]])


def test_one_row_of_each_group_stays(spark, tmp_path):
    same, other = words(80, 5), words(80, 6)
    rows = [(4, same), (3, same), (3, same), (None, same), (3, other), (None, words(80, 7)), (None, words(80, 7))]
    assert kept(corpus_pipeline.one_of_each_group, spark, rows, tmp_path) == Counter([rows[1], rows[4], rows[5]])


def test_all_documents_stay_without_labels(spark, tmp_path):
    spark.createDataFrame([(99, 1)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    rows = [(1, words(50, 8)), (2, words(50, 9))]
    assert kept(corpus_pipeline.good_documents, spark, rows, tmp_path) == Counter(rows)


def test_keeping_rows_moves_no_texts(spark, tmp_path):
    texts = [(i, f"made up {i}") for i in range(6000)]
    spark.createDataFrame(texts, DOCUMENT).coalesce(1).write.parquet(str(tmp_path / "documents"))
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")  # less than the keys of these rows take
    try:
        found = corpus_pipeline.one_of_each_group(spark, spark.read.parquet(str(tmp_path / "documents")), "")
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert sorted(map(tuple, found.collect())) == texts
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
