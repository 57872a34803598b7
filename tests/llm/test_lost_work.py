"""Results stay right where a plan is computed more than once, as when an executor is lost."""

from __future__ import annotations

import random

import pyarrow as pa

from paysight.llm.components import components


def test_links_that_differ_from_run_to_run(spark):
    def links(batches):
        for batch in batches:
            for i in batch.column(0).to_pylist():
                # Any of these pairs joins the ten nodes of i; which one comes is up to chance.
                hub = 10 * i + random.randrange(10)
                others = [n for n in range(10 * i, 10 * i + 10) if n != hub]
                yield pa.RecordBatch.from_pydict({"a": [hub] * 9, "b": others})

    found = components(spark.range(40).mapInArrow(links, "a long, b long")).collect()
    assert sorted((r.node, r.label) for r in found) == [(n, n // 10 * 10) for n in range(400)]
