"""Exact duplicate removal by sorting document contents.

Texts are range-partitioned on their own bytes: Spark samples splitters over a
short lead of each text (its first characters, then its digest, so texts that
open alike still spread), sorts every range with its external sorter, and equal
texts become neighbours that are compared in full.

A text shared by a large part of the corpus would fill one range.  Such texts
are found first with a map-side counted pass; at most ``1 / HEAVY_SHARE`` texts
can reach that share, so their table is small at any corpus size.  Their copies
are sorted in ``CELLS`` separate ranges, and the counted totals tie the ranges'
groups together.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Share of all rows from which a text's copies are dealt over several ranges.
HEAVY_SHARE = 1 / 256
CELLS = 64
LEAD_CHARS = 24


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    normalize: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """One row per input row, telling which row of its group of equal texts stays.

    Columns: ``id_col``; ``keep_id``, the largest id of the group; ``group_size``;
    ``kept``, true on exactly one row of each group; ``text_sha256`` of the
    normalised text in UTF-8.  ``normalize`` maps the text column before the
    comparison; by default texts must be identical.

    A null text counts as empty.  A null id never wins over another id; a group
    with null ids only has a null ``keep_id`` and still keeps one row.  Rows that
    repeat an id with the same text count as copies, of which one stays.  Other
    columns are ignored; an empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), (normalize(text) if normalize else text).alias("body"))
    rows = rows.withColumn("digest", F.sha2("body", 256))

    totals = rows.groupBy("digest").agg(F.count("*").alias("heavy_size"), F.max("id").alias("heavy_keep"))
    heavy = totals.where(F.col("heavy_size") >= F.lit(max(2.0, docs.count() * HEAVY_SHARE)))

    dealt = rows.join(F.broadcast(heavy), "digest", "left").withColumn(
        "cell", F.when(F.col("heavy_size").isNotNull(), F.pmod(F.xxhash64("id"), F.lit(CELLS))).otherwise(F.lit(0))
    )
    ranged = dealt.withColumn("lead", F.substring("body", 1, LEAD_CHARS)).repartitionByRange("lead", "digest", "cell")
    # The ranges already hold equal texts together, so the window sorts without another shuffle.
    equal = Window.partitionBy("lead", "digest", "cell", "body").orderBy(F.col("id").desc_nulls_last())
    whole = equal.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    grouped = ranged.select(
        "id",
        "digest",
        "heavy_keep",
        "heavy_size",
        F.first("id").over(whole).alias("first_id"),
        F.count("*").over(whole).alias("size"),
        F.row_number().over(equal).alias("place"),
    )
    keep = F.when(F.col("heavy_size").isNull(), F.col("first_id")).otherwise(F.col("heavy_keep"))
    return grouped.select(
        F.col("id").alias(id_col),
        keep.alias("keep_id"),
        F.coalesce("heavy_size", "size").alias("group_size"),
        ((F.col("place") == 1) & F.col("id").eqNullSafe(keep)).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


#: The same answer in one SQL statement, for cross-checks on small tables.
EXACT_DUPLICATES_SQL = r"""
WITH d AS (SELECT doc_id, coalesce(text, '') AS body FROM documents)
SELECT doc_id,
       max(doc_id) OVER g AS keep_id,
       count(*) OVER g AS group_size,
       row_number() OVER (PARTITION BY body ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(body) AS text_sha256
FROM d
WINDOW g AS (PARTITION BY body)
"""
