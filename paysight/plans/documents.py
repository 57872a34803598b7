"""Running counts of each text line's last token over a document collection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysight.operators.running import running_aggregate

# Documents per chunk of the running count; chunks are doc_id ranges.
DOC_CHUNK = 1_000


def last_tokens(documents: DataFrame) -> DataFrame:
    """One row per line with a token: ``doc_id``, ``line_idx`` (from 1), ``token``.

    Lines are split on newline; a line's token is the last piece when it is
    split on single spaces, trailing empty pieces dropped.  That is the text
    after the last space once trailing spaces are removed.  Lines of only
    spaces, and empty lines, have no token.
    """
    lines = documents.where(F.col("text").isNotNull()).select(
        "doc_id", F.posexplode(F.split(F.col("text"), "\n")).alias("__pos", "__line")
    )
    trimmed = F.expr("trim(TRAILING ' ' FROM __line)")
    token = F.substring_index(trimmed, " ", -1)
    return lines.select("doc_id", (F.col("__pos") + 1).cast("int").alias("line_idx"), token.alias("token")).where(
        F.col("token") != F.lit("")
    )


def token_count(documents: DataFrame, doc_chunk: int = DOC_CHUNK) -> DataFrame:
    """Each kept line with the running count of its token in (doc_id, line_idx) order."""
    toks = last_tokens(documents).withColumn("__one", F.lit(1))
    out = running_aggregate(
        toks, ["token"], ["doc_id", "line_idx"], {"running": ("sum", "__one")}, F.floor(F.col("doc_id") / doc_chunk)
    )
    return out.select("doc_id", "line_idx", "token", F.col("running").cast("bigint").alias("running"))


# Cross-check statement in DuckDB SQL over the view ``documents``.
TOKEN_COUNT_SQL = """
WITH lines AS (
  SELECT doc_id, i AS line_idx, string_split(text, chr(10))[i] AS line
  FROM documents, range(1, len(string_split(text, chr(10))) + 1) AS r(i)
  WHERE text IS NOT NULL
),
tokens AS (
  SELECT doc_id, CAST(line_idx AS INTEGER) AS line_idx, string_split(rtrim(line, ' '), ' ')[-1] AS token
  FROM lines WHERE rtrim(line, ' ') <> ''
)
SELECT doc_id, line_idx, token,
       count(*) OVER (PARTITION BY token ORDER BY doc_id, line_idx) AS running
FROM tokens
"""
