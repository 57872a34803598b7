"""One table of daily boards that the live job and later repairs both write to.

Behind each day's four numbers the table keeps the accounts they count, as bitmaps.
Adding payments is a union of accounts: it gives the same boards in any order, and adding
payments again changes nothing.  So messages recovered after a capture gap cost only the
days they belong to, and neither a repair nor a live update undoes the other.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysight.config import BOARD_KEYS, DEFAULT_RULES, BoardRules
from paysight.functions import render
from paysight.operators.merge import MergedTable
from paysight.plans import counts, routing
from paysight.session import staged
from paysight.sources import cdc

ACCOUNTS_SCHEMA = "local_date date, segment string, bucket bigint, bits binary"
BOARDS_SCHEMA = "local_date date, " + ", ".join(f"{key} bigint" for _, key in BOARD_KEYS)


def account_bitmaps(valid: DataFrame, rules: BoardRules = DEFAULT_RULES) -> DataFrame:
    """The accounts of valid payments per local_date and segment, 32,768 neighbouring numbers a row."""
    account = F.col("acc_num")
    return (
        routing.segment_payments(valid, rules)
        .groupBy("local_date", "segment", F.bitmap_bucket_number(account).alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(account)).alias("bits"))
    )


def _union(accounts: DataFrame, key: Sequence[str]) -> DataFrame:
    return accounts.groupBy(*key).agg(F.bitmap_or_agg("bits").alias("bits"))


class BoardTable:
    """The boards at ``path`` with the accounts behind them; one writer at a time."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        day = F.col("local_date")
        self.accounts = MergedTable(spark, f"{path}/accounts", ["local_date", "segment", "bucket"], day, _union)
        self.boards = MergedTable(spark, f"{path}/boards", ["local_date"], day)

    def read(self) -> DataFrame:
        """Every day's board; readers always find a whole version."""
        return self.boards.read(BOARDS_SCHEMA)

    def add(
        self, valid: DataFrame, publish: Callable[[DataFrame], None] | None = None, rules: BoardRules = DEFAULT_RULES
    ) -> DataFrame:
        """Count valid payments, however late they come, and return the boards that changed."""
        return self.add_accounts(account_bitmaps(valid, rules), publish)

    def add_accounts(self, accounts: DataFrame, publish: Callable[[DataFrame], None] | None = None) -> DataFrame:
        """Like :meth:`add`, for accounts in the form of :func:`account_bitmaps`.

        Only the days at hand are read and written.  ``publish`` gets the changed boards
        (``local_date``, ``board`` as JSON) before the table shows them: a run that is cut off
        in between finds the same changes when it is repeated, and publishes them again.
        """
        days = self.accounts.read(ACCOUNTS_SCHEMA, self.accounts.merge(accounts))
        per_segment = days.groupBy("local_date", "segment").agg(F.sum(F.bitmap_count("bits")).alias("n"))
        changed = staged(counts.board_from_counts(per_segment).subtract(self.read()), "changed-boards")
        if publish is not None:
            publish(changed.select("local_date", render.board_json().alias("board")))
        self.boards.merge(changed.withColumn("__order", F.struct(sum(F.col(key) for _, key in BOARD_KEYS).alias("n"))))
        return changed

    def accounts_of(self, boards: DataFrame) -> DataFrame:
        """The accounts behind the days of ``boards``."""
        days = boards.select(F.col("local_date").alias("day")).distinct()
        return self.accounts.read(ACCOUNTS_SCHEMA).join(days, F.col("local_date").eqNullSafe(F.col("day")), "left_semi")


def to_feed(path: str) -> Callable[[DataFrame], None]:
    """Publish boards by adding them to a folder of JSON lines keyed by local_date."""
    return lambda boards: boards.write.mode("append").json(path)


# The boards that recovered messages change, in DuckDB SQL over ``cdc_messages`` and ``cdc_repairs``.
BOARD_BACKFILL_SQL = f"""
SELECT * FROM ({counts.DAILY_BOARD_SQL.replace("FROM cdc_messages", f"FROM {cdc.ALL_MESSAGES_SQL}")})
EXCEPT SELECT * FROM ({counts.DAILY_BOARD_SQL})
"""
