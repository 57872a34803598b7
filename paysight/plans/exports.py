"""The nightly payment export and the current state of source payments.

The export (``payment_books``) is a second, typed view of the same source
table the change stream captures.  These plans load it, build the board from
it as a batch check of the live board, reconcile it with the captured
inserts, and keep a current-state table from the change stream itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysight.config import DEFAULT_RULES, BoardRules
from paysight.functions import render
from paysight.functions import timecols as tc
from paysight.plans import counts
from paysight.sources import cdc


def export_rows(books: DataFrame, rules: BoardRules = DEFAULT_RULES) -> DataFrame:
    """Export rows with event_ts and local_date; copies of a jour_no are identical."""
    return books.withColumn("event_ts", tc.instant(F.col("deal_time") - F.lit(rules.offset_ms))).withColumn(
        "local_date", tc.wall_date("deal_time")
    )


def export_usable(books: DataFrame, rules: BoardRules = DEFAULT_RULES) -> DataFrame:
    """One row per jour_no with a usable row (account and dealer present)."""
    usable = books.where(F.col("acc_num").isNotNull() & F.col("dealer_num").isNotNull())
    return export_rows(usable.dropDuplicates(["jour_no"]), rules).select(
        "jour_no", "acc_num", "fee_num", "dealer_num", "rec_flag", "deal_time", "event_ts", "local_date", "export_date"
    )


def export_quarantine(books: DataFrame) -> DataFrame:
    """Unusable export rows, once per jour_no, with a reason."""
    reason = F.when(F.col("acc_num").isNull(), F.lit("account_missing")).when(
        F.col("dealer_num").isNull(), F.lit("dealer_missing")
    )
    return (
        books.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .dropDuplicates(["jour_no"])
        .select("jour_no", "acc_num", "dealer_num", "export_date", "reason")
    )


def export_valid_payments(books: DataFrame, rules: BoardRules = DEFAULT_RULES) -> DataFrame:
    """Export rows that count on the board, in the shape of valid payments (codes as text)."""
    as_text = books.select(
        "jour_no",
        "acc_num",
        F.col("fee_num").cast("string").alias("fee_num"),
        F.col("dealer_num").cast("string").alias("dealer_num"),
        F.col("rec_flag").cast("string").alias("rec_flag"),
        "deal_time",
    )
    counted = as_text.where(
        (F.col("rec_flag") == F.lit(rules.success_flag))
        & F.col("fee_num").isin(*rules.fee_types)
        & F.col("dealer_num").isin(*rules.dealers)
        & F.col("acc_num").isNotNull()
        & F.col("deal_time").isNotNull()
    )
    return export_rows(counted, rules)


def export_daily_board(books: DataFrame, rules: BoardRules = DEFAULT_RULES) -> DataFrame:
    return counts.daily_board(export_valid_payments(books, rules), rules)


def payment_json(books: DataFrame) -> DataFrame:
    return books.select("jour_no", render.payment_json().alias("json"))


def captured_inserts(decoded_rows: DataFrame, rules: BoardRules = DEFAULT_RULES) -> DataFrame:
    """Per jour_no, the earliest-arriving captured insert in the export's typed shape."""
    typed = cdc.inserts(decoded_rows, rules).where(F.col("jour_no").isNotNull())
    row = F.struct(
        F.col("acc_num"),
        cdc.integer_text(F.col("fee_num"), "int").alias("fee_num"),
        cdc.integer_text(F.col("dealer_num"), "int").alias("dealer_num"),
        F.col("deal_time"),
        cdc.integer_text(F.col("rec_flag"), "int").alias("rec_flag"),
    )
    first = typed.groupBy("jour_no").agg(F.min_by(row, F.struct("arrival_ts", "partition", "offset")).alias("__r"))
    return first.select("jour_no", "__r.*")


RECONCILED_FIELDS = ("acc_num", "fee_num", "dealer_num", "deal_time", "rec_flag")


def export_reconciliation(decoded_rows: DataFrame, books: DataFrame, rules: BoardRules = DEFAULT_RULES) -> DataFrame:
    """Payments missing on either side, or captured with values the export disagrees with."""
    cap = captured_inserts(decoded_rows, rules).select(
        "jour_no", *[F.col(c).alias(f"c_{c}") for c in RECONCILED_FIELDS], F.lit(True).alias("__in_cdc")
    )
    exp = books.dropDuplicates(["jour_no"]).select(
        "jour_no", *[F.col(c).alias(f"e_{c}") for c in RECONCILED_FIELDS], F.lit(True).alias("__in_export")
    )
    both = cap.join(exp, "jour_no", "full_outer")
    same = None
    for c in RECONCILED_FIELDS:
        eq = F.col(f"c_{c}").cast("bigint").eqNullSafe(F.col(f"e_{c}").cast("bigint"))
        same = eq if same is None else same & eq
    status = (
        F.when(F.col("__in_cdc").isNull(), F.lit("missing_in_cdc"))
        .when(F.col("__in_export").isNull(), F.lit("missing_in_export"))
        .when(~same, F.lit("changed"))
    )
    return (
        both.withColumn("status", status)
        .where(F.col("status").isNotNull())
        .select(
            "jour_no",
            "status",
            F.col("c_rec_flag").cast("int").alias("cdc_rec_flag"),
            F.col("e_rec_flag").cast("int").alias("export_rec_flag"),
        )
    )


# --- current state of source payments from the change stream ---------------------------

_IMAGE_FIELDS = ("AccNum", "FeeNum", "DealerNum", "RecFlag")


def _change_schema(deal_time: T.DataType, before_jour: bool) -> T.StructType:
    image = T.StructType(
        [T.StructField("JourNo", T.LongType())]
        + [T.StructField(f, T.StringType()) for f in _IMAGE_FIELDS]
        + [T.StructField("DealTime", deal_time)]
    )
    before = T.StructType([T.StructField("JourNo", T.LongType())]) if before_jour else T.StructType([])
    return T.StructType(
        [
            T.StructField("op", T.StringType()),
            T.StructField("before", before),
            T.StructField("after", image),
            T.StructField("source", T.StructType([])),
            T.StructField("_corrupt_record", T.StringType()),
        ]
    )


# DealTime must be an integer and a delete's before image must hold an integer JourNo.
_CHANGE_STRICT = _change_schema(T.LongType(), True)
# Bodies that fail it: only the after image counts, and its DealTime may be any text.
_CHANGE_RELAXED = _change_schema(T.StringType(), False)

STATE_COLUMNS = ("jour_no", "acc_num", "fee_num", "dealer_num", "rec_flag", "deal_time", "last_op", "last_arrival_ts")

STATE_SCHEMA = """jour_no bigint, acc_num bigint, fee_num string, dealer_num string, rec_flag string, deal_time bigint,
    last_op string, last_arrival_ts timestamp"""


def changes(raw: DataFrame) -> DataFrame:
    """Change rows keyed by jour_no with ``__order`` = arrival position.

    Copies stay: merging keeps one row per payment anyway.

    A change is a JSON-object message with op c, u or r and an after image
    holding an integer JourNo, or op d with a before image holding one.
    """
    text = F.col("value").cast("string")
    shaped = raw.select(
        "partition",
        "offset",
        "timestamp",
        text.alias("__text"),
        cdc.is_json_object(text).alias("__obj"),
        F.from_json(text, _CHANGE_STRICT, cdc.JSON_OPTIONS).alias("__s"),
    )
    strict_ok = F.col("__s").isNotNull() & F.col("__s._corrupt_record").isNull()
    staged = shaped.select(
        "*",
        strict_ok.alias("__strict_ok"),
        F.when(~strict_ok, F.from_json(F.col("__text"), _CHANGE_RELAXED, cdc.JSON_OPTIONS)).alias("__x"),
    )
    relaxed_ok = F.col("__x").isNotNull() & F.col("__x._corrupt_record").isNull()
    op = F.when(F.col("__strict_ok"), F.col("__s.op")).otherwise(F.col("__x.op"))
    after = F.when(F.col("__strict_ok"), F.col("__s.after")).otherwise(
        F.col("__x.after").withField("DealTime", cdc.json_integer(F.col("__text"), "$.after.DealTime"))
    )
    ok = F.col("__obj") & (F.col("__strict_ok") | relaxed_ok)
    upsert = op.isin("c", "u", "r") & after.getField("JourNo").isNotNull()
    delete = (op == F.lit("d")) & F.col("__strict_ok") & F.col("__s.before.JourNo").isNotNull()
    cols = [
        F.when(upsert, after.getField("JourNo")).otherwise(F.col("__s.before.JourNo")).alias("jour_no"),
        F.when(upsert, cdc.integer_text(after.getField("AccNum"), "bigint")).alias("acc_num"),
        F.when(upsert, after.getField("FeeNum")).alias("fee_num"),
        F.when(upsert, after.getField("DealerNum")).alias("dealer_num"),
        F.when(upsert, after.getField("RecFlag")).alias("rec_flag"),
        F.when(upsert, after.getField("DealTime")).alias("deal_time"),
        op.alias("last_op"),
        F.col("timestamp").alias("last_arrival_ts"),
        F.struct(F.col("timestamp"), F.col("partition"), F.col("offset")).alias("__order"),
        (ok & (upsert | delete)).alias("__change"),
    ]
    out = staged.select(F.inline(F.array(F.struct(*cols))))
    return out.where("__change").drop("__change")


def current_state(table: DataFrame) -> DataFrame:
    """Present payments of a merged state table: the deleted ones are dropped."""
    return table.where(F.col("last_op") != F.lit("d")).select(*STATE_COLUMNS)
