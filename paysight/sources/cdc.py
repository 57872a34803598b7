"""Decoding of change-data-capture messages into typed payment rows.

A message decodes when its value is UTF-8 text of one JSON object whose
``after`` is an object holding ``DealTime`` as a JSON integer outside the
32-bit range (epoch milliseconds, not seconds), and whose ``before`` and
``source`` are objects, null or absent.  White space around the object is fine,
other text is not.  Codes keep their text form: a
JSON string's content or a JSON number's literal, so ``"50"`` and ``50``
compare equal while ``"050"`` does not.

Rows that do not decode keep a ``decode_error`` label instead of being lost,
so they can be quarantined and counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysight.config import DEFAULT_RULES, BoardRules
from paysight.functions import timecols as tc

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1

# Columns of a decoded change message, in output order.
DECODED_COLUMNS = (
    "partition",
    "offset",
    "arrival_ts",
    "op",
    "jour_no",
    "acc_num",
    "fee_num",
    "dealer_num",
    "rec_flag",
    "deal_time",
    "event_ts",
    "local_date",
)

# \z, unlike $, does not match before a line feed at the end.
_INTEGER_TEXT = r"^-?[0-9]+\z"


def integer_text(text: Column, to: str) -> Column:
    """``text`` read as an integer of type ``to`` when it is digits with an
    optional leading minus and fits; otherwise null.  Leading zeros are fine."""
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast(to))


def envelope_schema(jour_no: T.DataType, deal_time: T.DataType) -> T.StructType:
    """Envelope schema for ``from_json``.

    ``before`` and ``source`` are empty structs: any JSON object (or null) is
    accepted and skipped, anything else marks the record corrupt.  Codes are
    strings, which keeps a JSON string's content or a JSON number's literal.
    Integer-typed fields mark the record corrupt when the JSON value is not an
    integer, which is how quoted or fractional values are told apart.
    """
    image = T.StructType(
        [
            T.StructField("JourNo", jour_no),
            T.StructField("AccNum", T.StringType()),
            T.StructField("FeeNum", T.StringType()),
            T.StructField("DealerNum", T.StringType()),
            T.StructField("RecFlag", T.StringType()),
            T.StructField("DealTime", deal_time),
        ]
    )
    return T.StructType(
        [
            T.StructField("op", T.StringType()),
            T.StructField("before", T.StructType([])),
            T.StructField("after", image),
            T.StructField("source", T.StructType([])),
            T.StructField("_corrupt_record", T.StringType()),
        ]
    )


# JourNo and DealTime must be JSON integers.
STRICT_ENVELOPE = envelope_schema(T.LongType(), T.LongType())
# JourNo may be anything; used only when the strict parse fails.
RELAXED_ENVELOPE = envelope_schema(T.StringType(), T.LongType())
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "allowSingleQuotes": "false",
}


def is_json_object(text: Column) -> Column:
    """``text`` is valid UTF-8 and holds one JSON object, with nothing but white space around it.

    Spark's parser stops after the first value.  Inside an array with one more
    element, text behind the object breaks the array or changes its length.
    """
    body = F.btrim(text, F.lit(" \t\r\n"))
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit(",1]"))) == 2
    return F.coalesce(F.is_valid_utf8(text) & body.startswith("{") & body.endswith("}") & alone, F.lit(False))


def json_integer(text: Column, path: str) -> Column:
    """The value at ``path`` when it is written as a JSON integer; quoted numbers are not."""
    parent, _, field = path.rpartition(".")
    image = F.from_json(F.get_json_object(text, parent), f"{field} bigint, _corrupt_record string", JSON_OPTIONS)
    return F.when(image["_corrupt_record"].isNull(), image[field])


def _barrier(df: DataFrame, columns: list[Column]) -> DataFrame:
    """Project ``columns`` through a one-element ``inline``.

    Filters on the output cannot be pushed below a generator, so the JSON parse
    above stays evaluated once per row instead of being inlined into every
    predicate that reads a decoded field.
    """
    return df.select(F.inline(F.array(F.struct(*columns))))


def parse_messages(raw: DataFrame, rules: BoardRules = DEFAULT_RULES, keep_raw: bool = False) -> DataFrame:
    """All input rows with decoded fields and ``decode_error`` (null when the row decodes).

    The body is parsed once with the strict envelope schema; only bodies that
    fail it are parsed again with ``JourNo`` relaxed to text, because a
    non-integer ``JourNo`` leaves the message decodable with a null ``jour_no``.
    ``keep_raw`` also keeps ``key``, ``topic``, ``value`` and its text
    ``value_text`` for quarantine and landing.
    """
    text = F.col("value").cast("string")
    stage = raw.select(
        "*",
        text.alias("value_text"),
        F.from_json(text, STRICT_ENVELOPE, JSON_OPTIONS).alias("__m"),
    ).select(
        "*",
        F.when(
            F.col("__m._corrupt_record").isNotNull(),
            F.from_json(F.col("value_text"), RELAXED_ENVELOPE, JSON_OPTIONS),
        ).alias("__r"),
    )
    strict_ok = F.col("__m").isNotNull() & F.col("__m._corrupt_record").isNull()
    relaxed_ok = F.col("__r").isNotNull() & F.col("__r._corrupt_record").isNull()
    stage = stage.select("*", strict_ok.alias("__strict_ok"), relaxed_ok.alias("__relaxed_ok"))
    stage = stage.select(
        "*",
        F.when(F.col("__strict_ok"), F.col("__m.op")).otherwise(F.col("__r.op")).alias("__op"),
        F.when(F.col("__strict_ok"), F.col("__m.after")).otherwise(
            F.col("__r.after").withField("JourNo", F.lit(None).cast("bigint"))
        ).alias("__after"),
    )
    dt = F.col("__after.DealTime")
    decode_error = (
        F.when(F.col("value").isNull(), F.lit("tombstone"))
        .when(~F.is_valid_utf8(F.col("value_text")), F.lit("not_utf8"))
        .when(~is_json_object(F.col("value_text")), F.lit("not_a_json_object"))
        .when(~(F.col("__strict_ok") | F.col("__relaxed_ok")), F.lit("malformed_or_mistyped_envelope"))
        .when(F.col("__after").isNull(), F.lit("after_not_an_object"))
        .when(dt.isNull(), F.lit("deal_time_missing"))
        .when(dt.between(INT32_MIN, INT32_MAX), F.lit("deal_time_not_in_ms"))
    )
    stage = stage.select("*", decode_error.alias("decode_error"))
    ok = F.col("decode_error").isNull()
    raw_cols = [F.col(c) for c in ("key", "value", "topic", "value_text")] if keep_raw else []
    columns = [
        *raw_cols,
        F.col("partition"),
        F.col("offset"),
        F.col("timestamp"),
        F.col("timestamp").alias("arrival_ts"),
        F.col("decode_error"),
        F.when(ok, F.col("__op")).alias("op"),
        F.when(ok, F.col("__after.JourNo")).alias("jour_no"),
        F.when(ok, integer_text(F.col("__after.AccNum"), "bigint")).alias("acc_num"),
        F.when(ok, F.col("__after.FeeNum")).alias("fee_num"),
        F.when(ok, F.col("__after.DealerNum")).alias("dealer_num"),
        F.when(ok, F.col("__after.RecFlag")).alias("rec_flag"),
        F.when(ok, F.col("__after.AccNum")).alias("acc_text"),
        F.when(ok, dt).alias("deal_time"),
        F.when(ok, tc.instant(F.try_subtract(dt, F.lit(rules.offset_ms)))).alias("event_ts"),
        F.when(ok, tc.wall_date(dt)).alias("local_date"),
    ]
    return _barrier(stage, columns)


def decoded(parsed: DataFrame) -> DataFrame:
    """Rows of :func:`parse_messages` that decode, with the decoded columns only."""
    return parsed.where(F.col("decode_error").isNull()).select(*DECODED_COLUMNS)


def decode_messages(raw: DataFrame, rules: BoardRules = DEFAULT_RULES) -> DataFrame:
    """Decode change messages: one row per decoding input row, repeats kept."""
    return decoded(parse_messages(raw, rules))


def is_insert(rules: BoardRules = DEFAULT_RULES) -> Column:
    """The operation code is exactly the insert code (case and blanks matter)."""
    return F.col("op") == F.lit(rules.insert_op)


def has_valid_codes(rules: BoardRules = DEFAULT_RULES) -> Column:
    """Success flag, counted fee type and counted dealer, all on text forms."""
    return (
        (F.col("rec_flag") == F.lit(rules.success_flag))
        & F.col("fee_num").isin(*rules.fee_types)
        & F.col("dealer_num").isin(*rules.dealers)
    )


def is_valid_payment(rules: BoardRules = DEFAULT_RULES) -> Column:
    """A successful insert of a counted fee type at a counted dealer with a usable account."""
    return is_insert(rules) & has_valid_codes(rules) & F.col("acc_num").isNotNull()


def quarantine_reason(rules: BoardRules = DEFAULT_RULES) -> Column:
    """Why a parsed row is set aside, or null when it is kept.

    A row is set aside when it does not decode, when it is a decoded insert
    with FeeNum, DealerNum or RecFlag absent or null, or when it would be a
    valid payment but its account is unusable.
    """
    insert = F.col("decode_error").isNull() & is_insert(rules)
    return (
        F.when(F.col("decode_error").isNotNull(), F.col("decode_error"))
        .when(insert & F.col("fee_num").isNull(), F.lit("fee_num_missing"))
        .when(insert & F.col("dealer_num").isNull(), F.lit("dealer_num_missing"))
        .when(insert & F.col("rec_flag").isNull(), F.lit("rec_flag_missing"))
        .when(insert & has_valid_codes(rules) & F.col("acc_num").isNull(), F.lit("unusable_account"))
    )


QUARANTINE_COLUMNS = ("partition", "offset", "arrival_ts", "value", "reason")


def quarantine(parsed: DataFrame, rules: BoardRules = DEFAULT_RULES) -> DataFrame:
    """Rows set aside, with a reason; repeats kept.

    ``parsed`` comes from :func:`parse_messages` with ``keep_raw=True``.
    """
    return (
        parsed.withColumn("reason", quarantine_reason(rules))
        .where(F.col("reason").isNotNull())
        .select("partition", "offset", "arrival_ts", F.col("value_text").alias("value"), "reason")
    )


def inserts(decoded_rows: DataFrame, rules: BoardRules = DEFAULT_RULES) -> DataFrame:
    """Decoded insert messages only; updates, deletes and snapshot reads are dropped."""
    return decoded_rows.where(is_insert(rules))


VALID_PAYMENT_COLUMNS = (
    "partition",
    "offset",
    "arrival_ts",
    "jour_no",
    "acc_num",
    "fee_num",
    "dealer_num",
    "deal_time",
    "event_ts",
    "local_date",
)


def valid_payments(decoded_rows: DataFrame, rules: BoardRules = DEFAULT_RULES) -> DataFrame:
    """Valid payments, one row per valid input row (copies kept)."""
    return decoded_rows.where(is_valid_payment(rules)).select(*VALID_PAYMENT_COLUMNS)


def dedup_positions(raw: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): re-delivered copies are identical.

    Producer retries repeat a body at a new offset and are kept.
    """
    return raw.dropDuplicates(["topic", "partition", "offset"])


def typed_payments(decoded_rows: DataFrame, rules: BoardRules = DEFAULT_RULES) -> DataFrame:
    """Inserted payments with integer codes, one row per (partition, offset).

    A code that is not a 32-bit integer text nulls its own column only.
    """
    return (
        inserts(decoded_rows, rules)
        .dropDuplicates(["partition", "offset"])
        .select(
            "partition",
            "offset",
            "jour_no",
            "acc_num",
            integer_text(F.col("fee_num"), "int").alias("fee_num"),
            integer_text(F.col("dealer_num"), "int").alias("dealer_num"),
            integer_text(F.col("rec_flag"), "int").alias("rec_flag"),
            "deal_time",
            "event_ts",
            "local_date",
        )
    )


def raw_text(raw: DataFrame, rules: BoardRules = DEFAULT_RULES) -> DataFrame:
    """Messages as text with their UTC+8 arrival date, one row per (partition, offset)."""
    return raw.dropDuplicates(["partition", "offset"]).select(
        "partition",
        "offset",
        F.col("timestamp").alias("arrival_ts"),
        tc.local_date_of_instant("timestamp", rules.offset_ms).alias("arrival_date"),
        F.col("key").cast("string").alias("key_text"),
        F.col("value").cast("string").alias("value_text"),
    )


def local_midnight_ms(as_of_ms: int, rules: BoardRules = DEFAULT_RULES) -> int:
    """Epoch ms of the UTC+8 midnight at or before the instant ``as_of_ms``."""
    day = 86_400_000
    return as_of_ms - (as_of_ms + rules.offset_ms) % day


def arrived_since(raw: DataFrame, start_ms: int) -> DataFrame:
    """Messages that arrived at or after ``start_ms``, selected on arrival time only."""
    return raw.where(F.col("timestamp") >= F.timestamp_millis(F.lit(start_ms)))


# Only the fields the raw validity rules read; every other field is skipped.
RAW_RULES_SCHEMA = T.StructType(
    [
        T.StructField("op", T.StringType()),
        T.StructField(
            "after",
            T.StructType([T.StructField(f, T.StringType()) for f in ("AccNum", "FeeNum", "DealerNum", "RecFlag")]),
        ),
        T.StructField("_corrupt_record", T.StringType()),
    ]
)


def valid_payments_raw(raw: DataFrame, rules: BoardRules = DEFAULT_RULES) -> DataFrame:
    """Validity rules on raw message text, for landed messages; time and account are not read.

    Keeps a row whose value is a JSON object with op ``c`` and an ``after``
    object whose RecFlag, FeeNum and DealerNum text forms, with any double
    quotes removed, pass the rules.
    """
    text = F.col("value").cast("string")
    staged = raw.select(
        "partition",
        "offset",
        is_json_object(text).alias("__obj"),
        F.from_json(text, RAW_RULES_SCHEMA, JSON_OPTIONS).alias("__p"),
    )

    def unquoted(field: str) -> Column:
        return F.replace(F.col(f"__p.after.{field}"), F.lit('"'), F.lit(""))

    columns = [
        F.col("partition"),
        F.col("offset"),
        F.col("__p.after.AccNum").alias("acc_text"),
        unquoted("FeeNum").alias("fee_num"),
        unquoted("DealerNum").alias("dealer_num"),
        (
            F.col("__obj")
            & F.col("__p").isNotNull()
            & F.col("__p._corrupt_record").isNull()
            & (F.col("__p.op") == F.lit(rules.insert_op))
            & F.col("__p.after").isNotNull()
            & (unquoted("RecFlag") == F.lit(rules.success_flag))
            & unquoted("FeeNum").isin(*rules.fee_types)
            & unquoted("DealerNum").isin(*rules.dealers)
        ).alias("__keep"),
    ]
    return _barrier(staged, columns).where("__keep").drop("__keep")


# The decoding and validity rules stated in DuckDB SQL over a view ``cdc_messages``,
# as common table expressions ``decoded`` and ``valid`` for cross-check queries.
DECODED_SQL_CTES = """
WITH msg AS (
  SELECT "partition", "offset", "timestamp" AS arrival_ts, value,
         CASE WHEN value IS NOT NULL THEN decode(value) END AS txt
  FROM cdc_messages
),
parsed AS (
  SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND ltrim(txt) LIKE '{%' AND rtrim(txt) LIKE '%}'
                 THEN txt::JSON END AS v
  FROM msg
),
checked AS (
  SELECT *,
    v IS NOT NULL AND json_type(v) = 'OBJECT' AND json_type(v, '$.after') = 'OBJECT'
      AND coalesce(json_type(v, '$.before'), 'NULL') IN ('NULL', 'OBJECT')
      AND coalesce(json_type(v, '$.source'), 'NULL') IN ('NULL', 'OBJECT')
      AND coalesce(json_type(v, '$.after.DealTime'), '') IN ('BIGINT', 'UBIGINT')
      AND TRY_CAST(json_extract_string(v, '$.after.DealTime') AS BIGINT) NOT BETWEEN -2147483648 AND 2147483647
      AS decodes
  FROM parsed
),
extracted AS (
  SELECT "partition", "offset", arrival_ts, txt, coalesce(decodes, false) AS decodes,
    json_extract_string(v, '$.op') AS op,
    CASE WHEN json_type(v, '$.after.JourNo') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(v, '$.after.JourNo') AS BIGINT) END AS jour_no,
    CASE WHEN regexp_full_match(json_extract_string(v, '$.after.AccNum'), '-?[0-9]+')
         THEN TRY_CAST(json_extract_string(v, '$.after.AccNum') AS BIGINT) END AS acc_num,
    json_extract_string(v, '$.after.FeeNum') AS fee_num,
    json_extract_string(v, '$.after.DealerNum') AS dealer_num,
    json_extract_string(v, '$.after.RecFlag') AS rec_flag,
    CAST(json_extract_string(v, '$.after.DealTime') AS BIGINT) AS deal_time,
    CASE WHEN decodes THEN CAST(epoch_ms(CAST(json_extract_string(v, '$.after.DealTime') AS BIGINT)) AS DATE)
    END AS local_date
  FROM checked
),
decoded AS (SELECT * FROM extracted WHERE decodes),
valid AS (
  SELECT "partition", "offset", arrival_ts, jour_no, acc_num, fee_num, dealer_num, deal_time, local_date
  FROM decoded
  WHERE op = 'c' AND rec_flag = '1' AND fee_num IN ('50', '98', '100')
    AND dealer_num IN ('1001', '1002', '1003', '1004', '1007', '1008', '1009', '1015')
    AND acc_num IS NOT NULL
),
routed AS (
  SELECT *,
    CASE WHEN dealer_num IN ('1003', '1009') THEN 'supermarket' ELSE 'canteen' END AS channel,
    CASE WHEN dealer_num IN ('1003', '1009') THEN 'supermarket'
         WHEN ((deal_time % 86400000) + 86400000) % 86400000 >= 21600000
          AND ((deal_time % 86400000) + 86400000) % 86400000 < 32400000 THEN 'breakfast'
         WHEN ((deal_time % 86400000) + 86400000) % 86400000 >= 39600000
          AND ((deal_time % 86400000) + 86400000) % 86400000 < 46800000 THEN 'lunch'
         WHEN ((deal_time % 86400000) + 86400000) % 86400000 >= 57600000
          AND ((deal_time % 86400000) + 86400000) % 86400000 < 68400000 THEN 'dinner'
    END AS segment
  FROM valid
)
"""

# Captured messages and those recovered later, to put in place of ``cdc_messages``.
ALL_MESSAGES_SQL = "(SELECT * FROM cdc_messages UNION ALL SELECT * FROM cdc_repairs)"

# Decoded messages with their payment fields.
CDC_DECODE_SQL = DECODED_SQL_CTES + """
SELECT "partition", "offset", arrival_ts, op, jour_no, acc_num, fee_num, dealer_num, rec_flag, deal_time,
       local_date FROM decoded
"""

# Messages set aside: undecodable, inserts with missing codes, or valid-looking with no usable account.
CDC_QUARANTINE_SQL = DECODED_SQL_CTES + """
SELECT "partition", "offset", arrival_ts, txt AS value
FROM extracted
WHERE NOT decodes
   OR (op = 'c' AND (fee_num IS NULL OR dealer_num IS NULL OR rec_flag IS NULL))
   OR (op = 'c' AND rec_flag = '1' AND fee_num IN ('50', '98', '100')
       AND dealer_num IN ('1001', '1002', '1003', '1004', '1007', '1008', '1009', '1015') AND acc_num IS NULL)
"""

# Valid payments.
VALID_PAYMENTS_SQL = DECODED_SQL_CTES + """
SELECT "partition", "offset", arrival_ts, jour_no, acc_num, fee_num, dealer_num, deal_time, local_date FROM valid
"""
