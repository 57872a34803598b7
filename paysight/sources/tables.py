"""Fixed schemas of the input tables and a reader for a folder of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# A Kafka-shaped change-message record, as a Kafka source or a landed copy delivers it.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

FEE_LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

PAYMENT_BOOKS_SCHEMA = T.StructType(
    [
        T.StructField("jour_no", T.LongType()),
        T.StructField("acc_num", T.LongType()),
        T.StructField("fee_num", T.IntegerType()),
        T.StructField("dealer_num", T.IntegerType()),
        T.StructField("deal_time", T.LongType()),
        T.StructField("rec_flag", T.IntegerType()),
        T.StructField("export_date", T.DateType()),
    ]
)

DEALERS_SCHEMA = T.StructType(
    [
        T.StructField("dealer_num", T.StringType()),
        T.StructField("dealer_name", T.StringType()),
        T.StructField("site", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("opened_on", T.DateType()),
        T.StructField("closed_on", T.DateType()),
    ]
)

SCHEMAS = {
    "cdc_messages": MESSAGE_SCHEMA,
    "cdc_repairs": MESSAGE_SCHEMA,
    "fee_lines": FEE_LINE_SCHEMA,
    "payment_books": PAYMENT_BOOKS_SCHEMA,
    "dealers": DEALERS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


SCAN_PARTITIONS = "paysight.scanPartitions"


def spread(df: DataFrame) -> DataFrame:
    """Deal a scan over as many partitions as the session setting ``paysight.scanPartitions`` says.

    For tables stored as one large row group, which otherwise scan in one task.
    Unset, the default, scans stay as they are and nothing is shuffled.
    """
    partitions = df.sparkSession.conf.get(SCAN_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions else df


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``; known tables get their fixed schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))
