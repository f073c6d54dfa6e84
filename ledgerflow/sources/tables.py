"""Declared schemas and readers for the five input tables.

Every reader declares its schema, so no job infers types from data, and a
streaming reader can be built from the same declaration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TRANSACTIONS = T.StructType(
    [
        T.StructField("txn_id", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("arrival_ts", T.TimestampType()),
    ]
)

TXN_FEED = T.StructType(
    [
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
    ]
)

TEXT_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("feed", T.StringType()),
    ]
)

VALUE_EVENTS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("source_id", T.LongType()),
        T.StructField("value", T.IntegerType()),
        T.StructField("emitted_at", T.TimestampType()),
        T.StructField("source_ts", T.TimestampType()),
        T.StructField("arrival_ts", T.TimestampType()),
    ]
)

COUNTDOWNS = T.StructType(
    [
        T.StructField("countdown_id", T.LongType()),
        T.StructField("start_value", T.LongType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "transactions": TRANSACTIONS,
    "txn_feed": TXN_FEED,
    "text_lines": TEXT_LINES,
    "value_events": VALUE_EVENTS,
    "countdowns": COUNTDOWNS,
}

# Column whose equal values mark repeated deliveries (exact copies) per table.
DELIVERY_KEY = {
    "transactions": "txn_id",
    "text_lines": "line_id",
    "value_events": "seq",
    "countdowns": "countdown_id",
}


def table_location(tables_dir: str, name: str) -> str:
    """Path of one input table in ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_location(tables_dir, name))


def transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The payments table."""
    return read_table(spark, tables_dir, "transactions")


def txn_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw payment message feed."""
    return read_table(spark, tables_dir, "txn_feed")


def text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The comma-separated text lines."""
    return read_table(spark, tables_dir, "text_lines")


def value_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The timed integer values."""
    return read_table(spark, tables_dir, "value_events")


def countdowns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The countdown start values."""
    return read_table(spark, tables_dir, "countdowns")


def read_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a folder of parquet files of one table as a stream.

    Files are taken oldest first by modification time, so a producer that
    writes files in arrival order gets micro-batches in arrival order.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("pathGlobFilter", "*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
