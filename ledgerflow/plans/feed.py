"""Ingesting the raw payment message feed.

Messages are validated (see :mod:`ledgerflow.sources.feed`); invalid ones go
to a quarantine table with the first reason they fail, valid ones become
typed payments. A producer retry repeats a valid payment under a later
offset: per ``txnId`` the earliest message (by publish time, then partition,
then offset) is kept. The hourly spend report and the partition progress
report are built from the same feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions import money
from ledgerflow.functions.time import truncate_to_hour
from ledgerflow.sources import tables
from ledgerflow.sources.feed import parsed
from ledgerflow.sources.sinks import run_path, save_report

PAYMENT_COLUMNS = ["txn_id", "account_id", "ts", "amount", "published_at", "msg_partition", "msg_offset"]


# The common shape of a valid payload: the four members in this order, JSON
# integers without leading zeros, a plain decimal amount, no white space.
COMPACT_PAYLOAD = (
    r'^\{"txnId":(-?(?:0|[1-9][0-9]*)),"accountId":(-?(?:0|[1-9][0-9]*)),'
    r'"timestamp":(-?(?:0|[1-9][0-9]*)),"amount":(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?)\}\z'
)
_MAX_MS = (2**63 - 1) // 1000
_OUT = ["msg_partition", "msg_offset", "msg_key", "payload", "published_at",
        "reason", "txn_id", "account_id", "ts", "amount"]


def check_messages(feed: DataFrame) -> DataFrame:
    """Every message with its validation outcome: the feed's columns plus
    ``reason`` (null when valid) and the parsed payment fields.

    Payloads of the common compact shape are read with JVM expressions;
    only the others go to the strict Python check, so the Python path
    carries the unusual messages, not the whole feed. A compact payload
    whose numbers do not fit (a 64-bit id, a timestamp, a finite double)
    also takes the strict path, which gives the reason."""
    p = F.col("payload")

    def group(i):
        return F.regexp_extract(p, COMPACT_PAYLOAD, i)

    txn, acct, ts_ms = (group(i).try_cast("bigint") for i in (1, 2, 3))
    amount = group(4).try_cast("double")
    compact = (
        F.coalesce(p.rlike(COMPACT_PAYLOAD), F.lit(False))
        & txn.isNotNull() & acct.isNotNull() & ts_ms.isNotNull()
        & (F.abs(ts_ms) <= F.lit(_MAX_MS))
        & amount.isNotNull() & ~F.isnan(amount) & (F.abs(amount) < F.lit(float("inf")))
    )
    marked = feed.withColumn("_compact", compact)
    fast = marked.where(F.col("_compact")).select(
        "msg_partition", "msg_offset", "msg_key", "payload", "published_at",
        F.lit(None).cast("string").alias("reason"), txn.alias("txn_id"), acct.alias("account_id"),
        F.timestamp_millis(ts_ms).alias("ts"), amount.alias("amount"),
    )
    slow = marked.where(~F.col("_compact")).withColumn("_p", parsed("payload")).select(
        "msg_partition", "msg_offset", "msg_key", "payload", "published_at",
        F.col("_p.reason").alias("reason"),
        F.col("_p.txn_id").alias("txn_id"),
        F.col("_p.account_id").alias("account_id"),
        F.timestamp_millis(F.col("_p.ts_ms")).alias("ts"),
        F.col("_p.amount").alias("amount"),
    )
    return fast.unionByName(slow).select(*_OUT)


def first_delivery(checked: DataFrame) -> DataFrame:
    """Valid messages, one per txnId: the earliest by (published_at,
    msg_partition, msg_offset). A partial aggregate per task keeps only the
    earliest copy it has seen before the shuffle."""
    valid = checked.where(F.col("reason").isNull())
    order = F.struct("published_at", "msg_partition", "msg_offset")
    payload = F.struct(*[c for c in PAYMENT_COLUMNS if c != "txn_id"])
    return valid.groupBy("txn_id").agg(F.min_by(payload, order).alias("_m")).select(
        "txn_id", *[F.col(f"_m.{c}").alias(c) for c in PAYMENT_COLUMNS if c != "txn_id"]
    )


def hourly_spend_from_payments(payments: DataFrame) -> DataFrame:
    """Total per account and UTC event hour over payments that are already
    one row per txn_id."""
    return payments.groupBy("account_id", truncate_to_hour("ts").alias("hour")).agg(
        F.sum("amount").alias("total")
    )


def partition_progress(feed: DataFrame) -> DataFrame:
    """Per log partition: messages held, first and last offset, offsets
    missing inside that range, and the latest publish time."""
    return feed.groupBy("msg_partition").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.max("published_at").alias("last_published"),
    ).select(
        "msg_partition", "n_messages", "first_offset", "last_offset",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("n_messages")).alias("missing"),
        "last_published",
    )


# ---------------------------------------------------------------- jobs


def route_messages(checked: DataFrame, path: str) -> None:
    """Write every checked message once, split by outcome: valid messages
    (without their raw payload) under ``status=valid``, invalid ones with
    payload and reason under ``status=quarantine`` - the quarantine table.
    The feed is parsed once for both."""
    status = F.when(F.col("reason").isNull(), "valid").otherwise("quarantine")
    routed = checked.withColumn("status", status).withColumn(
        "payload", F.when(F.col("reason").isNotNull(), F.col("payload")))
    routed.write.mode("overwrite").partitionBy("status").parquet(path)


def _routed(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    path = run_path(spark, "feed_checked", tables_dir)
    route_messages(check_messages(tables.txn_feed(spark, tables_dir)), path)
    stored = spark.read.parquet(path)
    return stored.where(F.col("status") == "valid"), stored.where(F.col("status") == "quarantine")


def feed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed payments from the feed; invalid messages go to the quarantine."""
    valid, _ = _routed(spark, tables_dir)
    return save_report(spark, first_delivery(valid), "feed_payments")


def feed_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine: every invalid message, retries included, with its reason."""
    _, quarantine = _routed(spark, tables_dir)
    return quarantine.select("msg_partition", "msg_offset", "reason")


def spend_report_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly spend over valid, de-duplicated feed payments, written to its
    report table; invalid messages are quarantined on the way."""
    valid, _ = _routed(spark, tables_dir)
    report = hourly_spend_from_payments(first_delivery(valid))
    return save_report(spark, report, "spend_report_feed")


def feed_partition_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log partition of the feed: messages, first and last offset, missing offsets and latest
    publish time - what a stream's restart point needs.
    """
    return partition_progress(tables.txn_feed(spark, tables_dir))




# ---------------------------------------------------------------- reference SQL

FEED_PARTITION_PROGRESS_SQL = """
SELECT msg_partition, count(*) AS n_messages, min(msg_offset) AS first_offset,
       max(msg_offset) AS last_offset,
       max(msg_offset) - min(msg_offset) + 1 - count(*) AS missing,
       max(published_at) AT TIME ZONE 'UTC' AS last_published
FROM txn_feed GROUP BY 1
"""

# Validation in DuckDB's own JSON functions, an independent statement of the
# same checks (its JSON reader types integers as BIGINT/UBIGINT, others DOUBLE).
_FEED_CHECKS_SQL = """
WITH m AS (SELECT *, trim(payload, ' ' || chr(9) || chr(10) || chr(13)) AS t FROM txn_feed),
c AS (SELECT *,
  CASE WHEN payload IS NULL THEN 'null_payload'
       WHEN t = '' OR NOT json_valid(t) THEN 'not_json'
       WHEN json_type(t) <> 'OBJECT' THEN 'not_object'
       WHEN len(json_keys(t)) <> len(list_distinct(json_keys(t))) THEN 'duplicate_member'
       WHEN coalesce(json_type(t, '$.txnId') NOT IN ('BIGINT', 'UBIGINT')
                     OR TRY_CAST(json_extract_string(t, '$.txnId') AS BIGINT) IS NULL, TRUE)
         THEN 'bad_txn_id'
       WHEN coalesce(json_type(t, '$.accountId') NOT IN ('BIGINT', 'UBIGINT')
                     OR TRY_CAST(json_extract_string(t, '$.accountId') AS BIGINT) IS NULL, TRUE)
         THEN 'bad_account_id'
       WHEN coalesce(json_type(t, '$.timestamp') NOT IN ('BIGINT', 'UBIGINT')
                     OR TRY_CAST(json_extract_string(t, '$.timestamp') AS BIGINT) IS NULL, TRUE)
         THEN 'bad_timestamp'
       WHEN coalesce(json_type(t, '$.amount') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                     OR NOT isfinite(json_extract_string(t, '$.amount')::DOUBLE), TRUE)
         THEN 'bad_amount'
  END AS reason FROM m)
"""

FEED_REJECTS_SQL = _FEED_CHECKS_SQL + """
SELECT msg_partition, msg_offset, reason FROM c WHERE reason IS NOT NULL
"""

FEED_INGEST_SQL = _FEED_CHECKS_SQL + """
SELECT txn_id, account_id, ts, amount, published_at, msg_partition, msg_offset FROM (
  SELECT json_extract_string(t, '$.txnId')::BIGINT AS txn_id,
         json_extract_string(t, '$.accountId')::BIGINT AS account_id,
         make_timestamp(json_extract_string(t, '$.timestamp')::BIGINT * 1000) AS ts,
         json_extract_string(t, '$.amount')::DOUBLE AS amount,
         published_at AT TIME ZONE 'UTC' AS published_at, msg_partition, msg_offset,
         row_number() OVER (PARTITION BY json_extract_string(t, '$.txnId')::BIGINT
                            ORDER BY published_at, msg_partition, msg_offset) AS rn
  FROM c WHERE reason IS NULL) v
WHERE rn = 1
"""

SPEND_REPORT_FEED_SQL = f"""
SELECT account_id, date_trunc('hour', ts) AS hour,
       sum(amount::DECIMAL(18,2))::DOUBLE AS total
FROM ({FEED_INGEST_SQL}) p GROUP BY 1, 2
"""
