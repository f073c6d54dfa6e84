"""Keeping clean payment tables: validation, insert-only de-duplication and an
incrementally merged hourly spend report.

The merges read all pending UTC arrival days in one scan and are idempotent:
merging a day again leaves the table as it was. Days with a commit marker are
skipped, except the newest one, which may have been merged before it was over.

- The clean table is partitioned by arrival day. A payment's repeated
  deliveries are exact copies, so they share an arrival time and therefore a
  day: checking new rows against their own day's partition is enough to insert
  only unseen payments, and the rest of the table is never read.
- The report keeps its sums per arrival day and replaces a day's sums as a
  whole. Reading it adds the days up, so late rows correct earlier hours.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions import money
from ledgerflow.functions.time import MICROS_PER_DAY, truncate_to_hour, utc_date
from ledgerflow.operators.dedup import drop_repeats
from ledgerflow.sources import batches, tables
from ledgerflow.sources.sinks import run_path, table_path

TXN_COLUMNS = ["txn_id", "seq", "account_id", "ts", "amount", "arrival_ts"]
SKEW_LIMIT_MICROS = 7 * MICROS_PER_DAY


def validation_reason(skew_limit_micros: int = SKEW_LIMIT_MICROS):
    """First failing check: no account, no event time, no amount (null or
    NaN), or an event time more than the limit before arrival or after it."""
    ts_us, arr_us = F.unix_micros("ts"), F.unix_micros("arrival_ts")
    return (
        F.when(F.col("account_id").isNull(), "no_account")
        .when(F.col("ts").isNull(), "no_time")
        .when(F.col("amount").isNull() | F.isnan("amount"), "no_amount")
        .when((arr_us - ts_us > skew_limit_micros) | (ts_us > arr_us), "time_skew")
    )


def validate(txns: DataFrame, out_path: str) -> DataFrame:
    """Write passing payments (unchanged) and failing ones (with reason) in one
    pass, as two partitions of ``out_path``; return the quarantine."""
    checked = drop_repeats(txns, "txn_id").withColumn("reason", validation_reason())
    status = F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
    checked.withColumn("status", status).write.mode("overwrite").partitionBy("status").parquet(out_path)
    stored = txns.sparkSession.read.parquet(out_path)
    return stored.where(F.col("status") == "quarantine").select("txn_id", "seq", "reason")


def clean_payments(spark: SparkSession, out_path: str) -> DataFrame:
    """The passing payments written by :func:`validate`."""
    stored = spark.read.parquet(out_path)
    return stored.where(F.col("status") == "clean").select(*TXN_COLUMNS)


def pending_days(spark: SparkSession, txns: DataFrame, markers: str) -> list[dt.date]:
    """Arrival days to merge: those without a commit marker and the newest with one."""
    done = batches.done_days(spark, markers)
    newest = max(done, default=None)
    return [d for d in batches.arrival_days(txns) if d not in done or d == newest]


def _arrived_on(txns: DataFrame, days: list[dt.date]) -> DataFrame:
    # The range lets the scan skip files; the list picks the days inside it.
    first, last = (F.lit(batches.day_start(d)) for d in (days[0], days[-1] + dt.timedelta(days=1)))
    rows = txns.where((F.col("arrival_ts") >= first) & (F.col("arrival_ts") < last))
    return rows.withColumn("arrival_day", utc_date("arrival_ts")).where(F.col("arrival_day").isin(days))


def merge_new_payments(spark: SparkSession, txns: DataFrame, table: str, markers: str) -> DataFrame:
    """Insert-only merge by txn_id of all pending arrival days."""
    days = pending_days(spark, txns, markers)
    if days:
        batch = drop_repeats(_arrived_on(txns, days).select(*TXN_COLUMNS, "arrival_day"), "txn_id")
        if batches.path_exists(spark, table):
            present = spark.read.parquet(table).where(F.col("arrival_day").isin(days)).select("txn_id")
            batch = batch.join(present, on="txn_id", how="left_anti")
        batch.write.mode("append").partitionBy("arrival_day").parquet(table)
    for day in days:
        batches.mark_done(spark, markers, day)
    return spark.read.parquet(table).select(*TXN_COLUMNS)


def merge_spend_report(spark: SparkSession, txns: DataFrame, table: str, markers: str) -> DataFrame:
    """Replace the sums of all pending arrival days in the report at ``table`` and read it."""
    days = pending_days(spark, txns, markers)
    if days:
        rows = _arrived_on(txns, days).where(F.col("account_id").isNotNull() & F.col("ts").isNotNull())
        payments = drop_repeats(rows.select(*TXN_COLUMNS, "arrival_day"), "txn_id")
        sums = payments.groupBy("arrival_day", "account_id", truncate_to_hour("ts").alias("hour")).agg(
            F.sum(money.cents("amount")).alias("cents"),
            F.max(money.is_nan("amount")).alias("nan"),
            F.max("arrival_ts").alias("last_arrival"),
        )
        sums.write.option("partitionOverwriteMode", "dynamic").mode("overwrite").partitionBy(
            "arrival_day").parquet(table)
    for day in days:
        batches.mark_done(spark, markers, day)
    return read_spend_report(spark, table)


def read_spend_report(spark: SparkSession, table: str) -> DataFrame:
    """The merged report: total (NaN, null or the exact cent sum as double) and last arrival per
    account and hour.
    """
    stored = spark.read.parquet(table).groupBy("account_id", "hour").agg(
        F.sum("cents").alias("cents"), F.max("nan").alias("nan"), F.max("last_arrival").alias("last_arrival"))
    total = F.when(F.col("nan") == 1, F.lit(float("nan"))).otherwise(F.col("cents").cast("double"))
    return stored.select("account_id", "hour", total.alias("total"), "last_arrival")


# ---------------------------------------------------------------- jobs


def transactions_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine of failing payments; passing ones form the clean table."""
    out = run_path(spark, "transactions_checked", tables_dir)
    return validate(tables.transactions(spark, tables_dir), out)


def transactions_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean payments table, one row per txn_id, built by insert-only merges per arrival day."""
    base = table_path(spark, f"transactions_clean/{batches.input_tag(tables_dir)}")
    return merge_new_payments(spark, tables.transactions(spark, tables_dir), f"{base}/table",
                              f"{base}/_merged")


def spend_report_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly spend report maintained by merging each arrival day; late rows correct earlier hours.
    """
    base = table_path(spark, f"spend_report_merged/{batches.input_tag(tables_dir)}")
    return merge_spend_report(spark, tables.transactions(spark, tables_dir), f"{base}/table",
                              f"{base}/_merged")


# ---------------------------------------------------------------- reference SQL

TRANSACTIONS_VALIDATION_SQL = """
SELECT txn_id, seq, reason FROM (
  SELECT txn_id, seq,
    CASE WHEN account_id IS NULL THEN 'no_account'
         WHEN ts IS NULL THEN 'no_time'
         WHEN amount IS NULL OR isnan(amount) THEN 'no_amount'
         WHEN epoch_us(arrival_ts) - epoch_us(ts) > 7 * 86400000000 OR ts > arrival_ts THEN 'time_skew'
    END AS reason
  FROM (SELECT DISTINCT * FROM transactions) t) c
WHERE reason IS NOT NULL
"""

TRANSACTIONS_DEDUP_SQL = """
SELECT DISTINCT txn_id, seq, account_id, ts AT TIME ZONE 'UTC' AS ts, amount,
       arrival_ts AT TIME ZONE 'UTC' AS arrival_ts
FROM transactions
"""

SPEND_REPORT_UPSERT_SQL = """
SELECT account_id, date_trunc('hour', ts AT TIME ZONE 'UTC') AS hour,
       CASE WHEN bool_or(isnan(amount)) THEN 'NaN'::DOUBLE
            ELSE sum(CASE WHEN NOT isnan(amount) THEN amount::DECIMAL(18,2) END)::DOUBLE END AS total,
       max(arrival_ts) AT TIME ZONE 'UTC' AS last_arrival
FROM (SELECT DISTINCT * FROM transactions) p
WHERE account_id IS NOT NULL AND ts IS NOT NULL
GROUP BY 1, 2
"""
