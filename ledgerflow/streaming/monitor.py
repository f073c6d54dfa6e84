"""Continuous monitoring of payments straight from the message feed.

The monitor is a streaming query that runs until it is stopped. One pass over
each micro-batch checks the messages, quarantines invalid ones, drops producer
retries, raises small-then-large alerts and brings the status table, one row
per account, up to date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.functions.time import MICROS_PER_SECOND
from ledgerflow.operators.scan import chunk_keys, neighbour
from ledgerflow.plans.feed import FEED_INGEST_SQL, check_messages
from ledgerflow.plans.fraud import is_large, is_small
from ledgerflow.sources.batches import path_exists
from ledgerflow.sources.tables import read_stream
from ledgerflow.streaming.merged_table import MergedTable, bucket_of
from ledgerflow.streaming.runner import start_live

ORDER = ["published_at", "msg_partition", "msg_offset"]
STATUS = ("account_id long, n_payments long, total double, n_alerts long, last_txn_id long, last_amount double, "
          "published_at timestamp, msg_partition int, msg_offset long")
ALERTS = "account_id long, txn_id long, small_txn_id long, published_at timestamp"
QUARANTINE = "msg_partition int, msg_offset long, reason string, payload string, published_at timestamp"


def _status_table(spark: SparkSession, out: str) -> MergedTable:
    return MergedTable(spark, f"{out}/status", STATUS, ["account_id"], bucket_of(["account_id"]))


def start_payment_monitor(spark: SparkSession, source: str, out: str, interval: str = "10 seconds",
                          max_files: int | None = None, limit_s: int = 60) -> StreamingQuery:
    """Start monitoring the messages that land in ``source``, and return the running query.

    A micro-batch starts every ``interval``. Stop the query with
    :func:`ledgerflow.streaming.runner.stop_after_batch`; started again with the same
    ``out``, it goes on where it stopped, without loss or repeats.

    Under ``out``, the status table is right after every micro-batch
    (:func:`payment_status`); alerts and quarantined messages are appended
    (:func:`payment_alerts`, :func:`quarantined_messages`). Messages are expected
    in order of ``published_at`` across micro-batches. Per txnId, the earliest
    message counts, however late a retry comes; the ids are kept in Spark's
    state store. An account's payments follow each other in publish order, and the last
    one is part of its status, so a pair may span micro-batches.
    """
    checked = check_messages(read_stream(spark, source, "txn_feed", max_files))
    invalid = F.col("reason").isNotNull()
    # An invalid message stands for itself; a payment for all messages with its id.
    own = F.when(invalid, F.struct("msg_partition", "msg_offset"))
    fields = ["reason", "account_id", "amount", *ORDER]
    first = checked.withColumn("payload", F.when(invalid, F.col("payload"))).groupBy("txn_id", own.alias("invalid")).agg(
        F.min_by(F.struct(*fields, "payload"), F.struct(*ORDER)).alias("m")).select("txn_id", "m.*")
    status = _status_table(spark, out)

    def step(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        batch.where(invalid).select("msg_partition", "msg_offset", "reason", "payload", "published_at").write.mode(
            "overwrite").parquet(f"{out}/quarantine/batch_id={batch_id}")
        payments = batch.where(~invalid).drop("reason", "payload")
        known = status.read(batch_id, status.parts_of(payments)).persist()
        # A retry brings back the payment's first message, which its account is past.
        last = known.select("account_id", F.struct(*ORDER).alias("last"))
        fresh = payments.join(last, "account_id", "left").where(
            F.col("last").isNull() | (F.struct(*ORDER) > F.col("last"))).drop("last").withColumn("known", F.lit(False))
        before = known.select(F.col("last_txn_id").alias("txn_id"), "account_id", F.col("last_amount").alias("amount"),
                              *ORDER, F.lit(True).alias("known"))
        rows = fresh.unionByName(before.join(fresh.select("account_id").distinct(), "account_id", "left_semi")).persist()
        near = neighbour(chunk_keys(rows, ["account_id"], "published_at"), ["account_id"], ORDER, None,
                         ["txn_id", "amount", "published_at"])
        gap = F.unix_micros("published_at") - F.unix_micros("prev_published_at")
        alerts = near.where(is_small(F.col("prev_amount")) & is_large(F.col("amount"))
                            & (gap < limit_s * MICROS_PER_SECOND) & ~F.col("known"))
        path = f"{out}/alerts/batch_id={batch_id}"
        alerts.select("account_id", "txn_id", F.col("prev_txn_id").alias("small_txn_id"), "published_at").write.mode(
            "overwrite").parquet(path)

        raised = spark.read.schema(ALERTS).parquet(path).groupBy("account_id").agg(F.count(F.lit(1)).alias("alerts"))
        latest = F.max_by(F.struct(F.col("txn_id").alias("last_txn_id"), F.col("amount").alias("last_amount"), *ORDER),
                          F.struct(*ORDER)).alias("latest")
        added = rows.where(~F.col("known")).groupBy("account_id").agg(
            F.count(F.lit(1)).alias("n"), F.sum("amount").alias("sum"), latest)
        counts = known.select("account_id", "n_payments", "total", "n_alerts")
        zero = F.lit(0)
        status.merge(added.join(raised, "account_id", "left").join(counts, "account_id", "left").select(
            "account_id", (F.col("n") + F.coalesce("n_payments", zero)).alias("n_payments"),
            (F.col("sum") + F.coalesce("total", F.lit(0.0))).alias("total"),
            (F.coalesce("alerts", zero) + F.coalesce("n_alerts", zero)).alias("n_alerts"), "latest.*"), batch_id)
        for frame in (rows, known, batch):
            frame.unpersist()

    return start_live(first.writeStream.outputMode("update").foreachBatch(step), f"{out}/_checkpoint", interval)


def _parts(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def payment_status(spark: SparkSession, out: str) -> DataFrame:
    """Current status of every account with a payment; may be read while the monitor runs."""
    return _status_table(spark, out).read().select(
        "account_id", "n_payments", "total", "n_alerts", F.col("published_at").alias("last_published"), "last_amount")


def payment_alerts(spark: SparkSession, out: str) -> DataFrame:
    """All alerts so far, each once."""
    return _parts(spark, f"{out}/alerts", ALERTS)


def quarantined_messages(spark: SparkSession, out: str) -> DataFrame:
    """All invalid messages so far, with the reason of each."""
    return _parts(spark, f"{out}/quarantine", QUARANTINE)


# Reference SQL (DuckDB, over views named after the tables) for the status once all messages are read.
PAYMENT_STATUS_SQL = f"""
SELECT account_id, count(*) AS n_payments, sum(amount) AS total,
       count(*) FILTER (WHERE previous < 1.0 AND amount > 500.0
                        AND epoch_us(published_at) - epoch_us(previous_at) < 60000000) AS n_alerts,
       max(published_at) AS last_published,
       arg_max(amount, (published_at, msg_partition, msg_offset)) AS last_amount
FROM (SELECT *, lag(amount) OVER w AS previous, lag(published_at) OVER w AS previous_at
      FROM ({FEED_INGEST_SQL}) p
      WINDOW w AS (PARTITION BY account_id ORDER BY published_at, msg_partition, msg_offset))
GROUP BY account_id
"""
