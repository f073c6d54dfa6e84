"""Settling refunds against the payments they pay back.

A refund (a negative amount) pays back the account's oldest open payments before
it, each up to what is open. The rule looks at every payment of an account in
order and keeps a queue, which no SQL expression states. It is a table function
that SQL text can call by name on any table with the right columns; Spark
partitions and orders the rows.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import udtf

from ledgerflow.functions import money
from ledgerflow.plans.spend import distinct_payments
from ledgerflow.sources import tables

SETTLE_REFUNDS = "settle_refunds"


@udtf(returnType="account_id bigint, refund_seq bigint, payment_seq bigint, settled_cents bigint")
class SettleRefunds:
    """Rows of one account in order, as (account_id, seq, cents).

    Puts out a row for each refund and payment it draws on, and one without a
    payment for what nothing covers. Open payments take 16 bytes each."""

    def __init__(self):
        self.seqs, self.open, self.first = array("q"), array("q"), 0

    def eval(self, row) -> Iterator[tuple]:
        account, seq, cents = row["account_id"], row["seq"], row["cents"]
        if cents > 0:
            self.seqs.append(seq)
            self.open.append(cents)
        left = max(0, -cents)
        while left and self.first < len(self.open):
            part = min(left, self.open[self.first])
            yield account, seq, self.seqs[self.first], part
            left -= part
            self.open[self.first] -= part
            if not self.open[self.first]:
                self.first += 1
        if left:
            yield account, seq, None, left
        if self.first > 100_000 and 2 * self.first > len(self.open):  # forget settled payments
            self.seqs, self.open, self.first = self.seqs[self.first:], self.open[self.first:], 0


def register_settle_refunds(spark: SparkSession) -> None:
    """Make the settling rule callable from SQL text as ``settle_refunds``."""
    spark.udtf.register(SETTLE_REFUNDS, SettleRefunds)


def refund_settlement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which payments every refund pays back, and what no earlier payment covers.

    Null, NaN, infinite and zero amounts take no part."""
    p = distinct_payments(tables.transactions(spark, tables_dir), ["seq", "account_id", "amount", "arrival_ts"],
                          require=["account_id", "amount"]).where(F.abs("amount") < float("inf"))
    register_settle_refunds(spark)
    return spark.sql(f"""
        SELECT account_id, refund_seq, payment_seq, CAST(CAST(settled_cents AS DECIMAL(38,0)) / 100 AS DOUBLE) AS settled
        FROM {SETTLE_REFUNDS}(TABLE(SELECT account_id, seq, cents, arrival_ts FROM {{payments}})
                              PARTITION BY account_id ORDER BY (arrival_ts, seq))""",
        payments=p.withColumn("cents", (money.cents("amount") * 100).cast("long")))


# Reference SQL (DuckDB). Payments and refunds lie along an axis of money. A
# refund draws from where the account's refunds have come to, up to the payments made by then.
REFUND_SETTLEMENT_SQL = """
WITH p AS (SELECT DISTINCT txn_id, seq, account_id, arrival_ts, (amount::DECIMAL(18,2) * 100)::BIGINT AS cents FROM transactions
           WHERE account_id IS NOT NULL AND isfinite(amount)),
sums AS (SELECT *, coalesce(sum(greatest(cents, 0)) OVER w, 0) AS paid, coalesce(sum(greatest(-cents, 0)) OVER w, 0) AS refunded
         FROM p WHERE cents <> 0 WINDOW w AS (PARTITION BY account_id ORDER BY arrival_ts, seq)),
drawn AS (SELECT *, least(refunded, min(paid - refunded) OVER w + refunded) AS upto
          FROM sums WINDOW w AS (PARTITION BY account_id ORDER BY arrival_ts, seq)),
refunds AS (SELECT *, coalesce(lag(upto) OVER (PARTITION BY account_id ORDER BY arrival_ts, seq), 0) AS since FROM drawn),
settled AS (SELECT r.account_id, r.seq AS refund_seq, q.seq AS payment_seq,
                   least(r.upto, q.paid) - greatest(r.since, q.paid - q.cents) AS cents
            FROM refunds r JOIN sums q ON q.account_id = r.account_id AND q.cents > 0 AND r.cents < 0
                 AND q.paid > r.since AND q.paid - q.cents < r.upto)
SELECT account_id, refund_seq, payment_seq, (cents / 100)::DOUBLE AS settled FROM settled
UNION ALL
SELECT account_id, seq, NULL, ((-cents - (upto - since)) / 100)::DOUBLE FROM refunds WHERE cents < 0 AND -cents > upto - since
"""
