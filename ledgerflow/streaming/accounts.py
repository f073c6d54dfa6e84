"""User code per account over the payment stream, with state and a timer.

:func:`process_accounts` hands every account's payments to user code one by one, in
arrival order. The code keeps a state and may set one timer, which each call
deletes and sets again. Time is the arrival time of payments, not the
wall clock: a timer fires before the first payment that arrives at its time
or later, and at the latest when all payments have moved past it. What the code puts
out therefore depends neither on the size of micro-batches nor on restarts.

When the input ends, the code is asked to finish the states still open. That is
a view of the state as it stands: if more payments come, it lives on.

:class:`Sessions` is the worked example.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple, Protocol

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from ledgerflow.functions import money
from ledgerflow.functions.time import MICROS_PER_MINUTE
from ledgerflow.sources.tables import read_stream
from ledgerflow.streaming.processors import OrderedKeys
from ledgerflow.streaming.runner import run_until_done, use_rocksdb_state

# Payments are expected in arrival order; this margin covers files written slightly out of order.
DELAY_MINUTES = 10


class Payment(NamedTuple):
    """A payment as user code sees it: arrival in epoch microseconds and an
    amount in cents, 0 unless ``has_amount``; ``is_nan`` marks a NaN."""

    arrival_us: int
    seq: int
    txn_id: int
    cents: int
    has_amount: bool
    is_nan: bool


class Step(NamedTuple):
    """What a call of user code leaves: rows to put out, the new state (None
    forgets the account) and when to call ``timer``, in epoch microseconds."""

    rows: list[tuple]
    state: tuple | None
    timer_us: int | None


class AccountCode(Protocol):
    """User code for :func:`process_accounts`. ``state`` and ``output`` declare
    the columns of its state and of its rows."""

    state: str
    output: str

    def payment(self, state: tuple | None, payment: Payment) -> Step:
        """Take the account's next payment; ``state`` is None at first."""

    def timer(self, state: tuple) -> Step:
        """The timer fired."""

    def end(self, state: tuple) -> list[tuple]:
        """Rows for a state that is still open when the input ends."""


def _in_order(code: AccountCode):
    """``code`` as a function over an account's payments in order; the timer is the last column of the state."""

    def run(account, state, payments, latest):
        *held, timer_us = state or (None,)
        held = tuple(held) or None
        # No payment from before the end of the margin is still to come.
        reached = -1 if latest is None else latest - DELAY_MINUTES * MICROS_PER_MINUTE
        for values in chain(payments, [None]):
            now = reached if values is None else values[0]
            while timer_us is not None and held is not None and timer_us <= now:
                rows, held, timer_us = code.timer(held)
                for row in rows:
                    yield row, None
            if values is not None:
                rows, held, timer_us = code.payment(held, Payment(*values))
                for row in rows:
                    yield row, None
        if held is not None:
            yield None, (*held, timer_us)

    return run


def process_accounts(spark: SparkSession, source: str, out: str, code: AccountCode,
                     max_files: int | None = None) -> DataFrame:
    """Run ``code`` over the payments in ``source`` until all are read.

    A payment counts once, also if its copies come in different
    micro-batches; payments without an account are skipped. Returns ``account_id`` and the
    code's rows. Run again with the same ``out``, the job goes on with the
    payments that have come since.
    """
    use_rocksdb_state(spark)
    s = read_stream(spark, source, "transactions", max_files).where(F.col("account_id").isNotNull())
    s = s.withWatermark("arrival_ts", f"{DELAY_MINUTES} minutes").dropDuplicatesWithinWatermark(["txn_id"])
    usable = F.col("amount").isNotNull() & ~F.isnan("amount")
    s = s.select(
        "account_id", F.unix_micros("arrival_ts").alias("arrival_us"), "seq", "txn_id",
        F.when(usable, (money.cents("amount") * 100).cast("long")).otherwise(F.lit(0)).alias("cents"),
        usable.alias("has_amount"), F.coalesce(F.isnan("amount"), F.lit(False)).alias("is_nan"))
    accounts = OrderedKeys(spark, f"{out}/accounts", "account_id long", code.output, f"{code.state}, timer_us long",
                           _in_order(code), list(Payment._fields), ["arrival_us", "seq"], clock="arrival_us")
    query = run_until_done(s.writeStream.foreachBatch(accounts.step), f"{out}/_checkpoint")

    output = f"account_id long, {code.output}"
    names = ["account_id", *DataType.fromDDL(code.output).names]

    def finish(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [(account, *row) for account, *state in zip(*(frame[c].tolist() for c in frame.columns))
                     for row in code.end(tuple(state))]
            yield pd.DataFrame(found, columns=names)

    unfinished = f"{out}/unfinished/{query.runId}"
    accounts.states().drop("timer_us").mapInPandas(finish, output).write.parquet(unfinished)
    return accounts.rows().unionByName(spark.read.schema(output).parquet(unfinished))


class Sessions:
    """Payment sessions: runs of payments that each arrive less than
    ``idle_minutes`` after the one before."""

    state = "start_us long, end_us long, n long, cents long, has_amount boolean, is_nan boolean"
    output = state

    def __init__(self, idle_minutes: int = 30):
        self.idle_us = idle_minutes * MICROS_PER_MINUTE

    def payment(self, state: tuple | None, payment: Payment) -> Step:
        start, _, n, cents, has_amount, is_nan = state or (payment.arrival_us, 0, 0, 0, False, False)
        session = (start, payment.arrival_us, n + 1, cents + payment.cents, has_amount or payment.has_amount,
                   is_nan or payment.is_nan)
        return Step([], session, payment.arrival_us + self.idle_us)

    def timer(self, state: tuple) -> Step:
        return Step([state], None, None)

    def end(self, state: tuple) -> list[tuple]:
        return [state]


def account_sessions_stream(spark: SparkSession, source: str, out: str, max_files: int | None = None) -> DataFrame:
    """Payment sessions of every account, each put out once when 30 minutes have
    passed without a payment or the input ends."""
    rows = process_accounts(spark, source, out, Sessions(), max_files)
    total = (F.when(F.col("is_nan"), F.lit(float("nan")))
             .when(F.col("has_amount"), (F.col("cents").cast("decimal(38,0)") / 100).cast("double")))
    return rows.select("account_id", F.timestamp_micros("start_us").alias("session_start"),
                       F.timestamp_micros("end_us").alias("session_end"), F.col("n").alias("n_payments"), total.alias("total"))


# Reference SQL (DuckDB, over views named after the tables).
ACCOUNT_SESSIONS_SQL = """
WITH p AS (SELECT DISTINCT txn_id, seq, account_id, amount, arrival_ts FROM transactions WHERE account_id IS NOT NULL),
marked AS (SELECT *, CASE WHEN epoch_us(arrival_ts) - lag(epoch_us(arrival_ts)) OVER w < 1800000000 THEN 0 ELSE 1 END AS first
           FROM p WINDOW w AS (PARTITION BY account_id ORDER BY arrival_ts, seq)),
numbered AS (SELECT *, sum(first) OVER (PARTITION BY account_id ORDER BY arrival_ts, seq) AS session FROM marked)
SELECT account_id, min(arrival_ts) AT TIME ZONE 'UTC' AS session_start, max(arrival_ts) AT TIME ZONE 'UTC' AS session_end,
       count(*) AS n_payments,
       CASE WHEN bool_or(isnan(amount)) THEN 'NaN'::DOUBLE
            ELSE sum(CASE WHEN NOT isnan(amount) THEN amount::DECIMAL(18,2) END)::DOUBLE END AS total
FROM numbered GROUP BY account_id, session
"""
