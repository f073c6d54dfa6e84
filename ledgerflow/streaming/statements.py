"""Whole account days on a stream, handed to user code when the day has ended.

Payments wait in a folder per micro-batch and arrival day. Once a payment of a later day
comes, the days before it are complete: user code gets each account's day in one
piece, its rows are written, and the waiting payments are removed. The
first payment of a new day, not the wall clock, ends the day before; the end of the
input ends the last one.

What a micro-batch does follows from what earlier ones left, so one that is
repeated after a failure writes the same rows again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from itertools import accumulate, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from ledgerflow.functions import money
from ledgerflow.functions.time import utc_date
from ledgerflow.sources.batches import file_system, path_exists, remove_own_folder
from ledgerflow.sources.tables import read_stream
from ledgerflow.streaming.merged_table import MergedTable, bucket_of
from ledgerflow.streaming.processors import batches_of, rows_of
from ledgerflow.streaming.runner import run_until_done

DELAY = "10 minutes"
PAYMENTS = "account_id long, arrival_us long, seq long, txn_id long, amount double, cents long"
STATEMENT = ("n_payments long, opening_cents long, closing_cents long, lowest_cents long, median_cents long")

class DayPayments:
    """An account's payments of a day in order. ``payments["cents"]`` is a column, as a tuple of plain values."""

    columns = ("arrival_us", "seq", "txn_id", "amount", "cents")

    def __init__(self, rows: Iterator[tuple]):
        self._values = tuple(zip(*rows))

    def __getitem__(self, column: str) -> tuple:
        return self._values[self.columns.index(column)]

    def __len__(self) -> int:
        return len(self._values[0])


AccountDay = Callable[[DayPayments, int], list[tuple]]


def statement(payments: DayPayments, opening: int) -> list[tuple]:
    """An account's statement: balances around and within the day, and the middle
    amount, the lower of two. Payments without a usable amount only count."""
    cents = payments["cents"]
    # A payment without an amount leaves the balance as it is, which counts too.
    balance = list(accumulate((c or 0 for c in cents), initial=opening))[1:]
    amounts = sorted(c for c in cents if c is not None)
    median = amounts[(len(amounts) - 1) // 2] if amounts else None
    return [(len(cents), opening, balance[-1], min(balance), median)]


def process_account_days(spark: SparkSession, source: str, out: str, code: AccountDay = statement,
                         output: str = STATEMENT, max_files: int | None = None) -> DataFrame:
    """Run ``code`` once for every account and arrival day of the payments in ``source``.

    ``code`` gets the day's payments in order (``arrival_us``, ``seq``, ``txn_id``,
    ``amount``, ``cents``; the last is None for null, NaN and infinite amounts) and the account's
    balance before the day in cents, and returns rows of ``output``. The result has ``account_id`` and
    ``day`` before them. A payment counts once, also if its copies come in
    different micro-batches; payments without an account are skipped.

    Run again with the same ``out``, the job goes on; the last day is then
    written anew if more of it has come. Payments are expected in arrival order: one of a
    day already written stops the job, since dropping it would falsify a balance.
    """
    s = read_stream(spark, source, "transactions", max_files).where(F.col("account_id").isNotNull())
    s = s.withWatermark("arrival_ts", DELAY).dropDuplicatesWithinWatermark(["txn_id"])
    cents = F.when(F.abs("amount") < float("inf"), (money.cents("amount") * 100).cast("long"))
    s = s.select("account_id", F.unix_micros("arrival_ts").alias("arrival_us"), "seq", "txn_id", "amount", cents.alias("cents"),
                 utc_date("arrival_ts").alias("day"))
    schema = f"account_id long, day date, {output}"
    balances = MergedTable(spark, f"{out}/balances", "account_id long, balance long", ["account_id"], bucket_of(["account_id"]))
    waiting, own = f"{out}/waiting", []

    def days(before: int | None = None) -> dict[int, list[dt.date]]:
        """The days of which each earlier micro-batch left payments waiting."""
        fs, root = file_system(spark, waiting)
        found = {}
        for folder in fs.listStatus(root) if fs.exists(root) else []:
            batch_id = int(folder.getPath().getName().partition("=")[2])
            names = [f.getPath().getName() for f in fs.listStatus(folder.getPath())]
            if before is None or batch_id < before:
                found[batch_id] = [dt.date.fromisoformat(n.partition("=")[2]) for n in names if n.startswith("day=")]
        return found

    def finished(held: dict[int, list[dt.date]], first: dt.date, end: dt.date | None, before: int | None):
        """Rows and new balances of all account days from ``first`` up to ``end``."""
        paths = [f"{waiting}/batch_id={b}/day={d}" for b, of in held.items() for d in of if d >= first and (end is None or d < end)]
        rows = spark.read.schema(PAYMENTS).parquet(*paths).withColumn("day", utc_date(F.timestamp_micros("arrival_us")))
        sums = rows.groupBy("account_id", "day").agg(F.coalesce(F.sum("cents"), F.lit(0)).alias("sum"))
        sums = sums.join(balances.read(before), "account_id", "left")
        upto = F.sum("sum").over(Window.partitionBy("account_id").orderBy("day")) + F.coalesce("balance", F.lit(0))
        sums = sums.select("account_id", "day", (upto - F.col("sum")).alias("opening"), upto.alias("closing"))

        def account_days(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            for (account, day, opening), payments in groupby(rows_of(batches), itemgetter(0, 1, 2)):
                for row in code(DayPayments(p[3:] for p in payments), opening):
                    yield account, day, *row

        found = rows.join(sums.drop("closing"), ["account_id", "day"]).repartition("account_id", "day").sortWithinPartitions(
            "account_id", "day", "arrival_us", "seq").select("account_id", "day", "opening", *DayPayments.columns)
        found = found.mapInArrow(lambda batches: batches_of(account_days(batches), types), schema)
        return found, sums.groupBy("account_id").agg(F.max_by("closing", "day").alias("balance"))

    names = DataType.fromDDL(schema).names
    types = spark.createDataFrame([], schema).toArrow().schema

    def step(batch: DataFrame, batch_id: int) -> None:
        held = days(before=batch_id)
        opened = max((d for of in held.values() for d in of), default=None)
        for b in [b for b in own if b in held and all(d < opened for d in held[b])]:
            remove_own_folder(spark, f"{waiting}/batch_id={b}")  # all its days were written by earlier micro-batches
            own.remove(b)
        batch.write.mode("overwrite").partitionBy("day").parquet(f"{waiting}/batch_id={batch_id}")
        own.append(batch_id)
        new = days()[batch_id]
        if not new or opened is not None and min(new) < opened:
            if new:
                raise RuntimeError(f"payments of {min(new)} came after that day's statements were written")
            return
        held[batch_id] = new
        first = opened or min(new)
        if max(new) > first:
            found, closing = finished(held, first, max(new), batch_id)
            found.write.mode("overwrite").parquet(f"{out}/written/batch_id={batch_id}")
            balances.merge(closing, batch_id)

    query = run_until_done(s.writeStream.foreachBatch(step), f"{out}/_checkpoint")
    held = days()
    opened = max((d for of in held.values() for d in of), default=None)
    result = spark.createDataFrame([], schema)
    if path_exists(spark, f"{out}/written"):
        result = spark.read.schema(schema).parquet(f"{out}/written").select(*names)
    if opened is not None:
        last, _ = finished(held, opened, None, None)
        last.write.parquet(f"{out}/last_day/{query.runId}")
        result = result.unionByName(spark.read.schema(schema).parquet(f"{out}/last_day/{query.runId}"))
    return result


def account_statements_stream(spark: SparkSession, source: str, out: str, max_files: int | None = None) -> DataFrame:
    """Daily statement of every account with a payment that day."""
    rows = process_account_days(spark, source, out, max_files=max_files)
    money_columns = [(F.col(f"{c}_cents").cast("decimal(38,0)") / 100).cast("double").alias(name) for c, name in (
        ("opening", "opening_balance"), ("closing", "closing_balance"), ("lowest", "lowest_balance"), ("median", "median_amount"))]
    return rows.select("account_id", "day", "n_payments", *money_columns)


# Reference SQL (DuckDB, over views named after the tables).
ACCOUNT_STATEMENTS_SQL = """
WITH p AS (SELECT DISTINCT txn_id, seq, account_id, arrival_ts, CASE WHEN isfinite(amount) THEN amount::DECIMAL(18,2) END AS amount
           FROM transactions WHERE account_id IS NOT NULL),
b AS (SELECT *, CAST(arrival_ts AT TIME ZONE 'UTC' AS DATE) AS day,
             coalesce(sum(amount) OVER (PARTITION BY account_id ORDER BY arrival_ts, seq), 0) AS balance FROM p)
SELECT account_id, day, count(*) AS n_payments,
       arg_min(balance - coalesce(amount, 0), (arrival_ts, seq))::DOUBLE AS opening_balance,
       arg_max(balance, (arrival_ts, seq))::DOUBLE AS closing_balance, min(balance)::DOUBLE AS lowest_balance,
       quantile_disc(amount, 0.5)::DOUBLE AS median_amount
FROM b GROUP BY account_id, day
"""
