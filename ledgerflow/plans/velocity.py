"""Payment rate and spend of accounts over rolling spans, published for later jobs.

What a rolling span holds is a running total of events: a payment enters when it
arrives and leaves once the span has passed. All spans come from one ordered
scan, which stays parallel on busy accounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions import money
from ledgerflow.functions.time import MICROS_PER_HOUR
from ledgerflow.operators.scan import CHUNK_ROWS, RunningAgg, chunk_keys, running_aggregates
from ledgerflow.plans.spend import distinct_payments
from ledgerflow.sources import tables
from ledgerflow.sources.sinks import publish_table

SPAN_HOURS = {"1h": 1, "24h": 24, "7d": 168}


def payment_velocity(txns: DataFrame, spans: dict[str, int] = SPAN_HOURS, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Every payment with the number ``n_<span>`` and the total ``total_<span>`` of the account's
    earlier payments that arrived less than each span (in hours) before it.

    Payments of an account are ordered by arrival, then ``seq``. Null, NaN and infinite
    amounts count as payments and add nothing; refunds reduce the total."""
    p = distinct_payments(txns, ["seq", "account_id", "amount", "arrival_ts"], require=["account_id"])
    usable = F.abs("amount") < float("inf")
    p = p.withColumn("cents", F.coalesce(F.when(usable, money.cents("amount")), F.lit(0).cast(money.CENTS)))
    arrival = F.unix_micros("arrival_ts")
    # A payment leaves its span before one that arrives at that instant is looked at.
    events = [F.struct(F.col("arrival_ts").alias("at"), F.lit("").alias("leaves"), F.lit(1).alias("step"))]
    events += [F.struct(F.timestamp_micros(arrival + hours * MICROS_PER_HOUR).alias("at"), F.lit(name).alias("leaves"), F.lit(0).alias("step"))
               for name, hours in spans.items()]
    rows = p.select("account_id", "seq", "txn_id", "amount", "cents", F.inline(F.array(*events)))
    enters = F.col("step") == 1
    sums = []
    for name in spans:
        sign = F.when(enters, 1).when(F.col("leaves") == name, -1).otherwise(0)
        sums += [RunningAgg(f"n_{name}", "sum", sign.cast("long")), RunningAgg(f"total_{name}", "sum", F.col("cents") * sign)]
    found = running_aggregates(chunk_keys(rows, ["account_id"], "at", chunk_rows), ["account_id"],
                               ["at", "step", "seq", "leaves"], None, sums, inclusive=False)
    columns = [F.coalesce(F.col(s.name).cast("long" if s.name.startswith("n_") else "double"), F.lit(0)).alias(s.name) for s in sums]
    return found.where(enters).select("account_id", "seq", "txn_id", "amount", *columns)


def payment_velocity_features(spark: SparkSession, tables_dir: str, name: str = "payment_velocity_features") -> DataFrame:
    """Publish the payment rate and spend of accounts before each payment as the table ``name``."""
    return publish_table(payment_velocity(tables.transactions(spark, tables_dir)), name, "account_id")


# ---------------------------------------------------------------- reference SQL

_SPAN_SQL = """
       count(e_seq) FILTER (WHERE gap < {hours} * 3600000000) AS n_{name},
       coalesce(sum(e_amount::DECIMAL(18,2)) FILTER (WHERE gap < {hours} * 3600000000 AND isfinite(e_amount)), 0)::DOUBLE
         AS total_{name}"""

PAYMENT_VELOCITY_SQL = f"""
WITH p AS (SELECT DISTINCT txn_id, seq, account_id, amount, epoch_us(arrival_ts) AS at FROM transactions
           WHERE account_id IS NOT NULL),
pairs AS (SELECT p.*, e.seq AS e_seq, e.amount AS e_amount, p.at - e.at AS gap
          FROM p LEFT JOIN p e ON e.account_id = p.account_id AND (e.at < p.at OR (e.at = p.at AND e.seq < p.seq)))
SELECT account_id, seq, txn_id, any_value(amount) AS amount,{",".join(_SPAN_SQL.format(name=n, hours=h) for n, h in SPAN_HOURS.items())}
FROM pairs GROUP BY account_id, seq, txn_id
"""
