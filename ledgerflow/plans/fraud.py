"""Fraud rules and per-account running state over payments, in batch.

The small-then-large rule: a payment below ``small`` directly followed, on
the same account and within ``limit`` of it, by a payment above ``large``
raises an alert. Both bounds and the limit are strict; zero and negative
amounts are small; null and NaN amounts are neither small nor large but still
sit between two payments and so break a pair. "Directly followed" makes this
a previous-row comparison per account, computed with the chunked scan so that
a hot account does not end up in one task.

The flag of a small payment ends in one of four ways (see :func:`flag_outcomes`),
and the running balance and the late-data report use the same ordered scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions import money
from ledgerflow.functions.time import MICROS_PER_MINUTE, MICROS_PER_SECOND, utc_date
from ledgerflow.operators.scan import CHUNK_ROWS, RunningAgg, chunk_keys, neighbour, running_aggregates
from ledgerflow.sources import tables
from ledgerflow.sources.sinks import save_report

SMALL_AMOUNT = 1.00
LARGE_AMOUNT = 500.00
FLAG_TTL_MICROS = 60 * MICROS_PER_SECOND


def is_small(amount, small: float = SMALL_AMOUNT):
    """Strictly below ``small``; NaN and null are not small."""
    return F.coalesce((amount < small) & ~F.isnan(amount), F.lit(False))


def is_large(amount, large: float = LARGE_AMOUNT):
    """Strictly above ``large``; NaN (which Spark orders above all numbers)
    and null are not large."""
    return F.coalesce((amount > large) & ~F.isnan(amount), F.lit(False))


def _with_previous(txns: DataFrame, order_ts: str, chunk_rows: int, extra: list[str] = ()) -> DataFrame:
    cols = list(dict.fromkeys(["txn_id", "seq", "account_id", order_ts, "amount", *extra]))
    p = txns.where(F.col("account_id").isNotNull() & F.col(order_ts).isNotNull()).select(*cols)
    p = chunk_keys(p, ["account_id"], order_ts, chunk_rows)
    return neighbour(p, ["account_id"], [order_ts, "seq"], None, ["seq", order_ts, "amount"],
                     "previous", "prev_", dedup_key="txn_id")


def small_then_large(
    txns: DataFrame,
    order_ts: str = "arrival_ts",
    small: float = SMALL_AMOUNT,
    large: float = LARGE_AMOUNT,
    limit_micros: int = FLAG_TTL_MICROS,
    chunk_rows: int = CHUNK_ROWS,
    keep: list[str] = (),
) -> DataFrame:
    """Alerts ``(account_id, seq, txn_id, small_seq)`` of the rule above, with
    payments of an account ordered by ``order_ts`` then ``seq``."""
    n = _with_previous(txns, order_ts, chunk_rows, list(keep))
    gap = F.unix_micros(F.col(order_ts)) - F.unix_micros(F.col(f"prev_{order_ts}"))
    alert = is_small(F.col("prev_amount"), small) & is_large(F.col("amount"), large) & (gap < limit_micros)
    return n.where(alert).select(
        "account_id", "seq", "txn_id", F.col("prev_seq").alias("small_seq"), *keep
    )


def flag_outcomes(
    txns: DataFrame,
    small: float = SMALL_AMOUNT,
    large: float = LARGE_AMOUNT,
    ttl_micros: int = FLAG_TTL_MICROS,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """How every small-payment flag ended: 'alerted' (the next payment came in
    time and was large), 'consumed' (it came in time and was not), 'expired'
    (it came at or after the expiry, or there was none and input ran past the
    expiry) or 'open' (input ended before the expiry)."""
    p = txns.where(F.col("account_id").isNotNull()).select(
        "txn_id", "seq", "account_id", "arrival_ts", "amount"
    )
    p = chunk_keys(p, ["account_id"], "arrival_ts", chunk_rows)
    n = neighbour(p, ["account_id"], ["arrival_ts", "seq"], None, ["arrival_ts", "amount"],
                  "next", "next_", dedup_key="txn_id")
    input_end = txns.agg(F.max("arrival_ts")).scalar()
    expires = F.timestamp_micros(F.unix_micros("arrival_ts") + F.lit(ttl_micros))
    outcome = (
        F.when(F.col("next_arrival_ts").isNull(),
               F.when(F.col("expires_at") <= input_end, "expired").otherwise("open"))
        .when(F.col("next_arrival_ts") < F.col("expires_at"),
              F.when(is_large(F.col("next_amount"), large), "alerted").otherwise("consumed"))
        .otherwise("expired")
    )
    return (
        n.where(is_small(F.col("amount"), small))
        .withColumn("expires_at", expires)
        .select("account_id", "seq", "txn_id", "expires_at", outcome.alias("outcome"))
    )


def running_balance(txns: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Per account in arrival order: the total of non-null amounts so far,
    exact to the cent; NaN once a NaN was seen; null before any amount."""
    p = txns.where(F.col("account_id").isNotNull()).select(
        "txn_id", "seq", "account_id", "arrival_ts", "amount"
    )
    p = chunk_keys(p, ["account_id"], "arrival_ts", chunk_rows)
    r = running_aggregates(
        p, ["account_id"], ["arrival_ts", "seq"], None,
        [RunningAgg("_cents", "sum", money.cents("amount")),
         RunningAgg("_nan", "max", money.is_nan("amount"))],
        dedup_key="txn_id",
    )
    total = F.when(F.col("_nan") == 1, F.lit(float("nan"))).otherwise(F.col("_cents").cast("double"))
    return r.select("account_id", "seq", "txn_id", total.alias("running_total"))


def late_payments(txns: DataFrame, delay_micros: int = 10 * MICROS_PER_MINUTE,
                  chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Payments whose event time is below the watermark formed by all earlier
    arrivals: (largest ts seen before, in arrival order) minus ``delay``."""
    p = txns.select("txn_id", "seq", "account_id", "ts", "arrival_ts")
    p = chunk_keys(p, [], "arrival_ts", chunk_rows)
    r = running_aggregates(p, [], ["arrival_ts", "seq"], None,
                           [RunningAgg("_max_ts", "max", F.unix_micros("ts"))],
                           inclusive=False, dedup_key="txn_id")
    wm_us = F.col("_max_ts") - F.lit(delay_micros)
    ts_us = F.unix_micros("ts")
    return r.where(ts_us < wm_us).select(
        "txn_id", "account_id", "ts", "arrival_ts",
        F.timestamp_micros(wm_us).alias("watermark"),
        (wm_us - ts_us).alias("behind_us"),
    )


def rule_backtest(
    txns: DataFrame,
    smalls: list[float],
    larges: list[float],
    limits_s: list[int],
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """What the small-then-large rule would have raised under every
    combination of bounds and time limit.

    One ordered scan finds the pairs that alert under the loosest setting.
    They are counted per account and cell: the tightest value of each bound
    that still alerts. An account's cells, at most one per setting, then count
    for every setting as loose as theirs or looser.

    Returns a row per setting, also without alerts: ``small``, ``large``,
    ``limit_s``, ``n_alerts``, ``n_accounts`` and ``alerted_amount``."""
    near = _with_previous(txns, "arrival_ts", chunk_rows)
    gap = F.unix_micros("arrival_ts") - F.unix_micros("prev_arrival_ts")
    pairs = near.where(is_small(F.col("prev_amount"), max(smalls)) & is_large(F.col("amount"), min(larges))
                       & (gap < max(limits_s) * MICROS_PER_SECOND))
    tightest_small = F.array_min(F.array(*[F.when(F.col("prev_amount") < s, F.lit(float(s))) for s in smalls]))
    tightest_large = F.array_max(F.array(*[F.when(F.col("amount") > b, F.lit(float(b))) for b in larges]))
    tightest_limit = F.array_min(F.array(*[F.when(gap < t * MICROS_PER_SECOND, F.lit(t)) for t in limits_s]))
    cells = pairs.groupBy("account_id", tightest_small.alias("s"), tightest_large.alias("b"), tightest_limit.alias("t")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(money.cents("amount")).alias("cents"))

    def looser(column: str, values: list) -> Column:
        compare = (lambda v: v <= F.col(column)) if column == "b" else (lambda v: v >= F.col(column))
        return F.explode(F.filter(F.array(*[F.lit(v) for v in values]), compare))

    setting = ["small", "large", "limit_s"]
    found = (cells.withColumn("small", looser("s", [float(s) for s in smalls]))
             .withColumn("large", looser("b", [float(b) for b in larges]))
             .withColumn("limit_s", looser("t", limits_s)))
    found = found.groupBy(*setting, "account_id").agg(F.sum("n").alias("n"), F.sum("cents").alias("cents"))
    found = found.groupBy(*setting).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_accounts"), F.sum("cents").alias("cents"))
    grid = txns.sparkSession.createDataFrame(
        [(float(s), float(b), t) for s in smalls for b in larges for t in limits_s], "small double, large double, limit_s int")
    return grid.join(found, setting, "left").select(
        *setting, F.coalesce("n", F.lit(0)).alias("n_alerts"), F.coalesce("n_accounts", F.lit(0)).alias("n_accounts"),
        F.coalesce(F.col("cents").cast("double"), F.lit(0.0)).alias("alerted_amount"))


def alert_counts_by_day(alerts: DataFrame) -> DataFrame:
    """Alerts and distinct alerted accounts per UTC day of the alerting
    payment's arrival; ``alerts`` carries ``arrival_ts``."""
    return alerts.groupBy(utc_date("arrival_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_alerts"), F.countDistinct("account_id").alias("n_accounts")
    )


# ---------------------------------------------------------------- jobs


def fraud_alerts(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Small-then-large alerts on arrival order, delivered to the alert sink
    (a table replaced as a whole, so a re-run delivers each alert once)."""
    alerts = small_then_large(tables.transactions(spark, tables_dir))
    return save_report(spark, alerts, "fraud_alerts", out_path)


def fraud_alerts_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same rule replayed on event time: ordered by ts, limit on ts."""
    return small_then_large(tables.transactions(spark, tables_dir), order_ts="ts")


def flag_expiry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every small-payment flag ended (alerted, consumed, expired or open)."""
    return flag_outcomes(tables.transactions(spark, tables_dir))


def daily_alert_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts and distinct alerted accounts per UTC day of the alerting payment's arrival."""
    alerts = small_then_large(tables.transactions(spark, tables_dir), keep=["arrival_ts"])
    return alert_counts_by_day(alerts)


def fraud_rule_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fraud rule over the payment history under 27 settings around its present one, to choose
    its bounds and time limit.
    """
    return rule_backtest(tables.transactions(spark, tables_dir), [0.5, 1.0, 5.0], [100.0, 500.0, 1000.0], [30, 60, 300])


def running_balance_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-account running total of payment amounts in arrival order."""
    return running_balance(tables.transactions(spark, tables_dir))


def late_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments behind a 10-minute watermark taken over all earlier arrivals."""
    return late_payments(tables.transactions(spark, tables_dir))


# ---------------------------------------------------------------- reference SQL

_ORDERED_SQL = """
SELECT *, lag(seq) OVER w AS prev_seq, lag({t}) OVER w AS prev_t, lag(amount) OVER w AS prev_amount
FROM (SELECT DISTINCT txn_id, seq, account_id, ts, amount, arrival_ts FROM transactions
      WHERE account_id IS NOT NULL AND {t} IS NOT NULL) p
WINDOW w AS (PARTITION BY account_id ORDER BY {t}, seq)
"""

_ALERT_WHERE = (
    "prev_amount < 1.0 AND NOT isnan(prev_amount) AND amount > 500.0 AND NOT isnan(amount) "
    "AND epoch_us({t}) - epoch_us(prev_t) < 60000000"
)

FRAUD_ALERTS_SQL = f"""
SELECT account_id, seq, txn_id, prev_seq AS small_seq
FROM ({_ORDERED_SQL.format(t='arrival_ts')}) o WHERE {_ALERT_WHERE.format(t='arrival_ts')}
"""

FRAUD_ALERTS_EVENT_TIME_SQL = f"""
SELECT account_id, seq, txn_id, prev_seq AS small_seq
FROM ({_ORDERED_SQL.format(t='ts')}) o WHERE {_ALERT_WHERE.format(t='ts')}
"""

DAILY_ALERT_COUNTS_SQL = f"""
SELECT CAST(arrival_ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_alerts,
       count(DISTINCT account_id) AS n_accounts
FROM ({_ORDERED_SQL.format(t='arrival_ts')}) o WHERE {_ALERT_WHERE.format(t='arrival_ts')}
GROUP BY 1
"""

FRAUD_RULE_BACKTEST_SQL = f"""
WITH grid AS (SELECT s.v::DOUBLE AS small, b.v::DOUBLE AS large, t.v::INTEGER AS limit_s
              FROM (VALUES (0.5), (1.0), (5.0)) s(v), (VALUES (100), (500), (1000)) b(v), (VALUES (30), (60), (300)) t(v)),
pairs AS ({_ORDERED_SQL.format(t='arrival_ts')})
SELECT small, large, limit_s, count(account_id) AS n_alerts, count(DISTINCT account_id) AS n_accounts,
       coalesce(sum(amount::DECIMAL(18,2)), 0)::DOUBLE AS alerted_amount
FROM grid LEFT JOIN pairs ON prev_amount < small AND NOT isnan(prev_amount) AND amount > large AND NOT isnan(amount)
     AND epoch_us(arrival_ts) - epoch_us(prev_t) < limit_s * 1000000
GROUP BY 1, 2, 3
"""

FLAG_EXPIRY_SQL = """
WITH p AS (SELECT DISTINCT txn_id, seq, account_id, ts, amount, arrival_ts FROM transactions
           WHERE account_id IS NOT NULL),
o AS (SELECT *, lead(arrival_ts) OVER w AS next_arrival, lead(amount) OVER w AS next_amount,
             arrival_ts + INTERVAL 60 SECOND AS expires_at
      FROM p WINDOW w AS (PARTITION BY account_id ORDER BY arrival_ts, seq))
SELECT account_id, seq, txn_id, expires_at AT TIME ZONE 'UTC' AS expires_at,
  CASE WHEN next_arrival IS NULL THEN
         CASE WHEN expires_at <= (SELECT max(arrival_ts) FROM transactions) THEN 'expired' ELSE 'open' END
       WHEN next_arrival < expires_at THEN
         CASE WHEN next_amount > 500.0 AND NOT isnan(next_amount) THEN 'alerted' ELSE 'consumed' END
       ELSE 'expired' END AS outcome
FROM o WHERE amount < 1.0 AND NOT isnan(amount)
"""

RUNNING_BALANCE_SQL = """
SELECT account_id, seq, txn_id,
  CASE WHEN max(CASE WHEN isnan(amount) THEN 1 ELSE 0 END) OVER w = 1 THEN 'NaN'::DOUBLE
       ELSE (sum(CASE WHEN NOT isnan(amount) THEN amount::DECIMAL(18,2) END) OVER w)::DOUBLE END
    AS running_total
FROM (SELECT DISTINCT txn_id, seq, account_id, ts, amount, arrival_ts FROM transactions
      WHERE account_id IS NOT NULL) p
WINDOW w AS (PARTITION BY account_id ORDER BY arrival_ts, seq
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

LATE_TRANSACTIONS_SQL = """
WITH p AS (SELECT DISTINCT txn_id, seq, account_id, ts, amount, arrival_ts FROM transactions),
o AS (SELECT *, max(ts) OVER (ORDER BY arrival_ts, seq
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                 - INTERVAL 10 MINUTE AS wm FROM p)
SELECT txn_id, account_id, ts AT TIME ZONE 'UTC' AS ts, arrival_ts AT TIME ZONE 'UTC' AS arrival_ts,
       wm AT TIME ZONE 'UTC' AS watermark, epoch_us(wm) - epoch_us(ts) AS behind_us
FROM o WHERE ts < wm
"""
