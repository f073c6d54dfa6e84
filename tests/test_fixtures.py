"""Hand-derived cases for the rules' edges: fraud pairs, hour floors, parity
running sums, arrival-fired buckets, tick labels and the countdown. All rows
are made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerflow.plans import countdown, fraud, values

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _at(ms):
    return EPOCH + dt.timedelta(milliseconds=ms)


# Per account, payments as (amount, arrival ms); seq counts from 1 in each
# account. Expected alerts are the seqs of the large payments.
FRAUD_CASES = {
    1: ([(0.5, 0), (600.0, 1000)], [2]),             # the basic match
    2: ([(1.0, 0), (600.0, 1000)], []),              # small is strict
    3: ([(0.5, 0), (500.0, 1000)], []),              # large is strict
    4: ([(0.5, 0), (20.0, 1000), (600.0, 2000)], []),  # the rows must be adjacent
    5: ([(0.5, 0), (600.0, 60000)], []),             # the limit is exclusive
    6: ([(0.5, 0), (0.2, 50000), (600.0, 100000)], [3]),  # a second small row restarts the minute
    7: ([(0.5, 0), (600.0, 1000), (700.0, 2000)], [2]),   # one alert per flag
    8: ([(-5.0, 0), (500.01, 59999)], [2]),          # negative is small; just inside both bounds
    9: ([(0.5, 0)], []),                             # its flag does not reach another account
    10: ([(600.0, 1000)], []),                       # state is per account
    11: ([(0.5, 0), (float("nan"), 1000)], []),      # NaN is not large
    12: ([(0.5, 0), (600.0, 1000), (0.5, 2000), (600.0, 3000)], [2, 4]),  # repeated alerts
}


def test_fraud_cases(spark):
    rows = []
    for acct, (payments, _) in FRAUD_CASES.items():
        for i, (amount, ms) in enumerate(payments, start=1):
            rows.append((acct * 100 + i, i, acct, _at(ms), amount, _at(ms)))
    df = spark.createDataFrame(rows, "txn_id long, seq long, account_id long, ts timestamp, "
                                     "amount double, arrival_ts timestamp")
    for chunk_rows in (fraud.CHUNK_ROWS, 1):
        got = {}
        for r in fraud.small_then_large(df, chunk_rows=chunk_rows).collect():
            got.setdefault(r.account_id, []).append(r.seq)
        expected = {a: seqs for a, (_, seqs) in FRAUD_CASES.items() if seqs}
        assert {a: sorted(s) for a, s in got.items()} == expected


def _values(spark, vals, step_ms):
    rows = [(i + 1, 1, v, _at(step_ms * i), _at(step_ms * i), _at(step_ms * i)) for i, v in enumerate(vals)]
    return spark.createDataFrame(rows, "seq long, source_id long, value int, emitted_at timestamp, "
                                       "source_ts timestamp, arrival_ts timestamp")


def test_parity_running_sum_case(spark):
    df = _values(spark, [1, 2, 3, 4, 5], 200)
    got = {}
    for r in values.keyed_running_sum(df, "parity").orderBy("seq").collect():
        got.setdefault(r.parity, []).append(r.running_sum)
    assert got == {1: [1, 4, 9], 0: [2, 6]}


def test_rollover_case(spark):
    df = _values(spark, [1, 2, 3, 4, 5], 200)
    got = {(r.parity, r.bucket): (r.total, r.fired) for r in values.rollover_sums(df, "parity").collect()}
    assert got == {(1, 0): (1, True), (1, 1): (3, True), (1, 2): (5, False),
                   (0, 0): (2, True), (0, 1): (4, False)}


def test_tick_buckets_case(spark):
    # Values 1 to 10 every 200 ms, one watermark refresh per row.
    df = _values(spark, list(range(1, 11)), 200)
    got = {(r.parity, r.tick): r.total for r in values.watermark_tick_sums(df, 800, period_micros=200_000).collect()}
    assert got == {(1, None): 1, (1, 0): 8, (1, 1): 16, (0, 0): 6, (0, 1): 14, (0, 2): 10}
    flushed = {r.parity: r.t for r in values.marker_flushes(df).groupBy("parity").agg(F.sum("total").alias("t")).collect()}
    assert flushed == {1: 25, 0: 30}


def test_countdown_zero_to_thousand(spark):
    df = spark.range(0, 1001).select(F.col("id").alias("countdown_id"), F.col("id").alias("start_value"))
    out = countdown.count_down(df)
    agg = out.agg(F.count("*").alias("n"), F.sum("steps").alias("steps")).collect()[0]
    assert (agg.n, agg.steps) == (1001, 500501)
    zero = out.where("start_value = 0").collect()[0]
    assert (zero.final_value, zero.steps) == (-1, 1)
    assert out.where("start_value > 0 AND (final_value != 0 OR steps != start_value)").count() == 0


def test_timer_flush_case_with_tick_labels(spark):
    df = _values(spark, list(range(1, 11)), 200)
    got = {(r.parity, r.tick): r.total
           for r in values.timer_flushes(df, label="tick", tick_millis=800, period_micros=200_000).collect()}
    assert got == {(1, None): 1, (1, 0): 8, (0, 0): 6, (0, 1): 14}
