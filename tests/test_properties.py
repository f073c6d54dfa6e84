"""Property tests: the chunked batch operators against row-by-row models on
small generated inputs with ties, nulls, NaN and repeated deliveries."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerflow.plans import fraud, values

T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)

amounts = st.one_of(st.none(), st.just(float("nan")), st.sampled_from([0.0, -3.0, 0.5, 0.99, 1.0, 20.0, 500.0, 500.01, 900.0]))
payment = st.tuples(st.integers(1, 3), st.integers(0, 200), amounts)


def _txn_frame(spark, rows):
    # Made-up payments: account, arrival second, amount; every fourth row is
    # delivered twice.
    data = []
    for i, (acct, sec, amt) in enumerate(rows):
        r = (1000 + i, i + 1, acct, T0, amt, T0 + dt.timedelta(seconds=sec))
        data.append(r)
        if i % 4 == 3:
            data.append(r)
    return spark.createDataFrame(data, "txn_id long, seq long, account_id long, ts timestamp, "
                                       "amount double, arrival_ts timestamp")


def _ordered(rows):
    by_acct = {}
    for i, (acct, sec, amt) in enumerate(rows):
        by_acct.setdefault(acct, []).append((sec, i + 1, amt, 1000 + i))
    return {a: sorted(v) for a, v in by_acct.items()}


def _small(a):
    return a is not None and not math.isnan(a) and a < 1.0


def _large(a):
    return a is not None and not math.isnan(a) and a > 500.0


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(payment, min_size=1, max_size=40), st.integers(1, 4))
def test_fraud_and_balance_match_models(spark, rows, chunk_rows):
    df = _txn_frame(spark, rows)
    alerts = {tuple(r) for r in fraud.small_then_large(df, chunk_rows=chunk_rows).collect()}
    balance = {r.seq: r.running_total for r in fraud.running_balance(df, chunk_rows=chunk_rows).collect()}
    exp_alerts, exp_balance = set(), {}
    for acct, seq_rows in _ordered(rows).items():
        cents, seen, nan, prev = 0, False, False, None
        for sec, seq, amt, txn in seq_rows:
            if prev is not None and _small(prev[2]) and _large(amt) and sec - prev[0] < 60:
                exp_alerts.add((acct, seq, txn, prev[1]))
            if amt is not None and math.isnan(amt):
                nan = True
            elif amt is not None:
                cents += round(amt * 100)
                seen = True
            exp_balance[seq] = float("nan") if nan else (cents / 100 if seen else None)
            prev = (sec, seq, amt)
    assert alerts == exp_alerts
    assert balance.keys() == exp_balance.keys()
    for k, v in exp_balance.items():
        g = balance[k]
        assert (v is None and g is None) or (v != v and g != g) or (v is not None and g is not None and abs(v - g) < 1e-9)


value_row = st.tuples(st.integers(0, 30), st.one_of(st.none(), st.integers(-5, 12)))


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(value_row, min_size=1, max_size=40), st.integers(1, 5))
def test_parity_sums_and_rollover_match_models(spark, rows, chunk_rows):
    # Made-up value events: arrival in 100 ms steps, values with nulls.
    data = [(i + 1, 1, v, T0, T0, T0 + dt.timedelta(milliseconds=100 * step)) for i, (step, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, source_id long, value int, emitted_at timestamp, "
                                     "source_ts timestamp, arrival_ts timestamp")
    sums = {r.seq: r.running_sum for r in values.keyed_running_sum(df, "parity", chunk_rows=chunk_rows).collect()}
    roll = {(r.parity, r.bucket): (r.total, r.fired) for r in values.rollover_sums(df, "parity").collect()}
    ordered = sorted((step, i + 1, v) for i, (step, v) in enumerate(rows) if v is not None)
    totals, exp_sums, buckets = {}, {}, {}
    for step, seq, v in ordered:
        p = int(math.copysign(abs(v) % 2, v)) if v else 0
        totals[p] = totals.get(p, 0) + v
        exp_sums[seq] = totals[p]
        b = (int(T0.timestamp() * 1000) + step * 100) // 400
        buckets[(p, b)] = buckets.get((p, b), 0) + v
    assert sums == exp_sums
    latest = {}
    for p, b in buckets:
        latest[p] = max(latest.get(p, b), b)
    assert roll == {(p, b): (t, b < latest[p]) for (p, b), t in buckets.items()}
