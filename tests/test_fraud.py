import pytest

from ledgerflow.plans import fraud
from ledgerflow.sources import tables
from tests.helpers import assert_matches_sql

DIRS = ["sf001", "odd_dir"]


@pytest.mark.parametrize("which", DIRS)
@pytest.mark.parametrize("chunk_rows", [fraud.CHUNK_ROWS, 1])
def test_fraud_alerts_match_sql(spark, request, which, chunk_rows):
    d = request.getfixturevalue(which)
    df = fraud.small_then_large(tables.transactions(spark, d), chunk_rows=chunk_rows)
    assert_matches_sql(df, d, fraud.FRAUD_ALERTS_SQL, ["seq"])


@pytest.mark.parametrize("which", DIRS)
def test_fraud_alerts_event_time_match_sql(spark, request, which):
    d = request.getfixturevalue(which)
    df = fraud.small_then_large(tables.transactions(spark, d), order_ts="ts", chunk_rows=50)
    assert_matches_sql(df, d, fraud.FRAUD_ALERTS_EVENT_TIME_SQL, ["seq"])


@pytest.mark.parametrize("which", DIRS)
@pytest.mark.parametrize("chunk_rows", [fraud.CHUNK_ROWS, 20])
def test_flag_expiry_match_sql(spark, request, which, chunk_rows):
    d = request.getfixturevalue(which)
    df = fraud.flag_outcomes(tables.transactions(spark, d), chunk_rows=chunk_rows)
    assert_matches_sql(df, d, fraud.FLAG_EXPIRY_SQL, ["seq"])


@pytest.mark.parametrize("which", DIRS)
@pytest.mark.parametrize("chunk_rows", [fraud.CHUNK_ROWS, 1])
def test_running_balance_match_sql(spark, request, which, chunk_rows):
    d = request.getfixturevalue(which)
    df = fraud.running_balance(tables.transactions(spark, d), chunk_rows=chunk_rows)
    assert_matches_sql(df, d, fraud.RUNNING_BALANCE_SQL, ["seq"])


@pytest.mark.parametrize("which", DIRS)
def test_late_transactions_match_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_matches_sql(fraud.late_transactions(spark, d), d, fraud.LATE_TRANSACTIONS_SQL, ["txn_id"])


@pytest.mark.parametrize("which", DIRS)
def test_daily_alert_counts_match_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_matches_sql(fraud.daily_alert_counts(spark, d), d, fraud.DAILY_ALERT_COUNTS_SQL, ["day"])


def test_flag_alerts_pair_with_fraud_alerts(spark, sf001):
    t = tables.transactions(spark, sf001)
    alerted = fraud.flag_outcomes(t).where("outcome = 'alerted'").select("seq").collect()
    small = fraud.small_then_large(t).select("small_seq").collect()
    assert sorted(r[0] for r in alerted) == sorted(r[0] for r in small)


def test_late_transactions_on_chunked_path(spark, sf001):
    df = fraud.late_payments(tables.transactions(spark, sf001), chunk_rows=7)
    assert_matches_sql(df, sf001, fraud.LATE_TRANSACTIONS_SQL, ["txn_id"])


@pytest.mark.parametrize("which", DIRS)
@pytest.mark.parametrize("chunk_rows", [fraud.CHUNK_ROWS, 20])
def test_backtest_matches_sql(spark, request, which, chunk_rows):
    d = request.getfixturevalue(which)
    txns = tables.transactions(spark, d)
    df = fraud.rule_backtest(txns, [0.5, 1.0, 5.0], [100.0, 500.0, 1000.0], [30, 60, 300], chunk_rows=chunk_rows)
    assert_matches_sql(df, d, fraud.FRAUD_RULE_BACKTEST_SQL, ["small", "large", "limit_s"])


def test_backtest_of_the_present_setting_counts_its_alerts(spark, sf001):
    rows = {tuple(r)[:3]: tuple(r)[3:] for r in fraud.fraud_rule_backtest(spark, sf001).collect()}
    alerts = fraud.small_then_large(tables.transactions(spark, sf001)).select("account_id").collect()
    assert len(rows) == 27
    assert rows[(1.0, 500.0, 60)][:2] == (len(alerts), len({r.account_id for r in alerts}))
    for (small, large, limit), (n, *_) in rows.items():
        assert all(m >= n for (s, b, t), (m, *_) in rows.items() if s >= small and b <= large and t >= limit)


def test_backtest_scans_the_payments_in_order_once(spark, sf001, capsys):
    fraud.fraud_rule_backtest(spark, sf001).explain()
    plan = capsys.readouterr().out
    # One scan is a window over the rows of each chunk and one over the chunks.
    assert plan.count(" Window [") == 2 and "Cartesian" not in plan and "NestedLoop" not in plan


def test_backtest_without_payments(spark):
    empty = spark.createDataFrame([], tables.TRANSACTIONS)
    assert [tuple(r) for r in fraud.rule_backtest(empty, [1.0], [500.0], [60]).collect()] == [(1.0, 500.0, 60, 0, 0, 0.0)]
