import os

import pytest
from pyspark.sql import functions as F

from ledgerflow.plans import ingest
from ledgerflow.sources import batches, tables
from tests.helpers import assert_matches_sql, duck

DIRS = ["sf001", "odd_dir"]


@pytest.mark.parametrize("which", DIRS)
def test_validation_matches_sql(spark, request, which):
    d = request.getfixturevalue(which)
    q = ingest.transactions_validation(spark, d)
    assert_matches_sql(q, d, ingest.TRANSACTIONS_VALIDATION_SQL, ["txn_id"])


@pytest.mark.parametrize("which", DIRS)
def test_dedup_merge_matches_sql_and_is_idempotent(spark, request, which):
    d = request.getfixturevalue(which)
    first = ingest.transactions_dedup(spark, d)
    assert_matches_sql(first, d, ingest.TRANSACTIONS_DEDUP_SQL, ["txn_id"])
    again = ingest.transactions_dedup(spark, d)
    assert again.count() == first.count()


def test_dedup_merge_resumes_and_tolerates_repeated_day(spark, sf001, tmp_path):
    txns = tables.transactions(spark, sf001)
    days = batches.arrival_days(txns)
    table, markers = str(tmp_path / "t"), str(tmp_path / "m")
    early = txns.where(F.col("arrival_ts") < F.lit(batches.day_start(days[5])))
    ingest.merge_new_payments(spark, early, table, markers)
    # A day merged again after a crash before its marker: remove the marker.
    os.remove(tmp_path / "m" / days[3].isoformat())
    out = ingest.merge_new_payments(spark, txns, table, markers)
    assert_matches_sql(out, sf001, ingest.TRANSACTIONS_DEDUP_SQL, ["txn_id"])


@pytest.mark.parametrize("which", DIRS)
def test_upsert_matches_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_matches_sql(ingest.spend_report_upsert(spark, d), d, ingest.SPEND_REPORT_UPSERT_SQL,
                       ["account_id", "hour"])


@pytest.mark.parametrize("merge, sql, key", [
    (ingest.merge_new_payments, ingest.TRANSACTIONS_DEDUP_SQL, ["txn_id"]),
    (ingest.merge_spend_report, ingest.SPEND_REPORT_UPSERT_SQL, ["account_id", "hour"]),
])
def test_merge_before_a_day_is_over_loses_nothing(spark, sf001, tmp_path, merge, sql, key):
    txns = tables.transactions(spark, sf001)
    noon = batches.day_start(batches.arrival_days(txns)[4]).replace(hour=12)
    table, markers = str(tmp_path / "t"), str(tmp_path / "m")
    merge(spark, txns.where(F.col("arrival_ts") < F.lit(noon)), table, markers)
    assert_matches_sql(merge(spark, txns, table, markers), sf001, sql, key)
    # A run without anything new changes nothing.
    assert_matches_sql(merge(spark, txns, table, markers), sf001, sql, key)


def test_validation_splits_every_payment_once(spark, odd_dir, tmp_path):
    out = str(tmp_path / "checked")
    quarantine = ingest.validate(tables.transactions(spark, odd_dir), out)
    clean = ingest.clean_payments(spark, out)
    n = duck(odd_dir).execute("SELECT count(DISTINCT txn_id) FROM transactions").fetchone()[0]
    assert quarantine.count() + clean.count() == n
    assert clean.where(F.col("account_id").isNull() | F.col("ts").isNull() | F.isnan("amount")).count() == 0
