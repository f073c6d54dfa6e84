"""Refund settlement against SQL over running sums, and the rule called from SQL text."""

import pytest

from ledgerflow.plans import refunds
from tests.helpers import assert_matches_sql


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_settlement_matches_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_matches_sql(refunds.refund_settlement(spark, d), d, refunds.REFUND_SETTLEMENT_SQL, ["refund_seq", "payment_seq"])


def test_rule_by_name_on_any_table(spark):
    refunds.register_settle_refunds(spark)
    # Made-up payments of two accounts, given out of order.
    rows = [(3, 7, -500), (1, 7, 300), (2, 7, 400), (5, 7, -900), (4, 7, 100), (6, 7, 1000), (1, 8, -20)]
    spark.createDataFrame(rows, "seq long, account_id long, cents long").createOrReplaceTempView("made_up")
    got = spark.sql("SELECT * FROM settle_refunds(TABLE(made_up) PARTITION BY account_id ORDER BY seq)")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [(7, 3, 1, 300), (7, 3, 2, 200), (7, 5, 2, 200), (7, 5, 4, 100), (7, 5, None, 600), (8, 1, None, 20)], key=str)
