"""Plan checks: batch jobs stay in JVM expressions (no Python evaluation
outside the feed validator), filters and column pruning reach the scan, and
top-k lists are cut before the shuffle."""

import pytest

from ledgerflow.plans import  values
from ledgerflow.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feed_check_sends_only_unusual_payloads_to_python(spark, sf0001):
    from ledgerflow.plans.feed import check_messages

    plan = _plan(check_messages(tables.txn_feed(spark, sf0001)))
    assert "ArrowEvalPython" in plan and "RLIKE" in plan
    python_input = plan.split("ArrowEvalPython", 1)[1].split("FileScan", 1)[0]
    assert "NOT coalesce(RLIKE" in python_input
