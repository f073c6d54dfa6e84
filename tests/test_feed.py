import pytest

from ledgerflow.plans import feed
from ledgerflow.sources.feed import check_payload
from tests.helpers import assert_matches_sql

DIRS = ["sf001", "odd_dir"]


def test_payload_checks():
    # Made-up payloads covering each rule.
    ok = '{"txnId":1,"accountId":2,"timestamp":1709252729822,"amount":145.9,"note":"x"}'
    assert check_payload(ok) == (None, 1, 2, 1709252729822, 145.9)
    assert check_payload("\t" + ok + "\n")[0] is None
    assert check_payload(None)[0] == "null_payload"
    assert check_payload("")[0] == "not_json"
    assert check_payload("  ")[0] == "not_json"
    assert check_payload('{"txnId":1,')[0] == "not_json"
    assert check_payload('{"txnId":1} x')[0] == "not_json"
    assert check_payload('{"txnId":1,"accountId":2,"timestamp":3,"amount":NaN}')[0] == "not_json"
    assert check_payload("[1,2,3]")[0] == "not_object"
    assert check_payload('"text"')[0] == "not_object"
    assert check_payload('{"txnId":1,"txnId":1,"accountId":2,"timestamp":3,"amount":1}')[0] == "duplicate_member"
    assert check_payload('{"txnId":"1","accountId":2,"timestamp":3,"amount":1}')[0] == "bad_txn_id"
    assert check_payload('{"txnId":9223372036854775808,"accountId":2,"timestamp":3,"amount":1}')[0] == "bad_txn_id"
    assert check_payload('{"txnId":1.0,"accountId":2,"timestamp":3,"amount":1}')[0] == "bad_txn_id"
    assert check_payload('{"txnId":true,"accountId":2,"timestamp":3,"amount":1}')[0] == "bad_txn_id"
    assert check_payload('{"txnId":1,"accountId":null,"timestamp":3,"amount":1}')[0] == "bad_account_id"
    assert check_payload('{"txnId":1,"accountId":"2","timestamp":3,"amount":1}')[0] == "bad_account_id"
    assert check_payload('{"txnId":1,"accountId":2,"timestamp":"2024-03-01T00:00:00Z","amount":1}')[0] == "bad_timestamp"
    assert check_payload('{"txnId":1,"accountId":2,"timestamp":3}')[0] == "bad_amount"
    assert check_payload('{"txnId":1,"accountId":2,"timestamp":3,"amount":"12.50"}')[0] == "bad_amount"
    assert check_payload('{"txnId":1,"accountId":2,"timestamp":3,"amount":1e999}')[0] == "bad_amount"
    assert check_payload('{"txnId":-9223372036854775808,"accountId":2,"timestamp":3,"amount":-5}')[0] is None


@pytest.mark.parametrize("which", DIRS)
@pytest.mark.parametrize(
    "job, sql, key",
    [
        (feed.feed_rejects, feed.FEED_REJECTS_SQL, ["msg_partition", "msg_offset"]),
        (feed.feed_ingest, feed.FEED_INGEST_SQL, ["txn_id"]),
        (feed.spend_report_feed, feed.SPEND_REPORT_FEED_SQL, ["account_id", "hour"]),
        (feed.feed_partition_progress, feed.FEED_PARTITION_PROGRESS_SQL, ["msg_partition"]),
    ],
)
def test_feed_jobs_match_sql(spark, request, which, job, sql, key):
    d = request.getfixturevalue(which)
    assert_matches_sql(job(spark, d), d, sql, key)
