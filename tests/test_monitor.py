"""The payment monitor as a live job: right after every micro-batch and after a stop."""

import pytest
from pyspark.sql import functions as F

from ledgerflow.plans import feed
from ledgerflow.streaming import jobs, monitor
from ledgerflow.streaming.merged_table import MergedTable, bucket_of
from ledgerflow.streaming.runner import stop_after_batch
from tests.helpers import assert_matches_sql, duck, stage_files, write_replay

ORDER = ("published_at", "msg_partition", "msg_offset")


def test_status_is_right_after_every_micro_batch_and_restart(spark, odd_dir, tmp_path):
    files = write_replay(spark, odd_dir, "txn_feed", str(tmp_path / "replay"), 4, ORDER)
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    stage_files(files[:1], src)
    query = monitor.start_payment_monitor(spark, src, out, "0 seconds", max_files=1)
    for n in range(1, 5):
        if n == 3:  # the job stops, and files land before it starts again
            stop_after_batch(query)
            assert not query.isActive
        stage_files(files[:n], src)
        if n == 3:
            query = monitor.start_payment_monitor(spark, src, out, "0 seconds", max_files=1)
        query.processAllAvailable()
        con = duck(odd_dir)
        read = ", ".join(f"'{f}'" for f in files[:n])
        con.execute(f"CREATE OR REPLACE VIEW txn_feed AS SELECT * FROM read_parquet([{read}])")
        expected = {r[0]: r[1:] for r in con.execute(monitor.PAYMENT_STATUS_SQL).fetchall()}
        got = {r.account_id: r for r in monitor.payment_status(spark, out).collect()}
        assert set(got) == set(expected)
        for account, (count, total, alerts, _, last) in expected.items():
            r = got[account]
            assert (r.n_payments, r.n_alerts, r.last_amount) == (count, alerts, last)
            assert r.total == pytest.approx(total, rel=1e-9)
    stop_after_batch(query)
    assert_matches_sql(monitor.payment_status(spark, out), odd_dir, monitor.PAYMENT_STATUS_SQL, ["account_id"])
    assert_matches_sql(monitor.payment_alerts(spark, out).select("account_id", "txn_id", "small_txn_id"), odd_dir,
                       jobs.FEED_FRAUD_ALERTS_SQL, ["txn_id"])
    assert_matches_sql(monitor.quarantined_messages(spark, out).select("msg_partition", "msg_offset", "reason"), odd_dir,
                       feed.FEED_REJECTS_SQL, ["msg_partition", "msg_offset"])


def test_merged_table(spark, tmp_path):
    path = str(tmp_path / "t")
    table = MergedTable(spark, path, "id long, v long", ["id"], bucket_of(["id"], 8), keep=2)
    assert table.read().collect() == []

    def merge(batch_id, rows):
        table.merge(spark.createDataFrame(rows, "id long, v long"), batch_id)

    merge(0, [(i, 0) for i in range(100)])
    before = table.read()
    merge(1, [(1, 1), (200, 1)])
    expected = {**{i: 0 for i in range(100)}, 1: 1, 200: 1}
    assert dict(map(tuple, table.read().collect())) == expected
    # Earlier versions stay readable, and a repeated micro-batch writes the same rows.
    assert before.count() == 100
    merge(1, [(1, 1), (200, 1)])
    assert dict(map(tuple, table.read().collect())) == expected
    assert dict(map(tuple, table.read(before=1).collect())) == {i: 0 for i in range(100)}
    # Only the parts of the two changed keys were written.
    assert len([p for p in (tmp_path / "t/batch_id=1").iterdir() if p.name.startswith("part=")]) <= 2
    for batch_id in range(2, 8):
        merge(batch_id, [(i, batch_id) for i in range(100)])
    merge(8, [])
    assert table.read().agg(F.sum("v")).first()[0] == 701
    assert len(list((tmp_path / "t").iterdir())) <= 5
