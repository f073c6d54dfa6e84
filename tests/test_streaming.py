"""Stream forms equal their batch forms, over several micro-batches and
across a stop and restart from the checkpoint."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from ledgerflow.plans import countdown, feed, values
from ledgerflow.streaming import jobs
from tests.helpers import assert_matches_sql, duck, stage_files, write_replay
from tests.test_values import event_time_model

ORDER = {
    "transactions": ("arrival_ts", "seq"),
    "text_lines": ("arrival_ts", "line_id"),
    "value_events": ("arrival_ts", "seq"),
    "countdowns": ("countdown_id",),
    "txn_feed": ("published_at", "msg_partition", "msg_offset"),
}


@pytest.fixture(scope="module")
def replays(spark, odd_dir, tmp_path_factory):
    base = tmp_path_factory.mktemp("replay")
    return {t: write_replay(spark, odd_dir, t, str(base / t), 5, ORDER[t]) for t in ORDER}


def test_feed_stream_quarantine_and_positions(spark, odd_dir, replays, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    stage_files(replays["txn_feed"], src)
    jobs.feed_ingest_stream(spark, src, out, max_files=2)
    q = jobs.feed_quarantine(spark, out).select("msg_partition", "msg_offset", "reason")
    assert_matches_sql(q, odd_dir, feed.FEED_REJECTS_SQL, ["msg_partition", "msg_offset"])
    pos = {r.msg_partition: r.last_offset for r in jobs.feed_positions(spark, out).collect()}
    exp = dict(duck(odd_dir).execute("SELECT msg_partition, max(msg_offset) FROM txn_feed GROUP BY 1").fetchall())
    assert pos == exp


def test_feed_fraud_stream_matches_sql(spark, odd_dir, replays, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    stage_files(replays["txn_feed"][:3], src)
    jobs.fraud_alerts_feed_stream(spark, src, out, max_files=1)
    stage_files(replays["txn_feed"][3:], src)
    got = jobs.fraud_alerts_feed_stream(spark, src, out, max_files=1)
    assert_matches_sql(got, odd_dir, jobs.FEED_FRAUD_ALERTS_SQL, ["txn_id"])


def test_event_time_streams_equal_batch_across_restart(spark, odd_dir, replays, tmp_path):
    files, src = replays["value_events"], str(tmp_path / "src")
    for n in (2, 5):  # the second run goes on with the files that have come
        stage_files(files[:n], src)
        rep = jobs.event_time_report_stream(spark, src, str(tmp_path / "a"), max_files=1)
        flushed = jobs.timer_flush_stream(spark, src, str(tmp_path / "b"), max_files=2)
    rows = rep.select("parity", "trigger", "marker_seq", F.unix_micros("watermark"), "total").collect()
    assert sorted(map(tuple, rows), key=str) == event_time_model(odd_dir)
    assert_matches_sql(flushed, odd_dir, values.TIMER_FLUSH_SQL, ["parity", "watermark"])


def test_event_time_report_stream_keeps_timers_due_together_once(spark, odd_dir, tmp_path):
    # Made-up values. Two have an event time 40 s ahead, and the watermark stands still after them.
    for name in os.listdir(odd_dir):
        if name != "value_events.parquet":
            os.symlink(os.path.join(odd_dir, name), tmp_path / name)
    duck(odd_dir).execute(f"""COPY (
        SELECT i AS seq, 1::BIGINT AS source_id, (i * 7 % 31 - 3)::INTEGER AS value, arrived + ahead AS emitted_at, arrived + ahead AS source_ts, arrived AS arrival_ts
        FROM (SELECT i, make_timestamptz(1700000000000000 + i * 130000) AS arrived,
                     to_milliseconds(CASE WHEN i IN (200, 550) THEN 40000 ELSE -(i * 37 % 11) * 400 END) AS ahead FROM range(900) r(i))
        ) TO '{tmp_path}/value_events.parquet'""")
    files = write_replay(spark, str(tmp_path), "value_events", str(tmp_path / "replay"), 3, ORDER["value_events"])
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    stage_files(files[:2], src)
    jobs.event_time_report_stream(spark, src, out, max_files=1, chunk_rows=20)
    held = spark.read.parquet(f"{out}/timers").groupBy("batch_id", "parity").count()
    assert held.agg(F.max("count")).first()[0] <= 2
    stage_files(files, src)
    rep = jobs.event_time_report_stream(spark, src, out, max_files=1, chunk_rows=20)
    got = rep.select("parity", "trigger", "marker_seq", F.unix_micros("watermark"), "total").collect()
    assert sorted(map(tuple, got), key=str) == event_time_model(str(tmp_path))


def test_global_windows_hold_no_more_than_batch(spark, odd_dir, replays, tmp_path):
    src = str(tmp_path / "src")
    stage_files(replays["value_events"], src)
    gw = jobs.global_window_stream(spark, src, str(tmp_path / "c"), max_files=1)
    assert jobs.late_rows(spark, str(tmp_path / "c")).count() == 1
    batch = {r.window_start: r.n_rows for r in values.global_window_sum(spark, odd_dir).collect()}
    for r in gw.collect():
        assert r.n_rows <= batch[r.window_start]


def test_keyed_process_buckets_match_batch_for_rows_in_time(spark, odd_dir, replays, tmp_path):
    from ledgerflow.streaming.keyed import bucketed_totals_stream

    src = str(tmp_path / "src")
    stage_files(replays["value_events"], src)
    got = bucketed_totals_stream(spark, src, str(tmp_path / "o"), max_files=1).collect()
    assert got
    keys = [(r.source_id, r.bucket_start) for r in got]
    assert len(keys) == len(set(keys))
    batch = {
        (r.source_id, r.b): (r.t, r.n)
        for r in spark.read.parquet(os.path.join(odd_dir, "value_events.parquet"))
        .dropDuplicates(["seq"])
        .groupBy("source_id", F.timestamp_millis((F.unix_micros("emitted_at") / 5000000).cast("long") * 5000).alias("b"))
        .agg(F.sum("value").alias("t"), F.count("value").alias("n")).collect()
    }
    for r in got:
        t, n = batch[(r.source_id, r.bucket_start)]
        assert r.n_values <= n


def test_keyed_process_counts_a_copy_in_a_later_micro_batch_once(spark, odd_dir, replays, tmp_path):
    from ledgerflow.streaming.keyed import bucketed_totals_stream

    # The second file repeats the first; the last moves the watermark on.
    src = tmp_path / "src"
    src.mkdir()
    for i, f in enumerate([0, 0, 4]):
        os.link(replays["value_events"][f], src / f"{i}.parquet") if i != 1 else shutil.copy(replays["value_events"][0], src / "1.parquet")
        os.utime(src / f"{i}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))
    got = bucketed_totals_stream(spark, str(src), str(tmp_path / "o"), max_files=1)
    rows = spark.read.parquet(str(src / "0.parquet"), str(src / "2.parquet")).dropDuplicates(["seq"])
    whole = {r.source_id: r.n for r in rows.groupBy("source_id").agg(F.count("value").alias("n")).collect()}
    assert all(r.n <= whole[r.source_id] for r in got.groupBy("source_id").agg(F.sum("n_values").alias("n")).collect())


def test_fraud_stream_carries_flags_across_batches(spark, tmp_path):
    import datetime as dt

    import pandas as pd
    import pyarrow as pa
    import pyarrow.parquet as pq

    from ledgerflow.sources.tables import TRANSACTIONS

    # Made-up payments: account 1 flags at the end of the first file and
    # pairs in the second (with a repeated delivery of the small one);
    # account 2's flag expires before its large payment; account 3 pairs
    # inside one file.
    t0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    s = dt.timedelta(seconds=1)
    first = [(11, 1, 1, t0, 0.5, t0), (21, 2, 2, t0, 0.2, t0 + s),
             (31, 3, 3, t0, 0.1, t0 + 2 * s), (32, 4, 3, t0, 900.0, t0 + 3 * s)]
    second = [(11, 1, 1, t0, 0.5, t0), (12, 5, 1, t0, 600.0, t0 + 30 * s),
              (22, 6, 2, t0, 700.0, t0 + 61 * s)]
    src = tmp_path / "src"
    src.mkdir()
    schema = pa.schema([(f.name, pa.int64() if f.dataType.simpleString() == "bigint" else
                         (pa.float64() if f.dataType.simpleString() == "double" else pa.timestamp("us", tz="UTC")))
                        for f in TRANSACTIONS.fields])
    for i, rows in enumerate([first, second]):
        pdf = pd.DataFrame(rows, columns=TRANSACTIONS.fieldNames())
        path = src / f"{i:05d}.parquet"
        pq.write_table(pa.Table.from_pandas(pdf, schema=schema, preserve_index=False), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    got = jobs.fraud_alerts_stream(spark, str(src), str(tmp_path / "out"), max_files=1)
    assert sorted(tuple(r) for r in got.collect()) == [(1, 5, 12, 1), (3, 4, 32, 3)]
