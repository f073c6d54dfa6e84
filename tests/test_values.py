import pytest
from pyspark.sql import functions as F

from ledgerflow.plans import values
from ledgerflow.sources import tables
from tests.helpers import assert_matches_sql, duck

DIRS = ["sf001", "odd_dir"]

JOBS = [
    (values.parity_running_sum, values.PARITY_RUNNING_SUM_SQL, ["seq"]),
    (values.source_running_sum, values.SOURCE_RUNNING_SUM_SQL, ["seq"]),
    (values.parity_rollover, values.PARITY_ROLLOVER_SQL, ["parity", "bucket"]),
    (values.source_rollover_sum, values.SOURCE_ROLLOVER_SQL, ["source_id", "bucket"]),
    (values.global_window_sum, values.GLOBAL_WINDOW_SQL, ["window_start"]),
    (values.window_apply, values.WINDOW_APPLY_SQL, ["window_start"]),
    (values.periodic_watermark, values.PERIODIC_WATERMARK_SQL, ["period_start"]),
    (values.watermark_bucket_sum, values.WATERMARK_BUCKET_SUM_SQL, ["parity", "watermark"]),
    (values.watermark_tick_sum, values.WATERMARK_TICK_SUM_SQL, ["parity", "tick"]),
    (values.timer_flush, values.TIMER_FLUSH_SQL, ["parity", "watermark"]),
    (values.marker_flush, values.MARKER_FLUSH_SQL, ["parity", "marker_seq", "watermark"]),
    (values.late_value_events, values.LATE_VALUE_EVENTS_SQL, ["seq"]),
    (values.record_watermark, values.RECORD_WATERMARK_SQL, ["seq"]),
]


@pytest.mark.parametrize("which", DIRS)
@pytest.mark.parametrize("job, sql, key", JOBS, ids=[j[0].__name__ for j in JOBS])
def test_value_jobs_match_sql(spark, request, which, job, sql, key):
    d = request.getfixturevalue(which)
    assert_matches_sql(job(spark, d), d, sql, key)


@pytest.mark.parametrize("which", DIRS)
def test_source_scans_on_chunked_path(spark, request, which):
    d = request.getfixturevalue(which)
    ev = tables.value_events(spark, d)
    assert_matches_sql(values.keyed_running_sum(ev, "source_id", chunk_rows=1), d,
                       values.SOURCE_RUNNING_SUM_SQL, ["seq"])
    assert_matches_sql(values.progress_marks(ev, chunk_rows=1), d, values.RECORD_WATERMARK_SQL, ["seq"])


@pytest.mark.parametrize("which", DIRS)
def test_event_time_report_accounts_for_every_value(spark, request, which):
    d = request.getfixturevalue(which)
    rep = values.event_time_report(spark, d)
    got = {r.parity: r.t for r in rep.groupBy("parity").agg(F.sum("total").alias("t")).collect()}
    exp = dict(duck(d).execute(
        f"SELECT {values._PARITY}, sum(value::BIGINT) FROM (SELECT DISTINCT * FROM value_events) v "
        "WHERE value IS NOT NULL GROUP BY 1").fetchall())
    assert got == exp
    open_rows = rep.where("trigger = 'open'").groupBy("parity").count().collect()
    assert all(r["count"] == 1 for r in open_rows)


def event_time_model(folder, markers=(9, 10)):
    """The report made row by row, in arrival order."""
    events = duck(folder).execute(
        f"SELECT {values._PARITY}, value, seq, epoch_us(emitted_at), epoch_us(arrival_ts) // 1000000 "
        "FROM (SELECT DISTINCT * FROM value_events) v ORDER BY arrival_ts, seq").fetchall()
    out, buckets, timers = [], {}, {}
    newest, watermark, second = None, None, None
    for parity, value, seq, emitted, arrived in events:
        if arrived != second:
            second, moved = arrived, None if newest is None else newest - 800_000
            if moved is not None and (watermark is None or moved > watermark):
                watermark = moved
                for p, held in timers.items():
                    if any(t <= watermark for t in held):
                        timers[p] = [t for t in held if t > watermark]
                        for label in list(buckets[p])[:-1]:
                            out.append((p, "timer", None, label, buckets[p].pop(label)))
        newest = emitted if newest is None else max(newest, emitted)
        if value is None:
            continue
        held = buckets.setdefault(parity, {})
        held[watermark] = held.get(watermark, 0) + value
        timers.setdefault(parity, []).append(emitted + 3_000_000)
        if value in markers:
            out += [(parity, "marker", seq, label, total) for label, total in held.items()]
            held.clear()
    for parity, held in buckets.items():
        labels = list(held)
        out += [(parity, "timer" if label != labels[-1] else "open", None, label, held[label]) for label in labels]
    return sorted(out, key=str)


@pytest.mark.parametrize("which", DIRS)
@pytest.mark.parametrize("chunk_rows", [values.CHUNK_ROWS, 30])
def test_event_time_report_equals_row_by_row_model(spark, request, which, chunk_rows):
    d = request.getfixturevalue(which)
    rep = values.event_time_buckets(tables.value_events(spark, d), chunk_rows=chunk_rows)
    rows = rep.select("parity", "trigger", "marker_seq", F.unix_micros("watermark"), "total").collect()
    expected = event_time_model(d)
    assert sorted(map(tuple, rows), key=str) == expected
    assert {r[1] for r in expected} == {"marker", "timer", "open"}


@pytest.mark.parametrize("which", DIRS)
def test_parity_scans_on_chunked_path(spark, request, which):
    d = request.getfixturevalue(which)
    ev = tables.value_events(spark, d)
    assert_matches_sql(values.keyed_running_sum(ev, "parity", chunk_rows=40), d,
                       values.PARITY_RUNNING_SUM_SQL, ["seq"])
    assert_matches_sql(values.marker_flushes(ev, chunk_rows=25), d, values.MARKER_FLUSH_SQL,
                       ["parity", "marker_seq", "watermark"])


def _progress_model(folder, idle):
    """The combined watermark made second by second."""
    events = duck(folder).execute(
        "SELECT epoch_us(arrival_ts) // 1000000, source_id, epoch_us(emitted_at) "
        "FROM (SELECT DISTINCT * FROM value_events) v ORDER BY 1").fetchall()
    periods = {}
    for second, source, emitted in events:
        periods.setdefault(second, []).append((source, emitted))
    out, progress, last, watermark = [], {}, {}, None
    for second, rows in periods.items():
        active = [(progress[s], s) for s in progress if second - last[s] <= idle]
        if active:
            watermark = max(min(active)[0] - 800_000, watermark or 0)
        out.append((second, watermark, len(active), min(active)[1] if active else None,
                    sum(watermark is not None and e < watermark for _, e in rows)))
        for source, emitted in rows:
            progress[source], last[source] = max(emitted, progress.get(source, emitted)), second
    return out


@pytest.mark.parametrize("which, idle", [("sf001", 3600), ("odd_dir", 3600), ("odd_dir", 7), ("odd_dir", 100_000)])
def test_combined_watermark_equals_model(spark, request, which, idle):
    d = request.getfixturevalue(which)
    got = values.emitter_progress(tables.value_events(spark, d), idle_seconds=idle).select(
        F.unix_seconds("period_start"), F.unix_micros("watermark"), "n_active", "slowest_source", "n_late")
    assert sorted(map(tuple, got.collect())) == _progress_model(d, idle)
