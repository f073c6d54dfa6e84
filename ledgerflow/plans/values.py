"""Keyed sums, arrival-fired buckets and watermark-labelled sums over timed
integer values from many emitters.

Keys are either the value's parity (``value % 2`` with the dividend's sign,
so 1, 0 or -1) or the emitting source. A parity key has three values, so any
ordered per-key work is cut into chunks of arrival time of about a million
rows each (see
:mod:`ledgerflow.operators.scan`); sums by bucket aggregate per task first
and never shuffle raw rows more than once.

Watermark labels follow a stream that refreshes its watermark once per
arrival second: a row is labelled with the watermark current when it
arrived, not with its own event time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions.keys import is_marker, parity_key
from ledgerflow.functions.time import MICROS_PER_MILLI, MICROS_PER_SECOND, floor_div, floor_time, time_bucket
from ledgerflow.operators.dedup import drop_repeats
from ledgerflow.operators.scan import (
    CHUNK_ROWS,
    RunningAgg,
    chunk_keys,
    running_aggregates,
)
from ledgerflow.operators.watermark import PERIOD, combined_watermarks, period_of, period_watermarks
from ledgerflow.operators.windows import fire_all_but_latest
from ledgerflow.sources import tables
from ledgerflow.sources.sinks import save_report

BUCKET_MILLIS = 400
WATERMARK_DELAY_MICROS = 800 * MICROS_PER_MILLI
TICK_MILLIS = 800
GLOBAL_WINDOW_MICROS = 4 * MICROS_PER_SECOND
MARKERS = (9, 10)
TIMER_MILLIS = 3000
IDLE_SECONDS = 3600


def distinct_values(events: DataFrame, columns: list[str], require_value: bool = True) -> DataFrame:
    """Value events with the needed columns, one row per seq; null values dropped unless asked for.
    """
    cols = list(dict.fromkeys(["seq", *columns]))
    src = events.where(F.col("value").isNotNull()) if require_value else events
    return drop_repeats(src.select(*cols), "seq")


def _parity_rows(events: DataFrame, columns: list[str]) -> DataFrame:
    cols = list(dict.fromkeys(["seq", "value", *columns]))
    return events.where(F.col("value").isNotNull()).select(*cols).withColumn(
        "parity", parity_key("value")
    )


def keyed_running_sum(events: DataFrame, key: str = "parity", chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """For every value, its key's total so far in arrival order (64-bit).

    ``key`` is 'parity' or a column such as 'source_id'."""
    if key == "parity":
        rows = chunk_keys(_parity_rows(events, ["arrival_ts"]), ["parity"], "arrival_ts", chunk_rows, split_from=0)
    else:
        rows = events.where(F.col("value").isNotNull()).select("seq", key, "value", "arrival_ts")
        rows = chunk_keys(rows, [key], "arrival_ts", chunk_rows)
    out = running_aggregates(
        rows, [key], ["arrival_ts", "seq"], None,
        [RunningAgg("running_sum", "sum", F.col("value").cast("long"))], dedup_key="seq",
    )
    return out.select(key, "seq", "running_sum")


def rollover_sums(events: DataFrame, key: str = "parity", size_millis: int = BUCKET_MILLIS,
                  with_count: bool = False) -> DataFrame:
    """Sums per key and arrival bucket (an index, ``epoch_ms div size``),
    every bucket but the key's latest marked fired."""
    rows = distinct_values(events, ["value", "arrival_ts"] + ([] if key == "parity" else [key]))
    if key == "parity":
        rows = rows.withColumn("parity", parity_key("value"))
    aggs = [F.sum(F.col("value").cast("long")).alias("total")]
    if with_count:
        aggs.append(F.count("value").alias("n_values"))
    agg = rows.groupBy(key, time_bucket("arrival_ts", size_millis).alias("bucket")).agg(*aggs)
    out = fire_all_but_latest(agg, [key], "bucket")
    return out.select(key, "bucket", "total", *(["n_values"] if with_count else []), "fired")


def global_window_totals(events: DataFrame, window_micros: int = GLOBAL_WINDOW_MICROS) -> DataFrame:
    """Sum, value count and row count per tumbling event-time window,
    regardless of key; every row counts however late it arrived."""
    rows = distinct_values(events, ["value", "emitted_at"], require_value=False)
    return rows.groupBy(floor_time("emitted_at", window_micros).alias("window_start")).agg(
        F.sum(F.col("value").cast("long")).alias("total"),
        F.count("value").alias("n_values"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def window_values(events: DataFrame, window_micros: int = GLOBAL_WINDOW_MICROS,
                  fn=None, schema: str | None = None) -> DataFrame:
    """Hand every event-time window's values to one function.

    Default: the window's non-null values sorted ascending and their sum,
    built from partial lists merged per window. A custom ``fn`` receives a
    pandas DataFrame ``(window_start, value)`` per window and returns rows of
    ``schema``; it runs with ``applyInPandas``, one window per call.
    """
    rows = distinct_values(events, ["value", "emitted_at"], require_value=False).withColumn(
        "window_start", floor_time("emitted_at", window_micros)
    )
    if fn is not None:
        return rows.select("window_start", "value").groupBy("window_start").applyInPandas(fn, schema)
    return rows.groupBy("window_start").agg(
        F.sort_array(F.collect_list("value")).alias("values"),
        F.sum(F.col("value").cast("long")).alias("total"),
    )


def watermark_table(events: DataFrame, delay_micros: int = WATERMARK_DELAY_MICROS,
                    tick_millis: int = TICK_MILLIS, period_micros: int = MICROS_PER_SECOND) -> DataFrame:
    """Per arrival second: largest event time, watermark and tick label.

    A maximum is unchanged by repeated deliveries, so no de-duplication."""
    rows = events.select("emitted_at", "arrival_ts")
    return period_watermarks(rows, "emitted_at", "arrival_ts", delay_micros, period_micros, tick_millis)


def _label_sums(events: DataFrame, label: str, delay_micros: int, tick_millis: int,
                period_micros: int = MICROS_PER_SECOND) -> DataFrame:
    """Sum values per parity under the label current at their arrival second.

    Values are first summed per (parity, arrival second), so only that small
    aggregate meets the per-second watermark table."""
    wm = watermark_table(events, delay_micros, tick_millis, period_micros)
    rows = distinct_values(events, ["value", "arrival_ts"]).withColumn("parity", parity_key("value"))
    per_second = rows.groupBy("parity", period_of("arrival_ts", period_micros).alias(PERIOD)).agg(
        F.sum(F.col("value").cast("long")).alias("_t"), F.count("value").alias("_n")
    )
    labelled = per_second.join(wm.select(PERIOD, label), on=PERIOD, how="inner")
    return labelled.groupBy("parity", label).agg(
        F.sum("_t").alias("total"), F.sum("_n").alias("n_values")
    )


def watermark_bucket_sums(events: DataFrame, delay_micros: int = WATERMARK_DELAY_MICROS) -> DataFrame:
    """Sums per parity under the watermark (largest earlier event time minus the delay) of each
    value's arrival second.
    """
    return _label_sums(events, "watermark", delay_micros, TICK_MILLIS)


def watermark_tick_sums(events: DataFrame, tick_millis: int = TICK_MILLIS,
                        period_micros: int = MICROS_PER_SECOND) -> DataFrame:
    """Sums per parity under the tick label: largest earlier event time in ms divided by the tick
    size.
    """
    return _label_sums(events, "tick", WATERMARK_DELAY_MICROS, tick_millis, period_micros)


def timer_flushes(events: DataFrame, delay_micros: int = WATERMARK_DELAY_MICROS, label: str = "watermark",
                  tick_millis: int = TICK_MILLIS, period_micros: int = MICROS_PER_SECOND) -> DataFrame:
    """Every parity's buckets except the newest one (null labels count as
    oldest), which the last event-time timer keeps back. ``label`` is
    'watermark' (the true watermark, largest earlier event time minus the
    delay) or 'tick' (that largest time in ms divided by ``tick_millis``)."""
    if label not in ("watermark", "tick"):
        raise ValueError(label)
    sums = _label_sums(events, label, delay_micros, tick_millis, period_micros)
    newest = sums.groupBy("parity").agg(F.max(label).alias("_newest"))
    return (
        sums.join(newest, on="parity", how="inner")
        .where(~F.col(label).eqNullSafe(F.col("_newest")))
        .select("parity", label, "total")
    )


def _segments(events: DataFrame, markers=MARKERS, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Rows with ``segment`` = number of markers of the parity that arrived
    strictly before them; a marker closes the segment it belongs to."""
    rows = chunk_keys(_parity_rows(events, ["arrival_ts"]), ["parity"], "arrival_ts", chunk_rows, split_from=0)
    return running_aggregates(
        rows, ["parity"], ["arrival_ts", "seq"], None,
        [RunningAgg("segment", "count", F.when(is_marker("value", markers), 1))],
        inclusive=False, dedup_key="seq",
    )


def _segment_buckets(events: DataFrame, markers, delay_micros: int, chunk_rows: int) -> DataFrame:
    """Sums per parity, marker segment and watermark label, with the seq of
    the marker closing the segment (null for the open segment after the
    parity's last marker). Values are summed per arrival second before they
    meet the per-second watermark table."""
    seg = _segments(events, markers, chunk_rows)
    per_second = seg.groupBy("parity", "segment", period_of("arrival_ts").alias(PERIOD)).agg(
        F.sum(F.col("value").cast("long")).alias("_t"),
        F.max(F.when(is_marker("value", markers), F.col("seq"))).alias("_marker"),
    )
    closing = per_second.groupBy("parity", "segment").agg(
        F.max("_marker").alias("marker_seq"), F.max(F.when(F.col("_marker").isNotNull(), _epoch_second(PERIOD))).alias("marker_second"))
    wm = watermark_table(events, delay_micros)
    return (
        per_second.join(closing, ["parity", "segment"])
        .join(wm.select(PERIOD, "watermark"), on=PERIOD, how="inner")
        .groupBy("parity", "segment", "marker_seq", "marker_second", "watermark")
        .agg(F.sum("_t").alias("total"), F.min(_epoch_second(PERIOD)).alias("first_second"))
    )


def marker_flushes(events: DataFrame, markers=MARKERS,
                   delay_micros: int = WATERMARK_DELAY_MICROS, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Per parity, each marker value (9 or 10) flushes the watermark buckets
    accumulated since the previous marker, itself included. Values after a
    parity's last marker are never flushed."""
    buckets = _segment_buckets(events, markers, delay_micros, chunk_rows)
    return buckets.where(F.col("marker_seq").isNotNull()).select("parity", "marker_seq", "watermark", "total")


def _timer_firings(events: DataFrame, watermarks: DataFrame, timer_millis: int) -> DataFrame:
    """Per parity, the arrival seconds (as epoch seconds) at whose start an event-time timer fires.

    Each value sets a timer ``timer_millis`` after its event time. It fires in the first
    later second whose watermark has moved and reached it. Watermarks never fall, so
    this is an as-of search. Timers and watermarks are cut into whole seconds of event
    time: a timer looks at the watermarks of its own second, then at the first one after it."""
    us = F.unix_micros("watermark")
    before = F.lag(us).over(Window.orderBy(PERIOD))
    moves = watermarks.select(PERIOD, us.alias("us"), before.alias("before")).where(
        F.col("before").isNull() | (F.col("us") > F.col("before"))).where("us is not null")
    moves = moves.select(_epoch_second(PERIOD).alias("at"), "us", floor_div("us", MICROS_PER_SECOND).alias("cut"))
    rows = _parity_rows(events, ["emitted_at", "arrival_ts"]).select(
        "parity", (F.unix_micros("emitted_at") + timer_millis * MICROS_PER_MILLI).alias("timer"), _epoch_second("arrival_ts").alias("second"))
    rows = rows.withColumn("cut", floor_div("timer", MICROS_PER_SECOND)).distinct()

    # Growing frames from the end: what comes after a row, in one pass.
    later = Window.orderBy(F.desc("cut")).rangeBetween(Window.unboundedPreceding, -1)
    cuts = moves.groupBy("cut").agg(F.collect_list(F.struct("us", "at")).alias("moves"), F.min("at").alias("first"))
    cuts = rows.select("cut").distinct().join(cuts, "cut", "full").select("cut", "moves", F.min("first").over(later).alias("next"))
    later = Window.orderBy(F.desc("second")).rangeBetween(Window.unboundedPreceding, -1)
    seconds = rows.select("second").distinct().join(moves.select(F.col("at").alias("second"), F.col("at").alias("move")), "second", "full")
    seconds = seconds.select("second", F.min("move").over(later).alias("moved"))

    own = F.array_min(F.transform(F.filter("moves", lambda m: m["us"] >= F.col("timer")), lambda m: m["at"]))
    found = rows.join(cuts, "cut").join(seconds, "second").select("parity", F.coalesce(own, "next").alias("reached"), "moved")
    return found.where("reached is not null and moved is not null").select(
        "parity", F.greatest("reached", "moved").alias("fired")).distinct()


def _epoch_second(ts: str):
    return floor_div(F.unix_micros(ts), MICROS_PER_SECOND)


def event_time_buckets(events: DataFrame, markers=MARKERS, delay_micros: int = WATERMARK_DELAY_MICROS,
                       timer_millis: int = TIMER_MILLIS, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """The whole event-time bucket report per parity.

    Values are summed under the watermark current when they arrive. A marker puts
    out all buckets of its parity. An event-time timer, set by each value for
    ``timer_millis`` after its own time, puts out all but the newest. When the input ends,
    the timers still set fire, and the newest bucket stays open.

    Columns: parity, trigger ('marker', 'timer' or 'open'), marker_seq (for
    marker flushes), watermark, total. Per parity the totals add up to the
    sum of all its values.
    """
    buckets = _segment_buckets(events, markers, delay_micros, chunk_rows)
    # A bucket can go once the parity has a newer one; that happens during second "newer".
    order = Window.partitionBy("parity", "segment").orderBy(F.asc_nulls_first("watermark"))
    buckets = buckets.withColumn("newer", F.lead("first_second").over(order))
    firings = _timer_firings(events, watermark_table(events, delay_micros), timer_millis)
    later = Window.partitionBy("parity").orderBy(F.desc("newer")).rangeBetween(Window.unboundedPreceding, -1)
    points = buckets.where("newer is not null").select("parity", "newer").distinct().join(
        firings.select("parity", F.col("fired").alias("newer"), "fired"), ["parity", "newer"], "full")
    points = points.select("parity", "newer", F.min("fired").over(later).alias("fired"))
    by_timer = F.col("newer").isNotNull() & (F.col("marker_second").isNull() | (F.col("fired") <= F.col("marker_second")))
    trigger = F.when(by_timer, "timer").when(F.col("marker_seq").isNotNull(), "marker").otherwise("open")
    return buckets.join(points, ["parity", "newer"], "left").withColumn("trigger", trigger).select(
        "parity", "trigger", F.when(F.col("trigger") == "marker", F.col("marker_seq")).alias("marker_seq"), "watermark", "total")


def progress_marks(events: DataFrame, tick_millis: int = BUCKET_MILLIS,
                   chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Per source in arrival order: the record's stamp in ticks and the
    running maximum of those ticks (the source's progress)."""
    rows = events.select("seq", "source_id", "source_ts", "arrival_ts").withColumn(
        "mark", time_bucket("source_ts", tick_millis)
    )
    rows = chunk_keys(rows, ["source_id"], "arrival_ts", chunk_rows)
    out = running_aggregates(rows, ["source_id"], ["arrival_ts", "seq"], None,
                             [RunningAgg("progress", "max", F.col("mark"))], dedup_key="seq")
    return out.select("seq", "source_id", "mark", "progress")


def late_values(events: DataFrame, delay_micros: int = WATERMARK_DELAY_MICROS) -> DataFrame:
    """Rows emitted before the watermark current at their arrival second."""
    rows = distinct_values(events, ["source_id", "emitted_at", "arrival_ts"], require_value=False)
    wm = period_watermarks(events.select("emitted_at", "arrival_ts"), "emitted_at", "arrival_ts",
                           delay_micros)
    labelled = rows.withColumn(PERIOD, period_of("arrival_ts")).join(
        wm.select(PERIOD, "watermark").where(F.col("watermark").isNotNull()), on=PERIOD
    )
    behind_us = F.unix_micros("watermark") - F.unix_micros("emitted_at")
    return labelled.where(F.col("emitted_at") < F.col("watermark")).select(
        "seq", "source_id", "emitted_at", "watermark",
        F.floor(behind_us / F.lit(MICROS_PER_MILLI)).cast("long").alias("behind_ms"),
    )


def emitter_progress(events: DataFrame, delay_micros: int = WATERMARK_DELAY_MICROS,
                     idle_seconds: int = IDLE_SECONDS) -> DataFrame:
    """Per arrival second the watermark that the slowest active emitter allows,
    which one that is, and how many of the second's rows are behind it."""
    marks = combined_watermarks(events, "source_id", "emitted_at", "arrival_ts", delay_micros, idle_seconds)
    rows = distinct_values(events, ["emitted_at", "arrival_ts"], require_value=False)
    rows = rows.select("emitted_at", period_of("arrival_ts").alias(PERIOD))
    late = rows.join(marks.select(PERIOD, "watermark"), PERIOD).where(F.col("emitted_at") < F.col("watermark")).groupBy(PERIOD).count()
    return marks.join(late, PERIOD, "left").select(
        PERIOD, "watermark", "n_active", F.col("slowest").alias("slowest_source"), F.coalesce("count", F.lit(0)).alias("n_late"))


# ---------------------------------------------------------------- jobs


def combined_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event-time progress over all emitters, with the one that holds it back."""
    return emitter_progress(tables.value_events(spark, tables_dir))


def parity_running_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every value, its parity's total so far in arrival order."""
    return keyed_running_sum(tables.value_events(spark, tables_dir), "parity")


def source_running_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every value, its emitter's total so far in arrival order."""
    return keyed_running_sum(tables.value_events(spark, tables_dir), "source_id")


def parity_rollover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fired buckets oldest first per parity; the open buckets, which a
    stream reports when it stops, are also written as their own table."""
    sums = rollover_sums(tables.value_events(spark, tables_dir), "parity").orderBy("parity", "bucket")
    sums = save_report(spark, sums, "parity_rollover")
    save_report(spark, sums.where(~F.col("fired")), "parity_rollover_open")
    return sums


def source_rollover_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """400 ms arrival buckets per emitter, fired once a later bucket of the emitter arrived."""
    return rollover_sums(tables.value_events(spark, tables_dir), "source_id", with_count=True)


def global_window_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum, value count and row count per 4-second event-time window over all values."""
    return global_window_totals(tables.value_events(spark, tables_dir))


def window_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each 4-second event-time window's sorted values and their sum."""
    return window_values(tables.value_events(spark, tables_dir))


def periodic_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watermark and tick label per arrival second."""
    wm = watermark_table(tables.value_events(spark, tables_dir))
    return wm.select(PERIOD, F.col("max_event").alias("max_emitted"), "watermark", "tick")


def watermark_bucket_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values per parity summed under the watermark current at their arrival."""
    return watermark_bucket_sums(tables.value_events(spark, tables_dir))


def watermark_tick_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values per parity summed under the literal tick labels."""
    return watermark_tick_sums(tables.value_events(spark, tables_dir))


def marker_flush(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watermark buckets flushed per parity by marker values 9 and 10."""
    return marker_flushes(tables.value_events(spark, tables_dir))


def timer_flush(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every parity's watermark buckets except the newest, as the last timer leaves them."""
    return timer_flushes(tables.value_events(spark, tables_dir))


def event_time_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole event-time bucket report: marker flushes, timer flush and the open bucket per
    parity.
    """
    return event_time_buckets(tables.value_events(spark, tables_dir))


def record_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per emitter in arrival order: each record's 400 ms tick and the running maximum tick."""
    return progress_marks(tables.value_events(spark, tables_dir))


def late_value_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values emitted before the watermark current at their arrival second."""
    return late_values(tables.value_events(spark, tables_dir))


# ---------------------------------------------------------------- reference SQL

_VALUES_SQL = "SELECT DISTINCT * FROM value_events"
_PARITY = "CAST(CASE WHEN value < 0 THEN -((-value) % 2) ELSE value % 2 END AS INTEGER)"
_FLOOR_MS = "(epoch_us({c}) - (epoch_us({c}) % 1000 + 1000) % 1000) // 1000"

PARITY_RUNNING_SUM_SQL = f"""
SELECT {_PARITY} AS parity, seq,
       sum(value::BIGINT) OVER (PARTITION BY {_PARITY} ORDER BY arrival_ts, seq
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_sum
FROM ({_VALUES_SQL}) v WHERE value IS NOT NULL
"""

SOURCE_RUNNING_SUM_SQL = f"""
SELECT source_id, seq,
       sum(value::BIGINT) OVER (PARTITION BY source_id ORDER BY arrival_ts, seq
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_sum
FROM ({_VALUES_SQL}) v WHERE value IS NOT NULL
"""

PARITY_ROLLOVER_SQL = f"""
SELECT parity, bucket, total, bucket < max(bucket) OVER (PARTITION BY parity) AS fired FROM (
  SELECT {_PARITY} AS parity, {_FLOOR_MS.format(c='arrival_ts')} // 400 AS bucket, sum(value::BIGINT) AS total
  FROM ({_VALUES_SQL}) v WHERE value IS NOT NULL GROUP BY 1, 2) a
"""

SOURCE_ROLLOVER_SQL = f"""
SELECT source_id, bucket, total, n_values, bucket < max(bucket) OVER (PARTITION BY source_id) AS fired FROM (
  SELECT source_id, {_FLOOR_MS.format(c='arrival_ts')} // 400 AS bucket, sum(value::BIGINT) AS total,
         count(value) AS n_values
  FROM ({_VALUES_SQL}) v WHERE value IS NOT NULL GROUP BY 1, 2) a
"""

GLOBAL_WINDOW_SQL = f"""
SELECT make_timestamp(epoch_us(emitted_at) - (epoch_us(emitted_at) % 4000000 + 4000000) % 4000000) AS window_start,
       sum(value::BIGINT) AS total, count(value) AS n_values, count(*) AS n_rows
FROM ({_VALUES_SQL}) v GROUP BY 1
"""

WINDOW_APPLY_SQL = f"""
SELECT make_timestamp(epoch_us(emitted_at) - (epoch_us(emitted_at) % 4000000 + 4000000) % 4000000) AS window_start,
       coalesce(list_sort(list(value) FILTER (WHERE value IS NOT NULL)), []::INTEGER[]) AS values,
       sum(value::BIGINT) AS total
FROM ({_VALUES_SQL}) v GROUP BY 1
"""

_PERIODS_SQL = f"""
SELECT date_trunc('second', arrival_ts AT TIME ZONE 'UTC') AS period_start,
       max(emitted_at AT TIME ZONE 'UTC') AS max_emitted
FROM ({_VALUES_SQL}) v GROUP BY 1
"""

_WATERMARKS_SQL = f"""
SELECT period_start, max_emitted, prior - INTERVAL 800 MILLISECOND AS watermark,
       (epoch_ms(prior) // 800)::BIGINT AS tick
FROM (SELECT *, max(max_emitted) OVER (ORDER BY period_start
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
      FROM ({_PERIODS_SQL}) p) q
"""

PERIODIC_WATERMARK_SQL = _WATERMARKS_SQL

_LABELLED_SQL = f"""
SELECT v.*, {_PARITY} AS parity, w.watermark, w.tick
FROM ({_VALUES_SQL}) v
JOIN ({_WATERMARKS_SQL}) w ON date_trunc('second', v.arrival_ts AT TIME ZONE 'UTC') = w.period_start
"""

WATERMARK_BUCKET_SUM_SQL = f"""
SELECT parity, watermark, sum(value::BIGINT) AS total, count(value) AS n_values
FROM ({_LABELLED_SQL}) l WHERE value IS NOT NULL GROUP BY 1, 2
"""

WATERMARK_TICK_SUM_SQL = f"""
SELECT parity, tick, sum(value::BIGINT) AS total, count(value) AS n_values
FROM ({_LABELLED_SQL}) l WHERE value IS NOT NULL GROUP BY 1, 2
"""

TIMER_FLUSH_SQL = f"""
SELECT parity, watermark, total FROM (
  SELECT *, max(watermark) OVER (PARTITION BY parity) AS newest FROM ({WATERMARK_BUCKET_SUM_SQL}) s
) WHERE watermark IS DISTINCT FROM newest
"""

MARKER_FLUSH_SQL = f"""
WITH l AS (SELECT * FROM ({_LABELLED_SQL}) x WHERE value IS NOT NULL),
s AS (SELECT *, coalesce(sum(CASE WHEN value IN (9, 10) THEN 1 ELSE 0 END) OVER (
        PARTITION BY parity ORDER BY arrival_ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
        AS segment FROM l),
m AS (SELECT parity, segment, seq AS marker_seq FROM s WHERE value IN (9, 10))
SELECT s.parity, m.marker_seq, s.watermark, sum(s.value::BIGINT) AS total
FROM s JOIN m ON s.parity = m.parity AND s.segment = m.segment
GROUP BY 1, 2, 3
"""

LATE_VALUE_EVENTS_SQL = f"""
SELECT seq, source_id, emitted_at AT TIME ZONE 'UTC' AS emitted_at, watermark,
       (epoch_us(watermark) - epoch_us(emitted_at AT TIME ZONE 'UTC')) // 1000 AS behind_ms
FROM (SELECT v.*, w.watermark FROM ({_VALUES_SQL}) v
      JOIN ({_WATERMARKS_SQL}) w ON date_trunc('second', v.arrival_ts AT TIME ZONE 'UTC') = w.period_start) x
WHERE emitted_at AT TIME ZONE 'UTC' < watermark
"""

RECORD_WATERMARK_SQL = f"""
SELECT seq, source_id, mark,
       max(mark) OVER (PARTITION BY source_id ORDER BY arrival_ts, seq
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS progress
FROM (SELECT *, {_FLOOR_MS.format(c='source_ts')} // 400 AS mark FROM ({_VALUES_SQL}) v) x
"""
