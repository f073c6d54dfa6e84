"""Stream forms of the jobs.

Each function reads one table as a stream from a folder of parquet files
(files are taken oldest first, ``max_files`` per micro-batch), runs the job's
rules with Structured Streaming, and writes its sink under ``out``: the
checkpoint in ``out/_checkpoint``, results beside it. It runs until the
available input is consumed and returns the result as a batch DataFrame read
from the sink. Calling it again with the same ``out`` resumes from the
checkpoint: files already read are not read again, and results are neither
repeated nor lost.

Input is expected in arrival order across files (the order a producer writes
them); within a micro-batch the jobs sort rows themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions import money
from ledgerflow.functions.keys import is_marker, parity_key
from ledgerflow.functions.time import MICROS_PER_MILLI, MICROS_PER_SECOND, time_bucket, truncate_to_hour
from ledgerflow.functions.tokens import split_tokens
from ledgerflow.operators.dedup import drop_repeats
from ledgerflow.operators.scan import CHUNK_ROWS, RunningAgg, chunk_keys, running_aggregates
from ledgerflow.operators.watermark import PERIOD, period_of
from ledgerflow.operators.windows import fire_all_but_latest
from ledgerflow.plans.countdown import loop_end
from ledgerflow.plans.feed import FEED_INGEST_SQL, PAYMENT_COLUMNS, check_messages
from ledgerflow.plans.values import MARKERS, TIMER_MILLIS, watermark_table
from ledgerflow.sources.batches import path_exists
from ledgerflow.sources.tables import read_stream
from ledgerflow.streaming.merged_table import MergedTable, bucket_of, day_part
from ledgerflow.streaming.runner import (
    append_files,
    record_late_rows,
    run_until_done,
    upsert,
    use_rocksdb_state,
)

SMALL, LARGE, LIMIT_US = 1.00, 500.00, 60 * MICROS_PER_SECOND
# How long a repeated delivery is remembered after its arrival time. Copies
# share their arrival time, and input comes in arrival order, so any
# non-negative delay catches them; a margin covers files written slightly
# out of order.
DEDUP_DELAY = "10 minutes"


def _ckpt(out: str) -> str:
    return f"{out.rstrip('/')}/_checkpoint"


def _read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if path_exists(spark, path):
        return spark.read.parquet(path)
    return spark.createDataFrame([], schema)


# ---------------------------------------------------------------- payments


def spend_report_stream(spark: SparkSession, source: str, out: str, max_files: int | None = None) -> DataFrame:
    """Hourly spend per account kept up to date by a streaming aggregate.

    Every micro-batch merges its changed hours into the event days they belong
    to, so the report is up to date while the job runs. Rows of any
    lateness update their event hour: the aggregate is keyed by event hour
    but keeps no event-time watermark, so it drops nothing."""
    s = read_stream(spark, source, "transactions", max_files)
    s = s.where(F.col("account_id").isNotNull() & F.col("ts").isNotNull())
    s = s.withWatermark("arrival_ts", DEDUP_DELAY).dropDuplicatesWithinWatermark(["txn_id"])
    agg = s.groupBy("account_id", truncate_to_hour("ts").alias("hour")).agg(*money.money_parts("amount"))
    report = MergedTable(spark, f"{out}/report", "account_id long, hour timestamp, m_cents decimal(38,2), m_nan int",
                         ["account_id", "hour"], day_part("hour"))
    record_late_rows(spark, run_until_done(upsert(agg, report), _ckpt(out)), out)
    return report.read().select("account_id", "hour", money.money_total().alias("total"))


def _new_rows(batch: DataFrame, held: DataFrame, key: str) -> DataFrame:
    """The rows that come after the last position (``arrival_ts``, ``seq``) held for their key.
    Copies of earlier rows share their position and so drop out."""
    last = held.select(key, F.struct("arrival_ts", "seq").alias("_last"))
    rows = batch.join(last, key, "left").where(F.col("_last").isNull() | (F.struct("arrival_ts", "seq") > F.col("_last")))
    return rows.drop("_last")


def _running_totals(stream: DataFrame, out: str, key: str, sums: dict[str, str], delivery: str, chunk_rows: int) -> DataFrame:
    """Every row of ``stream`` with its key's totals so far in arrival order, one micro-batch at a time.

    ``sums`` maps the columns to total to 'sum' or 'max'. A key's totals are kept in a
    table between micro-batches and enter the next one as the key's first row; the
    scan is the batch one, which cuts busy keys into chunks of ``chunk_rows`` rows.
    ``delivery`` is the column that copies of a row share."""
    spark, types = stream.sparkSession, dict(stream.dtypes)
    state = [key, "arrival_ts", "seq", *sums]
    totals = MergedTable(spark, f"{out}/totals", ", ".join(f"{c} {types[c]}" for c in state), [key], bucket_of([key]))
    written = ", ".join(f"{c} {types[c]}" for c in dict.fromkeys([*state, delivery]))

    def step(batch: DataFrame, batch_id: int) -> None:
        held = totals.read(batch_id)
        rows = _new_rows(batch, held, key).withColumn("_new", F.lit(True))
        rows = rows.unionByName(held.withColumn("_new", F.lit(False)), allowMissingColumns=True)
        found = running_aggregates(chunk_keys(rows, [key], "arrival_ts", chunk_rows), [key], ["arrival_ts", "seq"], None,
                                   [RunningAgg(f"_{c}", kind, F.col(c)) for c, kind in sums.items()], dedup_key=delivery)
        found = found.where("_new").drop("_new", *sums).withColumnsRenamed({f"_{c}": c for c in sums})
        path = f"{out}/rows/batch_id={batch_id}"
        found.write.mode("overwrite").parquet(path)
        last = F.max_by(F.struct(*state[1:]), F.struct("arrival_ts", "seq")).alias("_last")
        totals.merge(spark.read.schema(written).parquet(path).groupBy(key).agg(last).select(key, "_last.*"), batch_id)

    run_until_done(stream.writeStream.foreachBatch(step), _ckpt(out))
    return _read_parquet(spark, f"{out}/rows", written)


def running_balance_stream(spark: SparkSession, source: str, out: str, max_files: int | None = None,
                           chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Per-account running total, one output per payment in arrival order;
    the total lives in a table between micro-batches."""
    s = read_stream(spark, source, "transactions", max_files).where(F.col("account_id").isNotNull())
    s = s.select("account_id", "seq", "txn_id", "arrival_ts", money.cents("amount").alias("m_cents"), money.is_nan("amount").alias("m_nan"))
    rows = _running_totals(s, out, "account_id", {"m_cents": "sum", "m_nan": "max"}, "txn_id", chunk_rows)
    return rows.select("account_id", "seq", "txn_id", money.money_total().alias("running_total"))


FLAG_COLUMNS = "account_id long, seq long, txn_id long, amount double, arrival_ts timestamp"


def fraud_alerts_stream(spark: SparkSession, source: str, out: str, max_files: int | None = None) -> DataFrame:
    """Small-then-large alerts on arrival order, one micro-batch at a time.

    The state is a small table of open flags: per account whose last payment
    was small, that payment, kept while its one-minute deadline is ahead of
    the latest arrival seen. Each micro-batch joins its flags to its rows,
    runs the batch rule (chunked per account, so a hot account stays
    parallel), appends its alerts, and writes the flags for the next batch.
    Flags alternate between two slots by batch parity, and a micro-batch
    replayed after a failure rewrites its own alert part and its own slot
    from the unchanged previous slot, so every alert is delivered once.
    """
    from ledgerflow.plans.fraud import is_small, small_then_large

    s = read_stream(spark, source, "transactions", max_files).where(F.col("account_id").isNotNull())
    s = s.select("account_id", "seq", "txn_id", "amount", "arrival_ts")

    def flags_slot(batch_id: int) -> str:
        return f"{out}/flags/slot={batch_id % 2}"

    def step(batch: DataFrame, batch_id: int) -> None:
        carried = (_read_parquet(spark, flags_slot(batch_id - 1), FLAG_COLUMNS).select(*batch.columns)
                   if batch_id > 0 else spark.createDataFrame([], FLAG_COLUMNS))
        rows = batch.unionByName(carried).persist()
        alerts = small_then_large(rows)
        alerts.write.mode("overwrite").parquet(f"{out}/alerts/batch_id={batch_id}")
        latest = rows.agg(F.max("arrival_ts")).scalar()
        last = rows.groupBy("account_id").agg(
            F.max_by(F.struct(*rows.columns), F.struct("arrival_ts", "seq")).alias("_r")
        ).select("_r.*")
        deadline = F.timestamp_micros(F.unix_micros("arrival_ts") + F.lit(LIMIT_US))
        last.where(is_small(F.col("amount")) & (deadline > latest)).write.mode("overwrite").parquet(
            flags_slot(batch_id))
        rows.unpersist()

    run_until_done(s.writeStream.foreachBatch(step), _ckpt(out))
    alerts = _read_parquet(spark, f"{out}/alerts",
                           "account_id long, seq long, txn_id long, small_seq long, batch_id int")
    return alerts.select("account_id", "seq", "txn_id", "small_seq")


def tumbling_spend_stream(spark: SparkSession, source: str, out: str, max_files: int | None = None,
                          delay: str = "10 minutes") -> DataFrame:
    """Per-account 5-minute event-time windows, each emitted once when the
    event-time watermark (largest ts seen minus ``delay``) passes its end.
    Rows behind the watermark are dropped and counted by Spark as
    ``numRowsDroppedByWatermark``; windows still open when input ends are not
    emitted."""
    s = read_stream(spark, source, "transactions", max_files)
    s = s.where(F.col("account_id").isNotNull() & F.col("ts").isNotNull())
    s = s.withWatermark("ts", delay).dropDuplicatesWithinWatermark(["txn_id"])
    agg = s.groupBy("account_id", F.window("ts", "5 minutes").alias("w")).agg(
        F.count(F.lit(1)).alias("n_payments"), *money.money_parts("amount"))
    res = agg.select("account_id", F.col("w.start").alias("window_start"), "n_payments",
                     money.money_total().alias("total"))
    record_late_rows(spark, run_until_done(append_files(res, f"{out}/windows"), _ckpt(out)), out)
    return spark.read.schema(
        "account_id long, window_start timestamp, n_payments long, total double").parquet(f"{out}/windows")


# ---------------------------------------------------------------- text lines


def _lines(spark: SparkSession, source: str, max_files: int | None) -> DataFrame:
    s = read_stream(spark, source, "text_lines", max_files)
    return s.withWatermark("arrival_ts", DEDUP_DELAY).dropDuplicatesWithinWatermark(["line_id"])


def window_word_count_stream(spark: SparkSession, source: str, out: str, max_files: int | None = None) -> DataFrame:
    """Word counts per 5-second arrival window. Counts are merged into the
    result's arrival days as they change, so it is complete for all lines
    read so far, and a replayed micro-batch replaces its own rows."""
    s = _lines(spark, source, max_files)
    toks = s.select("arrival_ts", F.explode(split_tokens("line")).alias("word"))
    agg = toks.groupBy(F.window("arrival_ts", "5 seconds").alias("w"), "word").agg(
        F.count(F.lit(1)).alias("count"))
    res = agg.select(F.col("w.start").alias("window_start"), "word", "count")
    windows = MergedTable(spark, f"{out}/windows", "window_start timestamp, word string, count long",
                          ["window_start", "word"], day_part("window_start"))
    record_late_rows(spark, run_until_done(upsert(res, windows), _ckpt(out)), out)
    return windows.read()


def token_counts_stream(spark: SparkSession, source: str, out: str, max_files: int | None = None) -> DataFrame:
    """Total count of every token over the whole stream; the result table is
    rewritten complete after every micro-batch."""
    s = _lines(spark, source, max_files)
    counts = s.select(F.explode(split_tokens("line")).alias("token")).groupBy("token").agg(
        F.count(F.lit(1)).alias("count"))
    table = f"{out}/table"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    query = run_until_done(counts.writeStream.outputMode("complete").foreachBatch(write), _ckpt(out))
    record_late_rows(spark, query, out)
    return _read_parquet(spark, table, "token string, count long")


# ---------------------------------------------------------------- value events


def _values(spark: SparkSession, source: str, max_files: int | None) -> DataFrame:
    s = read_stream(spark, source, "value_events", max_files).where(F.col("value").isNotNull())
    return s.withColumn("parity", parity_key("value"))


def parity_running_sum_stream(spark: SparkSession, source: str, out: str, max_files: int | None = None,
                              chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Per parity, each arriving value emits the key's total so far."""
    s = _values(spark, source, max_files).select("parity", "seq", "arrival_ts", F.col("value").cast("long").alias("running_sum"))
    return _running_totals(s, out, "parity", {"running_sum": "sum"}, "seq", chunk_rows).select("parity", "seq", "running_sum")


def parity_rollover_stream(spark: SparkSession, source: str, out: str, max_files: int | None = None,
                           size_ms: int = 400) -> DataFrame:
    """Per parity, a 400 ms arrival bucket is emitted (fired) when a newer
    bucket of the key arrives. The open bucket of each key lives in a table
    between micro-batches and is reported when the stream stops.

    Values are summed per bucket in every task before they are shuffled."""
    s = _values(spark, source, max_files).select("parity", "seq", "value", "arrival_ts")
    schema = "parity int, bucket long, total long, fired boolean"
    open_now = MergedTable(spark, f"{out}/open", "parity int, bucket long, total long, arrival_ts timestamp, seq long",
                           ["parity"], F.lit(0))

    def step(batch: DataFrame, batch_id: int) -> None:
        held = open_now.read(batch_id)
        rows = drop_repeats(_new_rows(batch, held, "parity"), "seq").withColumn("bucket", time_bucket("arrival_ts", size_ms))
        rows = rows.select("parity", "bucket", F.col("value").cast("long").alias("total"), "arrival_ts", "seq")
        sums = rows.unionByName(held).groupBy("parity", "bucket").agg(
            F.sum("total").alias("total"), F.max(F.struct("arrival_ts", "seq")).alias("_last"))
        found = fire_all_but_latest(sums, ["parity"], "bucket").persist()
        found.where("fired").select("parity", "bucket", "total", "fired").write.mode("overwrite").parquet(
            f"{out}/fired/batch_id={batch_id}")
        open_now.merge(found.where(~F.col("fired")).select("parity", "bucket", "total", "_last.*"), batch_id)
        found.unpersist()

    run_until_done(s.writeStream.foreachBatch(step), _ckpt(out))
    fired = _read_parquet(spark, f"{out}/fired", schema).select("parity", "bucket", "total", "fired")
    return fired.unionByName(open_now.read().select("parity", "bucket", "total", F.lit(False).alias("fired")))


# Label of values that arrive before there is a watermark.
NO_WATERMARK = -(2**63)

BUCKETS = "parity int, trigger string, marker_seq long, label long, total long"
TIMERS = "parity int, at long, now long"


def _bucket_triggers(rows: DataFrame, held: DataFrame, timers: DataFrame, markers: tuple[int, ...], chunk_rows: int) -> DataFrame:
    """The buckets of a micro-batch and of those ``held`` before it, with what puts them out:
    'marker', 'timer' or, so far, nothing ('open').

    Markers cut the values of a parity into segments. A timer puts out a bucket if it
    fires after the next bucket of the segment began and before the segment ends, that is, if its time
    lies above the next label and not above the newest. A marker puts out the rest of its segment."""
    marker = is_marker("value", markers)
    rows = running_aggregates(
        chunk_keys(rows, ["parity"], "arrival_ts", chunk_rows, split_from=0), ["parity"], ["arrival_ts", "seq"], None,
        [RunningAgg("segment", "count", F.when(marker, 1))], inclusive=False)
    rows = rows.select("parity", "segment", "label", F.col("value").cast("long").alias("total"), F.when(marker, F.col("seq")).alias("marker_seq"))
    held = held.select("parity", F.lit(0).cast("long").alias("segment"), "label", "total", "marker_seq")
    sums = rows.unionByName(held).groupBy("parity", "segment", "label").agg(
        F.sum("total").alias("total"), F.max("marker_seq").alias("marker_seq"))
    segment = Window.partitionBy("parity", "segment")
    sums = sums.select("parity", "label", "total", F.max("marker_seq").over(segment).alias("marker_seq"),
                       F.max("label").over(segment).alias("newest"), F.lead("label").over(segment.orderBy("label")).alias("next"))

    # The last timer up to a segment's newest label, where a bucket could be put out by one.
    ends = sums.where("next < newest").select("parity", F.col("newest").alias("at"), F.lit(None).cast("long").alias("timer")).distinct()
    line = timers.select("parity", "at", F.col("at").alias("timer")).unionByName(ends).select(
        "parity", F.timestamp_micros("at").alias("at"), "timer", F.col("timer").isNull().alias("end"))
    line = running_aggregates(chunk_keys(line, ["parity"], "at", chunk_rows), ["parity"], ["at", "end"], None,
                              [RunningAgg("fired", "max", F.col("timer"))])
    fired = line.where("end").select("parity", F.unix_micros("at").alias("newest"), "fired")
    trigger = F.when(F.col("fired") > F.col("next"), "timer").when(F.col("marker_seq").isNotNull(), "marker").otherwise("open")
    return sums.join(fired, ["parity", "newest"], "left").withColumn("trigger", trigger).select(
        "parity", "trigger", F.when(F.col("trigger") == "marker", F.col("marker_seq")).alias("marker_seq"), "label", "total")


def _watermark_buckets(spark: SparkSession, source: str, out: str, max_files: int | None,
                       markers: tuple[int, ...], timer_ms: int, chunk_rows: int) -> DataFrame:
    """Watermark buckets in two queries over the same files.

    The first keeps the largest event time of every arrival second, from which
    every second's watermark follows. The second sums values under the
    watermark of the second they arrived in. Between micro-batches it keeps the open
    buckets and the times of the timers still set, each time once however many values set it.
    When the input ends, these timers fire; the bucket that each key keeps is reported as open."""
    use_rocksdb_state(spark)
    events = read_stream(spark, source, "value_events", max_files).withWatermark("arrival_ts", DEDUP_DELAY)
    newest = events.groupBy(F.window("arrival_ts", "1 second").alias("w")).agg(F.max("emitted_at").alias("emitted_at"))
    seconds = MergedTable(spark, f"{out}/seconds", "arrival_ts timestamp, emitted_at timestamp", ["arrival_ts"], day_part("arrival_ts"))
    run_until_done(upsert(newest.select(F.col("w.start").alias("arrival_ts"), "emitted_at"), seconds), f"{_ckpt(out)}/seconds")
    watermarks = watermark_table(seconds.read()).select(
        PERIOD, F.coalesce(F.unix_micros("watermark"), F.lit(NO_WATERMARK)).alias("label"))

    s = events.where(F.col("value").isNotNull()).dropDuplicatesWithinWatermark(["seq"]).select(
        parity_key("value").alias("parity"), "seq", "value", "emitted_at", "arrival_ts", period_of("arrival_ts").alias(PERIOD)).join(
        watermarks, PERIOD).drop(PERIOD)

    def step(batch: DataFrame, batch_id: int) -> None:
        held = _read_parquet(spark, f"{out}/buckets/batch_id={batch_id - 1}", BUCKETS).where("trigger = 'open'")
        timers = _read_parquet(spark, f"{out}/timers/batch_id={batch_id - 1}", TIMERS)
        # A key's watermark never falls, also if a file comes late.
        now = timers.groupBy("parity").agg(F.max("now").alias("now"))
        rows = batch.join(F.broadcast(now), "parity", "left").withColumn("label", F.greatest("label", "now")).drop("now").persist()
        # A timer waits for the watermark to move, even if its time has passed.
        at = F.greatest(F.unix_micros("emitted_at") + timer_ms * MICROS_PER_MILLI, F.col("label") + 1)
        timers = timers.unionByName(rows.select("parity", at.alias("at"), F.col("label").alias("now"))).groupBy("parity", "at").agg(
            F.max("now").alias("now"))
        _bucket_triggers(rows, held, timers, markers, chunk_rows).write.mode("overwrite").parquet(f"{out}/buckets/batch_id={batch_id}")
        now = timers.groupBy("parity").agg(F.max("now").alias("now"))
        timers.drop("now").join(F.broadcast(now), "parity").where("at > now").select("parity", "at", "now").write.mode(
            "overwrite").parquet(f"{out}/timers/batch_id={batch_id}")
        rows.unpersist()

    run_until_done(s.writeStream.foreachBatch(step), f"{_ckpt(out)}/buckets")
    rows = _read_parquet(spark, f"{out}/buckets", f"{BUCKETS}, batch_id int")
    left = rows.where((F.col("trigger") == "open") & (F.col("batch_id") == rows.agg(F.max("batch_id")).scalar()))
    newest = F.max("label").over(Window.partitionBy("parity"))
    left = left.withColumn("trigger", F.when(F.col("label") == newest, "open").otherwise("timer"))
    watermark = F.when(F.col("label") > NO_WATERMARK, F.timestamp_micros("label")).alias("watermark")
    return rows.where("trigger != 'open'").unionByName(left).select("parity", "trigger", "marker_seq", watermark, "total")


def event_time_report_stream(spark: SparkSession, source: str, out: str, max_files: int | None = None,
                             chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Per parity, values summed under the watermark current at arrival (800 ms
    behind the newest event time), put out by marker values 9 and 10 and by
    event-time timers 3 s after each row. Same rows as the batch report."""
    return _watermark_buckets(spark, source, out, max_files, MARKERS, TIMER_MILLIS, chunk_rows)


def timer_flush_stream(spark: SparkSession, source: str, out: str, max_files: int | None = None,
                       chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Per parity, each row sets an event-time timer 3 s after its time; a
    firing timer puts out all of the key's watermark buckets but the newest."""
    rows = _watermark_buckets(spark, source, out, max_files, (), TIMER_MILLIS, chunk_rows)
    return rows.where("trigger = 'timer'").select("parity", "watermark", "total")


def global_window_stream(spark: SparkSession, source: str, out: str, max_files: int | None = None) -> DataFrame:
    """4-second event-time windows over all values regardless of key, closed
    by an 800 ms watermark and emitted once; late rows are dropped."""
    s = read_stream(spark, source, "value_events", max_files).withWatermark("emitted_at", "800 milliseconds")
    s = s.dropDuplicatesWithinWatermark(["seq"])
    agg = s.groupBy(F.window("emitted_at", "4 seconds").alias("w")).agg(
        F.sum(F.col("value").cast("long")).alias("total"), F.count("value").alias("n_values"),
        F.count(F.lit(1)).alias("n_rows"))
    res = agg.select(F.col("w.start").alias("window_start"), "total", "n_values", "n_rows")
    record_late_rows(spark, run_until_done(append_files(res, f"{out}/windows"), _ckpt(out)), out)
    return spark.read.schema(
        "window_start timestamp, total long, n_values long, n_rows long").parquet(f"{out}/windows")


# ---------------------------------------------------------------- countdowns


def countdown_stream(spark: SparkSession, source: str, out: str, max_files: int | None = None) -> DataFrame:
    """Start values arrive as a stream; each is counted down and released
    once, also across restarts (a countdown id is remembered in state)."""
    s = read_stream(spark, source, "countdowns", max_files).where(F.col("start_value").isNotNull())
    s = s.dropDuplicates(["countdown_id"])
    final, steps = loop_end(F.col("start_value"))
    res = s.select("countdown_id", "start_value", final.alias("final_value"), steps.alias("steps"))
    run_until_done(append_files(res, f"{out}/released"), _ckpt(out))
    return spark.read.schema(
        "countdown_id long, start_value long, final_value long, steps long").parquet(f"{out}/released")


# ---------------------------------------------------------------- message feed

PAYMENTS_SCHEMA = (
    "txn_id long, account_id long, ts timestamp, amount double, published_at timestamp, "
    "msg_partition int, msg_offset long"
)


def feed_ingest_stream(spark: SparkSession, source: str, out: str, max_files: int | None = None) -> DataFrame:
    """Continuous feed ingestion with two queries over the same source.

    - Quarantine and positions: every micro-batch writes its invalid messages
      with their reason, and the highest offset read per log partition, to
      parts named by the batch id (a replayed batch replaces its own parts).
    - Payments: valid messages, one per txnId, kept as the earliest message
      (publish time, partition, offset) by a streaming aggregate and merged
      into the publish days they belong to.
    """
    feed = read_stream(spark, source, "txn_feed", max_files)
    checked = check_messages(feed)

    def side_tables(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        batch.where(F.col("reason").isNotNull()).select(
            "msg_partition", "msg_offset", "reason", "payload", "published_at"
        ).write.mode("overwrite").parquet(f"{out}/quarantine/batch_id={batch_id}")
        batch.groupBy("msg_partition").agg(
            F.max("msg_offset").alias("last_offset"), F.count(F.lit(1)).alias("n_messages")
        ).write.mode("overwrite").parquet(f"{out}/positions/batch_id={batch_id}")
        batch.unpersist()

    run_until_done(checked.writeStream.foreachBatch(side_tables), f"{_ckpt(out)}/quarantine")
    valid = checked.where(F.col("reason").isNull())
    order = F.struct("published_at", "msg_partition", "msg_offset")
    fields = [c for c in PAYMENT_COLUMNS if c != "txn_id"]
    first = valid.groupBy("txn_id").agg(F.min_by(F.struct(*fields), order).alias("_m")).select(
        "txn_id", *[F.col(f"_m.{c}").alias(c) for c in fields])
    payments = MergedTable(spark, f"{out}/payments", PAYMENTS_SCHEMA, ["txn_id"], day_part("published_at"))
    run_until_done(upsert(first, payments), f"{_ckpt(out)}/payments")
    return payments.read()


def late_rows(spark: SparkSession, out: str) -> DataFrame:
    """Per run of a watermarked stream job: rows dropped behind the watermark."""
    return _read_parquet(spark, f"{out}/late_rows", "run_id string, dropped_rows long")


def feed_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """Invalid feed messages written by :func:`feed_ingest_stream`, with their reason and batch id.
    """
    return _read_parquet(spark, f"{out}/quarantine",
                         "msg_partition int, msg_offset long, reason string, payload string, "
                         "published_at timestamp, batch_id int")


def feed_positions(spark: SparkSession, out: str) -> DataFrame:
    """Highest offset read per log partition: where a restart resumes."""
    parts = _read_parquet(spark, f"{out}/positions",
                          "msg_partition int, last_offset long, n_messages long, batch_id int")
    return parts.groupBy("msg_partition").agg(F.max("last_offset").alias("last_offset"),
                                              F.sum("n_messages").alias("n_messages"))


FEED_FLAG_COLUMNS = ("account_id long, txn_id long, amount double, published_at timestamp, "
                     "msg_partition int, msg_offset long")


def fraud_alerts_feed_stream(spark: SparkSession, source: str, out: str, max_files: int | None = None) -> DataFrame:
    """Alerts straight from the raw feed, in two streaming queries.

    The first quarantines invalid messages. The second keeps, per txnId, the
    earliest valid message in a streaming aggregate (JVM state) and, per
    micro-batch, takes the payments whose earliest message lies beyond the
    last position handled so far - a producer retry of an earlier payment
    never re-enters. Those payments, with the open flags carried from the
    previous micro-batch, go through the batch rule per account in publish
    order. Alerts, flags and the position mark are written per micro-batch
    (flags and mark in two slots by batch parity), so a replayed micro-batch
    rewrites exactly its own output.
    """
    from ledgerflow.operators.scan import neighbour
    from ledgerflow.plans.fraud import is_large, is_small

    checked = check_messages(read_stream(spark, source, "txn_feed", max_files))

    def quarantine(batch: DataFrame, batch_id: int) -> None:
        batch.where(F.col("reason").isNotNull()).select(
            "msg_partition", "msg_offset", "reason", "payload", "published_at"
        ).write.mode("overwrite").parquet(f"{out}/quarantine/batch_id={batch_id}")

    run_until_done(checked.writeStream.foreachBatch(quarantine), f"{_ckpt(out)}/quarantine")

    order = ["published_at", "msg_partition", "msg_offset"]
    fields = ["account_id", "amount", *order]
    first = checked.where(F.col("reason").isNull()).groupBy("txn_id").agg(
        F.min_by(F.struct(*fields), F.struct(*order)).alias("_m")).select(
        "txn_id", *[F.col(f"_m.{c}").alias(c) for c in fields])

    def slot(name: str, batch_id: int) -> str:
        return f"{out}/{name}/slot={batch_id % 2}"

    def step(batch: DataFrame, batch_id: int) -> None:
        # The micro-batch is read by several writes below; keep it once
        # rather than recompute the aggregate (and the JSON checks) for each.
        batch = batch.persist()
        empty_flags = spark.createDataFrame([], FEED_FLAG_COLUMNS)
        mark = None
        if batch_id > 0:
            rows = _read_parquet(spark, slot("mark", batch_id - 1), "published_at timestamp, "
                                 "msg_partition int, msg_offset long").collect()
            mark = rows[0] if rows else None
        fresh = batch.select("txn_id", *fields)
        if mark is not None:
            types = {"published_at": "timestamp", "msg_partition": "int", "msg_offset": "long"}
            bound = F.struct(*[F.lit(mark[c]).cast(types[c]).alias(c) for c in order])
            fresh = fresh.where(F.struct(*order) > bound)
        carried = (_read_parquet(spark, slot("flags", batch_id - 1), FEED_FLAG_COLUMNS)
                   if batch_id > 0 else empty_flags).select(*fresh.columns)
        rows = fresh.unionByName(carried).persist()
        chunked = chunk_keys(rows, ["account_id"], "published_at")
        near = neighbour(chunked, ["account_id"], order, None, ["txn_id", "amount", "published_at"])
        gap = F.unix_micros("published_at") - F.unix_micros("prev_published_at")
        alerts = near.where(is_small(F.col("prev_amount")) & is_large(F.col("amount")) & (gap < LIMIT_US))
        alerts.select("account_id", "txn_id", F.col("prev_txn_id").alias("small_txn_id")).write.mode(
            "overwrite").parquet(f"{out}/alerts/batch_id={batch_id}")
        latest = rows.agg(F.max("published_at")).scalar()
        last = rows.groupBy("account_id").agg(
            F.max_by(F.struct(*fresh.columns), F.struct(*order)).alias("_r")).select("_r.*")
        deadline = F.timestamp_micros(F.unix_micros("published_at") + F.lit(LIMIT_US))
        last.where(is_small(F.col("amount")) & (deadline > latest)).write.mode("overwrite").parquet(
            slot("flags", batch_id))
        marks = fresh.select(*order)
        if mark is not None:
            marks = marks.unionByName(spark.createDataFrame([tuple(mark[c] for c in order)],
                                                            "published_at timestamp, msg_partition int, "
                                                            "msg_offset long"))
        marks.agg(F.max(F.struct(*order)).alias("_m")).select("_m.*").where(
            F.col("published_at").isNotNull()).write.mode("overwrite").parquet(slot("mark", batch_id))
        rows.unpersist()
        batch.unpersist()

    run_until_done(first.writeStream.outputMode("update").foreachBatch(step), f"{_ckpt(out)}/alerts")
    alerts = _read_parquet(spark, f"{out}/alerts", "account_id long, txn_id long, small_txn_id long, batch_id int")
    return alerts.select("account_id", "txn_id", "small_txn_id")


# Reference SQL (DuckDB, over views named after the tables) for the feed
# fraud stream's final alerts: the rule over the feed's first deliveries in
# publish order.
FEED_FRAUD_ALERTS_SQL = f"""
SELECT account_id, txn_id, prev_txn AS small_txn_id FROM (
  SELECT *, lag(txn_id) OVER w AS prev_txn, lag(amount) OVER w AS prev_amount,
         lag(published_at) OVER w AS prev_pub
  FROM ({FEED_INGEST_SQL}) p
  WINDOW w AS (PARTITION BY account_id ORDER BY published_at, msg_partition, msg_offset))
WHERE prev_amount < 1.0 AND amount > 500.0 AND epoch_us(published_at) - epoch_us(prev_pub) < 60000000
"""
