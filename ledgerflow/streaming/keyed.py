"""Running user code per key with value state, map state and timers.

:func:`keyed_process` is the general entry point: it groups a stream by a
key and hands each key's new rows to a user ``StatefulProcessor`` (Spark's
``transformWithStateInPandas``), whose state lives in the RocksDB state store
between micro-batches. :class:`BucketedTotals` is a complete example built on
it and used by the ``keyed_process`` job: it keeps a running total in value
state, per-bucket sums in map state, and an event-time timer that emits buckets
when the watermark passes their end.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from ledgerflow.sources.tables import read_stream
from ledgerflow.streaming.runner import append_files, run_until_done, use_rocksdb_state


def keyed_process(stream: DataFrame, key: list[str], processor: StatefulProcessor, schema: str,
                  time_mode: str = "None") -> DataFrame:
    """Apply ``processor`` per key; ``time_mode`` is 'None', 'ProcessingTime'
    or 'EventTime' (the last needs a watermark on ``stream``)."""
    use_rocksdb_state(stream.sparkSession)
    return stream.groupBy(*key).transformWithStateInPandas(processor, schema, "Append", time_mode)


class BucketedTotals(StatefulProcessor):
    """Per key: value state ``total`` (running sum of all values seen), map
    state ``buckets`` (bucket start -> sum and count of values not yet
    emitted) and an event-time timer at the end of the first of them. A firing
    timer emits all buckets that the watermark has passed, with the key's running
    total at that moment, and sets the timer for the next."""

    def __init__(self, key_col: str, bucket_ms: int):
        self.key_col, self.bucket_ms = key_col, bucket_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.total = handle.getValueState("total", "total long")
        self.buckets = handle.getMapState("buckets", "start_ms long", "total long, n long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        new = Counter(), Counter()
        for pdf in rows:
            start = (pdf["event_ms"] // self.bucket_ms) * self.bucket_ms
            sums = pdf["value"].fillna(0).astype("int64").groupby(start).sum()
            counts = pdf["value"].notna().astype("int64").groupby(start).sum()
            for counter, found in zip(new, (sums, counts)):
                for s, v in zip(found.index.tolist(), found.tolist()):
                    counter[s] += v
        # One read for all buckets; asking for each would cost a call to the state store.
        held = self._held()
        first = min(new[0])
        if not held or first < min(held):
            self.handle.registerTimer(first + self.bucket_ms)
        for s in new[0]:
            total, n = held.get(s, (0, 0))
            self.buckets.updateValue((s,), (total + new[0][s], n + new[1][s]))
        prev = self.total.get()[0] if self.total.exists() else 0
        self.total.update((prev + sum(new[0].values()),))
        return iter([])

    def _held(self) -> dict[int, tuple[int, int]]:
        return {k[0]: tuple(v) for k, v in self.buckets.iterator()} if self.buckets.exists() else {}

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        held = self._held()
        reached = max(timerValues.getCurrentWatermarkInMs(), expiredTimerInfo.getExpiryTimeInMs() + 1)
        due = sorted(s for s in held if s + self.bucket_ms < reached)
        left = {s: v for s, v in held.items() if s + self.bucket_ms >= reached}
        if not due:
            return
        self.buckets.clear()
        for s, v in left.items():
            self.buckets.updateValue((s,), v)
        if left:
            self.handle.registerTimer(min(left) + self.bucket_ms)
        yield pd.DataFrame({self.key_col: key[0], "bucket_start_ms": due, "total": [held[s][0] for s in due],
                            "n_values": [held[s][1] for s in due], "running_total": self.total.get()[0]})

    def close(self) -> None:
        pass


def bucketed_totals_stream(spark: SparkSession, source: str, out: str, max_files: int | None = None,
                           bucket_ms: int = 5000, delay: str = "800 milliseconds") -> DataFrame:
    """Per emitter, 5-second event-time buckets of value events emitted by
    timers as the watermark passes them, each with the emitter's running
    total at that time. Rows behind the watermark never reach the state."""
    s = read_stream(spark, source, "value_events", max_files).withWatermark("emitted_at", delay)
    s = s.dropDuplicatesWithinWatermark(["seq"])  # copies may come in different micro-batches
    s = s.select("source_id", "seq", "value", "emitted_at",
                 (F.unix_micros("emitted_at") / 1000).cast("long").alias("event_ms"))
    schema = "source_id long, bucket_start_ms long, total long, n_values long, running_total long"
    res = keyed_process(s, ["source_id"], BucketedTotals("source_id", bucket_ms), schema, "EventTime")
    run_until_done(append_files(res, f"{out}/buckets"), f"{out}/_checkpoint")
    rows = spark.read.schema(schema).parquet(f"{out}/buckets")
    return rows.select("source_id", F.timestamp_millis("bucket_start_ms").alias("bucket_start"),
                       "total", "n_values", "running_total")
