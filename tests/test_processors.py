"""Rows of a key pass through a task one by one, and busy keys are spread over tasks."""

import os
from collections import Counter
from itertools import accumulate

import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F

from ledgerflow.streaming import jobs, processors
from ledgerflow.streaming.keyed import BucketedTotals


def test_a_key_is_not_held_as_a_whole():
    read = []

    def batches():
        for i in range(50):
            read.append(i)
            rows = [(1, None, i * 1000 + j) for j in range(1000)]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), state, pa.int64()))], ["k", "state", "v"])

    def echo(key, state, rows, latest):
        n = 0
        for row in rows:
            n += 1
            yield row, None
        yield None, (n,)

    state = pa.struct([("n", pa.int64())])
    found = processors._task(echo, None, pa.schema([("k", pa.int64()), ("row", pa.struct([("v", pa.int64())])), ("state", state)]))(batches())
    first = next(found)
    assert first.num_rows == processors.PUT_OUT and len(read) < 15
    rows = [r for b in [first, *found] for r in b.to_pylist()]
    assert [r["row"]["v"] for r in rows[:-1]] == list(range(50_000)) and rows[-1]["state"] == {"n": 50_000}


def test_running_totals_of_a_busy_key_come_from_several_tasks(spark, tmp_path):
    rows = [(i, 1, i % 9 * 2, i // 3) for i in range(400)]
    time = F.timestamp_seconds("at")
    events = spark.createDataFrame(rows, "seq long, source_id long, value int, at long").select(
        "seq", "source_id", "value", time.alias("emitted_at"), time.alias("source_ts"), time.alias("arrival_ts"))
    for i, part in enumerate(("seq < 200", "seq >= 190")):  # some come twice
        events.where(part).coalesce(1).write.parquet(str(tmp_path / f"{i}"))
        file = next((tmp_path / f"{i}").glob("part-*.parquet"))
        os.utime(file, (1_700_000_000 + i, 1_700_000_000 + i))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = jobs.parity_running_sum_stream(spark, str(tmp_path / "[01]"), str(tmp_path / "out"), max_files=1, chunk_rows=20)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert [r.running_sum for r in found.orderBy("seq").collect()] == list(accumulate(r[2] for r in rows))
    files = spark.read.parquet(str(tmp_path / "out/rows")).select("batch_id", F.input_file_name()).distinct()
    assert files.groupBy("batch_id").count().agg(F.min("count")).first()[0] > 1


def test_open_buckets_are_read_at_once():
    calls = Counter()

    class Store:
        """Stands in for the state store and counts calls."""

        def __init__(self):
            self.held = {}

        def __getattr__(self, name):
            calls[name] += 1
            return {"exists": lambda: bool(self.held), "iterator": lambda: iter(list(self.held.items())),
                    "updateValue": self.held.__setitem__, "get": lambda: self.held[0], "update": lambda v: self.held.update({0: v}),
                    "getValue": self.held.get, "containsKey": self.held.__contains__, "registerTimer": lambda at: None}[name]

    totals = BucketedTotals("k", 10)
    totals.handle, totals.total, totals.buckets = Store(), Store(), Store()
    for _ in range(2):
        totals.handleInputRows((1,), iter([pd.DataFrame({"event_ms": range(1000), "value": 1})]), None)
    assert totals.buckets.held == {(s,): (20, 20) for s in range(0, 1000, 10)} and totals.total.held == {0: (2000,)}
    assert calls["updateValue"] == 200 and sum(calls.values()) < 215
