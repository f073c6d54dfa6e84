"""Running streaming queries to the end of their input, and the sinks they
write to.

Every query keeps its progress in a checkpoint folder; run it again with the
same folder and it resumes after the last committed micro-batch, so each
input file is read once. ``trigger(availableNow=True)`` processes everything
available (in micro-batches of ``maxFilesPerTrigger`` files) and then stops,
which is how a scheduled incremental job runs; a live job would use a
processing-time trigger instead.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ledgerflow.streaming.merged_table import MergedTable

TWS_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """transformWithState needs the RocksDB state store; it also keeps large
    keyed state off the JVM heap."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, "") != TWS_STATE_STORE:
        spark.conf.set(key, TWS_STATE_STORE)


def run_until_done(writer: DataStreamWriter, checkpoint: str, timeout_s: float | None = None) -> StreamingQuery:
    """Start ``writer`` on everything available, wait for it to finish, and
    surface its failure, if any, as an exception. Only a given ``timeout_s``
    ends a run early."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    if timeout_s is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_s):
        query.stop()
        raise TimeoutError(f"streaming query did not finish within {timeout_s} s")
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query


def start_live(writer: DataStreamWriter, checkpoint: str, interval: str) -> StreamingQuery:
    """Start ``writer`` as a job that runs until stopped, with a micro-batch every ``interval``."""
    return writer.option("checkpointLocation", checkpoint).trigger(processingTime=interval).start()


def stop_after_batch(query: StreamingQuery) -> None:
    """Stop a live job once the micro-batch it is working on has ended, and
    surface its failure, if any. A job killed before that repeats the micro-batch on its next start."""
    while query.isActive and query.status["isTriggerActive"]:
        time.sleep(0.05)
    query.stop()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def append_files(df: DataFrame, path: str) -> DataStreamWriter:
    """Append mode into a parquet folder. The file sink records each
    committed micro-batch, so a replayed batch is never written twice."""
    return df.writeStream.format("parquet").outputMode("append").option("path", path)


def upsert(df: DataFrame, table: MergedTable) -> DataStreamWriter:
    """Sink for aggregates in update mode: every micro-batch merges its changed rows into ``table``."""
    return df.writeStream.outputMode("update").foreachBatch(table.merge)


def rows_dropped_by_watermark(query: StreamingQuery) -> int:
    """Rows the query's stateful operators dropped as late in the progress
    reports it still holds (``numRowsDroppedByWatermark``)."""
    total = 0
    for progress in query.recentProgress:
        for op in progress.get("stateOperators", []) if isinstance(progress, dict) else progress.stateOperators:
            value = op.get("numRowsDroppedByWatermark", 0) if isinstance(op, dict) else op.numRowsDroppedByWatermark
            total += int(value or 0)
    return total


def record_late_rows(spark: SparkSession, query: StreamingQuery, out: str) -> None:
    """Append this run's count of rows dropped behind the watermark to
    ``out/late_rows``, so dropped data is visible rather than silent."""
    spark.createDataFrame([(str(query.runId), rows_dropped_by_watermark(query))],
                          "run_id string, dropped_rows long").write.mode("append").parquet(f"{out}/late_rows")
