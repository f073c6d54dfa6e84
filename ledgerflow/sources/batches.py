"""Arrival-day batches and their commit markers.

Incremental jobs take their input one UTC arrival day at a time, oldest
first. After a day is merged into its target table an empty marker file is
written beside the table; a restarted job skips marked days and resumes with
the first unmarked one. Markers go through Hadoop's FileSystem API, so they
work on any shared storage the cluster uses.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.time import utc_date


def input_tag(path: str) -> str:
    """A short stable name for an input location, so that state kept for one
    input is never reused for another."""
    return hashlib.sha1(path.rstrip("/").encode()).hexdigest()[:12]


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, and ``path`` as it takes it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    fs, p = file_system(spark, path)
    return fs.exists(p)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this job created in the same run (a staging copy)."""
    fs, p = file_system(spark, path)
    fs.delete(p, True)


def mark_done(spark: SparkSession, markers: str, day: dt.date) -> None:
    """Write the commit marker of ``day`` under ``markers``."""
    fs, p = file_system(spark, f"{markers.rstrip('/')}/{day.isoformat()}")
    fs.create(p, True).close()


def done_days(spark: SparkSession, markers: str) -> set[dt.date]:
    """Days with a commit marker under ``markers``."""
    fs, p = file_system(spark, markers)
    if not fs.exists(p):
        return set()
    return {dt.date.fromisoformat(s.getPath().getName()) for s in fs.listStatus(p)
            if not s.getPath().getName().startswith((".", "_"))}


def arrival_days(df: DataFrame, arrival_col: str = "arrival_ts") -> list[dt.date]:
    """The UTC arrival days present, oldest first (one small row per day)."""
    rows = df.select(utc_date(arrival_col).alias("d")).distinct().collect()
    return sorted(r.d for r in rows if r.d is not None)


def day_slice(df: DataFrame, day: dt.date, arrival_col: str = "arrival_ts") -> DataFrame:
    """Rows that arrived on ``day`` (UTC), as a range filter the scan can use."""
    start = dt.datetime.combine(day, dt.time(), tzinfo=dt.timezone.utc)
    end = start + dt.timedelta(days=1)
    return df.where((F.col(arrival_col) >= F.lit(start)) & (F.col(arrival_col) < F.lit(end)))


def day_start(day: dt.date) -> dt.datetime:
    """Midnight UTC that starts ``day``."""
    return dt.datetime.combine(day, dt.time(), tzinfo=dt.timezone.utc)
