"""Table and sink writers.

Results are written as parquet folders under the shared work folder. A
written table is also how a job cuts a long lineage: reading it back starts a
fresh plan, and a lost executor never forces a recomputation from the raw
input.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.session import work_path
from ledgerflow.sources.batches import input_tag


def table_path(spark: SparkSession, name: str) -> str:
    """Default location of a job's result table in the shared work folder."""
    return work_path(spark, "tables", name)


def run_path(spark: SparkSession, name: str, *parts: str) -> str:
    """A new folder for one run's result, so that no later run replaces files
    that an earlier result still reads."""
    tags = [input_tag(p) for p in parts]
    return table_path(spark, "/".join([name, *tags, uuid.uuid4().hex[:12]]))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the table as read back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path).select(*df.columns)


def save_report(spark: SparkSession, df: DataFrame, name: str, out_path: str | None = None,
                partition_by: list[str] | None = None) -> DataFrame:
    """Write a job's result table (default location: a folder of its own in the shared work folder).

    The view ``name`` in the catalog then leads to it, in one step."""
    path = out_path or run_path(spark, name)
    report = write_table(df, path, partition_by)
    _lead_to(spark, name, f"parquet.`{path}`")
    return report


def _lead_to(spark: SparkSession, name: str, table: str) -> None:
    """Move the view ``name`` to ``table``."""
    spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS SELECT * FROM {table}")


def publish_table(df: DataFrame, name: str, key: str, buckets: int = 32) -> DataFrame:
    """Publish ``df`` in the catalog under a fixed name and return it as read from there.

    The rows are written as a new version, a table of its own in the shared work
    folder, bucketed and sorted by ``key``: jobs that group or join by it read them
    without a shuffle. Several tasks write a large bucket, each a file of its own, so a
    busy key needs no more memory than others. The name is a view that moves to the new version in one step. So readers
    see the old version or the new one, never a part, and earlier versions stay readable.
    """
    spark = df.sparkSession
    path = run_path(spark, name)
    version = f"{name}_{path.rpartition('/')[2]}"
    rows = df.withColumn("_bucket", F.pmod(F.hash(key), F.lit(buckets))).hint("rebalance", "_bucket").drop("_bucket")
    rows.write.format("parquet").option("path", path).bucketBy(buckets, key).sortBy(key).saveAsTable(version)
    _lead_to(spark, name, f"`{version}`")
    return spark.table(name)
