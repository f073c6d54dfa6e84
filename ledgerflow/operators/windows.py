"""Time-window building blocks: tumbling groups, arrival-fired buckets and
ranked top-k per window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fire_all_but_latest(agg: DataFrame, keys: list[str], bucket: str, fired: str = "fired") -> DataFrame:
    """Mark every bucket of a key as fired except the key's latest one.

    This is the end state of an arrival-fired window: a bucket is emitted once
    a row of the same key lands in a later bucket, so only the newest bucket
    of each key is still open. The per-key latest bucket is a small aggregate
    joined back on the key (adaptive execution broadcasts it when its measured
    size is small), so a few huge keys do not funnel into a few tasks.
    """
    latest = agg.groupBy(*keys).agg(F.max(bucket).alias("_latest"))
    return (
        agg.join(latest, on=keys, how="inner")
        .withColumn(fired, F.col(bucket) < F.col("_latest"))
        .drop("_latest")
    )


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k per group by ``order`` (which must break all ties).

    A ``row_number() <= k`` filter lets Spark insert a partial per-partition
    limit before the shuffle, so each task sends at most ``k`` rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
