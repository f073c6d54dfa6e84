"""Counting repeated deliveries once.

A repeated delivery is an exact copy of another row: same delivery key, same
values everywhere. Dropping duplicates by the key is then a plain distinct.
When the next operator partitions by other columns (an account and a time
chunk, say), the copies land in the same partition anyway because they are
equal in every column, so the de-duplication can ride on that shuffle instead
of paying for one of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def drop_repeats(df: DataFrame, key: str | list[str]) -> DataFrame:
    """One row per delivery key (copies are identical, so any one is kept)."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(keys)


def drop_repeats_within(df: DataFrame, key: str, partition_cols: list[str]) -> DataFrame:
    """De-duplicate by ``key`` inside a hash partitioning on ``partition_cols``.

    The result is hash-partitioned by ``partition_cols``, so a following
    window or aggregate on those columns needs no further shuffle.
    """
    if not partition_cols:
        return drop_repeats(df, key)
    return df.repartition(*partition_cols).dropDuplicates([*partition_cols, key])
