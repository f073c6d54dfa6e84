"""Ordered per-key scans that stay parallel on hot keys.

A running sum, a running maximum or "the previous row" per key is naturally a
window ``partitionBy(key).orderBy(order)``. That window sends each key to one
task, so a key holding a third of all rows (an account, or a parity key with
three values) makes one task do a third of the job.

These operators cut every key's ordered rows into *chunks*: consecutive runs
defined by a column that never decreases along the order (for example the
arrival time cut into spans of about a million rows). They then

1. scan inside each ``(key, chunk)`` with an ordinary window - many small,
   independent tasks;
2. aggregate each ``(key, chunk)`` to one summary row - maxima, minima and
   first or last rows straight from the input with a partial aggregate per
   task (repeated copies cannot change them), sums and counts from the
   de-duplicated rows, which costs a second shuffle of those rows;
3. carry across chunks with a window over the summary rows only;
4. join the carry back to the rows of each chunk.

:func:`chunk_keys` cuts only keys holding many rows, each into chunks of
about the same number of rows, so ordinary keys cost one summary row each and
the summary stays far smaller than the input.

Correctness does not depend on the chunk width; only the balance of the work
does. Rows must be unique in ``order`` within a key (add a tie-breaker such as
a sequence number).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.dedup import drop_repeats_within

CHUNK = "_chunk"

# Rows per chunk an ordered scan aims at; keys with fewer rows stay whole.
CHUNK_ROWS = 1_000_000


@dataclass(frozen=True)
class RunningAgg:
    """One running aggregate: ``kind`` is 'sum', 'count', 'max' or 'min'."""

    name: str
    kind: str
    expr: Column


_AGG = {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min}
# How per-chunk results combine across chunks.
_CARRY = {"sum": F.sum, "count": F.sum, "max": F.max, "min": F.min}


def _combine(kind: str, carry: Column, within: Column) -> Column:
    if kind == "count":
        return F.coalesce(carry, F.lit(0)) + F.coalesce(within, F.lit(0))
    if kind == "sum":
        total = F.coalesce(carry, F.lit(0)) + F.coalesce(within, F.lit(0))
        return F.when(carry.isNull() & within.isNull(), F.lit(None)).otherwise(total)
    if kind == "max":
        return F.greatest(carry, within)
    if kind == "min":
        return F.least(carry, within)
    raise ValueError(kind)


def _key_window(keys: list[str]):
    return Window.partitionBy(*keys) if keys else Window.partitionBy()


def _join_on_chunk(rows: DataFrame, carry: DataFrame, part: list[str]) -> DataFrame:
    renamed = carry.select(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(part)],
                           *[c for c in carry.columns if c not in part])
    cond = reduce(lambda a, b: a & b,
                  [rows[c].eqNullSafe(renamed[f"_k{i}"]) for i, c in enumerate(part)])
    joined = rows.join(renamed, cond, "left")
    return joined.drop(*[f"_k{i}" for i in range(len(part))])


def _prepare(df: DataFrame, keys: list[str], chunk: Column | None,
             dedup_key: str | None) -> tuple[DataFrame, DataFrame]:
    """The input with its chunk column, before and after de-duplication."""
    if chunk is not None:
        df = df.withColumn(CHUNK, chunk)
    part = [*keys, CHUNK]
    deduped = drop_repeats_within(df, dedup_key, part) if dedup_key is not None else df
    return df, deduped


def running_aggregates(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    chunk: Column | None,
    aggs: list[RunningAgg],
    inclusive: bool = True,
    dedup_key: str | None = None,
) -> DataFrame:
    """Add one column per :class:`RunningAgg`, computed over the key's rows in
    ``order`` up to and including the row (``inclusive``) or strictly before
    it. ``dedup_key`` drops repeated deliveries inside the same shuffle.
    """
    base_cols = [c for c in df.columns if c != CHUNK]
    raw, df = _prepare(df, keys, chunk, dedup_key)
    part = [*keys, CHUNK]
    end = Window.currentRow if inclusive else -1
    w = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    rows = df.select(
        *df.columns, *[_AGG[a.kind](a.expr).over(w).alias(f"_in_{a.name}") for a in aggs]
    )
    # A maximum or minimum is the same with or without repeated copies, so its
    # chunk summary is aggregated from the raw input, partially per task,
    # instead of shuffling every row a second time.
    source = raw if all(a.kind in ("max", "min") for a in aggs) else df
    summary = source.groupBy(*part).agg(*[_AGG[a.kind](a.expr).alias(f"_tot_{a.name}") for a in aggs])
    wc = _key_window(keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        *part, *[_CARRY[a.kind](F.col(f"_tot_{a.name}")).over(wc).alias(f"_carry_{a.name}") for a in aggs]
    )
    joined = _join_on_chunk(rows, carry, part)
    return joined.select(
        *base_cols,
        *[_combine(a.kind, F.col(f"_carry_{a.name}"), F.col(f"_in_{a.name}")).alias(a.name) for a in aggs],
    )


def neighbour(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    chunk: Column | None,
    cols: list[str],
    direction: str = "previous",
    prefix: str = "prev_",
    dedup_key: str | None = None,
) -> DataFrame:
    """Add ``prefix + c`` for each of ``cols``, taken from the key's previous
    (or next) row in ``order``; null when there is none. ``order`` columns are
    ascending.
    """
    if direction not in ("previous", "next"):
        raise ValueError(direction)
    base_cols = [c for c in df.columns if c != CHUNK]
    raw, df = _prepare(df, keys, chunk, dedup_key)
    part = [*keys, CHUNK]
    shift = F.lag if direction == "previous" else F.lead
    edge = F.max_by if direction == "previous" else F.min_by
    payload = F.struct(*[F.col(c) for c in cols])
    w = Window.partitionBy(*part).orderBy(*order)
    rows = df.withColumn("_in", shift(payload, 1).over(w))
    # A chunk's first or last row is the same with or without repeated
    # copies, so the summary is aggregated from the raw input, partially per
    # task, instead of shuffling every row a second time.
    summary = raw.groupBy(*part).agg(edge(payload, F.struct(*order)).alias("_edge"))
    wc = _key_window(keys).orderBy(CHUNK)
    carry = summary.select(*part, shift(F.col("_edge"), 1).over(wc).alias("_carry"))
    joined = _join_on_chunk(rows, carry, part)
    near = F.coalesce(F.col("_in"), F.col("_carry"))
    return joined.select(*base_cols, *[near[c].alias(prefix + c) for c in cols])


def chunk_keys(
    df: DataFrame,
    keys: list[str],
    time_col: str,
    chunk_rows: int = CHUNK_ROWS,
    split_from: int | None = None,
) -> DataFrame:
    """Attach the chunk column ``_chunk``.

    A key holding at least ``split_from`` rows (default ``chunk_rows``) is cut
    into chunks of ``time_col`` whose width is the key's time span times
    ``chunk_rows`` over its row count, so a chunk holds about ``chunk_rows``
    rows whatever the data rate; every other key is one chunk and costs one
    summary row. The per-key statistics are one partial aggregate; the list
    of split keys holds at most ``rows / split_from`` keys and is broadcast.
    A join that shuffled the rows by key would bring all chunks of a busy key
    to one task, and the scan would then find them there and leave them.
    With no keys (one global order) the whole input is cut the same way.
    ``time_col`` must not decrease along the scan order.
    """
    split_from = chunk_rows if split_from is None else split_from
    us = F.unix_micros(F.col(time_col))

    def width(n, t0, t1):
        return F.greatest(F.ceil((t1 - t0 + F.lit(1)) * F.lit(float(chunk_rows)) / n), F.lit(1)).cast("long")

    def cut(w):
        # Any non-decreasing function of time gives valid chunks.
        return F.floor(us / w).cast("long")

    if not keys:
        stats = df.agg(width(F.count(F.lit(1)), F.min(us), F.max(us)).alias("_w"))
        return df.withColumn(CHUNK, F.coalesce(cut(stats.scalar()), F.lit(0).cast("long")))
    stats = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.min(us).alias("_t0"), F.max(us).alias("_t1"))
    split = stats.where(F.col("_n") >= split_from).select(
        *keys, width(F.col("_n"), F.col("_t0"), F.col("_t1")).alias("_w"))
    flagged = df.join(F.broadcast(split), on=keys, how="left")
    return flagged.withColumn(
        CHUNK, F.when(F.col("_w").isNotNull(), cut(F.col("_w"))).otherwise(F.lit(0).cast("long"))
    ).drop("_w")
