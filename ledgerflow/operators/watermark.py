"""Periodic watermarks computed in batch.

A stream that refreshes its watermark once per period (say once per second
of arrival time) sets it to the largest event time seen *before* that
period, less a delay. In batch the same value comes from a two-step plan:

1. the largest event time per period - a partial aggregate, so rows are
   never shuffled, only one row per period and task;
2. a running maximum over earlier periods, on the per-period summary only.
   That summary grows with the time span (one row per second of arrival),
   not with the number of rows.

Rows (or per-period partial aggregates of rows) then pick up their period's
watermark by a join on the period.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.time import MICROS_PER_SECOND, floor_div, floor_time

PERIOD = "period_start"


def period_of(arrival: Column | str, period_micros: int = MICROS_PER_SECOND) -> Column:
    """The refresh period (arrival time floored to ``period_micros``) a row belongs to."""
    return floor_time(arrival, period_micros)


def period_watermarks(
    df: DataFrame,
    event_col: str,
    arrival_col: str,
    delay_micros: int,
    period_micros: int = MICROS_PER_SECOND,
    tick_millis: int | None = None,
) -> DataFrame:
    """One row per period holding rows: ``period_start``, ``max_event`` (the
    largest event time within the period), ``watermark`` (largest event time of
    all earlier periods minus the delay; null for the first period) and, when
    ``tick_millis`` is given, ``tick`` = floor(that largest time in ms / tick)."""
    per = df.groupBy(period_of(arrival_col, period_micros).alias(PERIOD)).agg(
        F.max(F.unix_micros(event_col)).alias("_max_us")
    )
    earlier = Window.orderBy(PERIOD).rowsBetween(Window.unboundedPreceding, -1)
    prior = F.max("_max_us").over(earlier)
    cols = [
        PERIOD,
        F.timestamp_micros("_max_us").alias("max_event"),
        F.timestamp_micros(prior - F.lit(delay_micros)).alias("watermark"),
    ]
    if tick_millis is not None:
        cols.append(floor_div(floor_div(prior, 1000), tick_millis).alias("tick"))
    return per.select(*cols)


def combined_watermarks(df: DataFrame, emitter: str, event_col: str, arrival_col: str, delay_micros: int,
                        idle_seconds: int) -> DataFrame:
    """The watermark over many emitters: the slowest active one sets it.

    An emitter's progress is the largest event time of its earlier periods
    (seconds of arrival). It is active for ``idle_seconds`` after a row, so one that falls
    silent holds nothing back for longer. The watermark is the smallest progress of
    the active emitters less the delay, and never falls.

    An emitter's progress holds from one of its rows to the next. That span is
    cut into blocks of 1, 2, 4, ... aligned seconds, each block keeps the
    slowest emitter and their number, and a period looks at the few blocks
    that hold it. So neither many emitters nor a busy one meet in one task.

    One row per period holding a row: ``period_start``, ``watermark`` (null until an
    emitter was active), ``n_active`` and ``slowest`` (ties to the smaller id).
    """
    second = floor_div(F.unix_micros(arrival_col), MICROS_PER_SECOND)
    seen = df.groupBy(emitter, second.alias("s")).agg(F.max(F.unix_micros(event_col)).alias("us"))
    of_emitter = Window.partitionBy(emitter).orderBy("s")
    progress = F.max("us").over(of_emitter.rowsBetween(Window.unboundedPreceding, 0))
    last = F.least(F.lead("s").over(of_emitter), F.col("s") + idle_seconds)
    spans = seen.select(F.struct(progress.alias("us"), F.col(emitter).alias("id")).alias("who"),
                        (F.col("s") + 1).alias("a"), last.alias("b"))

    levels = F.sequence(F.lit(0), F.lit(idle_seconds.bit_length()))

    def inside(k: Column) -> tuple[Column, Column]:
        """First and last block of level ``k`` that lie within the span."""
        size = F.call_function("shiftleft", F.lit(1).cast("long"), k)
        return (F.call_function("shiftright", F.col("a") + size - 1, k), F.call_function("shiftright", F.col("b") + 1, k) - 1)

    def blocks(k: Column) -> Column:
        """The blocks of level ``k`` within the span whose parent sticks out of it: an end of the level's blocks."""
        first, end = inside(k)
        above, top = inside(k + 1)
        out = F.filter(F.array_distinct(F.array(first, end)), lambda x: (first <= end) & ~F.call_function(
            "shiftright", x, F.lit(1)).between(above, top))
        return F.transform(out, lambda x: F.struct(k.alias("level"), x.alias("block")))

    held = spans.select("who", F.inline(F.flatten(F.transform(levels, blocks)))).groupBy("level", "block").agg(
        F.min("who").alias("who"), F.count(F.lit(1)).alias("n"))
    periods = seen.select("s").distinct().select("s", F.explode(levels).alias("level"))
    periods = periods.withColumn("block", F.call_function("shiftright", "s", F.col("level")))
    found = periods.join(held, ["level", "block"], "left").groupBy("s").agg(
        F.min("who").alias("who"), F.coalesce(F.sum("n"), F.lit(0)).alias("n_active"))
    so_far = F.max("who.us").over(Window.orderBy("s").rowsBetween(Window.unboundedPreceding, 0))
    return found.select(
        F.timestamp_seconds("s").alias(PERIOD), F.timestamp_micros(so_far - delay_micros).alias("watermark"),
        "n_active", F.col("who.id").alias("slowest"))
