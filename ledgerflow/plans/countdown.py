"""The feedback countdown: each start value is decremented until it is no
longer positive, the step running before the test (so 0 ends at -1 after one
step and every positive start ``s`` ends at 0 after ``s`` steps).

A loop whose step is a constant decrement ends where arithmetic says it
does, so :func:`count_down` computes the end and the number of steps in
closed form - constant work per row, in generated code.
:func:`count_down_by_loop` runs the same loop step by step with the general
feedback operator, which any other step function can use; tests hold the two
equal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.dedup import drop_repeats
from ledgerflow.operators.iterate import iterate_until
from ledgerflow.sources import tables


def loop_end(start, step: int = -1):
    """``(final_value, steps)`` of ``do { v += step } while (v > 0)`` from
    ``start``, for a negative integer ``step``."""
    if step >= 0:
        raise ValueError("a countdown needs a negative step")
    k = -step
    steps = F.when(start >= 1, F.call_function("div", start - 1, F.lit(k)) + 1).otherwise(F.lit(1)).cast("long")
    return start - steps * F.lit(k), steps


def count_down(starts: DataFrame, step: int = -1) -> DataFrame:
    """``(countdown_id, start_value, final_value, steps)`` per countdown;
    repeated deliveries count once and null starts are skipped."""
    rows = drop_repeats(starts.where(F.col("start_value").isNotNull()), "countdown_id")
    final, steps = loop_end(F.col("start_value"), step)
    return rows.select("countdown_id", "start_value", final.alias("final_value"), steps.alias("steps"))


def count_down_by_loop(starts: DataFrame, step: int = -1) -> DataFrame:
    """The same result by running the loop; a start ``s`` needs at most
    ``max(s, 1)`` decrements, which bounds it."""
    rows = drop_repeats(starts.where(F.col("start_value").isNotNull()), "countdown_id")
    return iterate_until(
        rows.select("countdown_id", "start_value"),
        "start_value",
        step=lambda v: v + F.lit(step),
        feed_back=lambda v: v > 0,
        max_steps=F.col("start_value"),
    )


def countdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final value and steps of every countdown (the countdowns table)."""
    return count_down(tables.countdowns(spark, tables_dir))


COUNTDOWN_SQL = """
SELECT countdown_id, start_value,
       CASE WHEN start_value >= 1 THEN 0 ELSE start_value - 1 END AS final_value,
       CASE WHEN start_value >= 1 THEN start_value ELSE 1 END AS steps
FROM (SELECT DISTINCT countdown_id, start_value FROM countdowns) c
WHERE start_value IS NOT NULL
"""
