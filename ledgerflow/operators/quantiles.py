"""Quantiles with a bound on the relative error of the value.

Rank-based sketches (such as ``percentile_approx``) bound the error in rank,
which says nothing about the value when data is dense. Here every value is
put in a logarithmic bucket: bucket ``i`` of a sign holds magnitudes in
``(g^(i-1), g^i]`` with ``g = (1 + a) / (1 - a)``, and its representative
``2 g^i / (g + 1)`` is within relative error ``a`` of every value in it (the
idea of the DDSketch paper, Masson et al., VLDB 2019). Zero is its own bucket.

The plan is a histogram - a partial aggregate per task, then one row per
(group, bucket) - and a running count over each group's buckets. A group
holds at most a few thousand buckets whatever its size, so neither a large
group nor a hot key lands whole in one task.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def relative_quantiles(
    df: DataFrame,
    group: list[str],
    value: Column,
    quantiles: dict[str, float],
    rel_err: float = 0.002,
    count_name: str = "n",
) -> DataFrame:
    """One row per group: ``count_name`` (exact count of non-null values) and
    one column per named quantile. The q-quantile is the value of ascending
    rank ``ceil(q * n)`` (at least 1), returned within ``rel_err``."""
    gamma = (1 + rel_err) / (1 - rel_err)
    log_gamma = math.log(gamma)
    v = F.col("_v")
    sign = F.signum(v).cast("int")
    idx = F.when(v == 0, F.lit(0)).otherwise(F.ceil(F.log(F.abs(v)) / F.lit(log_gamma))).cast("long")
    hist = (
        df.select(*group, value.alias("_v"))
        .where(F.col("_v").isNotNull() & ~F.isnan("_v"))
        .select(*group, sign.alias("_sign"), idx.alias("_idx"))
        .groupBy(*group, "_sign", "_idx")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    order = F.struct(F.col("_sign"), (F.col("_sign") * F.col("_idx")).alias("_o"))
    w_all = Window.partitionBy(*group)
    w_run = Window.partitionBy(*group).orderBy("_sign", F.col("_sign") * F.col("_idx")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    rep = F.col("_sign") * F.lit(2.0) * F.pow(F.lit(gamma), F.col("_idx")) / F.lit(gamma + 1)
    ranked = hist.select(
        *group, "_sign", "_idx", order.alias("_ord"), rep.alias("_rep"),
        F.sum("_c").over(w_all).alias("_n"), F.sum("_c").over(w_run).alias("_cum"),
    )
    aggs = [F.first("_n").alias(count_name)]
    for name, q in quantiles.items():
        k = F.greatest(F.ceil(F.col("_n") * F.lit(Decimal(str(q)))), F.lit(1))
        hit = F.col("_cum") >= k
        aggs.append(F.min_by(F.when(hit, F.col("_rep")), F.when(hit, F.col("_ord"))).alias(name))
    return ranked.groupBy(*group).agg(*aggs)
