"""A filter that keeps rows which a later join would drop out of its shuffle."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Size of the bitmap, 4 MB whatever the number of values.
FILTER_BITS = 1 << 25


def member_filter(values: DataFrame, column: str = "id") -> Column:
    """Condition on ``column`` that holds for all its values in ``values`` and, while they are few, for few others.

    The filter is a bitmap of fixed size, so it may be broadcast whatever the number of values.
    """
    place = F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))
    bits = values.select(F.floor(place / 64).cast("int").alias("word"), F.lit(1).cast("long").alias("one"),
                         (place % 64).cast("int").alias("bit"))
    bits = bits.groupBy("word").agg(F.bit_or(F.call_function("shiftleft", "one", "bit")).alias("bits")).toArrow()
    words = np.zeros(FILTER_BITS // 64, np.int64)
    words[bits["word"].to_numpy()] = bits["bits"].to_numpy()
    shared = values.sparkSession.sparkContext.broadcast(words.view(np.uint64))

    @F.arrow_udf("boolean")
    def may_hold(place: pa.Array) -> pa.Array:
        at = place.to_numpy()
        return pa.array((shared.value[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).astype(bool))

    # Spark copies a deterministic filter to the other side of a join, where it only costs time.
    return may_hold.asNondeterministic()(place)
