"""Splitting comma-separated lines the way Java's ``String.split`` does.

``"a,,b,,".split(",")`` keeps leading and inner empty tokens, drops the
trailing ones, gives one empty token for an empty line and none for a line of
only delimiters. Spark's ``split`` keeps trailing empties, so they are cut
first with ``rtrim``. Nothing is trimmed, case-folded or normalised: a
trailing carriage return stays in the last token.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_tokens(line: Column | str, delimiter: str = ",") -> Column:
    """Array of tokens; null for a null line, empty for a line of delimiters only."""
    if len(delimiter) != 1:
        raise ValueError("delimiter must be one character")
    line = _col(line)
    kept = F.rtrim(line, F.lit(delimiter))
    return (
        F.when(line.isNull(), F.lit(None).cast("array<string>"))
        .when((F.length(line) > 0) & (F.length(kept) == 0), F.array().cast("array<string>"))
        .otherwise(F.split(kept, re.escape(delimiter)))
    )
