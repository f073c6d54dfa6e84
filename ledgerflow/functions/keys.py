"""Computed keys and small scalar helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parity_key(value: Column | str) -> Column:
    """``value % 2`` keeping the dividend's sign: 1, 0 or -1 (-3 gives -1).

    This is the remainder, not ``pmod``; a negative odd value forms its own key.
    """
    return (_col(value) % F.lit(2)).cast("int")


def null_default(x: Column | str, default) -> Column:
    """``x == null ? default : x``."""
    return F.coalesce(_col(x), F.lit(default))


def is_marker(value: Column | str, markers=(9, 10)) -> Column:
    """Whether a value is one of the marker values (9 and 10 by default)."""
    return _col(value).isin(list(markers))
