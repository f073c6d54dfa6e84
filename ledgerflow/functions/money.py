"""Exact money sums over double amounts.

Amounts carry at most two decimals but arrive as doubles, and adding doubles
drifts away from the cent. Sums are therefore taken in ``decimal(38, 2)`` and
turned back into double at the end. The result follows the rules of a plain
SQL sum with one addition for NaN:

- null amounts are skipped; a group with no non-null amount sums to null;
- a NaN amount makes the whole sum NaN (a decimal has no NaN, so a NaN is
  tracked beside the decimal sum and re-applied).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CENTS = "decimal(38,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents(amount: Column | str) -> Column:
    """The amount as an exact decimal; null for null and NaN."""
    a = _col(amount)
    return F.when(~F.isnan(a), a.cast(CENTS))


def is_nan(amount: Column | str) -> Column:
    """1 for NaN, 0 otherwise (null stays 0 so that max() works as an 'any')."""
    return F.when(F.isnan(_col(amount)), F.lit(1)).otherwise(F.lit(0))


def money_parts(amount: Column | str, prefix: str = "m") -> list[Column]:
    """Aggregate expressions whose results :func:`money_total` combines."""
    return [
        F.sum(cents(amount)).alias(f"{prefix}_cents"),
        F.max(is_nan(amount)).alias(f"{prefix}_nan"),
    ]


def money_total(prefix: str = "m") -> Column:
    """Combine the outputs of :func:`money_parts` into a double total."""
    return (
        F.when(F.col(f"{prefix}_nan") == 1, F.lit(float("nan")))
        .otherwise(F.col(f"{prefix}_cents").cast("double"))
    )


def money_sum(amount: Column | str) -> Column:
    """A single aggregate expression with the rules above."""
    return F.when(F.max(is_nan(amount)) == 1, F.lit(float("nan"))).otherwise(
        F.sum(cents(amount)).cast("double")
    )
