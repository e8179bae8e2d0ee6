"""Guarded ratios over aggregated sums.

ANSI division throws on a zero denominator and ``try_divide`` would hide the sign of
the numerator, so the zero-total cases are spelled out.  A share with a zero total
is undefined (null) for a zero numerator and +/- infinity otherwise; the ``clip``
adjustment then turns those into 1 and 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INF = float("inf")
#: A total this small beside the sum of its parts' sizes is what rounding leaves of parts that cancel out.
ROUNDING = 1e-12


def settled_total(values: Column) -> Column:
    """The sum of ``values``, exactly 0 where they cancel out up to rounding."""
    total = F.sum(values)
    return F.when(F.abs(total) <= F.sum(F.abs(values)) * ROUNDING, F.lit(0.0)).otherwise(total)


def weighted_share(part: Column, total: Column) -> Column:
    """``part / total``; for a zero total: null, +inf or -inf by the sign of ``part``."""
    return (
        F.when(total != 0, part / total)
        .when(part > 0, F.lit(_INF))
        .when(part < 0, F.lit(-_INF))
    )


def concentration_index(sum_sq: Column, total: Column) -> Column:
    """Herfindahl-Hirschman index from the sum of squared parts and their total.

    sum_i (p_i / T)^2 = (sum_i p_i^2) / T / T, divided twice as T^2 may be too small for a double.  With T = 0 it is 0 when every part is 0
    and +inf otherwise (parts that cancel out).
    """
    return (
        F.when(total != 0, sum_sq / total / total)
        .when(sum_sq == 0, F.lit(0.0))
        .otherwise(F.lit(_INF))
    )
