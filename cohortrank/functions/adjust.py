"""Adjustments: column transforms applied to a finished feature or score, in listed order."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortrank.functions.numeric import plus_zero

Adjustment = Callable[[Column], Column]


def adjust_clip(x: Column) -> Column:
    """Clamp to [0, 1]; null stays null, -inf gives 0, +inf gives 1, -0.0 gives 0."""
    return F.when(x < 0, F.lit(0.0)).when(x > 1, F.lit(1.0)).otherwise(plus_zero(x.cast("double")))


def adjust_log(x: Column) -> Column:
    """ln(1 + x); null when x is null or at most -1 (no -inf or NaN)."""
    x = x.cast("double")
    return F.when(x > -1, F.log1p(x))


def adjust_coalesce(x: Column) -> Column:
    """Missing value to 0."""
    return plus_zero(F.coalesce(x.cast("double"), F.lit(0.0)))


def score_invert(x: Column) -> Column:
    """Negate a score, so that more of a risk feature scores worse."""
    return -x


def score_coalesce(x: Column) -> Column:
    """Missing score to 0."""
    return F.coalesce(x, F.lit(0.0))


FEATURE_ADJUSTMENTS: dict[str, Adjustment] = {
    "clip": adjust_clip,
    "log": adjust_log,
    "coalesce": adjust_coalesce,
}

SCORE_ADJUSTMENTS: dict[str, Adjustment] = {
    "invert": score_invert,
    "coalesce": score_coalesce,
}


def apply_adjustments(
    x: Column,
    names: Iterable[str],
    registry: Mapping[str, Adjustment] = FEATURE_ADJUSTMENTS,
    strict: bool = True,
) -> Column:
    """Apply the named adjustments left to right; unknown names raise unless ``strict`` is off."""
    for name in names:
        fn = registry.get(name)
        if fn is None:
            if strict:
                raise ValueError(f"unknown adjustment {name!r}; known: {sorted(registry)}")
            continue
        x = fn(x)
    return x
