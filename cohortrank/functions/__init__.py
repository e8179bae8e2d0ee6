"""Column expressions shared by every job: coercion, flags, guarded shares, adjustments."""

from cohortrank.functions.numeric import NUMBER_PATTERN, nan_to_null, num, plus_zero
from cohortrank.functions.flags import equality_flag, membership_flag
from cohortrank.functions.shares import concentration_index, weighted_share
from cohortrank.functions.adjust import (
    FEATURE_ADJUSTMENTS,
    SCORE_ADJUSTMENTS,
    adjust_clip,
    adjust_coalesce,
    adjust_log,
    apply_adjustments,
)

__all__ = [
    "NUMBER_PATTERN",
    "num",
    "nan_to_null",
    "plus_zero",
    "membership_flag",
    "equality_flag",
    "weighted_share",
    "concentration_index",
    "FEATURE_ADJUSTMENTS",
    "SCORE_ADJUSTMENTS",
    "adjust_clip",
    "adjust_log",
    "adjust_coalesce",
    "apply_adjustments",
]
