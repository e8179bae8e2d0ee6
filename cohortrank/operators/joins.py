"""Join helpers that keep null keys and name their columns once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortrank.session import cut_lineage


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null matches null; the key columns appear once, from the left."""
    keys = list(keys)
    if not keys:
        raise ValueError("a join needs at least one key")
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = c if cond is None else cond & c
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"__r_{k}" for k in keys])


# Small sides up to this many rows (a measured count) are broadcast.
BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` materialised once and hinted for broadcast when it has at most ``max_rows`` rows.

    Beyond the bound it is returned un-hinted, so the join shuffles both sides (and
    adaptive execution may still split a skewed partition).
    """
    df = cut_lineage(df)
    return F.broadcast(df) if df.count() <= max_rows else df
