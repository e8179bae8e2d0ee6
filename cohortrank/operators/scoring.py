"""Cohort z-scores.

z(x) = (x - m) / (s + 1e-6), with m and s the mean and sample standard deviation of the
non-null x in the row's cohort.  z is null when x or the cohort key is null, or the
cohort has fewer than two non-null values, and exactly 0 in a constant cohort.

Statistics come from one grouped aggregate per dependency layer (all features of the
layer at once) joined back on the cohort key.  This is the same result as a window
partitioned by cohort, without putting a giant cohort into one task; the statistics
table has one row per cohort, so Spark's adaptive execution broadcasts it when its
measured size is small and falls back to a shuffle join otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from cohortrank.functions.adjust import SCORE_ADJUSTMENTS, apply_adjustments
from cohortrank.functions.numeric import nan_to_null
from cohortrank.manifest import ScoreSpec
from cohortrank.operators.joins import broadcast_if_small
from cohortrank.session import cut_lineage

EPSILON = 1e-6
SCORE_TYPES = ("zscore",)


def clean_value(df: DataFrame, c: str) -> Column:
    """The column as double, with NaN read as null."""
    dtype = df.schema[c].dataType
    col = F.col(c)
    if isinstance(dtype, (DoubleType, FloatType)):
        return nan_to_null(col).cast("double")
    return col.cast("double")


def cohort_stats(df: DataFrame, cohort: str, features: Sequence[str]) -> DataFrame:
    """Long table: one row per non-null cohort and feature with n, mean and sample std."""
    parts = []
    for f in features:
        x = clean_value(df, f)
        parts.append(
            df.where(F.col(cohort).isNotNull())
            .groupBy(cohort)
            .agg(
                F.count(x).alias("n"),
                F.avg(x).alias("mean"),
                F.stddev_samp(x).alias("std"),
            )
            .select(F.col(cohort), F.lit(f).alias("feature"), "n", "mean", F.when(F.col("n") >= 2, F.col("std")).alias("std"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _stats_wide(df: DataFrame, cohort: str, features: Sequence[str]) -> DataFrame:
    aggs = []
    for i, f in enumerate(features):
        x = clean_value(df, f)
        aggs += [
            F.count(x).alias(f"__n{i}"),
            F.avg(x).alias(f"__m{i}"),
            F.stddev_samp(x).alias(f"__s{i}"),
            F.min(x).alias(f"__lo{i}"),
            F.max(x).alias(f"__hi{i}"),
        ]
    return df.where(F.col(cohort).isNotNull()).groupBy(cohort).agg(*aggs)


def _z(x: Column, i: int) -> Column:
    n, m, s = F.col(f"__n{i}"), F.col(f"__m{i}"), F.col(f"__s{i}")
    lo, hi = F.col(f"__lo{i}"), F.col(f"__hi{i}")
    return (
        F.when(x.isNull() | n.isNull() | (n < 2), F.lit(None).cast("double"))
        .when(lo == hi, F.lit(0.0))
        .otherwise((x - m) / (s + F.lit(EPSILON)) + F.lit(0.0))
    )


def zscore_columns(df: DataFrame, cohort: str, columns: dict[str, str]) -> DataFrame:
    """Append ``out = z(feature)`` for each ``out -> feature`` in ``columns`` (one stats pass)."""
    feats = list(dict.fromkeys(columns.values()))
    if not feats:
        return df
    # One row per cohort: broadcast (after counting it), so a giant cohort is never one join task.
    stats = broadcast_if_small(_stats_wide(df, cohort, feats))
    joined = df.join(stats, on=cohort, how="left")
    idx = {f: i for i, f in enumerate(feats)}
    joined = joined.withColumns({out: _z(clean_value(df, f), idx[f]) for out, f in columns.items()})
    return joined.select(*[c for c in df.columns if c not in columns], *columns)


def check_scores(specs: Sequence[ScoreSpec]) -> None:
    seen = set()
    for s in specs:
        if s.type not in SCORE_TYPES:
            raise ValueError(f"score {s.name!r}: unknown type {s.type!r}; only {SCORE_TYPES} is supported")
        if s.name in seen:
            raise ValueError(f"score {s.name!r} is declared twice")
        seen.add(s.name)


def score_layers(specs: Sequence[ScoreSpec], columns: Sequence[str]) -> list[list[ScoreSpec]]:
    """Group scores into layers so that each comes after the scores it is built on.

    A score whose feature names another declared score depends on it; a cycle raises.
    """
    by_name = {s.name: s for s in specs}
    done: set[str] = set()
    layers: list[list[ScoreSpec]] = []
    pending = list(specs)
    while pending:
        layer = [s for s in pending if s.feature not in by_name or s.feature in done]
        if not layer:
            names = ", ".join(s.name for s in pending)
            raise ValueError(f"scores depend on each other in a cycle: {names}")
        layers.append(layer)
        done.update(s.name for s in layer)
        pending = [s for s in pending if s.name not in done]
    return layers


def score_table(df: DataFrame, specs: Sequence[ScoreSpec], cohort: str = "reference_date", materialise: bool = False) -> DataFrame:
    """Append every declared score, standardised within ``cohort``, layer by layer.

    Score adjustments (``invert``, then ``coalesce``) apply in listed order; unknown
    ones are ignored.  A score on a feature that is not a column is null everywhere,
    whatever its adjustments.  With ``materialise`` the input (a freshly aggregated
    feature table, one row per group) is written once, since the statistics and the
    join-back both read it; a stored table needs no such step.
    """
    check_scores(specs)
    out = cut_lineage(df) if materialise else df
    for layer in score_layers(specs, df.columns):
        present = {s.name: s.feature for s in layer if s.feature in out.columns}
        out = zscore_columns(out, cohort, present)
        adjusted = {}
        for s in layer:
            if s.name in present:
                adjusted[s.name] = apply_adjustments(F.col(s.name), s.adjustments, SCORE_ADJUSTMENTS, strict=False)
            else:
                adjusted[s.name] = F.lit(None).cast("double")
        out = out.withColumns(adjusted)
    return out
