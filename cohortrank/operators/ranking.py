"""Investor-profile scores and ranks.

A profile is an ordered list of (score column, weight).  Its score is the weighted sum
added left to right over the metrics that exist as columns (names match exactly);
one null metric makes the profile score null.  A profile with no matching metric
scores 0 on every row.  Its rank is a dense rank, best first, over the whole table
(or within ``partition_by``), with null scores ranked 0.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortrank.manifest import ProfileSpec
from cohortrank.operators.ordinal import dense_rank_desc_many
from cohortrank.session import cut_lineage


def weighted_score(df: DataFrame, weights: Sequence[tuple[str, float]], normalize: bool = False) -> Column:
    """Σ weight × metric, added left to right, over the metrics that are columns of ``df``."""
    present = [(m, w) for m, w in weights if m in df.columns]
    if not present:
        return F.lit(0.0)
    if normalize:
        total = sum(w for _, w in weights)
        if total == 0:
            raise ValueError("profile weights add up to 0 and cannot be normalised")
        present = [(m, w / total) for m, w in present]
    expr: Column | None = None
    for m, w in present:
        term = F.col(m).cast("double") * F.lit(float(w))
        expr = term if expr is None else expr + term
    return expr


def profile_layers(profiles: Sequence[ProfileSpec]) -> list[list[ProfileSpec]]:
    """Order profiles so that one built on another's ``score_``/``rank_`` column comes later."""
    produced = {}
    for p in profiles:
        produced[f"score_{p.name}"] = p.name
        produced[f"rank_{p.name}"] = p.name
    deps = {p.name: {produced[m] for m, _ in p.weights if m in produced} - {p.name} for p in profiles}
    for p in profiles:
        if any(produced.get(m) == p.name for m, _ in p.weights):
            raise ValueError(f"profile {p.name!r} uses its own score or rank")
    done: set[str] = set()
    layers = []
    pending = list(profiles)
    while pending:
        layer = [p for p in pending if deps[p.name] <= done]
        if not layer:
            raise ValueError("profiles depend on each other in a cycle: " + ", ".join(p.name for p in pending))
        layers.append(layer)
        done.update(p.name for p in layer)
        pending = [p for p in pending if p.name not in done]
    return layers


def profile_ranking(
    df: DataFrame,
    profiles: Sequence[ProfileSpec],
    partition_by: Sequence[str] = (),
    normalize: bool = False,
    fill_missing: bool = False,
    round_places: int | None = None,
) -> DataFrame:
    """Append ``score_<p>`` and ``rank_<p>`` for every profile, in declaration order.

    ``fill_missing`` first sets every null score column used by a profile to 0.
    ``round_places`` rounds each profile score (half away from zero) before ranking so
    that sums equal up to float noise tie.
    """
    if not profiles:
        raise ValueError("the profile section is empty")
    out = df
    if fill_missing:
        used = {m for p in profiles for m, _ in p.weights if m in df.columns}
        out = fill_missing_scores(out, sorted(used))
    for layer in profile_layers(profiles):
        scores = {}
        for p in layer:
            s = weighted_score(out, p.weights, normalize)
            if round_places is not None:
                s = F.round(s, round_places) + F.lit(0.0)
            scores[f"score_{p.name}"] = s
        # Fix the score bits once: ranks are joined back on the exact score value, and a
        # recomputed upstream aggregate may differ in its last bits.
        out = cut_lineage(out.withColumns(scores))
        out = dense_rank_desc_many(out, {f"rank_{p.name}": f"score_{p.name}" for p in layer}, partition_by)
    order = list(df.columns)
    for p in profiles:
        order += [f"score_{p.name}", f"rank_{p.name}"]
    return out.select(*order)


def fill_missing_scores(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Every null in the given score columns (default: names containing 'score') becomes 0."""
    cols = list(columns) if columns is not None else [c for c in df.columns if "score" in c]
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(0.0)) for c in cols})


def select_report_columns(df: DataFrame, keys: Sequence[str], pattern: str = "score|rank") -> DataFrame:
    """Keys, then in table order every other column whose name contains ``score`` or ``rank``."""
    rx = re.compile(pattern)
    keep = [c for c in df.columns if c not in keys and rx.search(c)]
    return df.select(*keys, *keep)


def top_k(df: DataFrame, rank_col: str, keys: Sequence[str], k: int) -> DataFrame:
    """The ``k`` best-ranked rows (rank 0, unranked, excluded), ties broken by the keys."""
    order = [F.col(rank_col).asc()] + [F.col(c).asc_nulls_first() for c in keys]
    return df.where(F.col(rank_col) > 0).orderBy(*order).limit(k)
