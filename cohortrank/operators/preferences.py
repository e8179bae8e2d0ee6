"""Recommendations by personal weights: the best rows for every distinct set of weights.

People who weigh the scores alike get the same rows, so each distinct set of weights is ranked
once and joined back. Rows are dealt into lots; a task keeps its lot's best ``k`` rows for each
set, and only these are compared across lots.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from cohortrank.operators.overlap import rounded
from cohortrank.session import ship_with_tasks

#: Rows that one task ranks for all sets of weights.
LOT_ROWS = 20_000
#: Products worked on at a time.
BLOCK_CELLS = 1 << 21


def best_for_weights(scored: DataFrame, scores: Sequence[str], weights: Sequence[Sequence[int]], scope: str, ids: Sequence[str], k: int) -> DataFrame:
    """``weights, <scope>, place, <ids>, total``: the ``k`` rows of each scope with the largest weighted total, for each set of weights.

    ``weights`` is a list of distinct sets and goes to every task, so its length must be bounded.
    Missing scores count 0. Totals are rounded to nine places; equal ones are ordered by ``ids``.
    """
    ship_with_tasks(sys.modules[__name__], sys.modules[rounded.__module__])
    table = np.array(weights, float).reshape(-1, len(scores))
    keys = [scope, *ids]

    def rank(rows: pa.Table) -> pa.Table:
        rows = rows.take(pc.sort_indices(rows, sort_keys=[(c, "ascending") for c in ids], null_placement="at_start")).combine_chunks()
        values = [np.asarray(rows.column(c)) for c in scores]
        who, which, totals = [], [], []
        step = max(1, BLOCK_CELLS // len(rows))
        for first in range(0, len(table), step):
            part = table[first : first + step]
            total = np.zeros((len(part), len(rows)))
            for j, v in enumerate(values):
                total += part[:, j : j + 1] * v
            total = rounded(total)
            last = min(k, len(rows))
            bar = -np.partition(-total, last - 1, axis=1)[:, last - 1 : last]
            a, b = np.nonzero(total >= bar)
            order = np.lexsort((b, -total[a, b], a))
            a, b = a[order], b[order]
            keep = np.arange(len(a)) - np.searchsorted(a, a) < k
            who.append(a[keep] + first)
            which.append(b[keep])
            totals.append(total[a[keep], b[keep]])
        at = pa.array(np.concatenate(which))
        return pa.table([pa.array(np.concatenate(who)), *(rows.column(c).take(at) for c in keys), pa.array(np.concatenate(totals))], ["set", *keys, "total"])

    filled = scored.select(*keys, *[F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0)).alias(c) for c in scores])
    lots = scored.count() // LOT_ROWS + 1
    types = ", ".join(f"`{c}` {scored.schema[c].dataType.simpleString()}" for c in keys)
    dealt = filled.withColumn("lot", F.pmod(F.xxhash64(*ids), F.lit(lots)))
    found = dealt.groupBy(scope, "lot").applyInArrow(rank, f"set bigint, {types}, total double") if len(table) else scored.sparkSession.createDataFrame([], f"set bigint, {types}, total double")
    best = Window.partitionBy("set", scope).orderBy(F.desc("total"), *ids)
    placed = found.withColumn("place", F.row_number().over(best).cast("bigint")).where(F.col("place") <= k)
    sets = scored.sparkSession.createDataFrame([(i, [int(x) for x in w]) for i, w in enumerate(weights)], "set bigint, weights array<bigint>")
    return placed.join(sets, "set").select("weights", scope, "place", *ids, "total")
