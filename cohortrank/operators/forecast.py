"""Walk-forward forecasts: each month is predicted by a model fitted on the months before it.

The model is a ridge regression. What it needs from a month are sums of products of its
features, so one grouped aggregation yields the sums of all months, and adding them up month
by month gives the model of every month without reading the rows again.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, functions as F

#: Weight of the pull towards 0 on each coefficient but the constant, in rows.
RIDGE = 25.0


def walk_forward_models(rows: DataFrame, month: str, features: Sequence[str], target: str, ridge: float = RIDGE) -> list[tuple[str, list[float]]]:
    """``month, coefficients`` for every month of ``rows``, fitted on the rows of earlier months that have a target.

    The constant comes first. Months without earlier targets get a model that predicts 0.
    """
    columns = [F.lit(1.0), *[F.col(c) for c in features]]
    known = F.col(target).isNotNull()
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    sums = [F.sum(F.when(known, columns[i] * columns[j])) for i, j in pairs] + [F.sum(c * F.col(target)) for c in columns]
    # One row per month, of a few dozen numbers.
    months = rows.groupBy(month).agg(*[F.coalesce(s, F.lit(0.0)).alias(f"s{i}") for i, s in enumerate(sums)]).orderBy(month).collect()
    n = len(columns)
    square, product = np.zeros((n, n)), np.zeros(n)
    pull = np.diag([1e-9, *[ridge] * (n - 1)])
    models = []
    for row in months:
        models.append((row[0], np.linalg.solve(square + pull, product).tolist()))
        for (i, j), s in zip(pairs, row[1:]):
            square[i, j] += s
            square[j, i] = square[i, j]
        product += np.array(row[1 + len(pairs) :])
    return models


def forecasts(rows: DataFrame, model: DataFrame, month: str, features: Sequence[str], out: str) -> DataFrame:
    """``rows`` with ``out``, the forecast of the month's model in ``model(month, coefficients)``; null without one."""
    value = F.col("coefficients")[0]
    for i, c in enumerate(features):
        value = value + F.col("coefficients")[i + 1] * F.col(c)
    # One row per month.
    return rows.join(F.broadcast(model), month, "left").withColumn(out, value).drop("coefficients")
