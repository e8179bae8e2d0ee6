"""0/1 flags that feed counts and weighted shares."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Asset classes counted as credit instruments by the shipped manifest.
CREDIT_CLASSES = ("Debêntures", "Cédula de Crédito", "CRI", "CRA", "Notas Promissórias")


def membership_flag(c: str | Column, values: Iterable[str]) -> Column:
    """1 when ``c`` equals one of ``values`` exactly, else 0; null gives 0."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isin(list(values)), F.lit(1)).otherwise(F.lit(0))


def equality_flag(c: str | Column, value: str = "S") -> Column:
    """1 when ``c`` is exactly ``value``, else 0; null gives 0."""
    c = F.col(c) if isinstance(c, str) else c
    return c.eqNullSafe(F.lit(value)).cast("int")
