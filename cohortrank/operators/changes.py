"""What a new delivery of a table changed, counting repeated lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F


def _fingerprint(columns: Sequence[str]) -> Column:
    """128 bits of a line. Nulls are marked, as Spark's hash skips them."""
    values = [c for name in columns for c in (F.col(name), F.col(name).isNull())]
    return F.struct(F.xxhash64(*values).alias("a"), F.xxhash64(F.lit(1), *values).alias("b"))


def changed_lines(old: DataFrame, new: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``columns, old_copies, new_copies`` of the distinct lines that ``old`` and ``new`` hold in different numbers.

    Lines are equal if all ``columns`` are, null equalling null. Fingerprints are counted first, so
    that only lines that changed are shuffled whole.
    """
    count = lambda df, a, b: df.select(*columns, _fingerprint(columns).alias("line"), F.lit(a).alias("old"), F.lit(b).alias("new"))
    lines = count(old, 1, 0).union(count(new, 0, 1))
    copies = lines.groupBy("line").agg(F.sum("old").alias("o"), F.sum("new").alias("n")).where("o <> n")
    found = lines.join(copies.select("line"), "line", "left_semi").groupBy(*columns)
    return found.agg(F.sum("old").alias("old_copies"), F.sum("new").alias("new_copies"))
