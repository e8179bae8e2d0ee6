"""Order statistics that never put a whole table, or a whole group, into one task.

A bare ``Window.orderBy`` runs in a single partition, and ``Window.partitionBy(cohort)``
puts a giant cohort into one task.  These operators instead range-partition the
*distinct* values (duplicates are folded by a partial aggregate first, so a value held
by a third of all rows costs one row per task), compute running totals inside each
range partition, and add the totals of earlier partitions.  Only one small row per
(partition, group) is combined across partitions.

The same steps run at every size; only the join of ranks back to their rows is a
broadcast when the counted ranks number at most ``local_limit``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortrank.operators.joins import broadcast_if_small, null_safe_join
from cohortrank.session import cut_lineage, shuffle_partitions

# Rank tables up to this count of rows are broadcast.
LOCAL_LIMIT = 200_000
# Salting of the rank join-back: values held by more rows than this (and than a share
# of the table) are split over SALTS tasks.
HOT_MIN_ROWS = 10_000
SALTS = 32


def _order(c: str, descending: bool) -> Column:
    return F.col(c).desc() if descending else F.col(c).asc()


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    weight_col: str,
    out: str,
    descending: bool = False,
) -> DataFrame:
    """Add ``out`` = sum of ``weight_col`` over rows of the same ``keys`` ordered at or before each row.

    ``(keys, order_col)`` must be unique in ``df`` and ``order_col`` non-null.
    """
    keys = list(keys)
    spark = df.sparkSession
    parts = max(2, shuffle_partitions(spark))
    ranged = df.repartitionByRange(
        parts, *[F.col(k).asc_nulls_first() for k in keys], _order(order_col, descending)
    ).withColumn("__pid", F.spark_partition_id())
    # Partition ids must be the same for every consumer below: materialise them once.
    ranged = cut_lineage(ranged)
    local_w = (
        Window.partitionBy("__pid", *keys)
        .orderBy(_order(order_col, descending))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = ranged.withColumn("__local", F.sum(weight_col).over(local_w))
    per_part = ranged.groupBy("__pid", *keys).agg(F.sum(weight_col).alias("__pt"))
    before = Window.partitionBy(*keys).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.withColumn("__off", F.coalesce(F.sum("__pt").over(before), F.lit(0))).drop("__pt")
    joined = null_safe_join(local, offsets, ["__pid", *keys], "inner")
    return joined.withColumn(out, F.col("__off") + F.col("__local")).drop("__pid", "__local", "__off")


def dense_rank_desc(
    df: DataFrame,
    score: str,
    out: str,
    partition_by: Sequence[str] = (),
    local_limit: int = LOCAL_LIMIT,
) -> DataFrame:
    """Add ``out`` = 1 + number of distinct non-null ``score`` values greater than the row's.

    Counted over the whole table, or within ``partition_by``; null scores rank 0.  Ties
    need exact equality (-0.0 equals 0.0, as Spark normalises grouping and join keys).
    Ranks are joined back on the score value, so ``df`` should be materialised (or be
    deterministic to the last bit) when its score comes from an aggregate.
    """
    return dense_rank_desc_many(df, {out: score}, partition_by, local_limit)


def dense_rank_desc_many(
    df: DataFrame,
    scores: dict[str, str],
    partition_by: Sequence[str] = (),
    local_limit: int = LOCAL_LIMIT,
) -> DataFrame:
    """:func:`dense_rank_desc` for several score columns at once (``out -> score``).

    The distinct values of all scores, with the number of rows holding each, are stacked
    as (score name, keys, value) and ranked in one distributed pass; each rank is then
    joined back on its own score column.  Up to ``local_limit`` distinct values the rank
    table is broadcast.  Beyond it the join is a shuffle join, and values held by more
    than a bounded share of the rows (at most a few per shuffle partition, so a short
    list) are salted: their rows are spread over ``SALTS`` join tasks and their rank rows
    replicated once per salt, so a value held by a third of the table is not one task.
    """
    keys = list(partition_by)
    if not scores:
        return df
    spark = df.sparkSession
    stacked = None
    for out, score in scores.items():
        part = df.where(F.col(score).isNotNull()).select(F.lit(out).alias("__name"), *keys, F.col(score).alias("__v"))
        stacked = part if stacked is None else stacked.unionByName(part)
    counted = stacked.groupBy("__name", *keys, "__v").agg(F.count("*").alias("__rows"))
    values = cut_lineage(counted.withColumn("__one", F.lit(1).cast("long")))
    n_values = values.count()
    ranks = running_total(values, ["__name", *keys], "__v", "__one", "__rank", descending=True).drop("__one")
    small = n_values <= local_limit
    if not small:
        ranks = cut_lineage(ranks)
        parts = max(1, shuffle_partitions(spark))
        total = ranks.agg(F.sum("__rows")).first()[0] or 0
        threshold = max(HOT_MIN_ROWS, total // (4 * parts))
        salts = min(SALTS, parts)
        hot = ranks.where(F.col("__rows") > threshold).select("__name", *keys, "__v")
        ranks = ranks.withColumn(
            "__salt", F.explode(F.sequence(F.lit(0), F.when(F.col("__rows") > threshold, F.lit(salts - 1)).otherwise(F.lit(0))))
        )
    out_df = df
    for out, score in scores.items():
        one = ranks.where(F.col("__name") == out).drop("__name", "__rows")
        if small:
            one = F.broadcast(one)
        renamed = one.withColumnRenamed("__v", f"__v_{out}").withColumnRenamed("__rank", out)
        cond = F.col(score) == renamed[f"__v_{out}"]
        for k in keys:
            renamed = renamed.withColumnRenamed(k, f"__k_{k}")
            cond = cond & out_df[k].eqNullSafe(renamed[f"__k_{k}"])
        drop = [f"__v_{out}", *[f"__k_{k}" for k in keys]]
        if not small:
            # Hot values of this score: at most 4 * partitions of them, so the list is broadcast.
            hot_one = F.broadcast(
                hot.where(F.col("__name") == out).drop("__name").withColumnRenamed("__v", "__hv").withColumn("__hot", F.lit(True))
            )
            hot_cond = F.col(score) == hot_one["__hv"]
            for k in keys:
                hot_one = hot_one.withColumnRenamed(k, f"__h_{k}")
                hot_cond = hot_cond & out_df[k].eqNullSafe(hot_one[f"__h_{k}"])
            flagged = out_df.join(hot_one, hot_cond, "left").drop("__hv", *[f"__h_{k}" for k in keys])
            out_df = flagged.withColumn(
                "__row_salt", F.when(F.col("__hot"), (F.rand(17) * salts).cast("int")).otherwise(F.lit(0))
            ).drop("__hot")
            renamed = renamed.withColumnRenamed("__salt", "__r_salt")
            cond = cond & (out_df["__row_salt"] == renamed["__r_salt"])
            drop += ["__row_salt", "__r_salt"]
        out_df = out_df.join(renamed, cond, "left").drop(*drop)
        out_df = out_df.withColumn(out, F.coalesce(F.col(out), F.lit(0)).cast("long"))
    return out_df


def exact_median(df: DataFrame, keys: Sequence[str], value: str, out: str) -> DataFrame:
    """One row per group of ``keys`` with the median of its non-null ``value`` (mean of the two middle ones).

    Values are first folded to (group, value, multiplicity), so repeated values and a
    hot group cost one row per task; positions are then found from running totals.
    Groups with no non-null value get no row.
    """
    keys = list(keys)
    counted = (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(F.count("*").alias("__cnt"))
    )
    totals = broadcast_if_small(counted.groupBy(*keys).agg(F.sum("__cnt").alias("__n")))
    cum = running_total(counted, keys, value, "__cnt", "__cum")
    cum = null_safe_join(cum, totals, keys, "inner")
    lo = F.floor((F.col("__n") + 1) / 2)
    hi = F.floor(F.col("__n") / 2) + 1
    start = F.col("__cum") - F.col("__cnt") + 1
    at_lo = (start <= lo) & (lo <= F.col("__cum"))
    at_hi = (start <= hi) & (hi <= F.col("__cum"))
    picked = cum.where(at_lo | at_hi).select(
        *keys,
        F.when(at_lo, F.col(value)).alias("__lo"),
        F.when(at_hi, F.col(value)).alias("__hi"),
    )
    return picked.groupBy(*keys).agg(((F.max("__lo") + F.max("__hi")) / 2).alias(out))


def approx_percentile_position(df: DataFrame, score: str, out: str, levels: int = 400, accuracy: int = 100_000) -> DataFrame:
    """Add ``out`` ~ (number of non-null scores strictly below the row's) / (number of non-null scores).

    A mergeable quantile sketch (``percentile_approx``) gives ``levels - 1`` cut points;
    each row's position is the midpoint of the cut interval it falls in.  The absolute
    error is at most 1 / (2 * levels) + 1 / accuracy.  The cut points are a fixed-size
    array, so equal scores always get equal positions.
    """
    qs = [i / levels for i in range(1, levels)]
    # A fixed-size summary (levels - 1 numbers), whatever the table size.
    row = df.where(F.col(score).isNotNull()).agg(F.percentile_approx(score, qs, accuracy).alias("cuts")).first()
    cut_points = list(row["cuts"] or []) if row is not None else []
    if not cut_points:
        return df.withColumn(out, F.lit(None).cast("double"))
    cuts = F.array(*[F.lit(float(v)) for v in cut_points])
    below = F.size(F.filter(cuts, lambda t: t < F.col(score)))
    pos = (below.cast("double") * 2 + 1) / (2 * levels)
    return df.withColumn(out, F.when(F.col(score).isNotNull(), pos))
