"""Look-through credit exposure of funds of funds.

A fund's look-through credit value is its own credit positions plus, for every
position in another fund filed in the same month, the position value times that
fund's look-through credit share.  Shares are found by fixed-point iteration:
start from the direct shares, propagate one hop per iteration along the
holding edges (a join and a grouped sum), and stop when no share moves by more than
``tolerance``.  Each iteration's shares are written, so the plan does not grow with the
number of hops.

Funds that hold each other with borrowed money may never settle.  When the largest move has
not fallen for ``PATIENCE`` hops, the funds that still move, and only they, get no share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortrank.functions.adjust import adjust_clip
from cohortrank.functions.flags import CREDIT_CLASSES, membership_flag
from cohortrank.functions.numeric import num
from cohortrank.functions.shares import settled_total, weighted_share
from cohortrank.operators.joins import broadcast_if_small
from cohortrank.session import cut_lineage, written

FUND = "CNPJ_FUNDO_CLASSE"
ISSUER = "CPF_CNPJ_EMISSOR"
#: Hops without a smaller largest move after which moving funds count as unsettled.
PATIENCE = 50


def lookthrough_credit_share(
    positions: DataFrame,
    credit_classes=CREDIT_CLASSES,
    period_col: str = "period",
    tolerance: float = 1e-9,
) -> DataFrame:
    """Per fund and month: direct and look-through credit shares, the share held in other funds, and whether it settled.

    The look-through share is null where ``settled`` is false.
    """
    base = positions.where(F.col(FUND).isNotNull() & F.col(period_col).isNotNull()).select(
        FUND, period_col, ISSUER, F.coalesce(num("VL_MERC_POS_FINAL"), F.lit(0.0)).alias("v"),
        membership_flag("TP_APLIC", credit_classes).alias("credit"),
    )
    # Renamed columns keep the self-join unambiguous.
    funds = broadcast_if_small(base.select(F.col(FUND).alias("__held"), F.col(period_col).alias("__held_period")).distinct())
    cond = (F.col(ISSUER) == F.col("__held")) & (F.col(period_col) == F.col("__held_period")) & (F.col(FUND) != F.col("__held"))
    tagged = base.join(funds, cond, "left").drop("__held_period")
    is_fund = F.col("__held").isNotNull()
    totals = tagged.groupBy(FUND, period_col).agg(
        settled_total(F.col("v")).alias("t"),
        F.sum(F.when(~is_fund, F.col("v") * F.col("credit")).otherwise(0.0)).alias("c"),
        F.sum(F.when(is_fund, F.col("v")).otherwise(0.0)).alias("h"),
    )
    totals = cut_lineage(totals)
    edges = cut_lineage(
        tagged.where(is_fund).groupBy(FUND, period_col, "__held").agg(F.sum("v").alias("w"))
    )
    share = cut_lineage(totals.select(FUND, period_col, adjust_clip(weighted_share(F.col("c"), F.col("t"))).alias("s"), F.lit(0.0).alias("move")))
    direct = share.select(FUND, period_col, F.col("s").alias("direct_credit_share"))
    least, stalled = float("inf"), 0
    while True:
        held = share.select(F.col(FUND).alias("__held"), period_col, F.col("s").alias("__s"))
        inflow = (
            edges.join(held, ["__held", period_col], "left")
            .groupBy(FUND, period_col)
            .agg(F.sum(F.col("w") * F.coalesce(F.col("__s"), F.lit(0.0))).alias("__in"))
        )
        old = share.select(FUND, period_col, F.col("s").alias("__old"))
        new = adjust_clip(weighted_share(F.col("c") + F.coalesce(F.col("__in"), F.lit(0.0)), F.col("t")))
        nxt = totals.join(inflow, [FUND, period_col], "left").join(old, [FUND, period_col]).select(FUND, period_col, new.alias("s"), "__old")
        move = F.abs(F.coalesce("s", F.lit(0.0)) - F.coalesce("__old", F.lit(0.0)))
        share = written(nxt.select(FUND, period_col, "s", move.alias("move")), "lookthrough")
        delta = share.agg(F.max("move")).first()[0]
        if delta is None or delta <= tolerance:
            break
        least, stalled = (delta, 0) if delta < least else (least, stalled + 1)
        if stalled > PATIENCE:
            break
    settled = F.col("move") <= tolerance
    found = share.select(FUND, period_col, F.when(settled, F.col("s")).alias("lookthrough_credit_share"), settled.alias("settled"))
    out = totals.join(direct, [FUND, period_col]).join(found, [FUND, period_col])
    return out.select(
        FUND, period_col, "direct_credit_share", "lookthrough_credit_share",
        F.when(F.col("t") != 0, F.col("h") / F.col("t")).alias("fund_holdings_share"),
        "settled",
    )
