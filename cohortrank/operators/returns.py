"""What a fund's daily quotas say about its past: returns, Sharpe ratios, falls and month ends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from cohortrank.functions.numeric import num

FUND, DAY = "CNPJ_FUNDO_CLASSE", "DT_COMPTC"
PLACES = 9


def rounded(c: Column, places: int = PLACES) -> Column:
    """Rounded half away from zero, never -0.0."""
    return F.round(c, places) + F.lit(0.0)


def month_of(day: Column) -> Column:
    """``YYYYMM`` of an ISO day."""
    return F.concat(F.substring(day, 1, 4), F.substring(day, 6, 2))


def month_after(month: Column) -> Column:
    """The calendar month after ``YYYYMM``; null for other text."""
    return F.date_format(F.add_months(F.try_to_timestamp(F.concat(month, F.lit("01")), F.lit("yyyyMMdd")).cast("date"), 1), "yyyyMM")


def quotas(daily: DataFrame) -> DataFrame:
    """``fund, day, quota``: one positive quota for each fund and day.

    Of repeated and corrected reports of a day, those of the latest file count, then of the latest
    fetch, then the largest quota. Days whose quota is missing or not positive are left out.
    """
    last = F.max(F.struct("period", "reference_date", num("VL_QUOTA").alias("quota"))).alias("last")
    one = daily.where(F.col(FUND).isNotNull() & F.col(DAY).isNotNull()).groupBy(FUND, DAY).agg(last)
    return one.select(FUND, DAY, F.col("last.quota").alias("quota")).where("quota > 0")


def daily_returns(quota: DataFrame) -> DataFrame:
    """``quota`` with ``daily_return``, from the fund's previous quota; null on its first day."""
    return quota.withColumn("daily_return", F.col("quota") / F.lag("quota").over(Window.partitionBy(FUND).orderBy(DAY)) - 1)


def sharpe_ratios(quota: DataFrame, least_deviation: float = 1e-12) -> DataFrame:
    """``fund, month, sharpe`` wherever it is defined: mean over standard deviation of the month's returns."""
    monthly = daily_returns(quota).groupBy(FUND, month_of(F.col(DAY)).alias("month"))
    spread = monthly.agg(F.avg("daily_return").alias("mean"), F.stddev_samp("daily_return").alias("deviation"), F.count("daily_return").alias("n"))
    return spread.where(f"n > 1 and deviation >= {least_deviation}").select(FUND, "month", (F.col("mean") / F.col("deviation")).alias("sharpe"))


def next_month_returns(quota: DataFrame) -> DataFrame:
    """``fund, period, next_return``: from the last quota of a month to the last one of the next month."""
    ends = quota.groupBy(FUND, month_of(F.col(DAY)).alias("period")).agg(F.max_by("quota", DAY).alias("quota"))
    later = Window.partitionBy(FUND).orderBy("period")
    following = ends.withColumns({"next_period": F.lead("period").over(later), "next_quota": F.lead("quota").over(later)})
    return following.where(F.col("next_period") == month_after(F.col("period"))).select(FUND, "period", (F.col("next_quota") / F.col("quota") - 1).alias("next_return"))


def risk_report(quota: DataFrame) -> DataFrame:
    """Per fund: days, total return, volatility, and the deepest fall from a peak with the first day that reached it."""
    so_far = Window.partitionBy(FUND).orderBy(DAY).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    fallen = daily_returns(quota).withColumn("fall", rounded(1 - F.col("quota") / F.max("quota").over(so_far)))
    found = fallen.groupBy(FUND).agg(
        F.count("*").alias("n_days"),
        (F.max_by("quota", DAY) / F.min_by("quota", DAY) - 1).alias("total_return"),
        F.stddev_samp("daily_return").alias("volatility"),
        F.max("fall").alias("max_drawdown"),
        # The smallest of (-fall, day) is the first day of the deepest fall.
        F.min(F.struct((-F.col("fall")).alias("fall"), DAY)).alias("low"),
        F.count("daily_return").alias("returns"),
    )
    return found.select(
        FUND, "n_days", "total_return", F.when(F.col("returns") > 1, F.col("volatility")).alias("volatility"), "max_drawdown",
        F.when(F.col("max_drawdown") > 0, F.col(f"low.{DAY}")).alias("low_day"),
    )
