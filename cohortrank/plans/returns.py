"""Jobs on fund returns: risk reports, forecasts of the Sharpe ratio and a backtest of the ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from cohortrank.manifest import shipped_features, shipped_profiles, shipped_scores
from cohortrank.operators.features import feature_table
from cohortrank.operators.forecast import forecasts, walk_forward_models
from cohortrank.operators.joins import null_safe_join
from cohortrank.operators.ordinal import exact_median, running_total
from cohortrank.operators.ranking import weighted_score
from cohortrank.operators.returns import DAY, FUND, month_after, month_of, next_month_returns, quotas, risk_report, rounded, sharpe_ratios
from cohortrank.operators.scoring import score_table
from cohortrank.plans.common import MONTH_KEYS, daily_quotas, positions
from cohortrank.session import cut_lineage, run_folder

#: Ratios beyond this size come from months with hardly any movement. They are cut for learning.
LARGEST_SHARPE = 3.0
#: Months of an average fund that a fund's own history is mixed with.
PRIOR_MONTHS = 4.0
SHARPE_FEATURES = ("own_mean", "last_sharpe")


def fund_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each fund's quota earned over its whole history, how much it moved and how far it fell."""
    return risk_report(quotas(daily_quotas(spark, data_dir)))


def sharpe_features(months: DataFrame) -> DataFrame:
    """``months(fund, month, sharpe)`` with each fund's shrunken mean and last ratio before the month, 0 without a past."""
    cut = F.greatest(F.least(F.col("sharpe"), F.lit(LARGEST_SHARPE)), F.lit(-LARGEST_SHARPE))
    past = Window.partitionBy(FUND).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    return months.withColumn("target", cut).withColumns({
        "own_mean": F.coalesce(F.sum("target").over(past) / (F.count("target").over(past) + PRIOR_MONTHS), F.lit(0.0)),
        "last_sharpe": F.coalesce(F.last("target", ignorenulls=True).over(past), F.lit(0.0)),
    })


def sharpe_forecast(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Each fund's Sharpe ratio by month, beside the one forecast from the days before that month.

    The month after the last day of the table is forecast for every fund. The first two months
    with ratios have no forecast. The models are written to ``model_path``, one row per month;
    the last one scores new rows of :func:`sharpe_features` through ``forecast.forecasts``.
    """
    daily = daily_quotas(spark, data_dir)
    ratios = cut_lineage(sharpe_ratios(quotas(daily)))
    coming = month_after(month_of(F.lit(daily.agg(F.max(DAY)).first()[0])))
    funds = daily.select(FUND).distinct().select(FUND, coming.alias("month"), F.lit(None).cast("double").alias("sharpe"))
    rows = cut_lineage(sharpe_features(ratios.union(funds)))
    models = walk_forward_models(rows, "month", SHARPE_FEATURES, "target")
    path = model_path or f"{run_folder(spark, 'sharpe')}/model"
    spark.createDataFrame(models, "month string, coefficients array<double>").coalesce(1).write.mode("overwrite").parquet(path)
    first = [r[0] for r in ratios.select("month").distinct().orderBy("month").limit(2).collect()]
    found = forecasts(rows, spark.read.parquet(path), "month", SHARPE_FEATURES, "predicted")
    return found.select(FUND, "month", "sharpe", F.when(~F.col("month").isin(first), F.col("predicted")).alias("predicted"))


def monthly_scores(lines: DataFrame) -> DataFrame:
    """The six scores of each fund and name, standardised within the filing month."""
    return score_table(feature_table(lines, MONTH_KEYS, list(shipped_features())), shipped_scores(), cohort="period", materialise=True)


def ranking_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median return in the following month, for each profile, month and fifth of its ranking."""
    scored = monthly_scores(positions(spark, data_dir)).join(next_month_returns(quotas(daily_quotas(spark, data_dir))), [FUND, "period"])
    by_profile = F.explode(F.array(*[
        F.struct(F.lit(p.name).alias("profile"), rounded(weighted_score(scored, p.weights)).alias("score")) for p in shipped_profiles()
    ]))
    rows = cut_lineage(scored.select("period", "next_return", by_profile.alias("p")).select("p.profile", "period", "p.score", "next_return").where("score is not null"))
    keys = ["profile", "period"]
    ranked = running_total(rows.groupBy(*keys, "score").agg(F.count("*").alias("equal")), keys, "score", "equal", "up_to", descending=True)
    fifths = ranked.join(rows.groupBy(*keys).agg(F.count("*").alias("n")), keys).select(
        *keys, "score", F.call_function("div", 5 * (F.col("up_to") - F.col("equal")), F.col("n")).alias("above")
    )
    placed = cut_lineage(null_safe_join(rows, fifths, [*keys, "score"]).withColumn("fifth", F.col("above") + 1))
    keys = [*keys, "fifth"]
    return placed.groupBy(*keys).agg(F.count("*").alias("n_rows")).join(exact_median(placed, keys, "next_return", "median_return"), keys)


# Reference SQL (DuckDB dialect) for the jobs above, over tables registered under their names.
_QUOTAS = r"""
n AS (SELECT CNPJ_FUNDO_CLASSE AS f, DT_COMPTC AS d, period, reference_date, CASE WHEN regexp_full_match(VL_QUOTA,
        '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(VL_QUOTA AS DOUBLE) END AS q FROM fund_daily),
k AS (SELECT f, d, q, RANK() OVER (PARTITION BY f, d ORDER BY period DESC, reference_date DESC) AS k FROM n),
q AS (SELECT f, d, MAX(q) AS q FROM k WHERE k = 1 GROUP BY f, d HAVING MAX(q) > 0)"""
FUND_RISK_REPORT_SQL = f"""
WITH {_QUOTAS},
s AS (SELECT *, q / LAG(q) OVER w - 1 AS r, round(1 - q / MAX(q) OVER (w ROWS UNBOUNDED PRECEDING), 9) AS fall FROM q WINDOW w AS (PARTITION BY f ORDER BY d))
SELECT f AS CNPJ_FUNDO_CLASSE, COUNT(*) AS n_days, arg_max(q, d) / arg_min(q, d) - 1 AS total_return, stddev_samp(r) AS volatility,
       MAX(fall) AS max_drawdown, (SELECT MIN(d) FROM s t WHERE t.f = s.f AND t.fall = MAX(s.fall) AND t.fall > 0) AS low_day
FROM s GROUP BY f"""


def _backtest_sql() -> str:
    from cohortrank.plans.reports import MONTHLY_FUND_RANKING_SQL

    scores = " UNION ALL ".join(f"SELECT '{p.name}' AS profile, CNPJ_FUNDO_CLASSE AS f, period, round(score_{p.name}, 9) AS score FROM m" for p in shipped_profiles())
    return f"""
WITH {_QUOTAS}, m AS ({MONTHLY_FUND_RANKING_SQL}),
e AS (SELECT f, replace(substr(d, 1, 7), '-', '') AS period, arg_max(q, d) AS q FROM q GROUP BY ALL),
r AS (SELECT a.f, a.period, b.q / a.q - 1 AS next_return FROM e a JOIN e b
      ON a.f = b.f AND b.period = strftime(strptime(a.period || '01', '%Y%m%d') + INTERVAL 1 MONTH, '%Y%m')),
s AS (SELECT profile, period, next_return, 1 + 5 * (RANK() OVER (PARTITION BY profile, period ORDER BY score DESC) - 1)
             // COUNT(*) OVER (PARTITION BY profile, period) AS fifth
      FROM ({scores}) JOIN r USING (f, period) WHERE score IS NOT NULL)
SELECT profile, period, fifth, COUNT(*) AS n_rows, median(next_return) AS median_return FROM s GROUP BY ALL"""


RANKING_BACKTEST_SQL = _backtest_sql()
