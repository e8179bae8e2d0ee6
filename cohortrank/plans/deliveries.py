"""Jobs around re-delivered filings: the ranking before and after."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cohortrank.manifest import shipped_features
from cohortrank.operators.features import feature_table
from cohortrank.plans.common import MONTH_KEYS, positions
from cohortrank.plans.reports import refetch_merge
from cohortrank.session import run_folder
from cohortrank.sources.versions import publish, published_versions, read_published
from cohortrank.streaming.ranking import rank_months


def publish_ranking(lines: DataFrame, path: str) -> DataFrame:
    """Rank every month of ``lines`` and put the ranking in force at ``path``; earlier ones stay readable."""
    return publish(rank_months(feature_table(lines, MONTH_KEYS, list(shipped_features()))), path)


def restatement(old: DataFrame, new: DataFrame) -> DataFrame:
    """Conservative score and rank of each fund, name and month in two published rankings; null where one lacks it."""
    side = lambda df, name: df.select(*MONTH_KEYS, F.col("score_conservative").alias(f"{name}_score"), F.col("rank_conservative").alias(f"{name}_rank"))
    return side(old, "old").join(side(new, "new"), list(MONTH_KEYS), "full").select(*MONTH_KEYS, "old_score", "new_score", "old_rank", "new_rank")


def ranking_restatement(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Publish the ranking before and after the re-delivered months are merged, and compare the two."""
    path = path or f"{run_folder(spark, 'restatement')}/ranking"
    publish_ranking(positions(spark, data_dir), path)
    new = publish_ranking(refetch_merge(spark, data_dir), path)
    return restatement(read_published(spark, path, published_versions(spark, path)[-2]), new)


def _restatement_sql() -> str:
    from cohortrank.plans.ranks import _dense
    from cohortrank.plans.reports import MONTHLY_FUND_RANKING_SQL, REFETCH_MERGE_SQL

    def ranked(table: str) -> str:
        monthly = MONTHLY_FUND_RANKING_SQL.replace("fund_positions", table)
        scores = f"SELECT CNPJ_FUNDO_CLASSE, DENOM_SOCIAL, period, round(score_conservative, 9) + 0.0 AS score FROM ({monthly})"
        return f"SELECT *, {_dense('score', 'period')} AS rank FROM ({scores})"

    return f"""
WITH merged AS ({REFETCH_MERGE_SQL}), a AS ({ranked('fund_positions')}), b AS ({ranked('merged')})
SELECT CNPJ_FUNDO_CLASSE, DENOM_SOCIAL, period, a.score AS old_score, b.score AS new_score, a.rank AS old_rank, b.rank AS new_rank
FROM a FULL JOIN b USING (CNPJ_FUNDO_CLASSE, DENOM_SOCIAL, period)"""


# Reference SQL (DuckDB dialect) for the job above.
RANKING_RESTATEMENT_SQL = _restatement_sql()
