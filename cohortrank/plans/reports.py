"""Report jobs: data quality, coverage, market exposure, reconciliation and monthly rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortrank.manifest import FeatureSpec, shipped_features, shipped_profiles, shipped_scores
from cohortrank.operators.features import combine_datasets, feature_table
from cohortrank.operators.lookthrough import lookthrough_credit_share
from cohortrank.operators.ranking import profile_ranking
from cohortrank.operators.reports import (
    class_exposure,
    nav_comparison,
    period_coverage,
    renamed_funds,
    top_issuers,
    quarantine_lines,
    validation_summary,
)
from cohortrank.operators.scoring import score_table
from cohortrank.plans.common import MONTH_KEYS, daily_quotas, positions, read_table
from cohortrank.session import run_folder
from cohortrank.sources.tables import merge_into_store, write_partitioned


def holdings_validation(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Per filing month: lines, repeated lines, null keys, unparseable values and NAVs, late lines.

    Failing lines are written, with the failed check, to a quarantine table.
    """
    src = positions(spark, data_dir)
    path = quarantine_path or f"{run_folder(spark, 'validation')}/holdings_quarantine"
    failing = quarantine_lines(src)
    failing.write.mode("overwrite").partitionBy("check").parquet(path)
    # Without a failing line the table has no file to take the columns from.
    return validation_summary(src, spark.read.schema(failing.schema).parquet(path))


def fund_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fund ids filed under more than one exact name."""
    return renamed_funds(positions(spark, data_dir))


def fund_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fund: filing months present and months missing between first and last."""
    return period_coverage(positions(spark, data_dir))


def asset_class_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value, funds and lines per filing month and asset class."""
    return class_exposure(positions(spark, data_dir))


def top_issuer_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per filing month, the ten issuers with the largest market-value exposure across funds."""
    return top_issuers(positions(spark, data_dir), 10)


def nav_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Portfolio-filing NAV against the month's last daily NAV, per fund and month."""
    return nav_comparison(positions(spark, data_dir), daily_quotas(spark, data_dir))


def monthly_fund_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features per fund and filing month, z-scores within the month, profile ranks within the month."""
    feats = feature_table(positions(spark, data_dir), MONTH_KEYS, list(shipped_features()))
    scored = score_table(feats, shipped_scores(), cohort="period", materialise=True)
    ranked = profile_ranking(scored, shipped_profiles(), partition_by=["period"])
    cols = [c for p in shipped_profiles() for c in (f"score_{p.name}", f"rank_{p.name}")]
    return ranked.select(*MONTH_KEYS, *cols)


QUOTA_KEYS = ("CNPJ_FUNDO_CLASSE", "period")

# Features of the daily-quota dataset per fund and filing month.
QUOTA_FEATURES = (
    FeatureSpec("max_nav", "max", ("VL_PATRIM_LIQ",)),
    FeatureSpec("subscriptions", "sum", ("CAPTC_DIA",)),
    FeatureSpec("redemptions", "sum", ("RESG_DIA",)),
    FeatureSpec("n_days", "nunique", ("DT_COMPTC",)),
    FeatureSpec("max_holders", "max", ("NR_COTST",)),
)


def daily_quota_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, flows, reporting days and holders per fund and filing month from the daily reports."""
    return feature_table(daily_quotas(spark, data_dir), QUOTA_KEYS, list(QUOTA_FEATURES))


def two_dataset_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdings and daily-quota features per fund and month in one table, keeping funds found in either."""
    hold = feature_table(
        positions(spark, data_dir), QUOTA_KEYS,
        [FeatureSpec("n_ativos", "nunique", ("CD_ATIVO",)), FeatureSpec("total_posicao", "sum", ("VL_MERC_POS_FINAL",))],
    )
    quota = feature_table(
        daily_quotas(spark, data_dir), QUOTA_KEYS,
        [FeatureSpec("max_nav", "max", ("VL_PATRIM_LIQ",)), FeatureSpec("subscriptions", "sum", ("CAPTC_DIA",))],
    )
    return combine_datasets({"cda": hold, "cotas": quota}, QUOTA_KEYS)


def fund_of_funds_lookthrough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit share of each fund and month seen through the funds it holds."""
    return lookthrough_credit_share(positions(spark, data_dir))


def refetch_merge(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Merge the re-delivered batch into the landed holdings store, replacing its periods whole.

    Without ``store_path`` the landed holdings are first written to a new store.
    """
    store = store_path
    if store is None:
        store = f"{run_folder(spark, 'holdings_store')}/cda"
        write_partitioned(positions(spark, data_dir), store)
    merged = merge_into_store(spark, store, read_table(spark, data_dir, "position_refetch"))
    return merged.select(*positions(spark, data_dir).columns)


# Reference SQL (DuckDB dialect) for the jobs above, over tables registered under their names.
_NUM = "CASE WHEN regexp_full_match({c}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST({c} AS DOUBLE) END"
HOLDINGS_VALIDATION_SQL = f"""
WITH f AS (SELECT *, COUNT(*) AS c FROM fund_positions GROUP BY ALL)
SELECT period, SUM(c) AS n_lines, SUM(c) - COUNT(*) AS n_repeated,
       SUM(CASE WHEN CNPJ_FUNDO_CLASSE IS NULL OR DENOM_SOCIAL IS NULL OR reference_date IS NULL THEN c ELSE 0 END) AS n_null_key,
       SUM(CASE WHEN VL_MERC_POS_FINAL IS NOT NULL AND {_NUM.format(c='VL_MERC_POS_FINAL')} IS NULL THEN c ELSE 0 END) AS n_bad_value,
       SUM(CASE WHEN VL_PATRIM_LIQ IS NOT NULL AND {_NUM.format(c='VL_PATRIM_LIQ')} IS NULL THEN c ELSE 0 END) AS n_bad_nav,
       SUM(CASE WHEN DT_COMPTC IS NULL OR replace(substr(DT_COMPTC, 1, 7), '-', '') <> period THEN c ELSE 0 END) AS n_late
FROM f GROUP BY period"""
FUND_RENAMES_SQL = """
WITH n AS (SELECT CNPJ_FUNDO_CLASSE, DENOM_SOCIAL, MIN(period) AS first_period, MAX(period) AS last_period, COUNT(*) AS n_lines
           FROM fund_positions WHERE DENOM_SOCIAL IS NOT NULL GROUP BY ALL)
SELECT * FROM n WHERE CNPJ_FUNDO_CLASSE IN (SELECT CNPJ_FUNDO_CLASSE FROM n GROUP BY 1 HAVING COUNT(*) >= 2)"""
FUND_COVERAGE_SQL = """
WITH g AS (SELECT CNPJ_FUNDO_CLASSE, MIN(period) AS first_period, MAX(period) AS last_period, COUNT(DISTINCT period) AS n_periods
           FROM fund_positions GROUP BY 1)
SELECT *, CAST(substr(last_period, 1, 4) AS INT) * 12 + CAST(substr(last_period, 5, 2) AS INT)
        - CAST(substr(first_period, 1, 4) AS INT) * 12 - CAST(substr(first_period, 5, 2) AS INT) + 1 - n_periods AS n_missing
FROM g"""
ASSET_CLASS_EXPOSURE_SQL = f"""
SELECT period, TP_APLIC, COALESCE(SUM({_NUM.format(c='VL_MERC_POS_FINAL')}), 0) AS total_value,
       COUNT(DISTINCT CNPJ_FUNDO_CLASSE) AS n_funds, COUNT(*) AS n_lines
FROM fund_positions GROUP BY period, TP_APLIC"""
TOP_ISSUER_EXPOSURE_SQL = f"""
WITH p AS (SELECT period, CPF_CNPJ_EMISSOR, SUM(COALESCE({_NUM.format(c='VL_MERC_POS_FINAL')}, 0)) AS total_value,
                  COUNT(DISTINCT CNPJ_FUNDO_CLASSE) AS n_funds
           FROM fund_positions WHERE CPF_CNPJ_EMISSOR IS NOT NULL GROUP BY ALL),
     r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY period ORDER BY total_value DESC, CPF_CNPJ_EMISSOR) AS position FROM p)
SELECT period, CAST(position AS INTEGER) AS position, CPF_CNPJ_EMISSOR, total_value, n_funds FROM r WHERE position <= 10"""
NAV_RECONCILIATION_SQL = f"""
WITH h AS (SELECT CNPJ_FUNDO_CLASSE, period, MAX({_NUM.format(c='VL_PATRIM_LIQ')}) AS holdings_nav FROM fund_positions GROUP BY ALL),
     d0 AS (SELECT CNPJ_FUNDO_CLASSE, replace(substr(DT_COMPTC, 1, 7), '-', '') AS month, DT_COMPTC, period, reference_date,
                   {_NUM.format(c='VL_PATRIM_LIQ')} AS nav FROM fund_daily),
     d1 AS (SELECT *, RANK() OVER (PARTITION BY CNPJ_FUNDO_CLASSE, month ORDER BY DT_COMPTC DESC, period DESC, reference_date DESC) AS r FROM d0),
     d AS (SELECT CNPJ_FUNDO_CLASSE, month, MAX(nav) AS daily_nav FROM d1 WHERE r = 1 GROUP BY ALL)
SELECT h.CNPJ_FUNDO_CLASSE, h.period, holdings_nav, daily_nav, holdings_nav - daily_nav AS diff
FROM h LEFT JOIN d ON h.CNPJ_FUNDO_CLASSE = d.CNPJ_FUNDO_CLASSE AND h.period = d.month"""
DAILY_QUOTA_FEATURES_SQL = f"""
SELECT CNPJ_FUNDO_CLASSE, period, MAX({_NUM.format(c='VL_PATRIM_LIQ')}) AS max_nav,
       COALESCE(SUM({_NUM.format(c='CAPTC_DIA')}), 0) AS subscriptions, COALESCE(SUM({_NUM.format(c='RESG_DIA')}), 0) AS redemptions,
       COUNT(DISTINCT DT_COMPTC) AS n_days, MAX({_NUM.format(c='NR_COTST')}) AS max_holders
FROM fund_daily WHERE CNPJ_FUNDO_CLASSE IS NOT NULL AND period IS NOT NULL GROUP BY ALL"""
TWO_DATASET_FEATURES_SQL = f"""
WITH a AS (SELECT CNPJ_FUNDO_CLASSE, period, COUNT(DISTINCT CD_ATIVO) AS n_ativos,
                  COALESCE(SUM({_NUM.format(c='VL_MERC_POS_FINAL')}), 0) AS total_posicao
           FROM fund_positions WHERE CNPJ_FUNDO_CLASSE IS NOT NULL AND period IS NOT NULL GROUP BY ALL),
     b AS (SELECT CNPJ_FUNDO_CLASSE, period, MAX({_NUM.format(c='VL_PATRIM_LIQ')}) AS max_nav,
                  COALESCE(SUM({_NUM.format(c='CAPTC_DIA')}), 0) AS subscriptions
           FROM fund_daily WHERE CNPJ_FUNDO_CLASSE IS NOT NULL AND period IS NOT NULL GROUP BY ALL)
SELECT COALESCE(a.CNPJ_FUNDO_CLASSE, b.CNPJ_FUNDO_CLASSE) AS CNPJ_FUNDO_CLASSE, COALESCE(a.period, b.period) AS period,
       n_ativos, total_posicao, max_nav, subscriptions
FROM a FULL OUTER JOIN b ON a.CNPJ_FUNDO_CLASSE = b.CNPJ_FUNDO_CLASSE AND a.period = b.period"""
REFETCH_MERGE_SQL = """
SELECT * FROM fund_positions WHERE period NOT IN (SELECT DISTINCT period FROM position_refetch)
UNION ALL SELECT * FROM position_refetch"""


def _monthly_ranking_sql() -> str:
    from cohortrank.plans.holdings import HOLDINGS_FEATURES_BY_PERIOD_SQL
    from cohortrank.plans.ranks import _dense, _weighted
    from cohortrank.plans.scores import _zsql

    def z(c: str) -> str:
        return _zsql(f"CAST({c} AS DOUBLE)", cohort="period")

    six = (
        f"{z('log_aum')} AS size_score, {z('n_ativos')} AS diversification_score, "
        f"{z('n_emissores')} AS issuer_diversification_score, -{z('credito_share')} AS credit_risk_score, "
        f"-{z('related_party_share')} AS governance_risk_score, -{z('issuer_hhi')} AS concentration_risk_score"
    )
    profiles = {p.name: p.weights for p in shipped_profiles()}
    weighted = ", ".join(f"{_weighted(w)} AS score_{p}" for p, w in profiles.items())
    ranked = ", ".join(f"score_{p}, {_dense('score_' + p, 'period')} AS rank_{p}" for p in profiles)
    return (
        f"WITH f AS ({HOLDINGS_FEATURES_BY_PERIOD_SQL}), s AS (SELECT CNPJ_FUNDO_CLASSE, DENOM_SOCIAL, period, {six} FROM f), "
        f"w AS (SELECT *, {weighted} FROM s) SELECT CNPJ_FUNDO_CLASSE, DENOM_SOCIAL, period, {ranked} FROM w"
    )


MONTHLY_FUND_RANKING_SQL = _monthly_ranking_sql()


def holdings_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct holdings lines failing a check, one row per failed check, with the number of copies concerned."""
    return quarantine_lines(positions(spark, data_dir))


def _quarantine_sql() -> str:
    cols = (
        "CNPJ_FUNDO_CLASSE, TP_FUNDO_CLASSE, DENOM_SOCIAL, DT_COMPTC, TP_APLIC, TP_ATIVO, EMISSOR_LIGADO, TP_NEGOC, "
        "QT_POS_FINAL, VL_MERC_POS_FINAL, VL_CUSTO_POS_FINAL, VL_PATRIM_LIQ, CD_ATIVO, DS_ATIVO, DT_VENC, PF_PJ_EMISSOR, "
        "CPF_CNPJ_EMISSOR, EMISSOR, period, reference_date"
    )
    checks = {
        "null_key": "CNPJ_FUNDO_CLASSE IS NULL OR DENOM_SOCIAL IS NULL OR reference_date IS NULL",
        "bad_value": f"VL_MERC_POS_FINAL IS NOT NULL AND {_NUM.format(c='VL_MERC_POS_FINAL')} IS NULL",
        "bad_nav": f"VL_PATRIM_LIQ IS NOT NULL AND {_NUM.format(c='VL_PATRIM_LIQ')} IS NULL",
        "late": "DT_COMPTC IS NULL OR replace(substr(DT_COMPTC, 1, 7), '-', '') <> period",
    }
    parts = [f"SELECT {cols}, '{name}' AS \"check\", c AS copies FROM f WHERE {cond}" for name, cond in checks.items()]
    parts.append(f"SELECT {cols}, 'repeated' AS \"check\", c - 1 AS copies FROM f WHERE c > 1")
    return "WITH f AS (SELECT *, COUNT(*) AS c FROM fund_positions GROUP BY ALL) " + " UNION ALL ".join(parts)


HOLDINGS_QUARANTINE_SQL = _quarantine_sql()
