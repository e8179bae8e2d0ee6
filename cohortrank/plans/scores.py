"""Jobs over a stage feature table: adjustments, cohort z-scores and score tables.

The cohort is the filing month (``competencia``); NaN in a feature is read as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortrank.functions.adjust import FEATURE_ADJUSTMENTS, adjust_clip, adjust_coalesce, adjust_log, apply_adjustments
from cohortrank.manifest import ScoreSpec, shipped_profiles, shipped_scores
from cohortrank.operators.ranking import profile_ranking, select_report_columns, top_k
from cohortrank.operators.scoring import clean_value, cohort_stats, score_table, zscore_columns
from cohortrank.plans.common import STAGE_KEYS, feature_rows
from cohortrank.sources.tables import write_table

COHORT = "competencia"
STAGE_FEATURES = ("log_aum", "n_ativos", "n_emissores", "credito_share", "related_party_share", "issuer_hhi")


def _keys() -> list:
    return [F.col(k) for k in STAGE_KEYS]


def clipped_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three share features clamped to [0, 1], null kept."""
    df = feature_rows(spark, data_dir)
    return df.select(
        *_keys(),
        *[adjust_clip(clean_value(df, c)).alias(f"{c}_clipped") for c in ("credito_share", "related_party_share", "issuer_hhi")],
    )


def log_fund_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """ln(1 + net asset value), null at or below -1."""
    df = feature_rows(spark, data_dir)
    return df.select(*_keys(), adjust_log(clean_value(df, "patrimonio_liq")).alias("log_patrimonio"))


def filled_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issuer HHI with missing values replaced by 0."""
    df = feature_rows(spark, data_dir)
    return df.select(*_keys(), adjust_coalesce(clean_value(df, "issuer_hhi")).alias("issuer_hhi_filled"))


def adjustment_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same adjustments in different orders give different values."""
    df = feature_rows(spark, data_dir)
    nav, hhi, credit = (clean_value(df, c) for c in ("patrimonio_liq", "issuer_hhi", "credito_share"))
    return df.select(
        *_keys(),
        apply_adjustments(nav, ["log", "clip"]).alias("log_then_clip"),
        apply_adjustments(nav, ["clip", "log"]).alias("clip_then_log"),
        apply_adjustments(hhi, ["clip", "coalesce"]).alias("clip_then_coalesce"),
        apply_adjustments(credit, ["coalesce", "log"]).alias("coalesce_then_log"),
    )


def credit_share_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit share clipped and expressed in percent, through a user-registered adjustment."""
    adjustments = dict(FEATURE_ADJUSTMENTS, percent=lambda x: x * F.lit(100.0))
    df = feature_rows(spark, data_dir)
    return df.select(
        *_keys(), apply_adjustments(clean_value(df, "credito_share"), ["clip", "percent"], adjustments).alias("credito_share_pct")
    )


def size_and_asset_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort z-scores of fund size (log_aum) and asset count."""
    df = feature_rows(spark, data_dir)
    out = zscore_columns(df, COHORT, {"size_z": "log_aum", "assets_z": "n_ativos"})
    return out.select(*STAGE_KEYS, "size_z", "assets_z")


def inverted_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negated cohort z-scores of the credit and related-party shares."""
    specs = [
        ScoreSpec("credit_risk_score", "credito_share", adjustments=("invert",)),
        ScoreSpec("governance_risk_score", "related_party_share", adjustments=("invert",)),
    ]
    return score_table(feature_rows(spark, data_dir), specs, COHORT).select(*STAGE_KEYS, *[s.name for s in specs])


def filled_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concentration risk score inverted then filled with 0; a score on an absent feature stays null."""
    specs = [
        ScoreSpec("concentration_risk_score", "issuer_hhi", adjustments=("invert", "coalesce")),
        ScoreSpec("absent_score", "liquidez", adjustments=("invert", "coalesce")),
    ]
    return score_table(feature_rows(spark, data_dir), specs, COHORT).select(*STAGE_KEYS, *[s.name for s in specs])


def declared_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six shipped scores plus one declared on a feature the table lacks (null everywhere)."""
    specs = list(shipped_scores()) + [ScoreSpec("liquidity_score", "liquidez")]
    return score_table(feature_rows(spark, data_dir), specs, COHORT).select(*STAGE_KEYS, *[s.name for s in specs])


def scored_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stage feature table with the six shipped cohort scores appended."""
    return score_table(feature_rows(spark, data_dir), shipped_scores(), COHORT)


def build_scored_table(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Score the stage feature table and write it, replacing the previous scored table."""
    from cohortrank.session import run_folder

    path = out_path or f"{run_folder(spark, 'features_scored')}/features_scored.parquet"
    return write_table(scored_features(spark, data_dir), path)


def feature_cohort_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean and sample standard deviation per cohort and feature."""
    return cohort_stats(feature_rows(spark, data_dir), COHORT, STAGE_FEATURES)


def layered_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores built on scores and profiles built on profiles, resolved layer by layer."""
    from cohortrank.manifest import ProfileSpec

    specs = [ScoreSpec("stability_score", "size_score"), ScoreSpec("size_score", "log_aum")]
    profiles = [
        ProfileSpec("meta", (("score_core", 1.0),)),
        ProfileSpec("core", (("size_score", 0.5), ("stability_score", 0.5))),
    ]
    scored = score_table(feature_rows(spark, data_dir), specs, COHORT)
    ranked = profile_ranking(scored, profiles)
    return ranked.select(*STAGE_KEYS, "size_score", "stability_score", "score_core", "rank_core", "score_meta", "rank_meta")


def ranked_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys plus every score and rank column of the scored and ranked feature table."""
    ranked = profile_ranking(scored_features(spark, data_dir), shipped_profiles())
    return select_report_columns(ranked, STAGE_KEYS)


def conservative_top_five(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best funds for a conservative investor after missing scores become 0."""
    ranked = profile_ranking(scored_features(spark, data_dir), shipped_profiles(), fill_missing=True)
    report = select_report_columns(ranked, STAGE_KEYS)
    return top_k(report, "rank_conservative", STAGE_KEYS, 5)


# Reference SQL (DuckDB dialect) for the jobs above, over tables registered under their names.
def _clean(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


def _clip(x: str) -> str:
    return f"(CASE WHEN {x} < 0 THEN 0.0 WHEN {x} > 1 THEN 1.0 ELSE {x} + 0.0 END)"


def _log(x: str) -> str:
    return f"(CASE WHEN {x} > -1 THEN ln(1 + {x}) END)"


def _zsql(x: str, cohort: str = "competencia", table: str = "feature_rows") -> str:
    """z(x) over ``table`` within ``cohort`` as a scalar expression using window aggregates."""
    w = f"OVER (PARTITION BY {cohort})"
    return (
        f"(CASE WHEN {x} IS NULL OR {cohort} IS NULL OR COUNT({x}) {w} < 2 THEN NULL "
        f"WHEN MIN({x}) {w} = MAX({x}) {w} THEN 0.0 "
        f"ELSE ({x} - AVG({x}) {w}) / (STDDEV_SAMP({x}) {w} + 0.000001) END)"
    )


_STAGE = "CNPJ_FUNDO_CLASSE, DENOM_SOCIAL, competencia"
_FR = (
    "SELECT CNPJ_FUNDO_CLASSE, DENOM_SOCIAL, competencia, "
    + ", ".join(f"{_clean(c)} AS {c}" for c in ("patrimonio_liq", "log_aum", "total_posicao"))
    + ", CAST(n_ativos AS DOUBLE) AS n_ativos, CAST(n_emissores AS DOUBLE) AS n_emissores, "
    + ", ".join(f"{_clean(c)} AS {c}" for c in ("credito_share", "related_party_share", "issuer_hhi"))
    + " FROM feature_rows"
)

CLIPPED_SHARES_SQL = (
    f"WITH f AS ({_FR}) SELECT {_STAGE}, {_clip('credito_share')} AS credito_share_clipped, "
    f"{_clip('related_party_share')} AS related_party_share_clipped, {_clip('issuer_hhi')} AS issuer_hhi_clipped FROM f"
)
LOG_FUND_SIZE_SQL = f"WITH f AS ({_FR}) SELECT {_STAGE}, {_log('patrimonio_liq')} AS log_patrimonio FROM f"
FILLED_CONCENTRATION_SQL = f"WITH f AS ({_FR}) SELECT {_STAGE}, COALESCE(issuer_hhi, 0.0) + 0.0 AS issuer_hhi_filled FROM f"
ADJUSTMENT_ORDERS_SQL = (
    f"WITH f AS ({_FR}) SELECT {_STAGE}, {_clip(_log('patrimonio_liq'))} AS log_then_clip, "
    f"{_log(_clip('patrimonio_liq'))} AS clip_then_log, COALESCE({_clip('issuer_hhi')}, 0.0) AS clip_then_coalesce, "
    f"{_log('COALESCE(credito_share, 0.0)')} AS coalesce_then_log FROM f"
)
CREDIT_SHARE_PERCENT_SQL = f"WITH f AS ({_FR}) SELECT {_STAGE}, {_clip('credito_share')} * 100.0 AS credito_share_pct FROM f"
SIZE_AND_ASSET_ZSCORES_SQL = (
    f"WITH f AS ({_FR}) SELECT {_STAGE}, {_zsql('log_aum')} AS size_z, {_zsql('n_ativos')} AS assets_z FROM f"
)
INVERTED_RISK_SCORES_SQL = (
    f"WITH f AS ({_FR}) SELECT {_STAGE}, -{_zsql('credito_share')} AS credit_risk_score, "
    f"-{_zsql('related_party_share')} AS governance_risk_score FROM f"
)
FILLED_RISK_SCORES_SQL = (
    f"WITH f AS ({_FR}) SELECT {_STAGE}, COALESCE(-{_zsql('issuer_hhi')}, 0.0) AS concentration_risk_score, "
    "CAST(NULL AS DOUBLE) AS absent_score FROM f"
)
_SIX = (
    f"{_zsql('log_aum')} AS size_score, {_zsql('n_ativos')} AS diversification_score, "
    f"{_zsql('n_emissores')} AS issuer_diversification_score, -{_zsql('credito_share')} AS credit_risk_score, "
    f"-{_zsql('related_party_share')} AS governance_risk_score, -{_zsql('issuer_hhi')} AS concentration_risk_score"
)
DECLARED_SCORES_SQL = f"WITH f AS ({_FR}) SELECT {_STAGE}, {_SIX}, CAST(NULL AS DOUBLE) AS liquidity_score FROM f"
SCORED_FEATURES_SQL = f"""
WITH f AS ({_FR}), s AS (SELECT {_STAGE}, {_SIX} FROM f)
SELECT r.*, s.size_score, s.diversification_score, s.issuer_diversification_score, s.credit_risk_score,
       s.governance_risk_score, s.concentration_risk_score
FROM feature_rows r JOIN s ON r.CNPJ_FUNDO_CLASSE = s.CNPJ_FUNDO_CLASSE
 AND r.DENOM_SOCIAL IS NOT DISTINCT FROM s.DENOM_SOCIAL AND r.competencia = s.competencia"""
FEATURE_COHORT_STATS_SQL = " UNION ALL ".join(
    f"SELECT competencia, '{c}' AS feature, COUNT(x) AS n, AVG(x) AS mean, "
    f"CASE WHEN COUNT(x) >= 2 THEN STDDEV_SAMP(x) END AS std "
    f"FROM (SELECT competencia, {_clean(c) if c not in ('n_ativos', 'n_emissores') else f'CAST({c} AS DOUBLE)'} AS x "
    f"FROM feature_rows) WHERE competencia IS NOT NULL GROUP BY competencia"
    for c in STAGE_FEATURES
)
