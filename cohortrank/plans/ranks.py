"""Jobs over a stage score table: profile scores, ranks, top-k and rank distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortrank.manifest import SCORE_COLUMNS, ProfileSpec, parse_profiles, profile_section, shipped_profiles, SHIPPED_MANIFEST
from cohortrank.operators.joins import null_safe_join
from cohortrank.operators.ordinal import approx_percentile_position, dense_rank_desc
from cohortrank.operators.ranking import fill_missing_scores, profile_ranking, top_k, weighted_score
from cohortrank.plans.common import STAGE_KEYS, score_rows
from cohortrank.sources.tables import write_table

CONSERVATIVE = shipped_profiles()[0]


def size_score_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense rank of the size score over the whole table, best first, null ranked 0."""
    df = score_rows(spark, data_dir)
    return dense_rank_desc(df.select(*STAGE_KEYS, "size_score"), "size_score", "size_rank")


def filled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every missing score set to 0."""
    return fill_missing_scores(score_rows(spark, data_dir), SCORE_COLUMNS)


def weighted_profile_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conservative score over the metrics that are columns; a profile with none scores 0."""
    df = score_rows(spark, data_dir)
    section = {
        "conservative": dict(SHIPPED_MANIFEST["profile"]["conservative"]),
        "empty": {"liquidity_score": 1.0},
    }
    profiles = parse_profiles(section)
    return df.select(*STAGE_KEYS, *[weighted_score(df, p.weights).alias(f"score_{p.name}") for p in profiles])


def _ranked(df: DataFrame, section_key: str = "profile") -> DataFrame:
    profiles = parse_profiles(profile_section({section_key: SHIPPED_MANIFEST["profile"]}))
    return profile_ranking(df, profiles)


def profile_ranks(spark: SparkSession, data_dir: str, section_key: str = "profile") -> DataFrame:
    """Score and global dense rank for each shipped profile."""
    ranked = _ranked(score_rows(spark, data_dir), section_key)
    cols = [c for p in shipped_profiles() for c in (f"score_{p.name}", f"rank_{p.name}")]
    return ranked.select(*STAGE_KEYS, *cols)


def ranked_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The score table with each profile's score and rank appended."""
    return _ranked(score_rows(spark, data_dir))


def build_ranked_table(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Weight and rank the score table and write it, replacing the previous ranked table."""
    from cohortrank.session import run_folder

    path = out_path or f"{run_folder(spark, 'features_profile_scored')}/features_profile_scored.parquet"
    return write_table(ranked_scores(spark, data_dir), path)


def normalized_growth_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """A profile whose weights are divided by their sum before weighting, with its global rank."""
    growth = ProfileSpec("growth", (("size_score", 2.0), ("credit_risk_score", 1.0), ("governance_risk_score", 1.0)))
    ranked = profile_ranking(score_rows(spark, data_dir), [growth], normalize=True)
    return ranked.select(*STAGE_KEYS, "score_growth", "rank_growth")


def conservative_top_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` best-ranked rows for the conservative profile, unranked rows excluded."""
    ranked = profile_ranking(score_rows(spark, data_dir), [CONSERVATIVE])
    return top_k(ranked.select(*STAGE_KEYS, "score_conservative", "rank_conservative"), "rank_conservative", STAGE_KEYS, k)


def conservative_rank_by_month(spark: SparkSession, data_dir: str, places: int = 9) -> DataFrame:
    """Conservative score rounded to ``places`` decimals, dense-ranked within each month."""
    df = score_rows(spark, data_dir)
    scored = df.select(*STAGE_KEYS, (F.round(weighted_score(df, CONSERVATIVE.weights), places) + F.lit(0.0)).alias("score_conservative"))
    return dense_rank_desc(scored, "score_conservative", "rank", partition_by=["competencia"])


def rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fund's monthly conservative rank, its rank in the previous filing month and the move."""
    ranked = conservative_rank_by_month(spark, data_dir)
    # Previous month over distinct fund-months, so copies of a row never count as each other's past.
    months = ranked.select("CNPJ_FUNDO_CLASSE", "DENOM_SOCIAL", "competencia", "rank").distinct()
    w = Window.partitionBy("CNPJ_FUNDO_CLASSE", "DENOM_SOCIAL").orderBy("competencia")
    prev = months.withColumn("prev_rank", F.lag("rank").over(w)).drop("rank")
    out = null_safe_join(ranked, prev, list(STAGE_KEYS), "left")
    change = F.when(
        F.col("prev_rank").isNotNull() & (F.col("prev_rank") != 0) & (F.col("rank") != 0),
        F.col("prev_rank") - F.col("rank"),
    )
    return out.select(*STAGE_KEYS, "rank", "prev_rank", change.cast("long").alias("rank_change"))


def conservative_deciles(spark: SparkSession, data_dir: str, accuracy: int = 100_000) -> DataFrame:
    """Approximate deciles of the conservative score within each month."""
    df = score_rows(spark, data_dir)
    qs = [round(i / 10, 1) for i in range(1, 10)]
    scored = df.select("competencia", weighted_score(df, CONSERVATIVE.weights).alias("s")).where(F.col("s").isNotNull())
    per = scored.groupBy("competencia").agg(F.percentile_approx("s", qs, accuracy).alias("vals"))
    return per.select(
        "competencia",
        F.posexplode("vals").alias("i", "value"),
    ).select("competencia", ((F.col("i") + 1) / F.lit(10.0)).alias("quantile"), "value")


def conservative_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentile position of each row's conservative score over the whole table."""
    df = score_rows(spark, data_dir)
    scored = df.select(*STAGE_KEYS, weighted_score(df, CONSERVATIVE.weights).alias("score_conservative"))
    return approx_percentile_position(scored, "score_conservative", "percentile")


# Reference SQL (DuckDB dialect) for the jobs above, over tables registered under their names.
_STAGE = "CNPJ_FUNDO_CLASSE, DENOM_SOCIAL, competencia"


def _weighted(weights) -> str:
    return " + ".join(f"{m} * CAST({w!r} AS DOUBLE)" for m, w in weights)


def _dense(score: str, partition: str = "") -> str:
    part = f"PARTITION BY {partition}, {score} IS NULL" if partition else f"PARTITION BY {score} IS NULL"
    return f"CASE WHEN {score} IS NULL THEN 0 ELSE DENSE_RANK() OVER ({part} ORDER BY {score} DESC) END"


_PROFILES = {p.name: p.weights for p in shipped_profiles()}
SIZE_SCORE_RANK_SQL = f"SELECT {_STAGE}, size_score, {_dense('size_score')} AS size_rank FROM score_rows"
FILLED_SCORES_SQL = f"SELECT {_STAGE}, " + ", ".join(f"COALESCE({c}, 0.0) AS {c}" for c in SCORE_COLUMNS) + " FROM score_rows"
WEIGHTED_PROFILE_SCORES_SQL = (
    f"SELECT {_STAGE}, {_weighted(_PROFILES['conservative'])} AS score_conservative, 0.0 AS score_empty FROM score_rows"
)
PROFILE_RANKS_SQL = (
    "WITH s AS (SELECT *, "
    + ", ".join(f"{_weighted(w)} AS score_{p}" for p, w in _PROFILES.items())
    + f" FROM score_rows) SELECT {_STAGE}, "
    + ", ".join(f"score_{p}, {_dense('score_' + p)} AS rank_{p}" for p in _PROFILES)
    + " FROM s"
)
RANKED_SCORES_SQL = PROFILE_RANKS_SQL.replace(f"SELECT {_STAGE}, score_conservative", "SELECT * EXCLUDE (score_conservative, score_balanced, score_institutional), score_conservative")
NORMALIZED_GROWTH_SQL = (
    "WITH s AS (SELECT *, size_score * 0.5 + credit_risk_score * 0.25 + governance_risk_score * 0.25 AS score_growth "
    f"FROM score_rows) SELECT {_STAGE}, score_growth, {_dense('score_growth')} AS rank_growth FROM s"
)
CONSERVATIVE_TOP_K_SQL = (
    f"WITH s AS (SELECT {_STAGE}, {_weighted(_PROFILES['conservative'])} AS score_conservative FROM score_rows), "
    f"r AS (SELECT *, {_dense('score_conservative')} AS rank_conservative FROM s) "
    f"SELECT * FROM r WHERE rank_conservative > 0 ORDER BY rank_conservative, CNPJ_FUNDO_CLASSE, DENOM_SOCIAL NULLS FIRST, competencia LIMIT 10"
)
CONSERVATIVE_RANK_BY_MONTH_SQL = (
    f"WITH s AS (SELECT {_STAGE}, round({_weighted(_PROFILES['conservative'])}, 9) + 0.0 AS score_conservative FROM score_rows) "
    f"SELECT *, {_dense('score_conservative', 'competencia')} AS rank FROM s"
)
RANK_CHANGES_SQL = (
    f"WITH r AS ({CONSERVATIVE_RANK_BY_MONTH_SQL}), d AS (SELECT DISTINCT {_STAGE}, rank FROM r), "
    "p AS (SELECT *, LAG(rank) OVER (PARTITION BY CNPJ_FUNDO_CLASSE, DENOM_SOCIAL ORDER BY competencia) AS prev_rank FROM d), "
    "l AS (SELECT r.*, p.prev_rank FROM r LEFT JOIN p ON r.CNPJ_FUNDO_CLASSE = p.CNPJ_FUNDO_CLASSE "
    "AND r.DENOM_SOCIAL IS NOT DISTINCT FROM p.DENOM_SOCIAL AND r.competencia = p.competencia) "
    f"SELECT {_STAGE}, rank, prev_rank, "
    "CASE WHEN prev_rank IS NOT NULL AND prev_rank <> 0 AND rank <> 0 THEN prev_rank - rank END AS rank_change FROM l"
)


def rank_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fund and name: months filed, months ranked, best, worst and mean monthly conservative rank and its spread.

    Monthly ranks are those of :func:`conservative_rank_by_month` (0 = unranked, left
    out of the rank statistics).
    """
    monthly = conservative_rank_by_month(spark, data_dir)
    ranked = F.when(F.col("rank") > 0, F.col("rank"))
    return monthly.groupBy("CNPJ_FUNDO_CLASSE", "DENOM_SOCIAL").agg(
        F.count("*").alias("n_months"),
        F.count(ranked).alias("n_ranked"),
        F.min(ranked).alias("best_rank"),
        F.max(ranked).alias("worst_rank"),
        F.avg(ranked).alias("mean_rank"),
        F.stddev_samp(ranked).alias("rank_std"),
    )


RANK_STABILITY_SQL = (
    f"WITH m AS ({CONSERVATIVE_RANK_BY_MONTH_SQL}) SELECT CNPJ_FUNDO_CLASSE, DENOM_SOCIAL, COUNT(*) AS n_months, "
    "COUNT(CASE WHEN rank > 0 THEN rank END) AS n_ranked, MIN(CASE WHEN rank > 0 THEN rank END) AS best_rank, "
    "MAX(CASE WHEN rank > 0 THEN rank END) AS worst_rank, AVG(CASE WHEN rank > 0 THEN rank END) AS mean_rank, "
    "STDDEV_SAMP(CASE WHEN rank > 0 THEN rank END) AS rank_std FROM m GROUP BY ALL"
)
