"""Per-fund holdings features over landed monthly portfolio filings.

Group keys are (fund id, fund name, fetch date) unless stated; keys compare as exact
strings and rows with a null key belong to no group.  Numbers are read with
:func:`cohortrank.functions.num`, so unparseable text is missing.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortrank.functions.adjust import adjust_clip
from cohortrank.functions.flags import CREDIT_CLASSES, equality_flag, membership_flag
from cohortrank.functions.numeric import num
from cohortrank.manifest import FeatureSpec, shipped_features
from cohortrank.operators.features import (
    MethodRegistry,
    assemble_features,
    drop_null_keys,
    feature_table,
    issuer_concentration,
    issuer_weights,
    largest_issuer_share,
)
from cohortrank.operators.ordinal import exact_median
from cohortrank.plans.common import FUND_KEYS, MONTH_KEYS, positions


def _features(spark: SparkSession, data_dir: str, specs: list[FeatureSpec], keys=FUND_KEYS, registry=None) -> DataFrame:
    kwargs = {} if registry is None else {"registry": registry}
    return feature_table(positions(spark, data_dir), keys, specs, **kwargs)


def total_position_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of position market values per fund group; 0 when every value is missing."""
    return _features(spark, data_dir, [FeatureSpec("value", "sum", ("VL_MERC_POS_FINAL",))])


def largest_nav(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest reported net asset value per fund group; null when every value is missing."""
    return _features(spark, data_dir, [FeatureSpec("value", "max", ("VL_PATRIM_LIQ",))])


def distinct_assets_and_issuers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null asset codes and issuer ids per fund group."""
    return _features(
        spark,
        data_dir,
        [FeatureSpec("n_ativos", "nunique", ("CD_ATIVO",)), FeatureSpec("n_emissores", "nunique", ("CPF_CNPJ_EMISSOR",))],
    )


def credit_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of position lines per fund group whose asset class is a credit class."""
    return _features(spark, data_dir, [FeatureSpec("n_credit_lines", "isin", ("TP_APLIC", list(CREDIT_CLASSES)))])


def credit_share_by_fund(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value-weighted share of credit instruments per fund group, clipped to [0, 1]."""
    return _features(
        spark, data_dir, [FeatureSpec("credito_share", "credit_share", (list(CREDIT_CLASSES),), ("clip",))]
    )


def related_party_share_by_fund(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value-weighted share of related-party positions per fund group, clipped to [0, 1]."""
    return _features(spark, data_dir, [FeatureSpec("related_party_share", "related_party_share", (), ("clip",))])


def issuer_concentration_by_fund(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issuer Herfindahl-Hirschman index per fund group, clipped; null for issuer-less groups."""
    return _features(spark, data_dir, [FeatureSpec("issuer_hhi", "issuer_hhi", (), ("clip",))])


def issuer_weight_by_fund(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each issuer's position and weight within its fund group."""
    return issuer_weights(positions(spark, data_dir), FUND_KEYS)


def holdings_features_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight shipped holdings features per fund, name and filing month."""
    return _features(spark, data_dir, list(shipped_features()), keys=MONTH_KEYS)


def holdings_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight shipped holdings features per fund, name and fetch date."""
    return _features(spark, data_dir, list(shipped_features()))


def assembled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-feature tables (issuer HHI first) left-joined onto every fund group.

    Issuer HHI is adjusted (clip, coalesce) before assembly, so a group without issuer
    lines keeps a null HHI.
    """
    base = drop_null_keys(positions(spark, data_dir), FUND_KEYS)
    keys = list(FUND_KEYS)
    hhi = issuer_concentration(base, keys).select(
        *keys, adjust_clip(F.col("value")).alias("issuer_hhi")
    )
    hhi = hhi.withColumn("issuer_hhi", F.coalesce(F.col("issuer_hhi"), F.lit(0.0)))
    assets = feature_table(base, keys, [FeatureSpec("n_ativos", "nunique", ("CD_ATIVO",))])
    credit = feature_table(base, keys, [FeatureSpec("credito_share", "credit_share", (list(CREDIT_CLASSES),), ("clip",))])
    out = assemble_features(base, keys, [hhi, assets, credit])
    return out.select(*keys, "n_ativos", "credito_share", "issuer_hhi")


def positions_with_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdings rows whose fund id, name and fetch date are all present."""
    return drop_null_keys(positions(spark, data_dir), FUND_KEYS)


def numeric_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct non-null text of the numeric fields with the number it denotes (or null)."""
    df = positions(spark, data_dir)
    raw = df.select(F.explode(F.array("VL_MERC_POS_FINAL", "VL_PATRIM_LIQ", "QT_POS_FINAL")).alias("raw"))
    return raw.where(F.col("raw").isNotNull()).distinct().select("raw", num("raw").alias("value"))


def asset_class_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct asset class text (null included) with its credit flag and line count."""
    df = positions(spark, data_dir)
    return df.groupBy("TP_APLIC").agg(F.count("*").alias("n_rows")).select(
        "TP_APLIC", membership_flag("TP_APLIC", CREDIT_CLASSES).alias("flag"), "n_rows"
    )


def related_flag_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct related-party field value (null included) with its flag and line count."""
    df = positions(spark, data_dir)
    return df.groupBy("EMISSOR_LIGADO").agg(F.count("*").alias("n_rows")).select(
        "EMISSOR_LIGADO", equality_flag("EMISSOR_LIGADO", "S").alias("flag"), "n_rows"
    )


def median_table_feature(df: DataFrame, keys, value_col: str = "VL_MERC_POS_FINAL") -> DataFrame:
    """User aggregate 'median': exact median of num(value) per group, without holding a group in one task."""
    values = df.select(*keys, num(value_col).alias("__x"))
    return exact_median(values, keys, "__x", "value")


def median_position_by_fund(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median position market value per fund group (mean of the two middle values for even counts)."""
    registry = MethodRegistry().register_table("median", median_table_feature)
    return _features(spark, data_dir, [FeatureSpec("median_position", "median", ("VL_MERC_POS_FINAL",))], registry=registry)


def _maturity_in_years(col: str, years) -> F.Column:
    return F.when(F.substring(F.col(col), 1, 4).isin(list(years)), F.lit(1)).otherwise(F.lit(0))


def short_maturity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position lines per fund group maturing in 2025 or 2026 (a user row operation)."""
    registry = MethodRegistry().register_row_operation("matures_in", _maturity_in_years)
    return _features(
        spark, data_dir, [FeatureSpec("n_short_maturity", "matures_in", ("DT_VENC", ["2025", "2026"]))], registry=registry
    )


def largest_issuer_share_by_fund(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight of the largest issuer per fund group (a user table feature joined onto all groups)."""
    registry = MethodRegistry().register_table("top_issuer_share", largest_issuer_share)
    return _features(spark, data_dir, [FeatureSpec("top_issuer_share", "top_issuer_share")], registry=registry)


def distinct_sketch(column: str, rsd: float) -> Column:
    """HyperLogLog sketch of the non-null values, for estimates with the relative standard deviation ``rsd``.

    The sketch of a small group is as small as its values, so that many groups fit into a task.
    """
    lg_registers = min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd))))
    # Sketches leave out empty text, so they get hashes.
    return F.hll_sketch_agg(F.when(F.col(column).isNotNull(), F.xxhash64(column)), lg_registers)


def approx_nunique(column: str, rsd: float) -> Column:
    """Estimated number of distinct non-null values."""
    return F.hll_sketch_estimate(distinct_sketch(column, rsd)).cast("double")


def approx_distinct_assets_and_issuers(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of distinct assets and issuers per fund group."""
    registry = MethodRegistry().register_aggregation("approx_nunique", lambda c: approx_nunique(c, rsd))
    return _features(
        spark,
        data_dir,
        [
            FeatureSpec("n_ativos_approx", "approx_nunique", ("CD_ATIVO",)),
            FeatureSpec("n_emissores_approx", "approx_nunique", ("CPF_CNPJ_EMISSOR",)),
        ],
        registry=registry,
    )


# Reference SQL (DuckDB dialect) for the jobs above, over tables registered under their names.
_NUM = "CASE WHEN regexp_full_match({c}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST({c} AS DOUBLE) END"
_KEYS = "CNPJ_FUNDO_CLASSE, DENOM_SOCIAL, reference_date"
_KEYED = "FROM fund_positions WHERE CNPJ_FUNDO_CLASSE IS NOT NULL AND DENOM_SOCIAL IS NOT NULL AND reference_date IS NOT NULL"
_V = _NUM.format(c="VL_MERC_POS_FINAL")
_NAV = _NUM.format(c="VL_PATRIM_LIQ")
_CREDIT = "TP_APLIC IN ('Debêntures', 'Cédula de Crédito', 'CRI', 'CRA', 'Notas Promissórias')"
_SHARE = """CASE WHEN t <> 0 THEN LEAST(GREATEST(n / t, 0.0), 1.0) WHEN n > 0 THEN 1.0 WHEN n < 0 THEN 0.0 END"""
_HHI = """CASE WHEN t IS NULL THEN NULL WHEN t <> 0 THEN LEAST(GREATEST(s2 / (t * t), 0.0), 1.0) WHEN s2 = 0 THEN 0.0 ELSE 1.0 END"""

TOTAL_POSITION_VALUE_SQL = f"SELECT {_KEYS}, COALESCE(SUM({_V}), 0) AS value {_KEYED} GROUP BY {_KEYS}"
LARGEST_NAV_SQL = f"SELECT {_KEYS}, MAX({_NAV}) AS value {_KEYED} GROUP BY {_KEYS}"
DISTINCT_ASSETS_AND_ISSUERS_SQL = (
    f"SELECT {_KEYS}, COUNT(DISTINCT CD_ATIVO) AS n_ativos, COUNT(DISTINCT CPF_CNPJ_EMISSOR) AS n_emissores "
    f"{_KEYED} GROUP BY {_KEYS}"
)
CREDIT_LINE_COUNTS_SQL = (
    f"SELECT {_KEYS}, CAST(SUM(CASE WHEN {_CREDIT} THEN 1 ELSE 0 END) AS BIGINT) AS n_credit_lines {_KEYED} GROUP BY {_KEYS}"
)
CREDIT_SHARE_SQL = f"""
WITH g AS (SELECT {_KEYS}, SUM(COALESCE({_V}, 0)) AS t,
                  SUM(CASE WHEN {_CREDIT} THEN COALESCE({_V}, 0) ELSE 0 END) AS n
           {_KEYED} GROUP BY {_KEYS})
SELECT {_KEYS}, {_SHARE} AS credito_share FROM g"""
RELATED_PARTY_SHARE_SQL = f"""
WITH g AS (SELECT {_KEYS}, SUM(COALESCE({_V}, 0)) AS t,
                  SUM(CASE WHEN EMISSOR_LIGADO = 'S' THEN COALESCE({_V}, 0) ELSE 0 END) AS n
           {_KEYED} GROUP BY {_KEYS})
SELECT {_KEYS}, {_SHARE} AS related_party_share FROM g"""
_ISSUER_POS = f"""SELECT {_KEYS}, CPF_CNPJ_EMISSOR, SUM(COALESCE({_V}, 0)) AS position
    {_KEYED} AND CPF_CNPJ_EMISSOR IS NOT NULL GROUP BY {_KEYS}, CPF_CNPJ_EMISSOR"""
ISSUER_CONCENTRATION_SQL = f"""
WITH p AS ({_ISSUER_POS}),
     h AS (SELECT {_KEYS}, SUM(position * position) AS s2, SUM(position) AS t FROM p GROUP BY {_KEYS}),
     g AS (SELECT DISTINCT {_KEYS} {_KEYED})
SELECT g.CNPJ_FUNDO_CLASSE, g.DENOM_SOCIAL, g.reference_date, {_HHI} AS issuer_hhi
FROM g LEFT JOIN h USING ({_KEYS})"""
ISSUER_WEIGHT_SQL = f"""
WITH p AS ({_ISSUER_POS}),
     t AS (SELECT {_KEYS}, SUM(position) AS total FROM p GROUP BY {_KEYS})
SELECT p.CNPJ_FUNDO_CLASSE, p.DENOM_SOCIAL, p.reference_date, CPF_CNPJ_EMISSOR, position,
       CASE WHEN total <> 0 THEN position / total END AS weight
FROM p JOIN t USING ({_KEYS})"""
HOLDINGS_FEATURES_BY_PERIOD_SQL = f"""
WITH base AS (SELECT * FROM fund_positions
              WHERE CNPJ_FUNDO_CLASSE IS NOT NULL AND DENOM_SOCIAL IS NOT NULL AND period IS NOT NULL),
     g AS (SELECT CNPJ_FUNDO_CLASSE, DENOM_SOCIAL, period, MAX({_NAV}) AS nav, COALESCE(SUM({_V}), 0) AS total,
                  COUNT(DISTINCT CD_ATIVO) AS n_ativos, COUNT(DISTINCT CPF_CNPJ_EMISSOR) AS n_emissores,
                  SUM(COALESCE({_V}, 0)) AS t,
                  SUM(CASE WHEN {_CREDIT} THEN COALESCE({_V}, 0) ELSE 0 END) AS nc,
                  SUM(CASE WHEN EMISSOR_LIGADO = 'S' THEN COALESCE({_V}, 0) ELSE 0 END) AS nr
           FROM base GROUP BY ALL),
     p AS (SELECT CNPJ_FUNDO_CLASSE, DENOM_SOCIAL, period, CPF_CNPJ_EMISSOR, SUM(COALESCE({_V}, 0)) AS position
           FROM base WHERE CPF_CNPJ_EMISSOR IS NOT NULL GROUP BY ALL),
     h AS (SELECT CNPJ_FUNDO_CLASSE, DENOM_SOCIAL, period, SUM(position * position) AS s2, SUM(position) AS t
           FROM p GROUP BY ALL)
SELECT g.CNPJ_FUNDO_CLASSE, g.DENOM_SOCIAL, g.period, nav AS patrimonio_liq,
       CASE WHEN nav > -1 THEN ln(1 + nav) END AS log_aum, total AS total_posicao, n_ativos, n_emissores,
       CASE WHEN g.t <> 0 THEN LEAST(GREATEST(nc / g.t, 0.0), 1.0) WHEN nc > 0 THEN 1.0 WHEN nc < 0 THEN 0.0 END AS credito_share,
       CASE WHEN g.t <> 0 THEN LEAST(GREATEST(nr / g.t, 0.0), 1.0) WHEN nr > 0 THEN 1.0 WHEN nr < 0 THEN 0.0 END AS related_party_share,
       CASE WHEN h.t IS NULL THEN NULL WHEN h.t <> 0 THEN LEAST(GREATEST(s2 / (h.t * h.t), 0.0), 1.0)
            WHEN s2 = 0 THEN 0.0 ELSE 1.0 END AS issuer_hhi
FROM g LEFT JOIN h USING (CNPJ_FUNDO_CLASSE, DENOM_SOCIAL, period)"""
HOLDINGS_FEATURES_SQL = (
    HOLDINGS_FEATURES_BY_PERIOD_SQL.replace("period IS NOT NULL", "reference_date IS NOT NULL")
    .replace("g.period", "g.reference_date")
    .replace("DENOM_SOCIAL, period", "DENOM_SOCIAL, reference_date")
)
ASSEMBLED_FEATURES_SQL = f"""
WITH g AS (SELECT {_KEYS}, COUNT(DISTINCT CD_ATIVO) AS n_ativos, SUM(COALESCE({_V}, 0)) AS t,
                  SUM(CASE WHEN {_CREDIT} THEN COALESCE({_V}, 0) ELSE 0 END) AS n
           {_KEYED} GROUP BY {_KEYS}),
     p AS ({_ISSUER_POS}),
     h AS (SELECT {_KEYS}, SUM(position * position) AS s2, SUM(position) AS t FROM p GROUP BY {_KEYS})
SELECT g.CNPJ_FUNDO_CLASSE, g.DENOM_SOCIAL, g.reference_date, n_ativos, {_SHARE.replace('t <> 0', 'g.t <> 0').replace('n / t', 'n / g.t')} AS credito_share,
       CASE WHEN h.t IS NULL THEN NULL WHEN h.t <> 0 THEN LEAST(GREATEST(s2 / (h.t * h.t), 0.0), 1.0)
            WHEN s2 = 0 THEN 0.0 ELSE 1.0 END AS issuer_hhi
FROM g LEFT JOIN h USING ({_KEYS})"""
POSITIONS_WITH_KEYS_SQL = f"SELECT * {_KEYED}"
NUMERIC_VALUES_SQL = f"""
WITH r AS (SELECT VL_MERC_POS_FINAL AS raw FROM fund_positions UNION SELECT VL_PATRIM_LIQ FROM fund_positions
           UNION SELECT QT_POS_FINAL FROM fund_positions)
SELECT raw, {_NUM.format(c='raw')} AS value FROM r WHERE raw IS NOT NULL"""
ASSET_CLASS_FLAGS_SQL = (
    f"SELECT TP_APLIC, CAST(CASE WHEN {_CREDIT} THEN 1 ELSE 0 END AS INTEGER) AS flag, COUNT(*) AS n_rows "
    "FROM fund_positions GROUP BY TP_APLIC"
)
RELATED_FLAG_VALUES_SQL = (
    "SELECT EMISSOR_LIGADO, CAST(CASE WHEN EMISSOR_LIGADO = 'S' THEN 1 ELSE 0 END AS INTEGER) AS flag, "
    "COUNT(*) AS n_rows FROM fund_positions GROUP BY EMISSOR_LIGADO"
)
MEDIAN_POSITION_SQL = f"SELECT {_KEYS}, MEDIAN({_V}) AS median_position {_KEYED} GROUP BY {_KEYS}"
SHORT_MATURITY_COUNTS_SQL = (
    f"SELECT {_KEYS}, CAST(SUM(CASE WHEN substr(DT_VENC, 1, 4) IN ('2025', '2026') THEN 1 ELSE 0 END) AS BIGINT) "
    f"AS n_short_maturity {_KEYED} GROUP BY {_KEYS}"
)
LARGEST_ISSUER_SHARE_SQL = f"""
WITH p AS ({_ISSUER_POS}),
     h AS (SELECT {_KEYS}, MAX(position) AS mx, SUM(position) AS t FROM p GROUP BY {_KEYS}),
     g AS (SELECT DISTINCT {_KEYS} {_KEYED})
SELECT g.CNPJ_FUNDO_CLASSE, g.DENOM_SOCIAL, g.reference_date, CASE WHEN t <> 0 THEN mx / t END AS top_issuer_share
FROM g LEFT JOIN h USING ({_KEYS})"""
