"""The scheduled monthly run over a store that keeps every earlier month.

Store layout::

    landed/<dataset>/period=...   filings, as landed by every run
    landed/_status, _malformed    archive statuses and dropped lines by dataset and period
    ranking/period=...            the ranking history

A run touches only its own month, in all of these, and replaces the month if it was run before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cohortrank.manifest import FeatureSpec, shipped_features, shipped_profiles, shipped_scores
from cohortrank.operators.features import feature_table
from cohortrank.operators.ranking import profile_ranking
from cohortrank.operators.scoring import score_table
from cohortrank.plans.common import MONTH_KEYS
from cohortrank.plans.ingest import DEFAULT_REFERENCE_DATE, HOLDINGS, archives, land_archives
from cohortrank.session import path_exists, run_folder
from cohortrank.sources.tables import read_partitioned, write_partitioned

TERM_COLUMN, LONG_TERM = "TP_PRAZO", "Longo"
CONSERVATIVE = shipped_profiles()[0]
HISTORY = StructType([StructField("CNPJ_FUNDO_CLASSE", StringType()), StructField("DENOM_SOCIAL", StringType())]).add("long_term_lines", "long").add("score_conservative", "double").add("rank_conservative", "long").add("period", "string")


def month_ranking(lines: DataFrame) -> DataFrame:
    """Conservative score and rank of each fund and name within its month, with its number of long-term lines."""
    if TERM_COLUMN not in lines.columns:
        lines = lines.withColumn(TERM_COLUMN, F.lit(None).cast("string"))
    terms = FeatureSpec("long_term_lines", "isin", (TERM_COLUMN, (LONG_TERM,)))
    scored = score_table(feature_table(lines, MONTH_KEYS, [*shipped_features(), terms]), shipped_scores(), cohort="period", materialise=True)
    return profile_ranking(scored, [CONSERVATIVE], partition_by=["period"], round_places=9).select(HISTORY.fieldNames())


def run_month(spark: SparkSession, archive_table: DataFrame, store: str, period: str, reference_date: str | None = None) -> None:
    """Land the month's archives of every dataset into the store and put its ranking into the history."""
    land_archives(spark, archive_table, f"{store}/landed", reference_date, periods=[period])
    holdings, history = f"{store}/landed/{HOLDINGS}", f"{store}/ranking"
    if not path_exists(spark, f"{holdings}/period={period}"):
        return
    # Columns are those of all months together; only this month's lines are read.
    write_partitioned(month_ranking(read_partitioned(spark, holdings).where(F.col("period") == period)), history)


def ranking_history(spark: SparkSession, store: str) -> DataFrame:
    """The ranking of every month run so far; empty before the first one."""
    if not path_exists(spark, f"{store}/ranking"):
        return spark.createDataFrame([], HISTORY)
    return spark.read.schema(HISTORY).parquet(f"{store}/ranking")


def monthly_ranking_update(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """One run for each period of the archive table, oldest first, into the same store; the ranking history after the last."""
    store = store or run_folder(spark, "monthly")
    table = archives(spark, data_dir)
    for r in table.select("period").distinct().orderBy("period").collect():
        run_month(spark, table, store, r["period"], DEFAULT_REFERENCE_DATE)
    return ranking_history(spark, store).select(*MONTH_KEYS, "long_term_lines", "score_conservative", "rank_conservative")
